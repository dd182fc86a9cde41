"""Main-content extraction from HTML using line-block text density.

Stripping the markup leaves one line per block. Layout tags, links and boilerplate produce
zero-weight lines. Weights are summed over a sliding window of lines, and each region whose sum
reaches a threshold is kept up to the point where the sum drops to zero.

Some sites wrap the whole page in a form, or in a container named after its sidebar. A page with
neither article/main markup nor a dense region is therefore parsed again, this time without treating
those wrappers as boilerplate.
"""

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from tallyforge.llm.tasks import make_text_udf, sanitize_text

# HTML tags grouped by role.
_RAW_TEXT_TAGS = {"iframe", "noscript", "script", "style", "textarea", "title"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote br caption dd dt figcaption hr li p pre summary".split()
)
_PARAGRAPH_TAGS |= {"h1", "h2", "h3", "h4", "h5", "h6", "td", "th", "tr"}
_LAYOUT_TAGS = set(
    "article body center details div dl figure header main ol section table ul".split()
)
_BOILERPLATE_BLOCK_TAGS = {
    "aside",
    "dialog",
    "fieldset",
    "footer",
    "form",
    "menu",
    "nav",
}
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | set(
    "audio button canvas label select svg template video".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _LAYOUT_TAGS | _BOILERPLATE_BLOCK_TAGS
# Keywords that indicate boilerplate as the first or last word of a class, id or role.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe""".split()
)
# Class name prefixes that describe a layout or a topic, as in "has-sidebar" or "tag-social".
_MODIFIER_KEYWORDS = {"category", "has", "no", "tag", "with", "without"}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
        | (?P<closing>/?) (?P<name>[a-zA-Z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}


class Line(NamedTuple):
    """A block's text, its weight in characters, and whether it is inside article/main markup."""

    text: str
    weight: int
    in_article: bool


class _Element(NamedTuple):
    name: str
    furniture: frozenset[str]
    in_article: bool
    in_link: bool


_BLANK_LINE = Line("", 0, False)


class _LineExtractor:
    """Builds lines from tag and text events, tolerating unbalanced tags."""

    def __init__(self, open_frames: bool):
        self.lines: list[Line] = []
        self.has_marks = self.has_marked_prose = False
        self._open_frames = open_frames
        self._stack = [_Element("", frozenset(), False, False)]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._gap = False

    def text(self, raw: str) -> None:
        parent = self._stack[-1]
        if parent.furniture:
            self._gap |= not raw.isspace()
            return
        self._parts.append(text := html.unescape(raw))
        if parent.in_link:
            self._linked += len(text.strip())

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
            self._close("p")
            if name == self._stack[-1].name and name in _PARAGRAPH_TAGS:
                self._close(name)
        if name in _VOID_TAGS or (
            name not in _BLOCK_TAGS and attributes.endswith("/") and name != "a"
        ):
            return
        parent = self._stack[-1]
        values = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        is_main = name == "main" or values.get("role") == "main"
        in_article = parent.in_article or is_main or name == "article"
        boilerplate = parent.furniture | _find_boilerplate_markers(
            name, values, parent.in_article
        )
        if is_main or name in ("html", "body"):
            boilerplate = frozenset()
        elif self._open_frames and name == "article":
            boilerplate -= {"sidebar"}
        elif self._open_frames and not in_article:
            boilerplate -= {"form"}
        self.has_marks |= in_article and not boilerplate
        if name in _LAYOUT_TAGS and not boilerplate:
            self._layout_gap()
        self._stack.append(
            _Element(name, boilerplate, in_article, parent.in_link or name == "a")
        )
        self._open[name] += 1

    def end(self, name: str) -> None:
        boilerplate = self._stack[-1].furniture
        if name in _BLOCK_TAGS:
            self.end_line()
        self._close(name)
        if name in _LAYOUT_TAGS and not boilerplate:
            self._layout_gap()

    def end_line(self) -> None:
        in_article = self._stack[-1].in_article
        if text := " ".join("".join(self._parts).split()):
            is_prose = 2 * self._linked <= len(text)
            self.has_marked_prose |= in_article and is_prose
            self.lines.append(
                Line(text, len(text) if in_article or is_prose else 0, in_article)
            )
        elif self._gap and not in_article:
            self.lines.append(_BLANK_LINE)
        self._parts, self._linked, self._gap = [], 0, False

    def _layout_gap(self) -> None:
        if not self._stack[-1].in_article and self.lines[-1:] != [_BLANK_LINE]:
            self.lines.append(_BLANK_LINE)

    def _close(self, name: str) -> None:
        while self._open[name]:
            closed = self._stack.pop().name
            self._open[closed] -= 1
            if closed == name:
                return


def _find_boilerplate_markers(
    name: str, attributes: dict[str, str], in_article: bool
) -> set[str]:
    """Return the tag names and keywords, if any, that identify an element as boilerplate."""
    keywords = {name} & {"header"}
    for token in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = token.replace("_", "-").split("-")
        if parts[0] not in _MODIFIER_KEYWORDS:
            keywords |= {parts[0], parts[-1]}
    markers = keywords & _BOILERPLATE_KEYWORDS
    if name in _BOILERPLATE_TAGS:
        markers.add(name)
    if "header" in keywords and not in_article:
        markers.add("header")
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        markers.add("hidden")
    return markers


def _read(page: str, open_frames: bool) -> _LineExtractor:
    extractor, pos = _LineExtractor(open_frames), 0
    while tag := _MARKUP_PATTERN.search(page, pos):
        if tag.start() > pos:
            extractor.text(page[pos : tag.start()])
        pos, name = tag.end(), (tag["name"] or "").lower()
        if tag["closing"]:
            extractor.end(name)
        elif name in _RAW_TEXT_TAGS:
            end = _RAW_TEXT_END_PATTERNS[name].search(page, pos)
            pos = end.end() if end else len(page)
        elif name:
            extractor.start(name, tag["attributes"])
    extractor.text(page[pos:])
    extractor.end_line()
    return extractor


def strip_markup(page: str, window: int, min_chars: int) -> list[Line]:
    """Return a page's lines in order, blanking those outside article/main markup if it is present.

    If that markup contains only links, as in teasers, the text outside it takes precedence.
    """

    def has_dense_region(lines: list[Line]) -> bool:
        return (
            max(window_sums([line.weight for line in lines], window), default=0)
            >= min_chars
        )

    parsed = _read(page, open_frames=False)
    if not parsed.has_marks and not has_dense_region(parsed.lines):
        fallback = _read(page, open_frames=True)
        parsed = fallback if has_dense_region(fallback.lines) else parsed
    has_text_outside = any(line.weight and not line.in_article for line in parsed.lines)
    use_article = parsed.has_marked_prose or not has_text_outside
    return [
        line if line.in_article == use_article else _BLANK_LINE for line in parsed.lines
    ]


def window_sums(weights: Sequence[int], window: int) -> list[int]:
    """Sum the weights over a sliding window of ``window`` lines starting at each line."""
    prefix_sums = [0, *itertools.accumulate([*weights, *[0] * window])]
    return [prefix_sums[i + window] - prefix_sums[i] for i in range(len(weights))]


def find_dense_ranges(
    weights: Sequence[int], window: int, min_chars: int, min_peak_ratio: float
) -> Iterator[range]:
    """Yield the line range of each run of non-zero window sums that reaches the density threshold.

    A range starts at the run's first weighted line. One of its windows must reach both
    ``min_chars`` and ``min_peak_ratio`` of the page's peak sum. The threshold is capped at the
    peak, so a page with very little text still keeps its densest region.
    """
    sums = window_sums(weights, window)
    peak = max(sums, default=0)
    threshold = min(peak, max(min_chars, min_peak_ratio * peak))
    start, is_dense = None, False
    for i, window_sum in enumerate([*sums, 0]):
        if not window_sum:
            if is_dense:
                yield range(start, i)
            start, is_dense = None, False
            continue
        if start is None and weights[i]:
            start = i
        is_dense |= window_sum >= threshold


def extract_page_text(
    page: str, window: int = 3, min_chars: int = 80, min_peak_ratio: float = 0.3
) -> str:
    """Extract the main text of a single page, with one line per block."""
    lines = strip_markup(page, window, min_chars)
    dense_ranges = find_dense_ranges(
        [line.weight for line in lines], window, min_chars, min_peak_ratio
    )
    return "\n".join(
        filter(None, (lines[i].text for span in dense_ranges for i in span))
    )


def extract_main_text(
    page: Column | str,
    window: int = 3,
    min_chars: int = 80,
    min_peak_ratio: float = 0.3,
) -> Column:
    """Extract the main text of an HTML column, dropping menus, ads, forms, comments and the like.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and text-free pages return an empty string. Pages are processed in
    linear time without truncation, and equally dense regions are all kept. Rows are independent, so
    duplicate rows, extra columns and empty DataFrames need no special handling.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(page, window, min_chars, min_peak_ratio)
            for page in pages.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return make_text_udf(extract_batch, "string")(sanitize_text(page))
