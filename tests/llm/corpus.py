"""Synthetic documents and pure-Python reference implementations for the operator tests."""

import html
import os
import random
import re
from collections import Counter

from tokenizers import Tokenizer

from tallyforge.sources.scratch import create_small_dataframe

SYLLABLES = "ba che di fo gu ka le mi no pé ra sö ti vu wa ze".split()
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Synthetic edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces \n\n then\tmore \r\nlines ",
    "it's They'LL, 1234.5 e.g., x,y .5",
    "naïve café ΟΔΟΣ İstanbul straße e\u0301 \u0301x",
    "no\u00a0break \u00a0 wide\u3000 \u3000x \u2003y\u0085 z",
    "日本語のテキスト 🙂🙂 \U0001f9d1\u200d\U0001f680",
    "a  <|endoftext|> b.<|endoftext|>\n<s> </s> <0x41>",
    "▁under▁▁score" + " " * 37 + "end\x00\x1c \x1f!",
    "z" * 3001,
]


def generate_prose(seed, num_words):
    """Generate seeded random text with sentence and paragraph breaks."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(num_words)
    ).strip()


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) pairs."""
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(num_partitions)


def with_conflicting_columns(docs_df, *names):
    """Add columns whose names collide with those an operator uses."""
    return docs_df.withColumns(
        {name: docs_df["doc_id"].cast("string") for name in names}
    )


def load_reference_tokenizer(filename):
    """Load a vocabulary file with the ``tokenizers`` library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def get_reference_ids(tokenizer, text):
    """Return the reference tokenizer's token IDs for the full text."""
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def find_duplicate_bytes(rows, min_length):
    """Return a byte mask per (doc_id, text) row marking substrings shared with a lower doc_id."""
    ranked = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for rank, data in sorted(ranked):
        for start in range(len(data) - min_length + 1):
            first_seen.setdefault(data[start : start + min_length], rank)
    masks = []
    for rank, data in ranked:
        masks.append(mask := bytearray(len(data)))
        for start in range(len(data) - min_length + 1):
            if first_seen[data[start : start + min_length]] < rank:
                mask[start : start + min_length] = b"\x01" * min_length
    return masks


def get_shingles(text, size):
    """Return the set of word shingles (n-grams) in a text."""
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def find_connected_components(rows, shingle_size, threshold_percent):
    """Map each doc_id to the lowest ID in its component, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, left in shingle_sets.items():
        for right_id, right in shingle_sets.items():
            overlap = len(left & right) if left_id < right_id else 0
            if overlap and 100 * overlap >= threshold_percent * (
                len(left) + len(right) - overlap
            ):
                low, high = sorted((components[left_id], components[right_id]))
                components = {
                    key: low if value == high else value
                    for key, value in components.items()
                }
    return components


def compute_quality_statistics(text):
    """Compute the base statistics used by the quality rules."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def extract_article_text(page):
    """Extract the text blocks from a simple page with a single ``<article>`` element."""
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
        "<b>", ""
    )
    blocks = (
        " ".join(html.unescape(block).split()) for block in re.split("<[^>]*>", article)
    )
    return "\n".join(filter(None, blocks))


def assert_valid_packing(pieces, capacity):
    """Assert that sequences are contiguous from offset 0 and within capacity; return their count."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)
