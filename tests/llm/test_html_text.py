import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyforge.llm.html_text import (
    find_dense_ranges,
    extract_page_text,
    extract_main_text,
)
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tests.support import inject_task_failures, collect_rows

# All pages in this module are synthetic.
FIRST, SECOND = (" ".join(generate_prose(seed, 70).split()) for seed in (1, 2))
LINKS = "".join(
    f'<li><a href="/{number}">Section {number}</a></li>' for number in range(5)
)


def test_dense_ranges_extend_from_start_of_density_rise_to_drop():
    weights = [9, 0, 0, 0, 4, 200, 0, 0, 150, 3, 0, 0, 0, 20, 0, 0, 0, 200]
    assert list(find_dense_ranges(weights, 3, 80, 0.3)) == [range(4, 10), range(17, 18)]
    assert list(find_dense_ranges([0, 5, 0, 0, 0, 5], 3, 80, 0.3)) == [
        range(1, 2),
        range(5, 6),
    ]
    assert list(find_dense_ranges([0, 0], 3, 80, 0.3)) == []


def test_text_density_finds_article_without_semantic_tags():
    page = f"""<div>The Daily Example</div><div><ul>{LINKS}</ul></div>
        <div><div><h1>Title</h1></div><div><div>{FIRST}</div></div><p>Short.<p>{SECOND}<p>End.</div>
        <div><ul>{LINKS}</ul></div><div>All rights reserved by nobody in particular.</div>"""
    assert extract_page_text(page) == f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."


def test_removes_boilerplate_regardless_of_length():
    page = f"""<html><head><title>Tab</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <body class="comments"><header>{SECOND}</header><div id="cookie-notice">{SECOND}</div>
        <div class="has-sidebar"><article><header><h1>Title</h1></header><p>One <b>short</b> line.
        <div class="ad top">{SECOND}</div><form><label>{SECOND}</label></form><p hidden>No
        <p><a href="x>y">Two</a><footer>Filed under</footer></article><aside>{SECOND}</aside></div>
        <section id="comments"><article><p>{FIRST}</article></section><!-- <p>{FIRST}</p> -->"""
    assert extract_page_text(page) == "Title\nOne short line.\nTwo"


@pytest.mark.parametrize(
    "page",
    [
        f"<form><nav>{LINKS}</nav><label>{SECOND}</label><div><p>{FIRST}</div></form>",
        f"<p>Skip</p><form><article><p>{FIRST}<form><p>{SECOND}</form></article></form>",
        f'<div class="content-sidebar"><article>{FIRST}</article><div>{SECOND}</div></div>',
        f'<article class="post tag-social category-ads">{FIRST}</article>',
        f'<div><p>{FIRST}</div><div><article><a href="/next">Another story</a></article></div>',
    ],
    ids=[
        "page in a form",
        "article in a form",
        "named frame",
        "topic classes",
        "teaser",
    ],
)
def test_extracts_article_despite_misleading_markup(page):
    assert extract_page_text(page) == FIRST


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<p>{FIRST}</p><form><p>{SECOND}</p></form>", FIRST),
        (
            f'<p>{FIRST}</p><div class="sidebar"><article>{SECOND}</article></div>',
            FIRST,
        ),
        (f"<article></article><form><p>{SECOND}</p></form>", ""),
        (
            f'<div class="sidebar">{FIRST}</div><div id="comments"><article>{SECOND}</article>',
            "",
        ),
        ("<form><p>Please sign in.</p></form>", ""),
    ],
    ids=[
        "beside a form",
        "beside a sidebar",
        "empty article",
        "only furniture",
        "short form",
    ],
)
def test_real_forms_and_sidebars_are_not_treated_as_layout_wrappers(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a \n\t b&nbsp;&amp;&#233;&#x1F642; &lt;p&gt; </p>", "a b &é🙂 <p>"),
        ("<P>un<I>broken</I><BR>next<br/>last", "unbroken\nnext\nlast"),
        ("no markup, and 1 < 2", "no markup, and 1 < 2"),
        ("</div></p><p>stray ends<script>never closed", "stray ends"),
        ("<form><main><p>wrapped</p></main></form>", "wrapped"),
        ("<nav><a href=/>only a menu</a></nav>", ""),
    ],
)
def test_strips_markup_and_decodes_entities(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"'!-& \nx", "p", "div", "a", "article", "nav", "script"]
        )
    )
)
def test_malformed_markup_produces_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "part", ["<", '<a b="', "<!--", "<div>", "</div>", "<a b=c ", "<b><p>"]
)
def test_repeated_malformed_markup_parses_in_linear_time(part):
    assert extract_page_text(f"<p>{FIRST}</p>" + part * 100_000).startswith(FIRST)


def test_extract_main_text_handles_null_empty_long_and_duplicate_pages(spark):
    pages = [None, "", f"<p>{FIRST}</p>" * 6000, "<p>same", "<p>same"]
    docs_df = inject_task_failures(
        with_conflicting_columns(documents(spark, enumerate(pages)), "html", "main")
    )
    actual = collect_rows(
        docs_df.withColumn("main", extract_main_text("text")), "doc_id"
    )
    assert [row["main"] for row in actual] == [
        "",
        "",
        "\n".join([FIRST] * 6000),
        "same",
        "same",
    ]
    assert documents(spark, []).select(extract_main_text("text")).collect() == []
