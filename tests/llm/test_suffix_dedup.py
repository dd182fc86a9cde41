import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyforge.llm import suffixes
from tallyforge.llm.arrays import Ragged
from tallyforge.llm.suffix_dedup import (
    remove_duplicate_bytes,
    remove_duplicate_text,
    mark_duplicate_spans,
)
from tallyforge.llm.suffixes import SuffixEncoder, multikey_quicksort
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    find_duplicate_bytes,
    with_conflicting_columns,
)
from tests.support import inject_task_failures, collect_rows


def assert_matches_reference(docs_df, rows, min_length=50, **options):
    marked_df = mark_duplicate_spans(docs_df, min_length, **options)
    deduplicated_col = remove_duplicate_bytes(col("text"), col("repeats"))
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.repeats)), bytes(row.kept))
        for row in marked_df.withColumn("kept", deduplicated_col).collect()
    )
    expected = Counter()
    for (doc_id, text), mask in zip(rows, find_duplicate_bytes(rows, min_length)):
        spans = tuple(match.span() for match in re.finditer(b"\x01+", mask))
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip((text or "").encode(), mask)
            if not is_duplicate
        )
        expected[doc_id, text, spans, remaining_bytes] += 1
    assert actual == expected


def mark_duplicates_in_single_bucket(texts, min_length):
    encoder = SuffixEncoder(min_length)
    text_bytes = Ragged.from_binary(pa.array(texts))
    doc_ids = np.arange(len(texts))
    records = np.concatenate(list(encoder.of_texts(text_bytes, doc_ids, 0 * doc_ids)))
    spans = encoder.spans(encoder.repeats(records))
    masks = [bytearray(len(text.encode())) for text in texts]
    for doc_id, start, stop in zip(spans["document"], spans["start"], spans["stop"]):
        masks[doc_id][start:stop] = b"\x01" * (stop - start)
    return masks


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**63, 2**64 - 1])] * 3), max_size=200
    )
)
def test_multikey_quicksort_sorts_rows(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[index] for index in order] == sorted(rows)


@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=90), min_size=1), st.integers(1, 24)
)
def test_sampled_suffixes_find_all_duplicate_spans(texts, min_length):
    assert mark_duplicates_in_single_bucket(texts, min_length) == find_duplicate_bytes(
        list(enumerate(texts)), min_length
    )


@pytest.mark.parametrize("length", [12, 50, 200])
def test_chunking_long_texts_preserves_all_windows(monkeypatch, length):
    monkeypatch.setattr(suffixes, "_STRETCH_BYTES", 1000)
    monkeypatch.setattr(suffixes, "_EXPANDED_AT_ONCE", 3)
    passage = generate_prose(1, 900)
    texts = [
        passage,
        generate_prose(2, 33) + passage[7:3000] + "é" + passage[3001:],
        "x" * 2500,
        "x" * 700,
    ]
    assert mark_duplicates_in_single_bucket(texts, length) == find_duplicate_bytes(
        list(enumerate(texts)), length
    )


def test_periodic_text_produces_few_suffix_records():
    texts = Ragged.from_binary(pa.array(["-" * 500_000, "ha " * 100_000]))
    doc_ids = np.arange(2)
    assert sum(map(len, SuffixEncoder(50).of_texts(texts, doc_ids, 0 * doc_ids))) < 10


def test_detects_common_passages_across_bucket_boundaries(spark):
    rng = random.Random(0)
    line = generate_prose(1, 7)[:40]
    passage = generate_prose(2, 30)
    texts = [
        *(
            f"{rng.getrandbits(14):014b}{line}{rng.getrandbits(14):014b}"
            for _ in range(150)
        ),
        *(
            generate_prose(seed, 5) + passage + generate_prose(-seed, 5)
            for seed in range(10, 110)
        ),
        *[generate_prose(3, 40)] * 120,
        *(generate_prose(seed, 40) for seed in range(200, 230)),
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    assert_matches_reference(documents(spark, rows, 7), rows, bucket_bytes=600)


def test_handles_edge_cases_and_task_failures(spark):
    shared_text = generate_prose(1, 30)
    other_text = generate_prose(2, 30)
    long_text = generate_prose(3, 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[
            (50, shared_text),
            (50, shared_text),
            (50, other_text),
            (51, other_text),
            (51, generate_prose(4, 30)),
        ],
        *[
            (None, shared_text),
            (None, generate_prose(5, 30)),
            (None, generate_prose(5, 30)),
        ],
        *[(-(2**63), long_text), (2**62, long_text[100_000:] + "fresh")],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "repeats", "document", "variant", "start"
    )
    assert_matches_reference(inject_task_failures(docs_df), rows, sweeps=2)


def test_deduplication_requires_min_length_and_removes_whole_characters(spark):
    shared_text = "0123456789" * 5
    rows = [
        (1, f"é{shared_text}é"),
        (2, f"<©{shared_text}è>"),
        (3, f"<{shared_text[:49]}>"),
        (4, None),
    ]
    marked_df = mark_duplicate_spans(documents(spark, rows))
    deduplicated_df = marked_df.select(
        "doc_id", remove_duplicate_text(col("text"), col("repeats")).alias("text")
    )
    assert [row["text"] for row in collect_rows(deduplicated_df, "doc_id")] == [
        rows[0][1],
        "<>",
        rows[2][1],
        None,
    ]


def test_empty_input(spark):
    assert mark_duplicate_spans(documents(spark, [])).collect() == []
