import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyforge.llm.arrays import Ragged, lengths_to_offsets
from tallyforge.llm.sentence_pieces import SentencePieceModel, SentencePieceTokenizer
from tallyforge.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import inject_task_failures

MODEL_FILE = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *"  \n\t\r▁.=-aelnrst01é日🙂\x00\ufffd",
    " " * 7,
    "the",
    "ing",
    "====",
]


@pytest.fixture(scope="module")
def model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(model_bytes):
    return SentencePieceProcessor(model_proto=model_bytes)


@pytest.fixture(scope="module")
def model(model_bytes):
    return SentencePieceModel(model_bytes)


def assert_same_ids(model, reference_tokenizer, texts):
    actual = [ids.tolist() for ids in model.encode(pa.array(texts, pa.string())).rows()]
    assert actual == [
        reference_tokenizer.encode(text, add_bos=True, add_eos=True) for text in texts
    ]


@settings(max_examples=400)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()))
def test_encode_matches_reference(model, library, texts):
    assert_same_ids(model, library, texts)


def test_encode_matches_reference_for_tied_merges_and_full_vocabulary(model, library):
    runs = [
        char * count + suffix
        for char in " =-*a"
        for count in range(70)
        for suffix in ("", "the")
    ]
    pieces = [library.id_to_piece(token_id) for token_id in range(len(library))]
    assert_same_ids(
        model, library, [*runs, *pieces, *map(str.__add__, pieces, pieces[::-1])]
    )


@settings(max_examples=400)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)))
)
def test_decode_matches_reference_for_arbitrary_ids(model, library, rows):
    ids = Ragged(
        np.array(sum(rows, []), "<u4"), lengths_to_offsets(list(map(len, rows)))
    )
    assert model.decode(ids).to_pylist() == [library.decode(row) for row in rows]


def test_column_round_trip_handles_edge_case_long_and_duplicate_texts(spark, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]),
        (None, "same"),
        (None, "same"),
    ]
    tokenizer = SentencePieceTokenizer(spark, get_tokenizer_path(MODEL_FILE))
    docs_df = inject_task_failures(
        with_conflicting_columns(documents(spark, rows), "ids")
    )
    encoded_df = docs_df.withColumn("ids", tokenizer.encode("text"))
    actual = encoded_df.select("doc_id", "ids", tokenizer.decode("ids")).collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected[doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids)] += 1
    assert (
        Counter((doc_id, bytes(ids), text) for doc_id, ids, text in actual) == expected
    )
    assert (
        documents(spark, [])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .collect()
        == []
    )
