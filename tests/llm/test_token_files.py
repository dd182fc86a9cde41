import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import tokenizing
from tallyforge.llm.packed_blocks import BLOCK_SIZE, PackedValues, encode_pfor
from tallyforge.llm.token_files import TokenShard, read_token_files, write_token_files
from tallyforge.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_ids,
    load_reference_tokenizer,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import inject_task_failures, collect_rows

WORD_BPE_FILE = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"  \n\n\t\r.,'asAΣ1<é\u0301\u00a0\u2003\u3000\u0085\x1c日",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[WORD_BPE_FILE, "byte_bpe_50k.json"])
def encoders(request):
    reference = load_reference_tokenizer(request.param)
    return reference, TextEncoder(reference.to_str())


def assert_same_ids(reference, encoder, texts):
    actual = [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string())).rows()
    ]
    assert actual == [get_reference_ids(reference, text) for text in texts]


@settings(max_examples=400)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()))
def test_fragment_encoding_matches_reference_tokenizer(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 900)
    for seed in range(3):
        assert_same_ids(*encoders, [generate_prose(seed, 500)])


def test_context_dependent_tokenizer_encodes_unsplit_text():
    reference = load_reference_tokenizer("byte_bpe_50k.json")
    config = json.loads(reference.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config = json.dumps(config)
    assert_same_ids(
        reference.from_str(config), TextEncoder(config), ["One, two.\nThree"]
    )


@given(
    st.integers(0, 1500),
    st.integers(0, 32),
    st.sampled_from([1, 50, 90, 100]),
    st.data(),
)
def test_pfor_round_trips_any_slice(count, bits, percentile, data):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(0, 2**bits, count) >> rng.integers(0, 3, count) * 5
    ).astype(np.uint32)
    packed = PackedValues(encode_pfor(values, percentile))
    start, stop = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    assert packed.read(0, count).tolist() == values.tolist()
    assert packed.read(start, stop).tolist() == values[start:stop].tolist()


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = 70_000 + np.arange(2 * BLOCK_SIZE, dtype=np.uint32) % 8
    values[BLOCK_SIZE + 5] = 2**32 - 1
    packed = PackedValues(encode_pfor(values))
    assert packed.index.tolist() == [(0, 0, 70_000), (3, 0, 70_000), (6, 1, 0)]
    assert packed.read(BLOCK_SIZE + 4, BLOCK_SIZE + 7).tolist() == [
        70_004,
        2**32 - 1,
        70_006,
    ]
    with pytest.raises(IndexError):
        packed.read(0, 2 * BLOCK_SIZE + 1)


def test_writes_all_rows_in_order_after_task_retries_and_overwrite(spark, tmp_path):
    long_docs = [
        (doc_id, generate_prose(doc_id, 220_000)) for doc_id in (100, 100, 100)
    ]
    rows = [
        (-5, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a"),
        (50, "b"),
        *long_docs,
        (None, "last"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows[::-1]), "id", "start", "file"
    )
    output_dir = tmp_path / "token files"
    write_token_files(
        docs_df.filter("doc_id < 3"),
        str(output_dir),
        get_tokenizer_path(WORD_BPE_FILE),
        2,
    )
    manifest_df = write_token_files(
        inject_task_failures(docs_df),
        str(output_dir),
        get_tokenizer_path(WORD_BPE_FILE),
        end_id=2,
        shard_tokens=100,
    )

    reference = load_reference_tokenizer(WORD_BPE_FILE)
    start = 0
    stored_rows = collect_rows(read_token_files(spark, str(output_dir)), "start")
    for (doc_id, text), row in zip(rows, stored_rows, strict=True):
        ids = np.array([*get_reference_ids(reference, text), 2], "<u4")
        assert row == {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids": ids.tobytes(),
        }
        start += len(ids)
    shard = TokenShard(
        (output_dir / collect_rows(manifest_df, "start")[0]["file"]).read_bytes()
    )
    assert shard.document(0).tolist() == [*get_reference_ids(reference, "first"), 2]


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(WORD_BPE_FILE), end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
