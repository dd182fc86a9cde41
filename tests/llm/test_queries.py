import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tallyforge.llm import queries
from tests.llm import corpus
from tests.support import pairwise_auc, collect_rows


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def rows(small_dir):
    return sorted((row["doc_id"], row["text"]) for row in table(small_dir, "documents"))


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_scores(spark, data_dir, query, label, folds, fold, threshold):
    scored_by_id = {row["doc_id"]: row for row in collect_rows(query(spark, data_dir))}
    for doc_id, row in scored_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert row["predicted"] == (row["score"] >= threshold)
    labelled_rows = [
        (scored_by_id[row["doc_id"]], row[label]) for row in table(data_dir, "labels")
    ]
    held_out, true_labels = zip(
        *((row, true_label) for row, true_label in labelled_rows if row["held_out"])
    )
    assert (
        np.mean([row["predicted"] for row in held_out] == np.array(true_labels)) > 0.9
    )
    assert pairwise_auc([row["score"] for row in held_out], true_labels) > 0.7


def test_quality_statistics(spark, small_dir, rows):
    actual = collect_rows(queries.quality_verdicts(spark, small_dir), "doc_id")
    for (_, text), row in zip(rows, actual, strict=True):
        assert corpus.compute_quality_statistics(text).items() <= row.items()
        assert row["kept"] == (not row["base_failed"] and not row["broken_rules"])


def test_repeated_passages(spark, small_dir, rows):
    actual = collect_rows(queries.repeated_passages(spark, small_dir), "doc_id")
    for (doc_id, text), mask, row in zip(
        rows, corpus.find_duplicate_bytes(rows, 50), actual, strict=True
    ):
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(text.encode(), mask) if not is_duplicate
        )
        num_spans = len(re.findall(b"\x01+", mask))
        assert tuple(row.values()) == (
            doc_id,
            len(mask),
            sum(mask),
            num_spans,
            sha256(remaining_bytes),
        )


def test_near_duplicate_groups(spark, small_dir, rows):
    actual = collect_rows(queries.near_duplicate_groups(spark, small_dir))
    expected = corpus.find_connected_components(rows, 3, 85)
    assert {row["doc_id"]: row["component_id"] for row in actual} == expected


def test_page_texts_match_article_content(spark, small_dir):
    pages = {page["page_id"]: page["html"] for page in table(small_dir, "pages")}
    actual = collect_rows(queries.page_texts(spark, small_dir))
    assert len(actual) == len(pages)
    for row in actual:
        assert row["text"] == corpus.extract_article_text(pages[row["page_id"]])
        assert row["n_chars"] == len(row["text"])


def test_stored_token_ids(spark, small_dir, rows):
    tokenizer = corpus.load_reference_tokenizer("word_bpe_49k.json")
    offset = 0
    actual = collect_rows(queries.stored_token_ids(spark, small_dir), "doc_id")
    for (doc_id, text), row in zip(rows, actual, strict=True):
        ids = [*corpus.get_reference_ids(tokenizer, text), 2]
        assert tuple(row.values()) == (
            doc_id,
            offset,
            len(ids),
            zlib.crc32(pack_token_ids(ids)),
        )
        offset += len(ids)


def test_sentence_piece_round_trip(spark, small_dir, rows):
    tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    actual = collect_rows(queries.sentence_piece_round_trip(spark, small_dir), "doc_id")
    for (doc_id, text), row in zip(rows, actual, strict=True):
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        digests = sha256(pack_token_ids(ids)), sha256(tokenizer.decode(ids).encode())
        assert tuple(row.values()) == (doc_id, len(ids), *digests)


def test_packed_pieces(spark, small_dir, rows):
    tokenizer = corpus.load_reference_tokenizer("byte_bpe_50k.json")
    num_tokens = sum(
        len(corpus.get_reference_ids(tokenizer, text)) + 1 for _, text in rows
    )
    pieces = collect_rows(queries.packed_pieces(spark, small_dir))
    assert sum(piece["length"] for piece in pieces) == num_tokens
    assert corpus.assert_valid_packing(pieces, 2048) <= num_tokens // 2048 + 2
