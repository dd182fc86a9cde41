import random

import numpy as np
import pyarrow as pa
import pytest

from tallyforge.llm.components import connected_components
from tallyforge.llm.near_dedup import (
    drop_near_duplicates,
    build_lsh_keys,
    find_near_duplicates,
)
from tallyforge.llm.shingles import MinHashSimilarity, build_shingle_sets
from tallyforge.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    generate_prose,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import inject_task_failures, collect_rows

TRIGRAM_SIMILARITY = MinHashSimilarity(shingle_words=3, percent=85)


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def assert_matches_reference(docs_df, rows, **options):
    actual = collect_rows(find_near_duplicates(docs_df, TRIGRAM_SIMILARITY, **options))
    assert {
        row["doc_id"]: row["component_id"] for row in actual
    } == find_connected_components(rows, 3, 85)
    shingle_counts = {doc_id: len(get_shingles(text, 3)) for doc_id, text in rows}
    assert {row["doc_id"]: row["n_shingles"] for row in actual} == shingle_counts
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in actual)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_hashed_shingle_overlap_matches_reference(size):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b",
        "a\x0bB",
        "a b c",
        "É b c",
        "é b c d",
    ]
    hashed_sets = [
        set(hashes.tolist()) for hashes in build_shingle_sets(pa.array(texts), size)
    ]
    reference_sets = [get_shingles(text, size) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


def test_signatures_within_hamming_radius_share_lsh_key(spark):
    rng = np.random.default_rng(0)
    num_chunks = TRIGRAM_SIMILARITY.chunks
    base = rng.integers(0, 256, (num_chunks, 8), np.uint8)
    signatures = [base]
    for closest_chunk in [*range(num_chunks), None]:
        # Worst case: one mismatch in closest_chunk and two in every other chunk.
        signatures.append(mutated := base.copy())
        for chunk in range(num_chunks):
            mutated[
                chunk, rng.choice(8, 1 if chunk == closest_chunk else 2, replace=False)
            ] ^= 0x81
    assert (signatures[1] != base).sum() == TRIGRAM_SIMILARITY.radius
    rows = [
        (node, signature.view("<i8").ravel().tolist())
        for node, signature in enumerate(signatures)
    ]
    keys = collect_rows(
        build_lsh_keys(
            create_small_dataframe(spark, rows, "node bigint, signature array<bigint>")
        )
    )
    base_keys = {row["key"] for row in keys if row["node"] == 0}
    assert {row["node"] for row in keys if row["key"] in base_keys} == set(
        range(num_chunks + 1)
    )


@pytest.mark.parametrize("tile_rows", [8, 1024])
def test_dense_clusters_and_chains_match_all_pairs_reference(spark, tile_rows):
    base_text = generate_prose(1, 120)
    chain = [generate_prose(2, 100)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    outliers = [apply_random_edits(base_text, seed, 5) for seed in range(100, 125)]
    texts = [
        *chain,
        *[base_text] * 40,
        *(apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(50)),
        *outliers,
        *(apply_random_edits(text, seed, 3) for seed, text in enumerate(outliers)),
        *(generate_prose(seed, 60) for seed in range(10, 30)),
    ]
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    assert_matches_reference(documents(spark, rows), rows, tile_rows=tile_rows)


def test_handles_threshold_boundary_edge_cases_and_task_failures(spark):
    def make_numbered_text(prefix, num_shingles):
        return " ".join(f"{prefix}{number}" for number in range(num_shingles + 2))

    long_text = generate_prose(1, 60_000)
    at_threshold = make_numbered_text("a", 100), make_numbered_text("A", 85)
    below_threshold = make_numbered_text("b", 100), make_numbered_text("b", 84)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                *at_threshold,
                *below_threshold,
                long_text,
                long_text[9000:],
                long_text[:9000],
            ]
        )
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), "node", "digest", "kept", "text_hash"
    )
    assert_matches_reference(inject_task_failures(docs_df), rows)


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    text_a, text_b, text_c = (generate_prose(seed, 80) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (None, text_b),
        (None, text_c),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "key", "row", "kept")
    docs_df = docs_df.selectExpr("*", "map('unorderable', 1) AS notes")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, text_c), (1, text_a), (2, text_b), (3, None), (4, "")]
    assert [
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df, "doc_id")
    ] == expected


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(60)] + [
        (500, leaf) for leaf in range(100, 300)
    ]
    actual = collect_rows(
        connected_components(
            create_small_dataframe(spark, edges, "node bigint, other bigint")
        )
    )
    assert len(actual) == 61 + 201
    assert len({(row["node"] < 100, row["component"]) for row in actual}) == 2
    assert len({row["component"] for row in actual}) == 2
