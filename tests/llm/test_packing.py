import math
import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyforge.llm.packing import assemble_sequences, pack_documents
from tallyforge.llm.packing_plan import (
    pack_best_fit_decreasing,
    plan_sequences,
    round_up_lengths,
)
from tallyforge.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_valid_packing,
    documents,
    get_reference_ids,
    load_reference_tokenizer,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import inject_task_failures, collect_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"


def count_sequences(plan):
    return sum(batch.count for batch in plan)


def test_round_up_lengths_builds_equal_sized_groups():
    groups = round_up_lengths({90: 1, 80: 3, 70: 1, 60: 4}, groups=3)
    expected = {90: [(90, 1), (80, 2)], 80: [(80, 1), (70, 1), (60, 1)], 60: [(60, 3)]}
    assert {size: list(members) for size, members in groups.items()} == expected


@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 9) | st.integers(1, 10**12)),
    st.sampled_from([0.1, 0.25, 0.5]),
    st.integers(1, 20),
)
def test_plan_assigns_each_piece_once_within_capacity(counts, large_share, num_groups):
    assigned_counts = Counter()
    for batch in plan_sequences(counts, 100, large_share, num_groups):
        assert (
            0
            <= batch.free
            == 100 - sum(length * copies for length, copies in batch.contents)
        )
        for length, copies in batch.contents:
            assigned_counts[length] += copies * batch.count
    assert assigned_counts == counts


@given(st.lists(st.integers(1, 30), max_size=80))
def test_batched_best_fit_matches_per_piece_reference(lengths):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or 30) - length)
    plan = pack_best_fit_decreasing([], Counter(lengths), 30)
    assert [batch.free for batch in plan for _ in range(batch.count)] == sorted(
        free_capacities
    )


def test_configuration_plan_is_optimal_where_best_fit_is_not():
    counts = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_sequences(pack_best_fit_decreasing([], counts, 1000)) == 1100
    assert (
        count_sequences(plan_sequences(counts, 1000, large_share=0.2, groups=5)) == 900
    )


def test_packs_and_assembles_edge_case_long_and_duplicate_rows(spark):
    tokenizer = load_reference_tokenizer(BYTE_BPE_FILE)
    capacity = 256
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 255,
        " a" * 256,
        generate_prose(0, 30_000),
        *["copy " * 99] * 90,
    ]
    rows = [
        *enumerate(texts + [generate_prose(n, 1 + n % 70) for n in range(200)]),
        (None, "x"),
        (4, "a"),
    ]
    docs_df = inject_task_failures(
        with_conflicting_columns(
            documents(spark, rows), "length", "rank", "offset", "id"
        )
    )
    packed_df = pack_documents(docs_df, get_tokenizer_path(BYTE_BPE_FILE), 0, capacity)
    pieces = collect_rows(packed_df, "sequence_id", "offset")

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*get_reference_ids(tokenizer, text), 0], "<u4")
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            data = ids[start:stop].tobytes()
            expected[
                doc_id, piece_index, start, stop - start, zlib.crc32(data), data
            ] += 1
    assert Counter(tuple(piece.values())[:6] for piece in pieces) == expected
    min_sequences = math.ceil(sum(piece["length"] for piece in pieces) / capacity)
    assert assert_valid_packing(pieces, capacity) <= 1.02 * min_sequences
    sequences = collect_rows(assemble_sequences(packed_df), "sequence_id")
    assert b"".join(row["ids"] for row in sequences) == b"".join(
        row["ids"] for row in pieces
    )


def test_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path(BYTE_BPE_FILE), 0
        ).collect()
        == []
    )
