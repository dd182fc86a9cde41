"""Splits, shuffles and batches are exact, complete and independent of input partitioning."""

import collections

import pytest
from pyspark.sql.functions import col, desc

from tallyforge.operators import sampling
from tests.support import collect_rows, collect_values


def get_validation_ids(df, fraction, seed):
    split = sampling.exact_split(df, "id", fraction, seed).split
    return set(collect_values(df.filter(split == "validation"), "id"))


@pytest.mark.parametrize(
    ("rows", "share", "chosen"), [(0, 0.2, 0), (1, 0.2, 1), (30, 0.1, 3)]
)
def test_exact_split_rounds_up_without_float_error(spark, rows, share, chosen):
    assert len(get_validation_ids(spark.range(rows), share, 2)) == chosen


def test_exact_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1001)
    ids = get_validation_ids(df, 0.2, 52)
    other_seed_ids = get_validation_ids(df, 0.2, 53)
    assert ids == get_validation_ids(df.orderBy(desc("id")).repartition(7), 0.2, 52)
    assert len(ids) == len(other_seed_ids) == 201
    assert len(ids & other_seed_ids) < 70


def test_histogram_refinement_selects_lowest_sampling_keys(spark):
    df = spark.range(30_000)
    sampled_df = df.filter(
        sampling.ExactSampler(df, "id", 3).wins(12_345, sortable_rows=1)
    )
    expected_df = df.orderBy(sampling.lot("id", 3)).limit(12_345)
    assert set(collect_values(sampled_df, "id")) == set(
        collect_values(expected_df, "id")
    )


def test_random_splits_approximate_fraction_and_are_independent(spark):
    first_ids, second_ids = (
        set(collect_values(split_df.filter("split = 'test'"), "id"))
        for split_df in (
            sampling.random_split(spark.range(10_000), "id", 0.2, s) for s in (1, 2)
        )
    )
    assert abs(len(first_ids) - 2000) < 200
    assert abs(len(first_ids & second_ids) - 400) < 100


def test_each_epoch_is_a_new_permutation(spark):
    rows = collect_rows(
        sampling.epoch_shuffle(spark.range(50), "id", 3, 7), "epoch", "place"
    )
    orders = [
        tuple(row["id"] for row in rows[start : start + 50]) for start in (0, 50, 100)
    ]
    assert [row["place"] for row in rows] == list(range(50)) * 3
    assert all(sorted(order) == list(range(50)) for order in orders)
    assert len(set(orders)) == 3


@pytest.mark.parametrize(
    ("rows", "passes"), [(0, []), (40, [40, 40, 20]), (500, [100])]
)
def test_repeat_and_shuffle_continues_across_passes(spark, rows, passes):
    shuffled = collect_rows(
        sampling.repeat_and_shuffle(spark.range(rows), "id", 100, 7), "place"
    )
    ids_by_pass = collections.defaultdict(set)
    for row in shuffled:
        ids_by_pass[row["pass_no"]].add(row["id"])
    assert [row["place"] for row in shuffled] == list(range(sum(passes)))
    assert [len(ids) for ids in ids_by_pass.values()] == passes


@pytest.mark.parametrize(("steps", "kept"), [(None, 3), (2, 2)])
def test_final_partial_batch_is_kept_or_dropped(spark, steps, kept):
    indexed_df = spark.range(7).withColumn("place", 6 - col("id"))
    batched_df = sampling.assign_batches(indexed_df, 3, steps)
    packed_df = sampling.pack_batches(batched_df, ["batch_id"], ids="id")
    assert [row["ids"] for row in collect_rows(packed_df, "batch_id")] == [
        [6, 5, 4],
        [3, 2, 1],
        [0],
    ][:kept]
