"""Tests for merges that avoid shuffling or copying entire deliveries, using synthetic rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyforge.operators import sizing, versions
from tallyforge.sources.deliveries import split_into_deliveries
from tallyforge.sources.stored import StoredTable


@pytest.fixture(scope="module")
def archive(spark):
    values_sql = """
        (1, 'a', 1), (1, 'b', 1), (1, 'b', 2), (1, 'c', 5), (1, 'c', 5), (1, 'd', 1), (1, NULL, 1),
        (2, 'a', 2), (2, 'b', 2), (2, 'c', 4), (2, 'e', 1), (2, NULL, 1), (2, NULL, 1)"""
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(upload, key, version)")


def build_merged_table(archive, table_dir):
    stored_table = StoredTable(archive.sparkSession, str(table_dir))
    table = versions.UpsertTable(stored_table, ["key"], ["version"], ["upload"])
    for delivery in split_into_deliveries(archive, col("upload"), staged=False):
        table.merge(delivery)
    return table


def test_prefiltered_merge_compares_only_conflicting_keys_and_matches_full_merge(
    archive, tmp_path, monkeypatch
):
    baseline = build_merged_table(archive, tmp_path / "whole")
    conflicting_keys = []
    resolve_conflicts = versions.UpsertTable._contest

    def record_conflicts(table, incoming_df, existing_df):
        conflicting_keys.append({row.key for row in incoming_df.collect()})
        return resolve_conflicts(table, incoming_df, existing_df)

    monkeypatch.setattr(versions, "_SIFTED_FROM_ROWS", 0)
    monkeypatch.setattr(versions.UpsertTable, "_contest", record_conflicts)
    prefiltered = build_merged_table(archive, tmp_path / "sifted")
    assert conflicting_keys == [{"b", "c"}, {"a", "b", "c"}]
    assert Counter(prefiltered.stored.read().collect()) == Counter(
        baseline.stored.read().collect()
    )


def test_current_rows_are_copied_only_when_superseded_rows_exceed_broadcast_threshold(
    archive, tmp_path, monkeypatch
):
    table = build_merged_table(archive, tmp_path)
    for threshold, reads_in_place in ((1 << 20, True), (0, False)):
        monkeypatch.setattr(sizing, "BROADCAST_BYTES", threshold)
        current_df = table.read_repeatedly(col("key") < "d")
        assert sorted(current_df.collect()) == [(1, "b", 2), (1, "c", 5), (2, "a", 2)]
        assert (
            all(str(tmp_path) in path for path in current_df.inputFiles())
            == reads_in_place
        )


def test_unstaged_deliveries_match_staged_deliveries(archive):
    def collect_deliveries(df, staged):
        deliveries = split_into_deliveries(df, col("upload"), staged)
        return [
            (name, Counter(delivery_df.collect())) for name, delivery_df in deliveries
        ]

    for df in (archive, archive.limit(0)):
        assert collect_deliveries(df, staged=False) == collect_deliveries(
            df, staged=True
        )
