"""Tests for tensor storage, checkpoint directories and stored tables, using synthetic rows."""

import csv
import itertools
import random
import types

import numpy as np
import pytest
from tallyforge.operators.sampling import random_split
from tallyforge.operators.versions import UpsertTable, append_new_records
from tallyforge.sources import stored
from tallyforge.sources.deliveries import Delivery
from tallyforge.sources.scratch import get_checkpoint_folder, create_small_dataframe
from tallyforge.sources.stored import StoredTable
from tallyforge.sources.tensors import load_tensors, store_tensors
from tests.support import make_receipt, create_input_df, collect_values


def test_tensors_are_validated_on_load(spark, tmp_path):
    kernel = np.arange(6.0).reshape(2, 3)
    table = store_tensors(
        spark, {"k": kernel, "bad": np.array([np.inf])}, str(tmp_path / "t")
    )
    assert np.array_equal(load_tensors(table, {"k": (2, 3)})["k"], kernel)
    for shapes in ({"k": (3, 2)}, {"absent": (1,)}, {"bad": (1,)}):
        with pytest.raises(ValueError, match="tensor"):
            load_tensors(table, shapes)


def test_cluster_requires_checkpoint_dir():
    context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = types.SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_checkpoint_folder(session) == "hdfs:///shared"


def test_crash_before_commit_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    StoredTable(spark, str(tmp_path)).append("first", spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored, "publish_bytes", fail_commit)
        StoredTable(spark, str(tmp_path)).append("second", spark.range(2, 4))
    table = StoredTable(spark, str(tmp_path))
    assert sorted(collect_values(table.read(), "id")) == [0, 1]
    table.append("first", spark.range(2))
    table.append("second", spark.range(2, 4))
    assert sorted(collect_values(table.read(), "id")) == [0, 1, 2, 3]


def test_reopened_table_reads_latest_commit(spark, tmp_path):
    for version in range(6):
        StoredTable(spark, str(tmp_path)).replace(
            str(version), spark.range(version, version + 1)
        )
        assert collect_values(StoredTable(spark, str(tmp_path)).read(), "id") == [
            version
        ]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    writer = StoredTable(spark, str(tmp_path))
    stale_writer = StoredTable(spark, str(tmp_path))
    writer.append("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append("b", spark.range(1))


@pytest.mark.parametrize("order", ["abc", "cba", "babc"])
def test_upserts_are_order_independent_and_survive_compaction(spark, tmp_path, order):
    batches = {
        "a": [("x", 1, 10), ("x", 1, 10), ("y", 5, 50)],
        "b": [("x", 3, None), ("y", 4, 40), ("z", 1, 7)],
        "c": [("x", 2, 20), ("z", 1, 7), ("y", 6, 60)],
    }
    table = UpsertTable(
        StoredTable(spark, str(tmp_path)), ["key"], ["version"], ["amount"]
    )
    for name in order:
        df = create_small_dataframe(
            spark, batches[name], "key string, version int, amount int"
        )
        table.merge(Delivery(name, df))
    expected = [("x", 3, None), ("y", 6, 60), ("z", 1, 7)]
    assert sorted(table.read().collect()) == expected
    changes = itertools.chain(*(table.changes_of(name).collect() for name in batches))
    assert sum(row.change * (row.amount or 0) for row in changes) == 67
    table.compact("compaction")
    assert table.stored.read().count() == 3
    assert sorted(table.read().collect()) == expected


def test_many_upserts_keep_folder_count_and_lookup_scan_bounded(spark, tmp_path):
    def make_batch(version):
        keys_df = spark.range(1000 * version, 1000 * version + 1001, numPartitions=1)
        return keys_df.selectExpr("id AS key", f"{version} AS version")

    spark = spark.newSession()
    spark.conf.set("parquet.page.row.count.limit", 500)
    for version in range(50):
        table = UpsertTable(StoredTable(spark, str(tmp_path)), ["key"], ["version"])
        table.merge(Delivery(f"day-{version}", make_batch(version)))
        assert len(table.stored.live_folders()) <= stored.COMPACTION_FAN_IN
    assert max(path.stat().st_size for path in tmp_path.glob("manifests/*.json")) < 1500
    assert table.stored.has("day-0") and not table.stored.has("day-50")
    assert sorted(table.read().collect()) == [
        (n, min(n // 1000, 49)) for n in range(50_001)
    ]

    lookup_df = table.rows_near(
        create_small_dataframe(spark, [[7], [30_007]], "key bigint")
    )
    assert len(lookup_df.collect()) == 2
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000


def test_append_deduplicates_within_and_across_batches(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for name, ids in {"a": [1, 1, 2], "b": [], "c": [3], "d": [1, 3, 4]}.items():
        df = create_input_df(
            spark, "till_receipts", [make_receipt(entry_id) for entry_id in ids]
        )
        append_new_records(table, Delivery(name, df), "entry_id", "received_at")
    assert sorted(collect_values(table.read(), "entry_id")) == [1, 2, 3, 4]
    assert collect_values(table.read(delivery="d"), "entry_id") == [4]
