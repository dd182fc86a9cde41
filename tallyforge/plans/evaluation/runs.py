"""Summarise past training runs from their epoch logs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.history import select_best_runs, aggregate_best_metrics
from tallyforge.operators.versions import UpsertTable, get_latest_records
from tallyforge.sources.deliveries import (
    Delivery,
    split_into_deliveries,
    assign_time_bucket,
)
from tallyforge.sources.scratch import new_scratch_path
from tallyforge.sources.stored import StoredTable
from tallyforge.sources.tables import load_table

HISTORY_COLUMNS = (
    "run_id epoch sweep_id task loss accuracy val_loss val_accuracy logged_at".split()
)
_EPOCH_KEY = ["run_id", "epoch"]
_VERSION_COLUMNS = ["logged_at"]


def merge_epochs(
    spark: SparkSession, deliveries: Iterable[Delivery], folder: str
) -> DataFrame:
    """Upsert epoch logs into a history table and return the latest record per run and epoch.

    Deliveries that were already merged are skipped, so an interrupted job can safely be rerun.
    """
    history = UpsertTable(StoredTable(spark, folder), _EPOCH_KEY, _VERSION_COLUMNS)
    for name, df in deliveries:
        history.merge(Delivery(name, df.select(HISTORY_COLUMNS)))
    return history.read()


def history_epoch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the epoch log as three deliveries and return one row per run and epoch."""
    log = load_table(spark, data_dir, "epoch_log")
    deliveries = split_into_deliveries(
        log, assign_time_bucket(log, "logged_at", spans=3)
    )
    return merge_epochs(spark, deliveries, new_scratch_path(spark, "history"))


def history_best_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best accuracy and loss logged by each run, including restarts."""
    return aggregate_best_metrics(load_table(spark, data_dir, "epoch_log"), ["run_id"])


def history_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run and epoch of each sweep, using only each epoch's latest attempt."""
    return select_best_runs(
        get_latest_records(
            load_table(spark, data_dir, "epoch_log"), _EPOCH_KEY, _VERSION_COLUMNS
        )
    )
