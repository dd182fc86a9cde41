"""Incrementally update the published monthly report as corrected invoices arrive.

The output directory holds the CSV ``report``, the current ``invoices``, and a ``ledger`` with each
published period's row count and unrounded totals. Each delivery is upserted into the invoices, the
partitions from the earliest changed period onward are rewritten, and finally the delivery is
committed to the ledger. Earlier periods are untouched, as the ledger provides the opening balances.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyforge.functions.aggregates import total, sum_columns
from tallyforge.functions.dates import parse_date, period
from tallyforge.operators.versions import CHANGE_COLUMN
from tallyforge.plans.sales.lines import (
    AMOUNT_COLUMNS,
    RUNNING_TOTALS,
    TAX_PCT,
    load_receipts,
    with_amounts,
)
from tallyforge.plans.sales.report import (
    REQUIRED_COLUMNS,
    REPORT_COLUMNS,
    build_report,
    publish_months,
    read_report,
)
from tallyforge.plans.sales.upkeep import open_invoice_table
from tallyforge.sources.deliveries import (
    Delivery,
    split_into_deliveries,
    with_fingerprint,
    assign_time_bucket,
)
from tallyforge.sources.files import make_folder
from tallyforge.sources.scratch import new_scratch_path, create_small_dataframe
from tallyforge.sources.stored import StoredTable

_ID_COLUMNS = ("row_no", "entry_id")
_STORED_COLUMNS = ("invoice_id", "entry_id", "received_at", "branch", *REQUIRED_COLUMNS)
_LEDGER_SCHEMA = """period string, lines bigint, quantity bigint, market_total double, profit double,
    tax_pct double"""


class CorrectedReport:
    """A CSV report of each invoice's latest entry at a fixed tax rate, partitioned by month.

    Rows without an invoice ID are quarantined in ``invoices.set_aside()``. Raises ``ValueError``
    if the existing report was published with a different tax rate.
    """

    def __init__(self, spark: SparkSession, output_dir: str, tax_pct: float = TAX_PCT):
        self.spark = spark
        self.tax_pct = tax_pct
        self.folder = f"{output_dir}/report"
        self.invoices = open_invoice_table(
            spark, f"{output_dir}/invoices", taken_back=["period"]
        )
        self._ledger = StoredTable(spark, f"{output_dir}/ledger")
        if mismatch := self._periods().filter(col("tax_pct") != tax_pct).first():
            raise ValueError(
                f"{self.folder} was published with a tax rate of {mismatch.tax_pct}"
            )
        make_folder(spark, self.folder)

    def apply(self, delivery: Delivery) -> None:
        """Idempotently merge and publish a delivery; fail if a name is reused for different rows."""
        self.catch_up()
        name, receipts = with_fingerprint(delivery)
        sale_month = period(parse_date(col("date_text"))).alias("period")
        self.invoices.merge(
            Delivery(name, receipts.select(*_STORED_COLUMNS, sale_month))
        )
        self.catch_up()

    def catch_up(self) -> None:
        """Publish the last merge if it is not yet in the ledger, e.g. after an interrupted run."""
        last_merged = self.invoices.stored.last_delivery
        if last_merged != self._ledger.last_delivery:
            changes = self.invoices.changes_of(last_merged).filter(
                col(CHANGE_COLUMN) != 0
            )
            start_period = changes.agg(F.min("period")).first()[0]
            ledger = self._republish(start_period) if start_period else self._periods()
            self._ledger.replace(last_merged, ledger.repartition(1))

    def read(self) -> DataFrame:
        """Read the published report back from its monthly CSV partitions."""
        tax_type = "int" if isinstance(self.tax_pct, int) else "double"
        report = read_report(
            self.spark, self.folder, by_month=True, tax_type=tax_type, ids=_ID_COLUMNS
        )
        return report.select("period", *_ID_COLUMNS, *REPORT_COLUMNS)

    def _periods(self) -> DataFrame:
        return (
            self._ledger.read()
            if self._ledger.exists
            else create_small_dataframe(self.spark, [], _LEDGER_SCHEMA)
        )

    def _republish(self, start_period: str) -> DataFrame:
        """Rewrite the partitions from ``start_period`` onward and return the updated ledger."""
        is_affected = col("period") >= start_period
        prior_totals = self._periods().filter(~is_affected)
        balance_columns = {"row_no": "lines", **RUNNING_TOTALS}
        opening = prior_totals.agg(
            *(
                total(col(source)).alias(name)
                for name, source in balance_columns.items()
            )
        )
        entries = self.invoices.read_repeatedly(is_affected)
        new_totals = (
            with_amounts(entries)
            .groupBy("period")
            .agg(count("*"), *sum_columns(*AMOUNT_COLUMNS))
        )
        # Include periods that no longer have any rows, so that their partitions are cleared.
        periods = (
            self._periods()
            .filter(is_affected)
            .select("period")
            .union(entries.select("period"))
        )
        report = build_report(
            entries, tax_pct=self.tax_pct, opening=opening.first().asDict()
        )
        publish_months(
            report,
            self.folder,
            [name for (name,) in periods.distinct().collect()],
            _ID_COLUMNS,
        )
        return prior_totals.union(
            new_totals.withColumn("tax_pct", lit(float(self.tax_pct)))
        )


def republish(
    spark: SparkSession,
    deliveries: Iterable[Delivery],
    output_dir: str,
    tax_pct: float = TAX_PCT,
) -> DataFrame:
    """Apply receipt deliveries, in any order, to a ``CorrectedReport`` and return its rows."""
    report = CorrectedReport(spark, output_dir, tax_pct)
    for delivery in deliveries:
        report.apply(delivery)
    return report.read()


def sales_corrections_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the receipts as three deliveries and return the published row for each invoice."""
    receipts = load_receipts(spark, data_dir)
    deliveries = split_into_deliveries(
        receipts, assign_time_bucket(receipts, "received_at", spans=3), staged=False
    )
    return republish(spark, deliveries, new_scratch_path(spark, "corrected-report"))
