"""Split raw CSV files of any schema into numbered records without dropping any lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, transform, when

from tallyforge.functions.csv_records import field_text, split_record
from tallyforge.operators.csv_lines import OK
from tallyforge.operators.sizing import join_lookup
from tallyforge.sources.csv_splits import split_into_records
from tallyforge.sources.scratch import write_table

_POSITION_COLUMNS = ("file_path", "record_no", "first_line")


def split_csv_records(
    spark: SparkSession, paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Write and return the files' ``records``, including headers, with their position and status.

    A record is ``blank`` if it is empty, and ``malformed`` if it is invalid CSV or its field count
    differs from that of the file's first record. Only valid records have ``fields``. Malformed
    records go to ``quarantine`` with their raw text. Large files are split across tasks, and a
    rerun overwrites both tables.
    """
    text, status = col("line_text"), col("status")
    records = split_into_records(spark, paths).withColumnRenamed("line_no", "record_no")
    records = records.withColumn("fields", when(text != "", split_record(text)))
    header_widths = records.filter("record_no = 1").select(
        "file_no", array_size("fields").alias("width")
    )
    width_matches = array_size("fields") == col("width")
    validated = (
        join_lookup(records, header_widths, ["file_no"], spread_by=["record_no"])
        .withColumn(
            "status",
            when(text == "", "blank").when(width_matches, OK).otherwise("malformed"),
        )
        .select(
            *_POSITION_COLUMNS,
            status,
            when(status == OK, transform("fields", field_text)).alias("fields"),
            when(status == "malformed", text).alias("text"),
        )
    )
    stored = write_table(validated, f"{output_dir}/records")
    malformed = stored.filter(status == "malformed").select(*_POSITION_COLUMNS, "text")
    write_table(malformed, f"{output_dir}/quarantine")
    return stored.drop("text")
