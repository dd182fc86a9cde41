"""Profile the patient records before modelling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from tallyforge.functions.aggregates import total
from tallyforge.plans.risk.features import (
    MAX_GLUCOSE,
    MIN_AGE,
    high_risk_flag,
    load_patients,
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, non-null and distinct counts per column, plus min, max and mean if numeric.

    All statistics are derived from value counts computed in a single pass over the data.
    """

    def to_struct(
        name: str, text: Column | None = None, number: Column | None = None
    ) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(text).cast("string").alias("text"),
            lit(number).cast("double").alias("number"),
        )

    structs = [
        (
            to_struct(name, text=col(name))
            if dtype == "string"
            else to_struct(name, number=col(name))
        )
        for name, dtype in df.dtypes
    ]
    value_counts = (
        df.select(inline(array(structs)))
        .groupBy("column_name", "text", "number")
        .count()
    )
    # Zero-count placeholders ensure one output row per column, even if the input is empty.
    placeholders = df.sparkSession.range(1).select(
        inline(array(*map(to_struct, df.columns))), "id"
    )
    count, number = col("count"), col("number")
    is_not_null = isnotnull("text") | number.isNotNull()
    non_null_count = total(when(is_not_null, count))
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            total(when(~is_not_null, count)).alias("null_values"),
            non_null_count.alias("filled_values"),
            count_if(is_not_null).alias("distinct_values"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            try_divide(F.sum(number * count), non_null_count).alias("mean_value"),
        )
    )


def risk_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every patient column except ``patient_id``."""
    return profile_columns(load_patients(spark, data_dir).drop("patient_id"))


def _bucket_by_condition(
    condition: Column, true_label: str, false_label: str
) -> Column:
    return (
        when(condition, true_label).when(~condition, false_label).otherwise("unknown")
    )


def risk_flag_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stroke rates by age and glucose cohort, split at the high-risk flag's thresholds."""
    meets_min_age = col("age") >= MIN_AGE
    is_low_glucose = col("avg_glucose_level") <= MAX_GLUCOSE
    return (
        load_patients(spark, data_dir)
        .groupBy(
            _bucket_by_condition(
                meets_min_age, f"from_{MIN_AGE}", f"under_{MIN_AGE}"
            ).alias("age_band"),
            _bucket_by_condition(
                is_low_glucose, f"up_to_{MAX_GLUCOSE}", f"over_{MAX_GLUCOSE}"
            ).alias("glucose_band"),
            high_risk_flag().alias("high_risk"),
        )
        .agg(
            F.count("*").alias("patients"),
            count_if(col("stroke").isin(0, 1)).alias("labelled"),
            count_if(col("stroke") == 1).alias("strokes"),
        )
        .withColumn("stroke_rate", try_divide("strokes", "labelled"))
    )
