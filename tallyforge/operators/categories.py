"""Index encoding of categorical columns by descending frequency.

Indexes match MLlib's ``StringIndexer``, but the mapping is a DataFrame: it can be stored and
queried, all columns are fitted in one pass, and there is no limit on cardinality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, isnotnull, row_number

from tallyforge.functions.lookup import dictionary
from tallyforge.operators.ordered import add_row_numbers
from tallyforge.operators.sizing import collect_if_small, join_lookup
from tallyforge.sources.scratch import materialise

MAX_INLINE_CATEGORIES = 50_000


def fit_category_indexes(
    table: DataFrame, columns: Sequence[str], max_inline: int = MAX_INLINE_CATEGORIES
) -> DataFrame:
    """Return ``column_name``, ``category``, ``rows`` and ``category_index`` per non-null category.

    Indexes run 0.0, 1.0, ... from the most frequent value, with ties broken in code point order.
    """
    counts = (
        table.unpivot([], list(columns), "column_name", "category")
        .filter(isnotnull("category"))
        .groupBy("column_name", "category")
        .agg(count("*").alias("rows"))
        .withColumn("rarity", -col("rows"))
    )
    sort_keys = ["rarity", "category"]
    if (collected_counts := collect_if_small(counts, max_inline)) is not None:
        rank = row_number().over(Window.partitionBy("column_name").orderBy(sort_keys))
        ranked = table.sparkSession.createDataFrame(collected_counts).withColumn(
            "rank", rank
        )
    else:
        ranked = add_row_numbers(
            materialise(counts, "categories"), sort_keys, "rank", ["column_name"]
        )
    index = (col("rank") - 1).cast("double").alias("category_index")
    return ranked.select("column_name", "category", "rows", index)


class CategoryEncoder:
    """Applies fitted category indexes. Create it once and reuse it across tables or batches.

    Up to ``max_inline`` categories are inlined in the query plan; more require a join per column.
    """

    def __init__(self, indexes: DataFrame, max_inline: int = MAX_INLINE_CATEGORIES):
        self._indexes = indexes.select("column_name", "category", "category_index")
        self._small = collect_if_small(self._indexes, max_inline)

    def encode(
        self, table: DataFrame, output_columns: Mapping[str, str], key: Sequence[str]
    ) -> DataFrame:
        """Add an index column for each input-to-output name pair in ``output_columns``.

        Null and unseen values get a null index. ``key`` distributes skewed values in a join.
        """
        for input_col, output_col in output_columns.items():
            if self._small is not None:
                table = table.withColumn(
                    output_col, self._look_up(input_col)(col(input_col))
                )
            else:
                indexes = self._indexes.filter(col("column_name") == input_col).drop(
                    "column_name"
                )
                table = join_lookup(
                    table,
                    indexes.toDF(input_col, output_col),
                    [input_col],
                    spread_by=key,
                )
        return table

    def _look_up(self, column: str):
        entries = zip(*self._small.to_pydict().values())
        index_by_category = {
            category: index for name, category, index in entries if name == column
        }
        return dictionary(index_by_category, "double")
