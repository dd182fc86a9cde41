"""Connected components of a graph stored as an edge DataFrame."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyforge.llm.tasks import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by a representative node.

    Expects materialised edges with columns ``node`` and ``other``. Each iteration labels every node
    with the lowest-ranked of itself and its neighbours, then contracts nodes that share a label.
    Ranks are reseeded every other iteration, so chains shrink by a constant factor and stars
    collapse immediately. Only edges between different labels carry over to the next iteration.
    """
    label_history = []
    for iteration in itertools.count():
        label_history.append(
            labels := materialize(
                _label_by_min_neighbour(edges, iteration // 2), "component-names"
            )
        )
        for endpoint in ("node", "other"):
            labelled_edges = edges.join(
                labels.withColumnRenamed("node", endpoint), endpoint
            )
            edges = labelled_edges.withColumn(endpoint, col("component")).drop(
                "component"
            )
        edges = materialize(
            edges.filter(col("node") != col("other")).distinct(), "component-edges"
        )
        if edges.isEmpty():
            break
    components = label_history.pop()
    for labels in reversed(label_history):
        final_labels = components.toDF("component", "merged")
        merged = coalesce("merged", "component").alias("component")
        components = labels.join(final_labels, "component", "left").select(
            "node", merged
        )
    return materialize(components, "components") if label_history else components


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed)) if seed else col(node_col)

    min_node = when(rank("node") < rank("other"), col("node")).otherwise(col("other"))
    endpoints = edges.select(
        array("node", "other").alias("ends"), min_node.alias("first")
    )
    candidates = endpoints.select(explode("ends").alias("node"), "first")
    return candidates.groupBy("node").agg(
        min_by("first", rank("first")).alias("component")
    )
