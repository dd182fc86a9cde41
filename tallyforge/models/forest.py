"""Binary random forest classifiers, with a grid search that reuses fitted forests.

A forest's trees are independent, and each is grown greedily from its root. So the first 20 trees
of a 60-tree forest, truncated at depth 5, form a 20-tree forest of depth 5. The search fits one
forest per combination of the other hyperparameters and derives every size and depth from it: 18
fits instead of 162 for the default grid. Forests that differ only in minimum leaf size are trained
together, so the rows are sampled and shuffled 6 times.

MLlib keeps the forest on the driver during training and needs a pass for every few thousand nodes,
which suits shallow trees. The grid search and its best model use ``trees.fit_trees`` instead.
"""

import dataclasses
import functools
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    lit,
    posexplode,
    struct,
)

from tallyforge.functions.matrices import apply_in_batches, to_list_array, to_matrix
from tallyforge.models.examples import CONCURRENT_FITS
from tallyforge.models.trees import (
    MAX_BRANCH_ROWS,
    VOTE_SCALE,
    MAX_DEPTH,
    grow_leaf_sizes,
    fit_trees,
)
from tallyforge.models.tuning import (
    ParamGrid,
    ConfusionCounts,
    GridSearchResult,
    FitReuseStrategy,
    confusion_count_exprs,
    tune,
)
from tallyforge.sources.files import path_exists
from tallyforge.sources.scratch import materialise, new_scratch_path, write_table

# Default search grid (162 parameter combinations).
FOREST_GRID = {
    "max_depth": (5, 10, 20),
    "max_bins": (20, 32, 50),
    "num_trees": (20, 40, 60),
    "impurity": ("gini", "entropy"),
    "min_leaf_rows": (1, 5, 10),
}

# Trees are broadcast in blocks of this many nodes (28 bytes each), enough for a tree of depth 20.
MAX_NODES_PER_BLOCK = 1 << 21

# Total node budget for the largest forests of the parameter groups being trained concurrently.
_GROWING_NODES = 1 << 25
# Extra groups keep the cores busy while other groups compute bin boundaries or are evaluated.
_EXTRA_CONCURRENT_GROUPS = 2

_DEFAULT_TREES, _DEFAULT_DEPTH = 20, 5
_ALL_TREES = 1 << 31
_VARYING_PARAMS = ("num_trees", "max_depth", "min_leaf_rows")


def fit_forest(
    rows: DataFrame,
    seed: int,
    max_depth: int = _DEFAULT_DEPTH,
    max_bins: int = 32,
    num_trees: int = _DEFAULT_TREES,
    impurity: str = "gini",
    min_leaf_rows: int = 1,
) -> RandomForestClassificationModel:
    """Fit an MLlib random forest on the output of ``cached_examples``."""
    return RandomForestClassifier(
        seed=seed,
        maxDepth=max_depth,
        maxBins=max_bins,
        numTrees=num_trees,
        impurity=impurity,
        minInstancesPerNode=min_leaf_rows,
        # Cache each row's node ID to avoid resending deep trees to the tasks at every level.
        cacheNodeIds=max_depth > _DEFAULT_DEPTH,
    ).fit(rows)


class TreeBlock(NamedTuple):
    """A block of trees stored as flat arrays, with their IDs in ``trees``.

    A leaf's child pointers refer to the leaf itself. ``vote`` is for class 1.
    """

    trees: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    vote: np.ndarray

    def votes(
        self, features: np.ndarray, sizes: Sequence[tuple[int, int]]
    ) -> np.ndarray:
        """Return this block's vote totals per row for each (tree count, depth) in ``sizes``."""
        row_offsets = np.arange(0, features.size, features.shape[1])
        # Use a tree-major layout so node lookups stay in the CPU cache.
        node = np.repeat(self.roots.astype(np.intp)[:, None], len(features), axis=1)
        votes_by_depth = {}
        level = 0
        all_at_leaves = False
        for depth in sorted({depth for _, depth in sizes}):
            while level < depth and not all_at_leaves:
                values = features.take(row_offsets + self.feature.take(node))
                goes_left = values <= self.threshold.take(node)
                # Select the child arithmetically to avoid branch mispredictions.
                child = self.right.take(node)
                child += (self.left.take(node) - child) * goes_left
                all_at_leaves = np.array_equal(child, node)
                node, level = child.astype(np.intp), level + 1
            votes_by_depth[depth] = self.vote.take(node)
        vote_totals = [
            votes_by_depth[depth][self.trees < num_trees].sum(axis=0)
            for num_trees, depth in sizes
        ]
        return np.stack(vote_totals, axis=1)


def extract_node_table(
    spark: SparkSession, model: RandomForestClassificationModel
) -> DataFrame:
    """Return the nodes of a fitted MLlib forest as a DataFrame.

    The model is saved first because only the saved format exposes class counts for internal nodes.
    """
    model_path = new_scratch_path(spark, "forest")
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    positive_prob_sql = "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5D)"
    return nodes_df.selectExpr(
        "treeID AS tree",
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "if(leftChild < 0, id, leftChild) AS left_id",
        "if(rightChild < 0, id, rightChild) AS right_id",
        f"bigint(rint({positive_prob_sql} * {VOTE_SCALE})) AS vote",
    )


def iter_tree_blocks(nodes: DataFrame, block_nodes: int) -> Iterator[TreeBlock]:
    """Collect a node table (see ``extract_node_table``) to the driver in blocks of whole trees.

    Each block has at most ``block_nodes`` nodes, unless a single tree exceeds that limit.
    """
    blocks, remaining_capacity = [], 0
    for tree_id, num_nodes in sorted(nodes.groupBy("tree").count().collect()):
        if num_nodes > remaining_capacity:
            blocks.append([])
            remaining_capacity = block_nodes
        blocks[-1].append(tree_id)
        remaining_capacity -= num_nodes
    for block_tree_ids in blocks:
        block = nodes.filter(
            col("tree").between(block_tree_ids[0], block_tree_ids[-1])
        ).toArrow()
        sorted_block = block.sort_by([("tree", "ascending"), ("id", "ascending")])
        tree_id, node_id, feature, threshold, left, right, vote = map(
            np.asarray, sorted_block.columns
        )
        roots = np.flatnonzero(node_id == 0).astype(np.int32)
        key_prefix = tree_id.astype(np.int64) << 32
        children = np.searchsorted(
            key_prefix + node_id, [key_prefix + left, key_prefix + right]
        ).astype(np.int32)
        yield TreeBlock(
            np.array(block_tree_ids), roots, feature, threshold, *children, vote
        )


@dataclasses.dataclass(frozen=True)
class Forest:
    """A random forest stored as a DataFrame of nodes. Scoring uses tree blocks of bounded size."""

    nodes: DataFrame
    block_nodes: int = MAX_NODES_PER_BLOCK

    def save(self, path: str) -> None:
        """Save the forest to ``path``, overwriting any existing model."""
        write_table(self.nodes, path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a forest written by ``save`` or by MLlib."""
        spark = SparkSession.active()
        if path_exists(spark, f"{path}/metadata"):
            return cls(
                extract_node_table(spark, RandomForestClassificationModel.load(path))
            )
        return cls(spark.read.parquet(path))

    def transform(self, table: DataFrame) -> DataFrame:
        """Add ``rawPrediction``, ``probability`` and ``prediction``, as MLlib's models do."""
        num_trees, max_node_id = self.nodes.agg(
            count_if(col("id") == 0), F.max("id")
        ).first()
        features_df = table.withColumn("features", vector_to_array("features"))
        # The maximum node ID is an upper bound on tree depth, regardless of node numbering.
        sizes = [(_ALL_TREES, min(max_node_id or 0, MAX_DEPTH))]
        votes_df, _ = _with_votes(self.nodes, features_df, sizes, self.block_nodes)
        positive_votes = col("votes")[0] / VOTE_SCALE
        positive_prob = positive_votes / num_trees if num_trees else lit(0.5)
        return votes_df.withColumns(
            {
                "features": array_to_vector("features"),
                "rawPrediction": array_to_vector(
                    array(num_trees - positive_votes, positive_votes)
                ),
                "probability": array_to_vector(array(1 - positive_prob, positive_prob)),
                "prediction": (positive_prob > 0.5).cast("double"),
            }
        ).drop("votes")


def grow_forest(
    rows: DataFrame,
    key: str,
    seed: int,
    max_depth: int = _DEFAULT_DEPTH,
    max_bins: int = 32,
    num_trees: int = _DEFAULT_TREES,
    impurity: str = "gini",
    min_leaf_rows: int = 1,
    branch_rows: int = MAX_BRANCH_ROWS,
    block_nodes: int = MAX_NODES_PER_BLOCK,
) -> Forest:
    """Fit a random forest on the executors, using the output of ``cached_examples``.

    ``branch_rows`` and ``block_nodes`` do not affect the result.
    """
    params = max_depth, max_bins, num_trees, impurity, min_leaf_rows
    return Forest(
        fit_trees(_select_keyed_examples(rows, key), seed, *params, branch_rows),
        block_nodes,
    )


def _fit_param_group(
    rows: DataFrame,
    key: str,
    seed: int,
    leaf_sizes: Sequence[int],
    max_depth: int,
    num_trees: int,
    max_bins: int = 32,
    impurity: str = "gini",
    branch_rows: int = MAX_BRANCH_ROWS,
) -> list[DataFrame]:
    params = max_depth, max_bins, num_trees, impurity, leaf_sizes
    return grow_leaf_sizes(
        _select_keyed_examples(rows, key), seed, *params, branch_rows
    )


def _select_keyed_examples(rows: DataFrame, key: str) -> DataFrame:
    features = vector_to_array("features").alias("features")
    return rows.select(col(key).alias("key"), "label", features)


def judge_sizes(
    nodes: DataFrame,
    validation: DataFrame,
    sizes: Sequence[tuple[int, int]],
    block_nodes: int,
) -> list[ConfusionCounts]:
    """Evaluate the forest truncated to each (tree count, depth), in one pass per tree block."""
    features = vector_to_array("features").alias("features")
    df = validation.select(col("label").cast("int"), features)
    df, broadcast_block = _with_votes(nodes, df, sizes, block_nodes)

    majority_threshold = lit([num_trees * VOTE_SCALE // 2 for num_trees, _ in sizes])[
        col("size")
    ]
    exploded_df = df.select("label", posexplode("votes").alias("size", "votes"))
    predictions_df = exploded_df.withColumn(
        "prediction", (col("votes") > majority_threshold).cast("int")
    )
    counts_by_size = dict(
        predictions_df.groupBy("size").agg(struct(*confusion_count_exprs())).collect()
    )
    if broadcast_block is not None:
        broadcast_block.destroy()
    return [
        ConfusionCounts(*counts_by_size.get(size_index, (0, 0, 0, 0)))
        for size_index in range(len(sizes))
    ]


def _with_votes(
    nodes: DataFrame,
    rows: DataFrame,
    sizes: Sequence[tuple[int, int]],
    block_nodes: int,
) -> tuple[DataFrame, Broadcast | None]:
    """Add a ``votes`` array column with one total per forest size.

    Also return the last block's broadcast, which must stay alive until the DataFrame is evaluated.
    """
    rows = rows.withColumn("votes", array_repeat(lit(0).cast("bigint"), len(sizes)))
    broadcast_block = None
    for block in iter_tree_blocks(nodes, block_nodes):
        if broadcast_block is not None:
            rows = materialise(rows, "votes")
            broadcast_block.destroy()
        broadcast_block = rows.sparkSession.sparkContext.broadcast(tuple(block))
        rows = _add_votes(rows, broadcast_block, sizes)
    return rows, broadcast_block


def _add_votes(
    rows: DataFrame, block: Broadcast, sizes: Sequence[tuple[int, int]]
) -> DataFrame:
    def accumulate_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute_votes = functools.partial(TreeBlock(*block.value).votes, sizes=sizes)
        for batch in batches:
            features = to_matrix(batch["features"], len(batch["features"][0]))
            votes = to_matrix(batch["votes"], len(sizes)) + apply_in_batches(
                compute_votes, 1024, features
            )
            yield batch.drop_columns("votes").append_column(
                "votes", to_list_array(votes)
            )

    return rows.mapInArrow(
        accumulate_votes, f"{rows.drop('votes').schema.toDDL()}, votes array<bigint>"
    )


def _get_forest_size(setting: Mapping) -> tuple[int, int]:
    return setting.get("num_trees", _DEFAULT_TREES), setting.get(
        "max_depth", _DEFAULT_DEPTH
    )


def _get_min_leaf_rows(setting: Mapping) -> int:
    return setting.get("min_leaf_rows", 1)


def _evaluate_param_group(
    grow: Callable[..., list[DataFrame]],
    validation: DataFrame,
    settings: list[dict],
    block_nodes: int,
) -> list[ConfusionCounts]:
    sizes, leaf_sizes = (
        sorted(set(map(getter, settings)))
        for getter in (_get_forest_size, _get_min_leaf_rows)
    )
    max_trees, max_depth = map(max, zip(*sizes))
    fixed_params = {
        name: value
        for name, value in settings[0].items()
        if name not in _VARYING_PARAMS
    }
    forests = grow(
        leaf_sizes=leaf_sizes, num_trees=max_trees, max_depth=max_depth, **fixed_params
    )
    confusion_counts = {
        leaf_size: dict(zip(sizes, judge_sizes(nodes, validation, sizes, block_nodes)))
        for leaf_size, nodes in zip(leaf_sizes, forests)
    }
    return [
        confusion_counts[_get_min_leaf_rows(params)][_get_forest_size(params)]
        for params in settings
    ]


def estimate_concurrent_fits(grid: ParamGrid, rows: int) -> int:
    """Estimate how many parameter groups to train concurrently from the worst-case node count.

    The estimate excludes ``_EXTRA_CONCURRENT_GROUPS``.
    """
    max_trees, max_depth = _get_forest_size(
        {name: max(values) for name, values in grid.items()}
    )
    max_leaves = min(2**max_depth, rows // min(grid.get("min_leaf_rows", [1])) + 1)
    return max(1, min(CONCURRENT_FITS, _GROWING_NODES // (2 * max_trees * max_leaves)))


def tune_forest(
    examples: DataFrame,
    key: str,
    seed: int,
    grid: ParamGrid = FOREST_GRID,
    block_nodes: int = MAX_NODES_PER_BLOCK,
) -> GridSearchResult:
    """Grid search ``grow_forest`` hyperparameters. ``block_nodes`` does not affect the result."""
    concurrent_fits = estimate_concurrent_fits(grid, examples.count())
    reuse_strategy = FitReuseStrategy(
        varying=_VARYING_PARAMS,
        judge_family=functools.partial(_evaluate_param_group, block_nodes=block_nodes),
        effort=lambda setting: setting.get("max_bins", 0),
        at_once=min(concurrent_fits + _EXTRA_CONCURRENT_GROUPS, CONCURRENT_FITS),
        fit_family=functools.partial(_fit_param_group, key=key, seed=seed),
        spread=True,
    )
    fit = functools.partial(grow_forest, key=key, seed=seed, block_nodes=block_nodes)
    return tune(examples, key, fit, grid, seed, reuse_strategy)
