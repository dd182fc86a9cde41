"""Distributed training of deep trees for a binary random forest classifier.

Large nodes are split using class histograms aggregated across all partitions. Once a node is small
enough, one shuffle sends its rows to a single task, which trains the whole subtree (PLANET: Panda,
Herbach, Basu and Bayardo, 2009). The driver holds only the splits of the large nodes.

All random values are hashes of the seed, the tree, and a row key or node id. The forest therefore
depends on neither the partitioning nor the size at which training switches to local subtrees.

Forests that differ only in minimum leaf size use the same random values and mostly choose the same
splits until nodes get small, so they are trained together. A node's histogram is computed once for
all forests that share it, tracked in the ``forests`` bitmask, and its rows are routed separately
only where those forests choose different splits.
"""

import dataclasses
import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, getbit, lit, xxhash64

from tallyforge.functions.draws import splitmix64
from tallyforge.functions.matrices import to_matrix
from tallyforge.operators.sizing import choose_partition_count
from tallyforge.sources.scratch import materialise

# Votes are fixed-point integers, so their sum does not depend on how the trees are grouped.
VOTE_SCALE = 1 << 40
# Maximum number of rows in a subtree trained by a single task.
MAX_BRANCH_ROWS = 1_000_000
# Limit the forests trained together, since a task may hold its rows once per forest.
_FORESTS_PER_BATCH = 4

_NODE_SCHEMA = """
    tree int, id int, feature int, threshold double, left_id int, right_id int, vote bigint,
    forests int"""
_SPLIT_SCHEMA = f"{_NODE_SCHEMA}, reached_by bigint, cut bigint, left_rows double, right_rows double"
_SPLIT_ONLY_COLUMNS = ["reached_by", "cut", "left_rows", "right_rows"]

# The children of node n are 2n + 1 and 2n + 2, and ids must fit in 32 bits.
MAX_DEPTH = 30
# As in MLlib, bin edges are estimated from a sample. The histograms then use all rows.
_BINNING_SAMPLE_ROWS = 10_000
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

# (tree, node id, bitmask of the forests that reach the node through the same splits)
NodeKey = tuple[int, int, int]
_NODE_KEY_COLUMNS = ("tree", "id", "forests")
# Maps each large node to its splits: (feature, split bin, bitmask of the forests that chose it).
UpperTreeSplits = dict[NodeKey, list[tuple[int, int, int]]]


def _gini(counts: np.ndarray) -> np.ndarray:
    return 2 * counts[0] * counts[1] / np.maximum(counts[0] + counts[1], 1)


def _entropy(counts: np.ndarray) -> np.ndarray:
    total_term, neg_term, pos_term = (
        n * np.log(np.maximum(n, 1)) for n in (counts[0] + counts[1], *counts)
    )
    return total_term - neg_term - pos_term


# Each function takes the two class counts and returns the impurity times the row count.
_IMPURITIES = {"gini": _gini, "entropy": _entropy}


def _find_best_splits(
    gains: np.ndarray, split_nodes: np.ndarray, min_gain: np.ndarray
) -> np.ndarray:
    """Return the index of each node's first highest-gain split, or -1 if none exceeds ``min_gain``."""
    starts = np.searchsorted(split_nodes, np.arange(len(min_gain)))
    max_gains = np.maximum.reduceat(gains, starts)
    best = np.flatnonzero(gains == max_gains.take(split_nodes))
    return np.where(max_gains > min_gain, best[np.searchsorted(best, starts)], -1)


def _deduplicate_split_choices(
    choices: np.ndarray, forests: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate [forest, node] choices into arrays of node index, choice and forest bitmask."""
    bits = 1 << np.arange(len(choices))[:, None]
    forest_masks = ((choices[:, None] == choices) * bits).sum(axis=1) & forests
    lowest_bit = forest_masks & -forest_masks
    node, first_forest = np.nonzero((lowest_bit == bits).T)
    return node, choices[first_forest, node], forest_masks[first_forest, node]


class _LevelRows(NamedTuple):
    """The rows at one level of a subtree, stored as offsets into ``cells`` to avoid copying it.

    A row's slot is its node's index in the level, plus the number of nodes if its label is 1.
    """

    cells: np.ndarray
    starts: np.ndarray
    weights: np.ndarray
    slots: np.ndarray

    @classmethod
    def of_one_node(cls, cells: np.ndarray) -> Self:
        starts = np.arange(0, cells.size, cells.shape[1])
        return cls(
            cells.ravel(),
            starts,
            cells[:, -1].astype(float),
            cells[:, -2].astype(np.intp),
        )

    def bins_in(self, features: np.ndarray) -> np.ndarray:
        """Return each row's bin index, given one feature per node."""
        offsets = np.tile(features.astype(np.intp), 2).take(self.slots)
        offsets += self.starts
        return self.cells.take(offsets)

    def within(self, nodes: np.ndarray, level_size: int) -> Self:
        """Select and reindex the rows of ``nodes``, which must be sorted and may have duplicates."""
        if np.array_equal(nodes, np.arange(level_size)):
            return self
        old_slots = np.concatenate([nodes, nodes + level_size])
        repeats = np.arange(len(old_slots)) - np.searchsorted(old_slots, old_slots)
        indices, slots = [], []
        for repeat in range(repeats.max() + 1):
            new_slot = np.full(2 * level_size, -1)
            new_slot[old_slots[repeats == repeat]] = np.flatnonzero(repeats == repeat)
            indices.append(np.flatnonzero((new_slot >= 0).take(self.slots)))
            slots.append(new_slot.take(self.slots.take(indices[-1])))
        indices = np.concatenate(indices)
        slots = np.concatenate(slots)
        return _LevelRows(
            self.cells, self.starts.take(indices), self.weights.take(indices), slots
        )

    def divided(self, features: np.ndarray, split_bins: np.ndarray) -> Self:
        """Assign rows to child nodes in the next level, where siblings have adjacent slots."""
        slots = self.slots + self.slots
        slots += self.bins_in(features) > np.tile(
            split_bins.astype(self.cells.dtype), 2
        ).take(self.slots)
        return self._replace(slots=slots)


@dataclasses.dataclass(frozen=True)
class _NodeSplitter:
    """Computes histograms and splits. Each row of ``cells`` holds bin indices, label and weight."""

    edges: np.ndarray
    seed: int
    max_depth: int
    num_trees: int
    impurity: str
    min_leaf_rows: int | Sequence[int]

    @property
    def all_forests(self) -> int:
        return (1 << np.size(self.min_leaf_rows)) - 1

    @property
    def cell_type(self) -> np.dtype:
        return np.min_scalar_type(self.edges.shape[1])

    def route(
        self,
        batches: Iterable[pa.RecordBatch],
        crown: UpperTreeSplits,
        target_nodes: Collection[NodeKey],
    ) -> Iterator[tuple[NodeKey, np.ndarray]]:
        """Yield the binned rows of each tree's bootstrap sample that reach each target node."""
        trees = sorted({tree for tree, _, _ in target_nodes})
        for batch in batches:
            values = to_matrix(batch["features"], len(self.edges)).T
            labels = batch["label"].to_numpy()
            keys = batch["key"].to_numpy().view(np.uint64)
            columns = [
                *map(np.searchsorted, self.edges[:, :-1], values),
                labels,
                0 * labels,
            ]
            cells = np.stack(columns, axis=1).astype(self.cell_type)
            for tree in trees:
                cells[:, -1] = np.searchsorted(
                    _POISSON_CDF, self._draw(tree, keys) / 2.0**64
                )
                stack = [
                    (
                        (tree, 0, self.all_forests),
                        cells.compress(cells[:, -1] > 0, axis=0),
                    )
                ]
                while stack:
                    node_key, node_cells = stack.pop()
                    for feature, split_bin, forests in crown.get(node_key, ()):
                        is_right = node_cells[:, feature] > split_bin
                        for child, mask in enumerate(
                            (~is_right, is_right), 2 * node_key[1] + 1
                        ):
                            stack.append(
                                (
                                    (tree, child, forests),
                                    node_cells.compress(mask, axis=0),
                                )
                            )
                    if node_key in target_nodes and len(node_cells):
                        yield node_key, node_cells

    def candidates(self, tree: int, ids: np.ndarray) -> np.ndarray:
        """Sample the candidate split features for each node, indexed by [candidate, node]."""
        num_features = len(self.edges)
        hashes = self._draw(
            tree,
            (ids[:, None] * num_features + np.arange(num_features)).astype(np.uint64),
        )
        subset_size = (
            math.ceil(math.sqrt(num_features)) if self.num_trees > 1 else num_features
        )
        return np.ascontiguousarray(hashes.argsort(axis=1)[:, :subset_size].T)

    def count(self, rows: _LevelRows, features: np.ndarray) -> np.ndarray:
        """Compute weighted histograms, indexed by [class, node, candidate, bin]."""
        num_nodes = features.shape[1]
        num_bins = self.edges.shape[1]
        counts = np.empty((2 * num_nodes, len(features), num_bins))
        bin_offsets = rows.slots * num_bins
        for feature_counts, feature in zip(counts.swapaxes(0, 1), features):
            histogram = np.bincount(
                bin_offsets + rows.bins_in(feature), rows.weights, feature_counts.size
            )
            feature_counts[:] = histogram.reshape(feature_counts.shape)
        return counts.reshape(2, num_nodes, -1, num_bins)

    def split(
        self,
        tree: int,
        ids: np.ndarray,
        forests: np.ndarray,
        features: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[np.ndarray, dict]:
        """Return node indices and ``_SPLIT_SCHEMA`` columns for the forests' distinct best splits.

        If no valid split reduces impurity, the node is a leaf and its child ids equal its own id.
        """
        totals = counts[:, :, 0].sum(axis=2)
        num_bins = counts.shape[3]
        row_counts = totals.sum(axis=0)
        impurity = _IMPURITIES[self.impurity]
        # Most bins of a deep node are empty, and only non-empty bins are candidate split points.
        by_class = counts.reshape(2, -1)
        nonempty_bins = np.flatnonzero(by_class[0] + by_class[1] > 0)
        hist_index = nonempty_bins // num_bins
        cum_totals = totals.repeat(len(features), axis=1).cumsum(axis=1)
        split_nodes = hist_index // len(features)
        right = cum_totals.take(hist_index, 1) - by_class.take(nonempty_bins, 1).cumsum(
            axis=1
        )
        left = totals.take(split_nodes, 1) - right
        gains = impurity(totals).take(split_nodes) - impurity(left) - impurity(right)
        left_rows = left[0] + left[1]
        smaller_child_rows = np.minimum(left_rows, right[0] + right[1])
        min_gain = np.where(ids < 2**self.max_depth - 1, 1e-12 * row_counts, np.inf)
        choices = [
            _find_best_splits(
                gains * (smaller_child_rows >= leaf_size), split_nodes, min_gain
            )
            for leaf_size in np.atleast_1d(self.min_leaf_rows)
        ]
        node, choice, forest_masks = _deduplicate_split_choices(
            np.array(choices), forests
        )
        is_split = choice >= 0
        ids = ids[node]
        split_bin = nonempty_bins[choice] % num_bins
        feature = np.where(
            is_split, features[hist_index[choice] % len(features), node], 0
        )
        return node, {
            "tree": np.full(len(node), tree, np.int32),
            "id": ids.astype(np.int32),
            "feature": feature.astype(np.int32),
            "threshold": np.where(is_split, self.edges[feature, split_bin], 0),
            "left_id": np.where(is_split, 2 * ids + 1, ids).astype(np.int32),
            "right_id": np.where(is_split, 2 * ids + 2, ids).astype(np.int32),
            "vote": np.rint(totals[1] / row_counts * VOTE_SCALE).astype(np.int64)[node],
            "forests": forest_masks.astype(np.int32),
            "reached_by": forests[node].astype(np.int64),
            "cut": split_bin,
            "left_rows": left_rows[choice],
            "right_rows": row_counts[node] - left_rows[choice],
        }

    def branch(
        self, tree: int, node: int, cells: np.ndarray, forests: int | None = None
    ) -> Iterator[dict]:
        """Yield the splits of the subtree at ``node`` level by level, by default for all forests."""
        ids = np.array([node])
        forest_masks = np.array([forests or self.all_forests])
        rows = _LevelRows.of_one_node(cells)
        while True:
            features = self.candidates(tree, ids)
            nodes, level = self.split(
                tree, ids, forest_masks, features, self.count(rows, features)
            )
            yield level
            is_split = level["left_id"] != level["id"]
            if not is_split.any():
                return
            rows = rows.within(nodes[is_split], len(ids))
            rows = rows.divided(level["feature"][is_split], level["cut"][is_split])
            ids = (2 * ids[nodes[is_split], None] + [1, 2]).ravel()
            forest_masks = level["forests"][is_split].repeat(2)

    def _draw(self, tree: int, keys: np.ndarray) -> np.ndarray:
        tree_seed = splitmix64(
            splitmix64(np.array([self.seed % 2**64], np.uint64)) ^ np.uint64(tree)
        )
        return splitmix64(tree_seed ^ keys)


def fit_trees(
    examples: DataFrame,
    seed: int,
    max_depth: int,
    max_bins: int,
    num_trees: int,
    impurity: str,
    min_leaf_rows: int,
    max_branch_rows: int = MAX_BRANCH_ROWS,
) -> DataFrame:
    """Fit a forest on ``key``, ``label`` and the ``features`` array; return its materialised nodes.

    ``examples`` is scanned several times. ``max_branch_rows`` does not affect the result.
    """
    params = max_depth, max_bins, num_trees, impurity, [min_leaf_rows]
    return grow_leaf_sizes(examples, seed, *params, max_branch_rows)[0]


def grow_leaf_sizes(
    examples: DataFrame,
    seed: int,
    max_depth: int,
    max_bins: int,
    num_trees: int,
    impurity: str,
    leaf_sizes: Sequence[int],
    max_branch_rows: int = MAX_BRANCH_ROWS,
) -> list[DataFrame]:
    """Return the ``fit_trees`` result for each minimum leaf size, computing shared nodes once."""
    impurity = impurity.lower()
    if impurity not in _IMPURITIES or not 0 <= max_depth <= MAX_DEPTH:
        raise ValueError(
            f"impurity must be gini or entropy, and depth from 0 to {MAX_DEPTH}"
        )
    if max_bins < 2 or num_trees < 1 or min(leaf_sizes) < 1:
        raise ValueError(
            "a forest needs at least two bins, one tree and one row per leaf"
        )
    key = xxhash64("key", lit(seed)).alias("key")
    rows = examples.select(key, col("label").cast("int"), "features")
    row_count, labelled_count = examples.agg(
        F.count("*"), count_if(col("label").isin(0, 1))
    ).first()
    if not row_count or labelled_count < row_count:
        raise ValueError("there must be rows to learn from, each labelled 0 or 1")
    edges = _compute_bin_edges(rows, max_bins)
    forests = []
    for start in range(0, len(leaf_sizes), _FORESTS_PER_BATCH):
        batch_leaf_sizes = tuple(leaf_sizes[start : start + _FORESTS_PER_BATCH])
        splitter = _NodeSplitter(
            edges, seed, max_depth, num_trees, impurity, batch_leaf_sizes
        )
        nodes = _fit_forest_batch(rows, row_count, splitter, max_branch_rows)
        for bit in range(len(batch_leaf_sizes)):
            forests.append(
                nodes.filter(getbit("forests", lit(bit)) == 1).drop("forests")
            )
    return forests


def _fit_forest_batch(
    rows: DataFrame, count: int, rules: _NodeSplitter, max_branch_rows: int
) -> DataFrame:
    """Fit all forests configured in ``rules`` and return their materialised ``_NODE_SCHEMA`` rows."""
    upper_splits, levels = {}, []
    sizes = {(tree, 0, rules.all_forests): count for tree in range(rules.num_trees)}
    while large_nodes := {
        node_key for node_key, size in sizes.items() if size > max_branch_rows
    }:
        levels.append(
            _split_large_nodes(rows, rules, upper_splits, large_nodes).toArrow()
        )
        sizes = {
            node_key: size
            for node_key, size in sizes.items()
            if node_key not in large_nodes
        }
        for node in levels[-1].to_pylist():
            if node["left_id"] != node["id"]:
                tree, forests = node["tree"], node["forests"]
                node_splits = upper_splits.setdefault(
                    (tree, node["id"], node["reached_by"]), []
                )
                node_splits.append((node["feature"], node["cut"], forests))
                sizes[tree, node["left_id"], forests] = int(node["left_rows"])
                sizes[tree, node["right_id"], forests] = int(node["right_rows"])
    nodes = _grow_branches(rows, rules, upper_splits, sizes)
    if levels:
        upper_nodes = pa.concat_tables(levels).drop_columns(_SPLIT_ONLY_COLUMNS)
        nodes = nodes.union(rows.sparkSession.createDataFrame(upper_nodes).coalesce(1))
    return materialise(nodes, "forest")


def _compute_bin_edges(rows: DataFrame, num_bins: int) -> np.ndarray:
    """Return upper edges of approximate quantile bins as [feature, bin], padded with infinity."""
    sample = (
        rows.orderBy("key", "features")
        .limit(max(_BINNING_SAMPLE_ROWS, num_bins**2))
        .toArrow()
    )
    features = sample["features"].combine_chunks()
    columns = to_matrix(features, len(features[0])).T
    edges = np.full((len(columns), num_bins), np.inf)
    for feature_edges, column in zip(edges, columns):
        values, counts = np.unique(column[np.isfinite(column)], return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > num_bins:
            bin_ends = np.searchsorted(
                counts.cumsum(), np.arange(1, num_bins) * counts.sum() / num_bins
            )
            midpoints = np.unique(midpoints.take(bin_ends, mode="clip"))
        feature_edges[: len(midpoints)] = midpoints
    return edges


def _split_large_nodes(
    rows: DataFrame,
    rules: _NodeSplitter,
    crown: UpperTreeSplits,
    large_nodes: set[NodeKey],
) -> DataFrame:
    """Compute ``_SPLIT_SCHEMA`` rows for the large nodes, shuffling only their histograms."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = defaultdict(int)
        for node_key, cells in rules.route(batches, crown, large_nodes):
            features = rules.candidates(node_key[0], np.array([node_key[1]]))
            histograms[node_key] += rules.count(_LevelRows.of_one_node(cells), features)
        for node_key, counts in histograms.items():
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_NODE_KEY_COLUMNS, node_key), counts=counts.tobytes())]
            )

    def split_node(group_key: tuple, partials: pa.Table) -> pa.Table:
        tree, node, forests = (part.as_py() for part in group_key)
        counts = sum(np.frombuffer(part.as_buffer()) for part in partials["counts"])
        counts = counts.reshape(2, 1, -1, rules.edges.shape[1])
        ids = np.array([node])
        _, splits = rules.split(
            tree, ids, np.array([forests]), rules.candidates(tree, ids), counts
        )
        return pa.table(splits)

    histograms_df = rows.mapInArrow(
        compute_histograms, "tree long, id long, forests long, counts binary"
    )
    return histograms_df.groupBy(*_NODE_KEY_COLUMNS).applyInArrow(
        split_node, _SPLIT_SCHEMA
    )


def _grow_branches(
    rows: DataFrame,
    rules: _NodeSplitter,
    crown: UpperTreeSplits,
    sizes: dict[NodeKey, int],
) -> DataFrame:
    """Return ``_NODE_SCHEMA`` rows for the given nodes' subtrees, balanced across tasks by size."""
    num_tasks = choose_partition_count(
        rows.sparkSession, sum(sizes.values()), 20_000, 2 * MAX_BRANCH_ROWS
    )
    task_by_node = {
        node_key: i % num_tasks
        for i, node_key in enumerate(sorted(sizes, key=sizes.get))
    }

    def assign_to_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Serialise in column-major order for better compression.
            blocks = [
                dict(
                    zip(_NODE_KEY_COLUMNS, node_key),
                    task=task_by_node[node_key],
                    cells=cells.T.tobytes(),
                )
                for node_key, cells in rules.route([batch], crown, task_by_node)
            ]
            if blocks:
                yield pa.RecordBatch.from_pylist(blocks)

    def fit_subtree(group_key: tuple, blocks: pa.Table) -> pa.Table:
        _, tree, node, forests = (part.as_py() for part in group_key)
        parts = (
            np.frombuffer(part.as_buffer(), rules.cell_type) for part in blocks["cells"]
        )
        cells = np.hstack(
            [part.reshape(len(rules.edges) + 2, -1) for part in parts]
        ).T.copy()
        levels = pa.concat_tables(
            map(pa.table, rules.branch(tree, node, cells, forests))
        )
        return levels.drop_columns(_SPLIT_ONLY_COLUMNS).combine_chunks()

    blocks_df = rows.mapInArrow(
        assign_to_tasks, "tree long, id long, forests long, task long, cells binary"
    )
    partitioned_df = blocks_df.withColumn(
        "task", col("task").cast("int")
    ).repartitionById(num_tasks, "task")
    return partitioned_df.groupBy("task", *_NODE_KEY_COLUMNS).applyInArrow(
        fit_subtree, _NODE_SCHEMA
    )
