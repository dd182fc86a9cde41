"""Distributed, resumable training of small neural networks, checkpointed after each epoch.

Spark materializes the examples and partitions them once into shards of bounded size. Each epoch is
then one pass without a data shuffle: every task trains a copy of the weights on its shard in
mini-batches, and the copies are averaged, weighted by shard size (iterative parameter mixing:
McDonald, Hall and Mann, 2010). Where possible, the same pass evaluates the previous epoch's weights.

Sharding and random sampling depend only on the examples, hyperparameters and seed, and tasks are
stateless between epochs. Results are therefore identical on any cluster size, after executor loss,
and after resuming from a checkpoint.
"""

import dataclasses
import hashlib
import itertools
import json
import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, count_if, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from tallyforge.functions.matrices import (
    from_binary_array,
    softmax_rows,
    to_binary_array,
    to_matrix,
)
from tallyforge.functions.scoring import PROBABILITY_EPSILON
from tallyforge.models.vectors import SLICE_SCHEMA, slice_vector, sum_vectors
from tallyforge.operators.sampling import TRAIN
from tallyforge.operators.sizing import clamp_partition_count
from tallyforge.sources.files import list_names, publish_bytes, read_bytes
from tallyforge.sources.scratch import materialise, create_small_dataframe, write_table
from tallyforge.sources.tensors import Weights, tensors_from_arrow, tensors_to_arrow

HISTORY_SCHEMA = """
    epoch int, train_rows bigint, val_rows bigint,
    loss double, accuracy double, val_loss double, val_accuracy double"""

_ALL_ROWS = slice(None)
_NUM_METRICS = 4
_BATCHES_PER_CHUNK = 32
# With hash partitioning, a large shard rarely exceeds this multiple of the mean row count.
_SHARD_SKEW_FACTOR = 1.05
_log = logging.getLogger(__name__)


class Gradient(NamedTuple):
    """The gradient for selected ``rows`` of a tensor. Other rows are not updated."""

    values: np.ndarray
    rows: np.ndarray | slice = _ALL_ROWS


Gradients = dict[str, Gradient]


@dataclasses.dataclass(frozen=True, kw_only=True)
class Network(ABC):
    """Base class defining a model's hyperparameters and mini-batch forward and backward passes.

    ``shards`` is the target partition count, adjusted to keep the shard size between
    ``least_shard_rows`` and ``most_shard_rows``.
    """

    width: int
    batch_size: int
    learning_rate: float
    shards: int = 8
    least_shard_rows: int
    most_shard_rows: int = 100_000

    def description(self) -> dict:
        """Return the network type and all hyperparameters as JSON-serializable values."""
        params = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        return {"kind": type(self).__name__, **params}

    @abstractmethod
    def initial_weights(self, seed: int) -> Weights:
        """Return the initial weights for a new run."""

    @abstractmethod
    def view(self, inputs: np.ndarray, keys: np.ndarray, epoch: int | None, seed: int):
        """Preprocess stored inputs for an epoch. ``epoch=None`` disables augmentation."""

    @abstractmethod
    def scores(self, weights: Weights, features: np.ndarray) -> np.ndarray:
        """Return one row of class logits per example."""

    @abstractmethod
    def gradients(
        self, weights: Weights, features: np.ndarray, labels: np.ndarray
    ) -> Gradients:
        """Return the gradient of the batch's mean cross-entropy for each tensor."""


class EpochMetrics(NamedTuple):
    """One row of training history. Validation metrics are ``None`` without validation rows."""

    epoch: int
    train_rows: int
    val_rows: int
    loss: float
    accuracy: float
    val_loss: float | None
    val_accuracy: float | None


class TrainingResult(NamedTuple):
    """The final weights, and one history row per epoch."""

    weights: Weights
    history: DataFrame


def cross_entropy_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean cross-entropy with respect to the logits."""
    logit_grads = softmax_rows(logits)
    logit_grads[np.arange(len(labels)), labels] -= 1
    return logit_grads / len(labels)


def train(
    examples: DataFrame,
    network: Network,
    epochs: int,
    seed: int,
    output_dir: str,
    target_accuracy: float | None = None,
    separate_runs: bool = False,
    input_type: type | None = None,
) -> TrainingResult:
    """Train on the ``train`` split of ``examples`` and validate on the remaining rows.

    ``examples`` has a unique integer ``key``, a ``label``, a ``split`` and an array ``inputs``.
    Training stops after ``epochs``, or early once training accuracy reaches ``target_accuracy``.

    Each epoch's weights are checkpointed to one tensor file under ``output_dir/epochs``, with the
    history so far in its metadata. The ``history`` table is written at the end. Training resumes
    from the latest checkpoint if there is one, and raises ``ValueError`` if it was created with
    different examples or hyperparameters. With ``separate_runs``, each run gets its own
    subdirectory, so different examples or hyperparameters start a new run instead.

    ``input_type`` is a narrower NumPy dtype for storing the inputs. A lossy cast fails the job.
    """
    spark = examples.sparkSession
    checkpoint_dir = f"{output_dir}/epochs"
    source_type = to_arrow_type(
        examples.schema["inputs"].dataType.elementType
    ).to_pandas_dtype()
    input_type = input_type or source_type
    materialized_df = _materialize_examples(examples, network.width, input_type)
    summary_df = materialized_df.agg(
        count_if("training"), count("*"), bit_xor("checksum")
    )
    train_rows, total_rows, checksum = summary_df.first()
    if not train_rows:
        raise ValueError("there are no labelled rows to learn from")
    run_signature = json.dumps(
        [network.description(), seed, total_rows, checksum], sort_keys=True
    )
    run_id = hashlib.sha256(run_signature.encode()).hexdigest()
    if separate_runs:
        checkpoint_dir = f"{checkpoint_dir}/{run_id}"
    num_partitions = clamp_partition_count(
        network.shards, total_rows, network.least_shard_rows, network.most_shard_rows
    )
    checkpoint = _load_latest_checkpoint(spark, checkpoint_dir, run_id, epochs)
    weights, history = checkpoint or (network.initial_weights(seed), [])
    weights = {name: values.astype(np.float32) for name, values in weights.items()}

    def reached_target_accuracy() -> bool:
        return (
            bool(history and target_accuracy)
            and history[-1].accuracy >= target_accuracy
        )

    sharded_df = (
        materialized_df.drop("checksum").repartition(num_partitions, "key").persist()
    )
    shard_rows = math.ceil(_SHARD_SKEW_FACTOR * total_rows / num_partitions)
    runner = _ShardRunner(
        sharded_df, input_type, num_partitions, shard_rows, train_rows, network, seed
    )
    next_weights = None
    try:
        while len(history) < epochs and not reached_target_accuracy():
            epoch = len(history) + 1
            weights = next_weights or runner.descend(weights, epoch)
            if epoch < epochs and not target_accuracy:
                metric_sums, next_weights = runner.measure_and_descend(weights, epoch)
            else:
                metric_sums, next_weights = runner.measure(weights, epoch), None
            history.append(
                _build_epoch_metrics(
                    epoch, train_rows, total_rows - train_rows, metric_sums
                )
            )
            _save_checkpoint(
                spark, checkpoint_dir, run_id, _TrainingState(weights, history)
            )
            _log.info("finished %s", history[-1])
    finally:
        sharded_df.unpersist()
    history_df = create_small_dataframe(spark, history, HISTORY_SCHEMA).coalesce(1)
    return TrainingResult(weights, write_table(history_df, f"{output_dir}/history"))


def _materialize_examples(
    examples: DataFrame, width: int, input_type: type
) -> DataFrame:
    """Materialize the examples with a ``checksum`` column and ``inputs`` serialized as bytes.

    Binary inputs take only one copy to transfer in each pass. Materializing truncates the lineage,
    so neither planning an epoch nor recovering a lost shard involves the upstream query.
    """

    def serialize_inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_inputs = to_matrix(batch["inputs"], width)
            cast_inputs = raw_inputs.astype(input_type, copy=False)
            if not np.array_equal(cast_inputs, raw_inputs, equal_nan=True):
                raise ValueError(f"the inputs do not fit into {cast_inputs.dtype}")
            yield batch.drop_columns("inputs").append_column(
                "inputs", to_binary_array(cast_inputs)
            )

    df = examples.select(
        "key", "label", (col("split") == TRAIN).alias("training"), "inputs"
    )
    df = df.withColumn("checksum", xxhash64(*df.columns))
    schema = f"{df.drop('inputs').schema.toDDL()}, inputs binary"
    return materialise(df.mapInArrow(serialize_inputs, schema), "examples")


class _Shard:
    """One partition's examples. Each public method returns a vector to be summed across shards."""

    def __init__(
        self,
        batches: Iterable[pa.RecordBatch],
        input_type: type,
        number: int,
        network: Network,
        seed: int,
        expected_rows: int = 0,
    ):
        self.number = number
        self.network = network
        self.seed = seed
        # Copy and release one batch at a time so the inputs are in memory only once. Preallocate
        # the buffer, because a worker retains much of the memory freed by resizing an array.
        inputs = np.empty((expected_rows, network.width), input_type)
        num_rows = 0
        columns = []
        for batch in batches:
            start, num_rows = num_rows, num_rows + len(batch)
            if num_rows > len(inputs):
                inputs.resize((num_rows, network.width), refcheck=False)
            inputs[start:num_rows] = from_binary_array(
                batch["inputs"], network.width, input_type
            )
            columns.append(
                [np.array(batch[name]) for name in ("key", "label", "training")]
            )
        self.inputs = inputs[:num_rows]
        self.keys, self.labels, is_training = map(np.concatenate, zip(*columns))
        sorted_indices = np.argsort(self.keys)
        is_training = is_training[sorted_indices]
        self.training = sorted_indices[is_training]
        self.validation = sorted_indices[~is_training]

    def measure(self, weights: Weights, epoch: int) -> np.ndarray:
        """Return the total loss and correct prediction count for training, then validation.

        Training rows use this epoch's augmentation; validation rows are not augmented.
        """
        metric_sums = np.zeros((2, 2))
        for split_sums, indices, augmentation_epoch in zip(
            metric_sums, (self.training, self.validation), (epoch, None)
        ):
            for features, labels, batch_slices in self._views(
                indices, augmentation_epoch
            ):
                probs = softmax_rows(
                    self.network.scores(weights, features).astype(np.float64)
                )
                losses = -np.log(
                    probs[np.arange(len(labels)), labels].clip(
                        PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON
                    )
                )
                # Accumulate per mini-batch so floating-point rounding is independent of chunk size.
                for batch_slice in batch_slices:
                    split_sums[0] += losses[batch_slice].sum()
                split_sums[1] += np.count_nonzero(probs.argmax(axis=1) == labels)
        return metric_sums.ravel()

    def descend(self, start: Weights, epoch: int) -> np.ndarray:
        """Train for one epoch with Adam (Kingma and Ba, 2015), using fresh optimizer state.

        Return the flattened weights multiplied by the training row count, for weighted averaging.
        """
        rng = np.random.default_rng([self.seed % 2**64, epoch, self.number])
        optimizer = _AdamOptimizer(start)
        batches = self._batches(rng.permutation(self.training), epoch)
        for step, (features, labels) in enumerate(batches, 1):
            rate = (
                self.network.learning_rate
                * math.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            optimizer.step(
                self.network.gradients(optimizer.weights, features, labels), rate
            )
        return _flatten_weights(optimizer.weights) * len(self.training)

    def _views(self, indices: np.ndarray, epoch: int | None) -> Iterator[tuple]:
        """Yield preprocessed chunks of mini-batches as (features, labels, batch slices)."""
        num_batches = math.ceil(len(indices) / self.network.batch_size)
        batches = np.array_split(indices, num_batches) if num_batches else []
        for offset in range(0, num_batches, _BATCHES_PER_CHUNK):
            chunk = batches[offset : offset + _BATCHES_PER_CHUNK]
            chunk_indices = np.concatenate(chunk)
            features = self.network.view(
                self.inputs[chunk_indices], self.keys[chunk_indices], epoch, self.seed
            )
            bounds = itertools.pairwise(
                itertools.accumulate(map(len, chunk), initial=0)
            )
            yield features, self.labels[chunk_indices], [
                slice(start, end) for start, end in bounds
            ]

    def _batches(self, indices: np.ndarray, epoch: int) -> Iterator[tuple]:
        for features, labels, batch_slices in self._views(indices, epoch):
            for batch_slice in batch_slices:
                yield features[batch_slice], labels[batch_slice]


class _AdamOptimizer:
    """Adam optimizer holding a copy of the weights and the first and second moment estimates.

    Each is stored as a flat vector, so a dense step updates all tensors at once.
    """

    def __init__(self, start: Weights):
        self.vectors = np.zeros(
            (5, _count_parameters(start)), np.result_type(*start.values())
        )
        self.vectors[0] = _flatten_weights(start)
        self.weights, self.means, self.squares = (
            _unflatten_weights(v, start) for v in self.vectors[:3]
        )

    def step(self, gradients: Gradients, rate: float) -> None:
        """Update the weights using one batch's gradients."""
        if all(
            name in gradients and gradients[name].rows is _ALL_ROWS
            for name in self.weights
        ):
            weights, mean, square, gradient, scratch = self.vectors
            np.concatenate(
                [gradients[name].values.ravel() for name in self.weights], out=gradient
            )
            weights -= _adam_step(
                mean, square, gradient, rate, out=gradient, spare=scratch
            )
            return
        for name, (gradient, rows) in gradients.items():
            mean = self.means[name][rows]
            square = self.squares[name][rows]
            self.weights[name][rows] -= _adam_step(mean, square, gradient, rate)
            self.means[name][rows], self.squares[name][rows] = mean, square


def _adam_step(
    mean: np.ndarray,
    square: np.ndarray,
    gradient: np.ndarray,
    rate: float,
    out: np.ndarray | None = None,
    spare: np.ndarray | None = None,
) -> np.ndarray:
    """Update both moment estimates in place and return the update to subtract from the weights.

    Passing ``out`` (which may alias ``gradient``) and the scratch buffer ``spare`` avoids
    allocating new arrays.
    """
    scale = np.multiply(gradient, gradient, out=spare)
    scale *= 0.001
    square *= 0.999
    square += scale
    np.sqrt(square, out=scale)
    scale += 1e-7
    update = np.multiply(gradient, 0.1, out=out)
    mean *= 0.9
    mean += update
    np.multiply(mean, rate, out=update)
    update /= scale
    return update


@dataclasses.dataclass(frozen=True)
class _ShardRunner:
    """Runs ``_Shard`` methods as Spark jobs across all shards and averages the updated weights."""

    shards: DataFrame
    input_type: type
    parts: int
    shard_rows: int
    train_rows: int
    network: Network
    seed: int

    def measure(self, weights: Weights, epoch: int) -> np.ndarray:
        return self._sum(weights, _NUM_METRICS, [(_Shard.measure, epoch)])

    def descend(self, weights: Weights, epoch: int) -> Weights:
        return self._mean(
            self._sum(weights, _count_parameters(weights), [(_Shard.descend, epoch)]),
            weights,
        )

    def measure_and_descend(
        self, weights: Weights, epoch: int
    ) -> tuple[np.ndarray, Weights]:
        """Evaluate this epoch and train the next in a single pass."""
        steps = [(_Shard.measure, epoch), (_Shard.descend, epoch + 1)]
        totals = self._sum(weights, _NUM_METRICS + _count_parameters(weights), steps)
        return totals[:_NUM_METRICS], self._mean(totals[_NUM_METRICS:], weights)

    def _sum(
        self, weights: Weights, length: int, steps: list[tuple[Callable, int]]
    ) -> np.ndarray:
        input_type = self.input_type
        expected_rows = self.shard_rows
        network = self.network
        seed = self.seed
        broadcast_weights = self.shards.sparkSession.sparkContext.broadcast(weights)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                partition_id = TaskContext.get().partitionId()
                batches = itertools.chain([first_batch], batches)
                shard = _Shard(
                    batches, input_type, partition_id, network, seed, expected_rows
                )
                results = [
                    method(shard, broadcast_weights.value, epoch)
                    for method, epoch in steps
                ]
                yield from slice_vector(partition_id, np.concatenate(results))

        try:
            return sum_vectors(
                self.shards.mapInArrow(process_partition, SLICE_SCHEMA),
                self.parts,
                length,
            )
        finally:
            broadcast_weights.destroy()

    def _mean(self, weighted_sum: np.ndarray, template: Weights) -> Weights:
        return _unflatten_weights(
            (weighted_sum / self.train_rows).astype(np.float32), template
        )


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate(
        [values.ravel() for values in weights.values()], dtype=np.float64
    )


def _unflatten_weights(vector: np.ndarray, template: Weights) -> Weights:
    segments = np.split(
        vector, np.cumsum([values.size for values in template.values()])[:-1]
    )
    return {
        name: segment.reshape(template[name].shape)
        for name, segment in zip(template, segments)
    }


def _count_parameters(weights: Weights) -> int:
    return sum(values.size for values in weights.values())


def _build_epoch_metrics(
    epoch: int, train_rows: int, val_rows: int, metric_sums: np.ndarray
) -> EpochMetrics:
    val_metrics = (metric_sums[2:] / val_rows).tolist() if val_rows else [None, None]
    return EpochMetrics(
        epoch,
        train_rows,
        val_rows,
        *(metric_sums[:2] / train_rows).tolist(),
        *val_metrics,
    )


def epoch_file(epoch: int) -> str:
    """Return the checkpoint file name for an epoch."""
    return f"epoch-{epoch:05d}.parquet"


class _TrainingState(NamedTuple):
    """The state needed to resume a training run."""

    weights: Weights
    history: list[EpochMetrics]


def _save_checkpoint(
    spark: SparkSession, folder: str, run: str, progress: _TrainingState
) -> None:
    metadata = {"run": run, "history": progress.history}
    encoded_metadata = {name: json.dumps(value) for name, value in metadata.items()}
    table = tensors_to_arrow(progress.weights).replace_schema_metadata(encoded_metadata)
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, use_dictionary=False)
    path = f"{folder}/{epoch_file(len(progress.history))}"
    publish_bytes(spark, path, buffer.getvalue().to_pybytes())


def _load_latest_checkpoint(
    spark: SparkSession, folder: str, run: str, epochs: int
) -> _TrainingState | None:
    checkpoint_files = set(list_names(spark, folder)) & set(
        map(epoch_file, range(1, epochs + 1))
    )
    if not checkpoint_files:
        return None
    table = pq.read_table(
        pa.BufferReader(read_bytes(spark, f"{folder}/{max(checkpoint_files)}"))
    )
    metadata = {
        name.decode(): json.loads(value)
        for name, value in table.schema.metadata.items()
    }
    if metadata["run"] != run:
        raise ValueError(
            f"{folder} holds a run with another network, seed or set of examples"
        )
    history = [EpochMetrics(*row) for row in metadata["history"]]
    return _TrainingState(tensors_from_arrow(table), history)
