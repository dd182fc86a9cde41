"""What a training task holds in memory, on made-up images."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallyforge.functions.matrices import from_binary_array, to_binary_array
from tallyforge.models import epochs
from tallyforge.models.networks import Perceptron
from tests.support import collect_rows


def test_a_shard_holds_its_pixels_once():
    arrow_bytes = [pa.total_allocated_bytes()]

    def batches():
        for keys in np.arange(20_000).reshape(40, -1):
            inputs = to_binary_array(keys.astype(np.uint8)[:, None].repeat(784, axis=1))
            columns = {
                "key": keys,
                "label": keys % 10,
                "training": keys > 9,
                "inputs": inputs,
            }
            yield pa.record_batch(columns)
            arrow_bytes.append(pa.total_allocated_bytes())

    next(batches())
    tracemalloc.start()
    try:
        shard = epochs._Shard(batches(), np.uint8, 0, Perceptron(), 1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        np.array_equal(shard.inputs[:, -1], shard.keys % 256)
        and len(shard.validation) == 10
    )
    assert peak + max(arrow_bytes) - arrow_bytes[0] < 1.4 * 20_000 * 784


def test_narrower_inputs_train_alike_or_stop_the_job(spark, tmp_path):
    examples = spark.range(40).selectExpr(
        "id AS key",
        "int(id % 10) AS label",
        "'train' AS split",
        "transform(sequence(1, 784), n -> n * id % 256) AS inputs",
    )

    def history(input_type):
        folder = f"{tmp_path}/{input_type.__name__}"
        trained = epochs.train(
            examples, Perceptron(), 1, 1, folder, input_type=input_type
        )
        return collect_rows(trained.history)

    assert history(np.uint8) == history(np.int64)
    with pytest.raises(Exception, match="do not fit into int8"):
        history(np.int8)


def test_pixels_become_bytes_without_a_copy():
    pixels = np.random.default_rng(0).integers(0, 256, (50, 784), np.uint8)
    assert to_binary_array(pixels).buffers()[2].address == pixels.ctypes.data
    again = from_binary_array(to_binary_array(pixels)[2:], 784, np.uint8)
    assert again.shape == (48, 784) and again.ctypes.data == pixels[2].ctypes.data
    with pytest.raises(ValueError):
        from_binary_array(to_binary_array(pixels), 392, np.uint8)
    for matrix in (pixels, pixels[:0], pixels[::3, 5:], pixels.astype(np.int64).T):
        assert to_binary_array(matrix).to_pylist() == [row.tobytes() for row in matrix]


@pytest.mark.parametrize("expected_rows", [0, 45, 60, 70])
def test_a_shard_fills_the_room_made_for_it_and_loses_no_row_beyond(expected_rows):
    keys = np.arange(60)
    pixels = np.random.default_rng(0).integers(0, 256, (60, 784), np.uint8)
    rows = {
        "key": keys,
        "label": keys % 10,
        "training": keys > 9,
        "inputs": to_binary_array(pixels),
    }
    shard = epochs._Shard(
        pa.table(rows).to_batches(7), np.uint8, 0, Perceptron(), 1, expected_rows
    )
    assert np.array_equal(shard.inputs, pixels)
    assert len(shard.inputs.base) == max(expected_rows, 60)
