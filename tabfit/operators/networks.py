"""Train Spark's feed-forward classifier on mini-batches, on all partitions of a table at once.

A full pass per step makes a network of a large table take hours.  Here every
partition goes over its own rows in small batches, all starting from the same
weights, and the average of their results starts the next round.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most and fewest rows that one partition trains on; small tables are spread less.
MOST_ROWS, FEWEST_ROWS = 500_000, 12_800
# Fewest batches of a round: small partitions are gone over several times.
ROUND_STEPS = 1000
RATE, MEAN_DECAY, SQUARE_DECAY = 0.005, 0.9, 0.999


def layer_weights(flat: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix and bias of each layer, as views of the weights in the order Spark keeps them."""
    out, at = [], 0
    for wide, units in itertools.pairwise(layers):
        end = at + wide * units
        out.append((flat[at:end].reshape(wide, units), flat[end : end + units]))
        at = end + units
    return out


def first_weights(layers: Sequence[int], seed: int) -> np.ndarray:
    """Random weights, smaller for layers with more inputs; Spark's trainer starts from the same range."""
    rng = np.random.default_rng(seed)
    sizes = [((wide + 1) * units, wide) for wide, units in itertools.pairwise(layers)]
    return np.concatenate([rng.uniform(-2.4, 2.4, size) / wide for size, wide in sizes]).astype(np.float32)


def outputs(rows: np.ndarray, net: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The rows and what every layer makes of them: sigmoid units, class probabilities at the end."""
    out = [rows]
    for matrix, bias in net[:-1]:
        out.append(0.5 + 0.5 * np.tanh(0.5 * (out[-1] @ matrix + bias)))
    last = out[-1] @ net[-1][0] + net[-1][1]
    last = np.exp(last - last.max(axis=1, keepdims=True))
    return [*out, last / last.sum(axis=1, keepdims=True)]


def gradient(rows: np.ndarray, labels: np.ndarray, flat: np.ndarray, layers: Sequence[int]) -> np.ndarray:
    """Gradient of the rows' mean log-loss."""
    net, slopes = layer_weights(flat, layers), np.empty_like(flat)
    out = outputs(rows, net)
    error = out[-1]
    error[np.arange(len(rows)), labels] -= 1
    error /= len(rows)
    for i, (matrix, bias) in reversed(list(enumerate(layer_weights(slopes, layers)))):
        np.matmul(out[i].T, error, out=matrix)
        error.sum(axis=0, out=bias)
        if i:
            error = (error @ net[i][0].T) * out[i] * (1 - out[i])
    return slopes


def training_blocks(encoded: DataFrame, held_back: str) -> DataFrame:
    """Rows of ``features`` and ``label`` in random order, many in one binary value.

    Column ``held_back`` (boolean) is kept for each block.
    """
    count = encoded.count()
    cores = encoded.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(cores, count // FEWEST_ROWS), math.ceil(count / MOST_ROWS))
    rows = encoded.select(vector_to_array("features", "float32").alias("features"), F.col("label").cast("float"), held_back)
    rows = rows.repartition(parts).withColumn("place", F.xxhash64(F.monotonically_increasing_id()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, held = batch["label"].to_numpy(), batch[held_back].to_numpy(zero_copy_only=False)
            values = batch["features"].flatten().to_numpy().reshape(len(labels), -1)
            values = np.column_stack([values, labels]).astype(np.float32)
            kinds = [kind for kind in (False, True) if (held == kind).any()]
            blocks = [values[held == kind].tobytes() for kind in kinds]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary()), pa.array(kinds, pa.bool_())], ["block", held_back])

    return rows.sortWithinPartitions("place").drop("place").mapInArrow(pack, f"block binary, {held_back} boolean")


def unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of each block."""
    for batch in batches:
        for block in batch["block"]:
            values = np.frombuffer(block.as_buffer(), np.float32).reshape(-1, width + 1)
            yield values[:, :-1], values[:, -1].astype(np.int64)


def log_loss(blocks: DataFrame, flat: np.ndarray, layers: Sequence[int]) -> float:
    """Mean log-loss of the network over all rows; infinite if there are none."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = layer_weights(flat, layers)
        for rows, labels in unpacked(batches, layers[0]):
            right = outputs(rows, net)[-1][np.arange(len(rows)), labels]
            loss = -np.log(np.maximum(right, 1e-15), dtype=np.float64).sum()
            yield pa.RecordBatch.from_pydict({"loss": [loss], "n": [len(rows)]})

    loss, n = blocks.mapInArrow(add, "loss double, n long").agg(F.sum("loss"), F.sum("n")).first()
    return loss / n if n else math.inf


def training_rounds(
    blocks: DataFrame, layers: Sequence[int], seed: int, batch_size: int, max_passes: int
) -> Iterator[tuple[int, np.ndarray]]:
    """The passes over the rows so far and the weights, after every round.

    Steps follow Adam's rule, whose running means are averaged like the weights.
    """
    start = np.zeros((3, len(first_weights(layers, seed))), np.float32)
    start[0] = first_weights(layers, seed)
    steps, passes, turn = 0, 0, 0

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, taken, seen, kept = start.copy(), steps, 0, []
        weights, mean, square = state
        rng = np.random.default_rng([seed, turn])
        rate = RATE / math.sqrt(turn + 1)

        def learn(rows: np.ndarray, labels: np.ndarray) -> int:
            nonlocal taken
            order = rng.permutation(len(rows))
            rows, labels = rows[order], labels[order]
            for at in range(0, len(rows), batch_size):
                slope = gradient(rows[at : at + batch_size], labels[at : at + batch_size], weights, layers)
                taken += 1
                mean[:] += (1 - MEAN_DECAY) * (slope - mean)
                square[:] += (1 - SQUARE_DECAY) * (slope * slope - square)
                scale = math.sqrt(1 - SQUARE_DECAY**taken) / (1 - MEAN_DECAY**taken)
                weights[:] -= rate * scale * mean / (np.sqrt(square) + 1e-8)
            return len(rows)

        for rows, labels in unpacked(batches, layers[0]):
            if seen < ROUND_STEPS * batch_size:
                kept.append((rows, labels))
            seen += learn(rows, labels)
        again = min(math.ceil(ROUND_STEPS * batch_size / seen), max_passes - passes) if seen else 1
        for _ in range(again - 1):
            for rows, labels in kept:
                learn(rows, labels)
        if seen:
            yield pa.RecordBatch.from_pydict(
                {"state": [state.tobytes()], "n": [seen], "steps": [taken], "passes": [again]}
            )

    while passes < max_passes:
        done = blocks.mapInArrow(train, "state binary, n long, steps long, passes long").collect()
        if not done:
            yield passes, start[0]
            return
        states = np.array([np.frombuffer(r["state"], np.float32) for r in done], np.float64)
        start = np.average(states, axis=0, weights=[r["n"] for r in done]).reshape(start.shape).astype(np.float32)
        steps, passes, turn = max(r["steps"] for r in done), passes + max(r["passes"] for r in done), turn + 1
        yield passes, start[0]
