"""Train a multilayer perceptron on sliding windows without materialising them.

Consecutive windows overlap in all but one day, so storing them as vectors takes ``length`` times the space of the daily
rows. Instead, partitions cache blocks of daily rows. On each pass, tasks slice their windows from these blocks and
Spark sums the gradients. The layers, loss and weight layout match MLlib's multilayer perceptron with two classes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit

from tickertone.cluster import materialize
from tickertone.models.linear import log_losses, sigmoid
from tickertone.sources.tables import BAR_KEY

_WINDOW_BATCH_SIZE = 1_024

# L-BFGS history size, gradient convergence tolerance and Wolfe constants (sufficient decrease, curvature), as in MLlib.
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_DECREASE, _FLATTENING = 1e-4, 0.9
_MAX_LINE_SEARCH_STEPS = 20


class WindowBlocks:
    """Sliding windows over ``days``, multiplied by ``input_scale``. As a context manager, caches blocks on executors.

    Each row with a ``split`` has a window of the scaled ``columns`` of the preceding days, which must belong to the
    same symbol. Block boundaries depend only on ``partitions``, not on the number of tasks that process them.
    """

    def __init__(
        self,
        days: DataFrame,
        columns: Sequence[str],
        input_scale: np.ndarray,
        layers: Sequence[int],
        partitions: int,
    ) -> None:
        self._width = len(columns)
        self._emphasis = input_scale
        self._layers = layers

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            values = np.zeros(len(input_scale), np.float32)
            for batch in batches:
                values = np.append(
                    values[-len(input_scale) :], batch["step"].flatten().to_numpy()
                )
                arrays = {
                    "values": values,
                    "labels": batch["label"].to_numpy(),
                    "parts": batch["part"].to_numpy(),
                }
                yield pa.record_batch(
                    {name: [array.tobytes()] for name, array in arrays.items()}
                )

        time_steps = days.select(
            *BAR_KEY,
            F.array(*columns).cast("array<float>").alias("step"),
            coalesce("label", lit(0)).cast("byte").alias("label"),
            coalesce(array_position(lit(["train", "test"]), col("split")), lit(0))
            .cast("byte")
            .alias("part"),
        )
        sorted_steps = time_steps.repartition(
            partitions, "symbol"
        ).sortWithinPartitions(*BAR_KEY)
        blocks = materialize(
            sorted_steps.mapInArrow(
                pack_blocks, "values binary, labels binary, parts binary"
            )
        )
        self._blocks = blocks.coalesce(
            days.sparkSession.sparkContext.defaultParallelism
        ).rdd.map(tuple)

    def __enter__(self) -> "WindowBlocks":
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def loss(self, weights: np.ndarray, *splits: str) -> tuple[float, np.ndarray]:
        """Return the mean log loss and its gradient over the windows in ``splits``."""
        width = self._width
        layers = self._layers
        split_mask = np.array([False, "train" in splits, "test" in splits])
        scale = np.ones(len(weights))
        scale[: layers[0] * layers[1]] = self._emphasis.repeat(layers[1])
        scaled_weights = np.float32(weights * scale)

        def aggregate_partition(blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
            sums = np.zeros(2 + len(scaled_weights))
            matrices = _unpack_weights(scaled_weights, layers)
            gradients = _unpack_weights(sums[2:], layers)
            for values, labels, codes in blocks:
                windows = sliding_window_view(
                    np.frombuffer(values, np.float32), layers[0]
                )[::width]
                labels = np.frombuffer(labels, np.int8)
                rows = np.flatnonzero(split_mask[np.frombuffer(codes, np.int8)])
                for start in range(0, len(rows), _WINDOW_BATCH_SIZE):
                    batch = rows[start : start + _WINDOW_BATCH_SIZE]
                    sums[:2] += len(batch), _forward_backward(
                        windows[batch], labels[batch], matrices, gradients
                    )
            yield sums

        # Each extra treeReduce level adds a shuffle, which is only worthwhile with hundreds of tasks.
        depth = max(1, math.ceil(math.log(self._blocks.getNumPartitions(), 256)))
        sums = self._blocks.mapPartitions(aggregate_partition).treeReduce(add, depth)
        return sums[1] / sums[0], sums[2:] * scale / sums[0]

    def descend(self, weights: np.ndarray, max_iter: int, *splits: str) -> np.ndarray:
        """Return the weights after up to ``max_iter`` L-BFGS iterations on the windows in ``splits``."""
        return _minimise_lbfgs(
            lambda trial_weights: self.loss(trial_weights, *splits), weights, max_iter
        )


def _unpack_weights(weights: np.ndarray, layers: Sequence[int]) -> list[np.ndarray]:
    """Return a view of each layer's weights, with shape (n_in + 1, n_out) and the biases in the last row."""
    offsets = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(layers)])
    return [
        chunk.reshape(-1, n_out)
        for chunk, n_out in zip(np.split(weights, offsets), layers[1:])
    ]


def _forward_backward(
    x: np.ndarray,
    y: np.ndarray,
    matrices: list[np.ndarray],
    gradients: list[np.ndarray],
) -> float:
    """Return the total log loss of a batch of windows and accumulate its gradient into ``gradients`` in place."""
    # Use shape (n_units, n_windows) so that every operation is vectorised along long rows.
    activations = [x.T]
    for matrix in matrices[:-1]:
        activations.append(
            sigmoid(matrix[:-1].T @ activations[-1] + matrix[-1, :, None])
        )
    weight_diff = matrices[-1][:, 1] - matrices[-1][:, 0]
    margins = weight_diff[:-1] @ activations[-1] + weight_diff[-1]
    residuals = sigmoid(margins) - y
    ones = np.ones_like(margins)
    deltas = np.array([-residuals, residuals])
    for activation, matrix, gradient in zip(
        activations[::-1], matrices[::-1], gradients[::-1]
    ):
        gradient[:-1] += (deltas @ activation.T).T
        gradient[-1] += deltas @ ones
        if activation is not activations[0]:
            deltas = matrix[:-1] @ deltas * activation * (1 - activation)
    return log_losses(margins, y).sum(dtype=float)


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise ``loss_fn`` with L-BFGS, stopping early on a near-zero gradient or a failed Wolfe line search."""
    (loss, gradient), history = loss_fn(weights), []
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= max(_TOLERANCE * loss, 1e-8):
            break
        direction = _compute_search_direction(gradient, history[-_LBFGS_HISTORY_SIZE:])
        slope = gradient @ direction
        step_size = 1.0
        lower_bound = 0.0
        upper_bound = None
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = loss_fn(weights + step_size * direction)
            if not new_loss <= loss + _DECREASE * step_size * slope:
                upper_bound = step_size
            elif new_gradient @ direction < _FLATTENING * slope:
                lower_bound = step_size
            else:
                break
            step_size = (
                4 * step_size
                if upper_bound is None
                else lower_bound + (upper_bound - lower_bound) / 4
            )
        else:
            break
        history.append((step_size * direction, new_gradient - gradient))
        weights = weights + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return weights


def _compute_search_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS direction by two-loop recursion. With no history, return the unit-length negative gradient."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
