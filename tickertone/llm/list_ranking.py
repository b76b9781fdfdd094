"""List ranking: prefix sums over linked lists whose elements are distributed across partitions in any order.

Each task first ranks its local runs of consecutive elements and contracts each run into a single element. The
contracted lists are then ranked by pointer jumping (Wyllie, 1979), and the sums are propagated back to the elements.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct
from pyspark.sql.types import StructType

from tickertone.cluster import materialize, materialize_to_parquet

ELEMENTS_PER_BLOCK = 1_000_000


def _blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``block_size`` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= block_size:
            table = pa.Table.from_batches(buffer)
            yield table[:block_size]
            buffer = table[block_size:].to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _contract_block(block: pa.Table, weight_columns: Sequence[str]) -> pa.Table:
    """Compute prefix sums along each run within the block. A ``run`` is identified by the id of its last element.

    ``previous`` is replaced by the predecessor of the whole run, which ends another run and is therefore that run's id.
    """
    row_idx = np.arange(len(block))
    prev_idx = pc.index_in(block["previous"], block["id"]).fill_null(-1).to_numpy()
    head_idx = np.where(prev_idx < 0, row_idx, prev_idx)
    weights = np.column_stack([block[name].to_numpy() for name in weight_columns])
    # ``sums`` covers the range from ``head_idx`` (exclusive) to the current element; each iteration doubles that range.
    sums = np.where((prev_idx < 0)[:, None], 0, weights)
    for _ in range(len(block).bit_length()):
        sums = sums + sums[head_idx]
        head_idx = head_idx[head_idx]
    if (prev_idx[head_idx] >= 0).any():
        raise ValueError("The elements form a ring.")
    tail_idx = np.setdiff1d(row_idx, prev_idx)
    tail_by_head = np.zeros_like(row_idx)
    tail_by_head[head_idx[tail_idx]] = tail_idx
    updates = {
        "previous": block["previous"].take(head_idx),
        **dict(zip(weight_columns, (sums + weights[head_idx]).T)),
    }
    columns = {name: updates.get(name, block[name]) for name in block.column_names}
    return pa.table(columns | {"run": block["id"].take(tail_by_head[head_idx])})


def _contract_lists(
    elements: DataFrame, weight_columns: Sequence[str], block_elements: int
) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_elements):
            yield from _contract_block(block, weight_columns).to_batches()

    return materialize(
        elements.mapInArrow(
            contract_partition, StructType([*elements.schema]).add("run", "long")
        )
    )


def _jump_pointers(runs: DataFrame, weight_columns: Sequence[str]) -> DataFrame:
    """Compute each run's prefix sums by pointer jumping. After k rounds they cover the 2 ** k runs ending at that run.

    Each round is a join written to shared storage. No two runs share a predecessor, so the join key is not skewed.
    """
    runs = materialize(runs)
    sums = [
        (col(name) + coalesce(col("earlier")[name], lit(0))).alias(name)
        for name in weight_columns
    ]
    is_pending = col("previous").isNotNull()
    prev_pending_count = None
    while pending_count := runs.filter(is_pending).count():
        if pending_count == prev_pending_count:
            raise ValueError("The elements form a ring.")
        predecessors = runs.select(
            col("id").alias("previous"),
            struct("previous", *weight_columns).alias("earlier"),
        )
        updated_runs = (
            runs.filter(is_pending)
            .join(predecessors, "previous", "left")
            .select("id", "earlier.previous", *sums)
        )
        runs = materialize_to_parquet(
            runs.filter(~is_pending).union(updated_runs).hint("rebalance")
        )
        prev_pending_count = pending_count
    return runs


def rank_lists(
    elements: DataFrame,
    weight_columns: Sequence[str],
    block_elements: int = ELEMENTS_PER_BLOCK,
) -> DataFrame:
    """Replace each of the ``weight_columns`` with its inclusive prefix sum along the element's linked list.

    Each element has a unique long ``id`` and points to its predecessor with ``previous``. A list starts where that is
    null or unknown. Weights of 1 give positions, null weights count as 0, and a cycle raises an error. Other columns
    are kept, except ``previous`` and ``run``. Partitioning affects performance but not the result: the more adjacent
    elements share a block of ``block_elements`` rows, the fewer and smaller the joins.
    """
    weight_casts = {
        name: coalesce(col(name).cast("long"), lit(0)) for name in weight_columns
    }
    id_casts = {name: col(name).cast("long") for name in ("id", "previous")}
    local_ranks = _contract_lists(
        elements.drop("run").withColumns(weight_casts | id_casts),
        weight_columns,
        block_elements,
    )
    runs = local_ranks.filter(col("id") == col("run")).select(
        "id", "previous", *weight_columns
    )
    # Runs that fit in one block can be ranked in a single task, without a join, and are small enough to broadcast.
    if runs.count() <= block_elements:
        ranked_runs = broadcast(
            _contract_lists(runs.repartition(1), weight_columns, block_elements)
        )
    else:
        ranked_runs = _jump_pointers(runs, weight_columns)
    ranked_runs = ranked_runs.select(
        col("id").alias("previous"), struct(*weight_columns).alias("run")
    )
    prefix_sums = {
        name: col(name) + coalesce(col("run")[name], lit(0)) for name in weight_columns
    }
    return (
        local_ranks.drop("run")
        .join(ranked_runs, "previous", "left")
        .withColumns(prefix_sums)
        .drop("previous", "run")
    )
