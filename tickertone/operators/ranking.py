"""Ranks, running sums and lags within groups that may be too large for one task.

A plain window sends a whole group to one task. These operators split each group into buckets, apply the window per
bucket, and combine the results using one summary row per bucket. The results are exact.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    explode,
    lag,
    least,
    lit,
    max_by,
    md5,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from tickertone.cluster import materialize, repartition_by_keys, get_shuffle_partitions

MAX_MERGED_ROWS = 5_000_000
MAX_COPIES_PER_RUN = 10_000

_RANGE_BUCKETS_PER_TASK = 8


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int, salt: str
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. ``salt`` should name a high-cardinality column."""
    salt_bucket = pmod(xxhash64(salt), lit(get_shuffle_partitions(df.sparkSession)))
    bucket_window = Window.partitionBy(*keys, salt_bucket).orderBy(*order_by)
    candidates = df.withColumn("rank", row_number().over(bucket_window)).filter(
        col("rank") <= k
    )
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    return candidates.withColumn("rank", row_number().over(group_window)).filter(
        col("rank") <= k
    )


def top_k_by_count(df: DataFrame, count: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest ``count``.

    ``orderBy().limit()`` merges every partition's top ``k`` rows in one task. If that could exceed
    ``MAX_MERGED_ROWS``, rows are first filtered by the minimum qualifying count, found from a histogram of the counts.
    """
    if k * get_shuffle_partitions(df.sparkSession) > MAX_MERGED_ROWS:
        histogram = df.groupBy(count).agg(F.count("*").alias("rows"))
        offsets = histogram.withColumn(
            "ahead", F.sum("rows").over(Window.orderBy(desc(count))) - col("rows")
        )
        df = df.filter(
            col(count) >= offsets.filter(col("ahead") < k).agg(F.min(count)).scalar()
        )
    return df.orderBy(desc(count), tie_breaker).limit(k)


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy``, a deterministic 1-based index that distinguishes duplicate rows.

    Duplicates are collapsed to counts before the shuffle, then re-expanded in chunks distributed across tasks.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = row_counts.withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(MAX_COPIES_PER_RUN)))
    )
    chunk_end = least(col("_first") + (MAX_COPIES_PER_RUN - 1), "_copies")
    return repartition_by_keys(chunks, *chunks.columns).select(
        *df.columns, explode(sequence("_first", chunk_end)).alias("copy")
    )


def draw(row_id: Column | str, seed: int) -> Column:
    """Return a pseudo-random sort key hashed from the seed and row id, independent of input order and partitioning."""
    return md5(concat(lit(f"{seed}:"), row_id))


def with_random_rank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, ordered by the ``draw`` column, and the ``group_size``.

    ``draw`` is uniformly distributed for distinct ids, so its prefix splits groups into even buckets without sampling.
    """
    prefix_length = math.ceil(
        math.log(_RANGE_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), 16)
    )
    bucketed = df.withColumn("_piece", substring("draw", 1, prefix_length))
    bucket_sizes = bucketed.groupBy(*keys, "_piece").count()
    offsets = with_running_sums(
        bucket_sizes, keys, [col("_piece")], "count", small_groups=True
    ).select(
        *keys,
        "_piece",
        (col("running_count") - col("count")).alias("_before"),
        col("total_count").alias("_size"),
    )
    local_rank = row_number().over(Window.partitionBy(*keys, "_piece").orderBy("draw"))
    ranked = (
        repartition_by_keys(bucketed, *keys, "_piece")
        .withColumn("_place", local_rank)
        .join(offsets, [*keys, "_piece"])
    )
    position = col("_before") + col("_place")
    return ranked.select(
        *df.columns, position.alias("position"), col("_size").alias("group_size")
    )


def _assign_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a range bucket id. Boundaries are sampled, so the result is materialized to keep it stable across reads."""
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_piece", spark_partition_id()
        )
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    *columns: str,
    small_groups: bool = False,
) -> DataFrame:
    """Add ``running_<column>``, the sum up to and including the current row, and the group's ``total_<column>``.

    Set ``small_groups`` to skip bucketing when every group is known to fit in one task, e.g. a symbol's daily rows.
    """
    if small_groups:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        group_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_sums = {
            f"running_{name}": F.sum(name).over(running_window) for name in columns
        }
        return df.withColumns(
            running_sums
            | {f"total_{name}": F.sum(name).over(group_window) for name in columns}
        )
    bucketed = _assign_range_buckets(df, keys, order_by)
    bucket_totals = bucketed.groupBy(*keys, "_piece").agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    offsets = with_running_sums(
        bucket_totals, keys, [col("_piece")], *columns, small_groups=True
    ).select(
        *keys,
        "_piece",
        *[
            (col(f"running_{name}") - col(name)).alias(f"_before_{name}")
            for name in columns
        ],
        *[f"total_{name}" for name in columns],
    )
    bucket_window = (
        Window.partitionBy(*keys, "_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = bucketed.withColumns(
        {f"_within_{name}": F.sum(name).over(bucket_window) for name in columns}
    )
    return local_sums.join(offsets, [*keys, "_piece"]).select(
        *df.columns,
        *[
            (col(f"_before_{name}") + col(f"_within_{name}")).alias(f"running_{name}")
            for name in columns
        ],
        *[f"total_{name}" for name in columns],
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's ``columns`` by ascending ``order_by``; null on a group's first row."""
    bucketed = _assign_range_buckets(df, keys, [col(name) for name in order_by])
    values = struct(*columns)
    bucket_ends = bucketed.groupBy(*keys, "_piece").agg(
        max_by(values, struct(*order_by)).alias("_last")
    )
    previous_ends = bucket_ends.withColumn(
        "_last", lag("_last").over(Window.partitionBy(*keys).orderBy("_piece"))
    )
    lagged = bucketed.withColumn(
        "_previous",
        lag(values).over(Window.partitionBy(*keys, "_piece").orderBy(*order_by)),
    )
    previous = coalesce("_previous", "_last").alias("previous")
    return lagged.join(previous_ends, [*keys, "_piece"]).select(*df.columns, previous)
