"""Hilbert curve sharding for data skipping: a filter on any of several metadata columns can prune most files.

Each dimension is binned into equal-frequency buckets, and rows are sorted along a Hilbert curve through the resulting
grid and split into equal-sized shards. The curve preserves locality, so each shard covers a compact bounding box.
Only the single shuffle that writes the shards reads full rows; all other steps read just the metadata columns.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    crc32,
    floor,
    lit,
    octet_length,
    pandas_udf,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from tickertone.cluster import materialize, resolve_output_dir, get_shuffle_partitions
from tickertone.operators.ranking import with_running_sums

DIMENSIONS = ("lang", "source", "n_chars")

# A row's sort key is an integer exactly representable as a double: its Hilbert index followed by bits of its id hash.
_POSITION_BITS = 52
# Rows at least this many times the mean size are always included in the size-weighted sample.
_LARGE_ROW_FACTOR = 16


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates in ``[0, 2 ** bits)`` (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    # From the coarsest level down, undo the reflection or axis swap that each sub-cube applies.
    for level in levels:
        for axis in axes:
            is_bit_set = (axis & level) != 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_bit_set, level - 1, swap_mask)
            axis ^= swap_mask
    gray = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | axis >> bit & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


def _quantile_bucket(df: DataFrame, dimension: str, bits: int) -> Column:
    """Map each value to a quantile bucket based on its midrank among all rows, sorted ascending with nulls first."""
    counts_df = df.groupBy(col(dimension).alias("value")).count()
    mid_quantile = (col("running_count") - col("count") / 2) / col("total_count")
    buckets = (
        with_running_sums(counts_df, [], [col("value")], "count")
        .where(col("value").isNotNull())
        .groupBy(floor(mid_quantile * 2**bits).alias("number"))
        .agg(F.min("value").alias("lowest"))
        .orderBy("number")
        .collect()
    )
    index = size(
        F.filter(
            lit([bucket.lowest for bucket in buckets]),
            lambda bound: bound <= col(dimension),
        )
    )
    return lit(np.array([0, *(bucket.number for bucket in buckets)]))[index]


def assign_shards(
    df: DataFrame,
    n_shards: int = 16,
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = 6,
    id_column: str = "doc_id",
    size_column: str | None = None,
) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` and ``slot`` (a contiguous, zero-based row index within the shard).

    Shard row counts differ by at most one. A dimension can have any orderable type and is binned into ``2 ** bits``
    buckets, with nulls in the first. Ties within a grid cell are broken by id hash, so frequent values are spread
    across tasks and shards without skew. Rows with null or duplicate ids each get a slot. Empty input returns an empty
    DataFrame. ``size_column`` does not affect the result, but allocates more tasks to curve ranges with large rows.
    """
    tie_bits = _POSITION_BITS - bits * len(dimensions)
    if n_shards < 1 or not 16 <= tie_bits < _POSITION_BITS:
        raise ValueError(
            f"This needs a shard or more, and 1 to {_POSITION_BITS - 16} bits over all dimensions."
        )

    @pandas_udf("long")
    def curve_index(coords: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(coords.to_numpy(), bits))

    coords = struct(
        *[
            _quantile_bucket(df, name, bits).alias(f"cell_{i}")
            for i, name in enumerate(dimensions)
        ]
    )
    indexed_df = df.select(
        struct("*").alias("row"),
        curve_index(coords).alias("curve_index"),
        pmod(xxhash64(id_column), 2**tie_bits).alias("tie"),
        (col(size_column) if size_column else lit(None)).cast("double").alias("size"),
    ).withColumn(
        "place", (col("curve_index") * 2**tie_bits + col("tie")).cast("double")
    )

    # Range partitions with fixed boundaries and exact row counts let each task number its rows independently.
    keys_df = materialize(indexed_df.select("place", "size"))
    n_tasks = get_shuffle_partitions(df.sparkSession)
    # Choose boundaries that balance both row count and, through size-weighted sampling, data size.
    size_cutoff = (
        pmod(xxhash64("place"), 1024)
        / 1024
        * _LARGE_ROW_FACTOR
        * keys_df.agg(avg("size")).first()[0]
    )
    probs = [i / n_tasks for i in range(1, n_tasks)]
    sample_df = keys_df.where(size_cutoff < col("size"))
    quantiles = [
        q
        for src_df in (keys_df, sample_df)
        for q in src_df.approxQuantile("place", probs, 0.1 / n_tasks)
    ]
    splits = sorted({-1.0, 0.0, *quantiles, 2.0**_POSITION_BITS})
    bucketizer = Bucketizer(splits=splits, inputCol="place", outputCol="stretch")
    row_counts = dict(
        bucketizer.transform(keys_df).groupBy("stretch").count().collect()
    )
    *partition_offsets, n_rows = accumulate(
        (row_counts.get(i, 0) for i in range(len(splits) - 1)), initial=0
    )

    local_row_number = row_number().over(
        Window.partitionBy("stretch").orderBy("place", col("row")[id_column])
    )
    position = col("position")
    shard = col("shard")
    shard_start = call_function("div", shard * n_rows + (n_shards - 1), lit(n_shards))
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in df.drop("curve_index", "shard", "slot").columns
    ]
    return (
        bucketizer.transform(indexed_df)
        .withColumn("stretch", col("stretch").cast("int"))
        .repartitionById(len(partition_offsets), "stretch")
        .withColumn(
            "position",
            lit(np.array(partition_offsets))[col("stretch")] + local_row_number - 1,
        )
        .withColumn(
            "shard", call_function("div", position * n_shards, lit(max(n_rows, 1)))
        )
        .select(
            *passthrough_columns,
            "curve_index",
            shard.cast("int").alias("shard"),
            (position - shard_start).alias("slot"),
        )
    )


def shard_bounds(
    sharded_df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each shard's row count and per-dimension min/max values, which readers can use to prune shards."""
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 16,
) -> DataFrame:
    """Write all documents to ``shards``, partitioned by shard, and their min/max statistics to ``shard_bounds``.

    Returns a per-document report of the written data. Null text is treated as empty, with size 1 and checksum 0.
    Long texts are stored in full and count as one row. Fails if the output already exists.
    """
    base_path = resolve_output_dir(spark, output_dir, "shard_documents")
    sharded_df = assign_shards(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        n_shards,
        size_column="n_chars",
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        f"{base_path}/shards", partitionBy="shard", compression="zstd"
    )
    written_df = spark.read.schema(sharded_df.schema).parquet(f"{base_path}/shards")
    shard_bounds(written_df).write.parquet(f"{base_path}/shard_bounds")
    text = coalesce("text", lit(""))
    return written_df.select(
        "doc_id",
        (octet_length(text) + 1).cast("long").alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
