"""Parallel reader for CSV files of any size, including those with multiline quoted fields.

Each file is split into blocks at line boundaries. Whether a block starts inside quotes is not known locally, so its
ending quote state and the number of records starting in it are computed for both cases. These statistics are enough
to resolve every block's state in file order, using quote parity and a prefix sum. The blocks are then parsed in
parallel, and only the fragments of records that span a block boundary are shuffled.

A blocks DataFrame has the columns ``file_path``, ``place`` (the sort key within a file) and ``data``. The line feed
between consecutive blocks is omitted.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    greatest,
    lag,
    last,
    lit,
    pmod,
    posexplode,
    repeat,
    replace,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
)

from tickertone.cluster import materialize, repartition_by_keys
from tickertone.functions.csv import count_records, has_unclosed_quote, split_records

BLOCK_BYTES = 2 << 20
MAX_BROADCAST_BLOCKS = 250_000

_BLOCK_STATE_COLUMNS = ("starts_inside", "ends_inside", "records_before")


def read_blocks(
    spark: SparkSession,
    path: str,
    glob_pattern: str = "*",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the files at or under ``path`` whose names match ``glob_pattern`` into blocks.

    Spark's text source handles file splitting and decompression on any file system available to the session.
    """

    def pack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_count = 0
        for batch in batches:
            sizes = pc.binary_length(batch["line"]).to_numpy() + 1
            file_ids = batch["file_path"].dictionary_encode().indices.to_numpy()
            block_keys = np.stack(
                [
                    file_ids,
                    batch["split"].to_numpy(),
                    (np.cumsum(sizes) - sizes) // block_bytes,
                ]
            )
            offsets = np.flatnonzero(np.diff(block_keys, prepend=-1).any(axis=0))
            data = pc.binary_join(
                pa.ListArray.from_arrays(np.append(offsets, len(batch)), batch["line"]),
                b"\n",
            )
            metadata = batch.select(["file_path", "split"]).take(offsets)
            yield metadata.append_column(
                "block", pa.array(block_count + np.arange(len(offsets)))
            ).append_column("data", data)
            block_count += len(offsets)

    lines = spark.read.text(
        str(path), lineSep="\n", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    decoded_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    return (
        lines.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            col("value").cast("binary"),
        )
        .toDF("file_path", "split", "line")
        .mapInArrow(pack_lines, "file_path string, split long, block long, data binary")
        .select(
            decoded_path.alias("file_path"),
            struct("split", "block").alias("place"),
            "data",
        )
    )


def split_into_blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split files (``file_path``, binary ``content``) into blocks and repartition them across tasks."""

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            content = file["content"]
            start = len(BOM_UTF8) if content.startswith(BOM_UTF8) else 0
            while start <= len(content):
                end = content.find(b"\n", start + block_bytes)
                end = len(content) if end < 0 else end
                yield pa.record_batch(
                    [[file["file_path"]], [start], [content[start:end]]], column_names
                )
                start = end + 1

    column_names = ["file_path", "place", "data"]
    non_null_files = files.select("file_path", "content").dropna()
    return repartition_by_keys(
        non_null_files.mapInArrow(
            split_files, "file_path string, place long, data binary"
        ),
        "file_path",
        "place",
    )


def _restore_opening_quote(in_quotes: Column) -> Column:
    """Prepend an opening quote to a block's ``text`` if ``in_quotes`` is 1; leave it unchanged if 0."""
    return concat(repeat(lit('"'), in_quotes), "text")


def _resolve_quote_state(blocks_with_stats: DataFrame) -> DataFrame:
    """Compute each block's quote state (``starts_inside``, ``ends_inside``) and record offset (``records_before``).

    Most blocks preserve the incoming state, or flip it if they contain an odd number of quotes. A stray quote in an
    unquoted field is the exception: the block may end in the same state for either input, which resets the parity.
    """
    file_window = Window.partitionBy("file_path").orderBy("place")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_if_outside, end_if_inside = (
        col("outcomes")[in_quotes]["ends_inside"] for in_quotes in (0, 1)
    )
    parity_offset = last(
        when(end_if_outside == end_if_inside, end_if_outside - col("flips")),
        ignorenulls=True,
    )
    records_started = get("outcomes", "starts_inside")["begun"]
    return (
        blocks_with_stats.select("file_path", "place", "outcomes")
        .withColumn(
            "flips", count_if(end_if_outside > end_if_inside).over(running_window)
        )
        .withColumn(
            "ends_inside",
            pmod(
                coalesce(parity_offset.over(running_window), lit(0)) + col("flips"), 2
            ).cast("int"),
        )
        .withColumn("starts_inside", lag("ends_inside", default=0).over(file_window))
        .withColumn(
            "records_before",
            F.sum(records_started).over(running_window) - records_started,
        )
        .select("file_path", "place", *_BLOCK_STATE_COLUMNS)
    )


def split_into_records(
    blocks: DataFrame, max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """Split blocks with decoded ``text`` into rows of ``file_path``, 1-based ``record_no`` and ``record``.

    The result matches a sequential parse of the whole file. Empty lines are skipped, and an unclosed quote turns the
    rest of its file into a single record.
    """
    outcomes = [
        struct(
            has_unclosed_quote(_restore_opening_quote(lit(in_quotes)))
            .cast("int")
            .alias("ends_inside"),
            (count_records(_restore_opening_quote(lit(in_quotes))) - in_quotes).alias(
                "begun"
            ),
        )
        for in_quotes in (0, 1)
    ]
    # File splits depend on the available executors, so materialize the blocks before reading them twice.
    blocks_with_stats = materialize(
        blocks.select("file_path", "place", "text", array(*outcomes).alias("outcomes"))
    )
    states = materialize(
        _resolve_quote_state(blocks_with_stats).filter(
            greatest(*_BLOCK_STATE_COLUMNS) > 0
        )
    )
    if states.count() <= max_broadcast_blocks:
        states = broadcast(states)
    resolved_blocks = blocks_with_stats.join(
        states, ["file_path", "place"], "left"
    ).fillna(0, list(_BLOCK_STATE_COLUMNS))

    starts_inside, ends_inside, records_before = map(col, _BLOCK_STATE_COLUMNS)
    # A fragment that continues a record from an earlier block is numbered 0 within its own block.
    local_record_no = col("position") + 1 - starts_inside
    is_fragment = (local_record_no == 0) | (
        (ends_inside == 1)
        & (local_record_no == get("outcomes", starts_inside)["begun"])
    )

    def explode_records(df: DataFrame) -> DataFrame:
        records = posexplode(
            split_records(_restore_opening_quote(starts_inside))
        ).alias("position", "record")
        return df.select("*", records).withColumn(
            "record_no", records_before + local_record_no
        )

    # Strip the prepended opening quote from continuation fragments.
    fragment = struct(
        "place",
        substr("record", when(local_record_no == 0, 2).otherwise(1)).alias("text"),
    )
    reassembled = (
        explode_records(resolved_blocks.filter(starts_inside + ends_inside > 0))
        .filter(is_fragment)
        .groupBy("file_path", "record_no")
        .agg(
            array_join(sort_array(collect_list(fragment))["text"], "\n").alias("record")
        )
    )
    return (
        explode_records(resolved_blocks)
        .filter(~is_fragment)
        .select(*reassembled.columns)
        .union(reassembled)
    )
