"""Streaming file sources for the input tables, and sink configuration for streaming queries."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tickertone.cluster import get_shuffle_partitions
from tickertone.sources import folders
from tickertone.sources.sinks import write_parquet
from tickertone.sources.tables import SCHEMAS

BATCH_BYTES_PER_TASK = 256 * 2**20


class Sink(NamedTuple):
    """Location of a streaming query's output and of the checkpoint it resumes from on restart.

    The query triggers every ``interval``, such as '60 seconds'. If unset, it processes the available data and stops.
    """

    folder: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this sink's checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def _create_file_stream_reader(
    spark: SparkSession, schema: str, max_batch_bytes: float = math.inf
) -> DataStreamReader:
    """Create a reader that sizes micro-batches by the shuffle partition count and accepts files of any age."""
    bytes_per_trigger = min(
        max_batch_bytes, BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
    )
    # By default, Spark silently ignores files more than a week older than the newest one, such as backfilled files.
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_trigger, maxFileAge="365000d"
    )


def read_stream(
    spark: SparkSession, path: str, table: str, max_batch_bytes: float = math.inf
) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` using the declared schema of ``table``.

    A backlog is processed in micro-batches sized by the shuffle partition count, capped at ``max_batch_bytes``.
    """
    return _create_file_stream_reader(spark, SCHEMAS[table], max_batch_bytes).parquet(
        str(path)
    )


def stream_appended_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the micro-batches that another query writes under ``path`` with ``append_batch``."""
    return _create_file_stream_reader(spark, schema).parquet(
        str(path), recursiveFileLookup=True
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream an input table in place, including files added later."""
    # A streaming source path cannot be a single file, so use a glob that matches only this file or folder.
    return read_stream(spark, f"{str(data_dir).rstrip('/')}/{{{table}.parquet}}", table)


def stream_in_batches(
    spark: SparkSession, data_dir: str, table: str, num_batches: int, sink: Sink
) -> DataFrame:
    """Stream an input table's backlog in ``num_batches`` micro-batches, or more if they would exceed the size limit.

    A folder is read in place. A single file cannot span micro-batches, so it is first split, without a shuffle, into
    files under ``arrivals`` in the sink folder. These are reused on restart.
    """
    path = source_path = f"{data_dir}/{table}.parquet"
    if not folders.is_folder(spark, path):
        path = f"{sink.folder}/arrivals"
        if not folders.exists(spark, f"{path}/_complete"):
            df = spark.read.schema(SCHEMAS[table]).parquet(source_path)
            write_parquet(
                df, path, maxRecordsPerFile=math.ceil(df.count() / num_batches)
            )
            folders.create_marker_file(spark, f"{path}/_complete")
    return read_stream(
        spark, path, table, folders.get_total_bytes(spark, path) // num_batches + 1
    )


def stream_landed_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream files landing anywhere under ``raw_dir`` with the ``raw_files`` schema. Spark skips empty files."""
    return (
        _create_file_stream_reader(
            spark,
            "path string, modificationTime timestamp, length bigint, content binary",
        )
        .load(str(raw_dir), "binaryFile", recursiveFileLookup=True)
        .select(
            "path", "modificationTime", make_valid_utf8(col("content").cast("string"))
        )
        .toDF("file_path", "modified_at", "content")
    )
