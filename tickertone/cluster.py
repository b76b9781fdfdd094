"""Cluster utilities: shared storage, checkpointing, partition sizing and concurrent actions."""

import logging
import math
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tickertone.sources import folders

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

MAX_ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 10_000
SCAN_BYTES_PER_TASK = 16 * 2**20


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tickertone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return the ``chosen`` output directory, defaulting to a unique path on shared storage."""
    if chosen:
        return str(chosen).rstrip("/")
    output_dir = f"{get_shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
    logger.info("No folder was given, so the outputs go to %s.", output_dir)
    return output_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory on shared storage and read them back.

    Use this instead of ``materialize`` for iterative self-joins. A checkpoint inherits the planner's size estimate,
    which each self-join squares, so after twenty iterations the estimate has millions of digits and planning stalls.
    A Parquet table's estimate comes from its file sizes. Unlike a checkpoint, it is not removed by Spark's cleaner.
    """
    path = f"{get_shared_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for ``n_rows`` that uses the available cores and respects ``MAX_ROWS_PER_TASK``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def repartition_by_keys(
    rows: DataFrame, *keys: str | Column, waves: int = 1
) -> DataFrame:
    """Repartition by ``keys`` before CPU-heavy work.

    The partition count is explicit because adaptive query execution sizes partitions by bytes and would coalesce them.
    ``waves`` multiplies the count, as smaller tasks reduce skew when the cost per group varies widely.
    """
    return rows.repartition(waves * get_shuffle_partitions(rows.sparkSession), *keys)


def distinct_in_tasks(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Deduplicate ``rows`` into ``tasks`` partitions, hashed by ``keys`` (all columns by default).

    A plain ``distinct`` builds a hash table over each input split and then over each shuffle partition. Repartitioning
    before both steps keeps those tables small. Duplicates within a split are still removed first, which avoids hot
    keys in the second step.
    """
    with_split_df = rows.withColumn("_split", spark_partition_id())
    partial_df = (
        with_split_df.repartition(tasks, *with_split_df.columns)
        .distinct()
        .drop("_split")
    )
    return partial_df.repartition(tasks, *(keys or rows.columns)).distinct()


def materialize_distinct(rows: DataFrame) -> DataFrame:
    """Deduplicate and checkpoint ``rows``, computing the input only once and sizing partitions by row count."""
    rows = materialize(rows)
    return materialize(
        distinct_in_tasks(
            rows, estimate_num_partitions(rows.sparkSession, rows.count())
        )
    )


def materialize_balanced(rows: DataFrame, *keys: str) -> DataFrame:
    """Checkpoint rows from few or skewed partitions, repartitioning by ``keys`` if they exceed ``MAX_ROWS_PER_TASK``."""
    rows = materialize(rows)
    if (n_rows := rows.count()) <= MAX_ROWS_PER_TASK:
        return rows
    return materialize(
        rows.repartition(estimate_num_partitions(rows.sparkSession, n_rows), *keys)
    )


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan evenly before CPU-heavy work if it has no more splits than there are cores.

    The partition count is the smallest multiple of the core count that keeps each task within ``SCAN_BYTES_PER_TASK``
    of input. Scans with more splits are returned unchanged, since an idle core picks up the next split.
    """
    spark = df.sparkSession
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores:
        return df
    total_bytes = sum(
        folders.get_total_bytes(spark, unquote(file)) for file in df.inputFiles()
    )
    return df.repartition(
        num_cores * max(1, math.ceil(total_bytes / (num_cores * SCAN_BYTES_PER_TASK)))
    )


def share(spark: SparkSession, value: Result) -> Callable[[], Result]:
    """Broadcast a bounded-size object, using cloudpickle to include its classes, and return a loader for tasks."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
