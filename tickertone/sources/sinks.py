"""Writers for job outputs. Each write overwrites the previous output, so reruns are idempotent."""

import re
import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import StructType

from tickertone.sources import folders

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Quoted fields may span lines, so CSV files are not splittable: each file is read by a single task.
MAX_CSV_ROWS = 100_000

# Entries Spark creates in an output folder: data files, marker files, staging folders and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|_|\.spark-staging-|\..+\.crc$|\w+=")

# Standard CSV quoting, with whitespace preserved and a marker that distinguishes null from an empty string.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def _get_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer in overwrite mode. Raise if ``path`` contains anything other than Spark output."""
    unexpected_names = [
        name
        for name in folders.list_child_names(rows.sparkSession, path)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected_names[0]!r}. Choose another folder."
        )
    return rows.write.mode("overwrite")


def write_parquet(rows: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame backed by the written files."""
    _get_overwrite_writer(rows, path).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Atomically append a micro-batch to a Parquet table, skipping it if it was already written."""
    spark = rows.sparkSession
    batch_path = f"{path}/batch_id={batch_id}"
    if not folders.exists(spark, batch_path):
        staging_path = f"{path}/_{uuid.uuid4().hex}"
        rows.write.parquet(staging_path)
        folders.rename(spark, staging_path, batch_path)


def write_json(rows: DataFrame, path: str, **options: str) -> None:
    """Write ``rows`` as JSON Lines, including null fields."""
    _get_overwrite_writer(rows, path).options(**options).json(
        path, ignoreNullFields=False, timestampFormat=TIMESTAMP_FORMAT
    )


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as CSV with a header and return them read back from ``path``. The round trip is lossless."""
    write_partitioned_csv(rows, path, [])
    return read_csv(rows.sparkSession, path, rows.schema)


def write_partitioned_csv(
    rows: DataFrame, path: str, partition_columns: list[str]
) -> None:
    """Write ``rows`` as partitioned CSV, with a header and at most ``MAX_CSV_ROWS`` rows per file."""
    escaped = _replace_in_string_columns(rows, r"^(\\+N)\z", r"\\$1")
    _get_overwrite_writer(escaped, path).partitionBy(partition_columns).options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_CSV_ROWS
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    escaped = (
        spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine="true").csv(path)
    )
    return _replace_in_string_columns(escaped, r"^\\(\\+N)\z", "$1")


def _replace_in_string_columns(
    rows: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    """Add or remove the escape backslash on string values that could be mistaken for the null marker."""

    def replace_in_column(column: Column) -> Column:
        return when(
            column.endswith(_CSV_OPTIONS["nullValue"]),
            regexp_replace(column, pattern, replacement),
        ).otherwise(column)

    return rows.withColumns(
        {
            name: replace_in_column(rows[name])
            for name, dtype in rows.dtypes
            if dtype == "string"
        }
    )
