"""Test helpers for writing input tables, reading results and comparing rows."""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickertone.plans.sql import load_statement
from tickertone.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(offset: int) -> date:
    """The ``number``-th day of the small markets that the tests build."""
    return date(2022, 1, 1) + timedelta(days=offset)


def write_file(path: Path, table: str, rows: list) -> None:
    """Write an input table to Parquet. Each row is a dict or a tuple of values for the leading columns."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_file(Path(data_dir, f"{table}.parquet"), table, tables.get(table, []))
    return str(data_dir)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def read_json(output_dir: Path) -> list[dict]:
    """Read the records from all JSON Lines files under ``output_dir``."""
    return [
        json.loads(line)
        for part_file in sorted(Path(output_dir).rglob("*.json"))
        for line in part_file.open(encoding="utf-8")
    ]


def run_sql(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.register(
                table, pq.read_table(Path(data_dir, f"{table}.parquet"))
            )
        return pa.table(connection.sql(load_statement(name))).to_pylist()


def to_records(rows: DataFrame | pd.DataFrame | list[dict]) -> list[dict]:
    """Convert rows to dicts. A pandas NaN becomes null; a Spark NaN is preserved and never compares equal."""
    if isinstance(rows, DataFrame):
        return rows.toArrow().to_pylist()
    if isinstance(rows, pd.DataFrame):
        return pa.Table.from_pandas(rows, preserve_index=False).to_pylist()
    return rows


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results contain the same rows in any order, with doubles equal within ``tolerance``."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert (
            not mismatches
        ), f"(found, wanted) {mismatches} in {str(expected_row)[:300]}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    strings = [
        str(v.astimezone(UTC) if isinstance(v, datetime) else v)
        for v in values
        if isinstance(v, (str, date))
    ]
    integers = [value for value in values if isinstance(value, int)]
    floats = [round(value, 6) for value in values if isinstance(value, float)]
    return strings, integers, floats, [value is None for value in values]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
