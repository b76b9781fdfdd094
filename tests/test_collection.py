"""Tests for collecting, storing and exporting posts and bars."""

from dataclasses import replace

import pytest

from tests import parsers
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, day, read_table, run_sql
from tickertone.operators.keywords import find_mentions
from tickertone.sources.dated_table import TimePartitionedTable
from tickertone.sources.sinks import write_csv
from tickertone.sources.tables import OHLCV_COLUMNS


def test_find_mentions_without_broadcast_matches_sql(spark, data_dir):
    posts, watchlist = (
        read_table(spark, data_dir, name) for name in ("posts", "watchlist")
    )
    assert_same_rows(
        find_mentions(posts, watchlist, max_broadcast_bytes=0),
        run_sql("symbol_mentions", data_dir),
    )


def expected_merged_store(data_dir):
    bars_by_key = {
        (bar["symbol"], bar["trade_date"]): bar | {"origin": "stored"}
        for bar in run_sql("current_bars", data_dir)
    }
    for bar in parsers.expected_collected_bars(data_dir):
        key = bar["symbol"], bar["trade_date"]
        values = {name: bar[name] for name in ("symbol", "trade_date", *OHLCV_COLUMNS)}
        bars_by_key[key] = values | {
            "origin": "updated" if key in bars_by_key else "inserted"
        }
    return list(bars_by_key.values())


def test_upsert_rejects_changed_partition_period(spark, tmp_path):
    df = spark.sql("SELECT DATE '2022-01-03' AS day")
    monthly_table = TimePartitionedTable(
        spark, str(tmp_path), "day date", ("day",), "day"
    )
    monthly_table.upsert(df)
    with pytest.raises(ValueError, match="not partitioned by year"):
        replace(monthly_table, period="year").upsert(df)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        {"first": text, "id": i, "value": i / 7e9 or None, "last": text}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = spark.createDataFrame(
        rows, "first string, id bigint, value double, last string"
    )
    assert_same_rows(write_csv(df, str(tmp_path / "out")), rows, tolerance=0)
