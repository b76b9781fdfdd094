"""Tests for the feature table and the pipelines that build it."""

import os
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import parsers
from tests.support import day, read_rows, run_sql, write_tables
from tickertone.functions.text import clean_financial, clean_social, has_content
from tickertone.operators.feature_table import SENTIMENT_COLUMNS


@pytest.fixture
def five_posts(tmp_path):
    times = ["09:30:00", "09:31:00", "09:32:00", "09:34:59", "09:35:00"]
    return write_tables(
        tmp_path / "data",
        posts=[(i, "A", "text", f"{day(0)} {time}") for i, time in enumerate(times)],
        post_labels=[
            (0, "A", "positive"),
            (1, "A", "positive"),
            (2, "A", "negative"),
            (3, "B", "negative"),
        ],
        daily_bars=[
            (2, "A", day(0), 1.0, 2.0, 0.5, float("nan"), 9.0),
            (1, "A", day(0), 7.0, 7.0, 7.0, 7.0, 7.0),
        ],
    )


def test_cleans_social_and_financial_text(spark):
    df = spark.createDataFrame(
        [("Buy $ACME @bob #Rally https://x.example/a!", "Wow - $ACME up!")],
        "a string, b string",
    )
    assert df.select(clean_social("a"), clean_financial("b")).first() == (
        "buy $acme rally",
        "wow  up!",
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_has_content_matches_non_empty_cleaned_text(spark, rng):
    fragments = [
        "@",
        "#",
        "_",
        " ",
        " ",
        "\n",
        "http://",
        "https://",
        "www.",
        "www",
        "a",
        "$",
        "é",
        ".",
        "🚀",
    ]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randint(0, 6))),) for _ in range(2_000)
    ]
    mismatches_df = spark.createDataFrame(texts, "text string").filter(
        has_content("text") != (clean_social("text") != "")
    )
    assert mismatches_df.collect() == []


def expected_features_by_folder(data_dir, tmp_dir):
    """Run the feature table SQL separately for each folder and return the expected rows and skipped folders."""
    files_by_path = {
        file["file_path"]: file for file in read_rows(data_dir, "raw_files")
    }
    latest_files = defaultdict(lambda: {"content": None, "file_path": None})
    latest_files |= {
        (row["folder"], row["prefix"]): files_by_path[row["file_path"]]
        for row in run_sql("newest_snapshots", data_dir)
    }
    labels = read_rows(data_dir, "post_labels")
    labelled_post_ids = {str(label["post_id"]): label["post_id"] for label in labels}
    rows, skipped_folders = [], set()
    for folder in {path.rpartition("/")[0] for path in files_by_path}:
        posts_file = latest_files[folder, "tweets_raw_"]
        if parsers.document(posts_file["content"], dict) is None:
            skipped_folders.add(folder)
            continue
        posts = [
            post | {"post_id": labelled_post_ids.get(post["id"])}
            for post in parsers.dump_posts(posts_file)
        ]
        parsed_bars = parsers.snapshot_bars(latest_files[folder, "stock_data_"])
        bars = [
            bar | {"load_id": bar["line_no"]}
            for bar in parsed_bars
            if bar["symbol"] and bar["trade_date"]
        ]
        folder_data_dir = write_tables(
            tmp_dir, posts=posts, post_labels=labels, daily_bars=bars
        )
        neutral_rows = [
            {"bucket_start": parsers.to_utc_midnight(bar.pop("trade_date"))}
            | bar
            | dict.fromkeys(SENTIMENT_COLUMNS, 0)
            for bar in run_sql("current_bars", folder_data_dir)
        ]
        rows += [
            row | {"folder": folder}
            for row in (
                run_sql("feature_table", folder_data_dir) if posts else neutral_rows
            )
        ]
    return rows, skipped_folders
