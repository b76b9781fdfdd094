"""Test that partition sizes stay bounded as the number of posts grows."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import parse_utc, write_tables
from tests.test_scale import get_executed_plan
from tickertone import cli, cluster
from tickertone.operators import events
from tickertone.plans import monitoring

N_POSTS = 600


@pytest.fixture(scope="module")
def posts_dir(tmp_path_factory):
    # The posts and messages are synthetic test data.
    timestamps = [
        parse_utc("2022-01-03T09:00") + timedelta(minutes=5 * i) for i in range(N_POSTS)
    ]
    base_post = {"symbol": "A", "text": "gains"}
    return write_tables(
        tmp_path_factory.mktemp("posts"),
        posts=[
            base_post | {"post_id": n, "created_at": ts.isoformat(), "collected_at": ts}
            for n, ts in enumerate(timestamps)
        ],
        post_labels=[(post_id, "A", "positive") for post_id in range(N_POSTS)],
        labelled_corpus=[
            {"row_id": n, "target": n % 2 * 4, "text": ("losses", "gains")[n % 2]}
            for n in range(10)
        ],
    )


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "job",
    [
        "monitor_with_model",
        "recent_events",
        "event_summary",
        "stream_high_impact_alerts",
        "monitor_market_events",
        "stream_sentiment_shifts",
        "stream_post_spikes",
    ],
)
def test_sliding_window_partition_count_scales_with_post_count(
    spark, posts_dir, monkeypatch, job
):
    partition_sizes = []
    sliding_activity = events.sliding_activity

    def record_partition_sizes(*args):
        windows_df = sliding_activity(*args)
        partition_sizes.extend(count_rows_per_partition(windows_df))
        return windows_df

    monkeypatch.setattr(cluster, "MAX_ROWS_PER_TASK", 50)
    monkeypatch.setattr(events, "sliding_activity", record_partition_sizes)
    cli.jobs()[job](spark, posts_dir)
    assert (len(partition_sizes), sum(partition_sizes)) == (12, 5 * N_POSTS)
    assert max(partition_sizes) < 1.3 * 5 * 50


def test_deduplication_runs_only_after_repartitioning(spark):
    df = spark.range(3_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, NULL, id % 1500) AS key"
    )
    distinct_df = cluster.distinct_in_tasks(df, 20)
    assert sorted(distinct_df.collect(), key=str) == sorted(
        df.distinct().collect(), key=str
    )
    assert (
        "HashAggregate" not in get_executed_plan(distinct_df).rpartition("Exchange")[2]
    )
    assert len(count_rows_per_partition(distinct_df)) == 20


@pytest.mark.parametrize(
    "job",
    [
        "recent_events",
        "event_summary",
        "stream_high_impact_alerts",
        "monitor_market_events",
        "stream_sentiment_shifts",
        "stream_post_spikes",
    ],
)
def test_deduplication_partition_count_scales_with_post_count(
    spark, posts_dir, monkeypatch, job
):
    partition_sizes = []
    distinct_in_tasks = cluster.distinct_in_tasks

    def record_partition_sizes(*args):
        distinct_df = distinct_in_tasks(*args)
        partition_sizes.extend(count_rows_per_partition(distinct_df))
        return distinct_df

    monkeypatch.setattr(cluster, "MAX_ROWS_PER_TASK", 50)
    for module in (cluster, monitoring):
        monkeypatch.setattr(module, "distinct_in_tasks", record_partition_sizes)
    cli.jobs()[job](spark, posts_dir)
    assert (len(partition_sizes), sum(partition_sizes)) == (12, N_POSTS)
