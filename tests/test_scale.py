"""Test cluster scalability requirements: query plans, data skew handling and shared storage."""

import io
import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    format_string,
    lag,
    row_number,
    spark_partition_id,
    struct,
)

from tests.support import assert_same_rows, read_table
from tickertone.cluster import resolve_output_dir, get_shared_dir
from tickertone.operators import feature_sets, ranking
from tickertone.operators.keywords import find_mentions
from tickertone.operators.lookup import with_dictionary_entries
from tickertone.operators.posts import attach_labels


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@contextmanager
def settings(spark, **values):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)


def assert_aqe_splits_skewed_join(joined_df, expected_count):
    size_conf = {
        "adaptive_skewJoin_skewedPartitionThresholdInBytes": "1k",
        "adaptive_advisoryPartitionSizeInBytes": "1k",
    }
    spark = joined_df.sparkSession
    with settings(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_skewJoin_skewedPartitionFactor=2,
        **size_conf,
    ):
        assert len(joined_df.collect()) == expected_count
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key", "id", "pmod(hash(id), 100) AS value"
    )


@pytest.mark.parametrize("share", [1, 0.5])
def test_renaming_complete_case_columns_keeps_optimizer_constraints_bounded(
    spark, share
):
    df = (
        spark.range(3)
        .selectExpr(*[f"nullif(id, {n}) AS x{n}" for n in range(10)])
        .checkpoint()
    )
    renamed_df = feature_sets.filter_complete_cases(df, df.columns, share).toDF(
        *[f"y{n}" for n in range(10)]
    )
    assert renamed_df._jdf.queryExecution().analyzed().validConstraints().size() < 100


def test_label_join_splits_skewed_partitions(spark, skewed):
    posts_df = skewed.selectExpr(
        "'A' AS symbol", "key AS post_id", "sha(string(id)) AS text"
    )
    labels_df = skewed.selectExpr(
        "'A' AS symbol", "key AS post_id", "string(key % 3) AS sentiment"
    )
    assert_aqe_splits_skewed_join(attach_labels(posts_df, labels_df), skewed.count())


def test_dictionary_join_splits_skewed_partitions(spark, skewed):
    texts_df = skewed.selectExpr(
        "array(string(key)) AS words", "sha(string(id)) AS author"
    )
    dictionary_df = spark.range(500).selectExpr("string(id) AS word", "id AS entry")
    assert_aqe_splits_skewed_join(
        with_dictionary_entries(texts_df, dictionary_df, max_inline_words=3),
        skewed.count(),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1_000])
def test_hot_keyword_is_distributed_across_tasks(spark, skewed, max_broadcast_bytes):
    posts_df = skewed.select(
        col("id").alias("post_id"), format_string("$%04d", "key").alias("text")
    )
    keywords = [("HOT", ["$-001"]), ("COLD", ["$0007"])]
    watchlist_df = spark.createDataFrame(
        keywords, "symbol string, keywords array<string>"
    )
    with settings(spark, adaptive_coalescePartitions_enabled=False):
        mentions_df = find_mentions(
            posts_df, watchlist_df, max_broadcast_bytes=max_broadcast_bytes
        )
    if max_broadcast_bytes:
        with settings(spark, autoBroadcastJoinThreshold=-1):
            assert "hashpartitioning(phrase" not in get_executed_plan(mentions_df)
    else:
        assert_aqe_splits_skewed_join(
            mentions_df, skewed.filter(col("key").isin(-1, 7)).count()
        )


def test_skew_safe_ranking_matches_native_window_functions(skewed):
    id_window, draw_window = (
        Window.partitionBy("key").orderBy(order_column)
        for order_column in ("id", "draw")
    )
    key_window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "running_value": F.sum("value").over(id_window),
            "total_value": F.sum("value").over(key_window),
        }
    )
    assert_same_rows(
        ranking.with_running_sums(skewed, ["key"], [col("id")], "value"), expected_df
    )
    expected_df = skewed.withColumn("previous", lag(struct("value")).over(id_window))
    assert_same_rows(
        ranking.with_previous_row(skewed, ["key"], ["id"], "value"), expected_df
    )
    expected_df = skewed.withColumn("rank", row_number().over(id_window)).filter(
        "rank <= 7"
    )
    assert_same_rows(
        ranking.top_per_group(skewed, ["key"], [col("id")], 7, salt="id"), expected_df
    )
    draws_df = skewed.withColumn("draw", ranking.draw("id", 1))
    expected_df = draws_df.withColumns(
        {
            "position": row_number().over(draw_window),
            "group_size": count("*").over(key_window),
        }
    )
    assert_same_rows(ranking.with_random_rank(draws_df, ["key"]), expected_df)


def test_duplicates_are_indexed_and_distributed_across_partitions(skewed, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_COPIES_PER_RUN", 64)
    indexed_df = ranking.with_duplicate_index(skewed.select("key"))
    expected_df = skewed.select(
        "key", row_number().over(Window.partitionBy("key").orderBy("id")).alias("copy")
    )
    assert_same_rows(indexed_df, expected_df)
    partition_sizes_df = indexed_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 0.2 * skewed.count()


@pytest.mark.parametrize("k", [1, 450, 50_000])
def test_histogram_top_k_matches_sort_and_limit(skewed, monkeypatch, k):
    monkeypatch.setattr(ranking, "MAX_MERGED_ROWS", 0)
    assert_same_rows(
        ranking.top_k_by_count(skewed, "value", "id", k),
        skewed.orderBy(desc("value"), "id").limit(k),
    )


def test_output_dir_defaults_to_shared_storage(spark):
    assert resolve_output_dir(spark, None, "job").startswith(
        f"{spark.conf.get('spark.checkpoint.dir')}/job-"
    )


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
