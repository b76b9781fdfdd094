"""Dashboard metrics for the collected data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lead,
    lit,
    max_by,
    row_number,
    sort_array,
    stddev_samp,
    unix_date,
    when,
)

from tickertone.functions.numbers import finite_or_null
from tickertone.functions.times import SECONDS_PER_DAY
from tickertone.plans.inputs import read_bars, read_features, read_posts
from tickertone.sources.tables import QUOTES_SCHEMA, WATCHLIST_SCHEMA


def _aggregate_with_total(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate per symbol and append a grand total. Unlike a rollup, this keeps the total row for empty input."""
    per_symbol = (
        df.groupBy("symbol").agg(*agg_exprs).select(lit("symbol").alias("scope"), "*")
    )
    return per_symbol.union(df.agg(*agg_exprs).select(lit("total"), lit(""), "*"))


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's current price and daily change from its latest quote, falling back to its latest bar."""
    quotes = spark.read.schema(QUOTES_SCHEMA).parquet(f"{data_dir}/quotes.parquet")
    bars = read_bars(spark, data_dir)
    quote_fields = {
        "price": "c",
        "high": "h",
        "low": "l",
        "open": "o",
        "previous_close": "pc",
    }
    live_quotes = (
        quotes.filter(finite_or_null("c").isNotNull())
        .groupBy("symbol")
        .agg(
            lit("quote").alias("source"),
            *[
                max_by(finite_or_null(field), "polled_at").alias(name)
                for name, field in quote_fields.items()
            ],
            max_by("t", "polled_at").alias("epoch_seconds"),
        )
    )
    newest_first = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    has_previous = lead("trade_date").over(newest_first).isNotNull()
    previous_close = when(has_previous, lead("close").over(newest_first)).otherwise(
        col("close")
    )
    fallback_quotes = (
        bars.withColumns(
            {"age": row_number().over(newest_first), "previous_close": previous_close}
        )
        .filter(col("age") == 1)
        .join(live_quotes, "symbol", "left_anti")
        .select(
            "symbol",
            lit("bar").alias("source"),
            col("close").alias("price"),
            "high",
            "low",
            "open",
            "previous_close",
            (unix_date("trade_date").cast("long") * SECONDS_PER_DAY).alias(
                "epoch_seconds"
            ),
        )
    )
    return live_quotes.unionByName(fallback_quotes).withColumn(
        "daily_change", col("price") - col("previous_close")
    )


def bar_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar counts, date range and summary statistics for close and volume, per symbol and in total."""
    bars = read_bars(spark, data_dir)
    aggregates = {"avg": avg, "min": F.min, "max": F.max, "std": stddev_samp}
    return _aggregate_with_total(
        bars,
        count("*").alias("bar_count"),
        count_distinct("symbol").alias("symbol_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        *[
            agg_fn(column).alias(f"{name}_{column}")
            for column in ("close", "volume")
            for name, agg_fn in aggregates.items()
        ],
    )


def post_statistics(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Return counts, engagement and languages of all fetched posts, per symbol and in total.

    Watchlist symbols with no posts report zeros.
    """
    posts = read_posts(spark, data_dir, history_dir)
    watchlist = spark.read.schema(WATCHLIST_SCHEMA).parquet(
        f"{data_dir}/watchlist.parquet"
    )
    per_language = posts.groupBy(
        "symbol", coalesce("lang", lit("unknown")).alias("lang")
    ).agg(
        count("*").alias("posts"),
        F.sum(col("like_count").cast("double")).alias("likes"),
        F.sum(col("retweet_count").cast("double")).alias("retweets"),
    )
    return _aggregate_with_total(
        per_language.unionByName(watchlist.select("symbol"), allowMissingColumns=True),
        count_distinct("symbol").alias("symbol_count"),
        coalesce(F.sum("posts"), lit(0)).alias("post_count"),
        coalesce(F.sum("likes") / F.sum("posts"), lit(0)).alias("avg_likes"),
        coalesce(F.sum("retweets") / F.sum("posts"), lit(0)).alias("avg_retweets"),
        sort_array(collect_set("lang")).alias("languages"),
    )


def symbol_overview(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> DataFrame:
    """Return each symbol's time range, mean sentiment and price range from the feature table."""
    features = read_features(spark, data_dir, features_path)
    is_constant = (count("close") > 1) & (F.min("close") == F.max("close"))
    return features.groupBy("symbol").agg(
        count("*").alias("bucket_count"),
        F.min("bucket_start").alias("first_bucket"),
        F.max("bucket_start").alias("last_bucket"),
        avg("avg_sentiment").alias("mean_sentiment"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        when(is_constant, 0).otherwise(stddev_samp("close")).alias("std_close"),
    )
