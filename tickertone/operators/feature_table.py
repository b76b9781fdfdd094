"""Build the feature table of five-minute sentiment buckets joined to daily prices, and its daily aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    product,
    sequence,
    when,
)

from tickertone.cluster import repartition_by_keys
from tickertone.functions.sentiment import label_to_score
from tickertone.functions.times import floor_time, to_utc_date, utc_midnight
from tickertone.operators.posts import attach_scores, filter_valid_posts
from tickertone.sources.tables import BAR_KEY, OHLCV_COLUMNS

BUCKET_MINUTES = 5
INDEX_START = 100.0
INDEX_DAILY_RATE = 0.005

SENTIMENT_RATE_COLUMNS = ("avg_sentiment", "pos_rate", "neg_rate")
SENTIMENT_COLUMNS = (*SENTIMENT_RATE_COLUMNS, "tweet_volume")
DAILY_VALUE_COLUMNS = (*SENTIMENT_COLUMNS, *OHLCV_COLUMNS)
FEATURE_COLUMNS = ("symbol", "bucket_start", *DAILY_VALUE_COLUMNS)

_VALUE_SCHEMA = """
    avg_sentiment double, pos_rate double, neg_rate double, tweet_volume bigint,
    open double, high double, low double, close double, volume double"""
FEATURE_SCHEMA = f"symbol string, bucket_start timestamp, {_VALUE_SCHEMA}"
DAILY_SCHEMA = f"symbol string, trade_date date, {_VALUE_SCHEMA}"


def count_posts_by_bucket(
    posts: DataFrame,
    labels: DataFrame | None,
    keys: tuple[str, ...] = ("symbol",),
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Count total, positive and negative valid posts per time bucket. Empty buckets are omitted.

    Sentiment comes from the posts' ``sentiment`` column if present, otherwise from ``labels``. Duplicates of a post
    are pre-aggregated before the shuffle for the label join.
    """
    bucketed = filter_valid_posts(posts).withColumn(
        "bucket_start", floor_time("created_time", minutes)
    )
    if "sentiment" in posts.columns:
        scored = bucketed.withColumns(
            {"score": label_to_score(col("sentiment")), "count": lit(1)}
        )
    else:
        scored = attach_scores(
            bucketed.groupBy(*keys, "post_id", "bucket_start").count(), labels
        )
    return scored.groupBy(*keys, "bucket_start").agg(
        F.sum("count").alias("tweet_volume"),
        F.sum(when(col("score") > 0, col("count")).otherwise(0)).alias("positives"),
        F.sum(when(col("score") < 0, col("count")).otherwise(0)).alias("negatives"),
    )


def with_sentiment_rates(counts: DataFrame) -> DataFrame:
    """Add the positive and negative post rates, and their difference as ``avg_sentiment``."""
    positives = col("positives")
    negatives = col("negatives")
    total = col("tweet_volume")
    return counts.withColumns(
        {
            "avg_sentiment": (positives - negatives) / total,
            "pos_rate": positives / total,
            "neg_rate": negatives / total,
        }
    )


def with_prices(
    buckets: DataFrame, bars: DataFrame, keys: tuple[str, ...] = ("symbol",)
) -> DataFrame:
    """Left-join each bucket to the bar for its UTC date. Prices are null on dates without a bar."""
    dated = buckets.withColumn("trade_date", to_utc_date("bucket_start"))
    return dated.join(
        bars.select(*keys, "trade_date", *OHLCV_COLUMNS), [*keys, "trade_date"], "left"
    ).drop("trade_date")


def feature_table(
    posts: DataFrame,
    labels: DataFrame | None,
    bars: DataFrame,
    keys: tuple[str, ...] = ("symbol",),
) -> DataFrame:
    """Build the feature table from raw posts and current bars. Posts are aggregated before the join to the bars."""
    buckets = with_sentiment_rates(count_posts_by_bucket(posts, labels, keys))
    return with_prices(buckets, bars, keys).select(
        *keys, "bucket_start", *DAILY_VALUE_COLUMNS
    )


def build_neutral_features(
    bars: DataFrame, keys: tuple[str, ...] = ("symbol",)
) -> DataFrame:
    """Build a fallback feature table for when there are no posts: one row per bar, at midnight, with zero sentiment."""
    zero_sentiment = dict.fromkeys(SENTIMENT_RATE_COLUMNS, lit(0.0)) | {
        "tweet_volume": lit(0).cast("long")
    }
    return bars.withColumns(zero_sentiment).select(
        *keys, utc_midnight("trade_date").alias("bucket_start"), *DAILY_VALUE_COLUMNS
    )


def aggregate_by_day(features: DataFrame) -> DataFrame:
    """Aggregate buckets to one row per symbol and UTC date.

    Rates are averaged over buckets without weighting by post count. Price columns, if present, repeat the daily bar
    on every bucket, so a single value is taken.
    """
    return features.groupBy(
        "symbol", to_utc_date("bucket_start").alias("trade_date")
    ).agg(
        *[avg(name).alias(name) for name in SENTIMENT_RATE_COLUMNS],
        F.sum("tweet_volume").alias("tweet_volume"),
        *[
            F.max(name).alias(name)
            for name in OHLCV_COLUMNS
            if name in features.columns
        ],
    )


def trading_days(bars: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join bars with a non-null close to the daily sentiment of ``buckets``, using zero for days without posts."""
    sentiment = aggregate_by_day(buckets).select(*BAR_KEY, *SENTIMENT_COLUMNS)
    daily_df = bars.filter(col("close").isNotNull()).join(
        sentiment, list(BAR_KEY), "left"
    )
    return daily_df.fillna(0, list(SENTIMENT_COLUMNS)).select(
        *BAR_KEY, *DAILY_VALUE_COLUMNS
    )


def build_sentiment_index(daily_df: DataFrame) -> DataFrame:
    """Compound ``aggregate_by_day`` rows into a price-like index with no date gaps.

    ``stands_in`` flags symbols with no close prices, for which the index is the only series to model.
    """
    return _fill_missing_days(_with_sentiment_index(daily_df), lit(True)).select(
        "symbol",
        col("trade_date").alias("index_date"),
        "avg_sentiment",
        "tweet_volume",
        "index_value",
        "stands_in",
    )


def build_price_series(daily_df: DataFrame) -> DataFrame:
    """Build each symbol's series to forecast: its non-null daily closes, or its sentiment index if it has none."""
    uses_index = col("stands_in")
    usable_df = _with_sentiment_index(repartition_by_keys(daily_df, "symbol")).filter(
        uses_index | col("close").isNotNull()
    )
    close = when(uses_index, col("index_value")).otherwise(col("close"))
    return _fill_missing_days(usable_df, uses_index).select(
        *BAR_KEY, close.alias("close"), "avg_sentiment", "tweet_volume"
    )


def _with_sentiment_index(daily_df: DataFrame) -> DataFrame:
    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_df.withColumns(
        {
            "index_value": INDEX_START
            * product(1 + INDEX_DAILY_RATE * col("avg_sentiment")).over(date_window),
            "stands_in": count("close").over(full_window) == 0,
            "quiet_days": coalesce(
                datediff(lead("trade_date").over(date_window), "trade_date") - 1, lit(0)
            ),
        }
    )


def _fill_missing_days(daily_df: DataFrame, condition: Column) -> DataFrame:
    """Forward-fill the date gap after each row matching ``condition``, with sentiment and post volume set to zero."""
    day_offset = explode(
        sequence(lit(0), when(condition, col("quiet_days")).otherwise(0))
    )
    zero_filled = {
        name: when(col("later") == 0, col(name)).otherwise(0)
        for name in ("avg_sentiment", "tweet_volume")
    }
    return daily_df.withColumn("later", day_offset).withColumns(
        {"trade_date": date_add("trade_date", "later")} | zero_filled
    )
