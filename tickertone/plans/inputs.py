"""Readers for the cleaned inputs shared across jobs.

Posts are by far the largest table, so derived tables can be reused from an earlier run: the five-minute feature
table from ``features_path`` and the daily one from ``daily_path``. Posts can also be read from the ``history_dir``
of ``stream_ingest_dumps``. These paths are only used when passed explicitly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickertone.functions.sentiment import target_to_label
from tickertone.operators.bars import current_bars
from tickertone.operators.feature_table import (
    DAILY_SCHEMA,
    FEATURE_COLUMNS,
    count_posts_by_bucket,
    aggregate_by_day,
    trading_days,
    with_prices,
    with_sentiment_rates,
)
from tickertone.sources import folders
from tickertone.sources.tables import (
    BAR_KEY,
    OHLCV_COLUMNS,
    DAILY_BARS_SCHEMA,
    LABELLED_CORPUS_SCHEMA,
    POSTS_SCHEMA,
    POST_LABELS_SCHEMA,
    filter_symbols,
)
from tickertone.streaming.store import ChangeLog


def read_posts(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Read the ``posts`` table, or the current snapshot of the streamed post history if ``history_dir`` is given."""
    if history_dir is None:
        return spark.read.schema(POSTS_SCHEMA).parquet(f"{data_dir}/posts.parquet")
    if not folders.exists(spark, f"{history_dir}/checkpoint"):
        raise FileNotFoundError(
            f"No stream has stored a post history in {history_dir}."
        )
    return (
        ChangeLog(spark, history_dir, "post_history")
        .read()
        .drop("file_path", "entry_no")
    )


def read_bars(
    spark: SparkSession, data_dir: str, symbols: list[str] | None = None
) -> DataFrame:
    """Read the current bar for each symbol and day."""
    raw_bars = spark.read.schema(DAILY_BARS_SCHEMA).parquet(
        f"{data_dir}/daily_bars.parquet"
    )
    return current_bars(filter_symbols(raw_bars, symbols))


def read_labels(
    spark: SparkSession, data_dir: str, symbols: list[str] | None = None
) -> DataFrame | None:
    """Read the optional, externally supplied post labels. Return None if the table does not exist."""
    if not folders.exists(spark, f"{data_dir}/post_labels.parquet"):
        return None
    labels = spark.read.schema(POST_LABELS_SCHEMA).parquet(
        f"{data_dir}/post_labels.parquet"
    )
    return filter_symbols(labels, symbols)


def read_buckets(
    spark: SparkSession,
    data_dir: str,
    symbols: list[str] | None = None,
    features_path: str | None = None,
) -> DataFrame:
    """Read per-symbol five-minute sentiment buckets, with any prices, from ``features_path``, or compute them from posts."""
    if features_path is not None:
        return filter_symbols(spark.read.parquet(str(features_path)), symbols)
    posts = filter_symbols(read_posts(spark, data_dir), symbols)
    return with_sentiment_rates(
        count_posts_by_bucket(posts, read_labels(spark, data_dir, symbols))
    )


def read_features(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> DataFrame:
    """Read the five-minute feature table, joining prices from the bars if any OHLCV column is missing."""
    buckets = read_buckets(spark, data_dir, features_path=features_path)
    if not set(OHLCV_COLUMNS) <= set(buckets.columns):
        buckets = with_prices(buckets.drop(*OHLCV_COLUMNS), read_bars(spark, data_dir))
    return buckets.select(*FEATURE_COLUMNS)


def read_daily_aggregates(
    spark: SparkSession,
    data_dir: str,
    symbols: list[str] | None = None,
    features_path: str | None = None,
) -> DataFrame:
    """Aggregate the feature table by day. If any OHLCV column is missing, the bars are joined after aggregation."""
    daily_aggregates = aggregate_by_day(
        read_buckets(spark, data_dir, symbols, features_path)
    )
    if set(OHLCV_COLUMNS) <= set(daily_aggregates.columns):
        return daily_aggregates
    return daily_aggregates.drop(*OHLCV_COLUMNS).join(
        read_bars(spark, data_dir, symbols), list(BAR_KEY), "left"
    )


def read_trading_days(
    spark: SparkSession,
    data_dir: str,
    symbols: list[str] | None = None,
    daily_path: str | None = None,
) -> DataFrame:
    """Read the price model input that ``daily_features`` wrote to ``daily_path``, or recompute it if no path is given."""
    if daily_path is not None:
        return filter_symbols(
            spark.read.schema(DAILY_SCHEMA).parquet(str(daily_path)), symbols
        )
    return trading_days(
        read_bars(spark, data_dir, symbols), read_buckets(spark, data_dir, symbols)
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training messages with non-null ``text`` and a known ``label``, keyed by ``row_id``."""
    corpus = spark.read.schema(LABELLED_CORPUS_SCHEMA).parquet(
        f"{data_dir}/labelled_corpus.parquet"
    )
    return corpus.select(
        "row_id", target_to_label(col("target")).alias("label"), "text"
    ).dropna()
