"""Input tables. Each is a Parquet file or folder named ``<table>.parquet``, always read with an explicit schema."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

POSTS_SCHEMA = """
    post_id bigint, symbol string, text string, created_at string, lang string, like_count bigint,
    retweet_count bigint, reply_count bigint, quote_count bigint, collected_at timestamp"""
POST_LABELS_SCHEMA = "post_id bigint, symbol string, sentiment string"
DAILY_BARS_SCHEMA = """
    load_id bigint, symbol string, trade_date date, open double, high double, low double, close double, volume double"""
QUOTES_SCHEMA = "symbol string, polled_at timestamp, c double, h double, l double, o double, pc double, t bigint, v double"
WATCHLIST_SCHEMA = "symbol string, keywords array<string>"
PROVIDER_RESPONSES_SCHEMA = """
    response_id bigint, provider string, endpoint string, symbol string, argument string, fetched_at timestamp,
    payload string"""
RAW_FILES_SCHEMA = "file_path string, modified_at timestamp, content string"
LABELLED_CORPUS_SCHEMA = """
    row_id bigint, target int, message_id bigint, posted string, search_query string, author string, text string"""
CORPUS_FILES_SCHEMA = "file_path string, content binary"
LEXICON_SCHEMA = "word string, valence double, boost double, negator boolean, stop_word boolean, stem string"
PREDICTIONS_SCHEMA = """
    prediction_id bigint, model string, task string, symbol string, predicted_for timestamp, y_true double,
    y_pred double, y_proba double, class_probs array<double>"""
RUN_REPORTS_SCHEMA = "report_id bigint, kind string, written_at timestamp, body string"

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "post_labels": POST_LABELS_SCHEMA,
    "daily_bars": DAILY_BARS_SCHEMA,
    "quotes": QUOTES_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "provider_responses": PROVIDER_RESPONSES_SCHEMA,
    "raw_files": RAW_FILES_SCHEMA,
    "labelled_corpus": LABELLED_CORPUS_SCHEMA,
    "corpus_files": CORPUS_FILES_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "run_reports": RUN_REPORTS_SCHEMA,
}

BAR_KEY = ("symbol", "trade_date")
OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")
ENGAGEMENT_COLUMNS = ("like_count", "retweet_count", "reply_count", "quote_count")


def filter_symbols(df: DataFrame, symbols: list[str] | None) -> DataFrame:
    """Filter ``df`` to the given symbols, or return all rows if ``symbols`` is None."""
    return df if symbols is None else df.filter(df["symbol"].isin(list(symbols)))


def create_literal_table(
    spark: SparkSession, schema: str, records: Sequence[dict] = ()
) -> DataFrame:
    """Build a small DataFrame from a query literal. Unlike ``createDataFrame``, this starts no Python workers."""
    rows = inline(from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>"))
    return spark.range(1, numPartitions=1).select(rows).limit(len(records))
