"""Schemas and keys of the tables maintained by the streaming jobs."""

from typing import NamedTuple

from tickertone.operators.events import (
    EVENT_KEY,
    EVENT_SCHEMA,
    TRACKED_SCHEMA,
    WINDOW_KEY,
    WINDOW_SCHEMA,
)
from tickertone.operators.feature_table import FEATURE_SCHEMA
from tickertone.sources.tables import SCHEMAS


class TableSpec(NamedTuple):
    """Table definition. Rows are deduplicated on ``keys`` by highest ``precedence``, then by latest batch."""

    schema: str
    keys: tuple[str, ...]
    time: str
    precedence: tuple[str, ...] = ()
    file_format: str = "parquet"


TABLE_SPECS = {
    "seen_posts": TableSpec(
        "symbol string, post_id bigint, minute timestamp, collected_at timestamp, score double",
        ("post_id", "symbol", "minute", "collected_at", "score"),
        "minute",
    ),
    "activity": TableSpec(WINDOW_SCHEMA, WINDOW_KEY, "window_end"),
    "spikes": TableSpec(
        "symbol string, event_time timestamp, tweet_count bigint, avg_sentiment double, volume_factor double, "
        "impact_score double",
        ("symbol", "event_time"),
        "event_time",
    ),
    "baselines": TableSpec(TRACKED_SCHEMA, WINDOW_KEY, "window_end"),
    "closing_baselines": TableSpec(
        f"{TRACKED_SCHEMA}, month date",
        ("symbol", "month"),
        "window_end",
        ("window_end",),
    ),
    "price_moves": TableSpec(
        "symbol string, event_time timestamp, price double, previous_close double, impact_score double, volume double",
        ("symbol", "event_time"),
        "event_time",
    ),
    "events": TableSpec(
        f"{EVENT_SCHEMA}, withdrawn boolean",
        EVENT_KEY,
        "event_time",
        file_format="json",
    ),
    "features": TableSpec(
        f"{FEATURE_SCHEMA}, positives bigint, negatives bigint",
        ("symbol", "bucket_start"),
        "bucket_start",
    ),
    "post_history": TableSpec(
        f"{SCHEMAS['posts']}, file_path string, entry_no int",
        ("post_id", "symbol"),
        "collected_at",
        ("collected_at", "file_path", "entry_no"),
    ),
    "set_aside": TableSpec(
        "file_path string, collected_at timestamp, symbol string, entry_no int, id string, reason string",
        ("file_path", "symbol", "entry_no"),
        "collected_at",
        file_format="json",
    ),
}
