"""Market event detection: post volume spikes, sentiment shifts and large price moves.

The streaming monitor applies these operators incrementally to each micro-batch, and the batch reports apply them to
whole tables, so both detect the same events.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    format_string,
    inline,
    lag,
    least,
    lit,
    map_from_arrays,
    max_by,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tickertone.functions.numbers import DECIMALS, finite_or_null, round_for_comparison
from tickertone.functions.times import add_minutes, floor_time
from tickertone.operators.posts import POST_KEY, attach_scores, with_created_time

WINDOW_MINUTES = 5
WINDOW_KEY = ("symbol", "window_end")
WINDOW_SCHEMA = (
    "symbol string, window_end timestamp, tweet_count bigint, avg_sentiment double"
)
TRACKED_SCHEMA = f"{WINDOW_SCHEMA}, baseline double, shifted boolean"

EVENT_KEY = ("symbol", "event_type", "event_time")
EVENT_SCHEMA = """
    symbol string, event_type string, event_time timestamp, description string, impact_score double,
    tweet_count bigint, price_change double, volume_spike double, data map<string, double>"""


@dataclass(frozen=True)
class EventThresholds:
    """Event detection thresholds. Fractions are compared at nine decimals, so an exact 2% move meets a 2% threshold."""

    spike_posts: int = 10
    full_impact_posts: int = 50
    shift_posts: int = 5
    shift: float = 0.3
    price_move: float = 0.02
    alert: float = 0.5


def extract_post_records(posts: DataFrame, *kept: str) -> DataFrame:
    """Select the post key, ``minute`` and ``kept`` columns, plus ``score`` and ``collected_at`` for scored input."""
    score_columns = (
        ["collected_at", col("score").cast("double")]
        if "score" in posts.columns
        else []
    )
    minute = floor_time("created_time", 1).alias("minute")
    return with_created_time(posts).select(
        "symbol", "post_id", minute, *score_columns, *kept
    )


def score_post_records(
    marks: DataFrame, labels: DataFrame | None, tasks: int
) -> DataFrame:
    """Add a ``score`` in [-1, 1] by joining ``labels`` in ``tasks`` partitions, unless the column already exists."""
    if "score" in marks.columns:
        return marks
    if labels is not None:
        marks, labels = (df.repartition(tasks, *POST_KEY) for df in (marks, labels))
    return attach_scores(marks, labels).withColumn("score", col("score").cast("double"))


def sliding_window_ends() -> Column:
    """Return the end times of the sliding windows that contain a post record's ``minute``."""
    return array(
        *[add_minutes("minute", offset) for offset in range(1, WINDOW_MINUTES + 1)]
    )


def sliding_activity(marks: DataFrame, tasks: int) -> DataFrame:
    """Compute the distinct post count and mean score over five-minute windows that slide every minute.

    If the post records in ``marks`` have ``collected_at``, a post's score comes from its latest fetch within the
    window. Otherwise all records of a post share one score, and each counts only in windows not covered by the
    previous record. Drop exact duplicates first to avoid hot keys.

    Records are small in a shuffle but much larger in memory once exploded into five windows each, so adaptive query
    execution would create oversized partitions. ``tasks`` therefore sets the partition count explicitly, and should
    come from ``estimate_num_partitions``.
    """
    marks = marks.repartition(tasks, *POST_KEY)
    if "collected_at" in marks.columns:
        windowed_posts = (
            marks.withColumn("window_end", explode(sliding_window_ends()))
            .groupBy(*POST_KEY, "window_end")
            .agg(max_by("score", "collected_at").alias("score"))
        )
    else:
        previous_minute = lag("minute").over(
            Window.partitionBy(*POST_KEY).orderBy("minute")
        )
        windowed_posts = (
            marks.withColumn(
                "counted_until", add_minutes(previous_minute, WINDOW_MINUTES)
            )
            .withColumn("window_end", explode(sliding_window_ends()))
            .filter(
                col("counted_until").isNull()
                | (col("window_end") > col("counted_until"))
            )
        )
    windows = windowed_posts.repartition(tasks, *WINDOW_KEY).groupBy(*WINDOW_KEY)
    return windows.agg(
        F.count("*").alias("tweet_count"), avg("score").alias("avg_sentiment")
    )


def _volume_factor(thresholds: EventThresholds) -> Column:
    return least(col("tweet_count") / thresholds.full_impact_posts, lit(1.0))


def spikes(windows: DataFrame, thresholds: EventThresholds) -> DataFrame:
    """Return windows with a post volume spike. The impact is the mean score, scaled down at low post counts."""
    volume_factor = _volume_factor(thresholds)
    return windows.filter(col("tweet_count") >= thresholds.spike_posts).select(
        "symbol",
        col("window_end").alias("event_time"),
        "tweet_count",
        "avg_sentiment",
        volume_factor.alias("volume_factor"),
        (col("avg_sentiment") * volume_factor).alias("impact_score"),
    )


def is_sentiment_shift(
    tweet_count: int, sentiment: float, baseline: float, thresholds: EventThresholds
) -> bool:
    """Return whether a window is a sentiment shift, in which case its mean becomes the new baseline."""
    return (
        tweet_count >= thresholds.shift_posts
        and round(abs(sentiment - baseline), DECIMALS) >= thresholds.shift
    )


def track_baselines(windows: DataFrame, thresholds: EventThresholds) -> DataFrame:
    """Add the ``baseline`` in effect before each window and a ``shifted`` flag for windows that update it.

    A symbol starts from the ``baseline`` of its first window if that column exists, otherwise from 0. Each baseline
    depends on all earlier ones, so a symbol's windows (at most one per minute) are processed by a single task in time
    order, batch by batch, with only the current baseline as state.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_symbol = baseline = None
        for batch in batches:
            baselines, shift_flags = [], []
            columns = (
                batch[name].to_pylist()
                for name in ("symbol", "tweet_count", "avg_sentiment", "start")
            )
            for symbol, tweet_count, sentiment, initial_baseline in zip(*columns):
                if symbol != current_symbol:
                    current_symbol = symbol
                    baseline = initial_baseline
                baselines.append(baseline)
                shift_flags.append(
                    is_sentiment_shift(tweet_count, sentiment, baseline, thresholds)
                )
                baseline = sentiment if shift_flags[-1] else baseline
            batch = batch.drop_columns("start").append_column(
                "baseline", pa.array(baselines, pa.float64())
            )
            yield batch.append_column("shifted", pa.array(shift_flags, pa.bool_()))

    initial_baseline = (
        coalesce("baseline", lit(0.0)) if "baseline" in windows.columns else lit(0.0)
    )
    return (
        windows.select(
            *WINDOW_KEY, "tweet_count", "avg_sentiment", initial_baseline.alias("start")
        )
        .repartition("symbol")
        .sortWithinPartitions(*WINDOW_KEY)
        .mapInArrow(scan_partition, TRACKED_SCHEMA)
    )


def filter_active_windows(windows: DataFrame, thresholds: EventThresholds) -> DataFrame:
    """Keep windows with enough posts to trigger a volume spike or a sentiment shift."""
    return windows.filter(
        col("tweet_count") >= min(thresholds.spike_posts, thresholds.shift_posts)
    )


def shifts(tracked_windows: DataFrame) -> DataFrame:
    """Return the tracked windows that shifted the baseline. The impact is the signed change in sentiment."""
    return tracked_windows.filter(col("shifted")).select(
        "symbol",
        col("window_end").alias("event_time"),
        "tweet_count",
        col("avg_sentiment").alias("current_sentiment"),
        col("baseline").alias("baseline_sentiment"),
        (col("avg_sentiment") - col("baseline")).alias("impact_score"),
    )


def price_moves(quotes: DataFrame, thresholds: EventThresholds) -> DataFrame:
    """Return quotes that meet the price move threshold, including duplicates.

    The impact is the signed fractional change from the previous close.
    """
    return quotes.select(
        "symbol",
        col("polled_at").alias("event_time"),
        col("c").alias("price"),
        col("pc").alias("previous_close"),
        try_divide(finite_or_null("c") - finite_or_null("pc"), "pc").alias(
            "impact_score"
        ),
        coalesce(finite_or_null("v"), lit(0.0)).alias("volume"),
    ).filter(round_for_comparison(F.abs("impact_score")) >= thresholds.price_move)


def _build_event_struct(
    event_type: str,
    time: str,
    description: Column,
    impact: Column,
    data: dict[str, Column],
    **metrics: Column,
) -> Column:
    """Build a struct of all ``EVENT_SCHEMA`` fields except ``symbol``. Omitted ``metrics`` default to 0."""
    defaults = {
        "tweet_count": lit(0).cast("bigint"),
        "price_change": lit(0.0),
        "volume_spike": lit(0.0),
    }
    return struct(
        lit(event_type).alias("event_type"),
        col(time).alias("event_time"),
        description.alias("description"),
        impact.alias("impact_score"),
        *[value.alias(name) for name, value in (defaults | metrics).items()],
        map_from_arrays(lit(list(data)), array(*data.values())).alias("data"),
    )


def detect_post_events(
    tracked_windows: DataFrame, thresholds: EventThresholds
) -> DataFrame:
    """Return volume spike and sentiment shift events in ``EVENT_SCHEMA``. One window can produce both."""
    count = col("tweet_count")
    mean = col("avg_sentiment")
    baseline = col("baseline")
    volume_factor = _volume_factor(thresholds)
    change = mean - baseline
    spike = _build_event_struct(
        "tweet_spike",
        time="window_end",
        description=format_string(
            f"Tweet volume spike: %d tweets in {WINDOW_MINUTES} minutes", count
        ),
        impact=mean * volume_factor,
        data={
            "tweet_count": count,
            "avg_sentiment": mean,
            "volume_factor": volume_factor,
        },
        tweet_count=count,
    )
    shift = _build_event_struct(
        "sentiment_change",
        time="window_end",
        description=format_string(
            "Sentiment change: %.2f (%.2f vs %.2f)", change, mean, baseline
        ),
        impact=change,
        data={
            "current_sentiment": mean,
            "baseline_sentiment": baseline,
            "sentiment_change": change,
            "tweet_count": count,
        },
    )
    triggered_events = array(
        when(count >= thresholds.spike_posts, spike), when(col("shifted"), shift)
    )
    return tracked_windows.select("symbol", inline(array_compact(triggered_events)))


def build_price_events(moves: DataFrame) -> DataFrame:
    """Deduplicate price moves and convert them to ``EVENT_SCHEMA``."""
    price = col("price")
    previous_close = col("previous_close")
    change = col("impact_score")
    event = _build_event_struct(
        "price_movement",
        time="event_time",
        description=format_string(
            "Price movement: %.2f%% (%.2f vs %.2f)", 100 * change, price, previous_close
        ),
        impact=change,
        data={
            "current_price": price,
            "previous_close": previous_close,
            "price_change_pct": change,
            "volume": col("volume"),
        },
        price_change=change,
    )
    return moves.distinct().select("symbol", inline(array(event)))


def filter_high_impact(events: DataFrame, thresholds: EventThresholds) -> DataFrame:
    """Keep events whose absolute impact exceeds the alert threshold."""
    return events.filter(round_for_comparison(F.abs("impact_score")) > thresholds.alert)


def _is_within_hours(events: DataFrame, hours: float, as_of: datetime | None) -> Column:
    reference_time = lit(as_of) if as_of else events.agg(F.max("event_time")).scalar()
    return (unix_micros(reference_time) - unix_micros("event_time")).between(
        0, round(hours * 3_600_000_000)
    )


def filter_recent_events(
    events: DataFrame,
    hours: float,
    as_of: datetime | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Keep events in the ``hours`` up to ``as_of``, which defaults to the latest event time across all symbols."""
    recent = events.filter(_is_within_hours(events, hours, as_of))
    return recent if symbol is None else recent.filter(col("symbol") == symbol)


def summarise_events(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Count events, distinct symbols and last-hour events: overall, by event type and by symbol."""
    counts = (
        events.withColumn("recent", _is_within_hours(events, 1, as_of))
        .groupBy("symbol", "event_type")
        .agg(F.count("*").alias("events"), count_if("recent").alias("recent"))
    )

    def roll_up(scope: str, *keys: str) -> DataFrame:
        summary = counts.groupBy(*keys).agg(
            lit(scope).alias("scope"),
            concat(*keys, lit("")).alias("group_name"),
            coalesce(F.sum("events"), lit(0)).alias("event_count"),
            count_distinct("symbol").alias("symbol_count"),
            coalesce(F.sum("recent"), lit(0)).alias("last_hour_count"),
        )
        return summary.drop(*keys)

    return reduce(
        DataFrame.unionByName,
        [roll_up("total"), roll_up("type", "event_type"), roll_up("symbol", "symbol")],
    )
