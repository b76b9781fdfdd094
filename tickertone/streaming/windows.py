"""Sliding windows and sentiment baselines that stay exact with arbitrarily late posts.

A watermark would drop late posts, and without one the state store grows unbounded, so state is persisted in tables.
Each micro-batch reads the previous state for the dates it affects and appends only the changed rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, struct, trunc, when

from tickertone.cluster import (
    materialize,
    materialize_balanced,
    run_concurrently,
    estimate_num_partitions,
)
from tickertone.functions.times import add_minutes, floor_time, to_utc_date
from tickertone.operators import events
from tickertone.operators.events import WINDOW_KEY, WINDOW_MINUTES, EventThresholds
from tickertone.operators.posts import prune_labels_by_id_range
from tickertone.streaming.store import ChangeLog


def compute_changed_windows(
    new_posts: DataFrame, labels: DataFrame | None, seen_posts: ChangeLog, batch_id: int
) -> DataFrame:
    """Recompute the windows that contain ``new_posts``, including previously seen posts in the aggregates."""

    def aggregate_windows(posts: DataFrame) -> DataFrame:
        pruned_labels = (
            None
            if "score" in posts.columns
            else prune_labels_by_id_range(posts, labels)
        )
        num_partitions = estimate_num_partitions(
            posts.sparkSession,
            max(df.count() for df in (posts, pruned_labels) if df is not None),
        )
        return events.sliding_activity(
            events.score_post_records(posts, pruned_labels, num_partitions),
            num_partitions,
        )

    if seen_posts.is_new(batch_id):
        return aggregate_windows(new_posts)
    # Load stored posts from the time buckets where they could share a window with a new post.
    margin_minutes = WINDOW_MINUTES - 1
    bounds = explode(
        array(
            add_minutes("minute", -margin_minutes),
            add_minutes("minute", margin_minutes),
        )
    )
    bounds_df = new_posts.select("symbol", bounds.alias("minute"))
    time_bucket = floor_time("minute", 2 * WINDOW_MINUTES).alias("stretch")
    nearby_posts = (
        seen_posts.read_around(bounds_df, batch_id)
        .select("*", time_bucket)
        .join(
            bounds_df.select(time_bucket, "symbol").distinct(),
            ["stretch", "symbol"],
            "left_semi",
        )
        .select(*new_posts.columns)
    )
    affected_keys = new_posts.select(
        "symbol", explode(events.sliding_window_ends()).alias("window_end")
    ).distinct()
    return aggregate_windows(materialize(new_posts.unionByName(nearby_posts))).join(
        affected_keys, list(WINDOW_KEY), "left_semi"
    )


class BaselineStore:
    """Stores every active window with its prior baseline and whether it shifted that baseline.

    Each symbol's last window per month is also stored separately, so looking up an old baseline scans no old windows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, thresholds: EventThresholds
    ) -> None:
        self.table = ChangeLog(spark, folder, "baselines")
        self._closing = ChangeLog(spark, folder, "closing_baselines")
        self._spark, self._thresholds = spark, thresholds

    def retrack(self, windows: DataFrame, batch_id: int) -> DataFrame:
        """Recompute baselines for a batch's changed ``windows`` and return the new or updated rows.

        A late post can add or undo a shift, which changes later baselines, so each affected symbol is recomputed from
        the baseline before its earliest change. Each symbol is processed by one task, but the output is repartitioned:
        downstream results, such as events with their descriptions, take several times the memory to sort and write.
        """
        changed = events.filter_active_windows(windows, self._thresholds)
        if self.table.is_new(batch_id):
            return materialize_balanced(
                events.track_baselines(changed, self._thresholds), *WINDOW_KEY
            )
        changed = materialize(changed)
        first_month = changed.agg(
            trunc(to_utc_date(F.min("window_end")), "month")
        ).first()[0]
        if first_month is None:
            return self.table.read(days=[])
        first_changes = changed.groupBy("symbol").agg(
            F.min("window_end").alias("since")
        )
        recent = self.table.read(batch_id, since=first_month)
        month_end_windows = (
            self._closing.read(batch_id)
            .filter(col("month") < first_month)
            .drop("month")
        )
        next_baseline = when(col("shifted"), col("avg_sentiment")).otherwise(
            col("baseline")
        )
        initial_baselines = (
            recent.unionByName(month_end_windows)
            .join(first_changes, "symbol")
            .filter(col("window_end") < col("since"))
            .groupBy("symbol")
            .agg(max_by(next_baseline, "window_end").alias("baseline"))
        )
        existing = materialize(
            recent.join(first_changes, "symbol")
            .filter(col("window_end") >= col("since"))
            .drop("since")
        )
        unchanged = existing.select(*changed.columns).join(
            changed, list(WINDOW_KEY), "left_anti"
        )
        seeded = changed.unionByName(unchanged).join(
            initial_baselines, "symbol", "left"
        )
        return materialize_balanced(
            events.track_baselines(seeded, self._thresholds).subtract(existing),
            *WINDOW_KEY
        )

    def remember(self, baselines: DataFrame, batch_id: int) -> None:
        """Persist the output of ``retrack`` and update each symbol's month-end baselines."""
        month_end_windows = (
            baselines.groupBy(
                "symbol", trunc(to_utc_date("window_end"), "month").alias("month")
            )
            .agg(max_by(struct(*baselines.columns), "window_end").alias("last"))
            .select("last.*", "month")
        )
        appends = [
            partial(self.table.append, baselines, batch_id),
            partial(self._closing.append, month_end_windows, batch_id),
        ]
        run_concurrently(self._spark, appends)
