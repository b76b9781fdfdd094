"""Market monitor that combines post and quote streams into a single persisted event feed."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.streaming import StreamingQuery

from tickertone.cluster import materialize, materialize_distinct, run_concurrently
from tickertone.operators import events
from tickertone.operators.events import EVENT_KEY, WINDOW_KEY, EventThresholds
from tickertone.streaming.sources import Sink
from tickertone.streaming.store import ChangeLog
from tickertone.streaming.windows import BaselineStore, compute_changed_windows

logger = logging.getLogger(__name__)

Callback = Callable[[DataFrame], None]

# Adds a ``score`` column in [-1, 1] to a DataFrame with a ``text`` column.
Scorer = Callable[[DataFrame], DataFrame]


class MarketMonitor:
    """Detects post volume spikes, sentiment shifts and large price moves.

    Events are appended as JSON under ``events`` in ``folder``. A late-arriving post can update or retract an event.
    Both append a new version, with ``withdrawn`` set for retractions. With ``alerts_only``, only high-impact events
    are kept. A new monitor on the same folder resumes from the last checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: EventThresholds = EventThresholds(),
        alerts_only: bool = False,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._thresholds = thresholds
        self._alerts_only = alerts_only
        self._seen_posts = ChangeLog(spark, folder, "seen_posts")
        self._moves = ChangeLog(spark, folder, "price_moves")
        self._events = ChangeLog(spark, folder, "events")
        self._baselines = BaselineStore(spark, folder, thresholds)
        self._callbacks: list[Callback] = []
        self._query: StreamingQuery | None = None

    def add_callback(self, callback: Callback) -> None:
        """Register ``callback`` to receive each micro-batch's new, updated and retracted events.

        Delivery is at-least-once. Callback exceptions are logged and do not stop the stream or other callbacks.
        """
        self._callbacks.append(callback)

    def start(
        self,
        posts: DataFrame,
        quotes: DataFrame,
        labels: DataFrame | None = None,
        interval: str | None = None,
        score: Scorer | None = None,
    ) -> StreamingQuery:
        """Start monitoring both streams, triggering every ``interval`` or, if unset, until available data is processed.

        Post scores come from the ``score`` function, falling back to the posts' ``score`` column and then the static
        ``labels`` table. The function receives each micro-batch as a static DataFrame, so it can use any join or
        aggregation.
        """
        post_records = (
            events.extract_post_records(posts.drop("score"), "collected_at", "text")
            if score
            else events.extract_post_records(posts)
        )
        price_moves = events.price_moves(quotes, self._thresholds)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            batch = materialize_distinct(batch)
            batch_posts = batch.filter(col("minute").isNotNull()).select(
                *post_records.columns
            )
            if score:
                scored_posts = score(batch_posts).select(
                    *batch_posts.drop("text").columns, col("score").cast("double")
                )
                batch_posts = materialize(scored_posts)
            batch_moves = batch.filter(col("minute").isNull()).select(
                *price_moves.columns
            )
            self._take_in(batch_posts, labels, batch_moves, batch_id)

        combined_stream = post_records.unionByName(
            price_moves, allowMissingColumns=True
        )
        self._query = Sink(self._folder, interval).start(
            combined_stream.writeStream.foreachBatch(process_batch)
        )
        return self._query

    def stop(self) -> None:
        """Stop the streaming query."""
        if self._query is not None:
            self._query.stop()

    def feed(self) -> DataFrame:
        """Return the current events, excluding retracted ones, with their metrics in ``data``."""
        return self._events.read().filter(~col("withdrawn")).drop("withdrawn")

    def _take_in(
        self,
        post_records: DataFrame,
        labels: DataFrame | None,
        price_moves: DataFrame,
        batch_id: int,
    ) -> None:
        updated_windows = self._baselines.retrack(
            compute_changed_windows(post_records, labels, self._seen_posts, batch_id),
            batch_id,
        )
        if not self._moves.is_new(batch_id):
            price_moves = price_moves.join(
                self._moves.read_around(price_moves, batch_id),
                ["symbol", "event_time"],
                "left_anti",
            )
        detected_events = events.detect_post_events(
            updated_windows, self._thresholds
        ).unionByName(events.build_price_events(price_moves))
        changes = self._wanted(detected_events).withColumn("withdrawn", lit(False))
        if not self._events.is_new(batch_id):
            # Recompute these windows' previous events from their stored state to avoid reading the JSON back.
            previous_windows = self._baselines.table.read_around(
                updated_windows, batch_id
            ).join(updated_windows, list(WINDOW_KEY), "left_semi")
            previous_events = self._wanted(
                events.detect_post_events(previous_windows, self._thresholds)
            )
            data_json = to_json("data").alias("figures")
            upserts = changes.select("*", data_json).join(
                previous_events.select("*", data_json),
                [*EVENT_KEY, "figures"],
                "left_anti",
            )
            retractions = previous_events.join(
                changes, list(EVENT_KEY), "left_anti"
            ).withColumn("withdrawn", lit(True))
            changes = materialize(upserts.drop("figures").unionByName(retractions))
        self._deliver(changes, batch_id)
        append_tasks = [
            partial(self._events.append, changes, batch_id),
            partial(self._baselines.remember, updated_windows, batch_id),
            partial(self._seen_posts.append, post_records, batch_id),
            partial(self._moves.append, price_moves, batch_id),
        ]
        run_concurrently(self._spark, append_tasks)

    def _wanted(self, detected_events: DataFrame) -> DataFrame:
        return (
            events.filter_high_impact(detected_events, self._thresholds)
            if self._alerts_only
            else detected_events
        )

    def _deliver(self, changes: DataFrame, batch_id: int) -> None:
        if not self._callbacks or changes.isEmpty():
            return
        for callback in self._callbacks:
            try:
                callback(changes)
            except Exception:
                logger.exception("Callback %r failed on batch %d.", callback, batch_id)
