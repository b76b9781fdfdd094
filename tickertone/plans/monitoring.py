"""Streaming jobs and reports on the events they emit.

Each stream processes all available input and returns the stored result. Rerunning with the same ``output_dir``
resumes from the files that have arrived since. Late rows and old files are never dropped. Each micro-batch appends
only the rows it changes, and the stream merges these changes incrementally.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct, when

from tickertone.cluster import (
    distinct_in_tasks,
    materialize,
    materialize_distinct,
    resolve_output_dir,
    run_concurrently,
    estimate_num_partitions,
)
from tickertone.functions.sentiment import label_to_score
from tickertone.functions.times import to_utc_date
from tickertone.models.store import ModelStore
from tickertone.models.text.sentiment import SentimentScorer, store_sentiment_model
from tickertone.operators import events
from tickertone.operators.events import EVENT_KEY, EventThresholds
from tickertone.operators.feature_table import (
    FEATURE_COLUMNS,
    count_posts_by_bucket,
    with_prices,
    with_sentiment_rates,
)
from tickertone.operators.posts import POST_KEY, prune_labels_by_id_range
from tickertone.plans.inputs import read_bars, read_labels, read_messages
from tickertone.sources import folders, landing
from tickertone.sources.commits import CommitLog
from tickertone.sources.sinks import append_batch
from tickertone.sources.tables import POSTS_SCHEMA, QUOTES_SCHEMA, create_literal_table
from tickertone.streaming.layouts import TABLE_SPECS
from tickertone.streaming.monitor import Callback, MarketMonitor, Scorer
from tickertone.streaming.sources import (
    Sink,
    stream_in_batches,
    stream_landed_files,
    stream_table,
)
from tickertone.streaming.store import ChangeLog
from tickertone.streaming.windows import BaselineStore, compute_changed_windows

LIVE_SCORE_SCHEMA = """
    post_id bigint, symbol string, created_at string, collected_at timestamp, sentiment string, score int"""


def _run_window_stream(
    spark: SparkSession,
    data_dir: str,
    sink: Sink,
    store: Callable[[DataFrame, int], None],
) -> None:
    """Stream all available posts, calling ``store`` with the sliding windows updated by each batch."""
    posts = stream_table(spark, data_dir, "posts")
    labels = read_labels(spark, data_dir)
    seen_posts = ChangeLog(spark, sink.folder, "seen_posts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        post_records = materialize_distinct(batch_df)
        windows = compute_changed_windows(post_records, labels, seen_posts, batch_id)
        run_concurrently(
            spark,
            [
                partial(store, windows, batch_id),
                partial(seen_posts.append, post_records, batch_id),
            ],
        )

    sink.start(
        events.extract_post_records(posts).writeStream.foreachBatch(process_batch)
    ).awaitTermination()


def stream_sliding_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute distinct post counts and mean sentiment per symbol over five-minute windows sliding every minute."""
    sink = Sink(resolve_output_dir(spark, output_dir, "activity"))
    activity = ChangeLog(spark, sink.folder, "activity")
    _run_window_stream(spark, data_dir, sink, activity.append)
    return activity.read()


def stream_post_spikes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: EventThresholds = EventThresholds(),
) -> DataFrame:
    """Emit an event for each five-minute window in which a symbol reaches the post threshold (default 10)."""
    sink = Sink(resolve_output_dir(spark, output_dir, "spikes"))
    spikes = ChangeLog(spark, sink.folder, "spikes")

    # Counts only increase, so a late post can update a spike but never retract it.
    def write_spikes(windows: DataFrame, batch_id: int) -> None:
        spikes.append(events.spikes(windows, thresholds), batch_id)

    _run_window_stream(spark, data_dir, sink, write_spikes)
    return spikes.read()


def stream_sentiment_shifts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: EventThresholds = EventThresholds(),
) -> DataFrame:
    """Emit an event and reset the baseline when an active window's sentiment deviates by 0.3 (default) or more."""
    sink = Sink(resolve_output_dir(spark, output_dir, "shifts"))
    baselines = BaselineStore(spark, sink.folder, thresholds)

    def update_baselines(windows: DataFrame, batch_id: int) -> None:
        baselines.remember(baselines.retrack(windows, batch_id), batch_id)

    _run_window_stream(spark, data_dir, sink, update_baselines)
    return events.shifts(baselines.table.read())


def stream_price_moves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: EventThresholds = EventThresholds(),
) -> DataFrame:
    """Emit an event for each polled quote that differs from the previous close by 2% (default) or more."""
    sink = Sink(resolve_output_dir(spark, output_dir, "price-moves"))
    moves = events.price_moves(stream_table(spark, data_dir, "quotes"), thresholds)
    table = ChangeLog(spark, sink.folder, "price_moves")

    # Moves are upserted by key, so a duplicate quote in a later batch is counted only once.
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df.distinct(), batch_id)

    sink.start(moves.writeStream.foreachBatch(process_batch)).awaitTermination()
    return table.read()


def stream_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update the feature table; it matches the batch result once all posts are processed.

    Available posts are split into ``batches`` micro-batches, or more if those would be too large. Each batch adds its
    counts to the bucket totals from before that batch, regardless of bucket age, so replays are idempotent.
    """
    sink = Sink(resolve_output_dir(spark, output_dir, "live-features"))
    posts = stream_in_batches(spark, data_dir, "posts", batches, sink)
    labels = read_labels(spark, data_dir)
    bars = read_bars(spark, data_dir)
    join_keys = ["symbol", "bucket_start"]
    count_cols = ["tweet_volume", "positives", "negatives"]
    table = ChangeLog(spark, sink.folder, "features")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_counts = materialize(
            count_posts_by_bucket(batch_df, prune_labels_by_id_range(batch_df, labels))
        )
        stored_counts = table.read_around(new_counts, batch_id).select(
            *join_keys, struct(*count_cols).alias("stored")
        )
        totals = {
            name: col(name) + coalesce(col("stored")[name], lit(0))
            for name in count_cols
        }
        counts = (
            new_counts.join(stored_counts, join_keys, "left")
            .withColumns(totals)
            .drop("stored")
        )
        first_day, last_day = new_counts.agg(
            to_utc_date(F.min("bucket_start")), to_utc_date(F.max("bucket_start"))
        ).first()
        features = with_prices(
            with_sentiment_rates(counts),
            bars.filter(col("trade_date").between(first_day, last_day)),
        )
        table.append(
            features.select(*FEATURE_COLUMNS, "positives", "negatives"), batch_id
        )

    query = sink.start(
        posts.select(
            "symbol", "post_id", "text", "created_at"
        ).writeStream.foreachBatch(process_batch)
    )
    query.awaitTermination()
    return table.read().select(*FEATURE_COLUMNS)


def stream_ingest_dumps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert overlapping post dumps into ``post_history``, keeping each post's record from its latest dump.

    Dumps are read as they land in ``raw_dir`` if given, or from the ``raw_files`` table in ``batches`` micro-batches.
    Malformed files and entries without a numeric ID are quarantined in ``set_aside``. The result has the same columns
    as the ``posts`` table. Jobs given a ``history_dir`` read it directly from this job's output instead of ``posts``.
    """
    sink = Sink(resolve_output_dir(spark, output_dir, "post-history"))
    if raw_dir is None:
        files = stream_in_batches(spark, data_dir, "raw_files", batches, sink)
    else:
        files = stream_landed_files(spark, raw_dir)
    history, quarantine = (
        ChangeLog(spark, sink.folder, name) for name in ("post_history", "set_aside")
    )
    post_id = when(col("id").rlike(r"\A[0-9]+\z"), col("id").try_cast("bigint"))
    dedup_window = Window.partitionBy(*POST_KEY).orderBy(
        *map(desc, TABLE_SPECS["post_history"].precedence)
    )

    def process_batch(dumps: DataFrame, batch_id: int) -> None:
        entries = materialize(
            landing.dump_posts(dumps, "collected_at").withColumn("post_id", post_id)
        )
        latest_posts = (
            entries.filter(col("post_id").isNotNull())
            .withColumn("age", row_number().over(dedup_window))
            .filter(col("age") == 1)
            .drop("age", "id")
        )
        reason = when(col("id").isNull(), "missing_id").otherwise("unreadable_id")
        rejected = (
            entries.filter(col("post_id").isNull())
            .select(
                "file_path",
                "collected_at",
                "symbol",
                "entry_no",
                "id",
                reason.alias("reason"),
            )
            .unionByName(
                landing.rejected_dumps(dumps, "collected_at"), allowMissingColumns=True
            )
        )
        run_concurrently(
            spark,
            [
                partial(history.append, latest_posts, batch_id),
                partial(quarantine.append, rejected, batch_id),
            ],
        )

    dump_files = landing.named(files, landing.DUMP_PREFIX).withColumnRenamed(
        "modified_at", "collected_at"
    )
    sink.start(dump_files.writeStream.foreachBatch(process_batch)).awaitTermination()
    return history.read().drop("entry_no")


def _load_pinned_scorer(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    model_dir: str | None,
    model_version: int | None,
) -> Scorer:
    """Load a scorer from ``model_dir``, defaulting to a model trained on the first run of the stream in ``folder``.

    The stream pins its initial model version and reuses it across restarts until a different one is requested.
    """
    commit_log = CommitLog(spark, f"{folder}/model_in_use")
    pinned = commit_log.read(commit_log.latest())
    if not (model_dir or pinned):
        model_dir = store_sentiment_model(
            read_messages(spark, data_dir), f"{folder}/model"
        )
    model_dir = folders.qualify_path(spark, model_dir or pinned["folder"])
    if model_version is None and pinned and pinned["folder"] == model_dir:
        model_version = pinned["version"]
    selected = {
        "folder": model_dir,
        "version": ModelStore(spark, model_dir).open(model_version).version,
    }
    if selected != pinned:
        commit_log.append(selected)
    scorer = SentimentScorer.load(spark, model_dir, selected["version"])
    return lambda posts: scorer.score(posts).withColumn(
        "score", label_to_score(col("sentiment"))
    )


def stream_score_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Score incoming posts with the model in ``model_dir``; if omitted, the first run trains and saves one.

    Each batch is appended to ``scored_posts`` exactly once. Unless ``model_version`` is given, a restarted stream
    keeps its pinned model even if newer versions have been published.
    """
    sink = Sink(resolve_output_dir(spark, output_dir, "live-scores"))
    scorer = _load_pinned_scorer(spark, data_dir, sink.folder, model_dir, model_version)
    path = f"{sink.folder}/scored_posts"
    empty_df = create_literal_table(spark, LIVE_SCORE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(scorer(batch_df).select(*empty_df.columns), path, batch_id)

    posts = stream_table(spark, data_dir, "posts").select(
        "post_id", "symbol", "created_at", "collected_at", "text"
    )
    sink.start(posts.writeStream.foreachBatch(process_batch)).awaitTermination()
    scored_posts = (
        spark.read.schema(LIVE_SCORE_SCHEMA).parquet(path)
        if folders.exists(spark, path)
        else empty_df
    )
    return scored_posts.drop("created_at", "batch_id")


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    monitor: MarketMonitor,
    callbacks: Sequence[Callback],
) -> DataFrame:
    for callback in callbacks:
        monitor.add_callback(callback)
    posts, quotes = (
        stream_table(spark, data_dir, table) for table in ("posts", "quotes")
    )
    monitor.start(posts, quotes, read_labels(spark, data_dir)).awaitTermination()
    return monitor.feed()


def monitor_market_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: EventThresholds = EventThresholds(),
    callbacks: Sequence[Callback] = (),
) -> DataFrame:
    """Write post spikes, sentiment shifts and price moves to a single JSON feed and pass them to ``callbacks``."""
    monitor = MarketMonitor(
        spark, resolve_output_dir(spark, output_dir, "monitor"), thresholds
    )
    return _run_monitor(spark, data_dir, monitor, callbacks).drop("data")


def monitor_with_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    thresholds: EventThresholds = EventThresholds(),
    callbacks: Sequence[Callback] = (),
    interval: str = "60 seconds",
    keep_running: bool = False,
    model_version: int | None = None,
) -> DataFrame:
    """Build the event feed by scoring incoming posts with a saved text model instead of using external labels.

    If ``model_dir`` is omitted, the first run trains the model. A restarted monitor keeps its pinned model unless
    ``model_version`` is given. With ``keep_running``, it polls for new rows every ``interval`` until the query is
    stopped or the job is interrupted; otherwise it stops after processing all available input.
    """
    folder = resolve_output_dir(spark, output_dir, "model-monitor")
    scorer = _load_pinned_scorer(spark, data_dir, folder, model_dir, model_version)
    posts, quotes = (
        stream_table(spark, data_dir, table) for table in ("posts", "quotes")
    )
    monitor = MarketMonitor(spark, folder, thresholds)
    for callback in callbacks:
        monitor.add_callback(callback)
    try:
        monitor.start(
            posts, quotes, interval=interval if keep_running else None, score=scorer
        ).awaitTermination()
    finally:
        monitor.stop()
    return monitor.feed().drop("data")


def stream_high_impact_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: EventThresholds = EventThresholds(),
    callbacks: Sequence[Callback] = (),
) -> DataFrame:
    """Write monitor events with an absolute impact score above 0.5 as JSON and pass them to ``callbacks``."""
    folder = resolve_output_dir(spark, output_dir, "alerts")
    monitor = MarketMonitor(spark, folder, thresholds, alerts_only=True)
    return _run_monitor(spark, data_dir, monitor, callbacks).select(
        *EVENT_KEY, "impact_score"
    )


def compact_stream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each table's recent batches into its snapshot. ``data_dir`` is the stream's output directory.

    Streams also compact periodically, and this is safe to run while one is active. Nothing is deleted. Returns the
    superseded directories, which can be removed once all readers that started before compaction have finished.
    """
    superseded = []
    for name in TABLE_SPECS:
        table = ChangeLog(spark, str(data_dir), name)
        table.compact()
        superseded += [
            {"table": name, "folder": folder} for folder in table.superseded()
        ]
    return create_literal_table(spark, "table string, folder string", superseded)


def _load_event_feed(
    spark: SparkSession, data_dir: str, monitor_dir: str | None
) -> DataFrame:
    """Read the event feed from ``monitor_dir`` if given; otherwise compute the same events from the input tables."""
    if monitor_dir is not None:
        return MarketMonitor(spark, monitor_dir).feed()
    thresholds = EventThresholds()
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{data_dir}/posts.parquet")
    labels = read_labels(spark, data_dir)
    num_partitions = estimate_num_partitions(
        spark, max(df.count() for df in (posts, labels) if df is not None)
    )
    scored_posts = events.score_post_records(
        distinct_in_tasks(
            events.extract_post_records(posts), num_partitions, *POST_KEY
        ),
        labels,
        num_partitions,
    )
    windows = events.track_baselines(
        events.filter_active_windows(
            events.sliding_activity(scored_posts, num_partitions), thresholds
        ),
        thresholds,
    )
    quotes = spark.read.schema(QUOTES_SCHEMA).parquet(f"{data_dir}/quotes.parquet")
    moves = events.price_moves(quotes, thresholds)
    return events.detect_post_events(materialize(windows), thresholds).unionByName(
        events.build_price_events(moves)
    )


def event_summary(
    spark: SparkSession, data_dir: str, monitor_dir: str | None = None
) -> DataFrame:
    """Count events overall, by type, by symbol and in the hour ending at the latest event."""
    return events.summarise_events(_load_event_feed(spark, data_dir, monitor_dir))


def recent_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    hours: float = 24,
    symbol: str | None = None,
    monitor_dir: str | None = None,
) -> DataFrame:
    """Return events in the ``hours`` up to ``as_of`` (default: latest event time), optionally filtered by symbol."""
    recent = events.filter_recent_events(
        _load_event_feed(spark, data_dir, monitor_dir), hours, as_of, symbol
    )
    return recent.select(*EVENT_KEY, "impact_score", "tweet_count", "price_change")
