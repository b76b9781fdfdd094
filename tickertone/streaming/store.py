"""Append-only, merge-on-read tables for streaming state. Batches append changed rows; reads return the latest per key.

A table consists of a large *snapshot*, range-partitioned by time into segments, and a few *recent* parts that override
it. Compaction runs inline: every few batches are merged into one part of the next tier, and a full last tier is
compacted into the snapshot, rewriting only the segments with changed rows. A batch therefore opens a bounded number of
files however long the stream has run, and the recent keys always fit in a broadcast, so no read shuffles the snapshot.

Every write goes to a new folder and becomes visible once a manifest references it. Nothing is rewritten in place or
deleted, partial writes are never read, and a replayed batch sees the table as it was before its first attempt.
"""

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    desc,
    floor,
    lit,
    row_number,
    spark_partition_id,
    substring_index,
    unix_date,
)

from tickertone.cluster import materialize
from tickertone.functions.times import to_utc_date, utc_midnight
from tickertone.sources import folders
from tickertone.sources.commits import CommitLog, read_record, write_record_if_absent
from tickertone.sources.sinks import TIMESTAMP_FORMAT
from tickertone.sources.tables import create_literal_table
from tickertone.streaming.layouts import TABLE_SPECS

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class CompactionPolicy:
    """Compaction settings. The defaults allow at most 14 recent parts and compact into the snapshot every 64 batches.

    Parts are merged ``fan_in`` at a time across ``tiers`` tiers. Recent parts are also compacted into the snapshot once
    they exceed ``recent_rows``, which bounds the keys that a reader broadcasts. A segment holds up to about
    ``segment_rows``, in files of up to about ``file_rows``, each sorted and written by one task.
    """

    fan_in: int = 8
    tiers: int = 2
    recent_rows: int = 1_000_000
    segment_rows: int = 5_000_000
    file_rows: int = 500_000


class Part(NamedTuple):
    """A data folder with one row per key: a single batch, merged batches of a higher ``tier``, or a snapshot segment."""

    folder: str
    tier: int
    rows: int
    first_day: int
    last_day: int

    def holds_any(self, days: Sequence[date]) -> bool:
        """Return whether any of ``days`` is within this part's date range, which is stored as Unix epoch days."""
        return any(
            self.first_day <= (day - _EPOCH).days <= self.last_day for day in days
        )


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table ``version``, covering all batches up to ``batch_id``.

    ``before_batch`` is the version that this batch was applied to. ``snapshot`` points to the record that lists the
    segments, so the manifest stays small regardless of table size.
    """

    version: int = 0
    batch_id: int = -1
    before_batch: int = 0
    snapshot: str | None = None
    recent: tuple[Part, ...] = ()


class ChangeLog:
    """A versioned table defined by ``TABLE_SPECS[name]`` and stored under a stream's ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        compaction: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        self._spark = spark
        self._path = f"{folder}/{name}"
        self._layout = TABLE_SPECS[name]
        self._compaction = compaction
        self._log = CommitLog(spark, self._path)
        self._last_snapshot: tuple[str | None, list[Part]] = (None, [])

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's changed rows, one per key. Batch IDs must be consecutive; replaying the last is a no-op."""
        last_batch_id = self.manifest().batch_id
        if last_batch_id == batch_id:
            return
        if last_batch_id != batch_id - 1:
            raise ValueError(
                f"{self._path} ends with batch {last_batch_id}, so batch {batch_id} is of another checkpoint."
            )
        df = create_literal_table(self._spark, self._layout.schema).unionByName(
            changes, allowMissingColumns=True
        )
        new_parts = self._write(
            df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id, tier=0
        )

        def add_batch(base: Manifest) -> Manifest:
            return self._tidied(
                replace(
                    base,
                    batch_id=batch_id,
                    before_batch=base.version,
                    recent=base.recent + new_parts,
                )
            )

        self._commit(add_batch)

    def manifest(self, before: int | None = None) -> Manifest:
        """Return the latest manifest, or the one preceding batch ``before`` (the last or next batch)."""
        latest = self._version(self._log.latest())
        return (
            latest
            if before is None or latest.batch_id < before
            else self._version(latest.before_batch)
        )

    def is_new(self, batch_id: int) -> bool:
        """Return whether the table was empty before ``batch_id``."""
        manifest = self.manifest(batch_id)
        return not (manifest.snapshot or manifest.recent)

    def read(
        self,
        before: int | None = None,
        days: list[date] | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Read the latest table version, or the one preceding batch ``before`` (the last or next batch).

        If the time column is part of the key, ``days`` and ``since`` prune the scan. Some other rows may remain.
        """
        manifest = self.manifest(before)
        time_col = col(self._layout.time)
        predicate = lit(True)
        part_groups = [self._segments(manifest), manifest.recent]
        if days is not None and self._is_dated:
            part_groups = [
                [part for part in parts if part.holds_any(days)]
                for parts in part_groups
            ]
            # Parts are sorted by time, so a range predicate lets the scan skip row groups.
            min_date = lit(min(days, default=_EPOCH))
            max_date = lit(max(days, default=_EPOCH))
            predicate &= (time_col >= utc_midnight(min_date)) & (
                time_col < utc_midnight(date_add(max_date, 1))
            )
        if since is not None and self._is_dated:
            part_groups = [
                [part for part in parts if part.last_day >= (since - _EPOCH).days]
                for parts in part_groups
            ]
            predicate &= time_col >= utc_midnight(lit(since))
        segments, recent = part_groups
        if not recent:
            return self._scan(segments).filter(predicate).drop("batch_id")
        latest_df = self._changes(
            recent, self._scan(segments) if segments else None
        ).filter(predicate)
        if segments:
            latest_df = self._matched(
                self._scan(segments).filter(predicate), latest_df, recent, "left_anti"
            ).union(latest_df)
        return latest_df.drop("batch_id")

    def read_around(self, df: DataFrame, before: int) -> DataFrame:
        """Read the version preceding batch ``before``, pruned to the dates in ``df``, which are few enough to collect."""
        return self.read(before, [] if self.is_new(before) else self._days(df))

    def compact(self) -> None:
        """Compact all recent parts into the snapshot. Safe while the stream runs: conflicting commits are retried."""
        if self.manifest().recent:
            self._commit(self._folded)

    def superseded(self) -> list[str]:
        """List folders that no new reader or replayed batch needs. JSON batches are stream output, so are excluded."""
        latest = self.manifest()
        live_manifests = [latest, self._version(latest.before_batch)]
        live_folders = {
            part.folder
            for manifest in live_manifests
            for part in (*self._segments(manifest), *manifest.recent)
        }
        live_roots, obsolete = {folder.partition("/")[0] for folder in live_folders}, []
        for name in folders.list_child_names(self._spark, self._path):
            if not name[:10].isdigit() or int(name[:10]) > latest.batch_id:
                continue
            if "-snapshot-" in name and name in live_roots:
                children = folders.list_child_names(self._spark, f"{self._path}/{name}")
                obsolete += {
                    f"{name}/{segment}"
                    for segment in children
                    if segment.startswith("segment=")
                } - live_folders
            elif name not in live_roots and not (
                "-batch-" in name and self._layout.file_format == "json"
            ):
                obsolete.append(name)
        return [f"{self._path}/{name}" for name in sorted(obsolete)]

    @property
    def _is_dated(self) -> bool:
        """Whether the time column is part of the key, so all versions of a key share a date and pruning is safe."""
        return self._layout.time in self._layout.keys

    def _days(self, df: DataFrame) -> list[date]:
        return [
            day
            for (day,) in df.select(to_utc_date(self._layout.time)).distinct().collect()
        ]

    def _version(self, version: int) -> Manifest:
        manifest = Manifest(**self._log.read(version)) if version else Manifest()
        return replace(manifest, recent=tuple(Part(*part) for part in manifest.recent))

    def _segments(self, manifest: Manifest) -> list[Part]:
        cached_snapshot, segments = self._last_snapshot
        if cached_snapshot != manifest.snapshot:
            record = (
                read_record(self._spark, f"{self._path}/{manifest.snapshot}")
                if manifest.snapshot
                else {}
            )
            segments = [Part(*segment) for segment in record.get("segments", ())]
            self._last_snapshot = manifest.snapshot, segments
        return segments

    def _commit(self, update: Callable[[Manifest], Manifest]) -> None:
        while True:
            base = self.manifest()
            if self._log.commit(
                base.version + 1,
                asdict(replace(update(base), version=base.version + 1)),
            ):
                return

    def _tidied(self, manifest: Manifest) -> Manifest:
        """Run tiered compaction, merging the newest parts while they fill a tier. Older parts never have a lower tier."""
        policy = self._compaction
        while sum(part.rows for part in manifest.recent) <= policy.recent_rows:
            older = manifest.recent[: -policy.fan_in]
            newest = manifest.recent[-policy.fan_in :]
            if len(newest) < policy.fan_in or newest[0].tier != newest[-1].tier:
                return manifest
            if newest[0].tier + 1 >= policy.tiers:
                break
            merged = self._write(
                self._changes(newest), manifest.batch_id, newest[0].tier + 1
            )
            manifest = replace(manifest, recent=older + merged)
        return self._folded(manifest)

    def _folded(self, manifest: Manifest) -> Manifest:
        """Upsert the recent rows into the snapshot by rewriting the affected segments.

        Undersized segments are rewritten too, so that small files do not accumulate.
        """
        segments = self._segments(manifest)
        recent = manifest.recent
        if self._is_dated:
            days = self._days(self._scan(recent))
            candidates = self._scan(
                [segment for segment in segments if segment.holds_any(days)],
                with_folder=True,
            )
        else:
            leading_key = col(self._layout.keys[0])
            min_key, max_key = (
                self._scan(recent).agg(F.min(leading_key), F.max(leading_key)).first()
            )
            candidates = self._scan(segments, with_folder=True).filter(
                leading_key.between(min_key, max_key)
            )
        changes = materialize(self._changes(recent, candidates))
        affected_folders = (
            self._matched(candidates, changes, recent, "left_semi")
            .select("folder")
            .distinct()
        )
        rewrite_folders = {folder for (folder,) in affected_folders.collect()}
        rewrite_folders |= {
            segment.folder
            for segment in segments
            if 3 * segment.rows < self._compaction.segment_rows
        }
        rewrite_segments = [
            segment for segment in segments if segment.folder in rewrite_folders
        ]
        merged_df = self._matched(
            self._scan(rewrite_segments), changes, recent, "left_anti"
        ).union(changes)
        name = f"{manifest.batch_id:010}-snapshot-{uuid.uuid4().hex}"
        new_segments = self._write_segments(
            merged_df, name, sum(part.rows for part in (*rewrite_segments, *recent))
        )
        all_segments = [
            segment for segment in segments if segment.folder not in rewrite_folders
        ] + new_segments
        write_record_if_absent(
            self._spark, f"{self._path}/{name}/_segments", {"segments": all_segments}
        )
        return replace(manifest, snapshot=f"{name}/_segments", recent=())

    def _scan(self, parts: Sequence[Part], with_folder: bool = False) -> DataFrame:
        """Read all rows of ``parts``, optionally adding a ``folder`` column with each row's source segment."""
        schema = f"{self._layout.schema}, batch_id bigint"
        scans = []
        # Avoid a regex: this runs for every row, and an end-anchored pattern would backtrack over the whole path.
        folder = substring_index(
            substring_index("_metadata.file_path", "/", -3), "/", 2
        )
        for file_format in sorted({self._format(part.tier) for part in parts}):
            paths = [
                f"{self._path}/{part.folder}"
                for part in parts
                if self._format(part.tier) == file_format
            ]
            scan = self._spark.read.schema(schema).format(file_format).load(paths)
            scans.append(scan.withColumn("folder", folder) if with_folder else scan)
        if not scans:
            return create_literal_table(
                self._spark, f"{schema}, folder string" if with_folder else schema
            )
        return reduce(DataFrame.union, scans)

    def _format(self, tier: int) -> str:
        return "parquet" if tier else self._layout.file_format

    def _changes(
        self, recent: Sequence[Part], snapshot_df: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate the ``recent`` parts by key, dropping keys for which a ``snapshot_df`` row takes precedence."""
        spec, recent_df = self._layout, self._scan(recent)
        newest_first = Window.partitionBy(*spec.keys).orderBy(
            *map(desc, [*spec.precedence, "batch_id"])
        )
        candidates = recent_df.withColumn("is_recent", lit(True))
        if spec.precedence and snapshot_df is not None:
            existing = self._matched(
                snapshot_df, recent_df, recent, "left_semi"
            ).select(*spec.keys, *spec.precedence)
            candidates = candidates.unionByName(existing, allowMissingColumns=True)
        elif len(recent) == 1:
            return recent_df
        ranked = candidates.withColumn("age", row_number().over(newest_first))
        return ranked.filter((col("age") == 1) & col("is_recent")).select(
            *recent_df.columns
        )

    def _matched(
        self,
        snapshot_df: DataFrame,
        changes: DataFrame,
        recent: Sequence[Part],
        how: str,
    ) -> DataFrame:
        """Semi- or anti-join ``snapshot_df`` to the keys of ``changes``, which come from the ``recent`` parts.

        The keys are broadcast unless a very large batch is being compacted.
        """
        changed_keys = changes.select(
            *[col(key).alias(f"changed_{key}") for key in self._layout.keys]
        )
        join_condition = [
            col(key).eqNullSafe(col(f"changed_{key}")) for key in self._layout.keys
        ]
        can_broadcast = (
            sum(part.rows for part in recent) <= 2 * self._compaction.recent_rows
        )
        return snapshot_df.join(
            broadcast(changed_keys) if can_broadcast else changed_keys,
            join_condition,
            how,
        )

    def _figures(self) -> list[Column]:
        epoch_day = coalesce(unix_date(to_utc_date(self._layout.time)), lit(0))
        return [count("*"), F.min(epoch_day), F.max(epoch_day)]

    def _write(self, df: DataFrame, batch_id: int, tier: int) -> tuple[Part, ...]:
        """Write ``df`` as a recent part. Return a tuple of that part, or an empty tuple if it has no rows."""
        part = Part(
            f"{batch_id:010}-{'merged' if tier else 'batch'}-{uuid.uuid4().hex}",
            tier,
            0,
            0,
            0,
        )
        writer = df.sortWithinPartitions(self._layout.time).write.option(
            "timestampFormat", TIMESTAMP_FORMAT
        )
        writer.save(f"{self._path}/{part.folder}", self._format(tier))
        part = Part(
            part.folder, tier, *self._scan([part]).agg(*self._figures()).first()
        )
        return (part,) if part.rows else ()

    def _write_segments(self, df: DataFrame, name: str, max_rows: int) -> list[Part]:
        """Write ``df`` as evenly sized segments, range-partitioned by time, with one folder per segment."""
        sort_cols = [self._layout.time, *self._layout.keys]
        num_segments = max(1, math.ceil(max_rows / self._compaction.segment_rows))
        files_per_segment = max(
            1, math.ceil(max_rows / num_segments / self._compaction.file_rows)
        )
        segment_id = floor(spark_partition_id() / files_per_segment).cast("int")
        partitioned = df.repartitionByRange(
            num_segments * files_per_segment, *sort_cols
        ).withColumn("segment", segment_id)
        partitioned.sortWithinPartitions("segment", *sort_cols).write.parquet(
            f"{self._path}/{name}", partitionBy="segment"
        )
        written_df = self._spark.read.schema(partitioned.schema).parquet(
            f"{self._path}/{name}"
        )
        segment_stats = sorted(
            written_df.groupBy("segment").agg(*self._figures()).collect()
        )
        return [
            Part(f"{name}/segment={segment}", self._compaction.tiers, *stats)
            for segment, *stats in segment_stats
        ]
