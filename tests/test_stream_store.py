"""Test streaming table upserts and compaction against an in-memory reference dict."""

import random
from datetime import timedelta

import pytest

from tests.support import assert_same_rows, to_records, parse_utc
from tests.test_scale import get_executed_plan, settings
from tickertone.sources import folders
from tickertone.sources.commits import CommitLog
from tickertone.sources.tables import create_literal_table
from tickertone.streaming.layouts import TABLE_SPECS
from tickertone.streaming.store import ChangeLog, CompactionPolicy

START = parse_utc("2022-01-01T00:00")


def create_store_df(spark, table_name, rows):
    time_column = TABLE_SPECS[table_name].time
    return create_literal_table(
        spark,
        TABLE_SPECS[table_name].schema,
        [row | {time_column: row[time_column].isoformat()} for row in rows],
    )


def windows(hour_offsets, tweet_count):
    window_ends = [START + timedelta(hours=offset) for offset in hour_offsets]
    return [
        {
            "symbol": "A",
            "window_end": end,
            "tweet_count": tweet_count,
            "avg_sentiment": 0.5,
        }
        for end in window_ends
    ]


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the file scans in a physical plan that feed a shuffle."""
    lines, scans, exchange_depths = plan.splitlines(), [], []
    for line, depth in zip(
        lines, (len(line) - len(line.lstrip(" :+-")) for line in lines)
    ):
        exchange_depths = [d for d in exchange_depths if d < depth] + [depth] * line[
            depth:
        ].startswith("Exchange")
        scans += [line] if exchange_depths and "FileScan" in line else []
    return scans


def test_read_file_count_stays_bounded_and_snapshot_is_not_shuffled(spark, tmp_path):
    log = ChangeLog(spark, tmp_path, "activity")
    expected = {}
    file_counts = []
    for batch_id in range(200):
        changes = windows({batch_id, batch_id // 2}, batch_id)
        log.append(create_store_df(spark, "activity", changes), batch_id)
        expected |= {row["window_end"]: row for row in changes}
        if batch_id % 8 == 6:
            file_counts.append(len(log.read().inputFiles()))
    assert max(file_counts) == 15
    with settings(spark, autoBroadcastJoinThreshold=-1, maxMetadataStringLength=1_000):
        assert_same_rows(
            ChangeLog(spark, tmp_path, "activity").read(), list(expected.values())
        )
        plan = get_executed_plan(log.read(before=199))
    assert "-snapshot-" in plan and find_shuffled_scans(plan)
    assert not any("-snapshot-" in scan for scan in find_shuffled_scans(plan))


def test_compaction_rewrites_only_changed_segments_and_reads_prune_by_date(
    spark, tmp_path
):
    log = ChangeLog(
        spark, tmp_path, "activity", CompactionPolicy(recent_rows=50, segment_rows=48)
    )
    log.append(create_store_df(spark, "activity", windows(range(240), 1)), 0)
    initial_files = set(log.read().inputFiles())
    assert len(initial_files) == 5 and not log.manifest().recent
    assert 1 <= len(log.read(days=[START.date() + timedelta(days=5)]).inputFiles()) <= 2

    log.append(create_store_df(spark, "activity", windows([100], 2)), 1)
    log.compact()
    (rewritten_file,) = initial_files - set(log.read().inputFiles())
    assert_same_rows(
        log.read(), windows(set(range(240)) - {100}, 1) + windows([100], 2)
    )
    assert_same_rows(log.read(before=1), windows(range(240), 1))
    assert not any(
        folder in file for folder in log.superseded() for file in initial_files
    )
    log.append(create_store_df(spark, "activity", []), 2)
    assert [
        folder in rewritten_file for folder in log.superseded() if "segment=" in folder
    ] == [True]
    with pytest.raises(ValueError, match="another checkpoint"):
        log.append(create_store_df(spark, "activity", []), 0)


def test_upsert_keeps_latest_record_across_batches_tiers_and_snapshot(spark, tmp_path):
    rng, expected = random.Random(0), {}
    log = ChangeLog(
        spark, tmp_path, "post_history", CompactionPolicy(fan_in=2, segment_rows=9)
    )
    for batch_id in range(11):
        posts = [
            {
                "post_id": post_id,
                "symbol": "A",
                "text": f"batch {batch_id}",
                "file_path": "dump",
                "entry_no": 1,
            }
            | {"collected_at": START + timedelta(days=rng.randrange(4))}
            for post_id in rng.sample(range(30), 8)
        ]
        log.append(create_store_df(spark, "post_history", posts), batch_id)
        for post in posts:
            if (
                post["collected_at"]
                >= expected.get(post["post_id"], post)["collected_at"]
            ):
                expected[post["post_id"]] = post
    assert [part.tier for part in log.manifest().recent] == [1, 0]
    assert_same_rows(log.read().select(*posts[0]), list(expected.values()))


def test_compaction_preserves_concurrently_committed_batch(
    spark, tmp_path, monkeypatch
):
    writer, compactor = (ChangeLog(spark, tmp_path, "activity") for _ in range(2))
    writer.append(create_store_df(spark, "activity", windows([1, 2], 1)), 0)
    original_compact = compactor._folded

    def compact_with_concurrent_append(manifest):
        writer.append(create_store_df(spark, "activity", windows([2, 3], 2)), 1)
        return original_compact(manifest)

    monkeypatch.setattr(compactor, "_folded", compact_with_concurrent_append)
    compactor.compact()
    assert not writer.manifest().recent
    assert to_records(writer.read().orderBy("window_end")) == windows([1], 1) + windows(
        [2, 3], 2
    )


def test_only_first_concurrent_commit_of_same_version_succeeds(
    spark, tmp_path, monkeypatch
):
    log = CommitLog(spark, tmp_path)
    assert [log.append({"n": i}) for i in range(11)] == list(range(1, 12))

    def rename_without_existence_check(spark, source_dir, target_dir):
        fs, target_path = folders._resolve_hadoop_path(spark, target_dir)
        fs.rename(folders._resolve_hadoop_path(spark, source_dir)[1], target_path)

    monkeypatch.setattr(folders, "rename", rename_without_existence_check)
    assert not log.commit(11, {"n": "second"})
    assert (CommitLog(spark, tmp_path).latest(), log.read(11), log.read(12)) == (
        11,
        {"n": 10},
        None,
    )


def test_compaction_scan_identifies_source_segment_without_regex(spark, tmp_path):
    log = ChangeLog(
        spark, tmp_path, "activity", CompactionPolicy(recent_rows=5, segment_rows=5)
    )
    log.append(create_store_df(spark, "activity", windows(range(10), 1)), 0)
    segments = log._segments(log.manifest())
    df = log._scan(segments, with_folder=True)
    assert dict(df.groupBy("folder").count().collect()) == {
        segment.folder: segment.rows for segment in segments
    }
    assert len(segments) == 2 and "regexp" not in get_executed_plan(df)


def test_large_segment_is_written_by_multiple_tasks(spark, tmp_path):
    log = ChangeLog(
        spark,
        tmp_path,
        "activity",
        CompactionPolicy(recent_rows=1, segment_rows=30, file_rows=10),
    )
    log.append(create_store_df(spark, "activity", windows(range(60), 1)), 0)
    assert [segment.rows for segment in log._segments(log.manifest())] == [30, 30]
    assert len(log.read().inputFiles()) == 6
    log.append(create_store_df(spark, "activity", windows([3, 4], 2)), 1)
    assert_same_rows(
        log.read(), windows(set(range(60)) - {3, 4}, 1) + windows([3, 4], 2)
    )
