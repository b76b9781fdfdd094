"""Tests for the temporal join of captures with URL blocklists and allowlists. All lists and URLs are synthetic."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

from tickertone import cli, llm
from tickertone.llm.url_filter import (
    ACTIONS,
    with_url_verdicts,
    build_validity_intervals,
)


def day(offset):
    return (
        None
        if offset is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def create_entries_df(spark, entries):
    rows = [
        (name, pattern, action, day(start), day(end))
        for name, pattern, action, start, end in entries
    ]
    schema = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
    return spark.createDataFrame(rows, schema)


def run_url_filter(spark, captures, entries):
    rows = [(url, day(offset), offset, "x", "y") for url, offset in captures]
    captures_df = spark.createDataFrame(
        rows, "url string, fetched_at timestamp, time int, verdict string, entry string"
    )
    return with_url_verdicts(captures_df, create_entries_df(spark, entries)).collect()


def test_builds_validity_intervals_from_change_log(spark):
    change_log = [
        ("l", "A.example", "block", 1, None),
        ("l", "https://a.example/", "block", 2, None),
        ("l", "a.example", "remove", 4, None),
        ("l", "a.example", "block", 6, 7),
        ("l", "a.example", "block", 9, None),
        ("l", "a.example", "allow", 9, None),
        ("l", "a.example", "allow", 9, None),
        ("l", "b.example", "block", 5, 5),
        ("l", "c.example", "unknown", 1, None),
        (None, "d.example", "block", 1, None),
        ("l", None, "block", 1, None),
        ("l", "d.example", None, 1, None),
        ("l", "d.example", "block", None, None),
    ]
    intervals = (
        build_validity_intervals(create_entries_df(spark, change_log))
        .orderBy("valid_from")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(interval.values())[1:] for interval in intervals] == [
        ("a.example", "block", day(1), day(4)),
        ("a.example", "block", day(6), day(7)),
        ("a.example", "allow", day(9), None),
    ]


def test_url_parsing_matches_browser_behavior(spark):
    actions = {"bad.example": "block", "bad.example/ok": "allow", "[::1]": "block"}
    entries = [("l", pattern, action, 1, 9) for pattern, action in actions.items()]
    cases = {
        ("HTTP://User:pw@WWW.Bad.Example.:8080/x?y#z", 1): "blocked",
        ("bad.example", 8): "blocked",
        ("http://bad.example", 9): "unlisted",
        ("http://bad.example", 0): "unlisted",
        ("http://bad.example/%6Fk//page", 2): "allowed",
        ("http://bad.example/okay", 2): "blocked",
        ("http://bad.example/ok/../page", 2): "blocked",
        ("http://bad.example/" + "deep/" * 50_000, 2): "blocked",
        ("http://notbad.example/?u=bad.example", 2): "unlisted",
        ("http://bad.example@good.example/", 2): "unlisted",
        ("http://bad.example\\@good.example/", 2): "blocked",
        ("http://[::1]:80/", 2): "blocked",
        ("http://bad.example", None): "undated",
        ("not a url", 2): "invalid",
        ("http://", 2): "invalid",
        ("", 2): "invalid",
        (None, 2): "invalid",
    }
    rows = run_url_filter(spark, cases, entries)
    assert {(row.url, row.time): row.verdict for row in rows} == cases
    assert all(
        row.kept == (row.verdict in ("allowed", "unlisted")) and row.entry == "y"
        for row in rows
    )


def test_blocks_non_canonical_variants_of_blocked_urls(spark):
    url_variants = {
        "bad.example": [
            "http://%62ad.example/x",
            "http://bad。example/x",
            "http:/bad.example/x",
            "ｂa\td.example",
        ],
        "bücher.example": [
            "http://xn--bcher-kva.example/",
            "https://www.B%C3%9Ccher.example",
        ],
        "xn--mnchen-3ya.example": ["http://München.example/"],
        "192.168.1.1": ["http://3232235777/", "http://0xC0.0250.257./"],
        "[2001:db8::1]": ["http://[2001:0DB8:0:0:0:0:0:1]/"],
        "good.example/private": [
            "http://good.example/private/a%2F..%2F..%2Fpub",
            "good.example/a/%2e%2E/private",
        ],
    }
    unlisted_urls = [
        "http://good.example/private%2Fa",
        "http://3232235778/",
        "http://bucher.example",
        "http://é..999%00",
    ]
    expected = {
        url: "blocked" for urls in url_variants.values() for url in urls
    } | dict.fromkeys(unlisted_urls, "unlisted")
    rows = run_url_filter(
        spark,
        [(url, 2) for url in expected],
        [("l", pattern, "block", 1, None) for pattern in url_variants],
    )
    assert {row.url: row.verdict for row in rows} == expected


def test_verdicts_match_change_log_replay_for_each_capture(spark):
    rng = random.Random(0)
    patterns = [
        "example",
        "hot.example",
        "a.hot.example",
        "hot.example/p",
        "hot.example/p/q",
        "cold.example",
    ]
    entries = [
        (
            rng.choice("lmn"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + 7]),
        )
        for start in rng.choices(range(100), k=90)
    ]
    hosts = ["hot.example"] * 3 + ["a.hot.example", "b.cold.example", "other.test"]
    paths = ["/", "/p/", "/p/q/", "/q/"]
    captures = [
        (rng.choice(hosts) + rng.choice(paths), rng.randrange(110))
        for _ in range(1_500)
    ]
    change_log = sorted(
        entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or 999)
    )

    def replay_change_log(url, time):
        state, (host, _, path) = {}, url.partition("/")
        for name, pattern, action, start, end in change_log:
            if start <= time:
                state[name, pattern] = action if end is None or time < end else "remove"
        matches = [
            (pattern.count("."), pattern.count("/"), action == "allow", name, pattern)
            for (name, pattern), action in state.items()
            for domain, _, prefix in [f"{pattern}/".partition("/")]
            if action != "remove"
            and f".{host}".endswith(f".{domain}")
            and path.startswith(prefix)
        ]
        return (
            (("blocked", "allowed")[max(matches)[2]], *max(matches)[3:])
            if matches
            else ("unlisted", None, None)
        )

    rows = run_url_filter(spark, captures, entries)
    actual = Counter(
        (row.url, row.time, row.verdict, row.list_name, row.pattern) for row in rows
    )
    assert actual == Counter(
        (*capture, *replay_change_log(*capture)) for capture in captures
    )


def test_handles_pattern_with_long_change_history(spark):
    entries = [
        ("l", "a.example", ("block", "allow", "remove")[offset % 3], offset, None)
        for offset in range(60_000)
    ]
    rows = run_url_filter(
        spark,
        [("http://a.example/", offset) for offset in range(0, 60_000, 7)],
        entries,
    )
    expected = {
        offset: ("blocked", "allowed", "unlisted")[offset % 3]
        for offset in range(0, 60_000, 7)
    }
    assert {row.time: row.verdict for row in rows} == expected


def test_handles_empty_lists_and_empty_captures(spark):
    assert [
        row.verdict for row in run_url_filter(spark, [("http://a.example/", 1)], [])
    ] == ["unlisted"]
    assert run_url_filter(spark, [], [("l", "a.example", "block", 1, None)]) == []


def test_cli_job_writes_all_captures(spark, tmp_path, monkeypatch):
    create_entries_df(spark, [("l", "a.example", "block", 2, None)]).write.parquet(
        f"{tmp_path}/url_lists.parquet"
    )
    captures = [("http://a.example/", day(offset)) for offset in (1, 2, 3)]
    spark.createDataFrame(captures, "url string, fetched_at timestamp").write.parquet(
        f"{tmp_path}/captures.parquet"
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "filter_captures",
            str(tmp_path),
            f"output_dir={tmp_path}",
            "--save",
            f"{tmp_path}/counts",
        ],
        llm,
    )
    counts = spark.read.parquet(f"{tmp_path}/counts").collect()
    assert set(counts) == {(False, "blocked", "l", 2), (True, "unlisted", None, 1)}
    assert spark.read.parquet(f"{tmp_path}/judged_captures/kept=true").count() == 1
