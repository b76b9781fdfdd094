"""Reference parsers for raw files and provider responses, using Python's json and csv modules."""

import csv
import io
import json
import math
import re
from datetime import UTC, date, datetime, time

from tests.support import read_rows
from tickertone.sources.tables import OHLCV_COLUMNS, ENGAGEMENT_COLUMNS

csv.field_size_limit(2**30)

PROVIDER_ERROR_KEYS = {
    "primary": ["Error Message", "Note", "Information"],
    "secondary": ["error"],
}


def document(text, kind=(dict, list)):
    """Parse ``text`` as JSON, returning None if it is malformed or the result is not an instance of ``kind``."""
    try:
        parsed = json.loads(text)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, kind) else None


def number(value):
    return float(value) if type(value) in (int, float) else None


def parse_numeric_text(value):
    try:
        parsed = float(str(value))
    except ValueError:
        return None
    return parsed if math.isfinite(parsed) else None


def parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def parse_iso_timestamp(text):
    try:
        parsed = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_utc_midnight(day):
    return day and datetime.combine(day, time(), UTC)


def read_files_with_prefix(data_dir, table, prefix):
    return [
        file
        for file in read_rows(data_dir, table)
        if file["file_path"].split("/")[-1].startswith(prefix)
    ]


def parse_csv_records(text):
    return [
        record for record in csv.reader(io.StringIO(text or "", newline="")) if record
    ]


def as_object_list(entries):
    """Return a JSON array's entries with non-objects replaced by empty dicts, or an empty list for non-array input."""
    return (
        [entry if isinstance(entry, dict) else {} for entry in entries]
        if isinstance(entries, list)
        else []
    )


def dump_posts(file):
    for symbol, posts in (
        (document(file["content"], dict) or {}).get("tweets", {}).items()
    ):
        for entry_no, post in enumerate(as_object_list(posts), 1):
            fields = {
                name: post.get(name)
                for name in ("text", "created_at", "lang", *ENGAGEMENT_COLUMNS)
            }
            post_id = None if post.get("id") is None else str(post["id"])
            yield {
                "file_path": file["file_path"],
                "symbol": symbol,
                "entry_no": entry_no,
                "id": post_id,
            } | fields


def snapshot_bars(file):
    header, *records = parse_csv_records(file["content"]) or [[]]
    for line_no, record in enumerate(records, 1):
        fields = dict(zip(header, record))
        key = {
            "symbol": fields.get("symbol") or None,
            "trade_date": parse_iso_date(fields.get("date", "")[:10]),
        }
        values = {name: parse_numeric_text(fields.get(name)) for name in OHLCV_COLUMNS}
        yield {"file_path": file["file_path"], "line_no": line_no} | key | values


def get_error_key(response):
    """Return the first of the provider's error keys present in the payload, or None."""
    payload = document(response["payload"], dict) or {}
    return next(
        (
            key
            for key in PROVIDER_ERROR_KEYS.get(response["provider"], [])
            if key in payload
        ),
        None,
    )


def iter_provider_responses(data_dir, provider, endpoints, kind):
    for response in read_rows(data_dir, "provider_responses"):
        payload = document(response["payload"], kind)
        matches_filter = (
            response["provider"] == provider and response["endpoint"] in endpoints
        )
        if matches_filter and payload is not None and not get_error_key(response):
            yield response, payload


def _make_bar(response, bar_time, values, **extra_fields):
    key = {name: response[name] for name in ("response_id", "symbol", "endpoint")}
    return (
        key | extra_fields | {"bar_time": bar_time} | dict(zip(OHLCV_COLUMNS, values))
    )


def keyed_bars(data_dir):
    for response, payload in iter_provider_responses(
        data_dir, "primary", ("daily", "intraday"), dict
    ):
        interval = "Daily" if response["endpoint"] == "daily" else response["argument"]
        bars = [
            _make_bar(
                response,
                parse_iso_timestamp(key),
                [
                    parse_numeric_text(bar.get(f"{i}. {name}"))
                    for i, name in enumerate(OHLCV_COLUMNS, 1)
                ],
            )
            for key, bar in payload.get(f"Time Series ({interval})", {}).items()
        ]
        if not any(None in bar.values() for bar in bars):
            yield from bars


def array_bars(data_dir):
    for response, payload in iter_provider_responses(
        data_dir, "secondary", ("daily", "intraday"), dict
    ):
        arrays = {name: payload.get(name) or [] for name in "tohlcv"}
        for i, (epoch_seconds, close) in enumerate(zip(arrays["t"], arrays["c"])):
            if payload.get("s") == "ok" and epoch_seconds is not None:
                values = [
                    (
                        arrays[name][i]
                        if i < len(arrays[name])
                        else 0 if name == "v" else close
                    )
                    for name in "ohlcv"
                ]
                yield _make_bar(
                    response,
                    datetime.fromtimestamp(epoch_seconds, UTC),
                    map(number, values),
                    entry_no=i + 1,
                )


def record_bars(data_dir):
    for response, payload in iter_provider_responses(
        data_dir, "fallback", ("daily", "intraday"), list
    ):
        for entry_no, record in enumerate(as_object_list(payload), 1):
            is_daily = response["endpoint"] == "daily"
            bar_time = (
                to_utc_midnight(parse_iso_date((record.get("Date") or "")[:10]))
                if is_daily
                else parse_iso_timestamp(record.get("Datetime"))
            )
            if bar_time:
                values = [number(record.get(name.title())) for name in OHLCV_COLUMNS]
                yield _make_bar(response, bar_time, values, entry_no=entry_no)


def expected_collected_bars(data_dir):
    """Return each symbol's daily bars since 2018 from the highest-priority provider's latest usable response."""
    fetched_at_by_id = {
        row["response_id"]: row["fetched_at"]
        for row in read_rows(data_dir, "provider_responses")
    }
    parsers = {"fallback": record_bars, "secondary": array_bars, "primary": keyed_bars}
    candidates_by_symbol = {}
    for priority, (provider, parse) in enumerate(parsers.items()):
        for bar in parse(data_dir):
            if bar["endpoint"] == "daily" and bar["bar_time"].year >= 2018:
                rank_key = (
                    priority,
                    fetched_at_by_id[bar["response_id"]],
                    bar["response_id"],
                )
                row = {
                    "symbol": bar["symbol"],
                    "trade_date": bar["bar_time"].date(),
                    "provider": provider,
                }
                series = candidates_by_symbol.setdefault(bar["symbol"], {}).setdefault(
                    rank_key, {}
                )
                series[row["trade_date"]] = row | {
                    name: bar[name] for name in OHLCV_COLUMNS
                }
    return [
        bar
        for candidates in candidates_by_symbol.values()
        for bar in candidates[max(candidates)].values()
    ]
