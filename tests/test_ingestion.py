"""Test raw file and provider response readers against pure Python reference parsers."""

import os
from datetime import UTC, datetime

import pytest

from tests import parsers
from tests.support import assert_same_rows, read_json, read_rows
from tickertone.plans import ingestion
from tickertone.sources import corpus


def test_post_dumps_are_flattened_and_malformed_files_reported(
    spark, data_dir, tmp_path
):
    dumps = parsers.read_files_with_prefix(data_dir, "raw_files", "tweets_raw_")
    expected = [post for dump in dumps for post in parsers.dump_posts(dump)]
    assert_same_rows(ingestion.read_post_dumps(spark, data_dir, tmp_path), expected)
    malformed_paths = [
        dump["file_path"]
        for dump in dumps
        if parsers.document(dump["content"], dict) is None
    ]
    assert malformed_paths
    reasons = {
        row["file_path"]: row["reason"]
        for row in read_json(tmp_path / "rejected_dumps")
    }
    assert reasons.pop("raw/stray/tweets_raw_1.json", "partly_read") == "partly_read"
    assert sorted(reasons) == sorted(malformed_paths)


def test_bar_files_are_read_by_header(spark, data_dir):
    files = parsers.read_files_with_prefix(data_dir, "raw_files", "stock_data_")
    expected = [bar for file in files for bar in parsers.snapshot_bars(file)]
    assert_same_rows(ingestion.read_bar_files(spark, data_dir), expected)


def test_corpus_files_are_read_in_both_formats(spark, data_dir):
    expected = []
    for prefix, encoding, field_count in (
        ("corpus_", "latin-1", 6),
        ("train_", "utf-8", 2),
    ):
        for file in parsers.read_files_with_prefix(data_dir, "corpus_files", prefix):
            records = parsers.parse_csv_records(
                (file["content"] or b"").decode(encoding)
            )
            for record_no, record in enumerate(
                records[1:] if prefix == "train_" else records, 1
            ):
                decoded_record = record[-1], {
                    "0": "negative",
                    "2": "neutral",
                    "4": "positive",
                }.get(record[0])
                text, label = (
                    decoded_record if prefix == "corpus_" else (record[0], record[-1])
                )
                if len(record) == field_count and text and label:
                    labels = {
                        "label": label,
                        "binary_label": {"negative": 0, "positive": 1}.get(label),
                    }
                    expected.append(
                        {
                            "file_path": file["file_path"],
                            "record_no": record_no,
                            "text": text,
                        }
                        | labels
                    )
    assert_same_rows(ingestion.read_corpus_files(spark, data_dir), expected)


def test_corpus_files_are_read_from_disk(spark, tmp_path):
    (tmp_path / "coded.csv").write_bytes(
        '"4","1","d","q","u","olé, ""so""\nnice"\n"0","2"\n9,3,d,q,u,x\n'.encode(
            "latin-1"
        )
    )
    (tmp_path / "named.csv").write_text(
        "text,label\nfine 🚀,neutral\nunlabelled,\n", encoding="utf-8"
    )
    target_code_df = corpus.read_message_files(
        spark, tmp_path / "coded.csv", corpus.TARGET_CODE_FORMAT
    )
    assert target_code_df.collect() == [
        (f"file:{tmp_path}/coded.csv", 1, 'olé, "so"\nnice', "positive", 1)
    ]
    text_label_df = corpus.read_message_files(
        spark, tmp_path / "named.csv", corpus.TEXT_LABEL_FORMAT
    )
    assert text_label_df.collect() == [
        (f"file:{tmp_path}/named.csv", 1, "fine 🚀", "neutral", None)
    ]


def test_responses_are_validated_and_rejects_quarantined(spark, data_dir, tmp_path):
    expected, rejected = [], []
    for response in read_rows(data_dir, "provider_responses"):
        payload = parsers.document(response["payload"])
        error_key = parsers.get_error_key(response)
        reason = (
            "malformed"
            if payload is None
            else error_key and error_key.lower().replace(" ", "_")
        )
        validation = {
            "reason": reason,
            "message": (
                payload[error_key]
                if error_key and isinstance(payload[error_key], str)
                else None
            ),
        }
        request = {
            name: response[name]
            for name in ("response_id", "provider", "endpoint", "symbol")
        }
        expected.append(request | validation | {"accepted": reason is None})
        rejected += [response | validation] if reason else []
    assert_same_rows(
        ingestion.quarantine_responses(spark, data_dir, tmp_path), expected
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), rejected)


@pytest.mark.parametrize("shape", ["keyed_bars", "array_bars", "record_bars"])
def test_provider_bars(spark, data_dir, shape):
    expected = list(getattr(parsers, shape)(data_dir))
    assert expected
    assert_same_rows(getattr(ingestion, f"parse_{shape}")(spark, data_dir), expected)


def test_combine_bars_unions_all_providers(spark, data_dir):
    keyed_bars = [bar | {"entry_no": 1} for bar in parsers.keyed_bars(data_dir)]
    expected = [
        *keyed_bars,
        *parsers.array_bars(data_dir),
        *parsers.record_bars(data_dir),
    ]
    assert_same_rows(
        ingestion.combine_bars(spark, data_dir).drop("provider", "fetched_at"), expected
    )


def test_indicator_series_with_any_invalid_point_is_dropped(spark, data_dir):
    expected = []
    for response, payload in parsers.iter_provider_responses(
        data_dir, "primary", ["indicator"], dict
    ):
        key = {
            "response_id": response["response_id"],
            "symbol": response["symbol"],
            "indicator": response["argument"],
        }
        points = [
            key
            | {
                "trade_date": parsers.parse_iso_date(day),
                "indicator_value": parsers.parse_numeric_text(value),
            }
            for day, value in payload.get(response["argument"], {}).items()
        ]
        expected += [] if any(None in point.values() for point in points) else points
    assert_same_rows(ingestion.parse_indicator_series(spark, data_dir), expected)


def test_company_profiles_require_provider_specific_key(spark, data_dir):
    provider_keys = {
        "primary": ("Symbol", "Name", "Industry"),
        "secondary": ("name", "name", "industry"),
    }
    expected = [
        {
            field: response[field]
            for field in ("response_id", "provider", "symbol", "fetched_at")
        }
        | {
            "company_name": payload.get(name_key),
            "industry": payload.get(industry_key),
            "profile": response["payload"],
        }
        for provider, (required_key, name_key, industry_key) in provider_keys.items()
        for response, payload in parsers.iter_provider_responses(
            data_dir, provider, ["profile"], dict
        )
        if required_key in payload
    ]
    assert_same_rows(ingestion.company_profiles(spark, data_dir), expected)


def test_recent_news_uses_latest_response_per_symbol(spark, data_dir):
    responses = list(
        parsers.iter_provider_responses(data_dir, "secondary", ["news"], list)
    )
    responses.sort(key=lambda pair: (pair[0]["fetched_at"], pair[0]["response_id"]))
    expected = []
    for symbol, (response, articles) in {
        pair[0]["symbol"]: pair for pair in responses
    }.items():
        for entry_no, article in enumerate(parsers.as_object_list(articles), 1):
            published_at = article.get("datetime") and datetime.fromtimestamp(
                article["datetime"], UTC
            )
            if (
                published_at
                and 0 <= (response["fetched_at"].date() - published_at.date()).days <= 7
            ):
                key = {
                    "symbol": symbol,
                    "entry_no": entry_no,
                    "article_id": article.get("id"),
                    "published_at": published_at,
                }
                expected.append(
                    key
                    | {
                        name: article.get(name)
                        for name in ("headline", "source", "url")
                    }
                )
    assert_same_rows(ingestion.recent_news(spark, data_dir), expected)
