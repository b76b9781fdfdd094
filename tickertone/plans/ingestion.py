"""Parse landing files and provider responses into typed tables.

Each of the three price providers has its own JSON schemas and error format.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    concat,
    datediff,
    forall,
    get,
    inline,
    json_object_keys,
    lit,
    map_entries,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tickertone.cluster import resolve_output_dir, rebalance_scan
from tickertone.functions.arrays import last_per_key, evaluate_once
from tickertone.functions.json import (
    is_json_document,
    is_json_array,
    is_json_object,
    json_number,
    json_string,
    parse_strict_json,
    parse_json_records,
)
from tickertone.functions.numbers import parse_number
from tickertone.functions.times import (
    from_epoch,
    parse_date_prefix,
    parse_day,
    parse_time,
    to_utc_date,
    utc_midnight,
)
from tickertone.sources import corpus, landing
from tickertone.sources.sinks import write_json, write_parquet
from tickertone.sources.tables import (
    OHLCV_COLUMNS,
    CORPUS_FILES_SCHEMA,
    PROVIDER_RESPONSES_SCHEMA,
    RAW_FILES_SCHEMA,
)

# In order of preference.
PROVIDERS = ("primary", "secondary", "fallback")

# Top-level keys that mark a response as an error or rate-limit notice, mapped to the rejection reason.
NOTICE_KEYS = {
    "primary": {
        "Error Message": "error_message",
        "Note": "note",
        "Information": "information",
    },
    "secondary": {"error": "error"},
}

# Provider-specific OHLCV field names.
_KEYED_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
_RECORD_FIELDS = ("Open", "High", "Low", "Close", "Volume")

# Profile keys per provider: (required key, company name key, industry key).
_PROFILE_KEYS = {
    "primary": ("Symbol", "Name", "Industry"),
    "secondary": ("name", "name", "industry"),
}

_BAR_ENDPOINTS = ("daily", "intraday")
_RESPONSE_COLUMNS = ("response_id", "provider", "fetched_at", "symbol", "endpoint")


def _build_struct_schema(field_names, kind: str) -> str:
    return "struct<" + ", ".join(f"`{name}`: {kind}" for name in field_names) + ">"


def _find_notice_key(provider: str) -> Column:
    """Return the first of the provider's notice keys present at the top level of the payload."""
    return get(
        array_intersect(lit(list(NOTICE_KEYS[provider])), json_object_keys("payload")),
        0,
    )


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag, plus the ``reason`` and provider ``message`` for rejected responses."""
    reasons = {
        key: reason
        for notices in NOTICE_KEYS.values()
        for key, reason in notices.items()
    }
    notices = parse_strict_json("payload", _build_struct_schema(reasons, "variant"))
    is_valid_json = col("whole")
    notice_key = coalesce(
        *[
            when(is_valid_json & (col("provider") == name), _find_notice_key(name))
            for name in NOTICE_KEYS
        ]
    )
    matches_key = {key: col("notice_key") == key for key in reasons}
    reason = coalesce(
        when(~is_valid_json, "malformed"),
        *[when(matches_key[k], reasons[k]) for k in reasons],
    )
    message = coalesce(
        *[when(matches_key[key], json_string(notices[key])) for key in reasons]
    )
    return (
        responses.withColumn("whole", is_json_document("payload"))
        .withColumn("notice_key", notice_key)
        .withColumns(
            {"accepted": reason.isNull(), "reason": reason, "message": message}
        )
        .drop("whole", "notice_key")
    )


def _filter_responses(
    responses: DataFrame, provider: str, *endpoints: str
) -> DataFrame:
    return responses.filter(
        (col("provider") == provider) & col("endpoint").isin(*endpoints)
    )


def _filter_valid_object_responses(
    responses: DataFrame, provider: str, *endpoints: str
) -> DataFrame:
    return _filter_responses(responses, provider, *endpoints).filter(
        is_json_object("payload") & _find_notice_key(provider).isNull()
    )


def _parse_series_entries(name: Column, value_schema: str) -> Column:
    """Parse the payload field ``name``, a JSON object keyed by timestamp, into an array of map entries."""
    series_json = try_element_at(
        parse_strict_json("payload", "map<string, string>"), name
    )
    return map_entries(parse_strict_json(series_json, f"map<string, {value_schema}>"))


def _explode_valid_series(time: str, *values: str) -> Column:
    """Explode ``entries``, keeping the last per ``time``. A series with any invalid entry is dropped as unreliable."""
    all_valid = forall(
        "entries",
        lambda entry: reduce(
            and_, [entry[name].isNotNull() for name in (time, *values)]
        ),
    )
    return inline(when(all_valid, last_per_key(col("entries"), time)))


def keyed_bars(responses: DataFrame) -> DataFrame:
    """Parse the primary provider's bars from a JSON object mapping timestamps to string-encoded OHLCV values."""

    def parse_bar(entry: Column) -> Column:
        bar_time = coalesce(
            utc_midnight(parse_day(entry["key"])), parse_time(entry["key"])
        )
        values = [
            parse_number(entry["value"][field]).alias(name)
            for field, name in zip(_KEYED_FIELDS, OHLCV_COLUMNS)
        ]
        return struct(bar_time.alias("bar_time"), *values)

    interval = when(col("endpoint") == "daily", "Daily").otherwise(col("argument"))
    series_key = concat(lit("Time Series ("), interval, lit(")"))
    return (
        _filter_valid_object_responses(responses, "primary", *_BAR_ENDPOINTS)
        .withColumn(
            "entries",
            transform(
                _parse_series_entries(
                    series_key, _build_struct_schema(_KEYED_FIELDS, "string")
                ),
                parse_bar,
            ),
        )
        .select(*_RESPONSE_COLUMNS, _explode_valid_series("bar_time", *OHLCV_COLUMNS))
    )


def array_bars(responses: DataFrame) -> DataFrame:
    """Parse the secondary provider's bars from parallel arrays, padding prices with the close and volume with 0."""
    schema = "s string, " + ", ".join(f"{name} array<string>" for name in "tohlcv")

    def parse_numeric_array(name: str) -> Column:
        return transform(coalesce(col("lists")[name], array()), parse_number).alias(
            name
        )

    def build_bar(epoch_seconds: Column, i: Column) -> Column:
        def get_or_default(name: str, default: Column | int) -> Column:
            return when(i < size(name), col(name)[i]).otherwise(default)

        close = col("c")[i]
        values = [
            get_or_default("o", close),
            get_or_default("h", close),
            get_or_default("l", close),
            close,
            get_or_default("v", 0),
        ]
        ohlcv_fields = [value.alias(name) for value, name in zip(values, OHLCV_COLUMNS)]
        return struct(
            (i + 1).alias("entry_no"), epoch_seconds.alias("seconds"), *ohlcv_fields
        )

    return (
        _filter_valid_object_responses(responses, "secondary", *_BAR_ENDPOINTS)
        .withColumn("lists", parse_strict_json("payload", schema))
        .select(*_RESPONSE_COLUMNS, "lists.s", *map(parse_numeric_array, "tohlcv"))
        .select(
            *_RESPONSE_COLUMNS,
            inline(
                when(col("s") == "ok", transform(F.slice("t", 1, size("c")), build_bar))
            ),
        )
        .select(
            *_RESPONSE_COLUMNS,
            "entry_no",
            from_epoch(col("seconds")).alias("bar_time"),
            *OHLCV_COLUMNS,
        )
        .filter(col("bar_time").isNotNull())
    )


def record_bars(responses: DataFrame) -> DataFrame:
    """Parse the fallback provider's bars from an array of records. Daily bars keep their date, ignoring the UTC offset."""
    schema = _build_struct_schema(("Date", "Datetime", *_RECORD_FIELDS), "variant")
    trade_date = parse_date_prefix(json_string("record.Date"))
    timestamp = parse_time(json_string("record.Datetime"))
    bar_time = when(col("endpoint") == "daily", utc_midnight(trade_date)).otherwise(
        timestamp
    )
    return (
        _filter_responses(responses, "fallback", *_BAR_ENDPOINTS)
        .filter(is_json_array("payload"))
        .select(
            *_RESPONSE_COLUMNS,
            posexplode(parse_json_records("payload", schema)).alias(
                "position", "record"
            ),
        )
        .select(
            *_RESPONSE_COLUMNS,
            (col("position") + 1).alias("entry_no"),
            evaluate_once(bar_time).alias("bar_time"),
            *[
                json_number(f"record.{field}").alias(name)
                for field, name in zip(_RECORD_FIELDS, OHLCV_COLUMNS)
            ],
        )
        .filter(col("bar_time").isNotNull())
    )


def parse_provider_bars(responses: DataFrame) -> DataFrame:
    """Union the bars of all providers. Keyed bars have unique timestamps, so their ``entry_no`` is always 1."""
    primary_bars = keyed_bars(responses).withColumn("entry_no", lit(1))
    return primary_bars.unionByName(array_bars(responses)).unionByName(
        record_bars(responses)
    )


def latest_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently modified post dump and bar file per landing directory, regardless of content."""
    files = spark.read.schema(RAW_FILES_SCHEMA).parquet(f"{data_dir}/raw_files.parquet")
    return landing.newest_snapshots(files)


def read_post_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the JSON dumps into one row per post. Unreadable dumps are listed in ``rejected_dumps``."""
    files = spark.read.schema(RAW_FILES_SCHEMA).parquet(f"{data_dir}/raw_files.parquet")
    dumps = landing.named(files, landing.DUMP_PREFIX)
    write_json(
        landing.rejected_dumps(dumps),
        f"{resolve_output_dir(spark, output_dir, 'post-dumps')}/rejected_dumps",
    )
    return landing.dump_posts(rebalance_scan(dumps))


def read_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV price snapshots into one typed bar per line, regardless of column order."""
    files = spark.read.schema(RAW_FILES_SCHEMA).parquet(f"{data_dir}/raw_files.parquet")
    return landing.snapshot_bars(
        rebalance_scan(landing.named(files, landing.BAR_PREFIX))
    )


def read_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled messages from headerless Latin-1 corpus files and UTF-8 ``text,label`` files."""
    files = spark.read.schema(CORPUS_FILES_SCHEMA).parquet(
        f"{data_dir}/corpus_files.parquet"
    )
    return corpus.parse_message_files(files)


def quarantine_rejected(responses: DataFrame, path: str) -> DataFrame:
    """Write rejected responses, including payloads, to ``path`` and return all responses with their validation status."""
    validated_responses = with_verdict(responses)
    write_parquet(validated_responses.filter(~col("accepted")).drop("accepted"), path)
    return validated_responses


def quarantine_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate provider responses, writing errors, rate-limit notices and malformed payloads to ``quarantine``."""
    responses = spark.read.schema(PROVIDER_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/provider_responses.parquet"
    )
    validated_responses = quarantine_rejected(
        responses, f"{resolve_output_dir(spark, output_dir, 'responses')}/quarantine"
    )
    return validated_responses.select(
        "response_id", "provider", "endpoint", "symbol", "accepted", "reason", "message"
    )


def parse_keyed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the primary provider's daily and intraday bars, dropping responses with any invalid timestamp or number."""
    responses = spark.read.schema(PROVIDER_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/provider_responses.parquet"
    )
    return keyed_bars(rebalance_scan(responses)).drop("provider", "fetched_at")


def parse_array_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the secondary provider's daily and intraday bars from parallel arrays that may differ in length."""
    responses = spark.read.schema(PROVIDER_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/provider_responses.parquet"
    )
    return array_bars(rebalance_scan(responses)).drop("provider", "fetched_at")


def parse_record_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fallback provider's daily and intraday bars into the common schema, omitting dividends and splits."""
    responses = spark.read.schema(PROVIDER_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/provider_responses.parquet"
    )
    return record_bars(rebalance_scan(responses)).drop("provider", "fetched_at")


def combine_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily and intraday bars of all providers, keeping each bar's source response metadata."""
    responses = spark.read.schema(PROVIDER_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/provider_responses.parquet"
    )
    return parse_provider_bars(rebalance_scan(responses))


def parse_indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse provider-supplied indicator series into a long-format table."""
    responses = spark.read.schema(PROVIDER_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/provider_responses.parquet"
    )

    def parse_point(entry: Column) -> Column:
        trade_date = parse_day(entry["key"])
        value = parse_number(entry["value"])
        return struct(trade_date.alias("trade_date"), value.alias("indicator_value"))

    return (
        _filter_valid_object_responses(
            rebalance_scan(responses), "primary", "indicator"
        )
        .withColumn(
            "entries",
            transform(_parse_series_entries(col("argument"), "string"), parse_point),
        )
        .withColumnRenamed("argument", "indicator")
        .select(
            "response_id",
            "symbol",
            "indicator",
            _explode_valid_series("trade_date", "indicator_value"),
        )
    )


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid company profiles from the primary and secondary providers."""
    responses = spark.read.schema(PROVIDER_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/provider_responses.parquet"
    )

    def parse_profiles(
        provider: str, required_key: str, name_key: str, industry_key: str
    ) -> DataFrame:
        profile = parse_strict_json(
            "payload", _build_struct_schema((name_key, industry_key), "variant")
        )
        return (
            _filter_valid_object_responses(responses, provider, "profile")
            .filter(array_contains(json_object_keys("payload"), required_key))
            .select(
                "response_id",
                "provider",
                "symbol",
                "fetched_at",
                json_string(profile[name_key]).alias("company_name"),
                json_string(profile[industry_key]).alias("industry"),
                col("payload").alias("profile"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        [parse_profiles(provider, *keys) for provider, keys in _PROFILE_KEYS.items()],
    )


def recent_news(spark: SparkSession, data_dir: str, days_back: int = 7) -> DataFrame:
    """Return each symbol's articles from the last ``days_back`` days, relative to its latest fetch, not wall-clock time."""
    responses = spark.read.schema(PROVIDER_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/provider_responses.parquet"
    )
    schema = _build_struct_schema(
        ("id", "datetime", "headline", "source", "url"), "string"
    )
    latest_responses = (
        _filter_responses(responses, "secondary", "news")
        .filter(is_json_array("payload"))
        .groupBy("symbol")
        .agg(F.max(struct("fetched_at", "response_id", "payload")).alias("latest"))
    )
    articles = posexplode(parse_json_records("latest.payload", schema)).alias(
        "position", "article"
    )
    return (
        latest_responses.select("symbol", "latest.fetched_at", articles)
        .withColumn("published_at", from_epoch(parse_number("article.datetime")))
        .filter(
            datediff(to_utc_date("fetched_at"), to_utc_date("published_at")).between(
                0, days_back
            )
        )
        .select(
            "symbol",
            (col("position") + 1).alias("entry_no"),
            col("article.id").try_cast("bigint").alias("article_id"),
            "published_at",
            "article.headline",
            "article.source",
            "article.url",
        )
    )
