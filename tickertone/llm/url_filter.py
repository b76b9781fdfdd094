"""Filter crawl captures against the blocklists and allowlists in effect at their fetch time.

Each list is a change log with the columns ``list_name``, ``pattern``, ``action`` (block, allow or remove),
``effective_at`` and ``expires_at``. A pattern is a domain, which also matches its subdomains, optionally followed by
whole path segments. The log is converted to validity intervals, which are matched to captures with an as-of join.
"""

import ipaddress
import socket
from contextlib import suppress
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    lower,
    max_by,
    pmod,
    regexp_extract,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    try_url_decode,
    when,
    xxhash64,
)

from tickertone.cluster import materialize, resolve_output_dir, get_shuffle_partitions

ACTIONS = ("remove", "block", "allow")

# Browsers accept any number of slashes after an http(s), ftp or ws(s) scheme.
_AUTHORITY_PREFIX = (
    r"^(?:(?:https?|ftp|wss?):/*+|(?:[a-z][a-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?+"
)
# Matches percent-encoding, non-ASCII characters, an IPv6 address, or a numeric last label.
_NON_CANONICAL_HOST = r"[%\[\P{ASCII}]|(?:^|\.)(?:[0-9]++|0x[0-9a-f]*+)\.?$"


def canonical_host(host: str) -> str:
    """Normalise a host as a browser would: percent-decode it, apply Punycode and canonicalise IP addresses."""
    host = unquote(host).lower()
    with suppress(ValueError):
        host = host.encode("idna").decode()
    with suppress(OSError, ValueError):
        if host.startswith("["):
            return f"[{ipaddress.IPv6Address(host[1:-1])}]"
        return socket.inet_ntoa(socket.inet_aton(host.removesuffix(".")))
    return host


def _canonical_host(url: Column) -> Column:
    """Extract a URL's canonical host. Most hosts are already canonical, so only the rest are sent to the Python UDF."""

    @arrow_udf("string")
    def canonicalise(hosts: pa.Array) -> pa.Array:
        encoded = hosts.dictionary_encode()
        return pa.array(
            map(canonical_host, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    raw_host = regexp_extract(
        url,
        _AUTHORITY_PREFIX + r"(\[[0-9a-f:.]+\]|[^\s/?#:@]+)(?::[0-9]*)?(?:[/?#]|$)",
        1,
    )
    return coalesce(
        canonicalise(when(raw_host.rlike(_NON_CANONICAL_HOST), raw_host)), raw_host
    )


def _parse_url(url: Column) -> Column:
    """Parse a URL into lowercase, percent-decoded host ``labels`` and path ``segments``, resolving dot segments.

    The scheme, user info, port, query and fragment are dropped. ``labels`` is empty if the host cannot be parsed.
    """

    def decode_segment(segment: Column) -> Column:
        # An encoded slash is not a path separator, so keep it encoded.
        decoded = lower(try_url_decode(replace(segment, lit("+"), lit("%2b"))))
        return replace(coalesce(decoded, segment), lit("/"), lit("%2f"))

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    cleaned_url = lower(trim(translate(url.cast("string"), "\\\t\r\n", "/")))
    path = regexp_extract(cleaned_url, _AUTHORITY_PREFIX + r"[^/?#]*([^?#]*)", 1)
    segments = array_remove(
        transform(array_remove(split(path, "/"), ""), decode_segment), "."
    )
    resolved = aggregate(segments, array().cast("array<string>"), resolve_segment)
    return struct(
        array_remove(split(_canonical_host(cleaned_url), r"\."), "").alias("labels"),
        when(array_contains(segments, ".."), resolved)
        .otherwise(segments)
        .alias("segments"),
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive; null if open-ended).

    An entry is valid until it expires or is superseded by a later entry for the same list and pattern. Contiguous
    intervals with the same action are merged. For entries with the same timestamp, precedence is allow, block, remove,
    and then the latest expiry. Entries without a list name, a parsable pattern, a known action or a date are ignored.
    """
    parsed_url = col("address")
    key_columns = ["list_name", "pattern"]
    priority = array_position(lit(list(ACTIONS)), col("action"))
    history_window = Window.partitionBy(*key_columns).orderBy("valid_from")
    previous = lag(struct("action", "valid_to")).over(history_window)
    extends_previous = (previous["action"] == col("action")) & (
        previous["valid_to"] == col("valid_from")
    )
    return (
        entries.select(
            "list_name",
            _parse_url(col("pattern")).alias("address"),
            lower("action").alias("action"),
            col("effective_at").try_cast("timestamp").alias("valid_from"),
            col("expires_at").try_cast("timestamp").alias("expires_at"),
        )
        .dropna(subset=["list_name", "valid_from"])
        .filter((size(parsed_url["labels"]) > 0) & col("action").isin(*ACTIONS))
        .withColumn(
            "pattern",
            concat_ws(
                "/", array_join(parsed_url["labels"], "."), parsed_url["segments"]
            ),
        )
        .groupBy(*key_columns, "valid_from")
        .agg(
            F.max(
                struct(priority, col("expires_at").isNull(), "expires_at", "action")
            ).alias("entry")
        )
        .withColumn("action", col("entry.action"))
        .withColumn(
            "valid_to",
            least("entry.expires_at", lead("valid_from").over(history_window)),
        )
        .filter(
            (col("action") != "remove")
            & coalesce(col("valid_to") > col("valid_from"), lit(True))
        )
        .withColumn("begins", when(extends_previous, 0).otherwise(1))
        .withColumn("run", F.sum("begins").over(history_window))
        .groupBy(*key_columns, "action", "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .drop("run")
    )


def with_url_verdicts(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add or replace ``verdict``, ``kept``, and the matched entry's ``list_name``, ``pattern`` and ``valid_from``.

    Entries valid at the fetch time are ranked by most host labels, then most path segments, then allow over block,
    and finally list name in descending order. The verdict is ``blocked``, ``allowed`` or, if no entry matches,
    ``unlisted``. A null or unparsable URL is ``invalid``, and a null or unparsable timestamp is ``undated``. ``kept``
    is true for allowed and unlisted captures. All rows, including duplicates, and all other columns are preserved.
    """
    n_partitions = get_shuffle_partitions(captures.sparkSession)
    pattern_parts = split("pattern", "/")
    intervals = materialize(
        build_validity_intervals(entries).withColumns(
            {
                "n_labels": size(split(pattern_parts[0], r"\.")),
                "n_segments": size(pattern_parts) - 1,
            }
        )
    )
    is_allowed = (col("action") == "allow").alias("is_allowed")
    entry = struct(
        "n_labels",
        "n_segments",
        is_allowed,
        "list_name",
        "pattern",
        "valid_from",
        "valid_to",
    )

    # Truncate URLs to the maximum pattern depth, so captures that differ only beyond it share their lookups.
    min_labels, max_labels, max_segments = (
        depth or 0
        for depth in intervals.agg(
            F.min("n_labels"), F.max("n_labels"), F.max("n_segments")
        ).first()
    )
    lookup_key = struct(
        reverse(F.slice(reverse("address.labels"), 1, max(max_labels, 1))).alias(
            "labels"
        ),
        F.slice("address.segments", 1, max_segments).alias("segments"),
        "time",
    )
    keyed_captures = captures.select(
        struct("*").alias("row"),
        _parse_url(col(url_column)).alias("address"),
        col(time_column).try_cast("timestamp").alias("time"),
    ).select("row", lookup_key.alias("visit"))
    labels = col("visit.labels")
    segments = col("visit.segments")
    domains = transform(
        sequence(lit(max(min_labels, 1)), size(labels)),
        lambda n: F.slice(labels, -n, n),
    )
    path_prefixes = transform(
        sequence(lit(0), size(segments)), lambda n: F.slice(segments, 1, n)
    )
    lookups = materialize(
        keyed_captures.select("visit")
        .distinct()
        .filter((size(labels) >= max(min_labels, 1)) & col("visit.time").isNotNull())
        .withColumn("domain", explode(domains))
        .withColumn("path", explode(path_prefixes))
        .select(
            "visit",
            "visit.time",
            concat_ws("/", array_join("domain", "."), "path").alias("pattern"),
        )
    )

    # Salt skewed patterns, whose lookups exceed a quarter of an average partition. Fewer than 4 * n_partitions qualify.
    rows_per_salt = lookups.count() // (4 * n_partitions) + 1
    skewed_counts = (
        lookups.groupBy("pattern").count().filter(col("count") > rows_per_salt)
    )
    hot_patterns = broadcast(
        skewed_counts.select(
            "pattern", ceil(col("count") / rows_per_salt).alias("salts")
        )
    )
    n_salts = coalesce("salts", lit(1))
    interval_starts = intervals.join(hot_patterns, "pattern", "left").select(
        "pattern",
        explode(sequence(lit(0), n_salts - 1)).alias("salt"),
        "list_name",
        col("valid_from").alias("time"),
        entry.alias("entry"),
    )

    # As-of join. Intervals for the same list and pattern never overlap, so only the latest to start can still be valid.
    as_of_window = (
        Window.partitionBy("pattern", "salt", "list_name")
        .orderBy("time", col("visit").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = materialize(
        lookups.join(hot_patterns, "pattern", "left")
        .select(
            "pattern", pmod(xxhash64("visit"), n_salts).alias("salt"), "time", "visit"
        )
        .join(
            interval_starts.select("pattern", "salt", "list_name").distinct(),
            ["pattern", "salt"],
        )
        .unionByName(interval_starts, allowMissingColumns=True)
        .withColumn("entry", last("entry", ignorenulls=True).over(as_of_window))
        .filter(col("visit").isNotNull() & col("entry").isNotNull())
        .filter(col("entry.valid_to").isNull() | (col("time") < col("entry.valid_to")))
        .groupBy("visit")
        .agg(F.max("entry").alias("entry"))
    )

    verdict = (
        when(~coalesce(size(labels) > 0, lit(False)), "invalid")
        .when(col("visit.time").isNull(), "undated")
        .when(col("entry").isNull(), "unlisted")
        .when(col("entry.is_allowed"), "allowed")
        .otherwise("blocked")
    )
    verdict_columns = {"verdict": verdict, "kept": verdict.isin("allowed", "unlisted")}
    verdict_columns |= {
        name: col("entry")[name] for name in ("list_name", "pattern", "valid_from")
    }
    columns = {
        name: col("row")[name] for name in captures.drop(*verdict_columns).columns
    } | verdict_columns
    return keyed_captures.join(matches, "visit", "left").select(
        *[expr.alias(name) for name, expr in columns.items()]
    )


def filter_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the ``captures`` table against the ``url_lists`` change log and return verdict counts per list.

    All captures are written with their verdicts to ``judged_captures``, partitioned by ``kept``. Fails if the output
    already exists.
    """
    captures = spark.read.parquet(f"{data_dir}/captures.parquet")
    entries = spark.read.parquet(f"{data_dir}/url_lists.parquet")
    verdicts = with_url_verdicts(captures, entries)
    path = f"{resolve_output_dir(spark, output_dir, 'filter_captures')}/judged_captures"
    verdicts.write.parquet(path, partitionBy="kept")
    return (
        spark.read.schema(verdicts.schema)
        .parquet(path)
        .groupBy("kept", "verdict", "list_name")
        .count()
    )
