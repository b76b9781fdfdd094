"""Find the tracked symbols mentioned in posts, using a substring join that avoids a cross join with the keywords."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    explode,
    format_string,
    inline,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from tickertone.cluster import materialize

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

MAX_BROADCAST_BYTES = 8 * 2**20
_ANCHOR_LENGTH = 5


def build_keyword_table(watchlist: DataFrame) -> DataFrame:
    """Return one row per symbol and keyword, with its list ``position`` and the lowercase ``phrase`` to search for.

    A symbol with a null keyword list defaults to its cashtag and '<symbol> stock'.
    """
    default = array(concat(lit("$"), "symbol"), concat("symbol", lit(" stock")))
    keywords = watchlist.select(
        "symbol", posexplode(coalesce("keywords", default)).alias("position", "keyword")
    )
    return keywords.filter(col("keyword") != "").withColumn("phrase", lower("keyword"))


def find_mentions(
    posts: DataFrame,
    watchlist: DataFrame,
    post_key: Sequence[str] = ("post_id",),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per symbol and ``post_key`` whose text contains one of the symbol's keywords, ignoring case.

    ``keywords_matched`` keeps the keywords' original spelling and list order. If the keywords fit within
    ``max_broadcast_bytes`` and ``ahocorasick`` is installed, they are broadcast and matched in one pass over the
    posts, so a hot keyword needs no shuffle. Otherwise they are joined to the posts.
    """
    keywords = build_keyword_table(watchlist)
    texts = posts.dropna(subset="text").select(
        struct(*post_key).alias("post"), lower("text").alias("text")
    )
    size_bytes = keywords.agg(
        F.sum(octet_length(concat("symbol", "keyword", "phrase")))
    ).first()[0]
    if (
        ahocorasick is not None
        and size_bytes is not None
        and size_bytes <= max_broadcast_bytes
    ):
        matches = _match_aho_corasick(texts, keywords.collect())
    else:
        matches = _join_on_anchors(texts, keywords.select("phrase").distinct()).join(
            keywords, "phrase"
        )
    return (
        matches.select("symbol", "post.*", "position", "keyword")
        .groupBy("symbol", *post_key)
        .agg(
            sort_array(collect_set(struct("position", "keyword")))["keyword"].alias(
                "keywords_matched"
            )
        )
    )


def _match_aho_corasick(texts: DataFrame, keywords: list[Row]) -> DataFrame:
    """Match the phrases of all ``keywords`` in one pass using a broadcast Aho-Corasick (1975) automaton."""
    automaton = ahocorasick.Automaton()
    for index, keyword in enumerate(keywords):
        automaton.add_word(keyword.phrase, [*automaton.get(keyword.phrase, []), index])
    automaton.make_automaton()
    entry_type = pa.struct(
        {"symbol": pa.string(), "position": pa.int32(), "keyword": pa.string()}
    )
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (automaton, pa.array([row[:3] for row in keywords], entry_type))
    )

    @arrow_udf("array<struct<symbol: string, position: int, keyword: string>>")
    def match_keywords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher, entries = broadcast.value
        for batch in batches:
            matches = [
                list({i for _, indices in matcher.iter(text) for i in indices})
                for text in batch.to_pylist()
            ]
            index_lists = pa.array(matches, pa.list_(pa.int32()))
            yield pa.ListArray.from_arrays(
                index_lists.offsets, entries.take(index_lists.values)
            )

    return texts.select("post", inline(match_keywords("text")))


def _join_on_anchors(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Match any number of phrases using an equi-join on character n-grams.

    A text that contains a phrase contains all of its n-grams. Each phrase's join key (anchor) is its least frequent
    n-gram in the texts, which keeps the candidate set small. Only candidates are checked for the full phrase.
    """

    def extract_ngrams(column: str, length: Column) -> Column:
        return array_distinct(
            regexp_extract_all(column, format_string("(?s)(?=(.{%d})).", length), 1)
        )

    phrases = phrases.withColumn(
        "length", least(F.length("phrase"), lit(_ANCHOR_LENGTH))
    )
    lengths = [
        length for (length,) in phrases.select("length").distinct().collect()
    ] or [_ANCHOR_LENGTH]
    texts = materialize(texts.distinct().withColumn("version", xxhash64("text")))
    all_ngrams = concat(*[extract_ngrams("text", lit(length)) for length in lengths])
    text_ngrams = texts.select("post", "version", explode(all_ngrams).alias("piece"))
    # Materialize the anchors so the join reads a plain shuffle, which lets adaptive execution split skewed partitions.
    anchors = materialize(
        phrases.select(
            "phrase", explode(extract_ngrams("phrase", col("length"))).alias("piece")
        )
        .join(text_ngrams.groupBy("piece").count(), "piece", "left")
        .groupBy("phrase")
        .agg(F.min(struct(coalesce("count", lit(0)), "piece"))["piece"].alias("piece"))
    )
    candidates = text_ngrams.join(anchors, "piece").join(texts, ["post", "version"])
    return candidates.filter(contains("text", "phrase")).select("post", "phrase")
