"""Look up each word of a text in a dictionary table."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tickertone.cluster import get_shuffle_partitions

MAX_INLINE_WORDS = 20_000
_NUM_HASH_BUCKETS = 1024


def with_dictionary_entries(
    df: DataFrame, dictionary: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Add ``entries``: the dictionary ``entry`` for each element of ``words``, or null if there is no match.

    A dictionary of up to ``max_inline_words`` is inlined as a query literal to avoid shuffling the texts. A larger
    one is joined. That join is not supported on streaming DataFrames, so streams run the lookup per micro-batch.
    """
    bucketed = dictionary.select(
        pmod(F.hash("word"), _NUM_HASH_BUCKETS), "word", to_json(struct("entry"))
    )
    entries = bucketed.limit(max_inline_words + 1).collect()
    if len(entries) > max_inline_words:
        return _lookup_with_salted_join(df, dictionary)
    # Spark map lookups are linear scans, so many small maps are much faster than one large one.
    buckets = [{} for _ in range(_NUM_HASH_BUCKETS)]
    for bucket_id, word, entry in entries:
        buckets[bucket_id][word] = json.loads(entry).get("entry")
    maps = from_json(
        lit(json.dumps(buckets)),
        f"array<map<string, {dict(dictionary.dtypes)['entry']}>>",
    )
    return df.withColumn(
        "entries",
        transform(
            "words",
            lambda word: try_element_at(
                get(maps, pmod(F.hash(word), _NUM_HASH_BUCKETS)), word
            ),
        ),
    )


def _lookup_with_salted_join(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Look up words with a salted join, after deduplicating texts by a digest of their words.

    Common words would be hot keys, so word occurrences are salted and each distinct (word, salt) pair is joined to
    the dictionary once. The result is rebalanced so that the final join reads a plain shuffle, which lets adaptive
    execution split partitions skewed by heavily duplicated texts.
    """
    keyed = df.withColumn("_digest", sha2(to_json("words"), 256))
    salt = pmod(xxhash64("_digest"), get_shuffle_partitions(df.sparkSession)).alias(
        "salt"
    )
    distinct_texts = keyed.select("_digest", "words").distinct()
    occurrences = distinct_texts.select(
        "_digest", salt, posexplode("words").alias("position", "word")
    )
    salted_dictionary = (
        occurrences.select("word", "salt")
        .distinct()
        .join(dictionary.select("word", "entry"), "word")
    )
    entries_by_digest = (
        occurrences.join(salted_dictionary, ["word", "salt"], "left")
        .groupBy("_digest")
        .agg(
            sort_array(collect_list(struct("position", "entry")))["entry"].alias(
                "_found"
            )
        )
        .hint("rebalance")
    )
    entries = when(size("words") == 0, array()).otherwise(col("_found"))
    return (
        keyed.join(entries_by_digest, "_digest", "left")
        .withColumn("entries", entries)
        .drop("_digest", "_found")
    )
