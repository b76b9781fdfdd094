"""Lexicon-based text operators: rule-based sentiment scoring, stop word removal and stemming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    nullif,
    signum,
    size,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tickertone.functions.arrays import bind_once, evaluate_once
from tickertone.functions.numbers import finite_or_null
from tickertone.functions.sentiment import compound_to_label
from tickertone.functions.text import (
    tokenize_alphabetic,
    tokenize_whitespace,
    tokenize_unaccented,
)
from tickertone.operators.lookup import MAX_INLINE_WORDS, with_dictionary_entries

# VADER constants (Hutto and Gilbert, 2014): the number of preceding words checked for modifiers, the multiplier for
# negated words, and the term that normalizes the valence sum to [-1, 1].
MODIFIER_WINDOW_SIZE = 3
NEGATION_FACTOR = -0.74
NORMALISATION_ALPHA = 15

_VALENCE_TOTAL_FIELDS = ("total", "positive", "neutral", "negative")


def with_lexicon_scores(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score ``text`` from its word valences, each adjusted for preceding boosters and negators.

    Adds ``compound`` in [-1, 1], its label ``sentiment``, and the ``positive``, ``neutral`` and ``negative``
    proportions of the text. A text without words is neutral.
    """
    entry = struct(
        nullif(finite_or_null("valence"), lit(0.0)).alias("valence"),
        finite_or_null("boost").alias("boost"),
        "negator",
    )
    affects_score = (col("valence") != 0) | (col("boost") != 0) | col("negator")
    dictionary = lexicon.filter(affects_score).select("word", entry.alias("entry"))
    tokenized_df = df.withColumn(
        "words", tokenize_whitespace(coalesce("text", lit("")))
    )
    totals_df = with_dictionary_entries(tokenized_df, dictionary).select(
        *df.columns,
        evaluate_once(bind_once(col("entries"), _sum_valences)).alias("tally")
    )
    total, positive, neutral, negative = (
        col("tally")[name] for name in _VALENCE_TOTAL_FIELDS
    )
    weight = positive + neutral + negative
    scores = {
        "compound": total / sqrt(total * total + NORMALISATION_ALPHA),
        "positive": when(weight > 0, positive / weight).otherwise(0.0),
        "neutral": when(weight > 0, neutral / weight).otherwise(1.0),
        "negative": when(weight > 0, negative / weight).otherwise(0.0),
    }
    return (
        totals_df.withColumns(scores)
        .withColumn("sentiment", compound_to_label(col("compound")))
        .drop("tally")
    )


def _adjusted_valences(entries: Column) -> Column:
    """Return the non-zero valences of a text's lexicon ``entries`` after applying boosters and negation."""

    def adjust_valence(entry: Column, position: Column) -> Column:
        preceding = [
            get(entries, position - offset)
            for offset in range(MODIFIER_WINDOW_SIZE, 0, -1)
        ]
        boost = sum(coalesce(modifier["boost"], lit(0.0)) for modifier in preceding)
        negated = greatest(*[modifier["negator"] for modifier in preceding])
        return (entry["valence"] + signum(entry["valence"]) * boost) * when(
            negated, NEGATION_FACTOR
        ).otherwise(1.0)

    return F.filter(transform(entries, adjust_valence), lambda value: value != 0)


def _sum_valences(entries: Column) -> Column:
    """Return a struct of a text's total valence and the weights of its positive, neutral and negative words."""

    def build_totals(*values: Column) -> Column:
        return struct(
            *[value.alias(name) for name, value in zip(_VALENCE_TOTAL_FIELDS, values)]
        )

    def add_valence(acc: Column, valence: Column) -> Column:
        return build_totals(
            acc["total"] + valence,
            acc["positive"] + when(valence > 0, 1 + valence).otherwise(0.0),
            acc["neutral"] - 1,
            acc["negative"] + when(valence < 0, 1 - valence).otherwise(0.0),
        )

    zero = lit(0.0)
    return aggregate(
        _adjusted_valences(entries),
        build_totals(zero, zero, size(entries), zero),
        add_valence,
    )


def with_stems(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``stems``: the alphabetic tokens of ``text`` in order, without stop words and stemmed where a stem exists."""
    relevant_entries = lexicon.filter(col("stop_word") | col("stem").isNotNull())
    dictionary = relevant_entries.select(
        "word", struct("stop_word", "stem").alias("entry")
    )

    def stem_word(word: Column, entry: Column) -> Column:
        return when(entry["stop_word"], None).otherwise(coalesce(entry["stem"], word))

    tokenized_df = df.withColumn(
        "words", tokenize_alphabetic(coalesce("text", lit("")))
    )
    stems = array_compact(zip_with("words", "entries", stem_word))
    return with_dictionary_entries(tokenized_df, dictionary).select(
        *df.columns, stems.alias("stems")
    )


def with_content_tokens(
    df: DataFrame, lexicon: DataFrame, text: Column | str = "text"
) -> DataFrame:
    """Add ``tokens``: the lowercased words of ``text`` with accents and stop words removed."""
    stop_words = lexicon.filter(col("stop_word")).select(
        "word", lit(True).alias("entry")
    )
    stop_word_list = [
        row.word for row in stop_words.limit(MAX_INLINE_WORDS + 1).collect()
    ]
    if len(stop_word_list) <= MAX_INLINE_WORDS:
        return df.withColumn(
            "tokens", tokenize_unaccented(lower(text), without=stop_word_list)
        )
    tokenized_df = df.withColumn("words", tokenize_unaccented(lower(text)))
    content_tokens = array_compact(
        zip_with("words", "entries", lambda word, entry: when(entry.isNull(), word))
    )
    return with_dictionary_entries(tokenized_df, stop_words).select(
        *df.columns, content_tokens.alias("tokens")
    )
