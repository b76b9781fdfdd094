"""Vocabularies and TF-IDF weights for documents with a ``tokens`` array column. A term is an n-gram of tokens."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    row_number,
    sqrt,
)

from tickertone.cluster import repartition_by_keys
from tickertone.functions.text import ngrams
from tickertone.operators.ranking import top_k_by_count

# Capped because vocabularies are broadcast and every task holds the models built on them in memory.
MAX_VOCABULARY_SIZE = 1_000_000

_COUNT_COLUMNS = ("term_count", "doc_count")


@dataclass(frozen=True)
class VocabularyRules:
    """Keep the ``max_features`` most frequent terms with document frequency from ``min_df`` to ``max_df_percent`` %."""

    max_features: int
    min_df: int = 1
    max_df_percent: int = 100
    max_ngram: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.max_features <= MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"max_features must be between 1 and {MAX_VOCABULARY_SIZE}."
            )


RAW_TEXT_RULES = VocabularyRules(50_000)
CLEAN_TEXT_RULES = VocabularyRules(10_000, min_df=2, max_df_percent=95)


def compute_term_frequencies(
    documents: DataFrame, max_ngram: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each term's total count and document frequency. Only partial counts are shuffled, never the documents."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_indices, terms = _extract_ngrams(batch["tokens"], max_ngram)
            n_terms = max(len(terms.dictionary), 1)
            flat_indices, counts = np.unique(
                doc_indices * n_terms + terms.indices.to_numpy(), return_counts=True
            )
            doc_indices, term_indices = np.divmod(flat_indices, n_terms)
            doc_terms = pa.table(
                {key: batch[key].take(doc_indices) for key in keys}
                | {"term": term_indices, "n": counts}
            )
            totals = doc_terms.group_by([*keys, "term"], use_threads=False).aggregate(
                [("n", "sum"), ("n", "count")]
            )
            term_stats = [
                terms.dictionary.take(totals["term"]),
                totals["n_sum"],
                totals["n_count"],
            ]
            yield from pa.table(
                [*totals.select(keys).columns, *term_stats],
                [*keys, "term", *_COUNT_COLUMNS],
            ).to_batches()

    key_schema = documents.select(
        *keys, lit(None).cast("string").alias("term")
    ).schema.toDDL()
    return (
        documents.select(*keys, "tokens")
        .mapInArrow(
            count_terms,
            ", ".join([key_schema, *[f"{name} bigint" for name in _COUNT_COLUMNS]]),
        )
        .groupBy(*keys, "term")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )


def _extract_ngrams(
    documents: pa.ListArray, max_ngram: int
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the document index and dictionary-encoded term of every n-gram of 1 to ``max_ngram`` tokens."""
    tokens = documents.flatten()
    token_doc_indices = np.repeat(
        np.arange(len(documents)), documents.value_lengths().fill_null(0).to_numpy()
    )
    current_ngrams = tokens
    doc_indices = [token_doc_indices]
    terms = [tokens]
    for offset in range(1, min(max_ngram, len(tokens))):
        current_ngrams = pc.binary_join_element_wise(
            current_ngrams[:-1], tokens[offset:], pa.scalar(" ", tokens.type)
        )
        is_same_doc = token_doc_indices[:-offset] == token_doc_indices[offset:]
        doc_indices.append(token_doc_indices[offset:][is_same_doc])
        terms.append(current_ngrams.filter(is_same_doc))
    return np.concatenate(doc_indices), pa.concat_arrays(terms).dictionary_encode(
        null_encoding="encode"
    )


def fit_vocabulary(
    documents: DataFrame, rules: VocabularyRules, n_documents: int | None = None
) -> DataFrame:
    """Return the terms that satisfy ``rules``, with their counts, 1-based ``term_rank`` and smoothed ``idf``."""
    n = documents.count() if n_documents is None else n_documents
    in_doc_freq_range = col("doc_count").between(
        rules.min_df, n * rules.max_df_percent // 100
    )
    term_counts = compute_term_frequencies(documents, rules.max_ngram).filter(
        in_doc_freq_range
    )
    return (
        top_k_by_count(term_counts, "term_count", "term", rules.max_features)
        .withColumn(
            "term_rank", row_number().over(Window.orderBy(desc("term_count"), "term"))
        )
        .withColumn("idf", log((n + 1) / (col("doc_count") + 1)) + 1)
    )


def compute_tfidf_weights(
    documents: DataFrame, vocabulary: DataFrame, id_col: str, max_ngram: int
) -> DataFrame:
    """Return one row per document and vocabulary term it contains, with an L2-normalized TF-IDF ``weight``.

    Documents are shuffled once, by their unique ``id_col``, before being exploded into terms. The ``vocabulary``
    should come from ``fit_vocabulary``, whose rules limit the size of the broadcast.
    """
    tfidf = col("occurrences") * col("idf")
    l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(id_col)))
    return (
        repartition_by_keys(documents.select(id_col, "tokens"), id_col)
        .select(id_col, explode(ngrams(col("tokens"), max_ngram)).alias("term"))
        .join(broadcast(vocabulary.select("term", "idf")), "term")
        .groupBy(id_col, "term")
        .agg(count("*").alias("occurrences"), F.max("idf").alias("idf"))
        .select(id_col, "term", "occurrences", (tfidf / l2_norm).alias("weight"))
    )
