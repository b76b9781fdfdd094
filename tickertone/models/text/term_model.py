"""A fitted text classifier over term weights. Scoring is stateless, so it also works on streaming DataFrames."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from tickertone.cluster import run_concurrently, share
from tickertone.functions.numbers import TOLERANCE
from tickertone.functions.sentiment import LABELS
from tickertone.operators.tfidf import VocabularyRules, fit_vocabulary
from tickertone.sources.sinks import write_parquet

WEIGHTINGS = ("tfidf", "counts")

_CLASS_SCHEMA = "label string, log_prior double, constant double, threshold double"
_TERM_SCHEMA = "label string, term string, idf double, linear double, quadratic double"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def with_values(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and the given values."""
        return SparseRows(self.shape, self.rows, self.columns, values)

    def above(self, threshold: float) -> "SparseRows":
        """Binarise the matrix: set entries above ``threshold`` to 1 and drop the rest."""
        indices = np.flatnonzero(self.values > threshold)
        return SparseRows(
            self.shape,
            self.rows.take(indices),
            self.columns.take(indices),
            np.ones(len(indices)),
        )

    def tfidf(self, idf: np.ndarray) -> "SparseRows":
        """Multiply the counts by ``idf`` and L2-normalise each row."""
        weights = self.values * idf[self.columns]
        return self.with_values(
            weights / np.sqrt(np.bincount(self.rows, weights * weights))[self.rows]
        )

    def dot(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each row, with shape (n_vectors, n_rows)."""
        return np.array(
            [
                np.bincount(
                    self.rows, self.values * v.take(self.columns), self.shape[0]
                )
                for v in vectors
            ]
        )


@dataclass(frozen=True)
class Vocabulary:
    """A fitted in-memory vocabulary whose size is bounded by ``VocabularyRules``.

    If ``idf`` is None, terms are weighted by raw count and the IDF is stored as nulls. This ensures that a saved model
    uses the same weighting for inference as it did for training.
    """

    terms: pa.Array
    idf: np.ndarray | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        rules: VocabularyRules,
        n_documents: int,
        weighting: str,
    ) -> "Vocabulary":
        """Fit a vocabulary on the ``tokens`` column, filtered by ``rules`` and using one of the ``WEIGHTINGS``."""
        return cls.fit_for_each(documents, rules, n_documents, [weighting])[weighting]

    @classmethod
    def fit_for_each(
        cls,
        documents: DataFrame,
        rules: VocabularyRules,
        n_documents: int,
        weightings: Sequence[str],
    ) -> dict[str, "Vocabulary"]:
        """Fit one vocabulary per weighting. They share the same terms, which are counted only once."""
        for weighting in weightings:
            if weighting not in WEIGHTINGS:
                raise ValueError(
                    f"Unknown weighting {weighting!r}; choose from {', '.join(WEIGHTINGS)}."
                )
        fitted = cls.from_table(fit_vocabulary(documents, rules, n_documents))
        return {
            weighting: fitted if weighting == "tfidf" else cls(fitted.terms, None)
            for weighting in weightings
        }

    @classmethod
    def from_table(cls, vocabulary: DataFrame) -> "Vocabulary":
        """Collect the output of ``fit_vocabulary`` into a vocabulary sorted by term."""
        return cls.from_arrow(
            vocabulary.select("term", "idf").toArrow().sort_by("term")
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Vocabulary":
        """Build a vocabulary from the output of ``to_arrow``."""
        return cls(
            table["term"].combine_chunks(),
            None if table["idf"].null_count else table["idf"].to_numpy(),
        )

    def to_arrow(self) -> pa.Table:
        """Return an Arrow table with ``term`` and ``idf`` columns."""
        idf = pa.nulls(len(self), pa.float64()) if self.idf is None else self.idf
        return pa.table({"term": self.terms, "idf": idf})

    def __len__(self) -> int:
        return len(self.terms)

    def count(self, documents: pa.ListArray) -> SparseRows:
        """Count the occurrences of each vocabulary term (a token or n-gram) in each tokenised document."""
        tokens = documents.flatten()
        n_columns = max(len(self), 1)
        doc_ids = np.repeat(
            np.arange(len(documents)), documents.value_lengths().fill_null(0).to_numpy()
        )
        max_ngram_size = 1 + (pc.max(pc.count_substring(self.terms, " ")).as_py() or 0)
        ngrams, matches = tokens, [np.empty(0, np.int64)]
        for offset in range(min(max_ngram_size, len(tokens))):
            if offset:
                ngrams = pc.binary_join_element_wise(
                    ngrams[:-1], tokens[offset:], pa.scalar(" ", tokens.type)
                )
            columns = pc.index_in(ngrams, value_set=self.terms).fill_null(-1).to_numpy()
            rows = doc_ids[: len(ngrams)]
            matches.append(
                (rows * n_columns + columns)[
                    (columns >= 0) & (rows == doc_ids[offset:])
                ]
            )
        flat_indices, counts = np.unique(np.concatenate(matches), return_counts=True)
        return SparseRows(
            (len(documents), len(self)), *np.divmod(flat_indices, n_columns), counts
        )

    def weigh(self, documents: pa.ListArray) -> SparseRows:
        """Return each tokenised document's TF-IDF weights, or its raw counts if ``idf`` is None."""
        return self.weigh_counts(self.count(documents))

    def weigh_counts(self, counts: SparseRows) -> SparseRows:
        """Convert the output of ``count`` to term weights."""
        return (
            counts.with_values(counts.values.astype(float))
            if self.idf is None
            else counts.tfidf(self.idf)
        )


@dataclass(frozen=True)
class TermModel:
    """A text classifier whose log score per label is ``log_prior + constant + linear . x + quadratic . x ** 2``.

    ``x`` is a document's term weight vector, binarised at ``threshold`` if one is set.
    """

    vocabulary: Vocabulary
    labels: list[str]
    log_prior: np.ndarray
    constant: np.ndarray
    linear: np.ndarray
    quadratic: np.ndarray | None = None
    threshold: float | None = None

    def log_scores(self, weights: SparseRows) -> np.ndarray:
        """Return the log scores, with shape (n_labels, n_documents)."""
        if self.threshold is not None:
            weights = weights.above(self.threshold)
        scores = (self.log_prior + self.constant)[:, None] + weights.dot(self.linear)
        if self.quadratic is not None:
            scores += weights.with_values(weights.values**2).dot(self.quadratic)
        return scores

    def classify(self, spark: SparkSession, tokens: Column | str) -> Column:
        """Return a struct of the ``likeliest`` label (ties broken alphabetically) and all class ``probabilities``."""
        schema = "struct<likeliest: string, probabilities: array<double>>"
        if not self.labels:
            return lit(None).cast(schema)
        get_model = share(spark, self)

        @arrow_udf(schema)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = get_model()
            for documents in batches:
                scores = model.log_scores(model.vocabulary.weigh(documents))
                exp_scores = np.exp(scores - scores.max(axis=0))
                offsets = np.arange(len(documents) + 1, dtype=np.int32) * len(
                    model.labels
                )
                probabilities = pa.ListArray.from_arrays(
                    offsets, (exp_scores / exp_scores.sum(axis=0)).T.ravel()
                )
                predictions = pa.array(model.labels).take(
                    (scores >= scores.max(axis=0) - TOLERANCE).argmax(axis=0)
                )
                yield pa.StructArray.from_arrays(
                    [predictions, probabilities], ["likeliest", "probabilities"]
                )

        return predict(tokens)

    def with_sentiment(self, documents: DataFrame) -> DataFrame:
        """Replace ``tokens`` with the predicted ``sentiment`` and class probabilities (priors if no term is known)."""
        by_label = {
            label: col("verdict.probabilities")[i]
            for i, label in enumerate(self.labels)
        }
        probs = [
            by_label.get(label, lit(None)).cast("double").alias(f"prob_{label[:3]}")
            for label in LABELS
        ]
        scored = documents.withColumn(
            "verdict", self.classify(documents.sparkSession, "tokens")
        )
        return scored.select(
            *documents.drop("tokens").columns,
            col("verdict.likeliest").alias("sentiment"),
            *probs,
        )

    def term_table(self) -> pa.Table:
        """Return the coefficients as one row per label and term, grouped by label."""
        label_indices, term_indices = np.indices(self.linear.shape).reshape(2, -1)
        quadratic = (
            pa.nulls(len(term_indices), pa.float64())
            if self.quadratic is None
            else self.quadratic.ravel()
        )
        entries = self.vocabulary.to_arrow().take(term_indices)
        return pa.table(
            {
                "label": pa.array(self.labels, pa.string()).take(label_indices),
                "term": entries["term"],
                "idf": entries["idf"],
                "linear": self.linear.ravel(),
                "quadratic": quadratic,
            }
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as two Parquet tables: ``classes`` and ``terms`` (one row per label and term)."""
        classes = pa.table(
            {
                "label": pa.array(self.labels, pa.string()),
                "log_prior": self.log_prior,
                "constant": self.constant,
                "threshold": pa.array(
                    [self.threshold] * len(self.labels), pa.float64()
                ),
            }
        )
        run_concurrently(
            spark,
            [
                lambda: write_parquet(
                    spark.createDataFrame(classes), f"{folder}/classes"
                ),
                lambda: write_parquet(
                    spark.createDataFrame(self.term_table()), f"{folder}/terms"
                ),
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TermModel":
        """Load a model written by ``save``."""
        classes = (
            spark.read.schema(_CLASS_SCHEMA)
            .parquet(f"{folder}/classes")
            .toArrow()
            .sort_by("label")
        )
        terms = spark.read.schema(_TERM_SCHEMA).parquet(f"{folder}/terms").toArrow()
        terms = terms.sort_by([("label", "ascending"), ("term", "ascending")])
        shape = (len(classes), len(terms) // max(len(classes), 1))
        return cls(
            Vocabulary.from_arrow(terms.slice(0, shape[1])),
            classes["label"].to_pylist(),
            classes["log_prior"].to_numpy(),
            classes["constant"].to_numpy(),
            terms["linear"].to_numpy().reshape(shape),
            (
                None
                if terms["quadratic"].null_count
                else terms["quadratic"].to_numpy().reshape(shape)
            ),
            next(iter(classes["threshold"].to_pylist()), None),
        )
