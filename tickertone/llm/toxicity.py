"""Toxicity classification with multiple-instance learning: sentence scores are learned from document labels.

A sentence's score increases with the weights of its features (``cues``), which are n-grams of four to eight bytes
within a word. A document is toxic if any of its sentences is, so its score is their noisy-OR,
``1 - (1 - leak) * product(1 - sentence score)`` (Maron and Lozano-Perez, 1998). The weights are fitted to the document
labels through that formula, and high-scoring sentences are flagged as offending.

Weights are non-negative and a sentence with no matching n-grams scores 0, so benign text of any length can neither
dilute a toxic sentence nor accumulate into a false positive. Scoring takes one scan and no shuffle.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    struct,
    xxhash64,
)

from tickertone.cluster import materialize, share
from tickertone.llm.quality import is_held_out
from tickertone.llm.tokenization import to_binary_array, iter_chunks, flatten_bytes
from tickertone.operators.ranking import top_k_by_count

MAX_TRAINING_ROWS = 20_000
TOXICITY_THRESHOLD = 0.7
NGRAM_BYTE_LENGTHS = range(4, 9)
BAGS_PER_TASK = 5_000

# A sentence scores 0.5 when its n-gram weights sum to about this value. Weak features matter only in combination.
_LOGIT_OFFSET = 3.0
_NEGLIGIBLE_WEIGHT = 0.01
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_UNICODE_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM\pS]"
_CJK_TERMINATORS = [int.from_bytes(char.encode(), "little") for char in "。！？"]
_PREDICTION_SCHEMA = "struct<score: double, offending: array<struct<start: bigint, end: bigint, score: double, text: string>>>"


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position of ``data`` as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of sentences, and return it with the offsets that delimit each text's sentences.

    A sentence ends with a line feed, with . ! or ? followed by whitespace, or with a CJK terminator. Concatenating the
    sentences reproduces the text.
    """
    data, offsets = flatten_bytes(texts.fill_null(""))
    terminator_idx = np.flatnonzero(
        (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    )
    multibyte_idx = np.flatnonzero(data >= 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[
        terminator_idx[data.take(terminator_idx + 1, mode="clip") <= ord(" ")] + 1
    ] = True
    is_boundary[
        multibyte_idx[
            np.isin(_sliding_uint64(data)[multibyte_idx] & 0xFFFFFF, _CJK_TERMINATORS)
        ]
        + 3
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    sentences = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return sentences, np.searchsorted(boundaries, offsets)


def _words(sentences: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lowercased words, plus the word index and sentence index of each occurrence."""
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(pc.utf8_lower(sentences), _UNICODE_SEPARATOR, " ")
    )
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    encoded = to_binary_array(
        data[in_word], np.append(0, np.cumsum(ends - starts + 1))
    ).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        _offsets_to_parent_indices(np.searchsorted(starts, offsets)),
    )


def _offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the lists delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _iter_byte_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the word indices and int64-packed bytes of all n-grams of that length.

    Words are padded with a space on each side so that n-grams capture word boundaries.
    """
    data, offsets = flatten_bytes(pc.binary_join_element_wise(b" ", words, b" ", b""))
    word_idx = _offsets_to_parent_indices(offsets)
    windows = _sliding_uint64(data)
    remaining_bytes = offsets[1:][word_idx] - np.arange(len(data))
    for length in NGRAM_BYTE_LENGTHS:
        starts = np.flatnonzero(remaining_bytes >= length)
        yield word_idx[starts], (windows[starts] & np.uint64(256**length - 1)).view(
            np.int64
        )


def _match_ngrams(
    sentences: pa.Array, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, n-gram index) pairs for all matches of ``ngrams``, sorted by sentence."""
    words, word_idx, sentence_idx = _words(sentences)
    matches = []
    for parent_idx, word_ngrams in _iter_byte_ngrams(words):
        ngram_idx = pc.index_in(word_ngrams, pa.array(ngrams)).fill_null(-1).to_numpy()
        matches.append(parent_idx[ngram_idx >= 0] << 32 | ngram_idx[ngram_idx >= 0])
    matches = np.sort(np.concatenate(matches))
    word_offsets = np.searchsorted(matches >> 32, np.arange(len(words) + 1))
    hit_idx = np.flatnonzero(np.diff(word_offsets)[word_idx])
    hits = pa.LargeListArray.from_arrays(word_offsets, matches & 0xFFFFFFFF).take(
        word_idx[hit_idx]
    )
    pairs = np.unique(
        sentence_idx[hit_idx][_offsets_to_parent_indices(hits.offsets.to_numpy())] << 32
        | hits.values.to_numpy()
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Convert per-sentence n-gram weight sums to hazards, ``-ln(1 - score)``, which are additive under noisy-OR."""
    return np.logaddexp(0, weight_sums - _LOGIT_OFFSET) - np.logaddexp(
        0, -_LOGIT_OFFSET
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with n-gram features (``cues``), their ``weights``, and the score for no matches (``leak``)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.Array, sentence_threshold: float) -> pa.Array:
        """Return each text's ``score`` and its ``offending`` sentences, trimmed of surrounding whitespace."""
        sentences, doc_offsets = split_sentences(texts)
        sentence_idx, ngram_idx = _match_ngrams(sentences, self.cues)
        hazards = _compute_hazards(
            np.bincount(sentence_idx, self.weights[ngram_idx], len(sentences))
        )
        doc_idx = _offsets_to_parent_indices(doc_offsets)
        scores = 1 - (1 - self.leak) * np.exp(
            -np.bincount(doc_idx, hazards, len(texts))
        )

        flagged_idx = np.flatnonzero(-np.expm1(-hazards) >= sentence_threshold)
        ends = np.append(0, np.cumsum(pc.utf8_length(sentences).to_numpy()))
        ltrimmed = pc.utf8_ltrim_whitespace(sentences.take(flagged_idx))
        starts = (
            ends[flagged_idx + 1]
            - pc.utf8_length(ltrimmed).to_numpy()
            - ends[doc_offsets[doc_idx[flagged_idx]]]
        )
        trimmed = pc.utf8_rtrim_whitespace(ltrimmed).cast(pa.string())
        spans = pa.StructArray.from_arrays(
            [
                starts,
                starts + pc.utf8_length(trimmed).to_numpy(),
                -np.expm1(-hazards[flagged_idx]),
                trimmed,
            ],
            ["start", "end", "score", "text"],
        )
        offending = pa.ListArray.from_arrays(
            np.searchsorted(flagged_idx, doc_offsets), spans
        )
        return pa.StructArray.from_arrays([scores, offending], ["score", "offending"])

    def strongest(self, top_k: int = 20) -> list[tuple[str, float]]:
        """Return the highest-weighted n-grams as (text, weight) pairs for review. A space marks a word boundary."""
        top_idx = np.argsort(-self.weights, kind="stable")[:top_k]
        ngram_texts = [
            ngram.decode(errors="replace")
            for ngram in self.cues[top_idx].astype("<i8").view("S8")
        ]
        return list(zip(ngram_texts, self.weights[top_idx].tolist()))

    def to_json(self) -> str:
        """Serialize the model to a JSON string."""
        return json.dumps(
            {
                "cues": self.cues.tolist(),
                "weights": self.weights.tolist(),
                "leak": self.leak,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        """Deserialize a model from the output of ``to_json``."""
        payload = json.loads(text)
        return cls(
            np.array(payload["cues"], np.int64),
            np.array(payload["weights"], float),
            payload["leak"],
        )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents and return their distinct (``label``, ``text``) pairs."""
    label = col(label_column).try_cast("double")
    sampled_labels = materialize(
        labels.filter(label.isin(0, 1))
        .select("doc_id", (label == 1).alias("label"))
        .distinct()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id", "label")
        .limit(max_rows)
    )
    texts = documents.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    return materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("label", "text")
        .distinct()
    )


def _select_candidate_ngrams(
    examples: DataFrame, max_ngrams: int, min_ratio: float = 4.0
) -> np.ndarray:
    """Select the best-supported n-grams that are at least ``min_ratio`` times as frequent in toxic as in clean texts.

    Each word counts once per text. Word counts are aggregated across all texts before n-grams are extracted.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            sentences, doc_offsets = split_sentences(chunk["text"])
            words, word_idx, sentence_idx = _words(sentences)
            pairs = pc.unique(
                _offsets_to_parent_indices(doc_offsets)[sentence_idx] << 32 | word_idx
            ).to_numpy()
            is_toxic = chunk["label"].to_numpy(zero_copy_only=False)[pairs >> 32]
            counts = [
                np.bincount(pairs[mask] & 0xFFFFFFFF, minlength=len(words))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([words, *counts], ["word", "toxic", "clean"])

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "word"):
            for word_idx, ngrams in _iter_byte_ngrams(chunk["word"]):
                yield chunk.select(["toxic", "clean"]).take(word_idx).append_column(
                    "cue", pa.array(ngrams)
                )

    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    partial_counts = examples.mapInArrow(
        count_words, "word binary, toxic long, clean long"
    )
    word_counts = materialize(partial_counts.groupBy("word").agg(*sum_exprs))
    toxic_total, clean_total = (
        (total or 0) + 1 for total in word_counts.agg(*sum_exprs).first()
    )
    ratio = (col("toxic") / toxic_total) / ((col("clean") + 1) / clean_total)
    candidates = (
        word_counts.mapInArrow(explode_ngrams, "toxic long, clean long, cue long")
        .groupBy("cue")
        .agg(*sum_exprs)
        .filter((col("toxic") > 1) & (ratio >= min_ratio))
        .select("cue", F.round(col("toxic") * log(ratio), 1).alias("evidence"))
    )
    return np.sort(
        top_k_by_count(candidates, "evidence", "cue", max_ngrams)
        .toArrow()["cue"]
        .to_numpy()
    )


def _build_bags(examples: DataFrame, ngrams: np.ndarray, partitions: int) -> DataFrame:
    """Build one bag per example: its ``label`` and its (sentence, n-gram) index ``pairs``, packed as int32 binary."""
    get_ngrams = share(examples.sparkSession, ngrams)

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            sentences, doc_offsets = split_sentences(chunk["text"])
            sentence_idx, ngram_idx = _match_ngrams(sentences, get_ngrams())
            pairs = np.column_stack(
                [
                    sentence_idx
                    - doc_offsets[
                        _offsets_to_parent_indices(doc_offsets)[sentence_idx]
                    ],
                    ngram_idx,
                ]
            ).astype(np.int32)
            packed_pairs = to_binary_array(
                pairs.ravel(), 2 * np.searchsorted(sentence_idx, doc_offsets)
            )
            yield pa.record_batch(
                [chunk["label"], chunk["digest"], packed_pairs],
                ["label", "digest", "pairs"],
            )

    hashed_examples = examples.withColumn("digest", xxhash64("text"))
    bags = hashed_examples.mapInArrow(
        featurize_partition, "label boolean, digest long, pairs binary"
    )
    return materialize(
        bags.repartition(partitions, "digest").sortWithinPartitions("digest", "label")
    ).coalesce(partitions)


def _batch_gradient(
    bags: pa.RecordBatch, parameters: np.ndarray, clean_weight: float
) -> np.ndarray:
    """Compute the log loss gradient for a batch of bags. ``parameters`` holds n-gram weights, then the leak hazard."""
    data, offsets = flatten_bytes(bags["pairs"])
    (sentence_pos, ngram_idx), bag_idx = data.view(np.int32).reshape(
        -1, 2
    ).T, _offsets_to_parent_indices(offsets // 8)
    is_sentence_start = np.diff(bag_idx << 32 | sentence_pos, prepend=-1) != 0
    sentence_idx = np.cumsum(is_sentence_start) - 1
    weight_sums = np.bincount(sentence_idx, parameters[ngram_idx])
    hazards = parameters[-1] + np.bincount(
        bag_idx[is_sentence_start], _compute_hazards(weight_sums), len(bags)
    )
    # The loss is the hazard for a clean bag and -ln(1 - exp(-hazard)) for a toxic one, so once one sentence explains
    # a toxic label, the gradient for the other sentences vanishes.
    bag_grad = np.where(
        bags["label"].to_numpy(zero_copy_only=False),
        np.exp(-hazards) / np.expm1(-hazards),
        clean_weight,
    )
    sentence_grad = bag_grad[bag_idx[is_sentence_start]] / (
        1 + np.exp(_LOGIT_OFFSET - weight_sums)
    )
    return np.append(
        np.bincount(ngram_idx, sentence_grad[sentence_idx], len(parameters) - 1),
        bag_grad.sum(),
    )


def _compute_gradient(
    bags: DataFrame, parameters: np.ndarray, clean_weight: float
) -> np.ndarray:
    """Compute one gradient vector per partition and sum the vectors on the driver."""

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gradients = (
            _batch_gradient(batch, parameters, clean_weight) for batch in batches
        )
        yield pa.record_batch(
            {"gradient": [sum(gradients, np.zeros_like(parameters)).tobytes()]}
        )

    return sum(
        np.frombuffer(gradient)
        for (gradient,) in bags.mapInArrow(sum_gradients, "gradient binary").collect()
    )


def _fit_weights(
    bags: DataFrame, ngrams: np.ndarray, clean_weight: float, penalty: float, steps: int
) -> ToxicityModel:
    """Fit the parameters with Rprop (Riedmiller and Braun, 1993) in log space, which keeps them positive.

    Rprop uses only the gradient signs, so rare and common n-grams are learned equally fast and few passes are needed.
    """
    parameters = np.append(np.full(len(ngrams), 0.1), 0.02)
    step_sizes = np.full_like(parameters, 0.3)
    prev_signs = np.zeros_like(parameters)
    for _ in range(steps):
        # Add one toxic pseudo-example with no matching n-grams so that the leak never falls to 0.
        prior_grad = np.append(
            penalty * (1 + parameters[:-1]), -1 / np.expm1(parameters[-1])
        )
        signs = np.sign(_compute_gradient(bags, parameters, clean_weight) + prior_grad)
        step_sizes = np.minimum(
            step_sizes
            * np.select(
                [signs * prev_signs > 0, signs * prev_signs < 0], [1.2, 0.5], 1
            ),
            1,
        )
        prev_signs = np.where(signs * prev_signs < 0, 0, signs)
        parameters = parameters * np.exp(-prev_signs * step_sizes)
    active_idx = np.flatnonzero(parameters[:-1] >= _NEGLIGIBLE_WEIGHT)
    return ToxicityModel(
        ngrams[active_idx], parameters[active_idx], -math.expm1(-parameters[-1])
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    max_ngrams: int = 50_000,
    penalty: float = 0.3,
    steps: int = 30,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on the full text of up to ``max_rows`` labelled documents, sampled by ``doc_id`` hash.

    The weights of up to ``max_ngrams`` candidates minimise the class-balanced noisy-OR log loss plus an elastic-net
    ``penalty`` that drives most of them to 0. Each of the ``steps`` is one distributed pass over the materialized
    examples; only weights and gradients are transferred.

    Null labels, labels other than 0 and 1, and labels with no matching document are ignored. Texts are deduplicated
    per label, and null text is treated as empty. If a class is missing or no n-gram separates the classes, the model
    has no features and scores every text with the smoothed positive rate.
    """
    examples = _sample_examples(documents, labels, label_column, max_rows, seed)
    num_examples, num_toxic = examples.agg(count("*"), count_if("label")).first()
    ngrams = (
        _select_candidate_ngrams(examples, max_ngrams)
        if 0 < num_toxic < num_examples
        else np.empty(0, np.int64)
    )
    if not len(ngrams):
        return ToxicityModel(ngrams, np.empty(0), (num_toxic + 1) / (num_examples + 2))
    bags = _build_bags(examples, ngrams, math.ceil(num_examples / BAGS_PER_TASK))
    return _fit_weights(
        bags, ngrams, num_toxic / (num_examples - num_toxic), penalty, steps
    )


def with_toxicity_score(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Score each row's ``text``, adding or replacing the ``score`` and ``offending`` columns.

    ``offending`` lists, in text order, the sentences that score at least ``sentence_threshold``. Each has a ``score``,
    a ``text``, and zero-based ``start`` and ``end`` code point offsets (end exclusive). Null or empty text has no
    sentences and gets the model's leak as its score. Texts are never truncated, and identical texts get identical
    scores. All rows, including duplicates, and all other columns are preserved. Empty input returns an empty DataFrame.
    """
    get_model = share(documents.sparkSession, model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_texts = get_model().judge
        for texts in batches:
            chunks = iter_chunks([pa.record_batch({"text": texts})], "text")
            yield pa.concat_arrays(
                [score_texts(chunk["text"], sentence_threshold) for chunk in chunks]
            )

    predictions = documents.select(
        struct("*").alias("row"), predict(col("text").cast("string")).alias("verdict")
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in documents.drop("score", "offending").columns
    ]
    return predictions.select(*passthrough_columns, "verdict.*")


def score_toxicity(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Fit a toxicity model on the two-thirds training split, score all documents, and extract offending sentences."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(documents, labels.filter(~is_held_out()), max_rows=max_rows)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return with_toxicity_score(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )
