"""Tests for the noisy-OR toxicity classifier. The texts are synthetic, with invented words in place of insults."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from tests.llm.conftest import EDGE_CASE_TEXTS
from tickertone.llm import toxicity
from tickertone.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
    with_toxicity_score,
)

INSULTS = ["grumblewort", "zqx", "schnörkel"]
EDGE_CASE_TOXIC_TEXTS = [
    "  Fine.  You ZQX!\n\nSo. é🙂 schnörkel? end",
    "はい。zqx、です！ok",
    "z.qx zq\nx",
    "zqx " * 50_000,
]


def generate_documents(count, seed):
    """Yield (doc_id, text, toxic sentences) for documents of up to 12 sentences. Every fourth has one toxic sentence."""
    rng = random.Random(seed)
    words = [
        "".join(random.Random(i).choices("aeilmnorst", k=3 + i % 6)) for i in range(400)
    ]
    for doc_id in range(count):
        sentences = [
            rng.choices(words, k=rng.randint(2, 9)) for _ in range(rng.randint(1, 12))
        ]
        toxic_sentence = rng.choice(sentences) if doc_id % 4 == 0 else []
        toxic_sentence.insert(rng.randrange(2), rng.choice(INSULTS))
        text = " ".join(f"{' '.join(sentence)}." for sentence in sentences)
        yield doc_id, text, [f"{' '.join(toxic_sentence)}."] * (doc_id % 4 == 0)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, text, len(toxic_sentences))
        for doc_id, text, toxic_sentences in generate_documents(600, 0)
    ]
    train_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return fit_toxicity(train_df, train_df)


def sentence_score(evidence):
    return 1 - (1 + math.exp(-3)) / (1 + math.exp(evidence - 3))


def reference_prediction(model, text):
    weights = {
        feature.tobytes().rstrip(b"\0"): weight
        for feature, weight in zip(model.cues, model.weights)
    }
    non_toxic_prob, toxic_spans = 1 - model.leak, []
    for sentence in regex.finditer(
        r"(?s).*?(?:[\n。！？]|[.!?](?=[\0- ])|\Z)", text or ""
    ):
        words = regex.findall(
            r"(?V1)[[\pL\pN\pM\pS]--[[:ascii:]&&\pS]]+", sentence[0].lower()
        )
        padded_words = f" {'  '.join(words)} ".encode()
        score = sentence_score(
            sum(
                weight for feature, weight in weights.items() if feature in padded_words
            )
        )
        non_toxic_prob *= 1 - score
        if score >= 0.5:
            start = sentence.end() - len(sentence[0].lstrip())
            toxic_spans.append(
                (
                    start,
                    start + len(sentence[0].strip()),
                    pytest.approx(score),
                    sentence[0].strip(),
                )
            )
    return pytest.approx(1 - non_toxic_prob), toxic_spans


def test_model_trained_on_document_labels_finds_toxic_sentences(spark, model):
    test_df = spark.createDataFrame(
        generate_documents(400, 1), "doc_id long, text string, guilty array<string>"
    )
    for row in with_toxicity_score(test_df, model).collect():
        assert [row.text[span.start : span.end] for span in row.offending] == row.guilty
        assert (row.score >= toxicity.TOXICITY_THRESHOLD) == bool(row.guilty)
    assert all(
        any(feature.strip("�") in f" {insult} " for insult in INSULTS)
        for feature, _ in model.strongest(3)
    )


def test_scores_and_spans_match_noisy_or_reference_on_edge_cases(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TOXIC_TEXTS,
        *EDGE_CASE_TOXIC_TEXTS[:1],
        *(text for _, text, _ in generate_documents(40, 2)),
    ]
    rows = [(text, "old", i, i) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, ["text", "score", "row", "verdict"])
    scored_df = with_toxicity_score(
        df.coalesce(1), ToxicityModel.from_json(model.to_json())
    )
    assert scored_df.columns == ["text", "row", "verdict", "score", "offending"]
    actual = [
        (row.score, list(map(tuple, row.offending)))
        for row in scored_df.orderBy("row").collect()
    ]
    assert actual == [reference_prediction(model, text) for text in texts]
    assert [span[3] for span in actual[len(EDGE_CASE_TEXTS)][1]] == [
        "You ZQX!",
        "é🙂 schnörkel?",
    ]


def test_non_toxic_padding_does_not_change_score(model):
    padding = "Why buy by day? " * 20_000
    scores = (
        model.judge(pa.array(["zqx", f"{padding} zqx {padding}", padding, ""]), 0.5)
        .field("score")
        .to_pylist()
    )
    assert scores == pytest.approx([scores[0], scores[0], model.leak, model.leak])


def test_log_loss_gradient_matches_finite_differences():
    bags = [
        (True, [(0, 0), (0, 1), (2, 1)]),
        (False, [(2, 2), (3, 0)]),
        (True, []),
        (False, []),
        (True, [(1, 2)]),
    ]

    def loss(parameters):
        total = 0
        for label, pairs in bags:
            evidence = [
                sum(
                    parameters[feature_idx]
                    for sentence_idx, feature_idx in pairs
                    if sentence_idx == i
                )
                for i in range(4)
            ]
            non_toxic_prob = math.exp(-parameters[-1]) * math.prod(
                1 - sentence_score(weight) for weight in evidence
            )
            total -= (
                math.log(1 - non_toxic_prob)
                if label
                else 0.25 * math.log(non_toxic_prob)
            )
        return total

    point = np.array([1.5, 0.2, 4.0, 0.1])
    batch = pa.record_batch(
        {
            "label": [b[0] for b in bags],
            "pairs": [np.int32(b[1]).tobytes() for b in bags],
        }
    )
    numerical_gradient = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(4)
    ]
    assert toxicity._batch_gradient(batch, point, 0.25) == pytest.approx(
        numerical_gradient, rel=1e-5
    )


def test_predicts_held_out_labels_on_sample_corpus(spark, market_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{market_dir}/labels.parquet").to_pylist()
    }
    rows = score_toxicity(spark, market_dir).collect()
    assert len(rows) == pq.read_metadata(f"{market_dir}/documents.parquet").num_rows
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    predictions_by_label = [
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.02
        and np.mean(predictions_by_label[1]) > 0.7
    )


def test_scores_ignore_row_order_and_held_out_invalid_or_duplicate_labels(
    spark, corpus_folder
):
    rows = list(generate_documents(200, 3))
    documents = [row[:2] for row in rows] + [(200, None), (201, "")]
    labels = [
        (doc_id, None, len(toxic_sentences)) for doc_id, _, toxic_sentences in rows
    ] + [(200, None, 0)]
    flipped_labels = [
        (doc_id, None, toxic ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1))
        for doc_id, _, toxic in labels
    ]
    edge_case_labels = [
        (201, None, None),
        (201, None, 7),
        (999, None, 1),
        (None, None, 1),
        *flipped_labels[:50],
    ]
    baseline_dir = corpus_folder(documents, [], labels)
    perturbed_dir = corpus_folder(
        documents[::-1], [], flipped_labels + edge_case_labels
    )
    assert sorted(score_toxicity(spark, baseline_dir).collect()) == sorted(
        score_toxicity(spark, perturbed_dir).collect()
    )


@pytest.mark.parametrize(
    "labels, share", [([], 1 / 2), ([0, 0], 1 / 4), ([1], 2 / 3), ([0, 1, 1], 3 / 5)]
)
def test_score_falls_back_to_class_prior_without_informative_features(
    spark, labels, share
):
    documents = spark.createDataFrame(
        enumerate([None, "a", "b"]), "doc_id long, text string"
    )
    fitted_model = fit_toxicity(
        documents, spark.createDataFrame(enumerate(labels), "doc_id long, toxic int")
    )
    assert [
        row[2:] for row in with_toxicity_score(documents, fitted_model).collect()
    ] == [(pytest.approx(share), [])] * 3


def test_empty_input_returns_no_rows(spark, corpus_folder):
    assert score_toxicity(spark, corpus_folder()).collect() == []
