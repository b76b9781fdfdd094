"""Test sentiment scorers and text classifiers using dense NumPy references and holdout accuracy."""

import hashlib
import json
import unicodedata

import numpy as np
import pandas as pd
import pytest
import regex

from tests import fits
from tests.fits import to_sorted_pandas
from tests.support import (
    assert_same_rows,
    read_json,
    read_rows,
    read_table,
    write_tables,
)
from tickertone.functions.text import tokenize_whitespace
from tickertone.operators.lexicon import with_content_tokens
from tickertone.operators.lookup import with_dictionary_entries
from tickertone.plans import sentiment
from tickertone.sources.sinks import read_csv


def reference_naive_bayes_predictions(
    train_df,
    test_df,
    variant="multinomial",
    column="tokens",
    weighting="tfidf",
    alpha=1.0,
    **params,
):
    vocabulary_limits = (50_000,) if column == "raw" else (10_000, 2, 0.95)
    vectorize = fits.tfidf(list(train_df[column]), *vocabulary_limits)
    x_train = vectorize(train_df[column], weighting)
    x_test = vectorize(test_df[column], weighting)
    scores = {}
    for label in sorted(set(train_df["label"])):
        x_class = x_train[train_df["label"] == label]
        if variant == "multinomial":
            log_likelihood = x_test @ np.log(
                (x_class.sum(axis=0) + alpha)
                / (x_class.sum() + alpha * x_train.shape[1])
            )
        elif variant == "bernoulli":
            p = ((x_class > params.get("binarize", 0)).sum(axis=0) + alpha) / (
                len(x_class) + 2 * alpha
            )
            log_likelihood = np.where(
                x_test > params.get("binarize", 0), np.log(p), np.log(1 - p)
            ).sum(axis=1)
        else:
            variance = (
                x_class.var(axis=0)
                + params.get("var_smoothing", 1e-9) * x_train.var(axis=0).max()
            )
            log_likelihood = -0.5 * (
                np.log(2 * np.pi * variance)
                + (x_test - x_class.mean(axis=0)) ** 2 / variance
            ).sum(axis=1)
        scores[label] = log_likelihood + (
            np.log(len(x_class) / len(x_train)) if params.get("fit_prior", True) else 0
        )
    return pd.DataFrame(scores, test_df.index).idxmax(axis=1)


def compute_post_label_agreement(spark, data_dir, model_dir, labels):
    scored_df = sentiment.score_posts_best_model(
        spark, data_dir, model_dirs={"family": model_dir}
    ).toPandas()
    labels_df = pd.DataFrame(read_rows(data_dir, "post_labels")).drop_duplicates()
    joined_df = scored_df.merge(
        labels_df[labels_df["sentiment"].isin(labels)], on=["post_id", "symbol"]
    )
    return (joined_df["sentiment_x"] == joined_df["sentiment_y"]).mean()


def test_dictionary_join_matches_inline_lookup(spark, odd_dir):
    words_df = read_table(spark, odd_dir, "labelled_corpus").select(
        "row_id", tokenize_whitespace("text").alias("words")
    )
    dictionary_df = read_table(spark, odd_dir, "lexicon").selectExpr(
        "word", "struct(negator, stem) AS entry"
    )
    assert_same_rows(
        with_dictionary_entries(words_df, dictionary_df, max_inline_words=3),
        with_dictionary_entries(words_df, dictionary_df),
    )


def test_lexicon_scoring_saves_sentiment_distribution(spark, odd_dir, tmp_path):
    scored_df = to_sorted_pandas(
        sentiment.score_posts_lexicon(spark, odd_dir, tmp_path)
    )
    saved_counts = {
        row["sentiment"]: row["row_count"]
        for row in read_json(tmp_path / "distribution")
    }
    assert saved_counts == scored_df["sentiment"].value_counts().to_dict()


def test_corpus_fallback_for_missing_posts_is_opt_in(spark, odd_dir, tmp_path):
    corpus = read_rows(odd_dir, "labelled_corpus")
    input_dir = write_tables(
        tmp_path, labelled_corpus=corpus, lexicon=read_rows(odd_dir, "lexicon")
    )
    assert sentiment.score_posts_lexicon(spark, input_dir).count() == 0
    assert sentiment.score_posts_lexicon(
        spark, input_dir, corpus_fallback=True
    ).count() == len(corpus)


def test_saved_binary_model_can_be_reloaded_for_scoring(spark, odd_dir, tmp_path):
    rows = [
        (
            i,
            *[("positive", "good gains"), ("negative", "awful losses"), (None, "x")][
                i % 3
            ],
        )
        for i in range(30)
    ]
    messages_df = spark.createDataFrame(
        rows, "row_id bigint, label string, text string"
    )
    sentiment.train_bayes_sentiment(spark, odd_dir, tmp_path / "model", messages_df)
    (metrics,) = read_json(tmp_path / "model" / "metrics")
    assert (metrics["accuracy"], metrics["f1_weighted"], len(metrics["classes"])) == (
        1,
        1,
        2,
    )

    sentiment.score_posts_bayes(spark, odd_dir, tmp_path, model_dir=tmp_path / "model")
    scored_df = read_csv(
        spark, f"{tmp_path}/scored_posts", sentiment.SCORED_POST_SCHEMA
    )
    columns = ["post_id", "symbol", "text", "created_at"]
    assert_same_rows(
        scored_df.select(columns), read_table(spark, odd_dir, "posts").select(columns)
    )
    assert scored_df.where("text IS NULL").drop(*columns).first() == (
        "negative",
        0.5,
        None,
        0.5,
    )
