"""Simple, unoptimized reference implementations of the statistics and models that the jobs compute at scale."""

import random
from collections import Counter

import numpy as np
import pandas as pd

from tests.support import day, write_tables


def to_sorted_pandas(df) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by whichever key columns are present."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(
        [key for key in ("model", "symbol", "trade_date", "row_id") if key in pdf],
        ignore_index=True,
    )


def auc(labels: pd.Series, scores: pd.Series) -> float:
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def fit_logistic_newton(x, y) -> np.ndarray:
    """Return the weights, then the intercept, minimising the summed log loss plus half the squared L2 weight norm."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    w = np.zeros(design.shape[1])
    for _ in range(80):
        p = 0.5 + 0.5 * np.tanh(design @ w / 2)
        w -= 0.5 * np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty,
            (p - np.asarray(y)) @ design + penalty @ w,
        )
    return w


def probability(w: np.ndarray, x) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((np.asarray(x) @ w[:-1] + w[-1]) / 2)


def robust_scale(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    iqr = train_df.quantile(0.75) - train_df.quantile(0.25)
    return (df - train_df.median()) / iqr.where(iqr >= 1e-9, 1)


def standard_scale(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    std = train_df.std(ddof=0)
    return (df - train_df.mean()) / std.where(std >= 1e-9, 1)


def tfidf(
    train_docs: list[list[str]],
    max_features: int,
    min_df: int = 1,
    max_df: float = 1.0,
    max_ngram: int = 2,
):
    """Fit a vocabulary and return a function that maps token lists to a dense matrix of TF-IDF weights or counts."""

    def ngrams(tokens):
        return [
            " ".join(tokens[i : i + n])
            for n in range(1, max_ngram + 1)
            for i in range(len(tokens) - n + 1)
        ]

    term_freq = Counter(term for tokens in train_docs for term in ngrams(tokens))
    doc_freq = Counter(term for tokens in train_docs for term in set(ngrams(tokens)))
    candidates = [
        term
        for term in term_freq
        if min_df <= doc_freq[term] <= max_df * len(train_docs)
    ]
    vocab = {
        term: i
        for i, term in enumerate(
            sorted(candidates, key=lambda term: (-term_freq[term], term))[:max_features]
        )
    }
    idf = (
        np.log(
            (1 + len(train_docs)) / (1 + np.array([doc_freq[term] for term in vocab]))
        )
        + 1
    )

    def vectorize(texts, weighting="tfidf"):
        x = np.zeros((len(texts), len(vocab)))
        for row, tokens in zip(x, texts):
            np.add.at(row, [vocab[term] for term in ngrams(tokens) if term in vocab], 1)
        if weighting == "counts":
            return x
        x *= idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)

    return vectorize


def write_market(
    output_dir,
    closes: dict[str, list[float]],
    sentiments: dict[tuple[str, int], str] | None = None,
) -> str:
    """Write market tables with the given closes, random volumes, and one post a day, labelled randomly by default."""
    bars, posts, labels = [], [], []
    for symbol, series in closes.items():
        rng = random.Random(symbol)
        for day_index, close in enumerate(series):
            high = close + rng.random()
            low = close - rng.random()
            volume = float(rng.randint(1_000, 9_000))
            sentiment = rng.choice(["positive", "neutral", "negative"])
            bars.append(
                (
                    len(bars),
                    symbol,
                    day(day_index),
                    rng.uniform(low, high),
                    high,
                    low,
                    float(close),
                    volume,
                )
            )
            posts.append((len(bars), symbol, "text", f"{day(day_index)} 12:00:00"))
            labels.append(
                (
                    len(bars),
                    symbol,
                    (sentiments or {}).get((symbol, day_index), sentiment),
                )
            )
    return write_tables(output_dir, daily_bars=bars, posts=posts, post_labels=labels)
