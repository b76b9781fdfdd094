"""Feature selection per symbol. Selectors take training rows with ``symbol``, ``label`` and the candidate columns."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    get,
    lit,
    ln,
    posexplode,
    row_number,
    sort_array,
    split,
    try_divide,
    var_pop,
    when,
)

from tickertone.functions.numbers import DECIMALS, TOLERANCE


def _unpivot_candidates(training: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Unpivot candidates to long format, keyed by ``index``, which is cheaper to group and sort by than a name."""
    values = array(*candidates).cast("array<double>")
    return training.select(
        "symbol", "label", posexplode(values).alias("index", "value")
    )


def _rank_features(
    scores: DataFrame, candidates: Sequence[str], score_col: str, decimals: int, k: int
) -> DataFrame:
    """Keep the top ``k`` features per symbol. Scores are rounded so that duplicate columns tie and sort by name."""
    rank_window = Window.partitionBy("symbol").orderBy(
        F.round(score_col, decimals).desc(), "feature"
    )
    named_scores = scores.select(
        "symbol",
        get(split(lit(" ".join(candidates)), " "), "index").alias("feature"),
        score_col,
    )
    return named_scores.withColumn(
        "feature_rank", row_number().over(rank_window)
    ).filter(col("feature_rank") <= k)


def best_by_anova(training: DataFrame, candidates: Sequence[str], k: int) -> DataFrame:
    """Select each symbol's top ``k`` candidates by one-way ANOVA ``f_score`` across labels.

    A candidate is excluded if there is only one label, only one row per label, or no variance within any label.
    """
    class_stats = (
        _unpivot_candidates(training, candidates)
        .groupBy("symbol", "index", "label")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            (F.max("value") - F.min("value") > TOLERANCE).alias("varies"),
        )
    )
    n = col("n")
    mean = col("mean")
    feature_window = Window.partitionBy("symbol", "index")
    ms_between = try_divide(
        F.sum(n * F.pow(mean - col("overall_mean"), 2)), count("*") - 1
    )
    ms_within = try_divide(F.sum(n * col("variance")), F.sum(n) - count("*"))
    scores = (
        class_stats.withColumn(
            "overall_mean",
            F.sum(n * mean).over(feature_window) / F.sum(n).over(feature_window),
        )
        .groupBy("symbol", "index")
        .agg(
            when(bool_or("varies"), try_divide(ms_between, ms_within)).alias("f_score")
        )
    )
    return _rank_features(
        scores.filter(col("f_score").isNotNull()), candidates, "f_score", 6, k
    )


def _count_by_bin(
    training: DataFrame, candidates: Sequence[str], bins: int
) -> DataFrame:
    """Return the row count ``n`` per symbol, candidate ``index``, ``bin`` and label.

    Each candidate needs its own sort order. A window would have to sort one row per value, so each symbol's
    columns are ranked as NumPy arrays instead.
    """

    def count_bins(table: pa.Table) -> pa.Table:
        values = np.array([table[name].to_numpy() for name in candidates], float).round(
            DECIMALS
        )
        ranks = np.array(
            [np.searchsorted(np.sort(column), column) for column in values]
        )
        labels, label_indices = np.unique(
            table["label"].to_numpy(), return_inverse=True
        )
        shape = (len(candidates), bins, len(labels))
        flat_indices = np.ravel_multi_index(
            (
                np.arange(len(candidates))[:, None],
                bins * ranks // len(table),
                label_indices,
            ),
            shape,
        )
        counts = np.bincount(flat_indices.ravel())
        nonzero = np.flatnonzero(counts)
        symbol = pa.repeat(table["symbol"][0], len(nonzero))
        return pa.table(
            [symbol, *np.unravel_index(nonzero, shape), counts[nonzero]],
            ["symbol", *output_columns],
        )

    output_columns = ("index", "bin", "label", "n")
    schema = "symbol string, " + ", ".join(f"{name} bigint" for name in output_columns)
    return (
        training.select("symbol", "label", *candidates)
        .groupBy("symbol")
        .applyInArrow(count_bins, schema)
    )


def best_by_mutual_info(
    training: DataFrame, candidates: Sequence[str], k: int, bins: int = 10
) -> DataFrame:
    """Select each symbol's top ``k`` candidates by ``mutual_info`` with the label.

    Values are discretized by rank into ``bins`` equal-frequency bins; values equal to nine decimals share a bin.
    """
    joint_counts = _count_by_bin(training, candidates, bins)
    marginal_keys = {"total": (), "in_bin": ("bin",), "with_label": ("label",)}
    marginals = {
        name: F.sum("n").over(Window.partitionBy("symbol", "index", *keys))
        for name, keys in marginal_keys.items()
    }
    n, total = col("n"), col("total")
    mutual_info = F.sum(n / total * ln(n * total / (col("in_bin") * col("with_label"))))
    scores = (
        joint_counts.withColumns(marginals)
        .groupBy("symbol", "index")
        .agg(when(mutual_info < 1e-12, 0).otherwise(mutual_info).alias("mutual_info"))
    )
    return _rank_features(scores, candidates, "mutual_info", 9, k)


def best_by_either(training: DataFrame, candidates: Sequence[str], k: int) -> DataFrame:
    """Select the union of each symbol's top ``k`` candidates by ANOVA and by mutual information."""
    selectors = {"by_anova": best_by_anova, "by_mutual_info": best_by_mutual_info}
    anova_features, mutual_info_features = (
        selector(training, candidates, k).select(
            "symbol", "feature", lit(name).alias("measure")
        )
        for name, selector in selectors.items()
    )
    flags = [bool_or(col("measure") == name).alias(name) for name in selectors]
    return (
        anova_features.unionByName(mutual_info_features)
        .groupBy("symbol", "feature")
        .agg(*flags)
    )


def collect_feature_lists(selected: DataFrame) -> DataFrame:
    """Collect each symbol's selected features into an alphabetically sorted ``features`` array."""
    return selected.groupBy("symbol").agg(
        sort_array(collect_list("feature")).alias("features")
    )
