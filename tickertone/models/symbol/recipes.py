"""Dataset configs for each per-symbol model family: features, label, split, eligibility and feature selection."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from tickertone.cluster import repartition_by_keys
from tickertone.functions.numbers import floor_fraction
from tickertone.operators import selection
from tickertone.operators.feature_sets import (
    DAILY_FEATURE_SETS,
    all_not_null,
    get_feature_columns,
    names,
)
from tickertone.operators.labels import (
    TRAIN_SHARE,
    symbol_date_window,
    assign_split,
    full_series_window,
    with_next_day_labels,
)

_METADATA_COLUMNS = (
    "symbol",
    "trade_date",
    "label",
    "position",
    "split",
    "n_days",
    "n_train",
    "n_test",
    "status",
)


@dataclass(frozen=True)
class DatasetConfig:
    """Configuration for building a dataset from the daily table.

    ``feature_set`` is a key of ``DAILY_FEATURE_SETS``, and ``label`` is a next-day label column. ``inputs`` restricts
    the candidate features, and ``select`` runs per-symbol feature selection on them. Sequence models need a lookback
    of ``window`` rows per sample, which must come from the same split unless ``windows_cross_splits`` is set.
    """

    feature_set: str
    label: str
    train_share: float = TRAIN_SHARE
    inputs: Sequence[str] | None = None
    select: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None
    min_days: int = 0
    min_labelled: int = 0
    needs_two_labels: bool = False
    window: int = 0
    windows_cross_splits: bool = False

    def data_set(self, daily_df: DataFrame) -> DataFrame:
        """Return every daily row with its inputs, ``label`` and ``split``, plus per-symbol row counts and ``status``.

        Rows with a missing label or input have a null split. A status other than 'ok' gives the reason a symbol is
        excluded. All steps reuse the feature set's single shuffle.
        """
        features = DAILY_FEATURE_SETS[self.feature_set](daily_df)
        feature_columns = get_feature_columns(features)
        label = when(all_not_null(features, feature_columns), col(self.label))
        counts = {
            "position": count("label").over(symbol_date_window()),
            "n_labelled": count("label").over(full_series_window()),
            "n_days": count("*").over(full_series_window()),
        }
        n_labelled = col("n_labelled")
        n_train = col("n_train")
        n_train_samples = floor_fraction(n_labelled - self.reach, self.train_share)
        split = when(col("label").isNotNull(), assign_split(col("position"), n_train))
        return (
            with_next_day_labels(features)
            .withColumn("label", label)
            .select("symbol", "trade_date", *(self.inputs or feature_columns), "label")
            .withColumns(counts)
            .withColumn("n_train", least(self.reach + n_train_samples, n_labelled))
            .withColumns(
                {
                    "n_test": n_labelled - n_train,
                    "split": split,
                    "status": self._status(n_labelled, n_train),
                }
            )
            .drop("n_labelled")
        )

    @property
    def reach(self) -> int:
        """The number of training rows in the first test sample's lookback window."""
        return self.window if self.windows_cross_splits else 0

    def selected(self, dataset: DataFrame) -> DataFrame:
        """Run feature selection on the dataset's training rows, returning one row per symbol and feature."""
        return self.select(get_training_rows(dataset), get_input_columns(dataset))

    def feature_lists(self, dataset: DataFrame) -> DataFrame:
        """Return the list of model ``features`` for each eligible symbol."""
        if self.select is not None:
            return selection.collect_feature_lists(
                self.selected(repartition_by_keys(dataset, "symbol"))
            )
        symbols = (
            get_training_rows(dataset).filter(col("position") == 1).select("symbol")
        )
        return symbols.withColumn(
            "features", F.split(lit(" ".join(get_input_columns(dataset))), " ")
        )

    def scoring_rows(self, dataset: DataFrame) -> DataFrame:
        """Return the dataset's test rows, plus any training rows needed for their lookback windows."""
        is_test_or_lookback = col("position") > col("n_train") - self.reach
        return dataset.filter(
            (col("status") == "ok") & col("label").isNotNull() & is_test_or_lookback
        )

    def _status(self, n_labelled: Column, n_train: Column) -> Column:
        too_few_rows = (
            (col("n_days") < self.min_days)
            | (n_labelled < self.min_labelled)
            | (n_train == 0)
        )
        min_split_size = least(n_train, n_labelled - n_train + self.reach)
        status = when(too_few_rows, "insufficient_data").when(
            min_split_size <= self.window, "insufficient_sequences"
        )
        if self.needs_two_labels:
            training_label = when(col("position") <= n_train, col("label"))
            min_label, max_label = (
                agg_fn(training_label).over(full_series_window())
                for agg_fn in (F.min, F.max)
            )
            status = status.when(min_label == max_label, "single_class")
        return status.otherwise("ok")


def get_input_columns(dataset: DataFrame) -> list[str]:
    """Return the names of the dataset's model input columns."""
    return [name for name in dataset.columns if name not in _METADATA_COLUMNS]


def get_training_rows(dataset: DataFrame) -> DataFrame:
    """Return the training rows of eligible symbols."""
    return dataset.filter((col("status") == "ok") & (col("split") == "train"))


def get_symbol_statuses(dataset: DataFrame) -> DataFrame:
    """Return one row per symbol with its status and row counts."""
    return dataset.select("symbol", "status", "n_days", "n_train", "n_test").distinct()


_INDICATOR_INPUTS = names(
    "rsi_14 macd macd_signal bb_upper bb_lower bb_middle sma_20 ema_12 ema_26 volume_sma price_change"
)

TABULAR = DatasetConfig(
    "tabular", "up", min_days=200, min_labelled=50, needs_two_labels=True
)
LOGISTIC_RECIPE = replace(
    TABULAR,
    inputs=[
        *names("open high low close volume avg_sentiment"),
        *_INDICATOR_INPUTS,
        *names(
            "volume_ratio high_low_ratio close_open_ratio volume_price_ratio sma_ema_ratio"
        ),
        *names("bb_position rsi_momentum macd_momentum"),
    ],
    select=partial(selection.best_by_anova, k=20),
)
FIVE_CLASS_RECIPE = DatasetConfig(
    "compact", "five_class", select=partial(selection.best_by_anova, k=25), min_days=100
)
LARGE_RISE_RECIPE = DatasetConfig(
    "hybrid",
    "up_1_5",
    0.85,
    select=partial(selection.best_by_mutual_info, k=35),
    min_days=200,
)
MODERATE_RISE_RECIPE = DatasetConfig(
    "wide", "up_1_2", 0.9, select=partial(selection.best_by_either, k=50), min_days=200
)
NEXT_DIRECTION_RECIPE = DatasetConfig("advanced", "up")
NEXT_CLOSE_RECIPE = DatasetConfig("advanced", "next_close")
SENTIMENT_RECIPE = DatasetConfig(
    "tabular",
    "up",
    inputs=[*_INDICATOR_INPUTS, "avg_sentiment"],
    min_days=200,
    windows_cross_splits=True,
)
