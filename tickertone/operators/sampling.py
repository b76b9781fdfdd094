"""Seeded splits and samples. Randomness comes from hashing row keys, so task retries and reruns are deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    conv,
    count,
    get,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from tickertone.cluster import materialize
from tickertone.functions.numbers import floor_fraction
from tickertone.operators.labels import TRAIN_SHARE, assign_split
from tickertone.operators.ranking import draw, with_random_rank

SEED = 42


def with_stratified_split(
    df: DataFrame,
    row_id: Column | str = "row_id",
    train_share: float = TRAIN_SHARE,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` stratified by ``label``, and assign training rows round-robin to a 1-based ``fold``."""
    position = col("position")
    n_train = floor_fraction(col("group_size"), train_share)
    fold = when(position <= n_train, (position - 1) % n_folds + 1).cast("int")
    ranked = with_random_rank(df.withColumn("draw", draw(row_id, seed)), ["label"])
    return ranked.select(
        *df.columns, assign_split(position, n_train).alias("split"), fold.alias("fold")
    )


def count_labels(df: DataFrame, *keys: str, label: str = "label") -> DataFrame:
    """Count rows per label, additionally grouping by ``keys`` if given."""
    return df.groupBy(*keys, label).agg(count("*").alias("row_count"))


def balance_labels(
    df: DataFrame, sample_size: int, row_id: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Sample up to ``sample_size`` rows, half with ``label`` 0 and half with 1, with a random order in ``sample_no``.

    Takes the rows with the smallest ``draw`` hashes for each label. A histogram of hash prefix bit lengths (at most
    120 rows) gives a cutoff per label, so only about twice the sample size is ever shuffled.
    """
    hashed = df.filter(col("label").isin(0, 1)).withColumn("draw", draw(row_id, seed))
    bit_length = length(conv(substring("draw", 1, 15), 16, 2))
    histogram = sorted(hashed.groupBy("label", bit_length).count().collect())
    n_per_label = min(
        sample_size // 2,
        *[sum(n for label, _, n in histogram if label == target) for target in (0, 1)]
    )
    running_counts, cutoffs = [0, 0], [0, 0]
    for label, n_bits, n in histogram:
        if running_counts[label] < n_per_label:
            running_counts[label], cutoffs[label] = running_counts[label] + n, n_bits
    candidates = materialize(hashed.filter(bit_length <= get(lit(cutoffs), "label")))
    sample = (
        with_random_rank(candidates, ["label"])
        .filter(col("position") <= n_per_label)
        .select(*hashed.columns)
    )
    return with_random_rank(sample, []).select(
        *df.columns, col("position").alias("sample_no")
    )


def with_balanced_bootstrap(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add balanced class weights and Poisson bootstrap counts to each symbol's daily rows.

    ``draws`` is the number of times a row is sampled: a Poisson count with the row's ``weight`` as its mean.
    """
    symbol_window = Window.partitionBy("symbol")
    n_labels = size(collect_set("label").over(symbol_window))
    return (
        df.withColumn(
            "class_rows", count("*").over(Window.partitionBy("symbol", "label"))
        )
        .withColumn(
            "weight", count("*").over(symbol_window) / (n_labels * col("class_rows"))
        )
        .withColumn(
            "draws", _sample_poisson(col("weight"), lit(seed), "symbol", "trade_date")
        )
    )


def _sample_poisson(mean: Column, *keys: Column | str) -> Column:
    """Sample a Poisson variate by counting the exponential waiting times, hashed from ``keys``, that fit in ``mean``."""

    def make_state(elapsed: Column, arrivals: Column) -> Column:
        return struct(elapsed.alias("elapsed"), arrivals.alias("arrived"))

    def add_arrival(acc: Column, step: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(*keys, step), 11) + 1) / float(2**53)
        next_state = make_state(acc["elapsed"] - log(uniform), acc["arrived"] + 1)
        return when(acc["elapsed"] > mean, acc).otherwise(next_state)

    # Cap the steps at over ten standard deviations above the mean, which no count reaches in practice.
    steps = sequence(lit(1), (mean + 10 * sqrt(mean)).cast("int") + 15)
    return aggregate(steps, make_state(lit(0.0), lit(-1)), add_arrival)["arrived"]
