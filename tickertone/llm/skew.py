"""Salted lookup joins that handle key skew with or without adaptive query execution.

Rows with a hot key are distributed across several salt values, and the matching lookup row is replicated once per
salt. All other keys have a single salt, so they are joined as usual.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickertone.cluster import get_shuffle_partitions

SALTS_PER_TASK = 16


def find_hot_keys(counts_df: DataFrame, total_rows: int | None = None) -> DataFrame:
    """Return the hot keys and the number of ``salts`` for each, given a two-column (key, row count) DataFrame.

    A key is hot if it has more than 1/16 of the average rows per task. This yields fewer than 16 hot keys per task at
    any input size, so the result can be broadcast. ``total_rows`` defaults to the sum of the counts.
    """
    key, count_column = counts_df.columns
    if total_rows is None:
        total_rows = counts_df.agg(F.sum(count_column)).first()[0] or 0
    threshold = (
        total_rows // (SALTS_PER_TASK * get_shuffle_partitions(counts_df.sparkSession))
        + 1
    )
    return counts_df.filter(col(count_column) > threshold).select(
        key, ceil(col(count_column) / threshold).alias("salts")
    )


def with_salt(
    df: DataFrame, lookup_df: DataFrame, hot_keys: DataFrame, dealt_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` join column to both sides, replicating lookup rows once per salt.

    The salt in ``df`` is a hash of the ``dealt_by`` column, so it is deterministic across task retries.
    """
    join_key = hot_keys.columns[0]
    n_salts = coalesce("salts", lit(1))
    row_salt = pmod(xxhash64(dealt_by), n_salts)
    exploded_salt = explode(sequence(lit(0), n_salts - 1))
    return (
        df.join(broadcast(hot_keys), join_key, "left").select(
            *df.columns, row_salt.alias("salt")
        ),
        lookup_df.join(broadcast(hot_keys), join_key, "left").select(
            *lookup_df.columns, exploded_salt.alias("salt")
        ),
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: DataFrame,
    dealt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join on the key column of ``hot_keys``. Null keys never match."""
    df, lookup_df = with_salt(df, lookup_df, hot_keys, dealt_by)
    return df.join(lookup_df, [hot_keys.columns[0], "salt"], how).drop("salt")
