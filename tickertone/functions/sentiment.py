"""Conversions between the three sentiment labels and their numeric encodings."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at, when

LABELS = ("negative", "neutral", "positive")

# Maps the target codes used in training corpora to labels.
TARGET_LABELS = {"0": "negative", "2": "neutral", "4": "positive"}


def target_to_label(target: Column) -> Column:
    """Map a numeric or string target code to its label. Unknown codes return null."""
    label_map = create_map(
        *[lit(item) for pair in TARGET_LABELS.items() for item in pair]
    )
    return try_element_at(label_map, target.cast("string"))


def compound_to_label(compound: Column, threshold: float = 0.05) -> Column:
    """Map a compound score in [-1, 1] to a label, which is neutral unless the magnitude is at least ``threshold``."""
    return (
        when(compound >= threshold, "positive")
        .when(compound <= -threshold, "negative")
        .otherwise("neutral")
    )


def label_to_score(label: Column) -> Column:
    """Map 'positive' to 1, 'negative' to -1 and anything else to 0. Labels must match exactly."""
    return when(label == "positive", 1).when(label == "negative", -1).otherwise(0)


def binary_label(label: Column) -> Column:
    """Map 'negative' to 0, 'positive' to 1 and anything else to null."""
    return when(label == "negative", 0).when(label == "positive", 1)
