"""Validation and labelling of posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickertone.functions.arrays import evaluate_once
from tickertone.functions.sentiment import label_to_score
from tickertone.functions.text import has_content
from tickertone.functions.times import parse_time

# post_id comes first because a sort-merge join is fastest when the leading join key has high cardinality.
POST_KEY = ("post_id", "symbol")


def with_created_time(posts: DataFrame) -> DataFrame:
    """Parse ``created_at`` into a ``created_time`` timestamp, dropping posts where it cannot be parsed."""
    return posts.withColumn(
        "created_time", evaluate_once(parse_time("created_at"))
    ).filter(col("created_time").isNotNull())


def filter_valid_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a valid timestamp and text other than links, mentions and punctuation."""
    return with_created_time(posts.filter(has_content("text")))


def attach_labels(posts: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Left join ``labels`` to the posts. Label columns, such as ``sentiment``, are null for unlabelled posts.

    A post can belong to several symbols with a label for each, so the join key is post id and symbol. Label rows are
    deduplicated. Both sides reach the join through a plain shuffle, which lets adaptive query execution split the
    skewed partition of a heavily duplicated post.
    """
    if labels is None:
        return posts.withColumn("sentiment", lit(None).cast("string"))
    return posts.join(labels.distinct(), list(POST_KEY), "left")


def attach_scores(posts: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add a ``score``: 1 if positive, -1 if negative, otherwise 0. Deduplicate ``posts`` first to avoid hot keys."""
    if labels is None:
        return posts.withColumn("score", lit(0))
    scores = (
        labels.filter(col("sentiment").isin("positive", "negative"))
        .groupBy(*POST_KEY)
        .agg(F.max(label_to_score(col("sentiment"))).alias("score"))
    )
    return posts.join(scores, list(POST_KEY), "left").fillna({"score": 0})


def prune_labels_by_id_range(
    posts: DataFrame, labels: DataFrame | None
) -> DataFrame | None:
    """Filter ``labels`` to the id range of a batch of ``posts``.

    Ids increase over time, so predicate pushdown can skip nearly all of a long label history.
    """
    if labels is None:
        return None
    min_id, max_id = posts.agg(F.min("post_id"), F.max("post_id")).first()
    return labels.filter(col("post_id").between(min_id, max_id))
