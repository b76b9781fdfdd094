"""Interpretable text quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

A random forest of shallow trees is trained on statistics of labelled texts. The path to each node is a candidate rule,
lasso logistic regression selects a sparse subset, and their weighted sum is compiled into one column expression.
Scoring is a single scan with no Python UDFs or shuffles.
"""

import json
import math
import re
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_, gt, le

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    exp,
    explode,
    greatest,
    length,
    lit,
    log1p,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from tickertone.cluster import materialize

MAX_TRAINING_ROWS = 20_000

_COMPARISON_OPERATORS = {">": gt, "<=": le}
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


def with_text_statistics(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``statistics`` struct of language-agnostic features of the full text. Null text is treated as empty."""
    n_chars = greatest(length("_text"), lit(1))
    n_words = greatest(size("_words"), lit(1))

    def count_matches(pattern: str) -> Column:
        return regexp_count("_text", lit(pattern))

    statistics = {
        "log_words": log1p(size("_words")),
        "characters_per_word": length("_text") / n_words,
        "distinct_word_share": size(array_distinct("_words")) / n_words,
        "words_per_line": size("_words") / greatest(size("_lines"), lit(1)),
        "distinct_line_share": size(array_distinct("_lines"))
        / greatest(size("_lines"), lit(1)),
        "capital_share": count_matches(r"\p{Lu}") / n_chars,
        "digit_share": count_matches("[0-9]") / n_chars,
        "symbol_share": length(regexp_replace("_marks", r"""[.,;:!?'"()-]+""", ""))
        / n_chars,
        "full_stops_per_word": regexp_count("_marks", lit(r"\.")) / n_words,
        "commas_per_word": regexp_count("_marks", lit(",")) / n_words,
        "exclamations_per_word": regexp_count("_marks", lit("[!?]")) / n_words,
    }
    temp_columns = {
        "_words": array_remove(split("_text", r"\s"), ""),
        "_lines": array_remove(split("_text", "\n"), ""),
        "_marks": regexp_replace("_text", r"\P{Punct}+", ""),
    }
    return (
        df.withColumn("_text", coalesce(text.cast("string"), lit("")))
        .withColumns(temp_columns)
        .withColumn(
            "statistics",
            struct(*[value.alias(name) for name, value in statistics.items()]),
        )
        .drop("_text", *temp_columns)
    )


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions such as ``("capital_share", ">", 0.3)``, with its log-odds weight."""

    conditions: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def holds(self, stats: Column) -> Column:
        """Return a boolean column that is true when all conditions are met."""
        return reduce(
            and_,
            [
                _COMPARISON_OPERATORS[op](stats[name], threshold)
                for name, op, threshold in self.conditions
            ],
        )

    def __str__(self) -> str:
        predicates = [
            f"{name} {op} {threshold:.4g}" for name, op, threshold in self.conditions
        ]
        return f"{self.weight:+.3f} if {' and '.join(predicates)}"


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted RuleFit classifier. ``converged`` is false if the lasso fit reached its iteration limit."""

    intercept: float
    rules: tuple[Rule, ...] = ()
    converged: bool = True

    def probability(self, stats: Column) -> Column:
        """Return the predicted probability of label 1."""
        terms = [
            when(rule.holds(stats), rule.weight).otherwise(0.0) for rule in self.rules
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def to_json(self) -> str:
        """Serialize the model to a JSON string."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Deserialize a model from the output of ``to_json``."""
        payload = json.loads(text)
        rules = tuple(
            Rule(tuple(map(tuple, rule["conditions"])), rule["weight"])
            for rule in payload["rules"]
        )
        return cls(payload["intercept"], rules, payload["converged"])


def parse_tree_rules(
    debug_string: str, features: list[str], n_branches: int
) -> list[Rule]:
    """Parse MLlib ``toDebugString`` output into one rule per distinct root-to-node path.

    If a path repeats a feature and operator, the tighter bound is kept. The debug format is not a stable API, so this
    raises ``ValueError`` unless exactly ``n_branches`` branches are parsed.
    """
    branches = _BRANCH_PATTERN.findall(debug_string)
    paths = set()
    path_by_depth = {}
    if len(branches) != n_branches:
        raise ValueError(
            f"Read {len(branches)} of the {n_branches} branches in the description of the trees."
        )
    for indent, idx, op, threshold in branches:
        path = path_by_depth[len(indent)] = path_by_depth.get(len(indent) - 1, {}) | {
            (features[int(idx)], op): float(threshold)
        }
        paths.add(
            tuple(
                sorted(
                    (*feature_op, threshold) for feature_op, threshold in path.items()
                )
            )
        )
    return [
        Rule(conditions)
        for conditions in sorted(paths, key=lambda path: (len(path), path))
    ]


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 20,
    max_depth: int = 4,
    l1_penalty: float = 0.001,
    max_iter: int = 300,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit on up to ``max_rows`` labelled texts, sampled by a hash of ``doc_id``. Rules use only text features.

    Null labels, labels other than 0 and 1, and labels with no matching document are ignored. Labels are deduplicated,
    and a document with both labels counts in both classes. If a class is missing or no split separates the classes,
    the model is intercept-only and predicts the smoothed prior of label 1.
    """
    label = col(label_column).cast("double")
    sample_df = materialize(
        labels.filter(label.isin(0, 1))
        .select("doc_id", label.alias("label"))
        .distinct()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id", "label")
        .limit(max_rows)
    )
    stats_df = with_text_statistics(
        documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id"),
        col("text"),
    )
    features = stats_df.schema["statistics"].dataType.names
    # The bounded sample is a single sorted partition, so the model does not depend on the input partitioning.
    train_df = materialize(
        materialize(stats_df.select("doc_id", "label", "statistics.*"))
        .distinct()
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id", "label", *features)
        .limit(max_rows)
    )
    n_rows, n_positive = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    prior_model = RuleEnsemble(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    if n_positive in (0, n_rows):
        return prior_model

    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=2,
        seed=seed,
    )
    forest_model = forest.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(train_df)
    )
    rules = parse_tree_rules(
        forest_model.toDebugString, features, forest_model.totalNumNodes - n_trees
    )
    if not rules:
        return prior_model

    # Examples with the same label and rule activations are identical to the lasso, so group them into one weighted row.
    rule_flags = array(*[rule.holds(col("statistics")) for rule in rules]).cast(
        "array<double>"
    )
    activations_df = materialize(
        train_df.select("label", struct(*features).alias("statistics"))
        .groupBy("label", rule_flags.alias("flags"))
        .count()
        .coalesce(1)
        .sortWithinPartitions("label", "flags")
        .select("label", "count", array_to_vector("flags").alias("features"))
    )
    lasso = LogisticRegression(
        regParam=l1_penalty,
        elasticNetParam=1,
        standardization=False,
        maxIter=max_iter,
        tol=1e-4,
    )
    lasso_model = lasso.setWeightCol("count").fit(activations_df)
    selected_rules = [
        Rule(rule.conditions, float(w))
        for rule, w in zip(rules, lasso_model.coefficients.toArray())
        if w
    ]
    selected_rules.sort(key=lambda rule: -abs(rule.weight))
    return RuleEnsemble(
        lasso_model.intercept,
        tuple(selected_rules),
        lasso_model.summary.totalIterations < max_iter,
    )


def with_quality_score(
    documents: DataFrame, model: RuleEnsemble, score_column: str = "score"
) -> DataFrame:
    """Add or replace ``score_column`` with the model's predicted probability for each row's ``text``.

    All rows and other columns are preserved. Null text is scored as an empty string, long texts are not truncated,
    and identical texts get the same score. Empty input returns an empty DataFrame.
    """
    stats_df = with_text_statistics(
        documents.select(struct("*").alias("row")), col("row.text")
    )
    passthrough_columns = [
        col("row")[name].alias(name) for name in documents.drop(score_column).columns
    ]
    # explode is an optimizer barrier: it stops a downstream score filter from recomputing the statistics for each rule.
    barrier_df = stats_df.select(
        "row", explode(array("statistics")).alias("statistics")
    )
    return barrier_df.select(
        *passthrough_columns, model.probability(col("statistics")).alias(score_column)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` hashes into the holdout set, the third of ids excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def score_quality(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Fit the quality classifier on the two-thirds training split and score all documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_rule_ensemble(
        documents, labels.filter(~is_held_out()), max_rows=max_rows
    )
    return with_quality_score(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
