"""Training, validating and applying the sentiment scorers."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat_ws, count, lit

from tickertone.cluster import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    rebalance_scan,
)
from tickertone.functions.sentiment import LABELS
from tickertone.models.text.bayes import (
    GRIDS,
    VARIANT_SCHEMA,
    sum_terms,
    tune_variants,
    tune_weightings,
)
from tickertone.models.text.multinomial import MultinomialModel
from tickertone.models.text.sentiment import (
    SentimentScorer,
    fit_sentiment,
    split_documents,
    store_sentiment_model,
)
from tickertone.models.text.term_model import WEIGHTINGS
from tickertone.models.validation import cross_validate
from tickertone.operators.comparison import compute_scorer_agreement
from tickertone.operators.lexicon import with_content_tokens, with_lexicon_scores
from tickertone.operators.metrics import classifier_summary
from tickertone.operators.ranking import with_duplicate_index
from tickertone.operators.sampling import count_labels, with_stratified_split
from tickertone.operators.tfidf import CLEAN_TEXT_RULES
from tickertone.plans.inputs import read_messages, read_posts
from tickertone.plans.text import combine_corpora
from tickertone.plans.text_models import train_text_model_suite
from tickertone.sources import corpus, folders
from tickertone.sources.sinks import write_csv, write_json
from tickertone.sources.tables import (
    CORPUS_FILES_SCHEMA,
    LABELLED_CORPUS_SCHEMA,
    LEXICON_SCHEMA,
    create_literal_table,
)

SCORED_POST_SCHEMA = """
    post_id bigint, symbol string, text string, created_at string, sentiment string, prob_neg double,
    prob_neu double, prob_pos double"""
BEST_SCORES_SCHEMA = """
    family string, model string, post_id bigint, symbol string, collected_at timestamp, text string, created_at string,
    sentiment string, prob_neg double, prob_neu double, prob_pos double"""


def _read_posts_to_score(
    spark: SparkSession, data_dir: str, history_dir: str | None, corpus_fallback: bool
) -> DataFrame:
    """Read the posts, using corpus texts as sample input if there are none and ``corpus_fallback`` is set."""
    posts = read_posts(spark, data_dir, history_dir).select(
        "post_id", "symbol", "text", "created_at"
    )
    if corpus_fallback and posts.isEmpty():
        messages = spark.read.schema(LABELLED_CORPUS_SCHEMA).parquet(
            f"{data_dir}/labelled_corpus.parquet"
        )
        posts = messages.select("row_id", lit("SAMPLE"), "text", "posted").toDF(
            *posts.columns
        )
    return rebalance_scan(posts)


def score_posts_lexicon(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    corpus_fallback: bool = False,
    history_dir: str | None = None,
) -> DataFrame:
    """Score every post with the lexicon, accounting for negations and intensifiers.

    Writes the scored posts as CSV to ``scored_posts`` and the row count per label to ``distribution``.
    """
    folder = resolve_output_dir(spark, output_dir, "lexicon-scores")
    posts = _read_posts_to_score(spark, data_dir, history_dir, corpus_fallback)
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(f"{data_dir}/lexicon.parquet")
    scored_posts = write_csv(
        with_lexicon_scores(posts, lexicon), f"{folder}/scored_posts"
    )
    # Avoid counting with observe(): afterwards, Spark 4.1 cannot serialize the session's fitted linear models to tasks.
    scores = materialize(scored_posts.drop("text", "created_at"))
    write_json(count_labels(scores, label="sentiment"), f"{folder}/distribution")
    return scores


def _train_and_evaluate(
    documents: DataFrame, folder: str, weighting: str, *passthrough_cols: str
) -> tuple[MultinomialModel, DataFrame]:
    """Fit on the training split, save the model and its ``metrics``, and return the model and test predictions."""
    spark = documents.sparkSession
    model = fit_sentiment(documents.filter(col("split") == "train"), weighting)

    def evaluate() -> DataFrame:
        scored = model.with_verdict(documents.filter(col("split") == "test"))
        predictions = materialize(
            scored.select(*passthrough_cols, "label", "prediction", "probability")
        )
        metrics = classifier_summary(
            predictions.withColumnsRenamed({"label": "y_true", "prediction": "y_pred"}),
            [],
        )
        write_json(metrics.withColumnRenamed("f1", "f1_weighted"), f"{folder}/metrics")
        return predictions

    metadata = {
        "labels": model.n_labels,
        "documents": model.n_documents,
        "terms": len(model.vocabulary),
    }
    save_model = partial(
        SentimentScorer("multinomial", model).save,
        spark,
        folder,
        weighting=weighting,
        **metadata,
    )
    predictions, _ = run_concurrently(spark, [evaluate, save_model])
    return model, predictions


def train_bayes_sentiment(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Train multinomial naive Bayes on TF-IDF unigrams and bigrams, and return one row per label and term.

    Trains on 80% of the corpus, or of ``messages`` (``row_id``, ``label``, ``text``) if given. The model is saved to
    ``model_dir``, with accuracy, F1 and per-class metrics for the held-out 20% written as JSON under ``metrics``.
    """
    folder = resolve_output_dir(spark, model_dir, "sentiment-model")
    documents = split_documents(
        read_messages(spark, data_dir) if messages is None else messages
    )
    model, _ = _train_and_evaluate(documents, folder, "tfidf")
    return model.log_probabilities()


def train_bayes_counts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Train multinomial naive Bayes on raw unigram and bigram counts, and return one row per label and term.

    ``log_prob`` is the log of a term's smoothed relative frequency within a label, and every occurrence of a term
    counts. The input, train/test split and outputs in ``model_dir`` are the same as in ``train_bayes_sentiment``.
    """
    folder = resolve_output_dir(spark, model_dir, "sentiment-model")
    documents = split_documents(
        read_messages(spark, data_dir) if messages is None else messages
    )
    model, _ = _train_and_evaluate(documents, folder, "counts")
    return model.log_probabilities().drop("idf")


def train_bayes_from_files(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    csv_dir: str | None = None,
    weighting: str = "tfidf",
) -> DataFrame:
    """Train the sentiment model directly from labelled CSV files and return its test set predictions.

    Files of any size are read from ``csv_dir`` if given, or from the ``corpus_files`` table. Labels are used verbatim
    as classes, with no limit on their number, and 80% of each class is used for training. The model and its
    ``metrics`` are saved to ``model_dir`` for the scoring jobs. The result is empty if there is no training data.
    ``weighting`` selects the term weighting: 'tfidf' or 'counts'.
    """
    if csv_dir is None:
        files = spark.read.schema(CORPUS_FILES_SCHEMA).parquet(
            f"{data_dir}/corpus_files.parquet"
        )
        messages = corpus.parse_message_files(files)
    else:
        messages = corpus.read_message_files(spark, csv_dir)
    documents = split_documents(
        materialize(messages), concat_ws(":", "file_path", "record_no")
    )
    folder = resolve_output_dir(spark, model_dir, "sentiment-model")
    _, predictions = _train_and_evaluate(
        documents, folder, weighting, "file_path", "record_no"
    )
    return predictions.filter(col("prediction").isNotNull())


def score_posts_bayes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    corpus_fallback: bool = False,
    history_dir: str | None = None,
) -> DataFrame:
    """Classify every post with any text model saved in ``model_dir``; if omitted, train naive Bayes first.

    Writes the posts with their predicted label and class probabilities as CSV to ``scored_posts``.
    """
    folder = resolve_output_dir(spark, output_dir, "bayes-scores")
    model_dir = model_dir or store_sentiment_model(
        read_messages(spark, data_dir), f"{folder}/model"
    )
    posts = _read_posts_to_score(spark, data_dir, history_dir, corpus_fallback)
    scored_posts = SentimentScorer.load(spark, model_dir).score(posts)
    return write_csv(scored_posts, f"{folder}/scored_posts").drop("text", "created_at")


def score_posts_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dirs: dict[str, str] | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Classify every post with the best model of each family, applying the same preprocessing as in training.

    ``model_dirs`` maps arbitrary ``family`` names to saved text model directories. If omitted, 'suite' is the best
    model from ``train_text_model_suite`` and 'bayes' the best from ``train_bayes_variants``, both trained first.
    Families with no training data are skipped. Writes the posts and predicted labels as CSV to ``scored_posts``.
    """
    folder = resolve_output_dir(spark, output_dir, "best-model-scores")
    if model_dirs is None:
        trainers = {"suite": train_text_model_suite, "bayes": train_bayes_variants}
        training_jobs = [
            partial(train, spark, data_dir, f"{folder}/{family}")
            for family, train in trainers.items()
        ]
        accuracies = {
            row.variant: row.accuracy or 0
            for row in run_concurrently(spark, training_jobs)[1].collect()
        }
        best_variant = max(
            (name for name in GRIDS if name in accuracies),
            key=accuracies.get,
            default="none",
        )
        best_model_dirs = {
            "suite": f"{folder}/suite/best_model",
            "bayes": f"{folder}/bayes/models/{best_variant}",
        }
        model_dirs = {
            family: path
            for family, path in best_model_dirs.items()
            if folders.exists(spark, path)
        }

    posts = read_posts(spark, data_dir, history_dir).select(
        "post_id", "symbol", "collected_at", "text", "created_at"
    )
    scored_posts = create_literal_table(spark, BEST_SCORES_SCHEMA)
    for family, model_dir in model_dirs.items():
        scorer = SentimentScorer.load(spark, model_dir)
        model_cols = {"family": lit(family), "model": lit(scorer.name)}
        scored_posts = scored_posts.unionByName(
            scorer.score(rebalance_scan(posts)).withColumns(model_cols)
        )
    return write_csv(scored_posts, f"{folder}/scored_posts").drop("text", "created_at")


def cross_validate_bayes(
    spark: SparkSession, data_dir: str, weighting: str = "tfidf"
) -> DataFrame:
    """Return the accuracy on each of five stratified folds, refitting the model and vocabulary for every fold."""

    def fit_and_predict(train_df: DataFrame, validation_df: DataFrame) -> DataFrame:
        return fit_sentiment(train_df, weighting).with_verdict(validation_df)

    return cross_validate(
        split_documents(read_messages(spark, data_dir)), fit_and_predict
    )


def compare_sentiment_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lexicon scorer with the naive Bayes model on the test set, per label and overall."""
    documents = split_documents(read_messages(spark, data_dir))
    model = fit_sentiment(documents.filter(col("split") == "train"))
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(f"{data_dir}/lexicon.parquet")
    scored = with_lexicon_scores(documents.filter(col("split") == "test"), lexicon)
    predictions = model.with_verdict(scored).withColumnsRenamed(
        {"sentiment": "lexicon", "prediction": "bayes"}
    )
    return compute_scorer_agreement(predictions, LABELS, "lexicon", "bayes")


def score_bernoulli_gaussian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with Bernoulli and Gaussian naive Bayes using default hyperparameters."""
    split_df = with_stratified_split(read_messages(spark, data_dir))
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(f"{data_dir}/lexicon.parquet")
    documents = materialize(with_content_tokens(split_df, lexicon).drop("text"))
    term_stats = sum_terms(documents.filter(col("split") == "train"), CLEAN_TEXT_RULES)
    predictions = [
        documents.filter(col("split") == "test").select(
            lit(variant).alias("variant"),
            "row_id",
            "label",
            model.classify(spark, "tokens")["likeliest"].alias("prediction"),
        )
        for variant, model in (
            ("bernoulli", term_stats.bernoulli()),
            ("gaussian", term_stats.gaussian()),
        )
    ]
    return reduce(DataFrame.unionByName, predictions)


def _prepare_combined_corpus(
    spark: SparkSession, data_dir: str, lexicon: DataFrame
) -> DataFrame:
    """Return the ``label``, cleaned ``tokens`` and ``fold`` (null for test rows) of the combined corpora."""
    texts = materialize(with_duplicate_index(combine_corpora(spark, data_dir)))
    split_df = with_stratified_split(
        texts, row_id=concat_ws(":", "source", "source_id", "copy", "clean_text")
    )
    return materialize(
        with_content_tokens(split_df, lexicon, "clean_text").select(
            "label", "fold", "tokens"
        )
    )


def train_bayes_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and compare multinomial, Bernoulli and Gaussian naive Bayes on all labelled text.

    Writes each variant's best model to ``models``, its metrics to ``results``, and the mean accuracy to ``overall``.
    """
    folder = resolve_output_dir(spark, output_dir, "bayes-variants")
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(f"{data_dir}/lexicon.parquet")
    tuned = tune_variants(
        _prepare_combined_corpus(spark, data_dir, lexicon), CLEAN_TEXT_RULES
    )
    scorers = [
        SentimentScorer(variant.result["variant"], variant.model, "financial", lexicon)
        for variant in tuned
        if variant.model
    ]
    results = create_literal_table(
        spark, VARIANT_SCHEMA, [variant.result for variant in tuned]
    )
    overall = results.agg(
        count("*").alias("variants"),
        count("error").alias("failed"),
        avg("accuracy").alias("mean_accuracy"),
    )
    run_concurrently(
        spark,
        [
            partial(write_json, results, f"{folder}/results"),
            partial(write_json, overall, f"{folder}/overall"),
            *[
                partial(scorer.save, spark, f"{folder}/models/{scorer.name}")
                for scorer in scorers
            ],
        ],
    )
    return results.filter(col("error").isNull()).drop("error")


def compare_term_weightings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Tune the three naive Bayes variants on both TF-IDF weights and raw counts, and save the best of the six.

    Uses the same data, folds and parameter grids as ``train_bayes_variants``. ``is_best`` marks the highest
    ``cv_mean``, preferring TF-IDF on ties, so the test set does not affect model selection. Writes that model to
    ``best_model`` and all tuning results to ``results``. The result is empty if there is no training data.
    """
    folder = resolve_output_dir(spark, model_dir, "term-weightings")
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(f"{data_dir}/lexicon.parquet")
    searches = tune_weightings(
        _prepare_combined_corpus(spark, data_dir, lexicon), CLEAN_TEXT_RULES, WEIGHTINGS
    )
    tuned = [
        (variant.result | {"weighting": name}, variant.model)
        for name, variants in searches.items()
        for variant in variants
    ]
    fitted = [(record, model) for record, model in tuned if model]
    best, model = max(
        fitted, key=lambda candidate: candidate[0]["cv_mean"], default=(None, None)
    )
    if model:
        scorer = SentimentScorer(best["variant"], model, "financial", lexicon)
        scorer.save(
            spark,
            f"{folder}/best_model",
            weighting=best["weighting"],
            cv_mean=best["cv_mean"],
        )
    records = [record | {"is_best": record is best} for record, _ in tuned]
    results = create_literal_table(
        spark, f"weighting string, {VARIANT_SCHEMA}, is_best boolean", records
    )
    write_json(results, f"{folder}/results")
    return results.filter(col("error").isNull()).drop("error")
