"""Pipeline from raw documents to packed training sequences: quality filtering, deduplication, redaction and packing.

Each stage takes the session, the previous stage's output, and the input table directory. Its result is written to
shared storage as Parquet and read back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from tickertone.cluster import resolve_output_dir
from tickertone.llm import jaccard, packing, pii, quality


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored at least 0.5 by a rule ensemble fitted on ``labels``, or all if there are no labels.

    Texts are scored in full, with null treated as empty. Duplicate rows are kept or dropped together. Other columns
    may be null and pass through regardless of name. Empty input produces empty output.
    """
    corpus_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit_rule_ensemble(
        corpus_df, labels_df.filter(~quality.is_held_out())
    )
    scored_df = quality.with_quality_score(
        docs.select("text", struct("*").alias("document")), model
    )
    return scored_df.filter(col("score") >= 0.5).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingles, Jaccard similarity >= 0.75), keeping the smallest id in each group.

    Texts are compared in full; null or blank texts belong to no group and are kept. Rows with a null id are dropped,
    and among rows sharing an id, only the one whose text sorts first can be kept. Other columns pass through
    regardless of name or value. Empty input produces empty output.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in each document with placeholders, updating ``n_chars`` where the text changes.

    Texts are scanned in full; null and empty texts are unchanged. Duplicate rows are kept, and other columns pass
    through regardless of name or value. Empty input produces empty output.
    """
    spans_df = docs.select(
        struct("*").alias("document"), pii.find_spans(col("text")).alias("spans")
    )
    redacted_df = spans_df.withColumn(
        "text", pii.redact(col("document.text"), col("spans"))
    )
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("document.n_chars"))
    updated_cols = {"text": col("text"), "n_chars": n_chars}
    return redacted_df.select(
        *[
            updated_cols.get(name, col("document")[name]).alias(name)
            for name in docs.columns
        ]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum, and its position in a 2048-token sequence.

    A null or empty text yields one piece holding only the end-of-text token; long texts are split into as many pieces
    as needed. Rows with null or duplicate ids are each packed separately. Other columns are dropped. Empty input
    produces empty output.
    """
    pieces_df = packing.split_into_pieces(docs).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    packed_df = packing.pack_pieces(pieces_df, docs.count())
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each to a new subdirectory named after it, and return the last output."""
    base_dir = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{base_dir}/{name}")
    return docs
