"""Readers for labelled training text in the two supported CSV formats."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    struct,
    when,
)

from tickertone.functions.arrays import evaluate_once
from tickertone.functions.csv import parse_csv_fields, split_csv_file
from tickertone.functions.sentiment import binary_label, target_to_label
from tickertone.sources.csv_blocks import (
    BLOCK_BYTES,
    split_into_blocks,
    split_into_records,
    read_blocks,
)
from tickertone.sources.landing import file_name


@dataclass(frozen=True)
class CorpusFormat:
    """A corpus file's name prefix and CSV format. Fields include ``text`` and either ``label`` or a ``target`` code."""

    prefix: str
    fields: tuple[str, ...]
    encoding: str
    header: bool


TARGET_CODE_FORMAT = CorpusFormat(
    "corpus_",
    ("target", "id", "date", "query", "user", "text"),
    "ISO-8859-1",
    header=False,
)
TEXT_LABEL_FORMAT = CorpusFormat("train_", ("text", "label"), "UTF-8", header=True)
CORPUS_FORMATS = (TARGET_CODE_FORMAT, TEXT_LABEL_FORMAT)


def parse_message_files(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Parse labelled messages from a table of files (``file_path``, binary ``content``), numbered within each file.

    Files up to ``block_bytes`` are parsed in the task that reads them. Larger files are split into blocks for parallelism.
    """
    files = files.filter(_value_by_format(CORPUS_FORMATS, lambda fmt: lit(True)))
    is_large = length("content") > block_bytes
    records = (
        files.filter(~is_large)
        .select(
            "file_path",
            posexplode(
                split_csv_file(_decode_content("content", CORPUS_FORMATS))
            ).alias("position", "record"),
        )
        .select("file_path", (col("position") + 1).alias("record_no"), "record")
    )
    if not files.filter(is_large).isEmpty():
        blocks = split_into_blocks(files.filter(is_large), block_bytes)
        records = records.unionByName(
            split_into_records(
                blocks.withColumn("text", _decode_content("data", CORPUS_FORMATS))
            )
        )
    return _parse_messages(records, CORPUS_FORMATS)


def read_message_files(
    spark: SparkSession,
    path: str,
    corpus_format: CorpusFormat | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read labelled messages from the CSV files at or under ``path``, numbered within each file.

    If given, ``corpus_format`` applies to all files; otherwise the format is inferred from each file name and
    unrecognised files are skipped. Large files are read in parallel, even if they contain multiline fields.
    """
    formats = (
        CORPUS_FORMATS if corpus_format is None else [replace(corpus_format, prefix="")]
    )
    glob_pattern = "{" + ",".join(f"{fmt.prefix}*" for fmt in formats) + "}"
    blocks = read_blocks(spark, path, glob_pattern, block_bytes)
    return _parse_messages(
        split_into_records(blocks.withColumn("text", _decode_content("data", formats))),
        formats,
    )


def _value_by_format(
    formats: Sequence[CorpusFormat], build_expr: Callable[[CorpusFormat], Column]
) -> Column:
    """Return the ``build_expr`` value for the format matching each row's file name, or null if none matches."""
    return coalesce(
        *[when(file_name().startswith(fmt.prefix), build_expr(fmt)) for fmt in formats]
    )


def _decode_content(content_col: str, formats: Sequence[CorpusFormat]) -> Column:
    def decode(fmt: CorpusFormat) -> Column:
        if fmt.encoding == "UTF-8":
            return make_valid_utf8(col(content_col).cast("string"))
        return F.decode(content_col, fmt.encoding)

    return _value_by_format(formats, decode)


def _parse_messages(records: DataFrame, formats: Sequence[CorpusFormat]) -> DataFrame:
    """Parse CSV records, dropping headers and rows with the wrong field count or a missing text or label."""

    def build_message_struct(fmt: CorpusFormat) -> Column:
        fields = {name: get("fields", index) for index, name in enumerate(fmt.fields)}
        label = (
            target_to_label(fields["target"]) if "target" in fields else fields["label"]
        )
        record_no = (col("record_no") - int(fmt.header)).cast("int")
        message = struct(
            record_no.alias("record_no"),
            fields["text"].alias("text"),
            label.alias("label"),
        )
        return when(size("fields") == len(fields), message)

    return (
        records.withColumn("fields", evaluate_once(parse_csv_fields("record")))
        .select(
            "file_path", inline(array(_value_by_format(formats, build_message_struct)))
        )
        .filter((col("record_no") > 0) & (col("text") != "") & (col("label") != ""))
        .withColumn("binary_label", binary_label(col("label")))
    )
