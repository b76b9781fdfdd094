"""Compact binary storage for token ids, sorted by document id.

Each token id is replaced by its corpus-wide frequency rank, so the 256 most frequent tokens take one byte. Ranks are
encoded in one to four bytes, with their lengths stored separately in control bytes of four 2-bit fields (Stream VByte;
Lemire, Kurz and Rupp, 2018). A lookup table maps control bytes to data byte positions, so NumPy decoding is vectorized.

A token store is a directory with three parts:

``ranks``   Parquet: ``rank``, ``token_id`` and ``count``.
``data``    Block files. Each block is little-endian and contains the header (magic, document count, token count, global
            token offset), each document's id (int64), token count (uint32) and null-id flag (uint8), the control
            bytes, and the data bytes.
``blocks``  Parquet manifest: each block's location and document id range. It is written last and lists only files from
            successful task attempts, so orphan files from lost executors are never read.
"""

import math
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, percentile_approx

from tickertone.cluster import resolve_output_dir, get_shuffle_partitions
from tickertone.llm.tokenization import (
    BYTE_VOCABULARY,
    LibraryEncoder,
    BroadcastVocabulary,
    to_binary_array,
    iter_chunks,
)
from tickertone.sources import folders

MAGIC = b"TOK1"
HEADER = "<4sIQQ"
TOKENS_PER_BLOCK = 1 << 20
DOCUMENTS_PER_FILE = 200_000
BLOCKS_SCHEMA = "file string, position long, size long, first_id long, last_id long, start long, n_tokens long"

# For each control byte, a mask of the bytes that are stored out of the 16 in its four 32-bit values.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None, None] >> np.arange(0, 8, 2)[:, None] & 3)
).reshape(256, 16)


def encode_varbytes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit values as Stream VByte control and data bytes, zero-padding the last group of four."""
    padded = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4))
    length_codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    )
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode_varbytes(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values from the output of ``encode_varbytes``."""
    buffer = np.zeros(16 * len(control), np.uint8)
    buffer[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return buffer.view("<u4")[:count]


def _encode_block(
    doc_ids: list[int | None], lengths: np.ndarray, ranks: np.ndarray, start: int
) -> bytes:
    header = struct.pack(HEADER, MAGIC, len(doc_ids), len(ranks), start)
    doc_id_values = np.array([doc_id or 0 for doc_id in doc_ids], "<i8")
    is_null = np.array([doc_id is None for doc_id in doc_ids])
    return b"".join(
        [header, doc_id_values, lengths.astype("<u4"), is_null, *encode_varbytes(ranks)]
    )


def _decode_block(block: bytes, rank_to_id: np.ndarray) -> pa.RecordBatch:
    magic, n_docs, n_tokens, start = struct.unpack_from(HEADER, block)
    if magic != MAGIC:
        raise ValueError("This is not a block of token ids.")
    section_offsets = np.cumsum(
        [struct.calcsize(HEADER), 8 * n_docs, 4 * n_docs, n_docs, -(-n_tokens // 4)]
    )
    _, doc_id_bytes, lengths, is_null, control, data = np.split(
        np.frombuffer(block, np.uint8), section_offsets
    )
    offsets = np.append(0, np.cumsum(lengths.view("<u4"), dtype=np.int64))
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_id_bytes.view("<i8"), mask=is_null.view(bool)),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": to_binary_array(
                rank_to_id.take(decode_varbytes(control, data, n_tokens)), offsets
            ),
        }
    )


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: str = BYTE_VOCABULARY,
    eos_id: int = 2,
    files: int | None = None,
    block_tokens: int = TOKENS_PER_BLOCK,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append ``eos_id``, and write a new token store of up to ``files`` files at ``path``.

    ``files`` defaults to one per ``DOCUMENTS_PER_FILE`` documents, and at least one per shuffle partition.
    Texts are never truncated, and null or empty text is encoded as just the EOS token. Null document ids sort first.
    Rows with duplicate document ids are all kept and stored contiguously. Frequency ties are ranked by ascending token
    id. Other columns are ignored, and empty input produces a store with no blocks. Fails if the store already exists.
    """
    spark = documents.sparkSession
    files = files or max(
        get_shuffle_partitions(spark), math.ceil(documents.count() / DOCUMENTS_PER_FILE)
    )
    data_path = folders.qualify_path(spark, f"{path}/data")
    broadcast_vocab = BroadcastVocabulary(spark, vocabulary, LibraryEncoder)
    vocab_size = max(broadcast_vocab.memo().encoder.size, eos_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)
    texts_df = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        coalesce(col(id_column).cast("long"), lit(-(2**63))).alias("order"),
        col(text_column).cast("string").alias("text"),
    )
    # repartitionByRange would rerun tokenization to sample the data, so compute boundaries from the document ids alone.
    probs = [i / files for i in range(1, files + 1)]
    quantiles = (
        texts_df.agg(percentile_approx("order", probs, max(1000, 10 * files))).first()[
            0
        ]
        or []
    )
    boundaries = np.array(quantiles[:-1], np.int64)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = broadcast_vocab.memo()
        for chunk in iter_chunks(batches, "text"):
            ids, offsets = tokenizer.encode(chunk["text"], eos_id)
            # Distribute a hot document id that spans several boundaries across the files in that range.
            first, last = (
                np.searchsorted(boundaries, chunk["order"].to_numpy(), side)
                for side in ("left", "right")
            )
            file_idx = (
                first
                + np.add.reduceat(ids, offsets[:-1], dtype=np.int64)
                % (last - first + 1)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "file": file_idx,
                    "doc_id": chunk[0],
                    "ids": to_binary_array(ids.astype(id_type), offsets),
                }
            )

    # Use an RDD so the count and write passes share one shuffle, which Spark recomputes if its output is lost.
    sorted_rdd = (
        texts_df.mapInArrow(tokenize, "file int, doc_id long, ids binary")
        .repartitionById(files, "file")
        .sortWithinPartitions("doc_id", "ids")
        .rdd
    )

    def iter_blocks(rows: Iterable[Row]) -> Iterator[tuple[list[Row], np.ndarray]]:
        block, n_bytes = [], 0
        for row in rows:
            block.append(row)
            n_bytes += len(row.ids)
            if n_bytes >= block_tokens * id_type.itemsize:
                yield block, np.frombuffer(b"".join(row.ids for row in block), id_type)
                block, n_bytes = [], 0
        if block:
            yield block, np.frombuffer(b"".join(row.ids for row in block), id_type)

    def count_tokens(
        file_idx: int, rows: Iterable[Row]
    ) -> Iterator[tuple[np.ndarray, list[tuple[int, int]]]]:
        counts = sum(
            (np.bincount(ids, minlength=vocab_size) for _, ids in iter_blocks(rows)),
            np.zeros(vocab_size, np.int64),
        )
        yield counts, [(file_idx, int(counts.sum()))]

    def combine(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], left[1] + right[1]

    zero_value = np.zeros(vocab_size, np.int64), []
    counts, file_totals = sorted_rdd.mapPartitionsWithIndex(count_tokens).treeAggregate(
        zero_value, combine, combine
    )
    rank_to_id = np.argsort(-counts, kind="stable")
    ranks = pa.table(
        {
            "rank": np.arange(vocab_size),
            "token_id": rank_to_id,
            "count": counts[rank_to_id],
        }
    )
    spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{path}/ranks")
    id_to_rank = np.argsort(rank_to_id).astype(np.uint32)
    file_starts = np.cumsum([0, *(n_tokens for _, n_tokens in sorted(file_totals))])

    def write_partition(file_idx: int, rows: Iterable[Row]) -> Iterator[tuple]:
        start = int(file_starts[file_idx])
        if start == file_starts[file_idx + 1]:
            return
        fs, directory = folders.get_arrow_filesystem(data_path)
        fs.create_dir(directory)
        filename = f"part-{file_idx:06}-{TaskContext.get().taskAttemptId()}.tok"
        with fs.open_output_stream(f"{directory}/{filename}") as stream:
            for block, ids in iter_blocks(rows):
                lengths = np.array([len(row.ids) for row in block]) // id_type.itemsize
                encoded = _encode_block(
                    [row.doc_id for row in block], lengths, id_to_rank.take(ids), start
                )
                yield filename, stream.tell(), len(encoded), block[0].doc_id, block[
                    -1
                ].doc_id, start, len(ids)
                stream.write(encoded)
                start += len(ids)

    spark.createDataFrame(
        sorted_rdd.mapPartitionsWithIndex(write_partition), BLOCKS_SCHEMA
    ).write.parquet(f"{path}/blocks")


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``between`` filters to an inclusive ``doc_id`` range and skips reading blocks outside it.
    """
    data_path = folders.qualify_path(spark, f"{path}/data")
    ranks = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank")
    rank_to_id = ranks["token_id"].to_numpy().astype("<u4")
    blocks_df = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    if between:
        within_upper_bound = col("first_id").isNull() | (col("first_id") <= between[1])
        blocks_df = blocks_df.filter(
            within_upper_bound & (col("last_id") >= between[0])
        )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = folders.get_arrow_filesystem(data_path)
        for block in (block for batch in batches for block in batch.to_pylist()):
            with fs.open_input_file(f"{directory}/{block['file']}") as file:
                yield _decode_block(
                    file.read_at(block["size"], block["position"]), rank_to_id
                )

    tokens_df = blocks_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_blocks, "doc_id long, start long, n_tokens long, token_ids binary"
    )
    return tokens_df.filter(col("doc_id").between(*between)) if between else tokens_df


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str = BYTE_VOCABULARY,
) -> DataFrame:
    """Write the ``tokens`` store, read it back, and report each document's token offset, token count and checksum."""
    path = f"{resolve_output_dir(spark, output_dir, 'export_token_files')}/tokens"
    write_token_files(
        spark.read.parquet(f"{data_dir}/documents.parquet"), path, vocabulary
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
