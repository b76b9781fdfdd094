"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence is a bin with three capacities: tokens, documents, and attention cost, which under per-document masking is
the sum of the squared lengths of its pieces. Pieces are hash-partitioned by their keys, which also mixes sources,
and each task packs pools of bounded size. A pool is a random sample of the corpus, so it contains short pieces
to fill the gaps left by long ones, and the padding does not depend on the corpus size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickertone.llm.tokenization import (
    WORD_VOCABULARY,
    LibraryEncoder,
    BroadcastVocabulary,
    to_binary_array,
    iter_chunks,
)

PIECES_PER_POOL = 30_000
DOCUMENTS_PER_TASK = 12_000

# Each dimension is weighted by its load relative to the highest load, raised to this power so the bottleneck dominates.
_SCARCITY_POWER = 8


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. A single 2048-token piece already has an attention cost of 2048 squared."""

    tokens: int = 2048
    documents: int = 512
    attention: int = 2048**2

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every capacity must be at least 1.")

    @property
    def longest_piece(self) -> int:
        """The length of the longest piece that fits an empty sequence."""
        return min(self.tokens, math.isqrt(self.attention))


def best_fit_decreasing(
    lengths: np.ndarray, capacity: SequenceCapacity, heuristic: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin index and its offset within that bin.

    Pieces are assigned longest first to the best bin that satisfies all three capacities, or to a new bin if none
    does. With capacities normalised to 1, the best bin minimises either the weighted ``norm`` of its residual capacity
    after placement, or the weighted ``dot`` product of that residual and the piece's demand.
    """
    limits = np.array(astuple(capacity))
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    load = demands.sum(axis=0) / limits
    weights = (load / load.max()) ** _SCARCITY_POWER / limits.astype(float) ** 2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_bins = 0
    for piece_idx in np.argsort(-lengths, kind="stable"):
        demand, target_bin = demands[piece_idx], num_bins
        candidates = np.flatnonzero(remaining[0, :num_bins] >= demand[0])
        if len(candidates):
            residuals = remaining.take(candidates, axis=1) - demand[:, None].astype(
                float
            )
            scores = (
                weights @ residuals**2
                if heuristic == "norm"
                else (weights * demand) @ residuals
            )
            scores[(residuals[1] < 0) | (residuals[2] < 0)] = np.inf
            if scores[best_idx := scores.argmin()] < np.inf:
                target_bin = candidates[best_idx]
        bins[piece_idx], offsets[piece_idx] = (
            target_bin,
            capacity.tokens - remaining[0, target_bin],
        )
        remaining[:, target_bin] -= demand
        num_bins = max(num_bins, target_bin + 1)
    return bins, offsets


def split_into_pieces(
    documents: DataFrame,
    max_length: int = 2048,
    vocabulary: str = WORD_VOCABULARY,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id``, and split it into pieces of ``max_length`` tokens plus a remainder.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``token_ids``. A
    null or empty text produces one piece containing only the EOS token. Rows with null or duplicate ids are processed
    like any other document. Other columns are dropped.
    """
    broadcast_vocab = BroadcastVocabulary(
        documents.sparkSession, vocabulary, LibraryEncoder
    )
    texts = documents.select(id_column, col(text_column).cast("string").alias("text"))
    schema = StructType(
        [
            texts.schema[0],
            *StructType.fromDDL("piece int, start long, length long, token_ids binary"),
        ]
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_vocab.memo()
        for chunk in iter_chunks(batches, "text"):
            token_ids, offsets = encoder.encode(chunk["text"], eos_token_id)
            piece_counts = -(-np.diff(offsets) // max_length)
            doc_idx = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx))
                - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
            )
            boundaries = np.append(
                offsets[doc_idx] + piece_idx * max_length, len(token_ids)
            )
            columns = [
                piece_idx.astype(np.int32),
                piece_idx * max_length,
                np.diff(boundaries),
                to_binary_array(token_ids, boundaries),
            ]
            yield pa.record_batch([chunk[0].take(doc_idx), *columns], schema.names)

    return texts.mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    document_count: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    heuristic: str = "norm",
    keys: Sequence[str] = ("doc_id", "piece"),
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack rows by ``length`` and add their ``sequence_id`` and ``offset``, replacing any columns with those names.

    ``document_count`` only sets the number of tasks. Other columns are passed through, and duplicate rows are packed
    separately. Ties are broken by the hash of ``keys``, so the layout does not depend on the input partitioning.
    A null length counts as 0, and a length that fits no sequence raises an error. Empty input produces empty output.
    """
    if heuristic not in ("norm", "dot"):
        raise ValueError(f"The rule is 'norm' or 'dot', not {heuristic!r}.")
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )

    def iter_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pool = []
        for batch in batches:
            pool.append(batch)
            if sum(map(len, pool)) >= pool_pieces:
                yield pa.Table.from_batches(pool)
                pool = []
        if pool:
            yield pa.Table.from_batches(pool)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for pool in iter_pools(batches):
            lengths = pool["length"].fill_null(0).to_numpy().astype(np.int64)
            if lengths.min() < 0 or lengths.max() > capacity.longest_piece:
                raise ValueError(
                    f"Lengths must lie between 0 and {capacity.longest_piece}; cut longer pieces first."
                )
            bins, offsets = best_fit_decreasing(lengths, capacity, heuristic)
            packed = pool.append_column(
                "sequence_id", [next_sequence_id + bins]
            ).append_column("offset", [offsets])
            yield from packed.to_batches(max_chunksize=1000)
            next_sequence_id += bins.max() + 1

    shuffle_key = xxhash64(*keys, "length")
    return (
        pieces.repartition(
            max(1, math.ceil(document_count / DOCUMENTS_PER_TASK)), shuffle_key
        )
        .sortWithinPartitions(shuffle_key)
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    packed_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Build one training row per sequence: ``token_ids``, plus the ``doc_ids`` and ``lengths`` of its pieces.

    Pieces are ordered by offset, and null or duplicate ids are preserved in ``doc_ids``. If any piece has null
    ``token_ids``, so does its sequence. Other columns are ignored, and empty input produces empty output.
    """
    piece = struct("offset", "length", col(id_column).alias("doc_id"), "token_ids")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: SequenceCapacity = SequenceCapacity(),
    vocabulary: str = WORD_VOCABULARY,
) -> DataFrame:
    """Return the packing plan for all documents: each piece's sequence, offset and a checksum of its token ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = split_into_pieces(documents, capacity.longest_piece, vocabulary).select(
        "doc_id", "piece", "start", "length", crc32("token_ids").alias("ids_crc32")
    )
    return pack_pieces(pieces, documents.count(), capacity)
