"""Token alignment between two tokenizers over the same texts, for distillation or tokenizer transplantation.

Tokenizer A is a byte-level BPE and tokenizer B is a SentencePiece model. A *link* is a pair of tokens, one from each,
that end at the same byte offset. Links split the text into *groups* of tokens that decode to the same bytes in both.

Each task does its work in Arrow: token id lists are flattened alongside their parent indices, a segmented cumulative
sum gives each token's end offset, and an Acero hash join on document and end offset finds the links.
``Table.group_by`` counts the linked ids per task, and Spark merges the partial counts. Texts and token sequences are
never shuffled.
"""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from tickertone.cluster import materialize, share
from tickertone.llm.tokenization import (
    BYTE_VOCABULARY,
    LibraryEncoder,
    CachedWordEncoder,
    iter_chunks,
    split_words,
    read_vocabulary,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Tokens per slice, sized so that the join's hash table fits in the CPU cache.
SLICE_TOKENS = 100_000

_PAIR_KEYS = ["a_id", "b_id"]
_LINKS_SCHEMA = "struct<a_id: array<int>, b_id: array<int>, count: array<int>>"
_LINK_STAT_COLUMNS = ("n_links", "n_best", "count_sum")
_ID_LIST_TYPE = pa.large_list(pa.uint32())
_WORDS_PER_CALL = 10_000


def build_token_bytes(vocabulary: dict[str, int]) -> pa.Array:
    """Return the bytes of each token id. The vocabulary encodes non-printable bytes as characters from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte_decoder = dict(enumerate(sorted(set(range(256)) - printable), 0x100))
    token_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in vocabulary.items()
    }
    return pa.array(
        [token_bytes.get(token_id) for token_id in range(max(token_bytes) + 1)],
        pa.large_binary(),
    )


class SentencePieceEncoder:
    """Word encoder for SentencePiece models whose pieces never span words. ``spelling`` maps token ids to bytes."""

    # Each word is prefixed with a newline, which absorbs the dummy space that the model prepends to every input.
    _LEAD = "\n"
    _PROBE = "It's a test,\n\nwith  2024 words... And more.\n"

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._lead_ids = len(self._model.encode(self._LEAD))
        pieces = [
            self._model.id_to_piece(token_id).replace("▁", " ")
            for token_id in range(len(self._model))
        ]
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self.spelling = pa.array(token_bytes, pa.large_binary())
        probe_ids, _ = CachedWordEncoder(self).encode(pa.array([f" {self._PROBE}"]))
        if len(split_words(pa.array(pieces))[0]) != len(
            pieces
        ) or probe_ids.tolist() != self._model.encode(self._PROBE):
            raise ValueError(
                "This model's ids depend on neighbouring words, so it cannot encode word by word."
            )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token ids."""
        prefixed = pc.binary_replace_slice(words, 0, 0, self._LEAD)
        batches = [
            pa.array(
                self._model.encode(
                    prefixed[start : start + _WORDS_PER_CALL].to_pylist(), num_threads=1
                ),
                _ID_LIST_TYPE,
            )
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        return pc.list_slice(pa.concat_arrays(batches), self._lead_ids)


class _WorkerTokenizer:
    """One of the two tokenizers, local to a Python worker."""

    def __init__(
        self,
        name: str,
        encoder: LibraryEncoder | SentencePieceEncoder,
        token_bytes: pa.Array,
    ):
        self.name = name
        self._memo = CachedWordEncoder(encoder)
        self._spelling = token_bytes
        self._widths = pc.binary_length(token_bytes)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        ids, offsets = self._memo.encode(texts)
        return pa.LargeListArray.from_arrays(offsets, ids.view(np.int32))

    def spells(self, ids: pa.Array, texts: pa.Array) -> pa.Array:
        """Check whether each list of token ids decodes to the exact bytes of its text."""
        decoded = pa.LargeListArray.from_arrays(
            _list_offsets(ids), self._spelling.take(pc.list_flatten(ids))
        )
        return pc.equal(
            pc.binary_join(decoded, pa.scalar(b"", pa.large_binary())),
            texts.cast(pa.large_binary()),
        )

    def token_ends(self, ids: pa.Array) -> pa.Table:
        """Return one row per token with its join ``key`` (document index and end byte offset), position and id."""
        tokens = pc.list_flatten(ids)
        doc_indices = pc.list_parent_indices(ids)
        cumulative_bytes = pc.cumulative_sum(self._widths.take(tokens))
        doc_offsets = pa.concat_arrays([pa.array([0]), cumulative_bytes]).take(
            _list_offsets(ids)
        )
        end_offsets = pc.subtract(cumulative_bytes, doc_offsets.take(doc_indices))
        join_key = pc.bit_wise_or(pc.shift_left(doc_indices, 32), end_offsets)
        return pa.table(
            {
                "key": join_key,
                f"{self.name}_place": pa.arange(1, len(tokens) + 1),
                f"{self.name}_id": tokens,
            }
        )


def _list_offsets(lists: pa.Array) -> pa.Array:
    """Return a list array's offsets rebased to zero, so that they index its flattened values even after slicing."""
    return pc.subtract(lists.offsets, lists.offsets[0])


class TokenizerPair:
    """Two tokenizers, broadcast to the executors once. Each Python worker caches its encoders across tasks.

    ``vocabulary`` and ``piece_model`` each take a path or a file name under ``TOKENIZER_DIR``. Both tokenizers treat
    special token strings in the input as plain text.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: str = BYTE_VOCABULARY,
        piece_model: str = SENTENCEPIECE_MODEL,
    ):
        definition = json.dumps(
            json.loads(read_vocabulary(vocabulary)) | {"added_tokens": []}
        )
        model = (
            Path(piece_model)
            if os.path.dirname(piece_model)
            else Path(os.environ["TOKENIZER_DIR"], piece_model)
        )
        self._state = spark.sparkContext.broadcast(
            {"definition": definition, "model": model.read_bytes()}
        )

    def _sides(self) -> tuple[_WorkerTokenizer, _WorkerTokenizer]:
        state = self._state.value
        if "sides" not in state:
            token_bytes = build_token_bytes(
                json.loads(state["definition"])["model"]["vocab"]
            )
            bpe = LibraryEncoder(state["definition"])
            spm = SentencePieceEncoder(state["model"])
            state["sides"] = _WorkerTokenizer("a", bpe, token_bytes), _WorkerTokenizer(
                "b", spm, spm.spelling
            )
        return state["sides"]

    def align(self, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array, pa.Table]]:
        """Yield A's token id lists, B's token id lists and their link table for each successive slice of ``texts``."""
        a, b = self._sides()
        texts = texts.fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        all_a_ids = a.encode(prefixed)
        all_b_ids = b.encode(prefixed)
        slice_starts = np.flatnonzero(
            np.diff(all_a_ids.offsets.to_numpy()[:-1] // SLICE_TOKENS, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(texts)]):
            a_ids, b_ids, expected = (
                all_a_ids[start:end],
                all_b_ids[start:end],
                prefixed[start:end],
            )
            is_lossless = pc.and_(a.spells(a_ids, expected), b.spells(b_ids, expected))
            if is_lossless.false_count:
                a_ids, b_ids = (
                    pc.if_else(is_lossless, ids, pa.scalar([], ids.type))
                    for ids in (a_ids, b_ids)
                )
            links = a.token_ends(a_ids).join(
                b.token_ends(b_ids), "key", join_type="inner", use_threads=False
            )
            yield a_ids, b_ids, links


def _serialize_groups(a_ids: pa.Array, b_ids: pa.Array, links: pa.Table) -> pa.Array:
    """Return a list of alignment groups per document, each serialized as ``a1,a2|b1``."""
    a_offsets, b_offsets = (
        np.append(0, np.sort(links[name].to_numpy())) for name in ("a_place", "b_place")
    )
    serialized_ids = [
        pc.binary_join(
            pa.LargeListArray.from_arrays(
                offsets, pc.list_flatten(ids).cast(pa.string())
            ),
            ",",
        )
        for ids, offsets in ((a_ids, a_offsets), (b_ids, b_offsets))
    ]
    doc_offsets = np.searchsorted(a_offsets, _list_offsets(a_ids))
    return pa.LargeListArray.from_arrays(
        doc_offsets, pc.binary_join_element_wise(*serialized_ids, "|")
    )


def _links_by_document(links: pa.Table, n_documents: int) -> pa.Array:
    """Return each document's distinct linked id pairs and their counts as three parallel lists."""
    pairs = links.select(_PAIR_KEYS).append_column(
        "document", pc.shift_right(links["key"], 32)
    )
    counts = (
        pairs.group_by(pairs.column_names, use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by("document")
    )
    offsets = np.searchsorted(counts["document"], np.arange(n_documents + 1))
    columns = [
        counts[name].combine_chunks().cast(pa.int32())
        for name in (*_PAIR_KEYS, "count_all")
    ]
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, col) for col in columns],
        [*_PAIR_KEYS, "count"],
    )


def align_texts(
    documents_df: DataFrame,
    tokenizers: TokenizerPair,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Align each row's text, returning its id, token counts ``n_a`` and ``n_b``, ``n_groups``, ``groups`` and ``links``.

    Both tokenizers encode the text with one leading space and no truncation. ``groups`` lists the decimal token ids in
    order, e.g. ``a1,a2|b1;a3|b2,b3``. ``links`` holds three parallel arrays with the ``a_id``, ``b_id`` and ``count``
    of each distinct pair.

    A text produces no tokens if it is null, empty or fails to round-trip through either tokenizer (as with U+2581 in
    B). Its counts are then 0 and its groups and links are empty. Null ids and duplicate rows are preserved, other
    columns are dropped, and empty input returns an empty DataFrame.
    """
    texts_df = documents_df.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    dtypes = {
        "id": texts_df.dtypes[0][1],
        "n_a": "long",
        "n_b": "long",
        "n_groups": "long",
    }
    dtypes |= {"groups": "string", "links": _LINKS_SCHEMA}

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            doc_ids = chunk["id"]
            for a_ids, b_ids, links in tokenizers.align(chunk["text"]):
                groups, n_documents = _serialize_groups(a_ids, b_ids, links), len(a_ids)
                count_columns = [
                    pc.list_value_length(lists) for lists in (a_ids, b_ids, groups)
                ]
                alignment_columns = [
                    pc.binary_join(groups, ";"),
                    _links_by_document(links, n_documents),
                ]
                yield pa.record_batch(
                    [doc_ids[:n_documents], *count_columns, *alignment_columns],
                    list(dtypes),
                )
                doc_ids = doc_ids[n_documents:]

    schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    return texts_df.mapInArrow(align_partition, schema).withColumnRenamed(
        "id", id_column
    )


def _flatten_links(links: pa.StructArray) -> pa.Table:
    """Flatten a ``links`` column into a table that includes each link's ``document`` index."""
    columns = {
        name: pc.list_flatten(pc.struct_field(links, name))
        for name in (*_PAIR_KEYS, "count")
    }
    return pa.table(
        columns | {"document": pc.list_parent_indices(pc.struct_field(links, "count"))}
    )


def _sum_by_keys(table: pa.Table, keys: list[str]) -> pa.Table:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    value_columns = [name for name in table.column_names if name not in keys]
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_columns]
    )
    return sums.rename_columns({f"{name}_sum": name for name in value_columns})


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the link ``count`` per ``a_id`` and ``b_id`` in the output of ``align_texts``, including duplicates.

    ``is_best`` flags the highest count for each ``b_id``, including ties, which identifies the A token to replace it.
    In every link one token is a suffix of the other, so the vocabularies bound the row count regardless of corpus size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            partial_counts.append(
                _sum_by_keys(
                    _flatten_links(batch["links"]).drop_columns("document"), _PAIR_KEYS
                )
            )
            partial_counts = [
                _sum_by_keys(pa.concat_tables(partial_counts), _PAIR_KEYS)
            ]
        for counts in partial_counts:
            yield from counts.to_batches()

    return (
        aligned_df.select("links")
        .mapInArrow(count_partition, "a_id int, b_id int, count long")
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )


def with_link_stats(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add or replace ``n_links``, ``n_best`` (links flagged as best) and ``count_sum`` (corpus counts over all links).

    ``counts_df`` is the output of ``count_links`` for this or another corpus, so it is small enough to broadcast. Pairs
    missing from it are not best and have a count of 0. All rows and other columns are preserved, and rows without
    links get zeros.
    """
    lookup_df = counts_df.select(
        *_PAIR_KEYS, F.col("count").alias("total"), F.col("is_best").cast("long")
    )
    load_counts = share(aligned_df.sparkSession, lookup_df.toArrow().combine_chunks())

    @arrow_udf(f"struct<{', '.join(f'{name}: long' for name in _LINK_STAT_COLUMNS)}>")
    def compute_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        corpus_counts = load_counts()
        for links in batches:
            joined = _flatten_links(links).join(
                corpus_counts, _PAIR_KEYS, join_type="left outer", use_threads=False
            )
            terms = [
                joined["count"],
                *(
                    pc.multiply(joined[name], joined["count"])
                    for name in ("is_best", "total")
                ),
            ]
            sums = _sum_by_keys(
                pa.table(
                    [joined["document"], *terms], ["document", *_LINK_STAT_COLUMNS]
                ),
                ["document"],
            )
            ordered_sums = sums.take(
                pc.index_in(pa.arange(0, len(links)), sums["document"])
            )
            columns = [
                ordered_sums[name].fill_null(0).combine_chunks()
                for name in _LINK_STAT_COLUMNS
            ]
            yield pa.StructArray.from_arrays(columns, _LINK_STAT_COLUMNS)

    stats_df = aligned_df.select(
        struct("*").alias("row"), compute_stats("links").alias("figures")
    )
    return stats_df.select(
        *[
            F.col("row")[name].alias(name)
            for name in aligned_df.drop(*_LINK_STAT_COLUMNS).columns
        ],
        "figures.*",
    )


def parse_alignment_groups(groups: Column | str) -> Column:
    """Parse the ``groups`` column from ``align_texts`` into an array of structs with ``a_ids`` and ``b_ids``."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            split(substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return struct(a_ids.alias("a_ids"), b_ids.alias("b_ids"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def align_tokenizers(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = BYTE_VOCABULARY,
    piece_model: str = SENTENCEPIECE_MODEL,
) -> DataFrame:
    """Align both tokenizers on each document and return its token counts, link statistics and a digest of its groups."""
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    digest = when(F.col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned_df = align_texts(
        documents_df, TokenizerPair(spark, vocabulary, piece_model)
    )
    # The links are read twice, and checkpointing them is cheaper than re-encoding the texts.
    checkpointed_df = materialize(
        aligned_df.withColumn("groups_sha256", digest).drop("groups")
    )
    return with_link_stats(checkpointed_df, count_links(checkpointed_df)).select(
        "doc_id", "n_a", "n_b", "n_groups", *_LINK_STAT_COLUMNS, "groups_sha256"
    )
