"""Tokenize and detokenize text with a byte-level BPE codec or a fast wrapper around the ``tokenizers`` library.

Both encoders work on words, split at boundaries that no token can span, and each distinct word is encoded once per
worker. No shuffle is needed. Token ids are passed between operators as one binary value per row, packed as
little-endian uint32, so Spark can move, hash and store them without per-element overhead.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer, pre_tokenizers

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

CHUNK_BYTES = 8 << 20
MEMO_BYTES = 80 << 20

# Byte-level BPE pre-tokenization regex. Merges never cross pre-token boundaries.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A space followed by letters. Most words match, and a match is already a single pre-token.
_PLAIN_WORD_PATTERN = r"^ \pL+$"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_ID_LIST_TYPE = pa.large_list(pa.uint32())
_NO_MERGE = np.iinfo(np.int64).max
_MERGE_BATCH_WIDTHS = (2, 4, 8, 16, 32, 64)
_MERGE_BATCH_SYMBOLS = 1 << 16
_WORDS_PER_CALL = 128


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``CHUNK_BYTES`` in ``column`` to bound task memory. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive offsets into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with the offsets that delimit each text's words.

    A word starts at a space or line feed that follows a visible character, or at a comma or period that follows
    a letter. The leading delimiter is kept, so concatenating the words reproduces the text.
    """
    data, offsets = flatten_bytes(texts)
    positions = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord(","))
        | (data == ord("."))
    )
    prev = data.take(positions - 1, mode="clip")
    prev2 = data.take(positions - 2, mode="clip")
    after_visible = (prev > ord(" ")) & (
        (prev < 0x80) | ~np.isin(prev2, _UNICODE_SPACE_BYTES, kind="sort")
    )
    after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = after_letter | (
        after_visible & (data[positions] <= ord(" "))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


class CachedWordEncoder:
    """Encodes texts by passing their distinct words to ``encoder`` and caching up to ``MEMO_BYTES`` of results."""

    def __init__(self, encoder: "BytePairCodec | LibraryEncoder"):
        self.encoder = encoder
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _ID_LIST_TYPE
        )

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Nulls count as empty; ``eos_id``, if set, ends each text."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        words, text_offsets = split_words(texts.fill_null(""))
        dict_encoded = words.dictionary_encode()
        # The cache is the larger side, so build the lookup on the distinct words and probe it with the cache.
        matches = (
            pc.index_in(self._words, value_set=dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(dict_encoded.dictionary), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(uncached_words := dict_encoded.dictionary.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
            self._ids = pa.concat_arrays(
                [self._ids, self.encoder.encode_words(uncached_words)]
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
        ids_by_word = self._ids.take(cache_idx).take(dict_encoded.indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[text_offsets]
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


class LibraryEncoder:
    """Encodes words with the ``tokenizers`` library. Requires a BPE vocabulary whose tokens never span words."""

    _PROBE = "It's a test,\n\nwith  2024 words... And more.\n"

    def __init__(self, definition: str):
        # A Spark task gets one core, and CachedWordEncoder makes the library's own cache redundant.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.model._resize_cache(0)
        self._suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._at_edge = np.zeros(self.size, bool)
        self._at_edge[list(vocabulary.values())] = [
            token.endswith(self._suffix) if self._suffix else token.startswith("Ġ")
            for token in vocabulary
        ]
        probe_ids, _ = CachedWordEncoder(self).encode(pa.array([self._PROBE]))
        if [probe_ids.tolist()] != self._one_by_one([self._PROBE]).to_pylist():
            raise ValueError(
                "This tokenizer's ids depend on neighbouring words, so it cannot encode word by word."
            )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids for each word."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        strings = words.to_numpy(zero_copy_only=False)
        encoded_batches = [
            encode(strings[indices[start : start + _WORDS_PER_CALL]].tolist())
            for indices, encode in (
                (plain_idx, self._as_one_text),
                (other_idx, self._one_by_one),
            )
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        return pa.concat_arrays(encoded_batches).take(
            np.argsort(np.concatenate([plain_idx, other_idx]), kind="stable")
        )

    def _one_by_one(self, words: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _as_one_text(self, words: list[str]) -> pa.Array:
        """Encode plain words as one string, which halves tokenizer time, then split the ids at word-boundary tokens."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        boundaries = np.flatnonzero(self._at_edge[ids])
        if len(boundaries) != len(words):
            return self._one_by_one(words)
        offsets = (
            np.append(0, boundaries + 1)
            if self._suffix
            else np.append(boundaries, len(ids))
        )
        return pa.LargeListArray.from_arrays(offsets, ids)


class BytePairCodec:
    """Byte-level BPE codec backed by a segment tree over the merge ranks of adjacent pairs.

    Leaf ``i`` holds ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node holds the
    minimum of its children, so the root identifies the leftmost lowest-rank merge. Each merge updates three leaves and
    their paths to the root, so an n-byte pre-token takes O(n log n) in the worst case.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        pretokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        options = [
            config["normalizer"],
            pretokenizer.get("add_prefix_space"),
            not pretokenizer.get("use_regex", True),
        ]
        options += map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        )
        options += [
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ]
        if pretokenizer.get("type") != "ByteLevel" or any(options):
            raise ValueError("Only plain byte-level BPE vocabularies are supported.")

        # The vocabulary maps printable bytes to themselves and all other bytes to code points starting at U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_map = {byte: byte for byte in printable} | dict(
            enumerate(sorted({*range(256)} - {*printable}), 0x100)
        )
        vocabulary = model["vocab"]
        self._byte_ids = np.array(
            [vocabulary[chr(code)] for code in sorted(byte_map, key=byte_map.get)]
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        id_to_bytes = {
            token_id: token.translate(byte_map).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._blank = max(id_to_bytes) + 1
        self._spelling = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._blank + 1)], pa.large_binary()
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        self._pairs = pd.Index(pairs, dtype="int64")
        self._rank_of = {pair: rank for rank, pair in enumerate(pairs)}
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )

        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        # Use the library's regex engine so that both encoders classify letters and digits the same way.
        self._splitter = pre_tokenizers.Split(Regex(PRETOKENIZER_PATTERN), "isolated")

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids for each word."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        pretokens = pa.array(
            map(self._pieces, words.take(other_idx).to_pylist()),
            pa.large_list(pa.large_string()),
        )
        ids_by_pretoken = self._encode_pieces(
            pa.concat_arrays([words.take(plain_idx), pretokens.values])
        )
        word_offsets = np.append(
            np.arange(len(plain_idx)), len(plain_idx) + pretokens.offsets.to_numpy()
        )
        ids_by_word = pa.LargeListArray.from_arrays(
            ids_by_pretoken.offsets.take(word_offsets), ids_by_pretoken.values
        )
        return ids_by_word.take(
            np.argsort(np.concatenate([plain_idx, other_idx]), kind="stable")
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, token_offsets = flatten_bytes(
            self._spelling.take(np.minimum(ids, self._blank))
        )
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(token_offsets[offsets])
        ]
        return pa.array(texts, pa.string())

    def _pieces(self, word: str) -> list[str]:
        pretokens = []
        for part in self._specials.split(word):
            pretokens += (
                [part]
                if part in self._special_ids
                else [p for p, _ in self._splitter.pre_tokenize_str(part)]
            )
        return pretokens

    def _encode_pieces(self, pretokens: pa.Array) -> pa.Array:
        """Encode short pre-tokens in padded batches bucketed by length, and long ones individually."""
        data, offsets = flatten_bytes(pretokens)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        is_special = pc.is_in(
            pretokens, pa.array(self._special_ids.keys(), pretokens.type)
        ).to_numpy(zero_copy_only=False)
        buckets = np.where(
            is_special,
            len(_MERGE_BATCH_WIDTHS),
            np.searchsorted(_MERGE_BATCH_WIDTHS, lengths),
        )
        encoded_batches = []
        for bucket, width in enumerate(_MERGE_BATCH_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            columns = np.arange(width)
            for start in range(0, len(indices), _MERGE_BATCH_SYMBOLS // width):
                batch = indices[start : start + _MERGE_BATCH_SYMBOLS // width, None]
                rows = symbols.take(offsets[batch] + columns, mode="clip")
                encoded_batches.append(
                    self._merge_side_by_side(
                        np.where(columns < lengths[batch], rows, self._blank)
                    )
                )
        unbatched_ids = [
            (
                [self._special_ids[pretokens[i].as_py()]]
                if is_special[i]
                else self._merge_alone(symbols[offsets[i] : offsets[i + 1]])
            )
            for i in np.flatnonzero(buckets == len(_MERGE_BATCH_WIDTHS))
        ]
        bucketed_ids = pa.concat_arrays(
            [*encoded_batches, pa.array(unbatched_ids, _ID_LIST_TYPE)]
        )
        return bucketed_ids.take(np.argsort(np.argsort(buckets, kind="stable")))

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray, width: int
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, _NO_MERGE, ranks * width + positions)

    def _build_trees(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return flat arrays of the rows padded to twice their width and their segment trees (root at index 1)."""
        level = width = rows.shape[1]
        symbols = np.hstack([rows, np.full_like(rows, self._blank)])
        trees = np.full_like(symbols, _NO_MERGE)
        trees[:, width:] = self._leaves(
            rows, symbols[:, 1 : width + 1], np.arange(width), width
        )
        while level > 1:
            children = trees[:, level : 2 * level]
            trees[:, level // 2 : level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            level //= 2
        return symbols.ravel(), trees.ravel()

    def _merge_side_by_side(self, rows: np.ndarray) -> pa.Array:
        """Apply BPE merges to a batch. Each vectorized iteration applies the next merge to every unfinished row."""
        num_rows, width = rows.shape
        symbols, trees = self._build_trees(rows)
        next_idx = np.arange(len(symbols)) + 1
        prev_idx = np.arange(len(symbols)) - 1
        row_starts = np.arange(num_rows) * 2 * width
        while len(row_starts := row_starts[trees[row_starts + 1] != _NO_MERGE]):
            rank, position = np.divmod(trees[row_starts + 1], width)
            left = row_starts + position
            right = next_idx[left]
            symbols[left], symbols[right] = self._merged[rank], self._blank
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for changed in (np.maximum(prev_idx[left], row_starts), left, right):
                min_key = self._leaves(
                    symbols[changed],
                    symbols[next_idx[changed]],
                    changed - row_starts,
                    width,
                )
                node = changed - row_starts + width
                for _ in range(width.bit_length()):
                    trees[row_starts + node] = min_key
                    min_key = np.minimum(min_key, trees[row_starts + (node ^ 1)])
                    node = node >> 1
        is_token = symbols.reshape(num_rows, -1) != self._blank
        offsets = np.append(0, np.cumsum(is_token.sum(axis=1)))
        return pa.LargeListArray.from_arrays(
            offsets, symbols[is_token.ravel()].astype(np.uint32)
        )

    def _merge_alone(self, pretoken: np.ndarray) -> list[int]:
        """Apply BPE merges to one pre-token using Python lists, which are much faster than NumPy for a single row."""
        width = 1 << len(pretoken).bit_length()
        row = np.pad(pretoken, (0, width - len(pretoken)), constant_values=self._blank)
        symbols, tree = (array.tolist() for array in self._build_trees(row[None]))
        next_idx = list(range(1, width + 1))
        prev_idx = list(range(-1, width))
        while tree[1] != _NO_MERGE:
            rank, left = divmod(tree[1], width)
            right = next_idx[left]
            symbols[left], symbols[right] = int(self._merged[rank]), self._blank
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for changed in (max(prev_idx[left], 0), left, right):
                rank = self._rank_of.get(
                    symbols[changed] << 32 | symbols[next_idx[changed]]
                )
                min_key = _NO_MERGE if rank is None else rank * width + changed
                node = changed + width
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    min_key = min(min_key, tree[node ^ 1])
                    node = node >> 1
        return [symbol for symbol in symbols if symbol != self._blank]


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file. A bare file name is resolved against the ``TOKENIZER_DIR`` environment variable."""
    file = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    return file.read_text(encoding="utf-8")


class BroadcastVocabulary:
    """Broadcasts a tokenizer file to the executors. Each Python worker reuses one cached encoder across its tasks."""

    def __init__(
        self, spark: SparkSession, path: str, kind: type[BytePairCodec | LibraryEncoder]
    ):
        self._kind = kind
        self._state = spark.sparkContext.broadcast(
            {"definition": read_vocabulary(path)}
        )

    def memo(self) -> CachedWordEncoder:
        """Return this worker's cached encoder, which is stored in its broadcast copy and so released with the job."""
        state = self._state.value
        if "memo" not in state:
            state["memo"] = CachedWordEncoder(self._kind(state["definition"]))
        return state["memo"]


def encode_texts(
    documents: DataFrame,
    vocabulary: str = BYTE_VOCABULARY,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each document and return its id and ``token_ids``. ``with_decoded`` adds the decoded text.

    Null text yields no token ids. Special tokens in the text are encoded as their ids. Null document ids and duplicate
    rows are preserved, other columns are dropped, and empty input returns an empty DataFrame.
    """
    broadcast_vocab = BroadcastVocabulary(
        documents.sparkSession, vocabulary, BytePairCodec
    )
    texts = documents.select(id_column, col(text_column).cast("string").alias("text"))
    schema = StructType([texts.schema[0]]).add("token_ids", "binary")
    if with_decoded:
        schema.add("decoded", "string")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_encoder = broadcast_vocab.memo()
        for chunk in iter_chunks(batches, "text"):
            ids, offsets = cached_encoder.encode(chunk["text"])
            decoded = (
                [cached_encoder.encoder.decode(ids, offsets)] if with_decoded else []
            )
            yield pa.record_batch(
                [chunk[0], to_binary_array(ids, offsets), *decoded], schema.names
            )

    return texts.mapInArrow(encode_partition, schema)


def decode_ids(
    encoded: DataFrame,
    vocabulary: str = BYTE_VOCABULARY,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids, including special tokens, and return its id and ``text``.

    Null or empty token ids decode to an empty string. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_vocab = BroadcastVocabulary(
        encoded.sparkSession, vocabulary, BytePairCodec
    )
    token_rows = encoded.select(
        id_column, coalesce(ids_column, lit(b"")).alias("token_ids")
    )
    schema = StructType([token_rows.schema[0]]).add("text", "string")

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = broadcast_vocab.memo().encoder
        for chunk in iter_chunks(batches, "token_ids"):
            data, offsets = flatten_bytes(chunk["token_ids"])
            yield pa.record_batch(
                [chunk[0], codec.decode(data.view("<u4"), offsets // 4)], schema.names
            )

    return token_rows.mapInArrow(decode_partition, schema)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str = BYTE_VOCABULARY
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 hashes of its ids and decoded text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_texts(documents, vocabulary, with_decoded=True).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
