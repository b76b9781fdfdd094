"""Tests for tokenization, sequence packing and token storage, using the tokenizers library and exact round trips."""

import hashlib
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tickertone.llm import packing, token_files, tokenization
from tickertone.llm.packing import SequenceCapacity
from tickertone.llm.tokenization import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    BytePairCodec,
    LibraryEncoder,
    CachedWordEncoder,
)

ENCODERS = [
    (BytePairCodec, BYTE_VOCABULARY),
    (LibraryEncoder, BYTE_VOCABULARY),
    (LibraryEncoder, WORD_VOCABULARY),
]
FRAGMENTS = [
    " ",
    " ",
    "\n",
    ".",
    ",",
    "'s",
    "'",
    "the",
    "aa",
    "A",
    "é",
    "7",
    "\t",
    " ",
    " ",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=60).map(
    "".join
)
COLLIDING_SCHEMA = "doc_id long, text string, token_ids string, piece string, length string, file string, order string"


@cache
def library(vocabulary):
    return Tokenizer.from_str(tokenization.read_vocabulary(vocabulary))


@cache
def encoder(kind, vocabulary):
    return kind(tokenization.read_vocabulary(vocabulary))


def encode_with_library(text, vocabulary=BYTE_VOCABULARY):
    return library(vocabulary).encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("kind, vocabulary", ENCODERS)
@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(kind, vocabulary, texts):
    ids, offsets = CachedWordEncoder(encoder(kind, vocabulary)).encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_with_library(text, vocabulary) for text in texts
    ]


def test_cache_reset_does_not_change_token_ids(monkeypatch, given_documents):
    monkeypatch.setattr(tokenization, "MEMO_BYTES", 20_000)
    cached_encoder = CachedWordEncoder(encoder(*ENCODERS[0]))
    for _, text in given_documents[:30]:
        assert cached_encoder.encode(pa.array([text]))[
            0
        ].tolist() == encode_with_library(text)


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=20))
def test_decoding_arbitrary_ids_matches_library(ids):
    decoded = encoder(*ENCODERS[0]).decode(
        np.array(ids, np.uint32), np.array([0, len(ids)])
    )
    assert decoded.to_pylist() == [
        library(BYTE_VOCABULARY).decode(ids, skip_special_tokens=False)
    ]


def test_codec_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(tokenization.read_vocabulary(WORD_VOCABULARY))


def test_round_trip_digests(spark, corpus_folder, mixed_documents):
    rows = [*mixed_documents, mixed_documents[0], (None, "no id")]
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(ids_to_bytes(ids)).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in rows
        for ids in [encode_with_library(text)]
    ]
    assert Counter(
        map(tuple, tokenization.bpe_round_trip(spark, corpus_folder(rows)).collect())
    ) == Counter(expected)


def test_stored_ids_decode_to_original_text(spark):
    documents = spark.createDataFrame(
        [(1, "héllo 🙂 wörld", *"xxxxx"), (2, None, *"xxxxx")], COLLIDING_SCHEMA
    )
    encoded_df = tokenization.encode_texts(documents).union(
        spark.createDataFrame([(3, None)], "a long, b binary")
    )
    assert dict(tokenization.decode_ids(encoded_df).collect()) == {
        1: "héllo 🙂 wörld",
        2: "",
        3: "",
    }


@pytest.mark.parametrize("rule", ["norm", "dot"])
@settings(deadline=None)
@given(lengths=st.lists(st.integers(0, 70), min_size=1, max_size=80))
def test_no_bin_exceeds_any_capacity(rule, lengths):
    lengths = np.array(lengths)
    capacity = SequenceCapacity(tokens=100, documents=4, attention=5000)
    bins, offsets = packing.best_fit_decreasing(lengths, capacity, rule)
    for bin_id in range(bins.max() + 1):
        bin_pieces = sorted(zip(offsets[bins == bin_id], lengths[bins == bin_id]))
        sizes = [length for _, length in bin_pieces]
        assert (
            0 < len(sizes) <= 4
            and sum(sizes) <= 100
            and sum(size**2 for size in sizes) <= 5000
        )
        assert [offset for offset, _ in bin_pieces] == [0, *accumulate(sizes)][:-1]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_uses_best_fit_not_first_fit(rule):
    bins, offsets = packing.best_fit_decreasing(
        np.array([70, 50, 45, 5]), SequenceCapacity(100, 50, 10**6), rule
    )
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 50, 95])


def test_most_constrained_capacity_determines_bin():
    lengths = np.array([60, 35, 35, 10])
    assert packing.best_fit_decreasing(lengths, SequenceCapacity(90, 50, 10**6))[
        0
    ].tolist() == [0, 1, 1, 1]
    assert packing.best_fit_decreasing(lengths, SequenceCapacity(900, 50, 3800))[
        0
    ].tolist() == [0, 1, 1, 0]


def test_packs_each_piece_once_with_near_optimal_sequence_count(
    spark, corpus_folder, mixed_documents
):
    rows = [*mixed_documents, mixed_documents[0], (None, "no id")]
    plan = packing.pack_documents(spark, corpus_folder(rows)).collect()
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(piece := ids[start : start + 2048]),
            zlib.crc32(ids_to_bytes(piece)),
        )
        for doc_id, text in rows
        for ids in [[*encode_with_library(text, WORD_VOCABULARY), 0]]
        for start in range(0, len(ids), 2048)
    ]
    assert Counter(row[:5] for row in plan) == Counter(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(plan, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 2048 + 1


def test_assembled_sequences_preserve_all_documents(spark):
    texts = {doc_id: " ".join(["word", "more"] * doc_id) for doc_id in range(12)}
    documents = spark.createDataFrame(
        [(doc_id, text, *"xxxxx") for doc_id, text in texts.items()], COLLIDING_SCHEMA
    )
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(documents.coalesce(2), 32),
        12,
        SequenceCapacity(32, 3, 32**2),
    )
    actual = {}
    for row in packing.assemble_sequences(packed_df).collect():
        pieces = np.split(
            np.frombuffer(row.token_ids, "<u4"), np.cumsum(row.lengths)[:-1]
        )
        actual |= {doc_id: piece.tolist() for doc_id, piece in zip(row.doc_ids, pieces)}
    assert actual == {
        doc_id: [*encode_with_library(text, WORD_VOCABULARY), 0]
        for doc_id, text in texts.items()
    }


def test_sequence_ids_are_unique_across_pools_and_tasks_and_independent_of_partitioning(
    spark,
):
    pieces = spark.createDataFrame(
        pa.table({"doc_id": range(45_000), "length": np.arange(45_000) * 37 % 64 + 1})
    )

    def collect_packing_plan(df):
        packed_df = packing.pack_pieces(
            df, 20_000, SequenceCapacity(64), keys=["doc_id"], pool_pieces=5_000
        )
        return packed_df.toPandas().sort_values("doc_id", ignore_index=True)

    plan = collect_packing_plan(pieces)
    assert plan.groupby("sequence_id")["length"].sum().max() == 64
    assert plan["sequence_id"].nunique() < 1.02 * plan["length"].sum() / 64
    assert plan.equals(collect_packing_plan(pieces.repartition(5)))


def test_oversized_piece_raises(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 2049)], "doc_id long, piece int, length long"
    )
    with pytest.raises(PythonException, match="cut longer pieces"):
        packing.pack_pieces(pieces, 1).collect()


def test_control_byte_encodes_lengths_of_four_values():
    control, data = token_files.encode_varbytes(np.array([1, 256, 65_536, 2**24, 7]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0]


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)))
def test_varbyte_round_trip(values):
    encoded = token_files.encode_varbytes(np.array(values, np.uint32))
    assert token_files.decode_varbytes(*encoded, len(values)).tolist() == values


def test_token_files_read_back_in_doc_id_order(spark, corpus_folder, mixed_documents):
    expected, start = [], 0
    for doc_id, text in [
        (None, "no id"),
        *sorted([*mixed_documents, mixed_documents[0]], key=lambda row: row[0]),
    ]:
        ids = [*encode_with_library(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
    folder = corpus_folder([*mixed_documents, mixed_documents[0], (None, "no id")])
    assert (
        list(
            map(
                tuple,
                token_files.export_token_files(spark, folder)
                .orderBy("start")
                .collect(),
            )
        )
        == expected
    )


def test_store_ranks_by_frequency_reads_by_range_and_ignores_orphan_files(
    spark, tmp_path, given_documents
):
    rows = [(min(doc_id, 40), text, *"xxxxx") for doc_id, text in given_documents[:80]]
    documents = spark.createDataFrame(rows, COLLIDING_SCHEMA).coalesce(2)
    path = str(tmp_path / "store")
    token_files.write_token_files(documents, path, files=6, block_tokens=3_000)
    counts = Counter(
        token for row in rows for token in [*encode_with_library(row[1]), 2]
    )
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").take(len(counts))
    assert [(row.token_id, row["count"]) for row in ranks] == sorted(
        counts.items(), key=lambda x: (-x[1], x[0])
    )
    sizes = [file.stat().st_size for file in (tmp_path / "store/data").iterdir()]
    assert len(sizes) == 6 and sum(sizes) < 1.7 * counts.total()

    (tmp_path / "store/data/part-000000-999.tok").write_bytes(
        b"left by a lost executor"
    )
    stored_rows = token_files.read_token_files(spark, path, between=(10, 12)).collect()
    assert {row.doc_id: row.token_ids for row in stored_rows} == {
        doc_id: ids_to_bytes([*encode_with_library(text), 2])
        for doc_id, text, *_ in rows
        if 10 <= doc_id <= 12
    }
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(documents.limit(1), path)


def test_file_count_scales_with_corpus_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_FILE", 10)
    documents = spark.createDataFrame(
        pa.table({"doc_id": range(120), "text": ["a few words"] * 120})
    )
    token_files.write_token_files(documents.coalesce(1), str(tmp_path / "store"))
    assert len(list((tmp_path / "store/data").iterdir())) == 12


@pytest.mark.parametrize(
    "job",
    [
        tokenization.bpe_round_trip,
        packing.pack_documents,
        token_files.export_token_files,
    ],
)
def test_empty_input_returns_no_rows(spark, corpus_folder, job):
    assert job(spark, corpus_folder()).collect() == []


@given(
    st.lists(st.integers(0, 20), min_size=1, max_size=40),
    st.sampled_from(["norm", "dot"]),
)
@settings(deadline=None)
def test_bin_assignment_matches_brute_force_search(lengths, rule):
    limits = (32, 4, 500)
    demands = [(length, 1, length**2) for length in lengths]
    bins, offsets = packing.best_fit_decreasing(
        np.array(lengths), SequenceCapacity(*limits), rule
    )
    load_ratios = [sum(demand) / limit for demand, limit in zip(zip(*demands), limits)]
    weights = [
        (ratio / max(load_ratios)) ** 8 / limit**2
        for ratio, limit in zip(load_ratios, limits)
    ]
    free_capacity = {}
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        demand, assigned_bin = demands[piece], bins[piece]
        residuals = {
            bin_id: [
                available - required for available, required in zip(capacity, demand)
            ]
            for bin_id, capacity in free_capacity.items()
        }
        costs = {
            bin_id: sum(
                w * r * (r if rule == "norm" else required)
                for w, r, required in zip(weights, residual, demand)
            )
            for bin_id, residual in residuals.items()
            if min(residual) >= 0
        }
        assert (
            costs[assigned_bin] == pytest.approx(min(costs.values()))
            if costs
            else assigned_bin == len(free_capacity)
        )
        assert offsets[piece] == limits[0] - free_capacity.get(assigned_bin, limits)[0]
        free_capacity[assigned_bin] = [
            available - required
            for available, required in zip(
                free_capacity.get(assigned_bin, limits), demand
            )
        ]
