"""Shared document fixtures for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Synthetic test data, intentionally malformed.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces \n then  wide  ones　\n\u0085 end  ",
    "it's we'll 'S I'd.,x,.y\r\nz\tq\x00 \x1c r",
    "<|endoftext|>",
    "before <|endoftext|> after<|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "İstanbul İ ǅ ΣΟΦΟΣ. é क़ क़a straße é, ß.",
    "日本語のテキスト、句読点。" * 20,
    "🙂 👩‍👩‍👧 ﻿ \U00011de0 ՘a",
    "ab" * 40_000,
    "0123456789" * 50 + " " * 300 + "!" * 300,
    "many short words, " * 20_000,
]


@pytest.fixture(scope="session")
def given_documents(market_dir):
    """The sample corpus as (doc_id, text) pairs."""
    table = pq.read_table(f"{market_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def mixed_documents(given_documents):
    """Sample and edge-case texts with sparse, unordered ids."""
    texts = [text for _, text in given_documents[:150]] + EDGE_CASE_TEXTS
    return [
        ((i * 7919) % 1009 - 300 + (i % 5 == 0) * 2**60, text)
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="session")
def corpus_folder(tmp_path_factory):
    """Factory that writes rows as Parquet tables in a new directory. Missing columns are null."""

    def write_corpus(documents=(), embeddings=(), labels=()):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        schemas = {
            "documents": DOCUMENTS_SCHEMA,
            "embeddings": EMBEDDINGS_SCHEMA,
            "labels": LABELS_SCHEMA,
        }
        for (name, schema), rows in zip(
            schemas.items(), (documents, embeddings, labels)
        ):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            pq.write_table(table, corpus_dir / f"{name}.parquet")
        return str(corpus_dir)

    return write_corpus
