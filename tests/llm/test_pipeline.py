"""End-to-end tests for the corpus pipeline."""

from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.conftest import EDGE_CASE_TEXTS
from tests.llm.test_jaccard import expected_groups
from tests.llm.test_pii import reference_report
from tests.llm.test_tokens import ids_to_bytes, encode_with_library
from tickertone.llm.tokenization import WORD_VOCABULARY


def test_each_stage_processes_previous_stage_output(spark, market_dir, tmp_path):
    pieces = (
        corpus_pipeline.run(spark, market_dir, str(tmp_path)).orderBy("piece").collect()
    )
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{market_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    filtered, deduplicated, redacted = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )

    labels = pq.read_table(f"{market_dir}/labels.parquet").to_pylist()
    assert sum(
        (label["doc_id"] in filtered) == label["quality"] for label in labels
    ) > 0.97 * len(labels)
    groups = expected_groups([(doc_id, row.text) for doc_id, row in filtered.items()])
    assert (
        deduplicated
        == {component: filtered[component] for _, _, component in groups}
        != filtered
    )
    assert redacted.keys() == deduplicated.keys() and redacted != deduplicated
    for doc_id, row in redacted.items():
        assert not any(reference_report(row.text)[:4]) and row.n_chars == len(row.text)
        assert row == deduplicated[doc_id] or "<" in row.text

    ids = defaultdict(bytes)
    for piece in pieces:
        ids[piece.doc_id] += piece.token_ids
    assert ids == {
        doc_id: ids_to_bytes([*encode_with_library(row.text, WORD_VOCABULARY), 0])
        for doc_id, row in redacted.items()
    }


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, corpus_folder):
    # The email address is synthetic.
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, "write to a@example.org"),
        (100, "write to a@example.org"),
        (None, "no id"),
    ]
    folder = corpus_folder(rows)
    colliding_columns = dict.fromkeys(
        ["score", "row", "document", "spans", "statistics", "component_id", "length"],
        lit("x"),
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        colliding_columns
    )
    results = [stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, deduplicated, redacted, pieces = (result.collect() for result in results)
    assert (len(filtered), len(deduplicated)) == (len(rows), len(rows) - 2)
    assert [row.text for row in redacted] == [
        *EDGE_CASE_TEXTS,
        "write to <EMAIL>",
        "write to <EMAIL>",
        "no id",
    ]
    assert sum(piece.piece == 0 for piece in pieces) == len(rows)


def test_empty_input_returns_no_rows(spark, corpus_folder):
    assert corpus_pipeline.run(spark, corpus_folder()).collect() == []
