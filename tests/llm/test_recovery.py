"""Tests that results are unchanged after task failures and the loss of an executor's shuffle files and cached blocks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tickertone.llm import embeddings, jaccard, packing, sharding, token_files


def simulate_executor_loss(spark):
    """Drop the executor's shuffle outputs and cached blocks. In local mode, the only executor has the ID "driver"."""
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)


@pytest.fixture(scope="module")
def documents(spark, corpus_folder):
    """Return 20 groups of 10 near-duplicate documents."""
    texts = [
        " ".join(f"w{n % 20}x{position}" for position in range(40 + n // 20))
        for n in range(200)
    ]
    folder = corpus_folder(
        [(n, text, "en", f"s{n % 3}", len(text)) for n, text in enumerate(texts)]
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.fixture
def losses_after_every_checkpoint(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)


def test_text_deduplication_recovers_from_executor_loss(
    documents, losses_after_every_checkpoint
):
    groups = (
        jaccard.find_near_duplicate_groups(documents)
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(groups) == [(n, n % 20) for n in range(200)]


def test_vector_deduplication_recovers_from_executor_loss(
    spark, losses_after_every_checkpoint
):
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.normal(size=(20, 64)), (5, 1)) + rng.normal(
        scale=0.01, size=(100, 64)
    )
    vectors_df = spark.createDataFrame(
        pa.table(
            {"vec_id": range(100), "embedding": vectors.tolist(), "label": [1] * 100}
        )
    )
    assert sorted(embeddings.find_near_duplicate_vectors(vectors_df).collect()) == [
        (n, 4, n % 20, n < 20) for n in range(100)
    ]


@pytest.mark.parametrize("layout", ["sequences", "shards"])
def test_row_assignment_is_deterministic_across_task_retries(spark, documents, layout):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("The executor is gone.")
            yield batch

    if layout == "sequences":
        pieces = documents.withColumnRenamed("n_chars", "length")
        assigned_df = packing.pack_pieces(
            pieces, 3 * packing.DOCUMENTS_PER_TASK, keys=["doc_id"]
        )
    else:
        assigned_df = sharding.assign_shards(documents, 4, ["source", "n_chars"])
    expected = sorted(assigned_df.collect())
    simulate_executor_loss(spark)
    assert (
        sorted(assigned_df.mapInArrow(fail_first_attempt, assigned_df.schema).collect())
        == expected
    )


def test_retry_after_partial_write_produces_same_token_store(
    spark, documents, tmp_path, monkeypatch
):
    encode_block = token_files._encode_block
    written_blocks = []

    def fail_on_second_block(*block):
        if written_blocks and TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone.")
        written_blocks.append(block)
        return encode_block(*block)

    token_files.write_token_files(
        documents, f"{tmp_path}/calm", files=2, block_tokens=2_000
    )
    monkeypatch.setattr(token_files, "_encode_block", fail_on_second_block)
    token_files.write_token_files(
        documents, f"{tmp_path}/disturbed", files=2, block_tokens=2_000
    )
    baseline_df, retried_df = (
        token_files.read_token_files(spark, f"{tmp_path}/{name}")
        for name in ("calm", "disturbed")
    )
    assert len(list((tmp_path / "disturbed/data").iterdir())) == 4
    assert sorted(retried_df.collect()) == sorted(baseline_df.collect())
