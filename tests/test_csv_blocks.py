"""Tests comparing CSV reads in blocks and splits with a sequential parse by Python's csv module. All text is synthetic."""

import gzip
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests import parsers
from tests.test_scale import get_executed_plan, settings
from tickertone.sources import corpus, csv_blocks


def generate_malformed_csv(rng: random.Random) -> str:
    """Generate text with random quotes, commas and line endings, so quotes may be misplaced or unclosed."""
    return "".join(
        rng.choices(
            ['"', '"', ",", "\n", "\n", "\r\n", "\r", "a", "é\\"], k=rng.randrange(120)
        )
    )


def generate_mixed_quoting_messages(count: int) -> list[tuple[str, str]]:
    """Generate (text, CSV field) pairs. Fields are plain, unquoted with a literal quote, or quoted and multiline."""
    rng, messages = random.Random(0), []
    for i in range(count):
        lines = [
            f'{i} says "olé"',
            "",
            '"4","1","d","q","u","a record within a text"',
            " end,\r",
        ]
        text = "\n".join(rng.choices(lines, k=rng.choice([2, 3, 40])))
        unquoted = rng.choice([f"plain {i}", f'a 5" disk {i}'])
        messages.append(
            rng.choice(
                [(unquoted, unquoted), (text, '"' + text.replace('"', '""') + '"')]
            )
        )
    return messages


@pytest.mark.parametrize("block_bytes, max_broadcast_blocks", [(0, 10**6), (9, 0)])
def test_block_parsing_matches_sequential_parsing_for_malformed_csv(
    spark, block_bytes, max_broadcast_blocks
):
    rng = random.Random(block_bytes)
    files = {f"file {i}": generate_malformed_csv(rng) for i in range(300)}
    files_df = spark.createDataFrame(
        [(name, text.encode()) for name, text in files.items()],
        ["file_path", "content"],
    )
    blocks_df = csv_blocks.split_into_blocks(files_df, block_bytes).withColumn(
        "text", col("data").cast("string")
    )
    actual = csv_blocks.split_into_records(blocks_df, max_broadcast_blocks).collect()
    expected = [
        (name, *record)
        for name in files
        for record in enumerate(parsers.parse_csv_records(files[name]), 1)
    ]
    assert sorted(
        (name, record_no, *parsers.parse_csv_records(record))
        for name, record_no, record in actual
    ) == sorted(expected)


def test_disk_reads_are_split_across_tasks_and_match_archive_parsing(spark, tmp_path):
    messages = generate_mixed_quoting_messages(600)
    numeric_label_csv = "".join(
        f'"4","{i}","d","q","u",{csv_field}\n'
        for i, (_, csv_field) in enumerate(messages)
    )
    string_label_csv = "﻿text,label\r\n" + "\r\n".join(
        f"{csv_field},positive" for _, csv_field in messages
    )
    contents = {
        "corpus_a+b 50%.csv": numeric_label_csv.encode("latin-1"),
        "inner/train_é.csv": string_label_csv.encode(),
        "train_0.csv": b"",
    }
    (tmp_path / "inner").mkdir()
    disk_files = contents | {
        "train_1.csv.gz": gzip.compress(string_label_csv.encode()),
        "notes.csv": b"a,b\nc,d",
    }
    for name, content in disk_files.items():
        (tmp_path / name).write_bytes(content)

    def build_expected_rows(*paths):
        return [
            (path, record_no, text, "positive", 1)
            for path in paths
            for record_no, (text, _) in enumerate(messages, 1)
        ]

    with settings(
        spark,
        files_maxPartitionBytes=20_000,
        files_openCostInBytes=0,
        autoBroadcastJoinThreshold=-1,
    ):
        messages_df = corpus.read_message_files(spark, tmp_path, block_bytes=700)
        assert get_executed_plan(messages_df).count("Exchange hashpartitioning") == 1
        rows = sorted(messages_df.withColumn("task", spark_partition_id()).collect())
    file_uris = [
        f"file:{tmp_path}/{name}" for name in (*list(contents)[:2], "train_1.csv.gz")
    ]
    assert [row[:-1] for row in rows] == build_expected_rows(*file_uris)
    assert (
        len({row.task for row in rows if row.file_path == file_uris[0]})
        >= len(numeric_label_csv) // 20_000
        > 3
    )

    archive_df = spark.createDataFrame(
        [*contents.items(), ("train_2.csv", None)], "file_path string, content binary"
    )
    assert sorted(
        corpus.parse_message_files(archive_df, block_bytes=700).collect()
    ) == build_expected_rows(*list(contents)[:2])


def test_folder_without_corpus_files_returns_no_rows(spark, tmp_path):
    assert corpus.read_message_files(spark, tmp_path).collect() == []
