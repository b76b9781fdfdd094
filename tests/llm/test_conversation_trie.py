"""Test the Euler-tour trie and list ranking against pure Python references. All conversations here are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, size, split

from tickertone.llm import conversation_trie as tries
from tickertone.llm.list_ranking import rank_lists

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def build_reference_trie(rows):
    """Build the expected trie rows by recursively traversing fully materialized prefixes."""
    conversations = defaultdict(tuple)
    ids_by_prefix = defaultdict(list)
    children = defaultdict(dict)
    normalized = [
        (c, turn is not None, turn or 0, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    ]
    for conv_id, _, _, *message in sorted(normalized):
        conversations[conv_id] += (tuple(message),)
    for conv_id, turns in conversations.items():
        ids_by_prefix[()].append(conv_id)
        for depth in range(1, len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
            children[turns[: depth - 1]][turns[:depth]] = None
    nodes = []

    def visit(prefix, parent_id):
        conv_ids = ids_by_prefix[prefix]
        child_stats = [visit(child, conv_ids[0]) for child in children[prefix]]
        n_leaves = sum(n_leaves for n_leaves, _ in child_stats) or 1
        savings = sum(savings for _, savings in child_stats) + (
            len(conv_ids) - 1
        ) * len(prefix[-1][1].encode() if prefix else b"")
        terminal_ids_hash = hashlib.sha256(
            ",".join(str(c) for c in conv_ids if conversations[c] == prefix).encode()
        )
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent_id,
                len(conv_ids),
                len(child_stats),
                n_leaves,
                savings,
                terminal_ids_hash.hexdigest(),
            )
        )
        return n_leaves, savings

    visit((), None)
    return sorted(nodes)


def assert_trie_matches(rows, trie_df):
    nodes = trie_df.collect()
    assert sorted(node[:-2] for node in nodes) == build_reference_trie(rows)
    node_by_position = {position: node for node in nodes for position in node[-2:]}
    stack = []
    for position in range(2 * len(nodes)):
        if position == (node := node_by_position[position]).enter_position:
            assert (node.depth, node.parent_conv_id) == (
                len(stack),
                stack[-1].conv_id if stack else None,
            )
            stack.append(node)
        else:
            assert stack.pop() == node


def test_trie_matches_reference_on_sample_conversations(spark, market_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{market_dir}/conversations.parquet").to_pylist()
    ]
    assert_trie_matches(rows, tries.build_conversation_trie(spark, market_dir))


def test_branching_trie_matches_reference_with_edge_cases_and_small_chunks(spark):
    rng = random.Random(0)
    rows = [
        (conv_id, turn, rng.choice(["user", "user", "tool"]), rng.choice(["yes", "nö"]))
        for conv_id in rng.sample(range(-500, 500), 150)
        for turn in range(rng.randint(1, 7))
    ]
    duplicates = [
        (conv_id, turn, "user", f"same {turn}")
        for conv_id in range(600, 760)
        for turn in range(3)
    ]
    long_convs = [
        (conv_id, turn, "user", f"{turn % 7}")
        for conv_id in (2**60, 800)
        for turn in range(190 + conv_id % 7)
    ]
    edge_cases = [
        *[
            (900, None, None, None),
            (901, 5, "", ""),
            (901, 6, "user", "long " * 100_000),
            (None, 0, "user", "lost"),
        ],
        *[
            (902, 1, "user", "b"),
            (902, 1, "user", "a"),
            (902, 1, "tool", "z"),
            (902, None, "user", "first"),
        ],
        *[
            (903, 0, "user", "first"),
            (903, 1, "tool", "z"),
            (903, 2, "user", "a"),
            (903, 3, "user", "b"),
        ],
        *[(904, 0, "user", "twice")] * 2,
        *[(905, 0, "ab", "c"), (906, 0, "a", "bc")],
    ]
    rows = rng.sample(
        rows + duplicates + long_convs + edge_cases,
        len(rows + duplicates + long_convs + edge_cases),
    )
    conflicting_cols = dict.fromkeys(
        ["depth", "node", "tokens", "stretch", "content"], lit("x")
    )
    turns_df = tries.number_turns(
        spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(conflicting_cols),
        stretch_turns=3,
    ).checkpoint()
    assert_trie_matches(
        rows,
        tries.build_prefix_trie(
            tries.build_trie_paths(turns_df, stretch_turns=4), 20, ids_per_piece=7
        ),
    )


def test_saved_tokens_uses_custom_token_count(spark):
    rows = [(conv_id, 0, "system", "be very brief") for conv_id in range(4)]
    turns_df = tries.number_turns(
        spark.createDataFrame(rows, TURNS_SCHEMA), size(split("text", " "))
    )
    assert [
        node.saved_tokens
        for node in tries.build_prefix_trie(tries.build_trie_paths(turns_df)).collect()
    ] == [9, 9]


def test_empty_input_returns_no_nodes(spark):
    assert (
        tries.build_prefix_trie(
            tries.build_trie_paths(
                tries.number_turns(spark.createDataFrame([], TURNS_SCHEMA))
            )
        ).collect()
        == []
    )


@pytest.mark.parametrize("block", [1, 1_000])
def test_rank_lists_computes_prefix_sums_with_random_ids(spark, block):
    rng = random.Random(1)
    ids = rng.sample(range(-(10**12), 10**12), 300)
    elements, expected = [], {}
    for head_previous, chain in (
        (None, ids[:256]),
        (None, ids[256:257]),
        (7, ids[257:]),
    ):
        weights = [rng.choice([None, -3, 2**40]) for _ in chain]
        elements += zip(
            chain,
            [head_previous, *chain],
            [1] * len(chain),
            weights,
            ["kept"] * len(chain),
        )
        prefix_sums = accumulate(weight or 0 for weight in weights)
        expected |= {
            element: (rank, total, "kept")
            for rank, (element, total) in enumerate(zip(chain, prefix_sums), 1)
        }
    elements_df = spark.createDataFrame(
        sorted(elements), "id long, previous long, place int, weight long, note string"
    )
    assert {
        row.id: tuple(row)[1:]
        for row in rank_lists(elements_df, ["place", "weight"], block).collect()
    } == expected


@pytest.mark.parametrize("block", [1, 1_000])
def test_rank_lists_rejects_cycle(spark, block):
    cycle_df = spark.range(5, numPartitions=1).selectExpr(
        "id", "(id + 1) % 5 AS previous", "1 AS place"
    )
    with pytest.raises(Exception, match="form a ring"):
        rank_lists(cycle_df, ["place"], block)
