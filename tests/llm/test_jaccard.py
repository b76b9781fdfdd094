"""Test the Jaccard similarity join and connected components against brute-force all-pairs comparison."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.conftest import EDGE_CASE_TEXTS
from tests.test_scale import settings
from tickertone.llm import jaccard
from tickertone.llm.components import connected_components


def shingles(text, n=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, n=5, threshold="0.75"):
    shingle_sets = [(doc_id, shingles(text, n)) for doc_id, text in rows]
    min_similarity = Fraction(threshold)
    return [
        (min(a, b), max(a, b))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if (overlap := len(x & y))
        and overlap >= min_similarity * (len(x) + len(y) - overlap)
    ]


def reference_components(ids, edges):
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(members) for node, members in components.items()}


def expected_groups(rows, n=5, threshold="0.75"):
    component_by_id = reference_components(
        [doc_id for doc_id, _ in rows], brute_force_similar_pairs(rows, n, threshold)
    )
    return sorted(
        (doc_id, len(shingles(text, n)), component_by_id[doc_id])
        for doc_id, text in rows
    )


def generate_near_duplicates(seed):
    """Generate clusters of repeatedly mutated texts over a small vocabulary, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(8):
        cluster = [[f"w{rng.randrange(40)}" for _ in range(rng.randrange(8, 120))]]
        for _ in range(rng.randrange(5, 70)):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(2)] = [
                    f"w{rng.randrange(40)}"
                ] * rng.randrange(3)
            cluster.append(words)
        texts += map(" ".join, cluster)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("seed, words, threshold", [(1, 5, "0.75"), (2, 2, "0.6")])
def test_groups_match_brute_force(spark, seed, words, threshold):
    rows = generate_near_duplicates(seed)
    documents_df = spark.createDataFrame(rows, "doc_id long, text string")
    groups_df = jaccard.find_near_duplicate_groups(
        documents_df, words, float(threshold), block_bytes=6_000, bundle_shingles=300
    )
    assert sorted(groups_df.collect()) == expected_groups(rows, words, threshold)


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark):
    rows = generate_near_duplicates(3)
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    members_df, pairs_df = jaccard.find_similar_pairs(
        spark.createDataFrame(rows, "doc_id long, text string"), bundle_shingles=300
    )
    assert {row.doc_id: row.text_id for row in members_df.collect()} == {
        doc_id: min_id_by_text[text] for doc_id, text in rows
    }
    assert sorted(pairs_df.collect()) == sorted(
        brute_force_similar_pairs(
            [(doc_id, text) for text, doc_id in min_id_by_text.items()]
        )
    )


def test_groups_match_brute_force_on_sample_and_edge_case_texts(
    spark, corpus_folder, given_documents
):
    at_threshold = ["a b c d e f g", "a b c d e f g h"]
    below_threshold = [" ".join(map(str, range(78))), " ".join(map(str, range(103)))]
    cases = [
        "Two Words",
        "two\x0b\x0cwords\n",
        "two words more",
        "É x",
        "é x",
        *at_threshold,
        *below_threshold,
    ]
    rows = [*given_documents, *enumerate(EDGE_CASE_TEXTS * 2 + cases, 10_000)]
    assert sorted(
        jaccard.group_near_duplicates(spark, corpus_folder(rows)).collect()
    ) == expected_groups(rows)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "one"),
        (1, "two"),
        (2, "one"),
        (2, "one"),
        (3, "TWO"),
        (None, "one"),
        (None, "none"),
        (4, None),
    ] * 2
    schema = "doc_id int, text string, row string, id string"
    documents_df = spark.createDataFrame([(*row, "x", "y") for row in rows], schema)
    group_counts = Counter(
        (row.doc_id, row.component_id)
        for row in jaccard.find_near_duplicate_groups(documents_df).collect()
    )
    assert group_counts == {
        (1, 1): 4,
        (2, 1): 4,
        (3, 1): 2,
        (None, 1): 2,
        (None, None): 2,
        (4, 4): 2,
    }
    assert sorted(jaccard.drop_near_duplicates(documents_df).collect()) == [
        (1, "one", "x", "y"),
        (4, None, "x", "y"),
    ]


def test_large_near_duplicate_group_is_not_expanded_into_all_pairs(spark, monkeypatch):
    edge_counts = []

    def spy_connected_components(edges_df):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    monkeypatch.setattr(jaccard, "connected_components", spy_connected_components)
    rows = [
        (
            n,
            " ".join(
                f"own{n}" if position == n % 100 else f"w{position}"
                for position in range(100)
            ),
        )
        for n in range(3_000)
    ]
    groups_df = jaccard.find_near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert max(edge_counts) < 10 * len(rows)


def test_leader_join_spreads_large_group_across_partitions(spark):
    sets_df = spark.range(6_000).selectExpr("id", "1L AS size", "array(id) AS shared")
    with settings(spark, autoBroadcastJoinThreshold=-1):
        pairs_df = jaccard._join_leader_sets(
            sets_df.filter("id > 0").selectExpr("id", "0L AS leader_id").checkpoint(),
            sets_df,
        )
        partition_sizes = [
            count
            for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 5_999 and max(partition_sizes) < 1_500


def test_candidate_pairs_of_templated_texts_match_naive_prefix_join():
    rng, threshold = random.Random(0), Fraction(3, 4)
    shingle_sets = [
        sorted(8 * slot + rng.randrange(8) for slot in range(rng.randint(12, 20)))
        for _ in range(120)
    ]
    rows = pa.array(
        [
            {"id": n, "size": len(tokens), "shared": tokens, "tried": [-1]}
            for n, tokens in enumerate(shingle_sets)
        ]
    )
    texts = [jaccard._Text(row, threshold) for row in rows]

    def is_candidate_pair(left, right):
        min_overlap = threshold / (1 + threshold) * (len(left) + len(right))
        prefixes = [
            set(tokens[: len(tokens) - math.ceil(threshold * len(tokens)) + 1])
            for tokens in (left, right)
        ]
        return any(
            all(
                len(tokens) - tokens.index(x) >= min_overlap for tokens in (left, right)
            )
            for x in set.intersection(*prefixes)
        )

    expected = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if is_candidate_pair(shingle_sets[a], shingle_sets[b])
    ]
    assert 0 < len(expected) < 120 * 119 / 6
    assert [
        (a.id, b.id) for a, b in jaccard._generate_candidate_pairs(texts, [], threshold)
    ] == expected
    cross_pairs = jaccard._generate_candidate_pairs(texts[:50], texts[50:], threshold)
    assert [(a.id, b.id) for a, b in cross_pairs] == [
        (a, b) for a, b in expected if a < 50 <= b
    ]


def test_empty_input_returns_no_rows(spark, corpus_folder):
    assert jaccard.group_near_duplicates(spark, corpus_folder()).collect() == []


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 4))
def test_suffix_filter_bound_never_exceeds_hamming_distance(left, right, depth):
    bound = jaccard._hamming_lower_bound(
        np.array(sorted(left)), np.array(sorted(right)), depth
    )
    assert abs(len(left) - len(right)) <= bound <= len(left ^ right)


def test_connected_components_of_chain_star_and_random_edges_across_tasks(spark):
    rng = random.Random(0)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (5_000, 5_000),
    ]
    edges += [
        (rng.randrange(1_000, 1_600), rng.randrange(1_000, 1_600)) for _ in range(300)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=100
    ).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
