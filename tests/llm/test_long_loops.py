"""Test that iterative self-joins do not square the optimizer's size estimate on every iteration."""

import random
from itertools import pairwise

from tickertone.llm.components import connected_components
from tickertone.llm.list_ranking import rank_lists


def count_size_estimate_digits(df):
    return len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_rank_lists_keeps_size_estimate_bounded_on_long_list(spark):
    chain_df = spark.range(300).selectExpr("id", "id - 1 AS previous", "1 AS place")
    ranked_df = rank_lists(chain_df, ["place"], block_elements=1)
    assert sorted(ranked_df.collect()) == [
        (element, element + 1) for element in range(300)
    ]
    assert count_size_estimate_digits(ranked_df) < 20


def test_connected_components_keeps_size_estimate_bounded_on_long_chain(spark):
    edges_df = spark.createDataFrame(
        list(pairwise(random.Random(0).sample(range(400), 400))), "a long, b long"
    )
    components_df = connected_components(edges_df, links_per_task=50)
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 400)]
    assert count_size_estimate_digits(components_df) < 80
