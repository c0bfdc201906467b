"""Tests for salted joins, running totals and connected components."""

import random
from itertools import accumulate, pairwise

from pyspark.sql.functions import lit, spark_partition_id

from riskloom.llm.components import connected_components
from riskloom.llm.shuffles import salted_left_join, with_running_total
from riskloom.session import setting
from tests.llm.samples import reference_connected_components
from tests.support import assert_same_rows


def test_salted_join_is_null_safe_and_keeps_unmatched_rows(table):
    left_df = table([(1, "a"), (2, None), (3, "b"), (3, "b")], "id int, key string")
    lookup_df = table([("a", 10), (None, 20), ("c", 30)], "key string, value int")
    expected = [(1, "a", 10), (2, None, 20), (3, "b", None), (3, "b", None)]
    assert_same_rows(salted_left_join(left_df, lookup_df, "key"), expected)


def test_salted_join_spreads_hot_key_across_partitions(spark, table):
    skewed_df = spark.range(4000).withColumn("key", lit("hot"))
    with (
        setting(spark, "spark.sql.shuffle.partitions", "16"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        joined_df = salted_left_join(
            skewed_df, table([("hot", 1)], "key string, value int"), "key"
        )
        partition_sizes = [
            n for _, n in joined_df.groupBy(spark_partition_id()).sum("value").collect()
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1400


def test_running_total_spans_partitions(table):
    values = [i * 7 % 11 for i in range(200)]
    result_df = with_running_total(
        table(enumerate(values), "id int, v long"), ["id"], "v", "total"
    )
    assert_same_rows(result_df, list(zip(range(200), values, accumulate(values))))


def test_connected_components_match_reference_on_chain_star_and_random_edges(table):
    rng = random.Random(1)
    chain = list(pairwise(range(40)))
    star = [(199, leaf) for leaf in range(100, 199)]
    edges = (
        chain
        + star
        + [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
        + [(500, 500)]
    )
    actual = dict(connected_components(table(edges, "a long, b long")).collect())
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))
