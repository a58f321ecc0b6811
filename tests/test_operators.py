"""Tests comparing the generic operators with brute-force results on small datasets with a hot key, nulls and ties."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, last, lit, spark_partition_id

from tests.support import assert_same_rows, rows
from tillwise.operators.asof import asof_join
from tillwise.operators.cooccurrence import find_frequent_pairs
from tillwise.operators.gaps import fill_gaps
from tillwise.operators.graph import connected_components, page_rank
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordered import (
    lowest,
    nearest_non_null,
    build_ordered_rows,
    total,
)
from tillwise.operators.quantiles import exact_percentiles
from tillwise.operators.ranking import Ranking, percent_rank, with_ranks
from tillwise.session import changed_settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SKEWED_KEYS = ["hot"] * 6 + [None] * 3 + ["", "b", "c"]


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("direction", ["before", "after"])
def test_running_aggregates_match_window_functions(spark, rng, keys, direction):
    records = [
        (rng.choice(SKEWED_KEYS), n, rng.choice([None] * 8 + [rng.randint(-9, 9)]))
        for n in range(400)
    ]
    df = spark.createDataFrame(records, "key string, n int, value int")
    value = col("value")
    window = Window.partitionBy(*keys).orderBy(
        asc("n") if direction == "before" else desc("n")
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = {
        "sum": F.sum(value),
        "low": F.min(value),
        "near": last(value, ignorenulls=True),
    }
    result = getattr(build_ordered_rows(df, keys, ["n"]), direction)(
        sum=total(value), low=lowest(value), near=nearest_non_null(value)
    )
    assert_same_rows(
        result.rows,
        df.withColumns(
            {name: column.over(preceding_window) for name, column in expected.items()}
        ),
    )


def _largest_partition_share(df, column: str) -> float:
    with changed_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sizes = [
            size
            for _, size in rows(
                df.groupBy(spark_partition_id()).agg(F.count(col(column) % 7))
            )
        ]
    return max(sizes) / sum(sizes)


def test_single_key_is_distributed_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", expr("string(id < 0)"))
    assert (
        _largest_partition_share(
            build_ordered_rows(df, ["key"], ["id"]).before(sum=total(col("id"))).rows,
            "sum",
        )
        < 0.45
    )


def test_ranking_distributes_ties_across_partitions(spark):
    df = spark.range(20_000).withColumn("value", expr("int(id < 100)"))
    assert (
        _largest_partition_share(
            build_ordered_rows(df, [], ["value"]).ranked("id").rows, "smaller_rows"
        )
        < 0.2
    )


def test_heavily_duplicated_sort_key_preserves_all_rows(spark):
    df = spark.range(9_000).selectExpr(
        "'key' as key", "if(id % 3 = 0, 4000, id) as position"
    )
    assert rows(build_ordered_rows(df, ["key"], ["position"]).rows) == rows(df)


def test_running_count_is_correct_with_thousands_of_partitions(spark):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        running_counts = (
            build_ordered_rows(spark.range(100_000), [], ["id"])
            .before(earlier=total(lit(1)))
            .rows
        )
        assert rows(
            running_counts.groupBy(expr("id = coalesce(earlier, 0)")).count()
        ) == [(True, 100_000)]


def test_percent_rank_matches_spark_builtin(spark, rng):
    records = [
        (
            rng.choice(SKEWED_KEYS),
            rng.choice([0, 0, None, rng.randint(-50, 50)]),
            rng.random(),
        )
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        [*records, *records[:40], ("alone", 1, 0.5)], "key string, a int, b double"
    )
    ranked = with_ranks(
        df,
        {"a": Ranking("a"), "a_in_key": Ranking("a", within="key"), "b": Ranking("b")},
    )
    windows = {
        "a": Window.orderBy("a"),
        "a_in_key": Window.partitionBy("key").orderBy("a"),
        "b": Window.orderBy("b"),
    }
    assert_same_rows(
        ranked.select(
            *df.columns, *[percent_rank(name).alias(f"{name}_rank") for name in windows]
        ),
        df.select(
            "*",
            *[
                F.percent_rank().over(window).alias(f"{name}_rank")
                for name, window in windows.items()
            ],
        ),
    )


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("allow_equal", [True, False])
def test_asof_join_matches_brute_force_search(spark, rng, direction, allow_equal):
    times = [None, *range(60)]
    left = [(rng.choice(SKEWED_KEYS), rng.choice(times)) for _ in range(300)]
    right = list({(rng.choice(SKEWED_KEYS), rng.choice(times)) for _ in range(30)})
    sign = 1 if direction == "forward" else -1

    def find_closest_time(key, time):
        candidates = [
            ts
            for right_key, ts in right
            if None not in (key, time, ts) and right_key == key
        ]
        eligible = [ts for ts in candidates if sign * (ts - time) >= (not allow_equal)]
        return min(eligible, key=lambda ts: sign * ts, default=None)

    joined = asof_join(
        spark.createDataFrame(left, "key string, asked int"),
        spark.createDataFrame(right, "key string, offered int"),
        ["key"],
        "asked",
        "offered",
        direction,
        allow_equal,
    )
    assert Counter(rows(joined)) == Counter(
        (key, time, find_closest_time(key, time)) for key, time in left
    )


def test_percentiles_are_exact_when_input_exceeds_sketch_size(spark):
    values = np.random.default_rng(0).lognormal(size=60_000)
    groups = {
        "spread": values,
        "tied": np.floor(values),
        None: values[:2],
        "single": values[:1],
    }
    records = [(key, float(value)) for key, group in groups.items() for value in group]
    df = spark.createDataFrame([*records, ("single", None)], "key string, value double")
    percents = [1, 50, 99, 100]
    expected = {
        (
            key,
            *(
                np.sort(group)[math.ceil(len(group) * percent / 100) - 1]
                for percent in percents
            ),
        )
        for key, group in groups.items()
    }
    assert set(rows(exact_percentiles(df, ["key"], "value", percents))) == expected


@pytest.mark.parametrize("block_items", [3, 256])
def test_frequent_pairs_match_brute_force_counts(spark, rng, block_items):
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 2, 3, 3, 5])) for _ in range(150)
    ]
    baskets += [list(range(60)), rng.sample(range(60), 20), rng.sample(range(60), 20)]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    result = find_frequent_pairs(
        spark.createDataFrame(basket_items, "basket int, item int"), block_items
    )
    assert rows(result) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    )


def test_single_large_basket_does_not_cause_pair_explosion(spark):
    large_basket = spark.range(300_000).selectExpr("0L as basket", "id as item")
    small_basket = spark.range(5, 7).selectExpr("1L as basket", "id as item")
    assert rows(find_frequent_pairs(large_basket.union(small_basket))) == [
        (5, 6, 2, 2, 2)
    ]


def test_connected_components_of_chain_star_and_ring(spark, rng):
    chain, star, ring = (
        rng.sample(range(start, start + 150), 150) for start in (0, 200, 400)
    )
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    edges += [*zip(ring, [*ring[1:], ring[0]], strict=True), (ring[1], ring[0])]
    result = connected_components(spark.createDataFrame(edges, "src int, dst int"))
    assert rows(result) == sorted(
        (node, min(nodes)) for nodes in (chain, star, ring) for node in nodes
    )


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_matches_power_iteration(spark, rng, iterations):
    weights = np.zeros((12, 12))
    for _ in range(30):
        weights[rng.randrange(8), rng.randrange(1, 11)] += 1
    transitions = np.array(
        [row / row.sum() if row.any() else np.full(12, 1 / 12) for row in weights]
    )
    expected = np.full(12, 1 / 12)
    for _ in range(iterations):
        expected = 0.15 / 12 + 0.85 * expected @ transitions
    edges = [
        (src, dst, int(weight))
        for (src, dst), weight in np.ndenumerate(weights)
        if weight
    ]
    nodes = spark.range(12).toDF("node")
    result = page_rank(
        nodes,
        spark.createDataFrame(edges, "src long, dst long, weight long"),
        iterations,
    )
    assert [rank for _, rank in rows(result)] == pytest.approx(expected, rel=1e-12)


def test_page_rank_handles_hub_exceeding_adjacency_list_limit(spark):
    edges = spark.range(1, 5_000).selectExpr("0L as src", "id as dst", "1 as weight")
    (_, hub_rank), *leaves = rows(
        page_rank(spark.range(5_000).toDF("node"), edges, iterations=1)
    )
    assert hub_rank == pytest.approx((1 - 0.85 / 5_000) / 5_000, rel=1e-12)
    assert [rank - hub_rank for _, rank in leaves] == pytest.approx(
        [0.85 / 5_000 / 4_999] * 4_999
    )


@pytest.mark.parametrize(("first", "leading"), [(None, []), (0, [(None, 0, 0, True)])])
def test_gaps_are_filled_with_zeros(spark, first, leading):
    sparse = spark.createDataFrame(
        [(None, 1, 5), (None, 3, 7)], "key string, step int, value int"
    )
    assert rows(fill_gaps(sparse, ["key"], "step", first, last=4)) == [
        *leading,
        (None, 1, 5, False),
        (None, 2, 0, True),
        (None, 3, 7, False),
        (None, 4, 0, True),
    ]


def test_lookup_join_against_aggregate_allows_aqe_skew_handling(spark):
    ids = spark.range(0, 200_000, numPartitions=8)
    facts = ids.selectExpr("if(id % 3 = 0, 0, id) as key", "sha(string(id)) as text")
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with changed_settings(spark, skew_join_settings):
        joined = lookup_join(facts, facts.groupBy("key").count(), ["key"])
        assert joined.toArrow().num_rows == 200_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
