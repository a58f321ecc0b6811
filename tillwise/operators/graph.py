"""Iterative graph algorithms over edge tables. Each iteration is materialized, so executor loss recomputes only one."""

from __future__ import annotations

from contextlib import closing
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from tillwise.operators.joins import lookup_join
from tillwise.session import shuffle_partitions
from tillwise.sources.scratch import (
    RollingScratch,
    cached,
    materialize,
    materialize_with_metrics,
)

_TARGETS_PER_ROW = 1_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows, where ``component`` is the smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which reduce each component to a star
    around its smallest node. The edge count never grows, and a long chain takes a logarithmic number of iterations.
    ``edges`` holds undirected ``(src, dst)`` edges without self-loops. It is read twice and should be materialized.
    """
    links = edges.selectExpr("greatest(src, dst) as node", "least(src, dst) as parent")
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_links = (
            next(steps)(links)
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        links, metrics = materialize_with_metrics(
            updated_links, moved=count_if("moved")
        )
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    roots = links.selectExpr("parent as node", "parent as component").distinct()
    return links.selectExpr("node", "parent as component").unionByName(roots)


def _find_min_parents(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy(col("node").alias(node_col)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    with_min_parents = lookup_join(
        links, _find_min_parents(links, "parent"), ["parent"], "left"
    )
    return with_min_parents.selectExpr(
        "node", "coalesce(lowest, parent) as parent", "lowest is not null as moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and connect its other parents to that one."""
    return lookup_join(links, _find_min_parents(links, "node"), ["node"]).selectExpr(
        "if(parent = lowest, node, parent) as node",
        "lowest as parent",
        "parent != lowest as moved",
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add the weighted PageRank ``rank`` to ``nodes`` (unique on ``node``), using ``(src, dst, weight)`` edges.

    Ranks are initialized uniformly and sum to 1. Dangling nodes distribute their rank evenly across all nodes.
    ``edges`` is read twice and should be materialized.
    """
    out_degrees = edges.groupBy(expr("src as node")).agg(
        count("*").alias("degree"), F.sum("weight").alias("outflow")
    )
    indexed_nodes, metrics = materialize_with_metrics(
        nodes.join(out_degrees, "node", "left").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    node_count = max(metrics["rows"], 1)
    spark = nodes.sparkSession
    # Partition the adjacency lists by the join key once, so that each iteration only shuffles the ranks.
    links = materialize(_build_adjacency_lists(indexed_nodes, edges)).repartition(
        shuffle_partitions(spark), "number"
    )

    base_rank = 1 / node_count
    ranks = indexed_nodes.select("number", lit(base_rank).alias("rank"))
    with cached(links.sortWithinPartitions("number")) as links, closing(
        RollingScratch(spark)
    ) as scratch:
        for _ in range(iterations):
            contributions = links.join(ranks, "number").selectExpr(
                "rank", "inline(targets) as (number, share)"
            )
            incoming_ranks, metrics = scratch.advance(
                contributions.groupBy("number").agg(
                    expr("sum(rank * share) as received")
                ),
                passed=F.sum("received"),
            )
            # Evenly redistribute the rank mass lost to damping and dangling nodes.
            base_rank = (1 - damping * (metrics["passed"] or 0)) / node_count
            ranks = incoming_ranks.select(
                "number", (col("received") * damping + base_rank).alias("rank")
            )
        ranked = indexed_nodes.join(ranks, "number", "left").select(
            *nodes.columns, "rank"
        )
        return materialize(ranked.fillna({"rank": base_rank}))


def _build_adjacency_lists(indexed_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Group edges into ``targets`` lists of node ids and normalized weights, so that iterations join lists, not edges.

    A high-degree node is split across several lists of similar, bounded length. Each list also includes a zero-weight
    self-loop, so that a node without incoming edges still has a rank to propagate in the next iteration.
    """
    sources = indexed_nodes.selectExpr("node as src", "number", "degree", "outflow")
    targets = indexed_nodes.selectExpr("node as dst", "number as target")
    target_list = collect_list(expr("struct(target, weight / outflow as share)"))
    return (
        lookup_join(lookup_join(edges, targets, ["dst"]), sources, ["src"])
        .groupBy(
            "number", expr(f"pmod(xxhash64(target), degree div {_TARGETS_PER_ROW} + 1)")
        )
        .agg(
            array_append(
                target_list, expr("struct(number as target, 0D as share)")
            ).alias("targets")
        )
        .select("number", "targets")
    )
