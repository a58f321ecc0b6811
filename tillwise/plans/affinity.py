"""Product affinity reports based on co-purchases and consecutive views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from tillwise.functions.measures import is_event_type
from tillwise.operators.cooccurrence import find_frequent_pairs
from tillwise.operators.graph import connected_components, page_rank
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordered import nearest_non_null, build_ordered_rows
from tillwise.schemas import PURCHASE, VIEW
from tillwise.sources.inputs import read_events
from tillwise.sources.scratch import materialize


def _get_basket_items(events: DataFrame) -> DataFrame:
    purchases = events.where(is_event_type(PURCHASE))
    return materialize(
        purchases.selectExpr("session_id as basket", "product_id as item")
        .dropna()
        .distinct()
    )


def find_product_pairs(events: DataFrame) -> DataFrame:
    """Return product pairs bought together in at least two sessions, with lift and confidence in each direction."""
    basket_items = _get_basket_items(events)
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    return (
        find_frequent_pairs(basket_items)
        .withColumn("all_baskets", basket_count)
        .selectExpr(
            "item_a as product_a",
            "item_b as product_b",
            "shared as pair_baskets",
            "shared / baskets_a as confidence_a",
            "shared / baskets_b as confidence_b",
            "double(shared) * all_baskets / (double(baskets_a) * baskets_b) as lift",
        )
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product pairs that are frequently bought together, as candidates for bundles.

    Confidence is the fraction of one product's orders that also contain the other. A lift above 1 means the pair
    co-occurs more often than expected by chance.
    """
    return find_product_pairs(read_events(spark, data_dir))


def cluster_products(events: DataFrame, min_percent: int = 5) -> DataFrame:
    """Assign each sold product to a co-purchase cluster, identified by the cluster's smallest product id.

    Two products are linked if they share two or more baskets, making up at least ``min_percent`` of each one's baskets.
    """
    basket_items = _get_basket_items(events)
    strong_pairs = find_frequent_pairs(basket_items).where(
        f"100 * shared >= {min_percent} * greatest(baskets_a, baskets_b)"
    )
    edges = materialize(strong_pairs.selectExpr("item_a as src", "item_b as dst"))
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(count("*").alias("size"))
    degrees = (
        edges.selectExpr("explode(array(src, dst)) as node")
        .groupBy("node")
        .agg(count("*").alias("degree"))
    )
    return (
        basket_items.selectExpr("item as node")
        .distinct()
        .join(lookup_join(components, component_sizes, ["component"]), "node", "left")
        .join(degrees, "node", "left")
        .selectExpr(
            "node as product_id",
            "coalesce(component, node) as group_id",
            "coalesce(size, 1) as group_size",
            "coalesce(degree, 0) as links",
        )
    )


def bought_together_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters of products connected by shared orders.

    Returns each sold product's cluster id, cluster size and link count. An unlinked product forms its own cluster.
    """
    return cluster_products(read_events(spark, data_dir))


def compute_product_page_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over viewed products, using transitions between consecutive views in a session as edges."""
    views = (
        events.where(is_event_type(VIEW))
        .select("session_id", "event_timestamp", "event_id", "product_id")
        .dropna()
    )
    # Deduplicating is safe: duplicate views would be adjacent and add no transition.
    ordered_views = build_ordered_rows(
        views.distinct(), ["session_id"], ["event_timestamp", "event_id"]
    )
    # Keep a session's first view and same-product repeats with a null source, so that every product is included.
    transitions = materialize(
        ordered_views.before(previous=nearest_non_null(col("product_id")))
        .rows.groupBy(
            expr("if(previous = product_id, null, previous) as src"),
            expr("product_id as dst"),
        )
        .agg(count("*").alias("weight"))
    )
    nodes = transitions.groupBy(expr("dst as node")).agg(
        expr("sum(if(src is null, 0, weight)) as incoming_steps")
    )
    ranked = page_rank(nodes, transitions.where("src is not null"), iterations)
    return ranked.selectExpr(
        "node as product_id", "rank as browse_rank", "incoming_steps"
    )


def browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over consecutive views, to show which products browsing leads to.

    Ranks sum to 1. ``incoming_steps`` counts the views that directly followed a view of another product.
    """
    return compute_product_page_rank(read_events(spark, data_dir))
