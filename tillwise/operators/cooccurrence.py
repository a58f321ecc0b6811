"""Find item pairs that co-occur in at least two baskets, without enumerating every pair in every basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lit, struct

from tillwise.operators.grouping import aggregate_by
from tillwise.operators.joins import lookup_join
from tillwise.sources.scratch import materialize


def find_frequent_pairs(basket_items: DataFrame, block_items: int = 256) -> DataFrame:
    """Find exactly the item pairs that share at least two baskets, given distinct, non-null ``(basket, item)`` rows.

    Returns ``item_a < item_b``, their co-occurrence count ``shared`` and the per-item basket counts ``baskets_a`` and
    ``baskets_b``. ``basket_items`` is read several times and should be materialized.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): each item is excluded from its largest basket during
    candidate generation. Two items that share two baskets still co-occur in the smaller one, so no pair is lost. The
    largest basket generates no candidates, and the second largest only generates pairs that are in the result. A pair's
    count can miss at most one co-occurrence, in the smaller of its items' excluded baskets, which one lookup recovers.
    """
    with_sizes = lookup_join(
        basket_items,
        basket_items.groupBy("basket").agg(count("*").alias("size")),
        ["basket"],
    )
    largest_basket = F.max(struct("size", "basket"))
    item_stats = materialize(
        aggregate_by(
            with_sizes,
            ["item"],
            count("*").alias("baskets"),
            largest_basket.alias("sat_out"),
        )
    )
    prefix_items = lookup_join(with_sizes, item_stats, ["item"]).where(
        "size > 1 and basket != sat_out.basket"
    )
    pairs = (
        _generate_basket_pairs(prefix_items, block_items)
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("met"))
    )

    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_stats.toDF(*[f"{name}_{side}" for name in item_stats.columns]),
            [f"item_{side}"],
        )
    pairs_to_verify = pairs.selectExpr(
        "*",
        "least(sat_out_a, sat_out_b).basket as basket",
        "if(sat_out_a < sat_out_b, item_b, item_a) as item",
    )
    verified_pairs = lookup_join(
        pairs_to_verify,
        basket_items.withColumn("missed", lit(1)),
        ["basket", "item"],
        "left",
    )
    shared_expr = "met + coalesce(missed, 0) as shared"
    return verified_pairs.selectExpr(
        "item_a", "item_b", shared_expr, "baskets_a", "baskets_b"
    ).where("shared >= 2")


def _generate_basket_pairs(basket_items: DataFrame, block_items: int) -> DataFrame:
    """Generate one row for each item pair in each basket.

    Baskets are split into blocks of about ``block_items`` items, and each pair of blocks is processed independently.
    """
    blocks = (
        basket_items.withColumn("last_block", expr(f"(size - 1) div {block_items}"))
        .groupBy(
            "basket",
            "last_block",
            expr("pmod(xxhash64(item), last_block + 1) as block"),
        )
        .agg(collect_list("item").alias("items"))
    )
    block_pairs = (
        blocks.withColumn("other", expr("explode(sequence(0, last_block))"))
        .groupBy(
            "basket",
            expr("least(block, other) as low"),
            expr("greatest(block, other) as high"),
        )
        .agg(
            expr(
                "flatten(collect_list(items) filter (where block <= other)) as low_items"
            ),
            expr(
                "flatten(collect_list(items) filter (where block >= other)) as high_items"
            ),
        )
    )
    return (
        block_pairs.selectExpr(
            "low = high as is_diagonal", "high_items", "explode(low_items) as one"
        )
        .selectExpr("is_diagonal", "one", "explode(high_items) as another")
        .where("not is_diagonal or one < another")
        .selectExpr("least(one, another) as item_a", "greatest(one, another) as item_b")
    )
