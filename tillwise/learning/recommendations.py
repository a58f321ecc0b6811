"""Personalized product recommendations based on category affinity.

A product's score is its popularity times the shopper's affinity for its category, relative to the average shopper.
Products therefore rank by popularity within a category, and likewise across all categories a shopper has not interacted
with. The exact top N are among the highest-ranked unseen products in a few shared rankings, one per category and one
global, which avoids scoring every shopper against the whole catalogue.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number, when

from tillwise.functions.measures import is_event_type
from tillwise.learning import DEFAULT_TRAINING_END
from tillwise.operators.grouping import window_by
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordered import nearest_non_null, build_ordered_rows, total
from tillwise.plans.categories import with_category
from tillwise.schemas import CART_ADD, PURCHASE, VIEW
from tillwise.sources.inputs import read_events, read_products
from tillwise.sources.scratch import materialize, materialize_with_metrics

# Implicit feedback weights by event type. Only a shopper's strongest interaction with a product counts.
INTEREST_WEIGHTS = {VIEW: 2, CART_ADD: 3, PURCHASE: 4}
# Prior strength: the average affinity outweighs a shopper's own until their total interest reaches this value.
PRIOR_INTEREST = 16

_GLOBAL_CATEGORY = "whole shop"
_USER_CATEGORY_KEYS = ["user_id", "shelf"]


def _compute_interest_scores(events: DataFrame) -> DataFrame:
    interest = coalesce(
        *[
            when(is_event_type(event_type), weight)
            for event_type, weight in INTEREST_WEIGHTS.items()
        ]
    )
    interactions = events.where(is_event_type(*INTEREST_WEIGHTS)).dropna(
        subset=["user_id", "product_id"]
    )
    return interactions.groupBy("user_id", "product_id").agg(
        F.max(interest).alias("interest")
    )


def _rank_products_by_category(interests: DataFrame, products: DataFrame) -> DataFrame:
    """Rank catalogue products that have interactions by popularity, both per category and globally.

    ``shelf`` identifies the ranking and ``slot`` is the rank, with 1 the most popular.
    """
    popularity = interests.groupBy("product_id").agg(
        F.sum("interest").alias("popularity")
    )
    categorized = with_category(popularity, products, keep_unknown=False).selectExpr(
        "product_id",
        "popularity",
        "-popularity as negated",
        f"explode(array('{_GLOBAL_CATEGORY}', concat_ws(' ', 'category', category))) as shelf",
    )
    ranked = build_ordered_rows(
        categorized, ["shelf"], ["negated", "product_id"]
    ).before(ahead=total(lit(1)))
    return ranked.rows.selectExpr(
        "shelf", "coalesce(ahead, 0) + 1 as slot", "product_id", "popularity"
    )


def _compute_category_affinities(seen: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compute each shopper's affinity ``factor`` for the categories they have interacted with.

    Popularity times the factor is the probability that a product is chosen next. The global category holds the
    fallback factor for categories the shopper has not interacted with.
    """
    category_totals = rankings.groupBy("shelf").agg(
        F.sum("popularity").alias("shelf_popularity"), F.max("slot").alias("slots")
    )
    category_interest = lookup_join(
        seen.groupBy(*_USER_CATEGORY_KEYS).agg(F.sum("interest").alias("interest")),
        category_totals,
        ["shelf"],
    )
    user_totals = category_interest.where(col("shelf") == _GLOBAL_CATEGORY).selectExpr(
        "user_id",
        f"interest + {PRIOR_INTEREST} as all_interest",
        f"{PRIOR_INTEREST} / shelf_popularity as prior",
    )
    raw_affinity = f"if(shelf = '{_GLOBAL_CATEGORY}', 0, interest / shelf_popularity)"
    factor = f"({raw_affinity} + prior) / all_interest as factor"
    return lookup_join(category_interest, user_totals, ["user_id"]).selectExpr(
        *_USER_CATEGORY_KEYS, "slots", factor
    )


def _select_top_unseen_ranks(
    seen: DataFrame, affinities: DataFrame, top_n: int, row_count: int
) -> DataFrame:
    """Return the first ``top_n`` ranks in the gaps between seen ranks, with the factor, per shopper and category."""
    sentinels = affinities.selectExpr(
        *_USER_CATEGORY_KEYS, "factor", "explode(array(0, slots + 1)) as slot"
    )
    gap_boundaries = seen.select(*_USER_CATEGORY_KEYS, "slot").unionByName(
        sentinels, allowMissingColumns=True
    )
    return (
        build_ordered_rows(
            gap_boundaries, _USER_CATEGORY_KEYS, ["slot"], size=row_count
        )
        .before(
            previous=nearest_non_null(col("slot")),
            passed=total(lit(1)),
            shelf_factor=nearest_non_null(col("factor")),
        )
        .rows.withColumn("last_wanted", expr(f"least(slot, passed + {top_n}) - 1"))
        .where("previous < last_wanted")
        .selectExpr(
            *_USER_CATEGORY_KEYS,
            "shelf_factor as factor",
            "explode(sequence(previous + 1, last_wanted)) as slot",
        )
    )


def recommend(events: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each shopper's ``top_n`` highest-scoring unseen products, among those others have interacted with."""
    interests = materialize(_compute_interest_scores(events))
    rankings = materialize(_rank_products_by_category(interests, products))
    seen, metrics = materialize_with_metrics(
        interests.join(rankings, "product_id").select(
            *_USER_CATEGORY_KEYS, "slot", "interest"
        )
    )
    candidates = _select_top_unseen_ranks(
        seen,
        materialize(_compute_category_affinities(seen, rankings)),
        top_n,
        metrics["rows"],
    )
    # Each shopper has at most ``top_n`` candidates per ranking, regardless of activity. If a product is a candidate in
    # both its category ranking and the global one, the higher category score is the correct one.
    scored = (
        lookup_join(candidates, rankings, ["shelf", "slot"])
        .selectExpr("user_id", "product_id", "popularity * factor as score")
        .repartition("user_id")
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    position = row_number().over(
        window_by("user_id").orderBy(desc("score"), "product_id")
    )
    return scored.select(
        "user_id", position.alias("position"), "product_id", "score"
    ).where(f"position <= {top_n}")


def product_recommendations(
    spark: SparkSession, data_dir: str, training_end: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Recommend the top ten unseen products for each shopper.

    Category affinities are computed from events before ``training_end``.
    """
    training_events = read_events(spark, data_dir).where(
        col("event_timestamp") < training_end
    )
    return recommend(training_events, read_products(spark, data_dir))
