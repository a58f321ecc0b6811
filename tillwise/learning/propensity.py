"""Checkout propensity model: a logistic regression on cart features and the shopper's cart history."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tillwise.functions.measures import first_event, is_event_type, sum_or_zero
from tillwise.functions.money import line_cents
from tillwise.learning import DEFAULT_TRAINING_END
from tillwise.operators.grouping import aggregate_by
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordered import build_ordered_rows, total
from tillwise.schemas import CART_ADD, PURCHASE
from tillwise.sources.inputs import read_events
from tillwise.sources.scratch import materialize, materialize_with_metrics
from tillwise.sources.warehouse import Warehouse, overwrite_and_read

_FEATURES = {
    "cart_size": "ln(contents.adds)",
    "cart_value": "log1p(greatest(contents.cents / 100, 0))",
    "is_unpriced": "double(contents.cents <= 0)",
    "discounted_share": "contents.discounted_adds / contents.adds",
    "has_discount": "double(contents.discounted_adds > 0)",
    "earlier_checkouts": "ln(earlier_checkouts + 2)",
    "earlier_abandons": "ln(earlier_carts - earlier_checkouts + 4)",
}

_MODEL_SCHEMA = "term string, source string, weight double"
# Pseudo-count that smooths each source's checkout rate towards the overall rate, so rare sources stay neutral.
_SOURCE_PRIOR_CARTS = 30
# Weights are rounded so that they do not depend on task completion order.
_WEIGHT_DECIMALS = 5


def _aggregate_cart_contents(event_filter: Column) -> Column:
    """Aggregate a session's events that match ``event_filter`` into a struct of cart totals and a purchase flag."""
    is_cart_add = event_filter & is_event_type(CART_ADD)
    return struct(
        count_if(is_cart_add).alias("adds"),
        count_if(is_cart_add & col("on_sale")).alias("discounted_adds"),
        sum_or_zero(line_cents(), is_cart_add).alias("cents"),
        bool_or(event_filter & is_event_type(PURCHASE)).alias("purchased"),
    )


def _build_carts(events: DataFrame, training_end: datetime) -> DataFrame:
    """Return one row per session with a cart add. Training carts use their contents as of ``training_end``."""
    sessions = aggregate_by(
        events.where(is_event_type(CART_ADD, PURCHASE) & isnotnull("session_id")),
        ["session_id"],
        first_event("user_id", "source", where=is_event_type(CART_ADD)).alias(
            "first_add"
        ),
        F.min(when(is_event_type(PURCHASE), col("event_timestamp"))).alias(
            "purchased_at"
        ),
        _aggregate_cart_contents(col("event_timestamp") < training_end).alias(
            "early_contents"
        ),
        _aggregate_cart_contents(lit(True)).alias("final_contents"),
    )
    is_training = col("first_add.event_timestamp") < training_end
    return sessions.where("first_add is not null").select(
        "session_id",
        "first_add.user_id",
        "first_add.source",
        expr("first_add.event_timestamp as opened_at"),
        "purchased_at",
        is_training.alias("is_training"),
        when(is_training, col("early_contents"))
        .otherwise(col("final_contents"))
        .alias("contents"),
    )


def _with_shopper_history(carts: DataFrame) -> DataFrame:
    """Add counts of the shopper's carts and checkouts strictly before each cart was opened.

    Checkout times are clamped to no earlier than the cart's opening time to prevent label leakage.
    """
    carts, metrics = materialize_with_metrics(carts)
    # Query rows sort first on timestamp ties. Guests have only query rows, so they share a null key but no history.
    query_rows = carts.selectExpr("*", "opened_at as time", "0 as turn")
    user_carts = carts.where("user_id is not null")
    cart_opens = user_carts.selectExpr(
        "user_id", "session_id", "opened_at as time", "1 as turn"
    )
    checkouts = user_carts.where("purchased_at is not null").selectExpr(
        "user_id",
        "session_id",
        "greatest(opened_at, purchased_at) as time",
        "2 as turn",
    )
    timeline = query_rows.unionByName(
        cart_opens.union(checkouts), allowMissingColumns=True
    )
    return (
        build_ordered_rows(
            timeline,
            ["user_id"],
            ["time", "turn", "session_id"],
            size=2 * metrics["rows"],
        )
        .before(
            earlier_carts=total(expr("int(turn = 1)")),
            earlier_checkouts=total(expr("int(turn = 2)")),
        )
        .rows.where("turn = 0")
        .fillna(0, ["earlier_carts", "earlier_checkouts"])
    )


def build_cart_features(
    events: DataFrame, training_end: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Return the ``source``, features and ``purchased`` label for each session with a cart add.

    Features come from the session's cart adds and the shopper's earlier carts. ``is_training`` marks carts opened
    before ``training_end``; their rows are unaffected by events at or after that cutoff.
    """
    features = [f"{formula} as {name}" for name, formula in _FEATURES.items()]
    carts = _with_shopper_history(_build_carts(events, training_end))
    return carts.selectExpr(
        "session_id", "is_training", "source", "contents.purchased", *features
    )


def train_checkout_model(carts: DataFrame) -> DataFrame:
    """Fit the model and return the ``weight`` of each ``term`` and each ``source``.

    ``carts`` must be materialized output of :func:`build_cart_features`. Unless both classes are present, the model is
    empty and predicts a probability of 0.5 for every cart.
    """
    spark = carts.sparkSession
    overall_rate = carts.agg(expr("avg(int(purchased))")).first()[0]
    if overall_rate in (None, 0, 1):
        return spark.createDataFrame([], _MODEL_SCHEMA)

    target_encoding = (count_if("purchased") - count("*") * overall_rate) / (
        count("*") + _SOURCE_PRIOR_CARTS
    )
    sources = materialize(
        carts.groupBy("source").agg(target_encoding.alias("advantage"))
    )
    training_data = lookup_join(carts, sources, ["source"]).select(
        expr("double(purchased) as label"),
        array_to_vector(array(*_FEATURES, "advantage")).alias("features"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(training_data)
    *weights, source_weight = model.coefficients.toArray().tolist()

    weight_map = map_from_arrays(
        lit(["intercept", *_FEATURES]), lit([model.intercept, *weights])
    )
    term_weights = spark.range(1, numPartitions=1).select(
        explode(weight_map).alias("term", "weight")
    )
    return (
        sources.select(
            lit("source").alias("term"),
            "source",
            (col("advantage") * source_weight).alias("weight"),
        )
        .unionByName(term_weights, allowMissingColumns=True)
        .withColumn("weight", F.round("weight", _WEIGHT_DECIMALS))
    )


def score_carts(carts: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each cart's ``checkout_probability`` using a model from :func:`train_checkout_model`."""
    weights = {
        row.term: row.weight for row in model.where("term != 'source'").collect()
    }
    with_source = lookup_join(
        carts, model.where("term = 'source'").drop("term"), ["source"], "left"
    )
    log_odds = coalesce("weight", lit(0.0)) + weights.get("intercept", 0.0)
    for name in _FEATURES:
        log_odds += col(name) * weights.get(name, 0.0)
    return with_source.select(
        "session_id",
        "purchased",
        (1 / (1 + exp(-log_odds))).alias("checkout_probability"),
    )


def checkout_propensity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Predict the checkout probability of recent carts to help target reminders.

    Trains and saves a model on events before ``training_end``. Returns scores for carts opened at or after that cutoff.
    """
    carts = materialize(build_cart_features(read_events(spark, data_dir), training_end))
    table = Warehouse(spark, warehouse_dir).table("checkout_model")
    model = overwrite_and_read(table, train_checkout_model(carts.where("is_training")))
    return score_carts(carts.where("not is_training"), model)
