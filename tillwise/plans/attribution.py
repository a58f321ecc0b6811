"""Revenue attribution to the traffic sources of the visits that preceded each purchase.

Joining every purchase to each of its touches is quadratic for a highly active user. Instead, each purchase adds two
markers to its user's visit timeline, at the start and end of its lookback window. A running count of visits gives the
number of touches between them. The purchase's share per touch is added at the start marker and subtracted at the end
marker, so a running sum gives the revenue attributed to each visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tillwise.functions.measures import first_event, is_event_type, sum_or_zero
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import SECONDS_PER_HOUR, add_seconds
from tillwise.operators.grouping import aggregate_by
from tillwise.operators.ordered import (
    OrderedRows,
    nearest_non_null,
    build_ordered_rows,
    total,
)
from tillwise.schemas import PURCHASE
from tillwise.sources.inputs import read_events
from tillwise.sources.scratch import materialize, materialize_with_metrics

# On timestamp ties, start markers sort before visits and end markers after, so both lookback bounds are inclusive.
_OPENS, _VISIT, _CLOSES = -1, 0, 1


def _aggregate_visits(events: DataFrame) -> DataFrame:
    """Return one row per user and session. The source is wrapped in the ``touch`` struct because it may be null."""
    keys = ["user_id", "session_id"]
    first_events = aggregate_by(
        events.dropna(subset=keys), keys, first_event("source").alias("opening")
    )
    return first_events.selectExpr(
        *keys,
        "opening.event_timestamp as time",
        f"{_VISIT} as kind",
        "struct(opening.source) as touch",
    )


def _purchases(events: DataFrame, lookback_hours: int) -> DataFrame:
    return (
        events.where(is_event_type(PURCHASE))
        .dropna(subset=["user_id", "sale_price", "quantity"])
        .groupBy("user_id", expr("event_timestamp as closes_at"))
        .agg(F.sum(line_cents()).alias("cents"))
        .withColumn(
            "opens_at", add_seconds("closes_at", -lookback_hours * SECONDS_PER_HOUR)
        )
    )


def _union_purchase_markers(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    markers = purchases.selectExpr(
        "*", f"stack(2, opens_at, {_OPENS}, closes_at, {_CLOSES}) as (time, kind)"
    )
    return visits.unionByName(markers, allowMissingColumns=True)


def _build_user_timeline(visits_and_markers: DataFrame, row_count: int) -> OrderedRows:
    return build_ordered_rows(
        visits_and_markers, ["user_id"], ["time", "kind", "session_id"], size=row_count
    )


def _find_attributable_purchases(timeline: OrderedRows) -> DataFrame:
    """Return the purchases that have at least one touch, with their revenue ``share`` per touch."""
    return (
        timeline.before(visits=total(expr(f"int(kind = {_VISIT})")))
        .rows.where(f"kind != {_VISIT}")
        .groupBy("user_id", "opens_at", "closes_at", "cents")
        .agg(expr(f"sum(if(kind = {_CLOSES}, visits, -visits)) as touches"))
        .where("touches > 0")
        # Use a decimal so that adding and then subtracting a share leaves no rounding error in the running sum.
        .withColumn("share", expr("cast(cents / touches as decimal(38, 12))"))
    )


def attribute_revenue(events: DataFrame, lookback_hours: int = 168) -> DataFrame:
    """Compute revenue per source under first-touch, last-touch and linear attribution.

    A purchase's touches are the user's visits that began in the ``lookback_hours`` up to it. Purchases with no touches
    are excluded.
    """
    visits_and_markers, metrics = materialize_with_metrics(
        _union_purchase_markers(
            _aggregate_visits(events), _purchases(events, lookback_hours)
        )
    )
    attributable_purchases = materialize(
        _find_attributable_purchases(
            _build_user_timeline(visits_and_markers, metrics["rows"])
        )
    )

    is_start, is_visit, is_end = (
        col("kind") == kind for kind in (_OPENS, _VISIT, _CLOSES)
    )
    touch, share = col("touch"), col("share")
    attributed = (
        _build_user_timeline(
            _union_purchase_markers(
                visits_and_markers.where(is_visit), attributable_purchases
            ),
            metrics["rows"],
        )
        .before(
            previous_touch=nearest_non_null(touch),
            open_lookbacks=total(when(is_start, 1).when(is_end, -1)),
            owed=total(when(is_start, share).when(is_end, -share)),
        )
        .after(next_touch=nearest_non_null(touch))
        .rows.where(~is_visit | (col("open_lookbacks") > 0))
    )
    attributed_touch = (
        when(is_start, col("next_touch"))
        .when(is_end, col("previous_touch"))
        .otherwise(touch)
    )
    return convert_cents_to_currency(
        attributed.groupBy(attributed_touch["source"].alias("source")).agg(
            sum_or_zero("cents", is_start).alias("first_touch_revenue_cents"),
            sum_or_zero("cents", is_end).alias("last_touch_revenue_cents"),
            sum_or_zero("owed", is_visit).cast("double").alias("linear_revenue_cents"),
        )
    )


def source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per traffic source under three attribution models.

    Each model allocates the same total. A source that is strong in first touch initiates purchases that others convert.
    """
    return attribute_revenue(read_events(spark, data_dir))
