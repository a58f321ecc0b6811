"""Mixing sources along a curriculum, in which each source's weight changes over the course of training.

The integral of a source's weight decides how many tokens it contributes. Its documents are shuffled and laid end to
end, epoch after epoch, and a document is due at the moment when the source's cumulative demand reaches its middle.
Sorting by these moments gives the training order. Only built-in expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tillwise.llm.frames import unique_column_name
from tillwise.llm.texts import word_count
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordered import build_ordered_rows, total
from tillwise.session import shuffle_partitions
from tillwise.sources.scratch import materialize, materialize_with_metrics

# A source's shuffled order is cut into this many stretches per task, so that one source keeps all tasks busy.
_RANGES_PER_TASK = 8


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Deal the schedules of ``cycle`` in turn to the documents' sources, taken by code point with null last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    numbered = (
        build_ordered_rows(sources, [], ["is_null", "source"])
        .before(rank=total(lit(1)))
        .rows
    )
    schedules = array(
        *[lit([float(weight) for weight in weights]) for weights in cycle]
    )
    turn = (coalesce("rank", lit(0)) % len(cycle)).cast("int")
    return numbered.select("source", get(schedules, turn).alias("weights"))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, the ``source_size``, the source's ``target`` and the document's training ``positions``.

    ``schedules`` has a ``source`` and its ``weights`` at evenly spaced moments from the start to the end of training,
    between which the weight changes linearly. The sources share ``budget`` times all words in proportion to the
    integrals. None gives more than ``max_epochs`` times its size, and the others make up for it by weight. Positions
    run from 0 to 1, one for each time the document is taken. Documents are taken whole, so a source misses its target
    by at most half of one.

    A null source is a source like any other. One without a schedule is not taken, nor is a null or wordless text. Null
    and negative weights count as 0, and of several schedules for a source the greatest holds. Repeated rows are
    separate documents. The order is a hash of ``seed``, ``doc_id`` (which may be null) and ``text``, so reruns agree on
    any cluster. No rows give none. Other columns pass through unless a result has their name.
    """
    working = [
        unique_column_name(docs, name)
        for name in ("_size", "_order", "_stretch", "_plan", "_middle")
    ]
    size, order, stretch, plan, middle = working
    stretch_bits = (
        shuffle_partitions(docs.sparkSession) * _RANGES_PER_TASK
    ).bit_length()
    keyed = docs.withColumns(
        {size: word_count("text"), order: xxhash64(lit(seed), "doc_id", "text")}
    )
    number = shiftright(order, 64 - stretch_bits).alias("number")

    stretches = materialize(
        keyed.groupBy("source", number).agg(F.sum(size).alias("size"))
    )
    sources = _allocate_budget(
        _integrate_schedules(stretches, schedules), budget, max_epochs
    )
    words_before = F.sum("size").over(
        Window.partitionBy("source").orderBy("number")
    ) - col("size")
    plans = lookup_join(
        stretches.withColumn("offset", words_before), sources, ["source"]
    ).select(
        concat_ws(" ", "number", "source").alias(stretch),
        struct("offset", "source_size", "target", "weights", "areas").alias(plan),
    )

    up_to_here = (
        Window.partitionBy(stretch)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = keyed.withColumn(stretch, concat_ws(" ", number, "source")).join(
        plans, stretch
    )
    placed = placed.withColumn(
        middle, col(plan).offset + F.sum(size).over(up_to_here) - col(size) / 2
    )
    results = {
        "size": col(size),
        "source_size": col(plan).source_size,
        "target": col(plan).target,
        "positions": _compute_training_positions(
            col(middle), col(size), col(plan), max_epochs
        ),
    }
    return placed.withColumns(results).drop(*working)


def explode_in_training_order(planned: DataFrame) -> DataFrame:
    """One row for each time that a planned document is taken, range-sorted by its ``position`` and then by id."""
    return (
        planned.withColumn("position", explode("positions"))
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs``, unchanged, as often as :func:`plan_curriculum` takes them and in training order."""
    wrapped = docs.select("doc_id", "source", "text", struct("*").alias("row"))
    return explode_in_training_order(
        plan_curriculum(wrapped, schedules, budget, max_epochs, seed)
    ).select("row.*")


def _integrate_schedules(stretches: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each source's size, its weights and the ``areas`` under them up to each of their moments."""
    sizes = stretches.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = schedules.groupBy("source").agg(
        F.max(col("weights").cast("array<double>")).alias("weights")
    )
    usable = """transform(
        if(size(weights) > 1, weights, array_repeat(get(weights, 0), 2)), weight -> greatest(nanvl(weight, 0D), 0D))"""
    trapezoids = """aggregate(
        sequence(1, size(weights) - 1),
        array(0D),
        (areas, i) -> array_append(areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2 / (size(weights) - 1)))"""
    sources = lookup_join(sizes, given, ["source"], "left")
    return sources.withColumn("weights", expr(usable)).withColumn(
        "areas", expr(trapezoids)
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add the ``target``: the source's area times a common level, or its cap if that is less.

    Sources reach their caps in the order of cap over area. Supposing that just those before a given one are capped
    gives a level that is never too high, and is right for one of them, so the highest of these levels is the true one.
    """
    sources = sources.withColumns(
        {"area": element_at("areas", -1), "cap": col("source_size") * max_epochs}
    )
    sources, found = materialize_with_metrics(
        sources.withColumn("full_at", try_divide("cap", "area")),
        words=F.sum("source_size"),
    )
    by_fullness = build_ordered_rows(
        sources.where("area > 0"), [], ["full_at", "source"], size=found["rows"]
    )
    # Decimal sums do not depend on the order of addition, so neither do the targets.
    exact_area = col("area").cast("decimal(28, 12)")
    others = (
        by_fullness.before(capped=total(col("cap"))).after(open=total(exact_area)).rows
    )
    unshared = budget * (found["words"] or 0) - coalesce("capped", lit(0))
    level = (
        others.agg(F.max(unshared / expr("area + coalesce(open, 0)"))).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", least(col("cap").cast("double"), col("area") * level)
    )


def _compute_training_positions(
    middle: Column, size: Column, plan: Column, max_epochs: int
) -> Column:
    """For each epoch in which the target covers the document's middle, the moment at which the demand gets there."""
    demands = transform(
        lit(list(range(max_epochs))), lambda epoch: middle + epoch * plan.source_size
    )
    taken = F.filter(demands, lambda demand: (size > 0) & (demand <= plan.target))
    return transform(
        taken,
        lambda demand: _invert_schedule_integral(
            demand / plan.target * element_at(plan.areas, -1), plan
        ),
    )


def _invert_schedule_integral(area: Column, plan: Column) -> Column:
    """Invert the integral: find the linear piece in which it reaches ``area``, and solve that piece's quadratic."""
    pieces = F.size(plan.weights) - 1
    piece = F.size(F.filter(plan.areas, lambda reached: reached < area)) - 1
    rest = (area - get(plan.areas, piece)) * pieces
    weight = get(plan.weights, piece)
    slope = get(plan.weights, piece + 1) - weight
    within = (
        2
        * rest
        / (weight + sqrt(greatest(weight * weight + 2 * slope * rest, lit(0.0))))
    )
    return (piece + least(within, lit(1.0))) / pieces
