"""Range partitioning of skewed keys into slices that are contiguous in sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tillwise.functions.evaluation import prevent_inlining
from tillwise.session import shuffle_partitions
from tillwise.sources.scratch import materialize_with_metrics

# Session config for the minimum target rows per slice. Inputs up to this size skip sampling entirely.
MIN_SLICE_ROWS_SETTING = "spark.tillwise.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = "250000"

# Slices are hash-partitioned across tasks, so balancing the load takes several per task and more per core.
_SLICES_PER_TASK = 2
_SLICES_PER_CORE = 8
_SAMPLES_PER_SLICE = 20

# Columns added by slicing: the slice id within the key, and whether the key was split into multiple slices.
SLICE = "_slice"
IS_BOUNDARY = "_is_cut"


def is_boundary_slice() -> Column:
    """Return whether the row is in a boundary slice, where all rows tie. A large run of ties always gets its own."""
    return col(SLICE) % 2 == 1


def slice_skewed_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int
) -> DataFrame | None:
    """Add the slice columns to ``df``, which has about ``size`` rows. Return None if no key needs splitting."""
    rows_per_slice = _rows_per_slice(df.sparkSession, size)
    if size <= rows_per_slice:
        return None

    keyed_df = df.withColumns({"_key": xxhash64(*keys), "_position": struct(*order_by)})
    boundaries, metrics = materialize_with_metrics(
        _sample_slice_boundaries(keyed_df, rows_per_slice),
        most_cuts=F.max(F.size("_cuts")),
    )
    if not metrics["rows"]:
        return None
    # There are only a few boundaries per task in total, so the broadcast is bounded by the cluster size.
    with_boundaries = keyed_df.join(broadcast(boundaries), "_key", "left")
    return _assign_slice_ids(with_boundaries, metrics["most_cuts"]).select(
        *df.columns, SLICE, IS_BOUNDARY
    )


def _rows_per_slice(spark: SparkSession, size: int) -> int:
    num_tasks = shuffle_partitions(spark)
    num_cores = spark.sparkContext.defaultParallelism
    num_slices = max(num_tasks * _SLICES_PER_TASK, num_cores * _SLICES_PER_CORE)
    return max(
        size // num_slices,
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, _DEFAULT_MIN_SLICE_ROWS)),
    )


def _sample_slice_boundaries(keyed_df: DataFrame, rows_per_slice: int) -> DataFrame:
    """Estimate sorted slice boundaries about ``rows_per_slice`` rows apart for each skewed key.

    A fixed number of rows is sampled per slice, so the sample size does not grow with the data.
    """
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    # Deduplicate by comparing adjacent elements, because array_distinct is quadratic for structs.
    return (
        keyed_df.sample(stride / rows_per_slice, seed=0)
        .groupBy("_key")
        .agg(sort_array(collect_list("_position")).alias("sample"))
        .where(F.size("sample") > stride)
        .withColumn(
            "marks",
            prevent_inlining(
                expr(f"filter(sample, (position, i) -> i > 0 and i % {stride} = 0)")
            ),
        )
        .selectExpr(
            "_key",
            "filter(marks, (position, i) -> not position <=> get(marks, i - 1)) as _cuts",
        )
    )


def _assign_slice_ids(df: DataFrame, max_boundaries: int) -> DataFrame:
    """Assign slice id 2n to rows between the n-th boundary and the next, and 2n - 1 to rows exactly on the n-th.

    The binary search is unrolled because Spark generates code for projections but interprets lambdas.
    """
    df = df.withColumn("_passed", lit(0))
    for stride in [2**power for power in reversed(range(max_boundaries.bit_length()))]:
        increment = f"if(get(_cuts, _passed + {stride - 1}) <= _position, {stride}, 0)"
        df = df.withColumn("_passed", expr(f"_passed + {increment}"))
    slice_id = expr("2 * _passed - int(get(_cuts, _passed - 1) <=> _position)")
    return df.withColumn(IS_BOUNDARY, isnotnull("_cuts")).withColumn(
        SLICE, prevent_inlining(slice_id)
    )
