"""As-of join: match each row to the nearest earlier or later row of another table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when, xxhash64

from tillwise.operators.ordered import nearest_non_null, build_ordered_rows


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    direction: Literal["backward", "forward"] = "backward",
    allow_equal: bool = True,
    size: int | None = None,
) -> DataFrame:
    """Join each left row to the nearest right row in ``direction`` with the same keys. Unmatched rows get nulls.

    The right side must be unique on keys and time; null keys and times never match. Both sides are unioned into one
    timeline and the right rows are forward- or back-filled, so the work is linear even if a key is hot on both sides.
    If both are cheap to re-read, pass their combined row count as ``size`` to avoid materializing the timeline.
    """
    is_backward = {"backward": True, "forward": False}[direction]
    # On equal timestamps, sort the right row into the left row's window frame only if exact matches are allowed.
    right_sort_order = -1 if is_backward == allow_equal else 1
    value_cols = [name for name in right.columns if name not in keys]
    tagged_left = left.withColumns(
        {"_time": col(left_time), "_turn": lit(0), "_tie": xxhash64(*left.columns)}
    )
    tagged_right = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        col(right_time).alias("_time"),
        lit(right_sort_order).alias("_turn"),
        struct(*value_cols).alias("_offer"),
    )
    timeline = build_ordered_rows(
        tagged_left.unionByName(tagged_right, allowMissingColumns=True),
        keys,
        ["_time", "_turn", "_tie"],
        size=size,
    )
    matched = (timeline.before if is_backward else timeline.after)(
        _match=nearest_non_null(col("_offer"))
    ).rows
    match = when(isnotnull("_time"), col("_match"))
    return matched.where("_turn = 0").select(
        *left.columns, *[match[name].alias(name) for name in value_cols]
    )
