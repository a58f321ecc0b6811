"""Sharding by vector bin packing, which balances bytes, tokens and rows together and co-locates identical texts.

Each group goes to the shard whose residual capacity has the highest dot product with the group's load (Panigrahy et
al., 2011). This heuristic is sequential, so it runs in two stages. The few groups that are heavy relative to a shard
are placed first. The rest are hash-partitioned into lanes, and each lane runs as a separate task that packs its groups
into its share of the remaining capacity.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillwise.llm.frames import unique_column_name
from tillwise.llm.texts import null_to_empty, text_digest, word_count
from tillwise.sources.scratch import materialize, materialize_with_metrics

LOAD_COLUMNS = ["bytes", "tokens", "rows"]

# Relative weight of each load dimension when they cannot all be balanced.
DEFAULT_PRIORITIES = (16.0, 4.0, 1.0)

# Fraction by which a shard may exceed its target bytes in order to balance tokens and rows.
_BYTES_TOLERANCE = 0.005

_ID_BYTES = 8

# Salt buckets used to count and number a text's duplicates, so that no single task handles all of a large group.
_CELLS_PER_GROUP = 4096

# A group is heavy if it exceeds this fraction of a shard in any dimension, which bounds the number of heavy groups.
_HEAVY_LOAD_FRACTION = 1 / 256
_HEAVY_LANE = -1


def stored_bytes(text: Column | str = "text") -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 for null) plus its id."""
    return octet_length(null_to_empty(text)).cast("bigint") + _ID_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tokens: Column | None = None,
    priorities: Sequence[float] = DEFAULT_PRIORITIES,
    groups_per_lane: int = 50_000,
) -> DataFrame:
    """Add each document's zero-based ``shard`` and its ``slot``, a contiguous row index within the shard.

    ``tokens`` is the document's token count (0 for null) and defaults to the word count of ``text``. Identical texts
    form a group and share a shard, with null treated as empty. A group is split only if it exceeds a shard's capacity
    and has more rows than there are shards. A single text is never split, however long.

    Ties go to the lowest shard, and the result is independent of row order and cluster configuration. Duplicate rows
    and rows with a null ``doc_id`` get their own slots. Empty input gives empty output, and small inputs leave some
    shards empty. Other columns are preserved unless an output column has the same name.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col = unique_column_name(docs, "_cell")
    pos_col = unique_column_name(docs, "_place")
    salt = pmod(xxhash64("doc_id"), lit(_CELLS_PER_GROUP))
    salted = docs.withColumn(
        key_col, struct(text_digest("text").alias("digest"), salt.alias("salt"))
    )

    token_count = (
        word_count("text")
        if tokens is None
        else coalesce(tokens.cast("bigint"), lit(0))
    )
    loads = salted.select(
        f"{key_col}.*",
        stored_bytes().alias("bytes"),
        token_count.alias("tokens"),
        expr("1L as rows"),
    )
    buckets, metrics = materialize_with_metrics(
        loads.groupBy("digest", "salt").agg(*_load_aggregates()),
        **{f"all_{load}": F.sum(load) for load in LOAD_COLUMNS},
    )
    capacity = np.array(
        [max(metrics[f"all_{load}"] or 0, 1) / num_shards for load in LOAD_COLUMNS]
    )

    buckets = _split_oversized_groups(buckets, capacity, num_shards)
    groups = materialize(buckets.groupBy("digest", "part").agg(*_load_aggregates()))
    num_lanes = metrics["rows"] // groups_per_lane + 1
    assignments = _apply_lane_offsets(
        materialize(
            _bin_pack_groups(
                groups, capacity, num_shards, np.array(priorities), num_lanes
            )
        )
    )

    positions = buckets.join(assignments, ["digest", "part"]).select(
        struct("digest", "salt").alias(key_col),
        expr("struct(shard, first_slot + rows_before as slot)").alias(pos_col),
    )
    rank = row_number().over(Window.partitionBy(key_col).orderBy("doc_id")) - 1
    sharded = salted.join(positions, key_col).withColumns(
        {"shard": col(pos_col).shard, "slot": col(pos_col).slot + rank}
    )
    return sharded.drop(key_col, pos_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by ``shard`` with files in ``slot`` order."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _load_aggregates() -> list[Column]:
    return [F.sum(load).alias(load) for load in LOAD_COLUMNS]


def _max_capacity_fraction(capacity: np.ndarray) -> Column:
    return greatest(
        *[
            col(load) / float(limit)
            for load, limit in zip(LOAD_COLUMNS, capacity, strict=True)
        ]
    )


def _split_oversized_groups(
    buckets: DataFrame, capacity: np.ndarray, num_shards: int
) -> DataFrame:
    """Split oversized groups by salt, adding each bucket's ``part`` and its row offset in it as ``rows_before``."""
    groups = buckets.groupBy("digest").agg(*_load_aggregates())
    oversized = groups.where(
        (_max_capacity_fraction(capacity) > 1) & (col("rows") > num_shards)
    )
    # Safe to broadcast: in each dimension, fewer than num_shards groups can exceed a shard's capacity.
    flagged = buckets.join(
        broadcast(oversized.selectExpr("digest", "true as is_cut")), "digest", "left"
    )
    row_offset = F.sum("rows").over(
        Window.partitionBy("digest", "part").orderBy("salt")
    ) - col("rows")
    return flagged.withColumn("part", expr("if(is_cut, salt, 0)")).withColumn(
        "rows_before", row_offset
    )


def _bin_pack_groups(
    groups: DataFrame,
    capacity: np.ndarray,
    num_shards: int,
    priorities: np.ndarray,
    num_lanes: int,
) -> DataFrame:
    """Assign each group a ``lane``, a ``shard`` and a ``first_slot``, its row offset within that lane and shard."""
    schema = "digest binary, part long, bytes long, tokens long, rows long, lane int, shard int, first_slot long"

    def pack_groups(
        subset: DataFrame, lane: Column, shard_shares: np.ndarray | None
    ) -> DataFrame:
        def pack_lane(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(["bytes", "digest", "part"], ascending=False)
            loads = pdf[LOAD_COLUMNS].to_numpy() / capacity
            residual = (
                np.ones((num_shards, len(LOAD_COLUMNS)))
                if shard_shares is None
                else shard_shares * loads.sum(axis=0)
            )
            pdf["shard"] = _place_greedily(loads, residual, priorities)
            return pdf.assign(
                first_slot=pdf.groupby("shard")["rows"].cumsum() - pdf["rows"]
            )

        return (
            subset.withColumn("lane", lane.cast("int"))
            .groupBy("lane")
            .applyInPandas(pack_lane, schema)
        )

    is_heavy = _max_capacity_fraction(capacity) > _HEAVY_LOAD_FRACTION
    heavy_groups = materialize(
        pack_groups(groups.where(is_heavy), lit(_HEAVY_LANE), None)
    )
    remaining = np.ones((num_shards, len(LOAD_COLUMNS)))
    for shard, *used in (
        heavy_groups.groupBy("shard").agg(*_load_aggregates()).collect()
    ):
        remaining[shard] -= used / capacity
    remaining = remaining.clip(min=np.finfo(float).eps)
    lane = pmod(xxhash64("digest", "part"), lit(num_lanes))
    return heavy_groups.unionByName(
        pack_groups(groups.where(~is_heavy), lane, remaining / remaining.sum(axis=0))
    )


def _place_greedily(
    loads: np.ndarray, residual: np.ndarray, priorities: np.ndarray
) -> np.ndarray:
    """Assign each load in order to the shard with the highest dot product among those with enough free bytes.

    Falls back to the shard with the most free bytes if none has enough. Updates ``residual`` in place.
    """
    assignments = np.empty(len(loads), np.int32)
    free_bytes = residual[:, 0]
    tolerance = _BYTES_TOLERANCE * free_bytes.mean()
    for index, (load, weighted_load) in enumerate(
        zip(loads, loads * priorities, strict=True)
    ):
        fits = free_bytes >= min(load[0] - tolerance, free_bytes.max())
        assignments[index] = shard = np.where(
            fits, residual @ weighted_load, -np.inf
        ).argmax()
        residual[shard] -= load
    return assignments


def _apply_lane_offsets(assignments: DataFrame) -> DataFrame:
    """Offset each lane's slots by the row count of the preceding lanes in the same shard."""
    lane_offset = F.sum("rows").over(Window.partitionBy("shard").orderBy("lane")) - col(
        "rows"
    )
    offsets = assignments.groupBy("shard", "lane").agg(F.sum("rows").alias("rows"))
    offsets = offsets.select("shard", "lane", lane_offset.alias("offset"))
    return assignments.join(offsets, ["shard", "lane"]).selectExpr(
        "digest", "part", "shard", "first_slot + offset as first_slot"
    )
