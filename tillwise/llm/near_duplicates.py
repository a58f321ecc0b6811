"""Near-duplicate detection with bottom-k sketches (Broder, 1997).

A text's sketch holds the k smallest hashes of its word shingles under a single hash function. An inverted index on
these hashes provides candidate pairs. Each pair's Jaccard similarity is estimated from the sketch of its union, and
pairs that pass are verified on the full shingle sets. Verified pairs are edges; their connected components are groups.

Posting lists are never expanded into all pairs. Exact duplicates are collapsed first. Each text in a posting list is
then compared only with the list's pivot, its most representative text, which resolves typical groups of any size in
linear time. If a list still spans several groups, exact overlap bounds prune the cross-group pairs. If many candidates
remain, they are verified in passes of increasing size, and groups merged in one pass are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache, partial, reduce
from itertools import accumulate
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillwise.llm.frames import broadcast_if_small, unique_column_name
from tillwise.llm.texts import text_digest, iter_utf8_bytes, iter_ngram_hashes
from tillwise.operators.graph import connected_components
from tillwise.operators.joins import lookup_join
from tillwise.session import changed_settings
from tillwise.sources.scratch import materialize, materialize_with_metrics

# Maximum false-negative probability of the sketch filter for a pair exactly at the similarity threshold.
_MISS_PROBABILITY = 1e-9

# Pairs arrive sorted by one side, so each task caches the shingle sets of its most recent texts.
_SHINGLE_CACHE_SIZE = 64

# Keep Arrow batches small: each pair sends two texts to Python, and several copies of a batch are held off-heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Bitmap size in 64-bit words. Each shared shingle flips one bit, so the Hamming distance between two bitmaps is a
# lower bound on the number of shingles in which the texts differ.
_BITMAP_WORDS = 4

# Growth factor of the comparison budget per cross-group pass, until one pass covers all remaining comparisons.
_BUDGET_GROWTH = 4


class SimilarityConfig(NamedTuple):
    """Minimum Jaccard similarity, shingle length and sketch size. The sketch size only affects performance."""

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    sketch_size: int = 64


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``) and ``kept`` (true for that document).

    The full ``text`` is split on ASCII whitespace, with only A to Z lowercased. A text shorter than a shingle counts
    as one shingle. A null or blank text has no shingles and matches nothing, not even its exact duplicates. The
    threshold is inclusive. Duplicate rows get identical results, rows that share only an id are unrelated, and a null
    id represents a group only if the group has no other id. Empty input gives empty output. Other columns are
    preserved unless an output column has the same name.
    """
    digest_col = unique_column_name(docs, "_digest")
    result_col = unique_column_name(docs, "_verdict")
    text_groups = _group_texts(docs, similarity).select(
        col("digest").alias(digest_col),
        struct("n_shingles", col("keeper.doc_id")).alias(result_col),
    )
    joined = docs.withColumn(digest_col, text_digest("text")).join(
        text_groups, digest_col
    )
    component_id = coalesce(col(result_col).doc_id, "doc_id")
    output_cols = {
        "n_shingles": col(result_col).n_shingles,
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("doc_id")),
    }
    return joined.withColumns(output_cols).drop(digest_col, result_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``kept`` row of each :func:`find_near_duplicates` group unchanged, once even if it is duplicated."""
    grouped, metrics = materialize_with_metrics(
        _group_texts(docs, similarity).where("keeper is not null")
    )
    canonical_keys = broadcast_if_small(
        grouped.select("digest", "keeper"), metrics["rows"], row_bytes=96
    )
    rows = docs.select(
        "doc_id", text_digest("text").alias("digest"), struct("*").alias("row")
    )
    rows = rows.join(canonical_keys, "digest", "left")
    canonical_rows = rows.where(
        "digest = keeper.digest and doc_id <=> keeper.doc_id"
    ).dropDuplicates(["digest"])
    return rows.where("keeper is null").unionByName(canonical_rows).select("row.*")


def _group_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text with its canonical document's id and digest as ``keeper`` (null if ungrouped)."""
    with changed_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        texts = materialize(_sketch_distinct_texts(docs, similarity))
        groups = connected_components(
            materialize(_find_duplicate_edges(docs, texts, similarity))
        )

    members = texts.join(groups, "node", "left").withColumns(
        {
            "is_grouped": expr(
                "component is not null or (copies > 1 and n_shingles > 0)"
            ),
            "component": coalesce("component", "node"),
            "itself": expr("struct(isnull(doc_id) as has_no_id, doc_id, digest)"),
        }
    )
    canonical_keys = (
        members.where("is_grouped")
        .groupBy("component")
        .agg(F.min("itself").alias("keeper"))
    )
    return lookup_join(members, canonical_keys, ["component"], "left").select(
        "digest", "n_shingles", "keeper"
    )


def _find_duplicate_edges(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified ``(src, dst)`` edges to connect each group: pivot edges plus cross-group edges."""
    postings, metrics = materialize_with_metrics(
        _build_inverted_index(texts, similarity), nodes=count_if("is_first")
    )
    indexed_texts = postings.where("is_first").select("node").join(texts, "node")
    contents = materialize(_with_text(indexed_texts, metrics["nodes"], docs))

    pivot_pairs = (
        postings.where("not is_pivot")
        .selectExpr("node as src", "pivot.node as dst", "pivot")
        .distinct()
    )
    edges = materialize(_links_among(pivot_pairs, contents, similarity))
    unresolved = _find_unresolved_nodes(postings, _assign_initial_groups(edges)).join(
        contents, "node"
    )
    return reduce(
        DataFrame.unionByName,
        _find_cross_group_edges(unresolved, contents, similarity),
        edges.drop("pivot"),
    )


def _with_text(texts: DataFrame, num_texts: int, docs: DataFrame) -> DataFrame:
    """Look up one copy of each node's text in ``docs``. ``num_texts`` decides whether the keys are broadcast."""
    text_keys = broadcast_if_small(
        texts.select("node", "digest"), num_texts, row_bytes=48
    )
    matched = (
        docs.select(text_digest("text").alias("digest"), "text")
        .join(text_keys, "digest")
        .drop("digest")
    )
    combined = matched.unionByName(
        texts.select("node", "sketch"), allowMissingColumns=True
    )
    return combined.groupBy("node").agg(
        *[first(name, ignorenulls=True).alias(name) for name in ("text", "sketch")]
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct hashes of a text's shingles in ascending order."""
    *_, ngram_hashes = np.empty(0, np.uint64), *iter_ngram_hashes(
        text.lower().split(), shingle_words
    )
    hashes = np.sort(ngram_hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _bottom_k_sketch(shingle_words: int, k: int | None) -> Column:
    """Sketch the ``text`` column as ``n_shingles`` and the ``k`` smallest hash ``values`` (all if ``k`` is None)."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            _hash_shingles(text, shingle_words) for text in iter_utf8_bytes(texts)
        )
        rows = [(len(hashes), hashes[:k].copy()) for hashes in shingle_sets]
        return pa.array(
            rows, pa.struct({"n_shingles": pa.int64(), "values": pa.list_(pa.int64())})
        )

    return arrow_udf(sketch_batch, "n_shingles bigint, values array<bigint>")("text")


def _sketch_distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with a ``node`` id, ``sketch``, number of ``copies`` and smallest ``doc_id``."""
    sketch = _bottom_k_sketch(similarity.shingle_words, similarity.sketch_size)
    return (
        docs.select("doc_id", text_digest("text").alias("digest"), sketch.alias("set"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            first("set").alias("set"),
        )
        .selectExpr(
            "digest", "doc_id", "copies", "set.n_shingles", "set.values as sketch"
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _min_sketch_matches(sample_size: Column, similarity: SimilarityConfig) -> Column:
    """Return how many hashes in the union's sketch both texts must share. A sketch smaller than k is exact."""
    k = similarity.sketch_size
    threshold = similarity.threshold
    binomial_cdf = accumulate(
        comb(k, i) * threshold**i * (1 - threshold) ** (k - i) for i in range(k + 1)
    )
    full_sketch_cutoff = max(
        1, sum(probability <= _MISS_PROBABILITY for probability in binomial_cdf)
    )
    return least(lit(full_sketch_cutoff), _ceil_fraction(sample_size, threshold))


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    return ceil(count * fraction.numerator / fraction.denominator).cast("int")


def _build_inverted_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index of sketch hashes as ``(value, node, pivot)`` postings.

    Texts that share m hashes must share one outside each text's m - 1 most frequent, so those are not indexed. This
    prefix filter excludes boilerplate unless a text consists mostly of it. The pivot of a posting list is the text
    whose hashes are most widely shared, which places it near the centre of its group.
    """
    node_hashes = texts.select(
        "node", size("sketch").alias("size"), explode("sketch").alias("value")
    )
    by_text = (
        lookup_join(node_hashes, _find_shared_hashes(node_hashes), ["value"])
        .groupBy("node", "size")
        .agg(
            expr("sort_array(collect_list(struct(holders, value))) shared"),
            expr("sum(log(holders)) weight"),
        )
    )
    max_prefix_pos = size("shared") - _min_sketch_matches(col("size"), similarity)
    postings = by_text.where(max_prefix_pos >= 0).select(
        "node",
        expr("round(weight / size, 6) as typicality"),
        posexplode(F.slice("shared.value", 1, max_prefix_pos + 1)).alias(
            "position", "value"
        ),
    )
    pivots = postings.groupBy("value").agg(
        expr("max(struct(typicality, node)) as pivot")
    )
    # Using typicality on both sides of the join lets Spark run the per-text aggregation only once.
    flags = ["struct(typicality, node) = pivot as is_pivot", "position = 0 as is_first"]
    return lookup_join(postings, pivots, ["value"]).selectExpr(
        "value", "node", "pivot", *flags
    )


def _find_shared_hashes(node_hashes: DataFrame) -> DataFrame:
    return (
        node_hashes.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )


def _links_among(
    pairs: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter pairs by their sketch-based Jaccard estimate, then verify the threshold on the full shingle sets."""
    shingle_words = similarity.shingle_words
    threshold = similarity.threshold

    def verify_pairs(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        get_shingles = lru_cache(_SHINGLE_CACHE_SIZE)(
            partial(_hash_shingles, shingle_words=shingle_words)
        )
        results = []
        for left, right in zip(
            map(get_shingles, iter_utf8_bytes(lefts)),
            map(get_shingles, iter_utf8_bytes(rights)),
            strict=True,
        ):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            results.append(overlap >= threshold * (len(left) + len(right) - overlap))
        return pa.array(results, pa.bool_())

    joined = lookup_join(
        pairs,
        contents.selectExpr("node as src", "struct(text, sketch) as left"),
        ["src"],
    )
    joined = lookup_join(
        joined,
        contents.selectExpr("node as dst", "struct(text, sketch) as right"),
        ["dst"],
    )
    union_sketch = F.slice(
        sort_array(array_union("left.sketch", "right.sketch")),
        1,
        similarity.sketch_size,
    )
    num_matches = size(
        array_intersect(union_sketch, array_intersect("left.sketch", "right.sketch"))
    )
    candidates = joined.where(
        num_matches >= _min_sketch_matches(size(union_sketch), similarity)
    )
    return candidates.where(
        arrow_udf(verify_pairs, "boolean")("left.text", "right.text")
    ).select(pairs.columns)


def _assign_initial_groups(edges: DataFrame) -> DataFrame:
    """Label each matched text with its most representative pivot, or that pivot's own pivot if it has one.

    Texts with the same label are guaranteed to be in the same group.
    """
    parents = edges.groupBy(expr("src as node")).agg(
        F.max("pivot")["node"].alias("parent")
    )
    with_grandparents = lookup_join(
        parents, parents.toDF("parent", "grandparent"), ["parent"], "left"
    )
    return with_grandparents.selectExpr(
        "node", "coalesce(grandparent, parent) as component"
    )


def _find_unresolved_nodes(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for texts in posting lists that span several groups.

    Pivots are excluded because they have already been compared with every text in their list.
    """
    members = postings.where("not is_pivot").join(groups, "node", "left")
    members = members.selectExpr(
        "value", "node", "coalesce(component, node) as component"
    )
    status = members.groupBy("value").agg(
        expr("min(component) < max(component) as is_open")
    )
    return (
        lookup_join(members, status.where("is_open"), ["value"], "left_semi")
        .dropDuplicates(["node"])
        .drop("value")
    )


def _find_cross_group_edges(
    unresolved: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``(src, dst)`` group labels that together connect all groups sharing a verified pair.

    One edge is enough to merge two groups, and a text on the periphery of a large group usually has many. While the
    comparisons far outnumber the prefix index rows, each pass therefore verifies only a sample, and the groups it
    merges are not compared again. The final pass verifies the remainder, so sampling affects cost but never the result.
    """
    prefixes, metrics = materialize_with_metrics(
        _build_prefix_index(unresolved, similarity)
    )
    budget = metrics["rows"]

    def find_group_edges(candidates: DataFrame, postings: DataFrame) -> DataFrame:
        edges = _links_among(
            _generate_candidate_pairs(candidates, postings, similarity),
            contents,
            similarity,
        )
        return edges.selectExpr("component as src", "other_component as dst")

    while True:
        candidates, metrics = materialize_with_metrics(
            _find_candidates_outside_largest_group(prefixes, similarity),
            comparisons=F.sum("members"),
        )
        comparisons = metrics["comparisons"] or 0
        if comparisons <= budget * _BUDGET_GROWTH:
            yield find_group_edges(candidates, prefixes)
            return
        is_sampled = pmod(xxhash64("node", lit(budget)), lit(comparisons)) < budget
        edges = materialize(find_group_edges(candidates, prefixes.where(is_sampled)))
        yield edges
        merged = lookup_join(
            prefixes,
            connected_components(edges).toDF("component", "merged"),
            ["component"],
            "left",
        )
        prefixes = materialize(
            merged.withColumn("component", coalesce("merged", "component")).drop(
                "merged"
            )
        )
        budget *= _BUDGET_GROWTH


def _build_prefix_index(
    unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index enough of each text's rarest shared shingles that near-duplicates have one in common (Xiao et al., 2008).

    Each row has the number of shingles the text shares with others (``n_shared``), their ``bitmap``, and the number
    remaining from this shingle onwards (``rest``) in ascending order of frequency.
    """
    shingle_sets = unresolved.select(
        "node",
        "component",
        _bottom_k_sketch(similarity.shingle_words, None).alias("set"),
    )
    shingle_sets = materialize(
        shingle_sets.selectExpr(
            "node", "component", "set.n_shingles as size", "set.values"
        )
    )
    node_hashes = shingle_sets.select(
        "node", "component", "size", explode("values").alias("value")
    )
    bitmap = [
        expr(
            f"bit_xor(if(pmod(value >> 6, {_BITMAP_WORDS}) = {word}, 1L << int(value & 63), 0))"
        )
        for word in range(_BITMAP_WORDS)
    ]
    by_text = (
        lookup_join(node_hashes, _find_shared_hashes(node_hashes), ["value"])
        .groupBy("node", "component", "size")
        .agg(
            expr("sort_array(collect_list(struct(holders, value))).value shared"),
            array(*bitmap).alias("bitmap"),
        )
        .withColumn("n_shared", size("shared"))
    )
    max_prefix_pos = col("n_shared") - _ceil_fraction(col("size"), similarity.threshold)
    node_cols = ["node", "component", "size", "n_shared", "bitmap"]
    postings = by_text.where(max_prefix_pos >= 0).select(
        *node_cols, posexplode(F.slice("shared", 1, max_prefix_pos + 1))
    )
    return postings.selectExpr("col as value", *node_cols, "n_shared - pos as rest")


def _min_overlap(other_size_col: str, similarity: SimilarityConfig) -> Column:
    return _ceil_fraction(
        col("size") + col(other_size_col),
        similarity.threshold / (1 + similarity.threshold),
    )


def _find_candidates_outside_largest_group(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return postings outside their list's largest group that could overlap enough with one of its ``members``."""
    group_stats = prefixes.groupBy("value", "component").agg(
        F.count("*").alias("members"), F.min("size").alias("size")
    )
    list_stats = group_stats.groupBy("value").agg(
        expr("max(struct(members, component)).component as largest"),
        F.min("size").alias("least_size"),
        F.sum("members").alias("members"),
    )
    candidates = lookup_join(prefixes, list_stats, ["value"]).where(
        "component != largest"
    )
    return candidates.where(col("rest") >= _min_overlap("least_size", similarity))


def _generate_candidate_pairs(
    candidates: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-group pairs that pass two exact upper bounds on overlap, both applied inside the join.

    Positional filter: two texts share at most the smaller ``rest`` at their first common shingle. Bitmap filter: each
    differing bit implies a shingle that only one of the texts has (Sandes, Teodoro and Melo, 2017).
    """
    others = postings.withColumnsRenamed(
        {name: f"other_{name}" for name in postings.columns if name != "value"}
    )
    hamming_dist = sum(
        expr(f"bit_count(bitmap[{word}] ^ other_bitmap[{word}])")
        for word in range(_BITMAP_WORDS)
    )
    max_overlap = least(
        "rest",
        "other_rest",
        (col("n_shared") + col("other_n_shared") - hamming_dist) / 2,
    )
    return (
        lookup_join(others, candidates, ["value"])
        .where("other_component = largest or other_component < component")
        .where(max_overlap >= _min_overlap("other_size", similarity))
        .selectExpr("node as src", "other_node as dst", "component", "other_component")
        .distinct()
    )
