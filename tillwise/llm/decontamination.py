"""Benchmark decontamination: find and remove corpus passages that overlap with test items.

Hashes of the items' normalised word n-grams are broadcast and each document's n-grams are looked up in them, so the
corpus is scanned without a shuffle. Every hash match is verified against the actual words to rule out collisions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    expr,
    isnotnull,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.frames import unique_column_name
from tillwise.llm.texts import iter_utf8_bytes, iter_ngram_hashes
from tillwise.operators.ordered import build_ordered_rows, total
from tillwise.sources.scratch import materialize, materialize_with_metrics

# A word is a run of digits, ASCII letters and non-ASCII characters. Only A to Z are lowercased.
_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALISATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "words": pa.list_(_SPAN_TYPE),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)
_SPANS_DDL = "array<struct<start: int, end: int>>"
_MATCHES_DDL = f"struct<n_words: bigint, words: {_SPANS_DDL}, spans: {_SPANS_DDL}, item_ids: array<string>>"

# Number of leading hash bits used to prefilter n-grams, which cheaply rejects nearly all non-matches.
_FILTER_BITS = 24
_FILTER_SHIFT = np.uint64(64 - _FILTER_BITS)


class _NgramIndex(NamedTuple):
    """Benchmark n-grams sorted by hash. Each row of ``places`` is an item index and a range in its normalised text."""

    hashes: np.ndarray
    places: np.ndarray
    texts: list[bytes]
    item_ids: list[str | None]
    lengths: set[int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add columns describing the overlap of each ``text`` with the ``benchmark`` rows of ``item_id`` and ``text``.

    Each item is split into n-grams of ``window`` words; a shorter item forms a single n-gram. The added columns are
    ``n_words``, ``n_hit`` (words covered by a matching n-gram), ``spans`` (their zero-based, end-exclusive code point
    ranges), ``item_ids`` (matching IDs as sorted strings) and ``contaminated`` (true if at least one word and at least
    ``min_percent`` percent of the words match).

    Each broadcast holds at most ``block_bytes`` of items plus one extra item. A larger benchmark requires one pass over
    the corpus per block and produces the same result.

    Null and empty texts have no words in either input, and texts are searched in full regardless of length. Items with
    a null ID are matched but omitted from ``item_ids``. Duplicate items count once, duplicate documents get identical
    results, an empty benchmark matches nothing, and an empty corpus produces no rows. Other columns pass through unless
    a result column has the same name.
    """
    matches_col_name = unique_column_name(docs, "_found")
    docs = docs.withColumn(matches_col_name, lit(None).cast(_MATCHES_DDL))
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_idx:
            docs = materialize(docs)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_ngram_index(items, window))
        )
        docs = docs.withColumn(
            matches_col_name, _make_scan_udf(broadcast_index)("text", matches_col_name)
        )

    matches = col(matches_col_name)
    n_hit = aggregate(
        matches.words,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    result_columns = {
        "n_words": matches.n_words,
        "n_hit": n_hit,
        "spans": matches.spans,
        "item_ids": matches.item_ids,
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * matches.n_words),
    }
    return docs.withColumns(result_columns).drop(matches_col_name)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    annotated_docs = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return annotated_docs.where(~col("contaminated")).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, keeping all rows and preserving nulls."""
    annotated_docs = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    clean_segments_sql = """zip_with(
        array_prepend(spans.end, 0),
        array_append(spans.start, length(text)),
        (start, end) -> substring(text, start + 1, end - start))"""
    clean_text = when(isnotnull("text"), concat_ws("", expr(clean_segments_sql)))
    return annotated_docs.select(
        col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Sequence[tuple[str | None, str]]]:
    """Collect distinct items to the driver in blocks of about ``block_bytes``, always yielding at least one block."""
    items = (
        benchmark.selectExpr("string(item_id)", "text")
        .where("text is not null")
        .distinct()
    )
    items = build_ordered_rows(
        items.withColumn("order", xxhash64("item_id", "text")), [], ["order"]
    )
    items = items.before(offset=total(octet_length("text"))).rows
    items, metrics = materialize_with_metrics(
        items.withColumn("block", expr(f"coalesce(offset, 0) div {block_bytes}")),
        blocks=collect_set("block"),
    )
    for block in metrics["blocks"] or [0]:
        yield items.where(col("block") == block).select("item_id", "text").collect()


def _build_ngram_index(
    items: Sequence[tuple[str | None, str]], ngram_size: int
) -> _NgramIndex:
    hashes = [np.empty(0, np.uint64)]
    locations = [np.empty((0, 3), np.int32)]
    texts = []
    lengths = set()
    for item_idx, (_, text) in enumerate(items):
        words = text.encode().translate(_NORMALISATION_TABLE).split()
        texts.append(b" ".join(words))
        if length := min(ngram_size, len(words)):
            *_, ngram_hashes = iter_ngram_hashes(words, length)
            word_offsets = np.cumsum([0, *(len(word) + 1 for word in words)])
            item_locations = [
                np.full(len(ngram_hashes), item_idx),
                word_offsets[:-length],
                word_offsets[length:] - 1,
            ]
            hashes.append(ngram_hashes)
            locations.append(np.column_stack(item_locations).astype(np.int32))
            lengths.add(length)
    all_hashes = np.concatenate(hashes)
    order = all_hashes.argsort()
    return _NgramIndex(
        all_hashes[order],
        np.concatenate(locations)[order],
        texts,
        [item[0] for item in items],
        lengths,
    )


def _make_scan_udf(broadcast_index: Broadcast) -> Callable[[str, str], Column]:
    """Create an Arrow UDF that matches a text against the broadcast index and merges in its previous matches."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = _NgramIndex(*broadcast_index.value)
        prefix_filter = np.zeros(2**_FILTER_BITS, bool)
        prefix_filter[index.hashes >> _FILTER_SHIFT] = True
        for texts, previous_matches in batches:
            pairs = zip(
                iter_utf8_bytes(texts), previous_matches.to_pylist(), strict=True
            )
            yield pa.array(
                [
                    _find_matches(text, previous, index, prefix_filter)
                    for text, previous in pairs
                ],
                _MATCHES_TYPE,
            )

    return arrow_udf(scan, _MATCHES_DDL)


def _find_matches(
    text: bytes,
    previous_matches: dict | None,
    index: _NgramIndex,
    prefix_filter: np.ndarray,
) -> tuple:
    words = text.translate(_NORMALISATION_TABLE).split()
    hits = (
        [(span["start"], span["end"]) for span in previous_matches["words"]]
        if previous_matches
        else []
    )
    item_ids = set(previous_matches["item_ids"] if previous_matches else ())
    item_ids_by_ngram: dict[bytes, set[str | None]] = {}
    for length, hashes in enumerate(
        iter_ngram_hashes(words, max(index.lengths, default=0)), 1
    ):
        if length in index.lengths:
            for start in prefix_filter[hashes >> _FILTER_SHIFT].nonzero()[0].tolist():
                ngram = b" ".join(words[start : start + length])
                if ngram not in item_ids_by_ngram:
                    item_ids_by_ngram[ngram] = _find_matching_item_ids(
                        ngram, hashes[start], index
                    )
                    item_ids |= item_ids_by_ngram[ngram]
                if item_ids_by_ngram[ngram]:
                    hits.append((start, start + length))
    word_spans = _merge_spans(hits)
    bounds = (
        [word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))]
        if word_spans
        else []
    )
    return (
        len(words),
        word_spans,
        [(bounds[start][0], bounds[end - 1][1]) for start, end in word_spans],
        sorted(item_ids - {None}),
    )


def _find_matching_item_ids(
    ngram: bytes, ngram_hash: np.uint64, index: _NgramIndex
) -> set[str | None]:
    """Return the IDs of the items indexed under this n-gram, comparing the text to rule out hash collisions."""
    left = index.hashes.searchsorted(ngram_hash)
    right = index.hashes.searchsorted(ngram_hash, "right")
    locations = index.places[left:right].tolist()
    return {
        index.item_ids[item_idx]
        for item_idx, start, end in locations
        if index.texts[item_idx][start:end] == ngram
    }


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
