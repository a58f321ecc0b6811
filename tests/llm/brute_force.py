"""Brute-force reference implementations of the exact operators, independent of the production code."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def compute_text_metrics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(eight_grams := ngrams(tokens, 8))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(eight_grams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWER))
    return set(ngrams(tokens, min(5, len(tokens)))) if tokens else set()


def find_connected_components(texts: Mapping[int, str | None]) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component, comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if components[left_id] is not components[right_id]:
            overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
            if 100 * overlap >= 75 * (
                len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
            ):
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def compute_contamination(
    texts: Mapping[int, str | None], items: list[tuple[int, str | None]]
) -> dict[int, tuple]:
    """Return the word count, contaminated word count and matching benchmark item IDs for each document ID."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
        )

    inverted_index = defaultdict(set)
    for item_id, text in items:
        if item_tokens := tokenize(text):
            for ngram in ngrams(item_tokens, min(13, len(item_tokens))):
                inverted_index[ngram].add(str(item_id))
    results = {}
    ngram_lengths = set(map(len, inverted_index))
    for doc_id, text in texts.items():
        doc_tokens = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(ngrams(doc_tokens, length)):
                if ngram in inverted_index:
                    matched_positions.update(range(start, start + length))
                    item_ids |= inverted_index[ngram]
        results[doc_id] = (len(doc_tokens), len(matched_positions), sorted(item_ids))
    return results


def targets(sizes: Mapping, weights: Mapping, max_epochs: int = 3) -> dict:
    """Allocate the word budget by source weight, redistributing the excess until no source exceeds its epoch cap."""
    capped: set = set()
    while True:
        budget = sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        quotas = {
            source: Fraction(budget * weights[source], uncapped_weight)
            for source in sizes
            if source not in capped
        }
        if not (
            over_cap := {
                source
                for source, quota in quotas.items()
                if quota > max_epochs * sizes[source]
            }
        ):
            return {
                source: float(quotas.get(source, max_epochs * sizes[source]))
                for source in sizes
            }
        capped |= over_cap
