"""Language identification by mixture inference, following Lui, Lau and Baldwin (2014).

Each language is modelled as a distribution over hashed byte n-grams, counted over all labelled text. A document is a
sequence of short segments, each drawn from one of its languages. Expectation-maximisation (EM) estimates the language
proportions, and a penalised likelihood selects the number of languages in the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, isnotnull

from tillwise.llm.frames import expand_struct
from tillwise.llm.texts import (
    HASH_MULTIPLIER,
    null_to_empty,
    iter_utf8_bytes,
    sanitize_utf8,
)
from tillwise.sources.scratch import materialize

UNDETERMINED = "und"

_ORDERS = (2, 4)
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_SMOOTHING = 0.02
_SEGMENT_BYTES = 24
_EM_STEPS = 8

# Texts are processed in chunks of about this size to bound the memory used by intermediate arrays.
_CHUNK_BYTES = 2**18

# Translation table that replaces non-letter ASCII characters with spaces.
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)

_LANGUAGE_PROPORTION_TYPE = pa.struct({"lang": pa.string(), "proportion": pa.float64()})
_RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(_LANGUAGE_PROPORTION_TYPE),
    }
)
_RESULT_DDL = "lang_pred string, score double, languages array<struct<lang: string, proportion: double>>"


class LanguageModel(NamedTuple):
    """Alphabetically sorted languages and their log-probabilities for each n-gram bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(examples: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text`` per ``lang``, ignoring rows with no language or no letters.

    The model uses half a megabyte per language regardless of corpus size. Raises ``ValueError`` if there are more than
    ``max_languages``. Rows are not deduplicated. If there are no valid rows, the model has no languages.
    """
    valid_df = examples.where(isnotnull("lang") & _has_letters()).select(
        "lang", sanitize_utf8("text").alias("text")
    )
    partial_counts_df = valid_df.mapInArrow(
        _count_ngrams, "lang string, bucket int, ngrams bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("ngrams").alias("ngrams"))
    )
    languages = sorted(
        row.lang
        for row in counts_df.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")

    counts = np.zeros((len(languages), _BUCKETS))
    arrow_counts = counts_df.toArrow()
    language_indices = pc.index_in(
        arrow_counts["lang"], pa.array(languages, pa.string())
    )
    counts[language_indices.to_numpy(), arrow_counts["bucket"].to_numpy()] = (
        arrow_counts["ngrams"].to_numpy()
    )
    # Interpolation smoothing gives unseen n-grams the same probability in every language, regardless of corpus size.
    probabilities = (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / _BUCKETS
    return LanguageModel(languages, np.log(probabilities).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_mixed: int = 3, penalty: float = 3.0
) -> DataFrame:
    """Add ``languages`` (with proportions), ``lang_pred`` (the dominant language) and ``score`` for each ``text``.

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the text length. The score
    ranges from 0 to 1 and is the fraction of the text attributed to ``lang_pred`` when segments are scored
    independently, so it is low for mixed and ambiguous texts.

    Predictions use only the text, which is never truncated. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0 and no languages. Ties are broken alphabetically. Duplicate rows get
    identical results, and empty input gives empty output. Other columns are preserved unless an output column has the
    same name.
    """
    languages = model.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def identify_batch(texts: pa.Array, has_letters: pa.Array) -> pa.Array:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        row_indices = iter(pc.indices_nonzero(has_letters).to_pylist())
        for chunk in (
            _iter_normalised_chunks(texts.filter(has_letters)) if languages else ()
        ):
            proportions, support = _infer_language_mixtures(
                chunk, broadcast_log_probs.value, max_mixed, penalty
            )
            for text_proportions, scores in zip(
                proportions.tolist(), support.tolist(), strict=True
            ):
                ranked = sorted(
                    range(len(languages)),
                    key=text_proportions.__getitem__,
                    reverse=True,
                )
                mixture = [
                    (languages[index], text_proportions[index])
                    for index in ranked
                    if text_proportions[index]
                ]
                results[next(row_indices)] = (
                    languages[ranked[0]],
                    min(scores[ranked[0]], 1.0),
                    mixture,
                )
        return pa.array(results, _RESULT_TYPE)

    return expand_struct(
        docs,
        arrow_udf(identify_batch, _RESULT_DDL)(sanitize_utf8("text"), _has_letters()),
    )


def _has_letters() -> Column:
    return null_to_empty("text").rlike(r"\p{L}")


def _iter_normalised_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield chunks of texts in input order, normalised to lowercase words that are each prefixed with a space."""
    chunk, chunk_bytes = [], 0
    for text in iter_utf8_bytes(pc.utf8_lower(texts)):
        chunk.append(b" " + b" ".join(text.translate(_LETTERS_ONLY_TABLE).split()))
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _ngram_buckets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket at every byte offset. Texts are right-padded with spaces."""
    lengths = np.array([len(text) for text in texts])
    padding = b" " * 7
    buffer = padding.join([*texts, b""])
    run_lengths = np.column_stack(
        [lengths, np.full_like(lengths, len(padding))]
    ).ravel()
    is_text = np.tile([True, False], len(texts)).repeat(run_lengths)[: -len(padding)]
    byte_windows = np.ndarray(len(is_text), "<u8", buffer, strides=1)[is_text]
    for order in _ORDERS:
        ngrams = byte_windows & np.uint64(256**order - 1)
        yield (ngrams * HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_BUCKETS, np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in _iter_normalised_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for buckets in _ngram_buckets(chunk):
                    counts_by_language[language.as_py()] += np.bincount(
                        buckets, minlength=_BUCKETS
                    )
    for language, counts in counts_by_language.items():
        seen = counts.nonzero()[0].astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen)),
                "bucket": seen,
                "ngrams": counts[seen],
            }
        )


class _Segments(NamedTuple):
    """Segment likelihoods (languages on the first axis), weights within each text, and segment counts per text."""

    likelihoods: np.ndarray
    weights: np.ndarray
    per_text: np.ndarray

    def text_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.per_text.cumsum() - self.per_text, axis=-1)

    def joint(self, proportions: np.ndarray) -> np.ndarray:
        return self.likelihoods * proportions.repeat(self.per_text, axis=1)

    def improved(self, proportions: np.ndarray, steps: int) -> np.ndarray:
        """Run EM: compute each segment's language posteriors (E-step), then their weighted mean per text (M-step)."""
        for _ in range(steps):
            joint = self.joint(proportions)
            proportions = self.text_sums(joint * (self.weights / joint.sum(axis=0)))
        return proportions


def _segment_texts(texts: list[bytes], log_probabilities: np.ndarray) -> _Segments:
    lengths = np.array([len(text) for text in texts])
    num_segments = -(-lengths // _SEGMENT_BYTES)
    segment_indices = np.arange(num_segments.sum()) - (
        num_segments.cumsum() - num_segments
    ).repeat(num_segments)
    offsets = (lengths.cumsum() - lengths).repeat(
        num_segments
    ) + segment_indices * _SEGMENT_BYTES

    scores = np.zeros((len(log_probabilities), len(offsets)))
    for buckets in _ngram_buckets(texts):
        for language_scores, language_log_probs in zip(
            scores, log_probabilities, strict=True
        ):
            language_scores += np.add.reduceat(
                language_log_probs.take(buckets), offsets
            )
    # Scale the scores down: overlapping n-grams count each byte several times, which would overstate the evidence.
    likelihoods = np.exp((scores - scores.max(axis=0)) / sum(_ORDERS))
    return _Segments(
        likelihoods,
        np.diff(offsets, append=lengths.sum()) / lengths.repeat(num_segments),
        num_segments,
    )


def _infer_language_mixtures(
    texts: list[bytes], log_probabilities: np.ndarray, max_mixed: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best-fit proportion and the mean segment posterior (uniform prior) for each text and language."""
    segments = _segment_texts(texts, log_probabilities)
    support = segments.improved(np.ones((len(log_probabilities), len(texts))), 1)
    full_mixture = segments.improved(support, _EM_STEPS)
    ranks = (-full_mixture).argsort(axis=0, kind="stable").argsort(axis=0)

    language_penalty = penalty * np.log([len(text) for text in texts])
    best_mixture = full_mixture
    best_score = np.full(len(texts), -np.inf)
    for top_k in range(1, min(max_mixed, len(log_probabilities)) + 1):
        proportions = segments.improved(
            full_mixture * (ranks < top_k), 1 if top_k == 1 else _EM_STEPS
        )
        score = segments.text_sums(
            np.log(segments.joint(proportions).sum(axis=0))
        ) - language_penalty * (top_k - 1)
        best_mixture = np.where(score > best_score, proportions, best_mixture)
        best_score = np.maximum(score, best_score)
    return best_mixture.T, support.T
