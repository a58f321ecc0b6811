"""Text utilities shared by the operators: word tokenisation, digests and n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    substring,
    unhex,
)
from xxhash import xxh3_64_intdigest

# Words are delimited by ASCII whitespace, matching the behaviour of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd constant with evenly mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to pass to Python: null becomes empty and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(null_to_empty(text))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit digest for use as a join or grouping key. Null and empty texts have the same digest."""
    return substring(unhex(sha2(null_to_empty(text), 256)), 1, 16)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text in an Arrow batch, or empty bytes for null."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_ngram_hashes(words: Sequence[bytes], max_n: int) -> Iterator[np.ndarray]:
    """Yield an array of 64-bit word n-gram hashes for each n from 1 to ``min(max_n, len(words))``."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = word_hashes
    for offset in range(min(max_n, len(words))):
        if offset:
            ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
        yield ngram_hashes
