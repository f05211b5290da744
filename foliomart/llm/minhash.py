"""Compute document-level word shingles and MinHash signatures."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_128_digest

from foliomart.llm.hashing import (
    batch_texts,
    hash_ngrams,
    hash_words,
    mix64,
    sorted_unique,
    build_translation_table,
)

_TRANSLATION_TABLE = build_translation_table(b" \t\n\v\f\r")


def shingles(text: Column, ngram_size: int) -> Column:
    """Return the distinct word n-grams as 64-bit hashes, after lowercasing ASCII letters.

    A text with fewer than ``ngram_size`` words produces one shingle. A null text or one with no
    words produces none.
    """

    @arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in batch_texts(batch):
                shingle_sets = [
                    hashes.view(np.int64)
                    for hashes in _build_shingle_sets(texts, ngram_size)
                ]
                yield pa.array(shingle_sets, pa.list_(pa.int64()))

    return compute_shingles(text)


def sketch(text: Column, ngram_size: int, num_hashes: int) -> Column:
    """Return a struct of the shingle set's ``size``, ``digest`` and MinHash ``signature``.

    The signature uses two bytes per hash.
    """

    @arrow_udf("struct<size: long, digest: binary, signature: binary>")
    def compute_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for texts in batch_texts(batch):
                shingle_sets = _build_shingle_sets(texts, ngram_size)
                sizes += map(len, shingle_sets)
                digests += map(xxh3_128_digest, shingle_sets)
                signatures += (
                    row.tobytes()
                    for row in _compute_signatures(shingle_sets, multipliers)
                )
            fields = [pa.array(values) for values in (sizes, digests, signatures)]
            yield pa.StructArray.from_arrays(fields, ["size", "digest", "signature"])

    return compute_minhash(text)


def _build_shingle_sets(texts: Sequence[bytes], ngram_size: int) -> list[np.ndarray]:
    word_hashes, offsets = hash_words(texts, _TRANSLATION_TABLE)
    ngrams = hash_ngrams(word_hashes, ngram_size)

    def get_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= ngram_size:
            return sorted_unique(ngrams[start : end - ngram_size + 1])
        return hash_ngrams(word_hashes[start:end], max(end - start, 1))

    return [get_shingle_set(start, end) for start, end in pairwise(offsets.tolist())]


def _compute_signatures(
    shingle_sets: Sequence[np.ndarray], multipliers: np.ndarray
) -> np.ndarray:
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    values = np.concatenate(shingle_sets).astype(np.uint32)
    minima = np.zeros((len(multipliers), len(shingle_sets)), np.uint64)
    minima[:, sizes > 0] = [
        np.minimum.reduceat(values * factor, starts) for factor in multipliers
    ]
    return mix64(minima).T.astype(np.uint16)
