"""Fuzzy text fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

Text is split wherever a seven-byte rolling hash falls below a threshold, on average once per
*block size* bytes, so an edit only shifts nearby chunk boundaries. Each chunk contributes one
signature character. The format is ``block size:signature:signature at twice the block size``.
"""

import string
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from foliomart.llm.hashing import GOLDEN_GAMMA, batch_texts, uint64_windows

_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)
_ROLLING_WINDOW_BYTES = 7
_MIN_BLOCK_SIZE = 3
_TARGET_SIGNATURE_LENGTH = 96
_MAX_SIGNATURE_LENGTH = 128


def fingerprint(text: Column | str) -> Column:
    """Fingerprint the full text, at any length. Null is treated as empty and yields ``3::``.

    The result depends only on the text, so identical texts have identical fingerprints.
    """

    @arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        hashes = [
            _compute_fingerprint(text) for batch in batch_texts(texts) for text in batch
        ]
        return pa.array(hashes, pa.string())

    return piecewise_hash(text)


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1 (identical), or null if either is null.

    Similarity is one minus the normalized edit distance between their signatures at the smallest
    shared block size, or 0 if they share no block size.
    """

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_similarity, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return compare(one, other)


def _compute_fingerprint(data: bytes) -> str:
    windows = uint64_windows(data)[: max(len(data) - _ROLLING_WINDOW_BYTES, 0)]
    rolling_hashes = windows & np.uint64(256**_ROLLING_WINDOW_BYTES - 1)
    rolling_hashes *= GOLDEN_GAMMA

    def build_signature(block_size: int) -> str:
        boundaries = (
            np.flatnonzero(rolling_hashes < 2**64 // block_size) + _ROLLING_WINDOW_BYTES
        )
        chunks = pairwise([0, *boundaries.tolist(), len(data)]) if data else ()
        hashes = (xxh3_64_intdigest(data[start:end]) for start, end in chunks)
        # Collapse consecutive duplicate chunks so that they do not dominate the signature.
        return "".join(
            _BASE64_ALPHABET[value % len(_BASE64_ALPHABET)]
            for value, _ in groupby(hashes)
        )

    block_size = _MIN_BLOCK_SIZE
    while (
        block_size * _TARGET_SIGNATURE_LENGTH < len(data)
        or len(fine := build_signature(block_size)) > _MAX_SIGNATURE_LENGTH
    ):
        block_size *= 2
    return f"{block_size}:{fine}:{build_signature(2 * block_size)}"


def _compute_similarity(one: str | None, other: str | None) -> float | None:
    if one is None or other is None:
        return None
    if one == other:
        return 1.0
    left = _parse_fingerprint(one)
    right = _parse_fingerprint(other)
    block_size = min(left.keys() & right.keys(), default=None)
    if block_size is None:
        return 0.0
    shorter, longer = sorted((left[block_size], right[block_size]), key=len)
    return 1 - _edit_distance(longer, shorter) / max(len(longer), 1)


def _parse_fingerprint(text: str) -> dict[int, str]:
    block_size, fine, coarse = text.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _edit_distance(pattern: str, text: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    mask = (1 << len(pattern)) - 1
    v_pos, v_neg = mask, 0
    for char in text:
        matches = char_masks.get(char, 0) | v_neg
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
    return len(text) + v_pos.bit_count() - v_neg.bit_count()
