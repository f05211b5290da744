"""Hashing bytes, words and word sequences inside a task, many at a time."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
# Arrays over this much text stay in a core's cache.
_BATCH_BYTES = 128 * 1024


def batch_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order as UTF-8, null as empty, in lists of bounded size. No text is cut."""
    bundle, size = [], 0
    for text in texts.cast(pa.large_binary()):
        bundle.append(text.as_py() or b"")
        size += len(bundle[-1]) + 1
        if size >= _BATCH_BYTES:
            yield bundle
            bundle, size = [], 0
    if bundle:
        yield bundle


def uint64_windows(data: bytes, byte_order: str = "<") -> np.ndarray:
    """For every offset up to the length, the next eight bytes as a number, padded with zeros."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def build_translation_table(separators: bytes) -> bytes:
    """A translation table for :func:`hash_words` that also turns A to Z into lower case."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


def hash_words(texts: Sequence[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words, and the bounds of each text's words among them."""
    data = b" ".join([b"", *texts, b""]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    limbs = uint64_windows(data)
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        left = np.flatnonzero(lengths > offset) if offset else slice(None)
        limb = (
            limbs[starts[left] + offset]
            & _BYTE_MASKS[np.minimum(lengths[left] - offset, 8)]
        )
        hashes[left] = mix64(hashes[left] ^ limb)
    for word in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[word] = xxh3_64_intdigest(
            data[starts[word] : starts[word] + lengths[word]]
        )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return hashes, np.searchsorted(starts, text_starts)


def hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive word hashes."""
    count = max(len(words) - width + 1, 0)
    hashes = np.full(count, width, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += words[offset : offset + count]
    return mix64(hashes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[is_run_start(values)]


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive numbers from each of the ``starts``, concatenated."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )
