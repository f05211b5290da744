"""A task-local run-length Burrows-Wheeler transform (BWT) index over one shard of phrases.

Like the r-index (Gagie, Navarro and Prezza, 2018), it samples the suffix array only at the ends of
BWT runs, so its size scales with the number of runs, which is small for repetitive text.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from foliomart.llm.hashing import uint64_windows, is_run_start


class SuffixMatches(NamedTuple):
    """Suffix positions, suffix array rows, preceding suffixes and their common prefix lengths."""

    positions: np.ndarray
    rows: np.ndarray
    sources: np.ndarray
    lengths: np.ndarray


class RunLengthIndex:
    """An index over the concatenated phrases, each terminated by a zero byte.

    Match lengths are exact up to ``max_length``. Neither the text nor its suffix array is stored.
    """

    def __init__(self, phrases: Sequence[bytes], max_length: int):
        text = b"\0".join([*phrases, b""])
        sizes = np.array([len(phrase) for phrase in phrases])
        self.longest = max_length
        self.phrase_ends = np.cumsum(sizes + 1) - 1
        self.phrase_starts = self.phrase_ends - sizes

        suffixes = build_suffix_array(text)
        bwt = np.r_[np.int16(-1), np.frombuffer(text, np.uint8)][suffixes]
        self.run_starts = np.flatnonzero(is_run_start(bwt))
        run_lengths = np.diff(self.run_starts, append=len(text))
        by_symbol = np.argsort(bwt[self.run_starts], kind="stable")
        # LF mapping: stepping back one byte maps a run to consecutive rows starting at its target.
        self._targets = np.empty_like(by_symbol)
        self._targets[by_symbol] = (
            np.cumsum(run_lengths[by_symbol]) - run_lengths[by_symbol]
        )
        # Sample the end of the symbol's previous run, which maps to the row before the target.
        run_ends = suffixes[self.run_starts + run_lengths - 1]
        self._samples = np.empty_like(by_symbol)
        self._samples[by_symbol] = (np.roll(run_ends[by_symbol], 1) - 1) % len(text)
        run_heads = (suffixes[self.run_starts] - 1) % len(text)
        self._sample_lengths = _common_prefix_lengths(
            text, run_heads, self._samples, max_length
        )

        is_phrase_end = np.zeros(len(text), bool)
        is_phrase_end[self.phrase_ends] = True
        rows = np.flatnonzero(is_phrase_end[suffixes])
        rows = rows[np.argsort(suffixes[rows])]
        sources = suffixes[rows - 1]
        lengths = _common_prefix_lengths(text, self.phrase_ends, sources, max_length)
        self._at_ends = SuffixMatches(self.phrase_ends, rows, sources, lengths)

    def matching_statistics(self) -> Iterator[SuffixMatches]:
        """Yield matches while traversing all phrases backwards, one byte of each per step.

        Within a run, the previous row's suffix is preceded by the same byte, so the match extends
        by one. At the start of a run, the match restarts from a sampled run end.
        """
        matches, starts = self._at_ends, self.phrase_starts
        while len(starts):
            yield matches
            is_active = matches.positions > starts
            starts = starts[is_active]
            positions, rows, sources, lengths = (
                column[is_active] for column in matches
            )
            runs = np.searchsorted(self.run_starts, rows, "right") - 1
            offsets = rows - self.run_starts[runs]
            lengths = np.where(offsets, lengths + 1, self._sample_lengths[runs])
            matches = SuffixMatches(
                positions - 1,
                self._targets[runs] + offsets,
                np.where(offsets, sources - 1, self._samples[runs]),
                np.minimum(lengths, self.longest),
            )

    def later_occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted phrase indices and offsets of ``longest``-byte substrings seen earlier."""
        full_matches = [
            np.stack(step[:3])[:, step.lengths == self.longest]
            for step in self.matching_statistics()
        ]
        positions, rows, sources = np.concatenate(full_matches, axis=1)
        by_row = np.argsort(rows)
        # Full-length matches in consecutive rows are occurrences of the same substring.
        substring_ids = np.tile(
            np.cumsum(is_run_start(rows[by_row] - np.arange(len(rows)))), 2
        )
        positions = np.r_[positions[by_row], sources[by_row]]
        phrase_ids = np.repeat(
            np.arange(len(self.phrase_ends)), self.phrase_ends - self.phrase_starts + 1
        )
        in_bounds = positions + self.longest <= self.phrase_ends[phrase_ids[positions]]
        substring_ids = substring_ids[in_bounds]
        positions = positions[in_bounds]
        first_positions = np.full(len(rows) + 1, len(phrase_ids))
        np.minimum.at(first_positions, substring_ids, positions)
        is_duplicate = np.zeros(len(phrase_ids), bool)
        is_duplicate[positions[positions > first_positions[substring_ids]]] = True
        duplicates = np.flatnonzero(is_duplicate)
        return (
            phrase_ids[duplicates],
            duplicates - self.phrase_starts[phrase_ids[duplicates]],
        )


def build_suffix_array(text: bytes) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the tied suffixes."""
    size = len(text)
    rows = np.arange(size)
    # The initial sort key is seven bytes, then a length byte for suffixes that end within them.
    keys = uint64_windows(text, ">")[:size] >> 8 << 8 | np.minimum(
        size - rows, 8
    ).astype(np.uint64)
    suffixes = rows.copy()
    tied = rows
    ranks = np.zeros(size + 1, np.int64)
    depth = 7
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = tied = tied[order]
        is_group_start = is_run_start(keys[order])
        ranks[tied] = np.maximum.accumulate(rows * is_group_start) + 1
        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        rows, tied = rows[is_tied], tied[is_tied]
        keys = ranks[tied] * (size + 1) + ranks[tied + depth]
        depth *= 2
    return suffixes


def _common_prefix_lengths(
    text: bytes, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, up to ``max_length``."""
    words = uint64_windows(text)
    limits = np.minimum(len(text) - np.maximum(left, right), max_length)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, max_length, 8):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active = active[(diff_bits == 0) & (limits[active] > offset + 8)]
    return np.minimum(lengths, limits)
