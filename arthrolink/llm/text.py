"""Words, word hashes and shingles of whole text columns, computed on the bytes of Arrow batches.

A word is a run of characters outside space, tab, newline, vertical tab, form feed and carriage return.
All functions work on slices of a few megabytes (a longer text forms a slice of its own), so memory follows
the longest text and not the batch.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A to Z

# First two UTF-8 bytes where such scripts begin and end: Thai to Tibetan, Myanmar, Khmer, kana, Chinese characters.
_UNSPACED = np.array([0xE0B8, 0xE0C0, 0xE180, 0xE183, 0xE19E, 0xE1A0, 0xE380, 0xE384, 0xE390, 0xEA00, 0xEFA4, 0xEFAC, 0xF0A0, 0xF0C0])

_seeds = np.random.default_rng(20240501)
_BYTE = _seeds.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one-to-one)."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd 64-bit number."""
    global _powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 12)
        _powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, np.uint64(0xD6E8FEB86659FD93))]))
    return _powers


@dataclass
class Texts:
    """Consecutive texts: their UTF-8 bytes end to end, and where each begins and ends."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Byte spans of all words of a ``Texts``; those of text i are ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """(index of the first text, texts) for runs of texts of about ``most`` bytes at most."""
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, Texts(data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        start = end


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, cut where a text ends."""
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = bounds[1:] > bounds[:-1]
    firsts, lasts = bounds[:-1][full], bounds[1:][full] - 1
    begins[firsts], stops[lasts] = inside[firsts], inside[lasts]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def words(texts: Texts) -> Words:
    starts, ends = runs(~SPACE[texts.data], texts.bounds)
    return Words(starts, ends, np.searchsorted(starts, texts.bounds))


def single_characters(texts: Texts, found: Words) -> Words:
    """``found`` with each character of a script that puts no spaces between words as a word of its own."""
    lead = np.flatnonzero(texts.data >= 0xE0)
    if not len(lead):
        return found
    begin = lead[np.searchsorted(_UNSPACED, texts.data[lead].astype(np.int64) << 8 | texts.data[lead + 1], "right") % 2 == 1]
    after = begin + 3 + (texts.data[begin] >= 0xF0)
    after = after[after < len(texts.data)]
    cuts = np.setdiff1d(np.concatenate([begin, after[~SPACE[texts.data[after]]]]), found.starts)
    starts, ends = np.sort(np.concatenate([found.starts, cuts])), np.sort(np.concatenate([found.ends, cuts]))
    return Words(starts, ends, np.searchsorted(starts, texts.bounds))


def hash_spans(packed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; ``packed`` holds the spans' bytes end to end, none of them empty."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    within = np.arange(len(packed), dtype=np.int32) - np.repeat(first.astype(np.int32), lengths)
    terms = _BYTE[packed]
    terms *= _power(int(lengths.max()))[within]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def word_hashes(texts: Texts, found: Words) -> np.ndarray:
    return hash_spans(texts.data[~SPACE[texts.data]], found.ends - found.starts)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin.

    A text with fewer words has its whole sequence as its one shingle; a text without words has none.
    """
    n = len(hashes)
    rolled = np.zeros(n, np.uint64)
    weight = _power(size)
    for k in range(min(size, n)):
        rolled[: n - k] += hashes[k:] * weight[k]
    counts = np.diff(first)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[first[i] : first[i + 1]]
        rolled[first[i]] = (own * weight[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.cumsum(kept) - kept
    index = np.arange(int(kept.sum())) + np.repeat(first[:-1] - at, kept)
    return mix(rolled[index]), np.append(at, int(kept.sum()))


def characters(data: np.ndarray) -> np.ndarray:
    """Running count of code points: entry i counts those that begin before byte i."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
