"""Document fingerprints by consistent weighted sampling.

A text's terms are its words, each weighted by how often it occurs.  For every term and sample, three random
numbers that depend on nothing else give the term a rank at its weight; the lowest rank wins the sample.  Two
texts win the same (term, weight level) with a probability equal to their generalised Jaccard similarity, the
sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arthrolink.llm.text import Texts, mix, slices, word_hashes, words
from arthrolink.llm.workers import map_batches

SAMPLES = 64
DIGITS = 4  # hexadecimal digits a sample
BLOCK = 256

_SALTS = np.random.default_rng(11).integers(0, 2**64, SAMPLES, dtype=np.uint64)


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, from the lower 21 bits."""
    return ((bits & np.uint64(0x1FFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-21)


def _draws(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each term and sample: r and log c, both of gamma(2, 1) variables, and a uniform shift."""
    r, log_c, shift = np.empty((3, len(terms), SAMPLES), np.float32)
    for at in range(0, len(terms), BLOCK):  # blocks that stay in the processor's cache
        own = slice(at, at + BLOCK)
        bits = mix(terms[own, None] ^ _SALTS)
        more = mix(bits)
        r[own] = -np.log(_uniform(bits) * _uniform(bits >> np.uint64(21)))
        log_c[own] = np.log(-np.log(_uniform(more) * _uniform(more >> np.uint64(21))))
        shift[own] = _uniform(more >> np.uint64(42))
    return r, log_c, shift


def signatures(texts: Texts) -> list[np.ndarray | None]:
    """The winning sample values (16 bits each) of every text; None without words."""
    found = words(texts)
    hashes = word_hashes(texts, found)
    vocabulary, which = np.unique(hashes, return_inverse=True)
    r, log_c, shift = _draws(vocabulary)
    once = log_c + r * shift - r  # the rank at weight 1, where the level is always 0
    result: list[np.ndarray | None] = []
    for i in range(len(texts)):
        terms, weights = np.unique(which[found.first[i] : found.first[i + 1]], return_counts=True)
        if not len(terms):
            result.append(None)
            continue
        rank, level = once[terms], np.zeros((len(terms), SAMPLES), np.uint16)
        often = np.flatnonzero(weights > 1)
        if len(often):
            own = terms[often]
            steps = np.floor(np.log(weights[often]).astype(np.float32)[:, None] / r[own] + shift[own])
            rank[often] = log_c[own] - r[own] * (steps - shift[own]) - r[own]
            level[often] = steps.astype(np.int64).astype(np.uint16)
        best = rank.argmin(axis=0)
        winners = mix(vocabulary[terms[best]] + level[best, np.arange(SAMPLES)].astype(np.uint64))
        result.append((winners >> np.uint64(48)).astype(">u2"))
    return result


def with_fingerprints(df: DataFrame, columns: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """``carry`` and, for each text column c, c_fingerprint: a string of 64 samples of four hexadecimal digits.

    Equal texts have equal fingerprints.  Null and wordless texts have the empty string.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = pa.chunked_array([batch.column(name).cast(pa.large_string()).fill_null("") for name in columns]).combine_chunks().dictionary_encode()
            found = [s for _, texts in slices(coded.dictionary) for s in signatures(texts)]  # equal texts once
            prints = pa.array(["" if s is None else s.tobytes().hex() for s in found], pa.string()).take(coded.indices)
            made = [prints.slice(i * len(batch), len(batch)) for i in range(len(columns))]
            yield pa.record_batch([batch.column(c) for c in carry] + made, [*carry, *(f"{c}_fingerprint" for c in columns)])

    kinds = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in carry] + [f"`{c}_fingerprint` string" for c in columns]
    return map_batches(df.select(*carry, *columns), run, ", ".join(kinds))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree; 1 for two empty ones, 0 if one is empty."""
    same = sum((F.substring(a, i * DIGITS + 1, DIGITS) == F.substring(b, i * DIGITS + 1, DIGITS)).cast("int") for i in range(SAMPLES))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(same / SAMPLES)
