"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison.

A document's set holds its distinct runs of five words.  MinHash samples of the set are banded: documents
that agree in a whole band are candidates.  The same samples are folded into an odd sketch, a bitmap in which
each sample flips one bit; the bits in which two sketches differ estimate high similarities well.  A second bitmap
does the same with the whole set: two sets differ in at least as many shingles as their bitmaps in bits, which
rules out most of the rest without loss.  The comparison of whole sets alone decides.

With 24 bands of 4 samples a pair at the threshold of 0.75 is a candidate with probability 0.9999, and one
at 0.5 with 0.79.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.llm.groups import linked_groups
from arthrolink.llm.stages import Stages
from arthrolink.llm.text import LOWER, mix, shingles, slices, word_hashes, words
from arthrolink.llm.workers import map_batches

WORDS = 5
BANDS, ROWS = 24, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
SET_BITS = 2048
SIMILAR_PERCENT = 75

_draw = np.random.default_rng(7)
_FACTORS = _draw.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SALTS = _draw.integers(0, 2**64, SAMPLES, dtype=np.uint64)


def document_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A to Z in lower case; empty without words."""
    for _, texts in slices(column):
        texts.data = LOWER[texts.data]
        found = words(texts)
        hashes, first = shingles(word_hashes(texts, found), found.first, WORDS)
        for i in range(len(texts)):
            yield np.unique(hashes[first[i] : first[i + 1]])


def min_hashes(items: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``SAMPLES`` hash functions over the items."""
    low, high = items.astype(np.uint32)[:, None], (items >> np.uint64(32)).astype(np.uint32)[:, None]
    blocks = [(low[at : at + 512] * _FACTORS + high[at : at + 512]).min(axis=0) for at in range(0, len(items), 512)]
    return np.min(blocks, axis=0)


def parities(hashes: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` places whether an odd number of hashes falls on it, as 64-bit words."""
    at = (hashes % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key a band, which differs between bands for equal samples."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys ^ samples[k::ROWS].astype(np.uint64))
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for items in document_sets(batch.column("text")):
            if len(items):
                samples = min_hashes(items)
                sums = mix(items).sum(dtype=np.uint64), mix(items ^ _SALTS[0]).sum(dtype=np.uint64)
                rows.append((len(items), *(int(x.view(np.int64)) for x in sums), band_keys(samples), parities(mix(samples.astype(np.uint64) ^ _SALTS), SKETCH_BITS), parities(items, SET_BITS)))
            else:
                rows.append((0, 0, 0, None, None, None))
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.list_(pa.int64())] * 3, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "odd", "whole"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [items.view(np.int64) for items in document_sets(batch.column("text"))]
        if sets:
            yield pa.record_batch([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "items"])


def likely_similar(a: Column, b: Column) -> Column:
    """False where two sketches (n_shingles, odd, whole) leave no room for a link.

    At the threshold a quarter of the MinHash samples differ, four standard deviations more at most; each
    flips two bits, and bits that are flipped twice only lower the count.  The sets of a link differ in at
    most a seventh of their summed sizes.
    """
    differ = SAMPLES * (1 - SIMILAR_PERCENT / 100)
    most = 2 * (differ + 4 * (differ * SIMILAR_PERCENT / 100) ** 0.5)

    def bits(name: str, size: int) -> Column:
        return sum((F.bit_count(a[name][i].bitwiseXOR(b[name][i])) for i in range(size // 64)), F.lit(0))

    union_share = (100 + SIMILAR_PERCENT) * bits("whole", SET_BITS)
    return (bits("odd", SKETCH_BITS) <= most) & (union_share <= (100 - SIMILAR_PERCENT) * (a["n_shingles"] + b["n_shingles"]))


def near_duplicate_groups(docs: DataFrame, stages: Stages) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when 100 * common shingles >= 75 * shingles of both, and component_id is the smallest
    doc_id that links lead to.  ``kept`` marks that document.  Null and wordless texts have an empty set, are
    linked with nothing and kept.  A row without doc_id can't be named by a group: it is kept, with a null
    component_id.  Rows that repeat a doc_id count as one document.
    """
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    signed = stages.keep("signatures", map_batches(
        read, _signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, odd array<long>, whole array<long>"
    ))
    full = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stages.keep("classes", full.groupBy(*same).agg(F.min("doc_id").alias("id")))  # equal sets need one comparison
    distinct = stages.keep("distinct", full.join(classes, same).where("doc_id = id").select("id", "bands", F.struct("n_shingles", "odd", "whole").alias("sketch")).dropDuplicates(["id"]))
    buckets = distinct.select(F.explode("bands").alias("bucket"), "id")

    sets: list[DataFrame] = []

    def whole_sets(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        texts = read.join(ids.hint("shuffle_hash"), F.col("doc_id") == F.col("id"), "left_semi")
        return map_batches(texts.select(F.col("doc_id").alias("id"), "text"), _whole_sets, "id long, items array<long>")

    def confirm(pairs: DataFrame) -> DataFrame:
        likely = stages.keep("candidates", pairs)
        if likely.isEmpty():
            return likely
        whole = stages.keep("sets", whole_sets(likely).dropDuplicates(["id"]))
        sets.append(whole)
        both = likely.join(whole.toDF("a", "items_a"), "a").join(whole.toDF("b", "items_b"), "b")
        common = F.size(F.array_intersect("items_a", "items_b"))
        return both.where(100 * common >= SIMILAR_PERCENT * (F.size("items_a") + F.size("items_b") - common)).select("a", "b")

    linked = linked_groups(buckets, distinct.select("id", "sketch"), likely_similar, confirm, stages)
    named = classes.join(linked, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    named = stages.keep("named", named)
    stages.drop(distinct, *sets)
    found = signed.drop("bands", "odd", "whole").join(named, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document of each group to keep."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), Stages(spark, "near-duplicates"))


def without_near_duplicates(docs: DataFrame, stages: Stages) -> DataFrame:
    """The documents but one of each near-duplicate group, in their own columns."""
    gone = near_duplicate_groups(docs, stages).where("not kept").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, F.col("doc_id") == F.col("gone_id"), "left_anti")
