"""Removal of lines that repeat across the corpus, exactly or with small edits.

A line is normalised to its words: A to Z in lower case, digits alike, ASCII punctuation gone.  Lines with the
same words are copies.  For the rest, a line has 16 keys, each of the smallest of its words in six random orders.
Two lines that share a part s of their words agree in a key with chance s^6, so of lines of ten words that differ
in one, 99.7% meet in some key.  Pairs whose SimHashes and lengths allow it are then compared in full: texts that
differ by at most a tenth in edits are linked, and one occurrence stays of each connected group: that with the
smallest document id, then the earliest line.

In scripts without spaces between words each character counts as a word.  Lines of fewer than five words go as
copies only: a small edit there often makes another heading or list item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.llm.groups import linked_groups
from arthrolink.llm.stages import Stages
from arthrolink.llm.text import LOWER, Texts, characters, mix, runs, single_characters, slices, word_hashes, words
from arthrolink.llm.workers import map_batches

LEAST_WORDS = 5
KEYS = 16
KEY_WORDS = 6
MOST_BITS = 44  # of 128; lines that differ in a quarter of their words differ in about 30, unrelated ones in about 50
EDIT_SHARE = 0.1

_orders = np.random.default_rng(20240607).integers(0, 1 << 32, (KEYS * KEY_WORDS, 2), dtype=np.uint32) | np.array([0, 1], np.uint32)

EIGHT_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()  # a byte for each bit

NORMAL = LOWER.copy()
NORMAL[48:58] = 48
NORMAL[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32


def sim_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """128-bit SimHashes of runs of words as four 32-bit blocks; every run has a word.

    Eight bits are counted at once in the bytes of one number, over parts of at most 255 words.
    """
    counts = np.diff(first)
    parts = -(-counts // 255)
    whole = np.cumsum(parts) - parts  # each run's first part
    starts = np.repeat(first[:-1] - 255 * whole, parts) + 255 * np.arange(parts.sum())
    sums = np.empty((len(starts), 16), np.uint64)
    for half, bits in enumerate((mix(hashes), mix(~hashes))):
        for k in range(8):
            sums[:, 8 * half + k] = np.add.reduceat(EIGHT_BITS[(bits >> np.uint64(8 * k)).astype(np.uint8)], starts)
    ones = sums.view(np.uint8)
    if len(starts) > len(counts):
        ones = np.add.reduceat(ones, whole, axis=0, dtype=np.int64)
    return np.packbits(ones > (counts // 2)[:, None], axis=1).view(np.uint32)


def line_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``KEYS`` 32-bit keys for each run of words; every run has a word."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(first) - 1, KEYS), np.uint64)
    for i, (turn, factor) in enumerate(_orders):
        keys[:, i // KEY_WORDS] = mix(keys[:, i // KEY_WORDS] + np.minimum.reduceat((short ^ turn) * factor, first[:-1]))
    return (keys >> np.uint64(32)).astype(np.int64)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each line that has a word: doc_id, its place in the text, its words' hash and what the search needs."""
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            breaks = np.cumsum(texts.data == 10)
            starts, ends = runs(texts.data != 10, texts.bounds)
            normal = Texts(NORMAL[texts.data], texts.bounds)
            found = single_characters(normal, words(normal))
            hashes = word_hashes(normal, found)
            begin, end = np.searchsorted(found.starts, starts), np.searchsorted(found.starts, ends)
            full = end > begin
            starts, ends, begin, end = starts[full], ends[full], begin[full], end[full]
            if not len(starts):
                continue
            counts = end - begin
            bounds = np.append(0, np.cumsum(counts))
            own = hashes[np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], counts)]
            doc = np.searchsorted(texts.bounds, starts, "right") - 1
            before = np.append(0, breaks)  # line ends before a byte
            so_far = characters(texts.data)
            order = np.arange(len(own)) - np.repeat(bounds[:-1], counts)
            key = np.add.reduceat(mix(own + mix(order.astype(np.uint64))), bounds[:-1])
            blocks = sim_hashes(own, bounds).astype(np.int64)
            keys = line_keys(own, bounds)[counts >= LEAST_WORDS]
            key_bounds = np.append(0, np.cumsum((counts >= LEAST_WORDS) * KEYS)).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc + first)),
                "line": pa.array((before[starts] - before[texts.bounds[doc]]).astype(np.int32)),
                "id": pa.array(key.view(np.int64)),
                "high": pa.array(blocks[:, 0] << 32 | blocks[:, 1]),
                "low": pa.array(blocks[:, 2] << 32 | blocks[:, 3]),
                "length": pa.array((so_far[ends] - so_far[starts]).astype(np.int32)),
                "keys": pa.ListArray.from_arrays(key_bounds, keys.ravel()),
            })


def edits(a: str, b: str) -> int:
    """Edit distance of two strings.

    A column of the edit table is two whole numbers, whose bits say where it steps up and where down, so one
    character of ``b`` costs a few operations on them, however long ``a`` is.
    """
    start, longest = 0, min(len(a), len(b))
    while start < longest and a[start] == b[start]:
        start += 1
    end = 0
    while end < longest - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    for c in b:
        equal = places.get(c, 0)
        level = (((equal & up) + up) ^ up) | equal
        right_up, right_down = down | (every & ~(level | up)), up & level
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
        right_up, equal = right_up << 1 | 1, equal | down
        up, down = (right_down << 1 | ~(equal | right_up)) & every, right_up & equal & every
    return distance


def _few_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose texts differ in edits by at most a tenth of the longer one's characters."""
    for batch in batches:
        texts = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True)
        yield batch.select(["a", "b"]).filter(pa.array([edits(a, b) <= EDIT_SHARE * max(len(a), len(b)) for a, b in texts], pa.bool_()))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once a row, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def repeated_lines(docs: DataFrame, stages: Stages) -> DataFrame:
    """(doc_id, line) of every line to remove; lines count from 0."""
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    lines = stages.keep("lines", map_batches(read, _lines, "doc_id long, line int, id long, high long, low long, length int, keys array<long>"))
    firsts = lines.groupBy("id").agg(F.min(F.struct("doc_id", "line", "high", "low", "length", "keys")).alias("f"))
    distinct = stages.keep("distinct", firsts.select("id", F.struct("f.doc_id", "f.line").alias("place"), F.struct("f.high", "f.low", "f.length").alias("sketch"), "f.keys"))
    buckets = distinct.select(F.explode(F.transform("keys", lambda key, i: key.bitwiseOR(F.shiftleft(i.cast("long"), 32)))).alias("bucket"), "id")

    def may_be_near(a: Column, b: Column) -> Column:
        bits = sum((F.bit_count(a[x].bitwiseXOR(b[x])) for x in ("high", "low")), F.lit(0))
        return (F.abs(a["length"] - b["length"]) <= EDIT_SHARE * F.greatest(a["length"], b["length"])) & (bits <= MOST_BITS)

    def confirm(pairs: DataFrame) -> DataFrame:
        near = stages.keep("near", pairs)
        if near.isEmpty():
            return near
        wanted = near.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(distinct.select("id", "place.*"), "id")
        wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("id", "line")).alias("wanted"))  # lines of one text
        own = with_value(F.split("text", "\n"), lambda parts: F.transform("wanted", lambda w: F.struct(w["id"], F.lower(parts[w["line"]]))))
        texts = stages.keep("texts", read.join(wanted, "doc_id").select(F.inline(own).alias("id", "line_text")).dropDuplicates(["id"]))
        with_texts = near.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # by count, as the work is large for its bytes
        return map_batches(with_texts.repartition(tasks), _few_edits, "a long, b long")

    linked = linked_groups(buckets, distinct.select("id", "sketch"), may_be_near, confirm, stages)
    places = distinct.select("id", "place").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    kept = places.groupBy("component").agg(F.min("place").alias("kept"))
    named = stages.keep("kept", places.join(kept, "component").select("id", "kept"))
    stages.drop(distinct)
    return lines.select("id", "doc_id", "line").join(named, "id").where(F.struct("doc_id", "line") != F.col("kept")).select("doc_id", "line")


def without_repeated_lines(docs: DataFrame, stages: Stages) -> DataFrame:
    """``docs`` with repeated lines cut from their texts; adds n_lines and n_removed.

    Null texts and rows without doc_id stay as they are.  Rows that repeat a doc_id count as one document.
    """
    gone = repeated_lines(docs, stages).distinct().groupBy("doc_id").agg(F.collect_list("line").alias("gone_lines")).withColumnRenamed("doc_id", "gone_id")
    joined = docs.join(gone, F.col("doc_id") == F.col("gone_id"), "left")
    parts = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("gone_lines"))
    rest = with_value(parts, lambda own: F.array_join(F.transform(left, lambda i: own[i]), "\n"))
    text = F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(rest)
    counts = {
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)),
        "n_removed": F.when(F.col("gone_lines").isNull(), 0).otherwise(F.size("gone_lines")),
    }
    return joined.withColumns(counts).withColumn("text", text).drop("gone_id", "gone_lines")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that the corpus holds elsewhere, and how many went."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs, Stages(spark, "lines"))
