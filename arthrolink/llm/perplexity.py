"""Quality rules for documents: repetition counts and the perplexity of a byte n-gram model.

The model has one table a language.  Spark counts the n-grams of all documents; a modified Kneser-Ney
estimate turns the counts into probabilities, stored as sorted arrays of packed n-grams.  Every byte of the
UTF-8 text counts as it is, so all letters, digits and scripts are told apart.  Text holds few of the possible
runs of four bytes (most are no UTF-8, and languages use few of the rest), so the tables are broadcast.

The model learns from prose only and scores every document: text full of symbols would teach it that they are usual.
A document is rejected when its mean surprise leaves the band of its language: text that is much more
predictable than the language's bulk is boilerplate, text that is much less is noise.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.llm.stages import Stages
from arthrolink.llm.text import SPACE, Texts, characters, hash_spans, mix, runs, slices, word_hashes, words
from arthrolink.llm.workers import map_batches

ORDER = 4
SYMBOL_BITS = 8
LANGUAGE_SHARE = 0.01
# Below and above the median, where labelled documents show the smallest sum of junk kept and good text lost (shares).
BAND_WIDTHS = {"de": (3.0, 7.0), "en": (6.0, 5.5), "es": (5.0, 5.0), "fr": (3.5, 6.0)}
OTHER_WIDTHS = (4.0, 4.0)
LEAST_WORDS = 50

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def grams(data: np.ndarray) -> np.ndarray:
    """All runs of ``ORDER`` bytes of one text, packed into integers."""
    symbols = data.astype(np.uint32)
    packed = np.zeros(max(0, len(symbols) - ORDER + 1), np.uint32)
    for k in range(ORDER):
        packed = (packed << np.uint32(SYMBOL_BITS)) | symbols[k : k + len(packed)]
    return packed


@dataclass
class Level:
    """Probabilities of n-grams seen, and the weight that each context leaves to shorter n-grams."""

    keys: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _chances(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Probability of each n-gram's last symbol after the others, from the longest n-grams in ``levels``."""
    if not levels:
        return np.full(len(keys), 2.0**-SYMBOL_BITS)
    at, seen = _find(levels[-1].keys, keys)
    chance = levels[-1].chance[at]
    if not seen.all():
        new = keys[~seen]
        context, known = _find(levels[-1].contexts, new >> np.uint32(SYMBOL_BITS))
        shorter = new & np.uint32((1 << SYMBOL_BITS * (len(levels) - 1)) - 1)
        chance[~seen] = np.where(known, levels[-1].backoff[context], 1.0) * _chances(levels[:-1], shorter)
    return chance


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Interpolated modified Kneser-Ney levels, shortest n-grams first, from counts of the longest (sorted keys).

    Shorter n-grams count by how many different symbols come before them.  Each level has its own discounts
    for counts of one, two, and three or more.  The longest n-grams that occur once count for nothing: the
    model scores the texts that it is made from, and they only show that a text agrees with itself.
    """
    by_length = [(keys, counts)]
    for length in range(ORDER - 1, 0, -1):
        by_length.append(np.unique(by_length[-1][0] & np.uint32((1 << SYMBOL_BITS * length) - 1), return_counts=True))
    levels: list[Level] = []
    for own, seen in reversed(by_length):
        ones = [max(1, int((seen == k).sum())) for k in range(1, 5)]
        base = ones[0] / (ones[0] + 2 * ones[1])
        cut = np.clip([0.0, *(k - (k + 1) * base * ones[k] / ones[k - 1] for k in (1, 2, 3))], 0.0, [0.0, 0.9, 1.8, 2.7])
        if own is keys:
            cut[1] = 1.0
        taken = cut[np.minimum(seen, 3)]
        contexts, of = np.unique(own >> np.uint32(SYMBOL_BITS), return_inverse=True)
        total, left = np.bincount(of, seen), np.bincount(of, taken)
        backoff = left / total
        shorter = _chances(levels, own & np.uint32((1 << SYMBOL_BITS * len(levels)) - 1))
        levels.append(Level(own, (seen - taken) / total[of] + backoff[of] * shorter, contexts, backoff))
    return levels


def is_prose(data: np.ndarray) -> bool:
    """Whether a text has at most one symbol in ten words, as text written for readers does."""
    n_words = np.count_nonzero(np.diff(SPACE[data], prepend=True, append=True)) // 2
    return 10 * np.count_nonzero(_SYMBOLS[data]) <= n_words


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language and n-gram of a task's prose, and how many documents hold the n-gram."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}

    def merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, counts, documents = (np.concatenate(x) for x in zip(*parts, strict=True))
        keys, which = np.unique(found, return_inverse=True)
        return keys, np.bincount(which, counts).astype(np.int64), np.bincount(which, documents).astype(np.int64)

    for batch in batches:
        model = batch.column("model").to_numpy()
        for first, texts in slices(batch.column("text")):
            for i in range(len(texts)):
                data = texts.data[texts.bounds[i] : texts.bounds[i + 1]]
                if not is_prose(data):
                    continue
                keys, counts = np.unique(grams(data), return_counts=True)
                parts = held.setdefault(int(model[first + i]), [])
                parts.append((keys, counts, np.ones(len(keys), np.int64)))
                if len(parts) >= 256:
                    parts[:] = [merged(parts)]
    for language, parts in held.items():
        keys, counts, documents = merged(parts)
        for at in range(0, len(keys), 1 << 16):
            part = slice(at, at + (1 << 16))
            columns = {"model": np.full(len(keys[part]), language, np.int32), "gram": keys[part].astype(np.int64), "n": counts[part], "documents": documents[part]}
            yield pa.record_batch({name: pa.array(values) for name, values in columns.items()})


def repetition(texts: Texts) -> dict[str, np.ndarray]:
    """Per text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    found = words(texts)
    n_words = np.diff(found.first)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[texts.bounds])

    seeds = mix(np.arange(len(texts), dtype=np.uint64))  # equal lines of two texts are different lines
    starts, ends = runs(texts.data != 10, texts.bounds)
    with_words = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    lines = hash_spans(texts.data[texts.data != 10], ends - starts)[with_words]
    text_of = np.searchsorted(texts.bounds, starts[with_words], "right") - 1
    _, firsts = np.unique(lines ^ seeds[text_of], return_index=True)
    dup_lines = np.bincount(text_of, minlength=len(texts)) - np.bincount(text_of[firsts], minlength=len(texts))

    hashes = word_hashes(texts, found)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    full = np.flatnonzero(text_of[2:] == text_of[:-2])
    windows = mix(mix(hashes[full] ^ seeds[text_of[full]]) + hashes[full + 1]) + hashes[full + 2]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = full[times[which] > 1]
    repeated = np.zeros(len(hashes), bool)
    for k in range(3):
        repeated[again + k] = True
    return {
        "n_words": n_words,
        "word_chars": per_text(~SPACE[texts.data] & (np.diff(characters(texts.data)) > 0)),
        "n_symbols": per_text(_SYMBOLS[texts.data]),
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(text_of[repeated], minlength=len(texts)),
    }


def language_models(docs: DataFrame) -> tuple[list[str], dict[int, list[Level]]]:
    """Languages with a model of their own, and the models by number; 0 is that of all other documents.

    A language has its own when it holds at least ``LANGUAGE_SHARE`` of the documents, so there are a hundred
    at most.
    """
    counts = docs.groupBy("lang").count()
    share = counts.withColumn("share", F.col("count") / F.greatest(F.lit(1), F.lit(docs.count())))
    languages = sorted(r.lang for r in share.where(F.col("lang").isNotNull() & (F.col("share") >= LANGUAGE_SHARE)).collect())
    counted = map_batches(with_model(docs, languages), _count_grams, "model int, gram long, n long, documents long")
    n = F.when(F.sum("documents") > 1, F.sum("n")).otherwise(1)  # a text that repeats itself is no evidence for its language
    table = counted.groupBy("model", "gram").agg(n.alias("n")).toArrow()
    model, gram, n = (table.column(c).to_numpy() for c in ("model", "gram", "n"))
    models = {}
    for number in np.unique(model).tolist():
        own = np.flatnonzero(model == number)
        own = own[np.argsort(gram[own])]
        models[number] = kneser_ney(gram[own].astype(np.uint32), n[own])
    return languages, models


def with_model(docs: DataFrame, languages: list[str]) -> DataFrame:
    number = functools.reduce(lambda rest, x: F.when(F.col("lang") == x[1], x[0]).otherwise(rest), enumerate(languages, 1), F.lit(0))
    return docs.select("doc_id", "text", number.cast("int").alias("model"))


def document_measures(docs: DataFrame, languages: list[str], models: dict[int, list[Level]]) -> DataFrame:
    """Per document: doc_id, model, the repetition counts, and ``bits``, its mean surprise a character.

    ``bits`` is null for texts shorter than an n-gram.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = batch.column("model").to_numpy()
            for first, texts in slices(batch.column("text")):
                bits = []
                for i in range(len(texts)):
                    found = grams(texts.data[texts.bounds[i] : texts.bounds[i + 1]])
                    levels = sent.value.get(int(model[first + i])) or sent.value.get(0)
                    bits.append(float(-np.log2(_chances(levels, found)).mean()) if len(found) and levels else None)
                counts = {name: pa.array(values.astype(np.int64)) for name, values in repetition(texts).items()}
                rows = batch.slice(first, len(texts))
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "model": rows.column("model"), **counts, "bits": pa.array(bits, pa.float64())})

    schema = "doc_id long, model int, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, bits double"
    return map_batches(with_model(docs, languages), measure, schema)


def quality_verdicts(docs: DataFrame, stages: Stages, widths: dict[str, tuple[float, float]] = BAND_WIDTHS) -> DataFrame:
    """Per document: doc_id, its counts, base_failed, ``bits`` and kept.

    base_failed: fewer than 50 words, or over half of them in three-word runs that the text repeats.  The band
    of a language reaches from its median surprise down and up by its ``widths`` times the spread (the quartiles'
    distance over 1.349, as in a normal distribution) of its documents that pass the base rules.  Null text
    counts as empty and fails.
    """
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    languages, models = language_models(read)
    measured = stages.keep("measures", document_measures(read, languages, models))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    quartiles = measured.where("not base_failed").groupBy("model").agg(F.percentile_approx("bits", [0.25, 0.5, 0.75], 10000).alias("q"))
    spread = F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(0.01))
    own = F.array(*(F.array(*map(F.lit, widths.get(x, OTHER_WIDTHS))) for x in ("", *languages)))[F.col("model")]
    bands = quartiles.select("model", (F.col("q")[1] - own[0] * spread).alias("lower"), (F.col("q")[1] + own[1] * spread).alias("upper"))
    judged = measured.join(F.broadcast(bands), "model", "left")  # one row a language, a hundred at most
    kept = ~F.col("base_failed") & F.coalesce(F.col("bits").between(F.col("lower"), F.col("upper")), F.lit(True))
    return judged.withColumn("kept", kept).drop("model")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    verdicts = quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"), Stages(spark, "quality"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *counts, "base_failed", "kept", "bits", "lower", "upper")


def good_documents(docs: DataFrame, stages: Stages) -> DataFrame:
    """The documents that pass the quality rules, in their own columns; rows without doc_id stay."""
    gone = quality_verdicts(docs, stages).where("not kept").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, F.col("doc_id") == F.col("gone_id"), "left_anti")
