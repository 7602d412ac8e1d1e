"""Mixing documents to target weights of domains that are known for a part of them only.

A classifier trained on labelled documents gives every document a probability for each domain: good, poor or
toxic text.  Each document then gets a rate, how often it is to be seen in training, so that the expected
number of words of each domain meets its target.  The rates are the nonnegative least-squares solution,
found by projected gradient steps; each step sums over all documents in Spark and sends back one number a
domain, from which any document's rate follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.llm.stages import Stages
from arthrolink.llm.text import LOWER, SPACE, hash_spans, slices, words
from arthrolink.llm.workers import map_batches

DOMAINS = ("good", "poor", "toxic")
TARGETS = (0.93, 0.05, 0.02)
FEATURES = 1 << 15
TRAINING_TEXTS = 1500
EPOCHS = 6
CLOSE = 1e-4


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Per text: its distinct features (hashed words and endings of words), and its number of words."""
    for _, texts in slices(column):
        found = words(texts)
        lengths = found.ends - found.starts
        whole = hash_spans(LOWER[texts.data][~SPACE[texts.data]], lengths) % np.uint64(FEATURES // 2)
        last, before = texts.data[found.ends - 1].astype(np.uint64), texts.data[np.maximum(found.ends - 2, found.starts)].astype(np.uint64)
        ending = np.uint64(FEATURES // 2) + (last * np.uint64(251) + before) % np.uint64(FEATURES // 2)
        for i in range(len(texts)):
            own = slice(found.first[i], found.first[i + 1])
            yield np.unique(np.concatenate([whole[own], ending[own]]).astype(np.int64)), int(found.first[i + 1] - found.first[i])


def chances(weights: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Domain probabilities of a document with these features; the last row of weights is always on."""
    scores = weights[held].sum(axis=0) + weights[-1]
    scores = np.exp(scores - scores.max())
    return scores / scores.sum()


def train(held: list[np.ndarray], domains: list[int], seed: int = 5) -> np.ndarray:
    """Softmax weights from the texts' features by adaptive gradient steps; features that few texts hold stay at zero."""
    seen = np.bincount(np.concatenate([*held, [0]]), minlength=FEATURES)
    held = [f[seen[f] >= 5] for f in held]
    weights, power = np.zeros((FEATURES + 1, len(DOMAINS))), np.full((FEATURES + 1, 1), 1e-2)
    draw = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in draw.permutation(len(held)):
            error = chances(weights, held[i])
            error[domains[i]] -= 1
            rows = np.append(held[i], FEATURES)
            power[rows] += (error**2).sum()
            weights[rows] -= 0.05 * error / np.sqrt(power[rows])
    return weights


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = pa.array([own for own, _ in features(batch.column("text"))], pa.list_(pa.int64()))
        yield pa.record_batch([batch.column("doc_id"), held, batch.column("domain")], ["doc_id", "held", "domain"])


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[int, list[int], int]]:
    """(doc_id, features of the whole text, domain) of about ``TRAINING_TEXTS`` labelled documents a domain, drawn by a hash of the id."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    known = labels.select(F.col("doc_id").alias("labelled_id"), domain.alias("domain")).where("domain is not null and labelled_id is not null")
    counts = {r.domain: r["count"] for r in known.groupBy("domain").count().collect()}
    if not counts:
        return []
    share = F.create_map(*(F.lit(x) for d, n in counts.items() for x in (d, TRAINING_TEXTS / n)))
    drawn = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) / (1 << 20) < share[F.col("domain")])
    texts = docs.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id")).select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"), "domain")
    return sorted(map(tuple, map_batches(texts, _held, "doc_id long, held array<long>, domain int").collect()))


def with_domains(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_words and chances, one for each of ``DOMAINS``, from its whole text."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(chances(sent.value, held), n) for held, n in features(batch.column("text"))]
            if rows:
                found, n_words = zip(*rows, strict=True)
                yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "n_words", "chances"])

    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return map_batches(read, run, "doc_id long, n_words long, chances array<double>")


def rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after these steps: from 1, each is taken by its chances and cut off at 0."""
    taken = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps)) if steps else F.array().cast("array<array<double>>")
    return F.aggregate(taken, F.lit(1.0), lambda r, s: F.greatest(F.lit(0.0), r - sum((s[d] * F.col("chances")[d] for d in range(len(DOMAINS))), F.lit(0.0))))


def fit_rates(known: DataFrame, targets: tuple[float, ...] = TARGETS) -> list[np.ndarray]:
    """Steps that bring the expected words of each domain to its target share of all words.

    A step is the gradient scaled by the curvature over documents whose rate isn't held at 0.  It ends when the
    totals are within a ten-thousandth of the corpus, or no longer come closer (targets may be out of reach).
    """
    parts = range(len(DOMAINS))
    steps: list[np.ndarray] = []
    nearest = np.inf
    while True:
        rated = known.withColumn("rate", rate(steps))
        chance = F.col("chances")
        sums = [F.sum(F.col("n_words") * F.col("rate") * chance[d]) for d in parts]
        sums += [F.sum(F.when(F.col("rate") > 0, F.col("n_words") * chance[a] * chance[b])) for a in parts for b in parts]
        row = rated.agg(F.sum("n_words"), *sums).first()
        if not row[0]:
            return steps
        values = np.array([x or 0.0 for x in row[1:]]) / row[0]
        error = values[: len(DOMAINS)] - np.array(targets)
        distance = float(np.abs(error).max())
        if distance <= CLOSE or distance > 0.999 * nearest:
            return steps if distance <= nearest else steps[:-1]
        nearest = distance
        steps.append(np.linalg.solve(values[len(DOMAINS) :].reshape(len(DOMAINS), -1) + 1e-6 * np.eye(len(DOMAINS)), error))


def document_rates(docs: DataFrame, labels: DataFrame, stages: Stages) -> DataFrame:
    """Per document: doc_id, n_words, chances, rate and copies, a whole number that is the rate on average.

    Null and wordless texts have the classifier's base chances and no weight in the fit.  Without any labels
    every rate is 1.
    """
    sample = labelled_sample(docs, labels)
    weights = train([np.array(held, np.int64) for _, held, _ in sample], [d for _, _, d in sample])
    known = stages.keep("chances", with_domains(docs, weights))
    rated = known.withColumn("rate", rate(fit_rates(known) if sample else []))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return rated.withColumn("copies", (F.floor("rate") + (drawn < F.col("rate") - F.floor("rate")).cast("long")).cast("long"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is to be seen so that good, poor and toxic text meet their target shares."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    rated = document_rates(docs, labels, Stages(spark, "mixing"))
    return rated.select("doc_id", "n_words", *(F.col("chances")[i].alias(f"p_{name}") for i, name in enumerate(DOMAINS)), "rate", "copies")


def resampled(docs: DataFrame, labels: DataFrame, stages: Stages) -> DataFrame:
    """``docs`` with each document as many times as its rate asks for; rows without doc_id stay once."""
    copies = document_rates(docs, labels, stages).where("doc_id is not null").select(F.col("doc_id").alias("rated_id"), "copies").dropDuplicates(["rated_id"])
    joined = docs.join(copies, F.col("doc_id") == F.col("rated_id"), "left")
    times = F.coalesce("copies", F.lit(1)).cast("int")
    return joined.withColumn("copies", F.explode(F.array_repeat(F.lit(1), times))).drop("rated_id", "copies")
