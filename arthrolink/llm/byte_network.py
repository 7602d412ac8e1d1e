"""Language identification by a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length; each filter keeps its strongest
response in a window, and a softmax turns the responses into language probabilities.  A text is cut into
windows from end to end, and the language with the highest mean log probability over all of them is predicted.
Training uses a bounded sample of labelled texts; prediction covers whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.llm.text import slices
from arthrolink.llm.workers import map_batches

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
TRAINING_TEXTS = 400
TRAINING_CHARACTERS = 1024
EPOCHS = 12
BATCH = 32
UNKNOWN = "und"


@dataclass
class Network:
    """``filters[w][k]`` weighs the byte at place k of a filter's width; ``dense`` and ``bias`` feed the softmax."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Per width, the responses (window, place, filter)."""
        result = []
        for width, table in zip(WIDTHS, self.filters, strict=True):
            places = WINDOW - width + 1
            total = table[0][windows[:, :places]]
            for k in range(1, width):
                total += table[k][windows[:, k : k + places]]
            result.append(total)
        return result

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([np.maximum(r.max(axis=1), 0) for r in self.responses(windows)], axis=1)
        return _log_softmax(pooled @ self.dense + self.bias)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def cut_windows(data: np.ndarray) -> np.ndarray:
    """A text's bytes in rows of ``WINDOW``, the last one filled up with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    padded = np.zeros(rows * WINDOW, np.uint8)
    padded[: len(data)] = data
    return padded.reshape(rows, WINDOW)


def train(texts: list[str], labels: list[str], seed: int = 3) -> Network:
    """Fit the network by Adam on all windows of the texts."""
    draw = np.random.default_rng(seed)
    languages = sorted(set(labels))
    cut = [cut_windows(np.frombuffer(t.encode(), np.uint8)) for t in texts]
    windows = np.concatenate(cut)
    target = np.repeat([languages.index(x) for x in labels], [len(c) for c in cut])
    filters = [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    network = Network(languages, filters, draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    weights = [*network.filters, network.dense, network.bias]
    speed, scale = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            own = order[at : at + BATCH]
            x, n = windows[own], len(own)
            responses = network.responses(x)
            best = [r.argmax(axis=1) for r in responses]
            pooled = np.concatenate([np.maximum(np.take_along_axis(r, b[:, None], 1)[:, 0], 0) for r, b in zip(responses, best, strict=True)], axis=1)
            error = np.exp(_log_softmax(pooled @ network.dense + network.bias))
            error[np.arange(n), target[own]] -= 1
            error /= n
            back = (error @ network.dense.T) * (pooled > 0)
            slopes = []
            for i, (width, place) in enumerate(zip(WIDTHS, best, strict=True)):
                slope = np.zeros_like(network.filters[i])
                for k in range(width):  # only the strongest place of each filter learns
                    seen = np.take_along_axis(x, place + k, 1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)), back[:, i * FILTERS : (i + 1) * FILTERS])
                slopes.append(slope)
            slopes += [pooled.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, v, s in zip(weights, slopes, speed, scale, strict=True):
                v += 0.1 * (g - v)
                s += 0.01 * (g * g - s)
                w -= 0.01 * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return network


def training_sample(docs: DataFrame, usable: Column) -> list[tuple[str, str]]:
    """(text, lang) of about ``TRAINING_TEXTS`` usable documents a language, ``TRAINING_CHARACTERS`` of each.

    Documents are drawn by a hash of their id, and each gives a passage from a drawn place.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, TRAINING_TEXTS / n)))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20) < share[F.col("lang")]
    start = F.pmod(F.hash("doc_id"), F.greatest(F.lit(1), F.length("text") - TRAINING_CHARACTERS)) + 1
    rows = known.where(drawn).select(F.substring("text", start, F.lit(TRAINING_CHARACTERS)).alias("text"), "lang").collect()
    return sorted((r.text, r.lang) for r in rows)


def predict(docs: DataFrame, network: Network | None) -> DataFrame:
    """Per document: doc_id, lang_pred and score, the mean probability of that language over the text's windows.

    Null texts and those without a letter, or all without a network, are ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in batches:
            names, scores = [], []
            readable = batch.column("readable").to_pylist()
            for first, texts in slices(batch.column("text"), 1 << 18):
                cut = [cut_windows(texts.data[texts.bounds[i] : texts.bounds[i + 1]]) for i in range(len(texts))]
                starts = np.cumsum([0, *(len(c) for c in cut)])
                windows = np.concatenate(cut)
                chances = np.concatenate([own.log_chances(windows[at : at + 128]) for at in range(0, len(windows), 128)]) if own else None
                for i in range(len(texts)):
                    if own and readable[first + i]:
                        mine = chances[starts[i] : starts[i + 1]]
                        best = int(mine.mean(axis=0).argmax())
                        names.append(own.languages[best])
                        scores.append(min(1.0, float(np.exp(mine[:, best]).mean())))
                    else:
                        names.append(UNKNOWN)
                        scores.append(0.0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    return map_batches(docs.select("doc_id", "text", readable), run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them, by id, is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    sample = training_sample(docs, ~held_out)
    network = train(*map(list, zip(*sample, strict=True))) if sample else None
    return predict(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
