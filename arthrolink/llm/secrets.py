"""Secrets in texts: known patterns, and strings that only a random generator makes.

Long unbroken strings are tested for randomness in the alphabet of their inferred encoding (hexadecimal,
base 32 or base 64).  Two tests ask whether ordinary text could look like this: how often a character
repeats, and how often the kind of character changes.  Three ask whether a uniform source could: chi-squared
over the alphabet, runs of small and large values, and the correlation of neighbours.  A string that text
hardly explains and randomness does is a secret.

How small the text probability must be follows from all strings of about the same length in the corpus, so
that at most one in a hundred reported strings is expected to be ordinary (Benjamini-Hochberg).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.llm.stages import Stages
from arthrolink.llm.workers import map_batches

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Twenty characters with the padding at their end, so that the value in NAME=value stands alone.
LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}=*|[A-Za-z0-9+/_-]{18}(?:=|[A-Za-z0-9+/_-])=(?![A-Za-z0-9+/_=-])")
WORD = re.compile(r"[A-Za-z]?[a-z]*|[A-Z]*")
KINDS = ("assign", "access", "hex", "random")

ENCODINGS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), "0123456789abcdef"),
    (re.compile(r"[A-Z2-7]+=*"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (re.compile(r".+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
TEXT_REPEATS = 0.065  # chance that two letters of a text are the same
TEXT_CHANGES = 0.08  # chance that a neighbour is of another kind (small letter, capital, digit, sign)
LEAST_FIT = 0.001
FALSE_SHARE = 0.01
LENGTH_CLASS = 8
LENGTH_CLASSES = 16
MOST_SCORE = 60


def _above(z: float) -> float:
    """Chance of a normal value above z."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def text_chance(token: str) -> float:
    """Chance that ordinary text repeats characters as rarely and changes their kind as often (Fisher's method)."""
    n = len(token)
    repeats = sum(c * (c - 1) for c in Counter(token).values()) / (n * (n - 1))
    rare = _above((TEXT_REPEATS - repeats) / math.sqrt(2 * TEXT_REPEATS / (n * (n - 1))))
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in token]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    mean = TEXT_CHANGES * (n - 1)
    often = _above((changes - 0.5 - mean) / math.sqrt(mean * (1 - TEXT_CHANGES)))
    joint = max(rare, 1e-150) * max(often, 1e-150)
    return joint * (1 - math.log(joint))


def looks_uniform(token: str) -> bool:
    """Whether a uniform source over the inferred alphabet passes all three tests for this string."""
    token = token.rstrip("=")
    alphabet = next(letters for pattern, letters in ENCODINGS if pattern.fullmatch(token))
    token = token.lower() if len(alphabet) == 16 else token.replace("-", "+").replace("_", "/")
    size, n = len(alphabet), len(token)
    values = [alphabet.find(c) for c in token]
    if n < 16 or min(values) < 0:
        return False
    chi = size / n * sum(c * c for c in Counter(values).values()) - n
    free = size - 1
    spread = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    high = [v >= size / 2 for v in values]
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    turn = abs(runs - (n + 1) / 2) / math.sqrt((n - 1) / 4)
    middle = (size - 1) / 2
    power = sum((v - middle) ** 2 for v in values) or 1.0
    serial = abs(sum((a - middle) * (b - middle) for a, b in zip(values, values[1:], strict=False)) / power) * math.sqrt(n)
    return _above(spread) >= LEAST_FIT and 2 * _above(turn) >= LEAST_FIT and 2 * _above(serial) >= LEAST_FIT


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the pattern matches, in code points; each kind's are leftmost and don't overlap."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Known spans, random-looking strings outside them with a score, and how many long strings there are by length."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("length_class", pa.int32()), ("score", pa.int32())])
    for batch in batches:
        spans, tested = [], []
        for item in batch.column("text"):
            text = item.as_py() or ""
            known = known_spans(text)
            own = [{"start": s, "end": e, "kind": k} for s, e, k in known]
            counts = [0] * LENGTH_CLASSES
            for m in LONG.finditer(text):
                token, (start, end) = m[0], m.span()
                of_length = min(len(token) // LENGTH_CLASS, LENGTH_CLASSES - 1)
                counts[of_length] += 1
                if WORD.fullmatch(token) or any(s < end and start < e for s, e, _ in known) or not looks_uniform(token):
                    continue
                score = min(MOST_SCORE, int(-2 * math.log10(max(text_chance(token), 1e-99))))
                own.append({"start": start, "end": end, "kind": "random", "length_class": of_length, "score": score})
            spans.append(own)
            tested.append(counts)
        yield pa.record_batch([batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(tested, pa.list_(pa.int64()))], ["doc_id", "spans", "tested"])


def least_scores(scanned: DataFrame) -> list[int]:
    """Per length class, the smallest score at which no more than ``FALSE_SHARE`` of the strings are due to chance."""
    totals = scanned.agg(*(F.sum(F.col("tested")[i]).alias(f"n{i}") for i in range(LENGTH_CLASSES))).first()
    scores = scanned.select(F.explode("spans").alias("s")).where("s.kind = 'random'").groupBy("s.length_class", "s.score").count().collect()
    result = []
    for of_length in range(LENGTH_CLASSES):
        own = {r.score: r["count"] for r in scores if r.length_class == of_length}
        passed, least = 0, MOST_SCORE + 1
        for score in sorted(own, reverse=True):
            passed += own[score]
            if (totals[of_length] or 0) * 10 ** (-score / 2) <= FALSE_SHARE * passed:
                least = score
        result.append(least)
    return result


def find_secrets(docs: DataFrame, stages: Stages) -> DataFrame:
    """Per document: doc_id and spans (start, end, kind) by start; offsets in code points, ends exclusive.

    Null text counts as empty.
    """
    schema = "doc_id long, spans array<struct<start:long,end:long,kind:string,length_class:int,score:int>>, tested array<long>"
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    scanned = stages.keep("scanned", map_batches(read, _scan, schema))
    least = F.array(*(F.lit(x) for x in least_scores(scanned)))
    kept = F.filter("spans", lambda s: (s["kind"] != "random") | (s["score"] >= least[s["length_class"]]))
    place = F.transform(kept, lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["end"], s["kind"]))
    return scanned.select("doc_id", F.transform(F.array_sort(place), lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans"))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), Stages(spark, "secrets"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in KINDS]
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts[:3], F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), counts[3])
