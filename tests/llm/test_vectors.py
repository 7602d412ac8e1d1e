"""Whitening and hard negatives against plain versions, on small drawn vectors with copies, ties and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arthrolink.llm import hard_negatives, whitening
from arthrolink.llm.stages import Stages

SCHEMA = "vec_id long, embedding array<float>, label int, key string, vector string"
INFINITY = float("inf")


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Rows of four clusters; a third are copies of one vector, and some hold null, NaN or infinity."""
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] + 0.4 * draw.normal(size=12)).astype(np.float32).tolist(), i % 4) for i in range(600)]
    rows = [(i, rows[0][1] if i % 3 == 0 else v, label) for i, v, label in rows]
    ones = [1.0] * 11
    odd = [(600, None, 1), (601, [*ones, None], 1), (602, [*ones, float("nan")], 1), (603, [*ones, -INFINITY], 1), (604, [], 1), (605, ones, 1)]
    return [(*row, "x", "y") for row in rows + odd]


def kept(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[1] and len(r[1]) == 12 and all(x is not None and np.isfinite(x) for x in r[1])]


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_equals_plain_version(spark, vectors, count_copies):
    rows = kept(vectors)
    x = np.floor(1024 * np.array([r[1] for r in rows], float)) + 100_000
    fit = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ directions[:, ::-1] / np.sqrt(variances[::-1])
    frame = whitening.whitened_vectors(spark.createDataFrame(vectors, SCHEMA), Stages(spark, "test"), 5, count_copies)
    got = {(r.vec_id, r.component): r for r in frame.collect()}
    assert got.keys() == {(r[0], c) for r in rows for c in range(1, 6)}
    values = np.array([[got[r[0], c].whitened for c in range(1, 6)] for r in rows])
    signs = np.sign((values * want[:, :5]).sum(axis=0))
    assert np.allclose(values * signs, want[:, :5], atol=1e-9)
    deviations = [sum(int(n * a - s) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    assert [int(got[r[0], 1].deviation) for r in rows] == deviations
    one = got[rows[0][0], 2]
    assert one.n == n and one.identity_error < 1e-9
    assert one.explained == pytest.approx(variances[-2] / variances.sum())


def test_squared_lengths_beyond_64_bits():
    assert [int(v.as_py()) for v in whitening.squared_lengths(np.array([[3 << 40, 4 << 40], [1, 2]]))] == [25 << 80, 5]


def test_whitening_without_variance_has_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0], 0, "", ""), (2, [1.0, 2.0], 0, "", "")], [(1, [], 0, "", "")]):
        assert whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA), Stages(spark, "test")).isEmpty()


def plain_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    whole = {r[0]: (r[2], [int(np.floor(256 * x)) for x in r[1]]) for r in rows if r[2] is not None}
    found = set()
    for a in anchors & whole.keys():
        label, own = whole[a]
        scores = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i) for i, (_, v) in whole.items() if i != a)
        for negated, p in [s for s in scores if whole[s[1]][0] == label][:5]:
            hard = [(i, -s) for s, i in scores if whole[i][0] != label and -30 * negated <= -100 * s <= -90 * negated][:10]
            found |= {(a, p, rank + 1, i, -negated, s) for rank, (i, s) in enumerate(hard)}
    return found


@pytest.mark.parametrize("sizes", [(8192, 4096), (100, 7)])
def test_hard_negatives_equal_brute_force(spark, vectors, sizes, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", sizes[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", sizes[1])
    rows = [(i, v, None if i % 50 == 7 else (label + (i % 7 == 0)) % 4, *rest) for i, v, label, *rest in vectors]
    frame = spark.createDataFrame([*rows, (None, vectors[1][1], 1, "", ""), *rows[:9]], SCHEMA)
    got = [tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, Stages(spark, "test")).collect()]
    want = plain_negatives(kept(rows), set(range(0, 606, 10)))
    assert len(got) == len(want) > 500 and set(got) == want


def test_hard_negatives_of_few_rows(spark):
    rows = [(0, [1.0, 0.0], 0, "", ""), (1, [1.0, 0.0], 0, "", ""), (2, [0.5, 3.0], 1, "", ""), (3, [-1.0, 0.0], 2, "", "")]
    for count, want in ((0, []), (1, []), (2, []), (4, [(0, 1, 1, 2, 65536, 32768)])):
        frame = spark.createDataFrame(rows[:count], SCHEMA)
        assert [tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") == 0, Stages(spark, "test")).collect()] == want
