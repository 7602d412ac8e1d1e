"""Survival curves, competing risks and intervals against plain-Python calculations."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from arthrolink.functions.derive import wilson_bounds
from arthrolink.functions.intervals import _lower_regularised_gamma, gamma_quantile, poisson_pct_bounds
from arthrolink.operators.codes import groups_table
from arthrolink.operators.survival import cumulative_incidence, km_at, risk_table


def km_python(rows, t):
    """Product-limit survival at time t; events before censorings at equal times."""
    s = 1.0
    for u in sorted({r[0] for r in rows if r[1] == 1 and r[0] <= t}):
        n = sum(1 for r in rows if r[0] >= u)
        d = sum(1 for r in rows if r[0] == u and r[1] == 1)
        s *= 1 - d / n
    return s


def test_km_matches_product_limit(spark):
    rng = random.Random(3)
    rows = [(round(rng.uniform(0, 12), 1), rng.choice([0, 1, 1]), rng.choice(["a", "b"])) for _ in range(150)]
    df = spark.createDataFrame(rows, "years double, event int, g string")
    out = {(r.g, r.t): r for r in km_at(df, ["g"], "years", "event", [0, 2, 5, 10]).collect()}
    for g in ("a", "b"):
        sub = [(r[0], r[1]) for r in rows if r[2] == g]
        for t in (0, 2, 5, 10):
            assert out[(g, t)].cif == pytest.approx(1 - km_python(sub, t), abs=1e-12)
            assert out[(g, t)].cum_events == sum(1 for r in sub if r[1] == 1 and r[0] <= t)


def test_risk_table_counts(spark):
    rows = [(0.5, 1), (1.2, 0), (1.9, 1), (3.0, 0)]
    df = spark.createDataFrame(rows, "years double, event int").withColumn("g", F.lit("x"))
    got = [(r.year, r.n_risk, r.events, r.censored) for r in risk_table(df, ["g"], "years", "event").orderBy("year").collect()]
    assert got == [(0, 4, 1, 0), (1, 3, 1, 1), (2, 1, 0, 0), (3, 1, 0, 1)]


def test_cumulative_incidence_aalen_johansen(spark):
    rng = random.Random(11)
    rows = [(float(rng.randint(1, 20)), rng.choice([None, None, "rev", "death"])) for _ in range(120)]
    df = spark.createDataFrame(rows, "years double, cause string")
    got = {(r.cause, r.t): r.cif for r in cumulative_incidence(df, "years", "cause", [5, 10, 20]).collect()}
    for cause in ("rev", "death"):
        for t in (5, 10, 20):
            s, cif = 1.0, 0.0
            for u in sorted({r[0] for r in rows if r[1] is not None and r[0] <= t}):
                n = sum(1 for r in rows if r[0] >= u)
                d_all = sum(1 for r in rows if r[0] == u and r[1] is not None)
                d_k = sum(1 for r in rows if r[0] == u and r[1] == cause)
                cif += s * d_k / n
                s *= 1 - d_all / n
            assert got[(cause, t)] == pytest.approx(cif, abs=1e-12)


def test_gamma_quantile_known_values():
    # Chi-square quantiles halved: chi2(0.975; 2)/2 and chi2(0.025; 10)/2, chi2(0.975; 12)/2.
    assert gamma_quantile(0.975, 1.0) == pytest.approx(-math.log(0.025), rel=1e-9)
    assert gamma_quantile(0.025, 5.0) == pytest.approx(1.623486, rel=1e-5)
    assert gamma_quantile(0.975, 6.0) == pytest.approx(11.668332, rel=1e-5)


def test_poisson_and_wilson_intervals(spark):
    df = spark.createDataFrame([(0, 100), (5, 100), (3, 10)], "x int, n int")
    lo, hi = poisson_pct_bounds(F.col("x"), F.col("n"))
    wl, wh = wilson_bounds(F.col("x"), F.col("n"))
    got = df.select("x", "n", lo.alias("lo"), hi.alias("hi"), wl.alias("wl"), wh.alias("wh")).orderBy("x").collect()
    assert got[0].lo == 0.0 and got[0].hi == pytest.approx(3.688879, rel=1e-5)
    assert got[2].lo == pytest.approx(1.623486, rel=1e-5) and got[2].hi == pytest.approx(11.668332, rel=1e-5)
    z = 1.959964
    for r in got:
        p = r.x / r.n
        c = (p + z * z / (2 * r.n)) / (1 + z * z / r.n)
        h = z * math.sqrt(p * (1 - p) / r.n + z * z / (4 * r.n * r.n)) / (1 + z * z / r.n)
        assert (r.wl, r.wh) == (pytest.approx(c - h), pytest.approx(c + h))


def test_gamma_quantile_of_large_counts_is_exact():
    for shape in (3.0, 1e6, 1e10):
        for p in (0.025, 0.5, 0.975):
            assert abs(_lower_regularised_gamma(shape, gamma_quantile(p, shape)) - p) < 1e-8


def test_prefixes_longer_than_the_codes_are_refused(spark):
    with pytest.raises(ValueError, match="M1612"):
        groups_table(spark, {"arthritis": ["M16", "M1612"]}, "custom")
