"""Exact quantiles and caseloads against plain versions, also with one group that holds most rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from arthrolink.operators.summary import exact_quantiles
from arthrolink.plans.registry import caseload

PROBS = {"low": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "most": 0.999, "top": 1.0}


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_quantiles_equal_numpy(spark, accuracy):
    draw = np.random.default_rng(3)
    groups = {"many": draw.normal(size=20_000), "ties": draw.integers(0, 4, 3000).astype(float), "few": draw.normal(size=3), "one": np.array([7.5]), None: draw.normal(size=50)}
    groups["many"][::3] = groups["many"][0]
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("few", None), ("none", None)]
    found = {r.g: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", PROBS, accuracy).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert [found[g][name] for name in PROBS] == pytest.approx([np.quantile(values, p) for p in PROBS.values()])


def test_caseload_equals_plain_count(spark):
    draw = np.random.default_rng(4)
    start = dt.date(2015, 1, 1)
    rows = [
        (i, ("hip", "knee")[i % 2], start + dt.timedelta(int(draw.integers(0, 900))) if i % 9 else None,
         ("busy", "busy", "rare", None)[draw.integers(0, 4)], f"unit {draw.integers(0, 2)}")
        for i in range(600)
    ]

    def before(row: tuple, who: int) -> int | None:
        if row[2] is None or row[who] is None:
            return None
        return sum(r[1] == row[1] and r[who] == row[who] and r[2] is not None and 1 <= (row[2] - r[2]).days <= 365 for r in rows)

    revisions = spark.createDataFrame(rows, "revision_procedure_id long, joint string, op_date date, consultant string, surgical_unit_id string")
    found = caseload(revisions).select("revision_procedure_id", "consultant_365d", "unit_365d").collect()
    assert sorted(map(tuple, found)) == [(r[0], before(r, 3), before(r, 4)) for r in rows]
    assert caseload(revisions.where(F.lit(False))).isEmpty()
