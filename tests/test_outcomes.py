"""Outcome tables by hand-written rows and values; all patients are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from arthrolink.plans import outcomes as oc

DAY = dt.date(2015, 3, 1)
LINKED = (
    "revision_procedure_id long, nn_nid string, joint string, side string, reason_group string, op_date date, next_date date, dod date, epikey long, "
    "n_complications int, los int"
)


def after(days: int | None) -> dt.date | None:
    return None if days is None else DAY + dt.timedelta(days)


@pytest.fixture(scope="module")
def linked(spark):
    """Two types; deaths on day 90 and 91, re-revisions after 729 and 730 days, one revision without an episode."""
    rows = [
        (1, "a", "knee", "L", "UKR", DAY, after(729), after(90), 10, 2, 1),
        (2, "b", "knee", "L", "UKR", DAY, after(730), after(91), 11, 0, 2),
        (3, "c", "knee", "R", "UKR", DAY, None, None, 12, None, 4),
        (4, "d", "knee", None, "PFJR", DAY, None, after(0), None, None, None),
    ]
    return spark.createDataFrame(rows, LINKED)


def rows_by_group(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_deaths_within_90_days(linked):
    found = rows_by_group(oc.mortality_rate(linked))
    assert {g: r[:3] for g, r in found.items()} == {"UKR": (3, 1, 33.3), "PFJR": (1, 1, 100.0), "Overall": (4, 2, 50.0)}
    assert found["PFJR"][3:] == pytest.approx((2.5318, 557.1643), abs=1e-3)  # limits of one event: 0.025318 and 5.571643


def test_complications_of_linked_episodes(linked):
    found = rows_by_group(oc.complication_rate(linked))
    assert {g: r[:3] for g, r in found.items()} == {"UKR": (3, 1, 33.3), "Overall": (3, 1, 33.3)}


def test_partial_knee_outcomes(linked):
    found = rows_by_group(oc.partial_knee_outcomes(linked))
    assert found["PFJR"][:3] == (1, 0, 1) and found["PFJR"][6:] == (0, 0, None, None, None, None, None, None)
    ukr = found["UKR"]
    assert ukr[:4] == (3, 1, 1, 33.3) and ukr[6:9] == (3, 1, 33.3) and ukr[11:] == (2.0, 1.5, 3.0)
    assert found["Overall"][:3] == (4, 1, 2)


def test_next_revision_of_an_unknown_side(spark):
    schema = "revision_procedure_id long, nn_nid string, joint string, side string, revno int, op_date date"
    sequenced = spark.createDataFrame([
        (1, "a", "knee", None, 1, DAY), (2, "a", "knee", None, 2, after(100)), (3, "a", "knee", "L", 2, after(50)),
        (4, "b", "hip", "R", 1, DAY), (5, "b", "hip", "R", 2, DAY), (6, "b", "hip", "R", 3, after(300)), (7, "b", "hip", "R", 3, after(200)),
    ], schema)
    found = oc.with_next_revision(sequenced.where("revno = 1"), sequenced).select("revision_procedure_id", "next_date").collect()
    assert dict(map(tuple, found)) == {1: after(100), 4: after(200)}


def test_revision_comes_before_death_as_cause(spark):
    schema = "primary_procedure_id long, op_date date, rev_date date, reason_group string, dod date"
    late = dt.date(2020, 5, 1)  # after the end of the study
    cohort = spark.createDataFrame([
        (1, DAY, after(800), "Pain", after(400)), (2, DAY, None, None, after(400)), (3, DAY, late, "Pain", late), (4, DAY, late, "Pain", after(10)),
    ], schema)
    found = {r[0]: (r[1], round(r[2] * 365.25)) for r in oc.competing_outcomes(cohort).collect()}
    assert found == {1: ("Pain", 800), 2: ("Death", 400), 3: (None, (dt.date(2019, 12, 31) - DAY).days), 4: ("Death", 10)}


def test_score_distribution(spark):
    schema = "joint string, reason_group string, q1_score int, q2_score int, q1_eq5d_index double, q2_eq5d_index double"
    rows = [("hip", "Pain", 10, 20, 0.5, float("nan")), ("hip", "Pain", 20, None, 0.1, 0.2), ("hip", "Wear", 40, 48, None, 1.0)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in oc.score_distribution(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 18
    assert found["hip", "Pain", "score_before"] == pytest.approx((2, 0, 15.0, 50**0.5, 15.0, 12.5, 17.5))
    assert found["hip", "Pain", "score_change"] == (2, 1, 10.0, None, 10.0, 10.0, 10.0)
    assert found["hip", "Wear", "utility_before"] == (1, 1, None, None, None, None, None)
    assert found["hip", "Overall", "utility_after"] == pytest.approx((3, 1, 0.6, 0.32**0.5, 0.6, 0.4, 0.8))


def test_questionnaire_outcomes(spark):
    schema = "reason_group string, proms_serial_no string, cca boolean, change int, mic01 string, satisfied string, success string, q1_score int, q2_score int"
    rows = [("Pain", "HR1", True, 10, "Yes", "Yes", "No", 10, 20), ("Pain", "HR2", False, 2, "No", "Yes", "Yes", 10, 12), ("Pain", None, *[None] * 7), ("Wear", "HR3", True, 4, "No", "No", "No", 30, 34)]
    answers = spark.createDataFrame(rows, schema)
    found = {r.grp: r for r in oc.prom_table(answers).collect()}
    assert (found["Pain"].rows, found["Pain"].linked, found["Pain"].cca, found["Pain"].mean_change) == (3, 2, 1, 10.0)
    assert (found["Overall"].responders, found["Overall"].satisfied, found["Overall"].success, found["Overall"].pct_linked) == (1, 1, 0, 75.0)
    nested = {(r.reason_group, r.mic01): (r.n, r.mean_change, r.mean_q1) for r in oc.prom_by_response(answers).collect()}
    assert nested == {("Pain", "Yes"): (1, 10.0, 10.0), ("Wear", "No"): (1, 4.0, 30.0), ("Overall", "Yes"): (1, 10.0, 10.0), ("Overall", "No"): (1, 4.0, 30.0)}


def test_baseline_table(spark):
    schema = "reason_group string, bmi string, age_at_revision int, cci int, patient_gender string, asa_grade string"
    rows = [("Pain", "30", 60, 0, "Male", "2"), ("Pain", "250.0", 70, 2, "Female", "2"), ("Pain", None, 80, None, None, "3+")]
    found = {tuple(r)[:4]: r.value for r in oc.baseline_table(spark.createDataFrame(rows, schema)).collect()}
    assert found["Pain", "age", "", "mean"] == 70 and found["Pain", "age", "", "sd"] == 10
    assert (found["Overall", "bmi", "", "mean"], found["Overall", "bmi", "", "missing_n"]) == (30, 2)
    assert (found["Pain", "gender", "Male", "n"], found["Pain", "gender", "Male", "pct"]) == (1, 50)
    assert found["Pain", "cci_band", "Not specified", "pct"] == pytest.approx(100 / 3)


def test_combined_table_cells(spark):
    km = spark.createDataFrame([("Pain", 0, 0.0, 0.0, 0.0), ("Pain", 2, 0.1234, 0.1, None)], "stratum string, t int, cif double, cif_lower double, cif_upper double")
    rate = spark.createDataFrame([("Pain", 40, 5.0, 1.25, 12.0)], "grp string, n long, pct double, lower double, upper double")
    stay = spark.createDataFrame([("Pain", 3.0, 2.0, 5.5)], "grp string, median double, q1 double, q3 double")
    found = {(r.section, r.row): (r.grp, r.text, r.ord) for r in oc.combined_outcomes(km, rate, rate, stay).collect()}
    assert found == {
        ("Cumulative re-revision", "2 years"): ("Pain", "12.3 (10.0 - -)", 102),
        ("90-day mortality", "% (95% CI)"): ("Pain", "5.0 (1.2 - 12.0) n=40", 200),
        ("Medical complications", "% (95% CI)"): ("Pain", "5.0 (1.2 - 12.0) n=40", 300),
        ("Length of stay", "median (IQR)"): ("Pain", "3.0 (2.0 - 5.5)", 400),
    }
