"""Patient questionnaires (before surgery q1, after surgery q2) and the serial-number bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arthrolink.functions.dates import null_outside
from arthrolink.functions.derive import dichotomise, items_complete, responder
from arthrolink.operators.topn import first_per_group

PROM_DATE_COLS = ["q1_completed_date", "q1_received_date", "q2_completed_date", "q2_received_date", "q2_surgery_date"]
# Plausible questionnaire dates (inclusive).
PROM_DATE_RANGE = ("2009-01-01", "2022-07-01")
ITEM_COLS = [f"q{q}_item_{i:02d}" for q in (1, 2) for i in range(1, 13)]
MISSING_ITEM = 9
MISSING_SCALE = 999
# Procedure codes of hip and knee questionnaires.
PROM_PROCEDURES = ("HR", "KR")
# Least gain in score points of a responder: after revisions, and after primaries by joint.
RESPONDER_THRESHOLD = 6
PRIMARY_THRESHOLDS = {"hip": 8, "knee": 7}


def clean_proms(raw: DataFrame, threshold: int = RESPONDER_THRESHOLD) -> DataFrame:
    """Questionnaires with implausible dates nulled and completeness, complete case, change and
    dichotomised outcomes added.  One row per input row."""
    df = raw.withColumns({c: null_outside(F.col(c), *PROM_DATE_RANGE) for c in PROM_DATE_COLS})
    complete = items_complete([F.col(c) for c in ITEM_COLS], MISSING_ITEM)
    df = df.withColumn("complete", complete)
    success = F.col("q2_success")
    cca = (
        F.col("proms_proc_code").isin(list(PROM_PROCEDURES)) & (F.col("complete") == "1")
        & success.isNotNull() & (success != MISSING_ITEM)
    )
    q1s, q2s = F.col("q1_eq5d_health_scale"), F.col("q2_eq5d_health_scale")
    vas_ok = q1s.isNotNull() & q2s.isNotNull() & (q1s != MISSING_SCALE) & (q2s != MISSING_SCALE)
    return df.withColumns({
        "cca": F.coalesce(cca, F.lit(False)),
        "change": F.col("q2_score") - F.col("q1_score"),
    }).withColumns({
        "mic01": responder(F.col("change"), F.col("complete"), threshold),
        "satisfied": dichotomise(F.col("q2_satisfaction"), 4, [4, 5]),
        "success": dichotomise(F.col("q2_success"), 3, [3, 4, 5]),
        "eq_vas_change": F.when(vas_ok, q2s - q1s),
    })


def bridge_one_per_serial(bridge: DataFrame) -> DataFrame:
    """One bridge row per serial number: the lowest epikey (then fyear, study_id)."""
    return first_per_group(bridge, ["proms_serial_no"], ["epikey", "fyear", "study_id"])
