"""Linking registry cohorts to deaths, hospital episodes and questionnaires.

For each cohort row (a registry procedure): attach the patient's death, drop rows whose death precedes the
operation, take the single nearest replacement episode whose chain admission lies within 7 days of the
operation, and the best questionnaire of that episode whose dates fit the pre/post windows.  Every step is a
left join on a key that identifies cohort rows, so the cohort never grows.

Side-specific cohorts are linked in one pass with the side as a second join key; an episode coded as
bilateral is offered to both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arthrolink.operators.joins import nearest_link
from arthrolink.operators.topn import first_per_group
from arthrolink.plans.registry import AGE_RANGE, in_cohort_window

# Episode search window around the registry operation date, in days.
EPISODE_WINDOW = (7, 7)
# Questionnaire windows relative to the admission: q1 0..90 days before, q2 180..365 days after.
Q1_BEFORE = (0, 90)
Q2_AFTER = (180, 365)
# Registry side code -> episode laterality values that match it.
SIDE_MATCH = {"L": ("left", "bilateral"), "R": ("right", "bilateral")}

PROM_FIELDS = [
    "proms_serial_no", "change", "cca", "mic01", "satisfied", "success",
    "q1_score", "q2_score", "q1_completed_date", "q2_completed_date",
]


def attach_deaths(cohort: DataFrame, deaths: DataFrame, op_col: str = "op_date") -> DataFrame:
    """Left join the patient's death date; drop rows with a death before the operation (NULL kept)."""
    d = deaths.select(F.col("study_id").alias("nn_nid"), "dod")
    joined = cohort.join(d, ["nn_nid"], "left")
    return joined.filter(F.col("dod").isNull() | (F.col("dod") >= F.col(op_col)))


def episode_sides(laterality: DataFrame) -> DataFrame:
    """(epikey, fyear, side) with registry side codes; a bilateral episode yields both sides."""
    pairs = []
    for code, values in SIDE_MATCH.items():
        for v in values:
            pairs.append((v, code))
    expr = F.array(*[F.when(F.col("side") == v, F.lit(c)) for v, c in pairs])
    return laterality.select("epikey", "fyear", F.explode(F.filter(expr, lambda x: x.isNotNull())).alias("side"))


def attach_episode(cohort: DataFrame, key: Sequence[str], working: DataFrame, op_col: str = "op_date",
                   laterality: DataFrame | None = None) -> DataFrame:
    """Nearest working-table episode of the same patient (and side) within the episode window."""
    episodes = working.select(
        F.col("study_id").alias("nn_nid"), "epikey", "fyear", "cips_admidate", "cci", "los", "n_complications"
    )
    on = ["nn_nid"]
    if laterality is not None:
        episodes = episodes.join(episode_sides(laterality), ["epikey", "fyear"], "inner")
        on = ["nn_nid", "side"]
    before, after = EPISODE_WINDOW
    linked = nearest_link(cohort, episodes, key, on, op_col, "cips_admidate", before, after, ["epikey", "fyear"])
    return linked.withColumn("day_diff", F.datediff(F.col("cips_admidate"), F.col(op_col)))


def attach_questionnaire(linked: DataFrame, key: Sequence[str], proms: DataFrame, fields: Sequence[str] = PROM_FIELDS) -> DataFrame:
    """Best questionnaire of the linked episode: q1 0..90 days before and q2 180..365 days after admission.

    Lowest episode_match_rank wins, then lowest serial number.  ``fields`` are taken from the questionnaire.
    """
    key = list(key)
    probe = linked.filter(F.col("epikey").isNotNull()).select(*key, F.col("epikey").alias("__ek"), F.col("cips_admidate").alias("__adm"))
    p = proms.select(F.col("epikey").alias("__pk"), "episode_match_rank", *dict.fromkeys([*PROM_FIELDS, *fields]))
    q1 = F.datediff(F.col("__adm"), F.col("q1_completed_date"))
    q2 = F.datediff(F.col("q2_completed_date"), F.col("__adm"))
    cond = (
        (F.col("__ek") == F.col("__pk"))
        & q1.between(*Q1_BEFORE)
        & q2.between(*Q2_AFTER)
    )
    cands = probe.join(p, cond, "inner")
    best = first_per_group(cands, key, ["episode_match_rank", "proms_serial_no"], cols=fields)
    return linked.join(best, key, "left")


def link(cohort: DataFrame, key: Sequence[str], deaths: DataFrame, working: DataFrame, proms: DataFrame,
         op_col: str = "op_date", laterality: DataFrame | None = None) -> DataFrame:
    """Deaths, nearest episode and questionnaire for each cohort row (one output row per kept cohort row)."""
    with_deaths = attach_deaths(cohort, deaths, op_col)
    with_episode = attach_episode(with_deaths, key, working, op_col, laterality)
    return attach_questionnaire(with_episode, key, proms)


LINK_COLUMNS = ["nn_nid", "dod", "epikey", "day_diff", "cci", "los", "proms_serial_no", "change"]


# ------------------------------------------------------------------------------------------------ cohorts

def first_primary_cohort(primaries: DataFrame, per_side: bool = False) -> DataFrame:
    """Earliest eligible primary per (nn_nid, joint) (and side, L/R only), 2009-01-01..2019-06-30, age 18-105."""
    eligible = primaries.filter(in_cohort_window(F.col("primary_op_date")) & F.col("age_at_primary").between(*AGE_RANGE))
    keys = ["nn_nid", "joint"]
    if per_side:
        eligible = eligible.filter(F.col("side").isin(list(SIDE_MATCH)))
        keys = ["nn_nid", "joint", "side"]
    cols = [c for c in eligible.columns if c not in keys]
    first = first_per_group(eligible, keys, ["primary_op_date", "primary_procedure_id"], cols=cols)
    return first.withColumn("op_date", F.col("primary_op_date"))


def first_revision_per_side(sequenced: DataFrame) -> DataFrame:
    """Rank linked first revisions per (nn_nid, joint, side) by date, keep rank 1, then drop NULL patients."""
    eligible = sequenced.filter((F.col("revno") == 1) & F.col("side").isin(list(SIDE_MATCH)))
    cols = [c for c in eligible.columns if c not in ("nn_nid", "joint", "side")]
    first = first_per_group(eligible, ["nn_nid", "joint", "side"], ["op_date", "revision_procedure_id"], cols=cols)
    return first.filter(F.col("nn_nid").isNotNull())


def questionnaire_yield_variants(proms: DataFrame, bridge: DataFrame, working: DataFrame) -> DataFrame:
    """Questionnaires linking to a patient and episode under four date settings, with the linked share.

    Variants relative to the questionnaire episode's chain admission a: 'strict' (q1 0..90 days before,
    q2 180..365 after), 'none' (no date condition), 'wide' (q1 from more than -30 to 365 days before, q2
    90..730 after) and 'q1_only' (q1 0..90 before).  A questionnaire is linked when its bridge patient id is
    linkable and its condition holds for some working-table row of its episode.
    """
    from arthrolink.plans.episodes import linkable
    from arthrolink.plans.proms import bridge_one_per_serial

    b = bridge_one_per_serial(bridge).select("proms_serial_no", F.col("study_id").alias("b_study_id"))
    # Identical questionnaire rows behave alike: count them once with their multiplicity.
    fields = ["proms_serial_no", "epikey", "q1_completed_date", "q2_completed_date"]
    q = proms.groupBy(*fields).agg(F.count(F.lit(1)).alias("__m")).join(b, ["proms_serial_no"], "left")
    adm = working.select(F.col("epikey").alias("__wk"), F.col("cips_admidate").alias("__adm")).filter(F.col("__adm").isNotNull())
    # Questionnaires without an episode match nothing; in the join they would all meet in one task.
    pairs = q.where("epikey is not null").join(adm, F.col("epikey") == F.col("__wk"), "left")
    pairs = pairs.unionByName(q.where("epikey is null"), allowMissingColumns=True)
    q1 = F.datediff(F.col("__adm"), F.col("q1_completed_date"))
    q2 = F.datediff(F.col("q2_completed_date"), F.col("__adm"))
    rows = pairs.groupBy(*fields, "__m", "b_study_id").agg(
        F.max(q1.between(0, 90) & q2.between(180, 365)).alias("strict"),
        F.max((q1 > -30) & (q1 <= 365) & q2.between(90, 730)).alias("wide"),
        F.max(q1.between(0, 90)).alias("q1_only"),
    )
    ok = F.coalesce(linkable(F.col("b_study_id")), F.lit(False))
    m = F.col("__m")
    agg = rows.agg(
        F.sum(m).alias("n"),
        F.sum(F.when(ok & F.coalesce(F.col("strict"), F.lit(False)), m).otherwise(0)).alias("strict"),
        F.sum(F.when(ok, m).otherwise(0)).alias("none"),
        F.sum(F.when(ok & F.coalesce(F.col("wide"), F.lit(False)), m).otherwise(0)).alias("wide"),
        F.sum(F.when(ok & F.coalesce(F.col("q1_only"), F.lit(False)), m).otherwise(0)).alias("q1_only"),
    )
    long = agg.select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("variant"), F.col("n").cast("long").alias("questionnaires"), F.col(v).cast("long").alias("linked"))
        for v in ("strict", "none", "wide", "q1_only")
    ])))
    return long.withColumn("pct", 100.0 * F.col("linked") / F.col("questionnaires"))


def bridge_conflicts(proms: DataFrame, bridge: DataFrame) -> DataFrame:
    """Serial numbers whose bridge rows disagree with the questionnaire after joining, per rule."""
    b = bridge.select("proms_serial_no", F.col("epikey").alias("b_epikey"), F.col("fyear").alias("b_fyear"))
    joined = proms.select("proms_serial_no", "epikey", "fyear").join(b, ["proms_serial_no"], "inner")
    per_serial = joined.groupBy("proms_serial_no").agg(
        F.max(F.col("epikey").isNotNull() & F.col("b_epikey").isNotNull() & (F.col("epikey") != F.col("b_epikey"))).alias("epikey"),
        F.max(~F.col("fyear").eqNullSafe(F.col("b_fyear"))).alias("fyear"),
    )
    multi = b.groupBy("proms_serial_no").agg((F.count(F.lit(1)) > 1).alias("multiple_bridge"))
    flags = per_serial.join(multi, ["proms_serial_no"], "left")
    agg = flags.agg(*[F.count_if(F.coalesce(F.col(r), F.lit(False))).alias(r) for r in ("epikey", "fyear", "multiple_bridge")])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("n")) for r in ("epikey", "fyear", "multiple_bridge")
    ])))


__all__ = [
    "attach_deaths", "attach_episode", "attach_questionnaire", "link", "first_primary_cohort",
    "first_revision_per_side", "questionnaire_yield_variants", "bridge_conflicts",
]
