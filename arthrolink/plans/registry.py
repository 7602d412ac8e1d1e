"""Joint registry: cleaning, revision numbering, staged-procedure collapse, reasons and cohorts.

Registry exports are text: tokens 'NULL', '' and 'NA' mean missing and dates are date-time text.  Revision
numbering works per joint (patient, joint type, side) with one window; linking to primaries is a join on
(revision_procedure_id, patient).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arthrolink.functions.dates import text_date
from arthrolink.functions.derive import asa_grade, first_match
from arthrolink.functions.nulls import null_tokens_df
from arthrolink.operators.topn import first_per_group

# Plausible body-mass index range; values outside become NULL.
BMI_RANGE = (13.0, 80.0)
# Adult age range used for cohorts (inclusive).
AGE_RANGE = (18, 105)
# Cohort operation dates (inclusive) and the end of follow-up.
COHORT_START, COHORT_END = "2009-01-01", "2019-06-30"
STUDY_END = "2019-12-31"
# A second stage within this many days of the first stage is part of the same revision.
STAGE_GAP_DAYS = 365
STAGE_1, STAGE_2 = "Stage 1 of 2", "Stage 2 of 2"
REOPERATION = "Re-operation other than Revision"
# Revision numbers above this are reported together.
REVNO_CAP = 3
# Partial knee primaries: procedure text prefixes and the unit type they denote.
PARTIAL_KNEE_TYPES = {"Patellofemoral": "PFJR", "Unicondylar": "UKR"}

# Revision reason hierarchy: flags tested in this order, the first set flag gives the reason.
REASON_RULES = [
    (("other",), "Other"),
    (("pain",), "Unexplained pain"),
    (("stiffness",), "Stiffness"),
    (("progressive_arthritis",), "Progressive Arthritis"),
    (("periprosthetic_fracture",), "Fracture"),
    (("instability", "dislocation"), "Instability"),
    (("wear", "implant_fracture"), "Component Wear"),
    (("lysis", "aseptic_loosening"), "Loosening/Lysis"),
    (("malalignment",), "Malalignment"),
    (("infection",), "Infection"),
]
REASON_DEFAULT = "Not specified"
# Order of reasons in tables.
REASON_RANK = {
    "Infection": 1, "Malalignment": 2, "Loosening/Lysis": 3, "Component Wear": 4, "Instability": 5,
    "Fracture": 6, "Progressive Arthritis": 7, "Stiffness": 8, "Unexplained pain": 9, "Other": 10,
    "Not specified": 11,
}
# Reasons merged for reporting groups.
REASON_GROUP_MERGE = {"Component Wear": "Loosening/Lysis", "Not specified": "Other"}


def clean_primaries(raw: DataFrame) -> DataFrame:
    """Primaries with tokens nulled, dates parsed, age int, plausible BMI, ASA grade.  One row per input row."""
    df = null_tokens_df(raw)
    bmi = F.col("primary_bmi").try_cast("double")
    return df.withColumns({
        "primary_op_date": text_date(F.col("primary_op_date")),
        "revision_date": text_date(F.col("revision_date")),
        "age_at_primary": F.col("age_at_primary").try_cast("int"),
        "primary_bmi": F.when(bmi.between(*BMI_RANGE), bmi),
        "asa_grade": asa_grade(F.col("primary_asa")),
    })


def clean_revisions(raw: DataFrame) -> DataFrame:
    """Revisions with tokens nulled, op_date parsed, age int and plausible BMI.  One row per input row."""
    df = null_tokens_df(raw)
    bmi = F.col("bmi").try_cast("double")
    return df.withColumns({
        "op_date": text_date(F.col("op_date")),
        "age_at_revision": F.col("age_at_revision").try_cast("int"),
        "bmi_plausible": F.when(bmi.between(*BMI_RANGE), bmi),
        "asa_grade": asa_grade(F.col("asa")),
    })


def revision_sequence(revisions: DataFrame, primaries: DataFrame) -> DataFrame:
    """Number each joint's revisions, collapse staged procedures, link first revisions to primaries.

    Per (nn_nid, joint, side) in op_date, revision_procedure_id order: a second stage within 365 days of a
    first stage, and any re-operation other than revision, are collapsed.  Survivors get seq 1, 2, ...;
    ``linked`` is true for every row of a joint whose seq-1 revision is some primary's recorded revision of
    the same patient; revno = least(seq, 3) if linked else 0; collapsed rows get NULL seq and revno.
    """
    joint = ["nn_nid", "joint", "side"]
    w = Window.partitionBy(*joint).orderBy(F.col("op_date").asc_nulls_last(), F.col("revision_procedure_id"))
    ptype = F.col("procedure_type")
    prev_type = F.lag("procedure_type").over(w)
    prev_date = F.lag("op_date").over(w)
    staged = (
        ptype.contains(STAGE_2) & F.coalesce(prev_type.contains(STAGE_1), F.lit(False))
        & F.coalesce(F.datediff(F.col("op_date"), prev_date) < STAGE_GAP_DAYS, F.lit(False))
    )
    collapsed = F.coalesce(staged, F.lit(False)) | F.coalesce(ptype.contains(REOPERATION), F.lit(False))
    df = revisions.withColumn("collapsed", collapsed)
    running = F.sum(F.when(~F.col("collapsed"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("seq", F.when(~F.col("collapsed"), running).cast("int"))
    recorded = (
        primaries.filter(F.col("revision_procedure_id").isNotNull())
        .select(F.col("revision_procedure_id").alias("__rid"), F.col("nn_nid").alias("__pid"))
        .distinct()
        .withColumn("__hit", F.lit(True))
    )
    df = df.join(recorded, (F.col("revision_procedure_id") == F.col("__rid")) & (F.col("nn_nid") == F.col("__pid")), "left")
    first_hit = F.coalesce(F.col("__hit"), F.lit(False)) & (F.col("seq") == 1)
    df = df.withColumn("linked", F.max(F.coalesce(first_hit, F.lit(False))).over(Window.partitionBy(*joint)))
    revno = F.when(F.col("seq").isNull(), F.lit(None)).when(F.col("linked"), F.least(F.col("seq"), F.lit(REVNO_CAP))).otherwise(0)
    return df.withColumn("revno", revno.cast("int")).drop("__rid", "__pid", "__hit")


# Hip and partial-knee hierarchies: (flags, reason, place of the reason in tables), tested in this order.
HIP_REASONS = [
    (("other",), "Other", 9),
    (("pain",), "Unexplained pain", 8),
    (("periprosthetic_fracture",), "Fracture", 7),
    (("dislocation", "instability", "dissociation_of_liner"), "Dislocation/Instability", 6),
    (("wear", "implant_fracture"), "Component Wear/Breakage", 5),
    (("aseptic_loosening", "lysis"), "Loosening/Lysis", 4),
    (("adverse_soft_tissue_reaction",), "Adverse soft tissue reaction", 3),
    (("malalignment", "incorrect_sizing"), "Malalignment/Size mismatch", 2),
    (("infection",), "Infection", 1),
]
PARTIAL_KNEE_REASONS = [
    (("other",), "Other", 9),
    (("pain",), "Unexplained pain", 8),
    (("stiffness",), "Stiffness", 7),
    (("progressive_arthritis",), "Progressive Arthritis", 6),
    (("periprosthetic_fracture",), "Fracture", 5),
    (("instability", "dislocation"), "Instability", 4),
    (("wear", "implant_fracture", "aseptic_loosening", "lysis"), "Loosening/Lysis", 3),
    (("malalignment",), "Malalignment", 2),
    (("infection",), "Infection", 1),
]


def any_flag(names: Sequence[str]) -> Column:
    """True if one of these revision reason flags is set (text '1')."""
    return F.greatest(F.lit(False), *(F.coalesce(F.col(f"ind_rev_{n}") == "1", F.lit(False)) for n in names))


def reason_and_rank(hierarchy: Sequence[tuple[Sequence[str], str, int]]) -> tuple[Column, Column]:
    """The first reason of the hierarchy with a set flag and its place; 'Other' without any."""
    tests = [(any_flag(names), label, rank) for names, label, rank in hierarchy]
    reason = first_match([(test, label) for test, label, _ in tests], default="Other")
    rank = first_match([(test, place) for test, _, place in tests], default=9)
    return reason.alias("reason"), rank.cast("int").alias("reason_rank")


def hip_reasons(revisions: DataFrame, details: DataFrame) -> DataFrame:
    """One reason per hip revision; the flags of the hip form come from ``details``, where it has a row."""
    hips = revisions.filter(F.col("joint") == "hip").join(details, ["revision_procedure_id"], "left")
    return hips.select("revision_procedure_id", *reason_and_rank(HIP_REASONS))


def partial_knee_reasons(primaries: DataFrame, revisions: DataFrame) -> DataFrame:
    """The reason of each partial knee's first revision; NULL where it wasn't revised."""
    kind = F.col("primary_patient_procedure")
    unit = F.when(kind.startswith("Patellofemoral"), "PFJR").when(kind.startswith("Unicondylar"), "UKR")
    knees = primaries.select("primary_procedure_id", "revision_procedure_id", unit.alias("unit_type")).filter("unit_type is not null")
    flags = [c for c in revisions.columns if c.startswith("ind_rev_")]
    revised = F.col("revision_procedure_id").isNotNull()
    found = knees.join(revisions.select("revision_procedure_id", *flags), ["revision_procedure_id"], "left")
    reason, rank = reason_and_rank(PARTIAL_KNEE_REASONS)
    return found.select("primary_procedure_id", "unit_type", F.when(revised, reason).alias("reason"), F.when(revised, rank).alias("reason_rank"))


def reason(revisions: DataFrame) -> DataFrame:
    """Add reason, reason_rank and reason_group from the reason flags (text '1' means set)."""
    rules = [(any_flag(names), label) for names, label in REASON_RULES]
    rank = first_match([(F.col("reason") == k, v) for k, v in REASON_RANK.items()])
    group = first_match([(F.col("reason") == k, v) for k, v in REASON_GROUP_MERGE.items()], default=F.col("reason"))
    return (
        revisions.withColumn("reason", first_match(rules, default=REASON_DEFAULT))
        .withColumn("reason_rank", rank)
        .withColumn("reason_group", group)
    )


def in_cohort_window(date: Column) -> Column:
    return date.between(F.lit(COHORT_START).cast("date"), F.lit(COHORT_END).cast("date"))


def first_revision_cohort(sequenced: DataFrame) -> DataFrame:
    """Each patient's first linked revision of a joint type, 2009-01-01 to 2019-06-30, aged 18 to 105."""
    eligible = sequenced.filter(
        (F.col("revno") == 1) & in_cohort_window(F.col("op_date")) & F.col("age_at_revision").between(*AGE_RANGE)
    )
    return first_per_group(eligible, ["nn_nid", "joint"], ["op_date", "revision_procedure_id"])


def later_revision_cohorts(sequenced: DataFrame) -> DataFrame:
    """Second (revno 2) and third-or-later (revno 3) knee revisions in the cohort window, earliest per side."""
    knees = sequenced.filter((F.col("joint") == "knee") & in_cohort_window(F.col("op_date")) & F.col("revno").isin(2, 3))
    knees = knees.withColumn("cohort", F.when(F.col("revno") == 2, F.lit("second")).otherwise(F.lit("third_plus")))
    return first_per_group(knees, ["nn_nid", "side", "cohort"], ["op_date", "revision_procedure_id"])


def caseload(revisions: DataFrame, days: int = 365) -> DataFrame:
    """How many revisions of the joint the same consultant, and the same unit, did in the ``days`` days before each one.

    Revisions are counted per day first.  The window then runs over days, so the busiest unit costs no more than a
    row a day, and no pairs of revisions are formed.  Unknown dates, consultants or units give NULL and never count.
    """
    out = revisions.select("revision_procedure_id", "joint", "op_date", "consultant", "surgical_unit_id")
    for who, name in (("consultant", "consultant"), ("surgical_unit_id", "unit")):
        known = F.col("op_date").isNotNull() & F.col(who).isNotNull() & F.col("joint").isNotNull()
        before = Window.partitionBy("joint", who).orderBy(F.unix_date("op_date")).rangeBetween(-days, -1)
        daily = out.where(known).groupBy("joint", who, "op_date").agg(F.count("*").alias("n"))
        daily = daily.select("joint", who, "op_date", F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{name}_{days}d"))
        # Rows that can't match stay out of the join, where they would all meet in one task.
        out = out.where(known).join(daily, ["joint", who, "op_date"]).unionByName(out.where(~known), allowMissingColumns=True)
    return out.select("revision_procedure_id", "op_date", f"consultant_{days}d", f"unit_{days}d")


def registry_attrition(sequenced: DataFrame) -> DataFrame:
    """Per joint, revisions left after each cumulative step down to the first-revision cohort."""
    first = first_revision_cohort(sequenced).select("revision_procedure_id").withColumn("__first", F.lit(True))
    df = sequenced.join(first, ["revision_procedure_id"], "left")
    steps = [
        F.lit(True),
        ~F.col("collapsed"),
        F.col("linked"),
        F.col("revno") == 1,
        in_cohort_window(F.col("op_date")),
        F.col("age_at_revision").between(*AGE_RANGE),
        F.coalesce(F.col("__first"), F.lit(False)),
    ]
    kept = F.lit(True)
    aggs = []
    for i, s in enumerate(steps):
        kept = kept & F.coalesce(s, F.lit(False))
        aggs.append(F.count_if(kept).alias(f"s{i + 1}"))
    wide = df.groupBy("joint").agg(*aggs)
    long = wide.select("joint", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.col(f"s{i + 1}").cast("long").alias("remaining")) for i in range(len(steps))
    ])))
    prev = F.lag("remaining").over(Window.partitionBy("joint").orderBy("step"))
    return long.withColumn("excluded", F.coalesce(prev - F.col("remaining"), F.lit(0)).cast("long"))


def partial_knee_type(procedure: Column) -> Column:
    """Unit type of a partial knee primary from its procedure text, NULL for other procedures."""
    return first_match([(procedure.startswith(k), v) for k, v in PARTIAL_KNEE_TYPES.items()])
