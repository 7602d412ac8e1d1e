"""Outcome tables after revision and partial knee replacement.

Every table is an aggregate of a linked cohort; reporting groups are the reason groups plus an 'Overall'
group (rows stacked once under their group and once under 'Overall').  Only the Poisson interval calls
Python, on the few aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arthrolink.functions.derive import index_band, wilson_bounds
from arthrolink.functions.intervals import poisson_pct_bounds
from arthrolink.operators.summary import exact_quantiles, exact_quantiles_from_counts, with_overall
from arthrolink.operators.survival import cumulative_incidence, km_at, risk_table
from arthrolink.operators.topn import first_per_group
from arthrolink.plans.registry import (
    BMI_RANGE,
    COHORT_END,
    COHORT_START,
    PARTIAL_KNEE_TYPES,
    STUDY_END,
    partial_knee_type,
)

DAYS_PER_YEAR = 365.25
# Deaths within this many days of the operation count as early mortality.
MORTALITY_DAYS = 90
# Re-revision within this many days counts as early failure.
EARLY_FAILURE_DAYS = 730
# Years at which cumulative re-revision is reported.
KM_TIMES = (0, 2, 5, 10)
# Years at which competing-risk incidence is reported.
CIF_TIMES = tuple(range(1, 11))
OVERALL = "Overall"


def _end() -> F.Column:
    return F.lit(STUDY_END).cast("date")


def with_next_revision(first: DataFrame, sequenced: DataFrame) -> DataFrame:
    """Add next_date: the joint's revno-2 revision, else its earliest revno-3 revision; a same-day one counts as none.

    Joints of unknown side are one joint of the patient, as in the numbering of revisions.
    """
    later = sequenced.filter(F.col("revno").isin(2, 3)).groupBy("nn_nid", "joint", F.col("side").alias("__side")).agg(
        F.min(F.when(F.col("revno") == 2, F.col("op_date"))).alias("__d2"),
        F.min(F.when(F.col("revno") == 3, F.col("op_date"))).alias("__d3"),
    ).withColumnsRenamed({"nn_nid": "__nid", "joint": "__joint"})
    same_joint = (F.col("nn_nid") == F.col("__nid")) & (F.col("joint") == F.col("__joint")) & F.col("side").eqNullSafe(F.col("__side"))
    other_day = [F.when(F.col(d) != F.col("op_date"), F.col(d)) for d in ("__d2", "__d3")]
    return first.join(later, same_joint, "left").withColumn("next_date", F.coalesce(*other_day)).drop("__nid", "__joint", "__side", "__d2", "__d3")


def rerevision_outcome(first: DataFrame, sequenced: DataFrame, primaries: DataFrame, deaths: DataFrame) -> DataFrame:
    """Time from first revision to re-revision, death or the study end, with status and early-failure flag.

    Knee revisions of partial (unicondylar or patellofemoral) primaries are excluded.
    """
    partial = F.lit(False)
    for prefix in PARTIAL_KNEE_TYPES:
        partial = partial | F.coalesce(F.col("primary_patient_procedure").startswith(prefix), F.lit(False))
    partial_ids = primaries.filter(partial & F.col("revision_procedure_id").isNotNull()).select("revision_procedure_id").distinct()
    is_knee = F.col("joint") == "knee"
    base = first.join(partial_ids.withColumn("__partial", F.lit(True)), ["revision_procedure_id"], "left")
    base = base.filter(~(is_knee & F.coalesce(F.col("__partial"), F.lit(False))))
    df = with_next_revision(base, sequenced).join(deaths.select(F.col("study_id").alias("nn_nid"), "dod"), ["nn_nid"], "left")
    op = F.col("op_date")
    nxt, dod = F.col("next_date"), F.col("dod")
    status = F.when(nxt <= _end(), "Re-revised").when(dod <= _end(), "Dead").otherwise("Unrevised")
    df = df.withColumn("status", status)
    end_date = F.when(F.col("status") == "Re-revised", nxt).when(F.col("status") == "Dead", dod).otherwise(_end())
    df = df.withColumn("days", F.datediff(end_date, op)).filter(F.col("days") > 0)
    return df.select(
        "revision_procedure_id", "nn_nid", "joint", "side", "op_date", "reason", "status", "days",
        (F.col("days") / DAYS_PER_YEAR).alias("years"),
        (F.col("status") == "Re-revised").cast("int").alias("event"),
        F.coalesce(F.datediff(nxt, op) < EARLY_FAILURE_DAYS, F.lit(False)).alias("rerev_2y"),
        F.coalesce(dod < nxt, F.lit(False)).alias("died_first"),
        "next_date", "dod",
    )


def km_rerevision(outcome: DataFrame) -> DataFrame:
    """Cumulative re-revision (1 - KM) with 95% limits at 0, 2, 5 and 10 years, per reason group and overall."""
    rows = with_overall(outcome, "reason_group", OVERALL, out="stratum")
    return km_at(rows, ["stratum"], "years", "event", KM_TIMES, z=1.96)


def km_risk_table(outcome: DataFrame) -> DataFrame:
    """Numbers at risk, events and censored per whole year, per reason group and overall."""
    rows = with_overall(outcome, "reason_group", OVERALL, out="stratum")
    return risk_table(rows, ["stratum"], "years", "event")


def rate_table(df: DataFrame, flag: str, group: str = "reason_group") -> DataFrame:
    """n, x, percentage (1 dp, half-even) and exact Poisson 95% interval per group and overall."""
    rows = with_overall(df, group, OVERALL)
    agg = rows.groupBy("grp").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum(F.col(flag).cast("long")).cast("long").alias("x"),
    )
    lower, upper = poisson_pct_bounds(F.col("x"), F.col("n"))
    return agg.select("grp", "n", "x", F.bround(100.0 * F.col("x") / F.col("n"), 1).alias("pct"), lower.alias("lower"), upper.alias("upper"))


def mortality_rate(linked: DataFrame) -> DataFrame:
    """90-day mortality after the operation per reason group and overall."""
    died = F.coalesce(F.datediff(F.col("dod"), F.col("op_date")) <= MORTALITY_DAYS, F.lit(False))
    return rate_table(linked.withColumn("died90", died.cast("int")), "died90")


def complication_rate(linked: DataFrame) -> DataFrame:
    """Share of linked rows whose episode has any complication within 90 days."""
    rows = linked.filter(F.col("epikey").isNotNull()).withColumn("any_comp", (F.coalesce(F.col("n_complications"), F.lit(0)) > 0).cast("int"))
    return rate_table(rows, "any_comp")


def stay_summary(linked: DataFrame) -> DataFrame:
    """Length of stay: n, mean (1 dp), median, quartiles (exact, type 7) and max per group and overall."""
    rows = with_overall(linked.filter(F.col("los").isNotNull()), "reason_group", OVERALL)
    counts = rows.groupBy("grp", "los").agg(F.count(F.lit(1)).alias("w"))
    q = exact_quantiles_from_counts(counts, ["grp"], "los", "w", {"median": 0.5, "q1": 0.25, "q3": 0.75})
    basic = counts.groupBy("grp").agg(
        F.sum("w").cast("long").alias("n"),
        F.bround(F.sum(F.col("w") * F.col("los")) / F.sum("w"), 1).alias("mean"),
        F.max("los").cast("int").alias("max"),
    )
    return basic.join(q, ["grp"]).select("grp", "n", "mean", "median", "q1", "q3", "max")


def baseline_table(linked: DataFrame) -> DataFrame:
    """Long-form baseline table: continuous mean, sd, missing n and %; categorical n and % of non-missing."""
    rows = with_overall(linked, "reason_group", OVERALL)
    bmi = F.col("bmi").try_cast("double")
    rows = rows.select(
        "grp",
        F.col("age_at_revision").cast("double").alias("age"),
        F.when(bmi.between(*BMI_RANGE), bmi).alias("bmi"),
        F.col("cci").cast("double").alias("cci"),
        F.col("patient_gender").alias("gender"),
        F.col("asa_grade"),
        index_band(F.col("cci"), missing="Not specified").alias("cci_band"),
    )
    cont = ["age", "bmi", "cci"]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cont:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd"), F.count_if(F.col(c).isNull()).alias(f"{c}__miss")]
    wide = rows.groupBy("grp").agg(*aggs)
    cells = []
    for c in cont:
        cells += [
            F.struct(F.lit(c).alias("variable"), F.lit("").alias("level"), F.lit("mean").alias("stat"), F.col(f"{c}__mean").alias("value")),
            F.struct(F.lit(c).alias("variable"), F.lit("").alias("level"), F.lit("sd").alias("stat"), F.col(f"{c}__sd").alias("value")),
            F.struct(F.lit(c).alias("variable"), F.lit("").alias("level"), F.lit("missing_n").alias("stat"), F.col(f"{c}__miss").cast("double").alias("value")),
            F.struct(F.lit(c).alias("variable"), F.lit("").alias("level"), F.lit("missing_pct").alias("stat"),
                     (100.0 * F.col(f"{c}__miss") / F.col("__rows")).alias("value")),
        ]
    continuous = wide.select("grp", F.inline(F.array(*cells)))
    cat_rows = rows.select("grp", F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).alias("level")) for c in ("gender", "asa_grade", "cci_band")
    ]))).filter(F.col("level").isNotNull())
    counts = cat_rows.groupBy("grp", "variable", "level").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("grp", "variable").agg(F.sum("n").alias("__total"))
    counts = counts.join(totals, ["grp", "variable"])
    n_cells = counts.select("grp", "variable", "level", F.lit("n").alias("stat"), F.col("n").cast("double").alias("value"))
    pct_cells = counts.select(
        "grp", "variable", "level", F.lit("pct").alias("stat"), (100.0 * F.col("n") / F.col("__total")).alias("value")
    )
    categorical = n_cells.unionByName(pct_cells)
    return continuous.unionByName(categorical)


def prom_table(linked: DataFrame) -> DataFrame:
    """Questionnaire outcomes per reason group and overall."""
    rows = with_overall(linked, "reason_group", OVERALL)
    cca = F.coalesce(F.col("cca"), F.lit(False))
    return rows.groupBy("grp").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("proms_serial_no").isNotNull()).cast("long").alias("linked"),
        F.count_if(cca).cast("long").alias("cca"),
        F.avg(F.when(cca, F.col("change"))).alias("mean_change"),
        F.stddev_samp(F.when(cca, F.col("change"))).alias("sd_change"),
        F.count_if(cca & (F.col("mic01") == "Yes")).cast("long").alias("responders"),
        F.count_if(cca & (F.col("satisfied") == "Yes")).cast("long").alias("satisfied"),
        F.count_if(cca & (F.col("success") == "Yes")).cast("long").alias("success"),
    ).withColumn("pct_linked", 100.0 * F.col("linked") / F.col("rows"))


def prom_by_response(linked: DataFrame) -> DataFrame:
    """Complete-case score change nested by reason group (and overall) and responder status."""
    rows = linked.filter(F.coalesce(F.col("cca"), F.lit(False)))
    rows = with_overall(rows, "reason_group", OVERALL, out="grp")
    return rows.groupBy(F.col("grp").alias("reason_group"), "mic01").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("change").alias("mean_change"),
        F.stddev_samp("change").alias("sd_change"),
        F.avg("q1_score").alias("mean_q1"),
        F.avg("q2_score").alias("mean_q2"),
    )


def yield_wilson(linked_by_source: DataFrame) -> DataFrame:
    """Questionnaire linkage yield per (source, joint) with Wilson 95% interval."""
    agg = linked_by_source.groupBy("source", "joint").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(F.col("proms_serial_no").isNotNull()).cast("long").alias("x"),
    )
    lo, hi = wilson_bounds(F.col("x"), F.col("n"))
    return agg.select("source", "joint", "n", "x", (F.col("x") / F.col("n")).alias("p"), lo.alias("lower"), hi.alias("upper"))


def revised_partial_knees(sequenced: DataFrame, primaries: DataFrame) -> DataFrame:
    """First knee revisions 2009-01-01..2019-12-31 that a partial knee primary names, with its type as reason_group."""
    unit = partial_knee_type(F.col("primary_patient_procedure"))
    named = primaries.where(unit.isNotNull() & F.col("revision_procedure_id").isNotNull()).select("revision_procedure_id", "primary_procedure_id", unit.alias("unit_type"))
    named = first_per_group(named, ["revision_procedure_id"], ["primary_procedure_id"], cols=["unit_type"])
    first = sequenced.where((F.col("joint") == "knee") & (F.col("revno") == 1) & F.col("op_date").between(F.lit(COHORT_START).cast("date"), _end()))
    return first.drop("reason_group").join(named.withColumnRenamed("unit_type", "reason_group"), "revision_procedure_id")


def partial_knee_outcomes(linked: DataFrame) -> DataFrame:
    """Re-revision within two years, early death, complications and stay per type of partial knee and overall.

    ``linked`` has the type as reason_group, next_date, and the columns of the linkage.
    """
    early = F.coalesce(F.datediff("next_date", "op_date") < EARLY_FAILURE_DAYS, F.lit(False))
    again = with_overall(linked, "reason_group", OVERALL).groupBy("grp").agg(F.count_if(early).alias("rerevised_2y"))
    died = mortality_rate(linked).withColumnsRenamed({"x": "died_90d", "pct": "died_pct", "lower": "died_lower", "upper": "died_upper"})
    sick = complication_rate(linked).withColumnsRenamed({"n": "n_episode", "x": "any_comp", "pct": "comp_pct", "lower": "comp_lower", "upper": "comp_upper"})
    stay = stay_summary(linked).select("grp", *(F.col(c).alias(f"los_{c}") for c in ("median", "q1", "q3")))
    found = died.join(again, "grp").join(sick, "grp", "left").join(stay, "grp", "left").na.fill(0, ["n_episode", "any_comp"])
    return found.select(
        "grp", "n", "rerevised_2y", "died_90d", "died_pct", "died_lower", "died_upper",
        "n_episode", "any_comp", "comp_pct", "comp_lower", "comp_upper", "los_median", "los_q1", "los_q3",
    )


# Measures of a questionnaire pair: the first value, or the second minus the first.
SCORE_MEASURES = {
    "score_before": ("q1_score",), "score_after": ("q2_score",), "score_change": ("q1_score", "q2_score"),
    "utility_before": ("q1_eq5d_index",), "utility_after": ("q2_eq5d_index",), "utility_change": ("q1_eq5d_index", "q2_eq5d_index"),
}


def score_distribution(answered: DataFrame) -> DataFrame:
    """Mean, spread, median and quartiles of each measure per joint and reason, and per joint overall.

    ``answered`` has joint, reason_group and the questionnaire's scores.  NaN counts as missing.
    """
    def measure(first: str, second: str | None = None) -> Column:
        known = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in (first, second) if c]
        return known[-1] - known[0] if second else known[0]

    cells = F.inline(F.array(*(F.struct(F.lit(name).alias("measure"), measure(*columns).alias("value")) for name, columns in SCORE_MEASURES.items())))
    rows = with_overall(answered, "reason_group", OVERALL).select("joint", "grp", cells)
    by = ["joint", "grp", "measure"]
    basic = rows.groupBy(*by).agg(
        F.count("*").alias("n"), F.count_if(F.col("value").isNull()).alias("missing"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )
    quartiles = exact_quantiles(rows, by, "value", {"median": 0.5, "q1": 0.25, "q3": 0.75})
    return basic.join(quartiles, by, "left").select(*by, "n", "missing", "mean", "sd", "median", "q1", "q3")


def stay_by_level(linked: DataFrame, episodes: DataFrame, spells: DataFrame) -> DataFrame:
    """Length of stay of linked revisions per consultant episode and per hospital spell, by reason group and overall.

    ``episodes`` are best copies with epistart and epiend, ``spells`` the spell summary; a revision's spell is the one
    that its episode opens.  Unknown and negative lengths are left out.  Means and quartiles are whole days.
    """
    probe = linked.where(F.col("epikey").isNotNull()).select("revision_procedure_id", "reason_group", F.col("nn_nid").alias("study_id"), "epikey", "fyear")

    def lengths(level: str, stays: DataFrame, begin: str, end: str) -> DataFrame:
        own = first_per_group(probe.join(stays, ["study_id", "epikey", "fyear"]), ["revision_procedure_id"], [begin, end], cols=["reason_group", begin, end])
        return own.select("reason_group", F.lit(level).alias("level"), F.datediff(end, begin).alias("days"))

    opened = spells.withColumnsRenamed({"first_epikey": "epikey", "first_fyear": "fyear"})
    rows = lengths("episode", episodes, "epistart", "epiend").unionByName(lengths("spell", opened, "admidate_filled", "disdate"))
    by = ["grp", "level"]
    counts = with_overall(rows.where("days >= 0"), "reason_group", OVERALL).groupBy(*by, "days").agg(F.count("*").alias("w"))
    basic = counts.groupBy(*by).agg(F.sum("w").alias("n"), F.bround(F.sum(F.col("w") * F.col("days")) / F.sum("w")).alias("mean"), F.max("days").alias("max"))
    quartiles = exact_quantiles_from_counts(counts, by, "days", "w", {"median": 0.5, "q1": 0.25, "q3": 0.75})
    return basic.join(quartiles, by).select(*by, "n", "mean", "median", F.bround("q1").alias("q1"), F.bround("q3").alias("q3"), "max")


def primary_attrition(primaries: DataFrame, first: DataFrame, linked: DataFrame, proms: DataFrame) -> DataFrame:
    """Study flow per joint: supplied, first, alive at the operation, with episode, questionnaire and complete questionnaire."""
    complete = proms.where("cca").select("proms_serial_no", F.lit(True).alias("complete")).distinct()
    answered = F.col("proms_serial_no").isNotNull()
    rows = linked.select("joint", "epikey", "proms_serial_no")
    rows = rows.where(answered).join(complete, "proms_serial_no", "left").unionByName(rows.where(~answered), allowMissingColumns=True)
    counts = rows.groupBy("joint").agg(
        F.count("*").alias("alive"), F.count("epikey").alias("episode"), F.count("proms_serial_no").alias("questionnaire"), F.count("complete").alias("complete")
    )
    supplied = primaries.groupBy("joint").agg(F.count("*").alias("supplied"))
    flow = supplied.join(first.groupBy("joint").agg(F.count("*").alias("first")), "joint", "left").join(counts, "joint", "left").na.fill(0)
    steps = ["supplied", "first", "alive", "episode", "questionnaire", "complete"]
    cells = [
        F.struct(F.lit(i + 1).alias("step"), F.lit(step).alias("label"), F.col(step).alias("remaining"), (F.col(before) - F.col(step)).alias("excluded"))
        for i, (before, step) in enumerate(zip(["supplied", *steps], steps, strict=False))
    ]
    return flow.select("joint", F.inline(F.array(*cells)))


def early_failure_crosstab(outcome: DataFrame) -> DataFrame:
    """Reason group by two-year re-revision, with column percentages and a Total row per column."""
    rows = with_overall(outcome, "reason_group", "Total", out="rg")
    counts = rows.groupBy("rg", "rerev_2y").agg(F.count(F.lit(1)).cast("long").alias("n"))
    col_total = F.sum(F.when(F.col("rg") == "Total", F.col("n"))).over(Window.partitionBy("rerev_2y"))
    return counts.select(F.col("rg").alias("reason_group"), "rerev_2y", "n", (100.0 * F.col("n") / col_total).alias("pct"))


def partial_knee_cohort(primaries: DataFrame, sequenced: DataFrame, deaths: DataFrame) -> DataFrame:
    """Partial knee primaries 2009-01-01..2019-06-30 with their first revision (seq 1) and death."""
    ptype = partial_knee_type(F.col("primary_patient_procedure"))
    cohort = primaries.filter(
        ptype.isNotNull()
        & F.col("primary_op_date").between(F.lit(COHORT_START).cast("date"), F.lit(COHORT_END).cast("date"))
    )
    first_rev = sequenced.filter(F.col("seq") == 1).select(
        F.col("nn_nid").alias("__nid"), F.col("joint").alias("__joint"), F.col("side").alias("__side"), F.col("op_date").alias("rev_date"), "reason_group"
    )
    first_rev = first_rev.groupBy("__nid", "__joint", "__side").agg(F.min_by(F.struct("rev_date", "reason_group"), F.col("rev_date")).alias("__r"))
    same_joint = (F.col("nn_nid") == F.col("__nid")) & (F.col("joint") == F.col("__joint")) & F.col("side").eqNullSafe(F.col("__side"))
    df = cohort.join(first_rev, same_joint, "left")
    df = df.join(deaths.select(F.col("study_id").alias("nn_nid"), "dod"), ["nn_nid"], "left")
    return df.select(
        "primary_procedure_id", "nn_nid", "joint", "side", F.col("primary_op_date").alias("op_date"),
        F.col("__r.rev_date").alias("rev_date"), F.col("__r.reason_group").alias("reason_group"), "dod",
    )


def competing_outcomes(cohort: DataFrame) -> DataFrame:
    """Cause and time: the first revision (its reason group), else death, else censored at the study end."""
    end = _end()
    rev = F.when(F.col("rev_date") <= end, F.col("rev_date"))
    dod = F.when(F.col("dod") <= end, F.col("dod"))
    cause = F.when(rev.isNotNull(), F.col("reason_group")).when(dod.isNotNull(), F.lit("Death"))
    when_ = F.coalesce(rev, dod, end)
    return cohort.select(
        "primary_procedure_id", cause.alias("cause"),
        (F.datediff(when_, F.col("op_date")) / DAYS_PER_YEAR).alias("time"),
    )


def competing_incidence(cohort: DataFrame) -> DataFrame:
    """Aalen-Johansen incidence of revision by reason group, death competing, at 1..10 years."""
    return cumulative_incidence(competing_outcomes(cohort), "time", "cause", CIF_TIMES)


def illness_death(cohort: DataFrame) -> DataFrame:
    """Illness-death state at the study end, with years to revision and death."""
    end = _end()
    rev = F.when(F.col("rev_date") <= end, F.col("rev_date"))
    dod = F.when(F.col("dod") <= end, F.col("dod"))
    state = (
        F.when(dod.isNotNull() & (rev.isNull() | (dod <= rev)), "dead_unrevised")
        .when(rev.isNotNull() & dod.isNotNull(), "revised_dead")
        .when(rev.isNotNull(), "revised_alive")
        .otherwise("alive_unrevised")
    )
    return cohort.select(
        "primary_procedure_id", state.alias("state"),
        (F.datediff(F.col("rev_date"), F.col("op_date")) / DAYS_PER_YEAR).alias("rev_years"),
        (F.datediff(F.col("dod"), F.col("op_date")) / DAYS_PER_YEAR).alias("death_years"),
    )


def partial_knee_years(primaries: DataFrame) -> DataFrame:
    """Partial knee primaries per operation year (first to last year present, zero-filled) and unit type."""
    ptype = partial_knee_type(F.col("primary_patient_procedure"))
    rows = primaries.filter(ptype.isNotNull() & F.col("primary_op_date").isNotNull()).select(
        F.year("primary_op_date").alias("y"), ptype.alias("unit")
    )
    counts = rows.groupBy("y").agg(
        F.count_if(F.col("unit") == "PFJR").alias("pfjr"), F.count_if(F.col("unit") == "UKR").alias("ukr")
    )
    span = rows.agg(F.min("y").alias("a"), F.max("y").alias("b"))
    years = span.select(F.explode(F.sequence("a", "b")).alias("y"))
    full = years.join(counts, ["y"], "left").na.fill(0, ["pfjr", "ukr"])
    return full.select(
        F.col("y").cast("string").alias("year"), F.col("pfjr").cast("long").alias("pfjr"),
        F.col("ukr").cast("long").alias("ukr"), (F.col("pfjr") + F.col("ukr")).cast("long").alias("total"),
    )


def prom_date_problem(linked_primary: DataFrame, proms: DataFrame) -> DataFrame:
    """Classify questionnaire dates of each linked primary against its operation date (0 fine, 1-6 problems)."""
    probe = linked_primary.filter(F.col("epikey").isNotNull()).select("primary_procedure_id", "op_date", F.col("epikey").alias("__ek"))
    p = proms.select(F.col("epikey").alias("__pk"), "proms_serial_no", "q1_completed_date", "q2_completed_date")
    cand = probe.join(p, F.col("__ek") == F.col("__pk"), "inner")
    best = first_per_group(cand, ["primary_procedure_id"], ["proms_serial_no", "q1_completed_date", "q2_completed_date"],
                           cols=["op_date", "q1_completed_date", "q2_completed_date"])
    q1 = F.datediff(F.col("op_date"), F.col("q1_completed_date"))
    q2 = F.datediff(F.col("q2_completed_date"), F.col("op_date"))
    problem = (
        F.when(q1 < 0, 1).when(q1 > 90, 2).when(F.col("q1_completed_date").isNull(), 3)
        .when(q2 < 180, 4).when(q2 > 365, 5).when(F.col("q2_completed_date").isNull(), 6).otherwise(0)
    )
    return best.select("primary_procedure_id", problem.alias("problem"))


def same_team(first: DataFrame, primaries: DataFrame) -> DataFrame:
    """Per joint: revision-primary pairs and how many share the consultant and the unit."""
    p = primaries.filter(F.col("revision_procedure_id").isNotNull()).select(
        "revision_procedure_id", "primary_consultant", "primary_surgical_unit_id"
    )
    pairs = first.join(p, ["revision_procedure_id"], "inner")
    return pairs.groupBy("joint").agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.count_if(F.col("consultant") == F.col("primary_consultant")).cast("long").alias("same_consultant"),
        F.count_if(F.col("surgical_unit_id") == F.col("primary_surgical_unit_id")).cast("long").alias("same_unit"),
    )


def combined_outcomes(km: DataFrame, mortality: DataFrame, complications: DataFrame, stay: DataFrame) -> DataFrame:
    """One long table of formatted cells: section, row, grp, text, ord."""
    def num(c, d=1):
        return F.format_number(F.col(c), d)

    surv = km.filter(F.col("t") > 0).select(
        F.lit("Cumulative re-revision").alias("section"), F.concat(F.col("t").cast("string"), F.lit(" years")).alias("row"),
        F.col("stratum").alias("grp"),
        F.concat(F.format_number(100 * F.col("cif"), 1), F.lit(" ("), F.coalesce(F.format_number(100 * F.col("cif_lower"), 1), F.lit("-")),
                 F.lit(" - "), F.coalesce(F.format_number(100 * F.col("cif_upper"), 1), F.lit("-")), F.lit(")")).alias("text"),
        (F.lit(100) + F.col("t")).alias("ord"),
    )

    def rate(df, section, ord_):
        return df.select(
            F.lit(section).alias("section"), F.lit("% (95% CI)").alias("row"), "grp",
            F.concat(num("pct"), F.lit(" ("), num("lower"), F.lit(" - "), num("upper"), F.lit(") n="), F.col("n").cast("string")).alias("text"),
            F.lit(ord_).alias("ord"),
        )

    los = stay.select(
        F.lit("Length of stay").alias("section"), F.lit("median (IQR)").alias("row"), "grp",
        F.concat(num("median"), F.lit(" ("), num("q1"), F.lit(" - "), num("q3"), F.lit(")")).alias("text"),
        F.lit(400).alias("ord"),
    )
    return surv.unionByName(rate(mortality, "90-day mortality", 200)).unionByName(rate(complications, "Medical complications", 300)).unionByName(los)
