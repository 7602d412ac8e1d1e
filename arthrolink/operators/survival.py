"""Survival summaries: Kaplan-Meier, risk tables and Aalen-Johansen cumulative incidence.

Rows are first reduced to one per (stratum, distinct time) with event and censoring counts; windows then
run over those few rows (at most strata x distinct days), never over patients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Z95 = 1.959964


def km_steps(df: DataFrame, strata: Sequence[str], time: str, event: str) -> DataFrame:
    """Kaplan-Meier estimate at each distinct time per stratum.

    Returns strata, time, d (events), m (rows at the time), n (rows with time >= this time), surv,
    greenwood (sum of d/(n(n-d)) so far) and cum_events.  Events come before censorings at equal times.
    """
    strata = list(strata)
    steps = df.groupBy(*strata, time).agg(
        F.sum(F.col(event).cast("long")).alias("d"), F.count(F.lit(1)).alias("m")
    )
    desc = Window.partitionBy(*strata).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asc = Window.partitionBy(*strata).orderBy(F.col(time).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.withColumn("n", F.sum("m").over(desc))
    d, n = F.col("d"), F.col("n")
    log_factor = F.when((d > 0) & (d < n), F.log1p(-d / n)).otherwise(F.lit(0.0))
    steps = (
        steps.withColumn("__log", F.sum(log_factor).over(asc))
        .withColumn("__zero", F.max(d >= n).over(asc))
        .withColumn("greenwood", F.sum(F.when((d > 0) & (d < n), d / (n * (n - d))).otherwise(F.lit(0.0))).over(asc))
        .withColumn("cum_events", F.sum("d").over(asc))
    )
    return steps.withColumn("surv", F.when(F.col("__zero"), F.lit(0.0)).otherwise(F.exp("__log"))).drop("__log", "__zero")


def km_at(df: DataFrame, strata: Sequence[str], time: str, event: str, times: Sequence[float], z: float = Z95) -> DataFrame:
    """Cumulative incidence 1 - S(t) with log-log 95% limits at the given times, per stratum.

    Returns strata, t, n_risk, cum_events, cif, cif_lower, cif_upper.  Limits are S^exp(+-z*sqrt(V)/log S)
    with V the Greenwood sum, reported as 1 - S; NULL where S is 0 or 1.
    """
    strata = list(strata)
    steps = km_steps(df, strata, time, event)
    grid = F.array(*[F.lit(float(t)) for t in times])
    probe = steps.select(*strata, time, "n", "surv", "greenwood", "cum_events", F.explode(grid).alias("t"))
    agg = probe.groupBy(*strata, "t").agg(
        F.max(F.when(F.col(time) >= F.col("t"), F.col("n"))).alias("n_risk"),
        F.max_by(F.struct("surv", "greenwood", "cum_events"), F.when(F.col(time) <= F.col("t"), F.col(time))).alias("__at"),
    )
    s = F.coalesce(F.col("__at.surv"), F.lit(1.0))
    v = F.coalesce(F.col("__at.greenwood"), F.lit(0.0))
    inner = (s > 0) & (s < 1)
    expo = z * F.sqrt(v) / F.log(s)
    s_hi = F.when(inner, F.pow(s, F.exp(expo)))
    s_lo = F.when(inner, F.pow(s, F.exp(-expo)))
    return agg.select(
        *strata,
        F.col("t").cast("int").alias("t"),
        F.coalesce(F.col("n_risk"), F.lit(0)).cast("long").alias("n_risk"),
        F.coalesce(F.col("__at.cum_events"), F.lit(0)).cast("long").alias("cum_events"),
        (1 - s).alias("cif"),
        (1 - s_hi).alias("cif_lower"),
        (1 - s_lo).alias("cif_upper"),
    )


def risk_table(df: DataFrame, strata: Sequence[str], time: str, event: str) -> DataFrame:
    """At risk, events and censored per whole year, from year 0 to the ceiling of the stratum's longest time."""
    strata = list(strata)
    yr = F.floor(F.col(time)).cast("int")
    per_year = df.groupBy(*strata, yr.alias("year")).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(F.col(event) == 1).alias("events"),
        F.count_if(F.col(event) != 1).alias("censored"),
    )
    span = df.groupBy(*strata).agg(F.ceil(F.max(time)).cast("int").alias("__last"))
    grid = span.select(*strata, F.explode(F.sequence(F.lit(0), F.col("__last"))).alias("year"))
    full = grid.join(per_year, [*strata, "year"], "left").na.fill(0, ["__rows", "events", "censored"])
    w = Window.partitionBy(*strata).orderBy(F.col("year").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.select(
        *strata, "year",
        F.sum("__rows").over(w).cast("long").alias("n_risk"),
        F.col("events").cast("long").alias("events"),
        F.col("censored").cast("long").alias("censored"),
    )


def cumulative_incidence(df: DataFrame, time: str, cause: str, times: Sequence[float]) -> DataFrame:
    """Aalen-Johansen cumulative incidence per cause at the given times.

    ``cause`` is NULL for censored rows.  CIF_k(t) = sum over event times u <= t of S(u-) d_k,u / n_u with S
    the all-cause Kaplan-Meier estimate.  Returns cause, t, cif for every cause seen and every t.
    """
    ev = F.col(cause).isNotNull()
    all_steps = km_steps(df.withColumn("__ev", ev.cast("int")), [], time, "__ev")
    w = Window.orderBy(time)
    all_steps = all_steps.withColumn("__s_before", F.coalesce(F.lag("surv").over(w), F.lit(1.0)))
    per_cause = df.filter(ev).groupBy(time, cause).agg(F.count(F.lit(1)).alias("__dk"))
    inc = per_cause.join(all_steps.select(time, "n", "__s_before"), [time], "inner").withColumn(
        "__inc", F.col("__s_before") * F.col("__dk") / F.col("n")
    )
    grid = F.array(*[F.lit(float(t)) for t in times])
    summed = (
        inc.select(cause, time, "__inc", F.explode(grid).alias("t"))
        .filter(F.col(time) <= F.col("t"))
        .groupBy(cause, "t").agg(F.sum("__inc").alias("cif"))
    )
    causes = df.filter(ev).select(cause).distinct().select(cause, F.explode(grid).alias("t"))
    return causes.join(summed, [cause, "t"], "left").select(
        cause, F.col("t").cast("int").alias("t"), F.coalesce(F.col("cif"), F.lit(0.0)).alias("cif")
    )
