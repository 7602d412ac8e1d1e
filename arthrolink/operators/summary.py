"""Summaries: attrition flows, frequency tables, crosstabs, exact quantiles, profiles, text search.

All of them aggregate in Spark and return small DataFrames; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arthrolink.operators.joins import broadcast_if_small, eq_null_safe


def attrition(df: DataFrame, steps: Sequence[tuple[str, Column]], by: Sequence[str] = ()) -> DataFrame:
    """Rows left after each cumulative exclusion step, in one pass over ``df``.

    ``steps`` is a list of (label, predicate); step k keeps rows meeting predicates 1..k (a NULL predicate
    excludes).  Returns (``by``..., step, label, remaining, excluded) with excluded = previous remaining minus
    remaining (0 for the first step).
    """
    kept = F.lit(True)
    aggs = []
    for i, (_, pred) in enumerate(steps):
        kept = kept & F.coalesce(pred, F.lit(False))
        aggs.append(F.count_if(kept).alias(f"s{i + 1}"))
    wide = df.groupBy(*by).agg(*aggs)
    stack = F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(label).alias("label"), F.col(f"s{i + 1}").cast("long").alias("remaining"))
        for i, (label, _) in enumerate(steps)
    ])
    long = wide.select(*by, F.inline(stack))
    w = Window.partitionBy(*by).orderBy("step")
    prev = F.lag("remaining").over(w)
    return long.withColumn("excluded", F.coalesce(prev - F.col("remaining"), F.lit(0)).cast("long"))


def freq(df: DataFrame, cols: Sequence[str], within: Sequence[str] = (), n: str = "n", pct: str = "pct") -> DataFrame:
    """Counts per ``cols`` value with the percentage of the ``within`` group total."""
    counts = df.groupBy(*within, *cols).agg(F.count(F.lit(1)).alias(n))
    tot = F.sum(n).over(Window.partitionBy(*within)) if within else F.sum(n).over(Window.partitionBy())
    return counts.withColumn(pct, 100.0 * F.col(n) / tot)


def with_overall(df: DataFrame, group_col: str, label: str = "Overall", out: str = "grp") -> DataFrame:
    """Stack each row once under its group and once under ``label`` (column ``out``), for by-group-plus-total tables."""
    per = df.withColumn(out, F.col(group_col).cast("string"))
    return per.unionByName(df.withColumn(out, F.lit(label)))


def exact_quantiles_from_counts(counts: DataFrame, by: Sequence[str], value: str, weight: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles (linear interpolation at position 1 + p(n-1), as R type 7) from a value histogram.

    ``counts`` holds one row per (by, value) with ``weight`` rows.  For values on a bounded domain (such as
    length of stay in days) the histogram is tiny, so exact quantiles cost one partial aggregate and never
    gather the rows of a group in one task.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = counts.withColumn("__cum", F.sum(weight).over(w)).withColumn("__n", F.sum(weight).over(Window.partitionBy(*by)))
    aggs = []
    for name, p in probs.items():
        h = 1.0 + p * (F.col("__n") - 1)
        k = F.floor(h)
        aggs += [
            F.min(F.when(F.col("__cum") >= k, F.col(value))).alias(f"__lo_{name}"),
            F.min(F.when(F.col("__cum") >= F.least(k + 1, F.col("__n")), F.col(value))).alias(f"__hi_{name}"),
            F.max(h - k).alias(f"__f_{name}"),
        ]
    res = c.groupBy(*by).agg(*aggs)
    for name in probs:
        lo, hi, fr = F.col(f"__lo_{name}"), F.col(f"__hi_{name}"), F.col(f"__f_{name}")
        res = res.withColumn(name, lo.cast("double") + fr * (hi - lo))
    return res.drop(*[f"__{t}_{n}" for n in probs for t in ("lo", "hi", "f")])


# Ranks that the percentile sketch may miss by, as a share of the rows: one in this many.
SKETCH_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float], accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact quantiles of continuous values per group, by linear interpolation at position 1 + p(n-1).

    A percentile sketch first gives two bounds that surely enclose each quantile.  Values below the lower bound are
    then only counted, those above the upper one are passed by, and the few between are ranked.  So no task needs the
    values of a whole group, however large it is.  NULL values don't count; a group without others gives no row.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("__v"))
    reach = 4 / accuracy
    ends = [min(max(p + side, 0.0), 1.0) for p in probs.values() for side in (-reach, reach)]
    sketched = rows.groupBy(*by).agg(F.count("*").alias("__n"), F.percentile_approx("__v", ends, accuracy).alias("__ends"))
    small = F.col("__n") <= accuracy  # such a group is ranked whole
    spans = F.array(*(
        F.struct(
            F.lit(name).alias("name"),
            1 + F.lit(p) * (F.col("__n") - 1),
            F.when(small, float("-inf")).otherwise(F.col("__ends")[2 * i]),
            F.when(small, float("inf")).otherwise(F.col("__ends")[2 * i + 1]),
        )
        for i, (name, p) in enumerate(probs.items())
    )).cast("array<struct<name: string, at: double, low: double, high: double>>")
    spans = broadcast_if_small(sketched.select(*(F.col(c).alias(f"__{c}") for c in by), spans.alias("__spans")))
    near = rows.join(spans, eq_null_safe([(F.col(c), F.col(f"__{c}")) for c in by])).select(*by, "__v", F.explode("__spans").alias("s"))
    between = F.when(F.col("__v") >= F.col("s.low"), F.col("__v")).alias("__v")  # NULL stands for all values below
    counts = near.where(F.col("__v") <= F.col("s.high")).groupBy(*by, "s.name", "s.at", between).agg(F.count("*").alias("__w"))
    upto = Window.partitionBy(*by, "name").orderBy(F.col("__v").asc_nulls_first())
    ranked = counts.withColumn("__rank", F.sum("__w").over(upto))

    def at_rank(name: str, rank: Column) -> Column:
        return F.min(F.when((F.col("name") == name) & (F.col("__rank") >= rank), F.col("__v")))

    found = []
    for name in probs:
        low, high = at_rank(name, F.floor("at")), at_rank(name, F.ceil("at"))
        part = F.max(F.when(F.col("name") == name, F.col("at") - F.floor("at")))
        found.append((low + part * (high - low)).alias(name))
    return ranked.groupBy(*by).agg(*found)


def missingness(df: DataFrame) -> DataFrame:
    """Null and non-null counts per column, in long form, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    stack = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").cast("long").alias("nulls"))
        for i, c in enumerate(df.columns)
    ])
    long = wide.select(F.col("__rows").cast("long").alias("rows"), F.inline(stack))
    return long.select(
        "column_name", "rows", "nulls",
        (F.col("rows") - F.col("nulls")).alias("not_null"),
        (100.0 * F.col("nulls") / F.col("rows")).alias("pct_null"),
    )


def term_search(df: DataFrame, terms: dict[str, str], columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per (string column, term) whose value matches the term's regular expression, in one pass.

    ``terms`` maps a term name to a Java regular expression; only counts above zero are returned.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs, cells = [], []
    for i, c in enumerate(columns):
        for j, (term, rx) in enumerate(terms.items()):
            name = f"__m_{i}_{j}"
            aggs.append(F.count_if(F.col(c).rlike(rx)).alias(name))
            cells.append(F.struct(F.lit(c).alias("column_name"), F.lit(term).alias("term"), F.col(name).cast("long").alias("rows")))
    long = df.agg(*aggs).select(F.inline(F.array(*cells)))
    return long.filter(F.col("rows") > 0)


def key_report(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows, distinct key values (NULL a value), key values seen more than once, and whether keys identify rows."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.sum("__n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.count_if(F.col("__n") > 1).cast("long").alias("duplicated"),
    ).select(
        F.lit(name).alias("table_name"), "rows", "distinct_keys", "duplicated",
        (F.col("duplicated") == 0).alias("is_key"),
    )
