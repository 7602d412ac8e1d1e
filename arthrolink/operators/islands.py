"""Gaps and islands: chain ordered rows into runs (hospital spells, continuous inpatient spells).

Rows are ordered within ``keys``.  Each valid row is compared with the previous *valid* row; a caller rule
says whether it continues that row's island.  Islands are labelled either by the position (within the
ordered group, all rows counted) of the row that opened them, or densely 1, 2, ... per group.

Plain form: one window specification per group serves the previous-row lookup, the numbering and the
carry-forward, so the operator costs one shuffle and one sort by ``keys``, but all rows of a group meet in
one task.

Segmented form (``segment`` given, a value that never decreases along ``order``, e.g. the month of the first
order column): the same windows run per (group, segment), so one very large group is spread over many tasks.
What a segment needs from the ones before it (rows before it, the last valid row, the latest island opener or
the islands opened so far) comes from a per-segment summary, one row per (group, segment), scanned in segment
order; the result is the same as the plain form.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_segment(date: Column) -> Column:
    """Month number of a date (NULL last), a segment for :func:`islands` when ``date`` leads the order."""
    return F.coalesce(F.year(date) * 12 + F.month(date) - 1, F.lit(2**31 - 1))


def islands(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    continues: Callable[[Column], Column],
    valid: Column | None = None,
    out: str = "island_id",
    numbering: str = "position",
    position: str | None = None,
    segment: Column | None = None,
) -> DataFrame:
    """Label runs of rows.

    ``carry`` names the columns of the previous valid row that ``continues`` may read as fields of the
    struct it receives (``prev["col"]``).  ``continues(prev)`` must be a boolean Column; NULL means "does
    not continue".  The first valid row of a group always opens an island.  Rows whose ``valid`` is not true
    get ``out`` NULL and are skipped when finding the previous row.

    ``numbering='position'`` labels an island with the 1-based position of its opening row among all rows
    of the group in ``order``; ``'dense'`` numbers islands 1, 2, ... per group.  ``position`` optionally
    keeps the row position under that name.
    """
    if numbering not in ("position", "dense"):
        raise ValueError("numbering must be 'position' or 'dense'")
    if segment is not None:
        return _segmented(df, keys, order, carry, continues, valid, out, numbering, position, segment)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ok = F.coalesce(valid, F.lit(False)) if valid is not None else F.lit(True)
    prev_struct = F.struct(*[F.col(c) for c in carry])
    staged = (
        df.withColumn("__pos", F.row_number().over(w))
        .withColumn("__ok", ok)
        .withColumn("__prev", F.last(F.when(F.col("__ok"), prev_struct), ignorenulls=True).over(before))
    )
    prev = F.col("__prev")
    opens = F.when(prev.isNull(), F.lit(True)).otherwise(~F.coalesce(continues(prev), F.lit(False)))
    staged = staged.withColumn("__new", F.when(F.col("__ok"), opens))
    if numbering == "position":
        label = F.max(F.when(F.col("__new"), F.col("__pos"))).over(upto)
    else:
        label = F.sum(F.when(F.col("__new"), 1).otherwise(0)).over(upto)
    staged = staged.withColumn(out, F.when(F.col("__ok"), label).cast("int"))
    if position:
        staged = staged.withColumnRenamed("__pos", position)
    return staged.drop("__pos", "__ok", "__prev", "__new")


def _segmented(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    continues: Callable[[Column], Column],
    valid: Column | None,
    out: str,
    numbering: str,
    position: str | None,
    segment: Column,
) -> DataFrame:
    """:func:`islands` computed per (group, segment) with a per-segment summary carried across segments."""
    keys = list(keys)
    part = [*keys, "__seg"]
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ok = F.coalesce(valid, F.lit(False)) if valid is not None else F.lit(True)
    row = F.struct(*[F.col(c) for c in carry])
    staged = (
        df.withColumn("__seg", segment)
        .withColumn("__ok", ok)
        .withColumn("__lpos", F.row_number().over(w))
        .withColumn("__lprev", F.last(F.when(F.col("__ok"), row), ignorenulls=True).over(before))
    )
    # Both summaries and the labelling read the windowed rows; a reliable checkpoint (on the session's
    # shared checkpoint folder) computes them once instead of once per reader.
    if df.sparkSession.sparkContext.getCheckpointDir():
        staged = staged.checkpoint(eager=True)
    # Per segment: its row count and its last valid row; earlier segments of the group give each segment
    # the rows before it and the last valid row before it.
    seg = Window.partitionBy(*keys).orderBy("__seg")
    earlier = seg.rowsBetween(Window.unboundedPreceding, -1)
    first_pass = (
        staged.groupBy(*part)
        .agg(F.count(F.lit(1)).alias("__n"), F.max_by(row, F.when(F.col("__ok"), F.col("__lpos"))).alias("__last"))
        .withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
        .withColumn("__carry", F.last("__last", ignorenulls=True).over(earlier))
        .select(*part, "__offset", "__carry")
    )
    staged = staged.join(first_pass, part, "left")
    prev = F.coalesce(F.col("__lprev"), F.col("__carry"))
    opens = F.when(prev.isNull(), F.lit(True)).otherwise(~F.coalesce(continues(prev), F.lit(False)))
    staged = (
        staged.withColumn("__pos", F.col("__offset") + F.col("__lpos"))
        .withColumn("__new", F.when(F.col("__ok"), opens))
    )
    # Per segment: the latest opener position (or the number of islands opened); earlier segments carry it on.
    if numbering == "position":
        local = F.max(F.when(F.col("__new"), F.col("__pos"))).over(upto)
        per_seg = F.max(F.when(F.col("__new"), F.col("__pos")))
        carried = F.max("__s").over(earlier)
    else:
        local = F.sum(F.when(F.col("__new"), 1).otherwise(0)).over(upto)
        per_seg = F.sum(F.when(F.col("__new"), 1).otherwise(0))
        carried = F.coalesce(F.sum("__s").over(earlier), F.lit(0))
    second_pass = staged.groupBy(*part).agg(per_seg.alias("__s")).withColumn("__before", carried).select(*part, "__before")
    staged = staged.withColumn("__local", local).join(second_pass, part, "left")
    if numbering == "position":
        label = F.greatest(F.col("__local"), F.col("__before"))
    else:
        label = F.col("__local") + F.col("__before")
    staged = staged.withColumn(out, F.when(F.col("__ok"), label).cast("int"))
    if position:
        staged = staged.withColumn(position, F.col("__pos").cast("int"))
    return staged.drop("__seg", "__ok", "__lpos", "__lprev", "__offset", "__carry", "__pos", "__new", "__local", "__before")
