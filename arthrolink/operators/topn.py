"""First row per group and duplicate numbering, written to survive hot keys.

``first_per_group`` picks the row that sorts first in each group with ``min`` over a struct whose leading
fields are the sort keys.  ``min`` is a partial aggregate: every task reduces its own rows to one per group
before the shuffle, so a group holding a third of all rows costs no more than any other.  A window
``row_number() == 1`` would instead ship and sort every row of the group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_struct_fields(order: Sequence) -> list[Column]:
    """Struct fields that sort like ``ORDER BY order ASC NULLS LAST`` under struct comparison."""
    fields = []
    for i, o in enumerate(order):
        c = _as_col(o)
        fields.append(c.isNull().alias(f"__n{i}"))
        fields.append(c.alias(f"__v{i}"))
    return fields


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` value: the row first by ``order`` (ascending, NULLs last).

    NULL key values form their own group.  ``order`` should end in columns that identify a row; rows that
    tie on every order column and on ``cols`` are interchangeable.  Returns ``keys`` plus ``cols`` (default:
    all other columns).
    """
    keys = list(keys)
    if cols is None:
        cols = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in cols])
    best = F.min(F.struct(*sort_struct_fields(order), payload.alias("__row"))).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.__row.{c}").alias(c) for c in cols])


def number_within_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "row_no") -> DataFrame:
    """Number rows 1, 2, ... within each ``keys`` group by ``order`` (ascending, NULLs last).

    Returns one row per input row with ``keys``, ``order`` and ``out``.  Rows equal in keys and order columns
    are counted together first, then expanded into consecutive numbers, so exact copies of a row are never
    sorted one by one and a group of many copies does not load a single task.
    """
    keys, order = list(keys), list(order)
    counted = df.groupBy(*keys, *order).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*keys).orderBy(*[F.col(o).asc_nulls_last() for o in order])
    start = F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = counted.withColumn("__start", start)
    numbers = F.sequence(F.col("__start") + 1, F.col("__start") + F.col("__n"))
    exploded = counted.select(*keys, *order, F.explode(numbers).alias(out))
    return exploded.withColumn(out, F.col(out).cast("int"))
