"""Joins: size-checked broadcast, day-window range join, nearest match.

The range join is the core of every linkage and look-back step: "rows of the same patient whose date lies
within ``[lo, hi]`` days of mine".  A plain join on the patient key with a date residual puts every row of a
patient in one task and compares all pairs.  Instead the right side's day is cut into buckets as wide as the
window, and the bucket becomes a second equi-key; each left row probes the (at most two) buckets its window
touches.  A patient with a very long history is therefore split over many join keys, AQE's skew handling can
split any bucket that is still too big, and no pair outside adjacent buckets is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arthrolink.operators.topn import first_per_group

# Largest row count a table may have to be broadcast by :func:`broadcast_if_small`.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the DataFrame is returned unmarked and
    the planner (with AQE) picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def range_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_day: str,
    right_day: str,
    lo: int,
    hi: int,
) -> DataFrame:
    """Inner join on ``on`` keeping pairs with ``right_day - left_day`` in ``[lo, hi]`` days (both included).

    ``left_day`` and ``right_day`` are date columns; rows with a NULL date never match.  Apart from the
    ``on`` keys the two sides must not share column names.  The result carries the ``on`` keys once plus
    every other column of both sides.
    """
    if hi < lo:
        raise ValueError("empty window")
    on = list(on)
    clash = (set(left.columns) & set(right.columns)) - set(on)
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    width = hi - lo + 1
    ld = F.unix_date(F.col(left_day))
    lb = left.withColumn(
        "__bucket", F.explode(F.sequence(F.floor((ld + lo) / width), F.floor((ld + hi) / width)))
    ).withColumn("__lday", ld)
    rd = F.unix_date(F.col(right_day))
    renamed = {k: f"__rk{i}" for i, k in enumerate(on)}
    rb = right.withColumnsRenamed(renamed).withColumn("__rbucket", F.floor(rd / width)).withColumn("__rday", rd)
    cond = [F.col(k) == F.col(renamed[k]) for k in on] + [
        F.col("__bucket") == F.col("__rbucket"),
        (F.col("__rday") - F.col("__lday")).between(lo, hi),
    ]
    joined = lb.join(rb, cond, "inner")
    return joined.drop("__bucket", "__rbucket", "__lday", "__rday", *renamed.values())


def nearest_link(
    left: DataFrame,
    right: DataFrame,
    left_key: Sequence[str],
    on: Sequence[str],
    left_day: str,
    right_day: str,
    before: int,
    after: int,
    tie_break: Sequence[str],
    right_on: Sequence[str] | None = None,
) -> DataFrame:
    """Left join each left row to its single nearest right row within ``before``/``after`` days.

    Candidates share ``on`` (right side: ``right_on``) and have ``right_day`` from ``before`` days before to
    ``after`` days after ``left_day``.  The least absolute day difference wins, then ``tie_break`` columns of
    the right side (ascending, NULLs last).  ``left_key`` must identify left rows; the left row count never
    changes.  Left rows without a candidate get NULLs.
    """
    left_key = list(left_key)
    on = list(on)
    right_on = list(right_on) if right_on is not None else on
    probe = left.select(*left_key, *[F.col(k) for k in on if k not in left_key], left_day)
    # The join keys on the right take the left names so they are matched once.
    r = right.withColumnsRenamed({rk: lk for rk, lk in zip(right_on, on) if rk != lk})
    right_cols = [c for c in r.columns if c not in on]
    pairs = range_join(probe, r, on, left_day, right_day, -before, after)
    pairs = pairs.withColumn("__dist", F.abs(F.datediff(F.col(right_day), F.col(left_day))))
    best = first_per_group(pairs, left_key, ["__dist", *tie_break], cols=right_cols)
    return left.join(best, left_key, "left")


def eq_null_safe(cols: Sequence[tuple[Column, Column]]) -> Column:
    """Null-safe equality over column pairs, combined with AND."""
    cond = None
    for a, b in cols:
        c = a.eqNullSafe(b)
        cond = c if cond is None else cond & c
    return cond
