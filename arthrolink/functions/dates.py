"""Date cleaning: sentinel dates, plausible ranges, text dates, day arithmetic."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder dates used in hospital extracts to mean "not known".
SENTINEL_DATES = ("1800-01-01", "1801-01-01", "1600-01-01", "1582-10-15")


def null_sentinel(col: Column, sentinels: Iterable[str] = SENTINEL_DATES) -> Column:
    """NULL where the date is one of the sentinel dates."""
    values = [F.lit(d).cast("date") for d in sentinels]
    return F.when(col.isin(values), F.lit(None).cast("date")).otherwise(col)


def null_sentinels_df(df: DataFrame, cols: Iterable[str], sentinels: Iterable[str] = SENTINEL_DATES) -> DataFrame:
    """Apply :func:`null_sentinel` to the listed date columns that exist in ``df``."""
    present = set(df.columns)
    sentinels = tuple(sentinels)
    return df.withColumns({c: null_sentinel(F.col(c), sentinels) for c in cols if c in present})


def null_outside(col: Column, lo: str | None, hi: str | None, inclusive: bool = True) -> Column:
    """NULL where a date lies outside ``[lo, hi]`` (or ``(lo, hi)`` when not inclusive)."""
    ok = F.lit(True)
    if lo is not None:
        lo_c = F.lit(lo).cast("date")
        ok = ok & ((col >= lo_c) if inclusive else (col > lo_c))
    if hi is not None:
        hi_c = F.lit(hi).cast("date")
        ok = ok & ((col <= hi_c) if inclusive else (col < hi_c))
    return F.when(ok, col)


def text_date(col: Column) -> Column:
    """Date from text whose first ten characters are ``yyyy-MM-dd``; NULL when unparsable."""
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def days(col: Column) -> Column:
    """Day number of a date (days since 1970-01-01), for range frames and bucketing."""
    return F.unix_date(col)
