"""Null-aware helpers.

Clinical extracts lean on three-valued logic in ways that differ between engines.  These helpers make
the intended rule explicit:

* ``isin_ns``: membership where a NULL value counts as *not in* the set (never NULL).
* ``fif``: if/else that returns NULL when the condition is NULL (``when`` would take the else branch).
* ``null_tokens``: text placeholders such as ``'NULL'`` or ``''`` become real NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_TOKENS = ("NULL", "", "NA")


def isin_ns(col: Column, values: Iterable) -> Column:
    """``col IN values`` where NULL counts as not in the set."""
    return F.coalesce(col.isin(list(values)), F.lit(False))


def fif(cond: Column, yes, no) -> Column:
    """If/else that propagates a NULL condition as NULL."""
    return F.when(cond.isNull(), F.lit(None)).when(cond, yes).otherwise(no)


def null_if_in(col: Column, values: Iterable) -> Column:
    """NULL where the value is one of ``values``, the value otherwise."""
    return F.when(col.isin(list(values)), F.lit(None)).otherwise(col)


def null_tokens(col: Column, tokens: Iterable[str] = DEFAULT_TOKENS) -> Column:
    """Text placeholders (``'NULL'``, ``''``, ``'NA'``) become NULL."""
    return null_if_in(col, tokens)


def null_tokens_df(df: DataFrame, tokens: Iterable[str] = DEFAULT_TOKENS, exclude: Iterable[str] = ()) -> DataFrame:
    """Apply :func:`null_tokens` to every string column not in ``exclude``."""
    skip = set(exclude)
    tokens = list(tokens)
    cols = {
        f.name: null_tokens(F.col(f.name), tokens)
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in skip
    }
    return df.withColumns(cols) if cols else df


def null_codes(df: DataFrame, codes: Mapping[str, Iterable]) -> DataFrame:
    """NULL where a column holds one of the codes given for it; columns that ``df`` lacks are passed by."""
    return df.withColumns({c: null_if_in(F.col(c), values) for c, values in codes.items() if c in df.columns})


def total(cols: Iterable[Column]) -> Column:
    """Row sum that is NULL when any term is NULL (like a plain row sum without NA removal)."""
    cols = list(cols)
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out
