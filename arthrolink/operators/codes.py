"""Clinical code tagging: which code groups does a row's diagnosis or procedure codes fall in?

A group is a list of code prefixes; a cleaned data code (trimmed, cut to four characters) is in the group
when one of the group's trimmed prefixes is a prefix of it.

Plan: each row's codes are unpivoted, expanded into their leading substrings (lengths 1..4) and
equi-joined to the prefix table, which is small and broadcast after a size check.  That is a
hash lookup per candidate instead of a prefix comparison against every group, keeps the work in the scan
stage (no shuffle), and handles any number of groups.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.operators.joins import broadcast_if_small

# Most prefixes that codes are tested against one by one before the join with the groups.
TESTED_PREFIXES = 10_000
# Code values that carry no information and are ignored.
IGNORED_CODES = ("", "-", "&", ".")
CODE_WIDTH = 4

DIAG_COLS = [f"diag_{i:02d}" for i in range(1, 21)]
OPER_COLS = [f"opertn_{i:02d}" for i in range(1, 25)]


def clean_code(col: Column, width: int = CODE_WIDTH) -> Column:
    """Trim white space and cut to ``width`` characters."""
    return F.substring(F.trim(col), 1, width)


def normalise_prefixes(groups: DataFrame, keys: Sequence[str] = ("family", "group_name"), prefix: str = "code_prefix") -> DataFrame:
    """Trimmed, distinct, minimal prefixes per group.

    Empty prefixes are dropped, and a prefix is dropped when another prefix of the same group is a proper
    prefix of it (it can match nothing the shorter one does not).  Done with an anti join on the generated
    proper prefixes, so no pairs of prefixes are ever formed.
    """
    keys = list(keys)
    norm = (
        groups.select(*keys, F.trim(F.col(prefix)).alias(prefix))
        .filter(F.length(prefix) > 0)
        .distinct()
    )
    shorter = norm.select(
        *keys,
        F.col(prefix),
        F.explode(F.sequence(F.lit(1), F.length(prefix))).alias("__k"),
    ).filter(F.col("__k") < F.length(prefix)).select(*keys, prefix, F.substring(prefix, 1, F.col("__k")).alias("__pp"))
    covered = shorter.join(
        norm.select(*keys, F.col(prefix).alias("__pp")), [*keys, "__pp"], "left_semi"
    ).select(*keys, prefix).distinct()
    return norm.join(covered, [*keys, prefix], "left_anti")


def in_some_group(code: Column, prefixes: DataFrame) -> Column:
    """Whether a clean code begins with one of ``prefixes``; true for all codes if these are too many to list."""
    rows = prefixes.select("code_prefix").where("code_prefix is not null").distinct().limit(TESTED_PREFIXES + 1).collect()
    if len(rows) > TESTED_PREFIXES:
        return F.lit(True)
    by_length: dict[int, list[str]] = {}
    for (prefix,) in rows:
        by_length.setdefault(len(prefix), []).append(prefix)
    found = F.lit(False)
    for length, own in sorted(by_length.items()):
        found = found | F.substring(code, 1, length).isin(own)
    return found


def tag_rows(
    df: DataFrame,
    keep: Sequence[str],
    prefixes: DataFrame,
    kinds: Mapping[str, Sequence[str]],
    width: int = CODE_WIDTH,
) -> DataFrame:
    """One row per (kept columns, family, group_name) hit, before de-duplication.

    ``prefixes`` has columns ``kind``, ``family``, ``group_name``, ``code_prefix`` (already normalised);
    ``kinds`` maps each kind (e.g. ``'diag'``) to the code columns it searches.  Rows of ``df`` sharing the
    kept columns may give repeated hits; callers de-duplicate at the grain they need.

    The wide code columns are unpivoted and each code in some group is expanded into its
    leading substrings with ``explode``, a plain generator both times, so the scan, the expansion and the
    broadcast lookup run in one whole-stage-generated pipeline with no shuffle.  Most codes are in no group;
    a test of their first characters spares them the expansion.
    """
    # Most places hold no code: they go before any other work, and one expression then cleans the codes of all columns.
    found = [df.select(*keep, F.lit(kind).alias("kind"), F.explode(F.array(*cols)).alias("__code")) for kind, cols in kinds.items()]
    codes = functools.reduce(DataFrame.union, found).filter(F.col("__code").isNotNull())
    codes = codes.withColumn("__code", clean_code(F.col("__code"), width)).filter(~F.col("__code").isin(list(IGNORED_CODES)))
    codes = codes.filter(in_some_group(F.col("__code"), prefixes.filter(F.col("kind").isin(list(kinds)))))
    heads = F.array(*[F.when(F.length("__code") >= k, F.substring("__code", 1, k)) for k in range(1, width + 1)])
    cand = codes.select(*keep, "kind", F.explode(heads).alias("code_prefix")).filter(F.col("code_prefix").isNotNull())
    lookup = broadcast_if_small(prefixes.select("kind", "code_prefix", "family", "group_name"))
    return cand.join(lookup, ["kind", "code_prefix"], "inner").select(*keep, "family", "group_name")


def groups_table(spark: SparkSession, groups: Mapping[str, Iterable[str]], family: str, kind: str = "diag") -> DataFrame:
    """A prefix table from a user-given mapping ``group_name -> prefixes`` (normalised)."""
    rows = [(kind, family, g, p) for g, ps in groups.items() for p in ps]
    long = sorted({p for *_, p in rows if len(p.strip()) > CODE_WIDTH})
    if long:
        raise ValueError(f"codes are compared by their first {CODE_WIDTH} characters; these prefixes are longer: {', '.join(long)}")
    df = spark.createDataFrame(rows, "kind string, family string, group_name string, code_prefix string")
    return normalise_prefixes(df, ["kind", "family", "group_name"])
