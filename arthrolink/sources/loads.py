"""Resumable year-by-year loading of the clean episode table.

Hospital extracts arrive as one file per financial year and a full load is long.  The clean table is
written one year at a time into its ``fyear=`` partition (dynamic overwrite replaces exactly that year);
after a year's write succeeds a marker is written.  A rerun skips years with a marker, so a load stopped
part-way resumes where it stopped; forcing a year rewrites that year alone.  A year whose write was
interrupted has no marker and is simply written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.plans.episodes import clean_episodes


def _markers(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/_completed_years"


def _data(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/data"


def completed_years(spark: SparkSession, out_dir: str) -> list[int]:
    """Years whose load finished (one marker row per year)."""
    try:
        marks = spark.read.option("recursiveFileLookup", "true").parquet(_markers(out_dir))
    except AnalysisException:
        return []
    return sorted(int(r["year"]) for r in marks.select("year").distinct().collect())


def delivered_years(raw: DataFrame) -> list[int]:
    """Financial years present in the raw extract (a handful of values)."""
    return sorted(int(r["fyear"]) for r in raw.select("fyear").distinct().collect() if r["fyear"] is not None)


def load_years(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    years: Sequence[int] | None = None,
    force: bool = False,
) -> list[int]:
    """Clean and write the given years (default: all delivered) that are not yet complete.

    ``force`` rewrites listed years even when complete.  Returns the years written by this call.
    """
    wanted = list(years) if years is not None else delivered_years(raw)
    done = set(completed_years(spark, out_dir))
    todo = [y for y in wanted if force or y not in done]
    written = []
    for y in todo:
        clean = clean_episodes(raw.filter(F.col("fyear") == y))
        (
            clean.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("fyear")
            .parquet(_data(out_dir))
        )
        marker = spark.range(1).select(F.lit(y).alias("year"), F.current_timestamp().alias("completed_at"))
        marker.write.mode("overwrite").parquet(f"{_markers(out_dir)}/year_{y}")
        written.append(y)
    return written


def read_loaded(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean episode table built so far."""
    return spark.read.parquet(_data(out_dir))


def year_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows and distinct episode keys per financial year of the loaded table."""
    return read_loaded(spark, out_dir).groupBy(F.col("fyear").cast("int").alias("fyear")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("epikey").cast("long").alias("distinct_epikeys"),
    )
