"""Stage writes: resumable yearly load, year rewrite, CSV export and per-year type conflicts."""

from __future__ import annotations

import collections
import tempfile

from pyspark.sql import functions as F

from arthrolink import jobs
from arthrolink.plans.episodes import CLEAN_COLUMNS, clean_episodes
from arthrolink.sources.loads import delivered_years, load_years, read_loaded
from arthrolink.sources.tables import Sources, export_csv, type_conflicts, types_by_part
from tests.conftest import data_dir


def _rows(df):
    return collections.Counter(tuple(r) for r in df.select(*CLEAN_COLUMNS).collect())


def test_interrupted_and_repeated_yearly_load_equals_full_load(spark):
    raw = Sources(spark, data_dir("odd")).apc_episodes
    out = tempfile.mkdtemp(prefix="arthrolink-load-")
    first = load_years(spark, raw, out, years=delivered_years(raw)[:2])
    assert len(first) == 2
    rest = load_years(spark, raw, out)
    assert not set(first) & set(rest)
    load_years(spark, raw, out, years=first[:1], force=True)
    assert load_years(spark, raw, out) == []
    assert _rows(read_loaded(spark, out)) == _rows(clean_episodes(raw))


def test_clean_load_rerun_replaces_only_that_year(spark):
    path = data_dir("odd")
    out = tempfile.mkdtemp(prefix="arthrolink-clean-")
    full = jobs.episode_clean_load(spark, path, out_dir=out)
    before = _rows(full)
    year = full.select(F.min("fyear")).first()[0]
    raw = Sources(spark, path).apc_episodes
    clean_episodes(raw.filter(F.col("fyear") == year)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("fyear").parquet(out)
    assert _rows(spark.read.parquet(out)) == before


def test_csv_export_round_trip(spark):
    # Made-up rows with a comma, a quote and a line break inside text values.
    df = spark.createDataFrame(
        [(1, "a,b", None), (2, 'say "hi"', "x\ny"), (3, None, "")], "id int, t string, u string"
    )
    out = tempfile.mkdtemp(prefix="arthrolink-csv-") + "/export"
    written, read = export_csv(df, out)
    assert written == read == 3


def test_types_by_part_reports_conflicting_text_columns(spark):
    rows = [(2014, "11", "x", None), (2014, "12", "y", 1), (2015, "2A", "z", None), (2015, "21", None, None)]
    df = spark.createDataFrame(rows, "fyear int, admimeth string, note string, n int")
    typed = {(r.fyear, r.column_name): r.type for r in types_by_part(df, "fyear").collect()}
    assert typed[(2014, "admimeth")] == "int" and typed[(2015, "admimeth")] == "string"
    assert typed[(2015, "n")] == "null"
    conflicts = {(r.column_name, r.type): list(r.parts) for r in type_conflicts(types_by_part(df, "fyear"), "fyear").collect()}
    assert conflicts == {("admimeth", "int"): [2014], ("admimeth", "string"): [2015]}
