"""Delimited deliveries: text that is hard to carry, other column orders, names and types; all rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from arthrolink.sources.tables import types_by_part

HARD = ['"', 'a "quoted" word', '""', "a|b", "two\nlines", "old\r\nline end", "a\rb", "  spaces  ", "\\", '\\"|', "'", "\ttab", "NULL", "é 中"]


def write_file(folder, name: str, header: list[str], rows: list[list[str]], end: str = "") -> str:
    def quoted(v: str) -> str:
        return '"' + v.replace('"', '""') + '"' if set(v) & set('"|\r\n') else v

    path = folder / name
    path.write_text("".join("|".join(map(quoted, row)) + end + "\n" for row in [header, *rows]), newline="", encoding="utf-8")
    return str(path)


def test_types_by_part(spark):
    values = ["7", "99999999999", "1e5", "nan", "0x1p3", "2A", "-", None]
    df = spark.createDataFrame([(i, v, 1.5) for i, v in enumerate(values)] + [(0, None, None), (1, "5", None), (2, "x", None)], "part int, v string, d double")
    found = {(r.part, r.column_name): r.type for r in types_by_part(df, "part").collect()}
    assert [found[i, "v"] for i in range(8)] == ["int", "bigint", "string", "double", "double", "string", "string", "null"]
    assert found[0, "d"] == "double"


def test_rows_already_apart_by_year_are_written_without_a_shuffle(spark, tmp_path):
    from arthrolink.sources.tables import write_stage

    rows = spark.range(0, 40, 1, 4).selectExpr("id", "int(id / 20) as year")
    for gather, files in ((True, 2), (False, 4)):
        kept = write_stage(rows, str(tmp_path / str(gather)), ["year"], gather=gather)
        assert len(kept.inputFiles()) == files
        assert kept.count() == 40
