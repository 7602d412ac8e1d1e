"""Derived fields by hand-written values."""

from __future__ import annotations

from pyspark.sql import functions as F

from arthrolink.functions.derive import deprivation_band


def test_deprivation_bands(spark):
    bands = {
        "Most deprived 10%": "Most deprived 20%",
        "More deprived 40-50%": "Most deprived 20%",
        "MORE DEPRIVED 20-30%": "More deprived 20-40%",
        " more deprived 30-40% ": "More deprived 20-40%",
        "More deprived 10-20%": "Middle group",
        "Less deprived 40-50%": "Middle group",
        "Less deprived 30-40%": "Less deprived 20-40%",
        "less deprived 20-30%": "Less deprived 20-40%",
        "Less deprived 10-20%": "Least deprived 20%",
        "Least deprived 10%": "Least deprived 20%",
        None: "Not specified",
        "": "Not specified",
        "  ": "Not specified",
        "null": "Not specified",
        "Deprived": None,
    }
    rows = spark.createDataFrame([(text,) for text in bands], "text string")
    assert dict(map(tuple, rows.select("text", deprivation_band(F.col("text"))).collect())) == bands
