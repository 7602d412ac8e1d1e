"""Arrow functions on executors that need this package's modules there."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import arthrolink

_shared: set[str] = set()


def share_code(spark: SparkSession) -> None:
    """Let Spark send this package to all workers, once per application; they need no installed copy."""
    application = spark.sparkContext.applicationId
    if application not in _shared:
        package = os.path.dirname(os.path.abspath(arthrolink.__file__))
        folder = tempfile.mkdtemp(prefix="arthrolink-code-")
        spark.sparkContext.addPyFile(shutil.make_archive(f"{folder}/arthrolink", "zip", os.path.dirname(package), "arthrolink"))
        _shared.add(application)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package at hand on the workers."""
    share_code(df.sparkSession)
    return df.mapInArrow(function, schema)
