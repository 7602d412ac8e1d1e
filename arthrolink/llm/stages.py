"""Intermediate tables of one run, kept as Parquet on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arthrolink.sources.tables import new_run_dir, write_stage


class Stages:
    """Writes tables under a fresh folder of this run and reads them back, which cuts their lineage.

    A lost executor then costs a step and not the run.  ``drop`` removes a table that this object wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_run_dir(spark, name)
        self._written: set[str] = set()

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        name = f"{len(self._written):03d}-{name}"
        self._written.add(name)
        kept = write_stage(df, f"{self.folder}/{name}", mode="errorifexists")
        kept.stage_name = name
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Free the space of tables that no later step reads."""
        for table in tables:
            self._written.remove(table.stage_name)
            self._written.add(f"{table.stage_name} (dropped)")
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{table.stage_name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
