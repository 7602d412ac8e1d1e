"""Source tables and stage outputs.

``Sources`` opens the delivered tables of one data folder (one Parquet dataset per table).  Stage writers
write Parquet (optionally partitioned) and hand back a DataFrame read from what was written, which also cuts
the lineage for later stages.  Work folders live under the session's ``spark.checkpoint.dir`` so that on a
cluster they sit on shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw hospital episode extract: fixed fields, then 20 diagnosis, 24 procedure and 24 procedure-date fields.
_EPISODE_FIXED = [
    ("epikey", T.LongType()), ("fyear", T.IntegerType()), ("study_id", T.StringType()),
    ("procode3", T.StringType()), ("provspnops", T.StringType()), ("epiorder", T.IntegerType()),
    ("epistat", T.IntegerType()), ("epistart", T.DateType()), ("epiend", T.DateType()),
    ("admidate", T.DateType()), ("disdate", T.DateType()), ("elecdate", T.DateType()),
    ("admimeth", T.StringType()), ("admisorc", T.StringType()), ("admincat", T.StringType()),
    ("classpat", T.StringType()), ("disdest", T.StringType()), ("dismeth", T.StringType()),
    ("mainspef", T.StringType()), ("tretspef", T.StringType()), ("startage", T.IntegerType()),
    ("sex", T.IntegerType()), ("ethnos", T.StringType()), ("imd04_decile", T.StringType()),
]
EPISODE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in _EPISODE_FIXED]
    + [T.StructField(f"diag_{i:02d}", T.StringType(), True) for i in range(1, 21)]
    + [T.StructField(f"opertn_{i:02d}", T.StringType(), True) for i in range(1, 25)]
    + [T.StructField(f"opdate_{i:02d}", T.DateType(), True) for i in range(1, 25)]
)
EPISODE_DATE_COLS = ["epistart", "epiend", "admidate", "disdate", "elecdate"] + [f"opdate_{i:02d}" for i in range(1, 25)]

TABLES = (
    "apc_episodes", "joint_primaries", "joint_revisions", "hip_revision_details", "death_records",
    "prom_records", "revision_proms", "prom_bridge", "code_groups",
)
DECLARED = {"apc_episodes": EPISODE_SCHEMA}


class Sources:
    """The delivered tables of one data folder, opened lazily as DataFrames."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in DECLARED:
            reader = reader.schema(DECLARED[name])
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)


def work_root(spark: SparkSession) -> str:
    """The storage for stage outputs that driver and executors share: ``spark.checkpoint.dir``, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{work_root(spark)}/arthrolink/{name}/{uuid.uuid4().hex}"


def write_stage(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite", gather: bool = True) -> DataFrame:
    """Write ``df`` as Parquet and return the written data read back (lineage cut).

    With ``partition_by`` and mode overwrite only the partitions present in ``df`` are replaced.  Rows of one
    partition are then brought together first, so that each is a few files of good size however many tasks there are.
    Without ``gather`` they stay where they are, which spares a shuffle if most tasks hold rows of one partition only.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by and gather else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> tuple[int, int]:
    """Write ``df`` as comma-separated text with a header (NULL as empty), then read it back.

    Returns (rows written, rows read back).  Rows written are counted by an observation during the write
    itself; rows read back come from parsing the written files, so a lossy write shows up as a mismatch.
    """
    spark = df.sparkSession
    obs = Observation("csv_export")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", date_format)
        .option("nullValue", "")
        .csv(path)
    )
    rows_written = int(obs.get["rows"])
    rows_read = spark.read.option("header", True).option("multiLine", True).csv(path).count()
    return rows_written, rows_read


# What a text column's values can be read as, from the narrowest; each kind's values also pass as the later ones.
TEXT_TYPES = ("int", "bigint", "double", "string")
# Text that a number can be read from: decimal or hexadecimal, an infinity or NaN, with control characters or spaces around.
NUMBER = r"(?i)^[\x00-\x20]*[+-]?([0-9]*\.?[0-9]*(e[+-]?[0-9]+)?[fd]?|0x[0-9a-f.]+p[+-]?[0-9]+[fd]?|inf(inity)?|nan)[\x00-\x20]*$"


def types_by_part(df: DataFrame, part: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per value of ``part`` (e.g. the file year), the type each column's values would be read as.

    Typed columns keep their type.  Text columns get the first of int, bigint and double that all values of
    that part can be cast to, else string.  The type is 'null' where a part holds no value.  One aggregate
    over the table keeps the widest type of each column; a pattern spares most text the costly failed casts.
    """
    types = dict(df.dtypes)
    columns = [c for c in (columns or df.columns) if c != part]
    widest, kinds = [], []
    for i, c in enumerate(columns):
        value = F.col(c)
        if types[c] == "string":
            place = F.when(~value.rlike(NUMBER), len(TEXT_TYPES))
            for k, t in enumerate(TEXT_TYPES[:-1]):
                place = place.when(value.try_cast(t).isNotNull(), k + 1)
            widest.append(F.max(F.when(value.isNotNull(), place.otherwise(len(TEXT_TYPES)))).alias(f"k{i}"))
            kind = F.array(*map(F.lit, ("null", *TEXT_TYPES)))[F.coalesce(f"k{i}", F.lit(0))]
        else:
            widest.append(F.max(F.when(value.isNotNull(), 1)).alias(f"k{i}"))
            kind = F.when(F.col(f"k{i}") == 1, types[c]).otherwise("null")
        kinds.append(F.struct(F.lit(c).alias("column_name"), kind.alias("type")))
    return df.groupBy(part).agg(*widest).select(part, F.inline(F.array(*kinds)))


def type_conflicts(typed: DataFrame, part: str) -> DataFrame:
    """Columns read with more than one non-null type across parts.

    One row per (column_name, type) of a conflicting column: the parts holding that type, how many, and
    the number of types of the column.  Parts where a column holds no value do not count as a type.
    """
    seen = typed.filter(F.col("type") != "null")
    per_type = seen.groupBy("column_name", "type").agg(
        F.array_sort(F.collect_set(part)).alias("parts"),
    )
    n_types = per_type.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_types"))
    return (
        per_type.join(n_types.filter(F.col("n_types") > 1), ["column_name"])
        .select("column_name", "type", F.size("parts").alias("n_parts"), "parts", "n_types")
    )
