"""Whitening of embeddings: vectors become uncorrelated components of variance one.

Embeddings hold many copies, so equal vectors are grouped first and counted.  Means and the covariance come from
the distinct vectors, weighted by their counts (or by one, which keeps copies from shaping the result).  Each
distinct vector is then whitened once, and its rows get the values by a join.  Vectors are compared and summed as
whole numbers.  Only sums over all vectors, as large as the covariance matrix, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.llm.stages import Stages
from arthrolink.llm.vectors import is_complete, matrix, whole_numbers
from arthrolink.llm.workers import map_batches

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def summed(df: DataFrame, terms: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``terms`` over all batches of ``df``, an array of the same size for each; empty without rows."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(batch) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array([total.ravel()])], ["terms"])

    cells = map_batches(df, partition, f"terms array<{kind}>").select(F.posexplode("terms").alias("cell", "term"))
    return cells.groupBy("cell").agg(F.sum("term").alias("total")).orderBy("cell").toArrow()["total"].to_numpy()


def covariance(vectors: DataFrame, sums: np.ndarray) -> np.ndarray:
    """Covariance of ``vector`` weighted by ``weight``; ``sums`` holds the sum of weights and the weighted sums.

    Entries are centred before they are multiplied.
    """
    n, width = sums[0], len(sums) - 1

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = (n * matrix(batch.column("vector"), width) - sums[1:]) / n
        return (centred * batch.column("weight").to_numpy()[:, None]).T @ centred

    return summed(vectors, products, "double").reshape(width, width) / n


def weighted_sums(vectors: DataFrame, width: int, kind: str) -> np.ndarray:
    """Sum of weights, then weighted sum of each entry."""

    def terms(batch: pa.RecordBatch) -> np.ndarray:
        weight = batch.column("weight").to_numpy()
        return np.concatenate([[weight.sum()], weight @ matrix(batch.column("vector"), width)])

    return summed(vectors, terms, kind)


def squared_lengths(vectors: np.ndarray) -> pa.Array:
    """Exact squared length of each row of whole numbers, also beyond 64 bits."""
    if np.square(vectors, dtype=np.float64).sum(axis=1).max(initial=0) < 2.0**62:
        return pa.array(np.square(vectors).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([sum(x * x for x in row) for row in vectors.tolist()], pa.decimal128(38, 0))


def whitened_vectors(embeddings: DataFrame, stages: Stages, components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """One row for each vector and component: vec_id, component (from 1, by falling variance) and its value ``whitened``.

    Also returns, for checks: n (weight of all vectors), deviation (squared distance from the mean, times n squared),
    explained (the component's share of the variance) and identity_error (how far the covariance of the result is
    from the identity, at most).

    ``embeddings`` has vec_id and embedding.  Rows whose embedding is null, or holds null, NaN or infinity, are left
    out; so are those shorter than the longest.  Repeated rows are returned each.  Directions without variance
    are no components, so a table whose vectors are all equal gives no rows, and neither does an empty one.
    """
    complete = embeddings.where(is_complete(F.col("embedding")))
    rows = stages.keep("vectors", complete.select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding"), SCALE, SHIFT).alias("vector")))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.where(F.size("vector") == width)
    weight = F.count("*") if count_copies else F.lit(1).cast("long")
    distinct = stages.keep("distinct", rows.groupBy("vector").agg(weight.alias("weight")))
    empty = rows.sparkSession.createDataFrame([], SCHEMA)
    if not width:
        return empty

    sums = weighted_sums(distinct, width, "long")
    variances, directions = np.linalg.eigh(covariance(distinct, sums))
    variances, directions = variances[::-1], directions[:, ::-1]
    used = min(components, int((variances > width * np.finfo(float).eps * variances[0]).sum()))
    if not used:
        return empty
    n, scaled = int(sums[0]), directions[:, :used] / np.sqrt(variances[:used])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * matrix(batch.column("vector"), width) - sums[1:]
            values = pa.array(list(apart / n @ scaled), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("key"), batch.column("weight"), squared_lengths(apart), values], ["key", "weight", "deviation", "vector"])

    key = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")).alias("key")  # 128 bits name a vector
    schema = "key struct<a: long, b: long>, weight long, deviation decimal(38,0), vector array<double>"
    white = stages.keep("whitened", map_batches(distinct.select(key, "vector", "weight"), whiten, schema))
    remaining = covariance(white, weighted_sums(white, used, "double")) - np.eye(used)
    found = rows.select("vec_id", key).join(white.withColumnRenamed("vector", "values"), "key")
    shares = F.array(*(F.lit(float(v)) for v in variances[:used] / variances.sum()))
    return found.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(float(np.abs(remaining).max())).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every embedding, uncorrelated and of variance one; deviation is null beyond 64 bits."""
    white = whitened_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), Stages(spark, "whitening"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
