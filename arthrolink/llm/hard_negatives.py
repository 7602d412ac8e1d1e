"""Hard negatives for contrastive training: rows of other labels that are almost as similar to an anchor as its positives.

Similarity is the inner product.  Rows lie in chunks of columns, one for each dimension, and an anchor reads the
columns in which its own entries are largest first.  The least and greatest entry of each column bound what the
unread ones can still add, so after every few columns all rows that can no longer be part of the result leave the
candidates.  Those that stay to the end have exact scores.

All anchors meet all rows, in cells of a chunk of rows and a block of anchors, each of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arthrolink.llm.stages import Stages
from arthrolink.llm.vectors import is_complete, matrix, whole_numbers
from arthrolink.llm.workers import share_code

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
SHARES = (30, 90)  # a hard negative's score, in percent of the positive's
CHUNK_ROWS = 8192
BLOCK_ANCHORS = 4096
COLUMNS_READ = 8  # between two looks at the bounds

Bounds = tuple[np.ndarray, np.ndarray]


def scan(anchor: np.ndarray, columns: np.ndarray, limits: Bounds, candidates: np.ndarray, open_ones: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Bounds:
    """Indexes and exact scores of the candidates that ``open_ones`` never rules out.

    ``columns`` has a row for each dimension and ``limits`` the least and greatest entry of each.  ``open_ones`` gets
    the least and greatest score that each candidate can reach and tells which of them may still be wanted.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack([anchor * limits[0], anchor * limits[1]]), axis=0)[:, order]
    left = ends[:, ::-1].cumsum(axis=1)[:, ::-1]  # what a column and all after it can add
    scores = np.zeros(len(candidates), np.int64)
    for start in range(0, len(anchor), COLUMNS_READ):
        read = order[start : start + COLUMNS_READ]
        entries = columns[read] if len(candidates) == columns.shape[1] else columns[np.ix_(read, candidates)]
        scores = scores + anchor[read] @ entries
        low, high = left[:, start + COLUMNS_READ] if start + COLUMNS_READ < len(anchor) else (0, 0)
        wanted = open_ones(scores + low, scores + high)
        candidates, scores = candidates[wanted], scores[wanted]
        if not len(candidates):
            break
    return candidates, scores


def best(least: np.ndarray, greatest: np.ndarray, count: int) -> np.ndarray:
    """Which candidates may still be among the ``count`` highest scores, ties included."""
    if len(least) <= count:
        return np.ones(len(least), bool)
    return greatest >= np.partition(least, -count)[-count]


def best_within(least: np.ndarray, greatest: np.ndarray, windows: list[tuple[int, int]], count: int) -> np.ndarray:
    """Which candidates may still be among the ``count`` highest scores of some window (both ends included)."""
    wanted = np.zeros(len(least), bool)
    for low, high in windows:
        if low > high:
            continue
        reach = (greatest >= low) & (least <= high)
        inside = least[(least >= low) & (greatest <= high)]
        if len(inside) >= count:
            reach &= greatest >= np.partition(inside, -count)[-count]
        wanted |= reach
    return wanted


def highest(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:count]


def in_cells(rows: DataFrame, anchors: DataFrame, counts: tuple[int, int], search: Callable[[pa.Table, pa.Table], list[tuple]], names: list[str]) -> DataFrame:
    """What ``search`` finds in each cell of a chunk of ``rows`` and a block of ``anchors``: whole numbers, called ``names``.

    ``counts`` has the numbers of rows and of anchors, which set how many chunks and blocks there are.
    """
    chunks, blocks = (max(1, -(-n // most)) for n, most in zip(counts, (CHUNK_ROWS, BLOCK_ANCHORS), strict=True))

    def cell(some: pa.Table, asked: pa.Table) -> pa.Table:
        found = search(some, asked) if len(some) and len(asked) else []
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        return pa.table([pa.array(column, pa.int64()) for column in columns], names)

    def dealt(name: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(name)

    def every(name: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)

    some = rows.select("*", dealt("chunk", chunks), every("block", blocks)).groupBy("chunk", "block")
    asked = anchors.select("*", dealt("block", blocks), every("chunk", chunks)).groupBy("chunk", "block")
    return some.cogroup(asked).applyInArrow(cell, ", ".join(f"{name} long" for name in names))


def chunk(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, Bounds]:
    """Ids, labels, columns and the columns' limits of a chunk of rows."""
    columns = np.ascontiguousarray(matrix(table["vector"], len(table["vector"][0])).T)
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), columns, (columns.min(axis=1), columns.max(axis=1))


def positives_of(rows: pa.Table, anchors: pa.Table) -> list[tuple]:
    """(anchor_id, positive_id, positive_score): the highest scores of each anchor's label in a chunk."""
    ids, labels, columns, limits = chunk(rows)
    found = []
    for anchor_id, label, vector in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["vector"], len(columns)), strict=True):
        others = np.flatnonzero((labels == label) & (ids != anchor_id))
        places, scores = scan(vector, columns, limits, others, lambda least, greatest: best(least, greatest, POSITIVES))
        found += [(anchor_id, int(ids[places[i]]), int(scores[i])) for i in highest(ids[places], scores, POSITIVES)]
    return found


def negatives_of(rows: pa.Table, anchors: pa.Table) -> list[tuple]:
    """(anchor_id, positive_id, positive_score, negative_id, negative_score): the highest scores in each positive's window."""
    ids, labels, columns, limits = chunk(rows)
    found = []
    for anchor, vector in zip(anchors.select(["vec_id", "label", "positives"]).to_pylist(), matrix(anchors["vector"], len(columns)), strict=True):
        windows = [(-(-SHARES[0] * p["score"] // 100), SHARES[1] * p["score"] // 100) for p in anchor["positives"]]
        others = np.flatnonzero(labels != anchor["label"])
        places, scores = scan(vector, columns, limits, others, lambda least, greatest, own=windows: best_within(least, greatest, own, NEGATIVES))
        for positive, (low, high) in zip(anchor["positives"], windows, strict=True):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            for i in inside[highest(ids[places[inside]], scores[inside], NEGATIVES)]:
                found.append((anchor["vec_id"], positive["id"], positive["score"], int(ids[places[i]]), int(scores[i])))
    return found


def hard_negatives(embeddings: DataFrame, anchors: Column, stages: Stages) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives by rank.

    ``embeddings`` has vec_id, label and embedding, and ``anchors`` tells by vec_id which rows are anchors.  Entries
    count as floor(256 * entry), and higher inner products come first, ties by smaller vec_id.  An anchor's
    positives are the ``POSITIVES`` best other rows of its label; their negatives are the ``NEGATIVES`` best rows of other
    labels whose score lies within ``SHARES`` percent of the positive's.  Fewer are returned where there are fewer.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.  Rows without vec_id, label or
    embedding, or with null, NaN or infinity in it, take no part, nor do embeddings shorter than the longest.  Of rows
    that share a vec_id, that with the smallest label counts, then that with the smallest embedding.
    """
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_complete(F.col("embedding")))
    row = F.struct(F.col("label").cast("long").alias("label"), whole_numbers(F.col("embedding"), SCALE).alias("vector"))
    rows = usable.select(F.col("vec_id").cast("long"), row.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    rows = stages.keep("vectors", rows.select("vec_id", "row.*"))
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    rows = rows.where(F.size("vector") == F.greatest(F.lit(width), F.lit(1)))
    asked = rows.where(anchors)
    counts = rows.count(), asked.count()
    share_code(rows.sparkSession)

    def first(df: DataFrame, by: list[str], role: str, count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(f"{role}_score"), f"{role}_id")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = first(in_cells(rows, asked, counts, positives_of, ["anchor_id", "positive_id", "positive_score"]), ["anchor_id"], "positive", POSITIVES)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asked = stages.keep("anchors", asked.join(near, "vec_id"))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    hard = first(in_cells(rows, asked, counts, negatives_of, names), ["anchor_id", "positive_id"], "negative", NEGATIVES)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
