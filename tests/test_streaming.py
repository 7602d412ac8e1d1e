"""Streaming ingestion of extract files equals the batch clean of the same rows."""

from __future__ import annotations

import collections
import tempfile

from pyspark.sql import functions as F

from arthrolink.plans.episodes import CLEAN_COLUMNS, clean_episodes
from arthrolink.sources.tables import Sources
from arthrolink.streaming.extracts import stream_clean_episodes
from tests.conftest import data_dir


def _rows(df):
    return collections.Counter(tuple(r) for r in df.select(*CLEAN_COLUMNS).collect())


def test_stream_picks_up_new_files_once(spark):
    raw = Sources(spark, data_dir("odd")).apc_episodes
    years = sorted(r[0] for r in raw.select("fyear").distinct().collect())
    root = tempfile.mkdtemp(prefix="arthrolink-stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/clean", f"{root}/ckpt"
    first, rest = years[: len(years) // 2], years[len(years) // 2:]
    raw.filter(F.col("fyear").isin(first)).write.parquet(f"{landing}/part1")
    stream_clean_episodes(spark, landing, out, ckpt).awaitTermination(300)
    assert _rows(spark.read.parquet(out)) == _rows(clean_episodes(raw.filter(F.col("fyear").isin(first))))
    raw.filter(F.col("fyear").isin(rest)).write.parquet(f"{landing}/part2")
    stream_clean_episodes(spark, landing, out, ckpt).awaitTermination(300)
    stream_clean_episodes(spark, landing, out, ckpt).awaitTermination(300)
    assert _rows(spark.read.parquet(out)) == _rows(clean_episodes(raw))
