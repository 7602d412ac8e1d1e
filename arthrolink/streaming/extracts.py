"""Clean hospital episode extracts as they land, with Structured Streaming.

New yearly (or re-sent) extract files dropped anywhere under a landing folder are read as a file stream with
the declared episode schema, cleaned row by row (the same expressions as the batch load) and
appended to the clean table partitioned by financial year.  The stream's checkpoint records which
files were processed, so a restarted or repeated run picks up only new files and a file is never
appended twice; a lost executor just re-runs its micro-batch.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from arthrolink.plans.episodes import clean_episodes
from arthrolink.sources.tables import EPISODE_SCHEMA, new_run_dir


def stream_clean_episodes(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_location: str | None = None,
    files_per_batch: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that cleans every new extract file under ``landing_dir`` into ``out_dir``.

    With ``available_now`` the stream processes what has landed so far (in batches of at most
    ``files_per_batch`` files) and stops; otherwise it keeps watching the folder.  The checkpoint goes
    to ``checkpoint_location`` or to a fresh folder under the session's ``spark.checkpoint.dir``.
    """
    checkpoint_location = checkpoint_location or new_run_dir(spark, "episode_stream_checkpoint")
    raw = (
        spark.readStream.schema(EPISODE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    writer = (
        clean_episodes(raw)
        .writeStream.format("parquet")
        .partitionBy("fyear")
        .option("checkpointLocation", checkpoint_location)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)
