"""Continuous ingestion of landed CSV files with Structured Streaming.

Files land in a folder as they arrive; each holds one file's lines as rows
``(source_file, line_number, line, landed_at)``.  A file stream picks up new
files in arrival order, and every micro-batch is parsed, hashed and merged
insert-only into its feed's day-partitioned target.  Progress is kept in a
checkpoint: after a restart the stream resumes after the last committed
batch, and a replayed batch or a re-landed file adds nothing, because every
row hash it holds is already in the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.loads import load_lines
from farebox.sources.csv_text import LINE_SCHEMA, feed_of

FEEDS = ("yellow", "green")


def load_micro_batch(spark: SparkSession, batch: DataFrame, targets: dict[str, str]) -> None:
    """Merge one micro-batch of landed lines into each feed's target.

    A file that appears twice in a batch counts once.  Within a batch, files are ranked by landing time, then name, so a batch
    holding several files equals loading them one by one in that order.
    """
    batch = (batch.groupBy("source_file", "line_number")
             .agg(F.min(F.struct("landed_at", "line")).alias("m"))
             .select("source_file", "line_number", "m.line", "m.landed_at").persist())
    try:
        present = {r[0] for r in batch.select(feed_of("source_file")).distinct().collect()}
        for feed in FEEDS:
            if feed in present and feed in targets:
                lines = batch.filter(feed_of("source_file") == feed)
                load_lines(spark, lines, feed, targets[feed], ["landed_at", "source_file"])
    finally:
        batch.unpersist()


def ingest_landed_files(spark: SparkSession, landing_dir: str, targets: dict[str, str],
                        checkpoint: str, files_per_batch: int = 1,
                        available_now: bool = True):
    """Start the file stream over ``landing_dir``; returns the streaming query.

    With ``available_now`` the query processes every file present, then stops
    (a scheduled run); otherwise it keeps running and picks up new files.
    """
    stream = (spark.readStream.schema(LINE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, _epoch: load_micro_batch(spark, df, targets))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def landing_order(lines: DataFrame) -> DataFrame:
    """Files of a lines table in landing order: source_file, landed_at."""
    return (lines.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
            .orderBy("landed_at", "source_file"))
