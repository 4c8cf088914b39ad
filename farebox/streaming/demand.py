"""Hourly pickups per zone, kept current while trip files land.

A trip may be sent again in a later file, and files may land months late, so no watermark can
ever close an hour.  Instead of keeping all trips in the stream's state, every micro-batch stores
the trips not seen before and their hourly counts under its own number.  The counts of all
batches add up to the present ones, and a batch that is replayed after a failure replaces what it
had stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox import schemas as S
from farebox.sources.csv_text import LINE_SCHEMA, feed_of, parse_lines
from farebox.sources.writers import write_partitioned

TRIPS = ("vendor_id string, dropoff timestamp, do_location_id string, feed string, pickup timestamp, "
         "pu_location_id string, pickup_month date, batch long")
TRIP = ["feed", "vendor_id", "pickup", "dropoff", "pu_location_id", "do_location_id"]
HOUR = ["feed", "pickup_hour", "pu_location_id"]
COUNTS = "feed string, pickup_hour timestamp, pu_location_id string, n_trips long, batch long"


def _id_text(name: str) -> Column:
    return F.regexp_replace(F.col(name).cast("string"), r"\.0$", "")


def landed_trips(lines: DataFrame) -> DataFrame:
    """The distinct trips among landed lines; lines that fail their types or lack a pickup are left out."""
    def of_feed(feed: str) -> DataFrame:
        vendor, pickup, dropoff, start, end = S.CSV_HASH_COLUMNS[feed]
        good = parse_lines(lines.filter(feed_of("source_file") == feed), feed).filter(
            F.col("__bad_column").isNull() & F.col(pickup).isNotNull())
        return good.select(F.lit(feed).alias("feed"), _id_text(vendor).alias("vendor_id"),
                           F.col(pickup).alias("pickup"), F.col(dropoff).alias("dropoff"),
                           _id_text(start).alias("pu_location_id"), _id_text(end).alias("do_location_id"))
    return reduce(DataFrame.unionByName, map(of_feed, S.CSV_LAYOUTS)).distinct()


def count_batch(lines: DataFrame, batch: int, folder: str) -> None:
    """Store a micro-batch's new trips, then their hourly counts.

    Only stored trips of the months in the batch are compared; missing values agree.
    """
    spark = lines.sparkSession
    trips = landed_trips(lines).withColumn("pickup_month", F.trunc("pickup", "month").cast("date")).persist()
    try:
        months = [r[0] for r in trips.select("pickup_month").distinct().collect()]
        new = trips
        if batch > 0:
            seen = (spark.read.schema(TRIPS).parquet(f"{folder}/trips")
                    .filter((F.col("batch") < batch) & F.col("pickup_month").isin(months))
                    .select(*[F.col(c).alias(f"seen_{c}") for c in TRIP]))
            new = trips.join(seen, [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in TRIP], "left_anti")
        write_partitioned(new.withColumn("batch", F.lit(batch)), f"{folder}/trips", ["batch"],
                          cluster_cols=["pickup_month"])
    finally:
        trips.unpersist()
    added = spark.read.schema(TRIPS).parquet(f"{folder}/trips").filter(F.col("batch") == batch)
    counts = added.groupBy("feed", F.date_trunc("hour", "pickup").alias("pickup_hour"), "pu_location_id") \
        .agg(F.count("*").alias("n_trips"))
    write_partitioned(counts.withColumn("batch", F.lit(batch)), f"{folder}/counts", ["batch"])


def keep_zone_demand(spark: SparkSession, landing_dir: str, folder: str, checkpoint: str,
                     files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start counting the files that land in ``landing_dir``; the counts are kept in ``folder``.

    With ``available_now`` the query takes every file present, then stops; started again with the
    same ``checkpoint``, it goes on after the last finished batch.
    """
    writer = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir).writeStream
              .foreachBatch(lambda lines, batch: count_batch(lines, batch, folder))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute")).start()


def read_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """``feed, pickup_hour, pu_location_id, n_trips`` as of the last finished batch."""
    return spark.read.schema(COUNTS).parquet(f"{folder}/counts").groupBy(*HOUR).agg(
        F.sum("n_trips").alias("n_trips"))
