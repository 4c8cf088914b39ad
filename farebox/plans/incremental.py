"""Incremental maintenance of the trip fact and the monthly rollup.

The fact refresh adds only trips picked up strictly after the newest pickup
already stored (the high-water mark), merged on trip_id.  Because the pickup
time is part of the trip key, the high-water filter is applied to the raw
scans, before staging and deduplication: whole trip-key groups pass or fail
together, so the result equals filtering the finished batch, while the scans
read only the new pickups.

Known behaviour kept on purpose: late rows and rows at exactly the mark are
never added, and one far-future pickup blocks every later run.
``high_water_dropped`` lists what a refresh skips.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.time import month_of_file, timestamp_literal
from farebox.operators.merge import (
    append_new_columns,
    high_water,
    merge_upsert,
)
from farebox.plans.marts import (
    FACT_PARTITION,
    ROLLUP_SUMS,
    build_fact,
    fact_high_water,
    read_fact,
    rollup_from_sums,
    rollup_sums,
    store_fact,
    with_partition,
)
from farebox.session import new_run_dir, spark_job
from farebox.sources.tables import read_table
from farebox.sources.writers import write_partitioned


def _file_month_at_most(month: str, before: bool = False) -> Column:
    m = month_of_file("source_file")
    return m < F.lit(month) if before else m <= F.lit(month)


def feeds_by_file_month(spark: SparkSession, data_dir: str, location: str) -> dict[str, DataFrame]:
    """The raw green and yellow trips, stored by ``file_month`` and ordered by pickup.

    A refresh then opens only the folders up to its month and skips the parts of them that hold no
    later pickup, instead of reading all raw trips.  A file without a month in its name comes first.
    """
    feeds = {}
    for feed, pickup in (("green", "lpep_pickup_datetime"), ("yellow", "tpep_pickup_datetime")):
        raw = read_table(spark, data_dir, f"{feed}_tripdata")
        rows = raw.withColumn("file_month", month_of_file("source_file")).drop("source_file").replace("", "-", "file_month")
        write_partitioned(rows, f"{location}/{feed}", ["file_month"], cluster_cols=[pickup])
        feeds[feed] = spark.read.schema(rows.schema).parquet(f"{location}/{feed}")
    return feeds


def fact_builder(spark: SparkSession, data_dir: str, file_filter: Column | None = None,
                 feeds: dict[str, DataFrame] | None = None):
    """A function of the high-water mark giving the batch fact above it.

    ``file_filter`` restricts the raw rows (e.g. to files up to a month), which may come from
    ``feeds_by_file_month``.
    """
    def build(high) -> DataFrame:
        green, yellow = file_filter, file_filter
        if high is not None:
            g = F.col("lpep_pickup_datetime") > timestamp_literal(high)
            y = F.col("tpep_pickup_datetime") > timestamp_literal(high)
            green = g if green is None else green & g
            yellow = y if yellow is None else yellow & y
        return build_fact(spark, data_dir, green, yellow, feeds=feeds)
    return build


def refresh_fact(spark: SparkSession, path: str, build_batch, staging_root: str,
                 rollup_path: str | None = None) -> DataFrame:
    """One incremental run: merge batch trips later than the stored mark into ``path``.

    An absent or empty target gets the full build.  The batch is staged once
    (written) so that it is computed a single time, then upserted on trip_id,
    touching only the months it holds.  Returns the added rows (staged).

    With ``rollup_path`` the batch's sums are stored there first, under the mark it
    starts from.  A run that stopped before the merge finds the same mark again and
    replaces its own sums, so no trip is missed or counted twice.
    """
    high = fact_high_water(spark, path)
    staged_path = f"{staging_root}/batch-{uuid.uuid4().hex}"
    batch = build_batch(high)
    store_fact(batch, staged_path, new_columns=True)
    added = spark.read.schema(with_partition(batch).schema).parquet(staged_path)
    if not added.inputFiles():
        return added
    if rollup_path:
        add_rollup_sums(added, rollup_path, "start" if high is None else high.isoformat())
    if high is None:
        write_partitioned(added, path, [FACT_PARTITION], mode="overwrite",
                          cluster_cols=["pickup_datetime"])
    else:
        merge_upsert(spark, added, path, "trip_id", [FACT_PARTITION], staging_root,
                     key_determines_partition=True)
    return added


def add_rollup_sums(added: DataFrame, path: str, after: str) -> None:
    """Store the sums of added fact rows beside those already there, which are not touched.

    ``after`` names the batch; sums stored under the same name are replaced.
    """
    write_partitioned(rollup_sums(added).withColumn("after", F.lit(after)), path, ["after"])


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The monthly rollup, its stored sums added up."""
    key = ["pu_zone", "revenue_month", "taxi_type"]
    sums = spark.read.parquet(path).groupBy(key).agg(*[F.sum(c).alias(c) for c in ROLLUP_SUMS])
    return rollup_from_sums(sums)


def high_water_dropped(new: DataFrame, high) -> DataFrame:
    """Rows of ``new`` trips that a refresh would skip: those not later than the mark ``high``."""
    if high is None:
        return new.limit(0).select("trip_id", "taxi_type", "pickup_datetime",
                                   F.lit(None).cast("string").alias("reason"))
    return new.filter(F.col("pickup_datetime") <= timestamp_literal(high)).select(
        "trip_id", "taxi_type", "pickup_datetime",
        F.when(F.col("pickup_datetime") == timestamp_literal(high), "equal").otherwise("late").alias("reason"))


def months_between(first: str, last: str) -> list[str]:
    """``yyyy-MM`` labels from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[5:7])
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def monthly_sequence(spark: SparkSession, data_dir: str, run_dir: str, first: str, last: str,
                     with_rollup: bool = False) -> tuple[str, str]:
    """Grow the fact month by month, as a monthly schedule would.

    Each month's batch is the fact of raw files up to that month; each run
    reads only the pickups above the current mark, for which the raw trips are
    stored by file month once.  Each run's output is a written table, so lineage
    never grows across months.
    """
    feeds = feeds_by_file_month(spark, data_dir, f"{run_dir}/raw_trips")
    fact_path, rollup_path = f"{run_dir}/fct_trips", f"{run_dir}/agg_monthly_zone_revenue"
    for month in months_between(first, last):
        build = fact_builder(spark, data_dir, F.col("file_month") <= month, feeds)
        refresh_fact(spark, fact_path, build, f"{run_dir}/_staging", rollup_path if with_rollup else None)
    return fact_path, rollup_path


# Jobs over a data folder --------------------------------------------------

CUTOFF = "2020-01"


def _prior(spark: SparkSession, data_dir: str, path: str, cutoff: str = CUTOFF) -> DataFrame:
    store_fact(build_fact(spark, data_dir, _file_month_at_most(cutoff, before=True),
                          _file_month_at_most(cutoff, before=True)), path)
    return read_fact(spark, path)


@spark_job
def refresh_fact_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior fact of files before 2020-01, refreshed with the full batch."""
    run_dir = new_run_dir(spark, "refresh_fact_incremental")
    path = f"{run_dir}/fct_trips"
    _prior(spark, data_dir, path)
    refresh_fact(spark, path, fact_builder(spark, data_dir), f"{run_dir}/_staging")
    return read_fact(spark, path, S.FACT_COLUMNS)


@spark_job
def high_water_dropped_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips the 2020-01 refresh skips because they are not later than the mark."""
    run_dir = new_run_dir(spark, "high_water_dropped_rows")
    prior = _prior(spark, data_dir, f"{run_dir}/fct_trips")
    return high_water_dropped(build_fact(spark, data_dir, known=prior), high_water(prior, "pickup_datetime"))


@spark_job
def fact_add_new_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch carrying a new pickup_date column into the prior fact."""
    run_dir = new_run_dir(spark, "fact_add_new_columns")
    path = f"{run_dir}/fct_trips"
    prior = _prior(spark, data_dir, path)
    batch = build_fact(spark, data_dir, known=prior).withColumn("pickup_date", F.to_date("pickup_datetime"))
    append_new_columns(spark, with_partition(batch), path, [FACT_PARTITION])
    return read_fact(spark, path, S.FACT_COLUMNS + ["pickup_date"])


@spark_job
def monthly_fact_refresh_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after monthly refreshes from 2019-01 to 2020-12."""
    run_dir = new_run_dir(spark, "monthly_fact_refresh_sequence")
    fact_path, _ = monthly_sequence(spark, data_dir, run_dir, "2019-01", "2020-12")
    return read_fact(spark, fact_path, S.FACT_COLUMNS)


@spark_job
def incremental_rollup_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup kept current through the monthly refreshes, each of which only adds its own sums."""
    run_dir = new_run_dir(spark, "incremental_rollup_refresh")
    _, rollup_path = monthly_sequence(spark, data_dir, run_dir, "2019-01", "2020-12",
                                      with_rollup=True)
    return read_rollup(spark, rollup_path).select(*S.ROLLUP_COLUMNS)
