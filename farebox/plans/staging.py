"""Staging models: filter, rename, type and drop exact copies of each raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import spark_job
from farebox import schemas as S
from farebox.functions.casts import cast_columns
from farebox.sources.tables import read_table

DEV_ROWS = 500  # rows of a development slice of a staging model


def stage(raw: DataFrame, mapping: list[tuple[str, str, T.DataType]], keep: Column,
          distinct: bool = True) -> DataFrame:
    """Keep rows matching ``keep``, select the typed columns, drop exact copies.

    The filter and the projection reach the Parquet scan.  ``distinct`` is a
    hash aggregate with a map-side step, so a row copied a million times is
    collapsed inside each task before the shuffle.  ``distinct=False`` gives
    the same rows with their repeats, for consumers that repeats cannot change.
    """
    typed = cast_columns(raw.filter(keep), mapping)
    return typed.distinct() if distinct else typed


def trip_keep() -> Column:
    """Raw trips that staging accepts: with a vendor and a non-negative total."""
    return F.col("VendorID").isNotNull() & (F.col("total_amount") >= 0)


def stage_green(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Green trips with a vendor and a non-negative total, 19 typed columns, distinct."""
    return stage(raw, S.STAGE_GREEN, trip_keep(), distinct)


def stage_yellow(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Yellow trips with a vendor and a non-negative total, 17 typed columns, distinct."""
    return stage(raw, S.STAGE_YELLOW, trip_keep(), distinct)


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips with a dispatching base, seven typed columns, distinct."""
    return stage(raw, S.STAGE_FHV, F.col("dispatching_base_num").isNotNull())


def dev_limit(df: DataFrame, target: str = "dev", rows: int = DEV_ROWS) -> DataFrame:
    """A development slice: any ``rows`` rows when ``target`` is ``dev``.

    The limit is the feature here; which rows come back is open.
    """
    return df.limit(rows) if target == "dev" else df


def staging_rejects(raw: DataFrame, feed: str) -> DataFrame:
    """Rows staging drops per source file and reason, each row under one reason."""
    reason = (F.when(F.col("VendorID").isNull(), "no_vendor")
              .when(F.col("total_amount").isNull(), "no_total")
              .when(F.col("total_amount") < 0, "negative_total"))
    return (raw.select("source_file", reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(feed).alias("feed"), "source_file", "reason", "n_rows"))


# Jobs over a data folder --------------------------------------------------


@spark_job
def stage_green_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips."""
    return stage_green(read_table(spark, data_dir, "green_tripdata"))


@spark_job
def stage_yellow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips."""
    return stage_yellow(read_table(spark, data_dir, "yellow_tripdata"))


@spark_job
def stage_fhv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged for-hire trips."""
    return stage_fhv(read_table(spark, data_dir, "fhv_tripdata"))


@spark_job
def fhv_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of staged for-hire trips."""
    return stage_fhv_job(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))


@spark_job
def dev_staging_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 500-row development slice of the staged green trips."""
    return dev_limit(stage_green_job(spark, data_dir))


@spark_job
def staging_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the green and yellow staging models drop, per file and reason."""
    return staging_rejects(read_table(spark, data_dir, "green_tripdata"), "green").unionByName(
        staging_rejects(read_table(spark, data_dir, "yellow_tripdata"), "yellow"))
