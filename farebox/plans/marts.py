"""Marts: zone and vendor dimensions, the trip fact and the monthly zone rollup.

The fact is stored as Parquet partitioned by ``pickup_month`` (first day of
the pickup month): incremental refreshes append or rewrite only the months
they touch, rollups recompute only touched months, and month filters prune
whole folders.  The partition column is a storage detail; ``read_fact``
returns the contract columns.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.functions.names import vendor_name
from farebox.functions.time import duration_minutes, month_start
from farebox.operators.lookups import lookup_roles
from farebox.operators.quality import enforce_contract
from farebox.plans.trips import cleaned_from
from farebox.session import new_run_dir, spark_job
from farebox.sources.tables import read_table, try_read_parquet
from farebox.sources.writers import write_partitioned, write_table

FACT_PARTITION = "pickup_month"
ZONE_ATTRIBUTES = ["borough", "zone", "service_zone"]


def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone dimension: ``locationid`` renamed to int ``location_id``, text as is."""
    return zones.select(F.col("locationid").cast(T.IntegerType()).alias("location_id"),
                        F.col("borough").cast("string"), F.col("zone").cast("string"),
                        F.col("service_zone").cast("string"))


def fact_trips(trips: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Clean trips with pickup and dropoff zone attributes and the duration.

    Both zone roles are left lookups on the broadcast (size-checked) dimension,
    so the fact is never shuffled for them; unmatched trips keep NULLs.
    """
    with_zones = lookup_roles(trips, zones_dim, "location_id",
                              {"pu_location_id": "pu_", "do_location_id": "do_"},
                              ZONE_ATTRIBUTES, how="left")
    with_duration = with_zones.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime"))
    return with_duration.select(*S.FACT_COLUMNS)


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Vendors seen in the fact, with their names."""
    return (fact.select("vendor_id").distinct()
            .withColumn("vendor_name", vendor_name("vendor_id")))


ROLLUP_SUMS = ["revenue", "trips", "passengers", "passenger_trips", "distance", "distance_trips"]


def rollup_sums(fact: DataFrame) -> DataFrame:
    """Sums and counts per raw zone name, month and taxi type; sums of such sums may be added up."""
    return fact.groupBy("pu_zone", month_start("pickup_datetime").alias("revenue_month"), "taxi_type").agg(
        F.sum("total_amount").alias("revenue"), F.count("trip_id").alias("trips"),
        F.sum("passenger_count").alias("passengers"), F.count("passenger_count").alias("passenger_trips"),
        F.sum("trip_distance").alias("distance"), F.count("trip_distance").alias("distance_trips"))


def rollup_from_sums(sums: DataFrame) -> DataFrame:
    """The rollup of one row of sums per zone, month and type; a missing zone reads ``Unknown``.

    Means are exact decimal or integer sums over the non-NULL count, as double.
    """
    def mean(total: str, count: str):
        return F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))

    return sums.select(
        F.coalesce("pu_zone", F.lit("Unknown")).alias("pu_zone"), "revenue_month", "taxi_type",
        F.col("revenue").cast(S.MONEY).alias("total_revenue_monthly"),
        F.col("trips").cast("bigint").alias("total_trips_monthly"),
        mean("passengers", "passenger_trips").alias("avg_passenger_count_monthly"),
        mean("distance", "distance_trips").alias("avg_trip_distance_monthly"))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, trips and mean passengers and distance per zone name, month, type.

    Groups on the raw zone name, so ids sharing a name merge.
    """
    return rollup_from_sums(rollup_sums(fact))


# Storing the fact ---------------------------------------------------------


def store_fact(fact: DataFrame, path: str, mode: str = "overwrite",
               new_columns: bool = False) -> None:
    """Write the fact after checking the contract, partitioned by pickup month.

    ``new_columns`` admits columns beyond the contract.
    """
    checked = enforce_contract(fact, S.FACT_CONTRACT, new_columns)
    write_partitioned(checked.withColumn(FACT_PARTITION, month_start("pickup_datetime")),
                      path, [FACT_PARTITION], mode=mode, cluster_cols=["pickup_datetime"])


def replace_fact(fact: DataFrame, view: str) -> None:
    """Replace the whole fact that readers see under the catalog name ``view``.

    The new fact is checked and written to a folder of its own; only then does the view switch to
    it, in one catalog change.  A refresh that fails before leaves the old fact readable, and the
    new one may be built from the old.  Old files stay, for the queries that still read them.
    """
    spark = fact.sparkSession
    path = f"{new_run_dir(spark, 'replaced_fact')}/fact_trips"
    store_fact(fact, path)
    show_fact(spark, path, view)


def show_fact(spark: SparkSession, path: str, view: str) -> None:
    """Let the view ``view`` show the fact stored at ``path``, its storage month last."""
    stored = try_read_parquet(spark, path)
    columns = ", ".join(f"`{c}`" for c in stored.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{path}`")


def with_partition(fact: DataFrame) -> DataFrame:
    """The fact with its storage partition column."""
    return fact.withColumn(FACT_PARTITION, month_start("pickup_datetime"))


def fact_high_water(spark: SparkSession, path: str):
    """Newest pickup of a stored fact, or None when absent or empty.

    The newest pickup lies in the newest month partition, whose name the
    file listing gives; only that partition's pickup column is scanned.
    """
    df = try_read_parquet(spark, path, merge_schema=False)
    if df is None:
        return None
    months = sorted({m.group(1) for f in df.inputFiles()
                     if (m := re.search(rf"{FACT_PARTITION}=(\d{{4}}-\d{{2}}-\d{{2}})", f))})
    if not months:
        return None
    newest = dt.date.fromisoformat(months[-1])
    return (df.filter(F.col(FACT_PARTITION) == F.lit(newest))
            .agg(F.max("pickup_datetime")).first()[0])


def read_fact(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A stored fact's columns (contract columns, then any added ones)."""
    df = try_read_parquet(spark, path, merge_schema=True)
    if df is None:
        raise FileNotFoundError(path)
    cols = columns or [c for c in df.columns if c != FACT_PARTITION]
    ordered = [c for c in S.FACT_COLUMNS if c in cols] + [
        c for c in cols if c not in S.FACT_COLUMNS]
    return df.select(*ordered)


# Jobs over a data folder --------------------------------------------------


def zones_dim_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_zones(read_table(spark, data_dir, "taxi_zones"))


def build_fact(spark: SparkSession, data_dir: str, green_filter=None,
               yellow_filter=None, known: DataFrame | None = None,
               feeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """The full fact plan from the raw feeds (lazy; nothing is written), without trips in ``known``."""
    trips = cleaned_from(spark, data_dir, green_filter, yellow_filter, known, feeds)
    return fact_trips(trips, zones_dim_from(spark, data_dir))


def written_fact(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Build, check and write the fact, then read it back for its readers."""
    path = f"{run_dir or new_run_dir(spark, 'fact_trips')}/fact_trips"
    store_fact(build_fact(spark, data_dir), path)
    return read_fact(spark, path)


@spark_job
def dim_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension."""
    return zones_dim_from(spark, data_dir)


@spark_job
def fact_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the trip fact, checked against its contract and written."""
    return written_fact(spark, data_dir)


@spark_job
def dim_vendors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors seen in the trip fact, named."""
    return dim_vendors(build_fact(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Build the rollup from the fact, write it and read it back."""
    path = f"{run_dir or new_run_dir(spark, 'monthly_zone_revenue')}/monthly_zone_revenue"
    write_table(monthly_zone_revenue(build_fact(spark, data_dir)), path)
    return spark.read.parquet(path)


@spark_job
def monthly_zone_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly zone revenue rollup, written and read back."""
    return monthly_rollup(spark, data_dir)


def rollup_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup plan without writing it, for reports that read it once."""
    return monthly_zone_revenue(build_fact(spark, data_dir))
