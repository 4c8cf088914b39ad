"""The zone lookup over time: history, export comparison and dimension upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.time import duration_minutes
from farebox.operators.history import add_export, compare_versions, read_history, snapshot_history
from farebox.operators.merge import MergeRefused, merge_upsert
from farebox.plans.marts import dim_zones
from farebox.plans.trips import cleaned_from
from farebox.session import new_run_dir, spark_job
from farebox.sources.tables import read_table
from farebox.sources.writers import write_table

ATTRS = ["borough", "zone", "service_zone"]


def typed_exports(revisions: DataFrame) -> DataFrame:
    """Export rows as given, with an int ``location_id``."""
    return revisions.select(F.col("locationid").cast("int").alias("location_id"), *ATTRS, "exported_at")


def zone_exports(revisions: DataFrame) -> DataFrame:
    """Export rows with exact copies once and an int ``location_id``."""
    return typed_exports(revisions).distinct()


def zone_history(revisions: DataFrame) -> DataFrame:
    """Type-2 history of the zone lookup, one row per version."""
    return snapshot_history(zone_exports(revisions), "location_id", ATTRS, "exported_at")


def add_zone_exports(spark: SparkSession, revisions: DataFrame, path: str) -> DataFrame:
    """Add every export to the zone history stored at ``path``, one after the other."""
    exports = zone_exports(revisions)
    for row in exports.select("exported_at").distinct().orderBy("exported_at").collect():
        one = exports.filter(F.col("exported_at") == F.lit(row.exported_at).cast("timestamp_ntz"))
        add_export(spark, path, one, "location_id", ATTRS, "exported_at")
    schema = exports.drop("exported_at").schema.add("valid_from", "timestamp_ntz").add("valid_to", "timestamp_ntz")
    return read_history(spark, path, schema)


def export_at(revisions: DataFrame, which: str) -> DataFrame:
    """The rows of the earliest (``first``) or latest (``last``) export, copies included."""
    agg = F.min if which == "first" else F.max
    when = revisions.agg(agg("exported_at").alias("__at"))
    return typed_exports(revisions).join(F.broadcast(when),
                                         F.col("exported_at") == F.col("__at"), "left_semi")


def compare_exports(revisions: DataFrame, a: DataFrame | None = None,
                    b: DataFrame | None = None) -> DataFrame:
    """Zones added, removed and changed between exports ``a`` and ``b``."""
    a = export_at(revisions, "first") if a is None else a
    b = export_at(revisions, "last") if b is None else b
    return compare_versions(a.drop("exported_at"), b.drop("exported_at"), "location_id", ATTRS)


def upsert_zones(spark: SparkSession, batch: DataFrame, path: str, staging_root: str) -> DataFrame:
    """Upsert a zone batch into the written dimension at ``path`` on location_id.

    A batch holding two different rows for one id is refused before anything
    is written, so the dimension stays as it was.
    """
    rows = batch.select("location_id", *ATTRS).distinct()
    clash = rows.groupBy("location_id").count().filter(F.col("count") > 1)
    if clash.limit(1).count() > 0:
        raise MergeRefused("the batch holds two different rows for one location_id")
    return merge_upsert(spark, rows, path, "location_id", [], staging_root)


def fact_as_of_pickup(trips: DataFrame, history: DataFrame) -> DataFrame:
    """The trip fact with the zone attributes in force when each trip began.

    ``history`` holds versions as ``zone_history`` returns them.  A zone's versions never
    overlap, so a trip meets at most one per role; without one its attributes are NULL.
    They are few, so they travel to the trips, which are not shuffled.
    """
    for role in ("pu_", "do_"):
        version = history.select(F.col("location_id").alias(f"{role}location_id"),
                                 *[F.col(a).alias(f"{role}{a}") for a in ATTRS],
                                 F.col("valid_from").alias(f"{role}from"),
                                 F.col("valid_to").alias(f"{role}to"))
        same = trips[f"{role}location_id"] == version[f"{role}location_id"]
        in_force = (F.col(f"{role}from") <= F.col("pickup_datetime")) & (
            F.col(f"{role}to").isNull() | (F.col("pickup_datetime") < F.col(f"{role}to")))
        trips = trips.join(F.broadcast(version), same & in_force, "left").drop(version[f"{role}location_id"])
    return trips.withColumn("trip_duration_minutes", duration_minutes(
        "pickup_datetime", "dropoff_datetime")).select(*S.FACT_COLUMNS)


# Jobs over a data folder --------------------------------------------------


@spark_job
def zone_history_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each zone with validity intervals."""
    return zone_history(read_table(spark, data_dir, "zone_revisions"))


@spark_job
def add_zone_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored zone history after every export was added to it in turn."""
    return add_zone_exports(spark, read_table(spark, data_dir, "zone_revisions"),
                            f"{new_run_dir(spark, 'add_zone_export')}/zone_history")


@spark_job
def compare_zone_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the earliest and the latest zone export."""
    return compare_exports(read_table(spark, data_dir, "zone_revisions"))


@spark_job
def merge_upsert_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written zone dimension after upserting the latest export."""
    run_dir = new_run_dir(spark, "merge_upsert_zones")
    path = f"{run_dir}/dim_zones"
    write_table(dim_zones(read_table(spark, data_dir, "taxi_zones")), path)
    latest = export_at(read_table(spark, data_dir, "zone_revisions"), "last")
    upsert_zones(spark, latest, path, f"{run_dir}/_staging")
    return spark.read.parquet(path).select("location_id", *ATTRS)


@spark_job
def fact_zones_as_of_pickup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact with the zone names that held at each pickup."""
    return fact_as_of_pickup(cleaned_from(spark, data_dir),
                             zone_history(read_table(spark, data_dir, "zone_revisions")))
