"""Intermediate trip models: the unioned feeds and the cleaned, keyed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.functions.keys import surrogate_key
from farebox.operators.dedupe import (
    count_kept_by_maxima,
    deduplicate_scalable,
    differing_maxima,
    keep_group_maxima,
    with_maxima,
)
from farebox.operators.lookups import lookup_default
from farebox.plans.staging import stage_green, stage_yellow
from farebox.session import spark_job
from farebox.sources.tables import read_table


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips in one 20-column layout, duplicates kept.

    Yellow trips are street hails (trip_type 1) without an e-hail fee (0).
    """
    green_c = green.withColumn("taxi_type", F.lit("green"))
    yellow_c = (yellow.withColumn("trip_type", F.lit(1).cast(T.IntegerType()))
                .withColumn("ehail_fee", F.lit(0).cast(S.MONEY))
                .withColumn("taxi_type", F.lit("yellow")))
    return (green_c.select(*S.UNION_COLUMNS)
            .unionByName(yellow_c.select(*S.UNION_COLUMNS)))


def trip_id() -> F.Column:
    """Hex MD5 of the trip key: vendor, pickup, pickup zone, dropoff zone, taxi type."""
    types = {"pickup_datetime": T.TimestampNTZType()}
    return surrogate_key([(c, types.get(c)) for c in S.TRIP_KEY])


def key_and_describe(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Add trip_id and the payment description; a NULL payment code becomes 0.

    The description is looked up on the staged code, so NULL and unlisted
    codes read ``Unknown``.
    """
    described = lookup_default(trips, payments, F.col("payment_type"),
                               "payment_type", "description",
                               "payment_type_description", "Unknown")
    return (described.withColumn("trip_id", trip_id())
            .withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
            .select(*S.CLEAN_COLUMNS))


def trip_maxima(unioned: DataFrame) -> DataFrame:
    """The maxima of the trip keys whose rows differ in a measure: few, since few trips are corrected."""
    return differing_maxima(unioned, S.TRIP_KEY, S.TRIP_MEASURES)


def clean_trips(unioned: DataFrame, payments: DataFrame,
                maxima_from: DataFrame | None = None, maxima: DataFrame | None = None) -> DataFrame:
    """Trips holding every group maximum of their key, keyed and described.

    ``maxima_from`` may give the unioned rows before exact copies are removed;
    the maxima are the same and cost less to compute from it.  ``maxima`` may give
    those of ``trip_maxima`` instead.
    """
    if maxima is None:
        kept = keep_group_maxima(unioned, S.TRIP_KEY, S.TRIP_MEASURES, maxima_from)
    else:
        kept = with_maxima(unioned, maxima, S.TRIP_KEY, S.TRIP_MEASURES)
    return key_and_describe(kept, payments)


def latest_trips(unioned: DataFrame, payments: DataFrame) -> DataFrame:
    """Exactly one row per complete trip key: the greatest by a fixed total order.

    The order is dropoff time, total, distance, passengers, then every other
    column in the unioned layout; NULL ranks lowest.  No trip vanishes.
    """
    order = S.TRIP_MEASURES[:1] + ["total_amount", "trip_distance", "passenger_count"]
    order += [c for c in S.UNION_COLUMNS if c not in order and c not in S.TRIP_KEY]
    picked = deduplicate_scalable(unioned, S.TRIP_KEY, order)
    return key_and_describe(picked, payments)


def duplicate_trip_report(unioned: DataFrame) -> DataFrame:
    """Trip keys held by several rows, and how many of them the maxima rule keeps."""
    counts = count_kept_by_maxima(unioned, S.TRIP_KEY, S.TRIP_MEASURES)
    return counts.filter(F.col("n_rows") > 1).select(*S.TRIP_KEY, "n_rows", "n_kept")


def key_audit(trips: DataFrame) -> DataFrame:
    """Total rows beside distinct trip ids (one row)."""
    return trips.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_distinct("trip_id").alias("distinct_trip_ids"))


# Jobs over a data folder --------------------------------------------------


def unioned_from(spark: SparkSession, data_dir: str, green_filter=None,
                 yellow_filter=None, distinct: bool = True,
                 feeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """Unioned trips from the raw feeds, each optionally pre-filtered.

    ``feeds`` may give the raw ``green`` and ``yellow`` rows, if they are stored elsewhere too.
    """
    green, yellow = (feeds[feed] if feeds else read_table(spark, data_dir, f"{feed}_tripdata")
                     for feed in ("green", "yellow"))
    if green_filter is not None:
        green = green.filter(green_filter)
    if yellow_filter is not None:
        yellow = yellow.filter(yellow_filter)
    return union_trips(stage_green(green, distinct), stage_yellow(yellow, distinct))


def without_trips(trips: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``trips``, not keyed yet, whose trip id no row of ``known`` has.

    A trip id stands for the trip key with the pickup to the second, so these are compared.  They
    take less room than ids, and rows take less before they are described.
    """
    def second(column: str) -> F.Column:
        return F.date_trunc("second", column).cast(T.TimestampNTZType())

    ids = known.select(*[(second(c) if c == "pickup_datetime" else F.col(c)).alias(f"known_{c}") for c in S.TRIP_KEY])
    same = [(second(c) if c == "pickup_datetime" else F.col(c)) == F.col(f"known_{c}") for c in S.TRIP_KEY]
    return trips.join(ids, same, "left_anti")


def cleaned_from(spark: SparkSession, data_dir: str, green_filter=None,
                 yellow_filter=None, known: DataFrame | None = None,
                 feeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """Cleaned trips from the raw feeds, without those whose trip id is in ``known``.

    Known trips are left out first, with all their rows.  Exact copies are dropped last: rows that
    lie together by trip need no second shuffle.
    """
    rows = unioned_from(spark, data_dir, green_filter, yellow_filter, distinct=False, feeds=feeds)
    wanted = rows if known is None else without_trips(rows, known)
    kept = keep_group_maxima(wanted, S.TRIP_KEY, S.TRIP_MEASURES, maxima_from=rows).distinct()
    return key_and_describe(kept, read_table(spark, data_dir, "payment_types"))


@spark_job
def union_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unioned green and yellow trips."""
    return unioned_from(spark, data_dir)


@spark_job
def clean_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, keyed trips."""
    return cleaned_from(spark, data_dir)


@spark_job
def deduplicate_trips_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip key by a fixed total order."""
    return latest_trips(unioned_from(spark, data_dir),
                        read_table(spark, data_dir, "payment_types"))


@spark_job
def duplicate_trip_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated trip keys with the rows the maxima rule keeps."""
    return duplicate_trip_report(unioned_from(spark, data_dir))


@spark_job
def trip_key_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trip rows beside distinct trip ids."""
    return key_audit(clean_trips_job(spark, data_dir))
