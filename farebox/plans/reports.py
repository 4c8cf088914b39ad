"""Reports: ad-hoc questions over the raw feeds, the fact and the monthly rollup.

Every literal of a question is a parameter; the defaults are the ones the
reports are usually asked with.  Range filters compare bare timestamp
columns with literals, so they reach the Parquet scans as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import new_run_dir, spark_job
from farebox import schemas as S
from farebox.functions.names import vendor_name
from farebox.functions.time import (
    in_date_range,
    in_year,
    month_of_file,
    month_start,
    on_day,
)
from farebox.operators.lookups import lookup_roles
from farebox.operators.quality import expect, freshness
from farebox.operators.reshape import nest, pivot, rank_by
from farebox.plans.marts import (
    build_fact,
    monthly_rollup,
    rollup_lazy,
    zones_dim_from,
)
from farebox.plans.staging import stage_fhv
from farebox.sources.tables import read_table
from farebox.sources.writers import write_table


# Questions over the raw feeds ---------------------------------------------


def short_trips(trips: DataFrame, lo: str, hi: str, miles: float,
                pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Trips of at most ``miles`` picked up in ``[lo, hi]`` (date bounds mean midnight)."""
    return (trips.filter(in_date_range(pickup, lo, hi) & (F.col("trip_distance") <= miles))
            .agg(F.count(F.lit(1)).alias("short_trips")))


def daily_distance(trips: DataFrame, lo: str, hi: str, cap: float,
                   pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Pickup days in range ranked by summed distance of trips under ``cap``."""
    per_day = (trips.filter(in_date_range(pickup, lo, hi) & (F.col("trip_distance") < cap))
               .groupBy(F.to_date(pickup).alias("pickup_date"))
               .agg(F.sum("trip_distance").alias("total_distance")))
    return rank_by(per_day, "total_distance", [F.col("pickup_date")])


def zone_revenue_on(trips: DataFrame, zones: DataFrame, day: str,
                    pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Pickup zone names ranked by total amount on one day; unmatched ids drop."""
    zone_names = zones.select(F.col("locationid"), F.col("zone"))
    per_zone = (trips.filter(on_day(pickup, day))
                .join(zone_names, F.col("PULocationID") == F.col("locationid"), "inner")
                .groupBy("zone").agg(F.sum("total_amount").alias("total_amount")))
    return rank_by(per_zone, "total_amount", [F.col("zone")])


def top_tip_routes(trips: DataFrame, zones: DataFrame, pickup_zone: DataFrame) -> DataFrame:
    """Dropoff zones ranked by largest tip, for trips from one pickup zone name.

    ``pickup_zone`` is a one-column frame (``zone``) naming the pickup zone, so
    the parameter itself may come from the data.
    """
    names = zones.select("locationid", "zone")
    pu = names.select(F.col("locationid").alias("pu_id"), F.col("zone").alias("pu_zone"))
    do = names.select(F.col("locationid").alias("do_id"), F.col("zone").alias("do_zone"))
    wanted = pickup_zone.select(F.col("zone").alias("__wanted")).distinct()
    pu_wanted = pu.join(wanted, F.col("pu_zone") == F.col("__wanted"), "inner").drop("__wanted")
    per_zone = (trips.join(pu_wanted, F.col("PULocationID") == F.col("pu_id"))
                .join(do, F.col("DOLocationID") == F.col("do_id"))
                .groupBy("pu_zone", "do_zone").agg(F.max("tip_amount").alias("max_tip")))
    return rank_by(per_zone, "max_tip", [F.col("do_zone")])


def zero_fares(trips: DataFrame) -> DataFrame:
    """Trips whose fare is zero (negative zero included, NULL not)."""
    return trips.filter(F.col("fare_amount") == 0).agg(
        F.count(F.lit(1)).alias("zero_fare_trips"))


def vendors_between(trips: DataFrame, lo: str, hi: str,
                    dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Distinct vendor codes of trips dropped off in ``[lo, hi]``."""
    return trips.filter(in_date_range(dropoff, lo, hi)).select("VendorID").distinct()


# Questions over the rollup --------------------------------------------------


def yearly_zone_revenue(rollup: DataFrame, year: int, taxi_type: str) -> DataFrame:
    """Zone names ranked by one taxi type's revenue in one year."""
    per_zone = (rollup.filter((F.col("taxi_type") == taxi_type) & in_year("revenue_month", year))
                .groupBy("pu_zone")
                .agg(F.sum("total_revenue_monthly").cast(S.MONEY).alias("total_revenue")))
    return rank_by(per_zone, "total_revenue", [F.col("pu_zone")])


def trips_in_month(rollup: DataFrame, month: str, taxi_type: str) -> DataFrame:
    """Total trips of one taxi type in one ``yyyy-MM`` month (NULL when none)."""
    first = dt.date.fromisoformat(f"{month}-01")
    return (rollup.filter((F.col("taxi_type") == taxi_type)
                          & (F.col("revenue_month") == F.lit(first)))
            .agg(F.sum("total_trips_monthly").cast("bigint").alias("total_trips")))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def pivot_revenue(rollup: DataFrame) -> DataFrame:
    """Green and yellow revenue side by side per zone and month."""
    return pivot(rollup, ["pu_zone", "revenue_month"], "taxi_type", ["green", "yellow"],
                 "total_revenue_monthly",
                 names={"green": "green_revenue", "yellow": "yellow_revenue"})


# Questions over the fact ----------------------------------------------------


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Monthly trips, revenue and mean duration per location pair and taxi type."""
    return fact.groupBy(
        month_start("pickup_datetime").alias("pickup_month"), "pu_location_id",
        "do_location_id", "taxi_type",
    ).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").cast(S.MONEY).alias("total_revenue"),
        F.try_divide(F.sum("trip_duration_minutes").cast("double"),
                     F.count("trip_duration_minutes").cast("double")).alias("avg_duration_minutes"),
    )


def daily_feed_summary(fact: DataFrame) -> DataFrame:
    """Daily trips, revenue, mean distance and duration, zero-distance trips per type."""
    return fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "taxi_type").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").cast(S.MONEY).alias("total_revenue"),
        F.try_divide(F.sum("trip_distance").cast("double"),
                     F.count("trip_distance").cast("double")).alias("avg_trip_distance"),
        F.try_divide(F.sum("trip_duration_minutes").cast("double"),
                     F.count("trip_duration_minutes").cast("double")).alias("avg_duration_minutes"),
        F.count_if(F.col("trip_distance") == 0).alias("n_zero_distance"),
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    """Monthly share of trips by payment description per taxi type.

    The per-month totals are a second small aggregate joined back, so no
    window has to gather a month's rows.
    """
    per = fact.groupBy(month_start("pickup_datetime").alias("pickup_month"), "taxi_type",
                       "payment_type_description").agg(F.count(F.lit(1)).alias("n_trips"))
    totals = per.groupBy("pickup_month", "taxi_type").agg(F.sum("n_trips").alias("__all"))
    return (per.join(totals, ["pickup_month", "taxi_type"])
            .withColumn("share", F.col("n_trips").cast("double") / F.col("__all").cast("double"))
            .drop("__all"))


def borough_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue and trips per pickup borough (NULL shown as Unknown) and type."""
    return fact.groupBy(
        F.coalesce(F.col("pu_borough"), F.lit("Unknown")).alias("pu_borough"),
        month_start("pickup_datetime").alias("revenue_month"), "taxi_type",
    ).agg(F.sum("total_amount").cast(S.MONEY).alias("total_revenue"),
          F.count(F.lit(1)).alias("n_trips"))


def vendor_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly trips, revenue and tips per vendor and taxi type, with vendor names."""
    return fact.groupBy(
        "vendor_id", month_start("pickup_datetime").alias("pickup_month"), "taxi_type",
    ).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").cast(S.MONEY).alias("total_revenue"),
        F.sum("tip_amount").cast(S.MONEY).alias("total_tips"),
    ).select("vendor_id", "pickup_month", "taxi_type", vendor_name("vendor_id").alias(
        "vendor_name"), "n_trips", "total_revenue", "total_tips")


def approx_distinct_trips(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct trip ids and zone pairs per pickup month."""
    return fact.groupBy(month_start("pickup_datetime").alias("pickup_month")).agg(
        F.approx_count_distinct("trip_id", rsd).cast("double").alias("approx_distinct_trip_ids"),
        F.approx_count_distinct(F.struct("pu_location_id", "do_location_id"), rsd)
        .cast("double").alias("approx_distinct_routes"),
    )


def route_sketches(fact: DataFrame, precision: int = 14) -> DataFrame:
    """``pickup_month, routes``: a small mergeable summary of each month's distinct routes.

    With 2**14 registers an estimate is off by less than 1 % in two of three cases.
    """
    route = F.concat(*[F.coalesce(F.col(c).cast("string"), F.lit("")) if c else F.lit(">")
                       for c in ("pu_location_id", None, "do_location_id")])
    return fact.groupBy(month_start("pickup_datetime").alias("pickup_month")) \
        .agg(F.hll_sketch_agg(route, precision).alias("routes"))


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Distinct routes of the year up to each month, and of all months up to it, from the summaries.

    There is one small row per month, so the windows may run in one task.
    """
    month = F.year("pickup_month") * 12 + F.month("pickup_month")
    up_to_now = Window.orderBy(month)
    spans = {"routes_year": up_to_now.rangeBetween(-11, 0),
             "routes_to_date": up_to_now.rangeBetween(Window.unboundedPreceding, 0)}
    return sketches.select("pickup_month", *[
        F.hll_sketch_estimate(F.hll_union_agg("routes").over(span)).cast("double").alias(name)
        for name, span in spans.items()])


def nest_trips_by_zone_day(fact: DataFrame) -> DataFrame:
    """One row per pickup location and day with that day's trips, ordered."""
    with_day = fact.withColumn("pickup_date", F.to_date("pickup_datetime"))
    return nest(with_day, ["pu_location_id", "pickup_date"],
                ["trip_id", "pickup_datetime", "dropoff_datetime", "do_location_id",
                 "total_amount"],
                ["pickup_datetime", "trip_id"], "trips", "n_trips")


def nest_trips_in_parts(fact: DataFrame, size: int = 50) -> DataFrame:
    """The lists of ``nest_trips_by_zone_day`` cut into rows of at most ``size`` trips.

    A trip's place in its day is the number of trips in earlier minutes plus its place in
    its own minute, so no task ever orders a busy zone's whole day.  ``fact`` is read twice.
    """
    day, minute = ["pu_location_id", "pickup_date"], ["pu_location_id", "pickup_date", "minute"]
    order = ["pickup_datetime", "trip_id", "dropoff_datetime", "do_location_id", "total_amount"]
    fields = ["trip_id", "pickup_datetime", "dropoff_datetime", "do_location_id", "total_amount"]
    trips = fact.select("pu_location_id", F.to_date("pickup_datetime").alias("pickup_date"), *fields) \
        .withColumn("minute", F.hour("pickup_datetime") * 60 + F.minute("pickup_datetime"))
    whole_day = Window.partitionBy(*day)
    minutes = trips.groupBy(*minute).agg(F.count(F.lit(1)).alias("n")).select(
        *minute, F.sum("n").over(whole_day).alias("day_trips"),
        (F.sum("n").over(whole_day.orderBy("minute")) - F.col("n")).alias("earlier"))
    place = F.row_number().over(Window.partitionBy(*minute).orderBy(*order)) - 1
    parts = trips.withColumn("place", place).join(minutes, minute).withColumn(
        "part_no", F.floor((F.col("earlier") + F.col("place")) / size).cast("bigint"))
    return nest(parts, [*day, "part_no", "day_trips"], fields, order[:2], "trips", "n_trips").select(
        *day, "part_no", "n_trips", "day_trips", "trips")


def zone_demand(fact: DataFrame, fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly pickups per zone id of yellow, green and for-hire trips, with the last one's share.

    For-hire trips without a pickup zone form a row of their own in each month.
    """
    month = month_start("pickup_datetime").alias("pickup_month")
    pickups = fact.select(month, "pu_location_id", F.col("taxi_type").alias("feed")).unionByName(
        fhv.select(month, "pu_location_id", F.lit("fhv").alias("feed")))
    feeds = ["yellow", "green", "fhv"]
    counts = pickups.groupBy("pickup_month", "pu_location_id").agg(
        *[F.count_if(F.col("feed") == f).alias(f"{f}_trips") for f in feeds])
    named = lookup_roles(counts, zones, "location_id", {"pu_location_id": "pu_"}, ["zone"], how="left")
    total = sum((F.col(f"{f}_trips") for f in feeds[1:]), F.col("yellow_trips"))
    return named.select("pickup_month", "pu_location_id", "pu_zone", *[f"{f}_trips" for f in feeds],
                        (F.col("fhv_trips") / total).alias("fhv_share"))


def custom_expectations(fact: DataFrame, fhv: DataFrame) -> DataFrame:
    """Rows breaking the flag-casing, dropoff-order, day-length and base-pattern rules."""
    on_fact = expect(fact, {
        "flag_y_or_n": F.col("store_and_fwd_flag").isNotNull()
        & ~F.col("store_and_fwd_flag").isin("Y", "N"),
        "dropoff_after_pickup": F.col("dropoff_datetime") < F.col("pickup_datetime"),
        "duration_within_day": F.col("trip_duration_minutes") > 1440,
    })
    on_fhv = expect(fhv, {
        "base_number_pattern": ~F.col("dispatching_base_num").rlike(r"^B[0-9]{5}\z"),
    })
    return on_fact.unionByName(on_fhv)


# Questions over raw files ---------------------------------------------------


def late_rows_by_file(frames: dict[str, DataFrame]) -> DataFrame:
    """Per raw file: rows whose pickup month precedes or follows the file's month."""
    stacked = None
    for feed, df in frames.items():
        part = df.select("source_file", F.col(S.FEED_PICKUP[feed]).alias("pickup"))
        stacked = part if stacked is None else stacked.unionByName(part)
    first = F.to_date(F.concat(month_of_file("source_file"), F.lit("-01")))
    pickup_month = month_start("pickup")
    return stacked.groupBy("source_file").agg(
        F.first(F.regexp_extract("source_file", r"^(.*?)_tripdata", 1)).alias("feed"),
        F.first(month_of_file("source_file")).alias("file_month"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(pickup_month < first).alias("n_earlier"),
        F.count_if(pickup_month > first).alias("n_later"),
        F.max(F.when(pickup_month < first, F.datediff(first, F.to_date("pickup"))))
        .cast("int").alias("max_lag_days"),
    )


def fhv_base_monthly(staged: DataFrame) -> DataFrame:
    """Monthly for-hire trips per normalized dispatching base."""
    return staged.groupBy(
        F.upper(F.trim(F.col("dispatching_base_num"))).alias("dispatching_base_num"),
        month_start("pickup_datetime").alias("pickup_month"),
    ).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(F.col("sr_flag") == "1").alias("n_shared"),
        F.count("pu_location_id").alias("n_known_pickup_zone"),
        F.count_distinct("affiliated_base_number").alias("n_affiliates"),
    )


def source_freshness(frames: dict[str, DataFrame], as_of: dt.datetime, warn_hours: float,
                     error_hours: float) -> DataFrame:
    """Per feed: newest pickup, its age at ``as_of`` in hours, and a status."""
    out = None
    for feed, df in frames.items():
        graded = freshness(df, S.FEED_PICKUP[feed], as_of, warn_hours, error_hours).select(
            F.lit(feed).alias("feed"), F.col("newest").alias("newest_pickup"), "age_hours",
            "status")
        out = graded if out is None else out.unionByName(graded)
    return out


# Jobs over a data folder ----------------------------------------------------


@spark_job
def short_trips_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips of at most one mile picked up from 2019-11-01 to 2019-12-01."""
    return short_trips(read_table(spark, data_dir, "green_tripdata"),
                       "2019-11-01", "2019-12-01", 1)


@spark_job
def daily_distance_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """November 2019 pickup days ranked by green distance under 100 miles."""
    return daily_distance(read_table(spark, data_dir, "green_tripdata"),
                          "2019-11-01", "2019-12-01", 100)


@spark_job
def zone_revenue_on_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones ranked by green total amount on 2019-11-18."""
    return zone_revenue_on(read_table(spark, data_dir, "green_tripdata"),
                           read_table(spark, data_dir, "taxi_zones"), "2019-11-18")


@spark_job
def top_tip_dropoff_zones_job(spark: SparkSession, data_dir: str,
                              pickup_location_id: int = 161) -> DataFrame:
    """Dropoff zones by largest green tip from the zone of location 161."""
    zones = read_table(spark, data_dir, "taxi_zones")
    wanted = zones.filter(F.col("locationid") == pickup_location_id).select("zone")
    return top_tip_routes(read_table(spark, data_dir, "green_tripdata"), zones, wanted)


@spark_job
def zero_fare_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips with a zero fare."""
    return zero_fares(read_table(spark, data_dir, "yellow_tripdata"))


@spark_job
def vendors_between_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow vendors with a dropoff from 2020-03-01 to 2020-03-15."""
    return vendors_between(read_table(spark, data_dir, "yellow_tripdata"),
                           "2020-03-01", "2020-03-15")


@spark_job
def rollup_row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the monthly zone revenue rollup."""
    return row_count(rollup_lazy(spark, data_dir))


@spark_job
def yearly_zone_revenue_job(spark: SparkSession, data_dir: str, year: int = 2019,
                            taxi_type: str = "green") -> DataFrame:
    """Zones ranked by green revenue in 2019, from the written rollup."""
    return yearly_zone_revenue(monthly_rollup(spark, data_dir), year, taxi_type)


@spark_job
def trips_in_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips in October 2019, from the rollup."""
    return trips_in_month(rollup_lazy(spark, data_dir), "2019-10", "green")


@spark_job
def pivot_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow revenue side by side per zone and month."""
    return pivot_revenue(rollup_lazy(spark, data_dir))


@spark_job
def zone_pair_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pair_flows(build_fact(spark, data_dir))


@spark_job
def daily_feed_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_feed_summary(build_fact(spark, data_dir))


@spark_job
def payment_mix_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_mix(build_fact(spark, data_dir))


@spark_job
def borough_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_monthly_revenue(build_fact(spark, data_dir))


@spark_job
def vendor_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_monthly_revenue(build_fact(spark, data_dir))


@spark_job
def approx_distinct_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_trips(build_fact(spark, data_dir))


@spark_job
def nest_trips_by_zone_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nest_trips_by_zone_day(build_fact(spark, data_dir))


@spark_job
def custom_expectations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return custom_expectations(build_fact(spark, data_dir),
                               stage_fhv(read_table(spark, data_dir, "fhv_tripdata")))


@spark_job
def late_rows_by_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rows_by_file({feed: read_table(spark, data_dir, f"{feed}_tripdata")
                              for feed in ("yellow", "green", "fhv")})


@spark_job
def fhv_base_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhv_base_monthly(stage_fhv(read_table(spark, data_dir, "fhv_tripdata")))


@spark_job
def source_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed freshness at 2021-01-01 with 6-hour warning and 24-hour error thresholds."""
    return source_freshness({feed: read_table(spark, data_dir, f"{feed}_tripdata")
                             for feed in ("yellow", "green", "fhv")},
                            dt.datetime(2021, 1, 1), 6, 24)



@spark_job
def nest_trips_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone and day's trips in ordered rows of at most 50.

    Only the columns that are nested are stored, and trip ids travel as bytes, which sort like
    their text and take half the room.
    """
    path = f"{new_run_dir(spark, 'nest_trips_bounds')}/trips"
    write_table(build_fact(spark, data_dir).select(
        F.unhex("trip_id").alias("trip_id"), "pu_location_id", "pickup_datetime", "dropoff_datetime",
        "do_location_id", "total_amount"), path)
    parts = nest_trips_in_parts(spark.read.parquet(path))
    return parts.withColumn("trips", F.transform(
        "trips", lambda trip: trip.withField("trip_id", F.lower(F.hex(trip["trip_id"])))))


@spark_job
def zone_demand_all_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pickups per zone across all three feeds."""
    return zone_demand(build_fact(spark, data_dir),
                       stage_fhv(read_table(spark, data_dir, "fhv_tripdata")),
                       zones_dim_from(spark, data_dir))


@spark_job
def distinct_routes_rolling_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct routes per rolling year, from stored monthly summaries."""
    path = f"{new_run_dir(spark, 'distinct_routes_rolling_year')}/route_sketches"
    write_table(route_sketches(build_fact(spark, data_dir)), path)
    return distinct_routes(spark.read.parquet(path))
