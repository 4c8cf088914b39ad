"""Forecasting the daily pickups of each zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import date_bound
from farebox.session import spark_job
from farebox.sources.tables import read_table

LEVEL_DAYS = 28   # days before the forecast that give a zone's level
SEASON_DAYS = 84  # days before the forecast that give the weekdays' shares


def daily_pickups(trips: DataFrame, pickup: str, zone: str, first: dt.date, end: dt.date) -> DataFrame:
    """``pu_location_id, pickup_date, n_trips`` of the pickups from ``first`` up to, not on, ``end``."""
    return (trips.filter((F.col(pickup) >= date_bound(first)) & (F.col(pickup) < date_bound(end)))
            .groupBy(F.col(zone).cast("int").alias("pu_location_id"), F.to_date(pickup).alias("pickup_date"))
            .agg(F.count("*").alias("n_trips")))


def forecast_pickups(history: DataFrame, zones: DataFrame, first: dt.date, days: int) -> DataFrame:
    """Forecasts for every zone and each of ``days`` days from ``first``.

    ``history`` holds daily pickups before ``first``.  A zone's forecast is its mean over the last
    four weeks times the weekday's share of all zones' pickups over the last twelve: single zones
    have too few pickups to show a weekday pattern of their own.  ``naive_forecast`` repeats the
    zone's last such weekday.
    """
    def since(n: int):
        return F.col("pickup_date") >= F.lit(first - dt.timedelta(days=n))

    weekday = F.dayofweek("pickup_date")
    level = history.filter(since(LEVEL_DAYS)).groupBy("pu_location_id").agg(
        (F.sum("n_trips") / LEVEL_DAYS).alias("level"))
    season = history.filter(since(SEASON_DAYS)).groupBy(weekday.alias("weekday")).agg(F.sum("n_trips").alias("n"))
    whole = season.agg(F.sum("n").alias("all_days"))
    season = season.join(F.broadcast(whole)).select("weekday", (7 * F.col("n") / F.col("all_days")).alias("share"))
    last = history.filter(since(7)).select("pu_location_id", weekday.alias("weekday"), F.col("n_trips").alias("naive"))
    dates = F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=days - 1))))
    asked = zones.select(F.col("locationid").cast("int").alias("pu_location_id"), dates.alias("pickup_date")) \
        .withColumn("weekday", weekday)
    return (asked.join(level, "pu_location_id", "left").join(season, "weekday", "left")
            .join(last, ["pu_location_id", "weekday"], "left")
            .select("pu_location_id", "pickup_date", F.coalesce("naive", F.lit(0)).alias("naive_forecast"),
                    F.coalesce(F.col("level") * F.coalesce("share", F.lit(0.0)), F.lit(0.0)).alias("forecast")))


@spark_job
def zone_demand_forecast_job(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2020, 12, 1),
                             days: int = 31) -> DataFrame:
    """Forecasts of yellow pickups beside what happened, for every zone and day of a month."""
    yellow = read_table(spark, data_dir, "yellow_tripdata")
    columns = (yellow, "tpep_pickup_datetime", "PULocationID")
    history = daily_pickups(*columns, first - dt.timedelta(days=SEASON_DAYS), first)
    actual = daily_pickups(*columns, first, first + dt.timedelta(days=days))
    forecast = forecast_pickups(history, read_table(spark, data_dir, "taxi_zones"), first, days)
    return forecast.join(actual, ["pu_location_id", "pickup_date"], "left").select(
        "pu_location_id", "pickup_date", F.coalesce("n_trips", F.lit(0)).alias("n_trips"), "naive_forecast", "forecast")
