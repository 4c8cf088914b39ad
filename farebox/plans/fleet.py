"""How many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.plans.marts import build_fact
from farebox.plans.sql import with_models
from farebox.session import spark_job


def daily_peaks(trips: DataFrame) -> DataFrame:
    """The most trips of each type under way at one moment of each day, and the earliest such moment.

    A trip counts from its pickup up to, not at, its dropoff, on every day it touches.  Each day
    is counted on its own: trips still under way at midnight start there anew.  Starts and ends
    are summed per second before the running count, so a busy day is a bounded number of rows.
    """
    days = F.explode(F.sequence(F.to_date("pickup_datetime"),
                                F.to_date(F.col("dropoff_datetime") - F.expr("interval 1 microsecond"))))
    touched = trips.filter("dropoff_datetime > pickup_datetime").select(
        "taxi_type", "pickup_datetime", "dropoff_datetime", days.alias("trip_date"))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    start = F.struct(F.greatest("pickup_datetime", midnight).alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))
    changes = (touched.select("taxi_type", "trip_date", F.explode(F.array(start, end)).alias("e"))
               .filter(F.to_date("e.at") == F.col("trip_date"))
               .groupBy("taxi_type", "trip_date", F.col("e.at").alias("at")).agg(F.sum("e.change").alias("change")))
    so_far = Window.partitionBy("taxi_type", "trip_date").orderBy("at")
    least = F.min(F.struct((-F.col("trips")).alias("minus"), "at"))
    return (changes.withColumn("trips", F.sum("change").over(so_far))
            .groupBy("taxi_type", "trip_date").agg(least.alias("peak"))
            .select("taxi_type", "trip_date", (-F.col("peak.minus")).alias("peak_trips"),
                    F.col("peak.at").alias("peak_at")))


@spark_job
def trips_under_way_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily peaks of the trips in the fact."""
    return daily_peaks(build_fact(spark, data_dir))


# Counts the trips under way at every pickup and every midnight that a trip runs past.
TRIPS_UNDER_WAY_SQL = with_models("""
, t AS MATERIALIZED (
  SELECT taxi_type, pickup_datetime AS a, dropoff_datetime AS b FROM fact WHERE dropoff_datetime > pickup_datetime),
moments AS (
  SELECT taxi_type, a AS moment FROM t
  UNION
  SELECT taxi_type, unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b - INTERVAL 1 MICROSECOND,
                                           INTERVAL 1 DAY)) FROM t),
counted AS (
  SELECT m.taxi_type, m.moment, count(*) AS n
  FROM moments m JOIN t ON t.taxi_type = m.taxi_type AND t.a <= m.moment AND t.b > m.moment GROUP BY ALL)
SELECT taxi_type, CAST(moment AS DATE) AS trip_date, max(n) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at
FROM counted GROUP BY ALL""", "fact")
