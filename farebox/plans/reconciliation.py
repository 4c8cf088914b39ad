"""Where raw trips and their revenue go on the way to the trip fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.time import month_start
from farebox.operators.dedupe import group_maxima
from farebox.plans.sql import with_models
from farebox.plans.staging import trip_keep
from farebox.plans.trips import unioned_from
from farebox.session import spark_job
from farebox.sources.tables import read_table

FATES = ["rejected", "copy", "dropped", "kept"]


def rejected_trips(raw: DataFrame, taxi_type: str, pickup: str) -> DataFrame:
    """Rows and revenue per pickup month that staging refuses; a missing total counts as 0."""
    return (raw.filter(~F.coalesce(trip_keep(), F.lit(False)))
            .groupBy(F.lit(taxi_type).alias("taxi_type"), month_start(pickup).alias("pickup_month"))
            .agg(F.count("*").alias("rejected_rows"),
                 F.sum(F.col("total_amount").cast(S.MONEY)).alias("rejected_revenue")))


def staged_trips(staged: DataFrame) -> DataFrame:
    """Copies, dropped and kept rows per pickup month of staged trips given with their repeats.

    Equal rows are counted inside each task before they are shuffled.  A row is kept if it holds
    every maximum of its trip; rows meet the maxima on trip and measures, so the rows of a
    frequent trip spread over tasks.
    """
    rows = staged.groupBy(*S.UNION_COLUMNS).agg(F.count("*").alias("n"))
    maxima = group_maxima(staged, S.TRIP_KEY, S.TRIP_MEASURES).withColumn("kept", F.lit(True))
    marked = rows.join(maxima, S.TRIP_KEY + S.TRIP_MEASURES, "left")
    kept = F.coalesce("kept", F.lit(False)).cast("int")

    def totals(fate: str, n: Column) -> list[Column]:
        return [F.sum(n).alias(f"{fate}_rows"), F.sum(F.col("total_amount") * n).alias(f"{fate}_revenue")]

    return marked.groupBy("taxi_type", month_start("pickup_datetime").alias("pickup_month")).agg(
        *totals("copy", F.col("n") - 1), *totals("dropped", 1 - kept), *totals("kept", kept))


def reconcile_revenue(rejected: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per taxi type and month: all rows and revenue, and those of each fate."""
    both = rejected.unionByName(staged, allowMissingColumns=True)
    sums = both.groupBy("taxi_type", "pickup_month").agg(
        *[F.coalesce(F.sum(f"{fate}_rows"), F.lit(0)).cast("bigint").alias(f"{fate}_rows") for fate in FATES],
        *[F.coalesce(F.sum(f"{fate}_revenue"), F.lit(0)).cast(S.MONEY).alias(f"{fate}_revenue") for fate in FATES])

    def whole(measure: str) -> Column:
        return sum((F.col(f"{fate}_{measure}") for fate in FATES[1:]), F.col(f"{FATES[0]}_{measure}"))

    return sums.select(
        "taxi_type", "pickup_month",
        whole("rows").alias("raw_rows"), *[f"{fate}_rows" for fate in FATES],
        whole("revenue").cast(S.MONEY).alias("raw_revenue"), *[f"{fate}_revenue" for fate in FATES])


@spark_job
def revenue_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw green and yellow trips and revenue by what became of them."""
    rejected = rejected_trips(read_table(spark, data_dir, "green_tripdata"), "green", "lpep_pickup_datetime") \
        .unionByName(rejected_trips(read_table(spark, data_dir, "yellow_tripdata"), "yellow",
                                    "tpep_pickup_datetime"))
    return reconcile_revenue(rejected, staged_trips(unioned_from(spark, data_dir, distinct=False)))


# Counts what enters and leaves each model; copies and dropped rows are the differences.
REVENUE_RECONCILIATION_SQL = with_models("""
, raw AS (
  SELECT 'green' AS taxi_type, lpep_pickup_datetime AS moment, VendorID, total_amount FROM green_tripdata
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, VendorID, total_amount FROM yellow_tripdata),
steps AS (
  SELECT taxi_type, moment, 'raw' AS step, CAST(ifnull(total_amount, 0) AS DECIMAL(18,3)) AS money FROM raw
  UNION ALL
  SELECT taxi_type, moment, 'accepted', CAST(total_amount AS DECIMAL(18,3)) FROM raw
  WHERE VendorID IS NOT NULL AND total_amount >= 0
  UNION ALL
  SELECT taxi_type, pickup_datetime, 'staged', total_amount FROM unioned
  UNION ALL
  SELECT taxi_type, pickup_datetime, 'fact', total_amount FROM fact),
sums AS (
  SELECT taxi_type, CAST(date_trunc('month', moment) AS DATE) AS pickup_month,
         count(*) FILTER (step = 'raw') AS n1, count(*) FILTER (step = 'accepted') AS n2,
         count(*) FILTER (step = 'staged') AS n3, count(*) FILTER (step = 'fact') AS n4,
         ifnull(sum(money) FILTER (step = 'raw'), 0) AS m1, ifnull(sum(money) FILTER (step = 'accepted'), 0) AS m2,
         ifnull(sum(money) FILTER (step = 'staged'), 0) AS m3, ifnull(sum(money) FILTER (step = 'fact'), 0) AS m4
  FROM steps GROUP BY ALL)
SELECT taxi_type, pickup_month, n1 AS raw_rows, n1 - n2 AS rejected_rows, n2 - n3 AS copy_rows,
       n3 - n4 AS dropped_rows, n4 AS kept_rows, m1 AS raw_revenue, m1 - m2 AS rejected_revenue,
       m2 - m3 AS copy_revenue, m3 - m4 AS dropped_revenue, m4 AS kept_revenue
FROM sums""", "fact")
