"""Tip models trained and applied inside the cluster with Spark ML.

A linear regression predicts the tip of card-paid yellow trips from the
fare components, distance, passengers and rate code.  Rows are split into
training and held-out sets by a hash of the trip's content, so the split is
stable across runs and needs no id.

A second regression predicts the tip of any later trip from earlier ones, and is
measured against always predicting the mean tip.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import date_bound
from farebox.session import new_run_dir, spark_job
from farebox.sources.tables import read_table
from farebox.sources.writers import write_table

FEATURES = ["trip_distance", "fare_amount", "extra", "mta_tax", "tolls_amount",
            "improvement_surcharge", "passenger_count", "is_airport_rate"]
HELD_OUT_PERCENT = 20  # share of trips kept out of training


def tip_training_rows(yellow: DataFrame) -> DataFrame:
    """Card-paid trips with a positive fare, a plausible distance and a recorded tip."""
    eligible = yellow.filter(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0)
        & (F.col("tip_amount") >= 0) & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < 100))
    bucket = F.pmod(F.xxhash64("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                               "PULocationID", "DOLocationID", "total_amount"), F.lit(100))
    return eligible.select(
        *[F.col(c).cast("double").alias(c) for c in FEATURES[:-2]],
        F.coalesce(F.col("passenger_count"), F.lit(1)).cast("double").alias("passenger_count"),
        (F.coalesce(F.col("RatecodeID"), F.lit(1)).isin(2, 3)).cast("double").alias(
            "is_airport_rate"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.when(bucket < HELD_OUT_PERCENT, "held_out").otherwise("train").alias("split"))


def fit_tip_model(rows: DataFrame):
    """Fit the regression pipeline on the training split."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip"),
        LinearRegression(featuresCol="features", labelCol="tip_amount",
                         predictionCol="predicted_tip", regParam=0.01, maxIter=50),
    ])
    return pipeline.fit(rows.filter(F.col("split") == "train"))


@spark_job
def tip_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tips of every eligible yellow trip, with its split."""
    rows = tip_training_rows(read_table(spark, data_dir, "yellow_tripdata"))
    model = fit_tip_model(rows)
    return model.transform(rows).select(*FEATURES, "tip_amount", "predicted_tip", "split")


# Measured against the mean --------------------------------------------------

AMOUNTS = ["fare_amount", "trip_distance", "tolls_amount", "passenger_count"]
CODES = ["payment_type", "PULocationID", "DOLocationID"]


def later_tip_rows(yellow: DataFrame, first_test_day: str) -> DataFrame:
    """Every trip with a tip, its features, and whether it was picked up before ``first_test_day``.

    A missing amount reads 0 and a missing code is a label of its own, so no row is lost.
    Distances enter as logarithms: broken meters report thousands of miles.
    """
    return yellow.filter(F.col("tip_amount").isNotNull()).select(
        "tip_amount", *[F.coalesce(F.log1p(F.greatest(c, F.lit(0))) if c == "trip_distance"
                                   else F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in AMOUNTS],
        F.coalesce(F.hour("tpep_pickup_datetime"), F.lit(0)).cast("double").alias("hour"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in CODES],
        F.coalesce(F.col("tpep_pickup_datetime") < date_bound(first_test_day), F.lit(False)).alias(
            "is_train"))


def fit_later_tips(train: DataFrame) -> PipelineModel:
    """A ridge regression in which fare, tolls and distance count by payment code.

    Only some payments record a tip, and there it is a share of the fare.  A code unseen in
    training gets a label of its own.
    """
    by_payment = " + ".join(f"payment_type:{c}" for c in AMOUNTS[:3])
    return Pipeline(stages=[
        RFormula(formula=f"tip_amount ~ {' + '.join(CODES)} + {by_payment} + passenger_count + hour",
                 featuresCol="features", labelCol="label", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="predicted_tip",
                         regParam=0.05),
    ]).fit(train)


def tip_model_metrics(yellow: DataFrame, folder: str, first_test_day: str = "2020-01-01") -> DataFrame:
    """Errors on later trips of the regression and of the mean training tip, in one row.

    The predictions are written to ``folder``, one per later trip, and measured there.
    """
    rows = later_tip_rows(yellow, first_test_day)
    train = rows.filter("is_train")
    known = train.agg(F.count(F.lit(1)).alias("n"), F.avg("tip_amount").alias("mean")).first()
    write_table(fit_later_tips(train).transform(rows.filter("not is_train"))
                .select("tip_amount", "predicted_tip"), folder)

    def rmse(predicted: Column) -> Column:
        return F.sqrt(F.avg((F.col("tip_amount") - predicted) ** 2))

    return yellow.sparkSession.read.parquet(folder).agg(
        F.lit(known.n).cast("bigint").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        rmse(F.lit(known.mean)).alias("baseline_rmse"),
        rmse(F.col("predicted_tip")).alias("model_rmse"))


@spark_job
def tip_model_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of the yellow trips before 2020 predicts later tips."""
    return tip_model_metrics(read_table(spark, data_dir, "yellow_tripdata"),
                             f"{new_run_dir(spark, 'tip_model_metrics')}/predictions")
