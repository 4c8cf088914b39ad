"""The declared data checks of the models, the check suite and the gated build.

Thirty-six checks are declared over the models: NULL, uniqueness, accepted
values, relationships and one composite key.  Two of them fail on the
models' own output by design (trips tying on every deduplication column share
a trip_id; NULL payment codes become 0, which the accepted list omits); the
suite reports them rather than hiding them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.operators.quality import (
    Check,
    RowCheckCounts,
    accepted_values,
    blocking_failures,
    null_counts,
    relationships,
    run_checks,
    schema_rows,
    unique,
    unique_combination,
)
from farebox.plans.corrections import sent_if_few
from farebox.plans.marts import (
    build_fact,
    dim_vendors,
    dim_zones,
    fact_trips,
    monthly_zone_revenue,
    read_fact,
    store_fact,
)
from farebox.plans.staging import stage_fhv, stage_green, stage_yellow
from farebox.plans.trips import clean_trips, cleaned_from, trip_maxima, union_trips
from farebox.session import new_run_dir, spark_job
from farebox.sources.tables import external_parquet, read_table
from farebox.sources.writers import write_table

TAXI_TYPES = ["yellow", "green"]
PAYMENT_CODES = [1, 2, 3, 4, 5, 6]


def _nn(table: str, column: str) -> Check:
    return Check(f"not_null_{table}_{column}", table, "row", predicate=F.col(column).isNull())


def _accepted(table: str, column: str, values: list) -> Check:
    return Check(f"accepted_values_{table}_{column}", table, "row",
                 predicate=F.col(column).isNotNull() & ~F.col(column).isin(values))


def _unique(table: str, column: str) -> Check:
    return Check(f"unique_{table}_{column}", table, "set",
                 failures=lambda t: unique(t[table], column))


def _unique_trip_id(table: str) -> Check:
    """Trip ids are hex text; as bytes, half of it is shuffled."""
    return Check(f"unique_{table}_trip_id", table, "set",
                 failures=lambda t: unique(t[table].select(F.unhex("trip_id").alias("trip_id")), "trip_id"))


def _relationship(table: str, column: str, parent: str, field_: str) -> Check:
    return Check(f"relationships_{table}_{column}__{field_}__{parent}", table, "set",
                 failures=lambda t: relationships(t[table], column, t[parent], field_))


def declared_checks() -> list[Check]:
    """The 36 checks declared over staging, intermediate, marts, rollup and seeds."""
    checks: list[Check] = []
    for table in ("stg_green_taxi_trips", "stg_yellow_taxi_trips"):
        checks += [_nn(table, c) for c in ("vendor_id", "pickup_datetime", "dropoff_datetime")]
    checks += [_nn("int_trips", c) for c in
               ("trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "taxi_type")]
    checks += [_unique_trip_id("int_trips"),
               _accepted("int_trips", "taxi_type", TAXI_TYPES),
               _accepted("int_trips", "payment_type", PAYMENT_CODES)]
    checks += [_unique("dim_vendors", "vendor_id"), _nn("dim_vendors", "vendor_id"),
               _unique("dim_zones", "location_id"), _nn("dim_zones", "location_id")]
    checks += [_unique_trip_id("fct_trips")]
    checks += [_nn("fct_trips", c) for c in S.FACT_NOT_NULL]
    checks += [_relationship("fct_trips", "pu_location_id", "dim_zones", "location_id"),
               _relationship("fct_trips", "do_location_id", "dim_zones", "location_id"),
               _accepted("fct_trips", "taxi_type", TAXI_TYPES)]
    rollup = "agg_monthly_zone_revenue"
    checks += [Check(f"unique_combination_{rollup}", rollup, "set",
                     failures=lambda t: unique_combination(
                         t[rollup], ["pu_zone", "revenue_month", "taxi_type"]))]
    checks += [_nn(rollup, c) for c in
               ("pu_zone", "revenue_month", "taxi_type", "total_revenue_monthly")]
    checks += [_accepted(rollup, "taxi_type", TAXI_TYPES)]
    checks += [_unique("payment_type_lookup", "payment_type"),
               _nn("payment_type_lookup", "payment_type")]
    return checks


def build_models(spark: SparkSession, data_dir: str, run_dir: str,
                 counts: RowCheckCounts) -> dict[str, DataFrame]:
    """Build every model; tables are written once under ``run_dir`` and read back.

    Every later reader scans files instead of computing a model again, and the row
    checks in ``counts`` are made while the tables are written.
    """
    def kept(df: DataFrame, name: str) -> DataFrame:
        write_table(counts.watch(df, name), f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    payments = read_table(spark, data_dir, "payment_types")
    tables = {
        "payment_type_lookup": payments,
        "stg_green_taxi_trips": kept(stage_green(read_table(spark, data_dir, "green_tripdata")), "stg_green_taxi_trips"),
        "stg_yellow_taxi_trips": kept(stage_yellow(read_table(spark, data_dir, "yellow_tripdata")),
                                      "stg_yellow_taxi_trips"),
        "stg_fhv_taxi_trips": kept(stage_fhv(read_table(spark, data_dir, "fhv_tripdata")), "stg_fhv_taxi_trips"),
        "dim_zones": kept(dim_zones(read_table(spark, data_dir, "taxi_zones")), "dim_zones"),
    }
    staged = union_trips(tables["stg_green_taxi_trips"], tables["stg_yellow_taxi_trips"])
    # Stored first, the maxima are counted before the join: if few, no trip is shuffled for them.
    maxima = kept(trip_maxima(staged), "_trip_maxima")
    cleaned = clean_trips(staged, payments, maxima=sent_if_few(maxima, maxima.count()))
    tables["int_trips"] = kept(cleaned, "int_trips")
    fact = fact_trips(tables["int_trips"], tables["dim_zones"])
    store_fact(counts.watch(fact, "fct_trips"), f"{run_dir}/fct_trips")
    tables["fct_trips"] = read_fact(spark, f"{run_dir}/fct_trips")
    tables["dim_vendors"] = kept(dim_vendors(tables["fct_trips"]), "dim_vendors")
    tables["agg_monthly_zone_revenue"] = kept(monthly_zone_revenue(tables["fct_trips"]), "agg_monthly_zone_revenue")
    return tables


def publish(spark: SparkSession, tables: dict[str, DataFrame], run_dir: str,
            namespace: str = "analytics") -> list[str]:
    """Expose the written models as catalog tables over their files (no copy)."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    published = []
    for name in ("stg_fhv_taxi_trips", "int_trips", "dim_zones", "fct_trips", "dim_vendors",
                 "agg_monthly_zone_revenue"):
        external_parquet(spark, f"{namespace}.{name}", f"{run_dir}/{name}")
        published.append(name)
    return published


def checked_publication(spark: SparkSession, data_dir: str, run_dir: str,
                        checks: list[Check] | None = None,
                        namespace: str = "analytics") -> DataFrame:
    """Build and check all models; publish them only when no blocking check fails.

    Returns each check's result and whether the models were ``published``.
    """
    checks = checks or declared_checks()
    counts = RowCheckCounts(checks)
    tables = build_models(spark, data_dir, run_dir, counts)
    write_table(run_checks(spark, tables, checks, counts.failures()), f"{run_dir}/_check_results")
    results = spark.read.parquet(f"{run_dir}/_check_results")
    published = not blocking_failures(results) and bool(publish(spark, tables, run_dir, namespace))
    return results.withColumn("published", F.lit(published))


# Jobs over a data folder --------------------------------------------------


@spark_job
def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the fact's not-null columns."""
    return null_counts(build_fact(spark, data_dir), S.FACT_NOT_NULL)


@spark_job
def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids held by more than one fact row."""
    return unique(build_fact(spark, data_dir), "trip_id")


@spark_job
def check_accepted_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment codes and taxi types outside their accepted lists, with counts."""
    trips = cleaned_from(spark, data_dir)
    parts = [
        accepted_values(trips, "payment_type", PAYMENT_CODES).select(
            F.lit("payment_type").alias("column_name"),
            F.col("payment_type").cast("string").alias("value"), "n_rows"),
        accepted_values(trips, "taxi_type", TAXI_TYPES).select(
            F.lit("taxi_type").alias("column_name"), F.col("taxi_type").alias("value"),
            "n_rows"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


@spark_job
def check_relationships_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact location ids with no zone, per column."""
    fact = build_fact(spark, data_dir)
    zones = dim_zones(read_table(spark, data_dir, "taxi_zones"))
    parts = [relationships(fact, c, zones, "location_id").select(
        F.lit(c).alias("column_name"), F.col(c).alias("location_id"), "n_rows")
        for c in ("pu_location_id", "do_location_id")]
    return parts[0].unionByName(parts[1])


@spark_job
def check_unique_combination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated zone, month and type combinations of the rollup."""
    return unique_combination(monthly_zone_revenue(build_fact(spark, data_dir)),
                              ["pu_zone", "revenue_month", "taxi_type"])


@spark_job
def enforce_fact_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact under its contract and report the schema as written."""
    path = f"{new_run_dir(spark, 'enforce_fact_contract')}/fct_trips"
    store_fact(build_fact(spark, data_dir), path)
    return schema_rows(spark, read_fact(spark, path).schema)


@spark_job
def run_check_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check with its failure count, from one build of the models."""
    return checked_publication(spark, data_dir, new_run_dir(spark, "run_check_suite"))


@spark_job
def build_and_test_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, run the checks, publish only when no blocking check fails."""
    return checked_publication(spark, data_dir, new_run_dir(spark, "build_and_test_models"))
