"""From landed CSV files straight to the monthly zone revenue.

Monthly files may reorder, add or lack columns, so every value is read by the name
that its own file's header gives its position.  Each feed's text is parsed once: lines
with a value that fails its type are stored apart, the others replace the raw table
from which the staging models, the trip fact and the rollup are built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.functions.casts import to_bigint_lenient
from farebox.plans.marts import (
    dim_zones,
    fact_trips,
    monthly_zone_revenue,
    read_fact,
    store_fact,
)
from farebox.plans.staging import stage_green, stage_yellow
from farebox.plans.trips import clean_trips, union_trips
from farebox.session import new_run_dir, spark_job
from farebox.sources.csv_text import feed_of, fields_by_header, file_headers
from farebox.sources.tables import external_parquet, read_table
from farebox.sources.writers import create_schema, write_partitioned, write_table

_WHOLE = {"VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count",
          "payment_type", "trip_type"}


def _typed(name: str, text: F.Column) -> F.Column:
    """A raw column's value from its text, NULL when the text does not fit."""
    if name in _WHOLE:
        return to_bigint_lenient(text)
    if name.endswith("_datetime"):
        return text.try_cast(T.TimestampNTZType())
    if name == "store_and_fwd_flag":
        return text
    return text.try_cast(T.DoubleType())


def parse_by_header(lines: DataFrame, headers: DataFrame, declared: list[str]) -> DataFrame:
    """The data lines with typed ``declared`` columns and, as text, all others any header names.

    ``bad_column`` names the first declared column whose text fails its type; only such lines
    keep their ``line``.
    """
    split, text = fields_by_header(lines, headers, declared)
    bad = F.coalesce(*[F.when(text[n].isNotNull() & _typed(n, text[n]).isNull(), F.lit(n))
                       for n in declared])
    return split.select(
        "source_file", "line_number", F.when(bad.isNotNull(), F.col("line")).alias("line"),
        bad.alias("bad_column"), *[(_typed(n, t) if n in declared else t).alias(n) for n, t in text.items()])


def replace_raw_from_csv(spark: SparkSession, lines: DataFrame, feed: str, location: str,
                         namespace: str = "raw") -> DataFrame:
    """Replace the raw table of ``feed`` by all its CSV files' lines; return the accepted ones.

    Refused lines lie in a partition of their own, ``accepted=false``, with text and reason.
    """
    lines = lines.filter(feed_of("source_file") == feed)
    write_table(file_headers(lines), f"{location}/{feed}_headers")
    headers = spark.read.parquet(f"{location}/{feed}_headers")
    parsed = parse_by_header(lines, headers, S.FEED_RAW[feed])
    stored = f"{location}/{feed}_lines"
    write_partitioned(parsed.withColumn("accepted", F.col("bad_column").isNull()), stored, ["accepted"])
    create_schema(spark, namespace, f"{location}/{namespace}")
    name = f"{namespace}.{feed}_tripdata_csv"
    return external_parquet(spark, name, stored).filter("accepted = 'true'").select(
        *[c for c in parsed.columns if c not in ("source_file", "line_number", "line", "bad_column")])


def revenue_from_csv(spark: SparkSession, lines: DataFrame, payments: DataFrame,
                     zones: DataFrame, location: str) -> DataFrame:
    """Load the raw tables from CSV text, then build and write the trip fact and its rollup."""
    green, yellow = (replace_raw_from_csv(spark, lines, feed, location)
                     for feed in ("green", "yellow"))
    trips = clean_trips(
        union_trips(stage_green(green), stage_yellow(yellow)), payments,
        maxima_from=union_trips(stage_green(green, distinct=False),
                                stage_yellow(yellow, distinct=False)))
    store_fact(fact_trips(trips, dim_zones(zones)), f"{location}/fact_trips")
    write_table(monthly_zone_revenue(read_fact(spark, f"{location}/fact_trips")),
                f"{location}/monthly_zone_revenue")
    return spark.read.parquet(f"{location}/monthly_zone_revenue")


@spark_job
def csv_to_revenue_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly zone revenue of all landed CSV files."""
    lines, payments, zones = (read_table(spark, data_dir, name)
                              for name in ("tripdata_csv", "payment_types", "taxi_zones"))
    return revenue_from_csv(spark, lines, payments, zones,
                            new_run_dir(spark, "csv_to_revenue_mart"))
