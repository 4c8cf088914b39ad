"""Warehouse layouts: raw tables, external and native tables, partitioned copies.

Partitioned copies are written without a shuffle: each task orders its own
rows by partition value and cluster columns and writes one file per
partition it holds, so a hot day or month is spread over every task.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.time import month_label, month_of_file
from farebox.operators.merge import in_partitions
from farebox.operators.partitioning import file_spans, interleaved
from farebox.session import new_run_dir, spark_job, table_path
from farebox.sources.tables import external_parquet, read_table, scan_parquet_by_name
from farebox.sources.writers import (
    create_schema,
    replace_table,
    write_clustered,
    write_partitioned,
)

RELATIONAL_BATCH_ROWS = 100_000  # rows per insert batch (JDBC) or per file (catalog table)


def load_raw_tables(spark: SparkSession, files: dict[str, list[str]], location: str,
                    namespace: str = "raw") -> dict[str, DataFrame]:
    """Replace the raw feed tables from their monthly Parquet files.

    Files are aligned by column name (absent columns NULL); nothing is
    filtered, cast or deduplicated; the per-row file tag is not kept.
    """
    create_schema(spark, namespace)
    out = {}
    for feed, paths in files.items():
        df = scan_parquet_by_name(spark, paths)
        name = f"{namespace}.{feed}_tripdata"
        replace_table(df.drop("source_file"), name, f"{location}/{feed}_tripdata")
        out[feed] = spark.table(name)
    return out


def relational_trips(green: DataFrame) -> DataFrame:
    """The green trips with explicit relational column types, file tag dropped."""
    big = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count",
           "payment_type", "trip_type"]
    cols = []
    for name in S.GREEN_RAW:
        if name in big:
            cols.append(F.col(name).cast("bigint").alias(name))
        elif name in ("lpep_pickup_datetime", "lpep_dropoff_datetime"):
            cols.append(F.col(name).cast("timestamp_ntz").alias(name))
        elif name == "store_and_fwd_flag":
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.col(name).cast("double").alias(name))
    return green.select(*cols)


def write_relational_tables(spark: SparkSession, trips: DataFrame, zones: DataFrame,
                            location: str, namespace: str = "relational") -> DataFrame:
    """Replace the trips and zones tables in the session catalog.

    Files hold at most ``RELATIONAL_BATCH_ROWS`` rows each, mirroring insert
    batches.  ``farebox.sources.write_relational`` sends the same frames to
    a JDBC database in batches of that size.
    """
    create_schema(spark, namespace)
    for frame, name in ((trips, "green_trips"), (zones, "zones")):
        (frame.write.mode("overwrite").option("path", f"{location}/{name}")
         .option("maxRecordsPerFile", RELATIONAL_BATCH_ROWS).format("parquet")
         .saveAsTable(f"{namespace}.{name}"))
    return spark.table(f"{namespace}.green_trips")


def reclustered(spark: SparkSession, path: str, appended: DataFrame, partition_col: str,
                cluster_cols: list[str], staging_root: str) -> DataFrame:
    """Append rows, then rewrite only the partitions they touched, ordered by ``cluster_cols``.

    Touched partitions are read back in full (old and new rows), staged, and
    replaced through dynamic partition overwrite; the rest are not rewritten.
    """
    write_partitioned(appended, path, [partition_col], mode="append", rebalance=True)
    touched = appended.select(partition_col).distinct()
    rows = in_partitions(spark.read.parquet(path), touched, [partition_col])
    staging = f"{staging_root}/recluster-{uuid.uuid4().hex}"
    write_partitioned(rows, staging, [partition_col], mode="overwrite",
                      cluster_cols=cluster_cols, rebalance=True)
    write_partitioned(spark.read.parquet(staging), path, [partition_col], mode="overwrite",
                      cluster_cols=cluster_cols)
    return spark.read.parquet(path)


def partition_stats(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows, files and bytes per partition of a written table (from file metadata)."""
    per_file = df.select(partition_col, F.col("_metadata.file_path").alias("__file"),
                         F.col("_metadata.file_size").alias("__size")).groupBy(
        partition_col, "__file").agg(F.count(F.lit(1)).alias("__rows"),
                                     F.max("__size").alias("__size"))
    return per_file.groupBy(partition_col).agg(
        F.sum("__rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum("__size").cast("bigint").alias("n_bytes"))


def partition_schemes() -> dict[str, Column]:
    """Each layout's partition value for yellow trips, as text."""
    pickup = F.col("tpep_pickup_datetime")
    tens = F.floor(F.col("trip_distance") / 10).cast("bigint") * 10
    return {
        "hour": F.date_format(pickup, "yyyy-MM-dd HH"),
        "month": F.date_format(pickup, "yyyy-MM"),
        "year": F.date_format(pickup, "yyyy"),
        "ingestion_day": F.concat(month_of_file("source_file"), F.lit("-01")),
        "distance_range": F.coalesce(tens.cast("string"), F.lit("none")),
    }


def compare_layouts(df: DataFrame, schemes: dict[str, Column], location: str,
                    fine: tuple[str, ...] = ("hour",)) -> DataFrame:
    """Write ``df`` once under each scheme and count rows and files per partition.

    Only for the ``fine`` schemes, of thousands of partitions, are rows shuffled to gather each
    partition in few files.  Under the others each task writes its rows where they are.
    """
    found = []
    for scheme, value in schemes.items():
        copy = df.withColumn("partition_value", value)
        write_partitioned(copy, f"{location}/{scheme}", ["partition_value"], rebalance=scheme in fine)
        back = df.sparkSession.read.schema(copy.schema).parquet(f"{location}/{scheme}")
        found.append(partition_stats(back, "partition_value").select(
            F.lit(scheme).alias("scheme"), "partition_value", "n_rows", "n_files"))
    return reduce(DataFrame.unionByName, found)


# Jobs over a data folder --------------------------------------------------


@spark_job
def load_raw_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw yellow, green and for-hire tables; return raw yellow."""
    run_dir = new_run_dir(spark, "load_raw_tables")
    files = {feed: [table_path(data_dir, f"{feed}_tripdata")] for feed in ("yellow", "green", "fhv")}
    return load_raw_tables(spark, files, f"{run_dir}/raw")["yellow"]


@spark_job
def ingest_trips_to_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the relational green trips and zones tables; return the trips table."""
    run_dir = new_run_dir(spark, "ingest_trips_to_sql")
    trips = relational_trips(read_table(spark, data_dir, "green_tripdata"))
    return write_relational_tables(spark, trips, read_table(spark, data_dir, "taxi_zones"),
                                   f"{run_dir}/relational")


def _partitioned_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "warehouse_load_partitioned")
    external = external_parquet(spark, "ext_yellow_tripdata",
                                table_path(data_dir, "yellow_tripdata"))
    replace_table(external, "yellow_tripdata_native", f"{run_dir}/yellow_tripdata_native")
    native = spark.table("yellow_tripdata_native")
    copy_path = f"{run_dir}/yellow_tripdata_partitioned"
    write_clustered(native, copy_path, "tpep_dropoff_datetime", "dropoff_day", ["VendorID"])
    return spark.read.parquet(copy_path).select(*S.YELLOW_RAW, "source_file", "dropoff_day")


@spark_job
def warehouse_load_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """External table, native table, and a dropoff-day copy clustered by vendor."""
    return _partitioned_copy(spark, data_dir)


@spark_job
def partitioned_copy_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the dropoff-day partitioned, vendor-clustered yellow copy."""
    return _partitioned_copy(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))


@spark_job
def write_month_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yellow trips written with one partition per pickup month, read back."""
    path = f"{new_run_dir(spark, 'write_month_partitioned')}/yellow_by_month"
    yellow = read_table(spark, data_dir, "yellow_tripdata")
    write_partitioned(yellow.withColumn("pickup_month", month_label("tpep_pickup_datetime")),
                      path, ["pickup_month"], cluster_cols=["tpep_pickup_datetime"])
    back = spark.read.option("basePath", path).parquet(path)
    return back.select(*S.YELLOW_RAW, "source_file",
                       F.col("pickup_month").cast("string").alias("pickup_month"))


@spark_job
def partition_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes per pickup-day partition of the yellow table."""
    path = f"{new_run_dir(spark, 'partition_stats')}/yellow_by_day"
    yellow = read_table(spark, data_dir, "yellow_tripdata")
    write_partitioned(yellow.withColumn("pickup_day", F.to_date("tpep_pickup_datetime")),
                      path, ["pickup_day"], rebalance=True)
    return partition_stats(spark.read.parquet(path), "pickup_day")


@spark_job
def recluster_partitions_job(spark: SparkSession, data_dir: str,
                             cutoff: str = "2020-01") -> DataFrame:
    """Append later months to a vendor-clustered dropoff-day table and recluster."""
    run_dir = new_run_dir(spark, "recluster_partitions")
    path = f"{run_dir}/yellow_by_dropoff_day"
    yellow = read_table(spark, data_dir, "yellow_tripdata").withColumn(
        "dropoff_day", F.to_date("tpep_dropoff_datetime"))
    early = month_of_file("source_file") < F.lit(cutoff)
    write_partitioned(yellow.filter(early), path, ["dropoff_day"], cluster_cols=["VendorID"],
                      rebalance=True)
    reclustered(spark, path, yellow.filter(~early), "dropoff_day", ["VendorID"],
                f"{run_dir}/_staging")
    return spark.read.parquet(path).select(*S.YELLOW_RAW, "source_file", "dropoff_day")


@spark_job
def partition_scheme_layouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files per partition of the yellow trips under five partition schemes."""
    return compare_layouts(read_table(spark, data_dir, "yellow_tripdata"), partition_schemes(),
                           new_run_dir(spark, "partition_scheme_layouts"))


CLUSTERED_FILES = 128  # at least
CLUSTERED_FILE_ROWS = 2_000_000
SEVERAL_COLUMNS = ["pickup_date", "PULocationID", "DOLocationID"]


def cluster_by_columns(df: DataFrame, columns: list[str], location: str, files: int) -> DataFrame:
    """Write ``df`` so that a filter on any one of ``columns`` skips many files, and read it back.

    Rows are ordered along a curve through all columns and cut into ``files`` ranges; rows in the
    same place of the curve are told apart by their content, so a frequent value fills several files.
    """
    place = [interleaved(df, columns).alias("place"), F.xxhash64(*df.columns).alias("row")]
    df.select("*", *place).repartitionByRange(files, "place", "row").drop("place", "row") \
        .write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@spark_job
def cluster_by_several_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the yellow trips, clustered by day and both zones, a filter on one of them reads."""
    trips = read_table(spark, data_dir, "yellow_tripdata").withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    rows = trips.count()
    location = f"{new_run_dir(spark, 'cluster_by_several_columns')}/yellow_trips"
    stored = cluster_by_columns(trips, SEVERAL_COLUMNS, location, max(CLUSTERED_FILES, rows // CLUSTERED_FILE_ROWS))
    return file_spans(stored, SEVERAL_COLUMNS)
