"""Loading monthly files: idempotent CSV loads, backfills, audits and raw tables.

The warehouse loads parse landed CSV lines, hash each row and merge insert-
only into a target partitioned by pickup day.  A backfill over many months
is one distributed job that equals loading the files one after another: a
row hash keeps every accepted row of the first file (in load order) holding
it, repeats inside that file included, and none from later files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.functions.time import month_of_file
from farebox.operators.merge import merge_insert, read_target
from farebox.plans.incremental import months_between
from farebox.session import new_run_dir, spark_job
from farebox.sources.csv_text import (
    bad_lines,
    clean_line,
    data_lines,
    feed_of,
    field_count,
    fields_by_header,
    file_headers,
    hashed_rows,
    parse_lines,
    warehouse_columns,
)
from farebox.sources.tables import align_by_name, read_table
from farebox.sources.writers import write_partitioned, write_table

DAY = "pickup_day"


def file_ranks(lines: DataFrame, order: list[str]) -> DataFrame:
    """Load position (1..) of each file of a lines table, by ``order`` then name.

    One row per file: the numbering window sees only the file list, never
    the file contents.
    """
    keys = list(dict.fromkeys([*order, "source_file"]))
    files = lines.select(*keys).distinct()
    w = Window.orderBy(*[F.col(c) for c in keys])
    return files.select(F.col("source_file").alias("filename"),
                        F.row_number().over(w).alias("__file_rank"))


def first_file_rows(rows: DataFrame, ranks: DataFrame) -> DataFrame:
    """Rows of each hash that come from the first file (lowest rank) holding it.

    The first file per hash is a hash aggregate on an integer with a map-side
    step (a hash repeated a million times is reduced in every task), joined
    back on hash and rank.
    """
    ranked = rows.join(ranks, "filename")
    first = ranked.groupBy("unique_row_id").agg(F.min("__file_rank").alias("__file_rank"))
    return ranked.join(first, ["unique_row_id", "__file_rank"], "left_semi").drop("__file_rank")


def load_lines(spark: SparkSession, lines: DataFrame, feed: str, target: str,
               order: list[str]) -> None:
    """Parse, hash and merge a set of landed files into the ``feed`` target.

    Lines failing their types go to ``{target}_rejects``.  Hashes already in
    the target are skipped; among the new ones, the first file by ``order``
    (columns of the lines table, file name breaking ties) wins.  The text is
    parsed once: every later step reads the stored fields.
    """
    stored = new_run_dir(spark, "parsed_lines")
    write_table(parse_lines(lines, feed).withColumn(
        "line", F.when(F.col("__bad_column").isNotNull(), F.col("line"))), stored)
    parsed = spark.read.parquet(stored)
    rejects = bad_lines(parsed)
    known = read_target(spark, f"{target}_rejects", merge_schema=False)
    if known is not None:
        rejects = rejects.join(known, ["source_file", "line_number"], "left_anti")
    write_table(rejects.select(*bad_lines(parsed).columns), f"{target}_rejects", mode="append")
    rows = hashed_rows(parsed, feed).drop("landed_at")
    winners = first_file_rows(rows, file_ranks(lines, order))
    batch = winners.withColumn(DAY, F.to_date(F.col(S.CSV_PICKUP[feed])))
    merge_insert(spark, batch, target, "unique_row_id", [DAY], key_determines_partition=True,
                 rebalance=True)


def read_warehouse(spark: SparkSession, target: str, feed: str) -> DataFrame:
    """A loaded warehouse table's columns, without its day partition column.

    A table that no file has reached yet is empty.
    """
    df = read_target(spark, target, merge_schema=False)
    if df is None:
        text = [T.StructField(c, T.StringType()) for c in ("unique_row_id", "filename")]
        layout = [T.StructField(n, t) for n, t in S.CSV_LAYOUTS[feed]]
        df = spark.createDataFrame([], T.StructType(text + layout))
    return df.select(*warehouse_columns(feed))


def csv_files(lines: DataFrame, feed: str, first: str | None = None,
              last: str | None = None) -> Column:
    """Predicate on ``source_file``: the feed's files whose name month is in range."""
    cond = F.col("source_file").startswith(f"{feed}_tripdata_")
    month = month_of_file("source_file")
    if first:
        cond = cond & (month >= F.lit(first))
    if last:
        cond = cond & (month <= F.lit(last))
    return cond


def audit_load(lines: DataFrame, spark: SparkSession, feed: str, first: str,
               last: str) -> DataFrame:
    """Per expected monthly file (and other files of the range): arrival and data lines."""
    expected = spark.createDataFrame(
        [(f"{feed}_tripdata_{m}.csv", m) for m in months_between(first, last)],
        "source_file string, file_month string")
    present = (lines.filter(csv_files(lines, feed, first, last))
               .groupBy("source_file").agg(
                   F.count_if((F.col("line_number") > 1) & (clean_line() != "")).alias(
                       "data_lines")))
    joined = expected.join(present, "source_file", "full_outer")
    return joined.select(
        "source_file", F.coalesce(F.col("file_month"), month_of_file("source_file")).alias(
            "file_month"),
        F.col("data_lines").isNotNull().alias("present"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Each file's header and row shapes against its feed's declared layout.

    Headers (one line per file) form a small per-file table that is broadcast
    back to the data lines; the line shapes are then counted in one
    aggregation, so no file's lines are ever gathered in one place.
    """
    declared = {feed: [name for name, _ in layout] for feed, layout in S.CSV_LAYOUTS.items()}
    cleaned = lines.withColumn("line", clean_line())
    headers = cleaned.filter(F.col("line_number") == 1).select(
        "source_file", feed_of("source_file").alias("feed"),
        F.transform(F.split(F.col("line"), ",", -1), lambda x: F.trim(x)).alias("header"),
        field_count(F.col("line")).alias("header_n"))
    files = cleaned.select("source_file").distinct()
    shapes = (data_lines(lines).select("source_file", field_count(F.col("line")).alias("n"))
              .join(headers.select("source_file", "header_n"), "source_file",
                    "left")
              .groupBy("source_file").agg(
                  F.count(F.lit(1)).alias("data_lines"),
                  F.count_if(F.col("n") < F.col("header_n")).alias("short_lines"),
                  F.count_if(F.col("n") > F.col("header_n")).alias("long_lines")))
    layout = F.when(F.col("feed") == "yellow",
                    F.array(*[F.lit(c) for c in declared["yellow"]])).when(
        F.col("feed") == "green", F.array(*[F.lit(c) for c in declared["green"]]))
    lower_layout = F.transform(layout, lambda x: F.lower(x))
    lower_header = F.transform(F.col("header"), lambda x: F.lower(x))
    described = headers.select(
        "source_file", "feed", F.col("header_n").cast("int").alias("header_columns"),
        F.coalesce(F.filter("header", lambda h: ~F.array_contains(lower_layout, F.lower(h))),
                   F.array().cast("array<string>")).alias("extra_columns"),
        F.coalesce(F.filter(layout, lambda d: ~F.array_contains(lower_header, F.lower(d))),
                   F.array().cast("array<string>")).alias("missing_columns"))
    return (files.join(described, "source_file", "left").join(shapes, "source_file", "left")
            .select("source_file", F.coalesce("feed", feed_of("source_file")).alias("feed"),
                    "header_columns", "extra_columns", "missing_columns",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("data_lines", "short_lines", "long_lines")]))


# Jobs over a data folder --------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tripdata_csv")


@spark_job
def load_month_csv_job(spark: SparkSession, data_dir: str,
                       file: str = "yellow_tripdata_2020-01.csv") -> DataFrame:
    """Load one monthly yellow CSV file into an absent day-partitioned target."""
    target = f"{new_run_dir(spark, 'load_month_csv')}/yellow_tripdata"
    lines = _lines(spark, data_dir).filter(F.col("source_file") == file)
    load_lines(spark, lines, "yellow", target, ["source_file"])
    return read_warehouse(spark, target, "yellow")


@spark_job
def backfill_months_csv_job(spark: SparkSession, data_dir: str, first: str = "2020-01",
                            last: str = "2021-07") -> DataFrame:
    """Load the yellow CSV files of a month range in one run, in file-name order."""
    target = f"{new_run_dir(spark, 'backfill_months_csv')}/yellow_tripdata"
    lines = _lines(spark, data_dir)
    lines = lines.filter(csv_files(lines, "yellow", first, last))
    load_lines(spark, lines, "yellow", target, ["source_file"])
    return read_warehouse(spark, target, "yellow")


@spark_job
def audit_load_job(spark: SparkSession, data_dir: str, feed: str = "green",
                   first: str = "2020-01", last: str = "2021-07") -> DataFrame:
    """Arrival and data lines of each expected green CSV file of 2020-01..2021-07."""
    return audit_load(_lines(spark, data_dir), spark, feed, first, last)


@spark_job
def csv_bad_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of all CSV files that a typed load refuses, with the failing column."""
    lines = _lines(spark, data_dir)
    parts = [bad_lines(parse_lines(lines.filter(feed_of("source_file") == feed), feed))
             for feed in S.CSV_LAYOUTS]
    return parts[0].unionByName(parts[1])


@spark_job
def csv_schema_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and row shapes of every CSV file against its feed's layout."""
    return schema_drift(_lines(spark, data_dir))



# Converting CSV text to typed Parquet ---------------------------------------

_INFERENCE_ORDER = ["bigint", "double", "timestamp_ntz"]


def infer_types(texts: DataFrame, columns: list[str]) -> dict[str, str]:
    """A type per text column: the first of bigint, double, timestamp that every
    non-empty value casts to, else string (all-empty columns are string).

    One aggregation pass; only one row of counts reaches the driver.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`")
        aggs.append(F.count_if(v.isNotNull()).alias(f"n{i}"))
        for j, t in enumerate(_INFERENCE_ORDER):
            aggs.append(F.count_if(v.isNotNull() & v.try_cast(t).isNull()).alias(f"f{i}_{j}"))
    counts = texts.agg(*aggs).first()
    types = {}
    for i, c in enumerate(columns):
        chosen = "string"
        if counts[f"n{i}"]:
            for j, t in enumerate(_INFERENCE_ORDER):
                if counts[f"f{i}_{j}"] == 0:
                    chosen = t
                    break
        types[c] = chosen
    return types


def convert_csv(spark: SparkSession, lines: DataFrame, feed: str, target: str) -> DataFrame:
    """Convert a feed's landed CSV files to Parquet partitioned by ``source_month``.

    Files already converted are skipped; a month's late second file is not.
    Every file is read by its own header, whatever the order of its columns; types come
    from the text of all pending rows, so every value fits.  Each run writes a
    load of its own with its own types; ``read_converted`` widens them.
    Returns one row per month: rows and whether this run converted any.
    """
    feed_lines = lines.filter(feed_of("source_file") == feed).withColumn(
        "source_month", month_of_file("source_file"))
    loads = _converted_loads(spark, target)
    pending = feed_lines
    if loads:
        done = align_by_name([load.select("source_file") for load in loads]).distinct()
        pending = feed_lines.join(done, "source_file", "left_anti")
    headers = f"{new_run_dir(spark, 'headers')}/{feed}"
    write_table(file_headers(pending), headers)
    headers = spark.read.parquet(headers)
    if headers.limit(1).count():
        split, text = fields_by_header(pending, headers, [])
        names = list(text)
        texts = split.select("source_month", "source_file", *[t.alias(n) for n, t in text.items()])
        types = infer_types(texts, names)
        typed = texts.select("source_month", "source_file", F.lit(len(loads)).alias("load"),
                             *[F.col(f"`{n}`").try_cast(types[n]).alias(n) for n in names])
        write_partitioned(typed, f"{target}/load={len(loads)}", ["source_month"])
    return read_converted(spark, target).groupBy(
        F.col("source_month").cast("string").alias("source_month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("load").alias("last")).select(
        F.lit(feed).alias("feed"), "source_month", "n_rows",
        (F.col("last") == len(loads)).alias("converted_now"))


def _converted_loads(spark: SparkSession, target: str) -> list[DataFrame]:
    """What each earlier conversion run wrote, in order."""
    loads: list[DataFrame] = []
    while (load := read_target(spark, f"{target}/load={len(loads)}")) is not None:
        loads.append(load)
    return loads


def read_converted(spark: SparkSession, target: str) -> DataFrame:
    """All converted rows; a column whose type differs between loads is widened."""
    return align_by_name(_converted_loads(spark, target))


@spark_job
def convert_csv_to_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed Parquet copies of the green and yellow CSV files, by source month."""
    run_dir = new_run_dir(spark, "convert_csv_to_parquet")
    lines = _lines(spark, data_dir)
    parts = [convert_csv(spark, lines, feed, f"{run_dir}/{feed}_tripdata")
             for feed in ("green", "yellow")]
    return parts[0].unionByName(parts[1])
