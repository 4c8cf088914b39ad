"""Partitioning schemes: derived partition columns for time and integer ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCHEMES = ("hour", "day", "month", "year", "ingestion_day", "integer_range")


def partition_value(scheme: str, column: str | None = None, start: int = 0,
                    end: int | None = None, interval: int = 1) -> Column:
    """The partition value of each row under ``scheme``.

    Time schemes truncate ``column`` (hour, day, month, year); ``ingestion_day``
    uses the load time; ``integer_range`` buckets ``column`` into
    ``[start, end)`` steps of ``interval``, values outside going to NULL.
    """
    if scheme == "hour":
        return F.date_format(F.col(column), "yyyy-MM-dd-HH")
    if scheme == "day":
        return F.to_date(F.col(column))
    if scheme == "month":
        return F.date_format(F.col(column), "yyyy-MM")
    if scheme == "year":
        return F.year(F.col(column))
    if scheme == "ingestion_day":
        return F.current_date()
    if scheme == "integer_range":
        value = F.col(column).cast("bigint")
        bucket = start + F.floor((value - start) / interval).cast("bigint") * interval
        inside = value >= start
        if end is not None:
            inside = inside & (value < end)
        return F.when(inside, bucket)
    raise ValueError(f"unknown scheme {scheme!r}; use one of {SCHEMES}")


def partition_by(df: DataFrame, scheme: str, column: str | None = None,
                 name: str = "partition_value", **options) -> DataFrame:
    """``df`` with its partition column under ``scheme``, ready for ``partitionBy``."""
    return df.withColumn(name, partition_value(scheme, column, **options))


def interleaved(df: DataFrame, columns: list[str], bits: int = 4) -> Column:
    """A number that puts rows close in all date or number ``columns`` near each other (a Z-order curve).

    Every column is cut at its quantiles into 2**``bits`` classes of about equally many rows, so
    outliers and frequent values do not crowd the rest, and the classes' bits are interleaved.
    NULLs join the first class.  Only the cut points reach the driver.
    """
    types = dict(df.dtypes)
    value = {c: (F.unix_date(c) if types[c] == "date" else F.col(c)).cast("double") for c in columns}
    steps = [i / 2**bits for i in range(1, 2**bits)]
    cuts = df.agg(*[F.percentile_approx(value[c], steps).alias(c) for c in columns]).first()
    order = F.lit(0)
    for at, column in enumerate(columns):
        above = [F.when(value[column] > cut, 1).otherwise(0) for cut in cuts[column] or []]
        level = reduce(lambda a, b: a + b, above, F.lit(0))
        for bit in range(bits):
            order += F.shiftleft(F.shiftright(level, bit).bitwiseAND(1), bit * len(columns) + at)
    return order


def file_spans(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, n_rows, n_files, read_share`` of a table read from its files.

    ``read_share`` is the share of files whose smallest and largest value of the column enclose a
    value, averaged over the column's distinct values: what a filter on one value must read.  A
    file encloses as many distinct values as lie between the places of its ends among all.
    """
    files = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), *[f(c).alias(f"{end}_{c}") for c in columns for end, f in (("low", F.min), ("high", F.max))])
    parts = []
    for c in columns:
        values = df.select(F.col(c).alias("value")).filter("value is not null").distinct()
        placed = values.select("value", F.row_number().over(Window.orderBy("value")).alias("place"),
                               F.count("*").over(Window.partitionBy()).alias("n_values"))
        low, high = (placed.select(F.col("value").alias(f"{end}_{c}"), F.col("place").alias(end), *more)
                     for end, more in (("low", ["n_values"]), ("high", [])))
        spans = files.join(low, f"low_{c}", "left").join(high, f"high_{c}", "left")
        enclosed = F.sum(F.col("high") - F.col("low") + 1)
        share = F.try_divide(enclosed, F.max("n_values") * F.count("*"))
        parts.append(spans.agg(F.sum("rows").alias("n_rows"), F.count("*").alias("n_files"),
                               F.coalesce(share, F.lit(0.0)).alias("read_share"))
                     .select(F.lit(c).alias("column_name"), "n_rows", "n_files", "read_share"))
    return reduce(DataFrame.unionByName, parts)
