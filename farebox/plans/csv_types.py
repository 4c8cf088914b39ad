"""Column types of CSV files, inferred from all their text, and how they drift over the months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import new_run_dir, spark_job
from farebox.sources.csv_text import clean_line, data_lines, feed_of, field_count
from farebox.sources.tables import read_table
from farebox.sources.writers import write_table

# One bit per kind of value; a column's type follows from the kinds it holds.
BIGINT, DOUBLE, TIMESTAMP, STRING = 1, 2, 4, 8


def value_kind(text: Column) -> Column:
    """The narrowest kind that a field's text suits; NULL for an empty field."""
    text = F.nullif(text, F.lit(""))
    whole = text.rlike(r"^-?[0-9]+\z")
    clock = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return (F.when(whole & text.try_cast("bigint").isNotNull(), BIGINT)
            .when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), DOUBLE)
            .when(clock & text.try_cast("timestamp_ntz").isNotNull(), TIMESTAMP)
            .when(text.isNotNull(), STRING))


def inferred_types(lines: DataFrame) -> DataFrame:
    """``source_file, position, column_name, inferred_type`` for every header field.

    A column is bigint, double or timestamp only if all its values are; one without
    values is string.  Each task reduces its lines to one row per file before the shuffle.
    """
    headers = lines.filter(F.col("line_number") == 1).select(
        "source_file", clean_line().alias("line")).withColumn("width", field_count(F.col("line")))
    width = headers.agg(F.max("width")).first()[0] or 1
    names = [f"c{i}" for i in range(width)]

    def fields(line: str) -> Column:
        return F.from_csv(F.col(line), ", ".join(f"{n} string" for n in names), {"mode": "PERMISSIVE"})

    named = headers.withColumn("f", fields("line")).select(
        "source_file", "width", F.posexplode(F.array(*[f"f.{n}" for n in names])).alias("at", "name")) \
        .filter(F.col("at") < F.col("width"))
    kinds = data_lines(lines).select("source_file", fields("line").alias("f")).groupBy("source_file").agg(
        *[F.bit_or(value_kind(F.col(f"f.{n}"))).alias(n) for n in names]) \
        .select("source_file", F.posexplode(F.array(*names)).alias("at", "kinds"))
    return named.join(kinds, ["source_file", "at"], "left").select(
        "source_file", (F.col("at") + 1).alias("position"),
        F.coalesce("name", F.lit("")).alias("column_name"),
        F.when(F.col("kinds") == BIGINT, "bigint")
        .when(F.col("kinds").isin(DOUBLE, BIGINT | DOUBLE), "double")
        .when(F.col("kinds") == TIMESTAMP, "timestamp").otherwise("string").alias("inferred_type"))


def with_previous_types(types: DataFrame) -> DataFrame:
    """Add the type the column of the same name had in the feed's preceding file."""
    by_name = Window.partitionBy(feed_of("source_file")).orderBy("source_file")
    files = types.select("source_file").distinct().withColumn("previous", F.lag("source_file").over(by_name))
    before = types.groupBy(F.col("source_file").alias("previous"), F.lower("column_name").alias("name")).agg(
        F.min_by("inferred_type", "position").alias("previous_type"))
    return types.join(files, "source_file").withColumn("name", F.lower("column_name")) \
        .join(before, ["previous", "name"], "left").select(*types.columns, "previous_type")


@spark_job
def csv_inferred_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred column types of every landed CSV file beside those of the month before."""
    path = f"{new_run_dir(spark, 'csv_inferred_types')}/types"
    write_table(inferred_types(read_table(spark, data_dir, "tripdata_csv")), path)
    return with_previous_types(spark.read.parquet(path))
