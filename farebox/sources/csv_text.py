"""CSV text as rows: parsing landed lines into typed, hashed trip rows.

A landed CSV file arrives as rows ``(source_file, line_number, line,
landed_at)``, one per text line, line 1 being the header.  Parsing is
positional and stays JVM-side: ``from_csv`` splits each line on commas outside
double quotes (quotes removed, empty fields NULL, surplus fields ignored,
missing trailing fields NULL), then each field is cast to its declared type.
A line with a non-empty field that fails its type is set aside, never loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.functions.casts import to_bigint_lenient
from farebox.functions.keys import row_hash

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])


def feed_of(file_name: Column | str) -> Column:
    """The feed of a monthly file name: the text before ``_tripdata``."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(col, r"^(.*?)_tripdata", 1)


def clean_line(line: Column | str = "line") -> Column:
    """The line without a trailing carriage return."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, "\r$", "")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once a trailing CR is removed."""
    return (lines.withColumn("line", clean_line())
            .filter((F.col("line_number") > 1) & (F.col("line") != "")))


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not splitting."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return to_bigint_lenient(text)
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def parse_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Typed fields of each data line, plus ``__bad_column`` naming its first failing field.

    Keeps ``source_file``, ``line_number``, ``line`` (CR removed) and
    ``landed_at`` beside the typed layout columns.
    """
    layout = S.CSV_LAYOUTS[feed]
    text_schema = ", ".join(f"`{name}` string" for name, _ in layout)
    parsed = data_lines(lines).withColumn(
        "__f", F.from_csv(F.col("line"), text_schema, {"mode": "PERMISSIVE"}))
    typed = [_typed(F.col(f"__f.`{name}`"), dtype).alias(name) for name, dtype in layout]
    failing = [F.when(F.col(f"__f.`{name}`").isNotNull() & _typed(F.col(f"__f.`{name}`"), dtype)
                      .isNull(), F.lit(name)) for name, dtype in layout
               if not isinstance(dtype, T.StringType)]
    return parsed.select("source_file", "line_number", "line", "landed_at", *typed,
                         F.coalesce(*failing).alias("__bad_column"))


def hashed_rows(parsed: DataFrame, feed: str) -> DataFrame:
    """Accepted lines as warehouse rows: ``unique_row_id``, ``filename``, typed columns.

    The id is the 16-byte MD5 of vendor, pickup, dropoff and both location
    ids as text, concatenated without separator, NULL as empty.
    """
    layout = S.CSV_LAYOUTS[feed]
    types = dict(layout)
    rid = row_hash([(c, types[c]) for c in S.CSV_HASH_COLUMNS[feed]])
    return (parsed.filter(F.col("__bad_column").isNull())
            .select(rid.alias("unique_row_id"), F.col("source_file").alias("filename"),
                    *[name for name, _ in layout], "landed_at"))


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Lines set aside: source_file, line_number, line, bad_column."""
    return (parsed.filter(F.col("__bad_column").isNotNull())
            .select("source_file", "line_number", "line",
                    F.col("__bad_column").alias("bad_column")))


def warehouse_columns(feed: str) -> list[str]:
    """Output columns of a warehouse load of ``feed``."""
    return ["unique_row_id", "filename"] + [name for name, _ in S.CSV_LAYOUTS[feed]]


def file_headers(lines: DataFrame) -> DataFrame:
    """``source_file, header``: the column names of each file, blanks and quotes removed."""
    return (lines.filter(F.col("line_number") == 1).groupBy("source_file")
            .agg(F.max(clean_line()).alias("line"))
            .select("source_file", F.transform(
                F.split(F.regexp_replace("line", '"', ""), ",", -1), lambda name: F.trim(name)).alias("header")))


def fields_by_header(lines: DataFrame, headers: DataFrame,
                     declared: list[str]) -> tuple[DataFrame, dict[str, Column]]:
    """The data lines split by their own file's header, and each column's text in them.

    The columns are the ``declared`` ones and all others that any header names.  Names compare
    without case; of a name that a header repeats, the first position counts.  The headers are a
    row per file: Spark sends them to every task while they are small, and only their distinct
    names and greatest width reach the driver.
    """
    known = {name.lower() for name in declared}
    names = headers.select(F.explode("header").alias("name")).filter("name <> ''")
    others = [r.name for r in names.groupBy(F.lower("name").alias("key"))
              .agg(F.min("name").alias("name")).orderBy("key").collect() if r.key not in known]
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    lower = F.transform("header", F.lower)
    places = headers.select("source_file", *[
        F.array_position(lower, name.lower()).cast("int").alias(f"__at{i}")
        for i, name in enumerate(declared + others)])
    texts = ", ".join(f"f{i} string" for i in range(width))
    split = (data_lines(lines).join(places, "source_file", "left")
             .withColumn("__f", F.from_csv("line", texts, {"mode": "PERMISSIVE"}))
             .withColumn("__f", F.array(*[F.col(f"__f.f{i}") for i in range(width)])))
    return split, {name: F.nullif(F.get("__f", F.col(f"__at{i}") - 1), F.lit(""))
                   for i, name in enumerate(declared + others)}
