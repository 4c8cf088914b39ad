"""Readers: Parquet tables and files, drift-tolerant scans, seeds, external tables."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.casts import to_bigint_lenient
from farebox.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one Parquet file, a folder or a wildcard set as one DataFrame."""
    return spark.read.parquet(*paths)


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type two drifting columns are aligned to.

    Numbers widen (bigint with double gives double); any clash involving text
    becomes text, since Spark's own choice (double) would silently drop
    non-numeric values.
    """
    if a == b:
        return a
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
               T.DoubleType, T.DecimalType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        if isinstance(a, (T.FloatType, T.DoubleType, T.DecimalType)) or isinstance(
                b, (T.FloatType, T.DoubleType, T.DecimalType)):
            return T.DoubleType()
        return T.LongType()
    if {type(a), type(b)} <= {T.TimestampType, T.TimestampNTZType, T.DateType}:
        return T.TimestampNTZType()
    return T.StringType()


def align_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; absent columns are NULL, clashing types widen."""
    merged: dict[str, T.DataType] = {}
    for frame in frames:
        for field in frame.schema.fields:
            key = field.name.lower()
            merged[key] = _wider(merged[key], field.dataType) if key in merged else field.dataType
    names: dict[str, str] = {}
    for frame in frames:
        for field in frame.schema.fields:
            names.setdefault(field.name.lower(), field.name)
    aligned = []
    for frame in frames:
        present = {f.name.lower(): f.name for f in frame.schema.fields}
        aligned.append(frame.select(*[
            (F.col(present[k]).cast(merged[k]) if k in present
             else F.lit(None).cast(merged[k])).alias(names[k])
            for k in merged
        ]))
    return reduce(lambda a, b: a.unionByName(b), aligned)


def _merged_schema(spark: SparkSession, paths: list[str]) -> T.StructType | None:
    """The common schema of Parquet files, or None when types clash; tasks read the footers."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths).schema
    except Exception as exc:  # a clash surfaces as an analysis error or as a task failure
        if "merge" not in str(exc).lower() and "incompatible" not in str(exc).lower():
            raise
        return None


def _files_by_schema(spark: SparkSession, files: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """Files that Spark can read together, with their common schema.

    Clashing files are halved until each part agrees, so a type that changes once in a long
    series of files costs a few merges, and only merged schemas reach the driver.
    """
    schema = _merged_schema(spark, files)
    if schema is not None:
        return [(schema, files)]
    middle = len(files) // 2
    parts: list[tuple[T.StructType, list[str]]] = []
    for found, members in _files_by_schema(spark, files[:middle]) + _files_by_schema(spark, files[middle:]):
        alike = next((m for s, m in parts if s == found), None)
        if alike is None:
            parts.append((found, list(members)))
        else:
            alike.extend(members)
    return parts


def scan_parquet_by_name(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read monthly files whose schemas drift, aligning columns by name.

    A path may be a wildcard.  Files whose schemas agree are read together in one scan (Spark merges
    compatible schemas itself); only when the merge fails on a type clash are
    the files split into scans that agree, which ``align_by_name`` stacks.
    Column names compare case-insensitively, as the staging casts do.
    """
    schema = _merged_schema(spark, paths)
    if schema is not None:
        return spark.read.schema(schema).parquet(*paths)
    files = sorted(map(unquote, spark.read.parquet(*paths).inputFiles()))
    return align_by_name([spark.read.schema(s).parquet(*members) for s, members in _files_by_schema(spark, files)])


def with_file_name(df: DataFrame, column: str = "filename") -> DataFrame:
    """Tag each row with the name of the file it came from, less any ``.gz``."""
    return df.withColumn(column, F.regexp_replace(F.col("_metadata.file_name"), r"\.gz$", ""))


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a lookup from CSV files with a header and a declared schema.

    Quoted text stays as written: ``NA``, empty text, blanks at either end, doubled quotes,
    backslashes and line breaks.  Only an empty field without quotes is missing, and a value
    that does not fit its type stops the load.  The reader needs a text that stands for missing
    ones, so a field of a single NUL character would be missing too.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("emptyValue", "").option("nullValue", "\0").option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").csv(path))


def external_parquet(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register files where they lie as a queryable catalog table and return it."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def try_read_parquet(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame | None:
    """Read a written table, or None when nothing has been written there yet."""
    try:
        return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def scan_csv_inferred(spark: SparkSession, *paths: str) -> DataFrame:
    """Read plain or gzip CSV files with a header, inferring column types.

    Inference costs an extra pass over the data; prefer a declared schema
    (``scan_csv_declared``) for recurring loads.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("nullValue", None).csv(list(paths)))


def scan_csv_declared(spark: SparkSession, path: str,
                      layout: list[tuple[str, T.DataType]]) -> DataFrame:
    """Read CSV files positionally with a declared layout, tagged with the file name.

    Every field is read as text (surplus fields ignored, missing trailing
    fields NULL), then cast; ``1.0`` suits a whole-number column; ``__bad_column`` names the first
    non-empty field failing its type, so such rows can be set aside.
    """
    text = T.StructType([T.StructField(name, T.StringType()) for name, _ in layout])
    raw = (spark.read.schema(text).option("header", True).option("mode", "PERMISSIVE")
           .csv(path))
    values = {n: to_bigint_lenient(F.col(f"`{n}`")) if isinstance(t, T.LongType)
              else F.col(f"`{n}`").try_cast(t) for n, t in layout}
    typed = [value.alias(n) for n, value in values.items()]
    failing = [F.when(F.col(f"`{n}`").isNotNull() & value.isNull(), F.lit(n))
               for n, value in values.items()]
    return raw.select(*typed, F.coalesce(*failing).alias("__bad_column"),
                      F.regexp_replace(F.col("_metadata.file_name"), r"\.gz$", "").alias(
                          "filename"))


def load_overwrite(spark: SparkSession, paths: list[str], target: str) -> DataFrame:
    """Replace a table's rows with the rows of the given Parquet files."""
    scan_parquet_by_name(spark, paths).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
