"""Reading the document tables, and tables written between the steps of one operator."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import configure, new_run_dir, table_path

# Bounds of an Arrow batch: texts run to hundreds of kilobytes, so batches stay small.
TEXT_ROWS_PER_BATCH = 200
TEXT_BYTES_PER_BATCH = 4 << 20
# Rows that the Parquet reader holds at a time; at its default of 4096 they take the most memory.
TEXT_ROWS_READ = 256


def text_job(fn):
    """Mark a job over a data folder: it applies the session settings text operators need."""
    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        prepare_session(spark)
        return fn(spark, data_dir, *args, **kwargs)
    return run


def prepare_session(spark: SparkSession) -> None:
    """Session settings for operators that hand texts to Python in Arrow batches."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BYTES_PER_BATCH))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(TEXT_ROWS_READ))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator reads, as ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def written(df: DataFrame, step: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then read the stored rows instead of computing them again, also
    after an executor is lost.  ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, step)
    df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
