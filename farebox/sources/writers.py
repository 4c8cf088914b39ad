"""Writers: tables, partitioned and clustered copies, relational sinks, views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JDBC_BATCH_ROWS = 100_000  # rows per insert batch of relational loads


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      mode: str = "overwrite", cluster_cols: list[str] | None = None,
                      rebalance: bool = False) -> None:
    """Write Parquet partitioned by ``partition_cols``, rows ordered within files.

    No shuffle is added: each task sorts its own rows by partition value, then
    by ``cluster_cols``, so it writes one file per partition it holds and the
    files carry tight min/max statistics on the cluster columns.  A hot
    partition value is therefore spread over all tasks instead of landing in
    one.  In ``overwrite`` mode with dynamic partition overwrite enabled only
    the partitions present in ``df`` are replaced.

    ``rebalance`` is for fine-grained partitions (days): rows are first
    shuffled by partition value with a rebalance hint, which adaptive
    execution splits into advisory-sized tasks (a hot day spreads over
    several) and coalesces (small days share one), so the file count follows
    the data size instead of tasks times partitions.
    """
    order = list(partition_cols) + list(cluster_cols or [])
    if rebalance and partition_cols:
        df = df.hint("rebalance", *partition_cols)
    out = df.sortWithinPartitions(*order) if order else df
    writer = out.write.mode(mode)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def write_clustered(df: DataFrame, path: str, day_source: str, day_col: str,
                    cluster_cols: list[str], mode: str = "overwrite") -> DataFrame:
    """Partition by the calendar day of ``day_source`` and cluster by ``cluster_cols``.

    Returns the frame that was written (with the day column).
    """
    with_day = df.withColumn(day_col, F.to_date(F.col(day_source)))
    write_partitioned(with_day, path, [day_col], mode=mode, cluster_cols=cluster_cols,
                      rebalance=True)
    return with_day


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an unpartitioned Parquet table."""
    df.write.mode(mode).parquet(path)


def create_schema(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a catalog namespace if it is absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}{where}")


def replace_table(df: DataFrame, name: str, location: str) -> None:
    """Create or replace a catalog table from a query, its files at ``location``."""
    df.write.mode("overwrite").option("path", location).format("parquet").saveAsTable(name)


def create_table_if_absent(spark: SparkSession, name: str, df_schema: DataFrame,
                           location: str, partition_cols: list[str] | None = None) -> None:
    """Make an empty typed table unless one already exists; an existing one is kept."""
    if spark.catalog.tableExists(name):
        return
    writer = df_schema.limit(0).write.mode("ignore").option("path", location).format("parquet")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.saveAsTable(name)


def write_relational(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                     batch_rows: int = JDBC_BATCH_ROWS,
                     properties: dict[str, str] | None = None) -> None:
    """Replace or append to a relational table over JDBC, inserting in batches.

    Each task opens its own connection and sends ``batch_rows`` rows per
    round trip; column types follow the frame's types.
    """
    (df.write.mode(mode).format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_rows))
     .options(**(properties or {}))
     .save())


def materialize(df: DataFrame, name: str, kind: str = "view",
                location: str | None = None) -> DataFrame:
    """Publish a result as a temporary view or as a written catalog table."""
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        if not location:
            raise ValueError("a table needs a location")
        replace_table(df, name, location)
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return df.sparkSession.table(name)
