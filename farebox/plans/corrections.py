"""Keeping the trip fact complete as monthly files arrive, late trips and corrections included.

The fact is stored as a table of changes that runs only add to.  A run stores, under its month
(``batch``), three kinds of rows:

* ``trip``: the present fact rows of every trip that an arriving row belongs to;
* ``replaced``: the trips among them that earlier runs had stored, whose older rows no longer count;
* ``maxima``: the greatest measures of each arriving trip whose fact rows may not show them.

A trip's rows stay in the fact only while they hold all its maxima, also those of rows that are
not in the fact themselves.  So its stored rows, its stored maxima and the arriving rows settle a
trip; raw rows of earlier months are never read again, and other trips are not touched.

Few trips arrive late, early or again.  Those few are sent to the stored trips, which stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.functions.time import month_of_file
from farebox.operators.dedupe import group_spread, keep_group_maxima
from farebox.plans.incremental import months_between
from farebox.plans.marts import FACT_PARTITION, fact_trips, with_partition, zones_dim_from
from farebox.plans.trips import key_and_describe, unioned_from
from farebox.session import new_run_dir, spark_job
from farebox.sources.tables import read_table, try_read_parquet
from farebox.sources.writers import write_partitioned, write_table

# The payment code before a missing one became 0: rows that differ only there are two fact rows.
STAGED_PAYMENT = "staged_payment_type"
NO_CODE = -2**31  # stands for a missing payment code while the fact columns are made
FEW_TRIPS = 2_000_000  # at most so many keys are copied into every executor's memory
CHANGES = T.StructType([T.StructField(f.name, f.dataType) for f in S.FACT_CONTRACT.fields] + [
    T.StructField(STAGED_PAYMENT, T.IntegerType()), T.StructField(FACT_PARTITION, T.DateType()),
    T.StructField("kind", T.StringType()), T.StructField("batch", T.StringType())])


def read_changes(spark: SparkSession, path: str, before: str | None = None) -> DataFrame:
    """The stored changes, or only those of batches before ``before``; none if nothing is stored."""
    if try_read_parquet(spark, path, merge_schema=False) is None:
        return spark.createDataFrame([], CHANGES)
    changes = spark.read.schema(CHANGES).parquet(path)
    return changes if before is None else changes.filter(F.col("batch") < before)


def sent_if_few(keys: DataFrame, count: int) -> DataFrame:
    """``keys`` to be joined: sent to every task, so that the other side is not shuffled, unless too many."""
    return F.broadcast(keys) if count <= FEW_TRIPS else keys


def current_trips(changes: DataFrame) -> DataFrame:
    """The fact rows that no later batch has replaced; few trips are ever replaced."""
    trips = changes.filter("kind = 'trip'")
    replaced = changes.filter("kind = 'replaced'").select(
        *[F.col(c).alias(f"old_{c}") for c in S.TRIP_KEY], F.col("batch").alias("replaced_in"))
    same = [F.col(c) == F.col(f"old_{c}") for c in S.TRIP_KEY]
    return trips.join(sent_if_few(replaced, replaced.count()), [*same, F.col("batch") < F.col("replaced_in")],
                      "left_anti")


def changes_of(arriving: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored changes of the trips in ``arriving``.

    A pickup month has either few arriving trips (late ones) or few stored trips (early ones).  The
    few of each month pick out the trips that are on both sides.
    """
    new, old = (dict(df.groupBy(FACT_PARTITION).count().collect()) for df in (arriving, changes))
    late = [m for m in new if new[m] < old.get(m, 0)]
    early = [m for m in new if m in old and m not in late]
    count = sum(min(new[m], old[m]) for m in late + early)
    month = F.col(FACT_PARTITION)
    stored_early = changes.filter(month.isin(early)).select(*S.TRIP_KEY)
    both = arriving.filter(month.isin(late)).select(*S.TRIP_KEY).unionByName(
        arriving.filter(month.isin(early)).select(*S.TRIP_KEY)
        .join(sent_if_few(stored_early, count), S.TRIP_KEY, "left_semi"))
    return changes.filter(month.isin(late + early)).join(
        sent_if_few(both.distinct(), count), S.TRIP_KEY, "left_semi")


def add_batch(arriving: DataFrame, payments: DataFrame, zones_dim: DataFrame, path: str, batch: str,
              staging_root: str) -> None:
    """Bring the fact at ``path`` up to date with one month's staged and unioned trips, repeats allowed.

    Batches are named so that their names sort in the order in which they are added.  A repeated
    batch sees what it saw the first time and replaces its own rows with equal ones.
    """
    spark = arriving.sparkSession
    staged = f"{staging_root}/{batch}"
    write_table(with_partition(arriving.dropna(subset=S.TRIP_KEY)), f"{staged}/arrived")
    arriving = spark.read.parquet(f"{staged}/arrived")
    write_table(changes_of(arriving, read_changes(spark, path, before=batch)), f"{staged}/stored")
    earlier = spark.read.schema(CHANGES).parquet(f"{staged}/stored")
    stored = current_trips(earlier)

    rows = arriving.select(*S.UNION_COLUMNS).unionByName(
        stored.withColumn("payment_type", F.col(STAGED_PAYMENT)).select(*S.UNION_COLUMNS))
    measured = S.TRIP_KEY + S.TRIP_MEASURES
    known = rows.select(*measured).unionByName(earlier.filter("kind = 'maxima'").select(*measured))
    kept = keep_group_maxima(rows, S.TRIP_KEY, S.TRIP_MEASURES, known).distinct()
    maxima = group_spread(known, S.TRIP_KEY, S.TRIP_MEASURES).filter("uneven or not whole").select(
        *[F.col(f"of_{c}").alias(c) for c in S.TRIP_KEY], *[F.col(f"max_{c}").alias(c) for c in S.TRIP_MEASURES])
    coded = kept.withColumn("payment_type", F.coalesce("payment_type", F.lit(NO_CODE)))
    code = F.nullif(F.col("payment_type"), F.lit(NO_CODE))
    fact = (fact_trips(key_and_describe(coded, payments), zones_dim).withColumn(STAGED_PAYMENT, code)
            .withColumn("payment_type", F.coalesce(code, F.lit(0))))
    changes = (with_partition(fact).withColumn("kind", F.lit("trip"))
               .unionByName(with_partition(stored.select(*S.TRIP_KEY).distinct())
                            .withColumn("kind", F.lit("replaced")), allowMissingColumns=True)
               .unionByName(with_partition(maxima).withColumn("kind", F.lit("maxima")),
                            allowMissingColumns=True))
    write_partitioned(changes.withColumn("batch", F.lit(batch)).select(CHANGES.names), path,
                      ["batch", "kind"], cluster_cols=[FACT_PARTITION, "pickup_datetime"])


def add_month(spark: SparkSession, data_dir: str, path: str, month: str, staging_root: str) -> None:
    """Add the trips in the raw files of one month (``yyyy-MM``) to the fact at ``path``."""
    arrived = month_of_file("source_file") == month
    add_batch(unioned_from(spark, data_dir, arrived, arrived, distinct=False), read_table(spark, data_dir, "payment_types"),
              zones_dim_from(spark, data_dir), path, month, staging_root)


def read_complete_fact(spark: SparkSession, path: str) -> DataFrame:
    """The trip fact as of the last batch."""
    return current_trips(read_changes(spark, path)).select(*S.FACT_COLUMNS)


@spark_job
def refresh_fact_late_trips_job(spark: SparkSession, data_dir: str, first: str = "2019-01",
                                last: str = "2020-12") -> DataFrame:
    """The complete trip fact after one run for each month's files."""
    run_dir = new_run_dir(spark, "refresh_fact_late_trips")
    for month in months_between(first, last):
        add_month(spark, data_dir, f"{run_dir}/fact_changes", month, f"{run_dir}/arrived")
    return read_complete_fact(spark, f"{run_dir}/fact_changes")
