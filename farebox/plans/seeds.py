"""The zone and payment lookups, loaded from their CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import read_seed_csv
from farebox.sources.writers import write_table

ZONES = "locationid int, borough string, zone string, service_zone string"
PAYMENTS = "payment_type int, description string"


class SeedRefused(ValueError):
    """A lookup whose codes are missing or repeated."""


def load_lookup(spark: SparkSession, files: str, schema: str, target: str, key: str | None = None) -> DataFrame:
    """Replace the lookup at ``target`` by the CSV ``files``.

    Where a ``key`` is named, a file that gives it as NULL or twice is refused and the earlier
    lookup stays.
    """
    rows = read_seed_csv(spark, files, schema)
    if key:
        bad = rows.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1)).limit(5).collect()
        if bad:
            raise SeedRefused(f"{key} is missing or repeated: {[r[0] for r in bad]}")
    write_table(rows, target)
    return spark.read.schema(rows.schema).parquet(target)


def load_lookups(spark: SparkSession, zone_files: str, payment_files: str, location: str) -> tuple[DataFrame, DataFrame]:
    """Load the payment and the zone lookup; a refused payment lookup leaves both as they were."""
    payments = load_lookup(spark, payment_files, PAYMENTS, f"{location}/payment_types", "payment_type")
    return load_lookup(spark, zone_files, ZONES, f"{location}/taxi_zones"), payments
