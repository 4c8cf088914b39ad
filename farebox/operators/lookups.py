"""Dimension lookups: one-role and two-role joins, defaults, anti joins.

The joins carry no hints: Spark broadcasts a dimension while its current size
is below the session's broadcast threshold, and shuffles it beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: dict[str, str], how: str = "left") -> DataFrame:
    """Add ``columns`` (dim name -> output name) of the dim row matching the key.

    ``how='inner'`` drops unmatched fact rows (one-role inner lookup); ``'left'``
    keeps them with NULLs.  The dim must be unique on its key.
    """
    slim = dim.select(F.col(dim_key).alias("__lk_key"),
                      *[F.col(src).alias(out) for src, out in columns.items()])
    joined = fact.join(slim, F.col(fact_key) == F.col("__lk_key"), how)
    return joined.drop("__lk_key")


def lookup_roles(fact: DataFrame, dim: DataFrame, dim_key: str,
                 roles: dict[str, str], columns: list[str], how: str = "left") -> DataFrame:
    """Join one dimension once per role, e.g. pickup and dropoff zone.

    ``roles`` maps a fact key column to the prefix of the added columns.
    """
    out = fact
    for fact_key, prefix in roles.items():
        out = lookup(out, dim, fact_key, dim_key,
                     {c: f"{prefix}{c}" for c in columns}, how=how)
    return out


def lookup_default(fact: DataFrame, dim: DataFrame, fact_key: Column | str, dim_key: str,
                   value: str, out: str, default: str) -> DataFrame:
    """Add ``dim.value`` as ``out`` for the matching key; ``default`` on a miss."""
    key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    slim = dim.select(F.col(dim_key).alias("__lk_key"), F.col(value).alias("__lk_val"))
    joined = fact.join(slim, key == F.col("__lk_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__lk_val"), F.lit(default))).drop(
        "__lk_key", "__lk_val")


def anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key has no match in ``right`` (NULL keys never match)."""
    return left.join(right.select(*keys), keys, "left_anti")
