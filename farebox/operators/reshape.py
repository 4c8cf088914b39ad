"""Ranking, pivoting and nesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by(df: DataFrame, measure: str, tie_breaks: list[Column], k: int | None = None,
            rank_col: str = "rank") -> DataFrame:
    """Number rows 1.. by ``measure`` descending (NULLs last), ties by ``tie_breaks``.

    The numbering window has no partition, so it runs in one task: use it on
    aggregated results whose size is bounded (days of a range, zone names),
    never on raw rows.  ``k`` keeps the top k rows.
    """
    w = Window.orderBy(F.col(measure).desc_nulls_last(), *tie_breaks)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= k) if k else ranked


def pivot(df: DataFrame, keys: list[str], column: str, values: list, measure: str,
          names: dict | None = None) -> DataFrame:
    """One row per key with one column per listed value of ``column``.

    Listing the values spares Spark a pass to discover them.  The measure is
    taken with ``max``, which keeps its type; the input must be unique on
    keys plus ``column``.
    """
    wide = df.groupBy(*keys).pivot(column, values).agg(F.max(measure))
    for v in values:
        if names and v in names:
            wide = wide.withColumnRenamed(str(v), names[v])
    return wide


def nest(df: DataFrame, keys: list[str], fields: list[str], sort_fields: list[str],
         list_col: str, count_col: str) -> DataFrame:
    """One row per key holding its rows as an array of structs, ordered.

    The structs are built with ``sort_fields`` first so ``sort_array`` orders
    by them (ascending, NULLs first), then re-shaped to ``fields`` order.  The
    whole group lands in one output row, so a group's size bounds a task's
    memory: nest by keys whose groups are bounded (a zone and one day).
    """
    order = sort_fields + [f for f in fields if f not in sort_fields]
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_col),
        F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in order]))).alias("__items"))
    reshaped = F.transform("__items", lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    return grouped.select(*keys, count_col, reshaped.alias(list_col))
