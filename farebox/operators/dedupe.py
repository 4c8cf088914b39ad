"""Deduplication by group maxima, and exactly-one-row-per-key deduplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _not_null(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def group_maxima(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """One row per complete key with the maximum of each measure (NULLs ignored).

    A hash aggregate with a map-side partial step: a hot key is reduced to one
    row per task before the shuffle, so no task receives a whole group.
    """
    return (df.filter(_not_null(keys))
            .groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures]))


def group_spread(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Per complete key: its maxima, whether its rows are ``uneven`` in a measure, and whether any is ``whole``.

    A whole row has every measure.  The columns are ``of_<key>``, ``max_<measure>``, ``uneven`` and
    ``whole``.  The first key is taken as an aggregate.  So Spark does not count these rows as lying
    by key already, shuffles those it needs for a join, and can then split the other side's hot keys.
    """
    spread = (df.filter(_not_null(keys)).groupBy(*keys)
              .agg(F.max(keys[0]).alias(f"of_{keys[0]}"), F.max(_not_null(measures)).alias("whole"),
                   *[F.max(m).alias(f"max_{m}") for m in measures], *[F.min(m).alias(f"min_{m}") for m in measures]))
    differs = [F.coalesce(F.col(f"min_{m}") < F.col(f"max_{m}"), F.lit(False)) for m in measures]
    return spread.select(f"of_{keys[0]}", *[F.col(k).alias(f"of_{k}") for k in keys[1:]],
                         *[f"max_{m}" for m in measures], reduce(lambda a, b: a | b, differs).alias("uneven"), "whole")


def keep_group_maxima(df: DataFrame, keys: list[str], measures: list[str],
                      maxima_from: DataFrame | None = None) -> DataFrame:
    """Rows holding the group maximum of every measure at once.

    A row survives only when none of the key or measure columns is NULL and
    each measure equals its maximum over all rows with the same key.  Trips
    whose maxima lie on different rows vanish; rows tying on all columns all
    survive.  Where all rows of a key agree, each holds the maxima, so only the
    maxima of the other keys are joined; adaptive execution broadcasts them if
    they are few, and else splits hot keys.  An outer join stays above a union
    of feeds, so a following ``distinct`` finds equal rows together.

    ``maxima_from`` may give other rows to take the maxima from.  It must hold
    all rows of ``df``, repeats aside: the rows before exact copies are removed
    cost less, and rows that only raise the maxima may be added.
    """
    return with_maxima(df, differing_maxima(df if maxima_from is None else maxima_from, keys, measures), keys, measures)


def differing_maxima(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """The spread of the keys whose rows differ in a measure, and of which a row could hold all maxima."""
    return group_spread(df, keys, measures).filter("uneven and whole")


def with_maxima(df: DataFrame, maxima: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """``keep_group_maxima`` of ``df`` by its ``differing_maxima``, which may have been stored before."""
    complete = df.filter(_not_null(keys + measures))
    joined = complete.join(maxima, [F.col(k) == F.col(f"of_{k}") for k in keys], "left")
    for m in measures:
        joined = joined.filter(F.col(f"max_{m}").isNull() | (F.col(m) == F.col(f"max_{m}")))
    return joined.select(*df.columns)


def count_kept_by_maxima(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Per complete key: rows held and rows the maxima rule keeps."""
    maxima = group_maxima(df, keys, measures)
    flagged = (df.filter(_not_null(keys))
               .join(maxima.select(*keys, *[F.col(m).alias(f"__max_{m}") for m in measures]),
                     keys, "inner"))
    kept = _not_null(measures)
    for m in measures:
        kept = kept & (F.col(m) == F.col(f"__max_{m}"))
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(kept).alias("n_kept"),
    )


def deduplicate(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Exactly one row per complete key: the first by ``order``.

    Rows with a NULL key are dropped.  ``order`` must be a total order for the
    choice to be deterministic; include every column to break all ties.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.filter(_not_null(keys))
            .withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1).drop("__rn"))


def deduplicate_scalable(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Exactly one row per complete key: the greatest by ``order_cols`` (NULL lowest).

    Uses ``max_by`` over a struct of the ordering columns, an aggregate with a
    map-side partial step, so a key holding a third of all rows is reduced in
    every task before the shuffle instead of being sorted in one task.
    Struct comparison orders fields left to right with NULL lowest; strings
    compare by code point.
    """
    value_cols = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order_cols])
    payload = F.struct(*[F.col(c) for c in value_cols])
    picked = (df.filter(_not_null(keys))
              .groupBy(*keys)
              .agg(F.max_by(payload, ordering).alias("__row")))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in value_cols]).select(
        *df.columns)
