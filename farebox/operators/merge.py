"""Keyed merges into written Parquet tables.

Parquet folders have no ``MERGE``; these merges give its row semantics:

* ``merge_insert``  appends batch rows whose key the target lacks (never updates);
* ``merge_upsert``  replaces matched target rows and inserts the rest, rewriting
  only the partitions it touches;
* new batch columns are added to the stored schema; old rows read them as NULL.

A merge never reads and overwrites the same files in one job: rewritten
partitions go to a staging folder first, then replace the target's partitions
through dynamic partition overwrite.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import timestamp_literal
from farebox.sources.tables import try_read_parquet
from farebox.sources.writers import write_partitioned


class MergeRefused(ValueError):
    """A batch that would make a merge ambiguous."""


def read_target(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame | None:
    """A written table; with ``merge_schema`` all its files' columns (NULL where absent)."""
    return try_read_parquet(spark, path, merge_schema=merge_schema)


def after_high_water(batch: DataFrame, target: DataFrame | None, ts: str) -> DataFrame:
    """Batch rows strictly later than the target's newest ``ts``.

    An absent target, or one whose maximum is NULL (empty), admits every row.
    The maximum is one scalar (a distributed aggregate); as a literal in the
    filter it reaches the batch's Parquet scan as a pushed predicate.
    """
    high = high_water(target, ts)
    if high is None:
        return batch
    return batch.filter(F.col(ts) > timestamp_literal(high))


def high_water(target: DataFrame | None, ts: str):
    """The target's newest ``ts``, or None when absent or empty."""
    if target is None:
        return None
    return target.agg(F.max(ts)).first()[0]


def _aligned(batch: DataFrame, target: DataFrame | None) -> DataFrame:
    """Batch columns in target order (NULL where the batch lacks one), then new ones."""
    if target is None:
        return batch
    extra = [c for c in batch.columns if c not in target.columns]
    return batch.select(*[
        F.col(c) if c in batch.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)
        for c in target.columns], *extra)


def merge_insert(spark: SparkSession, batch: DataFrame, path: str, key: str,
                 partition_cols: list[str], key_determines_partition: bool = False,
                 rebalance: bool = False) -> None:
    """Append batch rows whose ``key`` is absent from the target at ``path``.

    The batch is not deduplicated: two new rows with one key are both
    inserted, and a later correction of a stored key is ignored.  Rerunning a
    batch therefore adds nothing.  Creates the target when absent.  When the
    key determines the partition (a row hash that covers the partitioning
    timestamp), only the batch's partitions of the target are read.
    ``rebalance`` sizes the written files by data for fine-grained partitions.
    """
    target = read_target(spark, path, merge_schema=False)
    if target is None:
        new_rows = batch
    else:
        stored = target.select(key, *partition_cols)
        if key_determines_partition and partition_cols:
            stored = in_partitions(stored, _touched(batch, partition_cols), partition_cols)
        new_rows = batch.join(stored.select(key).distinct(), key, "left_anti")
    write_partitioned(_aligned(new_rows, target), path, partition_cols, mode="append",
                      rebalance=rebalance)


def _touched(values: DataFrame, partition_cols: list[str]) -> DataFrame:
    return values.select(*partition_cols).distinct()


def in_partitions(df: DataFrame, parts: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows of ``df`` in the listed partitions; the NULL partition matches NULL.

    The smallest and largest listed values bound the scan, so folders outside
    them are pruned when the query is planned; a null-safe semi join then
    keeps exactly the listed ones.  ``parts`` holds one row per partition, so it
    is sent to every task and the rows of ``df`` are not shuffled.
    """
    bounds = parts.agg(*[f(c) for c in partition_cols for f in (F.min, F.max)]).first()
    for i, c in enumerate(partition_cols):
        low, high = (F.lit(str(v)).cast(parts.schema[c].dataType) for v in bounds[2 * i:2 * i + 2])
        if bounds[2 * i] is not None:
            df = df.filter(F.col(c).between(low, high) | F.col(c).isNull())
    listed = parts.select(*[F.col(c).alias(f"__p_{c}") for c in partition_cols])
    same = [F.col(c).eqNullSafe(F.col(f"__p_{c}")) for c in partition_cols]
    return df.join(F.broadcast(listed), reduce(lambda a, b: a & b, same), "left_semi")


def _clear_partition(rows: DataFrame, path: str, partition: dict[str, object]) -> None:
    """Overwrite one partition with no rows."""
    folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}"
                      for c, v in partition.items())
    rows.drop(*partition).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def merge_upsert(spark: SparkSession, batch: DataFrame, path: str, keys: list[str] | str,
                 partition_cols: list[str], staging_root: str,
                 key_determines_partition: bool = False) -> None:
    """Replace target rows matched on ``keys`` and insert the other batch rows.

    Only partitions holding a batch row or a matched target row are
    rewritten.  When the key determines the partition (a trip id hashes the
    pickup time that also names the month), matches are looked for only in
    the batch's partitions, which the semi join prunes at scan time; otherwise
    the target's key and partition columns are scanned.  A batch in which
    several rows share a key the target holds is refused, as the replacement
    would be ambiguous; several new rows with one key are all inserted.  When
    nothing matches, the batch is simply appended.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    target = read_target(spark, path, merge_schema=False)
    if target is None:
        write_partitioned(batch, path, partition_cols, mode="overwrite")
        return
    batch = _aligned(batch, target)
    batch_parts = _touched(batch, partition_cols) if partition_cols else None
    candidates = target.select(*keys, *partition_cols)
    if key_determines_partition and partition_cols:
        candidates = in_partitions(candidates, batch_parts, partition_cols)
    batch_keys = batch.select(*keys).distinct()
    matched = candidates.join(batch_keys, keys, "left_semi")
    if matched.limit(1).count() == 0:
        write_partitioned(batch, path, partition_cols, mode="append")
        return
    ambiguous = (batch.join(matched.select(*keys).distinct(), keys, "left_semi")
                 .groupBy(*keys).count().filter(F.col("count") > 1))
    if ambiguous.limit(1).count() > 0:
        raise MergeRefused("several batch rows match one target row")
    # Rewriting partitions must keep every stored column, including ones added
    # to later files only, so the rewrite reads the merged schema.
    target = read_target(spark, path, merge_schema=True)
    batch = _aligned(batch, target)
    if partition_cols:
        touched = batch_parts.unionByName(_touched(matched, partition_cols)).distinct()
        kept = in_partitions(target, touched, partition_cols).join(batch_keys, keys,
                                                                    "left_anti")
    else:
        kept = target.join(batch_keys, keys, "left_anti")
    for c in batch.columns:
        if c not in kept.columns:
            kept = kept.withColumn(c, F.lit(None).cast(batch.schema[c].dataType))
    rewritten = kept.select(*batch.columns).unionByName(batch)
    held = {tuple(r) for r in touched.collect()} if partition_cols else set()
    staging = f"{staging_root.rstrip('/')}/merge-{uuid.uuid4().hex}"
    write_partitioned(rewritten, staging, partition_cols, mode="overwrite")
    staged = spark.read.schema(rewritten.schema).parquet(staging).select(*batch.columns)
    write_partitioned(staged, path, partition_cols, mode="overwrite")
    if partition_cols:
        for left in held - {tuple(r) for r in _touched(staged, partition_cols).collect()}:
            _clear_partition(staged, path, dict(zip(partition_cols, left)))


def append_new_columns(spark: SparkSession, batch: DataFrame, path: str,
                       partition_cols: list[str]) -> None:
    """Append a batch that may carry new columns; none is dropped or retyped.

    The new columns enter the stored schema through the appended files; a
    schema-merging read returns them as NULL for the older rows.
    """
    target = read_target(spark, path)
    if target is not None:
        for c in target.columns:
            if c in batch.columns and batch.schema[c].dataType != target.schema[c].dataType:
                raise MergeRefused(f"column {c} would change type")
    write_partitioned(_aligned(batch, target), path, partition_cols, mode="append")
