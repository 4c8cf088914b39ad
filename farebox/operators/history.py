"""Versions of a lookup over successive full exports, and export comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import new_run_dir
from farebox.sources.tables import try_read_parquet

# Groups of keys told apart when two tables are compared.
COMPARED_GROUPS = 10_000


def numbered_exports(exports: DataFrame, at: str) -> DataFrame:
    """Distinct export times numbered 1.. in time order.

    One row per export: the numbering window sees only the distinct times,
    never the exported rows.
    """
    times = exports.select(at).distinct()
    return times.withColumn("__seq", F.row_number().over(Window.orderBy(at)))


def snapshot_history(exports: DataFrame, key: str, attrs: list[str], at: str) -> DataFrame:
    """Type-2 history: one row per maximal run of identical consecutive versions.

    A version starts at an export where the key is present and either was
    absent from the previous export or had other attributes there (exact
    comparison, NULL equal to NULL).  ``valid_to`` is the time of the first
    later export where the key is absent or differs; NULL for a run that
    reaches the latest export.  Windows are partitioned by key, so each task
    holds one key's exports at a time.
    """
    seq = numbered_exports(exports, at)
    rows = exports.select(key, *attrs, at).distinct().join(seq, at)
    w = Window.partitionBy(key).orderBy("__seq")
    prev_same = F.lit(True)
    for a in attrs:
        prev_same = prev_same & F.lag(F.col(a)).over(w).eqNullSafe(F.col(a))
    starts = ~((F.lag("__seq").over(w) == F.col("__seq") - 1) & prev_same)
    versioned = rows.withColumn("__start", F.coalesce(starts, F.lit(True)).cast("int"))
    versioned = versioned.withColumn("__version", F.sum("__start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = versioned.groupBy(key, "__version", *attrs).agg(
        F.min(at).alias("valid_from"), F.max("__seq").alias("__last"))
    ends = seq.select((F.col("__seq") - 1).alias("__last"), F.col(at).alias("valid_to"))
    return (runs.join(ends, "__last", "left")
            .select(key, *attrs, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored history; ``schema`` has the key, the attributes, ``valid_from`` and ``valid_to``.

    Before the first export it is empty.
    """
    if try_read_parquet(spark, path, merge_schema=False) is None:
        return spark.createDataFrame([], schema).withColumn("is_current", F.lit(True))
    return spark.read.schema(schema).parquet(path).select(
        *schema.names, F.col("valid_to").isNull().alias("is_current"))


def add_export(spark: SparkSession, path: str, export: DataFrame, key: str, attrs: list[str], at: str) -> None:
    """Bring the history stored at ``path`` up to date with one new full export.

    A version whose key the export lacks, or gives other attributes (compared exactly, NULL equal
    to NULL), ends at the export's time ``at``; what the export gives anew starts then.  The history
    is partitioned by ``valid_to``, so only current versions and those that end now are written:
    ended versions stay as they are, and a run that failed or is repeated changes nothing twice.
    An export older than the newest version is refused, as is one that gives a key twice.
    """
    rows = export.select(key, *attrs, at).distinct()
    check = rows.agg(F.min(at), F.max(at), F.count("*"), F.count_distinct(F.struct(key))).first()
    if not check[2]:
        raise ValueError("an empty export has no time")
    if check[0] != check[1] or check[2] != check[3]:
        raise ValueError("an export has one time and one row per key")
    time = check[0]
    schema = T.StructType([*rows.schema.fields[:-1], *(T.StructField(c, rows.schema[at].dataType)
                                                       for c in ("valid_from", "valid_to"))])
    history = read_history(spark, path, schema)
    newest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if newest is not None and newest > time:
        raise ValueError(f"the history already reaches {newest}")

    old = history.filter("is_current").select(key, F.struct(*attrs).alias("old"), "valid_from")
    new = rows.select(F.col(key).alias("new_key"), F.struct(*attrs).alias("new"))
    both = old.join(new, F.col(key).eqNullSafe(F.col("new_key")), "full_outer")
    kept = F.coalesce(F.to_json("old", {"ignoreNullFields": "false"}) == F.to_json("new", {"ignoreNullFields": "false"}),
                      F.lit(False))
    staged = f"{new_run_dir(spark, 'history')}/compared"
    both.withColumn("kept", kept).write.parquet(staged)
    both = spark.read.parquet(staged)
    now = F.lit(time).cast(rows.schema[at].dataType)
    ended = both.filter("not kept and old is not null").select(key, "old.*", "valid_from", now.alias("valid_to"))
    current = both.filter("new is not null").select(
        F.col("new_key").alias(key), "new.*", F.when(F.col("kept"), F.col("valid_from")).otherwise(now).alias("valid_from"),
        F.lit(None).cast(rows.schema[at].dataType).alias("valid_to"))
    for part in (ended, current):  # versions end before their successors start, so a stopped run can be repeated
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("valid_to").parquet(path)


def differing_groups(a: DataFrame, b: DataFrame, key: str, attrs: list[str], groups: int) -> DataFrame:
    """``__group``: the groups of keys, out of ``groups``, in which ``a`` and ``b`` differ.

    Every row adds its hash for ``a`` and takes it away for ``b``; groups with equal rows come to
    zero.  Missing values are hashed as such.  Only one sum per group and task is shuffled.
    """
    def signed(df: DataFrame, sign: int) -> DataFrame:
        row = F.xxhash64(key, *attrs, *[F.col(c).isNull() for c in attrs])
        return df.select(_group_of(key, groups).alias("__group"),
                         (row.cast("decimal(20,0)") * sign).alias("hash"), F.lit(sign).alias("n"))

    return signed(a, 1).unionByName(signed(b, -1)).groupBy("__group").agg(
        F.sum("hash").alias("hash"), F.sum("n").alias("n")).filter("hash <> 0 or n <> 0").select("__group")


def _group_of(key: str, groups: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(groups))


def compare_versions(a: DataFrame, b: DataFrame, key: str, attrs: list[str],
                     groups: int = COMPARED_GROUPS) -> DataFrame:
    """Keys added, removed or changed from ``a`` to ``b``, with the differing columns.

    Exact copies of a row count once.  Rows are joined only in the groups of keys whose sums of
    hashes differ, so between two large tables that are nearly alike few rows are shuffled.
    """
    differing = F.broadcast(differing_groups(a, b, key, attrs, groups))  # at most ``groups`` numbers

    def side(df: DataFrame, prefix: str, present: str) -> DataFrame:
        return (df.join(differing, _group_of(key, groups) == F.col("__group"), "left_semi")
                .select(key, *[F.col(c).alias(f"{prefix}_{c}") for c in attrs]).distinct()
                .withColumn(present, F.lit(True)))

    both = side(a, "old", "__in_a").join(side(b, "new", "__in_b"), key, "full_outer")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c))
                  for c in attrs]), lambda x: x.isNotNull())
    change = (F.when(F.col("__in_a").isNull(), "added")
              .when(F.col("__in_b").isNull(), "removed")
              .when(F.size(changed) > 0, "changed"))
    out = both.select(
        key, change.alias("change"),
        F.when(F.col("__in_a").isNotNull() & F.col("__in_b").isNotNull(), changed)
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *[f"old_{c}" for c in attrs], *[f"new_{c}" for c in attrs])
    return out.filter(F.col("change").isNotNull())
