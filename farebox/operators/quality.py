"""Data-quality checks.

A check returns its offending rows, or failure counts, and passes when they
are empty or zero.  Row-level checks on one table are fused into a single
aggregation pass; key checks are grouped aggregations with partial steps.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column with its NULL count, zeros included, from one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, null_rows)")


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1))


def accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Non-NULL values outside ``values``, with counts (NULL passes)."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))


def relationships(child: DataFrame, column: str, parent: DataFrame, field_: str) -> DataFrame:
    """Non-NULL child keys absent from the parent, with child row counts."""
    keys = parent.select(F.col(field_).alias("__parent_key")).distinct()
    return (child.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti")
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))


def unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Composite keys held by more than one row; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1))


class ContractViolation(ValueError):
    """A frame whose columns do not match a declared contract."""


def contract_diff(schema: T.StructType, contract: T.StructType) -> dict[str, list[str]]:
    """Missing, extra and mistyped columns of ``schema`` against ``contract`` by name."""
    have = {f.name: f.dataType for f in schema.fields}
    want = {f.name: f.dataType for f in contract.fields}
    return {
        "missing": [n for n in want if n not in have],
        "extra": [n for n in have if n not in want],
        "mistyped": [f"{n}: {have[n].simpleString()} != {want[n].simpleString()}"
                     for n in want if n in have and have[n] != want[n]],
    }


def enforce_contract(df: DataFrame, contract: T.StructType, new_columns: bool = False) -> DataFrame:
    """``df`` in contract order, or ContractViolation on any column difference.

    With ``new_columns``, columns the contract does not know follow those it does.
    """
    diff = contract_diff(df.schema, contract)
    added = diff.pop("extra") if new_columns else []
    if any(diff.values()):
        raise ContractViolation(
            "; ".join(f"{k}: {', '.join(v)}" for k, v in diff.items() if v))
    return df.select(*[f.name for f in contract.fields], *added)


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The schema as rows: column_name, data_type, position (1-based)."""
    rows = [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "column_name string, data_type string, position int")


@dataclass
class Check:
    """One declared check.

    ``kind`` is ``row`` (``predicate`` marks a failing row, fused per table) or
    ``set`` (``failures`` returns the offending rows of a grouped check).
    """

    name: str
    table: str
    kind: str
    predicate: Column | None = None
    failures: object = None  # callable: dict[str, DataFrame] -> DataFrame
    blocking: bool = True
    meta: dict = field(default_factory=dict)


class RowCheckCounts:
    """Counts the rows that fail a table's row checks while the table is written.

    ``watch`` the rows just before they are written, with no shuffle in between, so that a
    task that is run again counts once.
    """

    def __init__(self, checks: list[Check]) -> None:
        self._checks = [c for c in checks if c.kind == "row"]
        self._observed: dict[str, Observation] = {}

    def watch(self, df: DataFrame, table: str) -> DataFrame:
        own = [c for c in self._checks if c.table == table]
        if not own:
            return df
        self._observed[table] = Observation(f"checks of {table}")
        return df.observe(self._observed[table], *[F.count_if(c.predicate).alias(c.name) for c in own])

    def failures(self) -> dict[tuple[str, str], int]:
        """Failing rows by table and check, of the tables written so far."""
        return {(c.table, c.name): self._observed[c.table].get.get(c.name, 0)
                for c in self._checks if c.table in self._observed}


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check],
               counted: dict[tuple[str, str], int] | None = None) -> DataFrame:
    """One row per check: check_name, table_name, failures, passed, blocking.

    Row checks ``counted`` while their table was written need no scan; the others of a table
    run as one ``count_if`` aggregation over a single scan of it.  Each grouped check is one
    aggregation whose failing groups are counted.  All results are unioned into one small frame.
    """
    counted = counted or {}
    known = [(c.name, c.table, counted[c.table, c.name], c.blocking) for c in checks if (c.table, c.name) in counted]
    parts: list[DataFrame] = [spark.createDataFrame(
        known, "check_name string, table_name string, failures bigint, blocking boolean")] if known else []
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind == "row" and (check.table, check.name) not in counted:
            by_table.setdefault(check.table, []).append(check)
    for table, row_checks in by_table.items():
        counts = tables[table].agg(*[F.count_if(c.predicate).alias(f"c{i}")
                                     for i, c in enumerate(row_checks)])
        stacked = ", ".join(
            f"'{c.name}', '{table}', c{i}, {str(c.blocking).lower()}"
            for i, c in enumerate(row_checks))
        parts.append(counts.selectExpr(
            f"stack({len(row_checks)}, {stacked}) as (check_name, table_name, failures, blocking)"))
    for check in checks:
        if check.kind == "set":
            offending = check.failures(tables)
            parts.append(offending.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(check.name).alias("check_name"), F.lit(check.table).alias("table_name"),
                F.col("failures"), F.lit(check.blocking).alias("blocking")))
    result = reduce(lambda a, b: a.unionByName(b), parts)
    return result.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0).select(
        "check_name", "table_name", "failures", "passed", "blocking")


def blocking_failures(results: DataFrame) -> list[str]:
    """Names of blocking checks that failed (a small list collected to the driver)."""
    return [r["check_name"] for r in
            results.filter(~F.col("passed") & F.col("blocking")).select("check_name").collect()]


def freshness(df: DataFrame, ts: str, as_of, warn_hours: float,
              error_hours: float) -> DataFrame:
    """Grade the age of the newest ``ts`` against warning and error thresholds."""
    newest = df.agg(F.max(ts).alias("newest"))
    age = F.timestamp_diff("MICROSECOND", F.col("newest"),
                           F.lit(str(as_of)).cast("timestamp_ntz")) / F.lit(3_600_000_000.0)
    return newest.select(
        F.col("newest"), age.alias("age_hours")).withColumn(
        "status",
        F.when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"))


def expect(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count rows breaking each custom rule (``rule`` marks a failing row), in one pass."""
    names = list(rules)
    counts = df.agg(*[F.count_if(rules[n]).alias(f"r{i}") for i, n in enumerate(names)])
    stacked = ", ".join(f"'{n}', r{i}" for i, n in enumerate(names))
    return counts.selectExpr(f"stack({len(names)}, {stacked}) as (expectation, failing_rows)")
