"""Tables kept current by small updates: zone history and monthly sums."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators.history import add_export, compare_versions, differing_groups, snapshot_history
from farebox.operators.quality import Check, RowCheckCounts, run_checks
from farebox.plans import incremental, marts, sql, zones
from farebox.session import new_run_dir
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_grown_export_by_export(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(zones.add_zone_export_job(spark, data), data, sql.ZONE_HISTORY_SNAPSHOT_SQL)


def test_history_after_each_export_and_repeats(spark):
    exports = [[(1, "a"), (2, "b"), (None, "n")], [(1, "a"), (2, None)], [(2, None), (3, "c")], [(1, "a"), (2, "B")]]
    rows = [(k, v, dt.datetime(2020, 1, 1 + i, 9, 30)) for i, export in enumerate(exports) for k, v in export]
    table = spark.createDataFrame(rows, "k int, v string, at timestamp_ntz")
    path = f"{new_run_dir(spark, 'test')}/history"
    for day in (1, 2, 3, 3, 4, 4):
        so_far = table.filter(F.dayofmonth("at") <= day)
        add_export(spark, path, table.filter(F.dayofmonth("at") == day), "k", ["v"], "at")
        expected = snapshot_history(so_far.filter("k is not null"), "k", ["v"], "at").drop("is_current")
        found = spark.read.schema("k int, v string, valid_from timestamp_ntz, valid_to timestamp_ntz").parquet(path)
        assert sorted(map(str, found.filter("k is not null").collect())) == sorted(map(str, expected.collect()))
    with pytest.raises(ValueError):
        add_export(spark, path, table.filter(F.dayofmonth("at") == 2), "k", ["v"], "at")
    twice = table.filter("k = 2").withColumn("at", F.lit(dt.datetime(2020, 2, 1)).cast("timestamp_ntz"))
    with pytest.raises(ValueError):
        add_export(spark, path, twice, "k", ["v"], "at")


def test_rollup_sums_are_added_once_and_survive_a_zone_named_unknown(spark, sf001):
    fact = marts.build_fact(spark, sf001).withColumn(
        "pu_zone", F.when(F.col("pu_location_id") % 3 == 0, None).when(F.col("pu_location_id") % 3 == 1, "Unknown")
        .otherwise(F.col("pu_zone"))).cache()
    path = f"{new_run_dir(spark, 'test')}/rollup"
    parts = [fact.filter(F.abs(F.xxhash64("trip_id")) % 3 == i) for i in range(3)]
    for name, part in [("a", parts[0]), ("b", parts[1]), ("b", parts[1]), ("c", parts[2]), ("a", parts[0])]:
        incremental.add_rollup_sums(part, path, name)
    found, expected = incremental.read_rollup(spark, path), marts.monthly_zone_revenue(fact)
    assert found.dtypes == expected.dtypes and found.count() == expected.count()
    assert found.exceptAll(expected).count() == 0
    fact.unpersist()


def test_row_checks_counted_while_writing_equal_a_scan(spark):
    checks = [Check("negative", "t", "row", predicate=F.col("id") < 3), Check("none", "t", "row", predicate=F.lit(False)),
              Check("other", "u", "row", predicate=F.col("id") == 1)]
    counts = RowCheckCounts(checks)
    path = new_run_dir(spark, "test")
    counts.watch(spark.range(10), "t").write.parquet(path)
    tables = {"t": spark.read.parquet(path), "u": spark.range(4)}
    assert counts.failures() == {("t", "negative"): 3, ("t", "none"): 0}
    found = run_checks(spark, tables, checks, counts.failures())
    assert sorted(found.collect()) == sorted(run_checks(spark, tables, checks).collect())


def test_comparison_joins_only_groups_that_differ(spark):
    old = {k: ("x", None) if k % 3 else (None, "x") for k in range(3000)}
    new = {k: v for k, v in old.items() if k != 7} | {8: (None, "x"), 9: ("x", None), 5000: ("y", "y")}
    a, b = (spark.createDataFrame([(k, *v) for k, v in rows.items()] * copies, "k int, p string, q string")
            for rows, copies in ((old, 2), (new, 2)))
    assert 1 <= differing_groups(a, b, "k", ["p", "q"], 1000).count() <= 4
    assert differing_groups(a, a, "k", ["p", "q"], 1000).count() == 0
    for groups in (1, 1000):
        found = {r.k: (r.change, r.changed_columns) for r in compare_versions(a, b, "k", ["p", "q"], groups).collect()}
        assert found == {7: ("removed", []), 8: ("changed", ["p", "q"]), 9: ("changed", ["p", "q"]),
                         5000: ("added", [])}
