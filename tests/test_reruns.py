"""Loads, merges and publications that run again, meet odd input, or run in another clock zone."""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.time import in_date_range
from farebox.operators.merge import merge_upsert
from farebox.operators.quality import Check
from farebox.plans import checks, loads, trips
from farebox.session import new_run_dir
from farebox.sources.tables import _files_by_schema, scan_csv_declared, scan_parquet_by_name
from farebox.streaming.ingest import load_micro_batch


def test_date_bounds_do_not_follow_the_clock_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        rows = spark.sql("select timestamp_ntz'2020-01-01 00:00:00' as t")
        assert rows.filter(in_date_range("t", "2020-01-01", "2020-01-01")).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_upsert_empties_the_partition_a_key_left(spark):
    path = new_run_dir(spark, "test_upsert")
    for part in (1, 2):
        merge_upsert(spark, spark.createDataFrame([(7, part, "v")], "k int, p int, v string"),
                     f"{path}/t", "k", ["p"], path)
    assert [tuple(r) for r in spark.read.parquet(f"{path}/t").select("k", "p").collect()] == [(7, 2)]


def test_one_wildcard_returns_every_column(spark):
    path = new_run_dir(spark, "test_wildcard")
    spark.sql("select 1 as a").write.parquet(f"{path}/f1")
    spark.sql("select 2 as a, 'x' as b").write.parquet(f"{path}/f2")
    rows = scan_parquet_by_name(spark, [f"{path}/f*"]).select("a", "b").collect()
    assert {tuple(r) for r in rows} == {(1, None), (2, "x")}


def test_a_wildcard_over_clashing_types_keeps_every_value(spark, tmp_path):
    for name, values in {"a b": "1L as a", "c": "2L as a", "d": "'x' as a, 3 as b"}.items():
        spark.range(1).selectExpr(*values.split(", ")).write.parquet(f"{tmp_path}/{name}")
    found = scan_parquet_by_name(spark, [f"{tmp_path}/*"])
    assert sorted(tuple(r) for r in found.collect() if r.b is None) == [("1", None), ("2", None)]
    assert found.filter("a = 'x' and b = 3").count() == 1 and found.count() == 3


def test_a_type_that_changes_in_a_long_series_splits_it_once(spark, tmp_path):
    for month in range(12):
        value = f"'{month}' as a, {month} as b" if 5 <= month < 9 else f"{month}L as a"
        spark.range(1).selectExpr(*value.split(", ")).coalesce(1).write.parquet(f"{tmp_path}/m{month:02}")
    files = sorted(spark.read.parquet(f"{tmp_path}/*").inputFiles())
    assert [len(members) for _, members in _files_by_schema(spark, files)] == [8, 4]
    assert sorted(int(r.a) for r in scan_parquet_by_name(spark, [f"{tmp_path}/*"]).collect()) == [*range(12)]


def test_a_month_without_a_file_gives_an_empty_table(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/tripdata_csv.parquet").limit(0)
    target = f"{new_run_dir(spark, 'test_missing')}/yellow"
    loads.load_lines(spark, lines, "yellow", target, ["source_file"])
    assert loads.read_warehouse(spark, target, "yellow").count() == 0


def test_a_file_seen_twice_in_a_batch_and_a_rerun_add_nothing(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/tripdata_csv.parquet").filter(
        "source_file = 'yellow_tripdata_2020-03.csv'")
    once, twice = (f"{new_run_dir(spark, 'test_twice')}/yellow" for _ in range(2))
    load_micro_batch(spark, lines, {"yellow": once})
    load_micro_batch(spark, lines.union(lines), {"yellow": twice})
    load_micro_batch(spark, lines, {"yellow": twice})
    a, b = (loads.read_warehouse(spark, t, "yellow") for t in (once, twice))
    assert a.count() == b.count() > 0
    assert spark.read.parquet(f"{once}_rejects").count() == spark.read.parquet(f"{twice}_rejects").count()


@pytest.mark.parametrize("fails", [False, True])
def test_models_are_published_whole_or_not_at_all(spark, sf001, fails):
    name = f"analytics_{int(fails)}"
    made_up = [Check("made_up", "fct_trips", "row", predicate=F.lit(fails))]
    run_dir = new_run_dir(spark, "test_publish")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{run_dir}/catalog'")
    results = checks.checked_publication(spark, sf001, run_dir, made_up, name)
    assert [r.published for r in results.collect()] == [not fails]
    assert spark.catalog.tableExists(f"{name}.fct_trips") is not fails
    if not fails:
        assert spark.table(f"{name}.fct_trips").count() == \
            spark.read.parquet(f"{run_dir}/fct_trips").count() > 0


def test_clean_trips_against_plain_python(spark, odd):
    """Keep a trip's rows that reach its largest dropoff, distance, total and passengers at once."""
    key = ["vendor_id", "pickup_datetime", "pu_location_id", "do_location_id", "taxi_type"]
    measures = ["dropoff_datetime", "trip_distance", "total_amount", "passenger_count"]
    by_trip = defaultdict(list)
    for r in trips.union_trips_job(spark, odd).select(*key, *measures).collect():
        if None not in r[:5]:
            by_trip[r[:5]].append(r[5:])
    expected = []
    for trip, rows in by_trip.items():
        largest = tuple(max((x for x in column if x is not None), default=None) for column in zip(*rows))
        text = "-".join(x.isoformat(" ", "seconds") if isinstance(x, dt.datetime) else str(x) for x in trip)
        expected += [(hashlib.md5(text.encode()).hexdigest(), *row) for row in rows
                     if None not in row and tuple(row) == largest]
    found = trips.clean_trips_job(spark, odd).select("trip_id", *measures).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_declared_csv_takes_whole_numbers_with_a_point(spark, tmp_path):
    """The file is made up for the test."""
    (tmp_path / "trips.csv").write_text("n,s\n1.0,a\n2,b\n1.5,c\n")
    rows = scan_csv_declared(spark, str(tmp_path), [("n", T.LongType()), ("s", T.StringType())])
    assert sorted(rows.select("s", "n", "__bad_column").collect()) == [
        ("a", 1, None), ("b", 2, None), ("c", None, "n")]
