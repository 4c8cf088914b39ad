"""Trips are not shuffled again where they already lie together, nor to meet a short list."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators.dedupe import keep_group_maxima
from farebox.operators.merge import in_partitions
from farebox.operators.quality import RowCheckCounts
from farebox.plans import checks, trips
from farebox.plans.corrections import CHANGES, changes_of, current_trips
from farebox.plans.incremental import feeds_by_file_month, monthly_sequence
from farebox.plans.trips import trip_id, without_trips
from farebox.plans.warehouse import compare_layouts
from farebox.plans.zones import fact_as_of_pickup
from farebox.schemas import CLEAN_COLUMNS, FEED_RAW
from farebox.session import new_run_dir


@pytest.fixture
def plan(spark, capsys):
    """The plan of a frame when Spark takes no table for a small one."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    yield explain
    spark.conf.set(setting, before)


def test_dropping_copies_after_the_maxima_needs_no_shuffle(spark, plan):
    rows = [(1, 5, "a"), (1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (2, None, "d"), (None, 7, "e")]
    feed = spark.createDataFrame(rows, "key int, measure int, other string")
    kept = keep_group_maxima(feed.union(feed), ["key"], ["measure"])
    assert plan(kept.distinct()).count("Exchange hashpartitioning") == plan(kept).count("Exchange hashpartitioning")
    assert sorted(map(tuple, kept.distinct().collect())) == [(1, 5, "a"), (1, 5, "b")]


def test_trips_are_not_shuffled_for_the_zone_history(spark, plan):
    trips = spark.range(3).selectExpr(*[
        "timestamp_ntz'2020-01-02 03:04:05' as " + c if c.endswith("datetime") else f"cast(id as int) as {c}"
        for c in CLEAN_COLUMNS])
    history = spark.createDataFrame([(1, "b", "z", "s", dt.datetime(2020, 1, 1), None)],
                                    "location_id int, borough string, zone string, service_zone string, "
                                    "valid_from timestamp_ntz, valid_to timestamp_ntz")
    fact = fact_as_of_pickup(trips, history)
    assert "SortMergeJoin" not in plan(fact)
    assert sorted((r.pu_location_id, r.pu_zone) for r in fact.collect()) == [(0, None), (1, "z"), (2, None)]


def test_only_the_maxima_of_keys_whose_rows_differ_are_joined(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4KB")
    feed = spark.range(5000).selectExpr("id as key", "id % 7 as measure").union(
        spark.createDataFrame([(1, 9), (2, None)], "key long, measure long"))
    kept = keep_group_maxima(feed, ["key"], ["measure"])
    rows = {r.key: r.measure for r in kept.collect()}
    spark.conf.set(setting, before)
    assert len(rows) == 5000 and rows[1] == 9 and rows[2] == 2
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()


def test_stored_trips_are_not_shuffled_for_the_few_that_arrive_late(spark, plan):
    def change(second: int, kind: str, batch: str) -> dict:
        return {**dict.fromkeys(CHANGES.names), "vendor_id": 1, "pu_location_id": 1, "do_location_id": 1,
                "taxi_type": "green", "pickup_datetime": dt.datetime(2020, 1, 1, 0, 0, second),
                "pickup_month": dt.date(2020, 1, 1), "kind": kind, "batch": batch}

    stored = spark.createDataFrame([change(s, "trip", "2020-01") for s in range(5)], CHANGES)
    late = spark.createDataFrame([change(3, "trip", "2020-02")], CHANGES)
    found = changes_of(late, stored)
    assert "SortMergeJoin" not in plan(found)
    assert [r.pickup_datetime.second for r in found.collect()] == [3]
    current = current_trips(stored.union(spark.createDataFrame([change(3, "replaced", "2020-02")], CHANGES)))
    assert "SortMergeJoin" not in plan(current)
    assert sorted(r.pickup_datetime.second for r in current.collect()) == [0, 1, 2, 4]


def test_known_trips_are_left_out_as_their_ids_would_be(spark):
    layout = "vendor_id int, pickup_datetime timestamp_ntz, pu_location_id int, do_location_id int, taxi_type string"
    at = dt.datetime(2020, 1, 1, 8, 30, 5)
    known = spark.createDataFrame([(1, at, 4, 5, "green")], layout)
    trips = spark.createDataFrame([
        (1, at.replace(microsecond=250), 4, 5, "green"), (1, at.replace(second=6), 4, 5, "green"),
        (1, at, 4, 5, "yellow"), (None, at, 4, 5, "green")], layout)
    by_id = trips.withColumn("id", trip_id()).join(known.select(trip_id().alias("id")), "id", "left_anti").drop("id")
    left = without_trips(trips, known)
    assert left.count() == 3 and left.exceptAll(by_id).count() == 0


def test_building_the_models_shuffles_no_trips_for_the_few_maxima(spark, plan, monkeypatch):
    folder = new_run_dir(spark, "test-models")

    def raw(column: str) -> str:
        if column.lower().endswith("datetime"):
            return f"timestamp_ntz'2020-01-02 03:04:05' as {column}"
        if column == "trip_distance":  # two lengths of each trip
            return "cast(id div 10 as double) as trip_distance"
        kind = "string" if "flag" in column or "base" in column.lower() else "double"
        return f"cast(id % 10 as {kind}) as {column}"

    for feed, columns in FEED_RAW.items():
        spark.range(20).selectExpr(*map(raw, columns)).write.parquet(f"{folder}/{feed}_tripdata.parquet")
    spark.sql("select 1L locationid, 'b' borough, 'z' zone, 's' service_zone").write.parquet(f"{folder}/taxi_zones.parquet")
    spark.sql("select 1L payment_type, 'Card' description").write.parquet(f"{folder}/payment_types.parquet")
    plans, clean = [], checks.clean_trips

    def cleaned(*args, **kwargs):
        trips = clean(*args, **kwargs)
        plans.append(plan(trips))
        return trips

    monkeypatch.setattr(checks, "clean_trips", cleaned)
    trips = checks.build_models(spark, folder, f"{folder}/models", RowCheckCounts([]))["int_trips"]
    assert "hashpartitioning(vendor_id" not in plans[0]
    assert sorted((r.taxi_type, r.vendor_id, int(r.trip_distance)) for r in trips.collect()) == [
        (taxi, vendor, 1) for taxi in ("green", "yellow") for vendor in range(10)]


def test_stored_rows_are_not_shuffled_to_pick_their_partitions(spark, plan):
    layout = "row int, day date"
    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3), None]
    stored = spark.createDataFrame([(i, day) for i, day in enumerate(days * 2)], layout)
    touched = spark.createDataFrame([(0, days[0]), (0, days[2]), (1, days[2]), (0, None)], layout).select("day").distinct()
    picked = in_partitions(stored, touched, ["day"])
    assert "SortMergeJoin" not in plan(picked)
    assert sorted(r.row for r in picked.collect()) == [0, 2, 3, 4, 6, 7]


def test_only_fine_layouts_gather_their_partitions(spark):
    rows = spark.range(0, 8, 1, 4).select("id")
    layouts = compare_layouts(rows, {"hour": F.lit("a"), "month": F.lit("a")}, new_run_dir(spark, "test-layouts"))
    assert sorted(map(tuple, layouts.collect())) == [("hour", "a", 8, 1), ("month", "a", 8, 4)]


def test_monthly_refreshes_do_not_read_all_raw_trips_again(spark, sf001, monkeypatch):
    read, names = trips.read_table, []
    monkeypatch.setattr(trips, "read_table", lambda *args: names.append(args[-1]) or read(*args))
    monthly_sequence(spark, sf001, new_run_dir(spark, "test-months"), "2019-01", "2019-02")
    assert set(names) == {"payment_types"}


def test_a_month_opens_only_the_files_up_to_it(spark, plan):
    folder = new_run_dir(spark, "test-files")
    # Made-up trips; one file has no month in its name, and there are no green trips.
    rows = spark.createDataFrame([(1, "yellow_2019-02"), (2, "yellow_2019-01"), (3, "yellow"), (4, "yellow_2019-03")],
                                 "VendorID long, source_file string")
    for feed, pickup, some in (("green", "lpep_pickup_datetime", rows.limit(0)), ("yellow", "tpep_pickup_datetime", rows)):
        some.withColumn(pickup, F.lit("2019-01-01").cast("timestamp_ntz")).write.parquet(f"{folder}/{feed}_tripdata.parquet")
    feeds = feeds_by_file_month(spark, folder, f"{folder}/stored")
    opened = {feed: rows.filter("file_month <= '2019-02'") for feed, rows in feeds.items()}
    assert "PartitionFilters: [isnotnull(file_month" in plan(opened["yellow"])
    assert sorted(r.VendorID for r in opened["yellow"].collect()) == [1, 2, 3]
    assert opened["green"].count() == 0
