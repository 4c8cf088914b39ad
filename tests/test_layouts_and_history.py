"""Layouts, nested parts, inferred types and zone versions, against plain-Python answers."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.plans import csv_types, marts, reports, staging, trips, warehouse, zones


@pytest.fixture(params=["sf001", "odd"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_parts_join_to_the_whole_day(spark, data):
    fact = marts.written_fact(spark, data)
    whole = {r[:2]: r.trips for r in reports.nest_trips_by_zone_day(fact).select(
        "pu_location_id", "pickup_date", "trips").collect()}
    joined = defaultdict(list)
    for r in reports.nest_trips_in_parts(fact, 2).orderBy("part_no").collect():
        assert r.n_trips == len(r.trips) <= 2 and r.day_trips == len(whole[r[:2]])
        assert r.part_no * 2 == len(joined[r[:2]])
        joined[r[:2]] += r.trips
    assert joined == whole


def test_every_layout_counts_every_row(spark, data):
    distances = [r[0] for r in spark.read.parquet(f"{data}/yellow_tripdata.parquet")
                 .select("trip_distance").collect()]
    layouts = defaultdict(Counter)
    for r in warehouse.partition_scheme_layouts_job(spark, data).collect():
        assert r.n_files >= 1
        layouts[r.scheme][r.partition_value] += r.n_rows
    assert {s: c.total() for s, c in layouts.items()} == dict.fromkeys(
        ["hour", "month", "year", "ingestion_day", "distance_range"], len(distances))
    assert layouts["distance_range"] == Counter(
        "none" if d is None else str(int(d // 10 * 10)) for d in distances)


def test_zone_demand_counts_every_trip(spark, data):
    found = reports.zone_demand_all_feeds_job(spark, data).collect()
    expected = Counter()
    fhv = staging.stage_fhv_job(spark, data).selectExpr("pickup_datetime", "pu_location_id", "'fhv'")
    fact = trips.clean_trips_job(spark, data).select("pickup_datetime", "pu_location_id", "taxi_type")
    for at, zone, feed in fact.union(fhv).collect():
        expected[at.date().replace(day=1), zone, feed] += 1
    assert {(r.pickup_month, r.pu_location_id, f): n for r in found
            for f in ("yellow", "green", "fhv") if (n := r[f"{f}_trips"])} == expected


def test_types_inferred_from_all_lines(spark):
    """The lines are made up for the test."""
    files = {"green_tripdata_2020-01.csv": ["A,b,when,none", "1,2,2020-01-01 00:00:00,", "", "-3,4,,"],
             "green_tripdata_2020-02.csv": ["b,a,When", "1.0,N/A,2020-02-30 00:00:00,9\r", "2"],
             "yellow_tripdata_2020-02.csv": ["a", "99999999999999999999"]}
    lines = spark.createDataFrame([(f, i, line) for f, text in files.items() for i, line in enumerate(text, 1)],
                                  "source_file string, line_number long, line string")
    found = csv_types.with_previous_types(csv_types.inferred_types(lines)).orderBy("source_file", "position")
    assert [tuple(r)[1:] for r in found.collect()] == [
        (1, "A", "bigint", None), (2, "b", "bigint", None), (3, "when", "timestamp", None),
        (4, "none", "string", None), (1, "b", "double", "bigint"), (2, "a", "string", "bigint"),
        (3, "When", "string", "timestamp"), (1, "a", "double", None)]


def test_fact_takes_the_zone_version_of_the_pickup(spark, data):
    versions = defaultdict(list)
    for v in zones.zone_history_snapshot_job(spark, data).collect():
        versions[v.location_id].append(v)

    def zone(location, at):
        return next((v.zone for v in versions[location]
                     if v.valid_from <= at and (v.valid_to is None or at < v.valid_to)), None)

    found = zones.fact_zones_as_of_pickup_job(spark, data).collect()
    expected = trips.clean_trips_job(spark, data).collect()
    assert Counter((r.trip_id, r.pu_zone, r.do_zone) for r in found) == Counter(
        (r.trip_id, zone(r.pu_location_id, r.pickup_datetime), zone(r.do_location_id, r.pickup_datetime))
        for r in expected)


def test_replacing_the_fact_leaves_nothing_old(spark, sf001, tmp_path):
    fact, path = marts.written_fact(spark, sf001), f"{tmp_path}/fact"
    marts.store_fact(fact.selectExpr("*", "1 as outdated"), path, new_columns=True)
    marts.show_fact(spark, path, "replaced_trips")
    kept = fact.filter("pickup_datetime >= '2020-06-01'")
    broken = kept.withColumn("trip_id", F.raise_error(F.lit("stopped halfway")).cast("string"))
    with pytest.raises(Exception, match="stopped halfway"):
        marts.replace_fact(broken, "replaced_trips")
    assert spark.table("replaced_trips").filter("outdated = 1").count() == fact.count()
    marts.replace_fact(kept, "replaced_trips")
    for _ in range(2):
        found = spark.table("replaced_trips").drop(marts.FACT_PARTITION)
        assert found.columns == fact.columns and Counter(found.collect()) == Counter(kept.collect())
        marts.replace_fact(found, "replaced_trips")
