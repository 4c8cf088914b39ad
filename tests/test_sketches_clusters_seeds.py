"""Route summaries, files clustered by several columns, lookups and headers of CSV files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.plans import loads, marts, reports, seeds, warehouse
from farebox.session import new_run_dir


def test_distinct_routes_from_monthly_summaries(spark, sf01):
    routes = {}
    fact = marts.build_fact(spark, sf01).select(
        F.expr("year(pickup_datetime) * 12 + month(pickup_datetime) - 1").alias("m"), "pu_location_id", "do_location_id")
    for m, pickup, dropoff in fact.distinct().collect():
        routes.setdefault(m, set()).add((pickup, dropoff))
    found = reports.distinct_routes_rolling_year_job(spark, sf01).collect()
    assert {r.pickup_month.year * 12 + r.pickup_month.month - 1 for r in found} == set(routes)
    for r in found:
        now = r.pickup_month.year * 12 + r.pickup_month.month - 1
        year = len(set().union(*(v for m, v in routes.items() if now - 12 < m <= now)))
        ever = len(set().union(*(v for m, v in routes.items() if m <= now)))
        assert abs(r.routes_year - year) <= 0.05 * year and abs(r.routes_to_date - ever) <= 0.05 * ever


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_a_filter_on_any_cluster_column_skips_files(spark, request, folder):
    data = request.getfixturevalue(folder)
    n = spark.read.parquet(f"{data}/yellow_tripdata.parquet").count()
    for r in warehouse.cluster_by_several_columns_job(spark, data).collect():
        assert r.n_rows == n and r.n_files >= 64 and 0 < r.read_share <= 0.6


def test_read_share_counts_enclosing_files(spark):
    rows = spark.createDataFrame([(i, i * 7 % 50 if i % 9 else None, i % 3) for i in range(200)], "a int, b int, c int")
    stored = warehouse.cluster_by_columns(rows, ["a", "b"], f"{new_run_dir(spark, 'test')}/t", 8)
    assert stored.exceptAll(rows).count() == 0 and rows.exceptAll(stored).count() == 0
    files = {}
    for r in stored.select("*", F.col("_metadata.file_path").alias("file")).collect():
        files.setdefault(r.file, []).append(r)
    for r in warehouse.file_spans(stored, ["a", "b", "c"]).collect():
        spans = [[v for v in (x[r.column_name] for x in f) if v is not None] for f in files.values()]
        values = {v for s in spans for v in s}
        share = sum(bool(s) and min(s) <= v <= max(s) for v in values for s in spans) / len(values) / len(files)
        assert (r.n_rows, r.n_files) == (200, len(files)) and abs(r.read_share - share) < 1e-9


def test_lookup_text_stays_as_written(spark, tmp_path):
    texts = ["NA", "N/A", "", " both ends ", "null", 'say "hi", twice', "back\\slash\\", "two\nlines", "Z\u00fcrich", "1"]
    lines = ["payment_type,description"] + ['"%d","%s"' % (i, t.replace('"', '""')) for i, t in enumerate(texts)]
    (tmp_path / "good.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "bad.csv").write_text("\n".join([*lines, '"3","again"']) + "\n")
    (tmp_path / "null.csv").write_text("\n".join([*lines, ',"nothing"']) + "\n")
    target = f"{new_run_dir(spark, 'test')}/payments"
    for _ in range(2):
        found = seeds.load_lookup(spark, str(tmp_path / "good.csv"), seeds.PAYMENTS, target, "payment_type")
        assert sorted(map(tuple, found.collect())) == list(enumerate(texts))
    for name in ("bad.csv", "null.csv"):
        with pytest.raises(seeds.SeedRefused):
            seeds.load_lookup(spark, str(tmp_path / name), seeds.PAYMENTS, target, "payment_type")
    assert spark.read.parquet(target).count() == len(texts)


def test_files_with_reordered_columns_keep_values_under_their_names(spark):
    files = {"green_tripdata_2020-01.csv": ["a,b,c", "1,x,2.5", "2,y,"], "green_tripdata_2020-02.csv": ["b,a", "z,3"]}
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "source_file string, line_number long, line string")
    target = f"{new_run_dir(spark, 'test')}/green"
    loads.convert_csv(spark, lines, "green", target).collect()
    found = loads.read_converted(spark, target).select("a", "b", "c").collect()
    assert sorted(map(tuple, found)) == [(1, "x", 2.5), (2, "y", None), (3, "z", None)]
