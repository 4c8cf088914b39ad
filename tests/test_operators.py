"""Operators checked by brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.operators import merge as M
from farebox.operators.quality import ContractViolation, enforce_contract
from farebox.operators.text import chunk_words
from farebox.operators.vectors import top_k_similar
from farebox.plans import marts, ml, reports, retrieval, staging, warehouse, zones
from farebox.schemas import FACT_CONTRACT
from farebox.session import new_run_dir


def python_chunks(text, size, overlap):
    words = [w for w in re.split(r"[ \t\n\r\f\v]+", text or "") if w]
    if not words:
        return []
    step, out, k = size - overlap, [], 0
    while True:
        part = words[k * step: k * step + size]
        out.append((k, " ".join(part), len(part)))
        if k * step + size >= len(words):
            return out
        k += 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chunks_match_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected = sorted((d["doc_id"], *c) for d in docs for c in python_chunks(d["text"], 200, 50))
    got = sorted(tuple(r) for r in retrieval.chunk_documents_job(spark, data_dir).collect())
    assert got == expected


def test_chunk_edges(spark):
    # Made-up texts: no words, exactly one window, one word past it, odd spacing.
    docs = spark.createDataFrame(
        [(1, None), (2, " \t\n"), (3, "a b c d"), (4, "a b c d e"), (5, "x y z\x0bw")],
        "doc_id bigint, text string")
    got = sorted(tuple(r) for r in chunk_words(docs, "doc_id", "text", 4, 2).collect())
    assert got == [(3, 0, "a b c d", 4), (4, 0, "a b c d", 4), (4, 1, "c d e", 3),
                   (5, 0, "x y z w", 3)]


def brute_force_neighbours(rows, k):
    usable = [(i, np.array(v, dtype=np.float64)) for i, v in rows
              if v is not None and all(x is not None for x in v) and any(x != 0 for x in v)]
    out = set()
    for qi, qv in usable:
        scored = []
        for ti, tv in usable:
            if ti == qi or len(tv) != len(qv):
                continue
            scored.append((-(qv @ tv) / (np.linalg.norm(qv) * np.linalg.norm(tv)), ti))
        for rank, (neg, ti) in enumerate(sorted(scored)[:k], start=1):
            out.add((qi, rank, ti, round(-neg, 9)))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_neighbours_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    expected = brute_force_neighbours([(r["vec_id"], r["embedding"]) for r in table], 5)
    got = {(r[0], r[1], r[2], round(r[3], 9))
           for r in retrieval.retrieve_similar_job(spark, data_dir).collect()}
    assert got == expected


def test_neighbours_across_many_blocks(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(60)]
    rows += [(100, [0.0, 0.0, 0.0, 0.0]), (101, [1.0, None, 0.0, 0.0]), (102, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {(r[0], r[1], r[2], round(r[3], 9))
           for r in top_k_similar(df, "vec_id", "embedding", 3, block_rows=7).collect()}
    assert got == brute_force_neighbours(rows, 3)


def test_tip_model_beats_mean_on_held_out_rows(spark, sf01):
    scored = ml.tip_model_job(spark, sf01).filter(F.col("split") == "held_out")
    stats = scored.agg(
        F.avg("tip_amount").alias("mean"),
        F.avg((F.col("tip_amount") - F.col("predicted_tip")) ** 2).alias("mse")).first()
    baseline = scored.agg(F.avg((F.col("tip_amount") - F.lit(stats["mean"])) ** 2)).first()[0]
    assert scored.count() > 100
    assert stats["mse"] < 0.8 * baseline


def test_approx_distinct_within_five_percent(spark, sf01):
    fact = marts.build_fact(spark, sf01)
    exact = fact.groupBy(F.trunc("pickup_datetime", "month").alias("pickup_month")).agg(
        F.count_distinct("trip_id").alias("ids"),
        F.count_distinct("pu_location_id", "do_location_id").alias("routes"))
    both = reports.approx_distinct_trips(fact).join(exact, "pickup_month").collect()
    assert both
    for r in both:
        assert abs(r["approx_distinct_trip_ids"] - r["ids"]) <= 0.05 * r["ids"]
        assert abs(r["approx_distinct_routes"] - r["routes"]) <= 0.05 * r["routes"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dev_sample_is_a_sub_bag(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    staged = staging.stage_green_job(spark, data_dir)
    sample = staging.dev_staging_sample_job(spark, data_dir)
    n = staged.count()
    assert sample.count() == min(500, n)
    assert sample.exceptAll(staged).count() == 0


def test_partition_stats_cover_every_row(spark, sf001):
    stats = warehouse.partition_stats_job(spark, sf001)
    yellow = spark.read.parquet(f"{sf001}/yellow_tripdata.parquet")
    per_day = {r[0]: r[1] for r in yellow.groupBy(F.to_date("tpep_pickup_datetime")).count()
               .collect()}
    got = {r["pickup_day"]: r for r in stats.collect()}
    assert {d: r["n_rows"] for d, r in got.items()} == per_day
    assert all(r["n_files"] >= 1 and r["n_bytes"] > 0 for r in got.values())


def test_recluster_orders_rewritten_files(spark, sf001):
    table = warehouse.recluster_partitions_job(spark, sf001)
    files = table.select(F.input_file_name().alias("f"), "VendorID").collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r["f"], []).append(r["VendorID"])
    for values in by_file.values():
        keyed = [(v is not None, v or 0) for v in values]
        assert keyed == sorted(keyed)


def test_month_partitions_prune(spark, sf001):
    table = warehouse.write_month_partitioned_job(spark, sf001)
    plan = table.filter(F.col("pickup_month") == "2019-03")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in plan


def test_upsert_refuses_ambiguous_batch_and_keeps_target(spark, sf001):
    run = new_run_dir(spark, "test_upsert")
    path = f"{run}/dim"
    zones_dim = marts.dim_zones_job(spark, sf001)
    zones_dim.write.parquet(path)
    # Made-up batch: one id with two different rows.
    batch = spark.createDataFrame([(1, "A", "x", "y"), (1, "B", "x", "y")],
                                  "location_id int, borough string, zone string, "
                                  "service_zone string")
    with pytest.raises(M.MergeRefused):
        zones.upsert_zones(spark, batch, path, f"{run}/_staging")
    assert spark.read.parquet(path).exceptAll(zones_dim).count() == 0


def test_insert_merge_keeps_batch_repeats_and_skips_known_keys(spark):
    run = new_run_dir(spark, "test_insert")
    path = f"{run}/t"
    first = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 1)],
                                  "k int, v string, p int")
    M.merge_insert(spark, first, path, "k", ["p"])
    second = spark.createDataFrame([(1, "changed", 1), (3, "c", 2), (3, "c", 2)],
                                   "k int, v string, p int")
    M.merge_insert(spark, second, path, "k", ["p"], key_determines_partition=True)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect())
    assert got == [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c")]


def test_upsert_replaces_matches_only_in_touched_partitions(spark):
    run = new_run_dir(spark, "test_upsert_parts")
    path = f"{run}/t"
    M.merge_upsert(spark, spark.createDataFrame(
        [(1, "a", 1), (2, "b", 2), (3, "c", 3)], "k int, v string, p int"), path, "k", ["p"],
        f"{run}/_s")
    M.merge_upsert(spark, spark.createDataFrame(
        [(2, "B", 2), (4, "d", 2)], "k int, v string, p int"), path, "k", ["p"], f"{run}/_s")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "p").collect())
    assert got == [(1, "a", 1), (2, "B", 2), (3, "c", 3), (4, "d", 2)]


def test_contract_refuses_missing_extra_and_mistyped(spark, sf001):
    fact = marts.build_fact(spark, sf001)
    with pytest.raises(ContractViolation):
        enforce_contract(fact.drop("trip_id"), FACT_CONTRACT)
    with pytest.raises(ContractViolation):
        enforce_contract(fact.withColumn("extra_col", F.lit(1)), FACT_CONTRACT)
    with pytest.raises(ContractViolation):
        enforce_contract(fact.withColumn("vendor_id", F.col("vendor_id").cast("bigint")),
                         FACT_CONTRACT)
    reordered = fact.select(*reversed(fact.columns))
    assert enforce_contract(reordered, FACT_CONTRACT).columns == fact.columns


def test_duration_counts_minute_boundaries(spark):
    from farebox.functions.time import duration_minutes
    df = spark.sql(
        "select timestamp_ntz'2020-01-01 10:00:59' a, timestamp_ntz'2020-01-01 10:01:01' b, "
        "timestamp_ntz'2020-01-01 10:00:00' c, timestamp_ntz'2020-01-01 10:00:59' d")
    r = df.select(duration_minutes("a", "b"), duration_minutes("c", "d"),
                  duration_minutes("b", "a")).first()
    assert tuple(r) == (1, 0, -1)
    assert not math.isnan(r[0])


def test_csv_files_round_trip(spark, tmp_path):
    # Made-up CSV text: a quoted comma, a short row, a surplus field and a bad number.
    from farebox.sources import scan_csv_declared, scan_csv_inferred
    from pyspark.sql import types as T
    path = tmp_path / "green_tripdata_2020-01.csv"
    path.write_text('a,b,c\n1,"x,y",2.5\n2,z\n3,w,1.0,extra\n4,v,oops\n')
    inferred = scan_csv_inferred(spark, str(path))
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "string",
                                                                         "string"]
    declared = scan_csv_declared(spark, str(path), [("a", T.LongType()), ("b", T.StringType()),
                                                    ("c", T.DoubleType())])
    rows = sorted((r["a"], r["b"], r["c"], r["__bad_column"], r["filename"])
                  for r in declared.collect())
    assert rows == [(1, "x,y", 2.5, None, path.name), (2, "z", None, None, path.name),
                    (3, "w", 1.0, None, path.name), (4, "v", None, "c", path.name)]


def test_partition_schemes(spark):
    from farebox.operators.partitioning import partition_by
    df = spark.sql("select timestamp_ntz'2020-03-04 05:06:07' ts, 17L n")
    assert partition_by(df, "hour", "ts").first()["partition_value"] == "2020-03-04-05"
    assert partition_by(df, "month", "ts").first()["partition_value"] == "2020-03"
    assert partition_by(df, "year", "ts").first()["partition_value"] == 2020
    assert partition_by(df, "integer_range", "n", start=0, end=100,
                        interval=10).first()["partition_value"] == 10
    assert partition_by(df, "integer_range", "n", start=0, end=10,
                        interval=5).first()["partition_value"] is None
