"""Daily peaks, demand forecasts, keyword retrieval and corrections of stored trips, on small rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.plans.corrections import add_batch, read_complete_fact
from farebox.plans.fleet import daily_peaks
from farebox.plans.forecast import forecast_pickups, zone_demand_forecast_job
from farebox.plans.retrieval import question_contexts
from farebox.session import new_run_dir


def test_peaks_run_past_midnight_and_end_before_the_next_trip(spark):
    times = [("2020-01-01 23:00:00", "2020-01-02 00:30:00"), ("2020-01-01 23:10:00", "2020-01-02 00:00:00"),
             ("2020-01-02 00:30:00", "2020-01-02 00:40:00"), ("2020-01-05 10:00:00", "2020-01-05 09:00:00"),
             ("2020-01-05 10:00:00", "2020-01-05 10:00:00"), (None, "2020-01-05 10:00:00")]
    trips = spark.createDataFrame([("green", *t) for t in times], "taxi_type string, a string, b string").select(
        "taxi_type", F.col("a").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("b").cast("timestamp_ntz").alias("dropoff_datetime"))
    found = {r.trip_date: (r.peak_trips, r.peak_at) for r in daily_peaks(trips).collect()}
    assert found == {dt.date(2020, 1, 1): (2, dt.datetime(2020, 1, 1, 23, 10)),
                     dt.date(2020, 1, 2): (1, dt.datetime(2020, 1, 2))}


def test_forecast_beats_last_week(spark, sf01):
    rows = zone_demand_forecast_job(spark, sf01).collect()
    assert len(rows) == 265 * 31 and all(r.forecast >= 0 for r in rows)

    def error(name: str) -> float:
        return math.sqrt(sum((r[name] - r.n_trips) ** 2 for r in rows) / len(rows))

    assert error("forecast") <= 0.85 * error("naive_forecast")
    assert 0.5 <= sum(r.forecast for r in rows) / sum(r.n_trips for r in rows) <= 1.5


def test_forecast_without_history_is_zero(spark):
    history = spark.createDataFrame([], "pu_location_id int, pickup_date date, n_trips long")
    zones = spark.createDataFrame([(1,), (2,)], "locationid long")
    found = forecast_pickups(history, zones, dt.date(2020, 1, 1), 2).collect()
    assert [(r.naive_forecast, r.forecast) for r in found] == [(0, 0.0)] * 4


def test_contexts_equal_scoring_every_passage(spark):
    rng = random.Random(7)
    vocabulary = ["the"] * 60 + ["of"] * 40 + [f"w{i}" for i in range(60)] + ["Ärger", "x-y", "42"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(150)]
    texts += [texts[0], texts[0], "", None]
    asked = [" ".join(rng.choices(vocabulary, k=12)) for _ in range(12)] + ["THE", "ärger!", "unheard", "", None]
    passages = spark.createDataFrame([(i // 2, i % 2, t) for i, t in enumerate(texts)],
                                     "doc_id long, chunk_index int, chunk_text string")
    questions = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")

    def split(text):
        return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]

    counts = [Counter(split(t)) for t in texts]
    held = Counter(w for c in counts for w in c)
    n, mean = len(texts), sum(c.total() for c in counts) / len(texts)
    expected = {}
    for item, text in enumerate(asked):
        scores = [(-round(sum(math.log(1 + (n - held[w] + .5) / (held[w] + .5)) * 2.2 * c[w]
                              / (c[w] + .3 + .9 * c.total() / mean) for w in set(split(text)) if w in c), 6),
                   i // 2, i % 2) for i, c in enumerate(counts)]
        if best := [s for s in sorted(scores) if s[0] < 0][:5]:
            expected[item] = best
    found = question_contexts(questions, passages, new_run_dir(spark, "contexts")).collect()
    assert {r.item_id: [(-p.score, p.doc_id, p.chunk_index) for p in r.passages] for r in found} == expected


def test_corrections_replace_remove_and_restore_a_trip(spark):
    fields = {f.name: f.dataType.simpleString() for f in S.FACT_CONTRACT.fields}
    payments = spark.createDataFrame([(1, "Card")], "payment_type long, description string")
    zones = spark.createDataFrame([(7, "b", "z", "s")], "location_id int, borough string, zone string, service_zone string")
    path, staging = new_run_dir(spark, "corrected"), new_run_dir(spark, "arrived")

    def arrive(batch: str, *rows: tuple) -> list[tuple]:
        """Add trips of (vendor, distance, total, payment code) and give the fact's rows."""
        values = spark.createDataFrame(rows, "vendor_id int, trip_distance double, total_amount double, payment_type int")
        fixed = {"pickup_datetime": "2020-01-01 10:00:00", "dropoff_datetime": "2020-01-01 10:10:00",
                 "pu_location_id": 7, "do_location_id": 7, "passenger_count": 1, "taxi_type": "green"}
        trips = values.select(*[(F.col(c) if c in values.columns else F.lit(fixed.get(c))).cast(fields[c]).alias(c)
                                for c in S.UNION_COLUMNS])
        add_batch(trips.distinct(), payments, zones, path, batch, staging)
        return sorted((r.vendor_id, float(r.trip_distance), float(r.total_amount), r.payment_type)
                      for r in read_complete_fact(spark, path).collect())

    assert arrive("1", (1, 1.0, 5.0, 1), (2, 1.0, 5.0, None)) == [(1, 1.0, 5.0, 1), (2, 1.0, 5.0, 0)]
    # Greater in one measure only: no row holds all maxima, so the first trip vanishes.
    assert arrive("2", (1, 0.5, 6.0, 1), (2, 1.0, 5.0, 0)) == [(2, 1.0, 5.0, 0), (2, 1.0, 5.0, 0)]
    # The row of batch 2 is beaten by a maximum that only batch 1 held.
    assert arrive("3", (1, 0.9, 6.0, 1)) == [(2, 1.0, 5.0, 0)] * 2
    last = [(1, 1.0, 6.0, 1), (2, 1.0, 5.0, 0), (2, 1.0, 5.0, 0)]
    assert arrive("4", (1, 1.0, 6.0, 1)) == last
    assert arrive("2", (1, 0.5, 6.0, 1), (2, 1.0, 5.0, 0)) == last
