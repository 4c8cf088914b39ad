"""The revenue mart from CSV text and the measured tip model, against plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same
from farebox import schemas as S
from farebox.plans import csv_mart, ml, sql
from farebox.session import new_run_dir

WHOLE = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count",
         "payment_type", "trip_type")


def _value(name, text):
    if text in (None, ""):
        return None
    if name in WHOLE:
        number = decimal.Decimal(text)
        if number != int(number):
            raise ValueError(text)
        return int(number)
    if name.endswith("datetime"):
        return dt.datetime.fromisoformat(text)
    return text if name == "store_and_fwd_flag" else float(text)


def accepted_rows(lines, feed):
    """Each file read by its own header; lines with a failing value are left out."""
    headers = {f: [n.strip().lower() for n in line.rstrip("\r").split(",")]
               for f, n, line in lines if n == 1}
    out = []
    for file, number, line in lines:
        line = line.rstrip("\r")
        if number == 1 or not line or not file.startswith(feed):
            continue
        fields = dict(zip(headers[file], next(csv.reader([line]))))
        try:
            out.append({n: _value(n, fields.get(n.lower())) for n in S.FEED_RAW[feed]})
        except (ValueError, decimal.InvalidOperation):
            pass
    return out


def _types(feed):
    def kind(name):
        if name in WHOLE:
            return pa.int64()
        if name.endswith("datetime"):
            return pa.timestamp("us")
        return pa.string() if name == "store_and_fwd_flag" else pa.float64()
    return pa.schema([(n, kind(n)) for n in S.FEED_RAW[feed]])


def test_revenue_from_csv_equals_the_models_over_rows_read_in_python(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/tripdata_csv.parquet")
    lines = list(zip(*(table[c].to_pylist() for c in ("source_file", "line_number", "line"))))
    for feed in ("green", "yellow"):
        rows = pa.Table.from_pylist(accepted_rows(lines, feed), schema=_types(feed))
        assert len(rows)
        pq.write_table(rows, tmp_path / f"{feed}_tripdata.parquet")
    for name in ("taxi_zones", "payment_types"):
        pq.write_table(pq.read_table(f"{sf001}/{name}.parquet"), tmp_path / f"{name}.parquet")
    assert_same(csv_mart.csv_to_revenue_mart_job(spark, sf001), str(tmp_path),
                sql.MONTHLY_ZONE_REVENUE_SQL)


def test_values_follow_the_header_of_their_own_file(spark):
    # Made-up lines: reordered, added, missing and repeated columns, and values of a wrong type.
    lines = spark.createDataFrame([
        ("a.csv", 1, " Fare_Amount,vendorid , note\r"), ("a.csv", 2, "2.5,1.0,\"x, y\"\r"),
        ("a.csv", 3, "abc,1,z"), ("a.csv", 4, "3"), ("a.csv", 5, ""), ("a.csv", 6, "1,2,,surplus"),
        ("b.csv", 1, "VendorID,VendorID,fare_amount"), ("b.csv", 2, "7,8,"), ("c.csv", 1, "other"),
        ("c.csv", 2, "9")], "source_file string, line_number long, line string")
    parsed = csv_mart.parse_by_header(lines, csv_mart.file_headers(lines), ["VendorID", "fare_amount"])
    assert parsed.columns[4:] == ["VendorID", "fare_amount", "note", "other"]
    assert {(r.source_file, r.line_number): tuple(r)[2:] for r in parsed.collect()} == {
        ("a.csv", 2): (None, None, 1, 2.5, "x, y", None),
        ("a.csv", 3): ("abc,1,z", "fare_amount", 1, None, "z", None),
        ("a.csv", 4): (None, None, None, 3.0, None, None),
        ("a.csv", 6): (None, None, 2, 1.0, None, None),
        ("b.csv", 2): (None, None, 7, None, None, None),
        ("c.csv", 2): (None, None, None, None, None, "9")}


def test_measured_tip_model_beats_the_mean_on_every_later_trip(spark, sf01):
    folder = new_run_dir(spark, "tips")
    yellow = spark.read.parquet(f"{sf01}/yellow_tripdata.parquet")
    got = ml.tip_model_metrics(yellow, folder).first()
    tips = duckdb.sql(f"""SELECT tpep_pickup_datetime < '2020-01-01', tip_amount
        FROM '{sf01}/yellow_tripdata.parquet' WHERE tip_amount IS NOT NULL""").fetchall()
    train = [tip for early, tip in tips if early]
    test = [tip for early, tip in tips if not early]
    mean = sum(train) / len(train)
    assert (got.n_train, got.n_test) == (len(train), len(test))
    assert spark.read.parquet(folder).count() == len(test)
    assert got.baseline_rmse == pytest.approx(
        math.sqrt(sum((t - mean) ** 2 for t in test) / len(test)))
    assert 0 < got.model_rmse <= 0.8 * got.baseline_rmse, got
