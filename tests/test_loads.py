"""CSV loads checked against a plain-Python reading of the same lines.

A plain-Python version parses each line with the ``csv`` module, applies the
declared types and the insert-only rule file by file, in load order.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.plans import loads
from farebox.session import new_run_dir
from farebox.sources.csv_text import bad_lines, parse_lines

LAYOUT = S.YELLOW_CSV_TYPES


def _typed(text, kind):
    """Python reading of one field; raises ValueError when it fails its type."""
    if text is None:
        return None
    name = type(kind).__name__
    if name == "StringType":
        return text
    if name == "LongType":
        d = decimal.Decimal(text)
        if d != d.to_integral_value():
            raise ValueError(text)
        return int(d)
    if name == "TimestampType":
        return dt.datetime.fromisoformat(text)
    d = decimal.Decimal(text)
    if not d.is_finite():
        raise ValueError(text)
    return d.quantize(decimal.Decimal("0.000000001"))


def python_rows(lines, layout=LAYOUT):
    """(file, line_number, typed values or None, bad column) per data line."""
    out = []
    for source_file, line_number, line in lines:
        line = line[:-1] if line.endswith("\r") else line
        if line_number == 1 or line == "":
            continue
        fields = next(csv.reader([line]))
        fields = [f if f != "" else None for f in fields]
        fields = (fields + [None] * len(layout))[: len(layout)]
        values, bad = [], None
        for (name, kind), text in zip(layout, fields):
            try:
                values.append(_typed(text, kind))
            except (ValueError, decimal.InvalidOperation, ArithmeticError):
                values.append(None)
                bad = bad or name
        out.append((source_file, line_number, line, values, bad))
    return out


def row_id(values):
    idx = {name: i for i, (name, _) in enumerate(LAYOUT)}
    parts = []
    for name in S.CSV_HASH_COLUMNS["yellow"]:
        v = values[idx[name]]
        if isinstance(v, dt.datetime):
            v = v.strftime("%Y-%m-%d %H:%M:%S")
        parts.append("" if v is None else str(v))
    return hashlib.md5("".join(parts).encode()).digest()


def sequential_load(rows_by_file):
    """Insert-only loads of files one after another: hash -> rows of its first file."""
    target, seen = [], set()
    for _, rows in rows_by_file:
        new = [r for r in rows if row_id(r) not in seen]
        seen.update(row_id(r) for r in new)
        target.extend(new)
    return target


def _lines_table(data_dir):
    table = pq.read_table(f"{data_dir}/tripdata_csv.parquet").to_pylist()
    return sorted((r["source_file"], r["line_number"], r["line"]) for r in table)


def _spark_values(df):
    cols = [name for name, _ in LAYOUT]
    out = []
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            if isinstance(v, dt.datetime):
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append((bytes(r["unique_row_id"]), tuple(vals)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bad_lines_match_python_reading(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = _lines_table(data_dir)
    expected = set()
    for feed, layout in S.CSV_LAYOUTS.items():
        mine = [x for x in lines if x[0].startswith(f"{feed}_")]
        expected |= {(f, n, line, bad) for f, n, line, _, bad in python_rows(mine, layout) if bad}
    got = {(r[0], r[1], r[2], r[3]) for r in loads.csv_bad_lines_job(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backfill_equals_loading_months_in_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = [x for x in _lines_table(data_dir) if x[0].startswith("yellow_tripdata_")]
    files = sorted({f for f, _, _ in lines})
    by_file = [(f, [v for _, _, _, v, bad in python_rows([x for x in lines if x[0] == f])
                    if not bad]) for f in files]
    expected = sorted(((row_id(v), tuple(v)) for v in sequential_load(by_file)), key=repr)
    got = _spark_values(loads.backfill_months_csv_job(spark, data_dir))
    assert got == expected


def test_month_load_is_idempotent(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/tripdata_csv.parquet").filter(
        F.col("source_file") == "yellow_tripdata_2020-01.csv")
    target = f"{new_run_dir(spark, 'test_month_load')}/yellow"
    loads.load_lines(spark, lines, "yellow", target, ["source_file"])
    first = loads.read_warehouse(spark, target, "yellow").count()
    loads.load_lines(spark, lines, "yellow", target, ["source_file"])
    assert loads.read_warehouse(spark, target, "yellow").count() == first
    by_day = spark.read.parquet(target).select("pickup_day").distinct().count()
    assert by_day > 1


def test_quoted_surplus_and_short_lines(spark):
    # Made-up lines for the test: a quoted field with a comma, a surplus field,
    # a short line, whole-number text and a value failing its type.
    header = ",".join(name for name, _ in LAYOUT)
    good = "1,2020-01-01 10:00:00,2020-01-01 10:05:00,1.0,1.5,1,N,10,20,1,5,0,0.5,1,0,0.3,7.3,2.5"
    text = [
        (1, header),
        (2, good + ",surplus"),
        (3, "2,2020-01-01 11:00:00,2020-01-01 11:05:00"),
        (4, '"1",2020-01-01 12:00:00,2020-01-01 12:05:00,"1,5",1,1,N,10,20,1,5,0,0.5,1,0,0.3,7,0'),
        (5, "1,2020-01-01 12:00:00,2020-01-01 12:05:00,1.5,1,1,N,10,20,1,5,0,0.5,1,0,0.3,7,0\r"),
        (6, ""),
    ]
    lines = spark.createDataFrame(
        [("yellow_tripdata_2020-01.csv", n, t, dt.datetime(2020, 2, 1)) for n, t in text],
        "source_file string, line_number bigint, line string, landed_at timestamp_ntz")
    parsed = parse_lines(lines, "yellow")
    bad = {r["line_number"]: r["bad_column"] for r in bad_lines(parsed).collect()}
    assert bad == {4: "passenger_count", 5: "passenger_count"}
    ok = {r["line_number"]: r for r in parsed.filter(F.col("__bad_column").isNull()).collect()}
    assert set(ok) == {2, 3}
    assert ok[2]["passenger_count"] == 1 and ok[2]["congestion_surcharge"] == decimal.Decimal("2.5")
    assert ok[3]["passenger_count"] is None and ok[3]["VendorID"] == "2"


def test_converting_in_two_runs_equals_one_run(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/tripdata_csv.parquet")
    target = f"{new_run_dir(spark, 'test_convert')}/green"
    early = lines.filter(F.col("source_file") < "green_tripdata_2020-07")
    first = {r["source_month"]: r["n_rows"] for r in
             loads.convert_csv(spark, early, "green", target).collect()}
    second = loads.convert_csv(spark, lines, "green", target).collect()
    again = {r["source_month"]: (r["n_rows"], r["converted_now"]) for r in second}
    for month, n in first.items():
        assert again[month] == (n, False)
    assert any(flag for _, flag in again.values())
    once = f"{new_run_dir(spark, 'test_convert')}/green"
    loads.convert_csv(spark, lines, "green", once)
    compared = [loads.read_converted(spark, t).drop("load") for t in (target, once)]
    assert compared[0].columns == compared[1].columns
    assert compared[0].exceptAll(compared[1]).count() == compared[1].exceptAll(compared[0]).count() == 0
    data = lines.filter(F.col("source_file").startswith("green_") & (F.col("line_number") > 1)
                        & (F.regexp_replace("line", "\r$", "") != "")).count()
    assert compared[0].count() == data
