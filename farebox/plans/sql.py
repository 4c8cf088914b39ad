"""Expected-answer SQL for the staged, cleaned and mart models, as DuckDB text.

These statements state what the models return over the raw tables
registered as views under their own names.  The test-suite runs them in
DuckDB and compares the answers with the Spark jobs; the Spark jobs never use
them.  Each constant is one complete query; the shared model bodies are
composed with ``with_models``.
"""

from __future__ import annotations

_MONEY = "DECIMAL(18,3)"


def _stage_select(cols: list[tuple[str, str, str]]) -> str:
    return ",\n  ".join(
        f"CAST({src} AS {typ}) AS {out}" if typ else f"{src} AS {out}" for out, src, typ in cols)


_GREEN_COLS = [
    ("vendor_id", "VendorID", "INTEGER"), ("rate_code_id", "RatecodeID", "INTEGER"),
    ("pu_location_id", "PULocationID", "INTEGER"), ("do_location_id", "DOLocationID", "INTEGER"),
    ("pickup_datetime", "lpep_pickup_datetime", ""),
    ("dropoff_datetime", "lpep_dropoff_datetime", ""),
    ("store_and_fwd_flag", "store_and_fwd_flag", ""),
    ("passenger_count", "passenger_count", "INTEGER"), ("trip_distance", "trip_distance", _MONEY),
    ("trip_type", "trip_type", "INTEGER"), ("fare_amount", "fare_amount", _MONEY),
    ("extra", "extra", _MONEY), ("mta_tax", "mta_tax", _MONEY),
    ("tip_amount", "tip_amount", _MONEY), ("tolls_amount", "tolls_amount", _MONEY),
    ("ehail_fee", "ehail_fee", _MONEY), ("improvement_surcharge", "improvement_surcharge", _MONEY),
    ("total_amount", "total_amount", _MONEY), ("payment_type", "payment_type", "INTEGER"),
]
_YELLOW_COLS = [
    ("vendor_id", "VendorID", "INTEGER"), ("rate_code_id", "RatecodeID", "INTEGER"),
    ("pu_location_id", "PULocationID", "INTEGER"), ("do_location_id", "DOLocationID", "INTEGER"),
    ("pickup_datetime", "tpep_pickup_datetime", ""),
    ("dropoff_datetime", "tpep_dropoff_datetime", ""),
    ("store_and_fwd_flag", "store_and_fwd_flag", ""),
    ("passenger_count", "passenger_count", "INTEGER"), ("trip_distance", "trip_distance", _MONEY),
    ("fare_amount", "fare_amount", _MONEY), ("extra", "extra", _MONEY),
    ("mta_tax", "mta_tax", _MONEY), ("tip_amount", "tip_amount", _MONEY),
    ("tolls_amount", "tolls_amount", _MONEY),
    ("improvement_surcharge", "improvement_surcharge", _MONEY),
    ("total_amount", "total_amount", _MONEY), ("payment_type", "payment_type", "INTEGER"),
]
_FHV_COLS = [
    ("dispatching_base_num", "dispatching_base_num", ""),
    ("pu_location_id", "PUlocationID", "INTEGER"), ("do_location_id", "DOlocationID", "INTEGER"),
    ("pickup_datetime", "pickup_datetime", ""), ("dropoff_datetime", "dropOff_datetime", ""),
    ("sr_flag", "SR_Flag", "VARCHAR"),
    ("affiliated_base_number", "Affiliated_base_number", ""),
]

STAGE_GREEN_BODY = (
    "SELECT DISTINCT\n  " + _stage_select(_GREEN_COLS)
    + "\nFROM green_tripdata WHERE VendorID IS NOT NULL AND total_amount >= 0")
STAGE_YELLOW_BODY = (
    "SELECT DISTINCT\n  " + _stage_select(_YELLOW_COLS)
    + "\nFROM yellow_tripdata WHERE VendorID IS NOT NULL AND total_amount >= 0")
STAGE_FHV_BODY = (
    "SELECT DISTINCT\n  " + _stage_select(_FHV_COLS)
    + "\nFROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL")

_UNION_LIST = ("vendor_id, rate_code_id, pu_location_id, do_location_id, pickup_datetime, "
               "dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance")
_AMOUNTS_HEAD = "fare_amount, extra, mta_tax, tip_amount, tolls_amount"
UNION_BODY = f"""
SELECT {_UNION_LIST}, trip_type, {_AMOUNTS_HEAD}, ehail_fee, improvement_surcharge,
       total_amount, payment_type, 'green' AS taxi_type
FROM stg_green
UNION ALL
SELECT {_UNION_LIST}, CAST(1 AS INTEGER) AS trip_type, {_AMOUNTS_HEAD},
       CAST(0 AS {_MONEY}) AS ehail_fee, improvement_surcharge, total_amount, payment_type,
       'yellow' AS taxi_type
FROM stg_yellow"""

_IDENTIFIED = """md5(vendor_id || '-' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') || '-' ||
           pu_location_id || '-' || do_location_id || '-' || taxi_type) AS trip_id,
       t.* EXCLUDE (payment_type), CAST(ifnull(payment_type, 0) AS INTEGER) AS payment_type,
       ifnull((SELECT any_value(p.description) FROM payment_types p
               WHERE p.payment_type = t.payment_type), 'Unknown') AS payment_type_description"""

# A trip's row stays when no row of the same trip beats it in any of the four measures.
CLEAN_BODY = f"""
SELECT {_IDENTIFIED}
FROM unioned t
WHERE vendor_id + pu_location_id + do_location_id + passenger_count + trip_distance
      + total_amount IS NOT NULL
  AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND taxi_type IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM unioned o
    WHERE (o.vendor_id, o.pickup_datetime, o.pu_location_id, o.do_location_id, o.taxi_type)
        = (t.vendor_id, t.pickup_datetime, t.pu_location_id, t.do_location_id, t.taxi_type)
      AND (o.dropoff_datetime > t.dropoff_datetime OR o.trip_distance > t.trip_distance
           OR o.total_amount > t.total_amount OR o.passenger_count > t.passenger_count))"""

FACT_BODY = """
SELECT c.trip_id, c.vendor_id, c.rate_code_id, c.pu_location_id, c.do_location_id,
       c.pickup_datetime, c.dropoff_datetime,
       date_diff('minute', date_trunc('minute', c.pickup_datetime),
                 date_trunc('minute', c.dropoff_datetime)) AS trip_duration_minutes,
       c.store_and_fwd_flag, c.passenger_count, c.trip_distance, c.trip_type, c.taxi_type,
       c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
       c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description,
       pz.borough AS pu_borough, pz.zone AS pu_zone, pz.service_zone AS pu_service_zone,
       dz.borough AS do_borough, dz.zone AS do_zone, dz.service_zone AS do_service_zone
FROM clean c
LEFT JOIN taxi_zones pz ON pz.locationid = c.pu_location_id
LEFT JOIN taxi_zones dz ON dz.locationid = c.do_location_id"""

ROLLUP_BODY = f"""
SELECT coalesce(f.pu_zone, 'Unknown') AS pu_zone,
       CAST(date_trunc('month', f.pickup_datetime) AS DATE) AS revenue_month, f.taxi_type,
       CAST(sum(f.total_amount) AS {_MONEY}) AS total_revenue_monthly,
       count(f.trip_id) AS total_trips_monthly,
       CAST(sum(f.passenger_count) AS DOUBLE) / count(f.passenger_count)
           AS avg_passenger_count_monthly,
       CAST(sum(f.trip_distance) AS DOUBLE) / count(f.trip_distance)
           AS avg_trip_distance_monthly
FROM fact f
GROUP BY f.pu_zone, CAST(date_trunc('month', f.pickup_datetime) AS DATE), f.taxi_type"""

_MODEL_CHAIN = [
    ("stg_green", STAGE_GREEN_BODY),
    ("stg_yellow", STAGE_YELLOW_BODY),
    ("unioned", UNION_BODY),
    ("clean", CLEAN_BODY),
    ("fact", FACT_BODY),
    ("rollup", ROLLUP_BODY),
]


_CTE_NAMES = [n for n, _ in _MODEL_CHAIN]


def model_ctes(upto: str, prefix: str = "", green: str = "green_tripdata",
               yellow: str = "yellow_tripdata") -> list[str]:
    """CTE definitions of the model chain up to ``upto``, names prefixed.

    ``green`` and ``yellow`` replace the raw tables, e.g. by a filtered subquery.
    """
    import re

    chain = _MODEL_CHAIN[: _CTE_NAMES.index(upto) + 1]
    out = []
    for name, body in chain:
        text = body.replace("FROM green_tripdata", f"FROM {green}").replace(
            "FROM yellow_tripdata", f"FROM {yellow}")
        for other in _CTE_NAMES:
            text = re.sub(rf"\bFROM {other}\b", f"FROM {prefix}{other}", text)
            text = re.sub(rf"\bJOIN {other}\b", f"JOIN {prefix}{other}", text)
        out.append(f"{prefix}{name} AS ({text}\n)")
    return out


def with_models(final: str, upto: str) -> str:
    """``final`` preceded by the model chain up to and including ``upto``."""
    return "WITH " + ",\n".join(model_ctes(upto)) + "\n" + final


def _files_before(table: str, month: str, inclusive: bool = False) -> str:
    op = "<=" if inclusive else "<"
    return (f"(SELECT * FROM {table} WHERE regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1)"
            f" {op} '{month}')")


STAGE_GREEN_SQL = STAGE_GREEN_BODY
STAGE_YELLOW_SQL = STAGE_YELLOW_BODY
STAGE_FHV_SQL = STAGE_FHV_BODY
FHV_COUNT_SQL = f"SELECT count(*) AS n_rows FROM ({STAGE_FHV_BODY})"
UNION_TRIPS_SQL = with_models("SELECT * FROM unioned", "unioned")
CLEAN_TRIPS_SQL = with_models("SELECT * FROM clean", "clean")
TRIP_KEY_AUDIT_SQL = with_models(
    "SELECT count(*) AS total_rows, count(DISTINCT trip_id) AS distinct_trip_ids FROM clean",
    "clean")
DIM_ZONES_SQL = """
SELECT CAST(locationid AS INTEGER) AS location_id, borough, zone, service_zone
FROM taxi_zones"""
FACT_TRIPS_SQL = with_models("SELECT * FROM fact", "fact")
DIM_VENDORS_SQL = with_models("""
SELECT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies, LLC.'
                      WHEN 2 THEN 'VeriFone Inc.' WHEN 4 THEN 'Unknown' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM fact)""", "fact")
MONTHLY_ZONE_REVENUE_SQL = with_models("SELECT * FROM rollup", "rollup")
ROLLUP_ROW_COUNT_SQL = with_models("SELECT count(*) AS n_rows FROM rollup", "rollup")
YEARLY_ZONE_REVENUE_SQL = with_models(f"""
SELECT pu_zone, CAST(sum(total_revenue_monthly) AS {_MONEY}) AS total_revenue,
       CAST(row_number() OVER (ORDER BY sum(total_revenue_monthly) DESC NULLS LAST, pu_zone)
            AS INTEGER) AS rank
FROM rollup
WHERE taxi_type = 'green' AND revenue_month >= DATE '2019-01-01'
  AND revenue_month < DATE '2020-01-01'
GROUP BY pu_zone""", "rollup")
TRIPS_IN_MONTH_SQL = with_models("""
SELECT CAST(sum(total_trips_monthly) AS BIGINT) AS total_trips FROM rollup
WHERE taxi_type = 'green' AND revenue_month = DATE '2019-10-01'""", "rollup")
PIVOT_MONTHLY_REVENUE_SQL = with_models("""
SELECT pu_zone, revenue_month,
       max(CASE WHEN taxi_type = 'green' THEN total_revenue_monthly END) AS green_revenue,
       max(CASE WHEN taxi_type = 'yellow' THEN total_revenue_monthly END) AS yellow_revenue
FROM rollup GROUP BY pu_zone, revenue_month""", "rollup")

SHORT_TRIPS_COUNT_SQL = """
SELECT count(*) AS short_trips FROM green_tripdata
WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '2019-11-01' AND TIMESTAMP '2019-12-01'
  AND trip_distance <= 1"""
DAILY_DISTANCE_RANK_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, sum(trip_distance) AS total_distance,
       CAST(row_number() OVER (ORDER BY sum(trip_distance) DESC NULLS LAST,
                                        CAST(lpep_pickup_datetime AS DATE)) AS INTEGER) AS rank
FROM green_tripdata
WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '2019-11-01' AND TIMESTAMP '2019-12-01'
  AND trip_distance < 100
GROUP BY CAST(lpep_pickup_datetime AS DATE)"""
ZONE_REVENUE_ON_DAY_SQL = """
SELECT z.zone, sum(g.total_amount) AS total_amount,
       CAST(row_number() OVER (ORDER BY sum(g.total_amount) DESC NULLS LAST, z.zone)
            AS INTEGER) AS rank
FROM green_tripdata g JOIN taxi_zones z ON g.PULocationID = z.locationid
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2019-11-18'
  AND g.lpep_pickup_datetime < TIMESTAMP '2019-11-19'
GROUP BY z.zone"""
TOP_TIP_DROPOFF_ZONES_SQL = """
SELECT pz.zone AS pu_zone, dz.zone AS do_zone, max(g.tip_amount) AS max_tip,
       CAST(row_number() OVER (ORDER BY max(g.tip_amount) DESC NULLS LAST, dz.zone)
            AS INTEGER) AS rank
FROM green_tripdata g
JOIN taxi_zones pz ON g.PULocationID = pz.locationid
JOIN taxi_zones dz ON g.DOLocationID = dz.locationid
WHERE pz.zone = (SELECT zone FROM taxi_zones WHERE locationid = 161)
GROUP BY pz.zone, dz.zone"""
ZERO_FARE_COUNT_SQL = """
SELECT count(*) AS zero_fare_trips FROM yellow_tripdata WHERE fare_amount = 0"""
VENDORS_BETWEEN_DATES_SQL = """
SELECT DISTINCT VendorID FROM yellow_tripdata
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2020-03-01' AND TIMESTAMP '2020-03-15'"""

# Incremental refreshes ------------------------------------------------------

_PRIOR_AND_BATCH = (
    model_ctes("fact", "p_", _files_before("green_tripdata", "2020-01"),
               _files_before("yellow_tripdata", "2020-01"))
    + model_ctes("fact", "b_"))

REFRESH_FACT_INCREMENTAL_SQL = "WITH " + ",\n".join(_PRIOR_AND_BATCH) + """
SELECT * FROM p_fact
UNION ALL
SELECT * FROM b_fact
WHERE (SELECT max(pickup_datetime) FROM p_fact) IS NULL
   OR pickup_datetime > (SELECT max(pickup_datetime) FROM p_fact)"""

HIGH_WATER_DROPPED_ROWS_SQL = "WITH " + ",\n".join(_PRIOR_AND_BATCH) + """
SELECT b.trip_id, b.taxi_type, b.pickup_datetime,
       CASE WHEN b.pickup_datetime = h.high THEN 'equal' ELSE 'late' END AS reason
FROM b_fact b, (SELECT max(pickup_datetime) AS high FROM p_fact) h
WHERE b.pickup_datetime <= h.high
  AND NOT EXISTS (SELECT 1 FROM p_fact p WHERE p.trip_id = b.trip_id)"""

FACT_ADD_NEW_COLUMNS_SQL = "WITH " + ",\n".join(_PRIOR_AND_BATCH) + """
SELECT *, CAST(NULL AS DATE) AS pickup_date FROM p_fact
UNION ALL
SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date FROM b_fact b
WHERE NOT EXISTS (SELECT 1 FROM p_fact p WHERE p.trip_id = b.trip_id)"""


def _sequence_ctes(first: str = "2019-01", last: str = "2020-12") -> list[str]:
    """Facts of files up to each month, the running high-water mark, and the grown fact."""
    months, y, m = [], int(first[:4]), int(first[5:7])
    while f"{y:04d}-{m:02d}" <= last:
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    ctes: list[str] = []
    for i, month in enumerate(months):
        ctes += model_ctes("fact", f"m{i:02d}_",
                           _files_before("green_tripdata", month, inclusive=True),
                           _files_before("yellow_tripdata", month, inclusive=True))
    marks = " UNION ALL ".join(
        f"SELECT {i} AS k, max(pickup_datetime) AS mx FROM m{i:02d}_fact"
        for i in range(len(months)))
    ctes.append(f"marks AS ({marks})")
    parts = ["SELECT * FROM m00_fact"]
    for i in range(1, len(months)):
        high = f"(SELECT max(mx) FROM marks WHERE k < {i})"
        parts.append(f"SELECT * FROM m{i:02d}_fact WHERE {high} IS NULL "
                     f"OR pickup_datetime > {high}")
    ctes.append("seq_fact AS (" + "\nUNION ALL\n".join(parts) + ")")
    return ctes


MONTHLY_FACT_REFRESH_SEQUENCE_SQL = "WITH " + ",\n".join(_sequence_ctes()) + """
SELECT * FROM seq_fact"""

INCREMENTAL_ROLLUP_REFRESH_SQL = "WITH " + ",\n".join(_sequence_ctes()) + "\n" + (
    ROLLUP_BODY.replace("FROM fact f", "FROM seq_fact f"))


# Checks ---------------------------------------------------------------------

def _with(final: str, *extra: str, upto: str = "fact") -> str:
    return "WITH " + ",\n".join(model_ctes(upto) + list(extra)) + "\n" + final


CHECK_NOT_NULL_SQL = _with("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM fact"
    for c in ("trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "taxi_type",
              "total_amount")))
CHECK_UNIQUE_SQL = _with("""
SELECT trip_id, count(*) AS n_rows FROM fact WHERE trip_id IS NOT NULL
GROUP BY trip_id HAVING count(*) > 1""")
CHECK_ACCEPTED_VALUES_SQL = _with("""
SELECT 'payment_type' AS column_name, CAST(payment_type AS VARCHAR) AS value, count(*) AS n_rows
FROM clean WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY payment_type
UNION ALL
SELECT 'taxi_type', taxi_type, count(*) FROM clean
WHERE taxi_type IS NOT NULL AND taxi_type NOT IN ('yellow', 'green') GROUP BY taxi_type""",
                                  upto="clean")
CHECK_RELATIONSHIPS_SQL = _with("""
SELECT 'pu_location_id' AS column_name, pu_location_id AS location_id, count(*) AS n_rows
FROM fact f WHERE pu_location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.locationid = f.pu_location_id)
GROUP BY pu_location_id
UNION ALL
SELECT 'do_location_id', do_location_id, count(*) FROM fact f WHERE do_location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.locationid = f.do_location_id)
GROUP BY do_location_id""")
CHECK_UNIQUE_COMBINATION_SQL = _with("""
SELECT pu_zone, revenue_month, taxi_type, count(*) AS n_rows FROM rollup
GROUP BY pu_zone, revenue_month, taxi_type HAVING count(*) > 1""", upto="rollup")

# The trip-fact contract: column, type, position.
ENFORCE_FACT_CONTRACT_SQL = """
SELECT column_name, data_type, CAST(position AS INTEGER) AS position FROM (VALUES
 ('trip_id', 'string', 1), ('vendor_id', 'int', 2), ('rate_code_id', 'int', 3),
 ('pu_location_id', 'int', 4), ('do_location_id', 'int', 5),
 ('pickup_datetime', 'timestamp_ntz', 6), ('dropoff_datetime', 'timestamp_ntz', 7),
 ('trip_duration_minutes', 'bigint', 8), ('store_and_fwd_flag', 'string', 9),
 ('passenger_count', 'int', 10), ('trip_distance', 'decimal(18,3)', 11),
 ('trip_type', 'int', 12), ('taxi_type', 'string', 13), ('fare_amount', 'decimal(18,3)', 14),
 ('extra', 'decimal(18,3)', 15), ('mta_tax', 'decimal(18,3)', 16),
 ('tip_amount', 'decimal(18,3)', 17), ('tolls_amount', 'decimal(18,3)', 18),
 ('ehail_fee', 'decimal(18,3)', 19), ('improvement_surcharge', 'decimal(18,3)', 20),
 ('total_amount', 'decimal(18,3)', 21), ('payment_type', 'int', 22),
 ('payment_type_description', 'string', 23), ('pu_borough', 'string', 24),
 ('pu_zone', 'string', 25), ('pu_service_zone', 'string', 26), ('do_borough', 'string', 27),
 ('do_zone', 'string', 28), ('do_service_zone', 'string', 29)
) t(column_name, data_type, position)"""

_FHV_CTE = f"stg_fhv AS ({STAGE_FHV_BODY}\n)"
CUSTOM_EXPECTATIONS_SQL = _with("""
SELECT 'flag_y_or_n' AS expectation,
       count(*) FILTER (WHERE store_and_fwd_flag IS NOT NULL
                          AND store_and_fwd_flag NOT IN ('Y', 'N')) AS failing_rows FROM fact
UNION ALL SELECT 'dropoff_after_pickup', count(*) FILTER (WHERE dropoff_datetime < pickup_datetime)
FROM fact
UNION ALL SELECT 'duration_within_day', count(*) FILTER (WHERE trip_duration_minutes > 1440)
FROM fact
UNION ALL SELECT 'base_number_pattern',
       count(*) FILTER (WHERE NOT regexp_full_match(dispatching_base_num, 'B[0-9]{5}'))
FROM stg_fhv""", _FHV_CTE)

# Reports over the fact ---------------------------------------------------------

_MONTH = "CAST(date_trunc('month', pickup_datetime) AS DATE)"
ZONE_PAIR_FLOWS_SQL = _with(f"""
SELECT {_MONTH} AS pickup_month, pu_location_id, do_location_id, taxi_type,
       count(*) AS n_trips, CAST(sum(total_amount) AS {_MONEY}) AS total_revenue,
       CAST(sum(trip_duration_minutes) AS DOUBLE) / count(trip_duration_minutes)
           AS avg_duration_minutes
FROM fact GROUP BY {_MONTH}, pu_location_id, do_location_id, taxi_type""")
DAILY_FEED_SUMMARY_SQL = _with(f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, count(*) AS n_trips,
       CAST(sum(total_amount) AS {_MONEY}) AS total_revenue,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_trip_distance,
       CAST(sum(trip_duration_minutes) AS DOUBLE) / count(trip_duration_minutes)
           AS avg_duration_minutes,
       count(*) FILTER (WHERE trip_distance = 0) AS n_zero_distance
FROM fact GROUP BY CAST(pickup_datetime AS DATE), taxi_type""")
PAYMENT_MIX_MONTHLY_SQL = _with(f"""
SELECT pickup_month, taxi_type, payment_type_description, n_trips,
       CAST(n_trips AS DOUBLE)
         / CAST(sum(n_trips) OVER (PARTITION BY pickup_month, taxi_type) AS DOUBLE) AS share
FROM (SELECT {_MONTH} AS pickup_month, taxi_type, payment_type_description, count(*) AS n_trips
      FROM fact GROUP BY {_MONTH}, taxi_type, payment_type_description)""")
BOROUGH_MONTHLY_REVENUE_SQL = _with(f"""
SELECT coalesce(pu_borough, 'Unknown') AS pu_borough, {_MONTH} AS revenue_month, taxi_type,
       CAST(sum(total_amount) AS {_MONEY}) AS total_revenue, count(*) AS n_trips
FROM fact GROUP BY coalesce(pu_borough, 'Unknown'), {_MONTH}, taxi_type""")
VENDOR_MONTHLY_REVENUE_SQL = _with(f"""
SELECT vendor_id, {_MONTH} AS pickup_month, taxi_type,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies, LLC.'
                      WHEN 2 THEN 'VeriFone Inc.' WHEN 4 THEN 'Unknown' END AS vendor_name,
       count(*) AS n_trips, CAST(sum(total_amount) AS {_MONEY}) AS total_revenue,
       CAST(sum(tip_amount) AS {_MONEY}) AS total_tips
FROM fact GROUP BY vendor_id, {_MONTH}, taxi_type""")
NEST_TRIPS_BY_ZONE_DAY_SQL = _with("""
SELECT pu_location_id, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       list({'trip_id': trip_id, 'pickup_datetime': pickup_datetime,
             'dropoff_datetime': dropoff_datetime, 'do_location_id': do_location_id,
             'total_amount': total_amount}
            ORDER BY pickup_datetime ASC NULLS FIRST, trip_id ASC NULLS FIRST,
                     dropoff_datetime ASC NULLS FIRST, do_location_id ASC NULLS FIRST,
                     total_amount ASC NULLS FIRST) AS trips
FROM fact GROUP BY pu_location_id, CAST(pickup_datetime AS DATE)""")

# Trip keys ---------------------------------------------------------------------

_KEYS_NOT_NULL = " AND ".join(f"{k} IS NOT NULL" for k in
                              ["vendor_id", "pickup_datetime", "pu_location_id",
                               "do_location_id", "taxi_type"])
_LATEST_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "dropoff_datetime", "total_amount", "trip_distance", "passenger_count", "rate_code_id",
    "store_and_fwd_flag", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "payment_type"])
DEDUPLICATE_TRIPS_LATEST_SQL = _with(
    f"SELECT {_IDENTIFIED} FROM picked t",
    f"""ranked AS (SELECT *, row_number() OVER (
        PARTITION BY vendor_id, pickup_datetime, pu_location_id, do_location_id, taxi_type
        ORDER BY {_LATEST_ORDER}) AS rn FROM unioned WHERE {_KEYS_NOT_NULL})""",
    "picked AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)", upto="unioned")
DUPLICATE_TRIP_REPORT_SQL = _with("""
SELECT vendor_id, pickup_datetime, pu_location_id, do_location_id, taxi_type,
       sum(sent) AS n_rows, sum(stayed) AS n_kept
FROM (SELECT vendor_id, pickup_datetime, pu_location_id, do_location_id, taxi_type,
             1 AS sent, 0 AS stayed FROM unioned
      UNION ALL
      SELECT vendor_id, pickup_datetime, pu_location_id, do_location_id, taxi_type, 0, 1 FROM clean)
WHERE vendor_id + pu_location_id + do_location_id IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY ALL HAVING sum(sent) > 1""", upto="clean")

# Reports over raw feeds ------------------------------------------------------------

_FILE_MONTH = r"regexp_extract(source_file, '(\d{4}-\d{2})', 1)"
_FEED = "regexp_extract(source_file, '^(.*?)_tripdata', 1)"
LATE_ROWS_BY_FILE_SQL = f"""
WITH s AS (
  SELECT source_file, tpep_pickup_datetime AS pickup FROM yellow_tripdata
  UNION ALL SELECT source_file, lpep_pickup_datetime FROM green_tripdata
  UNION ALL SELECT source_file, pickup_datetime FROM fhv_tripdata),
m AS (SELECT source_file, pickup, {_FILE_MONTH} AS file_month,
             CAST({_FILE_MONTH} || '-01' AS DATE) AS first_day,
             CAST(date_trunc('month', pickup) AS DATE) AS pm FROM s)
SELECT source_file, {_FEED} AS feed, file_month, count(*) AS n_rows,
       count(*) FILTER (WHERE pm < first_day) AS n_earlier,
       count(*) FILTER (WHERE pm > first_day) AS n_later,
       CAST(max(CASE WHEN pm < first_day
                     THEN date_diff('day', CAST(pickup AS DATE), first_day) END) AS INTEGER)
           AS max_lag_days
FROM m GROUP BY source_file, file_month"""
FHV_BASE_MONTHLY_SQL = f"""
WITH {_FHV_CTE}
SELECT upper(trim(dispatching_base_num)) AS dispatching_base_num, {_MONTH} AS pickup_month,
       count(*) AS n_trips, count(*) FILTER (WHERE sr_flag = '1') AS n_shared,
       count(pu_location_id) AS n_known_pickup_zone,
       count(DISTINCT affiliated_base_number) AS n_affiliates
FROM stg_fhv GROUP BY upper(trim(dispatching_base_num)), {_MONTH}"""
SOURCE_FRESHNESS_SQL = """
WITH n AS (
  SELECT 'yellow' AS feed, max(tpep_pickup_datetime) AS newest_pickup FROM yellow_tripdata
  UNION ALL SELECT 'green', max(lpep_pickup_datetime) FROM green_tripdata
  UNION ALL SELECT 'fhv', max(pickup_datetime) FROM fhv_tripdata),
a AS (SELECT feed, newest_pickup,
             CAST(date_diff('microsecond', newest_pickup, TIMESTAMP '2021-01-01 00:00:00')
                  AS DOUBLE) / 3600000000.0 AS age_hours FROM n)
SELECT feed, newest_pickup, age_hours,
       CASE WHEN age_hours > 24 THEN 'error' WHEN age_hours > 6 THEN 'warn' ELSE 'pass' END
           AS status
FROM a"""


def _rejects(feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, source_file, reason, count(*) AS n_rows FROM (
  SELECT source_file, CASE WHEN VendorID IS NULL THEN 'no_vendor'
                           WHEN total_amount IS NULL THEN 'no_total'
                           WHEN total_amount < 0 THEN 'negative_total' END AS reason
  FROM {feed}_tripdata)
WHERE reason IS NOT NULL GROUP BY source_file, reason"""


STAGING_REJECTS_SQL = _rejects("green") + "\nUNION ALL\n" + _rejects("yellow")

# Zone lookup over time -------------------------------------------------------------

_ZONE_ROWS = """r AS (SELECT DISTINCT CAST(locationid AS INTEGER) AS location_id, borough, zone,
                           service_zone, exported_at FROM zone_revisions)"""
ZONE_HISTORY_SNAPSHOT_SQL = f"""
WITH {_ZONE_ROWS},
e AS (SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS seq
      FROM (SELECT DISTINCT exported_at FROM r)),
x AS (SELECT r.*, e.seq FROM r JOIN e USING (exported_at)),
f AS (SELECT *, CASE WHEN lag(seq) OVER w = seq - 1
                      AND lag(borough) OVER w IS NOT DISTINCT FROM borough
                      AND lag(zone) OVER w IS NOT DISTINCT FROM zone
                      AND lag(service_zone) OVER w IS NOT DISTINCT FROM service_zone
                     THEN 0 ELSE 1 END AS st
      FROM x WINDOW w AS (PARTITION BY location_id ORDER BY seq)),
g AS (SELECT *, sum(st) OVER (PARTITION BY location_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver FROM f),
runs AS (SELECT location_id, ver, borough, zone, service_zone,
                min(exported_at) AS valid_from, max(seq) AS last_seq
         FROM g GROUP BY location_id, ver, borough, zone, service_zone)
SELECT runs.location_id, runs.borough, runs.zone, runs.service_zone, runs.valid_from,
       e.exported_at AS valid_to, e.exported_at IS NULL AS is_current
FROM runs LEFT JOIN e ON e.seq = runs.last_seq + 1"""
COMPARE_ZONE_EXPORTS_SQL = f"""
WITH {_ZONE_ROWS},
a AS (SELECT * FROM r WHERE exported_at = (SELECT min(exported_at) FROM r)),
b AS (SELECT * FROM r WHERE exported_at = (SELECT max(exported_at) FROM r)),
j AS (SELECT coalesce(a.location_id, b.location_id) AS location_id,
             a.location_id IS NOT NULL AS in_a, b.location_id IS NOT NULL AS in_b,
             a.borough AS old_borough, a.zone AS old_zone, a.service_zone AS old_service_zone,
             b.borough AS new_borough, b.zone AS new_zone, b.service_zone AS new_service_zone
      FROM a FULL OUTER JOIN b ON a.location_id = b.location_id)
SELECT location_id,
       CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_a AND in_b THEN list_filter([
           CASE WHEN old_borough IS DISTINCT FROM new_borough THEN 'borough' END,
           CASE WHEN old_zone IS DISTINCT FROM new_zone THEN 'zone' END,
           CASE WHEN old_service_zone IS DISTINCT FROM new_service_zone THEN 'service_zone' END],
           lambda x: x IS NOT NULL) ELSE CAST([] AS VARCHAR[]) END AS changed_columns,
       old_borough, old_zone, old_service_zone, new_borough, new_zone, new_service_zone
FROM j
WHERE NOT in_a OR NOT in_b OR old_borough IS DISTINCT FROM new_borough
   OR old_zone IS DISTINCT FROM new_zone OR old_service_zone IS DISTINCT FROM new_service_zone"""
MERGE_UPSERT_ZONES_SQL = f"""
WITH {_ZONE_ROWS},
b AS (SELECT location_id, borough, zone, service_zone FROM r
      WHERE exported_at = (SELECT max(exported_at) FROM r))
SELECT CAST(locationid AS INTEGER) AS location_id, borough, zone, service_zone FROM taxi_zones
WHERE CAST(locationid AS INTEGER) NOT IN (SELECT location_id FROM b)
UNION ALL SELECT * FROM b"""

# Layouts and loads -------------------------------------------------------------------

LOAD_RAW_TABLES_SQL = "SELECT * EXCLUDE (source_file) FROM yellow_tripdata"
INGEST_TRIPS_TO_SQL_SQL = "SELECT * EXCLUDE (source_file) FROM green_tripdata"
WAREHOUSE_LOAD_PARTITIONED_SQL = """
SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_day FROM yellow_tripdata"""
PARTITIONED_COPY_COUNT_SQL = "SELECT count(*) AS n_rows FROM yellow_tripdata"
WRITE_MONTH_PARTITIONED_SQL = """
SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM yellow_tripdata"""
RECLUSTER_PARTITIONS_SQL = WAREHOUSE_LOAD_PARTITIONED_SQL

_DATA_LINE = "line_number > 1 AND regexp_replace(line, '\\r$', '') <> ''"
AUDIT_LOAD_SQL = f"""
WITH exp AS (
  SELECT 'green_tripdata_' || strftime(m, '%Y-%m') || '.csv' AS source_file,
         strftime(m, '%Y-%m') AS file_month
  FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2021-07-01', INTERVAL 1 MONTH) t(m)),
pres AS (
  SELECT source_file, count(*) FILTER (WHERE {_DATA_LINE}) AS data_lines FROM tripdata_csv
  WHERE starts_with(source_file, 'green_tripdata_')
    AND {_FILE_MONTH} BETWEEN '2020-01' AND '2021-07'
  GROUP BY source_file)
SELECT coalesce(exp.source_file, pres.source_file) AS source_file,
       coalesce(exp.file_month, regexp_extract(pres.source_file, '(\\d{{4}}-\\d{{2}})', 1))
           AS file_month,
       pres.source_file IS NOT NULL AS present,
       CAST(coalesce(pres.data_lines, 0) AS BIGINT) AS data_lines
FROM exp FULL OUTER JOIN pres ON exp.source_file = pres.source_file"""

_YELLOW_LAYOUT = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                  "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
                  "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra",
                  "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                  "total_amount", "congestion_surcharge"]
_GREEN_LAYOUT = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                 "store_and_fwd_flag", "RatecodeID", "PULocationID", "DOLocationID",
                 "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
                 "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
                 "total_amount", "payment_type", "trip_type", "congestion_surcharge"]
_FIELDS = "len(string_split(regexp_replace({0}, '\"[^\"]*\"', '', 'g'), ','))"
CSV_SCHEMA_DRIFT_REPORT_SQL = f"""
WITH l AS (SELECT source_file, line_number, regexp_replace(line, '\\r$', '') AS line
           FROM tripdata_csv),
h AS (SELECT source_file, {_FEED} AS feed,
             list_transform(string_split(line, ','), lambda x: trim(x)) AS header,
             {_FIELDS.format('line')} AS header_n
      FROM l WHERE line_number = 1),
d AS (SELECT source_file, {_FIELDS.format('line')} AS n FROM l
      WHERE line_number > 1 AND line <> ''),
s AS (SELECT d.source_file, count(*) AS data_lines,
             count(*) FILTER (WHERE d.n < h.header_n) AS short_lines,
             count(*) FILTER (WHERE d.n > h.header_n) AS long_lines
      FROM d LEFT JOIN h ON d.source_file = h.source_file GROUP BY d.source_file),
decl AS (SELECT 'yellow' AS feed, {_YELLOW_LAYOUT!r} AS layout
         UNION ALL SELECT 'green', {_GREEN_LAYOUT!r})
SELECT f.source_file, coalesce(h.feed, regexp_extract(f.source_file, '^(.*?)_tripdata', 1))
           AS feed,
       CAST(h.header_n AS INTEGER) AS header_columns,
       coalesce(list_filter(h.header, lambda x: NOT list_contains(
           list_transform(decl.layout, lambda y: lower(y)), lower(x))), CAST([] AS VARCHAR[]))
           AS extra_columns,
       coalesce(list_filter(decl.layout, lambda x: NOT list_contains(
           list_transform(h.header, lambda y: lower(y)), lower(x))), CAST([] AS VARCHAR[]))
           AS missing_columns,
       CAST(coalesce(s.data_lines, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(s.short_lines, 0) AS BIGINT) AS short_lines,
       CAST(coalesce(s.long_lines, 0) AS BIGINT) AS long_lines
FROM (SELECT DISTINCT source_file FROM tripdata_csv) f
LEFT JOIN h ON f.source_file = h.source_file
LEFT JOIN decl ON decl.feed = h.feed
LEFT JOIN s ON f.source_file = s.source_file"""
