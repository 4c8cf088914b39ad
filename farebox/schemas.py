"""Column layouts of the feeds, the staged models and the trip-fact contract.

Taxi column names live here and in the models; the operators are generic.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)          # decimal type of staged amounts and distances
WAREHOUSE_NUMERIC = T.DecimalType(38, 9)  # decimal type of the CSV-loaded warehouse tables

# Raw Parquet feed layouts, in file column order (source_file excluded).
YELLOW_RAW = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]
GREEN_RAW = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]
FHV_RAW = [
    "dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID",
    "DOlocationID", "SR_Flag", "Affiliated_base_number",
]

FEED_RAW = {"yellow": YELLOW_RAW, "green": GREEN_RAW, "fhv": FHV_RAW}
FEED_PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime",
               "fhv": "pickup_datetime"}

# Staging maps: (output name, raw name, output type), in output order.
_INT, _TS, _STR = T.IntegerType(), T.TimestampNTZType(), T.StringType()

STAGE_GREEN = [
    ("vendor_id", "VendorID", _INT),
    ("rate_code_id", "RatecodeID", _INT),
    ("pu_location_id", "PULocationID", _INT),
    ("do_location_id", "DOLocationID", _INT),
    ("pickup_datetime", "lpep_pickup_datetime", _TS),
    ("dropoff_datetime", "lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", "store_and_fwd_flag", _STR),
    ("passenger_count", "passenger_count", _INT),
    ("trip_distance", "trip_distance", MONEY),
    ("trip_type", "trip_type", _INT),
    ("fare_amount", "fare_amount", MONEY),
    ("extra", "extra", MONEY),
    ("mta_tax", "mta_tax", MONEY),
    ("tip_amount", "tip_amount", MONEY),
    ("tolls_amount", "tolls_amount", MONEY),
    ("ehail_fee", "ehail_fee", MONEY),
    ("improvement_surcharge", "improvement_surcharge", MONEY),
    ("total_amount", "total_amount", MONEY),
    ("payment_type", "payment_type", _INT),
]

STAGE_YELLOW = [
    ("vendor_id", "VendorID", _INT),
    ("rate_code_id", "RatecodeID", _INT),
    ("pu_location_id", "PULocationID", _INT),
    ("do_location_id", "DOLocationID", _INT),
    ("pickup_datetime", "tpep_pickup_datetime", _TS),
    ("dropoff_datetime", "tpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", "store_and_fwd_flag", _STR),
    ("passenger_count", "passenger_count", _INT),
    ("trip_distance", "trip_distance", MONEY),
    ("fare_amount", "fare_amount", MONEY),
    ("extra", "extra", MONEY),
    ("mta_tax", "mta_tax", MONEY),
    ("tip_amount", "tip_amount", MONEY),
    ("tolls_amount", "tolls_amount", MONEY),
    ("improvement_surcharge", "improvement_surcharge", MONEY),
    ("total_amount", "total_amount", MONEY),
    ("payment_type", "payment_type", _INT),
]

STAGE_FHV = [
    ("dispatching_base_num", "dispatching_base_num", _STR),
    ("pu_location_id", "PUlocationID", _INT),
    ("do_location_id", "DOlocationID", _INT),
    ("pickup_datetime", "pickup_datetime", _TS),
    ("dropoff_datetime", "dropOff_datetime", _TS),
    ("sr_flag", "SR_Flag", _STR),
    ("affiliated_base_number", "Affiliated_base_number", _STR),
]

# The unioned trip layout: staged green columns, then taxi_type.
UNION_COLUMNS = [name for name, _, _ in STAGE_GREEN] + ["taxi_type"]

TRIP_KEY = ["vendor_id", "pickup_datetime", "pu_location_id", "do_location_id", "taxi_type"]
TRIP_MEASURES = ["dropoff_datetime", "trip_distance", "total_amount", "passenger_count"]

CLEAN_COLUMNS = (
    ["trip_id"]
    + [c for c in UNION_COLUMNS if c not in ("payment_type", "taxi_type")]
    + ["taxi_type", "payment_type", "payment_type_description"]
)

_MONEY_COLS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
               "improvement_surcharge", "total_amount"]

# The enforced trip-fact contract, in contract order.
FACT_CONTRACT = T.StructType(
    [
        T.StructField("trip_id", _STR),
        T.StructField("vendor_id", _INT),
        T.StructField("rate_code_id", _INT),
        T.StructField("pu_location_id", _INT),
        T.StructField("do_location_id", _INT),
        T.StructField("pickup_datetime", _TS),
        T.StructField("dropoff_datetime", _TS),
        T.StructField("trip_duration_minutes", T.LongType()),
        T.StructField("store_and_fwd_flag", _STR),
        T.StructField("passenger_count", _INT),
        T.StructField("trip_distance", MONEY),
        T.StructField("trip_type", _INT),
        T.StructField("taxi_type", _STR),
    ]
    + [T.StructField(c, MONEY) for c in _MONEY_COLS]
    + [
        T.StructField("payment_type", _INT),
        T.StructField("payment_type_description", _STR),
        T.StructField("pu_borough", _STR),
        T.StructField("pu_zone", _STR),
        T.StructField("pu_service_zone", _STR),
        T.StructField("do_borough", _STR),
        T.StructField("do_zone", _STR),
        T.StructField("do_service_zone", _STR),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_CONTRACT.fields]

# Columns the fact declares not null.
FACT_NOT_NULL = ["trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "taxi_type",
                 "total_amount"]

ROLLUP_COLUMNS = ["pu_zone", "revenue_month", "taxi_type", "total_revenue_monthly",
                  "total_trips_monthly", "avg_passenger_count_monthly",
                  "avg_trip_distance_monthly"]

# Declared CSV layouts (positional) with the types of the warehouse CSV loads.
_BIG, _NUM = T.LongType(), WAREHOUSE_NUMERIC
_ZTS = T.TimestampType()
YELLOW_CSV_TYPES = [
    ("VendorID", _STR), ("tpep_pickup_datetime", _ZTS), ("tpep_dropoff_datetime", _ZTS),
    ("passenger_count", _BIG), ("trip_distance", _NUM), ("RatecodeID", _STR),
    ("store_and_fwd_flag", _STR), ("PULocationID", _STR), ("DOLocationID", _STR),
    ("payment_type", _BIG), ("fare_amount", _NUM), ("extra", _NUM), ("mta_tax", _NUM),
    ("tip_amount", _NUM), ("tolls_amount", _NUM), ("improvement_surcharge", _NUM),
    ("total_amount", _NUM), ("congestion_surcharge", _NUM),
]
GREEN_CSV_TYPES = [
    ("VendorID", _STR), ("lpep_pickup_datetime", _ZTS), ("lpep_dropoff_datetime", _ZTS),
    ("store_and_fwd_flag", _STR), ("RatecodeID", _STR), ("PULocationID", _STR),
    ("DOLocationID", _STR), ("passenger_count", _BIG), ("trip_distance", _NUM),
    ("fare_amount", _NUM), ("extra", _NUM), ("mta_tax", _NUM), ("tip_amount", _NUM),
    ("tolls_amount", _NUM), ("ehail_fee", _NUM), ("improvement_surcharge", _NUM),
    ("total_amount", _NUM), ("payment_type", _BIG), ("trip_type", _STR),
    ("congestion_surcharge", _NUM),
]
CSV_LAYOUTS = {"yellow": YELLOW_CSV_TYPES, "green": GREEN_CSV_TYPES}

# Columns hashed into the warehouse row id, per feed.
CSV_HASH_COLUMNS = {
    "yellow": ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
               "DOLocationID"],
    "green": ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
              "DOLocationID"],
}
CSV_PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
