"""Declared schemas of the raw input tables.

Readers never infer types: each table is read with the schema below, so a
malformed file fails loudly instead of silently changing a column's type.
Timestamps are naive local wall-clock times (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()

def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


YELLOW_TRIPS = _struct(
    [
        ("VendorID", T.IntegerType()),
        ("tpep_pickup_datetime", TS),
        ("tpep_dropoff_datetime", TS),
        ("passenger_count", T.IntegerType()),
        ("trip_distance", T.DoubleType()),
        ("RatecodeID", T.IntegerType()),
        ("store_and_fwd_flag", T.StringType()),
        ("PULocationID", T.IntegerType()),
        ("DOLocationID", T.IntegerType()),
        ("payment_type", T.IntegerType()),
        ("fare_amount", T.DoubleType()),
        ("extra", T.DoubleType()),
        ("mta_tax", T.DoubleType()),
        ("tip_amount", T.DoubleType()),
        ("tolls_amount", T.DoubleType()),
        ("improvement_surcharge", T.DoubleType()),
        ("total_amount", T.DoubleType()),
        ("congestion_surcharge", T.DoubleType()),
    ]
)

GREEN_TRIPS = _struct(
    [
        ("VendorID", T.IntegerType()),
        ("lpep_pickup_datetime", TS),
        ("lpep_dropoff_datetime", TS),
        ("store_and_fwd_flag", T.StringType()),
        ("RatecodeID", T.IntegerType()),
        ("PULocationID", T.IntegerType()),
        ("DOLocationID", T.IntegerType()),
        ("passenger_count", T.IntegerType()),
        ("trip_distance", T.DoubleType()),
        ("fare_amount", T.DoubleType()),
        ("extra", T.DoubleType()),
        ("mta_tax", T.DoubleType()),
        ("tip_amount", T.DoubleType()),
        ("tolls_amount", T.DoubleType()),
        ("ehail_fee", T.DoubleType()),
        ("improvement_surcharge", T.DoubleType()),
        ("total_amount", T.DoubleType()),
        ("payment_type", T.IntegerType()),
        ("trip_type", T.IntegerType()),
        ("congestion_surcharge", T.DoubleType()),
    ]
)

FHV_TRIPS = _struct(
    [
        ("dispatching_base_num", T.StringType()),
        ("pickup_datetime", TS),
        ("dropoff_datetime", TS),
        ("PULocationID", T.IntegerType()),
        ("DOLocationID", T.IntegerType()),
        ("SR_Flag", T.IntegerType()),
    ]
)

TAXI_ZONES = _struct(
    [
        ("LocationID", T.IntegerType()),
        ("Borough", T.StringType()),
        ("Zone", T.StringType()),
        ("service_zone", T.StringType()),
    ]
)

POINT = T.StructType([T.StructField("x", T.DoubleType(), True), T.StructField("y", T.DoubleType(), True)])

ZONE_SHAPES = _struct(
    [
        ("OBJECTID", T.IntegerType()),
        ("Shape_Leng", T.DoubleType()),
        ("Shape_Area", T.DoubleType()),
        ("zone", T.StringType()),
        ("LocationID", T.IntegerType()),
        ("borough", T.StringType()),
        ("shape_seq", T.IntegerType()),
        ("rings", T.ArrayType(T.ArrayType(POINT))),
    ]
)

WEATHER_PAYLOADS = _struct(
    [
        ("fetch_id", T.LongType()),
        ("fetched_at", TS),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
        ("timezone", T.StringType()),
        ("payload", T.StringType()),
    ]
)

# The part of a weather payload the jobs read.  Readings are declared as text
# so that a non-numeric reading such as "n/a" parses, then becomes null on cast.
WEATHER_PAYLOAD_BODY = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField(name, T.ArrayType(T.StringType()), True)
                    for name in (
                        "time",
                        "temperature_2m",
                        "precipitation",
                        "snowfall",
                        "wind_speed_10m",
                        "visibility",
                    )
                ]
            ),
            True,
        )
    ]
)

RAW_TABLES = {
    "yellow_trips": YELLOW_TRIPS,
    "green_trips": GREEN_TRIPS,
    "fhv_trips": FHV_TRIPS,
    "taxi_zones": TAXI_ZONES,
    "zone_shapes": ZONE_SHAPES,
    "weather_payloads": WEATHER_PAYLOADS,
}

# Pickup and drop-off columns of each trip feed.
FEED_TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropoff_datetime"),
}

FEED_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}
