"""Builders for small hand-made trip, lookup and forget-list tables."""

from __future__ import annotations

from datetime import datetime

from faretrail.schemas import FORGET_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA

# Invented cell ids (hex text) used by the hand-made trips below.
CELL_A = "8b2a100d2172fff"
CELL_B = "8b2a100d3790fff"
CELL_C = "8b2a100e250dfff"


def cell_decimal(hex_text: str) -> str:
    return str(int(hex_text, 16))


def trip(**values) -> tuple:
    """One trip row; unspecified columns take plausible defaults."""
    row = {
        "vendor_id": 1,
        "tpep_pickup_datetime": datetime(2015, 1, 20, 8, 0, 0),
        "tpep_dropoff_datetime": datetime(2015, 1, 20, 8, 10, 0),
        "passenger_count": 1,
        "trip_distance": 1.5,
        "pickup_longitude": -73.98,
        "pickup_latitude": 40.75,
        "rate_code_id": 1,
        "store_and_forward": "N",
        "dropoff_longitude": -73.95,
        "dropoff_latitude": 40.77,
        "payment_type": 1,
        "fare_amount": 8.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 1.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 10.3,
        "pickup_h3_index": CELL_A,
        "dropoff_h3_index": CELL_B,
        "taxi_id": 1,
    }
    unknown = set(values) - set(row)
    if unknown:
        raise KeyError(unknown)
    row.update(values)
    return tuple(row[f.name] for f in TRIP_SCHEMA.fields)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def zones_df(spark, rows):
    """rows: (h3_index, zone, borough, location_id) text tuples."""
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def forget_df(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], FORGET_SCHEMA)


def standard_zones(spark):
    """Three invented zones in two invented boroughs."""
    return zones_df(
        spark,
        [
            (cell_decimal(CELL_A), "Alder Point", "North", "1"),
            (cell_decimal(CELL_B), "Birch Yard", "North", "2"),
            (cell_decimal(CELL_C), "Cedar Field", "South", "3"),
        ],
    )
