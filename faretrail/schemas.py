"""Column layouts of the three inputs and of the labelled trip table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of a reported trip, in file order.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("store_and_forward", T.StringType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("pickup_h3_index", T.StringType()),
        T.StructField("dropoff_h3_index", T.StringType()),
        T.StructField("taxi_id", T.IntegerType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# The cell lookup and the forget list arrive as text files with a header.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("h3_index", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("location_id", T.StringType()),
    ]
)
ZONE_COLUMNS = [f.name for f in ZONE_SCHEMA.fields]

FORGET_SCHEMA = T.StructType([T.StructField("taxi_id", T.StringType())])

# Labels appended by geocoding, in output order.
LABEL_COLUMNS = ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"]
GEOCODED_COLUMNS = TRIP_COLUMNS + LABEL_COLUMNS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
