"""Declared schemas and column lists of the feed tables and records.

Nothing is inferred: station codes must stay text (leading zeros are part of
the code) and every reader is given its schema up front.
"""

from pyspark.sql import types as T

LOCATION = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

# One element of a poll's `stations` array, as the feed sends it.
STATION = T.StructType(
    [
        T.StructField("brandid", T.StringType()),
        T.StructField("stationid", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("location", LOCATION),
        T.StructField("isAdBlueAvailable", T.BooleanType()),
    ]
)

# One element of a poll's `prices` array.
PRICE = T.StructType(
    [
        T.StructField("stationcode", T.StringType()),
        T.StructField("fueltype", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("lastupdated", T.StringType()),
    ]
)

# A landed poll response with its arrays nested, plus where it came from.
ENVELOPE = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("stations", T.ArrayType(STATION)),
        T.StructField("prices", T.ArrayType(PRICE)),
    ]
)

# Field names of a published record.  Coordinates are flattened with a dot in
# the name, the way the feed's records are serialised.
MESSAGE_FIELDS = [
    "brandid",
    "stationid",
    "brand",
    "name",
    "address",
    "location.latitude",
    "location.longitude",
    "isAdBlueAvailable",
    "code",
    "stationcode",
    "fueltype",
    "price",
    "lastupdated",
]

# Schema used to decode one record object of a message or a saved state file.
MESSAGE_RECORD = T.StructType(
    [
        T.StructField("brandid", T.StringType()),
        T.StructField("stationid", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("location.latitude", T.DoubleType()),
        T.StructField("location.longitude", T.DoubleType()),
        T.StructField("isAdBlueAvailable", T.BooleanType()),
        T.StructField("code", T.StringType()),
        T.StructField("stationcode", T.StringType()),
        T.StructField("fueltype", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("lastupdated", T.StringType()),
    ]
)

# Station columns of a joined record, coordinates flattened.
STATION_COLUMNS = [
    "brandid",
    "stationid",
    "brand",
    "code",
    "name",
    "address",
    "latitude",
    "longitude",
    "isAdBlueAvailable",
]
PRICE_COLUMNS = ["stationcode", "fueltype", "price", "lastupdated"]

# Every value column of a joined record: the station fields, then the price fields.
RECORD_COLUMNS = STATION_COLUMNS + PRICE_COLUMNS

# A cleaned record drops `code`, which equals `stationcode` after the join.
CLEAN_COLUMNS = [c for c in RECORD_COLUMNS if c != "code"]

# Header of a publisher's CSV state file (the record without `code`).
CSV_STATE_HEADER = [
    "brandid",
    "stationid",
    "brand",
    "name",
    "address",
    "location.latitude",
    "location.longitude",
    "isAdBlueAvailable",
    "stationcode",
    "fueltype",
    "price",
    "lastupdated",
]

# An envelope as landed: the folders add feed and cycle.
LANDED_ENVELOPE = T.StructType([*ENVELOPE.fields, T.StructField("feed", T.StringType()), T.StructField("batch_id", T.LongType())])

# How landed files write times: to the microsecond, as the tables hold them.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

KEY = ["stationcode", "fueltype"]

# The group that identifies one observation when deduplicating joined records.
OBSERVATION = ["brand", "stationid", "address", "fueltype", "lastupdated"]

# What the station adds to it: the station columns that cleaning compares.
OBSERVED_STATION = ["stationid", "brand", "address"]
