"""Declared schemas of the impression log and of parsed request payloads."""

from pyspark.sql import types as T

# The seven categorical features that the model encodes, in vector order.
FEATURES = ["os", "network", "appOrSite", "timestamp", "bidfloor", "size", "type"]

# Columns of the labelled impression log, in table order.
IMPRESSION_COLUMNS = [
    "impid", "os", "network", "appOrSite", "timestamp", "bidfloor", "size", "interests",
    "label", "type", "user", "publisher", "media", "exchange", "city",
]

DEVICE_TYPE = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("w", T.LongType()),
    T.StructField("h", T.LongType()),
])

# Fields of one impression as sent by the bidding feed (JSON Lines).
IMPRESSION_JSON_SCHEMA = T.StructType([
    T.StructField("impid", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("appOrSite", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("bidfloor", T.DoubleType()),
    T.StructField("size", T.ArrayType(T.LongType())),
    T.StructField("interests", T.StringType()),
    T.StructField("label", T.BooleanType()),
    T.StructField("type", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("media", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("device", DEVICE_TYPE),
])

# Parsed payload fields, in output order (label is parsed but never trusted when scoring).
PAYLOAD_COLUMNS = [f.name for f in IMPRESSION_JSON_SCHEMA.fields]
