"""Declared schemas of the stored tables and of the data the pipeline moves between steps."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored tables, with the type names they are declared with.
DECLARED = {
    "zones": [("id", "bigint"), ("offset_label", "string"), ("country", "string"), ("city", "string")],
    "zone_info": [
        ("id", "bigint"),
        ("zone_id", "bigint"),
        ("description", "string"),
        ("trivia", "string"),
        ("image_url", "string"),
        ("video_url", "string"),
    ],
    "members": [("id", "bigint"), ("name", "string"), ("email", "string")],
    "forecasts": [
        ("id", "bigint"),
        ("zone_id", "bigint"),
        ("description", "string"),
        ("temperature", "int"),
        ("forecast_date", "date"),
    ],
    "logs": [("id", "bigint"), ("message", "string"), ("logged_at", "timestamp_ntz")],
}

# Tables that carry data the original system only held in flight.
IN_FLIGHT = {
    "forecasts_next": DECLARED["forecasts"],
    "responses": [
        ("seq", "bigint"),
        ("zone_id", "bigint"),
        ("forecast_date", "date"),
        ("fetched_at", "timestamp"),
        ("body", "string"),
        ("error", "string"),
    ],
    "notifications": [("seq", "bigint"), ("channel", "string"), ("received_at", "timestamp"), ("payload", "string")],
}

STORED_TABLES = ("zones", "zone_info", "members", "forecasts", "logs")

# Character limits (Unicode code points) of the declared VARCHAR columns.
TEXT_LIMITS = {
    "zones": {"offset_label": 10, "country": 150, "city": 100},
    "members": {"name": 100, "email": 100},
    "forecasts": {"description": 100},
    "forecasts_next": {"description": 100},
}

# Which column holds the row key of each table.
ROW_KEY = {
    "zones": "id",
    "zone_info": "id",
    "members": "id",
    "forecasts": "id",
    "forecasts_next": "id",
    "logs": "id",
    "responses": "seq",
    "notifications": "seq",
}

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def columns(table: str) -> list[tuple[str, str]]:
    """(column, declared type name) pairs of a known table."""
    if table in DECLARED:
        return DECLARED[table]
    return IN_FLIGHT[table]


def struct(table: str) -> T.StructType:
    """Spark schema of a known table; every column is nullable, as stored."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in columns(table)])


CHANGE_EVENT = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("forecast_id", T.LongType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

BURST = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("first_at", T.TimestampType()),
        T.StructField("last_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)
