"""Reading landed JSON payloads.

A payload is one record as the vendor API sent it, plus the ``pending`` flag
the extractor adds.  It is parsed once into a struct whose fields are the raw
JSON texts of the top-level keys; typed values are derived from those texts.
``json_object_keys`` tells a JSON object from anything else (truncated text,
arrays, scalars) and tells a key holding JSON null from an absent key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level payload keys read by the jobs, over all collections.
PAYLOAD_FIELDS = [
    "id", "day", "timestamp", "pending", "score", "contributors",
    "active_calories", "steps", "equivalent_walking_distance", "high_activity_time",
    "medium_activity_time", "low_activity_time", "sedentary_time",
    "temperature_deviation", "temperature_trend_deviation",
    "spo2_percentage", "breathing_disturbance_index",
    "stress_high", "recovery_high", "day_summary", "level",
    "optimal_bedtime", "recommendation", "status",
    "activity", "calories", "distance", "intensity", "label", "source",
    "start_datetime", "end_datetime", "vo2_max",
    "start_day", "end_day", "episodes",
]

PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS])

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def parse_payload(payload: Column) -> Column:
    """Struct of raw field texts (strings as sent, numbers and objects as JSON text)."""
    return F.from_json(payload, PAYLOAD_SCHEMA)


def payload_keys(payload: Column) -> Column:
    """Top-level key names, or null when the payload is not a JSON object."""
    return F.json_object_keys(payload)


def as_int(text: Column) -> Column:
    """A JSON number text as an integer, fractions truncated toward zero."""
    return text.try_cast("double").try_cast("int")


def as_double(text: Column) -> Column:
    return text.try_cast("double")


def as_bool(text: Column) -> Column:
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def uuid_ok(text: Column) -> Column:
    return text.rlike(UUID_PATTERN)


def object_map(text: Column, value_type: str = "string") -> Column:
    """A nested JSON object as a map; null when absent or not an object."""
    return F.when(F.json_object_keys(text).isNotNull(),
                  F.from_json(text, f"map<string,{value_type}>"))
