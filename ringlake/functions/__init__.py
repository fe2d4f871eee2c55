"""Column expressions shared by the jobs: snapshot names, local days, JSON fields."""

from ringlake.functions.names import (
    COLLECTIONS,
    DAILY_COLLECTIONS,
    build_snapshot_name,
    parse_snapshot_name,
    request_bounds,
)
from ringlake.functions.timefmt import instant, local_clock, local_day, strict_date
from ringlake.functions.payload import (
    PAYLOAD_FIELDS,
    as_bool,
    as_double,
    as_int,
    object_map,
    parse_payload,
    payload_keys,
    uuid_ok,
)

__all__ = [
    "COLLECTIONS", "DAILY_COLLECTIONS", "build_snapshot_name", "parse_snapshot_name",
    "instant", "local_clock", "strict_date",
    "PAYLOAD_FIELDS", "as_bool", "as_double", "as_int", "object_map", "parse_payload",
    "payload_keys", "uuid_ok",
]
