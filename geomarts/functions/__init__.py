"""Column expressions shared by the operators."""

from geomarts.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    haversine_term,
    unit_vector,
)
from geomarts.functions.time import (
    local_time,
    month_start,
    parse_event_datetime,
    valid_datetime_text,
    week_start,
)
from geomarts.functions.text import decimal_comma_to_double
from geomarts.functions.hashing import md5_prefix_u32

__all__ = [
    "EARTH_RADIUS_KM",
    "haversine_km",
    "haversine_term",
    "unit_vector",
    "local_time",
    "month_start",
    "parse_event_datetime",
    "valid_datetime_text",
    "week_start",
    "decimal_comma_to_double",
    "md5_prefix_u32",
]
