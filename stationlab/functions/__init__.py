"""Column expressions shared by every job. All are native Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from stationlab.functions.parsing import (
    country_code,
    date_text_is_valid,
    day_number,
    int_value,
    is_int_text,
    obs_date,
    obs_year,
)
from stationlab.functions.geo import chord_from_km, haversine_km, unit_xyz
from stationlab.functions.rounding import round_half_up_ratio

__all__ = [
    "chord_from_km",
    "country_code",
    "date_text_is_valid",
    "day_number",
    "haversine_km",
    "int_value",
    "is_int_text",
    "obs_date",
    "obs_year",
    "round_half_up_ratio",
    "unit_xyz",
]
