"""Column expressions: pure, JVM-side building blocks for the table transforms."""

from garoa.functions.calendar import calendar_parts, parse_day, parse_local_hour, valid_local_hour
from garoa.functions.classes import (
    day_period,
    rain_class,
    rain_flag,
    temp_class_daily,
    temp_class_hourly,
)
from garoa.functions.states import STATE_CODES, is_known_state, state_code
from garoa.functions.text import as_text

__all__ = [
    "STATE_CODES",
    "as_text",
    "calendar_parts",
    "day_period",
    "is_known_state",
    "parse_day",
    "parse_local_hour",
    "rain_class",
    "rain_flag",
    "state_code",
    "temp_class_daily",
    "temp_class_hourly",
    "valid_local_hour",
]
