"""Column expressions: instants, calendar parts, interactions and risk bands."""
from hazecast.functions.interactions import (
    model_temp_humidity,
    model_wind_interaction,
    temp_humidity_interaction,
    wind_interaction,
)
from hazecast.functions.time import (
    day_of_week,
    floor_hour,
    hour_of_day,
    instant_format,
    is_iso_instant,
    parse_instant,
)

__all__ = [
    "day_of_week",
    "floor_hour",
    "hour_of_day",
    "instant_format",
    "is_iso_instant",
    "model_temp_humidity",
    "model_wind_interaction",
    "parse_instant",
    "temp_humidity_interaction",
    "wind_interaction",
]
