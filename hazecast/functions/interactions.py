"""The two interaction features and their null policies.

Ingest treats a missing wind speed, temperature or humidity as 0 inside the formula;
training and serving fill gaps first and then use the plain formula. Division by a zero
divisor (wind speed -1) gives null rather than infinity or an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wind_interaction(lag_1h: Column | str, wind_speed: Column | str) -> Column:
    """Ingest policy: ``lag / (wind or 0, plus 1)``."""
    return F.try_divide(_c(lag_1h), F.coalesce(_c(wind_speed), F.lit(0.0)) + F.lit(1.0))


def temp_humidity_interaction(temperature: Column | str, humidity: Column | str) -> Column:
    """Ingest policy: ``(temperature or 0) * (humidity or 0)``."""
    return F.coalesce(_c(temperature), F.lit(0.0)) * F.coalesce(_c(humidity), F.lit(0.0))


def model_wind_interaction(lag_1h: Column | str, wind_speed: Column | str) -> Column:
    """Training and serving policy: ``lag / (wind + 1)``, null when either is null."""
    return F.try_divide(_c(lag_1h), _c(wind_speed) + F.lit(1.0))


def model_temp_humidity(temperature: Column | str, humidity: Column | str) -> Column:
    """Training and serving policy: ``temperature * humidity``."""
    return _c(temperature) * _c(humidity)
