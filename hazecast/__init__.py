"""hazecast: hourly air-quality features, training and 24-hour PM2.5 forecasts on Spark.

The package turns landed sensor readings and weather into a per-station feature table,
trains a boosted-tree forecaster on time-ordered folds and scores the newest rows. Every
step is a DataFrame transformation keyed by station, so work spreads over stations and
hours; nothing is gathered on the driver.
"""

__all__ = ["schemas", "session"]
