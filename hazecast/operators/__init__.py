"""DataFrame -> DataFrame operators over per-station hourly series."""
