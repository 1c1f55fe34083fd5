"""Keep the readings that arrive too late for the streaming refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.readings import accepted_within, typed_readings
from hazecast.schemas import MEASUREMENTS
from hazecast.streaming.refresh import MAX_DELAY


def set_aside_late(spark: SparkSession, landing: str, root: str, max_delay: dt.timedelta = MAX_DELAY) -> DataFrame:
    """Consume everything landed so far and return all readings set aside under ``root``.

    The file sink commits each batch once, so stops, restarts and replays neither lose nor repeat
    one. Repeated deliveries of a reading stay.
    """
    arriving = typed_readings(spark.readStream.schema(MEASUREMENTS).parquet(landing))
    late = arriving.filter(~accepted_within(max_delay))
    query = (
        late.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{root}/late_readings")
    )
    query.awaitTermination()
    return spark.read.schema(late.schema).parquet(f"{root}/late_readings")
