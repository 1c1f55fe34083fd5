"""Readings landed by day: the same table however the stream is cut, stopped or replayed."""

import datetime as dt
import re

import pytest

from hazecast.operators.readings import normalize_readings
from hazecast.plans.common import table
from hazecast.schemas import MEASUREMENTS
from hazecast.streaming.day_store import arrivals, land_batch, land_stream, stored_readings
from tests.oracle import compare

T0 = dt.datetime(2025, 12, 1)


def deliveries():
    """Made-up deliveries: late ones, repeated ones on both sides of a batch, and some without a valid period end."""
    rows = []
    for i in range(120):
        end = T0 + dt.timedelta(hours=i)
        text = {7: None, 50: "yesterday", 51: "", 90: end.isoformat() + "+01:00"}.get(i, end.isoformat() + "Z")
        rows.append((i, 1 + i % 2, 10, " PM25 ", "u", text, float("nan") if i % 11 == 0 else float(i), end + dt.timedelta(hours=30 if i % 13 == 0 else 1)))
    return rows + [rows[3], rows[3], rows[7], rows[40], rows[100]]


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    """The same deliveries landed at once, and backwards in four batches over two runs, one of them replayed."""
    rows, folder = deliveries(), tmp_path_factory.mktemp("days")
    landing, roots = [str(folder / x) for x in ("one", "four")], [str(folder / x) for x in ("root1", "root4")]
    spark.createDataFrame(rows, MEASUREMENTS).coalesce(1).write.parquet(landing[0])
    land_stream(spark, landing[0], roots[0])
    for part in (rows[90:], rows[60:90]):
        spark.createDataFrame(part, MEASUREMENTS).coalesce(1).write.mode("append").parquet(landing[1])
    land_stream(spark, landing[1], roots[1], max_files_per_trigger=1)
    for part in (rows[20:60], rows[:20]):
        spark.createDataFrame(part, MEASUREMENTS).coalesce(1).write.mode("append").parquet(landing[1])
    land_stream(spark, landing[1], roots[1], max_files_per_trigger=1)
    land_stream(spark, landing[1], roots[1])
    return spark.createDataFrame(rows, MEASUREMENTS), roots


def test_stored_readings_are_the_normalized_ones(spark, stores):
    delivered, roots = stores
    want = normalize_readings(delivered).toPandas()
    for root in roots:
        assert compare(stored_readings(spark, root), want) == []
        assert sorted(r["reading_id"] for r in spark.read.parquet(f"{root}/quarantine").collect()) == [7, 50, 51]


def test_arrivals_do_not_depend_on_the_cut(spark, stores):
    delivered, roots = stores
    first, second = (arrivals(spark, root) for root in roots)
    assert compare(second, first.toPandas()) == []
    assert first.selectExpr("sum(n_stored + n_rejected + n_repeated)").first()[0] == delivered.count()
    assert first.selectExpr("sum(n_repeated)").first()[0] == 5


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    root, rows = str(tmp_path / "root"), deliveries()
    batches = [spark.createDataFrame(part, MEASUREMENTS) for part in (rows[:70], rows[70:])]
    for number in (0, 0, 1, 1):
        land_batch(spark, batches[number], number, root)
    assert stored_readings(spark, root).count() == 117
    assert arrivals(spark, root).selectExpr("sum(n_stored)", "sum(n_rejected)", "sum(n_repeated)").first() == (117, 3, 5)
