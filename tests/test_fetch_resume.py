"""Requests go on where a run stopped, and answered windows are left alone."""

import pytest

from hazecast.sources import resume

FULL = '{"results": [' + ",".join(["{}"] * 1000) + "]}"
ANSWERS = {  # made-up answers by slice, page and attempt
    (0, 1, 1): (200, '{"results": []}'),
    (1, 1, 1): (429, "{}"), (1, 1, 2): (200, FULL), (1, 2, 1): (None, None), (1, 2, 2): (200, "{}"),
    (2, 1, 1): (500, "{}"), (2, 1, 2): (200, '{"results": ['), (2, 1, 3): (429, None), (2, 1, 4): (200, "{}"),
}


@pytest.fixture
def windows(spark):
    return spark.createDataFrame([(7, "backfill", i) for i in (0, 1, 2, 3)], "sensor_id long, mode string, slice_no int")


@pytest.fixture
def service(spark):
    rows = [(i, 7, "backfill", *key, *answer) for i, (key, answer) in enumerate(ANSWERS.items())]
    rows.append((99, 7, "backfill", 0, 1, 1, 500, "a later answer to the same request"))
    columns = "answer_id long, sensor_id long, mode string, slice_no int, page int, attempt int, http_status int, body string"
    return resume.recorded_service(spark.createDataFrame(rows, columns))


def asked(ledger, run=None):
    rows = ledger.filter(f"run = {run}").collect() if run else ledger.collect()
    return sorted((r["slice_no"], r["page"], r["attempt"]) for r in rows)


FIRST_RUN = [(0, 1, 1), (1, 1, 1), (1, 1, 2), (1, 2, 1), (1, 2, 2), (2, 1, 1), (2, 1, 2), (2, 1, 3), (3, 1, 1), (3, 1, 2), (3, 1, 3)]


def test_a_stopped_run_repeats_no_request(spark, windows, service, tmp_path):
    root = str(tmp_path / "fetch")
    for stop in (1, 2, None):
        ledger = resume.fetch_missing(spark, windows, service, root, max_rounds=stop)
    assert asked(ledger) == FIRST_RUN
    states = {r["slice_no"]: (r["succeeded"], r["given_up"]) for r in resume.last_requests(ledger).collect()}
    assert states == {0: (True, False), 1: (True, False), 2: (False, True), 3: (False, True)}
    again = resume.fetch_missing(spark, windows, service, root)
    assert asked(again, run=1) == FIRST_RUN
    assert {i for i, *_ in asked(again, run=2)} == {2, 3}
