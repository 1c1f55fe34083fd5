"""Fetch what is still missing, and never ask twice for what was answered.

Requests go out in rounds: one for each window that needs one, all at once over the cluster. A round's answers are stored with
their raw bodies before the next round is planned, and the plan follows from the stored requests alone: the next page
after a full one, another try after a failure, nothing after the last. So a run that stops goes on where it stopped, and a new run
after a finished one asks only for the windows that were given up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.sources.fetch import MAX_ATTEMPTS
from hazecast.sources.payloads import PAGE_LIMIT
from hazecast.sources.store import try_read

KEYS = ["sensor_id", "mode", "slice_no"]
REQUEST = "sensor_id long, mode string, slice_no int, run int, page int, attempt int"
LEDGER = f"{REQUEST}, http_status int, body string, n_results int, round int"

Service = Callable[[DataFrame], DataFrame]
"""Takes requests (``REQUEST``) and returns them with ``http_status``, null if there was no response, and ``body``."""


def n_results(body: Column | str) -> Column:
    """How many ``results`` entries a body has, 0 without such an array; null if it isn't a JSON object."""
    whole = F.get_json_object(body, "$").startswith("{")
    return F.when(whole, F.coalesce(F.json_array_length(F.get_json_object(body, "$.results")), F.lit(0)))


def recorded_service(answers: DataFrame) -> Service:
    """A service that gives recorded answers; of several for one request the lowest ``answer_id`` counts."""
    request = [*KEYS, "page", "attempt"]
    given = answers.groupBy(*request).agg(F.min_by(F.struct("http_status", "body"), "answer_id").alias("answer"))
    return lambda requests: requests.join(given, request, "left").select(*requests.columns, "answer.http_status", "answer.body")


def answered_windows(fetches: DataFrame) -> DataFrame:
    """Logged answers that leave nothing to ask for: per window the latest one, with fewer entries than a full page."""
    full = (F.col("http_status") == 200) & (n_results("body") < PAGE_LIMIT)
    latest = F.struct("requested_at", "fetch_id")
    return fetches.filter(full).groupBy(*KEYS).agg(F.max_by("body", latest).alias("body"))


def requests_so_far(spark: SparkSession, root: str) -> DataFrame:
    """All requests recorded under ``root`` and their answers."""
    found = try_read(spark, f"{root}/requests", LEDGER)
    return spark.createDataFrame([], LEDGER) if found is None else found


def last_requests(ledger: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per window its newest request (run, page, attempt), and whether it ``succeeded``, needs ``more`` or was ``given_up``."""
    place = F.struct("run", "page", "attempt")
    good = (F.col("http_status") == 200) & F.col("n_results").isNotNull()
    last = ledger.withColumn("succeeded", F.coalesce(good, F.lit(False))).groupBy(*KEYS)
    return last.agg(F.max_by(F.struct("run", "page", "attempt", "succeeded", "n_results"), place).alias("last")).select(
        *KEYS,
        "last.*",
        (F.col("last.succeeded") & (F.col("last.n_results") >= PAGE_LIMIT)).alias("more"),
        (~F.col("last.succeeded") & (F.col("last.attempt") >= max_attempts)).alias("given_up"),
    )


def next_requests(windows: DataFrame, ledger: DataFrame, run: int, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The request that each of ``windows`` needs next in ``run``, if any."""
    new = F.col("run").isNull() | (F.col("given_up") & (F.col("run") < run))
    retry = ~F.col("succeeded") & ~F.col("given_up")
    step = (
        F.when(new, F.struct(F.lit(1).alias("page"), F.lit(1).alias("attempt")))
        .when(F.col("more"), F.struct((F.col("page") + 1).alias("page"), F.lit(1).alias("attempt")))
        .when(retry, F.struct(F.col("page"), (F.col("attempt") + 1).alias("attempt")))
    )
    asked = windows.select(*KEYS).distinct().join(last_requests(ledger, max_attempts), KEYS, "left").withColumn("step", step)
    return asked.filter("step IS NOT NULL").select(*KEYS, F.lit(run).alias("run"), "step.page", "step.attempt")


def fetch_missing(
    spark: SparkSession, windows: DataFrame, service: Service, root: str, max_attempts: int = MAX_ATTEMPTS, max_rounds: int | None = None
) -> DataFrame:
    """Ask ``service`` for all that ``windows`` still lack and return the requests recorded under ``root``.

    With ``max_rounds`` the run stops early; the next call goes on from there.
    """
    ledger = requests_so_far(spark, root)
    run, number = ledger.agg(F.max("run"), F.max("round")).first()
    run, number = run or 1, -1 if number is None else number
    if number >= 0 and next_requests(windows, ledger, run, max_attempts).isEmpty():
        run += 1
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        open_requests = next_requests(windows, requests_so_far(spark, root), run, max_attempts)
        if open_requests.isEmpty():
            break
        number, rounds = number + 1, rounds + 1
        answers = service(open_requests).withColumn("n_results", n_results("body"))
        answers.write.mode("overwrite").parquet(f"{root}/requests/round={number}")
    return requests_so_far(spark, root)
