"""Feature tables that change by whole commits.

A table is a folder with ``data/version=<name>/event_date=<date>`` and ``commits/commit=<number>``. A write
stages the dates that it changes as a new version. It becomes visible through one small file, which says for
each date of the table which version holds it. A run that dies before that leaves readers with the last
commit, and a reader never meets half a write. One run writes to a table at a time; any number may read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazecast.schemas import FEATURE_HISTORY, FEATURE_TABLE_COLUMNS
from hazecast.sources.store import DATE_PARTITION, FEATURE_KEYS, _by_date, _dated, try_read

CHANGE = "change"
STORED = T.StructType(
    [
        *FEATURE_HISTORY.fields,
        T.StructField(CHANGE, T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField(DATE_PARTITION, T.DateType()),
    ]
)
COMMIT = "day date, version string, n_rows long, commit long"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
"""The name that Spark gives to the folder of rows without date."""


class Change(NamedTuple):
    """What a commit did: rows written, keys that the table held before, other keys, rows in the table now."""

    n_rows: int
    n_replaced: int
    n_added: int
    n_table: int


class CommittedTable:
    """The feature table at ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.made: set[str] = set()  # folders that this object wrote and may remove again

    def _last(self) -> tuple[int, dict[dt.date | None, tuple[str, int]]]:
        """(number of the last commit, version and rows by date); as many dates as the table has days."""
        commits = try_read(self.spark, f"{self.root}/commits", COMMIT)
        last = commits.agg(F.max("commit")).first()[0] if commits is not None else None
        if last is None:
            return -1, {}
        return last, {r["day"]: (r["version"], r["n_rows"]) for r in commits.filter(F.col("commit") == last).collect()}

    def _folder(self, version: str, day: dt.date | None) -> str:
        return f"{self.root}/data/version={version}/{DATE_PARTITION}={day or NO_DATE}"

    def _rows(self, days: dict[dt.date | None, tuple[str, int]]) -> DataFrame:
        """The rows of some days; no other folder is opened."""
        folders = [self._folder(version, day) for day, (version, _) in days.items()]
        if not folders:
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).option("basePath", f"{self.root}/data").parquet(*folders)

    def read(self, since: dt.date | None = None) -> DataFrame:
        """The rows of the last commit, from date ``since`` on if given. An absent table has none."""
        days = self._last()[1]
        if since is not None:
            days = {day: held for day, held in days.items() if day is not None and day >= since}
        return self._rows(days).select(*FEATURE_TABLE_COLUMNS)

    def n_rows(self) -> int:
        """Rows in the table, as its last commit counted them."""
        return sum(n for _, n in self._last()[1].values())

    def _commit(self, number: int, days: dict[dt.date | None, tuple[str, int]]) -> None:
        rows = [(day, version, n) for day, (version, n) in days.items()]
        files = self.spark.createDataFrame(rows, "day date, version string, n_rows long").coalesce(1)
        path = f"{self.root}/commits/commit={number}"
        files.write.mode("overwrite").parquet(path)  # a dead run may have left an empty folder
        self.made.add(path)

    def _write(self, rows: DataFrame, keep: bool) -> Change:
        """Stage dated ``rows`` with their ``change`` and commit them, beside the dates that they don't touch if ``keep``."""
        version = f"v{uuid.uuid4().hex}"
        _by_date(rows).write.partitionBy(DATE_PARTITION).parquet(path := f"{self.root}/data/version={version}")
        # Counted from what was written: figures gathered during the write would count repeated tasks twice.
        staged = self.spark.read.schema(T.StructType([STORED[CHANGE], STORED[DATE_PARTITION]])).parquet(path)
        is_change = lambda name: F.count_if(F.col(CHANGE) == name)
        counts = staged.groupBy(DATE_PARTITION).agg(
            F.count("*"), F.count(CHANGE), is_change("replaced"), is_change("added")
        ).collect()
        self.made |= {path, *(self._folder(version, r[0]) for r in counts)}
        last, days = self._last()
        if counts:
            days = (days if keep else {}) | {r[0]: (version, r[1]) for r in counts}
            self._commit(last + 1, days)
        else:
            _remove(self.spark, path)
            self.made.remove(path)
        return Change(*(sum(r[i] for r in counts) for i in (2, 3, 4)), sum(n for _, n in days.values()))

    def replace(self, rows: DataFrame) -> Change:
        """Make the table hold ``rows`` alone. Without any row it stays as it was."""
        return self._write(_dated(rows).withColumn(CHANGE, F.lit("written")), keep=False)

    def upsert(self, rows: DataFrame) -> Change:
        """Insert ``rows``; they replace all stored rows of their station and timestamp.

        ``rows`` are read twice, so they should be stored. Only the dates that they touch are read and written.
        Rows that share a key all stay; a null in a key equals another null.
        """
        new = _dated(rows)
        touched = {r[0] for r in new.select(DATE_PARTITION).distinct().collect()}
        held = {day: version for day, version in self._last()[1].items() if day in touched}
        both = self._rows(held).select(*new.columns, F.lit(False).alias("is_new")).unionByName(new.withColumn("is_new", F.lit(True)))
        return self._write(both.transform(_merged), keep=True)

    def remove_superseded(self) -> None:
        """Remove what this object wrote and the last commit doesn't need. Frames read before it may lose their files."""
        last, days = self._last()
        needed = {self._folder(version, day) for day, (version, _) in days.items()}
        needed |= {f"{self.root}/data/version={version}" for version, _ in days.values()} | {f"{self.root}/commits/commit={last}"}
        for path in self.made - needed:
            _remove(self.spark, path)
        self.made &= needed


class WorkingFolder:
    """Rows that a run needs several times, stored until it is through."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path, self.made = spark, path, False

    def write(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` in the folder, which must be new, and read them from there."""
        rows.write.mode("errorifexists").parquet(self.path)
        self.made = True
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def remove(self) -> None:
        """Remove the folder if this object wrote it."""
        if self.made:
            _remove(self.spark, self.path)
            self.made = False


def _merged(both: DataFrame) -> DataFrame:
    """Of each key the new rows if it has any, else the old ones; one new row per key says what became of the key."""
    key = Window.partitionBy(*FEATURE_KEYS)
    marked = both.withColumns(
        {
            "any_new": F.max("is_new").over(key),
            "any_old": ~F.min("is_new").over(key),
            "place": F.row_number().over(key.orderBy(F.desc("is_new"))),
        }
    ).filter(F.col("is_new") == F.col("any_new"))
    first = F.when(F.col("any_old"), "replaced").otherwise("added")
    change = F.when(F.col("is_new"), F.when(F.col("place") == 1, first).otherwise("repeated"))
    return marked.withColumn(CHANGE, change).drop("is_new", "any_new", "any_old", "place")


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote, in whatever storage it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
