"""Exact nearest vectors by distributed histogram selection.

Every vector is scored against every query, but no list of scores is ever sorted or moved. Each pass
counts scores by value into the bins of one histogram per query, finds the bin that holds the k-th
best score, and the next pass divides that bin. Once a bin is one score wide, or ends exactly at the
k-th score, its lower edge is the query's threshold: a last pass keeps what reaches it, and ties go to
the smaller id.

Tasks hand on little. The k-th best score of all vectors is at least that of any part of them, so a task
counts only down to its own k-th score: at most k bins a query. Queries go out in waves of
bounded size, so a task's memory doesn't depend on how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.session import job_dir

SCALE = 256
WAVE = 2048
"""Queries that are scored together, on average."""
BIN_BITS = 10
"""A histogram has this power of two of bins, and each pass divides a bin into as many."""
ROWS = 1024
"""Vectors that are scored at a time."""
LONGEST = float(1 << 31)
"""Length of a quantised vector beyond which a score might not fit a long."""
EXACT = 1 << 53
"""Integers below this are exact as doubles, which multiply far faster."""
NO_ID = (1 << 63) - 1
"""Stands for a null vec_id, so that it loses every tie."""
FOUND = "query long, vec_id long, score long"


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down, as a double; null if the vector can't take part.

    That holds for null vectors, for null or non-finite components, and for vectors longer than ``LONGEST``.
    """
    whole = F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall(vector.cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST))
    length = F.aggregate(whole, F.lit(0.0), lambda total, x: total + x * x)
    return F.when(finite & (length < LONGEST * LONGEST), whole)


def _matrix(column: pa.Array, exact: bool) -> np.ndarray:
    """Vectors of one length as rows: doubles if their scores are exact as such, else integers."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return rows if exact else rows.astype(np.int64)


class Wave:
    """Queries and, for each, the range of scores that holds its k-th best one.

    The range goes from ``low`` to before ``high``, in bins of 2 to the power of ``shift``, and ``wanted`` of the best
    scores are to be found in it. Once a query isn't ``open`` any more, ``low`` is its threshold.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, longest: float) -> None:
        self.ids, self.vectors = ids, vectors
        reach = np.ceil(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)) * longest).astype(np.int64) + 1
        self.low, self.high, self.wanted, self.open = -reach, reach, np.full(len(ids), k), np.ones(len(ids), bool)
        self.shift = np.maximum(0, np.ceil(np.log2(2.0 * reach)).astype(np.int64) - BIN_BITS)

    def scores(self, vec_ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(scores of vectors by query, which of them count: all but the query's own)."""
        scores = (vectors @ self.vectors[queries].T).astype(np.int64)
        return scores, vec_ids[:, None] != self.ids[None, queries]

    def narrow(self, query: np.ndarray, bin_no: np.ndarray, better: np.ndarray, held: np.ndarray) -> None:
        """Go on with the bins that have a k-th score; ``better`` scores lie above it and ``held`` in it.

        A query without such a bin has fewer than k scores in all, and keeps everything.
        """
        self.low[query] += bin_no << self.shift[query]
        self.high[query] = self.low[query] + (1 << self.shift[query])
        self.wanted[query] -= better
        self.open[:] = False
        self.open[query] = (held > self.wanted[query]) & (self.shift[query] > 0)
        self.shift = np.maximum(0, self.shift - BIN_BITS)


def _histograms(vectors: DataFrame, wave: Wave, exact: bool) -> DataFrame:
    """(query, bin, n): per part of the vectors, its scores by bin, down to the part's own k-th best."""
    queries = np.flatnonzero(wave.open)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, place = np.zeros(len(queries) << BIN_BITS, np.int64), np.arange(len(queries)) << BIN_BITS
        low, high, shift = wave.low[queries], wave.high[queries], wave.shift[queries]
        for batch in batches:
            vec_ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), exact)
            for at in range(0, len(rows), ROWS):
                scores, counted = wave.scores(vec_ids[at : at + ROWS], rows[at : at + ROWS], queries)
                inside = counted & (scores >= low) & (scores < high)
                counts += np.bincount((((scores - low) >> shift) + place)[inside], minlength=len(counts))
        counts = counts.reshape(len(queries), -1)
        better = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (better < wave.wanted[queries, None]))
        yield pa.RecordBatch.from_arrays([pa.array(queries[query]), pa.array(bins), pa.array(counts[query, bins])], ["query", "bin", "n"])

    return vectors.mapInArrow(count, "query long, bin long, n long")


def _find_thresholds(vectors: DataFrame, wave: Wave, exact: bool) -> None:
    while wave.open.any():
        wanted = vectors.sparkSession.createDataFrame(pa.table({"query": np.arange(len(wave.ids)), "wanted": wave.wanted}))
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        counted = _histograms(vectors, wave, exact).groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("up_to", F.sum("n").over(down))
        holds = (F.col("up_to") >= F.col("wanted")) & (F.col("up_to") - F.col("n") < F.col("wanted"))
        found = counted.join(F.broadcast(wanted), "query").filter(holds).select("query", "bin", "up_to", "n").toArrow()  # a row a query
        query, bins, up_to, n = (c.to_numpy() for c in found.columns)
        wave.narrow(query, bins, up_to - n, n)


def _best(rows: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The first ``k`` of each query of (query, vec_id, score), by score and then id."""
    query, vec_id, score = rows
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return [x[order][place < k] for x in rows]


def _reached(vectors: DataFrame, wave: Wave, k: int, exact: bool) -> DataFrame:
    """Scores from the thresholds on, of each part of the vectors at most ``k`` a query."""
    queries = np.arange(len(wave.ids))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            vec_ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), exact)
            for at in range(0, len(rows), ROWS):
                scores, counted = wave.scores(vec_ids[at : at + ROWS], rows[at : at + ROWS], queries)
                row, query = np.nonzero(counted & (scores >= wave.low))
                new = [query, vec_ids[at + row], scores[row, query]]
                best = _best([np.concatenate(x) for x in zip(best, new, strict=True)], k)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (wave.ids[best[0]], *best[1:])], ["query", "vec_id", "score"])

    return vectors.mapInArrow(keep, FOUND)


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``embeddings`` that score highest with each query.

    A vector's components are multiplied by ``scale`` and rounded down; a score is the inner product of two such
    vectors, an exact integer. ``is_query`` chooses the queries, and all other rows are compared with each.
    Equal scores rank by vec_id. A query with fewer than ``k`` other rows gets all of them.

    Vectors that are null, hold null or non-finite components or are too long for exact scores (see ``LONGEST``)
    take no part; vectors of different lengths are not compared. Rows that share a vec_id are compared with others one by
    one but not with each other, and give one result as queries. Rows without vec_id are no queries and lose ties.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("vec_id"),
        quantised(F.col("embedding"), scale).alias("vector"),
        (F.coalesce(is_query, F.lit(False)) & F.col("vec_id").isNotNull()).alias("asks"),
    ).filter("vector IS NOT NULL")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.max(length).alias("longest"), F.count_if("asks").alias("queries"))
    path = job_dir(spark, "nearest-vectors")
    spark.createDataFrame([], FOUND).write.parquet(f"{path}/wave=none")
    for size, longest, n in sorted(map(tuple, sizes.collect())):
        same = rows.filter(F.size("vector") == size)
        vectors, exact = same.select("vec_id", "vector"), (longest + 1) ** 2 < EXACT
        waves = -(-n // WAVE)
        for number in range(waves):
            asked = same.filter(F.col("asks") & (F.pmod(F.xxhash64("vec_id"), F.lit(waves)) == number))
            asked = asked.groupBy("vec_id").agg(F.min("vector").alias("vector")).toArrow().combine_chunks()
            if asked.num_rows:
                wave = Wave(asked.column(0).to_numpy(), _matrix(asked.column(1).combine_chunks(), exact), k, longest)
                _find_thresholds(vectors, wave, exact)
                _reached(vectors, wave, k, exact).write.parquet(f"{path}/wave={size}-{number}")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(FOUND).parquet(path).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return found.select(F.col("query").alias("query_id"), "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by id."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)
