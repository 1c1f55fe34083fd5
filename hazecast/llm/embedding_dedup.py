"""Near-duplicate embeddings by cosine, compared within cells of a spherical k-means.

Cells are fitted on a bounded sample, and then every vector goes to its nearest few. Centres so near each other
that they split one crowd of near vectors form a single cell. Within a cell vectors are compared as products
of blocks, so a crowded cell is spread over many tasks. A comparison returns how many links each vector has
and a star for each connected set, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import settled
from hazecast.llm.components import connected_components

LEAST_COSINE = 0.9
SAMPLE = 20_000
"""Vectors that cells are fitted on at most, chosen by a hash. All vectors are then assigned."""
MAX_CELLS = 1024
NEAREST = 4
"""Cells that a vector is in, so that near vectors on either side of a border still meet."""
BLOCK = 1024
ROUNDS = 10


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = ROUNDS) -> np.ndarray:
    """``k`` unit centres of unit vectors, from every n-th one as a start."""
    centres = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        size = np.linalg.norm(sums, axis=1)
        centres = np.where(size[:, None] > 1e-9, sums / np.maximum(size, 1e-9)[:, None], centres)
    return centres


def joined_cells(centres: np.ndarray, least_cosine: float) -> np.ndarray:
    """A cell number for each centre. Centres linked by steps of at least ``least_cosine`` share one."""
    near, cell = centres @ centres.T >= least_cosine, np.arange(len(centres))
    near |= np.eye(len(centres), dtype=bool)
    while True:
        lowest = np.where(near, cell, len(centres)).min(axis=1)
        if (lowest == cell).all():
            return np.unique(cell, return_inverse=True)[1]
        cell = lowest


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _in_cells(vectors: DataFrame, cells: int, least_cosine: float) -> DataFrame:
    """(node, copies, embedding, cells) with the numbers of each vector's nearest cells."""
    sample = vectors.orderBy("node").limit(SAMPLE).select("embedding").toArrow().column(0)
    centres = spherical_kmeans(unit_rows(_matrix(sample)), min(cells, len(sample)))
    cell = joined_cells(centres, least_cosine)
    centres, first = centres[np.argsort(cell)], np.searchsorted(np.sort(cell), np.unique(cell))
    near = min(NEAREST, len(first))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likeness = unit_rows(_matrix(batch.column("embedding"))) @ centres.T
            likeness = np.maximum.reduceat(likeness, first, axis=1)  # to the nearest centre of each cell
            nearest = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.tolist(), pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    return vectors.select("node", "copies", "embedding").mapInArrow(assign, "node long, copies long, embedding array<double>, cells array<int>")


def _compare(rows: pa.Table, least_cosine: float) -> pa.Table:
    """Links between two blocks of a cell: (node, links, root), one row per linked vector."""
    cell, first, second = (rows.column(c)[0].as_py() for c in ("cell", "first", "second"))
    node, copies, block = (rows.column(c).to_numpy() for c in ("node", "copies", "block"))
    units, cells = unit_rows(_matrix(rows.column("embedding"))), _matrix(rows.column("cells"))
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    links, ends = np.zeros(len(node), np.int64), []
    for some in np.array_split(left, len(left) // BLOCK + 1):
        a, b = np.nonzero(units[some] @ units[right].T >= least_cosine)
        a, b = some[a], right[b]
        a, b = (a[a < b], b[a < b]) if first == second else (a, b)
        if len(a):
            # Two vectors may share several cells; the one with the lowest number counts the link.
            shared = np.where((cells[a][:, :, None] == cells[b][:, None, :]).any(axis=2), cells[a], MAX_CELLS).min(axis=1)
            a, b = a[shared == cell], b[shared == cell]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            ends.append((a, b))
    root = np.arange(len(node))
    while ends:
        before = root.copy()
        for a, b in ends:
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    tied = links > 0
    return pa.table({"node": node[tied], "links": links[tied], "root": node[root[tied]]})


def near_vectors(embeddings: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``embeddings``.

    Vectors with a cosine of at least ``least_cosine`` are linked. ``n_links`` counts the other rows that a vector is
    linked with, repeated vectors included; component_id is the smallest vec_id reachable, and the
    row that has it is kept. Vectors that are null, empty or zero, or hold null or non-finite components, link with
    nothing and form a component each. Vectors of different lengths are never linked.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.when(usable, F.xxhash64(vector)).alias("node"), F.when(usable, vector).alias("embedding")
    )
    vectors = settled(
        rows.filter("node IS NOT NULL")
        .groupBy("node", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    found = None
    for size, n in sorted(map(tuple, vectors.groupBy(F.size("embedding")).count().collect())):
        part = _links(vectors.filter(F.size("embedding") == size), n, least_cosine)
        found = part if found is None else found.union(part)
    if found is None:
        alone = F.col("vec_id")
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept"))
    found = settled(found)
    tied = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = (
        vectors.select("node", "copies", "first_id")
        .join(counted, "node", "left")
        .join(tied, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = joined.join(smallest, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return (
        rows.select("vec_id", "node")
        .join(known, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _links(vectors: DataFrame, n: int, least_cosine: float) -> DataFrame:
    placed = settled(_in_cells(vectors, min(MAX_CELLS, max(1, math.isqrt(n))), least_cosine).withColumn("cell", F.explode("cells")))
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    spread = placed.join(F.broadcast(blocks), "cell").withColumn("block", F.pmod("node", "blocks").cast("int"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = spread.select(
        "cell", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "node", "copies", "embedding", "cells"
    )
    return pairs.groupBy("cell", "first", "second").applyInArrow(
        lambda rows: _compare(rows, least_cosine), "node long, links long, root long"
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
