"""Pack documents into training sequences of a fixed length with few gaps.

Best-fit with conflicts: open bins are ordered by the room left in them, and each bin carries
bitmaps of the sources and of the duplicate clusters in it. A piece looks for the bin with the
least room that holds it and goes on to the next one as long as bitmaps clash; without any
compatible bin it opens a new one. Documents are dealt to packers of bounded size by a hash, so
packers need nothing of each other, and each leaves only its last few bins part empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import WORD, documents, lower_ascii

SEQUENCE_TOKENS = 2048
PER_PACKER = 4096
"""Documents, on average, that one packer places."""
SOURCE_LAYERS = 4
"""Documents of one source that a bin may hold."""

RESULT = (
    "doc_id long, source string, piece int, start long, length int, bin_id string, bin_offset int, bin_tokens int"
)


class Bins:
    """Open bins by room left, with their bitmaps."""

    def __init__(self, capacity: int, source_layers: int) -> None:
        self.capacity = capacity
        self.by_room: list[dict[int, None]] = [{} for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set while some bin has r tokens of room
        self.used: list[int] = []
        self.clusters: list[int] = []
        self.sources: list[list[int]] = []  # layer k has the sources that are in the bin more than k times
        self.layers = source_layers

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece into the tightest compatible bin; (bin, offset in it)."""
        source_bit, cluster_bit = 1 << source, 1 << cluster
        found, rooms = -1, self.rooms >> length << length
        while rooms and found < 0:
            room = (rooms & -rooms).bit_length() - 1
            rooms &= rooms - 1
            for number in self.by_room[room]:
                if not (self.clusters[number] & cluster_bit or self.sources[number][-1] & source_bit):
                    found = number
                    del self.by_room[room][number]
                    if not self.by_room[room]:
                        self.rooms ^= 1 << room
                    break
        if found < 0:
            found = len(self.used)
            self.used.append(0)
            self.clusters.append(0)
            self.sources.append([0] * self.layers)
        offset = self.used[found]
        self.used[found] += length
        self.clusters[found] |= cluster_bit
        layers = self.sources[found]
        layers[next(k for k in range(self.layers) if not layers[k] & source_bit)] |= source_bit
        room = self.capacity - self.used[found]
        if room:
            self.by_room[room][found] = None
            self.rooms |= 1 << room
        return found, offset


def _pack(batches: Iterator[pa.RecordBatch], capacity: int, source_layers: int) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches)
    packer = rows.column("packer")[0].as_py()
    length = rows.column("n_tokens").to_numpy()
    source, cluster = (np.unique(rows.column(c).to_numpy(), return_inverse=True)[1] for c in ("source_key", "cluster_key"))
    bins, out = Bins(capacity, source_layers), []
    for i in np.flatnonzero(length >= capacity):
        for piece in range(length[i] // capacity):  # whole sequences need no search
            out.append((i, piece, piece * capacity, capacity, len(bins.used), 0))
            bins.used.append(capacity)
            bins.clusters.append(0)
            bins.sources.append([])
    rest = length % capacity
    rest[length == 0] = 0
    for i in np.lexsort((rows.column("turn").to_numpy(), -rest)):
        if rest[i]:
            number, offset = bins.place(int(rest[i]), int(source[i]), int(cluster[i]))
            out.append((i, length[i] // capacity, length[i] - rest[i], rest[i], number, offset))
    at, piece, start, size, number, offset = (np.array(x, np.int64) for x in zip(*out, strict=True)) if out else [np.zeros(0, np.int64)] * 6
    used = np.array(bins.used, np.int64)
    yield pa.RecordBatch.from_arrays(
        [
            rows.column("doc_id").combine_chunks().take(pa.array(at)),
            rows.column("source").combine_chunks().take(pa.array(at)),
            pa.array(piece.astype(np.int32)),
            pa.array(start),
            pa.array(size.astype(np.int32)),
            pa.array([f"{packer}-{n}" for n in number], pa.string()),
            pa.array(offset.astype(np.int32)),
            pa.array(used[number].astype(np.int32) if len(number) else np.zeros(0, np.int32)),
        ],
        [c.split()[0] for c in RESULT.split(", ")],
    )


def pack_documents(
    docs: DataFrame,
    n_tokens: Column | None = None,
    cluster: Column | None = None,
    capacity: int = SEQUENCE_TOKENS,
    source_layers: int = SOURCE_LAYERS,
) -> DataFrame:
    """Where each piece of each document lies: one row per piece, a bin being one sequence.

    ``n_tokens`` defaults to the words of ``text`` and an end mark; null counts as 0, and a document
    of length 0 takes no place and gets no row. Longer documents than ``capacity`` fill whole bins, and their rest
    is packed like a short document. ``start`` is the piece's first token in its document,
    ``bin_offset`` its place in the bin and ``bin_tokens`` what the bin holds in all.

    No bin holds two documents of one duplicate cluster or more than ``source_layers`` of one
    source. ``cluster`` defaults to the hash of the text without regard to case and white space;
    null sources form one source. Equal rows are placed one by one.
    """
    words = F.regexp_count("text", F.lit(WORD))
    n_tokens = F.coalesce(words, F.lit(0)) + 1 if n_tokens is None else n_tokens
    plain = F.regexp_replace(lower_ascii(F.col("text")), r"[\x20\x09-\x0D]+", " ")
    cluster = F.xxhash64(plain) if cluster is None else F.xxhash64(cluster)
    turn = F.xxhash64("doc_id", "text")
    packers = max(1, docs.count() // PER_PACKER)
    rows = docs.select(
        F.col("doc_id").cast("long"),
        "source",
        F.coalesce(n_tokens, F.lit(0)).cast("long").alias("n_tokens"),
        F.xxhash64("source").alias("source_key"),
        cluster.alias("cluster_key"),
        turn.alias("turn"),
        F.pmod(turn, F.lit(packers)).alias("packer"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack(batches, capacity, source_layers)

    return rows.groupBy("packer").applyInArrow(pack, RESULT)


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(documents(spark, folder))
