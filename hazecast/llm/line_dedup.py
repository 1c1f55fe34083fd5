"""Remove lines that repeat across documents.

Two Bloom filters over all lines decide what has to be compared: one holds the lines seen in some
document, the other those seen in a second one. Only lines that the second filter suspects are
shuffled, as 16-byte digests with their document, to count their documents exactly and to choose
the document that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import BLANKS, documents, free_name, settled

FILTER_BITS = 1 << 28
"""Bits of each Bloom filter, 32 MiB. The size is the same for any input, so the filter can be sent
to every task. It tells lines apart well up to some 100 million of them; beyond that more lines are
suspected and shuffled, with the same result. Raise it with the memory of the executors."""
PROBES = 2
SEGMENT = 1 << 20
"""Bits of the pieces in which filters are merged."""


def line_digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """For each line the digest of its key, or None for a key of under ``min_chars`` characters.

    The key is the line without ASCII white space at its ends and with A-Z in lower case.
    """
    keys = (line.strip(BLANKS) for line in (text or "").split("\n"))
    return [xxhash.xxh3_128_digest(k.encode().lower()) if len(k) >= min_chars else None for k in keys]


def _positions(digests: list[bytes], filter_bits: int) -> np.ndarray:
    """A row of filter positions for each digest."""
    halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    return np.stack([(halves[:, 0] + np.uint64(i) * halves[:, 1]) % np.uint64(filter_bits) for i in range(PROBES)], 1)


def _digests_by_document(batch: pa.RecordBatch, min_chars: int) -> Iterator[tuple[int, set[bytes]]]:
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
        yield doc_id, {d for d in line_digests(text, min_chars) if d}


def seen_twice(docs: DataFrame, min_chars: int, filter_bits: int) -> bytes:
    """The Bloom filter of lines seen in a second document, as packed bits.

    Each task fills both filters for its own documents and hands on the set positions by segment;
    a position set in two tasks' first filters belongs to the second filter as well.
    """
    segment = min(SEGMENT, filter_bits)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = [np.zeros(0, np.uint64)]
        for batch in batches:
            once += [_positions(list(found), filter_bits).ravel() for _, found in _digests_by_document(batch, min_chars) if found]
        where, times = np.unique(np.concatenate(once), return_counts=True)
        cuts = np.flatnonzero(np.diff(where // np.uint64(segment))) + 1
        for at, n in zip(np.split(where, cuts), np.split(times, cuts), strict=True):
            if len(at):
                inside = (at % np.uint64(segment)).astype(np.uint32)
                rows = [[int(at[0]) // segment], [inside.tobytes()], [inside[n > 1].tobytes()]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(rows, (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                    ["segment", "once", "twice"],
                )

    def merge(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, once, twice = None, np.zeros(segment, bool), np.zeros(segment, bool)
        for batch in tables:
            for number, first, second in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = np.frombuffer(first, np.uint32)
                twice[at[once[at]]] = True
                twice[np.frombuffer(second, np.uint32)] = True
                once[at] = True
        if number is not None and twice.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["segment", "bits"]
            )

    parts = docs.select("doc_id", "text").mapInArrow(fill, "segment long, once binary, twice binary")
    merged = parts.groupBy("segment").applyInArrow(merge, "segment long, bits binary")
    whole = np.zeros(filter_bits // 8, np.uint8)
    for number, bits in merged.toLocalIterator():
        whole[number * segment // 8 :][: segment // 8] = np.frombuffer(bits, np.uint8)
    return whole.tobytes()


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(doc_id, digests): per document the lines that it loses.

    A line found in at least ``min_docs`` documents stays only in the one with the largest doc_id.
    """
    known = docs.filter("doc_id IS NOT NULL")
    sent = docs.sparkSession.sparkContext.broadcast(seen_twice(known, min_chars, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(sent.value, np.uint8)
        for batch in batches:
            ids, digests = [], []
            for doc_id, found in _digests_by_document(batch, min_chars):
                ids += [doc_id] * len(found)
                digests += found
            if ids:
                at = _positions(digests, filter_bits)
                hit = ((bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1).all(axis=1)
                rows = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.binary())], ["doc_id", "digest"])
                yield rows.filter(pa.array(hit))

    pairs = known.select(F.col("doc_id").cast("long"), "text").mapInArrow(suspects, "doc_id long, digest binary")
    pairs = settled(pairs.distinct())
    counted = pairs.groupBy("digest").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    lost = pairs.join(counted.filter(F.col("n_docs") >= min_docs), "digest").filter("doc_id < keeper")
    return lost.groupBy("doc_id").agg(F.collect_list("digest").alias("digests"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and a last column ``lines``.

    ``lines`` is a struct (total, dropped) of line counts. Null texts come back empty, as a text
    without lines to drop. Rows without doc_id are neither counted nor changed; rows that repeat a
    doc_id count as one document. Shorter keys and lines in fewer documents always stay. If the
    input has a column ``lines``, the new one is ``lines_``.
    """

    @F.pandas_udf("text string, total long, dropped long")
    def cut(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lost in zip(texts, digests, strict=True):
            text = text or ""
            if lost is None or not len(lost):
                rows.append((text, text.count("\n") + 1, 0))
                continue
            lost, lines = {bytes(x) for x in lost}, text.split("\n")
            kept = [x for x, d in zip(lines, line_digests(text, min_chars), strict=True) if d not in lost]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "total", "dropped"])

    key, lost, done = (free_name(docs, x) for x in ("line_doc_id", "line_digests", "line_result"))
    lines = repeated_lines(docs, min_chars, min_docs, filter_bits).toDF(key, lost)
    joined = docs.join(lines, docs["doc_id"] == lines[key], "left").withColumn(done, cut("text", lost))
    kept = [F.col(done)["text"].alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*kept, F.struct(F.col(done)["total"].alias("total"), F.col(done)["dropped"].alias("dropped")).alias(free_name(docs, "lines")))


def document_lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its line counts and the hash of the text that stays."""
    docs = documents(spark, folder).select("doc_id", "text")
    return drop_repeated_lines(docs, min_chars=20, min_docs=3).select(
        "doc_id",
        F.col("lines.total").alias("n_lines"),
        F.col("lines.dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
