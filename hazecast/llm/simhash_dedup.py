"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found by walking a binary trie of them against
itself: two nodes are visited together, the bits in which their paths differ are added up, and
the pair is left as soon as they exceed the allowed distance. The walk is spread over the
cluster by starting it below the root. With ``max_bits`` errors allowed and the 64 bits cut into
one block more than that, two near fingerprints agree in a whole block, so each is put into one
trie per block, rotated to begin with that block, and only nodes that share the block meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import documents, settled
from hazecast.llm.components import connected_components

SEED = 42
BITS = 64
CROWDED = 4096
"""Fingerprints under one node pair beyond which it is split into its child pairs."""
STEP = 8
"""Trie levels by which a crowded node pair is split at a time."""
HELD_ROWS = 1 << 17
"""Rows of whole nodes that a task walks at once."""


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of a text: bit i is set if more than half of the shingles' hashes set it.

    Null, empty and blank texts have no shingle and the fingerprint 0. A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and blanks count
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, last, HELD_ROWS):
        part = words[start : min(last, start + HELD_ROWS) + shingle_words - 1]
        grams = zip(*(part[i:] for i in range(min(shingle_words, len(words)))), strict=False)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > last, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for each row of ``docs``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"]
            )

    ids = docs.select(F.col("doc_id").cast("long"), "text")
    return ids.mapInArrow(of_batches, "doc_id long, fingerprint long")


def _rotated(value: Column, by: int) -> Column:
    return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by)) if by else value


def _node_pairs(values: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint below the node of its first block in each trie, paired with itself."""
    blocks = max_bits + 1
    tries = F.array(
        *(
            F.struct(F.lit(i).alias("trie"), _rotated(F.col("fingerprint"), BITS * i // blocks).alias("bits"))
            for i in range(blocks)
        )
    )
    prefix = F.shiftrightunsigned("bits", BITS - BITS // blocks)
    return values.select("fingerprint", F.inline(tries)).select(
        "trie", prefix.alias("left"), prefix.alias("right"), F.lit(0).alias("side"), "bits", "fingerprint"
    )


def _child_pairs(pairs: DataFrame, depth: int, step: int, max_bits: int) -> DataFrame:
    """The same rows ``step`` levels lower, once for each child pair within the distance."""
    masks = [m for m in range(1 << step) if m.bit_count() <= max_bits]
    child = F.shiftrightunsigned("bits", BITS - depth - step).bitwiseAND(F.lit((1 << step) - 1))
    mate = F.col("child").bitwiseXOR(F.col("mask"))
    differing = F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) + F.bit_count("mask")
    on_right = (F.col("side") == 2) | ((F.col("side") == 0) & (F.col("child") > mate))
    lower = lambda node, bits: F.shiftleft(F.col(node), step).bitwiseOR(bits).alias(node)
    return (
        pairs.withColumn("child", child)
        .withColumn("mask", F.explode(F.array(*(F.lit(m).cast("long") for m in masks))))
        .filter(differing <= max_bits)
        .select(
            "trie",
            lower("left", F.when(on_right, mate).otherwise(F.col("child"))),
            lower("right", F.when(on_right, F.col("child")).otherwise(mate)),
            F.when((F.col("side") == 0) & (F.col("mask") == 0), 0).when(on_right, 2).otherwise(1).alias("side"),
            "bits",
            "fingerprint",
        )
    )


def _walk(bits: np.ndarray, pairs: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of near fingerprints under the given node pairs.

    ``bits`` is sorted within each node; ``pairs`` has a row (from, to, from, to, errors) for each
    node pair, where a node is the range of its leaves.
    """
    near: list[tuple[np.ndarray, np.ndarray]] = []
    for level in range(BITS + 1):
        a, a_end, b, b_end, errors = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        one, other = a[single], b[single]
        close = (np.bitwise_count(bits[one] ^ bits[other]) <= max_bits) & (one != other)
        near.append((one[close], other[close]))
        a, a_end, b, b_end, errors = pairs[~single].T
        if not len(a):
            break
        zeros = np.concatenate([[0], np.cumsum((bits >> np.uint64(BITS - 1 - level)) & np.uint64(1) == 0)])
        a_cut, b_cut = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
        apart = a != b
        children = [
            np.stack([a, a_cut, b, b_cut, errors]),
            np.stack([a_cut, a_end, b_cut, b_end, errors]),
            np.stack([a, a_cut, b_cut, b_end, errors + 1]),
            np.stack([a_cut, a_end, b, b_cut, errors + 1])[:, apart],  # a node with itself: once
        ]
        pairs = np.concatenate(children, axis=1).T
        a, a_end, b, b_end, errors = pairs.T
        pairs = pairs[(a < a_end) & (b < b_end) & (errors <= max_bits) & ((a != b) | (a_end - a > 1))]
    return tuple(np.concatenate(x) for x in zip(*near, strict=True))


def _stars(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n positions the smallest one that the links (a, b) connect it with."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b):
            np.minimum.at(root, root[end], low)
            np.minimum.at(root, end, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def _linked(rows: dict[str, np.ndarray], new: np.ndarray, max_bits: int) -> pa.RecordBatch:
    bits, side, node = rows["bits"].view(np.uint64), rows["side"], np.cumsum(new)
    order = np.lexsort((bits, side, node))
    bits, side, node, values = bits[order], side[order], node[order], rows["fingerprint"][order]
    starts = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (side[1:] != side[:-1])])
    ends = np.r_[starts[1:], len(node)]
    alone = (side[starts] == 0) & (ends - starts > 1)
    left = np.flatnonzero((side[starts[:-1]] == 1) & (side[starts[1:]] == 2) & (node[starts[:-1]] == node[starts[1:]]))
    own = np.stack([starts[alone], ends[alone]] * 2 + [np.zeros(alone.sum(), np.int64)], axis=1)
    cross = np.stack([starts[left], ends[left], starts[left + 1], ends[left + 1], np.zeros(len(left), np.int64)], axis=1)
    root = _stars(*_walk(bits, np.concatenate([own, cross]), max_bits), len(bits))
    tied = np.flatnonzero(root != np.arange(len(bits)))
    return pa.RecordBatch.from_arrays([pa.array(values[tied]), pa.array(values[root[tied]])], ["a", "b"])


def near_links(values: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Of the links found under a node pair only a spanning star of each connected set is returned, so
    their number stays below the number of fingerprints however dense a group is.
    """
    node = ["trie", "left", "right"]
    open_pairs, depth, ready = _node_pairs(values, max_bits), BITS // (max_bits + 1), []
    while depth < BITS:
        heavy = settled(open_pairs.groupBy(node).count().filter(F.col("count") > crowded).select(node))
        if heavy.isEmpty():
            break
        ready.append(open_pairs.join(heavy, node, "left_anti"))
        step = min(STEP, BITS - depth)
        open_pairs = _child_pairs(open_pairs.join(heavy, node, "left_semi"), depth, step, max_bits)
        depth += step
    for part in ready:
        open_pairs = open_pairs.union(part)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] | None = None
        for batch in batches:
            rows = {k: batch.column(k).to_numpy(zero_copy_only=False) for k in batch.schema.names}
            held = {k: np.concatenate([held[k], v]) for k, v in rows.items()} if held else rows
            if len(held["bits"]) >= HELD_ROWS:
                new = _begins(held, node)
                if cut := int(np.flatnonzero(new)[-1]):
                    yield _linked({k: v[:cut] for k, v in held.items()}, new[:cut], max_bits)
                    held = {k: v[cut:] for k, v in held.items()}
        if held and len(held["bits"]):
            yield _linked(held, _begins(held, node), max_bits)

    return open_pairs.repartition(*node).sortWithinPartitions(*node).mapInArrow(of_batches, "a long, b long")


def _begins(rows: dict[str, np.ndarray], node: list[str]) -> np.ndarray:
    """Whether a row is the first of its node pair, in rows sorted by node pair."""
    return np.r_[True, np.any([rows[k][1:] != rows[k][:-1] for k in node], axis=0)]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint in 16 hex digits, component_id) for each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; component_id is
    the smallest doc_id reachable by links. Texts without words share the fingerprint 0 and link
    like any others. A row without doc_id takes part, and never names a component unless nothing
    else in it has an id (then component_id is null).
    """
    prints = settled(fingerprints(docs, shingle_words))
    values = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    tied = connected_components(near_links(values.select("fingerprint"), max_bits))
    rooted = values.join(tied, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return near_duplicates(documents(spark, folder), shingle_words=3, max_bits=2)


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest doc_id.

    Rows that repeat a doc_id are one document. Rows without doc_id can't be told apart and stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    first = groups.select(F.col("component_id").alias("doc_id")).filter("doc_id IS NOT NULL").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*(F.col(f"`{c}`") for c in docs.columns)).union(docs.filter("doc_id IS NULL"))
