"""Score texts with smoothed n-grams of the corpus as a weighted backoff automaton.

Its states are what the last words tell about the next one: two words where both are common, else one word, or nothing (the root).
An arc for a word that the corpus has after a state carries the smoothed probability of that n-gram. For any other word
the state's failure arc leads, at a cost, to the state without the oldest word, and the root has an arc for every word. A text is scored in one
walk from left to right.

The model has as many arcs as the corpus has different n-grams, so it never lies in one place. Counts are
kept in shards by hash. Each range of documents asks the shards for the arcs that its own texts can
take, and is scored with just that part of the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import documents, id_block, settled

END = np.uint64(2)
"""Stands for the end of a text, which is also the state in which the next one starts."""
LONGER = np.uint64(1)
"""Lowest bit of a key: set for n-grams of two or three tokens, clear for single ones."""
SMOOTHING = 1000.0
"""Weight of a word's own probability against the counts after a given word."""
PART = "block long, shard long, keys binary, counts binary, n_tokens long, n_types long"
DOCS_PER_SHARD = 4096
STRETCH = 256
"""Tokens of a text that are walked in one go."""
COMMON = 0.001
"""Least share in all tokens of a common one, so there are at most 1,000."""


def _mixed(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def token_stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(keys of all tokens, tokens per text). Tokens are the words, A-Z in lower case, and one end per text."""
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string()).fill_null("")))
    split = pc.ascii_split_whitespace(plain)
    blank = pc.equal(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)  # split into one empty word
    lengths = np.where(blank, 0, pc.list_value_length(split).to_numpy(zero_copy_only=False)).astype(np.int64)
    words = split.flatten()
    words = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    different = words.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, different), np.uint64, len(different)) & ~LONGER
    return np.insert(hashes[words.indices.to_numpy()], np.cumsum(lengths), END), lengths + 1


def longer_grams(tokens: np.ndarray, lengths: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key of each token with the one before it, places of tokens after two common ones, keys of those three).

    A text starts after an end, and no three tokens reach into the text before.
    """
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    pairs = _mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens) | LONGER
    both = np.isin(before, common) & np.isin(tokens, common)
    after = np.concatenate([[False], both[:-1]])
    after[np.cumsum(lengths) - lengths] = False
    places = np.flatnonzero(after)
    return pairs, places, _mixed(pairs[places - 1] * np.uint64(0xD6E8FEB86659FD93) + tokens[places]) | LONGER


def _packed(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted keys as differences, and counts, both by byte of equal weight and compressed."""
    by_byte = lambda x: pa.compress(x.view(np.uint8).reshape(len(x), -1).T.tobytes(), codec="zstd", asbytes=True)
    return by_byte(np.diff(keys, prepend=np.uint64(0))), by_byte(counts.astype(np.uint32))


def _unpacked(n: int, keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    read = lambda x, size: np.frombuffer(pa.decompress(x, n * size, codec="zstd", asbytes=True), np.uint8).reshape(size, n).T.copy()
    return np.cumsum(read(keys, 8).view(np.uint64).ravel(), dtype=np.uint64), read(counts, 4).view(np.uint32).ravel().astype(np.int64)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PART.split(", ")]
    types = [pa.binary() if n in ("keys", "counts") else pa.int64() for n in names]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _training_counts(stream: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(different keys of a stream, sorted; how many of each are to learn from)."""
    keys, (learned, n) = np.unique(stream), np.unique(stream[learn], return_counts=True)
    counts = np.zeros(len(keys), np.int64)
    counts[np.searchsorted(keys, learned)] = n
    return keys, counts


def count_arcs(docs: DataFrame, common: np.ndarray | None = None) -> DataFrame:
    """Corpus counts of tokens for each block of ``docs`` (block, text, learn); with ``common`` tokens also those of longer n-grams.

    A row answers a block: ``n_tokens`` keys whose count in the corpus differs from that in the block's own
    texts, with the former. Rows without block have a shard's sums, tokens and different tokens, and its most frequent
    tokens: all that can be common in the corpus.
    """
    shards = 1 << max(0, (docs.count() // DOCS_PER_SHARD).bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, texts, learn = batch.column(0).to_numpy(), batch.column(1).to_pylist(), batch.column(2).to_numpy(zero_copy_only=False)
            for block in np.unique(blocks):
                own = np.flatnonzero(blocks == block)
                tokens, lengths = token_stream([texts[i] for i in own])
                counted = np.repeat(learn[own], lengths)
                if common is not None:
                    pairs, places, triples = longer_grams(tokens, lengths, common)
                    tokens, counted = np.concatenate([tokens, pairs, triples]), np.concatenate([counted, counted, counted[places]])
                keys, counts = _training_counts(tokens, counted)
                cuts = np.searchsorted(keys, np.arange(shards + 1, dtype=object) * (1 << 64) // shards) if shards > 1 else [0, len(keys)]
                parts = [(s, keys[a:b], counts[a:b]) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
                yield _rows([(int(block), s, *_packed(k, c), len(k), 0) for s, k, c in parts])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("block", "shard", "keys", "counts", "n_tokens")), strict=True)]
        parts = [_unpacked(n, keys, counts) for _, _, keys, counts, n in asked]
        every, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        total = np.bincount(which, np.concatenate([c for _, c in parts]), len(every)).astype(np.int64)
        single = (every & LONGER == 0) & (total > 0)
        most = single & (total >= COMMON * total[single].sum())
        yield _rows([(None, asked[0][1], every[most].tobytes(), total[most].tobytes(), int(total[single].sum()), int(single.sum()))])
        at = 0
        for (block, shard, *_), (keys, counts) in zip(asked, parts, strict=True):
            now = total[which[at : at + len(keys)]]
            at += len(keys)
            if (changed := now != counts).any():
                yield _rows([(block, shard, *_packed(keys[changed], now[changed]), int(changed.sum()), 0)])

    return docs.select("block", "text", "learn").mapInArrow(ask, PART).groupBy("shard").applyInArrow(answer, PART)


def common_tokens(sums: DataFrame, n: int) -> np.ndarray:
    """Sorted keys of the tokens that make up at least ``COMMON`` of all ``n``: at most 1,000, whatever the corpus."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = np.frombuffer(keys, np.int64)[np.frombuffer(counts, np.int64) >= COMMON * n]
                yield pa.RecordBatch.from_arrays([pa.array(found)], ["key"])

    found = sums.select("keys", "counts").mapInArrow(find, "key long").collect()
    return np.sort(np.array([row["key"] for row in found], np.int64).view(np.uint64))


class Automaton:
    """The states and arcs that some texts can take.

    State 0 is the root, the next ones are single words, and the last ones two common words. ``arcs`` has (state, token) as one number,
    sorted; ``weights`` and ``leads`` have the log10 probability of each arc and the state that it leads to. Leaving a
    state without an arc costs ``failure`` and leads to its ``shorter`` state.
    """

    def __init__(self, texts: list[str | None], learn: np.ndarray, known: tuple[np.ndarray, np.ndarray], common: np.ndarray, n: int, v: int, smoothing: float) -> None:
        """``known`` has sorted keys and their counts in the corpus; the texts' own counts hold for all others."""
        stream, self.lengths = token_stream(texts)
        pairs, places, triples = longer_grams(stream, self.lengths, common)
        counted, size = np.repeat(learn, self.lengths), len(stream)
        keys, first, which = np.unique(np.concatenate([stream, pairs, triples]), return_index=True, return_inverse=True)
        counts = np.bincount(which, np.concatenate([counted, counted, counted[places]]), len(keys)).astype(np.int64)
        counts[np.searchsorted(keys, known[0])] = known[1]

        word = first < size
        self.counts, self.n_words = counts[word], int(word.sum())
        self.root = np.log10((self.counts + 0.5) / (n + 0.5 * (v + 1)))
        number, is_common = np.cumsum(word) - 1, np.isin(keys[word], common)
        self.tokens, end = number[which[:size]], number[np.searchsorted(keys, END)]

        # Pairs that the corpus has are arcs of one-word states, and states themselves if both words are common.
        pair = np.flatnonzero((first >= size) & (first < 2 * size) & (counts > 0))
        at = first[pair] - size
        last, before = self.tokens[at], np.where(at > 0, self.tokens[at - 1], end)
        long = is_common[last] & is_common[before]
        state, chance = np.zeros(len(keys), np.int64), np.zeros(len(keys))
        state[pair] = np.where(long, self.n_words + np.cumsum(long), 1 + last)
        chance[pair] = (counts[pair] + smoothing * 10 ** self.root[last]) / (self.counts[before] + smoothing)

        # Triples are arcs of two-word states; they lead where their last two words do.
        triple = np.flatnonzero((first >= 2 * size) & (counts > 0))
        third = places[first[triple] - 2 * size]
        source, target = which[size + third - 1], which[size + third]
        chance[triple] = (counts[triple] + smoothing * chance[target]) / (counts[source] + smoothing)

        arcs = np.concatenate([np.arange(self.n_words), (1 + before) * self.n_words + last, state[source] * self.n_words + self.tokens[third]])
        order = np.argsort(arcs)
        self.arcs = arcs[order]
        self.weights = np.concatenate([self.root, np.log10(chance[pair]), np.log10(chance[triple])])[order]
        self.leads = np.concatenate([1 + np.arange(self.n_words), state[pair], state[target]])[order]
        left = np.concatenate([self.counts, counts[pair[long]]])
        self.failure = np.concatenate([[0.0], np.log10(smoothing / (left + smoothing))])
        self.shorter = np.concatenate([np.zeros(1 + self.n_words, np.int64), 1 + last[long]])
        # The state after each token, where a walk can be taken up.
        after = state[which[size : 2 * size]]
        self.after, self.start = np.where(after > 0, after, 1 + self.tokens), 1 + end

    def read(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 probability, next state) of one token from each of some states, over failure arcs where needed."""
        score, lead, state, left = np.zeros(len(token)), np.zeros(len(token), np.int64), state.copy(), np.arange(len(token))
        while len(left):
            wanted = state[left] * self.n_words + token[left]
            arc = np.searchsorted(self.arcs, wanted)
            has = self.arcs.take(arc, mode="clip") == wanted
            found, arc, left = left[has], arc[has], left[~has]
            score[found] += self.weights[arc]
            lead[found] = self.leads[arc]
            score[left] += self.failure[state[left]]
            state[left] = self.shorter[state[left]]
        return score, lead

    def walk(self) -> np.ndarray:
        """Log10 probability of each text. All texts are walked side by side, long ones in several stretches."""
        starts = np.cumsum(self.lengths) - self.lengths
        n = -(-self.lengths // STRETCH)
        offset = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRETCH
        at, length = np.repeat(starts, n) + offset, np.minimum(np.repeat(self.lengths, n) - offset, STRETCH)
        order = np.argsort(-length)
        at, offset, length = at[order], offset[order], length[order]
        state, score = np.where(offset > 0, self.after[at - 1], self.start), np.zeros(len(self.tokens))
        for step in range(length[0]):
            going = at[: np.searchsorted(-length, -step)] + step
            score[going], state = self.read(state[: len(going)], self.tokens[going])
        return np.add.reduceat(score, starts)

    def base(self) -> tuple[np.ndarray, np.ndarray]:
        """(known tokens, log10 probability from the root's arcs alone) of each text."""
        starts = np.cumsum(self.lengths) - self.lengths
        known = np.add.reduceat(self.counts[self.tokens] > 0, starts, dtype=np.int64)
        return known, np.add.reduceat(self.root[self.tokens], starts)


def score_texts(docs: DataFrame, held_out: Column, smoothing: float = SMOOTHING) -> DataFrame:
    """Log10 probability of each text of ``docs`` under a model of those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (single tokens with half a count added)
    and score (the automaton). Null texts are empty: an end only; an empty table gives no rows. ``held_out`` null counts as false. Rows without
    doc_id are scored like any others.
    """
    rows = docs.select(
        F.coalesce(id_block(F.col("doc_id")), F.lit(-1)).alias("block"),
        F.col("doc_id").cast("long"),
        "text",
        (~F.coalesce(held_out, F.lit(False))).alias("learn"),
    )
    # The sums come first, from single tokens only: that reads the texts once more, but arcs are never stored.
    sums = settled(count_arcs(rows).filter("block IS NULL"))
    n, v = (x or 0 for x in sums.agg(F.sum("n_tokens"), F.sum("n_types")).first())
    common = common_tokens(sums, n)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        parts = [_unpacked(*x) for x in zip(*(answers.column(c).to_pylist() for c in ("n_tokens", "keys", "counts")), strict=True)]
        keys, first = np.unique(np.concatenate([k for k, _ in parts] or [np.zeros(0, np.uint64)]), return_index=True)
        counts = np.concatenate([c for _, c in parts] or [np.zeros(0, np.int64)])[first]
        learn = texts.column("learn").to_numpy()
        model = Automaton(texts.column("text").to_pylist(), learn, (keys, counts), common, n, v, smoothing)
        known_tokens, base = model.base()
        columns = [texts.column("doc_id"), ~learn, model.lengths, known_tokens, np.full(len(learn), n), base, model.walk()]
        return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns], [c.split()[0] for c in result.split(", ")])

    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    answers = count_arcs(rows, common).filter("block IS NOT NULL").select("block", "keys", "counts", "n_tokens")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, result)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one in five, by a checksum of its id, is held out from learning."""
    return score_texts(documents(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
