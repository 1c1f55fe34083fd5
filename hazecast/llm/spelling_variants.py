"""Group spelling variants: words that differ by one letter, under the most frequent of them.

Comparing all words with each other is out of the question, and so is listing every string one edit away
from a word, with all letters that could be put in. So letters are first hashed to a few
symbols. A word becomes a reduced word, whose whole one-edit neighbourhood is short, and near words always
have near or equal reduced words. Neighbourhoods are joined with the reduced vocabulary, and
what meets is verified on the original strings.

Reduced words are never built as text. Their polynomial hashes follow from those of a word's
beginnings and ends, so a neighbourhood costs time in proportion to the word's length. Of two near words only
the one with the smaller hash is sent to look for the other, which halves what is shuffled.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import documents, settled

LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES_AS_OFTEN = 10
"""How many times as often as a word its form has to occur."""
MISSPELT = 31
"""One run of letters in so many, by checksum, loses a letter."""
SYMBOLS = 6
"""What letters are hashed to. More symbols give longer neighbourhoods, and fewer words that meet in vain."""
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
HELD_WORDS = 1 << 17
"""Different words that a task counts before it hands them on."""
HASHES = 1 << 20
"""Neighbours that are worked out at a time."""


def letter_runs(text: str | None, least: int = LEAST_LETTERS) -> list[str]:
    """Runs of Latin letters of at least ``least`` letters, A-Z in lower case."""
    return re.findall(rf"[a-zÀ-ÿ]{{{least},}}", (text or "").encode().lower().decode())


def misspelt(doc_id: int | None, run: str) -> str:
    """The run, without one of its letters if its checksum with the document's id says so."""
    check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
    at = check % len(run)
    return run if check % MISSPELT else run[:at] + run[at + 1 :]


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for words of ``docs`` that are long and frequent enough."""

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for run, n in Counter(letter_runs(text, least_letters)).items():
                    if len(word := misspelt(doc_id, run)) >= least_letters:
                        counts[word] += n
                if len(counts) >= HELD_WORDS:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    words = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _reduced(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words of one length: their symbols, each symbol's part of the hash, and the powers of the base."""
    symbols = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1) % SYMBOLS + 1
    powers = np.cumprod(np.r_[1, np.full(symbols.shape[1], BASE, np.uint64)].astype(np.uint64))
    return symbols.astype(np.uint64), symbols * powers[:-1], powers


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper half of each hash, where all symbols count. Words that meet by chance are told apart later."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def reduced_hashes(words: list[str]) -> np.ndarray:
    """The hash of each reduced word, for words of one length."""
    return _short(_reduced(words)[1].sum(axis=1, dtype=np.uint64))


def neighbour_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(positions of words, hashes): each reduced word and all that differ from it by one edit, each hash once.

    The words have one length. Hashes below the word's own are left out: those neighbours look for the word.
    """
    symbols, parts, powers = _reduced(words)
    before = np.concatenate([np.zeros((len(words), 1), np.uint64), np.cumsum(parts, axis=1, dtype=np.uint64)], axis=1)
    whole = before[:, -1:]
    found = [whole, before[:, :-1] + (whole - before[:, 1:]) * np.uint64(BASE_INVERSE)]  # itself; one symbol less
    for symbol in range(1, SYMBOLS + 1):
        put = np.uint64(symbol) * powers
        found += [whole - parts + put[:-1], before + put + (whole - before) * np.uint64(BASE)]  # another one; one more
    hashes = np.sort(_short(np.concatenate(found, axis=1)), axis=1)
    sent = np.concatenate([np.ones((len(words), 1), bool), hashes[:, 1:] != hashes[:, :-1]], axis=1) & (hashes >= _short(whole))
    return np.nonzero(sent)[0], hashes[sent]


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows and words of one length, few enough for their neighbourhoods to be held."""
    for batch in batches:
        words = batch.column(0).to_pylist()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            same, some = np.flatnonzero(lengths == length), max(1, HASHES // (2 * SYMBOLS * int(length)))
            for at in range(0, len(same), some):
                chosen = same[at : at + some]
                yield batch.take(pa.array(chosen)), [words[i] for i in chosen]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of words (word, n) that differ by exactly one edit, either way round."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in _by_length(batches):
            yield pa.RecordBatch.from_arrays([pa.array(reduced_hashes(words).view(np.int32)), *rows.columns], ["reduced", "near", "near_n"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in _by_length(batches):
            which, hashes = neighbour_hashes(words)
            columns = [pa.array(hashes.view(np.int32)), pa.array(reduced_hashes(words).view(np.int32)[which])]
            yield pa.RecordBatch.from_arrays([*columns, *rows.take(pa.array(which)).columns], ["reduced", "own", "word", "n"])

    known = vocabulary.select("word", "n").mapInArrow(reduce, "reduced int, near string, near_n long")
    around = vocabulary.select("word", "n").mapInArrow(surround, "reduced int, own int, word string, n long")
    met = around.join(known.hint("shuffle_hash"), "reduced").filter((F.col("own") != F.col("reduced")) | (F.col("word") < F.col("near")))
    met = met.filter(F.abs(F.char_length("word") - F.char_length("near")) <= 1).filter(F.levenshtein("word", "near", 1) == 1)
    pair = lambda *columns: F.struct(*(F.col(c).alias(name) for c, name in zip(columns, ("word", "near", "near_n"), strict=True)))
    return met.select(F.inline(F.array(pair("word", "near", "near_n"), pair("near", "word", "n"))))


def spelling_forms(vocabulary: DataFrame, times: int = TIMES_AS_OFTEN) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``vocabulary`` (word, n), which has each word once.

    A word's form is the most frequent word one edit away, the first by code point among equals, if it occurs at
    least ``times`` (2 or more) as often; else null. ``root`` is where following forms ends, the word itself without
    one. ``n_near`` counts all words one edit away.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.less") >= times * F.col("n")
    words = settled(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(often, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, -F.col("best.less")).alias("form_n"),
        )
    )
    # Counts grow by ``times`` with each form, so chains are short. Each round doubles the steps taken.
    steps, most = 1, words.agg(F.max("form_n")).first()[0] or 0
    roots = words.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while times**steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settled(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the longer words of all documents."""
    return spelling_forms(settled(count_words(documents(spark, folder))))
