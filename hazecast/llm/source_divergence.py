"""Audit how far the sources of a language differ in the words they use.

Each source and each whole language gives every common term a smoothed share. Two sources are compared over the
whole vocabulary, also over terms that one or both lack. Done term by term, that would cost the
vocabulary once for each pair of sources. But most terms are rare, and a column of a source's counts
holds few different numbers. So the vocabulary is dealt into blocks, reordered in each so that equal counts lie together,
and every column is run-length encoded. A pair of sources then meets only where a run of either begins, and each
stretch between counts as often as it is long.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.common import documents, settled

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LEAST_DOCS = 3
SHARE = 1_000_000_000
TOP_TERMS = 200
HELD_TERMS = 1 << 19
"""Different terms by source that a task counts before it hands them on."""
BLOCK_COUNTS = 1 << 18
"""Counts, on average, of the terms in one block."""


def _named(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in columns))


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): parts of the counts of terms, and of the documents that hold them."""
    names = ["lang", "source", "term", "n", "n_docs"]

    def rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (terms, holders) in counts.items():
            columns = [[lang] * len(terms), [source] * len(terms), terms.keys(), terms.values(), [holders[t] for t in terms]]
            kinds = [pa.string()] * 3 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found, (terms, holders) = TERM.findall(text.encode().lower().decode()), counts[lang, source]
                size -= len(terms)
                terms.update(found)
                holders.update(set(found))
                size += len(terms)
                if size >= HELD_TERMS:
                    yield from rows(counts)
                    counts.clear()
                    size = 0
        yield from rows(counts)

    return _named(docs, "lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, n_docs long")


def common_terms(counts: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(lang, term, n, sources) for terms that enough documents of a language hold.

    ``sources`` lists (source, n) for the sources that have the term, and ``n`` is their sum. Counts come
    added up by task, so they move once, by term, and both sums are made there.
    """
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    return terms.filter(F.col("n_docs") >= least_docs).drop("n_docs")


def share(count: int, total: int, terms: int) -> int:
    """A term's smoothed share of its group's terms, in billionths, from 1 on."""
    return 1 + SHARE * (count + 1) // (total + terms)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """As :func:`share`, in columns. Products beyond a long are worked out as decimals, which are slower."""
    wide = (count + 1).cast("decimal(19,0)") * F.lit(SHARE).cast("decimal(10,0)")
    divide = lambda a, b: F.call_function("div", a, b)
    fits = count < (1 << 63) // SHARE - 1
    whole = F.when(fits, divide((count + 1) * SHARE, total + terms)).otherwise(divide(wide, (total + terms).cast("decimal(19,0)")))
    return F.lit(1).cast("long") + whole


def run_lengths(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(where runs of equal numbers begin, those numbers)."""
    starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]][: len(column)])
    return starts, column[starts]


def run_divergence(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> tuple[int, int]:
    """Divergence of two columns of shares, given as runs: of the first from the second, and the other way round."""
    starts = np.union1d(a[0], b[0])
    length = np.diff(starts, append=size)
    p, q = (values[np.searchsorted(begins, starts, side="right") - 1] for begins, values in (a, b))
    square = (p - q) ** 2
    return int((square // q * length).sum()), int((square // p * length).sum())


def _compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """(lang, source, item, value): what a block of terms adds to the divergence of each pair of sources."""
    sources, totals, vocabulary = (groups.column(c).to_pylist() for c in ("source", "total", "vocabulary"))
    term = terms.column("term").combine_chunks().dictionary_encode()
    source = pc.index_in(terms.column("source"), pa.array(sources, pa.string())).to_numpy()
    term, size = term.indices.to_numpy(), len(term.dictionary)
    counts = np.zeros((len(sources), size), np.int64)
    counts[source, term] = terms.column("n").to_numpy()
    widest = np.argsort((counts > 0).sum(axis=1), kind="stable")
    counts = counts[:, np.lexsort(counts[widest])]  # sorted by the source with most terms first
    runs = []
    for column, total, v in zip(counts, totals, vocabulary, strict=True):
        starts, values = run_lengths(column)
        different, which = np.unique(values, return_inverse=True)
        runs.append((starts, np.array([share(int(n), total, v) for n in different], np.int64)[which]))
    rows = []
    for i in range(len(sources)):
        for j in range(i):
            there, back = run_divergence(runs[i], runs[j], size)
            rows += [(sources[i], sources[j], there), (sources[j], sources[i], back)]
    one, other, value = zip(*rows, strict=True) if rows else ([], [], [])
    lang = [groups.column("in_lang")[0].as_py()] * len(rows)
    return pa.table([pa.array(lang, pa.string()), pa.array(one, pa.string()), pa.array(other, pa.string()), pa.array(value, pa.int64())], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language differs from the others.

    Part ``pair`` ranks the other sources by their divergence from this one over all terms that
    ``least_docs`` documents of the language hold. Part ``term`` ranks the terms that the source has more of than its
    language, up to ``top_terms``. A term adds (p - q)^2 / q, rounded down, where p is its share in the source and q
    that in the other source or in the language. Ranks go by value, and by item among equals.

    Null text, lang and source count as empty strings. A source without terms is compared like any other; in
    a language without common terms all values of pairs are 0. Repeated rows count as often as they come.
    """
    terms = settled(common_terms(count_terms(docs), least_docs))
    by_source = terms.select("lang", "term", F.inline("sources"))
    occurring = _named(docs, "lang", "source").distinct()
    vocabulary = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("n").alias("lang_total"), F.sum(F.size("sources")).alias("held"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = settled(
        occurring.join(totals, ["lang", "source"], "left")
        .join(vocabulary, "lang", "left")
        .na.fill(0, ["total", "vocabulary", "lang_total", "held"])
        .withColumn("blocks", F.ceil(F.col("held") / BLOCK_COUNTS).cast("int"))
    )

    blocks = groups.select("lang", "blocks").distinct()
    dealt = by_source.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("in_block")
    asked = groups.filter("blocks > 0").select(F.col("lang").alias("in_lang"), "source", "total", "vocabulary", every_block)
    parts = (
        dealt.groupBy("lang", "block")
        .cogroup(asked.groupBy("in_lang", "in_block"))
        .applyInArrow(_compare, "lang string, source string, item string, value long")
    )
    added = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").filter("source != item").join(added, ["lang", "source", "item"], "left")

    shares = (
        by_source.join(terms.select("lang", "term", F.col("n").alias("lang_n")), ["lang", "term"])
        .join(groups.select("lang", "source", "total", "vocabulary", "lang_total"), ["lang", "source"])
        .withColumn("p", _share(F.col("n"), F.col("total"), F.col("vocabulary")))
        .withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary")))
        .filter("p > q")
        .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(ranked).alias("rank")
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"), rank)
    return pairs.select(*columns("pair")).union(shares.select(*columns("term")).filter(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all documents differ, language by language."""
    return source_divergence(documents(spark, folder))
