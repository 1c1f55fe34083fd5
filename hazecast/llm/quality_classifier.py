"""Document quality from the text's form and words and from the standing of the site it comes from.

A logistic model of a few shape measures and of telling words, fitted on labelled documents, gives
each document's evidence. Telling words are those that labelled good documents and the others (poor
or toxic ones) use most unequally. Sites give the prior: the mean evidence of a host's documents is drawn toward the mean
of all, and that of a path toward its host's, the more so the fewer documents it has. How hard a
level pulls is estimated from how much its sites differ (empirical Bayes). A document is judged by
its evidence with its path's prior in place of the global one.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import documents, free_name, settled

MAX_EXAMPLES = 20_000
"""Labelled documents that the text model is fitted on at most, chosen by a hash of their id."""
TELLING_WORDS = 128
LEAST_RATIO = 8.0
"""Log likelihood ratio that makes a word telling. One word in some 15,000 reaches it by chance."""
WORD_SPREAD = 0.3
"""Scale of the word measures in the fit, the same for all, so that the penalty holds rare words back."""
KEEP_FROM = 0.5
FEW_SITES = 100_000
"""Sites whose priors are sent to every task, some 10 MB."""
UPPER = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
SIGNS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
PLAIN = (string.ascii_letters + string.digits + string.whitespace + ".,;:'\"-()").encode() + bytes(range(128, 256))


def shape(text: str | None) -> tuple[float, ...]:
    """Measures of a text: length, word length, repetition, and shares of capitals, digits and signs."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0.0,) * 7
    n, size = len(words), len(raw)
    share = lambda chars: 1 - len(raw.translate(None, chars)) / size
    return (
        math.log1p(n),
        math.log(size / n),
        math.log(len(set(words))) / math.log(n + 1),
        sum(map(operator.eq, words, words[1:])) / n,
        share(UPPER),
        share(DIGITS),
        1 - share(PLAIN),
    )


def distinct_words(text: str | None) -> set[bytes]:
    """The different words of a text, A-Z in lower case, without ASCII punctuation."""
    return set((text or "").encode().lower().translate(SIGNS).split())


def telling_words(examples: DataFrame, most: int = TELLING_WORDS) -> list[bytes]:
    """The words whose use differs most between ``examples`` (text, good) of both kinds.

    Words are ranked by the likelihood ratio of two rates of documents using them against one.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, good in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = pa.array(list(distinct_words(text)), pa.binary())
                yield pa.RecordBatch.from_arrays([words, pa.array([good] * len(words), pa.int32())], ["word", "good"])

    total, good = examples.agg(F.count("*"), F.sum("good")).first()
    if not total or not 0 < good < total:
        return []
    fit = lambda k, n: sum(F.when(x > 0, x * F.log(x / n)).otherwise(0.0) for x in (k, n - k))
    used = examples.mapInArrow(split, "word binary, good int").groupBy("word").agg(F.count("*").alias("n"), F.sum("good").alias("k"))
    ratio = fit(F.col("k"), F.lit(good)) + fit(F.col("n") - F.col("k"), F.lit(total - good)) - fit(F.col("n"), F.lit(total))
    return [bytes(r["word"]) for r in used.withColumn("ratio", ratio).filter(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), "word").limit(most).collect()]


def fit_logistic(x: np.ndarray, good: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights (intercept first) of a logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (good - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


class TextModel:
    """Probability that a text is good, from its shape and the telling words in it."""

    def __init__(self, weights: np.ndarray, words: list[bytes], base: float) -> None:
        self.weights, self.base = weights, base
        self.word_weights = dict(zip(words, weights[8:].tolist(), strict=True))

    def evidence(self, text: str | None) -> float:
        found = distinct_words(text).intersection(self.word_weights)
        odds = self.weights[0] + np.dot(self.weights[1:8], shape(text)) + math.fsum(self.word_weights[w] for w in found)
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, odds))))


def fit_text_model(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> TextModel:
    """The model that ``labels`` (doc_id, quality 0 or 1, toxic 0 or 1) teach.

    A document is good if its quality is 1 and it isn't toxic; of repeated labels the worst counts, and toxic
    null is 0. Without examples of both kinds the weights are zero: no text then says anything.
    """
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & (F.col("quality").isin(0, 1) | toxic))
        .groupBy("doc_id")
        .agg(F.min(F.when(toxic, 0).otherwise(F.col("quality")).cast("int")).alias("good"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    # Rows that repeat a doc_id are one example, so there are no more of them than chosen labels.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("good").alias("good"))
    examples = settled(examples.select("text", "good"))
    words = telling_words(examples)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            rows = [[*shape(t), *(float(w in found) for w in words)] for t in texts for found in [distinct_words(t)]]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "good"])

    rows = examples.mapInArrow(measure, "x array<double>, good int").toArrow()
    good = rows.column("good").to_numpy().astype(float)
    if len(np.unique(good)) < 2:
        return TextModel(np.zeros(8), [], 0.5)
    x = rows.column("x").combine_chunks().flatten().to_numpy().reshape(len(good), -1)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    spread[7:] = WORD_SPREAD
    w = fit_logistic((x - mean) / spread, good)
    return TextModel(np.r_[w[0] - (w[1:] * mean / spread).sum(), w[1:] / spread], words, float(good.mean()))


def _pull(sites: DataFrame, parent: Column) -> float:
    """Documents' worth of weight that the prior above a level has, by the method of moments.

    ``sites`` has per site ``n`` documents, their evidence ``total`` and its ``squares``.
    """
    mean = F.col("total") / F.col("n")
    found = (
        sites.filter("n > 1")
        .agg(
            F.avg((F.col("squares") - F.col("n") * mean * mean) / (F.col("n") - 1)).alias("within"),
            F.avg((mean - parent) ** 2 - (F.col("squares") - F.col("n") * mean * mean) / (F.col("n") - 1) / F.col("n")).alias("between"),
        )
        .first()
    )
    within, between = found["within"] or 0.0, found["between"] or 0.0
    return min(1e6, max(1.0, within / max(between, 1e-9)))


def judge_documents(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """``docs`` with a last column ``quality``: a struct (evidence, host_prior, path_prior, score).

    ``score`` is the probability that the document is good. ``host`` and ``path`` name the columns
    of the site and its part; nulls form a site of their own. Null and blank texts have all
    measures at zero and are judged like any other. Every row gets a score, repeated rows the same.
    If the input has a column ``quality``, the new one is ``quality_``.
    """
    model = fit_text_model(docs, labels, max_examples)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([model.evidence(t) for t in texts], dtype=float)

    sums = lambda value: (
        F.count("*").alias("n"), F.sum(value).alias("total"), F.sum(F.col(value) * F.col(value)).alias("squares")
    )
    site = F.struct(F.col(host).alias("host"), F.col(path).alias("path"))
    paths = docs.select(site.alias("site"), evidence("text").alias("p")).groupBy("site").agg(*sums("p"))
    paths = settled(paths)
    hosts = paths.groupBy(F.struct("site.host").alias("host")).agg(
        *(F.sum(c).alias(c) for c in ("n", "total", "squares")), F.count("*").alias("paths")
    )
    n, total, sites = hosts.agg(F.sum("n"), F.sum("total"), F.sum("paths")).first()
    overall = total / n if n else 0.5
    pull = _pull(hosts, F.lit(overall))
    hosts = hosts.select("host", ((F.col("total") + pull * overall) / (F.col("n") + pull)).alias("host_prior"))
    paths_in = paths.withColumn("host", F.struct("site.host")).join(hosts, "host")
    pull = _pull(paths_in, F.col("host_prior"))
    site_key, priors, p, name = (free_name(docs, c) for c in ("site_", "priors_", "evidence_", "quality"))
    known = paths_in.select(F.col("site").alias(site_key), F.struct("host_prior", "total", "n").alias(priors))
    if sites and sites <= FEW_SITES:
        known = F.broadcast(known)  # texts stay where they are; with more sites both sides are shuffled

    odds = lambda x: F.log(F.greatest(x, F.lit(1e-9)) / F.greatest(1 - x, F.lit(1e-9)))
    site_rest, n_rest = F.col(priors)["total"] - F.col(p), F.col(priors)["n"] - 1
    prior = (site_rest + pull * F.col(priors)["host_prior"]) / (n_rest + pull)  # a document is no evidence for its own prior
    logit = odds(F.col(p)) - math.log(model.base / (1 - model.base)) + odds(prior)
    judged = docs.withColumn(p, evidence("text")).withColumn(site_key, site).join(known, site_key)
    return judged.select(
        *(F.col(f"`{c}`") for c in docs.columns),
        F.struct(
            F.col(p).alias("evidence"),
            F.col(priors)["host_prior"].alias("host_prior"),
            prior.alias("path_prior"),
            (1 / (1 + F.exp(-logit))).alias("score"),
        ).alias(name),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``keep_from``."""
    judged = judge_documents(docs, labels)
    return judged.filter(F.col(judged.columns[-1])["score"] >= keep_from).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = judge_documents(documents(spark, folder).select("doc_id", "text", "source", "lang"), labels)
    return judged.select("doc_id", "quality.*", (F.col("quality.score") >= KEEP_FROM).alias("kept"))
