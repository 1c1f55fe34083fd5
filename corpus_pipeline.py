"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, is written to the cluster's shared folder and read
again, so that a lost executor costs one stage at most and each stage plans on real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.bestfit_packing import pack_documents
from hazecast.llm.line_dedup import drop_repeated_lines
from hazecast.llm.quality_classifier import keep_good_documents
from hazecast.llm.simhash_dedup import keep_one_of_each
from hazecast.llm.source_mix import mix_sources, repeat_documents
from hazecast.session import job_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that three or more documents share out of all but one of them."""
    text = drop_repeated_lines(docs).select(*(F.col(f"`{c}`") for c in docs.columns))
    return text.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else text


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs, shingle_words=3, max_bits=2)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target shares."""
    return repeat_documents(docs, mix_sources(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", unrepeated_lines),
    ("near dedup", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{out}/{number}")
        docs = spark.read.parquet(path)
    return docs
