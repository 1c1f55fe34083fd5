"""Small helpers that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than ASCII white space."""

BLANKS = " \t\n\x0b\x0c\r"
"""The ASCII white space that separates words."""


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


BLOCK_BITS = 12


def id_block(doc_id: Column) -> Column:
    """Number of the id range that holds ``doc_id``.

    A range holds at most 4,096 different ids however the ids are spread, and ranges follow each
    other in id order, so work by range needs no sampling and no global sort.
    """
    return F.shiftright(doc_id.cast("long"), BLOCK_BITS)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared folder, its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
