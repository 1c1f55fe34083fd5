"""I-Match fingerprints of documents.

A document is reduced to its distinct terms of medium rarity: those that between 0.3 and 10 per cent
of all documents use. Random subsets of this lexicon then each give one hash, over the document's terms
in the subset in sorted order. An edit changes only the hashes whose subset holds a changed term.
Subsets come in four densities, so that short and long documents both meet some of the right grain.

A text may have hardly any term of medium rarity: one of a large group of copies, or one in a language
that few documents use. So the same subsets also give hashes over all distinct terms, and these decide where the lexicon
says too little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.common import documents, free_name, id_block, lower_ascii, settled

LEAST_SHARE = 0.003
"""Share of documents that must use a term. It bounds the lexicon for any corpus: no more terms can be
that frequent than a document's mean number of distinct terms divided by this share."""
MOST_SHARE = 0.1
DENSITIES = (32, 128, 512, 2048)
"""One term in so many is in a subset of each density."""
SUBSETS = 16
HASHES = len(DENSITIES) * SUBSETS + 1
"""Hashes over the lexicon's terms, the one of all of them included. As many over all terms follow."""
LEAST_USED = 4
"""Subsets of the first density in which a text must have lexicon terms to be compared by them. About twice as many
terms fill them."""
SMALL_HEADS = 1_000_000
NO_TERM = 42
"""The hash of an empty list."""
LEXICON_WORDS = 1 << 16


def distinct_terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, A-Z in lower case."""
    words = F.filter(F.split(lower_ascii(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def medium_terms(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> Column:
    """The lexicon: terms in the chosen band of document frequency, as a bitmap of their hashes.

    The bitmap is an array of 64-bit words. Its size is fixed; it lets through a term outside the band
    about as often as the lexicon fills it, under one time in a hundred, and always the same ones.
    """
    total = docs.count()
    used = docs.select(F.explode(distinct_terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = used.filter((F.col("count") >= least * total) & (F.col("count") <= max(1.0, most * total)))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("term")))
    words = band.groupBy(_word(F.col("term")).alias("id")).agg(F.bit_or(one).alias("bits"))
    every = docs.sparkSession.range(LEXICON_WORDS).join(words, "id", "left").fillna(0, ["bits"])
    return every.agg(F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]).scalar()


def _word(term: Column) -> Column:
    return F.shiftrightunsigned(term, 6).bitwiseAND(F.lit(LEXICON_WORDS - 1))


def _bit(term: Column) -> Column:
    return term.bitwiseAND(F.lit(63)).cast("int")


def with_hashes(docs: DataFrame, lexicon: Column, **texts: Column) -> DataFrame:
    """``docs`` with a column of hashes for each named text.

    There is one hash per subset of the lexicon, ``NO_TERM`` where the text has no term in it, and then the
    hash of all its terms in the lexicon. The same hashes over all its terms follow.
    """
    bits = free_name(docs, "lexicon_bits")
    known = lambda term: F.call_function("getbit", F.get(F.col(bits), _word(term).cast("int")), _bit(term)) == 1
    draw = lambda term, i: F.pmod(F.shiftrightunsigned(term, 12 * i), F.lit(DENSITIES[i]))
    levels = range(len(DENSITIES))

    df = docs.withColumns({f"{x}_terms": F.array_sort(distinct_terms(text)) for x, text in texts.items()}).withColumn(bits, lexicon)
    df = df.withColumns({f"{x}_kept": F.filter(f"{x}_terms", known) for x in texts}).drop(bits)
    lists = [f"{x}_{part}" for x in texts for part in ("kept", "terms")]
    df = df.withColumns({f"{terms}_{i}": F.filter(terms, lambda t: draw(t, i) < SUBSETS) for terms in lists for i in levels})
    for x in texts:
        # One expression per subset, so that a density's terms are picked out once and not for every subset.
        subsets = lambda terms: [F.xxhash64(F.filter(f"{terms}_{i}", lambda t: draw(t, i) == s)) for i in levels for s in range(SUBSETS)]
        df = df.withColumn(x, F.array(*(h for part in ("kept", "terms") for h in (*subsets(f"{x}_{part}"), F.xxhash64(f"{x}_{part}")))))
    return df.drop(*lists, *(f"{terms}_{i}" for terms in lists for i in levels))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes, 0 to 1, among subsets in which either text has a term.

    Densities at which nearly every subset holds terms are left out, as there one changed term in
    many is enough to change a hash. Subsets are those of the lexicon, or of all terms if either text has
    too few terms in the lexicon. Texts without terms in any subset are alike only if equal.
    """
    few = lambda side: F.size(F.filter(F.slice(side, 1, SUBSETS), lambda h: h != NO_TERM)) < LEAST_USED
    first = F.when(few(a) | few(b), HASHES + 1).otherwise(1)
    all_equal = all_used = F.lit(0)
    for i in range(len(DENSITIES)):
        x, y = (F.slice(side, first + i * SUBSETS, F.lit(SUBSETS)) for side in (a, b))
        used = F.size(F.filter(F.zip_with(x, y, lambda p, q: (p != NO_TERM) | (q != NO_TERM)), lambda z: z))
        equal = F.size(F.filter(F.zip_with(x, y, lambda p, q: (p != NO_TERM) & (p == q)), lambda z: z))
        fits = (used <= SUBSETS * 3 // 4) | F.lit(i == len(DENSITIES) - 1)
        all_equal += F.when(fits, equal).otherwise(0)
        all_used += F.when(fits, used).otherwise(0)
    same = F.element_at(a, first + HASHES - 1) == F.element_at(b, first + HASHES - 1)
    return F.when(same, 1.0).when(all_used == 0, 0.0).otherwise(all_equal / all_used)


def printed(hashes: Column) -> Column:
    """A fingerprint as text: eight hex digits per hash, ``-`` for a subset without terms."""
    digits = lambda h: F.when(h == NO_TERM, "-").otherwise(F.right(F.lpad(F.lower(F.hex(h)), 16, "0"), F.lit(8)))
    return F.array_join(F.transform(hashes, digits), ".")


def next_to_each_other(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Rows (doc_id, text, lent) grouped so that each document's successor by doc_id is in its group.

    A group is a range of ids, and the first document after the range is lent to it. Returns the rows
    and the window in which they follow each other; the last document is followed by the first.
    """
    block = id_block(F.col("doc_id"))
    heads = docs.filter("doc_id IS NOT NULL").groupBy(block.alias("block")).agg(F.min("doc_id").alias("head"))
    back = Window.orderBy("block")
    last = F.max("block").over(Window.partitionBy())
    heads = settled(heads.select("head", F.coalesce(F.lag("block").over(back), last).alias("lent_to")))
    heads = F.broadcast(heads) if heads.count() <= SMALL_HEADS else heads
    groups = F.array(F.struct(block.alias("block"), F.lit(False).alias("lent")), F.struct(F.col("lent_to").alias("block"), F.lit(True).alias("lent")))
    rows = docs.join(heads, docs["doc_id"] == heads["head"], "left").select(
        "doc_id", "text", F.inline(F.when(F.col("head").isNull(), F.slice(groups, 1, 1)).otherwise(groups))
    )
    return rows, Window.partitionBy("block").orderBy("lent", "doc_id", F.xxhash64("text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its fingerprint, and how alike it is to an edited text's and the next one's.

    The edited text has its second half replaced by the start of the next document, in order of
    doc_id. Null texts count as empty. Rows that repeat a doc_id follow each other in order of a
    hash. Rows without doc_id follow each other too, and the last of them has nothing after it.
    """
    rows, order = next_to_each_other(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    lexicon = medium_terms(docs.select("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    after = F.coalesce(F.lead("text").over(order), F.lit(""))
    edited = F.concat(F.substr("text", F.lit(1), F.char_length("text") - half), F.substr("after", F.lit(1), half))
    changed = rows.withColumn("after", after).withColumn("edited", edited).drop("after")
    hashed = with_hashes(changed, lexicon, own=F.col("text"), changed=F.when(~F.col("lent"), F.col("edited")))
    hashed = hashed.withColumn("following", F.lead("own").over(order))
    return hashed.filter("NOT lent").select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("own")).alias("fingerprint"),
        printed(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        F.coalesce(likeness(F.col("own"), F.col("following")), F.lit(0.0)).alias("near_next"),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with a last column ``fingerprint``; null and empty texts share one.

    If the input has a column ``fingerprint``, the new one is ``fingerprint_``.
    """
    name, hashes = free_name(docs, "fingerprint"), "hashes"
    while any(c.lower().startswith(hashes) for c in docs.columns):
        hashes = f"_{hashes}"
    hashed = with_hashes(docs, medium_terms(docs.select("text")), **{hashes: F.coalesce("text", F.lit(""))})
    return hashed.withColumn(name, printed(F.col(hashes))).drop(hashes)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and how they hold up against edits."""
    return compare_with_edits(documents(spark, folder))
