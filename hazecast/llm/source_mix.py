"""Mix document sources to target weights by weighted fair queueing.

The documents of each source queue in shuffled order, round after round. A virtual finish time is the
number of words that the source has queued up to that point, divided by the source's target. All
queues are served side by side, the earliest finish time first, and service stops when the words
of the total budget are given out. Documents are served in packets of a few words, so that a very long one
holds up nobody and its source still comes near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.common import WORD, documents, free_name, settled

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
SLICE = 2048
"""Documents, on average, in one slice of the shuffled order."""
PACKET = 32
"""Words served at a time."""
MOST_TICKS = 1 << 20
"""Most steps in which finish times are counted."""


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows (source, source_size), one per source.

    Sources take the weights in turn, ordered by code point with null last. All sizes together are
    shared out by weight; a target stops at ``max_repeats`` times its source's size, and what is
    left over goes to the others. That is a common share per unit of weight, found by going
    through the sources from the one that is full first.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))).withColumn(
        "most", F.col("source_size") * F.lit(float(max_repeats))
    )
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fullest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    given, used = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("most", "weight"))
    share = (F.sum("source_size").over(everything) - given) / (F.sum("weight").over(everything) - used)
    shared = weighted.withColumn("share", share).withColumn("place", F.row_number().over(fullest))
    open_place = F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("place"))
    level = F.min_by("share", open_place).over(everything)  # of the first source that isn't full
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return shared.select("source", "source_size", target.alias("target"))


def _served(queued: DataFrame, max_repeats: int) -> Column:
    """Words of each row of ``queued`` that are served before the total budget is used up.

    Every copy of a document is cut into packets, each with its own finish time. Packets are counted by ticks of
    that time, which shows the tick in which the budget ends; only the packets of that one tick are put in order.
    """
    size, parts = F.col("size"), F.ceil(F.col("size") / PACKET)

    def finish(copy: Column, part: Column) -> Column:
        return (F.col("start") + copy * F.col("source_size") + F.least((part + 1) * PACKET, size)) / F.col("target")

    def words(part: Column) -> Column:
        return F.least(F.lit(PACKET), size - part * PACKET)

    budget = queued.agg(F.sum("size")).first()[0]
    if not budget:
        return F.lit(0)
    ticks = min(MOST_TICKS, budget // (PACKET * SLICE) + 1)
    number = F.explode(F.sequence(F.lit(0), parts * max_repeats - 1))
    packets = queued.filter("size > 0").select("*", number.alias("number")).withColumn("part", F.col("number") % parts)
    packets = packets.select(finish(F.floor(F.col("number") / parts), F.col("part")).alias("finish"), "turn", "lane", words(F.col("part")).alias("words"))
    packets = packets.withColumn("tick", F.floor(F.least("finish", F.lit(float(max_repeats))) * ticks))

    def used_up(rows: DataFrame, before: int, *order: str) -> Row:
        """The row at which the budget ends, with ``through``: all words up to its end."""
        running = F.sum("words").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
        return rows.withColumn("through", running + before).filter(F.col("through") >= budget).orderBy("through").first()

    tick = used_up(packets.groupBy("tick").agg(F.sum("words").alias("words")), 0, "tick")
    last = used_up(packets.filter(F.col("tick") == tick["tick"]), tick["through"] - tick["words"], "finish", "turn", "lane")
    end, rank = F.lit(last["finish"]), F.struct("turn", "lane")
    last_rank = F.struct(F.lit(last["turn"]).cast("long").alias("turn"), F.lit(last["lane"]).cast("long").alias("lane"))

    def of_copy(copy: int) -> Column:
        def add(total: Column, part: Column) -> Column:
            at_end = finish(F.lit(copy), part) == end
            in_time = (finish(F.lit(copy), part) < end) | (at_end & (rank <= last_rank))
            spare = F.when(at_end & (rank == last_rank), last["through"] - budget).otherwise(0)
            return total + F.when(in_time, words(part) - spare).otherwise(0)

        cut = F.aggregate(F.sequence(F.lit(0).cast("long"), parts - 1), F.lit(0).cast("long"), add)
        whole, none = finish(F.lit(copy), parts - 1) < end, finish(F.lit(copy), F.lit(0)) > end
        return F.when((size == 0) | none, 0).when(whole, size).otherwise(cut)

    return sum(of_copy(copy) for copy in range(max_repeats))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """(doc_id, size, source_size, target, taken, finish) per row of ``docs``, first served first.

    ``taken`` counts the words of a document that are served, repeats included, and ``finish`` is when its first copy is
    done. A source queues up to ``max_repeats`` rounds of its documents. Empty and null texts
    have size 0 and give nothing; an empty table gives no rows. Null sources form one source. The order comes from a hash of the
    row, so runs agree; equal rows are interchangeable.
    """
    rows = settled(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("turn")
        )
    )
    bits = max(1, (rows.count() // SLICE).bit_length())
    rows = rows.withColumn("slice", F.shiftrightunsigned("turn", 64 - bits))
    key = F.struct("source").alias("key")  # a struct is never null, so a null source joins like any other
    slices = rows.groupBy(key, "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("queued", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    sizes = slices.groupBy("key").agg(F.sum("slice_size").alias("source_size")).select("key.source", "source_size")
    targets = source_targets(sizes, weights, max_repeats).select(key, "source_size", "target")

    queue = Window.partitionBy("key", "slice").orderBy("turn", "doc_id", "size")
    ahead = F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    queued = settled(
        rows.select(key, "slice", "turn", "doc_id", "size")
        .withColumn("ahead", ahead)
        .join(slices.select("key", "slice", "queued"), ["key", "slice"])
        .join(targets, "key")
        .select("doc_id", "size", "source_size", "target", "turn", F.xxhash64("key").alias("lane"), (F.col("queued") + F.col("ahead")).alias("start"))
    )
    finish = F.try_divide(F.col("start") + F.col("size"), F.col("target"))
    taken = _served(queued, max_repeats).cast("long")
    return queued.select("doc_id", "size", "source_size", "target", taken.alias("taken"), finish.alias("finish")).orderBy("finish", "doc_id")


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` as often as ``mix`` takes them, a part rounded to a whole document or none.

    Documents without words stay out. Where rows share a doc_id, each is repeated as the one
    taken most often.
    """
    whole = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = mix.filter("size > 0").groupBy("doc_id").agg(F.max(whole).alias("copies")).filter("copies > 0")
    copies = copies.select(F.col("doc_id").alias("mixed_id"), "copies")
    columns, copy = [docs[f"`{c}`"] for c in docs.columns], free_name(docs, "copy")
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["mixed_id"])).select(
        *columns, F.explode(F.sequence(F.lit(1), copies["copies"])).alias(copy)
    ).drop(copy)


def documents_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents' sources with weights 1, 2, 3 takes of each document."""
    return mix_sources(documents(spark, folder))
