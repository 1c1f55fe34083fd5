"""Find secrets in texts: credential patterns, and strings that look random.

Besides three patterns, long strings without blanks are candidates. A window slides over each
candidate while counts of the characters in it are kept up to date, which gives the Shannon entropy
of every window at little cost. A candidate is reported if some window is as varied as random
characters of its class are, unless an allow-list explains it. All of it are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import documents, free_name

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
KINDS = ("assign", "access", "hex", "random_hex", "random_text")

SHORTEST = 16
"""Characters of the shortest candidate: 80 random bits in base 32, a usual one-time-password seed."""
WINDOW = 24
CLASSES = {
    r"^[0-9A-Fa-f]+$": (2.65, 2.72, 2.79, 2.85, 2.90, 2.92, 2.97, 3.00, 3.00),  # hexadecimal
    r"^([A-Z2-7]+|[a-z2-7]+)$": (3.07, 3.14, 3.23, 3.28, 3.34, 3.40, 3.44, 3.50, 3.53),  # base 32
    r"^([A-Z0-9]+|[a-z0-9]+)$": (3.15, 3.22, 3.26, 3.36, 3.40, 3.46, 3.51, 3.55, 3.60),  # one letter case and digits
    r"^(?=.*[a-z])(?=.*[A-Z])": (3.37, 3.45, 3.50, 3.57, 3.64, 3.69, 3.78, 3.82, 3.85),  # both cases, base 64
}
"""Bits per character that 99 in 100 random strings of a class reach, for windows of 16 to 24 characters."""
TEXT_ENTROPY = 4.0
"""Needed by all other strings, and where no letter follows a digit, as in ``Chapter-12-Notes``. Words run together stay
under 3.8."""
ALLOWED = (
    r"[A-Za-z_/+-]+",  # words, paths
    r"[0-9_/+-]+",  # numbers, dates, phone numbers
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"(?i).{0,40}(example|sample|placeholder|xxxx|1234567890|abcdefgh).{0,40}",  # stand-ins; long strings hold these by chance
)
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _running_sum(numbers: Column) -> Column:
    """Sums of an array's numbers up to each one.

    Each round adds to every number the one twice as far back, so the time grows as n log n, where building the
    array number by number would copy it each time.
    """

    def add(sums: Column, step: Column) -> Column:
        earlier = F.concat(F.array_repeat(F.lit(0), step), F.slice(sums, F.lit(1), F.size(sums) - step))
        return F.zip_with(sums, earlier, lambda x, before: x + before)

    rounds = F.ceil(F.log2(F.size(numbers).cast("double"))).cast("int")
    steps = F.transform(F.sequence(F.lit(0), F.greatest(rounds - 1, F.lit(0))), lambda k: F.pow(F.lit(2.0), k).cast("int"))
    return F.when(F.size(numbers) > 1, F.aggregate(steps, numbers, add)).otherwise(numbers)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """The text cut up as (gap, match, value): non-overlapping matches from the left, each after the gap before it.

    ``value`` is the match's text of ``group``. The last gap has no match.
    """
    return F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )


def _spans(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """Matches with their positions in code points and a group's text."""

    def placed(found: Column) -> Column:
        size = lambda x: F.coalesce(F.char_length(x), F.lit(0))
        ends = _running_sum(F.transform(found, lambda x: size(x["gap"]) + size(x["match"])))
        spans = F.zip_with(
            found,
            ends,
            lambda x, end: F.struct(
                (end - size(x["match"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["value"].alias("value")
            ),
        )
        return F.filter(spans, lambda x: x["value"].isNotNull())

    # The outer transform works the matches out once, however often they are used.
    spans = F.transform(F.array(_matches(text, pattern, group)), placed)
    return F.when(text.rlike(pattern), F.get(spans, F.lit(0))).otherwise(F.array()).cast(SPAN)


def _blanked(text: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """The text with blanks in place of matches, so that all positions stay. Shorter values than ``least`` stay."""
    hidden = lambda x: F.when(F.char_length(x["value"]) >= least, F.repeat(F.lit(" "), F.char_length(x["match"]))).otherwise(x["match"])
    pieces = F.transform(_matches(text, pattern, group), lambda x: F.concat(x["gap"], F.coalesce(hidden(x), F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of an ASCII string.

    Shorter strings count as one window of their own length. Each character comes in with the one that then leaves
    the window. How often each occurs in the window is kept as a string of 128 digits, from ``0`` on in ASCII
    order, in which one digit changes at a time.
    """
    codes = F.transform(F.split(value, ""), F.ascii)
    steps = F.arrays_zip(codes.alias("x"), F.concat(F.array_repeat(F.lit(-1), window), codes).alias("gone"))
    weigh = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)  # n log n, of a count
    size = F.least(F.lit(window), F.char_length(value))
    count = lambda counts, k: F.ascii(F.substring(counts, k + 1, 1)) - ord("0")
    changed = lambda counts, k, by: F.overlay(counts, F.char(F.ascii(F.substring(counts, k + 1, 1)) + by), k + 1, 1)

    def slide(state: Column, step: Column) -> Column:
        x, gone, counts = step["x"], step["gone"], state["counts"]
        come = weigh(count(counts, x) + 1) - weigh(count(counts, x))
        go = F.when(gone < 0, 0.0).otherwise(weigh(count(counts, gone) - 1) - weigh(count(counts, gone)))
        grown = changed(counts, x, 1)
        total = F.when(x == gone, state["sum"]).otherwise(state["sum"] + come + go)
        return F.struct(
            (state["i"] + 1).alias("i"),
            F.when(x == gone, counts).when(gone < 0, grown).otherwise(changed(grown, gone, -1)).alias("counts"),
            total.alias("sum"),
            F.when(state["i"] + 1 >= size, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
        )

    start = F.struct(F.lit(0).alias("i"), F.lit("0" * 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
    return F.log2(size.cast("double")) - F.aggregate(F.slice(steps, F.lit(1), F.char_length(value)), start, slide)["least"] / size


def _looks_random(value: Column, allowed: tuple[str, ...]) -> Column:
    """Whether a candidate, or a long enough piece of it between marks, is as varied as random characters."""

    def known(part: Column) -> Column:
        found = F.lit(False)
        for pattern in allowed:
            found |= part.rlike(f"^(?:{pattern})$")
        return found

    def varied(part: Column) -> Column:
        (hexadecimal, least), *others = CLASSES.items()
        at = F.least(F.char_length(part), F.lit(WINDOW)) - SHORTEST
        needed = lambda bits: F.get(F.array(*map(F.lit, bits)), at)
        enough = F.when(part.rlike(hexadecimal), needed(least)).when(~part.rlike("[0-9][A-Za-z]"), TEXT_ENTROPY)
        for pattern, bits in others:
            enough = enough.when(part.rlike(pattern), needed(bits))
        return F.when(known(part), False).otherwise(window_entropy(part) >= enough.otherwise(TEXT_ENTROPY))

    pieces = F.filter(F.split(value, "[+/_-]"), lambda x: (F.char_length(x) >= SHORTEST) & (x != value))
    return F.when(known(value), False).otherwise(varied(value) | F.exists(pieces, varied))


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with a last column ``secrets``: spans (start, kind, end, value), in order of start.

    Positions count code points and ``end`` is exclusive; ``kind`` is an index into ``KINDS``. Spans of the
    patterns always stay; random-looking strings in the rest of the text are added. Null and
    empty texts have no spans. If the input has a column ``secrets``, the new one is ``secrets_``.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(_spans(text, ASSIGN, "assign", 2), lambda x: F.char_length(x["value"]) >= ASSIGNED_CHARS)
    base, rest, name = (free_name(docs, c) for c in ("pattern_spans", "text_between", "secrets"))
    found = docs.withColumn(base, F.concat(assigned, _spans(text, ACCESS, "access"), _spans(text, HEX, "hex")))
    found = found.withColumn(rest, _blanked(text, ASSIGN, 2, ASSIGNED_CHARS))
    for pattern in (ACCESS, HEX):
        found = found.withColumn(rest, _blanked(F.col(rest), pattern))
    others = F.filter(_spans(F.col(rest), CANDIDATE, "random_text"), lambda x: _looks_random(x["value"], allowed))
    kind = lambda x: F.when(x["value"].rlike("^[0-9A-Fa-f]+$"), KINDS.index("random_hex")).otherwise(x["kind"])
    others = F.transform(others, lambda x: x.withField("kind", kind(x)))
    return found.withColumn(name, F.array_sort(F.concat(base, others))).drop(base, rest)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many spans each pattern has, their hash, and all spans found."""
    found = find_secrets(documents(spark, folder).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda x: x["kind"] <= KINDS.index("hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
