"""Find credentials in texts: by pattern, and by the entropy of long strings.

Everything is built from Spark SQL functions, and every row is scanned on its own, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secret in the order in which spans that start together are listed. Each has the pattern to search for
#: and the group and length that a match must reach to count.
PATTERNS: dict[str, tuple[str, int, int]] = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # A run is taken whole, so asking for 24 digits in the pattern finds what testing the length afterwards would.
    "hex": (r"[0-9a-f]{24,}+", 0, 24),
}
ENTROPY = "entropy"

#: Symbols whose counts the entropy is taken from, and the strings made of them that are long enough to be a key.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
WINDOW_CHARS = 20
#: The counts of a window's characters, at most 31 each, are kept in few numbers, as Spark copies them at every step.
COUNT_BITS, COUNTS_IN_NUMBER = 5, 12
#: Items gathered before they join the output of a pass over a text.
BLOCK_ITEMS = 128
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Character classes, the first that fits a string counts, and the bits per character that mark a secret in each.
#: Strings of digits never reach their limit, on purpose: ids and large numbers look as random as a key. Letters alone
#: have limits that about 3% of long words in one case and 4% of identifiers in mixed case reach.
CLASS_LIMITS: list[tuple[str, float]] = [
    (r"^[0-9]+$", 9.0),
    (r"^[0-9a-fA-F]+$", 3.0),
    (r"^[a-z]+$", 3.75),
    (r"^[A-Z]+$", 3.75),
    (r"^[A-Za-z]+$", 3.95),
    (r"^[A-Za-z_/=+-]+$", 4.1),
    (r"^[A-Za-z0-9+/_=-]+$", 3.7),
]
#: Strings that look random but are public: UUIDs, documented example keys and counted-out placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
    r"|EXAMPLE|(?i:0123456789|abcdefghij)"
)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through ``items`` with a place in the text: (``at``, ``out``), the last place and all that was put out.

    ``step(at, item)`` gives the next place and an array of ``kind`` to put out. An array is copied whenever it grows, so
    the output is gathered in blocks and the time stays in proportion to the number of items.
    """

    def one(state: Column, item: Column) -> Column:
        at, out = step(state["at"], item)
        return F.struct(at.cast("int").alias("at"), F.concat(state["out"], out).alias("out"))

    def block(state: Column, part: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
        return _bind(
            F.aggregate(part, begin, one),
            lambda done: F.struct(done["at"].alias("at"), F.concat(state["out"], F.array(done["out"])).alias("out")),
        )

    def blocks(items: Column) -> Column:
        parts = F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK_ITEMS).cast("int"))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        return F.aggregate(F.transform(parts, lambda n: F.slice(items, n * BLOCK_ITEMS + 1, BLOCK_ITEMS)), begin, block)

    return _bind(_bind(items, blocks), lambda state: F.struct(state["at"].alias("at"), F.flatten(state["out"]).alias("out")))


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, value) of each match of ``pattern``, from the left and without overlaps, in code points."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    kind = "struct<start:int,end:int,value:string>"

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return end, F.when(part["value"].isNull(), F.array().cast(f"array<{kind}>")).otherwise(F.array(span))

    return F.when(text.rlike(pattern), _running(parts, step, kind)["out"]).otherwise(F.array().cast(f"array<{kind}>"))


def _known(text: Column, pattern: str, group: int, least: int) -> Column:
    """The matches of a pattern whose ``group`` has at least ``least`` characters."""
    return F.filter(_matches(text, pattern), lambda s: F.length(F.regexp_extract(s["value"], pattern, group)) >= least)


def _labelled(spans: Column, kind: str, rank: int) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")),
    )


def highest_entropy(value: Column, window: int = WINDOW_CHARS) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The counts of the characters in the window are kept from step to step: one character enters, one leaves. The
    entropy follows from the sum of n log2 n over the counts, which changes only for those two. A value shorter than
    the window has no entropy (0).
    """
    weights = F.array(*(F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)))
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    outside = F.array_repeat(F.lit(None).cast("int"), window)
    steps = _bind(
        codes, lambda c: F.arrays_zip(c.alias("enters"), F.slice(F.concat(outside, c), 1, F.size(c)).alias("leaves"))
    )

    def one(code: Column) -> Column:
        """A count of one for a character, at its place in a number."""
        return F.call_function("shiftleft", F.lit(1).cast("long"), code % COUNTS_IN_NUMBER * COUNT_BITS)

    def count(counts: Column, code: Column) -> Column:
        packed = F.get(counts, F.floor(code / COUNTS_IN_NUMBER).cast("int"))
        shifted = F.call_function("shiftright", packed, code % COUNTS_IN_NUMBER * COUNT_BITS)
        return shifted.bitwiseAND(F.lit((1 << COUNT_BITS) - 1)).cast("int")

    def step(state: Column, moved: Column) -> Column:
        counts, enters, leaves = state["counts"], moved["enters"], moved["leaves"]
        gained = count(counts, enters)
        lost = count(counts, leaves) + F.when(enters == leaves, 1).otherwise(0)
        total = (
            state["total"]
            + F.get(weights, gained + 1)
            - F.get(weights, gained)
            + F.coalesce(F.get(weights, lost - 1) - F.get(weights, lost), F.lit(0.0))
        )
        seen = state["seen"] + 1
        entropy = F.when(seen >= window, F.lit(log2(window)) - total / window).otherwise(0.0)
        return F.struct(
            F.transform(
                counts,
                lambda n, i: n
                + F.when(i == F.floor(enters / COUNTS_IN_NUMBER), one(enters)).otherwise(0)
                - F.when(i == F.floor(leaves / COUNTS_IN_NUMBER), one(leaves)).otherwise(0),
            ).alias("counts"),
            total.alias("total"),
            F.greatest(state["highest"], entropy).alias("highest"),
            seen.alias("seen"),
        )

    begin = F.struct(
        F.array_repeat(F.lit(0).cast("long"), len(ALPHABET) // COUNTS_IN_NUMBER + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0.0).alias("highest"),
        F.lit(0).alias("seen"),
    )
    return F.aggregate(steps, begin, step, lambda state: state["highest"])


def is_random(value: Column) -> Column:
    """Whether a string reaches its class's entropy and is not on the allow-list."""
    limit = F.coalesce(*(F.when(value.rlike(pattern), F.lit(bits)) for pattern, bits in CLASS_LIMITS))
    return ~value.rlike(ALLOWED) & (highest_entropy(value) >= limit)


def _joined(spans: Column) -> Column:
    """(start, end) of what spans cover together, from their order by start; spans that touch are joined."""
    kind = "struct<start:int,end:int>"

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        # A gap before the span ends what was covered so far.
        gap = F.struct(at.alias("start"), span["start"].alias("end"))
        return F.greatest(at, span["end"]), F.when(span["start"] > at, F.array(gap)).otherwise(F.array().cast(f"array<{kind}>"))

    def between(state: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(state["out"], lambda gap: gap["end"]))
        ends = F.concat(F.transform(state["out"], lambda gap: gap["start"]), F.array(state["at"]))
        return F.arrays_zip(starts.alias("start"), ends.alias("end"))

    return F.filter(_bind(_running(spans, step, kind), between), lambda part: part["end"] > part["start"])


def _not_covered(spans: Column, others: Column) -> Column:
    """The spans that ``others``, ordered by their starts, do not cover fully together."""
    kind = "struct<start:int,end:int,value:string>"
    covers = F.transform(_joined(others), lambda c: F.struct(c["start"].alias("start"), F.lit(0).alias("own"), c["end"].alias("end"), F.lit("").alias("value")))
    own = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(1).alias("own"), s["end"].alias("end"), s["value"].alias("value")))

    def step(at: Column, item: Column) -> tuple[Column, Column]:
        span = F.struct(item["start"].alias("start"), item["end"].alias("end"), item["value"].alias("value"))
        stays = (item["own"] == 1) & (item["end"] > at)
        reached = F.when(item["own"] == 0, item["end"]).otherwise(at)
        return reached, F.when(stays, F.array(span)).otherwise(F.array().cast(f"array<{kind}>"))

    rest = _running(F.sort_array(F.concat(covers, own)), step, kind)["out"]
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), rest).otherwise(spans)


def with_secrets(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the columns ``_found`` and ``_added`` to every row.

    ``_found`` has the spans of the patterns and ``_added`` the random-looking strings that these do not cover fully,
    both as an array of (start, rank, kind, end) in order, in code points with the end exclusive. A null text has none.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = [_labelled(_known(text, *rule), kind, rank) for rank, (kind, rule) in enumerate(PATTERNS.items())]
    random = F.filter(_matches(text, CANDIDATE), lambda s: is_random(s["value"]))
    apart = _not_covered(F.col("_added"), F.col("_found"))
    return documents.withColumns({"_found": F.sort_array(F.concat(*found)), "_added": random}).withColumn(
        "_added", _labelled(apart, ENTROPY, len(PATTERNS))
    )


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id``, ``found`` and ``added`` (see ``with_secrets``), one row per document.

    Repeated rows and ids each keep their row; other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return with_secrets(rows).select("id", F.col("_found").alias("found"), F.col("_added").alias("added"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, and what overlapping spans cover together, replaced by ``mark``."""
    kind = "struct<start:int,size:int>"

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        gap = F.struct((at + 1).alias("start"), (span["start"] - at).alias("size"))
        return F.greatest(at, span["end"]), F.when(span["start"] < at, F.array().cast(f"array<{kind}>")).otherwise(F.array(gap))

    def fill(characters: Column) -> Column:
        def pieces(state: Column) -> Column:
            rest = F.struct((state["at"] + 1).alias("start"), F.size(characters).alias("size"))
            gaps = F.concat(state["out"], F.array(rest))
            return F.array_join(F.transform(gaps, lambda g: F.array_join(F.slice(characters, g["start"], g["size"]), "")), mark)

        return _bind(_running(F.sort_array(spans), step, kind), pieces)

    return F.when(F.size(spans) == 0, text).otherwise(_bind(F.split(text, ""), fill))
