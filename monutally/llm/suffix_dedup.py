"""Remove long passages that occur more than once in a corpus, byte for byte.

A window is a string of ``length`` bytes; a byte goes if any window over it also starts somewhere else. Sorting every
suffix of a corpus is out of reach, and not needed. The smallest hash of the 32-grams in a window, its anchor, depends on
the window's bytes alone, so equal windows share it: the corpus is dealt by anchor into shards that never share a
window. Neighbouring windows mostly have one anchor and form a stretch. A stretch that occurs twice as a whole is
settled by its hash. Only different stretches with one anchor, and those that loop, are sorted: each shard builds a suffix array of them by
Larsson-Sadakane refinement and compares neighbours. An anchor with too many stretches for a shard is cut into several,
whose windows are then matched by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monutally.llm.tables import SLICE_ROWS, map_batches
from monutally.session import materialize

GRAM_BYTES = 32
#: Bytes of stretches sorted together, and stretches of one anchor in a shard.
SHARD_BYTES = 256 << 10
SHARD_STRETCHES = 8_192
_BASE = 0x9E3779B97F4A7C15


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])


class _Hashes:
    """Hashes of any substring in constant time, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(16, int(len(data)).bit_length())
        self.powers = _powers(_BASE, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * _powers(pow(_BASE, -1, 1 << 64), size)[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        first = self.powers[starts]
        mixed = (self.sums[ends] - self.sums[starts]) * first
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(32)


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first window and end (exclusive) of each run of windows with one anchor, and whether it may loop.

    Windows of one run can only be equal if the text repeats in between, and then some window but the last starts with
    the anchor.
    """
    hashes = _Hashes(data)
    single = grams = hashes.of(slice(0, len(data) - GRAM_BYTES + 1), slice(GRAM_BYTES, None))
    span, reach = length - GRAM_BYTES + 1, 1
    while reach * 2 <= span:
        grams = np.minimum(grams[:-reach], grams[reach:])
        reach *= 2
    if reach < span:
        grams = np.minimum(grams[: len(grams) - (span - reach)], grams[span - reach :])
    starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    ends = np.r_[starts[1:], len(grams)]
    leads = single[: len(grams)] == grams
    leads[ends - 1] = False
    loops = np.logical_or.reduceat(leads, starts)
    return grams[starts].view(np.int64), hashes.of(starts, ends - 1 + length).view(np.int64), starts, ends, loops


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of the batches, with their last column, the text, as bytes."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield part, [text or b"" for text in part.column(part.num_columns - 1).cast(pa.binary()).to_pylist()]


def _batch(schema: str, part_columns: list, values: list[np.ndarray | list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*part_columns, *map(pa.array, values)], names=schema.split())


def _find_stretches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in _slices(batches):
        rows, columns = [], []
        for row, text in enumerate(texts):
            if len(text) >= length:
                found = stretches(np.frombuffer(text, np.uint8), length)
                rows.append(np.full(len(found[0]), row))
                columns.append(found)
        if rows:
            texts_of = pa.array(np.concatenate(rows))
            keys = [part.column(0).take(texts_of), part.column(1).take(texts_of)]
            yield _batch("id text_hash anchor stretch start end loops", keys, list(map(np.concatenate, zip(*columns, strict=True))))


def _cut_stretches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text."""
    for part, texts in _slices(batches):
        out: list[tuple] = []
        for text, wanted in zip(texts, part.column(0).to_pylist(), strict=True):
            out += [(w["anchor"], w["shard"], w["stretch"], text[w["start"] : w["end"] - 1 + length]) for w in wanted]
        if out:
            yield _batch("anchor shard stretch bytes", [], list(zip(*out, strict=True)))


def equal_prefixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each start, equal for those whose next ``length`` bytes are equal, in the order of a suffix array.

    Larsson-Sadakane refinement: suffixes ranked by their first h bytes are ranked by 2h bytes through the rank h bytes on,
    and suffixes that are alone with their rank stay where they are. Two ranks that overlap give any length between.
    """
    size = len(data)
    padded = np.r_[data, np.zeros(8, np.uint8)]
    key = np.zeros(size, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i : i + size]
    order = np.argsort(key)
    ranks = np.empty(size, np.int64)
    _rank(ranks, order, key[order], np.zeros(size, np.int64))
    reach = 8
    while reach * 2 <= length:
        shared = np.bincount(ranks, minlength=size)[ranks[order]] > 1
        order = order[shared]
        after = np.where(order + reach < size, ranks[np.minimum(order + reach, size - 1)], -1)
        pairs = ranks[order] * (size + 1) + after + 1
        by = np.argsort(pairs)
        order = order[by]
        _rank(ranks, order, pairs[by], ranks[order])
        reach *= 2
    return ranks[starts] * size + ranks[starts + length - reach]


def _rank(ranks: np.ndarray, order: np.ndarray, keys: np.ndarray, bases: np.ndarray) -> None:
    """Give sorted suffixes the number of those before them; ``bases`` are the ranks of the groups they are in."""
    if not len(order):
        return
    places = np.arange(len(order))
    group = np.maximum.accumulate(np.where(np.r_[True, bases[1:] != bases[:-1]], places, 0))
    first = np.maximum.accumulate(np.where(np.r_[True, keys[1:] != keys[:-1]], places, 0))
    ranks[order] = bases + first - group


def _sort_shards(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each stretch; rows come grouped by anchor and shard."""
    held: list[tuple[int, int, int, bytes]] = []
    size, last = 0, None
    for batch in batches:
        for anchor, shard, stretch, data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if size >= SHARD_BYTES and (anchor, shard) != last:
                yield from _sort_shard(length, held)
                held, size = [], 0
            held.append((anchor, shard, stretch, data))
            size += len(data)
            last = anchor, shard
    yield from _sort_shard(length, held)


def _sort_shard(length: int, held: list[tuple[int, int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    if not held:
        return
    data = np.frombuffer(b"".join(text for *_, text in held), np.uint8)
    sizes = np.array([len(text) for *_, text in held])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(held)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offset + np.repeat(np.cumsum(sizes) - sizes, counts)
    _, number, times = np.unique(equal_prefixes(data, starts, length), return_inverse=True, return_counts=True)
    repeated = times[number] > 1
    anchor, shard, stretch = (np.array([row[i] for row in held]) for i in range(3))
    # Windows next to each other become one range.
    opens = repeated & np.r_[True, ~repeated[:-1] | (owner[1:] != owner[:-1])]
    closes = repeated & np.r_[~repeated[1:] | (owner[1:] != owner[:-1]), True]
    first, end = offset[opens], offset[closes] + 1
    own = owner[opens]
    yield _batch("anchor stretch first end window", [], [anchor[own], stretch[own], first, end, np.zeros(len(first), np.int64)])
    # Stretches of an anchor with several shards may meet their like in another one.
    split = (shard >= 0)[owner]
    if split.any():
        windows = _Hashes(data).of(starts[split], starts[split] + length).view(np.int64)
        windows[windows == 0] = 1
        own, at = owner[split], offset[split]
        yield _batch("anchor stretch first end window", [], [anchor[own], stretch[own], at, at + 1, windows])


def repeated_ranges(texts: DataFrame, length: int = 400) -> DataFrame:
    """Columns ``id``, ``text_hash``, ``start`` and ``end``: ranges of bytes covered by repeated windows; they may overlap.

    ``texts`` has the columns ``id``, ``text_hash`` and ``text``. Rows that repeat an id and text share their ranges.
    """
    schema = f"id {texts.schema['id'].dataType.simpleString()}, text_hash long, anchor long, stretch long, start long, end long"
    schema += ", loops boolean"
    found = materialize(map_batches(texts, partial(_find_stretches, length), schema), "stretches")
    distinct = materialize(
        found.groupBy("anchor", "stretch").agg(
            F.count("*").alias("times"),
            F.max("loops").alias("loops"),
            F.min(F.struct("text_hash", "id", "start", "end")).alias("at"),
        ),
        "distinct-stretches",
    )
    shared = distinct.groupBy("anchor").agg(F.count("*").alias("stretches"), F.max("loops").alias("any_loops")).where("stretches > 1 OR any_loops")
    shards = F.ceil(F.col("stretches") / SHARD_STRETCHES)
    wanted = distinct.join(shared, "anchor").select(
        F.col("at.id").alias("at_id"),
        F.col("at.text_hash").alias("at_hash"),
        F.struct(
            "anchor",
            F.when(shards > 1, F.pmod("stretch", shards)).otherwise(-1).cast("long").alias("shard"),
            "stretch",
            "at.start",
            "at.end",
        ).alias("wanted"),
    )
    # A text has no more stretches than bytes, which bounds what is gathered for it.
    wanted = materialize(wanted.groupBy("at_id", "at_hash").agg(F.collect_list("wanted").alias("wanted")), "wanted-stretches")
    first = texts.join(wanted, _same_text()).dropDuplicates(["at_id", "at_hash"])
    holding = first.select("wanted", "text")
    schema = "anchor long, shard long, stretch long, bytes binary"
    cut = map_batches(holding, partial(_cut_stretches, length), schema).repartition("anchor", "shard")
    ranges = materialize(
        map_batches(
            cut.sortWithinPartitions("anchor", "shard"),
            partial(_sort_shards, length),
            "anchor long, stretch long, first long, end long, window long",
        ),
        "repeated-windows",
    )
    apart = ranges.where("window != 0")
    again = apart.groupBy("window").agg(F.countDistinct("anchor", "stretch", "first").alias("places")).where("places > 1")
    windows = (
        ranges.where("window = 0")
        .select("anchor", "stretch", "first", "end")
        .union(apart.join(again, "window", "left_semi").select("anchor", "stretch", "first", "end"))
        .union(distinct.where("times > 1").select("anchor", "stretch", F.lit(0), F.col("at.end") - F.col("at.start")))
    )
    marked = materialize(windows.toDF("anchor", "stretch", "first", "last"), "marked-stretches")
    return found.join(marked, ["anchor", "stretch"]).select(
        "id", "text_hash", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") - 1 + length).alias("end")
    )


def _same_text() -> F.Column:
    """Whether a row's id and text are those named by ``at_id`` and ``at_hash``."""
    return (F.col("text_hash") == F.col("at_hash")) & F.col("id").eqNullSafe(F.col("at_id"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in _slices(batches):
        out = []
        for text, ranges in zip(texts, part.column(1).to_pylist(), strict=True):
            kept, at, spans, removed = [], 0, 0, 0
            last = -1
            for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                if start > last:
                    kept.append(text[at:start])
                    spans += 1
                removed += max(0, end - max(start, at))
                at = last = max(at, end)
            kept.append(text[at:])
            out.append((len(text), removed, spans, b"".join(kept)))
        yield _batch("id n_bytes n_removed n_spans kept", [part.column(0)], list(zip(*out, strict=True)))


def remove_repeats(documents: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining UTF-8 bytes, for each document.

    Every byte covered by a ``length``-byte string that also starts elsewhere, in any document, is removed, so that copies
    disappear altogether. Null texts are empty. Rows that repeat an id and text count as copies. Other columns are
    ignored. Windows are compared by their bytes in a shard, and where a whole stretch repeats, by two 64-bit hashes, that of
    the stretch and that of its anchor.
    """
    if length < GRAM_BYTES:
        raise ValueError(f"length must be at least {GRAM_BYTES}")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("text_hash"), "text")
    ranges = repeated_ranges(texts, length).groupBy(F.col("id").alias("at_id"), F.col("text_hash").alias("at_hash"))
    ranges = materialize(ranges.agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "ranges")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    joined = texts.join(ranges, _same_text(), "left").select("id", "ranges", "text")
    return map_batches(joined, _remove, schema)
