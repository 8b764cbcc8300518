"""Word sequences that occur together more often than their parts suggest.

Most sequences of a corpus are rare, so counting them all would shuffle several times the corpus. Two passes avoid it.
The first hashes every sequence and merges the hashes of each range into a Misra-Gries summary. A summary with more
places than the range's occurrences divided by the threshold underestimates no count by the threshold or more, so
every frequent sequence survives. The second pass counts the survivors exactly, by the 64-bit hashes of their words.
Only what turns out to be frequent is spelled out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monutally.llm.tables import map_batches
from monutally.session import materialize

UNKNOWN_LANGUAGE = "und"
#: Marks the end of a piece of text; no UTF-8 text contains this byte.
BREAK = b"\xff"
_BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", BREAK * 10)
#: Bytes of text split into words at a time, and sequences counted together before they are shuffled.
CHUNK_BYTES = 1 << 20
HASHES_AT_ONCE = 1 << 21
SEQUENCES_AT_ONCE = 1 << 20
#: Bytes of text behind each range of hashes, which one task holds in memory, and the fewest ranges.
RANGE_BYTES = 16 << 20
LEAST_RANGES = 32
#: Size of the filter that tells the second pass which hashes survived. Where it fills up, more is counted, never less.
FILTER_BYTES = 16 << 20
#: Hashes of words kept for each language, and words counted together.
WORDS_IN_CACHE = 1 << 16
WORDS_AT_ONCE = 1 << 18


class _Words(dict):
    """Hash of each word of one language, as ``_word_hash`` gives it; 0 for the end of a piece."""

    def __init__(self, lang: str) -> None:
        self.seed = xxhash.xxh64_intdigest(lang, 42)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_IN_CACHE:
            self.clear()
        self[word] = value = 0 if word == BREAK else xxhash.xxh64_intdigest(word, self.seed) | 1
        return value


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Language and joined texts, about ``CHUNK_BYTES`` at a time; a longer text is cut where a piece ends."""
    langs = np.array([lang or UNKNOWN_LANGUAGE for lang in batch.column(0).to_pylist()], object)
    texts = batch.column(1).cast(pa.binary())
    for lang in sorted(set(langs)):
        held, size = [], 0
        for row in np.flatnonzero(langs == lang):
            text = (texts[row].as_py() or b"").lower().translate(_BREAKS)
            while size + len(text) > CHUNK_BYTES and (end := text.find(BREAK, CHUNK_BYTES - size)) >= 0:
                yield lang, BREAK.join([*held, text[:end]])
                held, size, text = [], 0, text[end + 1 :]
            held.append(text)
            size += len(text)
            if size > CHUNK_BYTES:
                yield lang, BREAK.join(held)
                held, size = [], 0
        yield lang, BREAK.join(held)


def _extended(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words
    return hashes ^ hashes >> np.uint64(29)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def _sequences(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 2 to ``longest`` words: where each sequence within a piece starts, and its hash."""
    hashes, whole = words, words != 0
    for size in range(2, longest + 1):
        hashes = _extended(hashes[:-1], words[size - 1 :])
        whole = whole[:-1] & (words[size - 1 :] != 0)
        starts = np.flatnonzero(whole)
        yield size, starts, _mixed(hashes[starts])


def _sequence_hashes(words: np.ndarray) -> np.ndarray:
    """The hashes of ``_sequences`` for columns of word hashes, which end with zeros where a sequence is shorter."""
    hashes = words[0]
    for row in words[1:]:
        hashes = np.where(row != 0, _extended(hashes, row), hashes)
    return _mixed(hashes)


def _split(caches: dict[str, _Words], lang: str, text: bytes) -> np.ndarray:
    tokens = text.replace(BREAK, b" " + BREAK + b" ").split()
    known = caches.setdefault(lang, _Words(lang))
    return np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)


def _hash_batches(longest: int, ranges: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all sequences with their counts, packed by range."""
    caches: dict[str, _Words] = {}
    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for lang, text in _chunks(batch):
            for _, _, hashes in _sequences(_split(caches, lang, text), longest):
                held.append(hashes)
                size += len(hashes)
            if size >= HASHES_AT_ONCE:
                yield _packed(held, ranges)
                held, size = [], 0
    if size:
        yield _packed(held, ranges)


def _packed(held: list[np.ndarray], ranges: int) -> pa.RecordBatch:
    hashes = np.concatenate(held)
    places, counts = np.unique(_range_of(hashes, ranges) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF), return_counts=True)
    keys, counts = places.astype(np.uint32), counts.astype(np.uint32)
    bounds = np.searchsorted(places, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32))
    return _by_range(bounds, lambda a, b: _gaps(keys[a:b]), lambda a, b: counts[a:b].tobytes())


def _by_range(bounds: np.ndarray, keys: Callable[[int, int], bytes], counts: Callable[[int, int], bytes]) -> pa.RecordBatch:
    rows = [(part, keys(a, b), counts(a, b)) for part, (a, b) in enumerate(pairwise(bounds.tolist())) if b > a]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    types = (pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["part", "keys", "counts"])


def _gaps(keys: np.ndarray) -> bytes:
    """Sorted keys as the gaps between them, all first bytes before all second ones, which compresses to about half."""
    return np.diff(keys, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_gaps(packed: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(gaps, dtype=np.uint32)


class Summary:
    """Misra-Gries summary of a stream of keys with counts, for finding those that occur ``threshold`` times.

    It keeps at most ``capacity`` keys. Beyond that, the count of the largest key that has no place is taken off all.
    ``lost`` is what was taken off altogether. It is at most the sum of all counts divided by ``capacity + 1``, and
    so below the threshold if the capacity fits. If it does not, the summary grows rather than lose a frequent key.
    """

    def __init__(self, capacity: int, threshold: int) -> None:
        self.capacity, self.threshold = capacity, threshold
        self.lost = 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((keys, counts))
        self._size += len(keys)
        if self._size > max(self.capacity, 1 << 20):
            self.merge()

    def merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self._waiting, strict=True)
        self._waiting, self._size = [], 0
        keys, counts = np.concatenate(keys), np.concatenate(counts).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
        self.keys = keys[starts]
        self.counts = np.add.reduceat(counts[order], starts) if len(starts) else counts
        excess = len(self.keys) - self.capacity
        if excess > 0:
            cut = min(int(np.partition(self.counts, excess - 1)[excess - 1]), self.threshold - 1 - self.lost)
            self.lost += cut
            kept = self.counts > cut
            self.keys, self.counts = self.keys[kept], self.counts[kept] - cut

    def frequent(self) -> np.ndarray:
        """All keys that may have occurred ``threshold`` times, among them every one that has."""
        self.merge()
        return self.keys[self.counts + self.lost >= self.threshold]


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys.astype(np.uint64) * np.uint64(bits) >> np.uint64(32)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[bytes, bytes]]]]:
    """Each range with its packed keys and counts, from rows of one range after another."""
    rows = (row for batch in batches for row in zip(*(batch.column(i) for i in range(3)), strict=True))
    for part, group in groupby(rows, key=lambda row: row[0].as_py()):
        yield part, ((keys.as_py(), counts.as_py()) for _, keys, counts in group)


def _survivors(threshold: int, capacity: int, bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range after another: the part of the filter for its frequent hashes."""
    for part, group in _ranges(batches):
        summary = Summary(capacity, threshold)
        for keys, counts in group:
            summary.add(_from_gaps(keys), np.frombuffer(counts, np.uint32))
        marks = np.zeros(bits, np.uint8)
        marks[_slots(summary.frequent(), bits)] = 1
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(marks).tobytes()])], names=["part", "bits"])


def _summed(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, words and counts of the distinct sequences among columns of word hashes, sorted by hash."""
    hashes = _sequence_hashes(words)
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
    return hashes[starts], words[:, order[starts]], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _sequence_batches(
    longest: int, ranges: int, bits: int, known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The words of all sequences whose hashes survived, with their counts, packed by range."""
    marks = np.frombuffer(known.value, np.uint8)
    caches: dict[str, _Words] = {}
    held: list[np.ndarray] = []
    held_size = 0

    def packed() -> pa.RecordBatch:
        words = np.concatenate(held, axis=1)
        hashes, words, counts = _summed(words, np.ones(words.shape[1], np.int64))
        bounds = np.searchsorted(_range_of(hashes, ranges), np.arange(ranges + 1))
        return _by_range(bounds, lambda a, b: words[:, a:b].tobytes(), lambda a, b: counts[a:b].tobytes())

    for batch in batches:
        for lang, text in _chunks(batch):
            words = _split(caches, lang, text)
            for size, starts, hashes in _sequences(words, longest):
                slots = _range_of(hashes, ranges) * np.uint64(bits) + _slots(hashes.astype(np.uint32), bits)
                starts = starts[marks[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                found = np.zeros((longest, len(starts)), np.uint64)
                for i in range(size):
                    found[i] = words[starts + i]
                held.append(found)
                held_size += len(starts)
            if held_size >= SEQUENCES_AT_ONCE:
                yield packed()
                held, held_size = [], 0
    if held_size:
        yield packed()


def _frequent_batches(threshold: int, longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range after another: hash, words and count of each frequent sequence."""
    for _, group in _ranges(batches):
        held, size = [], 0
        words, counts = np.empty((longest, 0), np.uint64), np.empty(0, np.int64)
        for packed, times in group:
            held.append((np.frombuffer(packed, np.uint64).reshape(longest, -1), np.frombuffer(times, np.int64)))
            size += len(held[-1][1])
            if size > max(len(counts), SEQUENCES_AT_ONCE):
                words, counts = _joined([(words, counts), *held])
                held, size = [], 0
        words, counts = _joined([(words, counts), *held])
        words, counts = words[:, counts >= threshold], counts[counts >= threshold]
        lists = pa.FixedSizeListArray.from_arrays(pa.array(words.T.ravel().view(np.int64)), longest).cast(pa.list_(pa.int64()))
        columns = [pa.array(_sequence_hashes(words).view(np.int64)), lists, pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["sequence", "words", "times"])


def _joined(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    words, counts = zip(*held, strict=True)
    return _summed(np.concatenate(words, axis=1), np.concatenate(counts))[1:]


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, and the number of all words under an empty one."""
    held: dict[str, Counter] = {}

    def counted(lang: str) -> pa.RecordBatch:
        times = held.pop(lang)
        words = [word.decode("utf-8", "replace") for word in times]
        columns = [pa.array([lang] * (len(words) + 1)), pa.array(["", *words]), pa.array([times.total(), *times.values()], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "times"])

    for batch in batches:
        for lang, text in _chunks(batch):
            held.setdefault(lang, Counter()).update(text.replace(BREAK, b" ").split())
            if len(held[lang]) >= WORDS_AT_ONCE:
                yield counted(lang)
    for lang in list(held):
        yield counted(lang)


def _word_hash(lang: str, word: str) -> Column:
    return F.xxhash64(lang, word).bitwiseOR(F.lit(1))


def frequent_phrases(
    documents: DataFrame, threshold: int = 30, longest: int = 4, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Columns ``lang``, ``phrase``, ``size`` (words) and ``times``: every sequence of up to ``longest`` words that
    occurs at least ``threshold`` times in a language, and with size 0 the language's number of words.

    A-Z are lower-cased. Sequences lie within pieces of text, which end at ``. , ; : ! ?`` and line breaks; words are
    separated by spaces and tabs, and joined by one space in ``phrase``. A null text is empty, and a null language is
    ``und``. Repeated rows count each time.
    """
    rows = documents.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(LEAST_RANGES, size // RANGE_BYTES)
    bits = FILTER_BYTES // ranges * 8
    # A word and the gap after it take two bytes or more, which bounds the number of sequences.
    capacity = longest * (size // 2 + 1) // ranges // threshold + 1
    packed_schema = "part long, keys binary, counts binary"
    packed = map_batches(rows, partial(_hash_batches, longest, ranges), packed_schema)
    dealt = packed.repartitionById(ranges, F.col("part").cast("int"))
    found = map_batches(dealt, partial(_survivors, threshold, capacity, bits), "part long, bits binary")
    marks = np.zeros((ranges, bits // 8), np.uint8)
    for part, part_marks in found.collect():  # FILTER_BYTES altogether
        marks[part] = np.frombuffer(part_marks, np.uint8)
    known = documents.sparkSession.sparkContext.broadcast(marks.tobytes())

    packed = map_batches(rows, partial(_sequence_batches, longest, ranges, bits, known), packed_schema)
    dealt = packed.repartitionById(ranges, F.col("part").cast("int"))
    sequences = map_batches(dealt, partial(_frequent_batches, threshold, longest), "sequence long, words array<long>, times long")
    counted = map_batches(rows, _word_batches, "lang string, phrase string, times long").groupBy("lang", "phrase")
    frequent = counted.agg(F.sum("times").alias("times")).where((F.col("times") >= threshold) | (F.col("phrase") == ""))
    words = materialize(frequent.withColumn("size", (F.col("phrase") != "").cast("int")), "frequent-words")

    # Every word of a frequent sequence is frequent itself.
    spelled = (
        sequences.select("sequence", "times", F.posexplode("words").alias("place", "word"))
        .where("word != 0")
        .join(words.where("size = 1").select("lang", "phrase", _word_hash("lang", "phrase").alias("word")), "word")
        .groupBy("sequence", "times", "lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "phrase"))).alias("words"))
        .select("lang", F.array_join("words.phrase", " ").alias("phrase"), F.size("words").alias("size"), "times")
    )
    return materialize(spelled.unionByName(words), "frequent-phrases")


def collocations(
    documents: DataFrame,
    threshold: int = 30,
    longest: int = 4,
    covered_percent: int = 80,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language, ranked by how much more often their parts occur together than apart.

    A phrase has 2 to ``longest`` words and occurs at least ``threshold`` times (``a``). Cut in two, its parts occur
    ``l`` and ``r`` times and its score is the whole part of 2,000,000 a / (l + r): a million where they never occur
    apart. The cut with the lowest score counts, and of equals the first. A phrase inside a longer one that occurs at
    least ``covered_percent`` as often is left out. ``n`` is the language's number of words. Texts are read as in
    ``frequent_phrases``.
    """
    known = frequent_phrases(documents, threshold, longest, text_col, lang_col)
    words = F.split("phrase", " ")
    phrases = known.where("size > 1").withColumn("words", words)

    def part(start: F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "times", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")
    )
    left = known.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    score = F.expr("(2000000BD * CAST(times AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (
        cuts.join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .groupBy("lang", "phrase", F.col("times").alias("a"))
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = phrases.where("size > 2").select(
        "lang",
        "times",
        F.explode(
            F.expr(
                "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1),"
                " i -> array_join(slice(words, i, n), ' '))))"
            )
        ).alias("phrase"),
    )
    longer = inner.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    apart = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered_percent)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    first = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = known.where("size = 0").select("lang", F.col("times").alias("n"))
    return first.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
