"""Pack tokenized documents into training sequences of a fixed length.

Sequences are planned for lengths, not documents. The histogram of piece lengths has at most ``capacity`` rows, however
large the corpus. On it a configuration linear program (how often to use each way to fill a sequence) is solved by
multiplicative weights: each length has a price, a knapsack program finds the most valuable sequence at those prices,
and the lengths it serves get cheaper. The solution is rounded, and best fit
places the pieces that are left. Spark then gives every piece
its place in the plan by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monutally.llm.tables import SLICE_ROWS, map_batches
from monutally.session import materialize
from monutally.llm.token_counts import BYTE_CHARS

#: Stretches of text whose tokens a worker process remembers before it starts afresh.
MAX_STRETCHES = 800_000
#: Slices in which the pieces of one length are ranked, so that a common length is not ranked in one task.
RANK_SLICES = 128
#: What byte-level encodings split texts by before they merge bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(1)  # a worker process keeps what it has learned from task to task
def encoder(tokenizer_path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids, as little-endian unsigned 32-bit numbers.

    The ids are those of the tokenizers library, without added special tokens. Byte-level encodings whose ids follow
    their merges run on tiktoken, which is faster, and on each stretch of text between spaces once: no token of theirs
    spans a space unless white space comes before it, so equal stretches have equal tokens.
    """
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)

    def plain(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    settings = json.loads(tokenizer.to_str())
    ranks = _byte_ranks(settings)
    if ranks is None:
        return lambda texts: [*map(plain, texts)]
    added = [token["content"] for token in settings["added_tokens"]]
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    known: dict[str, bytes] = {}

    def learn(stretches: list[str]) -> None:
        """Encode stretches, each with the space before it, in one call, and cut the ids where each ends."""
        ids = np.array(fast.encode_ordinary(" " + " ".join(stretches)), "<u4")
        ends = np.cumsum([len(s.encode()) + 1 for s in stretches])
        stops = (np.searchsorted(np.cumsum(sizes[ids]), ends) + 1) * 4
        data, start = ids.tobytes(), 0
        for stretch, stop in zip(stretches, stops.tolist(), strict=True):
            known[stretch] = data[start:stop]
            start = stop

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > MAX_STRETCHES:
            known.clear()
        split = [None if "  " in t or any(a in t for a in added) else t.split(" ") for t in texts]
        if new := set(chain.from_iterable(s[1:] for s in split if s)).difference(known):
            # An empty stretch is the space that ends a text; on its own it would join the space after it.
            known[""] = np.array(fast.encode_ordinary(" "), "<u4").tobytes()
            learn([s for s in new if s] or ["a"])
        out = []
        for text, stretches in zip(texts, split, strict=True):
            if stretches:
                first = np.array(fast.encode_ordinary(stretches[0]), "<u4").tobytes()
                out.append(first + b"".join(map(known.__getitem__, stretches[1:])))
            elif any(a in text for a in added):
                out.append(plain(text))
            else:
                out.append(np.array(fast.encode_ordinary(text), "<u4").tobytes())
        return out

    return encode


def _byte_ranks(settings: dict) -> dict[bytes, int] | None:
    """The vocabulary by the bytes of its entries, or None if another library could not take it for merge ranks."""
    model, splitter = settings["model"], settings["pre_tokenizer"] or {}
    plain = settings["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter["use_regex"]
    if model["type"] != "BPE" or not plain or splitter["add_prefix_space"] or model["end_of_word_suffix"]:
        return None
    merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        return None
    added = {token["content"] for token in settings["added_tokens"]}
    to_byte = {chr(char): byte for byte, char in BYTE_CHARS.items()}
    return {
        bytes(to_byte.get(c) if c in to_byte else ord(c) for c in token): rank
        for token, rank in model["vocab"].items()
        if token not in added
    }


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_token: int = 2,
    keep_tokens: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Columns ``id``, ``piece``, ``start``, ``length`` and ``ids_crc32``: each document's tokens, cut where too long.

    ``end_token`` closes every document, so a null or empty text has one token. A document of more than ``capacity``
    tokens is cut so that only its first piece may be shorter. ``keep_tokens`` adds the ids as ``tokens``, an array.
    Rows that share an id are separate documents; other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    schema += ", tokens array<int>" * keep_tokens
    return map_batches(rows, partial(_cut, tokenizer_path, capacity, end_token, keep_tokens), schema)


def _cut(
    tokenizer_path: str, capacity: int, end_token: int, keep_tokens: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(tokenizer_path), struct.pack("<I", end_token)
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(first, SLICE_ROWS)
            row_of, columns = [], [[], [], [], [], []]
            for row, own_ids in enumerate(encode([text or "" for text in part.column(1).to_pylist()])):
                ids = own_ids + end
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity) if piece else 0
                    own = ids[4 * start : 4 * stop]
                    row_of.append(row)
                    values = (piece, start, stop - start, zlib.crc32(own), np.frombuffer(own, "<i4") if keep_tokens else None)
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
            names = ["id", "piece", "start", "length", "ids_crc32", "tokens"][: 6 if keep_tokens else 5]
            arrays = [part.column(0).take(pa.array(row_of, pa.int64())), *map(pa.array, columns, types)]
            yield pa.RecordBatch.from_arrays(arrays[: len(names)], names=names)


#: Sequences filled alike: the lengths in one of them, and how many there are.
Plan = list[tuple[tuple[int, ...], int]]


#: Shares of the demand to solve the linear program for. The rest leaves best fit pieces of every length to work with: it
#: needs more of them where lengths vary, fewer where they are alike.
SERVED = (0.6, 0.8)
#: What the longest pieces are worth at first beyond their length. Long pieces are harder to place, so fewer should be left.
LONG_PIECES = 0.1


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = 500, step: float = 0.3) -> Plan:
    """Fill as few sequences as possible with ``histogram[length]`` pieces of each length."""
    left = Counter({length: count for length, count in histogram.items() if count})
    if any(not 0 < length <= capacity for length in left):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    whole = [((capacity,), left.pop(capacity))] if capacity in left else []
    plans = [_rounded(_fractional(left, capacity, rounds, step, share), left, capacity) for share in SERVED]
    return whole + min(*plans, _best_fit([], left, capacity), key=_sequences)


def _rounded(solution: list[tuple[tuple[int, ...], float]], demand: Counter, capacity: int) -> Plan:
    """Use each filling a whole number of times, and place the pieces this leaves by best fit."""
    left, plan = demand.copy(), []
    for filling, times in solution:
        if int(times):
            plan.append((filling, int(times)))
            left.subtract({length: n * int(times) for length, n in Counter(filling).items()})
    return _best_fit(plan, +left, capacity)


def _sequences(plan: Plan) -> int:
    return sum(times for _, times in plan)


def _fractional(
    demand: Counter, capacity: int, rounds: int, step: float, share: float
) -> list[tuple[tuple[int, ...], float]]:
    """How often to use each filling, so that together they serve ``share`` of all lengths about evenly.

    Prices start a little above proportion for long pieces (see ``LONG_PIECES``). Each round uses the most
    valuable filling for at most an equal share of the sequences; a length served ahead of the others then gets cheaper,
    and one that is served in full, or that the filling wants more of than there is, leaves the program.
    """
    need = np.zeros(capacity + 1)
    need[list(demand)] = list(demand.values())
    lengths = np.arange(capacity + 1)
    total, first_price = need @ lengths, lengths * (1 + LONG_PIECES * lengths / capacity)
    each, served, left, asked = share * total / capacity / rounds, 0.0, need.copy(), need > 0
    uses: Counter = Counter()
    for _ in range(2 * rounds):
        if served >= share * total or not asked.any():
            break
        ahead = 1 - left / np.maximum(need, 1) - served / total
        filling = _fullest(np.where(asked, first_price * np.exp(-step * ahead), 0), capacity)
        used = np.bincount(filling, minlength=capacity + 1)
        at = used > 0
        times = min(each, (left[at] / used[at]).min())
        asked &= ~at | (left - used * times >= used)
        uses[filling] += times
        left -= used * times
        served += times * (used @ lengths)
    return uses.most_common()


def _fullest(price: np.ndarray, capacity: int) -> tuple[int, ...]:
    """The most valuable multiset of lengths that fits a sequence, by dynamic programming over the space used."""
    best, choice = np.zeros(capacity + 1), [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        values = best[space - 1 :: -1] + price[1 : space + 1] if space > 1 else best[:1] + price[1:2]
        at = int(values.argmax())
        if price[at + 1] and values[at] > best[space - 1]:
            best[space], choice[space] = values[at], at + 1
        else:
            best[space] = best[space - 1]
    filling, space = [], capacity
    while space:
        if choice[space]:
            filling.append(choice[space])
        space -= max(choice[space], 1)
    return tuple(sorted(filling, reverse=True))


def _best_fit(plan: Plan, left: Counter, capacity: int) -> Plan:
    """Add the pieces that are left to a plan, longest first, each where the least room remains.

    Pieces of one length meet equal sequences together, so the time depends on the lengths, not on the counts.
    """
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for filling, times in plan:
        room.setdefault(capacity - sum(filling), []).append((filling, times))
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            space = min((s for s, groups in room.items() if s >= length and groups), default=None)
            if space is not None:
                filling, times = room[space].pop()
                placed = min(times, count)
                room.setdefault(space - length, []).append((filling + (length,), placed))
                if times > placed:
                    room[space].append((filling, times - placed))
            else:
                # Nothing has room, so new sequences take as many pieces of this length as they hold.
                many = min(count, capacity // length)
                placed = many * (count // many)
                room.setdefault(capacity - many * length, []).append(((length,) * many, count // many))
            count -= placed
    return [group for groups in room.values() for group in groups]


def _places(plan: Plan) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces from a rank on go, one a sequence."""
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset`` in it; the other columns stay.

    ``pieces`` has a row per piece with its ``length``, from 1 to ``capacity``, as ``token_pieces`` returns. Sequences are
    numbered from 0 and filled from offset 0 without gaps. Equal rows are separate pieces.
    """
    order = F.xxhash64(*[c for c in pieces.columns if c != "tokens"])
    stored = materialize(pieces.withColumn("_slice", F.pmod(order, F.lit(RANK_SLICES)).cast("int")), "pieces")
    counts = {(r["length"], r["_slice"]): r["count"] for r in stored.groupBy("length", "_slice").count().collect()}
    histogram: Counter = Counter()
    before = np.zeros((capacity + 1, RANK_SLICES), np.int64)
    for (length, part), count in sorted(counts.items()):
        before[length, part] = histogram[length]
        histogram[length] += count
    places = _places(plan_sequences(histogram, capacity))
    keys = [c for c in pieces.columns if c != "tokens"]
    ranked = stored.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_slice").orderBy(*keys)) - 1)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return map_batches(ranked, partial(_place, before, places), f"{kept}, sequence_id bigint, offset bigint")


def _place(before: np.ndarray, places: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shift = 1 << 48  # above any rank
    keys = places[:, 0] * shift + places[:, 1]
    for batch in batches:
        length, part, rank = (
            batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)
            for name in ("length", "_slice", "_rank")
        )
        rank = rank + before[length, part]
        at = np.searchsorted(keys, length * shift + rank, "right") - 1
        own = batch.drop_columns(["_slice", "_rank"])
        arrays = [*own.columns, pa.array(places[at, 2] + rank - places[at, 1]), pa.array(places[at, 3])]
        yield pa.RecordBatch.from_arrays(arrays, names=[*own.schema.names, "sequence_id", "offset"])
