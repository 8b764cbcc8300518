"""Near-duplicate documents by the share of word shingles they have in common.

Candidates come from min-max hashing: a document's shingles are put in 40 random orders, and both the first and the last
shingle of each order enter its signature, so that 80 values cost 40 evaluations. Four values make a band. Documents
that are similar enough to be linked share at least one of the 20 bands but for a chance below one in a million, and
differ in at most 30 values. Those that do so, directly or through others, form a group, and links within a group are
confirmed on the full sets of shingles. Documents with equal sets enter the search once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monutally.operators.components import connected_components
from monutally.llm.tables import SLICE_ROWS, map_batches, map_texts
from monutally.session import materialize

ORDERS, BAND_VALUES = 40, 4
BANDS = 2 * ORDERS // BAND_VALUES
#: Values in which the signatures of linked documents may differ: five standard deviations above the mean at 85%.
MOST_DIFFERENT = 30
#: Members of a band in one batch, and in all, above which they count as one group without comparing signatures.
CROWD, LARGE_CROWD = 32, 4096
#: Shingles compared in one go. Larger groups are cut into parts, and every two parts are compared.
PART_SHINGLES = 2 << 20
_RANDOM = np.random.default_rng(0)
_MIX = _RANDOM.integers(0, 1 << 63, ORDERS, np.uint64)
_FACTORS = _RANDOM.integers(0, 1 << 63, ORDERS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, length: int = 5) -> np.ndarray:
    """Hashes of the distinct shingles of a UTF-8 text, in order; the whole text is one if it has fewer words."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(min(length, len(words))))))
    return np.unique(np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(7))), np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest, then the largest value of the set in each order."""
    low, high = np.full(ORDERS, np.uint64(2**64 - 1)), np.zeros(ORDERS, np.uint64)
    for at in range(0, len(shingles), 4096):
        values = (shingles[at : at + 4096] ^ _MIX[:, None]) * _FACTORS[:, None]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.r_[low, high]


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _signature_batch(length: int, texts: list[bytes | None]) -> tuple[list, ...]:
    out: list[tuple] = []
    for text in texts:
        shingles = shingle_set(text, length)
        if not len(shingles):
            out.append((0, None, None, None))
            continue
        values = signature(shingles)
        keys = np.arange(BANDS, dtype=np.uint64)
        for column in values.reshape(BANDS, BAND_VALUES).T:
            keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
        marks = (values >> np.uint64(20)).astype(np.uint8)
        out.append((len(shingles), _digest(shingles), keys.tobytes(), marks.tobytes()))
    return tuple(zip(*out, strict=True))


def _rows(column: pa.Array, dtype: type) -> np.ndarray:
    """A column of equally long binary values as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _members(keys: np.ndarray, nodes: pa.Array, others: pa.Array, marks: pa.Array, crowd: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(keys.view(np.int64)), nodes, others, marks, pa.array(crowd)]
    return pa.RecordBatch.from_arrays(columns, names=["key", "node", "other", "marks", "crowd"])


def _deal_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and band. Of a crowd in one band, only the first goes on; the others are linked to it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = _rows(batch.column(1), np.uint64).ravel()
        _, first, place, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        crowd = counts[place] > CROWD
        goes_on = ~crowd | (first[place] == np.arange(len(keys)))
        rows, linked = np.flatnonzero(goes_on), np.flatnonzero(~goes_on)
        node, marks = batch.column(0), batch.column(2)
        taken = pa.array(rows // BANDS)
        yield _members(keys[rows], node.take(taken), pa.nulls(len(rows), pa.binary()), marks.take(taken), crowd[rows])
        if len(linked):
            leaders = node.take(pa.array(first[place[linked]] // BANDS))
            yield _members(
                keys[linked], node.take(pa.array(linked // BANDS)), leaders, pa.nulls(len(linked), pa.binary()), crowd[linked]
            )


def _edges(a: list | pa.Array, b: list | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])


def _link_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the documents with similar signatures in each band; rows come in the order of their keys."""
    key, nodes, marks, crowd = None, [], [], False
    for batch in batches:
        ready = batch.column(2).is_valid()
        yield _edges(batch.column(1).filter(ready), batch.column(2).filter(ready))
        batch = batch.filter(batch.column(2).is_null())
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        # A document alone in its band needs no look, unless it may go on in the next batch.
        shared = (ends - starts > 1) | (starts == 0) | (ends == len(keys))
        for start, end in zip(starts[shared].tolist(), ends[shared].tolist(), strict=True):
            if keys[start] != key:
                yield from _link_members(nodes, marks, crowd)
                key, nodes, marks, crowd = keys[start], [], [], False
            part = batch.slice(start, end - start)
            nodes += part.column(1).to_pylist()
            marks += part.column(3).to_pylist()
            crowd |= any(part.column(4).to_pylist())
            if len(nodes) > LARGE_CROWD:
                yield _edges(nodes[1:], nodes[:1] * (len(nodes) - 1))
                nodes, marks, crowd = nodes[:1], marks[:1], True
    yield from _link_members(nodes, marks, crowd)


def _link_members(nodes: list[bytes], marks: list[bytes], crowd: bool) -> Iterator[pa.RecordBatch]:
    if len(nodes) < 2:
        return
    if crowd:
        yield _edges(nodes[1:], nodes[:1] * (len(nodes) - 1))
        return
    values = np.frombuffer(b"".join(marks), np.uint8).reshape(len(nodes), -1)

    def near(node: int, left: np.ndarray) -> np.ndarray:
        return np.count_nonzero(values[left] != values[node], axis=1) <= MOST_DIFFERENT

    yield from _search(nodes, near)


def _search(nodes: list[bytes], near) -> Iterator[pa.RecordBatch]:
    """Search outwards over similar documents, linking each to where it was met."""
    left, queue = np.arange(len(nodes)), []
    found: list[tuple[bytes, bytes]] = []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        node = queue.pop()
        close = near(node, left)
        if close.any():
            met, left = left[close].tolist(), left[~close]
            queue += met
            found += [(nodes[m], nodes[node]) for m in met]
    if found:
        yield _edges(*map(list, zip(*found, strict=True)))


def _confirm_groups(length: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the documents of each group, or of two of its parts; rows come in the order of the groups."""
    held: dict[bytes, np.ndarray] = {}
    last = None
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            groups = zip(*(part.column(i).to_pylist() for i in range(3)), strict=True)
            for group, text in zip(groups, part.column(3).cast(pa.binary()).to_pylist(), strict=True):
                if group != last:
                    yield from _confirm(held, percent)
                    held, last = {}, group
                shingles = shingle_set(text, length)
                held[_digest(shingles)] = shingles
    yield from _confirm(held, percent)


def _confirm(held: dict[bytes, np.ndarray], percent: int) -> Iterator[pa.RecordBatch]:
    if len(held) < 2:
        return
    sets = list(held.values())
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    marked = np.zeros(numbers.max() + 1, bool)
    view: list = [None]

    def near(node: int, left: np.ndarray) -> np.ndarray:
        if view[0] is None or len(view[0][0]) != len(left):
            own = sizes[left]
            at = np.cumsum(own) - own
            view[0] = left, numbers[np.repeat(begins[left] - at, own) + np.arange(own.sum())], at
        mine = numbers[begins[node] : begins[node] + sizes[node]]
        marked[mine] = True
        common = np.add.reduceat(marked[view[0][1]], view[0][2], dtype=np.int64)
        marked[mine] = False
        return 100 * common >= percent * (sizes[left] + sizes[node] - common)

    yield from _search(list(held), near)


def near_duplicates(
    documents: DataFrame, length: int = 5, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Columns ``id``, ``n_shingles``, ``component`` and ``kept``, one row per document.

    Documents are linked if at least ``percent`` (85 or more) of the distinct shingles in either are in both. A shingle
    has ``length`` words, separated by ASCII white space, with A-Z in lower case; a text with fewer words is one shingle.
    ``component`` is the smallest id among the documents linked to a document, directly or through others, and ``kept``
    tells whether it is the document's own. A text without words, or null, is linked with nothing. Repeated rows are
    linked like other copies, and each has its row; a null id never names a component unless all its documents lack one.
    Other columns are ignored.
    """
    if not 85 <= percent <= 100:
        raise ValueError("percent must be from 85 to 100")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    keyed = texts.select("id", F.xxhash64("text", F.length("text")).alias("text_key"), "text")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, text_key long, n_shingles long, node binary, bands binary, marks binary"
    compute = partial(_signature_batch, length)
    sets = materialize(map_texts(keyed, lambda: compute, schema, binary=True), "shingle-sets")
    distinct = materialize(
        sets.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key", "n_shingles", "bands", "marks")).alias("first"))
        .select("node", F.col("first.id").alias("first_id"), "first.text_key", "first.n_shingles", "first.bands", "first.marks"),
        "distinct-shingle-sets",
    )
    members = map_batches(
        distinct.select("node", "bands", "marks"), _deal_bands, "key long, node binary, other binary, marks binary, crowd boolean"
    )
    similar = map_batches(members.repartition("key").sortWithinPartitions("key"), _link_bands, "a binary, b binary")
    groups = connected_components(similar).withColumnRenamed("component", "group")
    grouped = materialize(distinct.join(groups, "node").select("group", "node", "first_id", "text_key", "n_shingles"), "similar-documents")
    links = connected_components(_confirmed(keyed, grouped, length, percent))
    named = distinct.join(links, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("root"))
    roots = named.groupBy("root").agg(F.min("first_id").alias("component"))
    owners = materialize(named.join(roots, "root").select("node", "component"), "shingle-components")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component"))
    return sets.join(owners, "node", "left").select(
        "id", "n_shingles", component.alias("component"), F.col("id").eqNullSafe(component).alias("kept")
    )


def _confirmed(texts: DataFrame, grouped: DataFrame, length: int, percent: int) -> DataFrame:
    """Links within the groups, judged on the full sets."""
    parts = F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts")
    sized = grouped.join(grouped.groupBy("group").agg(parts), "group")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    placed = sized.select("first_id", F.col("text_key").alias("first_key"), "group", "parts", own.alias("own"))
    # Joined by id as well, the copies of a text are spread. The plan is the same however few groups there are.
    own_text = (F.col("text_key") == F.col("first_key")) & F.col("id").eqNullSafe(F.col("first_id"))
    once = texts.join(placed.hint("merge"), own_text).dropDuplicates(["id", "text_key"])
    pairs = once.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "group", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "text"
    )
    dealt = pairs.repartition("group", "first", "second").sortWithinPartitions("group", "first", "second")
    return map_batches(dealt, partial(_confirm_groups, length, percent), "a binary, b binary")
