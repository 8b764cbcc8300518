"""Near-duplicate documents by SimHash fingerprints.

Close fingerprints are found with the pigeonhole principle. A fingerprint is cut into eight blocks of
eight bits. Two fingerprints that differ in at most d bits differ in at most d blocks, so they agree on at
least 8 - d of them: every choice of 8 - d blocks becomes a join key, and the Hamming distance is verified
for the fingerprints that share one. Copies of a text share one fingerprint and enter the search once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monutally.operators.components import connected_components
from monutally.llm.tables import map_batches, map_texts
from monutally.session import materialize

HASH_SEED = 42
BLOCKS = 8
BLOCK_BITS = 8
#: Shingle hashes counted at a time, which bounds the memory a very long text needs.
HASHES_AT_ONCE = 255 * 256
#: Above this many candidates, the neighbours of a fingerprint are looked up instead of scanned for.
SCAN_LIMIT = 32_768


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is 1 where more than half the shingle hashes have a 1.

    Words are separated by ASCII white space and A-Z are lower-cased. Fewer words than a shingle make one
    shingle; no words, or null, give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(min(shingle, len(words))))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    total, votes = 0, np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, HASHES_AT_ONCE)):
        # One byte per bit; eight of them are added at a time, at most 255 rows together, so none overflows.
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).view(np.uint64)
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        votes += sums.view(np.uint8).sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int(np.packbits(2 * votes > total).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (the 64 bits as a signed long), one row per document."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    compute = partial(_fingerprint_batch, shingle)
    return map_texts(rows, lambda: compute, f"id {id_type}, fingerprint bigint", binary=True)


def _fingerprint_batch(shingle: int, texts: list[bytes | None]) -> list[list[int]]:
    return [[fingerprint(text, shingle) for text in texts]]


def close_pairs(distinct_fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Columns ``a`` and ``b``: links that connect all fingerprints at most ``max_distance`` bits apart.

    Within a block key the links form a spanning forest of the close pairs, not the pairs themselves, so that
    their number is at most the number of fingerprints. The input has one column of distinct fingerprints. A
    key leaves 8 * max_distance bits free, which bounds the fingerprints that can share it.
    """
    if not 0 <= max_distance < BLOCKS:
        raise ValueError(f"max_distance must be from 0 to {BLOCKS - 1}")
    masks = [
        sum(0xFF << (BLOCK_BITS * block) for block in kept) for kept in combinations(range(BLOCKS), BLOCKS - max_distance)
    ]
    signed = [int(np.uint64(mask).astype(np.int64)) for mask in masks]
    keyed = distinct_fingerprints.select(
        F.col(distinct_fingerprints.columns[0]).alias("fingerprint"), F.explode(F.array(*map(F.lit, signed))).alias("mask")
    )
    key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    dealt = keyed.repartition("mask", key).sortWithinPartitions("mask", key)
    return map_batches(dealt, partial(_link_runs, max_distance), "a bigint, b bigint")


def _link_runs(max_distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link close fingerprints within each run of rows that share a block key."""
    open_key, open_run = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        values, masks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        keys = values & masks
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (masks[1:] != masks[:-1])])
        ends = np.r_[starts[1:], len(values)]
        first = (keys[0], masks[0])
        if open_key != first:
            yield from _forest(open_run, open_key and open_key[1], max_distance)
            open_run = []
        open_run.append(values[: ends[0]])
        open_key = first
        if len(starts) > 1:
            yield from _forest(open_run, open_key and open_key[1], max_distance)
            starts, ends, last = starts[1:-1], ends[1:-1], starts[-1]
            pairs = starts[ends - starts == 2]
            near = _distance(values[pairs], values[pairs + 1]) <= max_distance
            yield _links(values[pairs][near], values[pairs + 1][near])
            for i in np.flatnonzero(ends - starts > 2):
                yield from _forest([values[starts[i] : ends[i]]], masks[starts[i]], max_distance)
            open_run, open_key = [values[last:]], (keys[last], masks[last])
    yield from _forest(open_run, open_key and open_key[1], max_distance)


def _distance(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Number of differing bits; numpy would count those of the absolute value of a signed number."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _forest(run: list[np.ndarray], mask: int, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Search outwards over the close pairs of one key's fingerprints, linking each to where it was met."""
    values = np.sort(np.concatenate(run)) if run else np.empty(0, np.int64)
    if len(values) < 2:
        return
    search = _by_lookup(values, mask, max_distance) if len(values) > SCAN_LIMIT else _by_scan(values, max_distance)
    found, sources = [], []
    for node, met in search:
        found.append(met)
        sources.append(np.full(len(met), node))
    if found:
        yield _links(np.concatenate(found), np.concatenate(sources))


def _by_scan(left: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    queue: list[int] = []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        node = queue.pop()
        near = _distance(left, node) <= max_distance
        if near.any():
            met, left = left[near], left[~near]
            queue.extend(met)
            yield node, met


def _by_lookup(values: np.ndarray, mask: int, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """As ``_by_scan``, but looks up every possible neighbour, so that the time is linear in a large group."""
    flips = _flips(~mask, max_distance)
    unmet = np.ones(len(values), bool)
    for root in range(len(values)):
        queue = [values[root]] if unmet[root] else []
        unmet[root] = False
        while queue:
            node = queue.pop()
            around = node ^ flips
            at = np.minimum(np.searchsorted(values, around), len(values) - 1)
            at = at[(values[at] == around) & unmet[at]]
            if len(at):
                unmet[at] = False
                queue.extend(values[at])
                yield node, values[at]


def _flips(free: int, max_distance: int) -> np.ndarray:
    """Every set of 1 to ``max_distance`` of the bits in ``free``, as numbers to combine with a fingerprint."""
    one = np.array([1 << bit for bit in range(64) if int(free) >> bit & 1], np.uint64)
    sets = [np.zeros(1, np.uint64)]
    for _ in range(max_distance):
        sets.append(np.unique(sets[-1][:, None] | one[None, :]))
    return np.unique(np.concatenate(sets))[1:].astype(np.int64)


def near_duplicates(
    documents: DataFrame, shingle: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Columns ``id``, ``fingerprint`` and ``component``: the smallest id among the documents linked to a document.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and a component
    follows links through others. Every row gives a row, repeated ids included; a null text has no words and the
    fingerprint 0; a null id never names a component unless all its documents lack one. Other columns are ignored.
    """
    prints = materialize(fingerprints(documents, shingle, id_col, text_col), "fingerprints")
    smallest = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_pairs(smallest.select("fingerprint"), max_distance))
    named = smallest.join(groups, smallest["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    roots = named.groupBy("root").agg(F.min("first_id").alias("component"))
    members = materialize(named.join(roots, "root").select("fingerprint", "component"), "fingerprint-components")
    return prints.join(members, "fingerprint").select("id", "fingerprint", "component")
