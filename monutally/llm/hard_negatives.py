"""Hard negatives for contrastive training: rows of another label that are almost as close to an anchor as its own kind.

The rows are searched by vertical scan (BOND). A batch of vectors is held by dimension, and the dimensions are read in
the order in which the anchor's own components shrink. After each few dimensions, the largest and smallest amounts that
the remaining ones can still add bound every row's score, and rows that can no longer matter leave the candidates.
Anchors are taken in blocks of bounded size, each block is sent to all tasks, and the rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monutally.llm.tables import map_batches
from monutally.session import materialize

#: Anchors searched for at a time: they and their positives are what is broadcast.
ANCHORS_AT_ONCE = 32_768
#: Components are rounded down to this many steps a unit, so that scores are whole numbers.
STEPS = 256
DIMENSIONS_AT_ONCE = 8


class _Best:
    """The first ``size`` (score, id) pairs met with a score in a range; higher scores and smaller ids come first."""

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf) -> None:
        self.size, self.low, self.high = size, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    @property
    def floor(self) -> float:
        """The lowest score that can still enter."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.size else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.floor) & (scores <= self.high)
        if not fits.any():
            return
        scores, ids = np.r_[self.scores, scores[fits]], np.r_[self.ids, ids[fits]]
        if len(scores) > self.size:
            fits = scores >= np.partition(scores, -self.size)[-self.size]
            scores, ids = scores[fits], ids[fits]
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]


def search(anchor: np.ndarray, columns: np.ndarray, ids: np.ndarray, wanted: list[_Best]) -> None:
    """Offer the rows that can matter to ``wanted``. ``columns`` has one line per dimension."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    weights = anchor[order]
    ends = np.stack([columns.min(axis=1), columns.max(axis=1)])[:, order] * weights
    # What the dimensions from each place on can still add.
    least, most = (np.r_[np.cumsum(e[::-1])[::-1], 0.0] for e in (ends.min(axis=0), ends.max(axis=0)))
    floor, ceiling = min(w.floor for w in wanted), max(w.high for w in wanted)
    alive, scores = None, np.zeros(columns.shape[1])
    for at in range(0, len(order), DIMENSIONS_AT_ONCE):
        part = slice(at, at + DIMENSIONS_AT_ONCE)
        lines = columns[order[part]] if alive is None else columns[np.ix_(order[part], alive)]
        scores = scores + weights[part] @ lines
        done = min(at + DIMENSIONS_AT_ONCE, len(order))
        keep = (scores + most[done] >= floor) & (scores + least[done] <= ceiling)
        if np.count_nonzero(keep) < 0.8 * len(keep):
            alive = np.flatnonzero(keep) if alive is None else alive[keep]
            scores = scores[keep]
        if not len(scores):
            return
    found = ids if alive is None else ids[alive]
    for best in wanted:
        best.offer(scores, found)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Whole-number components, one line per dimension; shorter vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(STEPS * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(sizes) and (sizes == sizes[0]).all():
        return np.ascontiguousarray(flat.reshape(len(sizes), sizes[0]).T)
    out = np.zeros((sizes.max(initial=0), len(sizes)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    out[np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes), owner] = flat
    return out


def _aligned(anchor: np.ndarray, dimensions: int) -> np.ndarray:
    return np.r_[anchor, np.zeros(max(0, dimensions - len(anchor)))][:dimensions]


def _scan(
    anchors: Broadcast, wanted: Callable[[tuple], list[_Best]], same_label: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """What each anchor finds among the rows of one task."""
    searches = [(anchor, wanted(anchor)) for anchor in anchors.value]
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        columns = _matrix(batch.column(2))
        groups = {label: np.flatnonzero((labels == label) == same_label) for label in {a[1] for a, _ in searches}}
        parts = {label: (np.ascontiguousarray(columns[:, rows]), ids[rows]) for label, rows in groups.items() if len(rows)}
        for (anchor_id, label, vector, *_), best in searches:
            if best and label in parts:
                lines, own = parts[label]
                if same_label and (own == anchor_id).any():
                    lines, own = lines[:, own != anchor_id], own[own != anchor_id]
                if len(own):
                    search(_aligned(vector, len(lines)), lines, own, best)
    found = [
        (anchor[0], place, int(score), int(row))
        for anchor, best in searches
        for place, b in enumerate(best)
        for score, row in zip(b.scores, b.ids, strict=True)
    ]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["anchor", "place", "score", "row"])


def _first(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of each search, ranked."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _positives(count: int, anchor: tuple) -> list[_Best]:
    return [_Best(count)]


def _negatives(count: int, low_percent: int, high_percent: int, anchor: tuple) -> list[_Best]:
    """One search per positive, as its score sets the range; none fits a negative score."""
    return [_Best(count, -(-low_percent * score // 100), high_percent * score // 100) for score in anchor[3]]


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Columns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product of two vectors whose components are multiplied by 256 and rounded down. An anchor's
    positives are its closest rows of the same label. For each, the closest rows of other labels are returned whose
    score is between ``low_percent`` and ``high_percent`` of the positive's. Equal scores go by the smaller id.

    Ids and labels are whole numbers. Rows without an id, a label or a vector, and those with a null or non-finite
    component, take no part. Rows that repeat an id all take part, but only the smallest of them is an anchor, and none is
    its own positive. A shorter vector counts as if it ended in zeros. Scores are exact up to 2^53.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite
    rows = vectors.where(usable)
    data = rows.select(F.col(id_col).cast("long"), F.col(label_col).cast("long"), F.col(vector_col))
    chosen = rows.where(is_anchor).select(
        F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), vector.alias("vector")).alias("own")
    )
    anchors = materialize(chosen.groupBy("id").agg(F.min("own").alias("own")).select("id", "own.*"), "anchors")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    found = [
        _mine_block(data, anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), positives, negatives, low_percent, high_percent)
        for block in range(max(1, blocks))
    ]
    return reduce(DataFrame.union, found)


def _mine_block(
    data: DataFrame, anchors: DataFrame, positives: int, negatives: int, low_percent: int, high_percent: int
) -> DataFrame:
    """The negatives of a block of anchors, in a written table."""
    context = data.sparkSession.sparkContext
    schema = "anchor long, place long, score long, row long"
    block = [(i, label, np.floor(STEPS * np.array(vector, float))) for i, label, vector in anchors.collect()]
    near = map_batches(data, partial(_scan, context.broadcast(block), partial(_positives, positives), True), schema)
    kinds: dict[int, list[tuple[int, int]]] = {}
    for anchor, score, row in _first(near, positives).orderBy("anchor", "rank").select("anchor", "score", "row").collect():
        kinds.setdefault(anchor, []).append((score, row))
    block = [(i, label, vector, [score for score, _ in kinds.get(i, ())]) for i, label, vector in block]
    wanted = partial(_negatives, negatives, low_percent, high_percent)
    far = _first(map_batches(data, partial(_scan, context.broadcast(block), wanted, False), schema), negatives)
    pairs = [(anchor, place, score, row) for anchor, own in kinds.items() for place, (score, row) in enumerate(own)]
    table = data.sparkSession.createDataFrame(pairs, "anchor long, place long, positive_score long, positive_id long")
    return materialize(
        far.join(table, ["anchor", "place"]).select(
            F.col("anchor").alias("anchor_id"),
            "positive_id",
            F.col("rank").cast("int").alias("rank"),
            F.col("row").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ),
        "hard-negatives",
    )
