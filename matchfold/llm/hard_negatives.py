"""Hard negatives for embeddings: rows of another label that score nearly as high as a positive.

The best rows for an anchor are found by the threshold algorithm.  A block of rows has one
list per dimension, sorted by that component.  For each anchor the lists are read side by
side, from the end that its component's sign prefers; each row met is scored in full.  The
components last read give a bound that no unread row exceeds, so reading stops once that
bound falls below the last place wanted.

Anchors and rows are dealt into blocks of bounded size, and every block of anchors meets
every block of rows; the best of each pair of blocks are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEST = 5
LOWEST_PERCENT = 80
ROWS = 8_192
ANCHORS = 8_192

POSITIVE = ["anchor_id", "positive_id", "positive_score"]
NEGATIVE = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
"""Columns of what a pair of blocks finds."""


def _matrix(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A block with one row for each ``vec_id``, and its vectors.

    Rows of one id lie in one block; of several, that with the smallest label and vector stays.
    """
    block = block.combine_chunks().sort_by([("vec_id", "ascending"), ("label", "ascending")])
    vectors = block.column("vector").chunk(0) if len(block) else pa.array([], pa.list_(pa.int64()))
    values = vectors.flatten().to_numpy()
    values = values.reshape(len(block), len(values) // max(1, len(block)))
    ids = block.column("vec_id").to_numpy()
    if (ids[1:] == ids[:-1]).any():
        order = np.lexsort((*values.T[::-1], block.column("label").to_numpy(), ids))
        order = order[np.append(True, ids[order[1:]] != ids[order[:-1]])]
        block, values = block.take(order), values[order]
    return block, values


def _exact(anchors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sets of vectors in a type that holds all their inner products exactly.

    Doubles multiply fastest and are exact up to 2 ** 53, long integers up to 2 ** 63; larger
    products take Python's integers.
    """
    largest = [max(int(values.max(initial=0)), -int(values.min(initial=0))) for values in (anchors, rows)]
    product = largest[0] * largest[1] * rows.shape[1]
    kind = np.float64 if product < 1 << 53 else np.int64 if product < 1 << 63 else object
    return anchors.astype(kind), rows.astype(kind)


class SortedLists:
    """The rows of a block, and for each dimension their numbers in order of that component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.values = np.sort(vectors, axis=0)

    def best_first(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Runs of rows as the lists are read: their numbers, scores, and the bound on all others."""
        n, depth = len(self.vectors), 0
        up, seen = anchor >= 0, np.zeros(n, bool)
        while depth < n:
            stop = min(n, max(16, n // 16, 4 * depth))
            met = np.zeros(n, bool)
            met[self.order[up, n - stop : n - depth]] = True
            met[self.order[~up, depth:stop]] = True
            rows = np.flatnonzero(met & ~seen)
            seen |= met
            bound = np.where(up, self.values[n - stop], self.values[stop - 1]) @ anchor
            yield rows, self.vectors[rows] @ anchor, -np.inf if seen.all() else bound
            depth = stop


def _top(ids: np.ndarray, scores: np.ndarray, size: int = BEST) -> np.ndarray:
    """Places of the highest scores, ties by the smaller id."""
    if len(scores) > size:
        kept = np.flatnonzero(scores >= np.partition(scores, -size)[-size])
        return kept[np.lexsort((ids[kept], -scores[kept]))[:size]]
    return np.lexsort((ids, -scores))


def _positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of each anchor's own label within a block.

    Rows that score below zero are left out: no score lies between 80 and 100 percent of theirs.
    """
    if not len(anchors) or not len(rows):
        return _table([], POSITIVE)
    (anchors, wanted), (rows, vectors) = _matrix(anchors), _matrix(rows)
    wanted, vectors = _exact(wanted, vectors)
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    lists, found = SortedLists(vectors), []
    for anchor, label, vector in zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), wanted):
        held, scores = np.empty(0, np.int64), np.empty(0, vectors.dtype)
        for met, own, bound in lists.best_first(vector):
            fits = (labels[met] == label) & (ids[met] != anchor) & (own >= 0)
            held, scores = np.append(held, met[fits]), np.append(scores, own[fits])
            best = _top(ids[held], scores)
            held, scores = held[best], scores[best]
            if bound < (scores[-1] if len(best) == BEST else 0):
                break
        found += [(anchor, i, int(s)) for i, s in zip(ids[held].tolist(), scores)]
    return _table(found, POSITIVE)


def _negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """For each positive of an anchor, the best rows of other labels in its window, within a block."""
    if not len(anchors) or not len(rows):
        return _table([], NEGATIVE)
    (anchors, wanted), (rows, vectors) = _matrix(anchors), _matrix(rows)
    wanted, vectors = _exact(wanted, vectors)
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    lists, found = SortedLists(vectors), []
    for anchor, label, positives, vector in zip(*(anchors.column(c).to_pylist() for c in ("vec_id", "label", "positives")), wanted):
        tops = [p["positive_score"] for p in positives]
        lowest = [-(-LOWEST_PERCENT * p // 100) for p in tops]
        held, scores = np.empty(0, np.int64), np.empty(0, vectors.dtype)
        for met, own, bound in lists.best_first(vector):
            fits = (labels[met] != label) & (own >= min(lowest)) & (own <= max(tops))
            held, scores = np.append(held, met[fits]), np.append(scores, own[fits])
            order = np.lexsort((ids[held], -scores))
            held, scores = held[order], scores[order]
            starts = np.searchsorted(-scores, [-p for p in tops])
            stops = np.minimum(starts + BEST, np.searchsorted(-scores, [-p for p in lowest], "right"))
            if all(bound < (scores[b - 1] if b - a == BEST else low) for a, b, low in zip(starts, stops, lowest)):
                break
        for positive, a, b in zip(positives, starts, stops):
            chosen = zip(ids[held[a:b]].tolist(), scores[a:b])
            found += [(anchor, positive["positive_id"], i, positive["positive_score"], int(s)) for i, s in chosen]
    return _table(found, NEGATIVE)


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table({name: pa.array([r[i] for r in rows], pa.int64()) for i, name in enumerate(names)})


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: each component times ``scale``, rounded down.

    Rows with a null id, label or vector, or with a null or infinite component or none that is a
    number, are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector"))


def mine(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """The best negatives of each anchor's positives, from ``(vec_id, label, vector)`` in whole numbers.

    A row's score is its inner product with the anchor; ties go to the smaller ``vec_id``.  An
    anchor's positives are its best five other rows of the same label.  For each of them the
    best five rows of other labels that score 80 to 100 percent of it are returned, ranked
    from 1.  An anchor without positives, and a positive without such rows, has no row.
    """
    rows, anchors = rows.checkpoint(), anchors.checkpoint()
    row_blocks, anchor_blocks = 1 + rows.count() // ROWS, 1 + anchors.count() // ANCHORS

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Equal numbers of different types would be hashed to different partitions and never meet.
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    blocks = dealt(rows, "y", row_blocks, "x", anchor_blocks).groupBy("x", "y")
    searched = dealt(anchors, "x", anchor_blocks, "y", row_blocks).groupBy("x", "y")
    near = searched.cogroup(blocks).applyInArrow(_positives, ", ".join(f"{name} long" for name in POSITIVE))
    place = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = near.withColumn("place", F.row_number().over(place)).where(F.col("place") <= BEST)
    positives = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", "positives")

    searched = dealt(asked.checkpoint(), "x", anchor_blocks, "y", row_blocks).groupBy("x", "y")
    near = searched.cogroup(blocks).applyInArrow(_negatives, ", ".join(f"{name} long" for name in NEGATIVE))
    place = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = near.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= BEST)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
