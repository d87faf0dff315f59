"""Groups of documents whose sets of word shingles are similar.

Two documents are linked if the Jaccard similarity of their shingle sets reaches a
threshold.  Candidates come from MinHash tables built by tensoring: a few collections of
two minhashes each are computed, and every pair of collections forms the key of one table.
66 tables of four minhashes each then need 24 minhashes instead of 264.  At a similarity of
0.75, one pair in about 1,200 shares none of the 66 keys; more similar pairs, and pairs
that reach each other through a third document, are missed far more rarely.

Documents with equal shingle sets count as one from the start.  Candidates are compared on
their full sets in cells of bounded size: whole groups of candidates where they fit, and
every pair of blocks of a group that does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchfold.llm.tables import broadcast_if_small, connected_components
from matchfold.llm.words import BASE, LOWER, find_words, mix, rows_of, slice_hashes, texts_in_chunks, windows

SHINGLE_WORDS = 5
MIN_PERCENT = 75
COLLECTIONS = 12
CELL_SHINGLES = 500_000

MULTIPLIERS = mix(np.arange(1, 2 * COLLECTIONS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: all distinct shingle hashes in order of text, and each text's bounds.

    Words are lower-cased (A-Z only).  A text with fewer than five words has one shingle,
    the whole sequence; one without words has none.
    """
    for _, data, begin in texts_in_chunks(column):
        words = find_words(LOWER[data], begin)
        hashes, first, counts = words.hashes(), words.first, words.counts()
        every = windows(hashes, SHINGLE_WORDS)
        sets = []
        for a, n in zip(first[:-1].tolist(), counts.tolist()):
            if n >= SHINGLE_WORDS:
                sets.append(np.unique(every[a : a + n - SHINGLE_WORDS + 1]))
            elif n:
                sets.append(slice_hashes(hashes[a : a + n], np.array([0]), np.array([n])))
            else:
                sets.append(hashes[:0])
        yield np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _table_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 66 table keys for each set; the sets must not be empty."""
    least = [np.minimum.reduceat(shingles * m, bounds[:-1]) for m in MULTIPLIERS]
    found = [mix(a * np.uint64(BASE) + b) for a, b in zip(least[::2], least[1::2])]
    pairs = [mix(a * np.uint64(BASE) + b + np.uint64(t)) for t, (a, b) in enumerate(combinations(found, 2))]
    return np.stack(pairs, axis=1).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for shingles, bounds in shingle_sets(batch.column("text")):
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            sums = np.zeros(len(sizes), np.uint64)
            keys, tables = np.empty(0, np.int64), 0
            if len(full):
                inner = np.append(bounds[:-1][full], bounds[-1])
                sums[full] = np.add.reduceat(mix(shingles), inner[:-1])
                keys = _table_keys(shingles, inner)
                tables = keys.shape[1]
            ends = np.append(0, np.cumsum(np.where(sizes > 0, tables, 0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(sizes)), pa.array(sizes), pa.array(sums.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                names=["doc_id", "n_shingles", "set_hash", "keys"],
            )
            row += len(sizes)


def _links_in_cell(cell: pa.Table) -> pa.Table:
    """Link every document of a cell to the smallest one it reaches over similar pairs."""
    cell = cell.combine_chunks().sort_by("doc_id")
    parts = list(shingle_sets(cell.column("text").chunk(0))) if len(cell) else []
    sizes = np.concatenate([np.diff(b) for _, b in parts] or [np.empty(0, np.int64)])
    shingles = np.concatenate([s for s, _ in parts] or [np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(shingles, kind="stable")
    postings, ranked = owner[order], shingles[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)]
    starts = np.flatnonzero(new)
    run = np.cumsum(new) - 1
    lengths = np.diff(np.append(starts, len(ranked)))
    run_of = np.empty(len(ranked), np.int64)
    run_of[order] = run
    bounds = np.append(0, np.cumsum(sizes))
    label = np.arange(len(sizes))
    for i in range(len(sizes)):
        own = run_of[bounds[i] : bounds[i + 1]]
        own = own[lengths[own] > 1]
        common = np.zeros(len(sizes), np.int64)
        for part in np.array_split(own, 1 + int(lengths[own].sum()) // 4_000_000):
            n = lengths[part]
            at = np.repeat(starts[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            common += np.bincount(postings[at], minlength=len(sizes))
        near = np.flatnonzero((common > 0) & (100 * common >= MIN_PERCENT * (sizes + sizes[i] - common)))
        groups = np.unique(label[near])
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
    ids = cell.column("doc_id").to_numpy()
    moved = np.flatnonzero(ids[label] != ids) if len(ids) else []
    return pa.table({"a": ids[moved], "b": ids[label[moved]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _cells(candidates: DataFrame) -> DataFrame:
    """Deal candidates ``(id, component, n_shingles)`` into cells of about ``CELL_SHINGLES``.

    A small component goes to one cell whole, with others.  A large one is cut into blocks,
    and each pair of its blocks is a cell, so that every two of its documents meet.
    """
    total = candidates.agg(F.sum("n_shingles")).first()[0] or 0
    weight = candidates.groupBy("component").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = candidates.join(weight, "component").withColumn("block", block).withColumn("other", other)
    shared = F.pmod(F.xxhash64("component"), F.lit(1 + total // CELL_SHINGLES))
    alone = F.col("blocks") == 1
    return dealt.where("blocks < 3 OR block <> other").select(
        F.col("id").alias("member"),
        F.when(alone, F.lit(None)).otherwise(F.col("component")).alias("of"),
        F.when(alone, shared).otherwise(F.least("block", "other")).alias("x"),
        F.when(alone, F.lit(0)).otherwise(F.greatest("block", "other")).alias("y"),
    )


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over links; the
    document with that id is kept.  Null, empty and blank texts are linked with nothing, and
    so are rows without a ``doc_id``.  Repeated rows of one id share its result.
    """
    signed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_hash long, keys array<long>"
    ).checkpoint()
    worded = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = worded.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    firsts = worded.join(sets, ["set_hash", "n_shingles"]).where("doc_id = first_id")

    keyed = firsts.select("doc_id", F.explode("keys").alias("key"))
    tables = keyed.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    candidates = keyed.join(tables, "key").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    grouped = connected_components(candidates)
    heads = grouped.select(F.col("component").alias("id"), "component").distinct()
    sizes = worded.select(F.col("doc_id").alias("id"), "n_shingles").distinct()
    members = _cells(grouped.unionByName(heads).join(sizes, "id").checkpoint()).checkpoint()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cells = texts.join(broadcast_if_small(members, 48), F.col("doc_id") == F.col("member"))
    links = cells.groupBy("of", "x", "y").applyInArrow(_drop_keys, "a long, b long")
    copies = worded.join(sets.where("copies > 1"), ["set_hash", "n_shingles"])
    found = connected_components(links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))))
    return signed.join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def _drop_keys(cell: pa.Table) -> pa.Table:
    return _links_in_cell(cell.select(["doc_id", "text"]))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that a smaller ``doc_id`` of their group stands for."""
    dropped = group_near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
