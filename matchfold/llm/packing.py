"""Packing of tokenised documents into sequences of a fixed length.

Documents are placed by the sum-of-squares rule: each goes where the sum of the squared
numbers of open sequences, taken over their remaining gaps, becomes smallest.  The rule
keeps the gaps varied, so later documents find one that they fill exactly.  Only lengths
take part, and bounded groups of pieces are packed side by side; each group leaves a few
sequences unfilled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchfold.llm.bpe import Vocabulary
from matchfold.llm.words import in_slices

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
GROUP_PIECES = 100_000


def token_pieces(docs: DataFrame, ranks: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every whole text and an end token, cut into pieces of at most ``size``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (packed unsigned 32-bit integers).  Only longer documents are
    cut, and only their first piece can be shorter.  A null or empty text is one end token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.from_text(ranks)
        for batch in in_slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), vocabulary.encode(texts)):
                ids = np.append(ids, np.uint32(END_TOKEN))
                cuts = [0, *range(len(ids) % size or size, len(ids), size), len(ids)]
                rows += [(doc, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            names = ["doc_id", "piece", "start", "length", "ids"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary"
    )


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length, placed one after the other."""
    counts = np.zeros(size + 1)  # open sequences by remaining gap
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, n in enumerate(lengths.tolist()):
        # Moving a sequence from gap g to g - n changes the sum by 2 (counts[g - n] - counts[g] + 1);
        # filling it up changes the sum by 1 - 2 counts[g].
        change = counts[: size + 1 - n] - counts[n:] + 1
        change[0] = 0.5 - counts[n]
        change[counts[n:] == 0] = np.inf
        fresh = counts[size - n] + 0.5 if n < size else 0.0
        best = int(change.argmin())
        if change[best] <= fresh:
            gap = best + n
            bin_ = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, bin_ = size, opened
            opened += 1
        sequence[i], offset[i] = bin_, size - gap
        if gap > n:
            open_by_gap[gap - n].append(bin_)
            counts[gap - n] += 1
    return sequence, offset


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    ``pieces`` should be checkpointed: it is counted first.  Every length must lie between 1
    and ``size``.  Pieces that fill a sequence alone are left out of the groups.
    """
    full = pieces.where(F.col("length") == size)
    parts = pieces.where(F.col("length") < size)
    groups = 1 + parts.count() // GROUP_PIECES

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = sum_of_squares(group.column("length").to_numpy(), size)
        ids = (group.column("pack_group").to_numpy() << 32) + sequence
        return group.drop(["pack_group"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    packed = (
        parts.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .groupBy("pack_group")
        .applyInArrow(place, schema)
    )
    alone = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone)


def sequences(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """The packed token ids of each sequence, from pieces with ``ids`` and their places."""
    placed = pieces.join(packed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most one row per token of the sequence
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Where each piece of each document goes, with a CRC-32 of its packed ids."""
    pieces = token_pieces(docs, ranks).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces.checkpoint())
