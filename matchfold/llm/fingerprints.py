"""Groups of documents whose SimHash fingerprints differ in at most three bits.

A bit of a fingerprint is 1 if it is set in over half the hashes of a text's word shingles.

Close fingerprints meet at anchors.  Two fingerprints that differ in at most three bits
differ in at most one bit within their lower 31 bits, or within the next 31.  The anchors of
such a part are the words of the Hamming code of 31 bits: every value has one of them within
one bit (the covering radius), and a value one bit away then lies within two bits of it.  So
each part of a fingerprint goes to all anchors within two bits, 16 at most, and is compared
there with the fingerprints that have this anchor within one bit.  No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchfold.llm.tables import connected_components, look_up
from matchfold.llm.words import LOWER, find_words, texts_in_chunks

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
PART_BITS = 31
RUN_SHINGLES = 100_000
BUCKET_ROWS = 4_096
CELL_ROWS = 200_000


def _shingle_bounds(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word and text of every shingle."""
    counts = np.diff(first)
    sizes = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), sizes)
    start = np.arange(sizes.sum()) + (first[:-1] - np.cumsum(sizes) + sizes)[text]
    return start, np.minimum(start + SHINGLE_WORDS, first[1:][text]) - 1, text


def fingerprints(column: pa.Array) -> np.ndarray:
    """The fingerprint of every text, as unsigned 64-bit integers; 0 without words."""
    found = []
    for _, data, begin in texts_in_chunks(column):
        words = find_words(LOWER[data], begin)
        lengths = words.ends - words.starts + 1
        starts = np.cumsum(lengths) - lengths
        spaced = np.append(words.data, np.uint8(0))[np.repeat(words.starts - starts, lengths) + np.arange(lengths.sum())]
        spaced[starts + lengths - 1] = 0x20
        joined = spaced.tobytes()  # all words with one space behind each
        heads, tails, text = _shingle_bounds(words.first)
        ends = starts + lengths - 1
        ones = np.zeros((len(begin) - 1, 64), np.int64)
        for run in range(0, len(heads), RUN_SHINGLES):
            part = slice(run, run + RUN_SHINGLES)
            bounds = zip(starts[heads[part]].tolist(), ends[tails[part]].tolist())
            hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in bounds], "<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            new = np.flatnonzero(np.diff(text[part], prepend=-1))
            ones[text[part][new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
        shingles = np.bincount(text, minlength=len(ones))
        found.append(np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view("<u8").ravel())
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signs = pa.array(fingerprints(batch.column("text")).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), signs], names=["doc_id", "fingerprint"])


def at_anchors(signs: DataFrame) -> DataFrame:
    """Every anchor within two bits of each part of a ``fingerprint``, and whether it is the nearest.

    Bits of a part are numbered from 1.  The numbers of the set bits of an anchor cancel out
    under XOR.  What is left of the numbers in a part names the bit that leads to its nearest
    anchor (none for 0), and flipping any two bits whose numbers leave the same leads to the others.
    """
    parts = F.explode(F.array(*[F.struct(F.lit(p).alias("part"), F.shiftrightunsigned("fingerprint", p * PART_BITS).bitwiseAND((1 << PART_BITS) - 1).alias("value")) for p in (0, 1)]))
    left = F.lit(0)
    for k in range(5):
        numbered = sum(1 << (i - 1) for i in range(1, PART_BITS + 1) if i >> k & 1)
        left = left + F.shiftleft(F.bit_count(F.col("value").bitwiseAND(numbered)) % 2, k)
    flips = F.expr("filter(sequence(0, 31), i -> i < (i ^ left) OR (left = 0 AND i = 0))")
    bit = "shiftright(shiftleft(1L, {}), 1)"
    anchor = F.expr(f"part * {1 << PART_BITS}L + (value ^ {bit.format('flip')} ^ {bit.format('(flip ^ left)')})")
    spread = signs.select("*", parts.alias("at")).select(*signs.columns, "at.part", "at.value").withColumn("left", left)
    spread = spread.withColumn("flip", F.explode(flips))
    return spread.select(*signs.columns, anchor.alias("anchor"), (F.col("flip") == 0).alias("nearest"))


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as ``(a, b)``, at most one for each id."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends.reshape(2, -1)
    label, before = np.arange(len(ids)), None
    while before is None or (label != before).any():
        before = label.copy()
        low = np.minimum(label[u], label[v])
        np.minimum.at(label, u, low)
        np.minimum.at(label, v, low)
        label = label[label]
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def _compare(cell: pa.Table) -> pa.Table:
    """Links between close fingerprints that meet in a bucket of the cell."""
    bucket, nearest, sign, least = (cell.column(c).to_numpy() for c in ("bucket", "nearest", "fingerprint", "least"))
    order = np.lexsort((~nearest, bucket))
    bucket, nearest, sign, least = (c[order] for c in (bucket, nearest, sign.view(np.uint64), least))
    end = np.searchsorted(bucket, bucket, "right")
    at = np.flatnonzero(nearest)
    a, b, held, step = np.empty(0, np.int64), np.empty(0, np.int64), [], 1
    while len(at := at[at + step < end[at]]):
        near = at[np.bitwise_count(sign[at] ^ sign[at + step]) <= MAX_BITS]
        held.append((least[near], least[near + step]))
        if sum(len(x) for x, _ in held) > 1_000_000:
            a, b = _spanning(*(np.concatenate([kept, *new]) for kept, new in zip((a, b), zip(*held))))
            held = []
        step += 1
    a, b = _spanning(*(np.concatenate([kept, *new]) for kept, new in zip((a, b), zip(*held)))) if held else (a, b)
    return pa.table({"a": a, "b": b})


def _links(signs: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect what close fingerprints connect, by their ``least`` documents.

    Bucket rows are the fingerprints that have an anchor nearest, and all those near it.  An
    anchor with very many is cut into blocks, each of the one kind with each of the other.
    """
    near = at_anchors(signs.select("fingerprint", "least"))
    held = near.groupBy("anchor").agg(F.count("*").alias("n"), F.bool_or("nearest").alias("used")).where("n > 1 AND used")
    met = near.join(held.select("anchor", F.ceil(F.col("n") / BUCKET_ROWS).cast("int").alias("blocks")), "anchor")
    kinds = F.explode(F.when(F.col("nearest"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False))))
    own, other = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = met.withColumn("nearest", kinds).withColumn("own", own).withColumn("other", other)
    x, y = F.when(F.col("nearest"), F.col("own")).otherwise(F.col("other")), F.when(F.col("nearest"), F.col("other")).otherwise(F.col("own"))
    dealt = dealt.select(F.xxhash64("anchor", x, y).alias("bucket"), "nearest", "fingerprint", "least").checkpoint()
    cells = 1 + dealt.count() // CELL_ROWS
    return dealt.groupBy(F.pmod("bucket", F.lit(cells))).applyInArrow(lambda _, cell: _compare(cell), "a long, b long")


def group_by_fingerprint(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (a bigint) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that is reached over links between
    fingerprints.  A null, empty or blank text has fingerprint 0, which is linked like any
    other.  A row without a ``doc_id`` links nothing and has no component.  Rows that repeat a
    ``doc_id`` are judged each by its own text.
    """
    signed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_sign, "doc_id long, fingerprint long").checkpoint()
    signs = signed.groupBy("fingerprint").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).checkpoint()
    found = connected_components(_links(signs.where("least IS NOT NULL")))
    reached = signs.join(found, F.col("least") == F.col("id"), "left").select("fingerprint", "n", F.coalesce("component", "least").alias("reached"))
    component = F.when(F.col("doc_id").isNotNull(), F.col("reached")).alias("component_id")
    return look_up(signed, reached.checkpoint(), "fingerprint").select("doc_id", "fingerprint", component)
