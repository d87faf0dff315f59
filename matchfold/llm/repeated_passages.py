"""Long passages that stand in more than one place, word for word.

Every window of 50 words belongs to its first minimiser: of its first 25 positions, the one
whose next four words have the smallest hash.  Equal windows have equal minimisers, with at
least 26 words to the right.  The windows of one minimiser follow each other and form a span.

Spans that share those 26 words with another are compared as a whole first.  Equal spans
hold the same windows, so all but the earliest are copies.  Where unlike spans share the 26
words, the windows of the earliest span of each kind are compared one by one.  So every
window of 50 words finds its earliest place, whatever stands around it elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchfold.llm.tables import broadcast_if_small, look_up
from matchfold.llm.words import LOWER, find_words, rows_of, slice_hashes, texts_in_chunks, windows

MIN_WORDS = 50
SPACING = 25
GRAM = 4
SHARED = MIN_WORDS - SPACING + 1


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``size`` consecutive values."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = pick(out[:-step], out[step:])
        width += step
    return out


def window_spans(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The minimisers of all texts, and where the words of their windows start and stop."""
    row = rows_of(first)
    begins = np.flatnonzero(row[: 1 - MIN_WORDS] == row[MIN_WORDS - 1 :]) if len(row) >= MIN_WORDS else np.empty(0, np.int64)
    if not len(begins):
        return begins, begins, begins
    grams = windows(hashes, GRAM)
    least = _sliding(grams, SPACING, np.minimum)
    edge = np.zeros(SPACING - 1, np.uint64)
    selected = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), SPACING, np.maximum) == grams)
    at = np.searchsorted(selected, begins)
    wrong = np.flatnonzero(grams[selected[at]] != least[begins])
    while len(wrong):
        at[wrong] += 1
        wrong = wrong[grams[selected[at[wrong]]] != least[begins[wrong]]]
    heads = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return selected[at[heads]], begins[heads], begins[np.append(heads[1:], len(begins)) - 1] + MIN_WORDS


def _select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data, begin in texts_in_chunks(batch.column("text")):
            words = find_words(LOWER[data], begin)
            hashes = words.hashes()
            at, begins, stops = window_spans(hashes, words.first)
            offset = words.first[rows_of(words.first)[at]]
            ends = pa.array(np.searchsorted(at, words.first).astype(np.int32))
            columns = [
                (begins - offset).astype(np.int32),
                (stops - offset).astype(np.int32),
                slice_hashes(hashes, at, at + SHARED).view(np.int64),
                slice_hashes(hashes, begins, stops).view(np.int64),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, len(begin) - 1), *[pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns]],
                names=["doc_id", "start", "stop", "shared", "span"],
            )


def _unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of the listed spans."""
    for batch in batches:
        for start, data, begin in texts_in_chunks(batch.column("text")):
            n = len(begin) - 1
            words = find_words(LOWER[data], begin)
            hashes, first = words.hashes(), words.first
            spans = batch.column("spans").slice(start, n)
            row = np.repeat(np.arange(n), spans.value_lengths().to_numpy())
            fields = spans.flatten()
            begins, stops, span, copied = (fields.field(c).to_numpy(zero_copy_only=False) for c in ("start", "stop", "span", "copied"))
            begins, stops = begins + first[row], stops + first[row]
            fits = stops <= first[row + 1]  # rows can repeat a doc_id with another text
            fits[fits] = slice_hashes(hashes, begins[fits], stops[fits]).view(np.int64) == span[fits]
            row, begins, stops, copied = row[fits], begins[fits], stops[fits], copied[fits]
            sizes = stops - begins - MIN_WORDS + 1
            row, copied = np.repeat(row, sizes), np.repeat(copied, sizes)
            at = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(slice_hashes(hashes, at, at + MIN_WORDS).view(np.int64)),
                    batch.column("doc_id").slice(start, n).take(pa.array(row)),
                    pa.array((at - first[row]).astype(np.int32)),
                    pa.array(copied),
                ],
                names=["window", "doc_id", "start", "copied"],
            )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """All windows of 50 words that stand in several places, those of one minimiser together.

    ``start`` and ``stop`` count words from 0.  ``first`` marks the earliest place of a window,
    by ``doc_id`` and then by position.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    selected = texts.mapInArrow(_select, "doc_id long, start array<int>, stop array<int>, shared array<long>, span array<long>").checkpoint()
    spans = selected.select("doc_id", F.inline(F.arrays_zip("start", "stop", "shared", "span")))
    shared = spans.groupBy("shared").agg(F.count("*").alias("n"), (F.min("span") != F.max("span")).alias("varied")).where("n > 1").checkpoint()
    found = look_up(spans, shared, "shared").select("doc_id", "start", "stop", "span", "varied").checkpoint()

    place = F.struct("doc_id", "start")
    kinds = found.groupBy("span", "varied").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "stop")).alias("head")).checkpoint()
    copied = kinds.where("n > 1").select("span", "n", F.struct("head.doc_id", "head.start").alias("earliest"))
    alike = look_up(found, copied, "span").withColumn("first", place == F.col("earliest"))
    alike = alike.where("NOT (first AND varied)").select("doc_id", "start", "stop", "first")

    heads = kinds.where("varied").select(F.col("head.doc_id").alias("of"), F.struct("head.start", "head.stop", "span", (F.col("n") > 1).alias("copied")).alias("span"))
    heads = heads.groupBy("of").agg(F.collect_list("span").alias("spans")).checkpoint()
    unfolded = texts.join(broadcast_if_small(heads, 24 * F.size("spans") + 40), F.col("doc_id") == F.col("of")).select("doc_id", "text", "spans")
    unfolded = unfolded.mapInArrow(_unfold, "window long, doc_id long, start int, copied boolean").checkpoint()
    earliest = unfolded.groupBy("window").agg(F.count("*").alias("n"), F.bool_or("copied").alias("again"), F.min(place).alias("earliest"))
    earliest = earliest.where("n > 1 OR again").drop("again").checkpoint()
    single = look_up(unfolded, earliest, "window").select("doc_id", "start", (F.col("start") + MIN_WORDS).alias("stop"), (place == F.col("earliest")).alias("first"))
    return alike.unionByName(single)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every repeated passage: ``doc_id``, ``start`` and ``stop`` in words, ``words``, ``first``.

    ``first`` marks the earliest place of the 50-word windows in a passage; the others are
    copies, so removing them leaves every passage in one place.  A first passage and a copy
    can overlap by fewer than 50 words.  Words are compared in lower case (A-Z).  A document
    without repeats, a null text and a row without a ``doc_id`` have no row.
    """
    spans = repeated_spans(docs)
    own = Window.partitionBy("doc_id", "first").orderBy("start", "stop")  # at most one row per word of a document
    reached = F.max("stop").over(own.rowsBetween(Window.unboundedPreceding, -1))
    opens = spans.withColumn("opens", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int"))
    joined = opens.withColumn("passage", F.sum("opens").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    merged = joined.groupBy("doc_id", "first", "passage").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return merged.select("doc_id", "start", "stop", (F.col("stop") - F.col("start")).alias("words"), "first")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with every later copy of a passage cut out of their texts.

    Columns and other texts stay as they are.  A document of which nothing but white space
    is left is dropped.
    """
    copies = repeated_passages(docs).where("NOT first").groupBy(F.col("doc_id").alias("cut_id"))
    cuts = copies.agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("cuts")).checkpoint()
    cuts = broadcast_if_small(cuts, 8 * F.size("cuts") + 40)
    schema = T.StructType([*docs.schema.fields])
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, texts = batch.column(names.index("text")), []
            for start, data, begin in texts_in_chunks(column):
                words = find_words(data, begin)
                for i, spans in enumerate(batch.column(len(names)).slice(start, len(begin) - 1).to_pylist()):
                    a, own = int(begin[i]), []
                    for span in spans:
                        begins, ends = (words.first[i] + span[k] for k in ("start", "stop"))
                        if ends <= words.first[i + 1]:
                            own.append(data[a : words.starts[begins]].tobytes())
                            a = int(words.ends[ends - 1])
                    texts.append(b"".join([*own, data[a : begin[i + 1]].tobytes()]).decode("utf-8", "replace"))
            keep = pa.array([bool(t.strip()) for t in texts], pa.bool_())
            columns = [*batch.columns[: len(names)]]
            columns[names.index("text")] = pa.array(texts, column.type)
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(keep)

    changed = docs.join(cuts, docs["doc_id"] == cuts["cut_id"]).drop(cuts["cut_id"]).mapInArrow(cut, schema)
    return docs.join(cuts, docs["doc_id"] == cuts["cut_id"], "left_anti").unionByName(changed)
