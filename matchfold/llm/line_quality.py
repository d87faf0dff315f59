"""Quality rules for documents, with line frequency across the documents of a source.

Besides rules on a text alone, lines that stand in many different texts of one source are
taken as page furniture (menus, notices).  They are removed, and a document that loses most
of its words with them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchfold.llm.tables import broadcast_if_small
from matchfold.llm.words import LOWER, SPACE, Words, find_words, mix, rows_of, slice_hashes, texts_in_chunks, windows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
MAX_TEXTS_PERCENT = 10
MIN_COMMON_TEXTS = 10
"""A line is common if it stands in at least so many different texts of its source, and in more
than ``MAX_TEXTS_PERCENT`` of them."""
MAX_LOST_PERCENT = 50

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
PLAIN = LOWER.copy()
PLAIN[ord("0") : ord("9") + 1] = ord("0")
"""Lines are compared in lower case (A-Z), with every digit as 0 and white space as one blank."""

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ", ".join(f"{c} long" for c in COUNTS)


def _lines(data: np.ndarray, begin: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lines that hold words: first word of each, its text, and its bounds without the line break."""
    breaks, row = np.flatnonzero(data == 0x0A), rows_of(words.first)
    line = np.searchsorted(breaks, words.starts) + row  # a new text starts a new line
    heads = np.flatnonzero(np.append(True, line[1:] != line[:-1])[: len(line)])
    cuts = np.sort(np.concatenate([breaks + 1, begin]))
    stops = np.sort(np.concatenate([breaks, begin[1:]]))
    at = words.starts[heads]
    return heads, row[heads], cuts[np.searchsorted(cuts, at, "right") - 1], stops[np.searchsorted(stops, at, "right")]


def _plain_hashes(data: np.ndarray, words: Words, heads: np.ndarray) -> np.ndarray:
    """A hash of the normalised words of each line."""
    plain = slice_hashes(PLAIN[data], words.starts, words.ends)
    return slice_hashes(plain, heads, np.append(heads, len(plain))[1:])


def _measure(data: np.ndarray, begin: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The counts of each text, and the text, hash and number of words of each line with words."""
    words = find_words(data, begin)
    texts, row = len(begin) - 1, rows_of(words.first)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[begin])

    hashes = words.hashes()
    triples = windows(hashes, REPEAT_WINDOW)
    inside = row[: len(triples)] == row[REPEAT_WINDOW - 1 :] if len(triples) else np.empty(0, bool)
    _, which, times = np.unique(triples ^ mix(row[: len(triples)].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    times = np.bincount(which, weights=inside, minlength=len(times))
    repeated = np.zeros(len(hashes), bool)
    for i in np.flatnonzero(inside & (times[which] > 1) if len(triples) else inside)[None, :]:
        for shift in range(REPEAT_WINDOW):
            repeated[i + shift] = True

    heads, owner, left, right = _lines(data, begin, words)
    exact = slice_hashes(data, left, right) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    unlike = np.unique(exact, return_index=True)[1]
    counts = {
        "n_words": words.counts(),
        "word_chars": per_text(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(SYMBOLS[data]),
        "n_dup_lines": np.bincount(owner, minlength=texts) - np.bincount(owner[unlike], minlength=texts),
        "n_repeat_words": np.bincount(row[repeated], minlength=texts),
    }
    return counts, owner, _plain_hashes(data, words, heads), np.diff(np.append(heads, len(hashes)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data, begin in texts_in_chunks(batch.column("text")):
            counts, owner, lines, sizes = _measure(data, begin)
            n = len(begin) - 1
            ends = pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(start, n),
                    batch.column("source").slice(start, n),
                    *[pa.array(counts[c].astype(np.int64)) for c in COUNTS],
                    pa.array(slice_hashes(data, begin[:-1], begin[1:]).view(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array(lines.view(np.int64))),
                    pa.ListArray.from_arrays(ends, pa.array(sizes.astype(np.int64))),
                ],
                names=["doc_id", "source", *COUNTS, "text_hash", "lines", "line_words"],
            )


def _source(docs: DataFrame) -> Column:
    return F.coalesce(docs["source"].cast("string"), F.lit(""))


def _common_lines(measured: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of each distinct text, and those that stand in too many texts of their source."""
    texts = measured.dropDuplicates(["source", "text_hash"])
    lines = texts.select("source", "text_hash", F.inline(F.arrays_zip("lines", "line_words")))
    seen = lines.select("source", "text_hash", "lines").distinct().groupBy("source", "lines").agg(F.count("*").alias("texts"))
    sizes = texts.groupBy("source").agg(F.count("*").alias("all_texts"))
    above = 100 * F.col("texts") > MAX_TEXTS_PERCENT * F.col("all_texts")
    return lines, seen.where(F.col("texts") >= MIN_COMMON_TEXTS).join(sizes, "source").where(above).select("source", "lines").checkpoint()


def _measured_texts(docs: DataFrame) -> DataFrame:
    """The counts and line hashes of every document."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _source(docs).alias("source"), "text").mapInArrow(
        _measured, f"doc_id long, source string, {MEASURES}, text_hash long, lines array<long>, line_words array<long>"
    ).checkpoint()


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``n_lost_words`` and ``kept``.

    A document fails on its own text if it has fewer than 50 words or if more than half of
    them lie in three-word runs that it repeats.  Otherwise it is judged by what is left
    without the lines above the limit of their source: fewer than 50 words, or less than half
    of the text, rejects it.  Copies of one text count once.  Null texts have no words; null
    sources count as one source.
    """
    measured = _measured_texts(docs)
    lines, common = _common_lines(measured)
    lost = (
        lines.join(broadcast_if_small(common, 48), ["source", "lines"])
        .groupBy("source", "text_hash").agg(F.sum("line_words").alias("n_lost_words"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    lost_words = F.coalesce("n_lost_words", F.lit(0))
    depleted = (F.col("n_words") - lost_words < MIN_WORDS) | (100 * lost_words > MAX_LOST_PERCENT * F.col("n_words"))
    return measured.join(lost, ["source", "text_hash"], "left").select(
        "doc_id",
        *COUNTS,
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        lost_words.alias("n_lost_words"),
    )


def without_common_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines that stand in too many texts of their source.

    Columns and all other lines stay as they are, also where nothing else is left of a text.
    """
    _, common = _common_lines(_measured_texts(docs))
    by_source = common.groupBy(F.col("source").alias("lines_of")).agg(F.collect_list("lines").alias("common_lines")).checkpoint()
    by_source = broadcast_if_small(by_source, 8 * F.size("common_lines") + 48)
    names, place = docs.columns, docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, column = [], batch.column(place)
            for start, data, begin in texts_in_chunks(column):
                words = find_words(data, begin)
                heads, owner, left, right = _lines(data, begin, words)
                hashes = _plain_hashes(data, words, heads).view(np.int64)
                bounds = np.searchsorted(owner, np.arange(len(begin)))
                for i, known in enumerate(batch.column(len(names)).slice(start, len(begin) - 1)):
                    own = slice(bounds[i], bounds[i + 1])
                    gone = np.flatnonzero(np.isin(hashes[own], known.values.to_numpy())) if known.is_valid else []
                    parts, at = [], int(begin[i])
                    for k in gone:
                        parts.append(data[at : left[own][k]].tobytes())
                        at = min(int(right[own][k]) + 1, int(begin[i + 1]))
                    texts.append(b"".join([*parts, data[at : begin[i + 1]].tobytes()]).decode() if len(gone) else column[start + i].as_py())
            columns = [*batch.columns[: len(names)]]
            columns[place] = pa.array(texts, column.type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    marked = docs.join(by_source, _source(docs) == by_source["lines_of"], "left").select(*[docs[n] for n in names], by_source["common_lines"])
    return marked.mapInArrow(cut, docs.schema)
