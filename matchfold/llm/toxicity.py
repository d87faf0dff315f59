"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, accents off, look-alike letters of other scripts and
digits that stand for letters replaced, everything else blank.  An Aho-Corasick automaton
then finds all lexicon entries in one pass.  Entries inside an exception phrase don't count.
The weights found, relative to the length of the text, give the score.

The lexicon holds whole words and word beginnings, weighted by how much more often labelled
toxic texts contain them than other labelled texts.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchfold.llm.words import in_slices

SAMPLE_DOCUMENTS = 16_000
"""At most about so many labelled texts are learned from."""
STEMS = (4, 5, 6)
MIN_TOXIC = 5
MIN_RATIO = 8.0
MAX_ENTRIES = 5_000
PRIOR_WORDS = 100
"""Added to every text's length, so that one entry in a short text doesn't settle it."""

EXCEPTIONS = ("trash can", "trash bin", "clown fish", "scum line", "class clown", "pond scum", "weight loser")
"""Phrases in which an insult is meant literally."""

LOOKALIKES = str.maketrans(
    "авеіјкмнорѕстухαβεικνορτυχ" + "0134578@$",
    "abeijkmhopsctyxabeiknoptyx" + "oieastbas",
)
"""Cyrillic and Greek letters that look like Latin ones; digits and signs used as letters."""


class _Folding(dict):
    """The folded form of each character, worked out when it first occurs."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKD", chr(code).lower())[:1].translate(LOOKALIKES)
        unseen = unicodedata.category(chr(code)) in ("Mn", "Me", "Cf")  # accents of their own, zero-width characters
        self[code] = char if char.isalpha() else "" if unseen else " "
        return self[code]


FOLDING = _Folding()


def fold(text: str) -> str:
    """The text in plain letters, with a blank at either end."""
    return f" {text.translate(FOLDING)} "


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights, and the logistic curve from weighted matches to a score."""

    weights: tuple[tuple[str, float], ...]
    slope: float
    offset: float
    exceptions: tuple[str, ...] = EXCEPTIONS


@lru_cache(2)
def _automaton(weights: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
    for entry, weight in weights:
        automaton.add_word(entry, (len(entry), weight))
    automaton.make_automaton()
    return automaton


def density(text: str, weights: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> float:
    """Sum of the heaviest entry at each word that has one, per word of the text."""
    if not weights:
        return 0.0
    folded = fold(text)
    found: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (length, weight) in _automaton(weights, exceptions).iter(folded):
        start = end + 1 - length
        if weight is None:
            spared.append((start, end))
        else:
            found[start] = max(weight, found.get(start, 0.0))
    for a, b in spared:
        for at in range(a, b):
            found.pop(at, None)
    return 100 * sum(found.values()) / (len(folded.split()) + PRIOR_WORDS) if found else 0.0


def _entries(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in STEMS if len(w) >= n}


def learn(labelled: DataFrame) -> Lexicon:
    """Learn entries, weights and the score's curve from rows ``(text, toxic)``.

    Rows with a null text or label teach nothing.  Without toxic rows the lexicon is empty
    and every score is near 0.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, labelled.select("toxic").count()))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000
    sample = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").where(drawn).checkpoint()
    sizes = dict(sample.groupBy(F.col("toxic") > 0).count().collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic > 0].update(_entries(fold(text)))
            entries = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *[pa.array([s[e] for e in entries], pa.int64()) for s in seen]], names=["entry", "clean", "toxic"])

    n_clean, n_toxic = (max(1, sizes.get(k, 0)) for k in (False, True))
    ratio = ((F.col("toxic") + 0.5) / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    counted = sample.mapInArrow(count, "entry string, clean long, toxic long").groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    best = counted.where((F.col("toxic") >= MIN_TOXIC) & (ratio >= MIN_RATIO)).select("entry", F.log(ratio).alias("weight"))
    weights = tuple((r["entry"], r["weight"]) for r in best.orderBy(F.desc("weight"), "entry").limit(MAX_ENTRIES).collect())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [density(t, weights, EXCEPTIONS) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.float64()), batch.column("toxic")], names=["x", "toxic"])

    points = sample.mapInArrow(measure, "x double, toxic int").collect()
    return Lexicon(weights, *_logistic(np.array([p["x"] for p in points]), np.array([float(p["toxic"] > 0) for p in points])))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic regression, by Newton's method."""
    if not len(y) or not y.any():
        return 0.0, -4.0
    design, beta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    penalty = np.diag([0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty, design.T @ (y - p) - penalty @ beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def score_texts(docs: DataFrame, lexicon: Lexicon, score: str = "score") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1; a null text counts as empty.

    A column already named like ``score`` is replaced.
    """
    docs = docs.drop(score)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            x = np.array([density(t or "", lexicon.weights, lexicon.exceptions) for t in batch.column("text").to_pylist()])
            scores = 1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, score])

    return docs.mapInArrow(run, schema)
