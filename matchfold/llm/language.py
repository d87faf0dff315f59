"""Language identification by cross-parsing against labelled text.

Each language has a suffix automaton of some of its labelled text.  A text is parsed against
every language into phrases, each the longest match that the automaton allows from where the
last one ended.  The fewer phrases a language needs, the better it predicts the text.

All automata stand in one transition table, so many texts are parsed side by side:
one NumPy step moves every text on by one byte in every language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchfold.llm.bpe import LETTER, character_kinds
from matchfold.llm.words import in_slices, text_groups

SAMPLE_DOCUMENTS = 150
"""At most about so many labelled texts per language are learned from."""
SAMPLE_CHARS = 30_000
"""A language's sample ends with the text that reaches so many characters."""
LANGUAGES = 1_000
"""More labels than this are refused."""
RUN_SYMBOLS = 8_192
CHUNK_CHARS = 2_000_000
STREAM_CHARS = 200_000
"""Letters are looked up for about so many characters at once, which takes some 50 bytes each."""
UNKNOWN_LANGUAGE = "und"

GAP, UNKNOWN = 0, 1
"""Symbols besides the bytes of letters: anything between words, and a byte no sample holds."""


def learn(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """Sample text for each value of ``lang``, in order, from rows ``(text, lang)``.

    A sample holds whole texts, in an order that follows from the texts alone, so equal tables
    give equal samples.  Texts longer than a sample serve only a language without others, which
    then learns from its shortest.
    """
    rows = labelled.where("lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(LANGUAGES + 1).collect()}
    if len(counts) > LANGUAGES:
        raise ValueError(f"more than {LANGUAGES} values of lang")
    if not counts:
        return ()
    texts = rows.where(F.length("text") > 0).select("lang", "text", F.length("text").alias("size"))
    short = texts.where(F.col("size") <= SAMPLE_CHARS)
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_DOCUMENTS / n))])
    drawn = short.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    samples: dict[str, list[str]] = {lang: [] for lang in sorted(counts)}
    for row in drawn.select("lang", "text").distinct().orderBy("lang", F.xxhash64("text")).collect():
        if sum(map(len, samples[row["lang"]])) < SAMPLE_CHARS:
            samples[row["lang"]].append(row["text"])
    if left := [lang for lang, own in samples.items() if not own]:
        shortest = texts.where(F.col("lang").isin(left)).groupBy("lang").agg(F.min_by("text", F.struct("size", F.xxhash64("text"))).alias("text"))
        for row in shortest.collect():
            samples[row["lang"]].append(row["text"])
    return tuple((lang, "\n".join(own)) for lang, own in samples.items())


def _suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] > length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
            else:
                link[new] = q
        last = new
    return moves


class Parser:
    """Counts of phrases per language for texts parsed side by side.

    Letters are read as their lower-case UTF-8 bytes, so the table stays narrow for any script.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        data, letter = _letter_bytes("".join(t for _, t in samples).lower())
        used = np.unique(data[letter])
        self.symbol = np.full(256, UNKNOWN, np.uint8)
        self.symbol[used] = np.arange(UNKNOWN + 1, UNKNOWN + 1 + len(used))
        self.width = UNKNOWN + 1 + len(used)
        streams = [self.stream([text])[0] for _, text in samples]
        table = np.empty((sum(2 * len(s) + 1 for s in streams), self.width), np.int32)  # an automaton has no more states
        self.roots, size, bits = [], 0, []
        for stream in streams:
            moves = _suffix_automaton(stream.tolist())
            root = np.full(self.width, 2 * size + 1)  # a phrase ends, the next begins here
            root[list(moves[0])] = [2 * (t + size) + 1 for t in moves[0].values()]
            table[size : size + len(moves)] = root
            for state, own in enumerate(moves, size):
                table[state, list(own)] = [2 * (t + size) for t in own.values()]
            self.roots.append(size)
            size += len(moves)
            bits.append(np.log2(len(stream) + 2))
        self.table = table[:size].ravel()
        self.bits = np.array(bits)

    def stream(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The symbols of all texts, each run of non-letters as one, the bounds of each text, and which have a letter."""
        found, sizes, worded = [], [], []
        for group in text_groups([t.lower() for t in texts], STREAM_CHARS):
            data, letter = _letter_bytes("\n".join(group) + "\n")
            ends = np.cumsum([len(t.encode("utf-8", "surrogatepass")) + 1 for t in group])
            starts = np.append(0, ends[:-1])
            keep = letter | np.append(not found, letter[:-1])
            keep[ends - 1] = False
            found.append(np.where(letter, self.symbol[data], np.uint8(GAP))[keep])
            sizes.append(np.add.reduceat(keep, starts, dtype=np.int64))
            worded.append(np.logical_or.reduceat(letter, starts))
        return np.concatenate(found), np.append(0, np.cumsum(np.concatenate(sizes))), np.concatenate(worded)

    def rates(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per symbol for each text and language, and whether each text has a letter.

        Texts are parsed side by side; one with over ``RUN_SYMBOLS`` symbols is parsed in
        several runs, each of which starts a phrase of its own.
        """
        symbols, bounds, worded = self.stream(texts)
        sizes = np.diff(bounds)
        runs = -(-sizes // RUN_SYMBOLS)
        text = np.repeat(np.arange(len(texts)), runs)
        start = bounds[text] + RUN_SYMBOLS * (np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs))
        length = np.minimum(RUN_SYMBOLS, bounds[text + 1] - start)
        order = np.argsort(-length, kind="stable")
        text, start, length = text[order], start[order], length[order]
        active = np.searchsorted(-length, -np.arange(length.max(initial=0)))  # runs longer than each step
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(text), axis=1)
        phrases = np.ones(state.shape, np.int32)
        for step, n in enumerate(active.tolist()):
            moved = self.table.take(state[:, :n] * np.int64(self.width) + symbols[start[:n] + step])
            phrases[:, :n] += moved & 1
            state[:, :n] = moved >> 1
        per_text = np.stack([np.bincount(text, own, len(texts)) for own in phrases], axis=1)
        return per_text * self.bits / np.maximum(sizes, 1)[:, None], worded


def _letter_bytes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text, and which of them belong to a letter."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    letter = character_kinds()[codes] == LETTER
    if len(data) > len(codes):
        letter = np.repeat(letter, 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF))
    return data, letter


_at_hand: dict[tuple[tuple[str, str], ...], Parser] = {}


def _parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    """The parser for these samples, kept for later tasks; another one is given up before it is built."""
    if samples not in _at_hand:
        _at_hand.clear()
        _at_hand[samples] = Parser(samples)
    return _at_hand[samples]


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...], language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of every whole text and a score from 0 to 1.

    The score is how much more the runner-up needs, as a share of its bits; ties go to the
    first language in order and score 0.  A null text, one without a letter, and every text
    if there are no samples get ``und`` and 0.  Columns already so named are replaced.
    """
    docs = docs.drop(language, score)
    schema = T.StructType([*docs.schema.fields, T.StructField(language, T.StringType()), T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found, scores = [], []
            for texts in text_groups([t or "" for t in batch.column("text").to_pylist()], CHUNK_CHARS):
                if not samples:
                    found += [UNKNOWN_LANGUAGE] * len(texts)
                    scores += [0.0] * len(texts)
                    continue
                parser = _parser(samples)
                rates, worded = parser.rates(texts)
                order = np.sort(rates, axis=1)
                margin = 1 - order[:, 0] / np.maximum(order[:, 1], 1e-9) if len(samples) > 1 else np.ones(len(texts))
                found += [parser.languages[k] if w else UNKNOWN_LANGUAGE for k, w in zip(rates.argmin(axis=1), worded)]
                scores += np.where(worded, margin, 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, language, score],
            )

    return docs.mapInArrow(run, schema)

