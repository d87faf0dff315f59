"""How the tokens of two vocabularies line up over a corpus.

A byte-level BPE vocabulary (A) and a piece vocabulary (B) cut the same bytes differently.
Where a token of each ends at the same byte, the two are linked, and everything between two
such places is a group.  Equal texts are brought together by a shuffle on the full text, so
each distinct text is tokenised once and counts as often as it stands in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchfold.llm.bpe import TokenBytes, Vocabulary
from matchfold.llm.tables import broadcast_limit, look_up
from matchfold.llm.words import in_slices

SPACE_MARK = "▁"


class Pieces(TokenBytes):
    """A piece vocabulary whose pieces mark spaces, with single bytes for rare characters."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        super().__init__([self._bytes(i) for i in ids])

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    @classmethod
    @lru_cache(1)
    def load(cls, model: bytes) -> Pieces:
        return cls(model)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text; the model puts a space before it."""
        for text in texts:
            yield np.array(self.model.encode(text, num_threads=1), np.uint32)


def _groups(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, cuts: np.ndarray) -> str:
    """The ids between cuts: ``,`` within a vocabulary, ``|`` between the two, ``;`` between groups."""
    group = np.concatenate([2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1])
    order = np.argsort(group, kind="stable")
    group = group[order]
    last = np.append(group[1:] != group[:-1], False)
    marks = np.where(last, np.where(group % 2, ";", "|"), ",").tolist()
    marks[-1] = ""
    ids = map(str, np.concatenate([a, b])[order].tolist())
    return "".join([part for pair in zip(ids, marks) for part in pair])


def align(texts: DataFrame, ranks: str, pieces: bytes) -> DataFrame:
    """Tokenise each non-null ``text`` with both vocabularies and line the tokens up.

    Replaces ``text`` by ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (all ids as
    text), and the distinct links: ``pairs`` (A's id times 2^32 plus B's) with their ``times``.
    A text that either vocabulary changes has no tokens.
    """
    others = [f for f in texts.schema.fields if f.name != "text"]
    names = [f.name for f in others]
    new = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"])

    def one(text: str, a: np.ndarray, b: np.ndarray, first: Vocabulary, second: Pieces) -> tuple:
        a_ends, b_ends = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])
        whole = f" {text}".encode()
        if not text or first.decode(a, a_ends) != whole or second.decode(b, b_ends) != whole:
            return 0, 0, 0, "", [], []
        cuts, in_a, in_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        pairs, times = np.unique(a[in_a].astype(np.int64) << 32 | b[in_b], return_counts=True)
        return len(a), len(b), len(cuts), _groups(a, a_ends, b, b_ends, cuts), pairs, times

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = Vocabulary.from_text(ranks), Pieces.load(pieces)
        for batch in in_slices(batches):
            own = batch.column("text").to_pylist()
            coded = zip(own, first.encode([f" {t}" for t in own]), second.encode(own))
            rows = [one(*row, first, second) for row in coded]
            columns = [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(new)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns], names=[*names, *(n for n, _ in new)])

    return texts.mapInArrow(run, schema)


def alignment_measures(docs: DataFrame, ranks: str, pieces: bytes) -> DataFrame:
    """How the tokens of each document line up, and how common its links are in the corpus.

    Per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links that are the most frequent, ties included, for their B token), ``count_sum`` (the
    corpus-wide counts of its links, added up) and ``groups_sha256``.  A null or empty text, or
    one that a vocabulary changes, has zeros and an empty digest.
    """
    digest = F.unhex(F.sha2("text", 256))
    distinct = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("n")).withColumn("digest", digest)
    hashed = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align(distinct, ranks, pieces).withColumn("groups_sha256", hashed).drop("groups").checkpoint()

    links = aligned.select("digest", "n", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    token = F.col("pair").bitwiseAND((1 << 32) - 1)
    counts = links.groupBy("pair").agg(F.sum(F.col("n") * F.col("times")).alias("held"), F.count("*").alias("n")).withColumn("token", token).checkpoint()
    highest = counts.groupBy("token").agg(F.max("held").alias("highest"))
    judged = counts.join(highest, "token").select("pair", "n", "held", (F.col("held") == F.col("highest")).alias("best")).checkpoint()
    weighed = look_up(links.drop("n"), judged, "pair", broadcast_limit(judged)).groupBy("digest").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("held")).alias("count_sum"),
    )
    measures = aligned.drop("pairs", "times").join(weighed, "digest", "left").checkpoint()
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(F.col("text") != "", digest).alias("digest")).checkpoint()
    found = look_up(keyed.where("digest IS NOT NULL"), measures, "digest")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    zeros = keyed.where("digest IS NULL").select("doc_id", *[F.lit(0).cast("long").alias(c) for c in numbers], F.lit("").alias("groups_sha256"))
    return found.select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], "groups_sha256").unionByName(zeros)
