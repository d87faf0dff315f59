"""Corpus jobs over the tables of a folder: ``documents``, ``pages``, ``labels``, ``embeddings``.

Each job takes ``(spark, tables_dir)`` and returns one row per document, page, piece or
passage of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.llm import (
    alignment,
    bpe,
    exact_duplicates,
    fingerprints,
    hard_negatives,
    language,
    line_quality,
    line_templates,
    near_duplicates,
    packing,
    repeated_passages,
    toxicity,
    url_filter,
)
from matchfold.llm.tables import broadcast_if_small


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_ranks(folder: str | None = None) -> str:
    """The byte-level BPE ranks of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _fold(parts: int, held_out: int) -> Column:
    """Whether a document belongs to the part that models don't learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == held_out, F.lit(False))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and decoded bytes."""
    return bpe.round_trip_digests(_table(spark, tables_dir, "documents"), vocabulary_ranks())


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines of recurring templates, and how many it lost."""
    return line_templates.drop_recurring_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"), "n_dropped_lines")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every tokenised document."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary_ranks())


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block verdict for the address of every page."""
    return url_filter.judge(_table(spark, tables_dir, "pages"), url_filter.train(spark))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold(5, 0))
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    lexicon = toxicity.learn(docs.where("NOT held_out").join(broadcast_if_small(labels, 24), "doc_id"))
    scored = toxicity.score_texts(docs, lexicon)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return line_quality.judge_quality(_table(spark, tables_dir, "documents"))


def passages_in_several_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that stands in more than one place."""
    return repeated_passages.repeated_passages(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(4, 2))
    samples = language.learn(docs.where("NOT held_out").select("text", "lang"))
    return language.identify(docs.drop("lang"), samples).select("doc_id", "held_out", "lang_pred", "score")


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of identical texts that each document belongs to."""
    return exact_duplicates.group_identical_texts(_table(spark, tables_dir, "documents"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and the group of close fingerprints it belongs to."""
    grouped = fingerprints.group_by_fingerprint(_table(spark, tables_dir, "documents"))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def hard_negatives_of_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh row's label moves on by one of ten."""
    rows = hard_negatives.whole_vectors(_table(spark, tables_dir, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.withColumn("label", moved)
    return hard_negatives.mine(rows, rows.where("vec_id % 100 = 0"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a piece vocabulary line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        pieces = model.read()
    ranks = bpe.read_json_ranks(os.path.join(folder, "byte_bpe_50k.json"))
    return alignment.alignment_measures(_table(spark, tables_dir, "documents"), ranks, pieces)
