"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)`` and works on
everything that the one before it kept; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.llm import language, line_templates, near_duplicates, packing, repeated_passages
from matchfold.llm.jobs import vocabulary_ranks
from matchfold.sources.snapshots import scratch_root


def keep_written_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, since they hold no letters."""
    samples = language.learn(docs.select("text", "lang"))
    told = language.identify(docs, samples, "told_language", "told_score")
    return told.where(F.col("told_language") != language.UNKNOWN_LANGUAGE).select(*docs.columns) if samples else docs


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines of recurring templates out of the texts."""
    return line_templates.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave each long passage in one place only."""
    return repeated_passages.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary_ranks())


STAGES = [
    ("language", keep_written_language),
    ("recurring lines", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again.

    The tables go to a new folder in ``spark.checkpoint.dir``, which all executors share.
    """
    folder = scratch_root(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
