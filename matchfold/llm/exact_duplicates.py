"""Groups of documents with identical texts, found by their chunk recipes.

A text is cut into chunks at places that its content sets, and its recipe is the ordered
list of its chunks' identifiers (64-bit hashes).  Equal texts have equal recipes, so whole
texts never move: recipes are grouped, and only the chunks of recipes that repeat are
compared, each once per position and partition.  Where a chunk turns out to differ behind
one identifier, the texts of that recipe are told apart by their SHA-256.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchfold.llm.tables import broadcast_if_small

CHUNK = r"(?s).{512,4094}?[aeiou]\s|.{1,4096}"
"""A chunk ends at the first white space behind a vowel after 512 characters, or at 4096."""


def chunks(text: Column) -> Column:
    """The chunks of a text, in order; joined again they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def group_identical_texts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the largest ``doc_id`` among equal texts; its document is kept.  Null
    counts as the empty text.  Repeated rows of one ``doc_id`` share a verdict, and a row
    without one is kept only if none of its copies has one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    recipe = F.transform(chunks(F.col("text")), lambda chunk: F.xxhash64(chunk))
    listed = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), recipe.alias("recipe")).checkpoint()

    repeated = listed.groupBy("recipe").agg(F.count("*").alias("n"), F.max("doc_id").alias("newest")).where("n > 1").checkpoint()
    copies = listed.join(repeated, "recipe").groupBy(F.col("doc_id").alias("copy_id")).agg(F.max("newest").alias("newest")).checkpoint()
    pieces = texts.join(broadcast_if_small(copies, 32), F.col("doc_id") == F.col("copy_id"))
    pieces = pieces.select("newest", F.posexplode(chunks(F.col("text"))))
    differ = pieces.groupBy("newest", "pos").agg(F.min("col").alias("low"), F.max("col").alias("high")).where("low <> high")
    mixed = repeated.join(differ.select("newest").distinct(), "newest", "left_semi").checkpoint()

    alike = repeated.join(mixed, "recipe", "left_anti")
    apart = (
        listed.join(mixed.select("recipe"), "recipe").groupBy("recipe", "text_sha256")
        .agg(F.count("*").alias("own_n"), F.max("doc_id").alias("own_newest"))
    )
    keep = F.coalesce("own_newest", "newest", "doc_id")
    return listed.join(alike, "recipe", "left").join(apart, ["recipe", "text_sha256"], "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("own_n", "n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
