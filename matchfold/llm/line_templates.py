"""Removal of lines whose template recurs across documents.

Lines are sorted into a tree of fixed depth: by their number of blank-separated words, then
by their first three words, where every number counts as a variable field.  In each leaf, lines that
agree with its most frequent line in at least half of all positions share its template; any
other line is a template of its own.

A template is furniture (a notice, a menu, a footer) if it recurs between different
neighbours, blank lines aside.  Copies of a document repeat its lines too, but between the same
neighbours, so they don't count: a template must stand in at least ten different surroundings,
and in half as many as it has different texts.  The inner lines of a notice of three or more fixed
lines stand between the same neighbours too, so they stay.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchfold.llm.tables import broadcast_if_small

LEADING_WORDS = 3
MIN_PLAIN_WORDS = 4
"""Shorter lines without a letter (numbers, brackets, rules) carry no template and always stay."""
MIN_SURROUNDINGS = 10
MIN_AGREEMENT = 0.5
FIELD = "<*>"


def masked_lines(text: Column) -> Column:
    """The lines of a text, with a mark for every number."""
    return F.split(F.regexp_replace(text, "[0-9]+", FIELD), "\n")


def _key(line: Column, row: Column) -> Column:
    """The tree leaf of a masked line, its hash and place, and whether it can carry a template."""
    words = F.size(F.split(line, " "))
    return F.struct(
        F.xxhash64(words, F.substring_index(line, " ", LEADING_WORDS)).alias("leaf"), F.xxhash64(line).alias("line"), row.alias("row"),
        ((words >= MIN_PLAIN_WORDS) | line.rlike(r"\p{L}")).alias("able"), line.rlike(r"\S").alias("solid"),
    )


def drop_recurring_lines(docs: DataFrame, dropped: str | None = None) -> DataFrame:
    """The documents without lines of recurring templates; other columns and rows stay.

    ``dropped`` names a column for the number of lines taken from each text; a column of
    that name is replaced.  Null texts stay null, and rows without a ``doc_id`` stay as they
    are.  Repeated rows of one ``doc_id`` lose the same lines.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_id"), masked_lines(F.col("text")).alias("masked"))
    keyed = texts.select("doc_id", "text_id", F.filter(F.transform("masked", _key), lambda k: k["solid"]).alias("keys"))
    beside = F.transform("keys", lambda k, i: F.struct(
        k["leaf"].alias("leaf"), k["line"].alias("line"), k["row"].alias("row"), k["able"].alias("able"),
        F.xxhash64(F.get("keys", i - 1)["leaf"], F.lit("|"), F.get("keys", i + 1)["leaf"]).alias("around"),
    ))
    lines = keyed.select("doc_id", "text_id", F.inline(beside)).where("able").drop("able").checkpoint()

    varied = lines.select("leaf", "around").distinct().groupBy("leaf").agg(F.count("*").alias("n"))
    leaves = varied.where(F.col("n") >= MIN_SURROUNDINGS).select("leaf").checkpoint()
    inside = lines.join(broadcast_if_small(leaves, 16), "leaf").checkpoint()

    counts = inside.groupBy("leaf", "line").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row")).alias("seen"))
    counts = counts.select("leaf", "line", "n", F.col("seen.doc_id").alias("seen_id"), "seen.row").checkpoint()
    heads = counts.groupBy("leaf").agg(F.max(F.struct("n", "line")).alias("top")).select("leaf", F.col("top.line").alias("head"))
    # The wording of a line is read from one document that has it; each text is split once.
    sources = counts.select(F.col("seen_id").alias("source_id")).distinct().checkpoint()
    wordings = docs.join(broadcast_if_small(sources, 16), F.col("doc_id") == F.col("source_id"))
    wordings = wordings.select("source_id", F.posexplode(masked_lines(F.col("text"))).alias("at", "words"))
    worded = wordings.join(broadcast_if_small(counts, 48), (F.col("source_id") == F.col("seen_id")) & (F.col("at") == F.col("row")))
    worded = worded.select("leaf", "line", "words").where("xxhash64(words) = line").dropDuplicates(["leaf", "line"]).checkpoint()
    models = worded.join(heads, "leaf").where("line = head").select("leaf", "head", F.col("words").alias("model"))
    pairs = F.arrays_zip(F.split("words", " ").alias("a"), F.split("model", " ").alias("b"))
    agreeing = F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) >= MIN_AGREEMENT * F.size(pairs)
    templates = worded.join(models, "leaf").select("leaf", "line", F.xxhash64("leaf", F.when(agreeing, F.col("head")).otherwise(F.col("line"))).alias("template")).checkpoint()

    placed = inside.join(broadcast_if_small(templates, 32), ["leaf", "line"])
    surroundings = placed.select("template", "around").distinct().groupBy("template").agg(F.count("*").alias("places"))
    different = placed.select("template", "text_id").distinct().groupBy("template").agg(F.count("*").alias("texts"))
    recurring = surroundings.join(different, "template").where((F.col("places") >= MIN_SURROUNDINGS) & (2 * F.col("places") >= F.col("texts")))
    furniture = templates.join(recurring, "template").select("leaf", "line").checkpoint()
    drops = (
        inside.join(broadcast_if_small(furniture, 24), ["leaf", "line"])
        .groupBy(F.col("doc_id").alias("drop_id")).agg(F.collect_set("line").alias("drop_lines")).checkpoint()
    )

    joined = docs.join(broadcast_if_small(drops, 8 * F.size("drop_lines") + 40), docs["doc_id"] == drops["drop_id"], "left")
    original = F.split(docs["text"], "\n")
    pairs = F.arrays_zip(original.alias("line"), masked_lines(docs["text"]).alias("masked"))
    kept = F.filter(pairs, lambda p: ~F.array_contains(drops["drop_lines"], F.xxhash64(p["masked"])))
    text = F.when(drops["drop_lines"].isNull(), docs["text"]).otherwise(F.array_join(F.transform(kept, lambda p: p["line"]), "\n"))
    columns = [text.alias(c) if c == "text" else docs[c] for c in docs.columns if c != dropped]
    if dropped:
        columns.append(F.coalesce(F.size(original) - F.size(F.split(text, "\n")), F.lit(0)).alias(dropped))
    return joined.select(*columns)
