"""Allow or block verdicts for page addresses.

A short list of rules decides first.  All other addresses are judged by logistic regression
on hashed character n-grams of host and path, trained from a small table of labelled
addresses (``url_labels.csv``).
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.sources.snapshots import scratch_root

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 15


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case (A-Z)."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the address's or above it and whose path starts the address's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of both parts, marked with the part they come from."""

    def cut(text: Column, mark: str) -> list[Column]:
        return [
            F.when(
                F.length(text) >= n,
                F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, n))),
            ).otherwise(F.array().cast("array<string>"))
            for n in GRAM_SIZES
        ]

    return F.concat(*cut(F.concat(F.lit("."), host, F.lit(".")), "h"), *cut(path, "p"))


def train(spark: SparkSession) -> PipelineModel:
    """Fit the model to the labelled addresses that come with the library.

    The model is written to ``spark.checkpoint.dir`` and read again, which leaves its training
    summary behind: that one holds the session, which tasks can't always be sent.
    """
    lines = files(__package__).joinpath("url_labels.csv").read_text(encoding="utf-8").splitlines()[1:]
    rows = [(url, float(label == "block")) for label, url in (line.split(",", 1) for line in lines if line)]
    labelled = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    labelled = labelled.withColumn("grams", _grams(host_of(F.col("url")), path_of(F.col("url"))))
    stages = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]
    path = scratch_root(spark, "url-model")
    Pipeline(stages=stages).fit(labelled).write().save(path)
    return PipelineModel.load(path)


def judge(pages: DataFrame, model: PipelineModel, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict``.

    A null address, and one without ``://``, has an empty host and path, which no rule fits.
    """
    rules = RULES if rules is None else rules
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = model.transform(parts.withColumn("grams", _grams(F.col("host"), F.col("path"))))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    for name, said in rules.items():
        verdict = F.when(F.col("rule") == name, said).otherwise(verdict)
    return scored.withColumn("rule", rule).select("page_id", "host", "path", "rule", verdict.alias("verdict"))
