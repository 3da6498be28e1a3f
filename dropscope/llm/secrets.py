"""Secrets in texts: candidates by shape, false positives removed by a random forest.

The forest judges a candidate by its length, its changes between kinds of
characters, how much of it is made of dictionary words, its path and the words
around it. It learns from findings that people have labelled.

Everything here is built from DataFrame functions and Spark's own forest, so it
runs inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropscope.llm.quality import let, words
from dropscope.session import scratch_path

#: A candidate: at least this many characters of a key alphabet, with a digit.
LEAST_LENGTH = 16
_KEY = rf"([A-Za-z0-9+/_.\-]{{{LEAST_LENGTH},}})"
#: Occurrences that make a word part of the dictionary.
DICTIONARY_USES = 25

NUMBERS = ["length", "digits", "capitals", "changes", "variety", "coverage"]


def candidates(docs: DataFrame) -> DataFrame:
    """Strings that could be secrets: doc_id, path, position (word), place (in the word), value and the words around it.

    A word may hold several, as in an address or a line of settings without spaces;
    ``place`` numbers its runs of key characters. A name before the value in the same
    word, as in ``name=value``, counts as a word before it. Null texts have none.
    """
    def shapes(own):
        likely = F.filter(F.sequence(F.lit(0), F.size(own)), lambda i: (F.length(F.get(own, i)) >= LEAST_LENGTH)
                          & F.get(own, i).rlike(_KEY) & F.get(own, i).rlike("[0-9]"))
        return F.transform(likely, lambda i: F.struct(
            i.alias("position"), F.get(own, i).alias("word"),
            F.concat_ws(" ", F.get(own, i - 2), F.get(own, i - 1)).alias("before"), F.get(own, i + 1).alias("after")))

    def values(runs, between):
        # The run before a value is its name, unless it could be a value itself.
        name = lambda k: F.when(~F.get(runs, k - 1).rlike("[0-9]"), F.get(runs, k - 1))
        found = F.transform(runs, lambda value, k: F.struct(
            k.alias("place"), value.alias("value"), F.concat_ws(" ", name(k), F.get(between, k)).alias("name")))
        return F.filter(found, lambda x: x["value"].rlike("[0-9]"))

    found = docs.where("text IS NOT NULL").select("doc_id", F.col("source").alias("path"), F.explode(let(words(F.col("text")), shapes)).alias("c"))
    runs, between = F.regexp_extract_all("c.word", F.lit(_KEY), F.lit(1)), F.split("c.word", _KEY)
    each = found.select("doc_id", "path", "c", F.explode(let(runs, lambda r: let(between, lambda b: values(r, b)))).alias("v"))
    around = F.concat_ws(" ", "c.before", "v.name", "c.after")
    return each.select("doc_id", "path", "c.position", "v.place", "v.value",
                       F.array_remove(F.split(F.lower(around), r"[^\p{L}]+"), "").alias("around"))


def dictionary(docs: DataFrame, uses: int = DICTIONARY_USES) -> DataFrame:
    """Words of three letters or more that occur at least ``uses`` times in all texts."""
    every = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("piece")).where("length(piece) >= 3")
    return every.groupBy("piece").agg(F.count("*").alias("n")).where(F.col("n") >= uses).select("piece")


def described(found: DataFrame, known: DataFrame) -> DataFrame:
    """Add the numbers that the forest looks at; ``known`` is the dictionary."""
    size = F.length("value")
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / size
    pieces = (found.select("value").distinct()
              .select("value", F.explode(F.split(F.lower("value"), "[^a-z]+")).alias("piece")).where("length(piece) >= 3"))
    covered = pieces.join(known, "piece").groupBy("value").agg(F.sum(F.length("piece")).alias("covered"))
    return found.join(covered, "value", "left").select(
        *found.columns, size.cast("double").alias("length"), share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"),
        share("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])").alias("changes"),
        (F.size(F.array_distinct(F.split("value", ""))) / size).alias("variety"),
        (F.coalesce("covered", F.lit(0)) / size).alias("coverage"),
        F.split(F.lower(F.coalesce("path", F.lit(""))), "[/._-]+").alias("steps"))


def train(labelled: DataFrame, trees: int = 30, depth: int = 8) -> PipelineModel:
    """Fit the forest on described candidates with a ``label`` of 1 (a secret) or 0."""
    stages = [HashingTF(inputCol="around", outputCol="context", numFeatures=256, binary=True),
              HashingTF(inputCol="steps", outputCol="folders", numFeatures=64, binary=True),
              VectorAssembler(inputCols=[*NUMBERS, "context", "folders"], outputCol="features"),
              RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, featureSubsetStrategy="0.3")]
    return Pipeline(stages=stages).fit(labelled)


def scan(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Judge every candidate in ``docs`` by a forest trained on ``findings`` (doc_id, position, place, label).

    Without a place, a label holds for all candidates of the word.
    Returns doc_id, position, a SHA-256 of the value, its length, the probability of
    a secret and ``is_secret``. Findings that match no candidate teach nothing. When no
    label of 1 matches, there is no forest, and every candidate counts as a secret with
    probability 1. Rows without an id are scanned but can't be labelled.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "secrets")
    candidates(docs).write.parquet(f"{path}/candidates")
    described(spark.read.parquet(f"{path}/candidates"), dictionary(docs)).write.parquet(f"{path}/described")
    found = spark.read.parquet(f"{path}/described")
    keys = [c for c in ("doc_id", "position", "place") if c in findings.columns]
    labels = findings.select(*keys, F.col("label").cast("double").alias("label")).dropna().dropDuplicates(keys)
    # The forest passes over its training rows many times, so they are worked out once.
    found.join(labels, keys).write.parquet(f"{path}/labelled")
    labelled = spark.read.parquet(f"{path}/labelled")
    if labelled.where("label = 1").take(1):
        judged = train(labelled).transform(found).withColumn("probability", F.get(vector_to_array("probability"), F.lit(1)))
    else:
        judged = found.withColumn("probability", F.lit(1.0))
    return judged.select("doc_id", "position", F.sha2("value", 256).alias("value_sha256"), F.col("length").cast("int").alias("length"),
                         "probability", (F.col("probability") >= 0.5).alias("is_secret"))
