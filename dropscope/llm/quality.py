"""Quality rules for documents, with lines that a host repeats over many documents.

Everything here is built from DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct documents of one host that may share a line.
SHARED_BY = 20
#: Share of a document's words that may stand in lines above that limit.
DEPLETED = 0.5
WINDOW = 8
LEAST_WORDS, MOST_REPEATED = 20, 30

_SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACES), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of eight words that occur twice or more in the same text."""
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(grams: Column) -> Column:
        def repeated(ranked: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(ranked, j)["h"] == x["h"], F.lit(False))
            return F.filter(ranked, lambda x, j: same(x, j - 1) | same(x, j + 1))

        ranked = F.sort_array(F.transform(grams, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        starts = F.sort_array(F.transform(let(ranked, repeated), lambda x: x["i"]))
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(starts, first, lambda sum_, i: F.struct(
            (sum_["n"] + F.least(F.lit(WINDOW), i - sum_["last"])).alias("n"), i.alias("last")))["n"]

    count = let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), lambda grams: F.when(
        F.size(F.array_distinct(grams)) < F.size(grams), covered(grams)).otherwise(0)))
    return F.when(F.size(words) > WINDOW, count).otherwise(0)


def repeated_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each whole text by doc_id; a null text has no words."""
    def measures(own: Column) -> Column:
        return F.struct(F.size(own).alias("n_words"), F.length(F.array_join(own, "")).alias("word_chars"),
                        repeated_words(own).alias("n_repeat_words"))

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", let(words(text), measures).alias("m"),
                          F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                          repeated_line_count(text).cast("long").alias("n_dup_lines"))
    return counted.select("doc_id", F.col("m.n_words").cast("long").alias("n_words"),
                          F.col("m.word_chars").cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
                          F.col("m.n_repeat_words").cast("long").alias("n_repeat_words"))


def line_key(line: Column) -> Column:
    """What a line is known by within its host: its letters, or all of it but white space if it has none."""
    content = F.when(line.rlike(r"\p{L}"), F.regexp_replace(F.lower(line), r"[^\p{L}]+", " ")).otherwise(
        F.trim(F.regexp_replace(line, _SPACES, " ")))
    return F.xxhash64("source", content)


def shared_lines(docs: DataFrame, shared_by: int = SHARED_BY) -> DataFrame:
    """The lines that more than ``shared_by`` documents of their host hold: doc_id, line and its words.

    Lines are compared by a hash of their letters, so case, digits, spaces and marks
    don't count. Lines without letters are compared as they are, but for white space.
    Exact copies of a document count once, so a copied document doesn't turn its own
    text into boilerplate. Rows without a host form one host together.
    """
    line = lambda x: F.struct(line_key(x).alias("line"),
                              F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    lines = (docs.select("doc_id", F.xxhash64("text").alias("content"), F.explode(F.transform(F.split("text", "\n"), line)).alias("l"))
             .select("doc_id", "content", "l.*").where("words > 0"))
    common = lines.groupBy("line").agg(F.count_distinct("content").alias("n")).where(F.col("n") > shared_by).select("line")
    return lines.join(common, "line")


def shared_line_words(docs: DataFrame, shared_by: int = SHARED_BY) -> DataFrame:
    """Words of each document in the lines that its host repeats."""
    return shared_lines(docs, shared_by).groupBy("doc_id").agg(F.sum("words").alias("n_shared_words"))


def without_shared_lines(docs: DataFrame, shared_by: int = SHARED_BY, depleted: float = DEPLETED) -> DataFrame:
    """``docs`` with the lines that their host repeats taken out of ``text``; depleted documents go.

    A document is depleted when more than a share ``depleted`` of its words is lost. Other columns
    and the order of lines stay. Texts without such lines, null ones among them, are left as they are.
    """
    shared = shared_lines(docs, shared_by).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    own = shared.select(F.col("doc_id").alias("_shared_id"), F.col("lines").alias("_shared"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_shared", line_key(x))), "\n")
    count = lambda text: F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    cleaned = (docs.join(own, F.col("doc_id") == F.col("_shared_id"), "left")
               .withColumn("_left", F.when(F.col("_shared").isNull(), F.col("text")).otherwise(left)))
    lost = count(F.col("text")) - count(F.col("_left"))
    return (cleaned.where(F.col("_shared").isNull() | (lost <= depleted * count(F.col("text"))))
            .select(*[F.col("_left").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]))


def quality_verdicts(docs: DataFrame, shared_by: int = SHARED_BY, depleted: float = DEPLETED) -> DataFrame:
    """Measures and verdict of each document.

    ``base_failed``: fewer than 20 words, or over 30% of them in repeated runs.
    ``kept``: not failed, and at most a share ``depleted`` of its words is lost when
    lines that its host repeats are taken out. Rows that repeat an id share these losses.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (text_measures(docs).join(shared_line_words(docs, shared_by), "doc_id", "left")
            .withColumn("n_shared_words", F.coalesce("n_shared_words", F.lit(0)).cast("long"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_shared_words") <= depleted * F.col("n_words"))))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document; its source is the host."""
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
