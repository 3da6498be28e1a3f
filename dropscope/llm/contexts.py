"""Restaurants of a hierarchical Pitman-Yor model for the one or two words before a word.

The parent of a two-word context is the context of its last word, whose parent is
the word model. Each table opened in a restaurant is a customer of its parent.
Contexts, words and counts stay in Spark tables, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.llm.seating import STRENGTH, seat
from dropscope.llm.text import mix, slices, split_words


def grams(docs: DataFrame) -> DataFrame:
    """The words of each text with what stands before them: doc_id, pair (hash of two words), before, word and uses.

    The end of a text is a word with hash 0; it also stands before the first word.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in slices(batches):
            words = split_words(whole, lower=True)
            sizes = np.diff(words.first)
            text = np.repeat(np.arange(len(batch)), sizes + 1)
            word = np.zeros(len(text), np.uint64)
            word[np.arange(len(words.hashes)) + np.repeat(np.arange(len(batch)), sizes)] = words.hashes
            before = np.append(np.uint64(0), word[:-1])
            second = np.append(np.uint64(0), before[:-1])
            second[words.first[:-1] + np.arange(len(batch))] = 0
            pair = mix(second * np.uint64(0x9E3779B97F4A7C15) + before)
            _, at, uses = np.unique(mix(mix(pair + word) + text.astype(np.uint64)) ^ word, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text[at])), *[pa.array(x[at].view(np.int64)) for x in (pair, before, word)],
                 pa.array(uses)], ["doc_id", "pair", "before", "word", "uses"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, pair long, before long, word long, uses long")


def once_and_twice(counts: DataFrame) -> tuple[int, int]:
    return tuple(counts.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())


def discount_of(once: int, twice: int) -> float:
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def refilled(rows: DataFrame, discount: float, number: int) -> DataFrame:
    """``rows`` (n customers, ``open`` tables in the restaurant, ``parent`` probability) with their new tables ``t``."""
    def refill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, opened, parent = (batch.column(c).to_numpy().astype(float) for c in ("n", "open", "parent"))
            first, word = (batch.column(k).to_numpy().view(np.uint64) for k in (0, "word"))
            tables = seat(n, (STRENGTH + discount * opened) * parent, discount, mix(mix(first) + word + np.uint64(number)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables)], [*batch.schema.names, "t"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(refill, f"{schema}, t double")


class Contexts:
    """Seatings of all contexts; ``keep`` writes a table and reads it back."""

    def __init__(self, counts: DataFrame, keep: Callable[[DataFrame], DataFrame]):
        """Start from ``counts`` (pair, before, word, n) with one table for each word of a context."""
        self.keep = keep
        self.pairs = counts.withColumns({"t": F.lit(1.0), "mean": F.lit(0.0)})
        self.singles = keep(counts.groupBy("before", "word").agg(F.count("*").cast("double").alias("n"))
                            .withColumns({"t": F.lit(1.0), "mean_n": F.lit(0.0), "mean": F.lit(0.0)}))
        self.sizes = [*once_and_twice(counts), *once_and_twice(self.singles)]
        self.discounts = discount_of(*self.sizes[:2]), discount_of(*self.sizes[2:])

    def customers(self) -> DataFrame:
        """The tables that send their word to the word model: word and n."""
        return self.singles.groupBy("word").agg(F.sum("t").cast("long").alias("n"))

    def sweep(self, words: DataFrame, number: int, share: float) -> None:
        """Seat all contexts anew, given the word model's ``words`` (word, chance); ``share`` is the sweep's weight in the means."""
        of_two, of_one = self.discounts
        rated = self.keep(_rated(self.singles, "before", "n", "t", of_one, words.select("word", F.col("chance").alias("parent")), ["word"]))
        opened = self.keep(self.pairs.groupBy("pair").agg(F.sum("t").alias("open")))
        found = (self.pairs.drop("t").join(opened, "pair")
                 .join(rated.select("before", "word", F.col("chance").alias("parent")), ["before", "word"])
                 .select("pair", "before", "word", "n", "mean", "open", "parent"))
        self.pairs = self.keep(refilled(found, of_two, number).select(
            "pair", "before", "word", "n", "t", (F.col("mean") + share * F.col("t")).alias("mean")))
        sent = self.pairs.groupBy("before", "word").agg(F.sum("t").alias("n"))
        found = sent.join(rated.drop("n", "t", "chance"), ["before", "word"])
        self.singles = self.keep(refilled(found, of_one, number).select(
            "before", "word", "n", "t", (F.col("mean_n") + share * F.col("n")).alias("mean_n"),
            (F.col("mean") + share * F.col("t")).alias("mean")))

    def log10(self, uses: DataFrame, words: DataFrame, unknown: float) -> DataFrame:
        """Add ``chance``, the log10 probability of each row of ``grams``, by the mean seating of the kept sweeps."""
        of_two, of_one = self.discounts
        parent = lambda rows: rows.withColumnRenamed("chance", "parent")
        one = self.keep(_rated(self.singles, "before", "mean_n", "mean", of_one, parent(words), ["word"]).select("before", "word", "chance"))
        two = self.keep(_rated(self.pairs, "pair", "n", "mean", of_two, parent(one), ["before", "word"]).select("pair", "word", "chance"))
        joined = self.keep(uses.join(two, ["pair", "word"], "left"))
        back_two = self.keep(_back(self.pairs, "pair", "n", "mean", of_two).select("pair", F.col("back").alias("back_two")))
        back_one = self.keep(_back(self.singles, "before", "mean_n", "mean", of_one).select("before", F.col("back").alias("back_one")))
        new = (joined.where("chance IS NULL").drop("chance").join(back_two, "pair", "left").join(back_one, "before", "left")
               .join(one.withColumnRenamed("chance", "one"), ["before", "word"], "left")
               .join(words.select("word", F.col("chance").alias("alone")), "word", "left"))
        one_word = F.coalesce("one", F.coalesce("back_one", F.lit(1.0)) * F.coalesce("alone", F.lit(unknown)))
        new = new.withColumn("chance", F.coalesce("back_two", F.lit(1.0)) * one_word).select(joined.columns)
        return joined.where("chance IS NOT NULL").unionByName(new).withColumn("chance", F.log10("chance"))


def _back(rows: DataFrame, context: str, n: str, tables: str, discount: float) -> DataFrame:
    """Of each context: its tables (``open``), its customers with the strength (``room``) and the share that the parent gets."""
    sums = rows.groupBy(context).agg(F.sum(tables).alias("open"), (F.sum(n) + STRENGTH).alias("room"))
    return sums.withColumn("back", (STRENGTH + discount * F.col("open")) / F.col("room"))


def _rated(rows: DataFrame, context: str, n: str, tables: str, discount: float, parents: DataFrame, keys: list[str]) -> DataFrame:
    """Add to each word of a context its probability, ``chance``, and what that depends on."""
    chance: Column = (F.col(n) - discount * F.col(tables)) / F.col("room") + F.col("back") * F.col("parent")
    return (rows.join(_back(rows, context, n, tables, discount), context).join(parents, keys)
            .withColumn("chance", chance).drop("room", "back"))
