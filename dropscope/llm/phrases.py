"""Phrases whose words stand together more often than apart, per language.

Texts are cut into pieces at punctuation and line ends. Words are counted first; a word
that is too rare for any phrase then ends a piece. Each task puts the pieces of some
million words into an index that can extend a phrase by a word on either side and counts
all phrases of two and three words. The counts are dealt by phrase into buckets, a row for
each bucket and index, and those of a bucket are added up together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropscope.llm.text import Words, byte_view, mix, slices, split_words
from dropscope.session import scratch_path

#: Words of the longest phrase, its least count, and the share (%) of a phrase's uses in a longer one that drops it.
LONGEST, LEAST_COUNT, MOST_INSIDE = 3, 10, 50
#: Phrases reported for each language.
REPORTED = 2000
#: Words that get a short number; more frequent ones come first. All others are counted under their hashes.
NUMBERED = 1 << 20
#: Words of one index.
INDEX_WORDS = 1 << 19
#: Words of the texts for each bucket of phrase counts, and the least number of buckets.
BUCKET_WORDS, LEAST_BUCKETS = 1 << 18, 64

_BITS = 21
_BREAKS = np.zeros(256, bool)
_BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Ranges:
    """Phrases of equal length: their words, uses, and where they start in the forward and the backward order."""

    words: np.ndarray
    sizes: np.ndarray
    forward: np.ndarray
    backward: np.ndarray


class Side:
    """Places of a text in the order of the words that follow, and the word before each place.

    ``ids`` holds word numbers from 1, and 0 at the start, at the end and between pieces.
    Only as many words count for the order as the longest phrase has.
    """

    def __init__(self, ids: np.ndarray):
        key, inside = np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
        for k in range(LONGEST):
            ahead = np.zeros(len(ids), np.int64)
            ahead[:len(ids) - k] = ids[k:]
            inside &= ahead > 0
            key = key << _BITS | np.where(inside, ahead, 0)
        order = np.argsort(key, kind="stable")
        self.before = ids[order - 1]

    @cached_property
    def steps(self) -> np.ndarray:
        """The place that starts one word earlier, for each place."""
        out = np.empty(len(self.before), np.int64)
        out[np.argsort(self.before, kind="stable")] = np.arange(len(self.before))
        return out


class TwoWayIndex:
    """Finds the words that stand before or after a phrase, with counts, from the phrase's ranges alone."""

    def __init__(self, ids: np.ndarray):
        self.counts = np.bincount(ids)
        self.sides = Side(ids), Side(ids[::-1])

    def words(self) -> Ranges:
        """All single words."""
        found = np.flatnonzero(self.counts[1:]) + 1
        starts = np.cumsum(self.counts)[found - 1]
        return Ranges(found[:, None], self.counts[found], starts, starts)

    def extended(self, phrases: Ranges, left: bool, last: bool = False) -> Ranges:
        """Each phrase with each word that occurs before it (``left``) or after it; ``last`` leaves out the new ranges."""
        side = self.sides[0 if left else 1]
        own, other = (phrases.forward, phrases.backward) if left else (phrases.backward, phrases.forward)
        first = np.cumsum(phrases.sizes) - phrases.sizes
        owner = np.repeat(np.arange(len(own)), phrases.sizes)
        places = np.arange(len(owner)) + (own - first)[owner]
        key = owner << _BITS | side.before[places]
        order = np.argsort(key, kind="stable")
        key = key[order]
        at = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(at, len(key)))
        word = key[at] & ((1 << _BITS) - 1)
        at, sizes, word = at[word > 0], sizes[word > 0], word[word > 0]
        whose = owner[order[at]]
        words = np.column_stack([word, phrases.words[whose]] if left else [phrases.words[whose], word])
        if last:
            return Ranges(words, sizes, at[:0], at[:0])
        moved, kept = side.steps[places[order[at]]], other[whose] + at - first[whose]
        return Ranges(words, sizes, *((moved, kept) if left else (kept, moved)))


def phrase_counts(ids: np.ndarray) -> Iterator[Ranges]:
    """All phrases of two and of three words within the pieces of ``ids``, with their counts."""
    index = TwoWayIndex(ids)
    pairs = index.extended(index.words(), left=True)
    yield pairs
    yield index.extended(pairs, left=False, last=True)


def _words_of(batch: pa.RecordBatch, whole: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of some texts, a negative key for each that tells word and language, and its language's place."""
    words = split_words(whole, lower=True, separators=_BETWEEN)
    lang = batch.column("lang").dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in lang.dictionary.to_pylist()], np.uint64)
    place = np.repeat(lang.indices.to_numpy(), np.diff(words.first))
    keys = mix(words.hashes + seeds[place]) | np.uint64(1 << 63)
    return words, keys.view(np.int64), place


def _plain(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of each language: lang, key, word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in slices(batches):
            words, keys, place = _words_of(batch, whole)
            found, at, n = np.unique(keys, return_index=True, return_counts=True)
            data = _LOWER[byte_view(whole)[0]].tobytes()
            texts = [data[s:e] for s, e in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
            langs = batch.column("lang").dictionary_encode().dictionary.take(pa.array(place[at]))
            yield pa.RecordBatch.from_arrays(
                [langs, pa.array(found), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n)], ["lang", "key", "word", "n"])

    rows = _plain(docs).mapInArrow(count, "lang string, key long, word string, n long")
    return rows.groupBy("lang", "key").agg(F.min("word").alias("word"), F.sum("n").alias("n"))


def _numbered(words: DataFrame, most: int) -> tuple[np.ndarray, bool]:
    """Sorted keys of the most frequent words, ``most`` at most, and whether no word is left out."""
    # One row for each doubling of the count.
    steps = words.groupBy(F.floor(F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    total, least = 0, None
    for step, count in steps:
        if total + count > most:
            break
        total, least = total + count, step
    if least is None:
        return np.zeros(0, np.int64), not steps
    chosen = words.where(F.floor(F.log2("n")) >= least).select("key").toArrow()["key"].to_numpy()
    return np.sort(chosen), total == sum(count for _, count in steps)


def _pieces(batch: pa.RecordBatch, whole: pa.Array, known: np.ndarray, complete: bool) -> np.ndarray:
    """The words of some texts as numbers, with 0 between pieces.

    ``known`` holds the keys of numbered words. If it is ``complete``, all other words are
    rare and end a piece; otherwise they keep their keys.
    """
    words, keys, _ = _words_of(batch, whole)
    at = np.searchsorted(known, keys)
    hit = np.append(known, 0)[at] == keys
    ids = np.where(hit, at + 1, 0 if complete else keys)
    breaks = np.searchsorted(np.flatnonzero(_BREAKS[byte_view(whole)[0]]), words.starts)
    first = np.ones(len(ids), bool)
    first[1:] = breaks[1:] != breaks[:-1]
    first[words.first[:-1][words.first[:-1] < len(ids)]] = True
    out = np.zeros(len(ids) + int(first.sum()), np.int64)
    out[np.arange(len(ids)) + np.cumsum(first)] = ids
    needed = np.ones(len(out), bool)
    needed[1:] = (out[1:] != 0) | (out[:-1] != 0)
    return out[needed]


def bucketed(phrases: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Deal phrases into buckets by their words: the number of each bucket in use, and its columns as bytes.

    ``phrases`` has a column for each phrase, with its count in the last row.
    """
    key = np.zeros(phrases.shape[1], np.uint64)
    for row in phrases[:-1]:
        key = mix(key + row.view(np.uint64))
    bucket = (key % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    dealt = phrases[:, order]
    cuts = [*np.flatnonzero(np.diff(bucket[order], prepend=buckets)).tolist(), len(order)]
    for start, end in pairwise(cuts):
        yield int(bucket[order[start]]), dealt[:, start:end].tobytes()


def summed(parts: list[bytes], rows: int) -> np.ndarray:
    """Put columns of ``rows`` rows from ``bucketed`` together and add up the counts of equal phrases."""
    phrases = np.concatenate([np.frombuffer(part, np.int64).reshape(rows, -1) for part in parts], axis=1)
    phrases = phrases[:, np.argsort(phrases[0]) if rows == 2 else np.lexsort(phrases[:-1])]
    first = np.ones(phrases.shape[1], bool)
    first[1:] = (phrases[:-1, 1:] != phrases[:-1, :-1]).any(axis=0)
    at = np.flatnonzero(first)
    return np.vstack([phrases[:-1, at], np.add.reduceat(phrases[-1], at)])


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST_COUNT, numbered: int = NUMBERED,
                     index_words: int = INDEX_WORDS) -> DataFrame:
    """Phrases of two and three words with ``least`` uses or more: w1, w2, w3 (0 for two words), n.

    ``words`` has the keys and counts of all words that are as frequent. Three short numbers
    are packed into one, which keeps the exchanged rows small.
    """
    keys, complete = _numbered(words, numbered)
    known = docs.sparkSession.sparkContext.broadcast(keys)
    buckets = max(LEAST_BUCKETS, (words.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS)

    def counted(ids: np.ndarray) -> Iterator[np.ndarray]:
        names = np.unique(ids[ids != 0])
        local = np.where(ids != 0, np.searchsorted(names, ids) + 1, 0)
        for found in phrase_counts(np.concatenate([[0], local, [0]])):
            out = np.zeros((LONGEST + 1, len(found.sizes)), np.int64)
            out[:found.words.shape[1]] = names[found.words - 1].T
            out[LONGEST] = found.sizes
            yield out

    def rows(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        ids, overlap = np.concatenate(held), LONGEST - 1
        for start in range(0, len(ids), index_words):
            tables = [*counted(ids[max(0, start - overlap):start + index_words])]
            if start and ids[start - overlap:start].all():
                # Both indexes have counted this pair.
                tables.append(np.array([[*ids[start - overlap:start], 0, -1]]).T)
            for table in tables:
                short = np.all(table[:LONGEST] >= 0, axis=0)
                w1, w2, w3, n = table[:, short]
                for part in (np.stack([w1 << 2 * _BITS | w2 << _BITS | w3, n]), table[:, ~short]):
                    if dealt := [*bucketed(part, buckets)]:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([b for b, _ in dealt], pa.int64()), pa.array([len(part)] * len(dealt), pa.int64()),
                             pa.array([x for _, x in dealt], pa.binary())], ["bucket", "width", "phrases"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch, whole in slices(batches):
            held.append(_pieces(batch, whole, known.value, complete))
            size += len(held[-1])
            if size >= index_words:
                yield from rows(held)
                held, size = [], 0
        if size:
            yield from rows(held)

    def add(bucket: pa.Table) -> pa.Table:
        found = summed([x.as_buffer() for x in bucket.column("phrases")], bucket.column("width")[0].as_py())
        found = found[:, found[-1] >= least]
        if len(found) == 2:
            a, n = found
            found = np.stack([a >> 2 * _BITS, a >> _BITS & (1 << _BITS) - 1, a & (1 << _BITS) - 1, n])
        names = np.concatenate([[0], known.value])
        w = [np.where(x > 0, names[np.maximum(x, 0)], x) for x in found[:-1]]
        return pa.table([*map(pa.array, w), pa.array(found[-1])], ["w1", "w2", "w3", "n"])

    return (_plain(docs).mapInArrow(count, "bucket long, width long, phrases binary").groupBy("bucket", "width")
            .applyInArrow(add, "w1 long, w2 long, w3 long, n long"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, inside: int = MOST_INSIDE, reported: int = REPORTED,
                 numbered: int = NUMBERED, index_words: int = INDEX_WORDS) -> DataFrame:
    """The phrases of each language whose parts attract each other most: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has the columns text and lang; other columns are ignored, and so are null texts.
    A null language is called ``und``. Letters A-Z count as small ones. A phrase has two or
    three words of one piece and ``least`` uses or more (a). It is cut where the score
    1,000,000 * a * a / (l * r) is lowest, l and r being the uses of the two parts; n is the
    number of all words of the language. A phrase is dropped if a longer one holds it in
    ``inside``% of its uses or more. Equal scores are ordered by a, then by the phrase.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrases")
    word_counts(docs).write.parquet(f"{path}/words")
    every = spark.read.parquet(f"{path}/words")
    words = every.where(F.col("n") >= least)
    frequent_phrases(docs, words, least, numbered, index_words).write.parquet(f"{path}/phrases")
    found = spark.read.parquet(f"{path}/phrases")
    pairs, triples = found.where("w3 = 0").drop("w3"), found.where("w3 != 0")

    def looked_up(rows: DataFrame, key: str, number: str) -> DataFrame:
        """Adds the count and the text of the word in column ``key``."""
        return rows.join(words.select(F.col("key").alias(key), F.col("n").alias(f"n{number}"), F.col("word").alias(f"word{number}"),
                                      F.col("lang").alias(f"lang{number}")), key)

    longer = (triples.select(F.explode(F.array(F.struct("w1", "w2", "n"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n"))).alias("p"))
              .groupBy("p.w1", "p.w2").agg(F.max("p.n").alias("longer")))
    kept = pairs.join(longer, ["w1", "w2"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("n")))
    two = looked_up(looked_up(kept, "w1", "1"), "w2", "2").select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("n").alias("a"),
        F.array(F.struct(F.col("n1").alias("l"), F.col("n2").alias("r"))).alias("cuts"))

    start = pairs.select("w1", "w2", F.col("n").alias("n12"))
    end = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n23"))
    whole = triples.join(start, ["w1", "w2"]).join(end, ["w2", "w3"])
    three = looked_up(looked_up(looked_up(whole, "w1", "1"), "w2", "2"), "w3", "3").select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.col("n").alias("a"),
        F.array(F.struct(F.col("n1").alias("l"), F.col("n23").alias("r")), F.struct(F.col("n12").alias("l"), F.col("n3").alias("r"))).alias("cuts"))

    # Whole numbers of up to 38 digits; DIV drops the fraction.
    score = "CAST(1000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) DIV (CAST(x.l AS DECIMAL(19,0)) * CAST(x.r AS DECIMAL(19,0)))"
    best = F.expr(f"array_min(transform(cuts, (x, k) -> struct({score} AS score, k AS k, x.l AS l, x.r AS r)))")
    ranked = two.unionByName(three).withColumn("best", best).select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    total = every.groupBy("lang").agg(F.sum("n").alias("n"))
    return first.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 2000 phrases of each language of the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
