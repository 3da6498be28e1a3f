"""Removal of repeated passages by relative Lempel-Ziv parsing of the corpus against itself.

Every document is parsed into factors: stretches copied from text that starts
earlier in the corpus, and literal words between them. The reference is all earlier
text, indexed in blocks of ``window`` words: the index leads from a block to the
first place that holds it. A factor begins at a block with an earlier copy and goes
on for as long as the text at that place goes on alike. At its end the parser looks up
the next block anew, so passages that span two factors are found as well.

Documents are compared by the first places of their blocks, not word by word: two blocks
are equal if their first places are. Neighbouring blocks mostly have neighbouring first
places, so a stretch of them takes one row.

Only blocks that can occur twice are indexed. Of the short word sequences in a
block, the one with the smallest hash is its anchor; equal blocks have equal
anchors, and blocks whose anchor occurs in one document only are left out.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropscope.llm.steps import written
from dropscope.llm.text import Words, slices, split_words, window_minima
from dropscope.session import materialize, scratch_path

WINDOW_WORDS = 20
ANCHOR_WORDS = 6

FACTOR = {"start": pa.int32(), "length": pa.int32(), "source": pa.int64()}
FACTORS = "array<struct<start:int,length:int,source:long>>"

STRETCH = {"start": pa.int32(), "count": pa.int32(), "source": pa.int64(), "place": pa.int32()}
STRETCHES = "array<struct<start:int,count:int,source:long,place:int>>"
#: Neighbouring blocks whose first places are neighbours too: first block, number of blocks, document and place of the first one.
Stretch = tuple[int, int, int, int]


def block_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the anchor of every block of ``window`` words within one text."""
    size = min(ANCHOR_WORDS, window)
    at, hashes = words.grams(size)
    width = window - size + 1
    if len(at) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = words.text_of(at[:len(at) - width + 1]) == words.text_of(at[width - 1:])
    return at[:len(at) - width + 1][inside], window_minima(hashes, width)[inside]


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in slices(batches):
            words = split_words(whole)
            at, anchors = block_anchors(words, window)
            owner = words.text_of(at)
            new = np.ones(len(at), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner[new])),
                                              pa.array(anchors[new].view(np.int64))], ["doc_id", "anchor"])

    return docs.mapInArrow(find, "doc_id long, anchor long")


def _blocks(docs: DataFrame, window: int) -> DataFrame:
    """The blocks of documents (doc_id, text, anchors) whose anchor is among the given ones."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in slices(batches):
            words = split_words(whole)
            at, anchors = block_anchors(words, window)
            lists = batch.column("anchors")
            cuts = np.searchsorted(at, words.first)
            keep = np.zeros(len(at), bool)
            for k in range(len(batch)):
                given = lists[k].values.to_numpy().view(np.uint64)
                keep[cuts[k]:cuts[k + 1]] = np.isin(anchors[cuts[k]:cuts[k + 1]], given)
            at = at[keep]
            owner = words.text_of(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.spans(at, at + window).view(np.int64)), batch.column("doc_id").take(pa.array(owner)),
                 pa.array((at - words.first[owner]).astype(np.int32))], ["block", "doc_id", "start"])

    return docs.mapInArrow(find, "block long, doc_id long, start int")


def stretches(starts: np.ndarray, sources: np.ndarray, places: np.ndarray) -> list[Stretch]:
    """Join neighbouring blocks of a text whose first places are neighbours."""
    starts, one = np.unique(starts, return_index=True)
    sources, places = sources[one], places[one]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(places) != 1) | (sources[1:] != sources[:-1])
    at = np.flatnonzero(new)
    return list(zip(starts[at].tolist(), np.diff(np.append(at, len(starts))).tolist(), sources[at].tolist(), places[at].tolist()))


def with_repeats(copied: list[Stretch], starts: np.ndarray, places: np.ndarray, doc_id: int) -> list[Stretch]:
    """Add the blocks that occur further up in the same text to those with a copy in another document."""
    known = np.array(copied, np.int64).reshape(-1, 4)
    within = np.arange(known[:, 1].sum()) - np.repeat(np.cumsum(known[:, 1]) - known[:, 1], known[:, 1])
    each = np.repeat(known, known[:, 1], axis=0)
    return stretches(np.concatenate([each[:, 0] + within, starts]), np.concatenate([each[:, 2], np.full(len(starts), doc_id)]),
                     np.concatenate([each[:, 3] + within, places]))


def parse(copied: list[Stretch], window: int, others: dict[int, list[Stretch]]) -> list[tuple[int, int, int]]:
    """Greedy factors (start, length, source) of a text, given its blocks that have an earlier copy.

    ``others`` holds the same of the documents copied from. Their remaining blocks are
    first places themselves.
    """
    factors, k, done = [], 0, 0
    while k < len(copied):
        start, source, place = copied[k][0] + done, copied[k][2], copied[k][3] + done
        reference, end = others.get(source, []), start
        while k < len(copied) and copied[k][0] + done == end:
            here, there = (copied[k][2], copied[k][3] + done), place + end - start
            after = bisect_right(reference, there, key=lambda x: x[0])
            room = reference[after][0] - there if after < len(reference) else copied[k][1]
            first = source, there
            if after and there < sum(reference[after - 1][:2]):
                begin, count, *origin = reference[after - 1]
                first, room = (origin[0], origin[1] + there - begin), begin + count - there
            if here != first:
                break
            step = min(room, copied[k][1] - done)
            end, done = end + step, done + step
            if done == copied[k][1]:
                k, done = k + 1, 0
        factors.append((start, end - start + window - 1, source))
    return factors


def _stretches(blocks: DataFrame) -> DataFrame:
    """The stretches of each document (doc_id, stretches) that are copied from earlier text."""
    first = (blocks.groupBy("block").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
             .where("first.doc_id < last").select("block", F.col("first.doc_id").alias("source"), F.col("first.start").alias("place")))
    copied = (blocks.join(first, "block").where("doc_id > source OR start > place").groupBy("doc_id")
              .agg(*[F.collect_list(c).alias(c) for c in ("start", "source", "place")]))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [batch.column(c) for c in ("start", "source", "place")]
            found = [stretches(*[x[k].values.to_numpy() for x in lists]) for k in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _structs(found, STRETCH)], ["doc_id", "stretches"])

    return copied.mapInArrow(join, f"doc_id long, stretches {STRETCHES}")


def _references(found: DataFrame) -> DataFrame:
    """What the parser must know of other documents: doc_id and ``others``, the stretches of those it copies from.

    Only texts where one stretch follows another without a gap need it; elsewhere a
    factor ends with its stretch.
    """
    touching = F.exists(F.sequence(F.lit(1), F.size("stretches") - 1), lambda k: (
        F.get("stretches", k)["start"] == F.get("stretches", k - 1)["start"] + F.get("stretches", k - 1)["count"]))
    asked = (found.where(F.size("stretches") > 1).where(touching)
             .select("doc_id", F.explode(F.array_distinct("stretches.source")).alias("source")).where("doc_id <> source"))
    known = found.select(F.col("doc_id").alias("source"), "stretches")
    return asked.join(known, "source").groupBy("doc_id").agg(F.collect_list(F.struct("source", "stretches")).alias("others"))


def _structs(rows: list[list[tuple]], fields: dict[str, pa.DataType]) -> pa.ListArray:
    """Lists of tuples as an Arrow column of lists of structs."""
    parts = [pa.array([x[i] for row in rows for x in row], t) for i, t in enumerate(fields.values())]
    cuts = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(parts, list(fields)))


def _copies(docs: DataFrame) -> DataFrame:
    """Documents whose whole text equals that of one with a smaller id: doc_id and that ``original``.

    All they hold is copied from the original, so the parser needs to look at neither
    their blocks nor, for their sake, at those of the original.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"))
    first = keyed.groupBy("one", "two").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
    return materialize(keyed.join(first.where("original < last"), ["one", "two"]).where("doc_id > original")
                       .select("doc_id", "original").distinct())


def factorized(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Parse each document and cut out what is copied from earlier text.

    Returns doc_id, n_words, n_removed, ``factors`` (first word, length in words,
    and the document copied from) and ``text``: the words left, joined by spaces.
    A word goes if some block of ``window`` words around it also starts earlier: in
    a document with a smaller id, or further up in its own. Null texts have no
    words. Documents without an id are left out; rows that repeat an id are
    compared with other documents, not with each other.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    by_id = texts.repartition("doc_id").join(_copies(texts), "doc_id", "left")
    originals = by_id.where("original IS NULL").select("doc_id", "text")
    anchors = _anchors(originals, window)
    shared = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor"))
    known = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    path = scratch_path(docs.sparkSession, "passages")
    blocks = written(_blocks(originals.join(known, "doc_id"), window), f"{path}/blocks")
    found = written(_stretches(blocks), f"{path}/stretches")
    copied = found.join(_references(found), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in slices(batches):
            words = split_words(whole)
            at, hashes = words.grams(window)
            owner = words.text_of(at)
            order = np.lexsort((at, hashes, owner))
            new = np.ones(len(at), bool)
            new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
            first = np.empty(len(at), np.int64)
            first[order] = at[order[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]]
            again, origin = at[first != at], first[first != at]
            cuts = np.searchsorted(again, words.first)
            ids, originals, copied, others = (batch.column(c) for c in ("doc_id", "original", "stretches", "others"))
            removed, factors, left = [], [], []
            for k, text in enumerate(whole.cast(pa.large_binary()).to_pylist()):
                own = text.split()
                if originals[k].is_valid:
                    factors.append([(0, len(own), originals[k].as_py())] if len(own) >= window else [])
                else:
                    # Repeats within the text are looked up in the row itself, as other rows may share its id.
                    known = [tuple(x.values()) for x in copied[k].as_py() or [] if x["source"] != ids[k].as_py()]
                    mine = slice(cuts[k], cuts[k + 1])
                    if cuts[k] < cuts[k + 1]:
                        known = with_repeats(known, again[mine] - words.first[k], origin[mine] - words.first[k], ids[k].as_py())
                    sources = {x["source"]: [tuple(y.values()) for y in x["stretches"]] for x in others[k].as_py() or []}
                    factors.append(parse(known, window, sources | {ids[k].as_py(): known}))
                if factors[-1]:
                    kept, upto = [], 0
                    for start, length, _ in factors[-1]:
                        kept += own[upto:start]
                        upto = max(upto, start + length)
                    kept += own[upto:]
                else:
                    kept = own
                removed.append(len(own) - len(kept))
                left.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(words.first)), pa.array(removed, pa.int64()),
                 _structs(factors, FACTOR),
                 pa.array(left, pa.string())], ["doc_id", "n_words", "n_removed", "factors", "text"])

    return by_id.join(copied, "doc_id", "left").mapInArrow(
        cut, f"doc_id long, n_words long, n_removed long, factors {FACTORS}, text string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: its words, how many repeat earlier passages, and a digest of the words left."""
    found = factorized(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"),
                        F.size("factors").alias("n_factors"))
