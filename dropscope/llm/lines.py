"""Removal of passages that repeat earlier ones line for line, within and across documents.

Lines are compared by their words, so white space doesn't matter. Windows are the
shortest stretches of whole lines with ``window`` words or more, from each line on
and up to each line. In each window the short stretch with the smallest hash is its
fingerprint (winnowing). Neighbouring windows mostly share it, and equal windows
have equal ones, so only places whose fingerprint occurs again are looked at further.
There the match is extended to both sides, window by window, and every window that
occurs earlier is removed. The windows of a longer repeated run cover all of its
lines, so it goes as a whole, also when its parts come from different documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropscope.llm.text import byte_view, mix, slices, span_sums, split_words
from dropscope.session import scratch_path

#: Words that a repeated passage needs to be found for certain, and words behind a fingerprint.
WINDOW_WORDS = 50
GRAM_WORDS = 25
_LINE_BASE = 0x8CB92BA72F3D8DD7
_SPACES = " \t\n\v\f\r"


@dataclass
class Lines:
    """The lines with words of several texts: hash, words, number in the text, and each text's first line."""

    hashes: np.ndarray
    words: np.ndarray
    numbers: np.ndarray
    first: np.ndarray


def split_lines(column: pa.Array) -> Lines:
    data, bounds = byte_view(column)
    words = split_words(column)
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, bounds)
    line = np.searchsorted(breaks, words.starts)
    starts = np.ones(len(line), bool)
    starts[1:] = line[1:] != line[:-1]
    starts[words.first[:-1][words.first[:-1] < len(line)]] = True
    begin = np.flatnonzero(starts)
    end = np.append(begin[1:], len(line))[:len(begin)]
    first = np.searchsorted(begin, words.first)
    owner = np.repeat(np.arange(len(column)), np.diff(first))
    return Lines(mix(span_sums(words.hashes, begin, end, _LINE_BASE)), end - begin, line[begin] - before[owner], first)


def fingerprints(lines: Lines, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """All windows by the place of their fingerprint: first line, line after the last, hash of all lines.

    Returns these three, the fingerprints, and where the windows of each begin (one more entry than
    fingerprints).
    """
    total = np.concatenate([[0], np.cumsum(lines.words)])
    n = len(lines.words)
    sizes = np.diff(lines.first)
    begin, last = np.repeat(lines.first[:-1], sizes), np.repeat(lines.first[1:], sizes)
    reach = lambda size: np.searchsorted(total, total[:-1] + size)
    gram_end, window_end = reach(gram), reach(window)
    hashes = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    ok = gram_end <= last
    hashes[ok] = mix(span_sums(lines.hashes, np.flatnonzero(ok), gram_end[ok], _LINE_BASE))
    onward = np.flatnonzero(window_end <= last)
    window_start = np.searchsorted(total, total[1:] - window, "right") - 1
    upto = np.flatnonzero(window_start >= begin)
    spans = np.unique(np.concatenate([onward * (n + 1) + window_end[onward], window_start[upto] * (n + 1) + upto + 1]))
    at, end = spans // (n + 1), spans % (n + 1)
    best, step = at.copy(), 1
    active = np.arange(len(at))
    while len(active):
        other = at[active] + step
        active = active[(other < n) & (gram_end[np.minimum(other, n - 1)] <= end[active])]
        other = at[active] + step
        better = hashes[other] < hashes[best[active]]
        best[active[better]] = other[better]
        step += 1
    order = np.argsort(best, kind="stable")
    at, end = at[order], end[order]
    places, first = np.unique(best[order], return_index=True)
    return at, end, mix(span_sums(lines.hashes, at, end, _LINE_BASE)), hashes[places], np.append(first, len(at))


_EXTENTS = "array<struct<start:int,stop:int,own:long>>"


def _fingerprint_table(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """One row for each place chosen as a fingerprint, with the windows that reach to both sides of it.

    Lines without words don't count in a window's start and stop.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in slices(batches):
            lines = split_lines(whole)
            at, end, own, grams, cuts = fingerprints(lines, window, gram)
            text = np.searchsorted(lines.first, at, "right") - 1
            begin = lines.first[text]
            extents = pa.StructArray.from_arrays(
                [pa.array((at - begin).astype(np.int32)), pa.array((end - begin).astype(np.int32)), pa.array(own.view(np.int64))],
                ["start", "stop", "own"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text[cuts[:-1]])), pa.array(grams.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), extents)], ["doc_id", "gram", "extents"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        cut, f"doc_id long, gram long, extents {_EXTENTS}")


def repeated_lines(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """The lines to remove: doc_id and the sorted numbers of its lines that repeat earlier ones.

    Numbers start from 0 and leave out lines without words. Earlier means in a
    document with a smaller id, or above in the same document. Every repeated run of
    whole lines with ``window`` words or more is found in full. Documents without an
    id are left alone, as are rows that repeat an id.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "lines")
    _fingerprint_table(docs, window, gram).write.parquet(path)
    table = spark.read.parquet(path)
    again = table.groupBy("gram").agg(F.count("*").alias("places")).where("places > 1").select("gram")
    windows = table.join(again, "gram").select("doc_id", F.inline("extents"))
    # Both uses of the windows need the same columns, so Spark joins the fingerprints once.
    place = F.struct("doc_id", "start", "stop")
    first = windows.groupBy("own").agg(F.min(place).alias("first"), F.count("*").alias("uses")).where("uses > 1").select("own", "first")
    later = windows.join(first, "own").where(place != F.col("first"))
    return (later.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
            .select("doc_id", F.array_sort(F.array_distinct(F.flatten(F.transform(
                "spans", lambda x: F.sequence(x["start"], x["stop"] - 1))))).alias("lines")))


def _cleaned(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """The text without repeated lines, the number of lines cut, and all other columns in ``row``."""
    gone = repeated_lines(docs, window, gram).select(F.col("doc_id").alias("gone_id"), F.col("lines").alias("gone_lines"))
    joined = docs.select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("gone_id"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            lists = batch.column("gone_lines").to_pylist()
            for i, lines in enumerate(lists):
                if lines:
                    drop, number = set(lines), count()
                    texts[i] = "\n".join(x for x in texts[i].split("\n") if not x.strip(_SPACES) or next(number) not in drop)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array([len(x or ()) for x in lists], pa.int32())],
                ["row", "text", "n_removed"])

    rest = F.struct(*[F.col(f"row.`{c}`") for c in docs.columns if c != "text"]).alias("row")
    kept = joined.select(rest, F.col("row.text").alias("text"), "gone_lines")
    schema = f"row {kept.schema['row'].dataType.simpleString()}, text string, n_removed int"
    return kept.mapInArrow(cut, schema)


def _columns(names: list[str]) -> list[Column]:
    return [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in names]


def without_repeated_lines(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``; ``n_removed`` counts the lines cut.

    Other columns stay, but for one that is called ``n_removed`` already: the count takes its place.
    """
    others = [c for c in docs.columns if c != "n_removed"]
    return _cleaned(docs, window, gram).select(*_columns(others), "n_removed")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the passages that repeat earlier ones removed: doc_id, text and the lines cut."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; documents that consist of nothing else go. All columns stay."""
    cleaned = _cleaned(docs, WINDOW_WORDS, GRAM_WORDS)
    return cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*_columns(docs.columns))
