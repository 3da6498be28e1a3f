"""Packing of documents into training sequences of equal length.

Best-fit decreasing: documents go, largest first, into the fullest open sequence
that still has room. Open sequences are kept in the order of their free room and
carry bitmaps of the sources and duplicate clusters inside. A sequence that would
mix copies of one text, or hold too many documents of one source, is passed over
and the search goes on to the next larger room.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_LENGTH = 2048
#: Documents of one source that a sequence may hold.
PER_SOURCE = 4
#: Documents packed together in one task.
BLOCK_ROWS = 10_000

PLACES = "doc_id long, piece int, start long, length int, sequence_id long, position int"


def pack(rows: list[tuple], capacity: int) -> list[tuple]:
    """Place (doc_id, size, source key, cluster key) rows into bins of ``capacity``.

    Gives (doc_id, piece, start, length, bin, position). A document longer than a
    bin fills whole bins first and its rest is placed like any other. Keys equal to
    None never conflict.
    """
    out, free, marks = [], [], []
    counts = Counter(k for r in rows for k in set(r[2:]) if k is not None)
    bits = {k: 1 << i for i, k in enumerate(k for k, n in counts.items() if n > 1)}
    rest = []
    for doc_id, size, source, cluster in rows:
        whole = size // capacity
        for piece in range(whole):
            out.append((doc_id, piece, piece * capacity, capacity, len(marks), 0))
            marks.append(0)
        if size % capacity:
            rest.append((size % capacity, doc_id, whole, bits.get(source, 0) | bits.get(cluster, 0)))
    rest.sort(key=lambda r: (-r[0], r[1] is None, r[1] or 0))
    for size, doc_id, piece, mark in rest:
        at = bisect_left(free, (size, -1))
        while at < len(free) and marks[free[at][1]] & mark:
            at += 1
        if at < len(free):
            room, chosen = free.pop(at)
        else:
            room, chosen = capacity, len(marks)
            marks.append(0)
        marks[chosen] |= mark
        out.append((doc_id, piece, piece * capacity, size, chosen, capacity - room))
        if room > size:
            insort(free, (room - size, chosen))
    return out


def pack_documents(sizes: DataFrame, capacity: int = SEQUENCE_LENGTH, per_source: int = PER_SOURCE,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pack a table of doc_id, size, source and cluster into sequences of ``capacity`` tokens.

    Documents are dealt by hash into blocks of about ``block_rows`` that are packed
    apart, so a large source or cluster is spread over all of them. No sequence
    holds two documents of a cluster, or more than ``per_source`` of a source.
    Null sources and clusters set no limit; sizes below 1 take no room and no row.
    """
    blocks = max(1, -(-sizes.count() // block_rows))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = TaskContext.get().partitionId(), []
        for batch in batches:
            for r in batch.to_pylist():
                seat = None if r["source"] is None else (r["source"], r["seat"])
                rows.append((r["doc_id"], r["size"], seat, r["cluster"]))
        found = pack(rows, capacity)
        for at in range(0, len(found), 50_000):
            some = list(zip(*found[at:at + 50_000]))
            some[4] = [(block << 32) + k for k in some[4]]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(some, kinds)],
                                             ["doc_id", "piece", "start", "length", "sequence_id", "position"])

    row = F.xxhash64("doc_id", "size", "cluster")
    return (sizes.where("size > 0").select("doc_id", "size", "source", "cluster",
                                           F.pmod(F.hash(row), F.lit(per_source)).alias("seat"))
            .repartition(blocks, row).mapInArrow(place, PLACES))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words of each text and one end mark, its source, and a cluster shared by exact copies."""
    return docs.select("doc_id", (F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1)
                       .cast("long").alias("size"), "source", F.xxhash64("text").alias("cluster"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into training sequences."""
    return pack_stage(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), sf_dir)


def pack_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences; one row for each piece of a document."""
    return pack_documents(document_sizes(docs))
