"""Documents that hold passages of benchmark items.

Windows as long as an item, in words, are reduced to 64-bit SimHash fingerprints;
a document shorter than the item is one window.
Fingerprints are cut into eight blocks; two that differ in at most ``RADIUS`` bits
differ in at most two bits of some block, so looking up every block with that
tolerance finds all of them. What is found is compared exactly, by weighted
similarity of five-word shingles.

A window can only be similar enough to an item if most of its shingles occur in
benchmark items at all; other windows are not fingerprinted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropscope.llm.text import slices, split_words, texts

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_ERRORS = 8, 2
#: Fingerprints of windows at similarity 0.8 differ in 10 of 64 bits on average, with a deviation of 3.
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1
#: Characters of benchmark text that are searched for at once.
CHARS_AT_ONCE = 20_000_000
#: Window starts that are fingerprinted together, and pairs of a window and an item looked at together.
STARTS_AT_ONCE, PAIRS_AT_ONCE = 1 << 16, 1 << 22

#: Everything that isn't a letter or digit separates words; bytes beyond ASCII count as letters.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BITS = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the hashes' bits, each counted as +1 or -1."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0)])


def simhash(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash fingerprints, as eight bytes each, of ``size`` shingles from each start."""
    return np.packbits(sums[starts + size] > sums[starts], axis=1)


class ItemIndex:
    """Benchmark items by length, with the blocks of their fingerprints."""

    def __init__(self, ids: list, column: pa.Array):
        words = split_words(texts(column), lower=True, separators=_SEPARATORS)
        at, hashes = words.grams(SHINGLE_WORDS)
        cuts = np.searchsorted(at, words.first)
        self.items = [(i, hashes[a:b]) for i, a, b in zip(ids, cuts, cuts[1:]) if b > a]
        self.shingles = np.unique(hashes)
        # The item of each shingle; -1 where several items have it.
        number = np.repeat(np.arange(len(self.items)), [len(own) for _, own in self.items])
        place = np.searchsorted(self.shingles, hashes)
        self.owner = np.full(len(self.shingles), -1)
        self.owner[place] = number
        self.owner[place[self.owner[place] != number]] = -1
        self.by_size: dict[int, tuple[list[int], np.ndarray, list[np.ndarray]]] = {}
        sizes: dict[int, list[int]] = {}
        for k, (_, own) in enumerate(self.items):
            sizes.setdefault(len(own), []).append(k)
        for size, members in sizes.items():
            prints = np.concatenate([simhash(_bit_sums(self.items[k][1]), np.array([0]), size) for k in members])
            near = [_BITS[np.arange(256, dtype=np.uint8)[:, None] ^ prints[:, b]] <= BLOCK_ERRORS for b in range(BLOCKS)]
            self.by_size[size] = (members, prints, near)
        self.least = min(sizes, default=0)

    def search(self, hashes: np.ndarray, known: np.ndarray) -> dict[int, tuple[float, int]]:
        """Items similar to a window of one document: item number to best similarity and window start."""
        best: dict[int, tuple[float, int]] = {}
        seen = np.concatenate([[0], np.cumsum(known)])
        # The item of each of the document's shingles: -1 for several, -2 for none.
        # Most documents are fingerprinted at once, whatever the size of the items.
        sums = _bit_sums(hashes) if len(hashes) <= STARTS_AT_ONCE else None
        owner = np.where(known, self.owner[np.minimum(np.searchsorted(self.shingles, hashes), len(self.shingles) - 1)], -2)
        for size, (members, _, _) in self.by_size.items():
            # A document shorter than the item is one window.
            width = min(size, len(hashes))
            starts = np.flatnonzero(seen[width:] - seen[:-width] >= SIMILARITY * size)
            # Fewer shingles of a similar window are foreign to the item, so one of these must be the item's.
            first = np.arange(min(width, int((1 - SIMILARITY) * size) + 1))
            for window, item in self._alike(hashes, sums, starts, size, width):
                number = np.array(members)[item]
                theirs = owner[window[:, None] + first]
                near = ((theirs == number[:, None]) | (theirs == -1)).any(axis=1)
                for k, start in zip(number[near].tolist(), window[near].tolist(), strict=True):
                    if best.get(k, (0.0, 0))[0] < 1:
                        alike = similarity(hashes[start:start + width], self.items[k][1])
                        if alike >= SIMILARITY and alike > best.get(k, (0.0, 0))[0]:
                            best[k] = (alike, start)
        return best

    def _alike(self, hashes: np.ndarray, sums: np.ndarray | None, starts: np.ndarray, size: int,
               width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Window starts and members of a size whose fingerprints are within the radius, nearest first in each part."""
        members, prints, near = self.by_size[size]
        step = max(1, PAIRS_AT_ONCE // len(members))
        reach = max(STARTS_AT_ONCE, width) if sums is None else len(hashes)
        for begin in range(0, len(hashes), reach):
            inside = starts[(starts >= begin) & (starts < begin + reach)]
            if not len(inside):
                continue
            own = simhash(_bit_sums(hashes[begin:begin + reach + width]) if sums is None else sums, inside - begin, width)
            for at in range(0, len(inside), step):
                part = own[at:at + step]
                window, item = np.nonzero(reduce(np.logical_or, (near[b][part[:, b]] for b in range(BLOCKS))))
                distance = np.zeros(len(window), np.uint8)
                for b in range(BLOCKS):
                    distance += _BITS[part[window, b] ^ prints[item, b]]
                order = np.argsort(distance, kind="stable")
                order = order[distance[order] <= RADIUS]
                yield inside[at + window[order]], item[order]


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted similarity of two sequences of shingles, each weighing as often as it occurs."""
    a, b = Counter(left.tolist()), Counter(right.tolist())
    both = sum((a & b).values())
    return both / (len(left) + len(right) - both)


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents hold benchmark items: doc_id, item_id, start (word) and similarity of the best window.

    ``items`` (item_id, text) is taken in parts of a bounded size, each searched for
    in all documents. Case and punctuation don't count. Null texts and items of
    fewer than five words match nothing; repeated rows are reported for each row.
    """
    spark = docs.sparkSession
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + total // CHARS_AT_ONCE
    schema = f"doc_id long, item_id {items.schema['item_id'].dataType.simpleString()}, start int, similarity double"

    def found_in(part: int) -> DataFrame:
        rows = (items.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(parts)) == part))
                .select("item_id", "text").toArrow().combine_chunks())
        kind = rows.schema.field("item_id").type
        texts_of = rows.column("text").combine_chunks() if len(rows) else pa.array([], pa.string())
        index = spark.sparkContext.broadcast(ItemIndex(rows.column("item_id").to_pylist(), texts_of))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = index.value
            for batch, whole in slices(batches):
                words = split_words(whole, lower=True, separators=_SEPARATORS)
                at, hashes = words.grams(SHINGLE_WORDS)
                if not len(items.shingles) or not len(hashes):
                    continue
                near = np.minimum(np.searchsorted(items.shingles, hashes), len(items.shingles) - 1)
                known = items.shingles[near] == hashes
                cuts = np.searchsorted(at, words.first)
                hits = np.diff(np.concatenate([[0], np.cumsum(known)])[cuts])
                out = []
                for k in np.flatnonzero(hits >= SIMILARITY * items.least).tolist():
                    doc = batch.column("doc_id")[k].as_py()
                    best = items.search(hashes[cuts[k]:cuts[k + 1]], known[cuts[k]:cuts[k + 1]]) if hits[k] else {}
                    out += [(doc, items.items[i][0], start, alike) for i, (alike, start) in sorted(best.items())]
                if out:
                    kinds = (pa.int64(), kind, pa.int32(), pa.float64())
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out), kinds)],
                                                     ["doc_id", "item_id", "start", "similarity"])

        return docs.select("doc_id", "text").mapInArrow(scan, schema)

    return reduce(DataFrame.unionByName, map(found_in, range(parts)))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
