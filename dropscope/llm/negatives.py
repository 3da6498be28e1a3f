"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Scores are integer inner products of vectors in fixed-point numbers. The search uses
an inverted multi-index: each half of a vector has a codebook, and a pair of codes is
a cell. For an anchor, cells are visited in the order of the highest score that any of
their rows can reach, taken from the half scores of the two codes and their radii. The
search ends when no cell left can change the result, so it finds exactly what a
comparison with every row would find.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropscope.session import scratch_path

#: Codes of each half, and rows from which they are learned.
CODES, SAMPLE_ROWS = 16, 20_000
#: Rows of one index block, anchors that search a block together, and rows scored between two looks at the bounds.
BLOCK_ROWS, SLICE_ANCHORS, STEP_ROWS = 1 << 16, 1 << 16, 1 << 11
#: Least number of slices that the anchors are dealt into.
LEAST_SLICES = 8
#: Vectors of this length or more, in fixed-point numbers, have scores beyond 64 bits.
LONGEST = 2.0 ** 31

RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
_INDEX = "block long, ids binary, labels binary, vectors binary, width int, cells binary, radii binary"


@dataclass
class Codebooks:
    """Centres of the first and the second half of a vector."""

    left: np.ndarray
    right: np.ndarray

    def halves(self, vectors: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        cut = self.left.shape[1]
        return (self.left, vectors[..., :cut]), (self.right, vectors[..., cut:])


def _nearest(centres: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2.0 * (rows @ centres.T), axis=1)


def _centres(rows: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """k-means centres from evenly spaced first rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(codes, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        code = _nearest(centres, rows)
        for k in np.unique(code):
            centres[k] = rows[code == k].mean(0)
    return centres


def fit_codebooks(sample: np.ndarray, codes: int = CODES) -> Codebooks:
    cut = sample.shape[1] // 2
    return Codebooks(_centres(sample[:, :cut], codes), _centres(sample[:, cut:], codes))


@dataclass
class Block:
    """Rows of the index, sorted by cell; ``cells`` holds each cell's first row, ``radii`` each code's reach."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    radii: tuple[np.ndarray, np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: Codebooks) -> Block:
        codes, radii = [], []
        for centres, half in books.halves(vectors.astype(np.float64)):
            code = _nearest(centres, half)
            reach = np.zeros(len(centres))
            np.maximum.at(reach, code, np.sqrt(((half - centres[code]) ** 2).sum(1)))
            codes.append(code)
            radii.append(reach)
        cell = codes[0] * len(books.right) + codes[1]
        order = np.lexsort((ids, cell))
        cells = np.searchsorted(cell[order], np.arange(len(books.left) * len(books.right) + 1))
        return cls(ids[order], labels[order], vectors[order], cells, (radii[0], radii[1]))

    def visits(self, anchor: np.ndarray, books: Codebooks) -> Iterator[tuple[float, int, int]]:
        """Cells with rows as (highest score possible, first row, row after the last), best first."""
        sides = []
        for (centres, half), reach in zip(books.halves(anchor.astype(np.float64)), self.radii, strict=True):
            bound = centres @ half + np.sqrt(half @ half) * reach
            order = np.argsort(-bound, kind="stable")
            sides.append((bound[order], order))
        (left, left_code), (right, right_code) = sides
        # Room for the rounding of the bounds, so that they never fall below a score.
        slack = 0.5 + 1e-9 * (abs(left).max() + abs(right).max())
        waiting = [(-(left[0] + right[0]), 0, 0)]
        while waiting:
            bound, i, j = heapq.heappop(waiting)
            cell = left_code[i] * len(right) + right_code[j]
            if self.cells[cell] < self.cells[cell + 1]:
                yield slack - bound, int(self.cells[cell]), int(self.cells[cell + 1])
            if j + 1 < len(right):
                heapq.heappush(waiting, (-(left[i] + right[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(waiting, (-(left[i + 1] + right[0]), i + 1, 0))

    def steps(self, anchor: np.ndarray, books: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows in the order of their cells, their scores, and the highest score that any row after them can have."""
        rows, size = [], 0
        for bound, start, end in self.visits(anchor, books):
            if size >= STEP_ROWS:
                yield *self._scored(rows, anchor), bound
                rows, size = [], 0
            rows.append(np.arange(start, end))
            size += end - start
        if rows:
            yield *self._scored(rows, anchor), -np.inf

    def _scored(self, rows: list[np.ndarray], anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.concatenate(rows)
        return at, (self.vectors[at] @ anchor).astype(np.int64)

    def best(self, anchor: np.ndarray, books: Codebooks, wanted: np.ndarray, windows: list[tuple[int, int]],
             count: int) -> list[np.ndarray]:
        """For each window (lowest, highest score): the first ``count`` of the ``wanted`` rows whose scores lie in it.

        First are the higher scores, then the smaller ids.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        open_ = {k for k, (low, high) in enumerate(windows) if low <= high}
        for rows, scores, bound in self.steps(anchor, books):
            keep = wanted[rows]
            rows, scores = rows[keep], scores[keep]
            for k in tuple(open_):
                low, high = windows[k]
                inside = (scores >= low) & (scores <= high)
                at, own = np.concatenate([found[k][0], rows[inside]]), np.concatenate([found[k][1], scores[inside]])
                if len(at) > count:
                    first = np.lexsort((self.ids[at], -own))[:count]
                    at, own = at[first], own[first]
                found[k] = at, own
                # A row of equal score may still come first by its id.
                if bound < low or len(at) == count and bound < own.min():
                    open_.discard(k)
            if not open_:
                break
        return [np.stack([self.ids[at], own]) for at, own in found]


def _numbers(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors in the fastest number type whose inner products are exact up to ``longest``."""
    return vectors.astype(np.float32 if longest < 2 ** 24 else np.float64 if longest < 2 ** 53 else np.int64)


def fixed_point(vector: Column, scale: int) -> Column:
    """Every component as the whole number below ``scale`` times its value."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with a label and a whole vector, in fixed-point numbers."""
    limit = LONGEST / scale
    # Comparisons with null, NaN and infinity fail here; NaN counts as larger than any number.
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < limit, F.lit(False)))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole)
            .select("vec_id", F.col("label").cast("long").alias("label"), fixed_point(F.col("embedding"), scale).alias("vector"))
            .withColumn("square", square).where(F.col("square") < LONGEST ** 2))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Lists of numbers as rows of equal length; missing components at the end are zero."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims), np.int64)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def _index(rows: DataFrame, books: Codebooks, dims: int, block_rows: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= block_rows:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        block = Block.build(table["vec_id"].to_numpy(), table["label"].to_numpy(),
                            _matrix(table["vector"].chunk(0), dims), books)
        small = np.abs(block.vectors).max(initial=0) < 1 << 15
        stored = block.vectors.astype(np.int16 if small else np.int64)
        parts = [block.ids, block.labels, stored, block.cells.astype(np.int64), np.concatenate(block.radii)]
        blobs = [pa.array([x.tobytes()], pa.binary()) for x in parts]
        return pa.RecordBatch.from_arrays(
            [table["number"].chunk(0)[:1], *blobs[:3], pa.array([stored.itemsize], pa.int32()), *blobs[3:]],
            ["block", "ids", "labels", "vectors", "width", "cells", "radii"])

    numbered = rows.select("vec_id", "label", "vector", F.monotonically_increasing_id().alias("number"))
    return numbered.mapInArrow(build, _INDEX)


def _unpack(row: dict, books: Codebooks, dims: int) -> Block:
    radii = np.frombuffer(row["radii"], np.float64)
    vectors = np.frombuffer(row["vectors"], np.int16 if row["width"] == 2 else np.int64).reshape(-1, dims)
    return Block(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64), vectors,
                 np.frombuffer(row["cells"], np.int64), (radii[:len(books.left)], radii[len(books.left):]))


def _search(index: DataFrame, blocks: list[int], slices: int, anchors: DataFrame, books: Codebooks, dims: int,
            count: int, other_label: bool) -> DataFrame:
    """Each anchor against each block: (anchor_id, window, vec_id, score) of the first rows in its windows.

    ``anchors`` has the columns vec_id, label, vector and windows (lowest and highest score). A block is
    sent once for each slice of the anchors, an anchor once for each block.
    """
    def work(_: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        own = right.combine_chunks()
        if len(left) and len(own):
            block = _unpack(left.to_pylist()[0], books, dims)
            queries = _matrix(own["vector"].chunk(0), dims)
            norm = lambda x: np.sqrt((x.astype(np.float64) ** 2).sum(1).max())
            longest = norm(block.vectors) * norm(queries) + 1
            block.vectors, queries = _numbers(block.vectors, longest), _numbers(queries, longest)
            for at, (anchor, label, windows) in enumerate(zip(*(own[c].to_pylist() for c in ("vec_id", "label", "windows")), strict=True)):
                wanted = (block.labels != label) if other_label else (block.labels == label) & (block.ids != anchor)
                limits = [(w["low"], w["high"]) for w in windows]
                for k, (ids, scores) in enumerate(block.best(queries[at], books, wanted, limits, count)):
                    out.append(np.stack([np.full(len(ids), anchor), np.full(len(ids), k), ids, scores]))
        columns = np.concatenate(out, axis=1) if out else np.zeros((4, 0), np.int64)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "window", "vec_id", "score"])

    dealt = index.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    asked = (anchors.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int"))
             .withColumn("block", F.explode(F.array(*[F.lit(b).cast("long") for b in blocks]))))
    return dealt.groupBy("block", "slice").cogroup(asked.groupBy("block", "slice")).applyInArrow(
        work, "anchor_id long, window long, vec_id long, score long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256, codes: int = CODES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The hardest negatives of every anchor and each of its positives.

    ``vectors`` has the columns vec_id, label (a whole number) and embedding; other columns
    are ignored. A row's score is its inner product with the anchor, each component being
    floor(``scale`` * x). Higher scores come first, then smaller ids. An anchor's positives
    are its first other rows of the same label. For each positive, the first rows of another
    label with ``low``% to ``high``% of the positive's score are returned, numbered from 1.

    Rows take no part if the id, the label, the vector or a component is null, NaN or
    infinite, or if the vector is too long for 64-bit scores. Shorter vectors count as
    ending in zeros. An empty table gives an empty result. The codebooks are learned from
    ``SAMPLE_ROWS`` rows at most; every row is indexed.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "negatives")
    _usable(vectors, scale).withColumn("anchor", F.coalesce(is_anchor, F.lit(False))).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    sizes = rows.agg(F.max(F.size("vector")).alias("dims"), F.count_if("anchor").alias("anchors")).first()
    if not sizes["anchors"]:
        return spark.createDataFrame([], RESULT)
    dims = max(2, sizes["dims"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    books = fit_codebooks(_matrix(sample["vector"].combine_chunks(), dims).astype(np.float64), codes)
    _index(rows, books, dims, block_rows).write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    # One number for each block of rows.
    blocks = [r[0] for r in index.select("block").collect()]
    slices = max(LEAST_SLICES, -(-sizes["anchors"] // SLICE_ANCHORS))

    everything = F.array(F.struct(F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    anchors = rows.where("anchor").select("vec_id", "label", "vector")
    near = _search(index, blocks, slices, anchors.withColumn("windows", everything), books, dims, positives, False)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives).write.parquet(f"{path}/positives")
    positive = spark.read.parquet(f"{path}/positives").select(
        "anchor_id", (F.col("place") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"))

    # Shares of whole numbers without rounding: the lowest score is rounded up, the highest down.
    share = lambda x, percent: F.floor(x.cast("decimal(38,0)") * percent / 100).cast("long")
    limits = F.struct("window", (-share(-F.col("positive_score"), low)).alias("low"), share(F.col("positive_score"), high).alias("high"))
    windows = positive.groupBy("anchor_id").agg(F.sort_array(F.collect_list(limits)).alias("windows"))
    asked = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector", F.transform("windows", lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high"))).alias("windows"))
    hard = _search(index, blocks, slices, asked, books, dims, negatives, True)
    rank = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return (hard.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= negatives)
            .join(positive, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
