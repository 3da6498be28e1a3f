"""Near-duplicate documents by weighted minwise signatures (DartMinHash).

A document is a bag of five-word shingles; the weight of a shingle is how often it
occurs. Every unit of weight throws darts at random ranks, one dart per unit of
rank on average, each aimed at one of ``BANDS * ROWS`` coordinates. The earliest
dart of a coordinate is its minimum. Only ranks up to a bound are looked at, chosen
so that a document throws about k ln k darts in all, which fills the k coordinates
of long and short documents alike at little more than one pass over the shingles.

Documents that agree in a whole band of coordinates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropscope.llm.text import Words, mix, slices, split_words
from dropscope.session import scratch_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 agrees in none of the bands with probability (1 - 0.8**6)**40 = 5e-6.
BANDS, ROWS = 40, 6
#: Documents and shingle weight that a cell of a bucket's grid holds on each side.
CELL_DOCS, CELL_WEIGHT = 256, 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts: text index, hash, weight.

    A text of fewer than five words is one shingle; one without words has none.
    """
    at, hashes = words.grams(SHINGLE_WORDS)
    owner = words.text_of(at)
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(np.diff(words.first) == n)
        if len(short):
            few, whole = words.grams(n)
            keep = np.isin(words.text_of(few), short)
            owner, hashes = np.append(owner, words.text_of(few[keep])), np.append(hashes, whole[keep])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    begin = np.flatnonzero(new)
    return owner[begin], hashes[begin], np.diff(np.append(begin, len(order)))


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int, k: int) -> np.ndarray:
    """The DartMinHash signature of each text: for each of ``k`` coordinates the hash of its earliest dart.

    Rows of texts without shingles are zero.
    """
    unit = np.repeat(np.arange(len(hashes)), weights)
    layer = np.arange(len(unit)) - np.repeat(np.cumsum(weights) - weights, weights)
    seeds, owner = mix(hashes[unit] + layer.astype(np.uint64) * _GOLDEN), owner[unit]
    size = np.bincount(owner, minlength=texts)
    ranks = np.full(texts * k, np.inf)
    darts = np.zeros(texts * k, np.uint64)
    todo = size > 0
    bound = np.where(todo, (k * np.log(k) + 2 * k) / np.maximum(size, 1), 0)
    while todo.any():
        live = np.flatnonzero(todo[owner])
        seed, at = seeds[live], np.zeros(len(live))
        while len(live):
            # Gaps between the darts of one unit of weight are exponential, so their ranks form a Poisson process.
            seed = mix(seed + _GOLDEN)
            at = at - np.log(((seed >> np.uint64(32)).astype(float) + 0.5) * 2.0 ** -32)
            near = np.flatnonzero(at < bound[owner[live]])
            live, seed, at = live[near], seed[near], at[near]
            aim = ((seed & np.uint64(0xFFFFFFFF)) * np.uint64(k)) >> np.uint64(32)
            cell = owner[live] * k + aim.astype(np.int64)
            np.minimum.at(ranks, cell, at)
            first = np.flatnonzero(ranks[cell] == at)
            darts[cell[first]] = seed[first]
        # Coordinates without a dart so far need a wider look; ranks found already stay the earliest.
        todo &= np.isinf(ranks.reshape(texts, k)).any(axis=1)
        bound = bound * 2
    return darts.reshape(texts, k)


def _units(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each unit of weight as a hash of its own, so weighted similarity is that of plain sets; sorted per text."""
    layer = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    units, owner = mix(np.repeat(hashes, weights) + layer.astype(np.uint64) * _GOLDEN), np.repeat(owner, weights)
    order = np.lexsort((units, owner))
    return owner[order], units[order]


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document with words: a hash and length of its word sequence, shingle weight and band hashes."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in slices(batches):
            words = split_words(whole)
            owner, hashes, weights = shingles(words)
            found = signatures(owner, hashes, weights, len(batch), BANDS * ROWS).reshape(len(batch), BANDS, ROWS)
            bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(batch), 1))
            for row in range(ROWS):
                bands = mix(bands * _GOLDEN + found[:, :, row])
            sizes = np.diff(words.first)
            keep = np.flatnonzero(sizes)
            content = words.spans(words.first[:-1][keep], words.first[1:][keep])
            total = np.bincount(owner, weights, len(batch)).astype(np.int64)[keep]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(keep)), pa.array(content.view(np.int64)), pa.array(sizes[keep]),
                 pa.array(total), pa.ListArray.from_arrays(pa.array(np.arange(len(keep) + 1) * BANDS, pa.int32()),
                                                           pa.array(bands[keep].ravel().view(np.int64)))],
                ["doc_id", "content", "words", "weight", "bands"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, content long, words long, weight long, bands array<long>")


def _similar(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (a, b) whose weighted shingle similarity reaches ``SIMILARITY``, worked out exactly."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                small, large = (x, y) if len(x) < len(y) else (y, x)
                at = np.searchsorted(large, small)
                both = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                keep.append(both >= SIMILARITY * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(bags.select(F.col("doc_id").alias("a"), F.col("units").alias("left")), "a")
            .join(bags.select(F.col("doc_id").alias("b"), F.col("units").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"))


def _bags(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Sorted shingle units of the documents named in ``ids``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in slices(batches):
            owner, units = _units(*shingles(split_words(whole)))
            cuts = np.searchsorted(owner, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([units[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())],
                ["doc_id", "units"])

    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(gather, "doc_id long, units binary")


def _written(df: DataFrame) -> DataFrame:
    """The rows of ``df``, worked out once and kept in the shared folder; Spark then knows how few they are."""
    path = scratch_path(df.sparkSession, "near-duplicates")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame | None:
    """Connected components of links (a, b) with a < b: id and root, the smallest id, for all but the roots.

    Every node points to its smallest neighbour, chains of pointers are shortened
    to their ends, and the links are drawn anew between the ends until none is left.
    None when there are no links. ``edges`` are read more than once.
    """
    labels = None
    while edges.count():
        parents = _written(edges.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("root")))
        while parents.join(parents.select(F.col("id").alias("root")), "root", "left_semi").count():
            ends = parents
            for _ in range(3):
                ends = _relabel(ends, "root", parents)
            parents = _written(ends)
        labels = _joined(labels, parents)
        edges = _between(edges, parents)
    return labels


def _joined(labels: DataFrame | None, more: DataFrame | None) -> DataFrame | None:
    """Labels whose roots have found roots of their own."""
    if labels is None or more is None:
        return labels if more is None else more
    return _written(_relabel(labels, "root", more).unionByName(more))


def _between(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Links between different roots."""
    ends = _relabel(_relabel(edges, "a", labels), "b", labels).where("a != b")
    return _written(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` by their roots."""
    roots = labels.select(F.col("id").alias(column), F.col("root").alias("_root"))
    return df.join(roots, column, "left").select(
        *[F.coalesce("_root", column).alias(column) if c == column else F.col(c) for c in df.columns])


def _links_to_one(members: DataFrame, bags: DataFrame) -> DataFrame:
    """Links between a member of each bucket, picked by hash, and those with other roots."""
    picked = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min_by(
        F.struct(F.col("id").alias("id2"), F.col("root").alias("root2"), F.col("weight").alias("weight2")),
        F.xxhash64("band", "id")).alias("pick")).where("low != high").select("band", "pick.*")
    near = (F.col("weight") >= SIMILARITY * F.col("weight2")) & (F.col("weight2") >= SIMILARITY * F.col("weight"))
    return _similar(members.join(picked, "band").where((F.col("root") != F.col("root2")) & near)
                    .select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct(), bags)


def _links_between_all(members: DataFrame, bags: DataFrame) -> DataFrame:
    """Links that connect all similar documents of a bucket which have different roots.

    The members of a bucket are laid out as a grid of cells of bounded size: those
    outside the largest class by rows, all of them by columns. So each pair with
    different roots meets in a cell, and a document is sent once per cell, not per pair.
    Of buckets with the same members one is looked at.
    """
    count = lambda docs, weight: F.ceil(F.greatest(F.col(docs) / CELL_DOCS, F.col(weight) / CELL_WEIGHT)).cast("int")
    classes = members.groupBy("band", "root").agg(F.count("*").alias("n"), F.sum("weight").alias("w"),
                                                  F.bit_xor(F.xxhash64("id")).alias("ids"))
    grids = (classes.groupBy("band").agg(F.max_by("root", "n").alias("main"), F.count("*").alias("roots"), F.max("n").alias("main_n"),
                                         F.max_by("w", "n").alias("main_w"), F.sum("n").alias("n"), F.sum("w").alias("w"),
                                         F.bit_xor("ids").alias("ids"))
             .where("roots > 1").dropDuplicates(["ids", "n"])
             .withColumns({"rest": F.col("n") - F.col("main_n"), "rest_w": F.col("w") - F.col("main_w")})
             .select("band", "main", count("rest", "rest_w").alias("rows"), count("n", "w").alias("columns")))
    row, column = F.pmod(F.xxhash64("id"), "rows").cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), "columns").cast("int")
    cell = lambda y, x: F.struct(y.alias("row"), x.alias("column"))
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda x: cell(row, x))
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda y: cell(y, column))
    cells = F.when(F.col("root") == F.col("main"), down).otherwise(F.array_union(across, down))
    return (members.join(grids, "band").select("band", "id", F.explode(cells).alias("cell"))
            .join(bags.withColumnRenamed("doc_id", "id"), "id").groupBy("band", "cell").applyInArrow(_connect, "a long, b long")
            .distinct())


def _connect(cell: pa.Table) -> pa.Table:
    """Compare all documents of a cell; links from the first document of each connected group to the others."""
    cell = cell.sort_by("id")
    ids = cell.column("id").to_numpy()
    bags = [np.frombuffer(bag.as_buffer(), np.uint64) for bag in cell.column("units")]
    sizes = np.array([len(bag) for bag in bags])
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, number, uses = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    shared = uses > 1
    owner, number = owner[shared[number]], (np.cumsum(shared) - 1)[number[shared[number]]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    both = np.zeros((len(ids), len(ids)))
    for start in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(number, [start, start + 4096]))
        holds = np.zeros((len(ids), 4096), np.float32)
        holds[owner[part], number[part] - start] = 1
        both += holds @ holds.T
    near = both >= SIMILARITY * (sizes[:, None] + sizes - both)
    np.fill_diagonal(near, True)
    first, moved = np.arange(len(ids)), True
    while moved:
        least = np.where(near, first, len(ids)).min(axis=1)
        moved = bool((least != first).any())
        first = least
    apart = ids[first] != ids
    return pa.table({"a": ids[first][apart], "b": ids[apart]})


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of each document: doc_id and class_id, the smallest id in the class.

    Two documents are linked when the weighted similarity of their five-word
    shingles is 0.8 or more, and a class holds all documents that links connect.
    Documents without words are classes of their own; those without an id are left out.

    Exact copies are folded into one representative first. In each band, members
    are compared with the bucket's smallest member, then those still apart with
    one picked at random; last, all pairs still in different classes. So a bucket of
    copies costs one comparison per member, and no candidate pair goes unchecked.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "near-duplicates")
    _sketches(docs).write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")
    # Written first, so the join below is free to split a text with very many copies.
    originals = _written(sketches.groupBy("content", "words").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
                         .where("copies > 1"))
    copies = (sketches.select("doc_id", "content", "words").join(originals, ["content", "words"])
              .where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct())
    copies.write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies")
    members = (sketches.join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")
               .select(F.col("doc_id").alias("id"), "weight", F.explode("bands").alias("band")))
    shared = members.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    members.join(shared, "band").write.parquet(f"{path}/buckets")
    buckets = spark.read.parquet(f"{path}/buckets")
    _bags(docs, buckets.select(F.col("id").alias("doc_id")).distinct()).write.parquet(f"{path}/bags")
    bags = spark.read.parquet(f"{path}/bags")

    labels = components(_written(_similar(buckets.where("a != id").select("a", F.col("id").alias("b")).distinct(), bags)))
    members = buckets.select("band", "id", "weight", F.col("id").alias("root"))
    for compare in (_links_to_one, _links_between_all):
        links = compare(members if labels is None else _relabel(members, "root", labels), bags)
        labels = _joined(labels, components(_written(links) if labels is None else _between(links, labels)))

    every = docs.where("doc_id IS NOT NULL").select("doc_id").distinct()
    originals = every.join(copies.select(F.col("b").alias("doc_id"), "a"), "doc_id", "left").select(
        "doc_id", F.coalesce("a", "doc_id").alias("class_id"))
    return originals if labels is None else _relabel(originals, "class_id", labels)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    extra = duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
