"""Word contexts dealt into buckets, so that all restaurants of a bucket are seated within one task.

The restaurant of two words and its parent, that of the last word, depend on other
contexts only through the word model. Texts are written once as word numbers. Each pass
deals their words by the word before them, and a bucket's task builds its restaurants
anew; the seats it gives are always the same, so none of them have to be stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.llm.seating import STRENGTH, seat
from dropscope.llm.text import mix, slices, split_words

#: Words that get a short number, the more frequent the smaller; all others are written as hashes.
NUMBERED = 1 << 19
#: Words that are dealt at once.
HELD_WORDS = 1 << 20
#: Words of the texts for each bucket, and the least number of buckets.
BUCKET_WORDS, LEAST_BUCKETS = 1 << 20, 32

_PAIR_BASE = np.uint64(0x9E3779B97F4A7C15)
_TRAINING = np.uint32(1 << 31)
_DEALT = "bucket long, block long, size long, codes binary, rare binary"


class Numbers:
    """Hashes and counts of the numbered words; number 0 is the end of a text, with hash 0."""

    def __init__(self, counts: DataFrame, most: int = NUMBERED):
        """Choose the most frequent words of ``counts`` (word and n), ``most`` at most."""
        step = F.floor(F.log2("n"))
        total, least = 0, 64
        # One row for each doubling of the count.
        for found, size in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
            total += size
            if total > most:
                break
            least = found
        self.least = least
        chosen = counts.where(self.has("n")).select("word", "n").toArrow()
        words, n = chosen.column("word").to_numpy().view(np.uint64), chosen.column("n").to_numpy()
        order = np.lexsort([words, -n])
        order = order[words[order] != 0]
        self.words = np.append(np.uint64(0), words[order])
        self.counts = np.append(n[words == 0].sum(), n[order])
        self.order = np.argsort(self.words)
        self.sorted = self.words[self.order]

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words; those without one get the number after the last."""
        # Looking words up in their order is faster, since neighbours lie in the same part of the table.
        order, at = np.argsort(hashes), np.empty(len(hashes), np.int64)
        at[order] = np.searchsorted(self.sorted, hashes[order])
        at = np.minimum(at, len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], len(self.words)).astype(np.uint32)

    def has(self, uses: str) -> Column:
        """Whether a row's ``word``, which has the count ``uses``, is numbered."""
        return (F.floor(F.log2(uses)) >= self.least) | (F.col("word") == 0)

    def chances(self, words: DataFrame, unknown: float) -> np.ndarray:
        """The column chance of ``words`` in the order of the numbers, then ``unknown``, which words that aren't there get too."""
        found = words.where(self.has("uses")).select("word", "chance").toArrow()
        out = np.full(len(self.words) + 1, unknown)
        out[self.codes(found.column("word").to_numpy().view(np.uint64))] = found.column("chance").to_numpy()
        return out


def pack(columns: np.ndarray) -> bytes:
    """Compress rows of 32-bit numbers, the bytes of equal weight side by side."""
    planes = np.empty((len(columns), 4, columns.shape[1]), np.uint8)
    for k in range(4):
        planes[:, k] = columns >> np.uint32(8 * k)
    return pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpack(data: bytes, rows: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.Codec("zstd").decompress(data, rows * size * 4), np.uint8).reshape(rows, 4, size)
    out = planes[:, 3].astype(np.uint32)
    for k in (2, 1, 0):
        out <<= np.uint32(8)
        out |= planes[:, k]
    return out


def numbered_texts(docs: DataFrame, training: Column, numbers: Broadcast) -> DataFrame:
    """The words of all texts as numbers, many texts a row, given ``Numbers``.

    ids, flags (1: training text, 2: without an id) and sizes are those of the texts, rare
    has the hashes of words without a number. ``block`` tells the rows apart once they are written.
    """
    def row(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, flags, sizes, hashes = (np.concatenate(x) for x in zip(*held, strict=True))
        codes = numbers.value.codes(hashes)
        rare = hashes[codes == len(numbers.value.words)]
        return pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes()], pa.binary()) for x in (ids, flags, sizes, rare)] + [pa.array([pack(codes[None])], pa.binary())],
            ["ids", "flags", "sizes", "rare", "codes"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch, whole in slices(batches):
            words = split_words(whole, lower=True)
            sizes = np.diff(words.first)
            hashes = np.zeros(len(words.hashes) + len(batch), np.uint64)
            hashes[np.arange(len(words.hashes)) + np.repeat(np.arange(len(batch)), sizes)] = words.hashes
            ids = batch.column("doc_id")
            flags = batch.column("training").to_numpy(zero_copy_only=False) + 2 * ids.is_null().to_numpy(zero_copy_only=False)
            held.append((ids.fill_null(0).to_numpy(), flags.astype(np.uint8), sizes + 1, hashes))
            size += len(hashes)
            if size >= HELD_WORDS:
                yield row(held)
                held, size = [], 0
        if held:
            yield row(held)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
            .mapInArrow(encode, "ids binary, flags binary, sizes binary, rare binary, codes binary")
            .select(F.monotonically_increasing_id().alias("block"), "*"))


def read_texts(batches: Iterator[pa.RecordBatch], numbered: int) -> Iterator[tuple[np.ndarray, ...]]:
    """block, ids, flags, sizes, words and rare of each row of ``numbered_texts``; from ``numbered`` on, words are places in rare."""
    for batch in batches:
        for block, ids, flags, sizes, rare, codes in zip(*batch.columns, strict=True):
            sizes, rare = np.frombuffer(sizes.as_buffer(), np.int64), np.frombuffer(rare.as_buffer(), np.uint64)
            words = unpack(codes.as_buffer(), 1, int(sizes.sum()))[0]
            words[words == numbered] += np.arange(len(rare), dtype=np.uint32)
            yield (block.as_py(), np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(flags.as_buffer(), np.uint8),
                   sizes, words, rare)


class Dealer:
    """Deals the words of texts (from ``numbered_texts``) into buckets by the word before them."""

    def __init__(self, numbers: Broadcast, tokens: int, common: np.ndarray):
        """``common`` has the hashes of words whose followers are left out."""
        self.numbers, self.common = numbers, common
        self.buckets = max(LEAST_BUCKETS, tokens // BUCKET_WORDS)

    def _placed(self, batches: Iterator[pa.RecordBatch], train: bool, part: int = 0, parts: int = 1) -> Iterator[tuple[np.ndarray, ...]]:
        """Of each row: block, flags, hashes by number, bucket of each word, and its text, the two words before it and itself."""
        known = self.numbers.value.words
        for block, _, flags, sizes, words, rare in read_texts(batches, len(known)):
            names = np.append(known, rare)
            first = np.cumsum(sizes) - sizes
            before = np.append(np.uint32(0), words[:-1])
            second = np.append(np.uint32(0), before[:-1])
            second[first] = 0
            text = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
            # The bucket of each numbered word and of each rare one.
            bucket = (mix(names + np.uint64(1)) % np.uint64(self.buckets)).astype(np.int32)
            if len(self.common):
                bucket[np.isin(names, self.common)] = -1
            bucket = bucket[before]
            kept = (bucket >= 0) & (bucket % parts == part)
            if train:
                kept &= (flags & 1)[text] > 0
            yield block, flags, names, bucket[kept], np.stack([text[kept], second[kept], before[kept], words[kept]])

    def dealt(self, texts: DataFrame, train: bool, part: int = 0, parts: int = 1) -> DataFrame:
        """A row for each bucket and row of texts; only training texts if ``train``, and one bucket in ``parts``."""
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbered = len(self.numbers.value.words)
            for block, flags, names, bucket, columns in self._placed(batches, train, part, parts):
                order = np.argsort(bucket.astype(np.min_scalar_type(self.buckets)), kind="stable")
                bucket, columns = bucket[order], np.stack([x[order] for x in columns])
                cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
                text, words = columns[0], columns[1:]
                # From one text to the next, beginning anew in each bucket.
                steps = np.diff(text, prepend=np.uint32(0))
                steps[cuts[:-1]] = text[cuts[:-1]] + 1
                codes = np.stack([steps | (flags & 1).astype(np.uint32)[text] << np.uint32(31), *np.minimum(words, np.uint32(numbered))])
                out = []
                for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                    own = words[:, start:end]
                    out.append((int(bucket[start]), block, end - start, pack(codes[:, start:end]), names[own[own >= numbered]].tobytes()))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["bucket", "block", "size", "codes", "rare"])

        return texts.mapInArrow(deal, _DEALT)

    def rare_words(self, texts: DataFrame) -> DataFrame:
        """The words without a number that each bucket holds: bucket and word."""
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbered = len(self.numbers.value.words)
            for _, _, names, bucket, columns in self._placed(batches, False):
                rare = columns[3] >= numbered
                yield pa.RecordBatch.from_arrays([pa.array(bucket[rare].astype(np.int64)), pa.array(names[columns[3][rare]].view(np.int64))],
                                                 ["bucket", "word"])

        return texts.mapInArrow(find, "bucket long, word long").distinct()


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in columns], axis=0)
    return new


def dense(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of ``numbers``, which are below ``size``, and the place of each number among them."""
    used = np.zeros(size, bool)
    used[numbers] = True
    return np.flatnonzero(used), (np.cumsum(used, dtype=np.int32) - 1)[numbers]


def sorted_by(*columns: np.ndarray) -> np.ndarray:
    """The order of rows by columns of whole numbers from 0, the first column first."""
    bits = [int(x.max()).bit_length() for x in columns]
    if sum(bits) > 63:
        return np.lexsort(columns[::-1])
    key = columns[0].astype(np.int64)
    for column, width in zip(columns[1:], bits[1:], strict=True):
        key <<= width
        key |= column
    return np.argsort(key)


class Restaurants:
    """All restaurants of a bucket, with an empty seating for what occurs in no training text."""

    def __init__(self, rows: pa.Table, words: np.ndarray):
        """``words`` has the hashes of the numbered words."""
        sizes = rows.column("size").to_numpy()
        text, second, before, word = columns = [np.empty(sizes.sum(), np.uint32) for _ in range(4)]
        texts, ends, rare, training = 0, np.cumsum(sizes), [], []
        #: Of each block, the steps from one text that has words here to the next.
        self.blocks, self.steps = rows.column("block").to_numpy(), []
        for size, end, data, others in zip(sizes, ends, rows.column("codes"), rows.column("rare"), strict=True):
            part = unpack(data.as_buffer(), 4, int(size))
            steps = part[0] & ~_TRAINING
            new = steps > 0
            training.append(part[0][new] >= _TRAINING)
            self.steps.append(steps[new])
            part[0] = np.cumsum(new) - 1 + texts
            rare.append(np.frombuffer(others.as_buffer(), np.uint64))
            texts += len(training[-1])
            for column, values in zip(columns, part, strict=True):
                column[end - size:end] = values
        training = np.concatenate(training)
        # Words without a number get one that holds within the bucket.
        rare, place = np.unique(np.concatenate(rare), return_inverse=True)
        done = 0
        for size, end in zip(sizes, ends, strict=True):
            for column in columns[1:]:
                own = column[end - size:end]
                other = own == len(words)
                count = np.count_nonzero(other)
                own[other] += place[done:done + count].astype(np.uint32)
                done += count
        del columns, own, part, values, column
        self.numbered, self.names = len(words), np.append(words, rare)
        seconds, second = dense(second, len(self.names))
        befores, before = dense(before, len(self.names))
        self.words, word = dense(word, len(self.names))
        order = sorted_by(before, word, second)
        # One after another, so that each column is held twice only for a moment.
        self.text = text[order]
        del text
        second = second[order]
        before = before[order]
        word = word[order]
        at = np.flatnonzero(changes(before, word, second))
        self.sizes = np.diff(np.append(at, len(order))).astype(np.int32)
        del order
        self.n = np.add.reduceat(training[self.text], at, dtype=np.int32)
        self.second, self.seconds, before, word = second[at], seconds, before[at], word[at]
        new = changes(before, word)
        self.single = np.cumsum(new, dtype=np.int32) - 1
        self.before, self.befores, self.word = before[new], befores, word[new]
        self.tables = np.minimum(self.n, 1)
        self.single_n = np.bincount(self.single, self.tables, len(self.word))
        self.single_tables = np.minimum(self.single_n, 1)

    def open(self) -> None:
        """Prepare for sweeps."""
        before = self.before[self.single]
        order = sorted_by(before, self.second)
        new = changes(before[order], self.second[order])
        self.pair = np.empty(len(order), np.int32)
        self.pair[order] = np.cumsum(new, dtype=np.int32) - 1
        self.pairs = np.count_nonzero(new)
        # Only words that occur again can have more than one table.
        self.again = np.flatnonzero(self.n > 1)
        hashes, befores = self.names[self.words], self.names[self.befores]
        pair = mix(self.names[self.seconds[self.second[self.again]]] * _PAIR_BASE + befores[before[self.again]])
        self.seeds = mix(pair) + hashes[self.word[self.single[self.again]]]
        self.single_seeds = mix(befores)[self.before] + hashes[self.word]
        self.means = [np.zeros(len(x)) for x in (self.n, self.word, self.word)]

    def chances(self, known: np.ndarray, rare: pa.Table, column: str) -> np.ndarray:
        """The word model's probability of each word after one word.

        ``known`` has those of the numbered words and that of an unknown word, ``rare`` those of words without a number.
        """
        out = known[np.minimum(self.words, self.numbered)]
        if len(rare):
            words = rare.column("word").to_numpy().view(np.uint64)
            order = np.argsort(words)
            asked = np.flatnonzero(self.words >= self.numbered)
            hashes = self.names[self.words[asked]]
            place = order[np.minimum(np.searchsorted(words[order], hashes), len(words) - 1)]
            hit = words[place] == hashes
            out[asked[hit]] = rare.column(column).to_numpy()[place[hit]]
        return out[self.word]

    def customers(self) -> tuple[np.ndarray, np.ndarray]:
        """Words and the tables that send them to the word model."""
        n = np.bincount(self.word, self.single_tables, len(self.words))
        return self.names[self.words[n > 0]], n[n > 0]

    def _single(self, n: np.ndarray, tables: np.ndarray, discount: float, parent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities after one word, and the weight of a new table there."""
        fresh = STRENGTH + discount * np.bincount(self.before, tables, len(self.befores))
        room = STRENGTH + np.bincount(self.before, n, len(self.befores))
        return (n - discount * tables) / room[self.before] + (fresh / room)[self.before] * parent, fresh[self.before] * parent

    def sweep(self, parent: np.ndarray, discounts: tuple[float, float], number: int, share: float) -> None:
        """Seat all restaurants anew, given the word model's ``parent``; ``share`` is the sweep's weight in the means."""
        of_two, of_one = discounts
        chance, fresh = self._single(self.single_n, self.single_tables, of_one, parent)
        opened = np.bincount(self.pair, self.tables, self.pairs)
        some = self.again
        self.tables[some] = seat(self.n[some], (STRENGTH + of_two * opened[self.pair[some]]) * chance[self.single[some]], of_two,
                                 mix(self.seeds + np.uint64(number)))
        self.single_n = np.bincount(self.single, self.tables, len(self.word))
        some = np.flatnonzero(self.single_n > 1)
        self.single_tables = np.minimum(self.single_n, 1)
        self.single_tables[some] = seat(self.single_n[some], fresh[some], of_one, mix(self.single_seeds[some] + np.uint64(number)))
        if share:
            for mean, now in zip(self.means, (self.tables, self.single_n, self.single_tables), strict=True):
                mean += share * now

    def scores(self, parent: np.ndarray, discounts: tuple[float, float]) -> list[np.ndarray]:
        """Of each block's texts, the log10 probability of their words here by the mean seating, given ``parent``."""
        of_two, of_one = discounts
        tables, single_n, single_tables = self.means
        one, _ = self._single(single_n, single_tables, of_one, parent)
        room = STRENGTH + np.bincount(self.pair, self.n, self.pairs)
        back = (STRENGTH + of_two * np.bincount(self.pair, tables, self.pairs)) / room
        chance = back[self.pair]
        chance *= one[self.single]
        chance += (self.n - of_two * tables) / room[self.pair]
        cuts = np.cumsum([len(x) for x in self.steps])
        return np.split(np.bincount(self.text, np.repeat(np.log10(chance), self.sizes), cuts[-1]), cuts[:-1])


class DealtContexts:
    """Passes over the buckets: the first customers of the word model, those after the sweeps, and the scores."""

    def __init__(self, texts: DataFrame, dealer: Dealer, keep: Callable[[DataFrame], DataFrame]):
        self.texts, self.dealer, self.keep = texts, dealer, keep
        self.rare = keep(dealer.rare_words(texts))

    def start(self) -> tuple[DataFrame, list[int]]:
        """The words (word, n) that contexts with one table for each word ask for.

        Also how many words occur once and twice after two words, and after one in different places.
        """
        numbers = self.dealer.numbers

        def first(bucket: pa.Table) -> pa.Table:
            found = Restaurants(bucket, numbers.value.words)
            words, n = found.customers()
            sizes = [np.count_nonzero(x == k) for x in (found.n, found.single_n) for k in (1, 2)]
            return pa.table({"size": np.repeat([False, True], [len(words), 4]), "word": np.append(words.view(np.int64), range(4)),
                             "n": np.append(n, sizes).astype(np.int64)})

        rows = self.dealer.dealt(self.texts, True).groupBy("bucket").applyInArrow(first, "size boolean, word long, n long")
        found = self.keep(rows.groupBy("size", "word").agg(F.sum("n").alias("n")))
        sizes = {r["word"]: r["n"] for r in found.where("size").collect()}
        return found.where("NOT size").select("word", "n"), [sizes.get(k, 0) for k in range(4)]

    def _seated(self, train: bool, chances: list[tuple[DataFrame, float]], discounts: tuple[float, float],
                shares: list[float], result: Callable[[Restaurants, list[np.ndarray]], pa.Table], schema: str,
                part: int = 0, parts: int = 1) -> DataFrame:
        """Seat all buckets by the first of ``chances`` (words and the chance of an unknown one), then take each one's ``result``."""
        numbers, spark = self.dealer.numbers, self.rare.sparkSession
        known = spark.sparkContext.broadcast([numbers.value.chances(*x) for x in chances])
        rare = self.rare.where(F.col("bucket") % parts == part)
        for k, (words, _) in enumerate(chances):
            rare = rare.join(words.where(~numbers.value.has("uses")).select("word", F.col("chance").alias(f"chance{k}")), "word")

        def seated(dealt: pa.Table, rare: pa.Table) -> pa.Table:
            if not len(dealt):
                return result(None, [])
            found = Restaurants(dealt, numbers.value.words)
            parents = [found.chances(x, rare, f"chance{k}") for k, x in enumerate(known.value)]
            found.open()
            for number, share in enumerate(shares):
                found.sweep(parents[0], discounts, number, share)
            return result(found, parents)

        return self.dealer.dealt(self.texts, train, part, parts).groupBy("bucket").cogroup(rare.groupBy("bucket")).applyInArrow(seated, schema)

    def customers(self, words: DataFrame, unknown: float, discounts: tuple[float, float], shares: list[float]) -> DataFrame:
        """The words that contexts ask for after a sweep for each of ``shares``: word and n."""
        def result(found: Restaurants | None, _: list[np.ndarray]) -> pa.Table:
            asked, n = found.customers() if found else (np.zeros(0, np.uint64), np.zeros(0))
            return pa.table({"word": asked.view(np.int64), "n": n.astype(np.int64)})

        # Means are only needed for scores.
        rows = self._seated(True, [(words, unknown)], discounts, [0.0] * len(shares), result, "word long, n long")
        return self.keep(rows.groupBy("word").agg(F.sum("n").alias("n")))

    def scores(self, chances: list[tuple[DataFrame, float]], discounts: tuple[float, float], shares: list[float]) -> DataFrame:
        """Log10 probabilities of all texts, in parts: doc_id and score. ``chances`` are those for the sweeps and those after them.

        A bucket gives one row for each block of texts, whose texts' parts are then added up together. Buckets are
        dealt in two halves, one after the other, so only one of them is on disk at a time.
        """
        def result(found: Restaurants | None, parents: list[np.ndarray]) -> pa.Table:
            blocks, steps, parts = (found.blocks, found.steps, found.scores(parents[1], discounts)) if found else (np.zeros(0, np.int64), [], [])
            return pa.table({"block": blocks, "size": pa.array([len(x) for x in parts], pa.int64()),
                             "steps": pa.array([pack(x[None]) for x in steps], pa.binary()),
                             "scores": pa.array([x.tobytes() for x in parts], pa.binary())})

        def add(texts: pa.Table, parts: pa.Table) -> pa.Table:
            ids = np.frombuffer(texts.column("ids")[0].as_buffer(), np.int64)
            flags = np.frombuffer(texts.column("flags")[0].as_buffer(), np.uint8)
            total = np.zeros(len(ids))
            for size, steps, scores in zip(*(parts.column(c) for c in ("size", "steps", "scores")), strict=True):
                at = np.cumsum(unpack(steps.as_buffer(), 1, size.as_py())[0], dtype=np.int64) - 1
                total[at] += np.frombuffer(scores.as_buffer(), np.float64)
            return pa.table({"doc_id": pa.array(ids, mask=flags & 2 > 0), "score": total})

        schema = "block long, size long, steps binary, scores binary"
        texts = self.texts.select("block", "ids", "flags").groupBy("block")
        halves = [self._seated(False, chances, discounts, shares, result, schema, part, 2).groupBy("block") for part in range(2)]
        first, second = (self.keep(texts.cogroup(rows).applyInArrow(add, "doc_id long, score double")) for rows in halves)
        return first.unionByName(second)
