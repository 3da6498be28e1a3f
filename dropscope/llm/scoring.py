"""Language-model scores of texts by a hierarchical Pitman-Yor model.

Every word of the training texts is a customer in the restaurant of the two words
before it, seated at a table that serves this word. A new table asks the parent for
its word: the restaurant of the one word before, then the word restaurant, then a speller
that writes it letter by letter. The speller is itself a hierarchy of restaurants,
one for each context of up to two letters; a context's parent is the context
without its first letter, so contexts that end alike share it. The root is uniform.

Outcomes are the words of the training texts, and one more that stands for any other
word. The speller's probabilities are scaled to the known words; the other outcome
gets the share of one word.

Gibbs sweeps empty and refill the tables of each word, given all other tables and
the parent's probabilities. Probabilities of several sweeps after the first ones
are averaged.

The word counts stay distributed. Letters are grouped into 48 symbols, so the
speller is a table of fixed size whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropscope.llm.contexts import Contexts, discount_of, grams
from dropscope.llm.dealt import NUMBERED, Dealer, DealtContexts, Numbers, changes, numbered_texts, read_texts
from dropscope.llm.language import held_out
from dropscope.llm.seating import STRENGTH, seat
from dropscope.llm.steps import written
from dropscope.llm.text import byte_view, mix, slices, split_words
from dropscope.session import scratch_path

SWEEPS, KEPT = 4, 2
LETTER_DISCOUNT = 0.5
#: Uses of a word up to which all that follows it is seated within one task.
FOLLOWERS = 1 << 23

SYMBOLS, END = 48, 47
#: Letters that a spelling probability looks at, its own included.
ORDER = 3
_SYMBOL = np.full(256, 46, np.int64)
_SYMBOL[97:123] = np.arange(26)
_SYMBOL[128:192] = 26 + np.arange(64) // 4
_SYMBOL[48:58] = 42
_SYMBOL[[ord(c) for c in ".,;:!?"]] = 43
_SYMBOL[[0xC2, 0xC3]] = 44
_SYMBOL[0xC4:] = 45
#: Log10 share of each byte within its symbol.
_SHARE = -np.log10(np.bincount(_SYMBOL, minlength=SYMBOLS)[_SYMBOL])


class Speller:
    """Probabilities of each symbol after the two before it, by restaurants that share parents."""

    def __init__(self):
        self.levels = [np.full((SYMBOLS,) * n, 1 / SYMBOLS) for n in range(1, ORDER + 1)]
        self.tables = [np.zeros((SYMBOLS,) * n) for n in range(1, ORDER + 1)]

    def sweep(self, customers: np.ndarray, seed: int) -> None:
        """Seat all letters anew, from the longest contexts to the shortest, and update the probabilities."""
        counts = [customers.reshape((SYMBOLS,) * ORDER)]
        for n in reversed(range(ORDER)):
            parent = self.levels[n - 1] if n else np.array(1 / SYMBOLS)
            fresh = (STRENGTH + LETTER_DISCOUNT * self.tables[n].sum(axis=-1, keepdims=True)) * parent
            used = np.flatnonzero(counts[0])
            seated = np.zeros(SYMBOLS ** (n + 1))
            seated[used] = seat(counts[0].ravel()[used], np.broadcast_to(fresh, counts[0].shape).ravel()[used],
                                LETTER_DISCOUNT, mix(used.astype(np.uint64) * np.uint64(8191) + np.uint64(seed)))
            self.tables[n] = seated.reshape(counts[0].shape)
            counts.insert(0, self.tables[n].sum(axis=0))
        parent = np.array(1 / SYMBOLS)
        for n, count in enumerate(counts[1:]):
            tables = self.tables[n]
            back = STRENGTH + LETTER_DISCOUNT * tables.sum(axis=-1, keepdims=True)
            parent = (count - LETTER_DISCOUNT * tables + back * parent) / (STRENGTH + count.sum(axis=-1, keepdims=True))
            self.levels[n] = parent

    def log_table(self) -> np.ndarray:
        return np.log10(self.levels[-1]).astype(np.float32).ravel()


def spelling(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cells of the speller's table that each word uses, where each word begins, and its bytes' shares."""
    data, bounds = byte_view(column)
    ends = bounds[1:] + np.arange(len(column))
    begin = np.append(0, ends[:-1] + 1)
    letter = np.ones(len(data) + len(column), bool)
    letter[ends] = False
    symbols = np.full(len(letter) + ORDER - 1, END, np.int32)
    symbols[ORDER - 1:][letter] = _SYMBOL[data]
    cells = symbols[ORDER - 1:].copy()
    for back in range(1, ORDER):
        before = symbols[ORDER - 1 - back:-back].copy()
        # The symbol right before a word is the end of the last one; those before that are none of its own.
        for depth in range(back - 1):
            at = begin + depth
            before[at[at < len(before)]] = END
        cells += before * np.int32(SYMBOLS ** back)
    shares = np.concatenate([[0], np.cumsum(_SHARE[data])])
    return cells, begin, shares[bounds[1:]] - shares[bounds[:-1]]


def spelling_chances(column: pa.Array, letters: np.ndarray) -> np.ndarray:
    """The probability that the speller writes each word."""
    cells, begin, shares = spelling(column)
    return 10.0 ** (np.add.reduceat(letters[cells].astype(float), begin) + shares)


@dataclass
class Sweep:
    """What a word's probability depends on in one sweep."""

    number: int
    letters: np.ndarray
    tables: float
    #: Factor that makes the spelling probabilities of all known words add up to their share.
    scale: float = 1.0


@dataclass
class WordModel:
    """Totals of the word restaurant's customers and the sweeps that probabilities are averaged over."""

    tokens: int
    types: int
    discount: float
    sweeps: list[Sweep] = field(default_factory=list)

    def seated(self, column: pa.Array, counts: np.ndarray, sweep: Sweep) -> tuple[np.ndarray, np.ndarray]:
        """Tables and parent probabilities of known words in one sweep."""
        spelled = sweep.scale * spelling_chances(column, sweep.letters)
        fresh = (STRENGTH + self.discount * sweep.tables) * spelled
        tables = np.minimum(counts, 1).astype(float)
        # Only words with more customers can have more than one table.
        some = np.flatnonzero(counts > 1)
        seeds = word_hashes(column.take(pa.array(some))) + np.uint64(sweep.number)
        tables[some] = seat(counts[some], fresh[some], self.discount, seeds)
        return tables, spelled

    def log10(self, column: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Average probability of known words, given how often they occur in training."""
        total = np.zeros(len(column))
        for sweep in self.sweeps:
            tables, spelled = self.seated(column, counts, sweep)
            total += counts - self.discount * tables + (STRENGTH + self.discount * sweep.tables) * spelled
        return np.log10(np.maximum(total, 1e-300) / len(self.sweeps) / (STRENGTH + self.tokens))

    def unknown(self) -> float:
        """The same for a word that isn't known."""
        tables = np.mean([sweep.tables for sweep in self.sweeps])
        return float(np.log10((STRENGTH + self.discount * tables) / (self.types + 1) / (STRENGTH + self.tokens)))


def word_hashes(column: pa.Array) -> np.ndarray:
    """Hashes of words given one by one; the end of a text, written as an empty word, has hash 0."""
    words = split_words(column)
    out = np.zeros(len(column), np.uint64)
    out[np.diff(words.first) > 0] = words.hashes
    return out


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs``: word and n; the empty word stands for the ends of texts."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in slices(batches):
            words = split_words(whole, lower=True)
            order = np.argsort(words.hashes)
            at = np.flatnonzero(changes(words.hashes[order]))
            where, uses = order[at], np.diff(np.append(at, len(order)))
            raw = byte_view(whole)[0].tobytes().lower()
            spelled = [raw[i:j] for i, j in zip(words.starts[where].tolist(), words.ends[where].tolist())] + [b""]
            yield pa.RecordBatch.from_arrays([pa.array(spelled, pa.binary()).cast(pa.string()),
                                              pa.array(np.append(uses, len(batch)))], ["word", "n"])

    return docs.select("text").mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def sample(words: DataFrame, sweeps: int = SWEEPS, kept: int = KEPT) -> WordModel:
    """Run Gibbs sweeps over a table of word counts and keep the last ones."""
    spark = words.sparkSession
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1),
                     F.count_if(F.col("n") == 2)).first()
    once, twice = sums[2], sums[3]
    model = WordModel(sums[0], sums[1], min(0.95, max(0.05, once / max(1, once + 2 * twice))))
    speller = Speller()
    sweep = _scaled(words, model, Sweep(0, speller.log_table(), float(sums[1])))
    for number in range(sweeps):
        shipped = spark.sparkContext.broadcast((model, sweep))

        def refill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, sweep = shipped.value
            letters, total = np.zeros(SYMBOLS ** ORDER), 0.0
            for batch, whole in slices(batches, "word"):
                seated, _ = model.seated(whole, batch.column("n").to_numpy(), sweep)
                cells, begin, _ = spelling(whole)
                letters += np.bincount(cells, np.repeat(seated, np.diff(np.append(begin, len(cells)))), len(letters))
                total += seated.sum()
            used = np.flatnonzero(letters)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(letters[used], total))], ["cell", "n"])

        # At most 48**3 cells, however large the corpus.
        found = words.mapInArrow(refill, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        cells, counts = found.column("cell").to_numpy(), found.column("n").to_numpy()
        customers = np.zeros(SYMBOLS ** ORDER)
        customers[cells[cells >= 0]] = counts[cells >= 0]
        tables = float(counts[cells < 0].sum())
        speller.sweep(customers, number)
        shipped.destroy()
        # The next sweep starts from what this one leaves.
        sweep = _scaled(words, model, Sweep(number + 1, speller.log_table(), tables))
        if number >= sweeps - kept:
            model.sweeps.append(replace(sweep, number=number))
    return model


def _scaled(words: DataFrame, model: WordModel, sweep: Sweep) -> Sweep:
    """Scale the spelling probabilities to the known words."""
    shipped = words.sparkSession.sparkContext.broadcast(sweep.letters)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = float(sum(spelling_chances(whole, shipped.value).sum() for _, whole in slices(batches, "word")))
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

    total = words.select("word").mapInArrow(add, "total double").agg(F.sum("total")).first()[0]
    sweep.scale = model.types / (model.types + 1) / total if total else 1.0
    return sweep


def plain_scores(texts: DataFrame, numbers: Broadcast, counts: DataFrame, tokens: int, types: int) -> DataFrame:
    """Scores by smoothed counts, in parts: doc_id, n_tokens, n_known and base_score."""
    floor = float(tokens + 0.1 * (types + 1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.append(numbers.value.counts, 0)
        weights = np.append(np.log10((counts[:-1] + 0.1) / floor), 0.0)
        for _, ids, flags, sizes, words, rare in read_texts(batches, len(counts) - 1):
            text = np.repeat(np.arange(len(sizes)), sizes)
            others = text[words >= len(counts) - 1]
            words = np.minimum(words, len(counts) - 1)
            # A row for each text, then one for each word without a number.
            whose = np.append(np.arange(len(sizes)), others)
            more = np.zeros(len(others), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[whose], mask=(flags[whose] & 2) > 0), pa.array(np.append(np.zeros(len(sizes), np.int64), rare.view(np.int64)),
                                                                             mask=np.arange(len(whose)) < len(sizes)),
                 pa.array(np.append(sizes, more)), pa.array(np.append(np.bincount(text, counts[words] > 0, len(sizes)).astype(np.int64), more)),
                 pa.array(np.append(np.bincount(text, weights[words], len(sizes)), more))],
                ["doc_id", "word", "n_tokens", "n_known", "base_score"])

    rows = texts.mapInArrow(add, "doc_id long, word long, n_tokens long, n_known long, base_score double")
    other = F.log10((F.coalesce("seen", F.lit(0)) + 0.1) / floor)
    return rows.join(counts.select("word", F.col("n").alias("seen")), "word", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.col("seen").isNotNull().cast("long")).alias("n_known"),
        F.sum(F.when(F.col("word").isNull(), F.col("base_score")).otherwise(other)).alias("base_score"))


def score(docs: DataFrame, training: Column, sweeps: int = SWEEPS, numbered: int = NUMBERED, followers: int = FOLLOWERS) -> DataFrame:
    """Score each text by a model of the texts for which ``training`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (those that occur in
    training), train_tokens, base_score (by smoothed counts) and score, both log10
    probabilities of the whole text. A null text is an empty one. Rows that repeat
    an id count as one document. Without training texts all words are unknown.

    ``numbered`` words at most get a short number. What follows a word is seated within
    one task, but for words with more than ``followers`` uses Spark spreads it over many.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "words")
    steps = count()

    def keep(rows: DataFrame) -> DataFrame:
        return written(rows, f"{path}/{next(steps)}")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in slices(batches, "spelled"):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(word_hashes(whole).view(np.int64))], ["spelled", "n", "word"])

    counts = keep(count_words(docs.where(training)).withColumnRenamed("word", "spelled")
                  .mapInArrow(hashed, "spelled string, n long, word long"))
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    def word_model(customers: DataFrame) -> tuple[DataFrame, float]:
        """Probabilities of the known words and of any other, given the words that contexts ask for."""
        customers = keep(counts.select("word", "spelled", F.col("n").alias("uses")).join(customers, "word")
                         .select(F.col("spelled").alias("word"), "n", "uses"))
        model = sample(customers, sweeps)
        shipped = spark.sparkContext.broadcast(model)

        def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, whole in slices(batches, "word"):
                chances = 10.0 ** shipped.value.log10(whole, batch.column("n").to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(word_hashes(whole).view(np.int64)), pa.array(chances), batch.column("uses")],
                                                 ["word", "chance", "uses"])

        return keep(customers.mapInArrow(rate, "word long, chance double, uses long")), 10.0 ** model.unknown()

    table = Numbers(counts, numbered)
    numbers = spark.sparkContext.broadcast(table)
    texts = keep(numbered_texts(docs, training, numbers))
    common = table.words[table.counts > followers]
    dealt = DealtContexts(texts, Dealer(numbers, tokens, common), keep)
    customers, sizes = dealt.start()
    spread = None
    if len(common):
        after_common = F.col("before").isin(common.view(np.int64).tolist())
        spread = Contexts(keep(grams(docs.where(training)).where(after_common).groupBy("pair", "before", "word")
                               .agg(F.sum("uses").alias("n"))), keep)
        sizes = [a + b for a, b in zip(sizes, spread.sizes, strict=True)]

    def together(customers: DataFrame) -> DataFrame:
        return customers.unionByName(spread.customers()).groupBy("word").agg(F.sum("n").alias("n")) if spread else customers

    discounts = discount_of(*sizes[:2]), discount_of(*sizes[2:])
    kept = min(KEPT, sweeps)
    shares = [1 / kept if number >= sweeps - kept else 0.0 for number in range(sweeps)]
    first = word_model(together(customers))
    if spread:
        spread.discounts = discounts
        for number, share in enumerate(shares):
            spread.sweep(first[0], number, share)
    last = word_model(together(dealt.customers(*first, discounts, shares)))
    scores = dealt.scores([first, last], discounts, shares)
    if spread:
        rated = spread.log10(grams(docs).where(after_common), *last)
        scores = scores.unionByName(rated.select("doc_id", (F.col("uses") * F.col("chance")).alias("score")))
    plain = plain_scores(texts, numbers, counts, tokens, types).withColumn("score", F.lit(0.0))
    nothing = {"n_tokens": F.lit(0), "n_known": F.lit(0), "base_score": F.lit(0.0)}
    return plain.unionByName(scores.withColumns(nothing)).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a model of nine tenths of them."""
    found = score(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out(10))
    return found.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
