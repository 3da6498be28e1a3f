"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

A text is the average of the embeddings of all its byte sequences of two to four
bytes, hashed into a fixed number of slots. Embeddings and class weights are
trained together by stochastic gradient descent. A temperature fitted on rows left
out of training turns the softmax into calibrated probabilities, and texts whose
best language stays below a threshold are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropscope.llm.text import byte_view, slices

SLOTS = 1 << 13
DIMENSIONS = 16
#: Labelled texts of each language that a model is trained on.
ROWS_PER_LANGUAGE = 600
#: Texts whose subword shares are held at once, 8,192 numbers for each.
TEXTS_AT_ONCE = 256
UNDETERMINED = "und"
#: Answers less probable than this are rejected.
LEAST_PROBABILITY = 0.5

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def subword_shares(column: pa.Array) -> np.ndarray:
    """The share of each slot among the subwords of each text; letters count, other ASCII bytes are blanks."""
    data, bounds = byte_view(column)
    codes = _FOLD[data]
    out = np.zeros(len(column) * SLOTS, np.float32)
    row = np.repeat(np.arange(len(column), dtype=np.int64) * SLOTS, np.diff(bounds))
    for n in (2, 3, 4):
        if len(codes) < n:
            break
        gram, last = codes[:len(codes) - n + 1].copy(), len(codes) - n + 1
        blank = gram == 32
        for k in range(1, n):
            gram = gram * np.uint32(0x01000193) + codes[k:k + last]
            blank &= codes[k:k + last] == 32
        slot = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
        keep = ~blank & (row[:last] == row[n - 1:])
        out += np.bincount(row[:last][keep] + slot[keep], minlength=len(out)).astype(np.float32)
    out = out.reshape(len(column), SLOTS)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


@dataclass
class LanguageModel:
    """Class names, weights of each slot for each class, biases and temperature."""

    names: list[str]
    weights: np.ndarray
    biases: np.ndarray
    temperature: float = 1.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax((shares @ self.weights + self.biases) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def fit(shares: np.ndarray, labels: list[str], epochs: int = 30, rate: float = 20.0, seed: int = 7) -> LanguageModel:
    """Train on the subword shares and labels of some texts.

    Every fifth row is left out of training and fits the temperature: the average
    probability of the answers on these rows equals the share that is right.
    """
    names = sorted(set(labels))
    wanted = np.searchsorted(names, labels)
    order = np.random.default_rng(seed)
    held = np.arange(len(labels)) % 5 == 4
    train = np.flatnonzero(~held)
    embeddings = order.normal(0, 1, (SLOTS, DIMENSIONS)).astype(np.float32)
    weights, biases = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for some in np.array_split(order.permutation(train), max(1, len(train) // 32)):
            x = shares[some]
            hidden = x @ embeddings
            error = _softmax(hidden @ weights + biases)
            error[np.arange(len(some)), wanted[some]] -= 1
            error /= len(some)
            back = error @ weights.T
            weights -= step * (hidden.T @ error)
            biases -= 0.1 * error.sum(axis=0)
            embeddings -= step * (x.T @ back)
    model = LanguageModel(names, embeddings @ weights, biases)
    if held.any():
        right = model.probabilities(shares[held]).argmax(axis=1) == wanted[held]
        # One imagined hit and miss keep a faultless model from claiming certainty.
        share_right = (right.sum() + 1) / (len(right) + 2)

        def surplus(temperature: float) -> float:
            model.temperature = temperature
            return abs(model.probabilities(shares[held]).max(axis=1).mean() - share_right)

        model.temperature = min(np.geomspace(0.05, 50, 80), key=surplus)
    return model


def train(docs: DataFrame, learn: Column) -> LanguageModel | None:
    """Fit a model on up to ``ROWS_PER_LANGUAGE`` rows of each language among those where ``learn`` holds.

    Rows are chosen by a hash of their id. Only fixed-size subword shares reach the
    Spark driver, whatever the length of the texts. None when no row is labelled.
    """
    spark = docs.sparkSession
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (docs.where(learn & F.col("lang").isNotNull()).select("doc_id", "lang")
              .withColumn("rank", rank).where(F.col("rank") <= ROWS_PER_LANGUAGE).select("doc_id").collect())
    if not chosen:
        return None
    ids = F.broadcast(spark.createDataFrame(chosen, "doc_id long").distinct())

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in slices(batches, rows=TEXTS_AT_ONCE):
            found = subword_shares(whole).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array([row.tobytes() for row in found])],
                ["doc_id", "lang", "shares"])

    rows = (docs.where(learn & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
            .join(ids, "doc_id", "left_semi").mapInArrow(shares, "doc_id long, lang string, shares binary")
            .toArrow().sort_by("doc_id"))
    packed = np.frombuffer(b"".join(rows.column("shares").to_pylist()), np.float16).reshape(-1, SLOTS)
    return fit(packed.astype(np.float32), rows.column("lang").to_pylist())


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def identify(docs: DataFrame, model: LanguageModel | None, least: float = LEAST_PROBABILITY) -> DataFrame:
    """The language of each text: doc_id, lang_pred, score (its probability) and accepted.

    Null texts and texts without a letter are ``und`` with score 0 and not accepted,
    as is every text when there is no model. Repeated rows are judged one by one.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        for batch, whole in slices(batches, rows=TEXTS_AT_ONCE):
            known = np.array([model is not None and has_letter(t) for t in whole.to_pylist()])
            chances = model.probabilities(subword_shares(whole)) if model else np.zeros((len(batch), 1))
            best = np.where(known, chances.max(axis=1), 0.0).astype(float)
            names = [model.names[k] if ok else UNDETERMINED for k, ok in zip(chances.argmax(axis=1), known)]
            accepted = known & (best >= least)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(best), pa.array(accepted)],
                ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(parts: int) -> Column:
    """Rows kept from training: those whose CRC-32 of the id, as text, is a multiple of ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs, train(docs, ~held_out(5)))
    return found.select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score", "accepted")


def drop_undetermined(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is identified; all columns stay as they are."""
    accepted = identify(docs, train(docs, ~held_out(5))).where("accepted").select("doc_id")
    return docs.join(accepted.distinct(), "doc_id", "left_semi").select(docs.columns)
