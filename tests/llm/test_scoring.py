"""Scores that depend on the order of words."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from dropscope.llm import contexts, dealt, scoring
from dropscope.session import checkpoint_root


def test_shuffled_texts_score_lower(spark):
    rng = random.Random(4)
    follows = {k: rng.sample(range(60), 3) for k in range(60)}
    rows = []
    for i in range(200):
        text = [rng.randrange(60)]
        while len(text) < 40:
            text.append(rng.choice(follows[text[-1]]))
        rows.append((i, " ".join(f"w{k}" for k in text)))
        if i >= 180:
            rows.append((i + 1000, " ".join(f"w{k}" for k in rng.sample(text, len(text)))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in scoring.score(docs, F.col("doc_id") < 180).collect()}
    assert all(got[i] > got[i + 1000] + 5 for i in range(180, 200))


def test_chances_of_all_words_add_up_to_one_after_any_words(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(9)}" for _ in range(12))) for i in range(15)], "doc_id long, text string")
    rows = contexts.grams(docs)
    counts = rows.groupBy("pair", "before", "word").agg(F.sum("uses").alias("n")).localCheckpoint()
    known = counts.select("word").distinct().localCheckpoint()
    chance = 1 / (known.count() + 1)
    words = known.withColumn("chance", F.lit(chance))
    model = contexts.Contexts(counts, lambda table: table.localCheckpoint())
    model.sweep(words, 0, 0.5)
    model.sweep(words, 1, 0.5)
    # Contexts that occur, one whose last word alone occurs, and one that doesn't occur; and a word that isn't known.
    one = counts.select("before").first()[0]
    before = counts.select("pair", "before").distinct().union(spark.createDataFrame([(1, one), (2, 3)], "pair long, before long"))
    asked = before.crossJoin(known.union(spark.createDataFrame([(5,)], "word long")))
    sums = model.log10(asked, words, chance).groupBy("pair").agg(F.sum(F.pow(F.lit(10.0), "chance")).alias("total")).collect()
    assert len(sums) > 20 and all(abs(r["total"] - 1) < 1e-9 for r in sums)


def test_seating_within_tasks_and_across_them_gives_equal_scores_and_stores_no_sweeps(spark):
    rng = random.Random(8)
    rows = [(i % 70 if i else None, " ".join(f"w{min(rng.randrange(40), rng.randrange(40))}" for _ in range(rng.randrange(30))) if i % 9 else None)
            for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    root = Path(checkpoint_root(spark).removeprefix("file:"), "dropscope", "words")

    def run(**limits):
        before = set(root.glob("*"))
        found = {r["doc_id"]: r for r in scoring.score(docs, F.col("doc_id") % 5 > 0, **limits).collect()}
        path, = set(root.glob("*")) - before
        return found, len([*path.iterdir()])

    within, tables = run()
    across, _ = run(numbered=12, followers=20)
    assert within.keys() == across.keys() and None in within
    for key, row in within.items():
        assert all(abs(row[c] - across[key][c]) < 1e-9 for c in ("n_tokens", "n_known", "base_score", "score"))
    assert run(sweeps=2)[1] == tables


def test_rows_are_sorted_alike_whether_or_not_their_columns_fit_one_number():
    rng = np.random.default_rng(3)
    columns = [rng.integers(0, 4, 200) for _ in range(3)]
    for factor in (1, 1 << 30):
        order = dealt.sorted_by(*(x * factor for x in columns))
        rows = np.stack(columns, axis=1)[order].tolist()
        assert rows == sorted(rows)


def test_scores_leave_a_bucket_as_one_row_for_many_texts_and_half_the_buckets_are_dealt_at_once(spark, monkeypatch):
    given, seated = [], dealt.DealtContexts._seated

    def watched(self, train, *rest):
        rows = seated(self, train, *rest)
        if not train:
            given.append(rows)
        return rows

    monkeypatch.setattr(dealt.DealtContexts, "_seated", watched)
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{rng.randrange(90)}" for _ in range(40))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert scoring.score(docs, F.col("doc_id") % 5 > 0, sweeps=1).count() == 60
    assert len(given) == 2 and all(0 < part.count() < dealt.LEAST_BUCKETS for part in given)
