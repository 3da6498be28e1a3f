"""Fingerprints: the same for equal texts, mergeable, and close to the true overlap of texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dropscope.llm import fingerprints as fp


def shingles(text: str) -> set[tuple[str, ...]]:
    own = text.split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def prints(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    return rows.select("n", fp.fingerprint(F.col("text")).alias("print"))


def test_keeps_a_fixed_share_of_the_shingles(spark):
    # Invented words.
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(n)) for n in (20_000, 900, 40)]
    odd = ["", None, " \n ", "one", "one  two\nthree", "one two three", "a b c d e", "a b c d e f"]
    got = {r["n"]: r["print"] for r in prints(spark, [*texts, *odd]).collect()}
    for n, text in enumerate(texts[:2]):
        assert len(got[n]) == pytest.approx(len(shingles(text)) / fp.KEEP_ONE_IN, rel=0.25)
    assert got[3] == got[4] == got[5] == []
    assert len(got[6]) == 1 and got[7] == got[8] and got[7] != got[6]
    assert all(x == sorted(set(x)) for x in got.values())
    assert 1 <= len(got[10]) <= 2


def test_a_short_text_is_found_in_a_long_one(spark):
    rng = random.Random(2)
    long = [f"w{rng.randrange(5000)}" for _ in range(12_000)]
    other = [f"x{rng.randrange(5000)}" for _ in range(400)]
    texts = [" ".join(x) for x in (long, long[3000:3800], long[5000:5400] + other)]
    rows = prints(spark, texts).groupBy().agg(F.map_from_entries(F.collect_list(F.struct("n", "print"))).alias("p"))
    p = lambda n: F.col("p")[n]
    whole, half, alike, merged = rows.select(
        fp.containment(p(0), p(1)), fp.containment(p(0), p(2)), fp.resemblance(p(0), p(0)),
        F.array_except(fp.merged(p(1), p(2)), F.array_union(p(1), p(2)))).first()
    assert whole == 1.0 and half == pytest.approx(0.5, abs=0.15) and alike == 1.0 and merged == []


def test_texts_without_words(spark):
    rows = prints(spark, ["", "one"]).groupBy().agg(F.map_from_entries(F.collect_list(F.struct("n", "print"))).alias("p"))
    p = lambda n: F.col("p")[n]
    assert list(rows.select(fp.containment(p(0), p(0)), fp.containment(p(0), p(1)), fp.resemblance(p(0), p(0)),
                            fp.resemblance(p(1), p(0)), F.size(fp.merged(p(0), p(0))), fp.as_text(p(0))).first()) == [1, 0, 1, 0, 0, ""]
