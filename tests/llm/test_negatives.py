"""Hard negatives against a plain comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropscope.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, block int"


def brute_force(rows, positives=5, count=10):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, vector) in whole.items():
        if a % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in whole.items() if i != a)
        for score, p, _ in [x for x in ranked if x[2] == label][:positives]:
            hard = [x for x in ranked if x[2] != label and 30 * -score <= 100 * -x[0] <= 90 * -score][:count]
            out |= {(a, p, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(hard)}
    return out


@pytest.mark.parametrize("block_rows", [90, 1 << 16])
def test_equals_a_comparison_with_every_row(spark, block_rows):
    # Invented vectors: groups of alike ones, exact copies, zeros, long ones and broken ones.
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(6)]
    rows = []
    for i in range(260):
        v = [float(f"{x + rng.gauss(0, 0.3):.3f}") for x in rng.choice(centres)]
        rows.append([i, rng.randrange(3), v, "x", 1])
    for i in range(30, 60):
        rows[i][2] = rows[30][2]
    rows[70][2], rows[80][2], rows[81][2] = [0.0] * 7, [x * 3000 for x in rows[80][2]], [x * 3000 for x in rows[80][2]]
    rows[90][2], rows[91][1], rows[92][2][3], rows[93][2][0], rows[100][2][1] = None, None, None, math.nan, math.inf
    # Values as 32-bit numbers, as the table stores them.
    rows = [(i, label, v and [None if x is None else float(np.float32(x)) for x in v], *rest) for i, label, v, *rest in rows]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = negatives.hard_negatives(docs, F.col("vec_id") % 10 == 0, codes=4, block_rows=block_rows)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_tables_without_anchors_give_nothing(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(10, 1, [1.0], "x", 1)], SCHEMA)
    assert negatives.hard_negatives(one, F.col("vec_id") % 10 == 0).count() == 0


def test_far_cells_stay_unread():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (16, 8))
    centres *= 400 / np.sqrt((centres ** 2).sum(1, keepdims=True))
    group = rng.integers(0, 16, 60_000)
    vectors = np.floor(centres[group] + rng.normal(0, 3, (60_000, 8))).astype(np.int64)
    books = negatives.fit_codebooks(vectors[:5000].astype(float))
    block = negatives.Block.build(np.arange(60_000), group, vectors, books)
    assert sum(len(rows) for rows, _, _ in block.steps(vectors[0], books)) == 60_000
    read, best = 0, np.zeros(0)
    for rows, scores, bound in block.steps(vectors[0], books):
        read, best = read + len(rows), np.sort(np.append(best, scores))[-5:]
        if bound < best[0]:
            break
    assert read < 20_000
    assert best.tolist() == np.sort(vectors @ vectors[0])[-5:].tolist()
