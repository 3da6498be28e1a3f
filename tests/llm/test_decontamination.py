"""Benchmark items in documents: longer than the document, edited, and very many in one document."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from dropscope.llm import decontamination


def test_an_item_without_its_last_words_is_found(spark):
    item = [f"word{k}" for k in range(40)]
    docs = spark.createDataFrame([(1, " ".join(item[:37])), (2, " ".join(item[:30]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["start"], round(r["similarity"], 2)) for r in found] == [(1, 7, 0, 0.92)]


def test_equals_a_comparison_of_all_windows(spark):
    # Invented words; items are put into documents with some words changed.
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [[word() for _ in range(rng.choice([12, 30, 45]))] for _ in range(25)]
    texts = []
    for _ in range(120):
        item = [w if rng.random() > rng.choice([0, 0.02, 0.1]) else word() for w in rng.choice(items)]
        texts.append([word() for _ in range(rng.randrange(60))] + item[rng.choice([0, 0, 3]):] + [word() for _ in range(rng.randrange(60))])
    grams = lambda words: np.array([hash(tuple(words[i:i + 5])) for i in range(len(words) - 4)])
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            own, theirs = grams(text), grams(item)
            width = min(len(own), len(theirs))
            if max(decontamination.similarity(own[k:k + width], theirs) for k in range(len(own) - width + 1)) >= 0.8:
                want.add((d, i))
    frame = lambda rows, names: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], names)
    found = decontamination.find_passages(frame(texts, "doc_id long, text string"), frame(items, "item_id int, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want and len(want) > 20


def test_a_document_that_holds_the_whole_benchmark():
    rng = np.random.default_rng(2)
    items = [" ".join(f"w{k}" for k in rng.integers(0, 9000, 40)) for _ in range(2000)]
    index = decontamination.ItemIndex(list(range(2000)), pa.array(items))
    words = decontamination.split_words(decontamination.texts(pa.array([" ".join(items)])), lower=True)
    hashes = words.grams(decontamination.SHINGLE_WORDS)[1]
    found = index.search(hashes, np.isin(hashes, index.shingles))
    assert {k: start for k, (alike, start) in found.items() if alike == 1} == {k: 40 * k for k in range(2000)}
