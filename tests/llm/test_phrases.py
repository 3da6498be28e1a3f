"""Phrases against plain counting, with small indexes and few numbered words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dropscope.llm import phrases


def brute_force(rows, reported):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        holders = Counter()
        for p, a in found.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    holders[part] = max(holders[part], a)
        scored = []
        for p, a in found.items():
            if len(p) == 2 and 100 * holders[p] >= 50 * a:
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:reported], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("numbered, index_words", [(1 << 20, 1 << 20), (12, 1 << 20), (12, 50), (0, 97)])
def test_equals_plain_counting(spark, numbered, index_words):
    # Invented texts over few words, so that many phrases are frequent.
    rng = random.Random(7)
    words = ["A", "a", "b", "c", "d\u00e9", "\u00c9", "e", "x-y", "\u4e2d", "#", "rare1", "rare2", *"fghijklm"]
    weights = [1 / (k + 1) for k in range(len(words))]
    texts = ["", None, "  ", "a", "a" + " a" * 400, ". , a b ,. c!"]
    for _ in range(150):
        n = rng.choice([1, 5, 40, 120])
        texts.append("".join(w + rng.choice([" ", " ", " ", " \t", ", ", ".", "\n", "\r\n", ";b "])
                             for w in rng.choices(words, weights, k=n)))
    rows = [(t, rng.choice(["en", "en", "de", None])) for t in texts]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, word string").repartition(3)
    got = phrases.collocations(docs, reported=60, numbered=numbered, index_words=index_words)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 60)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("words", [1, 3])
def test_counts_travel_in_one_row_for_each_bucket(words):
    rng = np.random.default_rng(3)
    tables = [np.vstack([rng.integers(-5, 5, (words, 4000)), rng.integers(1, 9, 4000)]) for _ in range(2)]
    dealt = [list(phrases.bucketed(table, 8)) for table in tables]
    assert all(len(rows) == len({bucket for bucket, _ in rows}) <= 8 for rows in dealt)
    got, plain = [], Counter()
    for bucket in range(8):
        if parts := [part for rows in dealt for b, part in rows if b == bucket]:
            got += [(tuple(column[:-1]), column[-1]) for column in phrases.summed(parts, words + 1).T.tolist()]
    for column in np.hstack(tables).T.tolist():
        plain[tuple(column[:-1])] += column[-1]
    assert sorted(got) == sorted(plain.items())
