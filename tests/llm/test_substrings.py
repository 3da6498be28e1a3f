"""Factors of the parser that removes repeated passages."""

from __future__ import annotations

import random

from dropscope.llm import substrings


def test_a_factor_goes_on_where_part_of_it_has_an_earlier_copy(spark):
    word = lambda name, n: [f"{name}{k}" for k in range(n)]
    passage = word("p", 65)
    texts = {1: word("a", 9) + passage[20:45] + word("b", 9), 2: word("c", 30) + passage + word("d", 3),
             3: word("e", 5) + passage + word("f", 7)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r["doc_id"]: [tuple(f) for f in r["factors"]] for r in substrings.factorized(docs).collect()}
    assert got == {1: [], 2: [(50, 25, 1)], 3: [(5, 65, 2)]}


def test_factors_equal_those_of_a_parser_that_reads_the_texts(spark):
    rng, window = random.Random(3), 4
    texts = []
    for _ in range(60):
        text = []
        while len(text) < 40:
            if texts and rng.random() < 0.7:
                source = rng.choice(texts + [text])
                at = rng.randrange(max(1, len(source)))
                text += source[at:at + rng.randint(2, 20)]
            else:
                text += [f"w{rng.randrange(30)}" for _ in range(rng.randint(1, 4))]
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    # A whole copy is one factor of its own kind.
    assert len({" ".join(t) for t in texts}) == len(texts)
    first, want = {}, {}
    for i, text in enumerate(texts):
        blocks = [tuple(text[k:k + window]) for k in range(len(text) - window + 1)]
        for k, block in enumerate(blocks):
            first.setdefault(block, (i, k))
        k, want[i] = 0, []
        while k < len(blocks):
            source, place = first[blocks[k]]
            if (source, place) == (i, k):
                k += 1
                continue
            size = window
            while k + size < len(text) and texts[source][place + size:place + size + 1] == [text[k + size]]:
                size += 1
            want[i].append((k, size, source))
            k += size - window + 1
    got = {r["doc_id"]: [tuple(f) for f in r["factors"]] for r in substrings.factorized(docs, window).collect()}
    assert got == want
