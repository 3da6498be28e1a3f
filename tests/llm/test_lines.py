"""Removal of repeated lines where the parts of a repeated run also occur alone."""

from __future__ import annotations

import random

import pyarrow as pa

from dropscope.llm import lines


def test_repeated_runs_go_whole_when_their_parts_have_other_first_holders(spark):
    # Invented lines; a few of them are in most documents, so runs overlap in many ways.
    rng = random.Random(3)
    pool = [" ".join(f"w{k}x{j}" for j in range(rng.choice([3, 8, 20, 25]))) for k in range(12)]
    texts = [[f"own {i} " * 9, pool[0], f"rest {i} " * 9] for i in range(2)]
    texts += [[rng.choice([*pool, f"own {i}", ""]) for _ in range(25)] for i in range(40)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        own = [(k, " ".join(x.split())) for k, x in enumerate(text) if x.split()]
        gone = set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = tuple(x for _, x in own[a:b])
                if sum(len(x.split()) for x in run) >= 50:
                    gone |= {k for k, _ in own[a:b]} if run in seen else set()
                    seen.add(run)
        want[i] = "\n".join(x for k, x in enumerate(text) if k not in gone)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(docs).collect()} == want


def test_columns_named_like_the_count_do_no_harm(spark):
    run = "\n".join(f"line {k} " + "of an invented passage " * 5 for k in range(4))
    docs = spark.createDataFrame([(1, run, "a"), (2, f"own words\n{run}", "b"), (3, run, "c"), (4, None, "d"), (5, "", "e")],
                                 "doc_id long, text string, n_removed string")
    stage = {tuple(r) for r in lines.drop_repeated_lines(spark, docs, "").collect()}
    assert stage == {(1, run, "a"), (2, "own words", "b"), (4, None, "d"), (5, "", "e")}
    counted = lines.without_repeated_lines(docs)
    assert counted.columns == ["doc_id", "text", "n_removed"]
    assert {r["doc_id"]: r["n_removed"] for r in counted.collect()} == {1: 0, 2: 4, 3: 4, 4: 0, 5: 0}


def test_neighbouring_windows_share_their_fingerprints():
    text = "\n".join(" ".join(f"w{k}x{j}" for j in range(5)) for k in range(200))
    at, end, own, grams, cuts = lines.fingerprints(lines.split_lines(pa.array([text], pa.large_string())), 50, 25)
    assert len(at) == len(own) == cuts[-1] == 191 and len(grams) < 100
    assert set(zip(at.tolist(), end.tolist())) == {(k, k + 10) for k in range(191)}
