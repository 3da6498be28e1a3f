"""Candidates for secrets in words that hold more than one run of key characters."""

from __future__ import annotations

from dropscope.llm import secrets


def test_every_run_of_a_word_can_be_a_secret(spark):
    # Keys invented for this test.
    first, second = "wJq7rXt9Kp2mZs4vBn6c", "0a1b2c3d4e5f60718293"
    texts = [f"set SERVICE_SECRET_ACCESS_KEY={first} now", f"https://host.example.com/services?token={second}",
             f'{{"a":"{first}","b":"{second}"}}']
    docs = spark.createDataFrame([(i, t, "mail") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = secrets.candidates(docs).collect()
    assert sorted((r["doc_id"], r["position"], r["value"]) for r in got) == [(0, 1, first), (1, 0, second), (2, 0, second), (2, 0, first)]
    around = {(r["doc_id"], r["value"]): r["around"] for r in got}
    assert around[0, first] == ["set", "service", "secret", "access", "key", "now"] and "token" in around[1, second]
