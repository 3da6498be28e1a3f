"""Corpus operators against plain re-computation on small made-up texts, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from dropscope.llm import (decontamination, language, lines, near_duplicates, packing, quality, scoring, secrets,
                           substrings, tokens)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, hashes string, bands int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed: int, n: int, syllables: str = "ka lo mi re su ta ve no") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(n)]


def corpus() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, repeats, and rows with nothing in them."""
    base, other, passage = made_up(1, 120), made_up(2, 90), made_up(3, 60)
    near = list(base)
    near[40] = "changed"
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(other) + "\n" + " ".join(passage),
             "\n".join([" ".join(made_up(4, 30)), " ".join(passage), " ".join(made_up(5, 30))]),
             " ".join(made_up(6, 25) * 3), None, "", " \n\t ", "one", "one", "$$ ## 12", " ".join(made_up(7, 30_000)),
             "é ñandú ÜBER\x0bx", "\n".join(["same line here"] * 4), " ".join(made_up(8, 19))]
    return [(i, t, "xx" if i % 3 else None, None if i == 5 else f"s{i % 2}", 0, "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_quality_measures(docs, nothing):
    got = {r["doc_id"]: r for r in quality.quality_verdicts(docs).collect()}
    for i, text, *_ in corpus():
        own = words(text)
        grams = collections.Counter(tuple(own[k:k + 8]) for k in range(len(own) - 7))
        covered = {j for k in range(len(own) - 7) if grams[tuple(own[k:k + 8])] > 1 for j in range(k, k + 8)}
        kept = [x for x in (text or "").split("\n") if words(x)]
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(kept) - len(set(kept)), len(covered))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(own) < 20 or 100 * len(covered) > 30 * len(own))
    assert quality.quality_verdicts(nothing).count() == 0


def test_lines_shared_within_a_host_deplete_documents(spark):
    banner = " ".join(made_up(9, 40))
    rows = [(i, banner + "\n" + " ".join(made_up(100 + i, 10)), "host") for i in range(30)]
    rows += [(99, banner + "\n" + " ".join(made_up(99, 10)), "elsewhere")]
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept.pop(99) and not any(kept.values())


def test_repeated_passages_equal_a_scan_over_all_windows(docs, nothing):
    got = {r["doc_id"]: r for r in substrings.factorized(docs).collect()}
    seen = set()
    for i, text, *_ in corpus():
        own, gone = words(text), set()
        for k in range(len(own) - 19):
            window = tuple(own[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["text"]) == (len(own), len(gone), kept)
    assert substrings.factorized(nothing).count() == 0


def test_near_duplicate_classes(docs, nothing, spark):
    got = dict(near_duplicates.duplicate_classes(docs).collect())
    assert got == {i: {1: 0, 2: 0, 10: 9}.get(i, i) for i in range(len(corpus()))}
    assert near_duplicates.duplicate_classes(nothing).count() == 0
    kept = near_duplicates.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == len(corpus()) - 3


def test_near_duplicate_classes_of_many_variants_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_DOCS", 16)
    rng, base = random.Random(12), made_up(12, 150)
    rows = [(i, " ".join(w if rng.random() > 0.025 else f"new{rng.random()}" for w in base)) for i in range(120)]
    bags = [{tuple(t.split()[k:k + 5]) for k in range(146)} for _, t in rows]
    want = list(range(len(rows)))
    for i, x in enumerate(bags):
        for k in range(i):
            if len(x & bags[k]) >= 0.8 * len(x | bags[k]):
                low, high = sorted((want[i], want[k]))
                want = [low if c == high else c for c in want]
    assert 5 < len(set(want)) < 115
    assert dict(near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == dict(enumerate(want))


def test_components_join_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(12)] + [(20, 22), (21, 22)], "a long, b long")
    assert dict(near_duplicates.components(links).collect()) == {i: 0 for i in range(1, 13)} | {21: 20, 22: 20}


def test_later_copies_of_a_passage_lose_their_lines(docs, nothing, spark):
    got = {r["doc_id"]: r for r in lines.without_repeated_lines(docs).collect()}
    texts = {i: t for i, t, *_ in corpus()}
    assert got[2]["text"] == "" and got[0]["text"] == texts[0]
    assert got[4]["text"].split("\n") == [texts[4].split("\n")[0], texts[4].split("\n")[2]]
    assert all(got[i]["text"] == texts[i] for i in texts if i not in (2, 4))
    assert lines.without_repeated_lines(nothing).count() == 0
    assert lines.drop_repeated_lines(spark, docs, "").columns == docs.columns


def test_benchmark_passages_are_found_also_when_edited(spark, docs, nothing):
    item = made_up(3, 60)[5:45]
    edited = item[:38] + ["edited"] + item[39:]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited).upper()), (3, None), (4, "too short"),
                                   (5, " ".join(made_up(77, 40)))], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(docs, items).collect()}
    assert found == {(3, 1), (4, 1), (3, 2), (4, 2)}
    assert decontamination.find_passages(nothing, items).count() == 0
    assert decontamination.find_passages(docs, items.limit(0)).count() == 0


def test_token_files_hold_the_tokenizers_ids(spark, docs, nothing, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR doesn't name the folder of tokenizers")
    from tokenizers import Tokenizer
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as source:
        definition = source.read()
    tokenizer, start = Tokenizer.from_str(definition), 0
    parts = tokens.write_tokens(docs, f"file://{tmp_path}/a", definition)
    for r in tokens.read_tokens(parts, f"file://{tmp_path}/a").orderBy("doc_id").collect():
        ids = tokenizer.encode(corpus()[r["doc_id"]][1] or "", add_special_tokens=False).ids + [2]
        crc = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), crc)
        start += len(ids)
    # Words of all letters that have a table of their own, and of their neighbours.
    rng = random.Random(9)
    letters = [chr(c) for c in range(0x21, 0x320) if not chr(c).isspace() and c not in range(0x7F, 0xA1)]
    odd = ["\u0130stanbul", "\u0130", "\u023a\u023e"] + ["".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(4000)]
    odd += ["".join(rng.choices([c for c in letters if c.isalpha()], k=rng.randint(1, 6))) for _ in range(4000)]
    encoder = tokens.WordEncoder(definition)
    ids, sizes = encoder.encode(tokens.pa.array(odd, tokens.pa.large_string()), 2)
    want = [tokenizer.encode(w, add_special_tokens=False).ids + [2] for w in odd]
    assert ids.tolist() == [i for own in want for i in own] and sizes.tolist() == [len(own) for own in want]
    empty = tokens.write_tokens(nothing, f"file://{tmp_path}/b", definition)
    assert tokens.read_tokens(empty, f"file://{tmp_path}/b").count() == 0


def test_scores_beat_plain_counts_on_held_out_texts(spark, docs, nothing):
    rows = [(i, " ".join(made_up(i, 80))) for i in range(300)] + [(1000, None)]
    got = {r["doc_id"]: r for r in scoring.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 != 0).collect()}
    counts = collections.Counter(w for i, t in rows if i % 4 for w in [*words(t), ""])
    total = sum(counts.values())
    for i, text in rows:
        own = [*words(text), ""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert got[i]["base_score"] == pytest.approx(base)
    held = [r for i, r in got.items() if i % 4 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert scoring.score(docs, F.lit(False)).where("n_known > 0").count() == 0 and scoring.score(nothing, F.lit(True)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, docs, nothing):
    tongues = {"aa": "ka lo mi re", "bb": "sch ung ein ver", "cc": "eau oi é tion"}
    rows = [(i, " ".join(made_up(i, 30, tongues[k])), k) for i, k in enumerate(list(tongues) * 40)]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !!", "bb")], "doc_id long, text string, lang string")
    model = language.train(table, ~language.held_out(5))
    got = {r["doc_id"]: r for r in language.identify(table, model).collect()}
    assert sum(got[i]["lang_pred"] == k for i, _, k in rows) >= 0.98 * len(rows)
    assert {got[i]["lang_pred"] for i in (900, 901)} == {"und"}
    assert language.train(nothing, F.lit(True)) is None
    assert language.identify(docs, None).where("accepted").count() == 0


def test_packing_places_every_token_once_and_keeps_conflicts_apart(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([0, 3, 40, 64, 100, 200]), rng.choice(["hot", "hot", f"s{i}", None]), rng.choice([7, i + 100, None])) for i in range(400)]
    placed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long"), 64, block_rows=150).collect()
    size, bins = collections.Counter(), collections.defaultdict(list)
    for r in placed:
        size[r["doc_id"]] += r["length"]
        bins[r["sequence_id"]].append(r)
    assert size == {i: n for i, n, *_ in rows if n}
    for held in bins.values():
        held.sort(key=lambda r: r["position"])
        assert [r["position"] for r in held] == [sum(x["length"] for x in held[:k]) for k in range(len(held))]
        assert sum(r["length"] for r in held) <= 64
        assert sum(rows[r["doc_id"]][3] == 7 for r in held) <= 1 and sum(rows[r["doc_id"]][2] == "hot" for r in held) <= packing.PER_SOURCE


def test_forest_learns_which_findings_are_secrets(spark, docs, nothing):
    rng = random.Random(8)
    # Keys and order numbers invented for this test.
    key = lambda: hashlib.sha256(str(rng.random()).encode()).hexdigest()[:32]
    rows = [(i, f"please set api token {key()} today" if i % 2 else f"your order {rng.randint(10**17, 10**18)} has shipped", "mail") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = secrets.candidates(table).where("doc_id < 100").select("doc_id", "position", (F.col("doc_id") % 2).alias("label"))
    judged = secrets.scan(table, labels).collect()
    assert len(judged) == 200 and all(r["is_secret"] == (r["doc_id"] % 2 == 1) for r in judged)
    assert secrets.scan(nothing, labels).count() == 0 and secrets.scan(docs, labels.limit(0)).count() == 0
