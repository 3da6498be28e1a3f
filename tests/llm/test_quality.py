"""Lines that a host repeats, where lines hold no letters."""

from __future__ import annotations

from dropscope.llm import quality


def test_different_rows_of_numbers_are_not_shared_lines(spark):
    rows = [(i, "\n".join([" ".join(str(1000 * i + 10 * k + j) for j in range(10)) for k in range(4)] + ["-- 12  --"]), "host")
            for i in range(30)]
    got = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r["kept"] and r["n_shared_words"] == 3 for r in got)


def test_lines_of_the_host_are_taken_out_and_depleted_texts_go(spark):
    footer = "Read our terms, edition {}"
    rows = [(i, f"first {chr(97 + i)} words of a text\n{footer.format(i)}\n\nlast {chr(97 + i)} words", "host") for i in range(25)]
    odd = [(30, f"{footer}\nhello", "host"), (31, footer, "other"), (32, None, "host"), (33, "", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in quality.without_shared_lines(docs).collect()}
    want = {i: f"first {chr(97 + i)} words of a text\n\nlast {chr(97 + i)} words" for i in range(25)}
    assert got == want | {31: footer, 32: None, 33: ""}
