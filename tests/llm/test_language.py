"""Language identification of very many short texts."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from dropscope.llm import language
from dropscope.llm.text import slices


def test_many_short_texts_need_little_memory():
    texts = [f"short text {k}" for k in range(10_000)]
    batch = pa.record_batch([pa.array(texts)], ["text"])
    tracemalloc.start()
    seen = []
    for piece, whole in slices(iter([batch]), rows=language.TEXTS_AT_ONCE):
        assert language.subword_shares(whole).shape == (len(piece), language.SLOTS)
        seen += whole.to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == texts and peak < 100e6
