"""Token ids of a corpus as flat binary files that training jobs can map into memory.

A corpus is written as parts in ascending document order. Each part has three files:

- ``<name>.tokens``: token ids, little-endian unsigned integers of 16 or 32 bits,
- ``<name>.offsets``: 64-bit unsigned offsets, one per document and one more for the
  end, counted over the tokens of the whole corpus,
- ``<name>.ids``: the document ids, as an Arrow file.

A task writes its part under a name of its own and reports it when done, so a part
written twice after a lost executor is listed once. The part list is a table with
the columns of ``PARTS``.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropscope.llm.text import Words, byte_view, slices, split_words
from dropscope.session import scratch_path

PARTS = "part int, name string, docs long, tokens long, width int"
END_ID = 2
#: Words whose ids a Python worker remembers; when full, it starts anew.
REMEMBERED_WORDS = 4_000_000
#: Marks that form a piece of their own after a run of letters.
TAILS = b".,!?:;|%$&*#"


class WordEncoder:
    """Encodes texts word by word, for tokenizers that split on white space and drop it.

    The ids of a text are then those of its words in turn, so each distinct word is
    encoded once. A tokenizer that also cuts out runs of letters, folds case and
    works on bytes gets Latin words straight through its merge model; other words,
    and those that may hold a special token, take its whole path.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if not drops_white_space(definition):
            raise ValueError("the tokenizer keeps white space, so texts can't be encoded word by word")
        self.tokenizer = Tokenizer.from_str(definition)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()
        self.letters = {}
        if cuts_letter_runs(definition):
            alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
            self.letters = {c: alphabet.pre_tokenize_str(chr(c))[0][0] for c in range(0x300) if chr(c).isalpha()}

    def _forget(self) -> None:
        """Known words: sorted hashes, and where the ids of each lie in ``pool``."""
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, self.type)

    def _ids(self, word: bytes) -> list[int]:
        stem = word.rstrip(TAILS)
        text = stem.decode()
        # Some letters change into several characters, or into ones beyond the table.
        small = text.lower()
        if not (self.letters and text.isalpha() and small.isalpha() and max(text + small) < "\u0300"):
            return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        ids = [t.id for t in self.tokenizer.model.tokenize(small.translate(self.letters))]
        return ids + self._tail(word[len(stem):]) if len(stem) < len(word) else ids

    @lru_cache(maxsize=4096)
    def _tail(self, marks: bytes) -> list[int]:
        return self.tokenizer.encode(marks.decode(), add_special_tokens=False).ids

    def _learn(self, data: np.ndarray, words: Words, hashes: np.ndarray, where: np.ndarray) -> None:
        """Encode the words whose hash is new and add them to the known ones."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if not new.any():
            return
        raw = data.tobytes()
        found = [self._ids(raw[i:j]) for i, j in zip(words.starts[where[new]].tolist(), words.ends[where[new]].tolist())]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        all_hashes = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(all_hashes, kind="stable")
        self.hashes = all_hashes[order]
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(found), self.type, int(sizes.sum()))])

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text followed by ``end_id``, and the number of ids of each text."""
        words = split_words(column)
        hashes, where, each = np.unique(words.hashes, return_index=True, return_inverse=True)
        self._learn(byte_view(column)[0], words, hashes, where)
        entry = np.searchsorted(self.hashes, hashes)[each]
        sizes, total = self.sizes[entry], np.concatenate([[0], np.cumsum(self.sizes[entry])])
        ids = self.pool[np.repeat(self.starts[entry] - total[:-1], sizes) + np.arange(total[-1])]
        per_text = np.diff(total[words.first])
        out = np.full(len(ids) + len(per_text), end_id, self.type)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(per_text)), per_text)] = ids
        return out, per_text + 1


def drops_white_space(definition: str) -> bool:
    """Whether a tokenizer splits by a pattern and keeps only what it matches."""
    first = _pre_tokenizers(definition)[0]
    return first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]


def cuts_letter_runs(definition: str) -> bool:
    """Whether a tokenizer folds case, takes each run of letters as one piece, and merges its bytes."""
    kinds = [x.get("type") for x in _pre_tokenizers(definition)]
    folds = [x["type"] for x in (json.loads(definition)["normalizer"] or {}).get("normalizers", [])]
    return (kinds == ["Split", "ByteLevel"] and folds == ["NFC", "Replace", "Lowercase"]
            and r"|[\p{L}]+|" in _pre_tokenizers(definition)[0]["pattern"].get("Regex", ""))


def _pre_tokenizers(definition: str) -> list[dict]:
    found = json.loads(definition)["pre_tokenizer"] or {}
    return found.get("pretokenizers", [found])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so its words stay known from task to task."""
    return WordEncoder(definition)


def _put(path: str, data) -> None:
    store, at = fs.FileSystem.from_uri(path)
    with store.open_output_stream(at) as out:
        out.write(data)


def _mapped(path: str) -> pa.Buffer:
    """A file's bytes: mapped into memory where the store is a local or mounted folder."""
    store, at = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(at).read_buffer()
    with store.open_input_file(at) as source:
        return source.read_buffer()


def write_tokens(docs: DataFrame, folder: str, definition: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into ``folder`` and return the list of parts.

    ``definition`` is the JSON of a tokenizer that drops white space. Null and empty
    texts give a document that holds only ``end_id``. Documents with a null id come
    first; repeated ids keep one entry per row. The folder must be one that all
    executors reach.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shipped.value)
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        store, at = fs.FileSystem.from_uri(f"{folder}/{name}")
        ids, sizes = [], []
        with store.open_output_stream(f"{at}.tokens") as out:
            for batch, whole in slices(batches):
                packed, counts = encoder.encode(whole, end_id)
                ids.append(batch.column("doc_id"))
                sizes.append(counts)
                out.write(packed.tobytes())
        if not ids:
            store.delete_file(f"{at}.tokens")
            return
        sizes = np.concatenate(sizes)
        _put(f"{folder}/{name}.sizes", sizes.tobytes())
        with store.open_output_stream(f"{at}.ids") as out:
            table = pa.table({"doc_id": pa.chunked_array(ids)})
            with pa.ipc.new_file(out, table.schema) as writer:
                writer.write_table(table)
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "docs": len(sizes), "tokens": int(sizes.sum()),
                                           "width": encoder.type.itemsize}], _arrow_schema())

    where = fs.FileSystem.from_uri(folder)
    where[0].create_dir(where[1], recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, PARTS).write.parquet(f"{folder}/written")
    listed = spark.read.schema(PARTS).parquet(f"{folder}/written")
    # One row per part: the running total gives each part the tokens of all parts before it.
    based = listed.withColumn("base", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.frombuffer(_mapped(f"{folder}/{row['name']}.sizes"), np.int64)
                offsets = row["base"] + np.concatenate([[0], np.cumsum(sizes)])
                _put(f"{folder}/{row['name']}.offsets", offsets.astype("<u8").tobytes())
            yield batch.select(_arrow_schema().names)

    _spread(based).mapInArrow(place, PARTS).write.parquet(f"{folder}/parts")
    return spark.read.schema(PARTS).parquet(f"{folder}/parts")


def _arrow_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("name", pa.string()), ("docs", pa.int64()), ("tokens", pa.int64()),
                      ("width", pa.int32())])


def _spread(parts: DataFrame) -> DataFrame:
    """Deal the part list out, so that tasks read different parts."""
    return parts.repartition(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")


def read_tokens(parts: DataFrame, folder: str) -> DataFrame:
    """One row per document of the written corpus: its place, size and checksum, from the files alone.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            tokens = np.frombuffer(_mapped(f"{folder}/{row['name']}.tokens"), f"<u{row['width']}")
            offsets = np.frombuffer(_mapped(f"{folder}/{row['name']}.offsets"), "<u8").astype(np.int64)
            ids = pa.ipc.open_file(pa.py_buffer(_mapped(f"{folder}/{row['name']}.ids"))).read_all().column("doc_id")
            local = offsets - offsets[0]
            for at in range(0, len(ids), 5_000):
                end = min(at + 5_000, len(ids))
                sums = [zlib.crc32(tokens[local[i]:local[i + 1]].astype("<u4")) for i in range(at, end)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, end - at).combine_chunks().cast(pa.int64()), pa.array(offsets[at:end]),
                     pa.array(np.diff(offsets[at:end + 1])), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _spread(parts).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and describe each document as read back from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        definition = source.read()
    folder = scratch_path(spark, "tokens")
    parts = write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, definition)
    return read_tokens(parts, folder)
