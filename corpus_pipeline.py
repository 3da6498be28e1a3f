"""Turn the raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), works on all rows that the one before it
kept, and is written out before the next begins, so a stage that fails can start
again from the last written table. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropscope.llm import decontamination, language, lines, near_duplicates, packing
from dropscope.session import scratch_path

STAGES = [
    ("language", language.drop_undetermined),
    ("repeated lines", lines.drop_repeated_lines),
    ("near duplicates", near_duplicates.keep_one_of_each),
    ("benchmark passages", decontamination.drop_contaminated),
    ("packing", packing.pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
