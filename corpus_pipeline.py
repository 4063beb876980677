"""Corpus preparation, from raw documents to token ids.

Every stage reads what the one before it kept.  Stages are (name, function);
each function takes (spark, docs, folder of tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.llm import bpe, common, decontaminate, lines, quality, simhash

STAGES = [
    ("quality rules", quality.keep_good),
    ("line dedup", lines.without_repeated_lines),
    ("near-duplicates", simhash.first_of_each_group),
    ("benchmark decontamination", decontaminate.without_leaks),
    ("tokens", bpe.with_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = common.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
