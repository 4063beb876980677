"""Removal of lines that an earlier document already holds.

Line keys live in sorted runs, each a Parquet table of (key hash, owner).  A new
batch of documents is compared with every run, and the keys that no run holds
form a run of their own.  Once a level has ``fanout`` runs, they are merged into
one run of the next level, so a batch meets few runs however many came before.

Everything runs as DataFrame expressions.  Documents with a null doc_id keep
all their lines and own none.  Null texts stay null and count as one empty line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.common import WHITESPACE, ascii_lower, documents, let, stored

MIN_KEY_CHARS = 10
BATCHES = 4
FANOUT = 2
KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(WHITESPACE)))


def line_hashes(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """A row per line with a long enough key: document, text hash, position, 128-bit key hash."""
    lines = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", F.xxhash64("text").alias("text_hash"),
                     F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key")))
    return lines.where(F.length("key") >= min_chars).select(
        "doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


class LineRuns:
    """The keys of all lines seen so far, each with the document that keeps it."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def compact(self) -> None:
        """Merge full levels.  Runs hold different keys, so their union has no repeats."""
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                merged = reduce(DataFrame.unionByName, runs)
                merged = merged.repartition(*KEY).sortWithinPartitions(*KEY)
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(stored(merged, "line_run"))
                self.levels[level] = []

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch and return its lines that another document owns.

        Within a batch the smallest doc_id owns a key; earlier batches go first.
        """
        self.compact()
        found = lines.groupBy(*KEY).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        runs = [r for level in self.levels for r in level]
        if runs:
            known = reduce(DataFrame.unionByName, runs)
            found = found.join(known, KEY, "left")
        else:
            found = found.withColumn("owner", F.lit(None).cast(lines.schema["doc_id"].dataType))
        owner = F.coalesce("owner", "first")
        found = stored(found.select(*KEY, owner.alias("owner"), F.col("owner").isNull().alias("new"),
                                    ((owner != F.col("first")) | (owner != F.col("last"))).alias("shared"))
                       .sortWithinPartitions(*KEY), "line_run")
        self.levels[0].append(found.where("new").select(*KEY, "owner"))
        shared = found.where("shared").select(*KEY, "owner")
        return lines.join(shared, KEY).where("doc_id != owner").select("doc_id", "text_hash", "pos")


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``docs`` without the lines that a smaller doc_id holds, plus n_lines and n_dropped.

    Ids are taken in ascending ranges, a batch each, as if they had arrived so.
    """
    lines = stored(line_hashes(docs, min_chars), "line_hashes")
    low, high = lines.agg(F.min("doc_id"), F.max("doc_id")).first()
    runs, dropped = LineRuns(), []
    if low is not None:
        step = (high - low) // batches + 1
        for start in range(low, high + 1, step):
            dropped.append(runs.add(lines.where(F.col("doc_id").between(start, start + step - 1))))
    else:
        dropped.append(lines.select("doc_id", "text_hash", "pos"))
    by_doc = (reduce(DataFrame.unionByName, dropped).groupBy("doc_id", "text_hash")
              .agg(F.collect_set("pos").alias("pos"))
              .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__text"), F.col("pos").alias("__pos")))
    text = F.col("__row.text")

    def rest(parts):
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("__pos"))
        left = F.when(F.col("__pos").isNull(), text).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n"))
        return F.struct(left.alias("text"), F.size(parts).cast("long").alias("n_lines"))

    rows = docs.select(F.struct(*docs.columns).alias("__row"), F.col("doc_id").alias("__key"),
                       F.xxhash64("text").alias("__hash"))
    joined = rows.join(by_doc, (F.col("__key") == F.col("__id")) & (F.col("__hash") == F.col("__text")), "left")
    return (joined.withColumn("__rest", let(F.split(F.coalesce(text, F.lit("")), "\n"), rest))
            .select(*[F.col("__rest.text" if c == "text" else f"__row.{c}").alias(c) for c in docs.columns
                      if c not in ("n_lines", "n_dropped")],
                    "__rest.n_lines", F.greatest(F.size("__pos"), F.lit(0)).cast("long").alias("n_dropped")))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the SHA-256 of what is left."""
    docs = drop_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with repeated lines removed from their texts, and n_chars brought up to date."""
    left = drop_repeated_lines(docs).select(*docs.columns)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left
