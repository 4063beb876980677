"""How the filters of a corpus interact, for every order in which they can run.

One pass over the UTF-8 bytes of a text collects what the filters test.  A small
finite-state transducer reads the bytes: a table gives each byte's class, the
state says whether a word is open, and a second table says what a step from a
state over a class counts.  Where the state changes, a word begins or ends.  The
words go into a hash table that compares their bytes, so the number of distinct
words is exact.

The filters, by letter: A few words, B few distinct words, C many capitals,
D a markup symbol, E a text that a smaller doc_id holds too.  Only counts per set
of failed filters are combined over the corpus; the 120 orders are worked out on them.

Null texts are empty and null sources are the empty string.  A document without
a doc_id never fails E, and neither do rows that repeat the smallest doc_id of a
text.  An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.common import documents, stored
from airgrid.sources.tables import read_table

BLOCK = 1 << 20  # bytes read at once

SPACE, CAPITAL, SYMBOL, OTHER, CONTINUATION = range(5)
CLASS = np.full(256, OTHER, dtype=np.uint8)
CLASS[list(b" \t\n\x0b\x0c\r")] = SPACE
CLASS[ord("A"):ord("Z") + 1] = CAPITAL
CLASS[list(b"#$%&*|")] = SYMBOL
CLASS[0x80:0xC0] = CONTINUATION

# What a byte of each class adds to words, capitals, code points and symbols, between words and inside one.
BETWEEN = [(0, 0, 1, 0), (1, 1, 1, 0), (1, 0, 1, 1), (1, 0, 1, 0), (1, 0, 0, 0)]
INSIDE = [(0, 0, 1, 0), (0, 1, 1, 0), (0, 0, 1, 1), (0, 0, 1, 0), (0, 0, 0, 0)]
COUNTS = np.array(BETWEEN + INSIDE)

FEATURES = ["n_words", "n_capitals", "n_chars", "n_symbols", "n_distinct"]
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "n_symbols > 0",
}
COPIES = "E"


def transduce(data: bytes) -> tuple[int, ...]:
    """Words, capitals, code points, symbols and distinct words of a text in UTF-8."""
    counts = np.zeros(4, dtype=np.int64)
    table: set[bytes] = set()
    inside, opened = 0, []
    for at in range(0, len(data), BLOCK):
        kind = CLASS[np.frombuffer(data, np.uint8, min(BLOCK, len(data) - at), at)]
        # The next state depends on the byte alone, so the states of all bytes are known at once.
        state = np.concatenate(([inside], kind != SPACE)).astype(np.int8)
        counts += np.bincount(state[:-1] * 5 + kind, minlength=len(COUNTS)) @ COUNTS
        turn = np.diff(state)
        begins = opened + (np.flatnonzero(turn > 0) + at).tolist()
        ends = (np.flatnonzero(turn < 0) + at).tolist()
        table.update(data[a:b] for a, b in zip(begins, ends))
        inside, opened = int(state[-1]), begins[len(ends):]
    table.update(data[a:] for a in opened)
    return (*counts.tolist(), len(table))


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) for every document, ``fails`` being the letters of the filters it fails."""
    @F.pandas_udf(", ".join(f"{name} long" for name in FEATURES))
    def features(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([transduce(t or b"") for t in text], columns=FEATURES)

    text = F.coalesce("text", F.lit(""))
    fails = F.concat(*[F.when(F.expr(condition), name).otherwise("") for name, condition in FILTERS.items()])
    facts = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                               features(F.col("text").cast("binary")).alias("f"))
                   .select("doc_id", "part", "digest", "f.*")
                   .select("doc_id", "part", "digest", fails.alias("fails")), "filter_facts")
    # Joining on text and doc_id together spreads the copies of a frequent text over all tasks.
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copied = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return facts.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", F.concat("fails", F.when(copied, COPIES).otherwise("")).alias("fails"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row per source, order of the filters and step, with what its filter removes there.

    ``redundant`` documents fail the step's filter but went earlier, ``unique_fails``
    fail no other.  ``shapley`` adds up what the filter removes over all orders.
    ``good_lost`` and ``toxic_lost`` count removed documents by their labels.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"),
                                         F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    sets = (failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "fails")
            .agg(F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))
    orders = " ".join(map("".join, permutations([*FILTERS, COPIES])))
    steps = (sets.withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.length("filter_order")))))
    own = F.contains("fails", F.substring("filter_order", F.col("step"), F.lit(1)))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    gone = F.call_function("translate", before, F.col("fails"), F.lit("")) != before
    total = lambda condition, of="docs": F.coalesce(F.sum(F.when(condition, F.col(of))), F.lit(0)).cast("long")
    # A document that fails k filters is removed by each of them in one k-th of all orders.
    share = F.when(own, F.col("docs") * len(orders.split()) / F.length("fails"))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~gone & ~own).alias("kept"), total(~gone & own).alias("removed"), total(gone & own).alias("redundant"),
        total(own & (F.length("fails") == 1)).alias("unique_fails"), total(~gone & own, "good").alias("good_lost"),
        total(~gone & own, "toxic").alias("toxic_lost"), F.coalesce(F.round(F.sum(share)), F.lit(0)).cast("long").alias("shapley"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, per source."""
    return audit(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
