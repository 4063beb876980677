"""Benchmark passages inside documents, found under word edits.

A passage within k word edits of an item leaves at least one of any k + 1
pieces of the item unchanged.  So every item is cut into one piece more than it
may have edits, and every place of a document where one of the pieces stands is
a candidate.  No passage within the allowed edits is missed, wherever its edits
are.  The words around each candidate are checked by the exact edit distance.

The benchmark is taken in blocks of bounded size, each compared with all
documents.

Null and empty texts hold no passage.  Items of fewer than five words say too
little to prove a leak and match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.common import documents
from airgrid.sources.tables import read_table

MIN_ITEM_WORDS = 5
SIMILARITY = 0.8
# Of longer pieces only so many words are looked up.
KEY_WORDS = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 16 << 20
RESULT = "doc_id long, text_hash long, item_id long, start_word long, edits long, item_words long"


def allowed_edits(n_words: int, similarity: float) -> int:
    return int(n_words * (1 - similarity) + 1e-9)


def tokens(text: str | None) -> np.ndarray:
    """A non-zero 32-bit hash per word, A-Z taken as a-z."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter((crc32(w) or 1 for w in words), dtype=np.uint32, count=len(words))


def rolling_keys(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``longest``, a key of the words that start at every place."""
    keys = np.zeros(len(words), dtype=np.uint64)
    for length in range(1, longest + 1):
        keys = keys[:len(words) - length + 1] * MIX + words[length - 1:]
        yield length, keys


@dataclass
class Pieces:
    """Pieces of items that are looked up by equally many words, sorted by key.

    ``marks`` tells by the high bits of a key, mixed once more, whether any piece may have it.
    """

    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, int, int]]) -> Pieces:
        keys, items, offsets = (np.array(c, dtype=t) for c, t in zip(zip(*rows), (np.uint64, np.int64, np.int64)))
        order = np.argsort(keys, kind="stable")
        marks = np.zeros(1 << max(16, (16 * len(keys)).bit_length()), dtype=bool)
        marks[cls.slots(keys, marks)] = True
        return cls(keys[order], items[order], offsets[order], marks)

    @staticmethod
    def slots(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return (keys * MIX) >> np.uint64(65 - len(marks).bit_length())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, place, place where the item would start) for every place where a piece stands."""
        at = np.flatnonzero(self.marks[self.slots(keys, self.marks)])
        low, high = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
        n = high - low
        piece = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(at, n)
        return self.items[piece], at, at - self.offsets[piece]


def build_pieces(item_tokens: list[np.ndarray], similarity: float = SIMILARITY) -> dict[int, Pieces]:
    """The pieces of all items, by the number of words that are looked up."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    for i, words in enumerate(item_tokens):
        n = len(words)
        if n < MIN_ITEM_WORDS:
            continue
        count = allowed_edits(n, similarity) + 1
        keys = dict(rolling_keys(words, min(KEY_WORDS, -(-n // count))))
        for j in range(count):
            begin, end = n * j // count, n * (j + 1) // count
            length = min(KEY_WORDS, end - begin)
            rows.setdefault(length, []).append((int(keys[length][begin]), i, begin))
    return {length: Pieces.of(r) for length, r in rows.items()}


def edits_by_end(item: np.ndarray, text: np.ndarray, anywhere: bool = False) -> list[int]:
    """Least word edits between the whole item and a part of ``text`` that ends behind each word.

    The part starts with ``text``, or ``anywhere``.  Bit-parallel: the bits of one
    integer hold a column of the distance table.
    """
    n = len(item)
    masks: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        masks[w] = masks.get(w, 0) | 1 << i
    full, last, first = (1 << n) - 1, 1 << (n - 1), int(not anywhere)
    up, down, score = full, 0, n
    scores = []
    for w in text.tolist():
        equal = masks.get(w, 0)
        x = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        score += (right_up & last != 0) - (right_down & last != 0)
        right_up = (right_up << 1 | first) & full
        right_down = right_down << 1 & full
        up = right_down | ~(x | right_up) & full
        down = right_up & x
        scores.append(score)
    return scores


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Least word edits between the whole item and any beginning of ``text``."""
    return min([len(item), *edits_by_end(item, text)])


def closest_passage(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """(edits, start) of the part of ``text`` with the least edits, the first of several."""
    # Read backwards, a part ends where it starts.
    edits = edits_by_end(item[::-1], text[::-1], anywhere=True)[::-1]
    return min(zip(edits, range(len(edits))))


def closest_near(item: np.ndarray, text: np.ndarray, starts: list[int], similarity: float) -> tuple[int, int]:
    """(edits, start) of the closest passage that starts near one of the ascending ``starts``."""
    n, allowed = len(item), allowed_edits(len(item), similarity)
    for start in starts:
        if start >= 0 and np.array_equal(item, text[start:start + n]):
            return 0, start
    windows: list[list[int]] = []
    for start in starts:
        begin, end = max(0, start - allowed), start + n + allowed
        if windows and begin <= windows[-1][1]:
            windows[-1][1] = end
        else:
            windows.append([begin, end])
    closest = [(closest_passage(item, text[begin:end]), begin) for begin, end in windows]
    return min((edits, begin + start) for (edits, start), begin in closest)


def find_in_batch(texts: list[str | None], item_tokens: list[np.ndarray], pieces: dict[int, Pieces],
                  similarity: float = SIMILARITY) -> list[tuple[int, int, int, int]]:
    """(row, item, start word, edits) of the closest passage for each text and item that match."""
    if not pieces or not texts:
        return []
    parts = [tokens(t) for t in texts]
    gap = np.zeros(1, dtype=np.uint32)  # no piece holds this word, so none spans two texts
    flat = np.concatenate([x for p in parts for x in (p, gap)])
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    begins = np.r_[0, ends[:-1] + 1]
    items, at, starts = (np.concatenate(x) for x in zip(*(
        pieces[length].find(keys) for length, keys in rolling_keys(flat, min(max(pieces), len(flat))) if length in pieces)))
    rows = np.searchsorted(ends, at)
    places = np.unique(np.stack([rows, items, starts - begins[rows]], axis=1), axis=0)
    found = []
    for same in np.split(places, np.flatnonzero(np.any(places[1:, :2] != places[:-1, :2], axis=1)) + 1):
        if len(same):
            row, item = same[0, :2].tolist()
            edits, start = closest_near(item_tokens[item], parts[row], same[:, 2].tolist(), similarity)
            if edits <= allowed_edits(len(item_tokens[item]), similarity):
                found.append((row, item, start, edits))
    return found


def benchmark_blocks(items: DataFrame, block_bytes: int) -> Iterator[pd.DataFrame]:
    """The items in parts of about ``block_bytes`` of text, each small enough for one process."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for i in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).select("item_id", "text").toPandas()


def find_passages(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The closest passage for each row of ``docs`` (doc_id, text) and each item that it holds.

    A passage matches if at most ``1 - similarity`` of the item's words have to
    be inserted, deleted or replaced.  No doc_id may be null.
    """
    found = []
    sc = docs.sparkSession.sparkContext
    for block in benchmark_blocks(items.where("item_id is not null and text is not null").distinct(), block_bytes):
        item_tokens = [tokens(t) for t in block["text"]]
        shared = sc.broadcast((block["item_id"].tolist(), item_tokens, build_pieces(item_tokens, similarity)))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ids, item_tokens, pieces = shared.value
            for batch in batches:
                for at in range(0, len(batch), 500):
                    part = batch.iloc[at:at + 500]
                    hits = find_in_batch(part["text"].tolist(), item_tokens, pieces, similarity)
                    yield pd.DataFrame(
                        [(part["doc_id"].iat[r], part["text_hash"].iat[r], ids[i], start, edits, len(item_tokens[i]))
                         for r, i, start, edits in hits],
                        columns=["doc_id", "text_hash", "item_id", "start_word", "edits", "item_words"])

        found.append(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInPandas(search, RESULT))
    return reduce(DataFrame.unionByName, found)


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document and benchmark item that it holds, with the closest passage.

    Rows without doc_id or item_id are ignored.
    """
    found = find_passages(docs.where("doc_id is not null"), items, similarity, block_bytes)
    best = F.min(F.struct("edits", "start_word", "item_words")).alias("best")
    return (found.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.start_word", "best.edits", "best.item_words"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def without_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Different texts that share a doc_id, or have none, are judged each by itself.
    """
    # Equal texts hold equal passages, so a missing doc_id may look like any other.
    known = docs.withColumn("__doc", F.coalesce("doc_id", F.lit(0))).withColumn("__text", F.xxhash64("text"))
    leaks = (find_passages(known.select(F.col("__doc").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
             .select(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__text")).distinct())
    return known.join(leaks, ["__doc", "__text"], "left_anti").select(*docs.columns)
