"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

Fingerprints are cut into three segments.  The binary Golay code of length 23
maps every segment to the codewords within 4 bits: one if the nearest is within
2 bits, else six.  Two segments that differ in at most 2 bits always share one.
Two fingerprints with at most 4 differing bits therefore either share a
codeword in all three segments, or have a segment of 3 or more errors; then the
other two hold at most one error, so one of them is equal and the next shares a
codeword.  Both cases give join keys of 33 to 36 bits.

Rows that share a key are compared exactly.  Of each bucket, only links that
join its parts are passed on, never all pairs.  Equal texts and equal
fingerprints are folded together first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.common import documents, stored
from airgrid.llm.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = [(0, 22), (22, 21), (43, 21)]  # first bit and length
GENERATOR = 0b101011100011  # of the cyclic Golay code (23, 12)
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half of the shingle hashes; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                           for i in range(at, min(n, at + BLOCK))], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row."""
    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in text], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), of("text").alias("fingerprint"))


def _remainder(x: np.ndarray) -> np.ndarray:
    x = x.copy()
    for bit in range(22, 10, -1):
        x ^= np.where(x >> bit & 1, GENERATOR << (bit - 11), 0)
    return x


@lru_cache(maxsize=1)
def _near_errors() -> np.ndarray:
    """By remainder: the 1 or 6 patterns of at most 4 errors that lead to it, -1 for none."""
    found = np.full((2048, 6), -1, dtype=np.int64)
    fill = np.zeros(2048, dtype=np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], dtype=np.int64)
        for p, r in zip(patterns, _remainder(patterns)):
            found[r, fill[r]] = p
            fill[r] += 1
    return found


def codewords(segment: np.ndarray) -> np.ndarray:
    """Numbers (12 bits) of the codewords within 4 bits of each segment; -1 where there are fewer than 6."""
    errors = _near_errors()[_remainder(segment)]
    return np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11)


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys, such that fingerprints within 4 bits share a key."""
    f = fingerprints.view(np.uint64)
    parts = [((f >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    near = [codewords(p) for p in parts]
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    keys = (a << 24 | b << 12 | c).reshape(len(f), -1)
    valid = ((a >= 0) & (b >= 0) & (c >= 0)).reshape(len(f), -1)
    rows, keys = np.nonzero(valid)[0], keys[valid]
    all_rows, all_keys = [rows], [keys]
    for kind, (i, j) in enumerate(permutations(range(3), 2), start=1):
        valid = near[j] >= 0
        all_rows.append(np.nonzero(valid)[0])
        all_keys.append((kind << 36 | parts[i][:, None] << 12 | near[j])[valid])
    return np.concatenate(all_rows), np.concatenate(all_keys)


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Of a signed number, numpy would count the bits of the absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64))


def joining_links(f: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that connect all of ``f`` that such links can connect."""
    links, rest = [], f
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            x = queue.pop()
            near = differing_bits(rest, x) <= max_bits
            links += [(int(x), int(y)) for y in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
    return links


def _links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each bucket; rows come sorted by key, and a bucket may span batches."""
    open_key, held = None, []

    def flush():
        f = np.unique(np.concatenate(held)) if held else np.empty(0, dtype=np.int64)
        return joining_links(f, max_bits) if len(f) > 1 else []

    for batch in batches:
        keys, f = batch["key"].to_numpy(), batch["fingerprint"].to_numpy()
        if not len(keys):
            continue
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        links = []
        if open_key == keys[0]:
            held.append(f[:ends[0]])
            first = 1
        else:
            first = 0
        if first < len(starts):
            links += flush()
            open_key, held = keys[-1], [f[starts[-1]:]]
            starts, ends = starts[first:-1], ends[first:-1]
            pairs = starts[ends - starts == 2]
            close = pairs[(differing_bits(f[pairs], f[pairs + 1]) <= max_bits) & (f[pairs] != f[pairs + 1])]
            links += list(zip(f[close].tolist(), f[close + 1].tolist()))
            for i in np.flatnonzero(ends - starts > 2):
                links += joining_links(np.unique(f[starts[i]:ends[i]]), max_bits)
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64").drop_duplicates()
    yield pd.DataFrame(flush(), columns=["a", "b"], dtype="int64")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect exactly the fingerprints reachable by steps of ``max_bits`` bits."""
    if max_bits > 4:
        raise ValueError("the keys find up to 4 differing bits")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            f = batch["fingerprint"].to_numpy()
            for at in range(0, len(f), 2000):
                rows, keys = bucket_keys(f[at:at + 2000])
                yield pd.DataFrame({"key": keys, "fingerprint": f[at:at + 2000][rows]})

    rows = (fingerprints.select("fingerprint").distinct().mapInPandas(keyed, "key long, fingerprint long")
            .repartition("key").sortWithinPartitions("key"))
    return rows.mapInPandas(lambda b: _links(b, max_bits), "a long, b long").distinct()


def first_rows(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, first): the first row in the component of every fingerprint.

    It has the smallest doc_id and, of different texts with this doc_id, the
    smallest text_hash.  Rows without a doc_id come last.
    """
    roots = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    by_print = (prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
                .join(roots, "fingerprint", "left")
                .withColumn("root", F.coalesce("root", "fingerprint")))
    least = by_print.groupBy("root").agg(F.min("first").alias("first"))
    return by_print.select("fingerprint", "root").join(least, "root").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links.  Texts without
    words have fingerprint 0 and are linked like any other.  A null doc_id is
    never a component_id unless its whole component has no other.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    return prints.join(first_rows(prints, max_bits), "fingerprint").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near-duplicates.

    Different texts that share a doc_id are different documents.  A document
    without a doc_id stays only if its whole group has none.
    """
    firsts = (first_rows(stored(with_fingerprints(docs), "fingerprints"))
              .select(F.col("first.doc_id").alias("__doc"), F.col("first.text_hash").alias("__first")).distinct())
    hashed = docs.withColumn("__text", F.xxhash64("text"))
    one = hashed.join(firsts, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("__text") == F.col("__first")), "left_semi")
    return one.dropDuplicates(["doc_id", "__text"]).select(*docs.columns)
