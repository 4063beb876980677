"""Removal of long byte strings that occur more than once in the corpus.

Every position of a text belongs to a bucket of positions where the same bytes
follow.  The first buckets go by 8 bytes.  They are refined by the bucket
identifiers at later offsets: positions agree on 16 bytes if their buckets and
those 8 bytes on agree, and so on, each level reusing the one before.  An
identifier is computed from its parts, so all tasks name a bucket alike and no
level needs a sort of all positions.

Only few positions are compared across documents.  Of every window of LENGTH
bytes, the least 128-byte bucket inside it is the anchor, and equal windows have
equal anchors at equal places.  Anchors whose bucket occurs once are dropped.
The windows of one anchor are compared as a whole first; single windows are
compared only where a bucket still holds different contexts, which is at the
ends of repeated passages.

Null texts are empty.  Texts shorter than LENGTH bytes are kept whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.common import documents, stored

LENGTH = 400
SEED_BYTES = 128
BLOCK = 1 << 20  # windows handled at once
MANY_CONTEXTS = 1000  # of one seed, from where on its windows are spread over all tasks
KEY = ["doc_id", "text_hash"]


def refine(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of the strings that two equally long parts, ``offset`` bytes apart, make up."""
    x = buckets[:-offset] * np.uint64(0x9E3779B97F4A7C15) + buckets[offset:]
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def buckets_of(data: np.ndarray, length: int, known: dict[int, np.ndarray] | None = None) -> np.ndarray:
    """Bucket of the ``length`` bytes that begin at each position, built up from 8 bytes."""
    size = 8
    x = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8")[:, 0]
    while size < length:
        if known is not None:
            known[size] = x
        step = min(size, length - size)
        x = refine(x, step)
        size += step
    return x


def least_in_window(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def anchors(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(seed bucket, context bucket, first window, last window) of every anchor."""
    place = np.uint64((1 << 22) - 1)
    for at in range(0, max(0, len(data) - length + 1), BLOCK):
        known: dict[int, np.ndarray] = {}
        whole = buckets_of(data[at:at + BLOCK + length - 1], length, known)
        seeds = known[SEED_BYTES]
        keyed = seeds & ~place | np.arange(len(seeds), dtype=np.uint64)
        chosen = (least_in_window(keyed, length - SEED_BYTES + 1) & place).astype(np.int64)[:len(whole)]
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        last = np.r_[first[1:], len(chosen)] - 1
        # The first and the last window overlap, so their buckets fix all bytes between.
        shape = ((last - first) << 20 | (chosen[first] - first)).astype(np.uint64)
        context = refine(np.stack([refine(np.stack([whole[first], whole[last]]), 1)[0], shape]), 1)[0]
        yield seeds[chosen[first]].view(np.int64), context.view(np.int64), first + at, last + at


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def find_anchors(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
                for seed, context, first, last in anchors(as_bytes(text), length):
                    yield pd.DataFrame({"doc_id": doc, "text_hash": text_hash, "seed": seed, "context": context,
                                        "first": first, "last": last})

    return docs.mapInPandas(run, "doc_id long, text_hash long, seed long, context long, first long, last long")


def context_bytes(docs: DataFrame, length: int) -> DataFrame:
    """The bytes under the windows of every range in ``ranges``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([
                (doc, text_hash, r["first"], r["seed"], r["copies"] == 1, r["many"], data[r["first"]:r["last"] + length])
                for doc, text_hash, text, ranges in zip(batch["doc_id"], batch["text_hash"], batch["text"], batch["ranges"])
                for data in [as_bytes(text).tobytes()] for r in ranges], columns=[*KEY, "first", "seed", "open", "many", "data"])

    return docs.mapInPandas(
        run, "doc_id long, text_hash long, first long, seed long, open boolean, many boolean, data binary")


def window_buckets(contexts: pd.DataFrame, length: int) -> pd.DataFrame:
    """A row per window of the contexts, with a bucket that covers seed and bytes."""
    sizes = np.array([len(d) - length + 1 for d in contexts["data"]])
    # Windows across two contexts are left out again.
    starts = np.cumsum(np.r_[0, sizes[:-1] + length - 1])
    offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = buckets_of(np.frombuffer(b"".join(contexts["data"]), dtype=np.uint8), length)[np.repeat(starts, sizes) + offset]
    seeds = np.repeat(contexts["seed"].to_numpy(), sizes).view(np.uint64)
    columns = {c: np.repeat(contexts[c].to_numpy(), sizes) for c in [*KEY, "open"]}
    return pd.DataFrame(columns | {"at": np.repeat(contexts["first"].to_numpy(), sizes) + offset,
                                   "bucket": refine(np.stack([whole, seeds]), 1)[0].view(np.int64)})


def compare_contexts(contexts: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_hash, at) of the open windows that another context holds too.

    Seeds with few contexts are compared inside the task that gets them.  A seed
    with very many is compared window by window across all tasks.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if held is None else pd.concat([held, batch])
            complete = (rows["seed"] != rows["seed"].iat[-1]).to_numpy()
            held = rows[~complete]
            if complete.any():
                yield repeated(rows[complete])
        if held is not None:
            yield repeated(held)

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        windows = window_buckets(rows, length)
        return windows.loc[windows["bucket"].duplicated(keep=False) & windows["open"], [*KEY, "at"]]

    few = (contexts.where("not many").repartition("seed").sortWithinPartitions("seed")
           .mapInPandas(run, "doc_id long, text_hash long, at long"))
    windows = contexts.where("many").mapInPandas(
        lambda batches: (window_buckets(b, length) for b in batches if len(b)),
        "doc_id long, text_hash long, open boolean, at long, bucket long")
    shared = windows.groupBy("bucket").count().where("count > 1").select("bucket")
    return few.unionByName(windows.where("open").join(shared, "bucket", "left_semi").select(*KEY, "at"))


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, text_hash, first, last): windows whose bytes also begin anywhere else."""
    found = stored(find_anchors(docs, length), "anchors")
    seeds = found.groupBy("seed").count().where("count > 1").select("seed")
    live = stored(found.join(seeds, "seed", "left_semi"), "live_anchors")
    one = F.min(F.struct(*KEY, "first", "last")).alias("one")
    contexts = stored(live.groupBy("seed", "context").agg(F.count("*").alias("copies"), one), "anchor_contexts")
    repeated = live.join(contexts.where("copies > 1").select("seed", "context"), ["seed", "context"], "left_semi")
    # Buckets with several contexts, not all of them repeated: one copy of each takes part in the
    # comparison of single windows.
    mixed = (contexts.groupBy("seed").agg(F.count("*").alias("n"), F.min("copies").alias("least"))
             .where("n > 1 and least = 1").select("seed", (F.col("n") > MANY_CONTEXTS).alias("many")))
    ranges = (contexts.join(mixed, "seed").select("one.*", "seed", "copies", "many").groupBy(*KEY)
              .agg(F.collect_list(F.struct("first", "last", "seed", "copies", "many")).alias("ranges")))
    texts = stored(context_bytes(docs.join(ranges, KEY), length), "anchor_texts")
    single = compare_contexts(texts, length)
    return repeated.select(*KEY, "first", "last").unionByName(
        single.select(*KEY, F.col("at").alias("first"), F.col("at").alias("last")))


def cut(data: bytes, ranges: list, length: int) -> tuple[bytes, int]:
    """``data`` without the windows, and the number of stretches removed."""
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    for r in ranges:
        edges[r["first"]] += 1
        edges[r["last"] + length] -= 1
    gone = np.cumsum(edges)[:-1] > 0
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
    return np.frombuffer(data, dtype=np.uint8)[~gone].tobytes(), spans


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept) for every row; ``kept`` are the bytes left.

    Rows without a doc_id take part like all others.
    """
    if length < 2 * SEED_BYTES:
        raise ValueError(f"strings of less than {2 * SEED_BYTES} bytes have too few anchors")
    rows = docs.select(F.coalesce("doc_id", F.lit(-1 << 63)).cast("long").alias("doc_id"),
                       F.xxhash64("text").alias("text_hash"), "text")
    found = repeated_windows(rows, length).groupBy(*KEY).agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, ranges in zip(batch["doc_id"], batch["text"], batch["ranges"]):
                data = as_bytes(text).tobytes()
                kept, spans = cut(data, ranges, length) if ranges is not None else (data, 0)
                out.append((doc, len(data), spans, kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_spans", "kept"])

    return (rows.join(found, KEY, "left").mapInPandas(run, "doc_id long, n_bytes long, n_spans long, kept binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(-1 << 63))))


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes and stretches removed, and the SHA-256 of what is left."""
    return remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
