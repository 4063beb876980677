"""Byte-level BPE encoding of whole texts, and decoding back to bytes.

A long text is cut into overlapping chunks, which are split into pre-tokens in
parallel.  Two neighbouring chunks may disagree at first where they overlap,
but once both have a pre-token boundary at the same character they agree from
there on.  The chunks are stitched at that boundary, and each piece is encoded
by itself.  How white space is split depends on what follows it, so a piece never
ends in white space.  A text that fits one chunk is encoded directly.  The result
equals encoding the text as a whole.

A null text is encoded like an empty one, to no ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.common import add_computed, documents

# Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f)}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a rank file, built once per process."""
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=read_ranks(path),
                             special_tokens={})


def ranks_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def boundaries(text: str, pattern: str = PATTERN) -> np.ndarray:
    """Where pre-tokens start, except behind white space.

    The last one may go on behind the text, so it is no safe boundary.
    """
    return np.array([m.start() for m in regex.finditer(pattern, text) if not text[m.start() - 1:m.start()].isspace()],
                    dtype=np.int64)


def meeting_point(left: np.ndarray, right: np.ndarray) -> int | None:
    """First boundary that both chunks have, leaving out the last one of the left chunk."""
    common = np.intersect1d(left[:-1], right, assume_unique=True)
    return int(common[0]) if len(common) else None


def stitch(chunks: list[tuple[int, np.ndarray]], length: int) -> list[tuple[int, int]]:
    """Cut [0, length) at boundaries of the whole text, given the boundaries of each chunk.

    A chunk that never meets its predecessor's boundaries adds no cut, so the
    piece before it simply goes on.
    """
    cuts = [0]
    trusted = chunks[0][1]
    for _, own in chunks[1:]:
        at = meeting_point(trusted, own)
        if at is None:
            continue
        if at > cuts[-1]:
            cuts.append(at)
        trusted = own[own >= at]
    return [(a, b) for a, b in zip(cuts, [*cuts[1:], length]) if b > a]


def encode(docs: DataFrame, path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``ids``, the token ids of the whole ``text``, and ``decoded``, the bytes that the ids stand for."""
    def tokens(texts: list[str | None]) -> list[list]:
        enc = encoding(path)
        ids = [np.array(enc.encode_ordinary(t or ""), dtype=np.int32) for t in texts]
        return [ids, [enc.decode_bytes(i.tolist()) for i in ids]]

    @F.pandas_udf("array<long>")
    def boundaries_of(text: pd.Series, start: pd.Series) -> pd.Series:
        return pd.Series([boundaries(t) + s for t, s in zip(text, start)], dtype=object)

    @F.pandas_udf("array<struct<start:long,stop:long>>")
    def pieces_of(chunks: pd.Series, length: pd.Series) -> pd.Series:
        cut = lambda c, n: [{"start": a, "stop": b} for a, b in stitch(
            sorted(((x["start"], np.asarray(x["at"])) for x in c), key=lambda x: x[0]), n)]
        return pd.Series([cut(c, n) for c, n in zip(chunks, length)], dtype=object)

    added = "ids array<int>, decoded binary"
    docs = docs.drop("ids", "decoded")
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = add_computed(docs.where(~is_long), "text", added, tokens)
    # Equal texts have equal ids, so the text itself is the key of its chunks.
    texts = docs.where(is_long).select("text", F.length("text").cast("long").alias("length"),
                                       F.sha2("text", 256).alias("key")).dropDuplicates(["key"])
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(chunk_chars).cast("long"))
    chunks = (texts.select("key", "length", F.explode(F.transform(starts, lambda s: F.struct(
                  s.alias("start"), F.substring("text", (s + 1).cast("int"), F.lit(chunk_chars + overlap_chars))
                  .alias("part")))).alias("c"))
              .select("key", "length", "c.*").repartition("key", "start")
              .select("key", "length", F.struct("start", boundaries_of("part", "start").alias("at")).alias("chunk")))
    pieces = (chunks.groupBy("key", "length").agg(F.collect_list("chunk").alias("chunks"))
              .select("key", F.explode(pieces_of("chunks", "length")).alias("piece")))
    parts = (texts.select("key", "text").join(pieces, "key")
             .select("key", "piece.start", F.substring("text", (F.col("piece.start") + 1).cast("int"),
                                                       (F.col("piece.stop") - F.col("piece.start")).cast("int")).alias("part"))
             .repartition("key", "start"))
    whole = (add_computed(parts, "part", added, tokens).groupBy("key")
             .agg(F.sort_array(F.collect_list(F.struct("start", "ids", "decoded"))).alias("parts"))
             .select("key", F.flatten("parts.ids").alias("__ids"), F.aggregate(
                 "parts", F.lit(b""), lambda done, p: F.concat(done, p["decoded"])).alias("__decoded")))
    long = (docs.where(is_long).withColumn("__key", F.sha2("text", 256))
            .join(whole.withColumnRenamed("key", "__found"), F.col("__key") == F.col("__found"))
            .select(*docs.columns, F.col("__ids").alias("ids"), F.col("__decoded").alias("decoded")))
    return short.unionByName(long)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; joining bytes first keeps split characters whole."""
    return add_computed(encoded, "ids", "decoded binary", lambda ids: [
        [None if i is None else encoding(path).decode_bytes(i) for i in ids]])


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of the ids of every document, and digest of the decoded bytes."""
    path = ranks_path()
    docs = encode(documents(spark, tables_dir).select("doc_id", "text"), path)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def with_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with their token ids, and in ``restored`` whether these decode to exactly the text."""
    path = ranks_path()
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encode(docs, path).withColumn("restored", same).drop("decoded")
