"""Web pages written as WARC archives and read back, split by split.

The text ``WARC/1.0`` may stand inside a page, so finding it does not prove that
a record begins.  Every place where it stands at the start of a line of headers
is a candidate, and its Content-Length names the place of the next record.  A
record is real if the chain of these links from the start of the file reaches
it.  Pointer jumping doubles the reach of every link in each round, so a file of n
records takes about log2(n) rounds and no task walks a whole file.

Only places travel between tasks.  A caller who needs a digest or a header of each
record names it, and it is computed where the record was read.

Null pages are empty payloads.  Records whose header has no length, and all that
only they lead to, are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.common import remove_stored, stored
from airgrid.session import fresh_dir
from airgrid.sources.tables import read_table

MAGIC = "WARC/1.0\r\n"
MIN_REVISIT_BYTES = 100
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
LENGTH = re.compile(rb"^content-length:\s*(\d+)\s*$", re.I | re.M)
PLACE = ["file", "block", "start"]


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES,
                   date: str = "1970-01-01T00:00:00Z", compression: str = "gzip") -> None:
    """Write a record per row of ``pages`` (page_id, url, html), one archive per task.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the smallest
    page_id is written whole, as are rows that repeat this id; the others refer to it
    and keep only size and digest of the payload.
    """
    payload = F.coalesce("html", F.lit(""))
    prints = pages.select("page_id", F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest"))
    shared = stored(prints.where((F.col("bytes") >= min_revisit_bytes) & F.col("page_id").isNotNull())
                    .groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
                    .where("first != last").select("digest", "first"), "shared_payloads")
    rows = (pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
            .join(shared, "digest", "left"))
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    block = F.concat(F.lit(HTTP_HEADER), F.octet_length("html"), F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    lines = [F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
             F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\\r\\n]", "")),
             F.lit(f"WARC-Date: {date}"),
             F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
             F.lit("Content-Type: application/http;msgtype=response"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    # The writer ends every value with a line feed, the last byte of a record.
    record = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))
    rows.select(record.alias("value")).write.option("compression", compression).option("lineSep", "\n").text(path)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The stretches from one magic text to the next, with their place in the file.

    ``start`` counts from the first stretch of the split ("block").  Spark reads large
    uncompressed files in several splits; every stretch belongs to exactly one.  The
    next reading may split the files elsewhere, so places of two readings do not match.
    """
    raw = (spark.read.option("lineSep", MAGIC).text(path)
           .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                   F.col("value").cast("binary").alias("value")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, start = None, 0
        for batch in batches:
            out = []
            for file, block, value in zip(batch["file"], batch["block"], batch["value"]):
                if split != (file, block):
                    split, start = (file, block), 0
                size = len(value) + len(MAGIC)
                head = value.find(b"\r\n\r\n") + 4
                found = LENGTH.search(value[:head].replace(b"\r", b"")) if head > 3 else None
                # From one magic text to the next: magic, headers, block and two line ends.
                out.append((file, block, start, size, len(MAGIC) + head + int(found[1]) + 4 if found else None, value))
                start += size
            yield pd.DataFrame(out, columns=[*PLACE, "size", "span", "value"]).astype({"span": "Int64"})

    return raw.mapInPandas(place, "file string, block long, start long, size long, span long, value binary")


def reachable(links: DataFrame) -> DataFrame:
    """(file, at) of the records that the links (file, at, to) reach from ``at`` 0."""
    state = stored(links.withColumn("reached", F.col("at") == 0), "record_chain")
    count = state.where("reached").count()
    while True:
        onward = state.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        hit = state.where("reached and to is not null").select("file", F.col("to").alias("at"), F.lit(True).alias("hit"))
        spent = state
        state = stored(state.join(onward, ["file", "to"], "left").join(hit.distinct(), ["file", "at"], "left")
                       .select("file", "at", F.col("beyond").alias("to"),
                               (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")), "record_chain")
        remove_stored(spent)
        known, count = count, state.where("reached").count()
        if count == known:
            return state.where("reached").select("file", "at")


def read_archives(spark: SparkSession, path: str, *keep: Column) -> DataFrame:
    """(file, at, header, payload) of every real record, ``at`` being its byte offset.

    ``keep`` names what to return of a record instead of header and payload: expressions
    over these two and ``http``, the headers of an HTTP message.  They are computed before
    records meet their places, so whole payloads are moved only if they are asked for.
    """
    keep = keep or (F.col("header"), F.col("payload"))
    found = stored(_chunks(spark, path), "record_candidates")
    blocks = found.groupBy("file", "block").agg(F.sum("size").alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    # What stands before the first magic text of a file is a stretch of its own, usually empty.
    at = F.col("base") + F.col("start") - len(MAGIC)
    placed = stored(found.drop("value").join(bases, ["file", "block"]).select(*PLACE, "size", "span", at.alias("at")), "record_places")
    real = reachable(placed.where("at >= 0").select("file", "at", (F.col("at") + F.col("span")).alias("to")))
    so_far = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    owned = (placed.where("at >= 0").join(real.withColumn("own", F.col("at")), ["file", "at"], "left")
             .withColumn("record", F.last("own", ignorenulls=True).over(so_far)).where("record is not null"))
    spans = owned.where("at = record and span is not null").select("file", "record", F.col("span").alias("record_span"))
    parts = owned.join(spans, ["file", "record"]).where("at < record + record_span")
    whole = parts.where("at = record and size >= record_span").select(*PLACE, "at")
    # A record with magic text inside was read in several stretches.
    split = stored(parts.join(parts.where("at = record and size < record_span").select("file", "record"), ["file", "record"])
                   .select(*PLACE, "at", "record"), "split_records")
    joined = (found.select(*PLACE, "value").join(split, PLACE).groupBy("file", "record")
              .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
              .select("file", F.col("record").alias("at"), F.aggregate(
                  F.slice("parts", 2, F.size("parts")), F.get("parts", F.lit(0))["value"],
                  lambda a, p: F.concat(a, F.lit(MAGIC).cast("binary"), p["value"])).alias("value")))
    return _described(joined, keep).unionByName(
        _described(found.select(*PLACE, "value"), keep).join(whole, PLACE).drop("block", "start"))


def _described(records: DataFrame, keep: tuple[Column, ...]) -> DataFrame:
    """Replace ``value``, a whole record, by what is to be kept of it.

    The payload is the block, without HTTP headers if it is an HTTP message.
    """
    places = [c for c in records.columns if c != "value"]
    # The cast keeps every byte, whether or not it is valid UTF-8.
    end, text = "\r\n\r\n", F.col("value").cast("string")
    is_http = F.col("header").rlike("(?im)^content-type:[ \\t]*application/http\\b")
    skipped = F.octet_length("header") + 4 + F.coalesce(F.octet_length("http") + 4, F.lit(0))
    return (records.withColumn("header", F.substring_index(text, end, 1))
            .withColumn("http", F.when(is_http, F.substring_index(F.substring(text, F.length("header") + 5, F.length(text)), end, 1)))
            .withColumn("payload", F.substring("value", skipped + 1, F.octet_length("value") - skipped - 4))
            .select(*places, *keep))


def header_field(name: str, of: str = "header") -> Column:
    return F.regexp_extract(of, f"(?im)^{re.escape(name)}: *(.*?)\\r?$", 1)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages, read the archives back, and describe the record of every page."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    kind = header_field("WARC-Type")
    # A revisit states size and digest of the payload that it leaves out.
    revisit = kind == "revisit"
    size = F.when(revisit, header_field("Content-Length", "http").try_cast("long")).otherwise(F.octet_length("payload"))
    digest = F.when(revisit, F.substring_index(header_field("WARC-Payload-Digest"), ":", -1)).otherwise(F.sha2("payload", 256))
    return read_archives(spark, path, page(header_field("WARC-Record-ID")).alias("page_id"), size.alias("payload_bytes"),
                         digest.alias("payload_digest"), kind.alias("record_type"),
                         page(header_field("WARC-Refers-To")).alias("refers_to")).drop("file", "at")
