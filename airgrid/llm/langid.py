"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
gets a zstandard raw-content dictionary from a bounded sample of documents whose
language is known; a text takes the language that gives the fewest bytes.  If
the next language is nearly as good, the guess is marked as not confident.

Null texts and texts without a letter are ``und``, and so is every text if no
labelled document exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.common import documents, stored

SAMPLE_DOCS = 400  # per language
SAMPLE_PARTS = 64
DICTIONARY_BYTES = 1 << 19
LEVEL = 6
MIN_MARGIN = 0.02
UNKNOWN = "und"


def held_out(parts: int, part: int) -> Column:
    """Whether a document is set aside for measuring, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def sample_by(docs: DataFrame, label: str, n: int) -> DataFrame:
    """(doc_id, label) of up to ``n`` documents per label, in an order that the ids alone decide.

    Each label is thinned in many parts first, so that a label that most documents
    share is never sorted in one task.
    """
    ids = docs.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label).distinct()
    ids = ids.withColumn("__hash", F.xxhash64("doc_id")).withColumn("__part", F.pmod("__hash", F.lit(SAMPLE_PARTS)))
    for keys in ([label, "__part"], [label]):
        order = Window.partitionBy(*keys).orderBy("__hash", "doc_id")
        ids = ids.withColumn("__n", F.row_number().over(order)).where(F.col("__n") <= n)
    return ids.select("doc_id", label)


def learn_dictionaries(docs: DataFrame, sample_docs: int = SAMPLE_DOCS,
                       size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary of at most ``size`` bytes per language, from ``sample_docs`` documents each.

    Every document gives an equal share of bytes, from a place that its text decides.
    """
    chosen = stored(sample_by(docs, "lang", sample_docs), "language_sample")
    share = size // sample_docs - 1  # and a line feed
    data = F.encode("text", "UTF-8")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.octet_length("text") - share, F.lit(0)) + 1).cast("int") + 1
    rows = (docs.join(chosen, ["doc_id", "lang"]).where("text is not null")
            .select("lang", F.substring(data, start, F.lit(share)).alias("data")))
    parts: dict[str, list[bytes]] = {}
    for row in rows.orderBy("lang", F.xxhash64("data")).collect():
        parts.setdefault(row["lang"], []).append(bytes(row["data"]))
    return {lang: b"\n".join(shares) for lang, shares in parts.items()}


class Classifier:
    """Compressors of all languages."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = LEVEL):
        self.compressors = {}
        for lang, data in sorted(dictionaries.items()):
            own = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(level=level)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=own, level=level)

    def classify(self, text: str | None) -> tuple[str, float]:
        """Language and margin: the share of bytes saved against the next language."""
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.encode("utf-8", "surrogatepass")
        sizes = sorted((len(c.compress(data)), lang) for lang, c in self.compressors.items())
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """(doc_id, lang_pred, score, confident) for every row, from the whole text alone."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(dictionaries)
        for batch in batches:
            found = [classifier.classify(t) for t in batch["text"]]
            out = pd.DataFrame(found, columns=["lang_pred", "score"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    return docs.select("doc_id", "text").mapInPandas(run, schema).withColumn(
        "confident", F.col("score") >= min_margin)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learnt from."""
    docs = documents(spark, tables_dir)
    known = learn_dictionaries(docs.where(~held_out(4, 2)))
    return identify(docs, known).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "confident")
