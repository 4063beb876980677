"""Spelling variants of words: which words are one edit apart, and which form each belongs to.

Words that differ by one edit share most of their grams.  The grams have variable
length: a gram that very many words hold is extended by the next character until it
is selective.  The dictionary lists the grams that need this.  Whether a gram is
extended depends on its own characters alone, so an edit changes only the grams
that cover it.  If no edit changes more than k grams of a word, any word one edit away
has one of its k + 1 rarest grams in common, and these are all that is indexed.  One
edit also leaves the first or the second half of the shorter word whole.  A list
therefore holds the words of one length that share a half and a gram reaching beyond
it, so that a frequent ending doesn't bring all its words together.  The lists are
merged, and every pair found is verified.

Words shorter than the longest gram and a character may share no gram, so they
are not accepted.  Null texts hold no words, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.common import ascii_lower, documents, stored

MIN_LENGTH = 7
MIN_COUNT = 2
# Grams have this many characters, counting the marks at both ends of a word.
SHORTEST, LONGEST = 3, 6
# A gram is frequent if more words hold it than this number and this share of all.  The
# share bounds the dictionary: a word of 20 characters holds some 80 grams, so at
# most 80 x 50,000 grams are frequent, however many words there are.
FREQUENT_WORDS = 1000
FREQUENT_SHARE = 1 / 50_000
# A variant belongs to a near word that is at least this many times as frequent.
DOMINANCE = 10


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, slip: int = 31) -> DataFrame:
    """(word, n) of the words in lower case, with rare slips of the pen put in.

    In one of ``slip`` documents, chosen by checksum for each word, the word loses a
    character.  This gives every frequent word known variants.
    """
    run = f"[a-z\\u00C0-\\u00FF]{{{min_length},}}"
    found = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"),
                        F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(run), F.lit(0))).alias("run"))
    key = F.crc32(F.concat("doc", F.lit(":"), "run"))
    gone = (key % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), gone), F.substring("run", gone + 2, F.length("run")))
    return (found.select(F.when(key % slip == 0, slipped).otherwise(F.col("run")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).where((F.length("word") >= min_length) & (F.col("n") >= min_count)))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The dictionary: in how many words each frequent gram occurs."""
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - q + 1, F.lit(1))),
                         lambda i, q=q: F.substring(marked, i, F.lit(q))) for q in range(SHORTEST, LONGEST + 1)]
    counts = words.select(F.explode(F.array_distinct(F.concat(*grams))).alias("gram")).groupBy("gram").count()
    least = max(FREQUENT_WORDS, words.count() * FREQUENT_SHARE)
    return {r["gram"]: r["count"] for r in counts.where(F.col("count") > least).collect()}


def list_keys(word: str, size: int, frequent: dict[str, int]) -> list[str]:
    """Names of the lists in which ``word`` meets the words one edit away, if the shorter word has ``size`` characters.

    One edit leaves the first or the second half of the shorter word whole.  Grams inside
    that half say nothing new, so each half is joined by the rarest grams that reach beyond it.
    An edit changes at most the grams that cover its place, so one more is enough.  Where
    an edit may change them all, the half alone names a list too.
    """
    text, spans = f"^{word}$", []
    for start in range(len(text) - SHORTEST + 1):
        end = start + SHORTEST
        while text[start:end] in frequent and end < min(start + LONGEST, len(text)):
            end += 1
        spans.append((start, end))
    first, last = size // 2 + 1, len(text) - 1 - (size - size // 2)
    keys = []
    for half, beyond, places in ((text[:first], [s for s in spans if s[1] > first], slice(first, None)),
                                 (text[last:], [s for s in spans if s[0] < last], slice(last))):
        covering = [0] * len(text)
        for start, end in beyond:
            for place in range(start, end):
                covering[place] += 1
        changed = max(covering[places])
        grams = {text[start:end] for start, end in beyond}
        rarest = sorted(grams, key=lambda gram: (frequent.get(gram, 0), gram))[:changed + 1]
        keys += [f"{size} {half} {gram}" for gram in (rarest if changed < len(grams) else ["", *rarest])]
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all words one inserted, deleted or replaced character apart, both ways."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    @F.pandas_udf("array<string>")
    def keys(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch, sizes in batches:
            yield pd.Series([list_keys(word, size, frequent.value) for word, size in zip(batch, sizes)], dtype=object)

    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1))
    lists = stored(words.select("word", "n", sizes.alias("size")).withColumn("keys", keys("word", "size"))
                   .select("word", "n", "size", F.explode("keys").alias("key"))
                   .select("word", "n", "size", F.xxhash64("key").alias("list")), "word_lists")
    shorter = (lists.where(F.col("size") == F.length("word")).drop("size")
               .withColumnsRenamed({"word": "near", "n": "near_n"}))
    pairs = (lists.drop("size").join(shorter, "list")
             .where(((F.length("near") < F.length("word")) | (F.col("near") < F.col("word")))
                    & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n").distinct())
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a ``form``, following forms to the last.

    Forms get more frequent from step to step, so there are no circles.  Each round
    doubles the steps taken.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if onward.join(found.select("root").distinct(), "root", "left_semi").isEmpty():
            return found
        found = stored(found.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "roots")


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Every word with its number of near words, the form it is a variant of, and the root of its forms."""
    words = stored(words, "words")
    least_first = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), least_first)
    is_variant = -F.col("best.n") >= dominance * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(is_variant, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_variant, -F.col("best.n")).alias("form_n")), "variants")
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return group_variants(word_counts(documents(spark, tables_dir)))
