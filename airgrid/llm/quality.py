"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Each rule rejects documents whose badness ratio lies above a cutoff.  The
cutoffs come from labelled documents.  For every stratum (language) and rule,
a cutoff is certified if an exact binomial test rules out that it rejects more
than the allowed share of good documents.  Stricter cutoffs reject supersets,
so testing them from lenient to strict needs no correction along one rule; the
error probability is divided over all pairs of stratum and rule.  A stratum
with too few labelled documents gets no cutoff, so nothing is rejected there
beyond the fixed base rules.

Everything runs as DataFrame expressions.  Null or empty texts have no words
and fail the base rules.  A null language is a stratum of its own.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.common import WHITESPACE, documents, let, stored, words
from airgrid.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
# Share of good documents that all rules together may reject in a stratum, and
# the probability that this is exceeded anywhere.
MAX_FALSE_REJECTION = 0.02
ERROR_PROBABILITY = 0.05
# A rejected good document weighs as much as this many rejected bad ones.
GOOD_WEIGHT = 10
# Cutoffs tried for each rule: 0, 1/40, ... 39/40 of its scale.
GRID = 40


def _repeat_words(hashes: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more in the array."""
    def windows(h):
        return F.when(F.size(h) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(h) - 3, F.lit(0))),
            lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))))

    def positions(s):
        # Equal windows are neighbours once sorted.
        same = lambda x, j: F.coalesce(x["h"] == F.get(s, j)["h"], F.lit(False))
        return F.sort_array(F.filter(
            F.transform(s, lambda x, j: F.when(same(x, j - 1) | same(x, j + 1), x["i"])),
            lambda i: i.isNotNull()))

    def covered(starts):
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, zero, lambda a, i: F.struct(
            (i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n")), lambda a: a["n"])

    def count(w):
        pairs = F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            covered(let(F.sort_array(pairs), positions)))

    return let(let(hashes, windows), count)


def with_features(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use, replacing columns of the same names."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(text, "\n")

    def duplicate_lines(ls):
        return F.size(ls) - F.size(F.array_distinct(ls))

    counts = {
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(F.filter(lines, lambda x: F.btrim(x, F.lit(WHITESPACE)) != ""), duplicate_lines),
        "__counts": let(words(F.col("text")), lambda ws: F.struct(
            F.size(ws).alias("n_words"), F.length(F.array_join(ws, "")).alias("word_chars"),
            _repeat_words(F.transform(ws, lambda w: F.xxhash64(w))).alias("n_repeat_words"))),
    }
    counted = docs.drop(*FEATURES).withColumns(counts)
    return (counted.withColumns({c: F.col(f"__counts.{c}") for c in ("n_words", "word_chars", "n_repeat_words")})
            .drop("__counts").withColumns({c: F.col(c).cast("long") for c in FEATURES}))


def base_failed() -> Column:
    """Fixed rules: fewer than 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _rules() -> dict[str, Column]:
    """Badness of a document under each rule, on a scale from 0 to 1."""
    share = lambda n, of, scale=1.0: F.coalesce(F.try_divide(F.col(n), F.col(of)), F.lit(0.0)) / scale
    return {"symbols": share("n_symbols", "word_chars"), "duplicate_lines": share("n_dup_lines", "n_lines"),
            "repeated_words": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words", 40.0)}


def _level(badness: Column) -> Column:
    """How many of the cutoffs 0, 1/GRID, ... lie below ``badness``."""
    return F.least(F.ceil(badness * GRID), F.lit(GRID)).cast("int")


def binomial_tail(rejected: Column, n: Column, rate: float) -> Column:
    """P(at most ``rejected`` of ``n``) if each is rejected with probability ``rate``.

    Terms are summed as logarithms.  From the mean upwards the result is no
    evidence of a low rate and is given as 1.
    """
    odds = math.log(rate / (1 - rate))
    first = n * math.log1p(-rate)

    def add(a, i):
        term = a["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(a["sum"], term), F.least(a["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    terms = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), F.greatest(rejected, F.lit(1)))).otherwise(
        F.array().cast("array<bigint>"))
    total = F.aggregate(terms, F.struct(first.alias("term"), first.alias("sum")), add, lambda a: F.exp(a["sum"]))
    return F.when(rejected >= n * rate, F.lit(1.0)).otherwise(total)


def calibrate(features: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
              error_probability: float = ERROR_PROBABILITY) -> DataFrame:
    """One row per stratum: the lowest level that each rule rejects, null for no rejection.

    ``features`` has doc_id, lang and the counts; ``labels`` has doc_id and
    quality (1 good, 0 bad).  Repeated ids count once.
    """
    rules = _rules()
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    levels = F.array(*[F.struct(F.lit(k).alias("rule"), _level(v).alias("level")) for k, v in rules.items()])
    held = (features.where(~base_failed())
            .select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), levels.alias("levels"))
            .dropDuplicates(["doc_id"]).join(marks, "doc_id"))
    # At most strata x rules x (GRID + 1) rows leave the tasks.
    counts = (held.select("stratum", "quality", F.inline("levels")).groupBy("stratum", "rule", "level")
              .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")))
    by_rule = counts.groupBy("stratum", "rule").agg(
        F.collect_list(F.struct("level", "good", "bad")).alias("seen"), F.sum("good").alias("n"))
    # One row per stratum and rule, so a single task counts them.
    by_rule = by_rule.withColumn("tests", F.count("*").over(Window.partitionBy(F.lit(1))))
    above = lambda c: F.aggregate("seen", F.lit(0).cast("long"),
                                  lambda a, x: a + F.when(x["level"] >= F.col("least"), x[c]).otherwise(0))
    tried = (by_rule.withColumn("least", F.explode(F.sequence(F.lit(1), F.lit(GRID))))
             .withColumns({"good": above("good"), "bad": above("bad")}))
    sure = (tried.where((F.col("n") > 0) & (F.col("bad") > GOOD_WEIGHT * F.col("good")))
            .where(binomial_tail(F.col("good"), F.col("n"), max_false_rejection / len(rules))
                   <= error_probability / F.col("tests")))
    gain = F.struct((F.col("bad") - GOOD_WEIGHT * F.col("good")).alias("gain"), "least")
    best = sure.groupBy("stratum", "rule").agg(F.max(gain)["least"].alias("least"))
    return best.groupBy("stratum").pivot("rule", list(rules)).agg(F.first("least"))


def judge(features: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that carry the counts.

    ``cutoffs`` has one row per language, so a stored copy is small enough for
    Spark to broadcast by its measured size.
    """
    rules = _rules()
    own = cutoffs.select(F.col("stratum").alias("__stratum"), *[F.col(k).alias(f"__{k}") for k in rules])
    rejected = reduce(lambda a, b: a | b,
                      [F.coalesce(_level(v) >= F.col(f"__{k}"), F.lit(False)) for k, v in rules.items()])
    return (features.join(own, F.coalesce(F.col("lang"), F.lit("")) == F.col("__stratum"), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop(*own.columns))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    counted = with_features(documents(spark, tables_dir).select("doc_id", "lang", "text"))
    features = stored(counted.select("doc_id", "lang", *FEATURES), "quality_features")
    cutoffs = stored(calibrate(features, read_table(spark, tables_dir, "labels")), "quality_cutoffs")
    return judge(features, cutoffs).select("doc_id", *FEATURES[:5], "base_failed", "kept", "n_lines")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows of ``docs`` that pass, with cutoffs learnt on these documents."""
    counted = with_features(docs.select("doc_id", "lang", "text")).select("doc_id", "lang", *FEATURES)
    cutoffs = stored(calibrate(counted, read_table(spark, tables_dir, "labels")), "quality_cutoffs")
    own = docs.select(F.struct(*docs.columns).alias("__row"), "lang", "text")
    return judge(with_features(own), cutoffs).where("kept").select("__row.*")
