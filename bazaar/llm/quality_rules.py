"""Reject documents whose text statistics are outliers for their language and source.

Fixed limits on length and repetition come first.  The other documents are judged by a
vector of transformed statistics: mean word length, symbols, capitals and exclamation
marks, and repeated words.  For each language and source, the mean and covariance of the
vectors are estimated from the most concentrated half of its documents (the minimum
covariance determinant, reached by repeated concentration), so that junk doesn't move
them unless it is the larger part.  A document is rejected if its Mahalanobis distance from them is too large.

Everything is a Spark SQL expression or aggregate.  Statistics are whole thousandths, so
that their sums are exact and don't depend on how rows are dealt out.

A null text has no words and fails the fixed limits.  A null language or source forms a
group of its own.  Where fewer than ``MIN_GROUP`` documents of a language and source pass
the fixed limits, the estimates are those of the whole language, and of all documents where
the language is as small.  Repeated rows are judged alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.columns import if_small, let, stored, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents that a group's own estimates need.
MIN_GROUP = 30
#: Share of a group's documents that its estimates rest on.
CORE_SHARE = 0.5
CONCENTRATION_STEPS = 3
#: Standard deviations, in thousandths, that every statistic is granted at least.
LEAST_SPREAD = (60, 120, 120, 120)
#: Largest squared distance that is kept: the 0.999999 quantile of four normal statistics.
MAX_DISTANCE = 33.4
#: Median squared distance of four normal statistics.
MEDIAN_DISTANCE = 3.357

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VECTOR = ("x0", "x1", "x2", "x3")
#: Name of the group of all documents.
ALL = "all"


def _repeated_words(found: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""
    hashes = F.transform(F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))), lambda w, i: F.struct(F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)).alias("h"), i.alias("i")))
    same = lambda s, x, i: F.coalesce(x["h"] == F.get(s, i)["h"], F.lit(False))
    again = lambda s: F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1))
    covered = lambda r: F.size(F.array_distinct(F.flatten(F.transform(r, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))
    return let(F.array_sort(hashes), lambda s: covered(again(s)))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with its counts and its vector of statistics in thousandths."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    only = lambda kept: F.length(F.regexp_replace(value, f"[^{kept}]+", "")).cast("long")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    of_words = let(words(value), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), _repeated_words(w).cast("long").alias("n_repeat_words")))
    counted = docs.select(
        *(c for c in docs.columns if c not in (text, *BASE, *VECTOR)),
        of_words.alias("_w"),
        only("#*$%&|<>").alias("n_symbols"),
        only("A-Z!").alias("_loud"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    per_word = lambda n: F.sqrt(F.col(n) / F.greatest(F.col("_w.n_words"), F.lit(1)))
    vector = (F.log(F.greatest(F.col("_w.word_chars") / F.greatest(F.col("_w.n_words"), F.lit(1)), F.lit(0.5))), per_word("n_symbols"), per_word("_loud"), per_word("_w.n_repeat_words"))
    kept = [c for c in counted.columns if c not in ("_w", "_loud", "n_symbols", "n_dup_lines")]
    counts = ["_w.n_words", "_w.word_chars", "n_symbols", "n_dup_lines", "_w.n_repeat_words"]
    return counted.select(*kept, *counts, *(F.round(v * 1000).cast("long").alias(n) for v, n in zip(vector, VECTOR)))


def base_failed() -> Column:
    """Too few words, or too many in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _distance(estimate: str = "e") -> Column:
    """Squared Mahalanobis distance, by forward substitution with the covariance's Cholesky factor."""
    size, solved = len(VECTOR), []
    for i in range(size):
        rest = F.col(VECTOR[i]) - F.col(f"{estimate}.m{i}")
        for j in range(i):
            rest = rest - F.col(f"{estimate}.l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"{estimate}.l{i}{i}"))
    return reduce(lambda a, b: a + b, (s * s for s in solved))


def _estimates(rows: DataFrame) -> DataFrame:
    """Per group: mean, and Cholesky factor of the covariance with the least spread added."""
    sums = [F.sum(v).alias(f"s{i}") for i, v in enumerate(VECTOR)]
    products = [F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])).alias(f"p{i}{j}") for i in range(4) for j in range(i + 1)]
    found = rows.groupBy("_group").agg(F.count("*").alias("n"), *sums, *products)
    found = found.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in range(4)})
    for i in range(4):
        for j in range(i + 1):
            rest = F.col(f"p{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}") + (LEAST_SPREAD[i] ** 2 if i == j else 0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            found = found.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1.0))) if i == j else rest / F.col(f"l{j}{j}"))
    factor = [F.col(f"l{i}{j}") for i in range(4) for j in range(i + 1)]
    return found.select("_group", F.struct(*(F.col(f"m{i}") for i in range(4)), *factor).alias("e"))


def _bin(distance: Column) -> Column:
    """The distance on a scale of a few thousand steps, whose quantiles merge exactly."""
    return F.round(100 * F.log1p(distance)).cast("long")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Per group of ``rows`` its estimates ``e`` and the ``scale`` of its distances.

    What is known of a group is sent to its rows, not the rows to it, so that a group with
    a large share of all documents stays spread over all tasks.
    """
    middle = rows.groupBy("_group").agg(*(F.percentile(v, F.lit(0.5)).alias(f"c{i}") for i, v in enumerate(VECTOR)))
    centred = rows.join(if_small(stored(middle, "medians")), "_group")
    apart = reduce(lambda a, b: a + b, (((F.col(v) - F.col(f"c{i}")) / LEAST_SPREAD[i]) ** 2 for i, v in enumerate(VECTOR)))
    near = centred.withColumn("_d", _bin(apart))
    for _ in range(CONCENTRATION_STEPS + 1):
        limits = near.groupBy("_group").agg(F.percentile("_d", F.lit(CORE_SHARE)).alias("_limit"))
        core = near.join(if_small(stored(limits, "limits")), "_group").where("_d <= _limit")
        estimates = stored(_estimates(core), "estimates")
        near = rows.join(if_small(estimates), "_group").withColumn("_d", _bin(_distance()))
    scales = near.groupBy("_group").agg((F.expm1(F.percentile("_d", F.lit(0.5)) / 100) / MEDIAN_DISTANCE).alias("scale"))
    return stored(estimates.join(scales, "_group").select("_group", "e", F.greatest("scale", F.lit(1.0)).alias("scale")), "estimates")


def _judged_by(rows: DataFrame) -> DataFrame:
    """Per language and source, the group ``_by`` whose estimates it gets: itself, its language, or all."""
    passing = F.sum(F.when(F.col("base_failed"), 0).otherwise(1))
    sources = stored(rows.groupBy("_lang", "_source").agg(passing.alias("n")), "group-sizes")
    languages = stored(sources.groupBy("_lang").agg(F.sum("n").alias("n_lang")), "language-sizes")
    by = F.when(F.col("n") >= MIN_GROUP, F.col("_source")).when(F.col("n_lang") >= MIN_GROUP, F.col("_lang")).otherwise(ALL)
    return stored(sources.join(if_small(languages), "_lang").select("_source", by.alias("_by")), "judged-by")


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` without the text, with counts, ``base_failed``, ``distance`` and ``kept``."""
    # a name starts with its length, so that no two groups of any level share one
    named = lambda c: F.coalesce(F.concat(F.length(F.col(c).cast("string")), F.lit("="), F.col(c).cast("string")), F.lit("null"))
    grouped = docs.withColumns({"_lang": named(lang), "_source": F.concat(named(lang), F.lit("\n"), named(source))})
    rows = stored(text_statistics(grouped, text).withColumn("base_failed", base_failed()), "statistics")
    judged_by = _judged_by(rows)
    members = rows.where("NOT base_failed").select(F.explode(F.array("_source", "_lang", F.lit(ALL))).alias("_group"), *VECTOR)
    used = stored(judged_by.select(F.col("_by").alias("_group")).distinct(), "judging-groups")
    estimates = robust_estimates(stored(members.join(if_small(used), "_group", "left_semi"), "vectors"))
    estimates = stored(judged_by.join(if_small(estimates), F.col("_by") == F.col("_group")).select("_source", "e", "scale"), "group-estimates")
    judged = rows.join(if_small(estimates), "_source", "left").withColumn("distance", _distance() / F.col("scale"))
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))
    return judged.drop("_lang", "_source", "e", "scale", *VECTOR)
