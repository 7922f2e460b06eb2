"""Quality rules: robust multivariate outliers among text statistics.

For each language and source a minimum-covariance-determinant estimate describes the bulk of
the documents: starting from medians and quartile ranges, the three quarters of the documents
nearest to the current centre give the next mean and covariance, which never raises the
determinant.  Documents at a large Mahalanobis distance from that bulk are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.llm.text import small, written

WORD = r"[^\x20\x09-\x0D]"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STEPS = 3
BULK = 0.75
CONSISTENCY = 1.49  # covariance of normal data over that of its nearest three quarters, in four dimensions
CUTOFF = 23.51      # exceeded by one in ten thousand rows of normal data in four dimensions

# Transformed statistics, with the square of the smallest change that a text of that size can show:
# one word, one symbol, one line, or three words that occur twice.  Its mean over the bulk is the
# least variance of a statistic, so that one which is constant in most documents doesn't reject
# such changes.  The last number limits the least deviation where texts are short.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", "1 / n_words", 0.12),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", "1 / word_chars", 0.10),
    "repeated_lines": ("asin(sqrt(n_dup_lines / n_lines))", "1 / n_lines", 0.15),
    "repeated_words": ("asin(sqrt(n_repeat_words / n_words))", "6 / n_words", 0.12),
}
SIZES = ["n_words", "word_chars", "n_lines"]
NAMES = list(FEATURES)
PAIRS = [(a, b) for i, a in enumerate(NAMES) for b in NAMES[:i + 1]]


def statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words)``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    counted = docs.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id", "lang", "source", F.filter(F.split("text", SPACES), lambda w: w != "").alias("words"), lines.alias("lines"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"))
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")))
    sorted_ = counted.select("*", F.sort_array(windows).alias("windows"))
    found_again = F.filter("windows", lambda x, k: (x["h"] == F.get("windows", k + 1)["h"]).eqNullSafe(True)
                           | (x["h"] == F.get("windows", k - 1)["h"]).eqNullSafe(True))
    starts = sorted_.select("*", F.sort_array(F.transform(found_again, lambda x: x["i"])).alias("starts"))
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return starts.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"))


def _join(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    right = small(estimates).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    return rows.join(right, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
                     "left").drop("_lang", "_source")


def _distance() -> Column:
    """Squared Mahalanobis distance from the columns ``m_*`` (mean) and ``l_*`` (Cholesky factor)."""
    solved: dict[str, Column] = {}
    for i, a in enumerate(NAMES):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in NAMES[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * solved[b]
        solved[a] = rest / F.col(f"l_{a}_{a}")
    return sum((z * z for z in solved.values()), F.lit(0.0))


def _least_variances() -> list[Column]:
    """Aggregates ``v_*`` over documents: the least variance of each statistic."""
    return [F.least(F.avg(F.expr(step)), F.lit(most ** 2)).alias(f"v_{a}") for a, (_, step, most) in FEATURES.items()]


def _factor(covariances: DataFrame) -> DataFrame:
    """Cholesky factor of each group's covariance (columns ``c_*``), with the least variances (``v_*``) added."""
    out = covariances
    for i, a in enumerate(NAMES):
        for j, b in enumerate(NAMES[:i + 1]):
            value = CONSISTENCY * F.coalesce(F.col(f"c_{a}_{b}"), F.lit(0.0))
            if i == j:
                value = value + F.col(f"v_{a}")
            for k in NAMES[:j]:
                value = value - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            out = out.withColumn(f"l_{a}_{b}", F.sqrt(value) if i == j else value / F.col(f"l_{b}_{b}"))
    return out.select("lang", "source", *[f"m_{a}" for a in NAMES], *[f"l_{a}_{b}" for a, b in PAIRS])


def bulk_estimates(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """Mean and Cholesky factor of the bulk of ``rows`` for each language and source, nulls included."""
    quartiles = rows.groupBy("lang", "source").agg(
        *[F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(a) for a in NAMES], *_least_variances())
    start = quartiles.select("lang", "source", *[f"v_{a}" for a in NAMES], *[F.col(a)[1].alias(f"m_{a}") for a in NAMES], *[
        (F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, 2) if a == b else F.lit(0.0)).alias(f"c_{a}_{b}") for a, b in PAIRS])
    estimates = written(_factor(start), "quality-start")
    for _ in range(steps):
        measured = _join(rows, estimates).select("lang", "source", *SIZES, *NAMES, _distance().alias("distance"))
        reach = written(measured.groupBy("lang", "source").agg(
            F.percentile_approx("distance", BULK, 1000).alias("reach")), "quality-reach")
        bulk = _join(measured, reach).where("distance <= reach")
        estimates = written(_factor(bulk.groupBy("lang", "source").agg(
            *_least_variances(), *[F.avg(a).alias(f"m_{a}") for a in NAMES],
            *[F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in PAIRS])), "quality-bulk")
    return estimates


def judge(docs: DataFrame, steps: int = STEPS) -> DataFrame:
    """Text statistics of every document with ``base_failed``, ``kept`` and the squared ``distance``.

    ``base_failed``: fewer than 50 words, or more than half of the words lie in three-word windows
    that the text repeats.  Such documents are never kept, take no part in the estimates and have
    no distance.  A null text has no words.  Null languages and sources are groups of their own;
    repeated rows count as often as they occur.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = written(statistics(docs).withColumn("base_failed", failed).withColumns(
        {a: F.when(~F.col("base_failed"), F.expr(x)) for a, (x, *_) in FEATURES.items()}), "quality-statistics")
    measured = _join(rows, bulk_estimates(rows.where("not base_failed"), steps))
    return measured.withColumn("distance", F.when(~F.col("base_failed"), _distance())).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= CUTOFF)).eqNullSafe(True).alias("kept"), "distance", "lang", "source")
