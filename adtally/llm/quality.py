"""Quality rules: plain limits first, then robust outliers among documents of a kind.

For every language and source, the minimum covariance determinant estimates where the statistics of
ordinary documents lie and how they vary together, from the three quarters that lie closest. Documents
far from there, by Mahalanobis distance, are rejected. Everything is a column expression or an
aggregation, so no text and no group is ever held by one task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.common import BLANKS, WORD, n_words, staged, table

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Transformed statistics and the least standard deviation that each is taken to have.
FEATURES = {"word_length": 0.05, "symbols": 0.25, "dup_lines": 0.25, "repeats": 0.05}
# Words of ordinary text that each document is taken to have besides its own, so that short ones vary less.
PRIOR_WORDS = 100
# Smaller groups are judged with the other small ones of their language, or of all.
LEAST_DOCUMENTS = 100
CORE_SHARE = 0.75
STEPS = 3
# Median of chi-squared with four degrees of freedom, and the squared distance beyond which documents go.
CHI2_MEDIAN = 3.357
CUTOFF = 60.0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur at least twice."""
    def covered(windows: Column) -> Column:
        # Equal windows are neighbours in sorted order.
        again = F.filter(windows, lambda w, i: F.coalesce(w["h"] == F.get(windows, i - 1)["h"], F.lit(False))
                         | F.coalesce(w["h"] == F.get(windows, i + 1)["h"], F.lit(False)))
        places = F.sort_array(F.transform(again, lambda w: w["i"]))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(_let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_let(
            F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered))))


def text_statistics(text: Column) -> list[Column]:
    """``STATISTICS`` of a text; a null text has none of anything."""
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    values = [
        n_words(text),
        zero(F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))),
        zero(F.regexp_count(text, F.lit(r"[#*$%&|<>]"))),
        zero(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))),
        zero(_let(F.array_remove(F.split(text, BLANKS), ""), _repeated_words)),
    ]
    return [v.alias(name) for v, name in zip(values, STATISTICS)]


def _grouped(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kind``: language and source, or what small groups are pooled into."""
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("-"))
    for level in (F.concat_ws("\x01", name("lang"), name("source")), name("lang")):
        docs = docs.withColumn("_level", level if "kind" not in docs.columns else F.coalesce("kind", level))
        large = staged(docs.where("not base_failed").groupBy("_level").count()
                       .where(F.col("count") >= LEAST_DOCUMENTS).select(F.col("_level").alias("_kind")), "kinds")
        docs = docs.join(large, F.col("_level") == F.col("_kind"), "left")
        docs = docs.withColumn("kind", F.col("_kind")).drop("_level", "_kind")
    return docs.withColumn("kind", F.coalesce("kind", F.lit("all")))


def _estimates(docs: DataFrame) -> DataFrame:
    """Per kind, centre and covariance of the features as ``kind``, ``m_i``, ``d_i`` and ``l_i_j``.

    The covariance is kept as its factors L D L', from which distances follow by substitution.
    """
    names = list(FEATURES)
    moments = [F.avg(a).alias(f"m_{i}") for i, a in enumerate(names)]
    moments += [F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[:i + 1])]
    est = docs.groupBy("kind").agg(*moments)
    for i, least in enumerate(FEATURES.values()):
        for j in range(i):
            taken = [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") * F.col(f"d_{k}") for k in range(j)]
            est = est.withColumn(f"l_{i}_{j}", reduce(lambda a, b: a - b, taken, F.col(f"c_{i}_{j}")) / F.col(f"d_{j}"))
        taken = [F.col(f"l_{i}_{k}") * F.col(f"l_{i}_{k}") * F.col(f"d_{k}") for k in range(i)]
        est = est.withColumn(f"d_{i}", reduce(lambda a, b: a - b, taken, F.col(f"c_{i}_{i}") + least**2))
    return staged(est.drop(*[c for c in est.columns if c.startswith("c_")]), "estimates")


def _with_distance(docs: DataFrame, estimates: DataFrame) -> DataFrame:
    """``docs`` with ``distance``, the squared Mahalanobis distance from its kind's centre."""
    joined = docs.join(estimates, "kind", "left")
    rests: list[Column] = []
    for i, name in enumerate(FEATURES):
        known = [F.col(f"l_{i}_{j}") * rests[j] for j in range(i)]
        rests.append(reduce(lambda a, b: a - b, known, F.col(name) - F.col(f"m_{i}")))
    distance = reduce(lambda a, b: a + b, [r * r / F.col(f"d_{i}") for i, r in enumerate(rests)])
    return joined.select(*docs.columns, distance.alias("distance"))


def _closest(docs: DataFrame) -> DataFrame:
    """The share ``CORE_SHARE`` of each kind with the smallest distances."""
    limits = staged(docs.groupBy("kind").agg(F.percentile_approx("distance", CORE_SHARE).alias("_limit")), "limits")
    return docs.join(limits, "kind").where(F.col("distance") <= F.col("_limit")).drop("_limit")


def judge_quality(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``): statistics and verdict.

    Returns ``doc_id``, ``STATISTICS``, ``base_failed`` (fewer than 50 words, or more than half of them in
    repeated three-word windows) and ``kept``. A null or empty text fails. Null languages and sources are
    groups like any other. Documents of languages and sources with fewer than ``LEAST_DOCUMENTS`` are compared with
    all documents. When there are fewer than that in all, only the limits count.
    """
    told = staged(docs.select("doc_id", "lang", "source", *text_statistics(F.col("text")))
                  .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))),
                  "statistics")
    words = F.col("n_words") + PRIOR_WORDS
    typical = told.where("not base_failed").agg(F.sum("word_chars") / F.sum("n_words")).first()[0] or 5.0
    rate = lambda c: F.log1p(100 * F.col(c) / words)
    vectors = _grouped(told).select(
        "*", F.log((F.col("word_chars") + PRIOR_WORDS * typical) / words).alias("word_length"),
        rate("n_symbols").alias("symbols"), rate("n_dup_lines").alias("dup_lines"),
        (F.col("n_repeat_words") / words).alias("repeats"))
    vectors = staged(vectors, "vectors")
    passed = vectors.where("not base_failed")
    if not passed.where("kind = 'all'").isEmpty():
        passed = passed.where("kind != 'all'").unionByName(passed.withColumn("kind", F.lit("all")))
    # The first core lies around the medians, each statistic by its own spread.
    medians = staged(passed.groupBy("kind").agg(*[F.percentile_approx(n, 0.5).alias(f"_{n}") for n in FEATURES]), "medians")
    spread = reduce(lambda a, b: a + b, [F.pow((F.col(n) - F.col(f"_{n}")) / s, 2) for n, s in FEATURES.items()])
    core = _closest(passed.join(medians, "kind").select(*passed.columns, spread.alias("distance")))
    for _ in range(STEPS):
        estimates = _estimates(core)
        core = _closest(_with_distance(passed, estimates))
    estimates = _estimates(core)
    measured = _with_distance(vectors, estimates)
    # The core varies less than all ordinary documents; their median distance tells by how much.
    scale = staged(_with_distance(passed, estimates).groupBy("kind").agg(
        F.greatest(F.percentile_approx("distance", 0.5) / CHI2_MEDIAN, F.lit(1.0)).alias("_scale"),
        F.count("*").alias("_n")), "scales")
    far = F.coalesce((F.col("_n") >= LEAST_DOCUMENTS) & (F.col("distance") > cutoff * F.col("_scale")), F.lit(False))
    return measured.join(scale, "kind", "left").select(
        "doc_id", *STATISTICS, "base_failed", (~F.col("base_failed") & ~far).alias("kept"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every stored document."""
    return judge_quality(table(spark, root, "documents"))
