"""Quality rules for documents: fixed limits, then robust outliers per language and source.

Each document's statistics are transformed into a short vector.  For every
language and source the centre and scatter of these vectors are estimated by
minimum covariance determinant: concentration steps keep the three quarters of
the documents that lie closest and estimate again from them alone, so junk does
not shape the idea of normal.  The estimate of a small group is drawn towards
that of its language, the more the fewer documents it has.  Documents whose Mahalanobis distance from their
group's centre is beyond a cutoff are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shared import materialize
from quarry.llm.statistics import text_statistics

# Each statistic and a deviation too small to matter.  Most texts have no symbols
# or repeats at all; without a least value the first one would be infinitely far
# off.  Where documents differ more, half their spread is the least instead.
VECTOR = {
    "word_length": (lambda: F.log(F.col("word_chars") / F.greatest("n_words", F.lit(1)) + 0.1), 0.12),
    "symbols": (lambda: F.log1p(20 * F.col("n_symbols") / F.greatest("n_words", F.lit(1))), 0.1),
    "repeated_lines": (lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.08),
    "repeated_words": (lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)), 0.05),
    "echoed_words": (lambda: F.col("n_echo_words") / F.greatest("n_words", F.lit(1)), 0.05),
}
CORE = 0.75
# Chi-square with five degrees of freedom: what the scatter of the closest
# three quarters has to be multiplied by to estimate that of all.
CONSISTENCY = 1.41
# Squared distance; a normal document is further out once in 10,000 cases or so.
CUTOFF = 25.0
STEPS = 3
# How many documents the language's estimate counts as in that of a group.
LANGUAGE_WEIGHT = 20


def failed_limits() -> Column:
    """Fewer than 20 words, or over 30 percent of them in repeated runs of eight."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance by forward substitution with each group's Cholesky factor."""
    names = list(VECTOR)
    found = rows.join(groups, "_group", "left")
    for i, a in enumerate(names):
        rest = reduce(lambda left, j: left - F.col(f"_l{i}{j}") * F.col(f"_z{j}"), range(i), F.col(a) - F.col(f"_m{i}"))
        found = found.withColumn(f"_z{i}", rest / F.col(f"_l{i}{i}"))
    total = reduce(lambda x, y: x + y, [F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(len(names))])
    return found.withColumn("_distance", total).select(*rows.columns, "_distance")


def _factor(groups: DataFrame) -> DataFrame:
    """Cholesky factor ``_lij`` of each group's covariance ``_cij``, its diagonal kept above the least deviations."""
    for i in range(len(VECTOR)):
        for j in range(i + 1):
            rest = reduce(lambda left, k: left - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}"), range(j), F.col(f"_c{i}{j}"))
            groups = groups.withColumn(f"_l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"_l{j}{j}"))
    keep = [f"_m{i}" for i in range(len(VECTOR))] + [f"_l{i}{j}" for i in range(len(VECTOR)) for j in range(i + 1)]
    return groups.select("_group", *keep)


def _least(normal: DataFrame) -> list[float]:
    """The least deviation of each statistic: half the spread of normal documents within their languages."""
    spread = normal.groupBy("_lang").agg(F.count("*").alias("n"), *[F.var_pop(a).alias(a) for a in VECTOR])
    found = spread.agg(*[F.sqrt(F.sum(F.col(a) * F.col("n")) / F.sum("n")).alias(a) for a in VECTOR]).first()
    return [max(least, (found[a] or 0.0) / 2) for a, (_, least) in VECTOR.items()]


def _shrunk(groups: DataFrame, least: list[float]) -> DataFrame:
    """Factors of the groups' means and covariances, each averaged with those of the group's language."""
    cells = [f"_m{i}" for i in range(len(VECTOR))] + [f"_c{i}{j}" for i in range(len(VECTOR)) for j in range(i + 1)]
    # A window, not a join of the groups with themselves: that would plan all steps behind them twice.
    whole = F.max(F.when(F.col("_group") == F.col("_lang"), F.struct(*cells))).over(Window.partitionBy("_lang"))
    own = F.col("_n") / (F.col("_n") + LANGUAGE_WEIGHT)
    mixed = {c: own * F.col(c) + (1 - own) * F.col(f"_whole.{c}") for c in cells}
    for i, value in enumerate(least):
        mixed[f"_c{i}{i}"] = mixed[f"_c{i}{i}"] + value**2
    return _factor(groups.withColumn("_whole", whole).withColumns(mixed))


def _estimate(core: DataFrame, least: list[float]) -> DataFrame:
    names = list(VECTOR)
    means = [F.avg(a).alias(f"_m{i}") for i, a in enumerate(names)]
    covariance = [(F.covar_pop(a, names[j]) * CONSISTENCY).alias(f"_c{i}{j}") for i, a in enumerate(names) for j in range(i + 1)]
    return _shrunk(core.groupBy("_group", "_lang").agg(F.count("*").alias("_n"), *means, *covariance), least)


def _start(rows: DataFrame, least: list[float]) -> DataFrame:
    """Medians, and half the middle spread as deviations."""
    middle = [F.percentile_approx(a, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"_q{i}") for i, a in enumerate(VECTOR)]
    found = rows.groupBy("_group", "_lang").agg(F.count("*").alias("_n"), *middle)
    columns = {f"_m{i}": F.col(f"_q{i}")[1] for i in range(len(VECTOR))}
    for i in range(len(VECTOR)):
        spread = F.pow((F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.35, 2)
        columns |= {f"_c{i}{j}": spread if i == j else F.lit(0.0) for j in range(i + 1)}
    return _shrunk(found.withColumns(columns), least)


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``doc_id``, the text statistics, ``base_failed``, ``distance`` (squared) and ``kept`` for every row.

    ``kept`` is false for documents that fail the fixed limits or lie beyond
    the cutoff.  Null and empty texts fail the limits.  Null languages and
    sources are groups of their own.  Only documents within the limits shape
    the estimates.  Other columns are ignored.
    """
    wanted = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"))
    keys = {"_lang": F.xxhash64(F.col("lang").isNull(), "lang"), "_group": F.xxhash64(F.col("lang").isNull(), "lang", F.col("source").isNull(), "source")}
    counted = text_statistics(wanted, "text").withColumns(keys).drop("text", "lang", "source")
    counted = materialize(counted, "quality-statistics").withColumn("base_failed", failed_limits())
    rows = counted.withColumns({a: value() for a, (value, _) in VECTOR.items()})

    normal = rows.where("NOT base_failed").select("_lang", "_group", *VECTOR)
    least = _least(normal)
    # Every document counts for its group and for its language.
    normal = normal.withColumn("_group", F.explode(F.array("_group", "_lang")))
    groups = materialize(_start(normal, least), "quality-groups")
    for _ in range(STEPS):
        away = _distance(normal, groups)
        edge = materialize(away.groupBy("_group").agg(F.percentile_approx("_distance", CORE, 1000).alias("_edge")), "quality-edges")
        groups = materialize(_estimate(away.join(edge, "_group").where("_distance <= _edge"), least), "quality-groups")
    judged = _distance(rows, groups)
    # A group without any normal document has no estimate; all its documents failed already.
    within = F.coalesce(F.col("_distance") <= CUTOFF, F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("_distance").alias("distance"), (~F.col("base_failed") & within).alias("kept"),
    )


def keep_good(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with all columns.  Rows with a null id cannot be told apart and stay."""
    rejected = judge(docs, doc_id, text, lang, source).where("NOT kept").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(rejected, doc_id, "left_anti")
