"""Document fingerprints whose agreement measures how alike two bags of words are.

A text is a bag of terms weighted by how often they occur: words, and single
characters of scripts written without spaces.  Consistent weighted sampling
draws from it by hashed random numbers that depend on the term and the sample's
number only: ``r`` and ``c`` are gamma distributed with shape 2, ``b`` uniform, and

    t = floor(ln(weight) / r + b),    a = c * exp(-r * (t - b + 1)).

The term with the smallest ``a`` is the sample.  Two texts draw the same one with
a probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger.  ``a`` depends on nothing but the term
and ``t``, so the smallest value itself stands for the sample.

Everything runs inside the JVM, and a text travels as a row of numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import SPACE

SAMPLES = 64
# Scripts without spaces between words.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
TERMS = f"[{_UNSPACED}]|[^{SPACE}{_UNSPACED}]++"
_LEVELS = 1 << 21


def weighted_terms(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: an array of ``term`` hashes and their ``weight``, the number of occurrences."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(TERMS), F.lit(0))
    starts = F.transform("_terms", lambda h, i: F.when((i == 0) | (h != F.get("_terms", F.greatest(i - 1, F.lit(0)))), i))
    run = lambda p, k: F.struct(F.get("_terms", p).alias("term"), (F.coalesce(F.get("_starts", k + 1), F.size("_terms")) - p).alias("weight"))
    return (
        df.withColumn("_terms", F.sort_array(F.transform(words, lambda w: F.xxhash64(w))))
        .withColumn("_starts", F.array_compact(starts))
        .withColumn(name, F.transform("_starts", run))
        .drop("_terms", "_starts")
    )


def _uniform(bits: Column, place: int) -> Column:
    """A number between 0 and 1 from 21 of a hash's bits."""
    return (F.shiftrightunsigned(bits, 21 * place).bitwiseAND(F.lit(_LEVELS - 1)) + F.lit(0.5)) / F.lit(float(_LEVELS))


def _draw(term: Column, log_weight: Column, sample: int) -> Column:
    """The value ``a`` of a weighted term in one sample.

    With ``r = -ln(u * v)`` and ``b = ln(v) / ln(u * v)``, which are independent,
    ``exp(-r * (t - b + 1))`` is ``u * (u * v) ** t``, and ``t`` is 0 for weight 1.
    """
    one, two = F.xxhash64(term, F.lit(2 * sample)), F.xxhash64(term, F.lit(2 * sample + 1))
    u, v = _uniform(one, 0), _uniform(one, 1)
    c = -F.ln(_uniform(two, 0) * _uniform(two, 1))
    t = F.floor((log_weight - F.ln(v)) / -F.ln(u * v))
    return c * u * F.when(log_weight == 0, F.lit(1.0)).otherwise(F.pow(u * v, t))


def fingerprints(docs: DataFrame, keys: Sequence[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``fingerprint`` of every row: one whole number for each sample.

    Equal texts have equal fingerprints, letter case aside.  Null, empty and
    blank texts share one of their own.  Rows must be told apart by ``keys`` as
    long as their texts differ; null keys are keys like any other.  Repeated
    rows come back as often as they were.  A text of any length is drawn from
    term by term; its terms are combined before anything is shuffled.
    """
    terms = weighted_terms(docs.select(*keys, text), text, "_bag").select(*keys, F.posexplode_outer("_bag").alias("_place", "_term"))
    terms = terms.select(*keys, F.coalesce("_place", F.lit(0)).alias("_place"), F.col("_term.term").alias("_hash"), F.ln("_term.weight").alias("_log"))
    # Single precision keeps what is shuffled small and still tells values apart.
    # A text without terms has one row with nulls, whose hashes would count as numbers.
    draws = [F.min(F.when(F.col("_log").isNotNull(), _draw(F.col("_hash"), F.col("_log"), i)).cast("float")).alias(f"_{i}") for i in range(samples)]
    drawn = terms.groupBy(*keys).agg(F.count_if(F.col("_place") == 0).alias("_rows"), *draws)
    codes = F.array(*[F.xxhash64(F.coalesce(f"_{i}", F.lit(0.0).cast("float"))).bitwiseAND(F.lit(0x7FFF)).cast("smallint") for i in range(samples)])
    return drawn.select(*keys, codes.alias("fingerprint"), F.explode(F.sequence(F.lit(1), "_rows")).alias("_copy")).drop("_copy")


def likeness(a: str, b: str) -> Column:
    """Share of samples on which two fingerprints agree: an estimate of generalised Jaccard similarity."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal)
    return F.size(same) / F.size(a)


def printed(fingerprint: str) -> Column:
    """A fingerprint as text, four hexadecimal digits for each sample."""
    return F.array_join(F.transform(fingerprint, lambda code: F.lower(F.lpad(F.hex(code), 4, "0"))), "")
