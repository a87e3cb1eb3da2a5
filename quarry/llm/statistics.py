"""Statistics of whole texts, computed inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import SPACE

WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def _windows(words: Column) -> Column:
    """A hash of every run of eight words, built from word hashes by runs of two and four."""
    double = lambda step: lambda runs: F.transform(runs, lambda h, i: F.xxhash64(h, F.get(runs, i + step)))
    joined = words
    for step in (1, 2, 4):
        joined = let(joined, double(step))
    return F.slice(joined, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _covered(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(windows: Column) -> Column:
        same = lambda j, e: F.coalesce(F.get(windows, j)["h"] == e["h"], F.lit(False))
        twice = F.filter(windows, lambda e, j: same(j + 1, e) | ((j > 0) & same(F.greatest(j - 1, F.lit(0)), e)))
        return F.sort_array(F.transform(twice, lambda e: e["i"]))

    def width(starts: Column) -> Column:
        step = F.transform(starts, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - p, F.lit(WINDOW))))
        return F.aggregate(step, F.lit(0), lambda a, b: a + b)

    return let(let(ordered, repeated), width)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts (bigint) over each whole text; a null text counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_lines`` with a word and ``n_dup_lines`` equal to an
    earlier one; ``n_repeat_words``, words in windows of eight words that occur
    twice or more in the text; ``n_echo_words``, words equal to the one before.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    repeats = lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), _covered(found)).otherwise(0)
    echoes = lambda words: F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, F.greatest(i - 1, F.lit(0)))))
    counts = let(F.transform(words_of(whole), lambda w: F.xxhash64(w)), lambda words: F.struct(
        F.size(words).alias("n_words"), F.size(echoes(words)).alias("n_echo_words"), let(_windows(words), repeats).alias("n_repeat_words")))
    found = docs.withColumns({
        "_words": counts,
        "_lines": let(lines, lambda found: F.struct(F.size(found).alias("n"), F.size(F.array_distinct(found)).alias("different"))),
        "word_chars": F.length(F.regexp_replace(whole, f"[{SPACE}]+", "")).cast("bigint"),
        "n_symbols": F.length(F.regexp_replace(whole, "[^#*$%&|<>]+", "")).cast("bigint"),
    })
    return found.withColumns({
        "n_words": F.col("_words.n_words").cast("bigint"),
        "n_repeat_words": F.col("_words.n_repeat_words").cast("bigint"),
        "n_echo_words": F.col("_words.n_echo_words").cast("bigint"),
        "n_lines": F.col("_lines.n").cast("bigint"),
        "n_dup_lines": (F.col("_lines.n") - F.col("_lines.different")).cast("bigint"),
    }).drop("_words", "_lines")
