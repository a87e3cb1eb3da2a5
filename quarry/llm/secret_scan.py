"""Find credentials in texts and tell them from look-alikes with a random forest.

A finding is a long word of key-like characters.  The forest sees its length,
how often it changes between letters and digits, how much of it a dictionary of
the corpus's own common words covers, where the text comes from and which words
stand around it.  It is trained on labelled findings.  Where nobody has
labelled any, ``settled_labels`` takes those that their form alone decides.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import weighted_sample
from quarry.llm.statistics import let, words_of

LEAST_LENGTH = 16
DICTIONARY_WORDS = 500
MOST_LABELS = 20_000
KEY_CHARACTERS = "A-Za-z0-9+/_-"
FEATURES = ("size", "changes", "digits", "capitals", "variety", "dictionary", "named", "test_path")

# Words that credentials are assigned to or announced by.
NAMES = "(?i)pass(?:word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|auth|credential|bearer"
# Places where keys are made up.
TEST_PATHS = "(?i)test|example|sample|mock|fixture|dummy"
# Published forms of AWS, GitHub, Slack, Google and Stripe keys.
KEY_FORMS = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{20,}|AIza[0-9A-Za-z_-]{35}|[sr]k_live_[0-9A-Za-z]{24,})$"


def findings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``doc_id, word_no, value, before, path`` for every key-like run in a word, words counted from 0.

    ``value`` is a run of at least 16 letters, digits and ``+/_-``; a word may
    hold several.  ``before`` is what stands in front of it: the two words
    before, and its own word from the last run on.  That run is part of it only
    as the name that the value is assigned to.  Null and empty texts have none.
    """
    run = f"[{KEY_CHARACTERS}]{{{LEAST_LENGTH},}}+"
    # Each match starts where the last one ended, so a long rest without a run is read once.
    each = F.lit(f"(?s)\\G(.*?)({run}={{0,2}}(?![{KEY_CHARACTERS}]))")

    def look(words: Column) -> Column:
        near = lambda i, back: F.when(i >= back, F.get(words, F.greatest(i - back, F.lit(0)))).otherwise("")
        found = lambda w, i: F.when(
            (F.length(w) >= LEAST_LENGTH) & w.rlike(run),
            F.struct(i.alias("word_no"), w.alias("word"), F.concat_ws(" ", near(i, 2), near(i, 1)).alias("before")),
        )
        return F.array_compact(F.transform(words, found))

    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(path).cast("string").alias("path"),
        F.inline(let(words_of(F.coalesce(F.col(text).cast("string"), F.lit(""))), look)),
    )
    rows = rows.withColumns({"gaps": F.regexp_extract_all("word", each, F.lit(1)), "values": F.regexp_extract_all("word", each, F.lit(2))})

    def own(value: Column, i: Column) -> Column:
        gap = F.get("gaps", i)
        name = F.when((i > 0) & gap.rlike("^[\"']*[=:]*[\"']*$"), F.get("values", F.greatest(i - 1, F.lit(0)))).otherwise("")
        return F.struct(value.alias("value"), F.concat_ws(" ", "before", F.concat(name, gap)).alias("before"))

    return rows.select("doc_id", "word_no", "path", F.inline(F.transform("values", own))).select("doc_id", "word_no", "value", "before", "path")


def dictionary(docs: DataFrame, text: str = "text", most: int = DICTIONARY_WORDS) -> list[str]:
    """The words of three letters or more that stand in the most texts."""
    words = F.array_distinct(words_of(F.lower(F.col(text).cast("string"))))
    counted = docs.select(F.explode(words).alias("word")).where(F.col("word").rlike(r"^\p{L}{3,}$")).groupBy("word").count()
    return [r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(most).collect()]


def describe(found: DataFrame, words: list[str]) -> DataFrame:
    """Add the forest's features to findings; shares are of the value's length."""
    letters = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    known = "|".join(re.escape(w) for w in sorted(words, key=lambda w: (-len(w), w))) or "(?!)"
    share = lambda rest: F.length(rest) / F.length("value")
    return found.withColumns({
        "size": F.length("value").cast("double"),
        "changes": share(letters),
        "digits": share(F.regexp_replace("value", "[^0-9]", "")),
        "capitals": share(F.regexp_replace("value", "[^A-Z]", "")),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / F.length("value"),
        "dictionary": 1 - share(F.regexp_replace(F.lower("value"), known, "")),
        "named": F.col("before").rlike(NAMES).cast("double"),
        "test_path": F.coalesce(F.col("path").rlike(TEST_PATHS), F.lit(False)).cast("double"),
    })


def settled_labels(found: DataFrame) -> DataFrame:
    """Add ``label``: 1 for published key forms and for mixed letters and digits
    assigned to a credential's name, 0 for words and plain numbers, null otherwise."""
    assigned = F.col("before").rlike(f"(?:{NAMES})\\S*\\s*[=:]\\s*[\"']?$") & F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    plain = F.col("value").rlike("^(?:[A-Za-z]?[a-z_/-]+|[A-Z_/-]+|[0-9_/-]+)=*$")
    return found.withColumn("label", F.when(F.col("value").rlike(KEY_FORMS) | assigned, 1).when(plain, 0))


def judge(found: DataFrame, labelled: DataFrame, most: int = MOST_LABELS) -> DataFrame:
    """Add ``probability`` of being a real credential to described findings.

    ``labelled`` has the same features and a ``label`` of 0 or 1; at most
    ``most`` different ones are used, weighted by how often they occur.  With labels of one kind
    only that label is the answer for all, without any it is one half.
    """
    used = labelled.where(F.col("label").isin(0, 1)).select(*FEATURES, F.col("label").cast("double").alias("label"))
    used = weighted_sample(used, most, "_weight")
    kinds = [r["label"] for r in used.select("label").distinct().collect()]
    if len(kinds) < 2:
        return found.withColumn("probability", F.lit(kinds[0] if kinds else 0.5))
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", weightCol="_weight", probabilityCol="_chance", rawPredictionCol="_raw", predictionCol="_kind", numTrees=40, maxDepth=6, seed=11)
    # A copy leaves out the training summary, which holds the session and cannot be sent to tasks once that observes a query.
    rated = forest.fit(gather.transform(used)).copy().transform(gather.transform(found))
    return rated.withColumn("probability", vector_to_array("_chance")[1]).drop("_features", "_chance", "_raw", "_kind")
