"""From raw documents to training sequences: five stages, each over all that the one before kept.

Every stage takes (spark, docs, folder) and returns a DataFrame that is written
and read again before the next.  All but the last return the columns of docs.

The first stage drops null and empty texts with everything else of fewer than
20 words.  A document whose lines all repeat earlier ones is left empty, and of
the empty ones the next stage keeps one.  Repeated rows stay repeated up to the
last stage.  A null language or source is one like any other, and without any
good document the result is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import lines, packing, personal_data, quality_rules, simhash
from quarry.llm.queries import tokenizer_file
from quarry.llm.shared import materialize
from quarry.sources.tables import read_table


def recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers among their language and source."""
    return quality_rules.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents; of lines that are equal or nearly so, only the first is left."""
    return recounted(lines.drop_repeated_lines(docs))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, words=3, max_distance=3)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return recounted(personal_data.redact(docs, personal_data.fit(docs)))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of up to 2048 token ids, and the documents in each."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=2048)
    return packing.sequences(packing.best_fit(pieces, capacity=2048))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
