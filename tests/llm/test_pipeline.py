"""All stages of the corpus pipeline from end to end on made-up documents."""

import random

import pytest

import corpus_pipeline
from quarry.sources.tables import new_work_dir
from tests.llm.test_documents import prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run(spark, rows):
    folder = new_work_dir(spark, "pipeline-test")
    df = spark.createDataFrame([(i, t, lang, "site", len(t or "")) for i, t, lang in rows], SCHEMA)
    df.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_documents_become_sequences(spark):
    texts = [prose(i, 120) for i in range(60)]
    texts[7] += "\nwrite to someone@example.com for more"
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    # A copy, a repeated row, a null and an empty text, a missing language and a text of few words.
    rows += [(100, texts[3], "en"), (5, texts[5], "en"), (101, None, "en"), (102, "", None), (103, texts[8], None), (104, "too short", "en")]
    random.Random(1).shuffle(rows)
    found = run(spark, rows)
    packed = [i for r in found for i in r["doc_ids"]]
    assert set(range(60)) <= set(packed) and not {101, 102, 104} & set(packed)
    # The two copies lost their only line; one of them stands for all documents without text.
    assert len({100, 103} & set(packed)) == 1
    assert all(len(r["ids"]) <= 2048 for r in found)
    assert len(found) == -(-sum(len(r["ids"]) for r in found) // 2048)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_nothing_to_pack(spark, rows):
    assert run(spark, rows) == []
