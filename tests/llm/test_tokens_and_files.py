"""Archives, packing, secrets, vectors and piece encoding on small made-up rows."""

import os
import random
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import archive, packing, pieces, secret_scan, vector_search
from quarry.llm.queries import tokenizer_file
from quarry.llm.shared import FREE_SHUFFLES, materialize, weighted_sample, with_scheme
from quarry.llm.tokens import WordEncoder


def test_pages_survive_the_archive(spark):
    html = ["<p>é</p>", "", None, "<p>é</p>", "x" * 50_000, "<p>é</p>"]
    urls = ["http://a.example.com/x y", None, "no url", "http://[bad", "https://www.a.example.com/x%20y", "http://b.example.com:8080/?q=1#top"]
    rows = [(i if i != 4 else None, u, h, "k") for i, (u, h) in enumerate(zip(urls, html))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, sha string")
    found = {r["page_id"]: r for r in archive.archive_pages(pages).captures(pages).collect()}
    assert len(found) == 6
    assert [found[i]["refers_to"] for i in (0, 1, 2, 3, None, 5)] == [5, 2, None, 5, None, None]
    assert found[5]["payload"].decode() == html[5] and found[0]["payload_bytes"] == len(html[0].encode())
    one = archive.archive_pages(pages).captures(pages.where("page_id = 5"))
    assert [r["page_id"] for r in one.collect()] == [5]
    assert archive.archive_pages(pages.limit(0)).captures(pages).count() == 0


def test_index_finds_keys_across_blocks_and_shards(spark):
    keys = [f"com,example,h{i % 7})/{i % 40}" for i in range(400)] + ["com,example,hot)/"] * 300
    places = spark.createDataFrame([(k, i, "p", i, 1) for i, k in enumerate(keys)], archive.PLACE).repartition(5)
    root = f"{spark.conf.get('spark.checkpoint.dir')}/index-{random.getrandbits(60)}"
    index = archive.build_index(places, root, block_lines=7)
    asked = spark.createDataFrame([(k,) for k in ["com,example,hot)/", keys[3], "com,none)/"]], "url_key string")
    want = sorted(i for i, k in enumerate(keys) if k in (keys[3], "com,example,hot)/"))
    assert sorted(r["page_id"] for r in index.places(asked).collect()) == want


def plain_best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(rooms) if r >= n]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(4))
def test_packing_equals_best_fit_decreasing(spark, seed):
    rng = random.Random(seed)
    lengths = [rng.choice([rng.randint(1, 40), rng.randint(1, 9), 7]) for _ in range(500)]
    rows = spark.createDataFrame([(n, "x") for n in [*lengths, None, 0, 41]], "length int, offset string").repartition(3)
    placed = packing.best_fit(rows, capacity=40).collect()
    assert sum(r["sequence_id"] is None for r in placed) == 3
    taken = {}
    for r in placed:
        if r["sequence_id"] is not None:
            taken.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in taken.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
    assert sorted(40 - sum(n for _, n in p) for p in taken.values()) == plain_best_fit(lengths, 40)


def test_pieces_hold_the_tokenizers_ids(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    encoder, rng = WordEncoder(path, remember=50), random.Random(6)
    for _ in range(5000):
        # Random white space and marks, made up to reach the split pattern's corners.
        text = "".join(rng.choices([" ", " ", "\n", "\t", "a", "b", "é", "1", "!", "'s", "　", "日", "<|endoftext|>"], k=rng.randrange(12)))
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    docs = spark.createDataFrame([(1, "word " * 70), (2, None), (3, "")], "doc_id int, text string")
    placed = packing.best_fit(packing.token_pieces(docs, path, capacity=32), capacity=32)
    parts = {(r["doc_id"], r["piece"]): r for r in placed.collect()}
    whole = [i for p in range(3) for i in parts[1, p]["ids"]]
    assert whole == [*plain.encode("word " * 70, add_special_tokens=False).ids, 0] and parts[2, 0]["ids"] == parts[3, 0]["ids"] == [0]
    assert sum(len(r["ids"]) for r in packing.sequences(placed).collect()) == len(whole) + 2


def test_secrets(spark):
    # The scan must also run in a session that has observed a query.
    spark.range(1).observe(Observation(), F.count("*").alias("n")).collect()
    rng = random.Random(8)
    # Invented keys in published forms, beside long words and numbers that are none.
    key = lambda: "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
    texts = [f"use {key()} now" for _ in range(30)] + ["an uncharacteristically long word"] * 30 + [None, "", "call 12345678901234567890"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, source string")
    found = secret_scan.describe(secret_scan.findings(docs), secret_scan.dictionary(docs))
    rated = {r["doc_id"]: r["probability"] for r in secret_scan.judge(found, secret_scan.settled_labels(found).where("doc_id % 2 = 0")).collect()}
    assert len(rated) == 61
    assert min(rated[i] for i in range(1, 30, 2)) > 0.5 > max(rated[i] for i in range(31, 60, 2))
    assert secret_scan.judge(found.limit(0), secret_scan.settled_labels(found.limit(0))).count() == 0


def test_repeated_rows_leave_room_in_a_sample(spark):
    rows = spark.createDataFrame([(0.0, 1)] * 3000 + [(float(i), i % 2) for i in range(1, 301)], "x double, label int")
    sample = weighted_sample(rows, 100).collect()
    assert len({(r["x"], r["label"]) for r in sample}) == 100 and {r["label"] for r in sample} == {0, 1}
    assert {r["weight"] for r in sample} <= {1.0, 3000.0} and sum(r["weight"] for r in weighted_sample(rows, 1000).collect()) == 3300


def test_paths_name_their_file_system(spark):
    assert with_scheme(spark, "/a/b") == with_scheme(spark, "file:///a/b") == "file:/a/b"


def test_secrets_inside_words(spark):
    # Invented keys.
    a, b = "AKIA" + "QX7Z" * 4, "ghp_" + "a1B2c3" * 6
    texts = [f'{{"id":"{a}","region":"eu"}}', f"https://bob:{b}@github.com/o/r.git", f"?token={b}&user=bob", f"a={a};b={b}", f"aws_secret_access_key={b}", f"{a},{a}=="]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, source string")
    found = sorted((r["doc_id"], r["before"].strip(), r["value"]) for r in secret_scan.findings(docs).collect())
    name = "aws_secret_access_key"
    assert found == sorted([
        (0, '{"id":"', a), (1, "https://bob:", b), (2, "?token=", b), (3, "a=", a), (3, ";b=", b),
        (4, "", name), (4, f"{name}=", b), (5, "", a), (5, ",", f"{a}=="),
    ])


def test_neighbours_come_from_visited_leaves_only(spark, monkeypatch):
    x = np.random.default_rng(4).normal(size=(3000, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")

    def recall():
        found = {(r["query_id"], r["vec_id"]) for r in vector_search.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()}
        near = {q: np.argsort(-vector_search.cosine(x, np.broadcast_to(x[q], x.shape)))[1:6] for q in range(0, 3000, 50)}
        return sum((q, v) in found for q, best in near.items() for v in best.tolist()) / (5 * len(near))

    # The tree is fitted on a tenth of the table.
    monkeypatch.setattr(vector_search, "SAMPLE_VALUES", 300 * 8)
    monkeypatch.setattr(vector_search, "LEAF_SIZE", 200)
    assert recall() >= 0.93
    whole = recall()
    # Small portions of vectors and queries find the same.
    monkeypatch.setattr(vector_search, "CHUNK", 50)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    assert recall() == whole
    monkeypatch.setattr(vector_search, "_calibrate", lambda *_: 1)
    assert recall() < 0.9


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(900, 8)), 2)
    x[100:400] = x[7]
    rows = [(i, v.tolist(), "q") for i, v in enumerate(x)]
    odd = [(1001, None, "q"), (1002, [0.0] * 8, "q"), (1003, [float("nan")] * 8, "q"), (1004, [1.0], "q"), (None, [1.0] * 8, "q"), (1005, [None] * 8, "q")]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, query string")
    found = {}
    for r in vector_search.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    assert set(found) == set(range(0, 900, 50))
    hits = 0
    for q, near in found.items():
        score = np.round(vector_search.cosine(x, np.broadcast_to(x[q], x.shape)), 12)
        want = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:5]
        assert [r for r, _ in sorted(near)] == [1, 2, 3, 4, 5]
        hits += len(set(want) & {v for _, v in near})
    assert hits >= 0.9 * 5 * len(found)
    assert vector_search.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def best_score(word, scores):
    """The highest sum of piece scores over every way to cut a word."""
    best = -np.inf
    for cuts in product([0, 1], repeat=len(word) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        best = max(best, sum(scores.get(p, -np.inf) for p in parts))
    return best


def test_piece_encoding_is_optimal_and_reversible(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    encoder = pieces.PieceEncoder(model)
    scores = {p: encoder._model.get_score(i) for i, p in encoder._pieces.items()}
    for word in ["▁the", "▁garden", "▁window", "▁aaa", "▁thethe", "▁zxqj"]:
        ids = np.frombuffer(encoder[word], "<i4").tolist()
        assert sum(scores[encoder._pieces[i]] for i in ids) == best_score(word, scores)
    texts = ["the  garden\n x ", "日本 😀\x01", "", None, "a" * 30_000, " lead"]
    # More rows than are encoded at a time.
    texts += [f"the garden {i}" for i in range(600)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, ids int").coalesce(1)
    back = pieces.decode(pieces.encode(docs, model), model).orderBy("doc_id").collect()
    assert [r["decoded"] for r in back] == [t or "" for t in texts]
    odd = spark.sql("SELECT explode(array(array(), cast(null AS array<int>))) AS ids")
    assert [r["decoded"] for r in pieces.decode(odd, model).collect()] == ["", ""]


def test_tokenizer_folder_is_a_setting():
    assert tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")


def test_pipeline_ends_in_training_sequences(spark):
    docs = spark.createDataFrame([(i, "word " * n) for i, n in enumerate((3, 900, 2500))], "doc_id bigint, text string")
    found = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want = [t for r in docs.collect() for t in [*plain.encode(r["text"], add_special_tokens=False).ids, 0]]
    assert sorted(t for r in found for t in r["ids"]) == sorted(want)
    assert max(len(r["ids"]) for r in found) <= 2048 and {d for r in found for d in r["doc_ids"]} == {0, 1, 2}


def test_written_results_leave_no_shuffle_files(spark):
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())

    def shuffled():
        return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}

    before, setting = shuffled(), spark.conf.get(FREE_SHUFFLES)
    counted = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counted")
    # Spark deletes them in the background.
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert counted.count() == 7 and spark.conf.get(FREE_SHUFFLES) == setting
