"""The corpus operators applied to whole tables: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import archive, centroids, packing, personal_data, pieces, quality_model, quality_rules, secret_scan, simhash, vector_search, whitening
from quarry.llm.shared import materialize
from quarry.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through WARC files, found by its URL in the capture index."""
    pages = read_table(spark, folder, "pages")
    captures = archive.archive_pages(pages, min_repeat_bytes=0).captures(pages)
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=2048, with_ids=False)
    return packing.best_fit(pieces, capacity=2048)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of exact finds, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.fit(docs)).drop("text")
    exact = F.filter("spans", lambda s: s["exact"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(exact), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether the quality rules keep it."""
    return quality_rules.judge(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labelled ones is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = materialize(quality_model.features(read_table(spark, folder, "documents")), "quality-features")
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score(docs, quality_model.fit(docs.join(labels, "doc_id")))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Key-like words in every document, and which of them are credentials."""
    docs = read_table(spark, folder, "documents")
    found = materialize(secret_scan.describe(secret_scan.findings(docs), secret_scan.dictionary(docs)), "secret-findings")
    rated = secret_scan.judge(found, secret_scan.settled_labels(found))
    return rated.select("doc_id", "word_no", "value", "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids in numbers, and whether they decode to the same text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = pieces.decode(pieces.encode(docs, model), model)
    return coded.select(
        "doc_id", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, max_distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every embedding, with the fit's figures."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return whitening.whiten(vectors, components=4, scale=256).drop("embedding")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and distance of every embedding after five moves of 40 centroids."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return centroids.cluster(vectors, width=64, clusters=40, rounds=5, seed=2, scale=256).drop("embedding")
