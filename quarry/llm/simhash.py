"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two fingerprints of 64 bits that differ in at most ``d`` bits share at least
``8 - d`` of their eight bytes in place.  An inverted index over byte positions
therefore finds every such pair: a pair is a candidate when it meets in a
posting list, is kept when the tally of shared bytes reaches that minimum, and
is a link when the bits confirm it.  Postings of single bytes would hold
1/256th of all documents each, so a posting here is three byte positions taken
together; with the positions split into two halves, any five shared bytes put
three into one half, so eight such postings per fingerprint miss nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shared import materialize, utf8, whole_groups

MAX_DISTANCE = 3
# Postings longer than this are divided by two more byte positions.
LONG_POSTING = 20_000

_TRIPLES = [t for half in ((0, 1, 2, 3), (4, 5, 6, 7)) for t in combinations(half, 3)]


def simhash(text: bytes, words: int = 3) -> int:
    """Signed 64-bit SimHash: a bit is set when over half the shingles' XXH64 have it.

    ASCII letters are lower-cased, words are runs without ASCII white space,
    repeated shingles count again.  A text of fewer words is one shingle; a
    text without words has fingerprint zero.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    counts, total = np.zeros(64, np.int64), 0
    starts = max(1, len(tokens) - words + 1)
    for at in range(0, starts, 65_536):
        part = tokens[at : min(at + 65_536, starts) + words - 1]
        hashes = np.array(
            [xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*(part[i:] for i in range(words))))]
            if len(part) >= words
            else [xxhash.xxh64_intdigest(b" ".join(part), 42)],
            dtype="<u8",
        )
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """Add ``fingerprint`` (bigint) to every row."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of(utf8(text)))


def _byte(position: int):
    return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255))


def _posting(number: int, positions: tuple[int, ...]):
    key = F.lit(number).cast("bigint")
    for p in positions:
        key = F.shiftleft(key, 8).bitwiseOR(_byte(p))
    return key


def _postings(prints: DataFrame) -> DataFrame:
    """``posting, fingerprint`` rows; over-long postings divided, no pair lost."""
    short = prints.select(F.explode(F.array(*[_posting(i, t) for i, t in enumerate(_TRIPLES)])).alias("posting"), "fingerprint")
    long = short.groupBy("posting").count().where(F.col("count") > LONG_POSTING).select("posting", F.lit(True).alias("long"))
    marked = short.join(long, "posting", "left")
    # Five shared bytes: the posting's three and two of the other five.
    finer = []
    for i, t in enumerate(_TRIPLES):
        others = [p for p in range(8) if p not in t]
        pairs = [_posting(64 + 16 * i + j, (*t, *two)) for j, two in enumerate(combinations(others, 2))]
        finer.append(F.when(F.shiftright("posting", 24) == i, F.array(*pairs)))
    keys = F.when(F.col("long").isNull(), F.array("posting")).otherwise(F.coalesce(*finer))
    return marked.select(F.explode(keys).alias("posting"), "fingerprint")


def merge_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union the sets that ``i`` and ``j`` stand in; labels are each set's lowest index."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := label[label], label):
            label = up
    return label


def _links(max_distance: int):
    least = 8 - max_distance

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "posting"):
            key = rows["posting"].to_numpy()
            bits = rows["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
            label = np.arange(len(rows))
            at, step = label, 1
            # Compare each row with the one ``step`` places on while both share the posting.
            while len(at := at[at + step < len(rows)]) and len(at := at[key[at] == key[at + step]]):
                differ = bits[at] ^ bits[at + step]
                shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
                hits = at[shared >= least]
                hits = hits[np.bitwise_count(bits[hits] ^ bits[hits + step]) <= max_distance]
                if len(hits):
                    label = merge_labels(label, hits, hits + step)
                step += 1
            linked = np.flatnonzero(label != np.arange(len(rows)))
            signed = bits.view(np.int64)
            yield pd.DataFrame({"a": signed[linked], "b": signed[label[linked]]})

    return find


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``max_distance`` (up to 3) bits apart.  Null and empty
    texts share fingerprint zero and are linked like any others.  Equal texts
    meet before the search, so a text repeated any number of times costs one
    entry.  Rows with a null id keep their component, which is null when no row
    in it has an id; repeated rows are returned as often as they came.  Other
    columns of ``docs`` are ignored.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the index finds all pairs up to 3 differing bits")
    wanted = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = materialize(fingerprints(wanted, "text", words).drop("text"), "simhash")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    postings = _postings(classes.select("fingerprint")).repartition("posting").sortWithinPartitions("posting")
    links = postings.mapInPandas(_links(max_distance), "a bigint, b bigint")
    found = connected_components(links, "simhash-links").withColumnRenamed("node", "fingerprint")
    # Only linked classes have to look for an id beyond their own.
    linked = classes.join(found, "fingerprint")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    reached = linked.join(lowest, "component").select("fingerprint", "component_id")
    named = classes.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Rows of ``docs`` that stand for their near-duplicate group: those with the group's smallest id.

    All columns are kept.  Rows with a null id cannot be told apart and stay.
    """
    groups = near_duplicates(docs, doc_id, text, words, max_distance)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(dropped, doc_id, "left_anti")
