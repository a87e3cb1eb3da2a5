"""Pack tokenised documents into as few fixed-length sequences as possible.

Best-fit decreasing over the whole corpus: pieces go in by falling length,
each into the open sequence that it fills most tightly.  Only lengths matter
for that, and there are at most ``capacity`` different ones, so the decisions
are made once per length on the corpus's length histogram.  A segment tree over
remaining capacities finds the tightest open sequences in logarithmic time, and
all pieces of a length that meet the same kind of sequence are placed in one
step.  The result is a short list of placements that tasks look up by a piece's
length and rank, in parallel and with no limit on the number of pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shared import materialize, utf8
from quarry.llm.tokens import WordEncoder


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree of what is occupied.

    Sequences with equal contents so far are kept as one range of numbers.
    """

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.occupied = [False] * (2 * self.width)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.width
        self.occupied[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.occupied[node] = self.occupied[2 * node] or self.occupied[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        found = self.ranges[room].pop()
        self._mark(room)
        return found

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that a sequence has."""
        node = length + self.width
        if self.occupied[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.occupied[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node if self.occupied[2 * node] else 2 * node + 1
                return node - self.width
            node //= 2
        return None


def plan_placements(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over a histogram of lengths.

    Returns rows ``length, rank, each, sequence, offset``: from that rank on
    (counted within the length), ``each`` pieces follow one another in every
    sequence from ``sequence`` on, the first at ``offset``.
    """
    open_, placed, used = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = open_.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, count = used, -(-left // each)
                used += count
            else:
                (first, count), each = open_.take(room), room // length
            # Best fit keeps filling the sequence it has just made tighter.
            full = min(count, left // each)
            some = left - full * each if full < count else 0
            placed.append((length, rank, each, first, capacity - room))
            open_.add(room - each * length, first, full)
            if some:
                open_.add(room - some * length, first + full, 1)
            open_.add(room, first + full + bool(some), count - full - bool(some))
            rank += full * each + some
            left -= full * each + some
    return np.array(placed, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, doc_id: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut only what is over ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``, the ``task`` that cut it
    with its ``rank`` among that task's pieces of the same length and,
    ``with_ids``, its ``ids`` (array of int).  A cut document's first piece takes the odd
    tokens, the others are full.  A null or empty text is its end token alone.
    ``ids_crc32`` is over the ids as unsigned little-endian 32-bit integers.
    ``tokenizer`` is a path that executors can open.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = WordEncoder(tokenizer), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for key, data in zip(batch["doc_id"].to_numpy(), batch["data"]):
                ids = encoder.ids(data.decode("utf-8", "replace")) + end
                total = len(ids) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    part = ids[4 * a : 4 * b]
                    rows.append((key, piece, a, b - a, zlib.crc32(part), task, seen[b - a], *([np.frombuffer(part, "<i4")] if with_ids else [])))
                    seen[b - a] += 1
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, rank bigint" + ", ids array<int>" * with_ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"][: 7 + with_ids]
    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), utf8(text).alias("data")).mapInPandas(cut, schema)


def best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row with a ``length`` its ``sequence_id`` and ``offset``.

    Sequences hold at most ``capacity`` and have no gaps.  Rows whose length is
    null or not between 1 and ``capacity`` get nulls.  Equal rows are placed
    apart.  Columns of these names in the input are replaced, all others kept,
    but for ``task`` and ``rank``: with these, as ``token_pieces`` gives them,
    pieces need no numbering of their own.
    """
    rows = pieces.drop("sequence_id", "offset")
    if not {"task", "rank"} <= set(rows.columns):
        marked = materialize(rows.withColumns({"task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "unnumbered")
        here = Window.partitionBy("length", "task").orderBy("_row")
        rows = marked.withColumn("rank", F.row_number().over(here).cast("bigint") - 1).drop("_row")
    numbered = materialize(rows, "packing")
    fits = numbered.where(F.col("length").between(1, capacity))
    # A piece's rank within its length: pieces in earlier partitions, then earlier rows.
    counts = materialize(fits.groupBy("length", "task").agg(F.count("*").alias("_n")), "packing-lengths")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = plan_placements(histogram, capacity)
    keys = [(int(length) << 44) + int(rank) for length, rank in plan[:, :2]]
    order = np.argsort(np.array(keys, np.int64))
    plan, keys = plan[order], np.array(keys, np.int64)[order]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        _, first_rank, each, sequence, offset = plan[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
        along, within = np.divmod(rank - first_rank, each)
        return pd.DataFrame({"sequence_id": sequence + along, "offset": offset + within * length})

    placed = fits.join(before, ["length", "task"]).withColumn("_at", place("length", F.col("_before") + F.col("rank")))
    rest = numbered.where(~F.coalesce(F.col("length").between(1, capacity), F.lit(False)))
    columns = [c for c in numbered.columns if c not in ("task", "rank")]
    return placed.select(*columns, "_at.sequence_id", "_at.offset").unionByName(
        rest.select(*columns, F.lit(None).cast("bigint").alias("sequence_id"), F.lit(None).cast("bigint").alias("offset"))
    )


def sequences(placed: DataFrame) -> DataFrame:
    """Training sequences from placed pieces that carry ``ids``: ``sequence_id, ids, doc_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return placed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )
