"""Encode texts with a SentencePiece vocabulary, and decode them again.

All pieces are in one Aho-Corasick automaton.  A single pass over a text
follows its output links to every piece that ends at each position and relaxes
the best score there, which leaves the Viterbi segmentation: the one with the
highest sum of piece scores.  Vocabularies do not have pieces that run on into
a next word, so words are segmented one by one and remembered.  They do have
every character of their pieces as a piece, so any other character, spelled in
bytes, splits a word.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from quarry.llm.shared import utf8
from quarry.llm.tokens import LONGEST_KEPT

MARK = "▁"


class PieceEncoder(dict):
    """Ids (32-bit integers in bytes) of words, found on first use; ``remember`` bounds the words held."""

    def __init__(self, model: str, remember: int = 300_000):
        super().__init__()
        self._model, self._remember = SentencePieceProcessor(model_file=model), remember
        ids = range(self._model.get_piece_size())
        special = {i for i in ids if self._model.is_control(i) or self._model.is_unknown(i) or self._model.is_unused(i)}
        self._bytes = {int(self._model.id_to_piece(i)[1:-1], 16): i for i in ids if self._model.is_byte(i)}
        self._pieces = {i: self._model.id_to_piece(i) for i in ids if i not in special and not self._model.is_byte(i)}
        self._unknown_id = self._model.unk_id()
        values = {i: b for b, i in self._bytes.items()}
        spell = lambda i: bytes([values[i]]) if i in values else self._pieces.get(i, " ⁇ ").replace(MARK, " ").encode()
        self._spelled = pa.array([spell(i) for i in ids], pa.binary())
        self._automaton = ahocorasick.Automaton()
        for i, piece in self._pieces.items():
            self._automaton.add_word(piece, (len(piece), self._model.get_score(i), i))
        self._automaton.make_automaton()
        self._characters = {p for p in self._pieces.values() if len(p) == 1}
        runs_on = any(MARK in p.lstrip(MARK) for p in self._pieces.values())
        self._words = re.compile("(?s).+" if runs_on else f"{MARK}*[^{MARK}]+|{MARK}+")

    def __missing__(self, word: str) -> bytes:
        if self._characters.issuperset(word):
            found = self._segment(word)
        else:
            runs = ((known, "".join(run)) for known, run in groupby(word, self._characters.__contains__))
            found = b"".join(self._segment(run) if known else self._spell(run) for known, run in runs)
        if len(word) <= LONGEST_KEPT:
            self[word] = found
        return found

    def _segment(self, word: str) -> bytes:
        """The best pieces of a word whose characters are all pieces, so that one ends at every position."""
        best, back = [0.0], []
        for last, found in self._automaton.iter(word):
            total = best[last + 1 - found[0]] + found[1]
            if last == len(back):
                best.append(total)
                back.append(found)
            elif total > best[-1]:
                best[-1], back[-1] = total, found
        ids, end = [], len(word)
        while end:
            length, _, piece = back[end - 1]
            ids.append(piece)
            end -= length
        return array("I", ids[::-1]).tobytes()

    def _spell(self, strange: str) -> bytes:
        return array("I", [self._bytes.get(b, self._unknown_id) for b in strange.encode()]).tobytes()

    def ids(self, text: str) -> bytes:
        if len(self) > self._remember:
            self.clear()
        return b"".join(map(self.__getitem__, self._words.findall(self._model.normalize(text))))

    def texts(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids stand for, without the space that encoding puts in front."""
        spelled = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), self._spelled.take(ids.flatten()))
        return pa.array([(t or b"").decode("utf-8", "replace")[1:] for t in pc.binary_join(spelled, b"").to_pylist()], pa.string())


@lru_cache(maxsize=1)
def encoder_of(model: str) -> PieceEncoder:
    """One encoder, with the words it remembers, for all tasks of a Python worker."""
    return PieceEncoder(model)


def _with_column(rows: DataFrame, read: Column, name: str, kind: DataType, make: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """Add a column made from ``read`` in Python, a few hundred rows at a time so that long texts do not add up."""
    rows = rows.drop(name)
    schema = StructType([*rows.schema.fields, StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                *kept, source = batch.slice(at, 256).columns
                yield pa.RecordBatch.from_arrays([*kept, of(source)], names=schema.names)

    return rows.withColumn("_read", read).mapInArrow(run, schema)


def encode(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) for each whole text; a null or empty text has none.

    ``model`` is the path of a SentencePiece model file that executors can open.
    """

    def make() -> Callable[[pa.Array], pa.Array]:
        encoder = encoder_of(model)

        def ids(texts: pa.Array) -> pa.Array:
            found = [encoder.ids(t.decode("utf-8", "replace")) for t in texts.to_pylist()]
            ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
            return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))

        return ids

    return _with_column(docs, utf8(text), "ids", ArrayType(IntegerType()), make)


def decode(encoded: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null ids give an empty text."""

    return _with_column(encoded, F.col(ids).cast("array<int>"), "decoded", StringType(), lambda: encoder_of(model).texts)
