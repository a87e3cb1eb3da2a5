"""Byte-pair token ids of whole texts, remembered by word."""

from __future__ import annotations

import re
from array import array

import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space inside or at the end of a longer run of white space.
_INNER_SPACE = re.compile(r"\s (?!\S)")

# A text without spaces is one long word; only words of up to so many characters are remembered.
LONGEST_KEPT = 40


def _bytes_by_character() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes follow
    from code point 256 in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Token ids as the byte-level BPE tokenizer file at ``path`` gives them.

    The split pattern always breaks before a space that follows or precedes a
    word, so a text's ids are its words' ids in a row, and a word seen before
    needs no second encoding.  Texts with a space inside a longer run of white
    space, where that does not hold, are encoded whole.  A special token
    spelled out in a text gets its own id, as in the tokenizer itself.  Ids
    are kept as 32-bit integers, little-endian like the machines Spark runs
    on.  ``remember`` bounds the words held in memory, all of them short.
    """

    def __init__(self, path: str, remember: int = 400_000):
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        byte = _bytes_by_character()
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(byte[c] for c in t): i for t, i in vocabulary.items() if t not in special}
        self._encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._special = list(special)
        self._remember = remember

    def __missing__(self, word: str) -> bytes:
        found = array("I", self._encoding.encode_ordinary(f" {word}")).tobytes()
        if len(word) <= LONGEST_KEPT:
            self[word] = found
        return found

    def _whole(self, text: str) -> bytes:
        return array("I", self._encoding.encode(text, allowed_special="all", disallowed_special=())).tobytes()

    def ids(self, text: str) -> bytes:
        if _INNER_SPACE.search(text) or any(s in text for s in self._special):
            return self._whole(text)
        if len(self) > self._remember:
            self.clear()
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, rest))
