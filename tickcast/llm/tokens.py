"""Encodes texts with a tokenizer file inside Spark's Python workers.

Byte-pair tokenizers first split a text into words and then merge within each
word, so a word has the same ids wherever it stands. The words of a text are
therefore looked up in a table, and the tokenizer encodes only those it has not
met before. The cut lies before a single space between two other characters,
where the split patterns of these tokenizers always cut; texts with other white
space around their spaces are cut by a pattern that says just that. A new word
falls into parts where letters end and where a single line break ends, so that
the many forms of a word with signs and line breaks around it are encoded once.
Parts that are plain Latin words, nearly all, go straight to the tokenizer's merges;
they need nothing of what it does before but lower case and its alphabet of bytes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np

#: Characters handled at once and words remembered; both bound a worker's memory.
BATCH_CHARS = 500_000
TABLE_WORDS = 300_000
#: Words that stay when the table is full: those met first, which are the frequent ones.
LASTING_WORDS = 150_000

_CUTS = re.compile(r"(?<=\S)(?= \S)")
_PARTS = re.compile(r"(?<=[^\W\d_])(?=[!-/:-@\[-`{-~\n])|(?<=\S\n)(?=\S)")
_LATIN = "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()) + "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_PLAIN = re.compile(f" ?[{_LATIN}]+").fullmatch
_RARE_SPACE = re.compile(r"[^\S \n]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTable(dict):
    """Numbers words as they are first met, and keeps the ids of each."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize
        self.alphabet = str.maketrans({c: self._prepared(c) for c in _LATIN} | {" ": self._prepared(" a")[:-1]})
        self.new: list[str] = []
        self.parts: dict[str, bytes] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _prepared(self, text: str) -> str:
        """A text of one word as the tokenizer's merges get it."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

    def forget(self) -> None:
        """Drops the words and parts met last."""
        self.parts = dict(islice(self.parts.items(), LASTING_WORDS))
        lasting = list(islice(self.items(), LASTING_WORDS))
        self.clear()
        self.update(lasting)
        self.ends = self.ends[: len(lasting) + 1].copy()
        self.ids = self.ids[: self.ends[-1]].copy()

    def __missing__(self, word: str | tuple[str]) -> int:
        """A string stands for itself after a space, a tuple for its only member as it is."""
        self[word] = number = len(self)
        self.new.append(word[0] if isinstance(word, tuple) else " " + word)
        return number

    def numbers(self, text: str) -> np.ndarray:
        """The text as numbers of its words, each word with the space before it."""
        if "  " in text or " \n" in text or "\n " in text or text[0] == " " or text[-1] == " " or _RARE_SPACE.search(text):
            first, *rest = _CUTS.split(text)
            rest = [x[1:] for x in rest]
        else:
            first, *rest = text.split(" ")
        return np.fromiter(chain((self[(first,)],), map(self.__getitem__, rest)), np.int64, len(rest) + 1)

    def learn(self) -> None:
        """Encodes the words met since the last call."""
        words = [[word] if _PLAIN(word) else _PARTS.split(word) for word in self.new]  # a plain word has no cuts to look for
        unknown = {part for parts in words for part in parts if part not in self.parts}
        plain = list(filter(_PLAIN, unknown))
        for part in plain:
            self.parts[part] = array("I", [token.id for token in self.merge(part.translate(self.alphabet))]).tobytes()
        unknown = list(unknown.difference(plain))
        for part, found in zip(unknown, self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)):
            self.parts[part] = np.array(found.ids, np.uint32).tobytes()
        known = self.parts.__getitem__
        found = [known(parts[0]) if len(parts) == 1 else b"".join(map(known, parts)) for parts in words]
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) // 4 for x in found], dtype=np.int64)])
        self.new = []

    def encoded(self, numbers: np.ndarray, end_id: int) -> np.ndarray:
        starts = self.ends[numbers]
        lengths = self.ends[numbers + 1] - starts
        before = np.cumsum(lengths)
        total = int(before[-1]) if len(before) else 0
        at = np.arange(total) + np.repeat(starts - before + lengths, lengths)
        return np.append(self.ids[at], np.uint32(end_id))


@lru_cache(maxsize=2)
def _table(path: str) -> WordTable:
    return WordTable(path)


def encode(texts: list[str | None], path: str, end_id: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(position, ids of the texts from there on) in parts; each text ends with ``end_id``, NULL counts as empty."""
    table = _table(path)
    at = 0
    while at < len(texts):
        if max(len(table), len(table.parts)) > TABLE_WORDS:
            table.forget()
        words, chars = [], 0
        for text in texts[at:]:
            if words and chars + len(text or "") > BATCH_CHARS:
                break
            chars += len(text or "")
            words.append(table.numbers(text) if text else np.empty(0, np.int64))
        if table.new:
            table.learn()
        yield at, [table.encoded(w, end_id) for w in words]
        at += len(words)
