"""Word-piece token counts from one pass over each word, without building pieces.

The vocabulary becomes a trie whose nodes know where greedy longest-match
continues when the next letter does not fit (a failure link) and how many
pieces are finished on the way there.  Following the links gives the number of
pieces in time linear in the word's length.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.llm.common import WordCache, values

#: A word's last byte is raised by this, so that word ends match only word-final pieces.
LAST = 256
#: Letter runs, single digits, runs of other signs, and English short forms are words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def symbols(piece: bytes, final: bool) -> tuple[int, ...]:
    return (*piece[:-1], piece[-1] + LAST * final)


class PieceCounter:
    """Greedy longest-match piece counts over a trie with failure links.

    ``pieces`` are (bytes, whether the piece ends a word).  ``count`` gives 1
    for a word that the pieces cannot spell.
    """

    def __init__(self, pieces: Iterable[tuple[bytes, bool]]):
        self.steps: dict[int, int] = {}  # (node << 9 | symbol) -> node
        self.link: list[int] = [-1]
        self.popped: list[int] = [0]
        ends = {0: False}
        for piece, final in pieces:
            node = 0
            for s in symbols(piece, final) if piece else ():
                key = node << 9 | s
                if key not in self.steps:
                    self.steps[key] = len(self.link)
                    ends[len(self.link)] = False
                    self.link.append(-1)
                    self.popped.append(0)
                node = self.steps[key]
            if node:
                ends[node] = True
        below: list[list[int]] = [[] for _ in self.link]
        for key in self.steps:
            below[key >> 9].append(key)
        level = [0]
        while level:
            following = []
            for parent in level:
                for key in below[parent]:
                    node = self.steps[key]
                    following.append(node)
                    if ends[node]:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    at, done = self.link[parent], self.popped[parent]
                    while at >= 0 and (at << 9 | key & 511) not in self.steps:
                        done += self.popped[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[node], self.popped[node] = self.steps[at << 9 | key & 511], done
            level = following

    def count(self, word: bytes) -> int:
        steps, link, popped = self.steps, self.link, self.popped
        node = total = 0
        for s in symbols(word, True):
            while (step := steps.get(node << 9 | s)) is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = step
        while node:
            total += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return total


def word_end_pieces(tokenizer_file: str) -> list[tuple[bytes, bool]]:
    """The pieces of a byte-level vocabulary file whose word-final pieces end in ``</w>``."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(tokenizer_file, encoding="utf-8") as f:
        data = json.load(f)
    special = {t["content"] for t in data["added_tokens"]}
    return [(bytes(map(byte_of.__getitem__, t.removesuffix("</w>"))), t.endswith("</w>"))
            for t in data["model"]["vocab"] if t not in special]


def token_counts(docs: DataFrame, pieces: Iterable[tuple[bytes, bool]], output: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of word pieces of its lower-cased ``text``; 0 for null and empty texts."""
    counter = PieceCounter(pieces)
    shared = docs.sparkSession.sparkContext.broadcast(vars(counter))

    @F.arrow_udf("long")
    def counted(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        c = object.__new__(PieceCounter)
        vars(c).update(shared.value)
        words = regex.compile(WORDS)

        def of_chunk(chunk: str) -> int:
            return sum(c.count(w.encode()) for w in words.findall(unicodedata.normalize("NFC", chunk).lower()))

        known = WordCache(of_chunk)
        for texts in parts:
            yield pa.array([sum(map(known.__getitem__, (t or "").split())) for t in values(texts)], pa.int64())

    return docs.withColumn(output, counted("text"))
