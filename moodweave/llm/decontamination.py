"""Benchmark passages inside training texts, found in suffix arrays.

Every batch of documents is a shard.  Its suffix array holds, in order of
their words, the suffixes that can begin a benchmark passage; suffixes with a
word pair that no benchmark has are left out, since no search can end there.
Every suffix of every benchmark text is searched in it by bisection.  This
gives all places where a window of the benchmark stands word for word, and how
far each match reaches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.llm.common import LETTERS, bytes_table, values

#: Consecutive words that make a match; a shorter benchmark text has to occur whole.
WINDOW = 10
#: Words of benchmark texts that are searched at once; more are searched in blocks of this size.
BLOCK_WORDS = 2_000_000
#: Words of documents in a suffix array.
SHARD_WORDS = 500_000

_TABLE = bytes_table(LETTERS + "0123456789")


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits, A-Z in lower case, and of all characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_TABLE).split()


class Queries:
    """The suffixes of a block of benchmark texts, as word numbers."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.items = [item for item, _ in items]
        self.number: dict[bytes, int] = {}
        starts: dict[bytes, list[tuple[int, int]]] = defaultdict(list)  # window -> (item, position)
        pairs = [np.empty(0, np.int64)]
        self.least = [window + 1]  # fewest words of a window that starts with each word
        for k, (_, words) in enumerate(items):
            ids = np.array([self.number.setdefault(w, len(self.number) + 1) for w in words], ">u4")
            self.least += [window + 1] * (len(self.number) + 1 - len(self.least))
            size = min(window, len(words))
            for i in range(len(words) - size + 1):
                starts[ids[i:i + size].tobytes()].append((k, i))
                self.least[ids[i]] = min(self.least[ids[i]], size)
            pairs.append(ids[:-1].astype(np.int64) << 32 | ids[1:].astype(np.int64))
        self.least = np.array(self.least, np.int64)
        self.pairs = np.unique(np.concatenate(pairs))
        self.windows = sorted(starts)
        self.places = [starts[w] for w in self.windows]

    def matches(self, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(position, window, words) wherever a window stands in ``ids``, where 0 ends a text or is an unknown word."""
        n = len(ids)
        if n < 2 or not self.windows:
            return
        # How many words from each position on are pairwise known to the benchmark.
        codes = ids[:-1].astype(np.int64) << 32 | ids[1:].astype(np.int64)
        known = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        found = known[self._has_pair(codes[known])]
        joined = np.zeros(n, bool)
        joined[found] = True
        ends = np.flatnonzero(~joined)
        length = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n) + 1
        suffixes = np.flatnonzero((ids > 0) & (length >= self.least[ids]))
        if not len(suffixes):
            return
        padded = np.concatenate([ids, np.zeros(self.window, ids.dtype)]).astype(">u4")
        rows = np.lib.stride_tricks.sliding_window_view(padded, self.window)[suffixes]
        keys = np.ascontiguousarray(rows).view(f"S{4 * self.window}").ravel()
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        last = [w + b"\xff" * (4 * self.window - len(w)) for w in self.windows]
        left = np.searchsorted(keys, np.array(self.windows, keys.dtype), "left")
        right = np.searchsorted(keys, np.array(last, keys.dtype), "right")
        for w in np.flatnonzero(right > left):
            for at in suffixes[left[w]:right[w]]:
                yield int(at), int(w), len(self.windows[w]) // 4

    def _has_pair(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.pairs):
            return np.zeros(len(codes), bool)
        # A table of hashed pairs settles most of them before the search.
        def mix(c: np.ndarray) -> np.ndarray:
            return (c.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

        table = np.zeros(1 << 22, bool)
        table[mix(self.pairs)] = True
        out = table[mix(codes)]
        maybe = np.flatnonzero(out)
        place = np.minimum(np.searchsorted(self.pairs, codes[maybe]), len(self.pairs) - 1)
        out[maybe] = self.pairs[place] == codes[maybe]
        return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The benchmark texts with words, in blocks that the driver holds one at a time."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if words := words_of(text):
            block.append((item, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, output: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``output`` about the benchmark texts inside ``text``.

    n_words and n_hit count the document's words and those inside a match;
    items lists the item_ids (as strings, sorted; null ids are left out) that
    match; longest has item_id, start, item_start and length, in words, of the
    longest verbatim match.  Null texts have no words.
    """
    spark = docs.sparkSession
    shared = [spark.sparkContext.broadcast(vars(Queries(block, window))) for block in _blocks(benchmark)]
    longest = "struct<item_id: string, start: bigint, item_start: bigint, length: bigint>"

    @F.arrow_udf(f"n_words long, n_hit long, items array<string>, longest {longest}")
    def found(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blocks = []
        for b in shared:
            blocks.append(object.__new__(Queries))
            vars(blocks[-1]).update(b.value)

        def shard(rows: list[list[bytes]]) -> Iterator[dict]:
            starts = np.cumsum([0, *(len(r) + 1 for r in rows)])
            hit = np.zeros(starts[-1] + 1, np.int64)
            runs: dict[int, dict] = defaultdict(lambda: defaultdict(list))  # document -> (item, shift) -> matches
            for q in blocks:
                number = q.number.get
                ids = np.zeros(starts[-1], np.int64)
                for s, r in zip(starts, rows, strict=False):
                    ids[s:s + len(r)] = np.fromiter(map(number, r, repeat(0)), np.int64, len(r))
                for at, w, size in q.matches(ids):
                    hit[at] += 1
                    hit[at + size] -= 1
                    doc = int(np.searchsorted(starts, at, "right")) - 1
                    for k, i in q.places[w]:
                        runs[doc][q.items[k], at - i].append((at, size, i))
            inside = np.cumsum(hit) > 0
            for d, r in enumerate(rows):
                best = None
                for (item, _), places in runs[d].items() if d in runs else ():
                    places.sort()
                    first, item_first = places[0][0], places[0][2]
                    end = first
                    for at, size, i in places:
                        if at > end:
                            first, item_first = at, i
                        end = max(end, at + size)
                        if best is None or end - first > best["length"]:
                            best = {"item_id": None if item is None else str(item), "start": int(first - starts[d]),
                                    "item_start": item_first, "length": int(end - first)}
                yield {"n_words": len(r), "n_hit": int(inside[starts[d]:starts[d + 1]].sum()),
                       "items": sorted({str(k) for k, _ in runs[d] if k is not None}) if d in runs else [], "longest": best}

        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                          ("longest", pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("item_start", pa.int64()),
                                                 ("length", pa.int64())]))])
        for texts in parts:
            out, rows, size = [], [], 0
            for t in values(texts):
                rows.append(words_of(t))
                size += len(rows[-1]) + 1
                if size > SHARD_WORDS:
                    out.extend(shard(rows))
                    rows, size = [], 0
            if rows:
                out.extend(shard(rows))
            yield pa.array(out, kind)

    return docs.withColumn(output, found("text"))
