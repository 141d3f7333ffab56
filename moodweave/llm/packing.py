"""Packing of tokenised documents into training windows of equal length.

Documents are cut into full windows and a rest, and the rest into a coarse and
a fine part.  The parts of a bounded chunk are shared out by multiway
Karmarkar-Karp differencing: partial partitions with opposing imbalances are
merged until one is left, which gives windows of nearly equal length.  While
the longest exceeds the capacity, the window count rises and the chunk is
shared out again.  Chunks never cross partitions, so packing needs no shuffle.
"""

from __future__ import annotations

import heapq
import itertools
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from moodweave.llm.common import slices

#: Tokens of a window.
WINDOW = 2048
#: The coarse part of a rest is a multiple of this; what is left balances the windows.
GRAIN = 128
#: Parts that are shared out together, at most: the memory and time of one step.
CHUNK = 4096

#: How byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def share_out(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, by Karmarkar-Karp differencing into ``windows`` sums.

    A partial partition is a descending array of sums, relative to its least
    one, and an array of the trees of parts behind them; sums of zero at the
    end are left out.
    """
    n = len(sizes)
    trees: list = [None] * n
    heap = [(-int(s), i, np.array([s], np.int64), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    ties = itertools.count(n)
    while len(heap) > 1:
        _, _, a, at = heapq.heappop(heap)
        _, _, b, bt = heapq.heappop(heap)
        both = max(0, len(a) + len(b) - windows)  # windows that get a sum of either
        sums, tree = np.concatenate([a, b[:len(b) - both]]), np.concatenate([at, bt[:len(b) - both]])
        if both:
            sums[len(a) - both:len(a)] += b[len(b) - both:][::-1]
            for i, other in zip(range(len(a) - both, len(a)), bt[len(b) - both:][::-1], strict=True):
                trees.append((tree[i], other))
                tree[i] = len(trees) - 1
        order = np.argsort(-sums, kind="stable")
        sums, tree = sums[order], tree[order]
        if len(sums) == windows:
            sums = sums - sums[-1]
        heapq.heappush(heap, (-int(sums[0] - (sums[-1] if len(sums) == windows else 0)), next(ties), sums, tree))
    found = np.zeros(n, np.int64)
    for window, top in enumerate(heap[0][3]):
        stack = [int(top)]
        while stack:
            t = stack.pop()
            if t < n:
                found[t] = window
            else:
                stack.extend(map(int, trees[t]))
    return found


def windows_of(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A window for each size, with as few windows of ``capacity`` as differencing finds."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = share_out(sizes, windows)
        over = np.maximum(0, np.bincount(found, weights=sizes, minlength=windows) - capacity).sum()
        if not over:
            return found
        windows += max(1, int(over // capacity))


class ByteTokenizer:
    """Token ids of a byte-level tokenizer file, equal to those of ``tokenizers``.

    ``tiktoken`` merges the same vocabulary several times as fast.  Texts that
    hold the string of a special token go to ``tokenizers`` itself, and so do
    those with more white space in a row than ``tiktoken`` can split.
    """

    def __init__(self, file: str):
        import tiktoken

        data = json.loads(file)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.special = [t["content"] for t in data["added_tokens"]]
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in data["model"]["vocab"].items() if t not in self.special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.file, self.slow = file, None

    def __call__(self, text: str) -> np.ndarray:
        if not any(t in text for t in self.special):
            try:
                return self.fast.encode_to_numpy(text)
            except ValueError:
                pass
        if self.slow is None:
            from tokenizers import Tokenizer

            self.slow = Tokenizer.from_str(self.file)
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


def cuts(n: int, window: int = WINDOW) -> list[int]:
    """The lengths of the pieces of a document of ``n`` tokens."""
    full, rest = divmod(n, window)
    fine = rest % GRAIN
    return [window] * full + [x for x in (rest - fine, fine) if x]


PIECE_COLUMNS = "start long, length long, ids binary, doc_tokens long"


def _cutter(docs: DataFrame, tokenizer_file: str, end_id: int, window: int) -> Callable:
    """Turns batches of (doc_id, text) into batches of pieces."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(shared.value)
        for batch in slices(batches, 500):
            rows: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.append(tokenizer(text or ""), np.uint32(end_id)).astype("<u4")
                start = 0
                for length in cuts(len(ids), window):
                    for column, value in zip(rows, (doc_id, start, length, ids[start:start + length].tobytes(), len(ids)),
                                             strict=True):
                        column.append(value)
                    start += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(rows, (batch["doc_id"].type, pa.int64(), pa.int64(), pa.binary(), pa.int64()),
                                                strict=True)], ["doc_id", "start", "length", "ids", "doc_tokens"])

    return cut


def _placer(window: int) -> Callable:
    """Adds sequence_id and offset to batches with a column length."""

    def packed(waiting: list[pa.RecordBatch], first: int) -> tuple[pa.Table, int]:
        table = pa.Table.from_batches(waiting)
        length = table["length"].to_numpy()
        found = np.empty(len(length), np.int64)
        full = length == window
        found[full] = np.arange(full.sum())
        if not full.all():
            found[~full] = full.sum() + windows_of(length[~full], window)
        order = np.argsort(found, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        starts = np.r_[True, np.diff(found[order]) > 0]
        offset = np.empty(len(length), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(starts, before, 0))
        table = table.append_column("sequence_id", pa.array(found + first)).append_column("offset", pa.array(offset))
        return table, first + int(found.max()) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in slices(batches):
            if rows + batch.num_rows > CHUNK:
                table, first = packed(waiting, first)
                yield from table.to_batches(max_chunksize=500)
                waiting, rows = [], 0
            waiting.append(batch)
            rows += batch.num_rows
        if rows:
            yield from packed(waiting, first)[0].to_batches(max_chunksize=500)

    return place


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset (the tokens before it there).

    Only ``length`` is read, which must be 1 to ``window``; other columns are
    carried along, former columns of the two new names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    return pieces.mapInArrow(_placer(window), T.StructType([
        *pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))


def pack_texts(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """The pieces of each document's tokens, which end with ``end_id``, and their places.

    Returns doc_id, start (tokens before the piece), length, ids (the piece's
    token ids as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id and offset.  Null texts count as empty; rows that share an id
    stay separate documents.  Cutting and placing happen in one Python step.
    """
    cut, place = _cutter(docs, tokenizer_file, end_id, window), _placer(window)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: place(cut(batches)), f"doc_id {kind}, {PIECE_COLUMNS}, sequence_id long, offset long")
