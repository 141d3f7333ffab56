"""Token ids in binary files from which single documents can be read.

A file is a row of zstandard frames, one for each document, in ascending order
of doc_id.  A frame holds the document's ids as little-endian unsigned 32-bit
numbers, and a checksum that every reader verifies.  The last frame is
skippable: it holds the seek table, an Arrow stream of doc_id, the frame's
place and length, and the number of tokens.  Decoders that know nothing of the
table still decompress the file to the ids of all documents.

Spark's text source writes the files, so that they can go to any store that
Spark reaches, and only the output of finished tasks counts.  It ends each row
with a separator, which is an empty skippable frame here.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from moodweave.llm.common import slices
from moodweave.llm.packing import ByteTokenizer

#: Starts a skippable frame; the length of its content follows in four bytes.
SKIPPABLE = b"P*M\x18"
GAP = SKIPPABLE + bytes(4)
#: Ends a seek table, after the length of its Arrow stream.
MARK = b"IDS1"


def _frames(docs: DataFrame, tokenizer_file: str, end_id: int) -> Callable:
    """Turns sorted batches of (doc_id, text) into the rows of one file."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), *((c, pa.int64()) for c in ("place", "length", "n_tokens"))])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        tokenizer, compressor = ByteTokenizer(shared.value), zstandard.ZstdCompressor(write_checksum=True)
        table, at = [], 0
        for batch in slices(batches, 500):
            frames, places, lengths, tokens = [], [], [], []
            for text in batch["text"].to_pylist():
                ids = np.append(tokenizer(text or ""), np.uint32(end_id)).astype("<u4")
                frames.append(compressor.compress(ids.tobytes()))
                places.append(at)
                lengths.append(len(frames[-1]))
                tokens.append(len(ids))
                at += lengths[-1]
            at += len(GAP)
            table.append(pa.RecordBatch.from_arrays([batch["doc_id"].cast(schema[0].type), *map(pa.array, (places, lengths, tokens))], schema=schema))
            yield pa.RecordBatch.from_pydict({"value": pa.array([b"".join(frames)], pa.binary())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, schema) as stream:
            for part in table:
                stream.write_batch(part)
        body = sink.getvalue().to_pybytes()
        body += struct.pack("<Q", len(body)) + MARK
        yield pa.RecordBatch.from_pydict({"value": pa.array([SKIPPABLE + struct.pack("<I", len(body)) + body], pa.binary())})

    return written


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the tokens of each row of ``docs`` (doc_id, text), each followed by ``end_id``, to new files in ``path``.

    Null texts count as empty.  Rows that share a doc_id stay separate
    documents, ordered by their texts; a null doc_id comes first.  The size
    of the files follows Spark's advisory partition size.
    """
    order = ("doc_id", F.xxhash64("text"), "_row")
    rows = docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    (rows.mapInArrow(_frames(docs, tokenizer_file, end_id), "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", GAP.decode()).option("compression", "none").text(path))


class TokenFile:
    """Reads single documents of a token file: its seek table, and the frames that are asked for."""

    def __init__(self, file: BinaryIO):
        import zstandard

        self.file, self.decompressor = file, zstandard.ZstdDecompressor()
        tail = len(MARK) + 8
        end = file.seek(0, 2) - len(GAP) - tail
        file.seek(max(end, 0))
        size, mark = struct.unpack("<Q4s", file.read(tail).ljust(tail))
        if end < 0 or mark != MARK:
            raise ValueError("not a token file, or cut off")
        file.seek(end - size)
        with pa.ipc.open_stream(file.read(size)) as stream:
            self.table = stream.read_all()

    def ids(self, row: int) -> np.ndarray:
        """The token ids of the document in this row of ``table``."""
        self.file.seek(self.table["place"][row].as_py())
        return np.frombuffer(self.decompressor.decompress(self.file.read(self.table["length"][row].as_py())), "<u4")


def _opened(path: str) -> TokenFile:
    from pyarrow.fs import FileSystem

    store, name = FileSystem.from_uri(path)
    return TokenFile(store.open_input_file(name))


def read_token_files(spark: SparkSession, path: str, doc_id: str = "long", wanted: list | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the documents in ``path``, or of the ``wanted`` ids only.

    ``start`` counts the tokens of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit numbers.  ``doc_id`` names the type of the
    ids.  Only the frames of wanted documents are read and decompressed.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path")
    tasks = 4 * max(1, files.rdd.getNumPartitions())  # several for each of the scan's, since files are dealt to them by chance

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [pa.compute.sum(_opened(p).table["n_tokens"]).as_py() or 0 for p in batch["path"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(sums, pa.int64())], ["path", "total"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist(), strict=True):
                file = _opened(path)
                sizes = file.table["n_tokens"].to_numpy()
                starts = np.cumsum(sizes) - sizes + before
                names = file.table["doc_id"].combine_chunks()
                rows = np.arange(len(names)) if wanted is None else np.flatnonzero(
                    pa.compute.is_in(names, pa.array(wanted, names.type)).to_numpy(zero_copy_only=False))
                for at in range(0, len(rows), 500):
                    part = rows[at:at + 500]
                    yield pa.RecordBatch.from_arrays(
                        [names.take(pa.array(part)), pa.array(starts[part]), pa.array(sizes[part]),
                         pa.array([file.ids(int(r)).tobytes() for r in part], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    # One short row for each file, in the order of their names.
    before = F.sum("total").over(Window.orderBy("path")) - F.col("total")
    placed = files.mapInArrow(counted, "path string, total long").select("path", before.alias("before"))
    return placed.repartition(tasks, "path").mapInArrow(read, f"doc_id {doc_id}, start long, n_tokens long, ids binary")
