"""Small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.session import join_path, scratch_path


#: Rows that go to Python at once; whole texts are long, and Spark's own 10,000 of them fill the memory of a small executor.
ARROW_ROWS = 500


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder; the session then sends texts to Python in batches of ``ARROW_ROWS``."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Cuts the lineage: what follows survives lost executors without computing
    ``df`` again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_held_out(doc_id: Column) -> Column:
    """One document in three, by the checksum of its id, is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def bytes_table(keep: str) -> bytes:
    """A ``bytes.translate`` table: A-Z in lower case, ASCII outside ``keep`` as a space.

    Bytes of characters beyond ASCII stay as they are.
    """
    kept = set(keep.encode())
    return bytes(b if b >= 128 or b in kept else 32
                 for b in (c + 32 if 65 <= c <= 90 else c for c in range(256)))


def values(column: pa.Array, rows: int = 500) -> Iterator:
    """The Python values of a column, of which only a few rows are held at a time."""
    for at in range(0, len(column), rows):
        yield from column.slice(at, rows).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bound what a task holds at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


LETTERS = "abcdefghijklmnopqrstuvwxyz"


class WordCache(dict):
    """Remembers ``compute(word)`` per word and starts anew beyond ``limit`` words."""

    def __init__(self, compute, limit: int = 100_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value
