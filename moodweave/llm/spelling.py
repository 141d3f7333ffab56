"""Groups of spelling variants: rare words that differ in one letter from a much more frequent one.

A word's letters, repetitions numbered, are a binary vector, and words that
differ by one inserted, deleted or replaced letter have vectors with a Hamming
distance of at most two.  With the vector's places dealt to four parts, at
least two parts are then equal.  So each word enumerates the contents of every
two parts as exact signatures (PartEnum), words meet in an equi-join of these,
and their edit distance is verified.  One letter also leaves the first or the
second half of the shorter word as it is; that half belongs to the join key,
so that words built from the same letters do not all meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.llm.common import LETTERS, WordCache, slices, stored
from moodweave.llm.shingles import mix

#: Parts that the places of a letter vector are dealt to, and how many of them can differ.
PARTS, DIFFERENT = 4, 2


def words_in(docs: DataFrame) -> DataFrame:
    """``docs`` with a row for each run of Latin letters in ``text``, as the column ``word``, A-Z in lower case.

    Null texts and texts without letters have none.  A former column of that
    name is replaced, and ``text`` is dropped.
    """
    lower = F.translate("text", LETTERS.upper(), LETTERS)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "word")]
    return docs.select(*others, F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), 0)).alias("word"))


def _signatures(words: DataFrame) -> DataFrame:
    """(key, longer, word, n) for each join key of a word: as the shorter of two words or one of equals, or as the longer."""

    def enumerated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        places = WordCache(xxh3_64_intdigest)
        shared = np.array([[i in kept for i in range(PARTS)] for kept in combinations(range(PARTS), PARTS - DIFFERENT)], np.uint64)
        names = np.arange(1, len(shared) + 1, dtype=np.uint64)
        for batch in slices(batches, 5_000):
            parts, halves = np.zeros((batch.num_rows, PARTS), np.uint64), np.zeros((batch.num_rows, 4), np.uint64)
            for row, word in enumerate(batch["word"].to_pylist()):
                seen: dict[str, int] = {}
                sums = [0] * PARTS
                for letter in word:
                    seen[letter] = times = seen.get(letter, 0) + 1
                    place = places[f"{letter}{times}"]
                    sums[place % PARTS] += place
                parts[row] = [s % 2**64 for s in sums]
                for i, size in enumerate((len(word), len(word) - 1)):  # of the shorter word
                    middle = size // 2
                    halves[row, 2 * i] = xxh3_64_intdigest(f"{size}<{word[:middle]}")
                    halves[row, 2 * i + 1] = xxh3_64_intdigest(f"{size}>{word[len(word) - size + middle:]}")
            keys = mix(mix(parts @ shared.T + names)[:, None, :] + halves[:, :, None]).reshape(batch.num_rows, -1)
            each = np.repeat(np.arange(batch.num_rows), keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(np.arange(keys.shape[1]) >= keys.shape[1] // 2, batch.num_rows)),
                 batch["word"].take(pa.array(each)), batch["n"].take(pa.array(each))], ["key", "longer", "word", "n"])

    return words.select("word", "n").mapInArrow(enumerated, "key long, longer boolean, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for each two of ``words`` (word, n) that differ by one letter, both ways round.

    Each word has many signatures, which Spark's size estimate of ``words``
    leaves out; the hint keeps it from broadcasting all of them.
    """
    a, b = _signatures(words).alias("a"), _signatures(words).alias("b")
    shorter = F.struct(F.length("a.word"), "a.word") < F.struct(F.length("b.word"), "b.word")
    met = a.join(b.hint("merge"), (F.col("a.key") == F.col("b.key")) & ~F.col("a.longer") & shorter
                 & (F.levenshtein("a.word", "b.word") == 1))
    pairs = met.select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    turned = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), turned)))


def spelling_variants(occurrences: DataFrame, least_letters: int = 6, least_count: int = 5, least_ratio: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of each word that is long and frequent enough.

    ``occurrences`` has a row with the column ``word`` for each time that a
    word is used; null ones do not count.  ``n_near`` counts the words that
    differ by one letter.  ``form`` is the most frequent of them, the first in
    code-point order among equals, if it is at least ``least_ratio`` times as
    frequent as the word itself, else null.  ``root`` is where forms lead in
    the end, the word itself if it has none.
    """
    counts = occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counts.where(F.col("n") >= least_count), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    frequent = F.col("form_n") >= least_ratio * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
                                F.when(frequent, F.col("form_n")).alias("form_n")), "word-forms")

    # Each round doubles the number of forms that a root is away; a form is always more frequent, so the way ends.
    ways = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                         "word-roots")
        ways = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return found.join(ways, "word", "left").withColumn("root", F.coalesce("root", "word"))
