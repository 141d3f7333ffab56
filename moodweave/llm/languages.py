"""Language identification by inferring each document's mixture of languages.

Every word has a likelihood under each language's letter trigrams.
Expectation-maximisation finds the proportions of the languages that explain
a document best, for its most likely language alone, then for two, and so on;
another language is taken in only while the likelihood rises by more than the
penalty for one more proportion.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodweave.llm.common import LETTERS, bytes_table, slices, stored, values

#: Documents of each language that the trigrams are counted in, at most.
MAX_ROWS_PER_LANGUAGE = 2_000
#: Parts in which each language's documents are ranked for that choice.
PARTS = 64
#: Steps of expectation-maximisation for a first order of the languages, and for each number of them.
ROUGH_STEPS, STEPS = 2, 8
#: Log-likelihood that each further language must gain, in logarithms of the number of words.
PENALTY = 0.5
#: Words that are treated at once.
BLOCK_WORDS = 100_000
UNDETERMINED = "und"

_TABLE = bytes_table(LETTERS)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_TABLE).split()


def trigrams(word: bytes) -> list[str]:
    s = "^" + word.decode("utf-8", "replace") + "$"
    return [s[i:i + 3] for i in range(len(s) - 2)]


class LanguageModel:
    """Log-likelihoods of words under each language, from trigram counts.

    ``rows`` numbers the known trigrams and, by their first two letters, what
    replaces unknown ones; ``logs`` has their log-likelihoods.
    """

    def __init__(self, languages: list[str], counts: dict[str, np.ndarray]):
        self.languages = languages
        before: dict[str, np.ndarray] = {}
        for t, n in counts.items():
            before[t[:2]] = before.get(t[:2], 0) + n
        spread = 0.5 / 30
        known = [np.log((n + spread) / (before[t[:2]] + 0.5)) for t, n in counts.items()]
        unseen = [np.log(spread / (n + 0.5)) for n in before.values()]
        self.rows = {t: i for i, t in enumerate([*counts, *before], start=1)}
        self.logs = np.array([np.full(len(languages), np.log(1 / 30)), *known, *unseen])

    def words(self, words: list[bytes]) -> np.ndarray:
        """A row of log-likelihoods for each word."""
        rows, at, sizes = self.rows, [], []
        for word in words:
            found = [rows.get(t) or rows.get(t[:2], 0) for t in trigrams(word)]
            at += found
            sizes.append(len(found))
        return np.add.reduceat(self.logs[at], np.cumsum([0, *sizes[:-1]]), axis=0)


class KnownWords:
    """The log-likelihoods of recent words, at most ``limit`` of them and those of one block."""

    def __init__(self, model: LanguageModel, limit: int = 100_000):
        self.model, self.limit = model, limit
        self.place: dict[bytes, int] = {}
        self.logs = np.empty((0, len(model.languages)))

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self.place) > self.limit:
            self.place, self.logs = {}, self.logs[:0]
        new = list(set(words).difference(self.place))
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            self.logs = np.concatenate([self.logs, self.model.words(new)])
        return self.logs[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))]


def mixtures(logs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The language proportions of each document.

    ``logs`` has a row for each word; a document's words begin at its entry of
    ``starts``, and none is without words.
    """
    like = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30))
    sizes = np.diff(np.r_[starts, len(logs)])
    total = np.add.reduceat(np.maximum(logs - logs.max(axis=1, keepdims=True), -30), starts)

    def fitted(like: np.ndarray, sizes: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.cumsum(np.r_[0, sizes[:-1]])
        for _ in range(steps):
            part = like * np.repeat(shares, sizes, axis=0)
            part /= part.sum(axis=1, keepdims=True)
            shares = np.add.reduceat(part, starts) / sizes[:, None]
        return shares, np.add.reduceat(np.log((like * np.repeat(shares, sizes, axis=0)).sum(axis=1)), starts)

    rough, _ = fitted(like, sizes, np.full((len(starts), logs.shape[1]), 1 / logs.shape[1]), ROUGH_STEPS)
    # The most likely single language comes first, then the others by their rough share.
    rough[np.arange(len(starts)), total.argmax(axis=1)] = 2
    rank = np.argsort(np.argsort(-rough, axis=1, kind="stable"), axis=1)
    best, gain = np.where(rank == 0, 1.0, 0.0), total.max(axis=1)
    open_ = np.ones(len(starts), bool)  # documents that may have more languages
    for n in range(2, logs.shape[1] + 1):
        found, value = fitted(like[np.repeat(open_, sizes)], sizes[open_], np.where(rank[open_] < n, 1 / n, 0.0), STEPS)
        value -= PENALTY * np.log(sizes[open_] + 1) * (n - 1)
        better = value > gain[open_]
        at = np.flatnonzero(open_)[better]
        best[at], gain[at] = found[better], value[better]
        open_[:] = False
        open_[at] = True
        if not len(at):
            break
    return best


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found: Counter = Counter()
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            for word, n in Counter(words_of(text)).items():
                for t in trigrams(word):
                    found[lang, t] += n
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([k[0] for k in found], pa.string()), "trigram": pa.array([k[1] for k in found], pa.string()),
            "n": pa.array(list(found.values()), pa.int64())})


def learn(docs: DataFrame) -> LanguageModel:
    """Learn the languages of ``(doc_id, text, lang)``; rows without text or lang are left out."""
    rows = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("order"))
    # The first rows of each part of a language, then the first of those: no task ranks a whole language.
    for keys in (("lang", F.pmod("order", F.lit(PARTS))), ("lang",)):
        first = Window.partitionBy(*keys).orderBy("order", "doc_id")
        rows = rows.withColumn("row", F.row_number().over(first)).where(F.col("row") <= MAX_ROWS_PER_LANGUAGE).drop("row")
    chosen = rows.select("doc_id", F.col("lang").alias("_lang")).distinct()
    sample = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").where("lang = _lang").select("text", "lang")
    counts = stored(sample.mapInArrow(_count_trigrams, "lang string, trigram string, n long")
                    .groupBy("lang", "trigram").agg(F.sum("n").alias("n")), "language-trigrams")
    kept = counts.toPandas().sort_values(["n", "lang", "trigram"], ascending=[False, True, True])  # as many as the sample has
    languages = sorted(kept["lang"].unique())
    place = {lang: i for i, lang in enumerate(languages)}
    table: dict[str, np.ndarray] = {}
    for lang, t, n in zip(kept["lang"], kept["trigram"], kept["n"], strict=True):
        table.setdefault(t, np.zeros(len(languages)))[place[lang]] = n
    return LanguageModel(languages, table)


def identify(docs: DataFrame, model: LanguageModel, output: str = "languages") -> DataFrame:
    """``docs`` with a struct column ``output``: lang, score (its proportion) and mixture.

    ``mixture`` maps each language found in the text to its proportion.  A
    null text, or one without letters, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang string, score double, mixture map<string, double>")
    def found(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = object.__new__(LanguageModel)
        vars(m).update(shared.value)
        known = KnownWords(m)
        kind = pa.map_(pa.string(), pa.float64())

        def block(rows: list[list[bytes]]) -> Iterator[tuple[str, float, list]]:
            full = [r for r in rows if r]
            if full:
                logs = known.of([w for r in full for w in r])
                shares = iter(mixtures(logs, np.cumsum([0, *map(len, full[:-1])])))
            for r in rows:
                if not r:
                    yield UNDETERMINED, 0.0, []
                    continue
                share = next(shares)
                top = int(share.argmax())
                yield m.languages[top], float(share[top]), [(m.languages[i], float(share[i])) for i in np.flatnonzero(share > 1e-3)]

        for texts in parts:
            out, rows, size = [], [], 0
            for t in values(texts):
                rows.append(words_of(t) if t and m.languages and any(map(str.isalpha, t)) else [])
                size += len(rows[-1])
                if size > BLOCK_WORDS:
                    out.extend(block(rows))
                    rows, size = [], 0
            out.extend(block(rows))
            yield pa.StructArray.from_arrays(
                [pa.array([o[0] for o in out], pa.string()), pa.array([min(1.0, o[1]) for o in out], pa.float64()),
                 pa.array([o[2] for o in out], kind)], ["lang", "score", "mixture"])

    return docs.withColumn(output, found("text"))
