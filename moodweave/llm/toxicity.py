"""Toxicity scores from two Kneser-Ney character models, one for each class.

Both models read words letter by letter.  The longest context keeps separate
counts for toxic and ordinary documents; every shorter context is smoothed by
continuation counts that the classes share.  A spelling that neither class
has seen therefore scores the same under both, and a rare expression is
judged by the well-known spelling it starts with.

Log-likelihoods are compared per word, so their scale does not depend on how
long a text is, and a document is as toxic as its most toxic words: one
insult in a long text counts as much as in a short one.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.llm.common import LETTERS, bytes_table, slices, stored, values

#: Letters of context before the predicted one.
CONTEXT = 5
#: Kneser-Ney discounts of the class counts and of the shared continuation counts.
CLASS_DISCOUNT, SHARED_DISCOUNT = 1.5, 0.75
#: Slope and middle of the logistic curve that few labelled texts hardly move.
PRIOR_CURVE = (1.0, 6.0)
#: Labelled documents of each class that the logistic curve is fitted to, at most.
MAX_CURVE_ROWS = 1_000
#: Different words that a task holds at once.
HELD_WORDS = 100_000
#: How often words of toxic and of ordinary documents hold an n-gram; ``_fit`` leaves out the documents of the curve.
COUNTS = ("toxic", "ordinary", "toxic_fit", "ordinary_fit")
#: Stands for every letter that a context was never seen with.
UNSEEN = "*"

_FACTOR = 0x9E3779B97F4A7C15
_TABLE = bytes_table(LETTERS)


def words_of(text: str | None) -> set[bytes]:
    """The distinct lower-case letter runs of a text."""
    return set((text or "").lower().encode("utf-8", "replace").translate(_TABLE).split())


def spelt(words: list[bytes]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words in one string, ``^`` before and ``$`` after each.

    With it go the start of each word and, for each letter, its place in the
    word, the hash of the context before it, and that of context and letter.
    """
    marked = ["^" + w.decode("utf-8", "replace") + "$" for w in words]
    line = "".join(marked)
    codes = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    starts = np.cumsum(lengths) - lengths
    at = np.arange(len(codes)) - np.repeat(starts, lengths)
    factor, context = np.uint64(_FACTOR), np.zeros(len(codes), np.uint64)
    for back in range(CONTEXT, 0, -1):
        context = np.where(at >= back, context * factor + np.roll(codes, back), context)
    return line, starts, at, context, (context * factor + codes).view(np.int64)


def ngram_key(ngram: str) -> int:
    """A signed 64-bit hash, the same as in ``spelt``."""
    key = 0
    for c in ngram:
        key = (key * _FACTOR + ord(c)) % 2**64
    return key - 2**64 if key >= 2**63 else key


class LikelihoodRatio:
    """log P(word | toxic) - log P(word | ordinary) under two Kneser-Ney models.

    ``keys`` are the sorted hashes of all n-grams, and ``logs`` what each adds
    to the ratio; 12 bytes for each n-gram, so that large tables fit a task.
    """

    def __init__(self, keys: np.ndarray, logs: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.logs = keys[order], logs[order].astype(np.float32)
        self.slope, self.middle = PRIOR_CURVE

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.logs[at]

    def words(self, words: list[bytes]) -> list[float]:
        if not len(self.keys) or not words:
            return [0.0] * len(words)
        _, starts, _, context, keys = spelt(words)
        seen, logs = self._find(keys)
        rest = np.flatnonzero(~seen)
        known, unseen = self._find((context[rest] * np.uint64(_FACTOR) + np.uint64(ord(UNSEEN))).view(np.int64))
        logs[rest] = np.where(known, unseen, 0)
        logs[starts] = 0  # the start of a word is given
        return np.add.reduceat(logs.astype(float), starts).tolist()

    def calibrate(self, ratios: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve that turns a text's ratio into a probability."""
        if not len(toxic):
            return
        x = np.column_stack([ratios, np.ones(len(ratios))])
        slope, middle = PRIOR_CURVE
        prior = np.array([slope, -slope * middle])
        w, trust = prior.copy(), np.array([5.0, 0.1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -60, 60)))
            gradient = x.T @ (p - toxic) + trust * (w - prior)
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(trust), gradient)
            w -= step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
        if w[0] > 0:
            self.slope, self.middle = float(w[0]), float(-w[1] / w[0])

    def probability(self, ratio: float) -> float:
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, self.slope * (ratio - self.middle)))))


def _packed(grams: dict[str, list[int]]) -> pa.RecordBatch:
    """A row for each two letters that a context can end with, with its n-grams and their counts."""
    parts: dict[str, list[str]] = {}
    for g in grams:
        parts.setdefault(g[-3:-1], []).append(g)
    names = [zlib.compress("\n".join(sorted(p)).encode(), 1) for p in parts.values()]
    counts = [zlib.compress(np.array([grams[g] for g in sorted(p)], np.int64).T.tobytes(), 1) for p in parts.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.string()), pa.array(names, pa.binary()), pa.array(counts, pa.binary())],
                                      ["part", "ngrams", "counts"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[list[str], np.ndarray]]:
    for names, counts in zip(values(batch["ngrams"]), values(batch["counts"]), strict=True):
        yield zlib.decompress(names).decode().split("\n"), np.frombuffer(zlib.decompress(counts), np.int64).reshape(len(COUNTS), -1)


def _ngrams_of(words: dict[tuple[int, bool], Counter]) -> pa.RecordBatch:
    place = {w: i for i, w in enumerate(set().union(*words.values()))}
    counts = np.zeros((len(COUNTS), len(place)))
    for (column, in_curve), found in words.items():
        if column >= 0:
            at = np.fromiter(map(place.__getitem__, found), np.int64, len(found))
            n = np.fromiter(found.values(), np.int64, len(found))
            counts[column, at] += n
            if not in_curve:
                counts[column + 2, at] += n
    line, starts, at, _, keys = spelt(list(place))
    word = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(line)))
    letters = np.flatnonzero(at)  # the start of a word is given
    _, first, same = np.unique(keys[letters], return_index=True, return_inverse=True)
    sums = np.stack([np.bincount(same, c[word[letters]]) for c in counts]).astype(np.int64)
    ends = letters[first]
    begins = ends - np.minimum(at[ends], CONTEXT)
    return _packed({line[b:e + 1]: n for b, e, n in zip(begins.tolist(), ends.tolist(), sums.T.tolist(), strict=True)})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams: dict[str, list[int]] = {}
    for batch in batches:
        for names, counts in _unpacked(batch):
            for g, more in zip(names, counts.T.tolist(), strict=True):
                known = grams.get(g)
                grams[g] = more if known is None else [x + y for x, y in zip(known, more, strict=True)]
    if grams:
        yield _packed(grams)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: dict[tuple[int, bool], Counter] = {}
    for batch in slices(batches, 100):
        for text, toxic, in_curve in zip(*(batch[c].to_pylist() for c in ("text", "toxic", "in_curve")), strict=True):
            column = -1 if toxic is None else 0 if toxic else 1
            words.setdefault((column, bool(in_curve)), Counter()).update(words_of(text))
        if sum(map(len, words.values())) >= HELD_WORDS:
            yield _ngrams_of(words)
            words = {}
    if words:
        yield _ngrams_of(words)


def _ratio_column(model, value):
    """A column function: the largest ratio among a text's words, turned by ``value``.

    ``model`` is the broadcast state of a ``LikelihoodRatio``.
    """

    @F.arrow_udf("double")
    def ratio(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = object.__new__(LikelihoodRatio)
        vars(m).update(model.value)
        known: dict[bytes, float] = {}
        for texts in parts:
            out = []
            for at in range(0, len(texts), 50):
                found = [words_of(t) for t in values(texts.slice(at, 50))]
                every = set().union(*found)
                if len(known) > HELD_WORDS:
                    known.clear()
                new = [w for w in every if w not in known]
                known.update(zip(new, m.words(new), strict=True))
                out += [value(m, max(map(known.__getitem__, words), default=-60.0)) for words in found]
            yield pa.array(out, pa.float64())

    return ratio


def _smoothed(ends: set[str], below: dict[str, float]) -> dict[str, float]:
    """The probability of the last letter of each string after the others, by the number of letters that ``ends`` has before it.

    ``below`` has those of all strings that are one letter shorter; without it, letters unseen are as likely as one more letter.
    """
    before = Counter(e[1:] for e in ends)
    mass, kinds = Counter(), Counter()
    for rest, n in before.items():
        mass[rest[:-1]] += n
        kinds[rest[:-1]] += 1
    return {rest: (max(0.0, n - SHARED_DISCOUNT) + SHARED_DISCOUNT * kinds[rest[:-1]] * (
        below[rest[1:]] if below else 1 / (kinds[rest[:-1]] + 1))) / mass[rest[:-1]] for rest, n in before.items()}


def log_ratios(ngrams: list[str], counts: np.ndarray, short: dict[str, float]) -> tuple[list[str], np.ndarray]:
    """What each n-gram adds to the two ratios (all, and without the curve's documents), and each context with ``UNSEEN``.

    ``ngrams`` are all whose contexts end with the same two letters, so that
    every longer string their probabilities rest on is among them; ``short``
    has the probabilities of strings of one and two letters.  What would add
    the same without an entry has none.
    """
    low, level = dict(short), short
    for n in range(4, CONTEXT + 2):
        level = _smoothed({g[-n:] for g in ngrams if len(g) >= n}, level)
        low |= level
    counts = counts.astype(float)
    contexts, place = np.unique([g[:-1] for g in ngrams], return_inverse=True)
    total, taken = (np.stack([np.bincount(place, c) for c in x]) for x in (counts, np.minimum(counts, CLASS_DISCOUNT)))
    left = np.where(total > 0, taken / np.maximum(total, 1), 1.0)
    p = np.maximum(0, counts - CLASS_DISCOUNT) / np.maximum(1, total[:, place]) + left[:, place] * np.array([low[g[1:]] for g in ngrams])
    # Counts up to the discount leave what an unseen letter gets.
    kept = np.flatnonzero(counts.max(axis=0) > CLASS_DISCOUNT)
    unseen = np.log(left[::2] / left[1::2])
    known = np.flatnonzero((total[:2].sum(axis=0) > 0) & unseen.any(axis=0))
    return ([ngrams[i] for i in kept] + [contexts[i] + UNSEEN for i in known],
            np.concatenate([np.log(p[::2] / p[1::2])[:, kept], unseen[:, known]], axis=1))


def _ratio_table(ngrams: DataFrame) -> pa.Table:
    """``(key, log, log_fit)`` of the packed ``ngrams``."""

    def endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, _ in _unpacked(batch):
                yield pa.RecordBatch.from_pydict({"e": pa.array(sorted({g[-3:] for g in names}), pa.string())})

    three = {r.e for r in ngrams.select("ngrams", "counts").mapInArrow(endings, "e string").toLocalIterator()}
    one = _smoothed({e[-2:] for e in three}, {})
    short = one | _smoothed({e for e in three if len(e) == 3}, one)
    shared = ngrams.sparkSession.sparkContext.broadcast(short)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, counts in _unpacked(batch):
                found, logs = log_ratios(names, counts, shared.value)
                yield pa.RecordBatch.from_arrays([pa.array(map(ngram_key, found), pa.int64()), *(pa.array(x.astype(np.float32)) for x in logs)],
                                                 ["key", "log", "log_fit"])

    return ngrams.select("ngrams", "counts").mapInArrow(compared, "key long, log float, log_fit float").toArrow()


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with their ``toxic`` of ``labels`` ``(doc_id, toxic)``: 1, 0, or null without a label.

    The labels of 32 neighbouring ids share one number, two bits each.  Texts
    therefore stay where they are up to a large number of labels, and are
    shuffled only when even these numbers are too many for Spark to broadcast.
    """
    def block(doc_id):
        return F.shiftright(doc_id.cast("long"), 5)

    def bit(doc_id):
        return (F.pmod(doc_id.cast("long"), F.lit(32)) * 2).cast("int")

    at = F.col("doc_id")
    mark = F.when(F.col("toxic") == 0, 1).otherwise(2).cast("long")
    # Stored, the numbers have a known size, which Spark checks before it broadcasts them.
    marks = stored(labels.groupBy(block(at).alias("_block")).agg(F.bit_or(F.call_function("shiftleft", mark, bit(at))).alias("_marks")),
                   "toxicity-labels")
    found = F.call_function("shiftright", F.col("_marks"), bit(at)).bitwiseAND(3)
    return (docs.join(marks, block(at) == F.col("_block"), "left")
            .withColumn("toxic", F.when(found >= 2, 1).when(found == 1, 0)).drop("_block", "_marks"))


def learn(docs: DataFrame, labels: DataFrame) -> LikelihoodRatio:
    """Learn from all of ``docs`` ``(doc_id, text)``, with or without a label in ``labels``.

    Every text counts for the shared probabilities, every labelled one for its
    class.  The logistic curve is fitted to at most ``MAX_CURVE_ROWS``
    documents of each class, under models that leave these out.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    part = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(5)) == 0)
    chosen = [part.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_CURVE_ROWS) for c in (0, 1)]
    curve = stored(chosen[0].unionByName(chosen[1]), "toxicity-curve")
    in_curve = F.broadcast(curve.select("doc_id", F.lit(True).alias("in_curve")))
    parts = (with_labels(docs, labels).join(in_curve, "doc_id", "left").select("text", "toxic", "in_curve")
             .mapInArrow(_count_ngrams, "part string, ngrams binary, counts binary"))
    table = _ratio_table(stored(parts.repartition("part").mapInArrow(_merged, parts.schema), "toxicity-ngrams"))
    keys, logs, fit = (table[c].to_numpy() for c in ("key", "log", "log_fit"))
    model = LikelihoodRatio(keys, logs)
    shared = docs.sparkSession.sparkContext.broadcast(vars(LikelihoodRatio(keys, fit)))
    found = (docs.join(F.broadcast(curve), "doc_id")
             .select(_ratio_column(shared, lambda _, r: r)("text").alias("r"), "toxic").toPandas())
    model.calibrate(found["r"].clip(lower=-10).to_numpy(float), found["toxic"].to_numpy(float))
    return model


def toxicity(docs: DataFrame, labels: DataFrame, learn_from=None, output: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``output``: the probability that its text is toxic.

    ``labels`` has ``doc_id``, a whole number, and ``toxic`` (1, 0 or null); ``learn_from`` is a
    condition on ``doc_id`` for documents that may be learnt from.  Every row
    and column of ``docs`` is kept, except a former column named ``output``.
    Null and empty texts get the lowest score.  Without labels of both
    classes, the score follows an untrained curve.
    """
    texts = docs.select("doc_id", "text")
    if learn_from is not None:
        texts, labels = texts.where(learn_from), labels.where(learn_from)
    model = learn(texts, labels)
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    return docs.withColumn(output, _ratio_column(shared, lambda m, r: m.probability(r))("text"))
