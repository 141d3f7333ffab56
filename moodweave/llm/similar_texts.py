"""Groups of texts whose shingle sets are similar, by a size-aware heavy-light join.

Small sets enumerate their subsets of the size that any partner must share,
and meet where a subset is equal.  Large sets are scanned through inverted
lists of single shingles: the rarest ones of each set, so many that two
similar sets have one of them in common.  A set is small while its subsets
cost less than its list entries.

Short lists give pairs of texts, which are compared one by one.  Long lists
come from crowds of near copies; a crowd is compared inside tasks, in blocks,
where a text that is linked already is not compared again with its group, so
that no task writes more rows than it has texts.

Shingles are 48-bit hashes and sets 64-bit hashes; apart from their
collisions, links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.llm.common import slices, stored, values
from moodweave.llm.components import components
from moodweave.llm.shingles import mix, packed, shingle_set, unpacked
from moodweave.operators.neighbours import spread

#: What a list entry costs, in subsets: it is compared with others of its list.
ENTRY_COST = 8
#: Sets in a list whose pairs are written out; longer lists become crowds.
SHORT_LIST = 64
#: Sets of a crowd that are compared in one task with each other, or with as many others.
BLOCK = 2_048
#: The shingle frequencies are counted in this many cells (a power of two), whatever the input.
CELLS = 1 << 20
SEGMENT = 1 << 14
#: A set's profile counts its shingles in this many bytes; two profiles bound what the sets share.
PROFILE = 128


class Threshold:
    """Jaccard similarity of at least ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent

    def similar(self, shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (a + b - shared)

    def overlap(self, size: int) -> int:
        """Shingles that a set shares with any similar one that is not smaller than ``size``."""
        return -(-self.percent * size // 100)

    def subset_sizes(self, size: int) -> list[int]:
        """The overlaps with partners from this size up to the largest possible one."""
        return sorted({self.overlap(b) for b in range(size, 100 * size // self.percent + 1)})

    def entries(self, size: int) -> int:
        return size - self.overlap(size) + 1

    def small(self) -> int:
        """The largest size whose subsets cost less than its list entries."""
        size = 1
        while sum(comb(size + 1, c) for c in self.subset_sizes(size + 1)) <= ENTRY_COST * self.entries(size + 1):
            size += 1
        return size


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) & np.uint64(CELLS - 1)).astype(np.int64)


def _profile_counts(shingles: np.ndarray) -> np.ndarray:
    return np.bincount(_cells(shingles) % PROFILE, minlength=PROFILE)


def profile(shingles: np.ndarray) -> bytes | None:
    """How many shingles fall in each part of the hash range; null if a part has too many for a byte."""
    counts = _profile_counts(shingles)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, mark, n, set (its hash; null if empty), profile and shingles of each row ``(doc_id, mark, text)``.

    Copies within a partition have null profiles and shingles after the first.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        seen: set[int] = set()
        for batch in slices(batches):
            sizes, keys, data, profiles = [], [], [], []
            for text in batch["text"].to_pylist():
                s = shingle_set(text, width)
                d = packed(s)
                key = xxh3_64_intdigest(d) - (1 << 63) if len(s) else None
                sizes.append(len(s))
                keys.append(key)
                new = key is not None and key not in seen
                data.append(d if new else None)
                profiles.append(profile(s) if new else None)
                seen.add(key)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["mark"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(profiles, pa.binary()), pa.array(data, pa.binary())],
                ["doc_id", "mark", "n", "set", "profile", "shingles"])

    return docs.select("doc_id", "mark", "text").mapInArrow(
        made, f"doc_id {kind}, mark long, n long, set long, profile binary, shingles binary")


def shingle_frequencies(sets: DataFrame) -> np.ndarray:
    """How many sets have a shingle in each cell; the table has ``CELLS`` numbers at any input size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.uint32)
        for batch in slices(batches):
            cells = _cells(unpacked(b"".join(batch["shingles"].to_pylist())))
            total += np.bincount(cells, minlength=CELLS).astype(np.uint32)
        parts = total.reshape(-1, SEGMENT)
        yield pa.RecordBatch.from_pydict({"segment": pa.array(range(len(parts)), pa.int32()),
                                          "counts": pa.array([p.tobytes() for p in parts], pa.binary())})

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.uint32).astype(np.uint64) for c in part["counts"].to_pylist())
        return pa.table({"segment": part["segment"][:1].cast(pa.int32()),
                         "counts": pa.array([np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()], pa.binary())})

    rows = (sets.select("shingles").mapInArrow(count, "segment int, counts binary")
            .groupBy("segment").applyInArrow(add, "segment int, counts binary").collect())
    out = np.zeros((CELLS // SEGMENT, SEGMENT), np.uint32)
    for segment, counts in rows:
        out[segment] = np.frombuffer(counts, np.uint32)
    return out.ravel()


def _entries(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """The list entries (token, set, n) of all sets: subsets of small ones, rare shingles of large ones."""
    frequencies = sets.sparkSession.sparkContext.broadcast(shingle_frequencies(sets))
    small = threshold.small()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequencies.value
        for batch in slices(batches):
            tokens, sizes = [], []
            for n, data in zip(batch["n"].to_pylist(), batch["shingles"].to_pylist(), strict=True):
                shingles, found = unpacked(data), []
                if n <= small:
                    for size in threshold.subset_sizes(n):
                        rows = np.array(list(combinations(shingles, size)), np.uint64)
                        found.append(mix(mix(rows).sum(axis=1, dtype=np.uint64) + np.uint64(size)) >> np.uint64(1))
                if 100 * n // threshold.percent > small:
                    rare = np.argsort(often[_cells(shingles)], kind="stable")[:threshold.entries(n)]
                    found.append(shingles[rare])
                tokens.append(np.concatenate(found).astype(np.int64))
                sizes.append(len(tokens[-1]))
            yield pa.RecordBatch.from_pydict({
                "token": pa.array(np.concatenate(tokens) if tokens else np.empty(0, np.int64)),
                "set": pa.array(np.repeat(batch["set"].to_numpy(zero_copy_only=False), sizes).astype(np.int64)),
                "n": pa.array(np.repeat(batch["n"].to_numpy(zero_copy_only=False), sizes).astype(np.int32))})

    return sets.select("set", "n", "shingles").mapInArrow(listed, "token long, set long, n int")


def _scan(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Walks the lists: (a, b, crowd) for each pair of a short list, and to the first set of a long one."""

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token, members, first = None, {}, None  # the open list; ``first`` once it is long
        pairs: set[tuple[int, int, bool]] = set()

        def rows() -> pa.RecordBatch:
            found = sorted(pairs)
            pairs.clear()
            return pa.RecordBatch.from_arrays([pa.array([p[0] for p in found], pa.int64()), pa.array([p[1] for p in found], pa.int64()),
                                               pa.array([p[2] for p in found], pa.bool_())], ["a", "b", "crowd"])

        def end() -> None:
            for (a, m), (b, n) in combinations(members.items(), 2):
                if 100 * min(m, n) >= threshold.percent * max(m, n):
                    pairs.add((min(a, b), max(a, b), False))

        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = batch["token"].to_numpy()
            same = tokens[1:] == tokens[:-1]
            # Single entries meet nobody; only the batch's edges may continue in another batch.
            keep = np.flatnonzero(np.r_[True, same] | np.r_[same, True])
            part = batch.take(pa.array(keep))
            for t, s, n in zip(*(part[c].to_pylist() for c in ("token", "set", "n")), strict=True):
                if t != token:
                    if len(members) > 1 and first is None:
                        end()
                    token, members, first = t, {}, None
                if first is None:
                    members[s] = n
                    if len(members) > SHORT_LIST:
                        first = min(members)
                        pairs.update((first, m, True) for m in members if m != first)
                elif s != first:
                    pairs.add((first, s, True))
            if len(pairs) > 100_000:
                yield rows()
        if len(members) > 1 and first is None:
            end()
        yield rows()

    return entries.repartition("token").sortWithinPartitions("token").mapInArrow(walked, "a long, b long, crowd boolean").distinct()


def _only(sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set, shingles), each once, of the ``wanted`` sets and a few others.

    A bit table of fixed size leaves most others out before anything is moved.
    """
    bits = 1 << 23
    place = F.pmod(F.xxhash64("set"), F.lit(bits))
    rows = (wanted.select(place.alias("place")).selectExpr("cast(place div 32 AS int) AS word", "shiftleft(1L, cast(place % 32 AS int)) AS bit")
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(bits // 32, np.uint32)
    table[rows["word"].to_numpy(int)] = rows["bits"].to_numpy(np.uint64)
    shared = sets.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def maybe(places: pa.Array) -> pa.Array:
        p = places.to_numpy().astype(np.int64)
        return pa.array((shared.value[p // 32] >> (p % 32).astype(np.uint32)) & 1 == 1)

    return sets.where(maybe(place)).groupBy("set").agg(F.first("shingles").alias("shingles"))


def _compare_pairs(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """The pairs (a, b) whose sets are similar: first by their profiles, then by all shingles."""

    @F.arrow_udf("boolean")
    def likely(a: pa.Array, b: pa.Array, m: pa.Array, n: pa.Array) -> pa.Array:
        known = np.array([x is not None and y is not None for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], bool)
        x, y = (np.frombuffer(b"".join(v or bytes(PROFILE) for v in c.to_pylist()), np.uint8).reshape(-1, PROFILE) for c in (a, b))
        most = np.minimum(x, y).sum(axis=1, dtype=np.int64)
        return pa.array(~known | threshold.similar(most, m.to_numpy(), n.to_numpy()))

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(values(a), values(b), strict=True):
            x, y = unpacked(x), unpacked(y)
            both = np.sort(np.concatenate([x, y]))
            out.append(bool(threshold.similar(int((both[1:] == both[:-1]).sum()), len(x), len(y))))
        return pa.array(out, pa.bool_())

    def both_sides(pairs: DataFrame, data: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(data.select(F.col("set").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in data.columns if c != "set")), side)
        return pairs

    profiles = sets.groupBy("set").agg(F.first("n").alias("n"), F.first("profile").alias("profile"))
    near = both_sides(pairs, profiles).where(likely("profile_a", "profile_b", "n_a", "n_b")).select("a", "b")
    near = stored(near, "likely-pairs")
    data = _only(sets, near.select(F.explode(F.array("a", "b")).alias("set")))
    return both_sides(near, data).where(similar("shingles_a", "shingles_b")).select("a", "b")


def linked_within(keys: list[int], shingles: list[np.ndarray], threshold: Threshold) -> list[tuple[int, int]]:
    """Links that connect the similar sets among these, at most one for each set.

    Only sets whose profiles allow a link are compared by their shingles.
    """
    sizes = np.array([len(s) for s in shingles])
    _, flat = np.unique(np.concatenate(shingles), return_inverse=True)
    numbers = np.split(flat, np.cumsum(sizes)[:-1])
    mark = np.zeros(flat.max() + 1, bool)
    profiles = np.array([_profile_counts(s) for s in shingles], np.int32)
    left, near = np.arange(len(keys)), profiles  # the sets without a link, and their profiles
    links = []
    while len(left):
        group, left, near = [left[0]], left[1:], near[1:]
        while group and len(left):
            i = group.pop()
            most = np.minimum(near, profiles[i]).sum(axis=1, dtype=np.int64)
            at = np.flatnonzero(threshold.similar(most, sizes[left], sizes[i]))
            if not len(at):
                continue
            likely = left[at]
            mark[numbers[i]] = True
            starts = np.cumsum(sizes[likely]) - sizes[likely]
            shared = np.add.reduceat(mark[np.concatenate([numbers[j] for j in likely])], starts, dtype=np.int64)
            mark[numbers[i]] = False
            similar = threshold.similar(shared, sizes[likely], sizes[i])
            group.extend(likely[similar])
            links.extend((keys[i], keys[j]) for j in likely[similar])
            left, near = np.delete(left, at[similar]), np.delete(near, at[similar], axis=0)
    return links


def _compare_crowds(stars: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Links (a, b) that connect the similar sets of each crowd."""
    crowds = components(stars)
    sizes = crowds.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Block i meets every block j in the task (i, j) or (j, i).
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = (crowds.join(sizes, "component").withColumn("block", block).select("component", "node", "blocks", "block", others)
              .where("blocks = 1 or block <> other")
              .select("component", F.col("node").alias("set"), F.least("block", "other").alias("i"),
                      F.greatest("block", "other").alias("j")))

    def linked(part: pa.Table) -> pa.Table:
        rows = part.to_pydict()
        links = linked_within(rows["set"], [unpacked(d) for d in rows["shingles"]], threshold)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    data = _only(sets, crowds.select(F.col("node").alias("set")))
    return spread(placed.join(data, "set"), ["component", "i", "j"]).groupBy("component", "i", "j").applyInArrow(linked, "a long, b long")


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, mark, n_shingles, component_id, is_first) of each row of ``docs`` (doc_id, text).

    Texts link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` / 100; component_id is the smallest
    doc_id that links reach.  Texts without words, and null texts, link with
    nothing.  ``mark`` is a hash of doc_id and text, and ``is_first`` is true
    for the rows with one mark in each component: the smallest doc_id, then
    the smallest mark; rows that are equal in both share it.
    """
    threshold = Threshold(percent)
    marked = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("mark"), "text")
    every = stored(shingle_sets(marked, width), "shingle-sets")
    sets = every.where("shingles is not null")
    found = stored(_scan(_entries(sets, threshold), threshold), "similar-candidates")
    pairs = _compare_pairs(found.where("not crowd").select("a", "b"), sets, threshold)
    links = pairs.unionByName(_compare_crowds(found.where("crowd").select("a", "b"), sets, threshold))
    joined = components(links).withColumnRenamed("node", "set")

    # One row for each set, so that the many rows of one text meet in partial sums only.
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark"))
    texts = every.where("n > 0").groupBy("set").agg(least.alias("least")).join(joined, "set", "left")
    texts = stored(texts.select("set", F.coalesce("component", "set").alias("component"), "least"), "similar-sets")
    groups = texts.groupBy("component").agg(F.min("least").alias("first"))
    reached = stored(texts.join(groups, "component").select("set", "first"), "similar-groups")
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark")
    rows = every.select("doc_id", "mark", "n", "set").join(reached, "set", "left").withColumn("first", F.coalesce("first", own))
    return rows.select("doc_id", "mark", F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"),
                       (F.col("mark") == F.col("first.mark")).alias("is_first"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar texts; all columns stay.

    Texts without words are not similar to any other and stay, repeated rows
    of them included.
    """
    found = similar_texts(docs, width, percent)
    extra = found.where("n_shingles > 0").groupBy("mark").agg(
        F.max("is_first").alias("kept"), F.count("*").alias("copies")).where("not kept or copies > 1")
    name = "_mark"
    while name in docs.columns:
        name = "_" + name
    extra = stored(extra.withColumnRenamed("mark", name), "similar-dropped")
    marked = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    single = marked.join(extra.select(name), name, "left_anti")
    repeated = marked.join(extra.where("kept").select(name), name, "left_semi").dropDuplicates([name])
    return single.unionByName(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])
