"""Near duplicates among embeddings, by comparing tiles of vectors in the order of their principal components.

Vectors are turned so that the dimensions with the largest variance come
first; that changes no cosine.  A tile first multiplies only the leading
dimensions.  What the others can add is at most the product of the two
suffix norms, so most pairs are settled there, and the rest of the
dimensions is used for the few pairs that can still reach the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.llm.common import stored
from moodweave.llm.components import components

#: Vectors on each side of a tile.
TILE = 1_024
#: Vectors that the principal components are fitted on, at most; they decide the speed, not the result.
MAX_SAMPLE = 4_000
#: Share of the dimensions that is multiplied first.
LEADING = 0.25


def scaled(x: np.ndarray) -> np.ndarray:
    """The rows times powers of two that bring them near 1, so that no square overflows or vanishes; no digit changes."""
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """An orthonormal basis, largest variance first."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1].copy()


def similar_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The index pairs (i, j) with cosine(x[i], y[j]) >= ``least``."""
    norm_x, norm_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    u, v = x / norm_x[:, None] @ axes, y / norm_y[:, None] @ axes
    lead = max(1, int(u.shape[1] * LEADING))
    near = u[:, :lead] @ v[:, :lead].T
    rest = [np.linalg.norm(w[:, lead:], axis=1) for w in (u, v)]
    i, j = np.nonzero(near + np.outer(*rest) >= least - 1e-9)
    keep_i, keep_j = [i[:0]], [j[:0]]
    for at in range(0, len(i), 1 << 16):
        a, b = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
        likely = near[a, b] + np.einsum("ij,ij->i", u[a, lead:], v[b, lead:]) >= least - 1e-9
        a, b = a[likely], b[likely]
        # The cosine itself, from the vectors as given.
        exact = np.einsum("ij,ij->i", x[a], y[b]) / (norm_x[a] * norm_y[b]) >= least
        keep_i.append(a[exact])
        keep_j.append(b[exact])
    return np.concatenate(keep_i), np.concatenate(keep_j)


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` vectors, the smallest index that the links (i, j) reach."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, i, root[j])
        np.minimum.at(new, j, root[i])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least
    ``least``.  A vector that is null, zero or of null label, or holds a null
    or non-finite component, links with nothing; so do vectors of different
    length.  Equal vectors of one label are compared once and count for each
    other.  ``kept`` marks the smallest vec_id of each component.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    usable = (F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists(values, lambda v: v != 0) & F.col("label").isNotNull())
    rows = vectors.select("vec_id", "label", values.alias("embedding"), F.when(
        F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding")).alias("key"))
    rows = stored(rows, "vectors")
    distinct = stored(rows.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"),
        F.min("vec_id").alias("vec_id")).withColumn("size", F.size("embedding")), "distinct-vectors")

    axes = {}
    sample = distinct.orderBy(F.xxhash64("key")).limit(MAX_SAMPLE).select("size", "embedding").toPandas()
    for size, part in sample.groupby("size"):
        axes[size] = principal_axes(scaled(np.stack(part["embedding"])))
    shared = spark.sparkContext.broadcast(axes)

    tiles = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    tile = F.pmod(F.xxhash64("key", F.lit(1)), F.col("tiles")).cast("int").alias("tile")
    placed = (distinct.join(tiles, ["label", "size"]).select("label", "size", "key", "copies", "embedding", tile, other)
              .withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other")}))

    def compared(part: pa.Table) -> pa.Table:
        data = scaled(np.array(part["embedding"].combine_chunks().values, float).reshape(part.num_rows, -1))
        key, copies = part["key"].to_numpy(), part["copies"].to_numpy()
        first = part["tile"].to_numpy() == part["i"][0].as_py()
        x = np.flatnonzero(first)
        y = x if first.all() else np.flatnonzero(~first)
        basis = shared.value.get(data.shape[1], np.eye(data.shape[1]))
        i, j = similar_pairs(data[x], data[y], basis, least)
        i, j = x[i], y[j]
        if first.all():
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(key)) + np.bincount(j, copies[i], len(key))
        root, found = _roots(len(key), i, j), np.flatnonzero(links)
        return pa.table({"key": pa.array(key[found], pa.int64()), "root": pa.array(key[root[found]], pa.int64()),
                         "links": pa.array(links[found].astype(np.int64), pa.int64())})

    links = stored(placed.groupBy("label", "size", "i", "j").applyInArrow(compared, "key long, root long, links long"), "vector-links")
    joined = components(links.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "key")
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    known = stored(distinct.select("key", "vec_id", "copies").join(joined, "key", "left").join(counts, "key", "left").select(
        "key", "vec_id", F.coalesce("component", "key").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-groups")
    least_id = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = stored(known.join(least_id, "component").select("key", "n_links", "component_id"), "vector-components")
    found = rows.select("vec_id", "key").join(known, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
