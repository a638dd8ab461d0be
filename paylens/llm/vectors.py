"""Near-duplicate embeddings by cosine similarity, compared in quantised tiles.

Equal vectors of a label form one class. The classes of a label are dealt into blocks, and each pair
of blocks is one task: vectors are rounded to 8-bit integers, one matrix product gives approximate
cosines, and the rounding error of each vector bounds how far off they can be. Only pairs that might
reach the threshold are recomputed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.common import mapped, row_groups, staged
from paylens.llm.components import connected_components

BLOCK = 1024  # vectors on one side of a tile
PAIRS = 1 << 17  # pairs recomputed at a time


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and the length of what rounding took from each."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix that is true where the cosine of a row of ``left`` and one of ``right`` reaches the threshold.

    With x = q + e and y = r + f, |x.y - q.r| <= |e| |y| + |q| |f| <= |e| + (1 + |e|) |f| for unit x and y."""
    norms = [np.sqrt((v * v).sum(axis=1)) for v in (left, right)]
    (q, a, e), (r, b, f) = quantised(left / norms[0][:, None]), quantised(right / norms[1][:, None])
    exact = np.float32 if left.shape[1] * 127**2 < 2**24 else np.float64  # holds every integer product sum
    near = (q.astype(exact) @ r.T.astype(exact)) * a[:, None] * b
    out = near + e[:, None] + (1 + e[:, None]) * f >= threshold - 1e-9
    i, j = np.nonzero(out)
    for at in range(0, len(i), PAIRS):
        s = slice(at, at + PAIRS)
        dots = np.einsum("ij,ij->i", left[i[s]], right[j[s]])
        out[i[s], j[s]] = dots / (norms[0][i[s]] * norms[1][j[s]]) >= threshold
    return out


def _roots(links: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each index of a symmetric link matrix."""
    root = np.full(len(links), -1)
    for k in range(len(links)):
        if root[k] < 0:
            edge = np.array([k])
            root[k] = k
            while len(edge):
                edge = np.flatnonzero(links[edge].any(axis=0) & (root < 0))
                root[edge] = k
    return root


def _tiles(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in row_groups(batches, ["label", "width", "low", "high"]):
            tile = tile.sort_by("first")
            ids, copies, block = (tile[c].to_numpy() for c in ("first", "copies", "block"))
            vectors = tile["embedding"].combine_chunks()
            vectors = vectors.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
            low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
            links = np.zeros((len(ids), len(ids)), dtype=bool)
            a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
            if len(a) and len(b):
                found = similar_pairs(vectors[a], vectors[b], threshold)
                links[np.ix_(a, b)] = found
                links[np.ix_(b, a)] |= found.T
                np.fill_diagonal(links, False)
            root = _roots(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(ids[root]), pa.array((links * copies).sum(axis=1).astype(np.int64))], ["a", "b", "links"]
            )

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and not null, they have the same number of components
    and their cosine is at least ``threshold``. n_links counts the other vectors linked directly,
    component_id is the smallest vec_id reachable, and kept marks that vector. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing. Extra columns are ignored."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    usable = F.expr(
        "vec_id is not null and label is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    )
    marks = [F.xxhash64("embedding").alias("mark_a"), F.xxhash64(F.lit(1), F.reverse("embedding")).alias("mark_b")]
    vectors = vectors.withColumn("usable", F.coalesce(usable, F.lit(False)))
    key = ["label", "mark_a", "mark_b"]
    classes = staged(
        vectors.filter("usable").select("vec_id", "embedding", "label", *marks).groupBy(*key)
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding")),
        "vector-classes",
    )
    sizes = classes.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    order = ["label", "width", "low", "high"]
    tiles = (
        classes.join(sizes, ["label", "width"])
        .withColumn("block", F.pmod(F.xxhash64("first"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("label", "width", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "first", "copies", "embedding")
        .repartition(*order).sortWithinPartitions(*order)
    )
    found = staged(mapped(tiles, _tiles(threshold), "a long, b long, links long"), "vector-links")
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    named = (
        classes.join(links, "first", "left")
        .join(connected_components(found), F.col("first") == F.col("id"), "left")
        .select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    rows = vectors.select("vec_id", F.when(F.col("usable"), F.col("label")).alias("label"), *marks)
    return rows.join(named, key, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
