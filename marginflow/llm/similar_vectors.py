"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Vectors are scaled to length one and turned into the axes of largest spread
(the eigenvectors of their second moments), so that a few leading dimensions
hold most of a dot product.  Two tiles of vectors are compared dimension block
by dimension block: the part still missing is at most the product of both
suffix norms, and a pair is dropped as soon as even that bound cannot reach
the threshold.  What remains is decided on the original numbers.

Tiles lie along the first axis.  Unit vectors with cosine ``c`` differ by at
most ``sqrt(2 - 2c)`` there, so only equal and neighbouring strips meet.  A
crowded strip is cut into more tiles, never capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.components import connected_components, saved

TILE_ROWS = 2_000
#: Dimensions added between two bound tests.
STEPS = (8, 16, 32)


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors of an array column as doubles, and their row numbers.

    The most frequent length counts as the table's dimension; null vectors,
    other lengths, null or non-finite components and zero vectors are left out.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.asarray(column.value_lengths().fill_null(-1))
    rows, found = [], []
    for size in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == size)
        values = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        rows.append(at)
        found.append(values.reshape(-1, size))
    if not rows:
        return np.empty((0, 1)), np.empty(0, np.int64)
    widest = max(x.shape[1] for x in found)
    # Missing trailing components are zeros: they add nothing to a dot product.
    full = np.concatenate([np.pad(x, ((0, 0), (0, widest - x.shape[1]))) for x in found])
    rows = np.concatenate(rows)
    usable = np.isfinite(full).all(1) & (full != 0).any(1)
    return full[usable], rows[usable]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def similar_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors whose dot product reaches ``cosine``."""
    width = left.shape[1]
    a, b = left @ axes[:width], right @ axes[:width]
    slack = cosine - 1e-9
    ends = [e for e in STEPS if e < a.shape[1]]
    rest = lambda x, e: np.sqrt(np.maximum((x[:, e:] ** 2).sum(1), 0))
    first = ends[0] if ends else a.shape[1]
    part = a[:, :first] @ b[:, :first].T
    if ends:
        i, j = np.nonzero(part + rest(a, first)[:, None] * rest(b, first)[None, :] >= slack)
    else:
        i, j = np.nonzero(part >= slack)
    dots = part[i, j]
    for start, end in zip(ends, [*ends[1:], a.shape[1]], strict=True):
        dots = dots + np.einsum("ij,ij->i", a[i, start:end], b[j, start:end])
        open_ = dots + (rest(a, end)[i] * rest(b, end)[j] if end < a.shape[1] else 0) >= slack
        i, j, dots = i[open_], j[open_], dots[open_]
    exact = np.einsum("ij,ij->i", left[i], right[j]) >= cosine
    return i[exact], j[exact]


def spread_axes(vectors: DataFrame) -> np.ndarray:
    """Orthogonal axes by falling spread, from the second moments of all vectors.

    Each batch adds one matrix; Spark sums them cell by cell, so what reaches
    the driver is one square matrix of the dimension, whatever the rows.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            found, _ = _matrix(batch.column("embedding"))
            if len(found):
                unit = _unit(found)
                size = max(unit.shape[1], len(total))
                grown = np.zeros((size, size))
                grown[: len(total), : len(total)] = total
                grown[: unit.shape[1], : unit.shape[1]] += unit.T @ unit
                total = grown
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], ["i", "j", "v"])

    cells = vectors.select("embedding").mapInArrow(moments, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    cells = cells.toPandas()
    if cells.empty:
        return np.eye(1)
    size = int(cells["i"].max()) + 1
    square = np.zeros((size, size))
    square[cells["i"], cells["j"]] = cells["v"]
    return np.linalg.eigh(square)[1][:, ::-1].copy()


def similar_vector_components(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links and component of every vector.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Two rows are
    linked when their labels are equal and not null and the cosine of their
    embeddings, in double precision, is at least ``cosine``.  Null and zero
    vectors and vectors with null or non-finite components have no links.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly; each copy counts), ``component_id`` (smallest ``vec_id``
    reachable, itself included) and ``kept``.
    """
    axes = spread_axes(vectors)
    strip = math.sqrt(max(2 - 2 * cosine, 1e-12)) + 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = _matrix(batch.column("embedding"))
            at = np.zeros(batch.num_rows)
            if len(found):
                at[rows] = np.floor((_unit(found) @ axes[: found.shape[1], 0] + 1) / strip)
            usable = np.zeros(batch.num_rows, bool)
            usable[rows] = True
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("vec_id", "embedding", "label")] + [pa.array(at.astype(np.int32)), pa.array(usable)],
                ["vec_id", "embedding", "label", "strip", "usable"],
            )

    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    placed = given.mapInArrow(place, "vec_id long, embedding array<double>, label string, strip int, usable boolean")
    # Copies collapse into one node, named by its content, that carries their number.
    key = F.xxhash64("label", "embedding")
    placed = saved(placed.withColumn("node", F.when(F.col("usable") & F.col("label").isNotNull(), key)))
    nodes = saved(
        placed.where("node is not null").groupBy("node")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("strip").alias("strip"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    )
    strips = nodes.groupBy("label", "strip").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    beside = Window.partitionBy("label").orderBy("strip").rangeBetween(1, 1)
    before = Window.partitionBy("label").orderBy("strip").rangeBetween(-1, -1)
    strips = strips.withColumn("above", F.coalesce(F.max("tiles").over(beside), F.lit(0))).withColumn(
        "below", F.coalesce(F.max("tiles").over(before), F.lit(0))
    )
    # Every pair of tiles in reach of each other is one task; a tile goes to all its tasks.
    dealt = (
        nodes.join(strips, ["label", "strip"])
        .withColumn("tile", F.pmod(F.xxhash64("node", F.lit(5)), F.col("tiles")).cast("int"))
        .withColumn(
            "task",
            F.explode(
                F.expr(
                    """concat(
                    transform(sequence(0, tiles - 1), t -> struct(strip AS s, least(tile, t) AS t, strip AS s2, greatest(tile, t) AS t2)),
                    transform(if(above > 0, sequence(0, above - 1), array()), t -> struct(strip AS s, tile AS t, strip + 1 AS s2, cast(t as int) AS t2)),
                    transform(if(below > 0, sequence(0, below - 1), array()), t -> struct(strip - 1 AS s, cast(t as int) AS t, strip AS s2, tile AS t2)))"""
                )
            ),
        )
        .select("label", "task.*", "node", "copies", "strip", "tile", "embedding")
    )

    def compare(table: pa.Table) -> pa.Table:
        unit, rows = _matrix(table.column("embedding"))
        unit = _unit(unit) if len(unit) else unit
        col = lambda name: table.column(name).to_numpy()[rows]
        node, copies = col("node"), col("copies")
        first = (col("strip") == col("s")) & (col("tile") == col("t"))
        second = (col("strip") == col("s2")) & (col("tile") == col("t2"))
        left, right = np.flatnonzero(first), np.flatnonzero(second)
        same = bool((first & second).any())
        links, group = np.zeros(len(node), np.int64), np.arange(len(node))
        for at in range(0, len(left), 500):
            i, j = similar_pairs(unit[left[at : at + 500]], unit[right], axes, cosine)
            i, j = left[at : at + 500][i], right[j]
            i, j = i[i != j], j[i != j]
            np.add.at(links, i, copies[j])
            if not same:
                np.add.at(links, j, copies[i])
            while True:  # hand the smaller group number over until both ends of all links agree
                low = np.minimum(group[i], group[j])
                if (low == group[i]).all() and (low == group[j]).all():
                    break
                np.minimum.at(group, group[i], low)
                np.minimum.at(group, group[j], low)
                while (group[group] != group).any():
                    group = group[group]
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked], "head": node[group[linked]]})

    found = saved(dealt.groupBy("label", "s", "t", "s2", "t2").applyInArrow(compare, "node long, links long, head long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("head").alias("b")))
    named = (
        nodes.select("node", "vec_id", "copies").join(counts, "node", "left").join(joined, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = named.join(smallest, "component").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return (
        placed.select("vec_id", "node").join(named, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
