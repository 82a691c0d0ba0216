"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to 16 dimensions and each half is rounded to the
nearest point of the E8 lattice, the densest packing in eight dimensions, whose cells are
nearly round. Vectors at a small angle fall into the same pair of cells or, in one half,
into neighbouring ones. Several tables with projections of their own make it unlikely that
a pair is missed in all of them. Pairs found are checked by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.graph import checkpointed, connected_components, parquet_table

TABLES = 8
NEIGHBOURS = 8
"""Lattice cells next to a vector's own that are looked up in each half."""
SCALE = 0.5
"""Lattice units per unit of the projection (a vector's length being one)."""
SKETCH_BITS = 24
"""Sign sketches of 64 bits that differ in more bits are not compared further; at a cosine
of 0.9 they differ in 9 on average, with a standard deviation below 3."""


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Nearest lattice point of each row (n x 8): integer coordinates with an even sum, or
    the same moved by one half."""

    def even(y: np.ndarray) -> np.ndarray:
        whole = np.rint(y)
        miss = y - whole
        odd = np.flatnonzero(whole.sum(axis=1) % 2)
        worst = np.abs(miss[odd]).argmax(axis=1)
        whole[odd, worst] += np.where(miss[odd, worst] >= 0, 1, -1)
        return whole

    a, b = even(points), even(points - 0.5) + 0.5
    closer = ((points - a) ** 2).sum(axis=1) <= ((points - b) ** 2).sum(axis=1)
    return np.where(closer[:, None], a, b)


@cache
def shortest_vectors() -> np.ndarray:
    """The 240 steps from a lattice point to the points next to it."""
    steps = []
    for i, j in combinations(range(8), 2):
        for signs in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[[i, j]] = signs
            steps.append(step)
    steps += [np.array(s) for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(steps)


@cache
def _projections(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.default_rng(width)
    return draw.normal(size=(TABLES, 2, width, 8)) * SCALE, draw.uniform(0, 2, (TABLES, 2, 8)), draw.normal(size=(width, 64))


def _cell_ids(points: np.ndarray, salt: int) -> np.ndarray:
    """One 64-bit hash for the coordinates in the last axis."""
    with np.errstate(over="ignore"):
        result = np.full(points.shape[:-1], salt + 1, np.uint64)
        for k in range(8):
            result = (result ^ (2 * points[..., k]).astype(np.int64).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            result ^= result >> np.uint64(29)
    return result


def lattice_keys(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys (uint64, n x TABLES x (1 + 2 NEIGHBOURS)) of unit vectors, each table's own cell
    first, and their sign sketches (uint64)."""
    projections, shifts, planes = _projections(unit.shape[1])
    keys = []
    for t in range(TABLES):
        own, around = [], []
        for half in range(2):
            y = unit @ projections[t, half] + shifts[t, half]
            cell = nearest_e8(y)
            order = np.argpartition(-(y - cell) @ shortest_vectors().T, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
            own.append(_cell_ids(cell, 2 * t + half))
            around.append(_cell_ids(cell[:, None] + shortest_vectors()[order], 2 * t + half))
        mixed = lambda a, b: a * np.uint64(3) + b
        keys.append(np.column_stack([mixed(own[0], own[1]), mixed(around[0], own[1][:, None]), mixed(own[0][:, None], around[1])]))
    sketch = np.packbits(unit @ planes > 0, axis=1).view(np.uint64)[:, 0]
    return np.stack(keys, axis=1), sketch


def unit_vectors(vectors: list[list[float | None] | None]) -> list[np.ndarray | None]:
    """Vectors scaled to length one; None for those that are null, empty, zero or not finite."""
    result = []
    for vector in vectors:
        usable = vector is not None and len(vector) > 0 and None not in vector
        x = np.array(vector if usable else [0.0], np.float64)
        largest = np.abs(x).max()
        if not np.isfinite(largest) or largest == 0:
            result.append(None)
        else:
            x = x / largest
            result.append(x / np.sqrt(x @ x))
    return result


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            ids, unit = batch.column(0).to_numpy()[at : at + 2000], unit_vectors(batch.column(1).slice(at, 2000).to_pylist())
            for width in {len(x) for x in unit if x is not None}:
                rows = np.array([i for i, x in enumerate(unit) if x is not None and len(x) == width])
                keys, sketch = lattice_keys(np.array([unit[i] for i in rows]))
                each = keys.shape[1] * keys.shape[2]
                own = np.zeros(keys.shape, bool)
                own[:, :, 0] = True
                yield pa.record_batch({
                    "id": pa.array(np.repeat(ids[rows], each)), "key": pa.array(keys.ravel().view(np.int64)),
                    "sketch": pa.array(np.repeat(sketch.view(np.int64), each)), "own": pa.array(own.ravel()),
                })


def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    """Cosine of two columns of usable vectors, in double precision."""
    left, right = unit_vectors(a.to_pylist()), unit_vectors(b.to_pylist())
    return pa.array([float(x @ y) if len(x) == len(y) else 0.0 for x, y in zip(left, right)], pa.float64())


def near_pairs(vectors: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of ids, a < b, found through the lattice whose cosine is at least ``least``.
    ``vectors`` has id (unique) and embedding; unusable vectors are in no pair."""
    keys = checkpointed(vectors.select("id", "embedding").mapInArrow(_keys, "id long, key long, sketch long, own boolean"))
    stored = keys.where("own").select("key", F.col("id").alias("id2"), F.col("sketch").alias("sketch2"))
    met = keys.join(stored, "key").where(
        (F.bit_count(F.col("sketch").bitwiseXOR(F.col("sketch2"))) <= SKETCH_BITS)
        & ((F.col("own") & (F.col("id") < F.col("id2"))) | (~F.col("own") & (F.col("id") != F.col("id2"))))
    )
    pairs = met.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()
    left = vectors.select(F.col("id").alias("a"), F.col("embedding").alias("x"))
    right = vectors.select(F.col("id").alias("b"), F.col("embedding").alias("y"))
    similarity = F.arrow_udf(cosine, "double")
    return pairs.join(left, "a").join(right, "b").where(similarity("x", "y") >= least).select("a", "b")


def embedding_groups(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors with a cosine of at least ``least``
    that were found), component_id (smallest vec_id reachable by links) and kept (whether it
    is that one).

    ``vectors`` needs vec_id (unique) and embedding (array of numbers); other columns are
    ignored. Equal vectors are compared once and link with each other. Vectors that are null,
    empty or zero or hold null or non-finite components link with nothing.
    """
    wide = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    alike = checkpointed(
        wide.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    pairs = checkpointed(near_pairs(alike, least))
    both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = alike.select(F.col("id").alias("b"), "copies")
    linked = both.join(copies, "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    roots = checkpointed(connected_components(pairs))
    smallest = roots.groupBy("root").agg(F.min("node").alias("first"))
    placed = roots.join(smallest, "root").select(F.col("node").alias("id"), "first")
    classes = alike.join(linked, "id", "left").join(placed, "id", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("first", "id").alias("first")
    )
    found = wide.where(usable).join(classes, "embedding").select("vec_id", "n_links", F.col("first").alias("component_id"))
    alone = wide.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all ``embeddings`` with a cosine of 0.9 or more."""
    return embedding_groups(parquet_table(spark, folder, "embeddings"), 0.9)
