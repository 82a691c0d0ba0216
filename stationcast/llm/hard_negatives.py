"""Hard negatives for contrastive training, by threshold joins on embeddings.

For every anchor the join looks for the rows whose score lies in a window, best first. It begins
with a high threshold and lowers it for those windows that did not fill. Scores are added up
dimension by dimension, those with large components first: a pair is given up once the norms of
what remains can't lift it to the threshold, and dimensions that these norms cover are left out
of the index altogether and looked up for the few pairs that are still open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.graph import checkpointed

REACH = (0.25, 0.5, 1.0)
"""How far down its window, from where it starts, a threshold is in each round."""
ANCHOR_BYTES = 1 << 24
"""Anchors sent to the executors at once have at most about this many bytes of components."""
PAIRS_AT_ONCE = 1 << 21
"""Pairs of rows and anchors whose scores are added up at once."""
DIMENSIONS_AT_ONCE = 16
"""Dimensions added to the scores between two looks at the remaining norms."""
FEW_PAIRS = 0.02
"""Share of open pairs from which on the remaining dimensions are looked up for these alone."""


def whole_components(vectors: pa.Array, scale: float, width: int = 0) -> np.ndarray:
    """floor(scale * x) of every component, a row per vector; shorter vectors end in zeros."""
    sizes = np.diff(np.asarray(vectors.offsets)) if len(vectors) else np.zeros(0, int)
    table = np.zeros((len(vectors), max(width, sizes.max(initial=0))))
    table[np.arange(table.shape[1]) < sizes[:, None]] = np.floor(np.asarray(vectors.flatten(), np.float64) * scale)
    return table


def pairs_from(rows: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, score) of all pairs whose inner product is at least the anchor's ``least``.

    All components are whole numbers. Products of up to 53 bits are added as floating-point
    numbers, which is exact and fast, others as 64-bit integers.
    """
    order = np.argsort(-(anchors**2).sum(axis=0), kind="stable")
    rows, anchors = rows[:, order], anchors[:, order]
    width = rows.shape[1]
    if np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * width >= 2.0**53:
        rows, anchors = rows.astype(np.int64), anchors.astype(np.int64)
    scores, at, still = np.zeros((len(rows), len(anchors)), rows.dtype), 0, None
    while at < width:
        scores += rows[:, at : at + DIMENSIONS_AT_ONCE] @ anchors[:, at : at + DIMENSIONS_AT_ONCE].T
        at += DIMENSIONS_AT_ONCE
        rest = [np.sqrt((part[:, at:].astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-9) for part in (rows, anchors)]
        still = scores + np.outer(*rest) >= least
        if np.count_nonzero(still) <= FEW_PAIRS * still.size:
            break
    row, anchor = np.nonzero(scores >= least if still is None else still)
    found = scores[row, anchor] + np.einsum("ij,ij->i", rows[row, at:], anchors[anchor, at:])
    found = found.astype(np.int64)
    enough = found >= least[anchor]
    return row[enough], anchor[enough], found[enough]


def best_of(window: np.ndarray, score: np.ndarray, row_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each window: higher scores first, then smaller ids."""
    order = np.lexsort((row_id, -score, window))
    own = window[order]
    first = np.searchsorted(own, own)
    return order[np.arange(len(own)) - first < k]


def _search(sent, same_label: bool, k: int, scale: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best ``k`` rows that these batches have for each window of the broadcast anchors."""
    asked = sent.value
    anchors = whole_components(pa.array([a["embedding"] for a in asked], pa.list_(pa.float64())), scale)
    anchor_id, label = (np.array([a[name] for a in asked], np.int64) for name in ("anchor_id", "label"))
    most_windows = max(len(a["windows"]) for a in asked)
    nothing = np.iinfo(np.int64)  # an anchor with fewer windows has some that no score lies in
    low, high = np.full((most_windows, len(asked)), nothing.max), np.full((most_windows, len(asked)), nothing.min)
    key = np.zeros(low.shape, np.int64)
    for k_anchor, a in enumerate(asked):
        for w, window in enumerate(a["windows"]):
            key[w, k_anchor], low[w, k_anchor], high[w, k_anchor] = window["key"], window["least"], window["most"]
    best = np.zeros((3, 0), np.int64)  # window, score, id
    for batch in batches:
        table = whole_components(batch.column("embedding"), scale, anchors.shape[1])
        if table.shape[1] > anchors.shape[1]:
            anchors = np.pad(anchors, ((0, 0), (0, table.shape[1] - anchors.shape[1])))
        ids, labels = (np.asarray(batch.column(name), np.int64) for name in ("id", "label"))
        step = max(1, PAIRS_AT_ONCE // len(asked))
        for start in range(0, len(table), step):
            row, anchor, score = pairs_from(table[start : start + step], anchors, low.min(axis=0))
            row += start
            fits = (labels[row] == label[anchor]) == same_label
            fits &= ids[row] != anchor_id[anchor]
            row, anchor, score = row[fits], anchor[fits], score[fits]
            found = [best]
            for w in range(most_windows):
                inside = (score >= low[w, anchor]) & (score <= high[w, anchor])
                found.append(np.stack([w * len(asked) + anchor[inside], score[inside], ids[row[inside]]]))
            best = np.concatenate(found, axis=1)
            best = best[:, best_of(*best, k)]
            # A window that is full here needs nothing below its last row.
            window, count = np.unique(best[0], return_counts=True)
            last = np.cumsum(count) - 1
            full = count == k
            flat = low.reshape(-1)
            flat[window[full]] = np.maximum(flat[window[full]], best[1, last[full]])
    window, anchor = np.divmod(best[0], len(asked))
    yield pa.record_batch({"anchor_id": anchor_id[anchor], "key": key[window, anchor], "id": best[2], "score": best[1]})


def _blocks(anchors: DataFrame) -> Iterator[list[dict]]:
    """The rows of ``anchors``, as many at a time as ANCHOR_BYTES allows, but at least one."""
    block, size = [], 0
    for row in anchors.toLocalIterator():
        if block and size + 8 * len(row["embedding"]) > ANCHOR_BYTES:
            yield block
            block, size = [], 0
        block.append(row.asDict(recursive=True))
        size += 8 * len(row["embedding"])
    if block:
        yield block


def best_in_windows(vectors: DataFrame, windows: DataFrame, same_label: bool, k: int, scale: float) -> DataFrame:
    """(anchor_id, key, rank, id, score): the ``k`` best rows of each window, or all if fewer.

    ``vectors`` has id, label and embedding. ``windows`` has anchor_id (the id of one of them),
    key, start, least and most: scores lie from least to most, and the search begins at start.
    A row's label has to equal the anchor's or, without ``same_label``, to differ from it; the
    anchor itself is left out.
    """
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    results, left = [], windows
    for reach in REACH:
        least = F.greatest("least", F.floor(F.col("start") - reach * (F.col("start") - F.col("least")))) if reach < 1 else F.col("least")
        own = left.groupBy("anchor_id").agg(F.collect_list(F.struct("key", least.alias("least"), "most")).alias("windows"))
        anchors = checkpointed(own.join(vectors.withColumnRenamed("id", "anchor_id"), "anchor_id"))
        parts = []
        for block in _blocks(anchors):
            sent = vectors.sparkSession.sparkContext.broadcast(block)
            search = lambda batches, sent=sent: _search(sent, same_label, k, scale, batches)
            met = vectors.mapInArrow(search, "anchor_id long, key long, id long, score long")
            parts.append(checkpointed(met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)))
            sent.unpersist()
        if not parts:
            break
        found = reduce(DataFrame.union, parts)
        full = found.where(F.col("rank") == k).select("anchor_id", "key")
        results.append(found if reach == 1 else found.join(full, ["anchor_id", "key"], "left_semi"))
        left = checkpointed(left.join(full, ["anchor_id", "key"], "left_anti"))
    none = vectors.sparkSession.createDataFrame([], "anchor_id long, key long, id long, score long, rank int")
    return reduce(DataFrame.union, results, none)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), scale: float = 256) -> DataFrame:
    """Rows of other labels that are nearly as close to an anchor as its positives.

    ``vectors`` has vec_id (unique), label and embedding; those for which ``anchors`` is true
    are the anchors. Components become floor(scale * x), so scores, the inner products with the
    anchor, are whole numbers; they have to fit 64 bits. Higher scores come first, ties by
    smaller vec_id. An anchor's positives are its first ``positives`` other rows of its label.
    For each of them the result has the first ``negatives`` rows of other labels whose score
    is from ``percent[0]`` to ``percent[1]`` percent of the positive's, or all if fewer:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without label or embedding, or with a null or non-finite component, take no part.
    Other columns are ignored; a shorter vector counts as if it ended in zeros.
    """
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("x"), F.coalesce(anchors, F.lit(False)).alias("asked"),
    ).where(F.col("label").isNotNull() & F.col("x").isNotNull() & finite)
    usable = rows.select("id", "label", F.col("x").alias("embedding"))
    square = F.aggregate("x", F.lit(0.0), lambda total, x: total + F.floor(x * scale) * F.floor(x * scale))
    longest = F.lit(rows.agg(F.max(F.sqrt(square))).first()[0] or 0.0)
    own = F.sqrt(square)
    everything = rows.where("asked").select(
        F.col("id").alias("anchor_id"), F.lit(0).cast("long").alias("key"), F.ceil(square).alias("start"),
        F.floor(-own * longest * (1 + 1e-9) - 1).alias("least"), F.ceil(own * longest * (1 + 1e-9) + 1).alias("most"),
    )
    near = checkpointed(best_in_windows(usable, everything, True, positives, scale))
    least, most = (F.expr(f"({part} * CAST(score AS DECIMAL(20, 0)) + {up}) div 100") for part, up in zip(percent, (99, 0)))
    windows = near.where("score >= 0").select(
        "anchor_id", F.col("id").alias("key"), most.alias("start"), least.alias("least"), most.alias("most")
    )
    found = best_in_windows(usable, windows.where("least <= most"), False, negatives, scale)
    pairs = near.select("anchor_id", F.col("id").alias("key"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "key"]).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
