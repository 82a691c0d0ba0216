"""Shards of nearly equal bytes, in key order, by a histogram sort.

Splitters between the shards are found by counting, not by sampling: each round counts the
exact bytes below evenly spaced candidate keys within the ranges where splitters may still
lie, and keeps for each splitter the narrowest range that holds it. Once every splitter
divides the bytes closely enough, the whole rows move once, each to the task that its key's
splitters name. Several tasks share a shard, so that a large one is no single task's work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.llm.graph import checkpointed, parquet_table

PROBES = 256
"""Candidate keys per splitter and round."""
TOLERANCE = 1e-4
"""Bytes by which a splitter may miss its place, as a share of one shard."""


def between_splitters(key: Column, splitters: list[int], value: Callable[[int], Column], first: int = 0) -> Column:
    """``value(n)`` for keys with n of the sorted ``splitters`` at or below them, by bisection.
    Null keys lie below all splitters."""
    if not splitters:
        return value(first)
    middle = len(splitters) // 2
    upper = between_splitters(key, splitters[middle + 1 :], value, first + middle + 1)
    return F.when(key >= splitters[middle], upper).otherwise(between_splitters(key, splitters[:middle], value, first))


def find_splitters(rows: DataFrame, key: str, size: str, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """For shards 1, 2, ... the smallest key (an integer column) that belongs to it.

    A splitter is placed so that the bytes below it are within ``tolerance`` of a shard's
    share of the right number, or as near as whole keys allow. Rows without a key come first.
    Without keys there are no splitters.
    """
    keyless = F.sum(F.when(F.col(key).isNull(), F.col(size)).otherwise(0))
    low, high, total, before = rows.agg(F.min(key), F.max(key), F.sum(size), keyless).first()
    if low is None:
        return []
    goals = [total * k / shards for k in range(1, shards)]
    found: dict[int, int] = {}
    ranges = {k: (low, high + 1, before, total) for k in range(len(goals))}
    while ranges:
        spans = sorted({(a, b) for a, b, _, _ in ranges.values()})

        def probe(n: int) -> Column:
            a, b = spans[max(n - 1, 0)]
            step = max(-(-(b - a) // PROBES), 1)
            inside = (F.col(key) >= a) & (F.col(key) < b)
            return F.when(inside, F.struct(F.lit(a).cast("long").alias("a"), F.expr(f"({key} - {a}L) div {step}L").alias("i")))

        place = between_splitters(F.col(key), [a for a, _ in spans], probe)
        bins: dict[int, dict[int, int]] = {}
        for (a, i), n in rows.groupBy(place.alias("place")).agg(F.sum(size)).where("place IS NOT NULL").collect():
            bins.setdefault(a, {})[i] = n
        for k, (a, b, below, _) in list(ranges.items()):
            step = max(-(-(b - a) // PROBES), 1)
            above = below
            for i in sorted(bins[a]):
                above = below + bins[a][i]
                if above >= goals[k]:
                    break
                below = above
            start, end = a + i * step, min(a + (i + 1) * step, b)
            misses = {start: abs(goals[k] - below), end: abs(above - goals[k])}
            best = min(misses, key=misses.get)
            if misses[best] <= tolerance * total / shards or end - start == 1:
                found[k] = best
                del ranges[k]
            else:
                ranges[k] = (start, end, below, above)
    return [found[k] for k in range(len(goals))]


def balanced_shards(docs: DataFrame, key: str, size: str, shards: int, tasks_per_shard: int | None = None) -> DataFrame:
    """``docs`` with shard (0 to ``shards`` - 1) and slot, its place in the shard by ``key``.

    ``key`` is an integer column, ``size`` the bytes of a row. Shards are ranges of keys with
    nearly equal sums of ``size``; slots count from 0 without gaps. Rows with equal keys share a
    shard, in any order, and rows without a key are the first of shard 0. With fewer rows than
    shards some shards stay empty. The columns shard and slot are replaced.

    ``tasks_per_shard`` tasks receive the rows of a shard; by default, as many as make up the
    session's shuffle partitions.
    """
    tasks = tasks_per_shard or -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    sizes = checkpointed(docs.select(F.col(key).alias("key"), F.col(size).alias("size")))
    splitters = find_splitters(sizes, "key", "size", shards * tasks, TOLERANCE * tasks)
    piece = between_splitters(F.col("key"), splitters, F.lit).alias("piece")
    # One row for each task: few enough to broadcast.
    counts = sizes.groupBy(piece).agg(F.count("*").alias("n")).withColumn("shard", F.expr(f"int(piece div {tasks})"))
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("piece", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    kept = F.struct(*[c for c in docs.columns if c not in ("shard", "slot")])
    placed = docs.select(kept.alias("row"), F.col(key).alias("key")).select("row", "key", piece)
    moved = placed.repartitionById(shards * tasks, F.col("piece"))
    place = F.row_number().over(Window.partitionBy("piece").orderBy("key"))
    return moved.withColumn("place", place).join(F.broadcast(starts), "piece").select(
        "row.*", "shard", (F.col("start") + F.col("place") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 16 shards of nearly equal bytes (one byte is added to each text)."""
    docs = parquet_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sized = docs.withColumn("size", (F.octet_length("text") + 1).cast("long"))
    return balanced_shards(sized, "doc_id", "size", 16).select(
        "doc_id", "size", F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
