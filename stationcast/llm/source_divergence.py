"""How far the sources of a language differ in their words, by an exact recount.

The first pass counts in how many documents each term occurs and keeps the frequent ones. These
are numbered by minimal perfect hashes, in shards that are broadcast together with the terms
themselves: a hash gives other terms a number too, so each hit is compared with the stored term.
The second pass then adds up every (language, source) group's occurrences in plain arrays, one
slot per kept term. If the shards are larger than BROADCAST_BYTES, they take turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.llm.byte_columns import contents, slices, strings
from stationcast.llm.graph import checkpointed, parquet_table

SHARD_TERMS = 1 << 17
"""Terms that share a perfect hash, about."""
BROADCAST_BYTES = 1 << 26
"""Terms and hashes sent to the executors at once hold at most about this many bytes."""
SLOT_BYTES = 1 << 28
"""A task hands its counts on once its slots take more memory than this."""
SOURCES_AT_ONCE = 128
"""Sources of a language that are compared with as many others in one step, about."""
TERMS_AT_ONCE = 1 << 13
"""Terms on which they are compared in one step."""
SCALE = 1_000_000_000
"""What the shares of a group's terms add up to, about."""

_TERM_BYTES = np.ones(256, bool)
_TERM_BYTES[:0x41] = _TERM_BYTES[0x5B:0x61] = _TERM_BYTES[0x7B:0x80] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class TermHash:
    """Minimal perfect hash: gives each of its terms a slot from 0 to their number less one.

    Every level is a bit field in which the terms still without a slot try one place each; a
    place that only one of them takes is theirs, the others try again on the next level. A
    term's slot is the number of taken places before its own. Terms with equal 64-bit hashes
    never part and have the last slots.
    """

    LEVELS = 48

    def __init__(self, sizes: list[int], bits: bytes, terms: str) -> None:
        self.sizes, self.words = sizes, np.frombuffer(bits, "<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.terms = pa.array(terms.split("\n"), pa.large_string())
        placed = int(self.before[-1])
        self.others = {term: placed + k for k, term in enumerate(self.terms.slice(placed).to_pylist())}

    @staticmethod
    def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, terms: list[str]) -> tuple[list[int], bytes, str]:
        """What the constructor takes, for distinct ``terms``."""
        hashes, left = term_hashes(terms), np.arange(len(terms))
        sizes, fields, order = [], [], []
        while len(left) and len(sizes) < cls.LEVELS:
            size = -(-2 * len(left) // 64) * 64
            at = cls._place(hashes[left], len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            mine = alone[at]
            order.append(left[mine][np.argsort(at[mine])])
            sizes.append(size)
            fields.append(np.packbits(alone, bitorder="little").tobytes())
            left = left[~mine]
        return sizes, b"".join(fields), "\n".join(terms[k] for k in np.concatenate([*order, left]))

    def slots(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The slot of each term, or -1 if it is none of this hash's terms."""
        found, left, word = np.full(len(terms), -1), np.arange(len(terms)), 0
        for level, size in enumerate(self.sizes):
            at = self._place(hashes[left], level, size)
            own, bit = self.words[word + at // 64], (at % 64).astype(np.uint64)
            hit = (own >> bit) & np.uint64(1) == 1
            below = own & ((np.uint64(1) << bit) - np.uint64(1))
            slot = self.before[word + at // 64] + np.bitwise_count(below)
            found[left[hit]] = slot[hit]
            left, word = left[~hit], word + size // 64
        if self.others:
            found = np.array([self.others.get(term, slot) for term, slot in zip(terms.to_pylist(), found)])
        stored = self.terms.take(pa.array(np.maximum(found, 0)))
        return np.where(np.asarray(pc.equal(stored, terms)), found, -1)


def term_hashes(terms: list[str]) -> np.ndarray:
    """Spark's xxhash64 of each term, unsigned."""
    return np.array([xxhash.xxh64_intdigest(term.encode(), 42) for term in terms], np.uint64)


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(terms in order, with a dictionary; number of terms up to each text's beginning and the last one's end)."""
    offsets, data = contents(texts)
    inside = _TERM_BYTES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    before = np.concatenate([[0], np.cumsum(begins)])
    letters = _LOWER[data[inside]]
    bounds = np.append(np.flatnonzero(begins[inside]), len(letters))
    return strings(bounds, letters).dictionary_encode(), before[offsets]


def _by_group(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple[str, ...], pa.Array]]:
    """(key values, texts) of a batch's groups, in slices."""
    rows = pa.Table.from_batches([batch]).append_column("row", pa.array(np.arange(batch.num_rows)))
    for group in rows.group_by(keys).aggregate([("row", "list")]).to_pylist():
        for texts in slices(batch.column("text").take(pa.array(group["row_list"]))):
            yield tuple(group[k] for k in keys), texts


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (lang,), texts in _by_group(batch, ["lang"]):
            terms, before = _terms(texts)
            size, codes = len(terms.dictionary), np.asarray(terms.indices, np.int64)
            pairs = np.sort(np.repeat(np.arange(len(texts)), np.diff(before)) * size + codes)
            once = pairs[np.diff(pairs, prepend=-1) != 0]
            counts = np.bincount(once % max(size, 1), minlength=size)
            yield pa.record_batch({
                "lang": pa.array([lang] * size, pa.string()), "term": terms.dictionary.cast(pa.string()), "docs": pa.array(counts, pa.int64()),
            })


def frequent_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term) of the terms that at least ``least_docs`` documents of a language have."""
    counts = docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, docs long")
    return counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).select("lang", "term")


def term_shards(terms: DataFrame) -> DataFrame:
    """(lang, part, parts, size, sizes, bits, terms): the perfect hashes of each language's terms."""
    parts = terms.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).cast("int").alias("parts"))

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        sizes, bits, joined = TermHash.build(rows["term"].to_pylist())
        lang, parts, part = (k.as_py() for k in key)
        return pa.table({
            "lang": [lang], "part": pa.array([part], pa.int32()), "parts": pa.array([parts], pa.int32()), "size": pa.array([len(rows)], pa.int32()),
            "sizes": pa.array([sizes], pa.list_(pa.int64())), "bits": pa.array([bits], pa.binary()), "terms": [joined],
        })

    part = F.pmod(F.xxhash64("term"), "parts").cast("int")
    return terms.join(parts, "lang").withColumn("part", part).groupBy("lang", "parts", "part").applyInArrow(
        build, "lang string, part int, parts int, size int, sizes array<long>, bits binary, terms string"
    )


def _count_slots(shards, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences per group and slot of the terms of ``shards``, a broadcast list of their rows."""
    hashes = {(s["lang"], s["part"]): TermHash(s["sizes"], s["bits"], s["terms"]) for s in shards.value}
    parts = {s["lang"]: s["parts"] for s in shards.value}
    slots: dict[tuple[str, str, int], np.ndarray] = {}

    def results() -> Iterator[pa.RecordBatch]:
        for (lang, source, part), counts in slots.items():
            at = np.flatnonzero(counts)
            yield pa.record_batch({
                "lang": pa.array([lang] * len(at), pa.string()), "source": pa.array([source] * len(at), pa.string()),
                "part": pa.array(np.full(len(at), part), pa.int32()), "slot": pa.array(at, pa.int32()), "count": pa.array(counts[at], pa.int64()),
            })
        slots.clear()

    for batch in batches:
        for (lang, source), texts in _by_group(batch, ["lang", "source"]):
            if lang not in parts:
                continue
            terms = _terms(texts)[0]
            counts = np.bincount(np.asarray(terms.indices, np.int64), minlength=len(terms.dictionary))
            hashed = term_hashes(terms.dictionary.to_pylist())
            part_of = hashed.view(np.int64) % parts[lang]
            for part in range(parts[lang]):
                if (lang, part) in hashes:
                    own = np.flatnonzero(part_of == part)
                    own_slots = hashes[lang, part].slots(terms.dictionary.take(pa.array(own)), hashed[own])
                    known = own_slots >= 0
                    group = slots.setdefault((lang, source, part), np.zeros(len(hashes[lang, part].terms), np.int64))
                    group[own_slots[known]] += counts[own[known]]
        if sum(s.nbytes for s in slots.values()) > SLOT_BYTES:
            yield from results()
    yield from results()


def _blocks(shards: DataFrame) -> Iterator[list[dict]]:
    """Rows of ``shards``, as many at a time as BROADCAST_BYTES allows, but at least one."""
    block, size = [], 0
    for row in shards.toLocalIterator():
        if block and size + len(row["terms"]) > BROADCAST_BYTES:
            yield block
            block, size = [], 0
        block.append(row.asDict())
        size += len(row["terms"])
    if block:
        yield block


def recount(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """(lang, source, part, slot, count): how often each group has the terms of ``shards`` (only counts above 0)."""
    spark, schema = docs.sparkSession, "lang string, source string, part int, slot int, count long"
    found = spark.createDataFrame([], schema)
    for block in _blocks(shards):
        sent = spark.sparkContext.broadcast(block)
        counts = docs.select("lang", "source", "text").mapInArrow(lambda batches, sent=sent: _count_slots(sent, batches), schema)
        found = found.union(checkpointed(counts.groupBy("lang", "source", "part", "slot").agg(F.sum("count").alias("count"))))
        sent.unpersist()
    return found


def _share(count: str) -> Column:
    """A term's share of its group, smoothed and scaled to whole numbers. Columns n and v are the
    group's occurrences of kept terms and the number of these."""
    return F.when(F.col("v") > 0, F.expr(f"CAST({SCALE} AS DECIMAL(10, 0)) * ({count} + 2) div (n + 2 * v) + 1"))


def _source_distances(shares: DataFrame, groups: DataFrame, shards: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each pair of sources of a language, both ways round.

    Terms and sources are taken in blocks, so that no task gets a whole language; each block
    is a table of shares, sources by terms, whose rows are compared with each other.
    """
    tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES_AT_ONCE).cast("int").alias("tiles"))
    blocks = shards.select("lang", "part", "size", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / TERMS_AT_ONCE).cast("int"))).alias("block"))
    terms = F.least(F.lit(TERMS_AT_ONCE), F.col("size") - F.col("block") * TERMS_AT_ONCE)
    # Each source's share of a term that it lacks, once per block; a language without kept terms has an empty block.
    lacking = groups.join(blocks.select("lang", "part", "block", terms.alias("terms")), "lang", "left").select(
        "lang", "source", F.coalesce("part", F.lit(0)).alias("part"), F.coalesce("block", F.lit(0)).alias("block"),
        F.coalesce("terms", F.lit(0)).alias("terms"), F.lit(-1).alias("slot"), F.coalesce(_share("0"), F.lit(0)).cast("long").alias("p"),
    )
    having = shares.select(
        "lang", "source", "part", F.floor(F.col("slot") / TERMS_AT_ONCE).cast("int").alias("block"), F.lit(0).alias("terms"),
        (F.col("slot") % TERMS_AT_ONCE).alias("slot"), "p",
    )
    rows = lacking.union(having).join(tiles, "lang").withColumn("tile", F.pmod(F.xxhash64("source"), "tiles").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    placed = rows.select("*", other).select("*", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        own = rows.select(["source", "tile", "slot", "p"]).sort_by("slot")
        source = own["source"].combine_chunks().dictionary_encode()  # every source has a row with slot -1, in front
        names, row, slot, p = source.dictionary, np.asarray(source.indices), np.asarray(own["slot"]), np.asarray(own["p"])
        first = len(names)
        table = np.repeat(p[:first, None], pc.max(rows["terms"]).as_py(), axis=1)
        table[row[first:], slot[first:]] = p[first:]
        left, right = (np.flatnonzero(np.asarray(own["tile"])[:first] == key[k].as_py()) for k in (3, 4))
        found = []
        for k in left:
            others = right[right > k] if key[3] == key[4] else right
            apart, both = table[others] - table[k], table[others] + table[k]
            found += [(k, other, value) for other, value in zip(others, (apart * apart // both).sum(axis=1))]
        a, b, value = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({
            "lang": pa.array([key[0].as_py()] * 2 * len(a), pa.string()), "source": names.take(pa.array(np.append(a, b))),
            "item": names.take(pa.array(np.append(b, a))), "value": np.append(value, value),
        })

    compared = placed.groupBy("lang", "part", "block", "a", "b").applyInArrow(compare, "lang string, source string, item string, value long")
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How the sources of each language differ: lang, source, part, item, value and rank.

    A term is a run of letters A to Z, in lower case, and of characters beyond ASCII. A language
    keeps the terms that at least ``least_docs`` of its documents have. Every (lang, source)
    group gives each of them the share p = 1 + floor(10**9 * (count + 2) / (N + 2 * V)), where N
    is the group's number of occurrences of kept terms and V the number of these. Two shares p
    and q differ by floor((p - q)**2 / (p + q)).

    Part ``pair`` has a row per other source of the language, with the sum of the differences
    over all kept terms. Part ``term`` has the ``top_terms`` terms of the group that it uses more
    than the language as a whole does, by their difference. Rank counts from 1, greatest value
    first, ties by item. Null text, lang and source count as empty text; other columns are
    ignored. Only a group that is its language's only source and has no such term has no row.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    shards = checkpointed(term_shards(frequent_terms(docs, least_docs)))
    counts = checkpointed(recount(docs, shards))
    kept = shards.groupBy("lang").agg(F.sum("size").alias("v"))
    used = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left")
    groups = checkpointed(groups.na.fill(0, ["n", "v"]))
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share("count"))

    whole = groups.groupBy("lang").agg(F.sum("n").alias("n"), F.max("v").alias("v"))
    overall = counts.groupBy("lang", "part", "slot").agg(F.sum("count").alias("count")).join(whole, "lang")
    terms = shards.select("lang", "part", F.posexplode(F.split("terms", "\n")).alias("slot", "item"))
    known = overall.select("lang", "part", "slot", _share("count").alias("q")).join(terms, ["lang", "part", "slot"])
    differ = F.expr("(p - q) * (p - q) div (p + q)").alias("value")
    more = shares.join(known, ["lang", "part", "slot"]).where("p > q").select("lang", "source", "item", differ)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    pairs = _source_distances(shares, groups, shards).withColumn("rank", F.row_number().over(order))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(*columns("pair")).union(top.select(*columns("term")))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all ``documents`` differ in their words."""
    return source_divergence(parquet_table(spark, folder, "documents"))
