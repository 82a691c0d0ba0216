"""Near duplicates by SimHash fingerprints, found through Golay-code keys.

A fingerprint of 64 bits is cut into segments of 22, 21 and 21 bits. If two
fingerprints differ in at most four bits, then either one segment is equal in
both, or two segments differ in one bit each: with an error in every segment, two
errors or more in two of them would make five. Equal segments are keys as they
are. For the other case each segment is read as a word of the perfect binary Golay
code (23 bits, 12 of them free, distance 7) and decoded to the codewords near it;
words that differ in one bit share a codeword, so pairs of codewords of two
segments are keys that survive one error in each. Fingerprints that share a key
are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.graph import checkpointed, connected_components, parquet_table

SEED = 42
MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
"""Lowest bit and width of each segment."""
BLOCK = 2048
"""Fingerprints of one key compared in one go; larger groups are split into pairs of blocks."""
GOLAY_GENERATOR = 0b101011100011
"""Generator polynomial of the (23, 12) Golay code."""
_SHINGLES_AT_ONCE = 1 << 16
_ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    A text with fewer words than ``shingle`` is one shingle; one without words has 0.
    """
    words = (text or "").encode().translate(_ASCII_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle + 1, 1)
    starts, ends = starts[:n], ends[min(shingle, len(words)) - 1 :]
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        cuts = zip(starts[at : at + _SHINGLES_AT_ONCE].tolist(), ends[at : at + _SHINGLES_AT_ONCE].tolist())
        hashes = np.frombuffer(b"".join([digest(line[a:b], SEED) for a, b in cuts]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


@cache
def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all 23-bit words by byte position, and for each remainder the
    error patterns that lead from a word to the codewords near it: the one pattern of
    up to three bits, then, where that has three, the five of four bits (else 0s)."""
    remainder = np.zeros(1 << 23, np.uint16)
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GOLAY_GENERATOR << (high - 11)
        remainder[1 << bit : 2 << bit] = remainder[: 1 << bit] ^ rest
    near = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            found = near[remainder[pattern]]
            if weight < 4 or found[0].bit_count() == 3:
                found.append(pattern)
    return remainder, np.array([x + [x[0]] * (6 - len(x)) for x in near], np.int64)


def _codewords(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords near each word (n x 6) and which of them are keys.

    The nearest codeword always is. Of two words that differ in one bit and have
    different nearest codewords, each has the other's among its five further ones;
    keeping only those with a smaller index leaves them one in common."""
    remainder, near = _syndromes()
    index = (segment[:, None] ^ near[remainder[segment]]) >> 11
    use = index < index[:, :1]
    use[:, 0] = True
    return index, use


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every key of every fingerprint (uint64); those within four bits share one."""
    rows, keys, every = [], [], np.arange(len(prints))
    parts = [(prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    for k, part in enumerate(parts):
        rows.append(every)
        keys.append(part | k << 40)
    words = [_codewords(part) for part in parts]
    for k, (i, j) in enumerate(combinations(range(len(parts)), 2), start=len(parts)):
        (a, use_a), (b, use_b) = words[i], words[j]
        row, x, y = np.nonzero(use_a[:, :, None] & use_b[:, None, :])
        rows.append(row)
        keys.append(a[row, x] << 12 | b[row, y] | k << 40)
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between ``prints`` (uint64) that join the same ones as all links of up to
    ``max_bits`` differing bits do, each print being reached once."""
    found, left = [], prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                queue.extend(left[near])
                found.extend((int(at), int(x)) for x in left[near])
                left = left[~near]
    return found


def _runs(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (key, part) in a sorted partition; a run is at most two blocks."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        run = _run_starts(rest)
        if len(run) > 1:
            yield _links_of(rest.slice(0, run[-1]), run[:-1], max_bits)
            rest = rest.slice(run[-1]).combine_chunks()
    if rest is not None and rest.num_rows:
        yield _links_of(rest, _run_starts(rest), max_bits)


def _run_starts(table: pa.Table) -> np.ndarray:
    key, part = table["key"].to_numpy(), table["part"].to_numpy()
    return np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (part[1:] != part[:-1])][: len(key)])


def _links_of(table: pa.Table, starts: np.ndarray, max_bits: int) -> pa.RecordBatch:
    prints = table["print"].to_numpy().view(np.uint64)
    ends = np.r_[starts[1:], len(prints)]
    two = starts[ends - starts == 2]
    two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
    found = [np.stack([prints[two], prints[two + 1]], axis=1)]
    for a, b in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
        found.append(np.array(spanning_links(prints[a:b], max_bits), np.uint64).reshape(-1, 2))
    pairs = np.concatenate(found).view(np.int64)
    return pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct 64-bit values of column ``print`` as all
    pairs with at most ``max_bits`` (0 to 4) differing bits would.

    Keys that many fingerprints share are compared in pairs of blocks, so that no task
    holds more than two blocks, and only a spanning forest of each is returned: the
    number of links follows the number of fingerprints, not its square.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for at in range(0, len(own), 4096):
                row, key = candidate_keys(own[at : at + 4096].view(np.uint64))
                yield pa.record_batch({"print": pa.array(own[at : at + 4096][row]), "key": pa.array(key)})

    keyed = prints.select("print").mapInArrow(keys, "print long, key long")
    large = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    large = checkpointed(large.select("key", F.ceil(F.col("n") / (BLOCK * 0.9)).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("print", F.lit(7)), F.col("blocks")).cast("int")
    pair = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    return (
        keyed.join(large, "key", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "print", pair.alias("part"))
        .repartition("key", "part").sortWithinPartitions("key", "part")
        .mapInArrow(lambda batches: _runs(batches, max_bits), "a long, b long")
    )


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id,
    the smallest doc_id that links of at most ``max_bits`` differing bits reach.

    ``docs`` needs doc_id (unique) and text; other columns are ignored. Null, empty and
    blank texts have fingerprint zero and are linked like any other. An empty table gives
    an empty result.
    """

    @F.arrow_udf("long")
    def print_of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), shingle) for text in texts], pa.int64())

    each = checkpointed(docs.select("doc_id", print_of("text").alias("print")))
    first = each.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(first, max_bits))
    placed = checkpointed(
        first.join(roots.withColumnRenamed("node", "print"), "print", "left")
        .select("print", "first", F.coalesce("root", "print").alias("root"))
    )
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "root").select("print", "component_id")
    return each.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of the whole ``documents`` table: four-word shingles, up to four differing bits."""
    return simhash_groups(parquet_table(spark, folder, "documents"))
