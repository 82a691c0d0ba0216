"""Token ids in compressed binary files.

A file holds the ids of consecutive documents in blocks. Each block is compressed on its
own by arithmetic coding and carries a checksum, so damage stays within a block and blocks
can be read alone. Three adaptive models predict each id: the counts of the block's ids so
far (order 0), the id that last followed the previous one (order 1) and the one that last
followed the previous two (order 2). Their predictions are mixed: orders 1 and 2 add weight
to the id they name, the more the oftener such predictions came true. All arithmetic is on
integers, so every machine reads the same ids.

File: MAGIC, a 16-byte header (documents, blocks, bytes of the index, its crc32; unsigned
32-bit little-endian like all numbers), the index (doc_ids and numbers of ids as 64-bit
integers, zlib-compressed), then each block: number of symbols, bytes, crc32 of the ids, size
of the vocabulary, symbols per id (1, or 2 for ids in halves), and the coded symbols.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationcast.llm.graph import checkpointed, parquet_table
from stationcast.sources.files import work_dir

MAGIC = b"TOKARC02"
END_ID = 2
BLOCK_IDS = 16384
"""Ids in a block."""
BLOCKS_AT_ONCE = 512
"""Blocks coded side by side."""
LARGEST_VOCABULARY = 1 << 20
"""Larger ids are coded as two halves of 16 bits."""
FILE_IDS = BLOCK_IDS * BLOCKS_AT_ONCE
"""A new file is begun once one holds this many ids."""
REMEMBERED_CHARACTERS = 1 << 22
"""Words whose ids an encoding task remembers hold at most about this many characters."""
_HEAD = struct.Struct("<5I")
_SLOT_BITS = 12
_RUNS = 8
_STRIDE = 256
"""Every so many cumulative counts, one goes into the table that is searched first."""
_GAIN = 24
"""What an id's count grows by each time it comes."""
_COUNTS_AGE = 2048
"""Cumulative counts are renewed after this many ids at the latest."""
_WORD, _LOW, _HIGH = np.uint64(16), np.uint64(1 << 32), np.uint64(1 << 48)


class _Mixer:
    """Mixed predictions of the next id for many blocks at a time. ``vocabulary`` is a multiple of _STRIDE."""

    def __init__(self, blocks: int, vocabulary: int) -> None:
        self.lane, self.seen = np.arange(blocks), 0
        # Tokenizers number frequent ids first, so low ids start with higher counts.
        start = (1 + (1 << 13) // (np.arange(vocabulary) + 64)).astype(np.int32)
        self.counts = np.tile(start, (blocks, 1))
        self.own_counts = self.counts.reshape(-1)
        self.count_row, self.sum_row = self.lane * vocabulary, self.lane * (vocabulary + 1)
        self.floor = self.lane[:, None] << 32
        self.sums = np.zeros((blocks, vocabulary + 1), np.int32)
        self.flat_sums = self.sums.reshape(-1)
        both = np.arange(2 * blocks).reshape(2, blocks)
        self.slot_row, self.run_row = both << _SLOT_BITS, both * _RUNS
        self.slots = np.zeros(2 * blocks << _SLOT_BITS, np.int32)
        self.right, self.wrong = np.ones(2 * blocks * _RUNS, np.int64), np.full(2 * blocks * _RUNS, 4, np.int64)
        self.context = np.zeros((2, blocks), np.int64)
        self._renew()

    def _renew(self) -> None:
        np.cumsum(self.counts, axis=1, dtype=np.int32, out=self.sums[:, 1:])
        self.landmarks = (self.sums[:, :-1:_STRIDE] + self.floor).reshape(-1)
        self.total = int(self.sums[0, -1])

    def predict(self) -> np.ndarray:
        """Take up the guesses of orders 1 and 2 and their weights. Returns the sum of all weights."""
        self.at = ((self.context * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - _SLOT_BITS)) + self.slot_row
        self.slot = self.slots[self.at]
        self.guess = self.slot >> 3
        self.run = (self.slot & 7) + self.run_row
        self.weight = np.minimum(self.total * self.right[self.run] // self.wrong[self.run], self.total << 6)
        return self.weight[0] + self.weight[1] + self.total

    def bounds(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight of all smaller ids, and of ``ids`` themselves."""
        at = self.sum_row + ids
        low = self.flat_sums[at]
        below, same = self.weight * (self.guess < ids), self.weight * (self.guess == ids)
        return low + below[0] + below[1], self.flat_sums[at + 1] - low + same[0] + same[1]

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids within whose bounds ``value`` lies."""
        first, second = self.guess
        base = self.flat_sums[self.sum_row + self.guess]
        start = base[1] + self.weight[0] * (first < second)
        value = value - np.minimum(np.maximum(value - start, 0), self.weight[1])
        value -= np.minimum(np.maximum(value - base[0], 0), self.weight[0])
        value = np.minimum(value, self.total - 1)
        mark = np.searchsorted(self.landmarks, value + self.floor[:, 0], "right") - 1
        at = mark * _STRIDE + self.lane  # a row of sums is one longer than its landmarks cover
        step = _STRIDE // 2
        while step:
            at += step * (self.flat_sums[at + step] <= value)
            step //= 2
        return at - self.sum_row

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that came."""
        same = self.guess == ids
        self.right[self.run] += same
        self.wrong[self.run] += ~same
        self.slots[self.at] = np.where(same, np.minimum(self.slot + 1, self.slot | 7), ids << 3)
        self.own_counts[self.count_row + ids] += _GAIN
        self.context[1] = ids * 0x2545F491 + self.context[0] + 1
        self.context[0] = ids
        self.seen += 1
        if self.seen % _COUNTS_AGE == 0 or (self.seen >= 64 and self.seen & (self.seen - 1) == 0):
            self._renew()


def _code(ids: np.ndarray | None, sizes: np.ndarray, vocabulary: int, data: list[bytes] | None) -> tuple[np.ndarray, list[bytes]]:
    """Code or, with ``data``, decode blocks side by side. ``ids`` and the result are longest x blocks."""
    blocks, longest = len(sizes), int(sizes.max())
    mixer = _Mixer(blocks, vocabulary)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, np.iinfo(np.uint64).max, np.uint64)
    place = np.zeros(blocks, np.int64)
    if data is None:
        words = np.zeros((blocks, 3 * longest + 8), np.uint16)
    else:
        ids = np.zeros((longest, blocks), np.uint32)
        width = max(map(len, data)) // 2 + 8
        words = np.frombuffer(b"".join(x.ljust(2 * width, b"\0") for x in data), "<u2").reshape(blocks, width)
        code = np.zeros(blocks, np.uint64)
        for k in range(4):
            code = code << _WORD | words[:, k]
        place += 4
    for at in range(longest):
        live = at < sizes
        unit = span // mixer.predict().view(np.uint64)
        if data is None:
            now = ids[at].astype(np.int64)
        else:
            now = mixer.find(((code - low) // unit).view(np.int64))
            ids[at] = now
        start, size = mixer.bounds(now)
        low, span = low + start.view(np.uint64) * unit, size.view(np.uint64) * unit
        mixer.learn(now)
        while True:
            settled = (low ^ (low + span)) < _HIGH
            move = np.flatnonzero(settled | (span < _LOW))
            if not len(move):
                break
            base, room = low[move], span[move]
            room = np.where(settled[move], room, (~base + np.uint64(1)) & (_LOW - np.uint64(1)))
            here = place[move]
            if data is None:
                words[move, here] = base >> np.uint64(48)
            else:
                code[move] = code[move] << _WORD | words[move, np.minimum(here, words.shape[1] - 1)]
            place[move] = here + live[move]
            low[move] = base << _WORD
            span[move] = room << _WORD
        if data is None and at + 1 in (sizes[-1], longest):
            ended = np.flatnonzero(sizes == at + 1)
            for k in range(4):
                words[ended, place[ended] + k] = low[ended] >> np.uint64(48 - 16 * k) & np.uint64(0xFFFF)
            place[ended] += 4
    return ids, [] if data is not None else [row[:n].astype("<u2").tobytes() for row, n in zip(words, place)]


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _blocks_at_once(vocabulary: int) -> int:
    return max(min(BLOCKS_AT_ONCE, (BLOCKS_AT_ONCE << 16) // vocabulary), 1)


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """``ids`` (0 to 2**32 - 1) as coded blocks, each with its header."""
    ids, parts = ids.astype("<u4"), 1
    if ids.max(initial=0) >= LARGEST_VOCABULARY:
        ids, parts = ids.view("<u2"), 2
    vocabulary = (int(ids.max(initial=0)) // _STRIDE + 1) * _STRIDE
    packed, together = [], BLOCK_IDS * _blocks_at_once(vocabulary)
    for at in range(0, len(ids), together):
        piece = ids[at : at + together]
        count = -(-len(piece) // BLOCK_IDS)
        sizes = np.full(count, min(BLOCK_IDS, len(piece)))
        sizes[-1] = len(piece) - BLOCK_IDS * (count - 1)
        table = np.zeros((count, sizes[0]), ids.dtype)
        table.reshape(-1)[: len(piece)] = piece
        _, coded = _code(np.ascontiguousarray(table.T), sizes, vocabulary, None)
        for row, n, data in zip(table, sizes, coded):
            packed.append(_HEAD.pack(n, len(data), zlib.crc32(row[:n].tobytes()), vocabulary, parts) + data)
    return packed


def unpack_blocks(blocks: list[bytes]) -> np.ndarray:
    """The ids of coded blocks. A block that does not give the ids of its checksum raises ValueError."""
    found: list[np.ndarray] = [np.zeros(0, "<u4")] * len(blocks)
    heads = [_HEAD.unpack(block[: _HEAD.size]) for block in blocks]
    for vocabulary, parts in {head[3:] for head in heads}:
        same = [i for i, head in enumerate(heads) if head[3:] == (vocabulary, parts)]
        together = _blocks_at_once(vocabulary)
        for at in range(0, len(same), together):
            own = same[at : at + together]
            sizes = np.array([heads[i][0] for i in own])
            ids, _ = _code(None, sizes, vocabulary, [blocks[i][_HEAD.size :] for i in own])
            for i, n, row in zip(own, sizes, np.ascontiguousarray(ids.T)):
                found[i] = row[:n].astype("<u2").view("<u4") if parts == 2 else row[:n]
                if _checksum(found[i]) != heads[i][2]:
                    raise ValueError(f"block {i} does not match its checksum")
    return np.concatenate([np.zeros(0, "<u4"), *found])


def file_bytes(doc_ids: list[int], documents: list[np.ndarray]) -> bytes:
    """A whole file of the documents' ids, in the given order."""
    blocks = pack_blocks(np.concatenate([np.zeros(0, np.uint32), *documents]))
    index = zlib.compress(np.array([doc_ids, [len(x) for x in documents]], "<i8").tobytes())
    return MAGIC + struct.pack("<4I", len(doc_ids), len(blocks), len(index), zlib.crc32(index)) + index + b"".join(blocks)


def read_file(data: bytes) -> tuple[np.ndarray, list[np.ndarray]]:
    """doc_ids and the ids of each document of a file. Damaged files raise ValueError."""
    documents, count, size, check = struct.unpack("<4I", data[8:24])
    if data[:8] != MAGIC or zlib.crc32(data[24 : 24 + size]) != check:
        raise ValueError("not a token archive, or its index is damaged")
    doc_ids, lengths = np.frombuffer(zlib.decompress(data[24 : 24 + size]), "<i8").reshape(2, documents)
    blocks, at = [], 24 + size
    for _ in range(count):
        end = at + _HEAD.size + struct.unpack("<I", data[at + 4 : at + 8])[0]
        blocks.append(data[at:end])
        at = end
    return doc_ids, np.split(unpack_blocks(blocks), np.cumsum(lengths)[:-1]) if documents else []


@cache
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


class _TextEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers. With ``words_apart``, texts
    are cut at blanks and line ends, and the ids of each word are remembered."""

    def __init__(self, tokenizer: Tokenizer, words_apart: bool) -> None:
        self.tokenizer, self.words_apart = tokenizer, words_apart
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.words_apart:
            return self._encode(texts)
        if self.held > REMEMBERED_CHARACTERS:
            self.known, self.held = {}, 0
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*words) - self.known.keys())
        self.known.update(zip(new, self._encode(new)))
        self.held += sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID,
                      words_apart: bool = False) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text), end it with ``end_id`` and write the
    ids in ascending doc_id order into files in ``folder``, which driver and executors share.

    ``words_apart`` says that the tokenizer drops white space, so that words encode alike alone
    and in a text; this saves most of the encoding. Returns path, first_doc and ids of each file; only files of task attempts that counted are
    listed. A null text is encoded like an empty one: its only id is ``end_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)

        def stored(doc_ids: list[int], documents: list[np.ndarray]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.tokens"
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(file_bytes(doc_ids, documents))
            held = pa.array([sum(map(len, documents))], pa.int64())
            return pa.record_batch({"path": [f"{folder}/{name}"], "first_doc": pa.array(doc_ids[:1], pa.int64()), "ids": held})

        encode, end = _TextEncoder(_tokenizer(definition.value), words_apart), np.array([end_id], "<u4").tobytes()
        doc_ids, documents, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                texts = [text or "" for text in batch.column(1).slice(at, 200).to_pylist()]
                doc_ids += batch.column(0).slice(at, 200).to_pylist()
                documents += [np.frombuffer(ids + end, "<u4") for ids in encode(texts)]
                held += sum(map(len, documents[-len(texts) :]))
                if held >= FILE_IDS:
                    yield stored(doc_ids, documents)
                    doc_ids, documents, held = [], [], 0
        if doc_ids:
            yield stored(doc_ids, documents)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return checkpointed(ordered.mapInArrow(write, "path string, first_doc long, ids long"))


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Documents of the listed files: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32 and, ``with_ids``, token_ids (little-endian unsigned 32-bit integers)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = pafs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    doc_ids, documents = read_file(stream.read())
                lengths = np.array([len(x) for x in documents], np.int64)
                columns = {
                    "doc_id": pa.array(doc_ids), "start": pa.array(start + np.cumsum(lengths) - lengths),
                    "n_tokens": pa.array(lengths), "ids_crc32": pa.array([_checksum(x) for x in documents], pa.int64()),
                }
                if with_ids:
                    columns["token_ids"] = pa.array([x.astype("<u4").tobytes() for x in documents], pa.binary())
                yield pa.record_batch(columns)

    # One row per file: their running total fits in one task.
    placed = files.selectExpr("path", "sum(ids) OVER (ORDER BY first_doc) - ids AS start")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return placed.repartition(max(files.count(), 1), "path").mapInArrow(rows, schema + ", token_ids binary" * with_ids)


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all ``documents`` to token files under the session's checkpoint folder
    and read them back. The tokenizer is the one in the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(parquet_table(spark, folder, "documents"), tokenizer,
                              work_dir(spark, "tokens", uuid.uuid4().hex), words_apart=True)
    return read_token_files(files, with_ids=False)
