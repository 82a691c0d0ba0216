"""Byte-level BPE: whole texts to token ids and back to bytes, by a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.graph import parquet_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Splits a text into the pieces that are merged separately (published with the rank files)."""

PIECE_CHARS = 1 << 16
"""Texts longer than this are encoded in parts of about this many characters."""

_SAFE_CUT = re.compile(r"\S(?=[ \n])")
"""The last character before white space: no match of the split pattern runs from a
character that is not white space into white space, so a cut here changes no match."""

_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{65536,}")
"""White space too long for the library's pattern search, which gives up on a million characters."""


@cache
def _encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "local", pat_str=pattern, special_tokens={},
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
    )


def parts(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at safe places into parts of at least ``size`` characters (the last may be shorter)."""
    start = 0
    while cut := _SAFE_CUT.search(text, start + size):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def encode(ranks: bytes, text: str) -> bytes:
    """Ids of ``text`` as little-endian unsigned 32-bit integers, without special tokens."""

    def to_ids(part: str, pattern: str = SPLIT_PATTERN) -> bytes:
        return _encoding(ranks, pattern).encode_to_numpy(part, disallowed_special=()).astype("<u4").tobytes()

    found, at = [], 0
    for space in _LONG_SPACE.finditer(text):
        # Such a run is one match, but for its last character if more text follows.
        end = space.end() - (space.end() < len(text))
        found += map(to_ids, parts(text[at : space.start()]))
        found.append(to_ids(text[space.start() : end], r"[\s\S]+"))
        at = end
    return b"".join([*found, *map(to_ids, parts(text[at:]))])


def decode(ranks: bytes, ids: bytes) -> bytes:
    """The bytes that the ids stand for; they need not be valid UTF-8."""
    return _encoding(ranks).decode_bytes(np.frombuffer(ids, "<u4").tolist())


def read_ranks(path: str) -> bytes:
    """The rank file (base64 token and rank in each line), read where the job is started."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with its whole ``text`` encoded: token_ids (binary, little-endian unsigned
    32-bit integers; ``numpy.frombuffer(ids, "<u4")`` reads them) and n_tokens (long).

    A null text is encoded like an empty one: no ids. Other columns are kept; columns
    named token_ids or n_tokens are replaced. The rank file travels to the executors with
    the job, so only the driver has to have it.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf("binary")
    def to_ids(texts: pa.Array) -> pa.Array:
        return pa.array([encode(ranks.value, text.as_py() or "") for text in texts], pa.binary())

    return docs.withColumn("token_ids", to_ids("text")).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with column decoded: the bytes that its token_ids stand for (null: no bytes)."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        return pa.array([decode(ranks.value, x.as_py() or b"") for x in ids], pa.binary())

    return encoded.withColumn("decoded", to_bytes("token_ids"))


def default_rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of ``documents``; one row per document with its number
    of ids and the SHA-256 of the ids and of the decoded bytes."""
    docs = parquet_table(spark, folder, "documents").select("doc_id", "text")
    both = decode_documents(encode_documents(docs, default_rank_file()), default_rank_file())
    return both.select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
