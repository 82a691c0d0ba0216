"""Byte-level BPE by a tokenizer file, on fragments between certain token boundaries.

Two bytes that stand side by side in no token of the vocabulary can never be merged, so a text
may be cut between them, its fragments encoded on their own and the ids put together. Most of
these cuts lie before a space, so fragments are about as short as words and repeat often: only
the distinct ones are encoded, and no text is too long.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationcast.llm.byte_columns import contents, slices, strings
from stationcast.llm.graph import parquet_table

SLICE_BYTES = 1 << 22
"""Texts encoded at once; a longer text is taken alone."""
REMEMBERED_BYTES = 1 << 26
"""Fragments and ids that an encoder remembers have at most about this many bytes."""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the tokenizer file: printable characters stand
    for themselves, all other bytes are numbered from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of every id. Added tokens stand for their own text."""
    letters, file = _byte_letters(), json.loads(tokenizer_json)
    found = {i: bytes(letters[c] for c in token) for token, i in file["model"]["vocab"].items()}
    found |= {added["id"]: added["content"].encode() for added in file["added_tokens"]}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def certain_cuts(tokens: Iterable[bytes]) -> np.ndarray:
    """Whether a text may be cut between two bytes (256 x 256 booleans).

    They are side by side in no token, and the search for words sees the same on both sides:
    it looks ahead from white space, so a cut behind white space needs more of it to follow,
    and it would take an apostrophe at the beginning of a fragment for a short form.
    """
    free = np.ones((256, 256), bool)
    for token in tokens:
        pairs = np.frombuffer(token, np.uint8)
        free[pairs[:-1], pairs[1:]] = False
    visible, space = np.zeros(256, bool), np.zeros(256, bool)
    visible[0x21:0x7F] = space[[0x09, 0x0A, 0x0D, 0x20]] = True
    free &= visible[:, None] | space[None, :]
    free[:, 0x80:0xC0] = False  # inside a character
    free[:, ord("'")] = False
    return free


class FragmentEncoder:
    """Encodes and decodes with one tokenizer, and remembers the ids of fragments that it met."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer, tokens = Tokenizer.from_str(tokenizer_json), token_bytes(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.cuts, self.tokens = certain_cuts(tokens), pa.array(tokens, pa.large_binary())
        self.token_sizes = np.array([len(token) for token in tokens])
        self._forget()

    def _forget(self) -> None:
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_list(pa.int32()))

    def _learn(self, fragments: pa.Array) -> None:
        """Encode new fragments.

        Where one fragment's end and another's leading space are a certain cut, both can be
        encoded in one string; its ids are told apart by their tokens' bytes. That takes less
        memory than to encode them one by one, as is done with the few others.
        """
        bounds, data = contents(fragments)
        joins = (data[bounds[:-1]] == 0x20) & self.cuts[data[bounds[1:] - 1], 0x20]
        together, single = fragments.filter(pa.array(joins)), fragments.filter(pa.array(~joins))
        ends, text = contents(together)
        joined = self.tokenizer.encode_batch_fast([text.tobytes().decode()], add_special_tokens=False)[0]
        ids = np.array(joined.ids, np.int32)
        starts = np.searchsorted(np.cumsum(self.token_sizes[ids]), ends, "right")
        others = [e.ids for e in self.tokenizer.encode_batch_fast(single.to_pylist(), add_special_tokens=False)]
        self.known = pa.concat_arrays([self.known, together, single])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, pa.LargeListArray.from_arrays(starts, ids), pa.array(others, pa.large_list(pa.int32()))]
        )

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        if self.known.nbytes + self.known_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        offsets, data = contents(texts)
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = self.cuts[data[:-1], data[1:]]
        begins[offsets] = True
        starts = np.flatnonzero(begins[:-1])
        fragments = strings(np.append(starts, offsets[-1]), data).dictionary_encode()
        distinct = fragments.dictionary
        places = pc.index_in(distinct, value_set=self.known)
        if places.null_count:
            self._learn(distinct.filter(places.is_null()))
            places = pc.index_in(distinct, value_set=self.known)
        ids = self.known_ids.take(places.take(fragments.indices))
        at = np.searchsorted(starts, offsets)
        return pa.ListArray.from_arrays(pa.array(np.asarray(ids.offsets)[at], pa.int32()), ids.flatten())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text (null: empty), as the tokenizer gives them without special tokens added.
        The text of an added token, such as an end-of-text mark, has that token's id."""
        found = [self._encode_slice(part) for part in slices(texts, SLICE_BYTES)]
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text that each list of ids (null: none) stands for, special tokens included. Bytes
        that are no UTF-8 become replacement characters."""
        texts = []
        for one in ids:
            data = contents(self.tokens.take(one.values))[1] if one.is_valid else np.empty(0, np.uint8)
            texts.append(data.tobytes().decode("utf-8", "replace"))
        return pa.array(texts, pa.string())


@cache
def encoder(tokenizer_json: str) -> FragmentEncoder:
    """The encoder for a tokenizer file's text, kept as long as the process runs."""
    return FragmentEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file, read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with the ids of its whole ``text``: token_ids (array of int) and n_tokens (long).

    A null text is encoded like an empty one: no ids. Other columns are kept; columns named
    token_ids or n_tokens are replaced. Only the driver has to have the tokenizer file.
    """
    file = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        return encoder(file.value).encode(texts)

    return docs.withColumn("token_ids", to_ids("text")).withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with column decoded: the text that its token_ids stand for (null: empty)."""
    file = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    @F.arrow_udf("string")
    def to_text(ids: pa.Array) -> pa.Array:
        return encoder(file.value).decode(ids)

    return encoded.withColumn("decoded", to_text("token_ids"))


def default_tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fragment_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of ``documents``; one row per document with its number of
    ids, the SHA-256 of the ids in decimal, joined by commas, and that of the decoded text."""
    docs = parquet_table(spark, folder, "documents").select("doc_id", "text")
    both = decode_documents(encode_documents(docs, default_tokenizer_file()), default_tokenizer_file())
    return both.select(
        "doc_id", "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
