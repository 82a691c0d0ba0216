"""Byte-level BPE on runs of white space that are too long for the library's pattern search."""

from __future__ import annotations

import random
import re

import numpy as np

from stationcast.llm import byte_bpe


def test_long_white_space_is_encoded_whole():
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    for text in ("a" + " " * 1_200_000 + "b", "\n" * 1_100_000, "\t " * 600_000 + "."):
        assert byte_bpe.decode(ranks, byte_bpe.encode(ranks, text)) == text.encode()


def test_separate_white_space_gives_the_library_s_ids(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_LONG_SPACE", re.compile(r"[^\S\x1c-\x1f]{3,}"))
    ranks, draw = byte_bpe.read_ranks(byte_bpe.default_rank_file()), random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices(" \n\t\x1c\x85ab1.'s", k=draw.randrange(30)))
        assert np.frombuffer(byte_bpe.encode(ranks, text), "<u4").tolist() == byte_bpe._encoding(ranks).encode_ordinary(text)
