"""Encoding on fragments against the tokenizer library on whole texts."""

import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stationcast.llm import fragment_bpe as bpe


@pytest.fixture(scope="module")
def file() -> str:
    return bpe.read_tokenizer(bpe.default_tokenizer_file())


def made_up_texts(n: int) -> list[str]:
    """Random strings (made up for the test) of pieces that sit badly at fragment borders."""
    pieces = [
        " ", "  ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u2003", "\u3000", "\x1c", "\x85", "'", "'s", "'ll", "'re", "it's", "\"'s",
        "!?", "qz", "Zq", "the", "W\u00f6rt", "\u00e9", "e\u0301", "\u4e2d\u6587", "\u65e5", "\U0001f642", "\U0001f469\u200d\U0001f467",
        "12", "\u0663", "<|endoftext|>", "<|", "|>", "\x00", "_", "==", "aaaa", "\u200b", "\u00df", "'t", "x'd",
    ]
    draw = random.Random(7)
    return ["".join(draw.choices(pieces, k=draw.randint(0, 30))) for _ in range(n)]


def test_ids_and_texts_equal_the_library(file):
    library = Tokenizer.from_str(file)
    texts = made_up_texts(20_000)
    ids = bpe.encoder(file).encode(pa.array(texts))
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert ids.to_pylist() == expected
    assert bpe.encoder(file).decode(ids).to_pylist() == library.decode_batch(expected, skip_special_tokens=False)


def test_any_ids_decode_as_the_library_does(file):
    draw = random.Random(3)
    ids = [[draw.randrange(50_257) for _ in range(draw.randint(0, 12))] for _ in range(3_000)]
    got = bpe.encoder(file).decode(pa.array(ids, pa.list_(pa.int32())))
    assert got.to_pylist() == Tokenizer.from_str(file).decode_batch(ids, skip_special_tokens=False)


def test_cuts_are_between_bytes_that_no_token_has_side_by_side(file):
    tokens = bpe.token_bytes(file)
    free = bpe.certain_cuts(tokens)
    assert free[ord("e"), ord(" ")] and not free[ord("t"), ord("h")]
    assert not any(free[a, b] for token in tokens for a, b in zip(token, token[1:]))


def test_slices_and_long_texts(file, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE_BYTES", 100)
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 1000)
    texts = ["", "a long text " * 50_000, "short", "", " " * 300_000 + "x", "z" * 20_000, ""]
    expected = [e.ids for e in Tokenizer.from_str(file).encode_batch(texts, add_special_tokens=False)]
    assert bpe.encoder(file).encode(pa.array(texts)).to_pylist() == expected
    assert bpe.encoder(file).encode(pa.array(texts).slice(2, 3)).to_pylist() == expected[2:5]


def test_documents_keep_their_columns_and_nulls_are_empty(spark):
    rows = [(1, None, "old"), (2, "", None), (3, "Hello world", "old"), (3, "Hello world", "old")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, token_ids STRING")
    name = bpe.default_tokenizer_file()
    got = bpe.decode_documents(bpe.encode_documents(docs, name), name)
    assert got.columns == ["doc_id", "text", "token_ids", "n_tokens", "decoded"]
    assert sorted((r.doc_id, r.n_tokens, r.decoded) for r in got.collect()) == [
        (1, 0, ""), (2, 0, ""), (3, 2, "Hello world"), (3, 2, "Hello world")]
    assert bpe.encode_documents(docs.limit(0), name).count() == 0


def test_digests_of_a_table(spark, tmp_path, file):
    texts = [None, "", "It's 12 o'clock.\n\nNext <|endoftext|> line", "na\u00efve \u4e2d\u6587"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = []
    for k, text in enumerate(texts):
        ids = Tokenizer.from_str(file).encode(text or "", add_special_tokens=False).ids
        expected.append((k, len(ids), sha(",".join(map(str, ids))), sha(text or "")))
    assert sorted(map(tuple, bpe.fragment_token_digests(spark, str(tmp_path)).collect())) == expected
