"""Round trips: byte-level BPE, WARC archives, token files and shards."""

from __future__ import annotations

import hashlib
import io
import os
import zlib

import numpy as np
import pytest
import tiktoken

from stationcast.llm import byte_bpe, token_archive, warc_archives
from stationcast.llm.balanced_shards import balanced_shards
from stationcast.sources.files import work_dir

TEXTS = [None, "", " ", "Hello  world's 12 \n\n\t end ", "é" * 10, "a" * 3000, "word 12 " * 40_000, "x y \x1c z", "日本 語 <|endoftext|>"]


def documents(spark):
    return spark.createDataFrame([(k, text, "t") for k, text in enumerate(TEXTS)], "doc_id long, text string, decoded string")


def test_byte_bpe_gives_the_library_ids_and_the_text_back(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    whole = byte_bpe._encoding(ranks)
    assert isinstance(whole, tiktoken.Encoding)
    encoded = byte_bpe.encode_documents(documents(spark), byte_bpe.default_rank_file())
    for row in byte_bpe.decode_documents(encoded, byte_bpe.default_rank_file()).collect():
        text = TEXTS[row["doc_id"]] or ""
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert ids == whole.encode_ordinary(text) and row["n_tokens"] == len(ids) and row["decoded"] == text.encode()


def test_long_texts_are_cut_where_no_match_runs():
    text = "one two\n three  four" * 50
    assert "".join(byte_bpe.parts(text, 7)) == text and len(list(byte_bpe.parts(text, 7))) > 50


def test_pages_come_back_from_their_archives(spark):
    page = "<p>same</p>" * 20
    rows = [(3, "http://a/ä b", page), (1, None, page), (2, "x", None), (5, "x", "short"), (4, "x", "short"), (6, "x", page + "é" * 300_000)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, refers_to string")
    archives = warc_archives.write_archives(pages, work_dir(spark, "test-warc", os.urandom(8).hex()))
    found = {r["page_id"]: r for r in warc_archives.read_archives(archives).collect()}
    assert len(found) == 6
    for page_id, _, html in rows:
        data, row = (html or "").encode(), found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 1) if page_id == 3 else ("response", None))
        assert row["payload"] == (None if page_id == 3 else data)


def test_damaged_archives_are_refused():
    good = warc_archives.record_bytes(1, "u", b"payload", None) + warc_archives.record_bytes(2, "u", b"more", None)
    assert [r.payload for r in warc_archives.read_records(io.BytesIO(good))] == [b"payload", b"more"]
    with pytest.raises(ValueError):
        list(warc_archives.read_records(io.BytesIO(good[:-9])))
    plain = zlib.decompress(warc_archives.record_bytes(1, "u", b"payload", None), 31).replace(b"\r\n\r\npayload", b"\r\n\r\npaXload")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # corrupted on purpose
    with pytest.raises(ValueError, match="digest"):
        list(warc_archives.read_records(io.BytesIO(packer.compress(plain) + packer.flush())))


@pytest.mark.parametrize("ids", [[], [7], [0, 2**32 - 1, 5], [3] * 9000, list(np.random.default_rng(0).integers(0, 60_000, 9000))])
def test_ids_come_back_from_their_blocks(ids):
    ids = np.array(ids, np.int64)
    data = token_archive.file_bytes([4, 9], [ids, ids[:1]])
    doc_ids, documents = token_archive.read_file(data)
    assert doc_ids.tolist() == [4, 9] and documents[0].tolist() == ids.tolist() and documents[1].tolist() == ids[:1].tolist()


def test_blocks_are_read_alone():
    ids = np.random.default_rng(1).zipf(1.2, 3 * token_archive.BLOCK_IDS + 5) % 50_000
    blocks = token_archive.pack_blocks(ids)
    assert len(blocks) == 4 and token_archive.unpack_blocks(blocks).tolist() == ids.tolist()
    assert token_archive.unpack_blocks(blocks[2:3]).tolist() == ids[2 * token_archive.BLOCK_IDS : 3 * token_archive.BLOCK_IDS].tolist()


def test_words_encode_alike_alone_and_in_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = token_archive._tokenizer(file.read())
    # Made-up texts with odd white space, combining marks and the names of special tokens.
    texts = ["", " ", "It's  a\u00a0test\n\n'S x\t\u2003y", "e \u0301e\u0301\x1c1 2 34", "a<|endoftext|> <|endoftext|>b", "\u03a3\u0391\u03a3 \u0130 \u1100\u1161 \r\n...!? '"]
    whole = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert token_archive._TextEncoder(tokenizer, words_apart=True)(texts) == whole


def test_damaged_blocks_are_refused():
    data = bytearray(token_archive.file_bytes([1], [np.arange(500)]))
    data[-40] ^= 255  # corrupted on purpose
    with pytest.raises(ValueError, match="checksum"):
        token_archive.read_file(bytes(data))


@pytest.mark.parametrize("words_apart", [False, True])
def test_token_files_hold_documents_in_order(spark, words_apart):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark).where("doc_id <> 6").repartition(3)
    files = token_archive.write_token_files(docs, path, work_dir(spark, "test-tokens", os.urandom(8).hex()), words_apart=words_apart)
    with open(path, encoding="utf-8") as file:
        tokenizer = token_archive._tokenizer(file.read())
    start = 0
    for row in token_archive.read_token_files(files).orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["token_ids"]) == (start, len(ids), ids.tobytes())
        assert row["ids_crc32"] == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_shards_are_balanced_key_ranges_without_gaps(spark):
    sizes = {k * k: 1 + k * 7919 % 100 for k in range(2000)}
    docs = spark.createDataFrame([(k, n, "s") for k, n in sizes.items()], "id long, size long, part string")
    rows = balanced_shards(docs, "id", "size", 7).orderBy("id").collect()
    sums = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(7)]
    assert max(sums) - min(sums) <= 200 and [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    for s in range(7):
        own = [r["slot"] for r in rows if r["shard"] == s]
        assert own == list(range(len(own)))
    assert balanced_shards(docs.where("id < 3"), "id", "size", 7).count() == 2 and balanced_shards(docs.where("false"), "id", "size", 7).count() == 0


def test_shards_hold_whole_rows_with_repeated_and_missing_keys(spark):
    rows = [(None if k % 50 == 0 else k // 3, 10 + k % 7, f"text {k}") for k in range(900)]
    docs = spark.createDataFrame(rows, "id long, size long, shard string")
    whole = docs.withColumnRenamed("shard", "place")
    for tasks in (1, 5):
        found = balanced_shards(whole, "id", "size", 4, tasks).collect()
        assert sorted((r["place"], r["size"]) for r in found) == sorted((text, n) for _, n, text in rows)
        assert {r["shard"] for r in found if r["id"] is None} == {0}
        sums = []
        for s in range(4):
            own = sorted((r for r in found if r["shard"] == s), key=lambda r: r["slot"])
            assert [r["slot"] for r in own] == list(range(len(own)))
            keys = [-1 if r["id"] is None else r["id"] for r in own]
            assert keys == sorted(keys)
            sums.append(sum(r["size"] for r in own))
        assert max(sums) - min(sums) <= 2 * 3 * 16  # borders lie between keys of up to three rows
    assert set(balanced_shards(docs, "id", "size", 4).columns) == {"id", "size", "shard", "slot"}
