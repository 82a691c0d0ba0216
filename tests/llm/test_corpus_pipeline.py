"""All stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import random
import uuid

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def tables(spark, folder: str, texts: dict[int, str | None], items: list[str]) -> str:
    rows = [(k, text, None, "web", None if text is None else len(text)) for k, text in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int("rudeword" in (text or ""))) for k, text in texts.items() if k >= 1000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_drop_what_they_are_for_and_keep_the_rest(spark, tmp_path):
    draw = random.Random(1)
    lines = [sentence(draw, 15) for _ in range(40)]
    other = [*lines[:20], sentence(draw, 15), *lines[21:]]
    passage, item, long = sentence(draw, 60), sentence(draw, 25), sentence(draw, 400)
    texts = {
        1: "\n".join(lines), 2: "\n".join(other),  # near copies that differ in one line
        3: f"{sentence(draw, 50)}\n{passage}", 4: f"{sentence(draw, 50)}\n{passage}",
        5: f"{sentence(draw, 40)} {item} {sentence(draw, 40)}",
        6: f"{sentence(draw, 30)} rudeword {sentence(draw, 5)} rudeword",  # made up for the test
        7: None, 8: "", 9: long, 10: long.replace(" ", "  ", 1), 11: "12 34 56\n7 8 9",
    }
    texts |= {1000 + k: sentence(draw, 40) + " rudeword" * 2 * (k % 4 == 0) for k in range(200)}
    folder = tables(spark, str(tmp_path), texts, [item])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{len(kept)}")
        docs = spark.read.parquet(f"{folder}/{len(kept)}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r["doc_id"]: r["text"] for r in docs.where("doc_id < 1000").collect()})
    toxicity, line_dedup, simhash, benchmark = kept
    assert toxicity == {k: text for k, text in texts.items() if k < 1000 and k != 6}
    assert line_dedup == {k: text for k, text in toxicity.items() if k != 2} | {4: texts[4].split("\n")[0]}
    assert {*simhash} == {*line_dedup} - {8, 10}  # null and empty texts are alike
    assert {*benchmark} == {*simhash} - {5}
    result = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in result.where("doc_id < 1000").collect()} == {*benchmark} and "token_ids" in result.columns


def test_a_named_run_goes_on_where_it_stopped(spark, tmp_path, monkeypatch):
    folder, name, calls = tables(spark, str(tmp_path), {1: "a b c"}, ["x"]), uuid.uuid4().hex, []

    def first(spark, docs, folder):
        calls.append("first")
        return docs

    def second(spark, docs, folder):
        calls.append("second")
        if calls.count("second") == 1:
            raise RuntimeError("stopped")
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", first), ("second", second)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, name)
    assert corpus_pipeline.run(spark, folder, name).count() == 1
    assert calls == ["first", "second", "second"]


def test_pipeline_of_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, str(tmp_path), {}, [])).count() == 0
