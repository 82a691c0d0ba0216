"""Clean a text corpus for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder) and returns the
documents that it keeps; the last one returns them encoded. ``run`` stores every stage's
result as Parquet in the session's shared checkpoint folder and starts the next from there.
A run that was given a name goes on after its last finished stage when it is started again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.benchmark_templates import find_benchmark_items
from stationcast.llm.byte_bpe import default_rank_file, encode_documents
from stationcast.llm.graph import parquet_table
from stationcast.llm.line_templates import drop_repeated_lines
from stationcast.llm.simhash_golay import simhash_groups
from stationcast.llm.toxicity_chain import fit_chain, labelled_documents
from stationcast.sources.files import stored, work_dir

LEAST_OWN_SHARE = 0.2
"""Share of a text that has to be its own: with less, at least 0.8 of it is in earlier documents."""


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the folder's labels, does not reject."""
    return fit_chain(labelled_documents(spark, folder)).predict(docs).where("NOT rejected").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier documents have. Those with hardly any text of their
    own are near copies and go as a whole, so that no fragments of them stay; those that were empty
    before stay. n_chars follows the text."""
    rest = drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | ((F.col("own_share") > LEAST_OWN_SHARE) & (F.trim("text") != "")))
    chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return rest.withColumn("n_chars", chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each SimHash group."""
    first = simhash_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no item of the folder's benchmark is found."""
    found = find_benchmark_items(docs, parquet_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with token_ids in place of their text, and n_tokens."""
    return encode_documents(docs, default_rank_file()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("simhash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("byte-level bpe", encode_texts),
]


def run(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder`` and return the stored result of the last.

    Stages that a stopped run of the same ``name`` finished are not repeated; give each set of
    input tables a name of its own. Without a name everything is computed anew.
    """
    docs, out = parquet_table(spark, folder, "documents"), work_dir(spark, "corpus", name or uuid.uuid4().hex)
    for k, (_, stage) in enumerate(STAGES):
        docs = spark.read.parquet(stored(spark, f"{out}/{k}", lambda path: stage(spark, docs, folder).write.parquet(path)))
    return docs
