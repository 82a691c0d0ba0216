"""Recurring lines removed by a tree of line templates.

Lines are parsed to a fixed depth: first by their number of words, then by their leading
words. Below that, lines belong to one template if they agree in all words but those of one
variable field, a fifth of the rest. Digits count as alike in lines that also have words. A line
whose template an earlier document has too is dropped, so boilerplate, licences and passages that
many documents share stay in the first one only. Passages inside lines go the same way, whatever
stands around them: runs of whole sentences that earlier documents have too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.llm.graph import checkpointed, parquet_table
from stationcast.sources.files import new_folder

LEADING = 2
"""Leading words that lines of a template have in common."""
FIELDS = 5
"""Variable fields tried: each is this fraction of the words after the leading ones."""
LEAST_WORDS = 3
"""Shorter lines often recur by chance, as rows of figures do: they are rare lines."""
LEAST_DOCS = 3
"""Documents that have to have a rare line before it counts as recurring."""
FIELD_WORDS = 10
"""Shorter lines have no variable field."""
PASSAGE_WORDS = 20
"""Least words of a passage inside a line."""
SENTENCE_END = "(?<=[.!?]) "
"""Where a line is split into sentences."""
HOT_SHARE = 0.001
"""Share of all lines or sentences above which one that recurs is not left to a single task."""
ORDINARY = r"(?<![^ ])\p{L}[^ ]* [^\p{L}]*\p{L}[^ ]* [^\p{L}]*\p{L}"
"""Three words with letters."""


def text_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, words, n, rare): the lines of all texts that are not blank, by place from 0,
    with their words and the number of these.

    Runs of digits are all the same in lines with three ordinary words. Others, such as rows of
    figures, are their own template; these and very short lines often recur by chance and are
    marked as rare ones.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "own")).where("trim(own) <> ''")
    ordinary = lines.select("doc_id", "line", "own", F.col("own").rlike(ORDINARY).alias("ordinary"))
    same = F.when(F.col("ordinary"), F.regexp_replace("own", "[0-9]+", "0")).otherwise(F.col("own"))
    words = ordinary.select("doc_id", "line", "ordinary", F.split(same, " ").alias("words"))
    return words.select("doc_id", "line", "words", F.size("words").alias("n"), (~F.col("ordinary") | (F.size("words") < LEAST_WORDS)).alias("rare"))


def template_keys(lines: DataFrame) -> DataFrame:
    """(doc_id, line, rare, keys): hashes of the templates that each of ``lines`` fits, one per
    place of the variable field, or one of all words if the line is short or rare."""
    rest = F.col("n") - LEADING
    edges = [(LEADING + F.floor(rest * k / FIELDS)).cast("int") for k in range(FIELDS + 1)]
    parts = [F.xxhash64(F.slice("words", a + 1, b - a)) for a, b in zip(edges, edges[1:])]
    long = ~F.col("rare") & (F.col("n") >= FIELD_WORDS)
    fields = F.when(long, F.array(F.xxhash64(F.slice("words", 1, LEADING)), *parts))
    hashed = lines.select("doc_id", "line", "rare", "n", fields.alias("fields"), F.when(~long, F.xxhash64("n", "words")).alias("whole"))
    without = [F.xxhash64("n", F.lit(k), *[F.get("fields", F.lit(other)) for other in range(FIELDS + 1) if other != k + 1]) for k in range(FIELDS)]
    return hashed.select("doc_id", "line", "rare", F.when(F.col("whole").isNull(), F.array(*without)).otherwise(F.array("whole")).alias("keys"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own and read from there."""
    folder = new_folder(df.sparkSession, "corpus", name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def recurring(keyed: DataFrame, least_docs: Column) -> DataFrame:
    """Rows of ``keyed`` (doc_id, key and others) whose key a document with a smaller doc_id has
    too, if at least ``least_docs`` documents have it.

    Rows of one key meet in one task, except for keys with more than HOT_SHARE of all rows:
    there are at most 1 / HOT_SHARE of these, so they are counted where they lie and looked up.
    """
    # Has every key above that share, and maybe others, but never more than 1 / HOT_SHARE.
    hot = F.col("key").isin(keyed.stat.freqItems(["key"], HOT_SHARE).first()[0] or [])
    same = Window.partitionBy("key")
    rest = keyed.where(~hot).withColumn("nth", F.dense_rank().over(same.orderBy("doc_id"))).withColumn("docs", F.max("nth").over(same))
    owners = keyed.where(hot).select("key", "doc_id").distinct().groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs"))
    common = keyed.where(hot).join(F.broadcast(owners), "key").where("doc_id > first")
    found = [part.where(F.col("docs") >= least_docs).select(*keyed.columns) for part in (rest.where("nth > 1"), common)]
    return found[0].union(found[1])


def repeated_whole_lines(lines: DataFrame) -> DataFrame:
    """(doc_id, line) of the lines whose template a document with a smaller doc_id has; rare lines
    only if at least LEAST_DOCS documents have them."""
    keyed = saved(template_keys(lines), "line_keys").select("doc_id", "line", "rare", F.explode("keys").alias("key"))
    return recurring(keyed, F.when(F.col("rare"), LEAST_DOCS).otherwise(2)).select("doc_id", "line").distinct()


def repeated_passages(lines: DataFrame) -> DataFrame:
    """(doc_id, line, sentence): sentences, by place from 0, of the passages inside ``lines``: runs
    of at least PASSAGE_WORDS words in sentences that documents with a smaller doc_id have."""
    texts = lines.where(F.col("n") >= PASSAGE_WORDS).select("doc_id", "line", F.array_join("words", " ").alias("text"))
    each = texts.select("doc_id", "line", F.posexplode(F.split("text", SENTENCE_END)).alias("sentence", "text"))
    spaces = F.length("text") - F.length(F.replace("text", F.lit(" ")))
    hashed = saved(each.select("doc_id", "line", "sentence", F.xxhash64("text").alias("key"), (spaces + 1).alias("size")), "sentences")
    later = recurring(hashed, F.lit(2))
    place = F.col("sentence") - F.row_number().over(Window.partitionBy("doc_id", "line").orderBy("sentence"))
    run = Window.partitionBy("doc_id", "line", "run")
    runs = later.withColumn("run", place).withColumn("length", F.sum("size").over(run))
    return runs.where(F.col("length") >= PASSAGE_WORDS).select("doc_id", "line", "sentence")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, lines, parts): places, from 0, of the lines that recur, and of lines with recurring
    passages, with their sentences. Documents without either are left out."""
    lines = text_lines(docs)
    whole = repeated_whole_lines(lines).select("doc_id", "line", F.lit(None).cast("array<int>").alias("sentences"))
    inside = repeated_passages(lines).groupBy("doc_id", "line").agg(F.collect_list("sentence").alias("sentences"))
    # A line that recurs as a whole may hold such a passage too: it goes as a whole.
    found = whole.union(inside).groupBy("doc_id", "line").agg(F.bool_and(F.col("sentences").isNotNull()).alias("part"), F.max("sentences").alias("sentences"))
    found = found.select("doc_id", "line", F.when(F.col("part"), F.col("sentences")).alias("sentences"))
    return found.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("sentences").isNull(), F.col("line"))).alias("lines"),
        F.collect_list(F.when(F.col("sentences").isNotNull(), F.struct("line", "sentences"))).alias("parts"),
    )


def _others(array: Column, places: Column) -> Column:
    """Places, from 0, of ``array`` that are not among ``places``."""
    return F.array_except(F.sequence(F.lit(0), F.size(array) - 1), places)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with recurring lines and passages taken
    out of text; n_dropped, the number of lines taken out or shortened; and own_share, the share of
    the text's characters that is left (1 if nothing was taken out).

    Null texts stay null. A document all of whose lines recur keeps an empty text; it is for
    the caller to keep or drop it, as it is for one with little text of its own: that is a near
    copy of earlier ones. Columns named n_dropped or own_share are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_dropped", "own_share")]
    rows = docs.select("doc_id", F.struct(*kept).alias("row")).join(checkpointed(repeated_lines(docs)), "doc_id", "left")
    rows = rows.withColumn("all_lines", F.when(F.col("lines").isNotNull(), F.split("row.text", "\n")))

    def shortened(part: Column) -> Column:
        def rest(sentences: Column) -> Column:
            return F.transform(_others(sentences, part["sentences"]), lambda k: F.get(sentences, k))

        own = F.transform(F.array(F.split(F.get("all_lines", part["line"]), SENTENCE_END)), rest)[0]
        return F.struct(part["line"].alias("at"), F.array_join(own, " ").alias("line"))

    parts = F.filter(F.transform("parts", shortened), lambda part: part["line"] != "")
    touched = F.array_union("lines", F.transform("parts", lambda part: part["line"]))
    whole = F.transform(_others(F.col("all_lines"), touched), lambda at: F.struct(at.alias("at"), F.get("all_lines", at).alias("line")))
    rest = F.array_sort(F.concat(whole, parts))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(rest["line"], "\n"))
    result = rows.select("row", text.alias("rest"), F.when(F.col("lines").isNull(), 0).otherwise(F.size(touched)).alias("n_dropped"))
    own_share = F.when(F.col("n_dropped") == 0, 1.0).otherwise(F.length("rest") / F.length("row.text"))
    return result.select(
        *[F.col("rest").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in kept],
        "n_dropped", own_share.alias("own_share"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with the lines that earlier documents have taken out."""
    return drop_repeated_lines(parquet_table(spark, folder, "documents").select("doc_id", "text"))
