"""Benchmark questions in documents, found even if their numbers, names and units changed.

Texts are turned into templates: numbers, units after numbers and names become typed
placeholders. A benchmark item is found in a document if nearly all of its windows of
template words occur there, in one place. The values behind the placeholders are then
compared: wherever the item repeats a value, the document has to repeat its own, as a
question does that was only given new figures. Windows of little but placeholders would
fit any list of names or figures: they do not count, and items that consist of them are
found by their own words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.graph import checkpointed, parquet_table

WINDOW = 5
"""Words in a window."""
LEAST_SHARE = 0.8
"""Share of an item's windows that a document has to have."""
ORDINARY_WORDS = 2
"""Least words of a template window that are no placeholders."""
BROADCAST_WINDOWS = 1_000_000
"""Most benchmark windows that are sent to every executor; those of larger benchmarks are shuffled."""
UNITS = (
    "mm cm m km ft yd mi mg g kg t lb oz ml l gal s sec min h hr hours minutes seconds days weeks months years "
    "meters metres kilometers kilometres miles feet inches grams kilograms pounds ounces liters litres gallons "
    "mph kmh degrees percent dollars cents euros usd eur"
)
"""Words that count as a unit when they follow a number."""


def _plain(text: Column) -> Column:
    """Lower-case words of ``text`` without punctuation; where only punctuation stood, an empty word."""
    bare = F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\s#]+", "")
    return F.split(F.regexp_replace(F.lower(bare), r"[\t-\r]", " "), " ")


def _counted(text: Column) -> Column:
    """``text`` with placeholders for numbers (#n) and units after a number (#u)."""
    numbers = F.regexp_replace(text, r"[0-9][0-9.,]*", "#n")
    return F.regexp_replace(numbers, rf"#n (?i:{'|'.join(UNITS.split())})(?![\p{{L}}\p{{N}}])", "#n #u")


def _template(text: Column) -> Column:
    """The same words with placeholders, also for names (#p): all capitalised words, as a name
    may begin a sentence."""
    return _plain(F.regexp_replace(_counted(text), r"(?<!\S)[^\p{L}\p{N}\s]*\p{Lu}\S*", "#p"))


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """(key, at, window): hashes of the template windows by place; a shorter text is one window.
    Where names make a difference, a place also has the window with all words in lower case, by
    which copies in other case are found."""
    named, lower = (F.array_remove(words, "") for words in (_template(F.col("text")), _plain(_counted(F.col("text")))))
    texts = texts.select(key, named.alias("named"), lower.alias("lower")).where(F.size("named") > 0)

    def hashes(w: str) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - WINDOW + 1, F.lit(1)))
        return F.transform(starts, lambda first, at: F.xxhash64(first, *[F.get(w, at + k) for k in range(1, WINDOW)]))

    both = F.zip_with(hashes("named"), hashes("lower"), lambda a, b: F.array_distinct(F.array(a, b)))
    return texts.select(key, F.posexplode(both).alias("at", "both")).select(key, "at", F.explode("both").alias("window"))


def _telling_places(benchmark: DataFrame) -> DataFrame:
    """(item_id, at) of the windows with enough words that are no placeholders. Only items need the
    check: what equals such a window has as many of them."""
    words = benchmark.select("item_id", F.array_remove(_template(F.col("text")), "").alias("words"))
    each = words.select("item_id", "words", F.posexplode("words").alias("at", "first"))
    ordinary = F.filter(F.slice("words", F.col("at") + 1, F.lit(WINDOW)), lambda word: ~word.startswith("#"))
    return each.where(F.size(ordinary) >= ORDINARY_WORDS).select("item_id", "at")


def _phrases(texts: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """(key, at, window): hashes of all runs of so many words as they are, numbers and names
    included. They stand for items that a template would find by chance."""
    texts = texts.select(key, F.array_remove(_plain(F.col("text")), "").alias("w"))

    def hashes(first: Column, at: Column) -> Column:
        runs = [F.when(F.size("w") >= at + n, F.xxhash64(F.lit(n), first, *[F.get("w", at + k) for k in range(1, n)])) for n in lengths]
        return F.array_compact(F.array(*runs))

    return texts.select(key, F.posexplode(F.transform("w", hashes)).alias("at", "runs")).select(key, "at", F.explode("runs").alias("window"))


def _asked(benchmark: DataFrame) -> DataFrame:
    """(item_id, item_at, asked): the values of the items that a copy has to keep or to change
    throughout. An ordinary word that only begins a sentence is none: the benchmark has it in
    lower case elsewhere."""
    inside = _plain(F.regexp_replace("text", r"\p{Lu}(?<=\p{Ll}[,;]? \p{Lu})\S*", "#p"))
    both = F.arrays_zip(_template(F.col("text")).alias("t"), _plain(F.col("text")).alias("value"), inside.alias("inside"))
    words = benchmark.select("item_id", F.posexplode(F.filter(both, lambda w: w["t"] != "")).alias("item_at", "w"))
    slots = words.where(F.col("w.t").contains("#")).select("item_id", "item_at", F.col("w.t").alias("slot"), F.col("w.value").alias("asked"), "w.inside")
    ordinary = words.where(~F.col("w.t").contains("#")).select(F.col("w.value").alias("ordinary")).distinct()
    begins = (F.col("asked") == F.col("ordinary")) & (F.col("slot") == "#p") & (F.col("inside") != "#p")
    return slots.join(ordinary, begins, "left_anti").select("item_id", "item_at", "asked")


def _compared(hits: DataFrame, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, place, fits, reworded): whether a document repeats its values where the
    item does, and whether any differs from the item's.

    Each word is looked up where the windows around it were found, so words added or left out
    elsewhere do not matter. If they were found at several places, one value that fits is enough.
    """
    around = F.explode(F.sequence(F.lit(0), F.lit(WINDOW - 1))).alias("k")
    windows = hits.select("doc_id", "item_id", "place", F.explode("met").alias("m")).select("*", around)
    pairs = windows.select("doc_id", "item_id", "place", (F.col("m.item_at") + F.col("k")).alias("item_at"), (F.col("m.at") + F.col("k")).alias("at"))
    texts = docs.select("doc_id", "text").join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
    own = texts.select("doc_id", F.posexplode(F.array_remove(_plain(F.col("text")), "")).alias("at", "value"))
    values = pairs.distinct().join(_asked(benchmark), ["item_id", "item_at"]).join(own, ["doc_id", "at"])
    key = ["doc_id", "item_id", "place", "asked"]
    by_value = values.groupBy(*key, "value").agg(F.collect_set("item_at").alias("there"))
    here, same = F.size("there"), F.col("asked") == F.col("value")
    by_asked = by_value.groupBy(*key).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("there")))).alias("places"),
        F.max(here).alias("most"), F.max(F.when(same, here).otherwise(0)).alias("kept"),
    )
    return by_asked.groupBy(*key[:-1]).agg(F.expr("every(most = places)").alias("fits"), F.expr("some(kept < places)").alias("reworded"))


def _wanted_windows(benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
    """(item_id, at, window) of all items, and the lengths of those windows that are runs of an
    item's own words."""
    templates = checkpointed(_windows(benchmark, "item_id").join(_telling_places(benchmark), ["item_id", "at"], "left_semi"))
    telling = templates.groupBy("item_id").agg(F.countDistinct("at").alias("telling"))
    length = F.size(F.array_remove(_plain(F.col("text")), ""))
    items = benchmark.select("item_id", "text", length.alias("n")).where("n > 0").join(telling, "item_id", "left")
    vague = F.coalesce("telling", F.lit(0)) * 2 < F.col("n") - WINDOW + 1
    literal = checkpointed(items.where((F.col("n") < WINDOW) | vague).select("item_id", "text", F.least("n", F.lit(WINDOW)).alias("n")))
    lengths = sorted(r["n"] for r in literal.select("n").distinct().collect())
    usual = templates.join(literal.where(F.col("n") == WINDOW), "item_id", "left_anti")
    runs = [_phrases(literal.where(F.col("n") == n), "item_id", [n]) for n in lengths]
    return checkpointed(reduce(DataFrame.union, runs, usual)), lengths


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) that documents (doc_id, text) contain: doc_id, item_id,
    word (place of the item's first word, from 0), share of its windows found there, and
    reworded, whether values behind placeholders differ.

    Null and blank texts contain nothing and are contained in nothing. Items shorter than
    WINDOW words, or with placeholders in most places, are found with their own values; the
    short ones also with others as a whole document. Rows that share an item_id are searched
    for one by one, and the best find counts. Other columns are ignored.
    """
    benchmark = benchmark.select(F.struct("item_id", F.xxhash64("text").alias("text")).alias("item_id"), "text").distinct()
    items, own_words = _wanted_windows(benchmark)
    texts = _windows(docs, "doc_id")
    if own_words:
        texts = texts.union(_phrases(docs, "doc_id", own_words))
    sizes = items.groupBy("item_id").agg(F.countDistinct("at").alias("windows"))
    wanted = items.select("window", "item_id", F.col("at").alias("item_at"))
    few = items.count() <= BROADCAST_WINDOWS
    met = texts.join(F.broadcast(wanted) if few else wanted, "window").select("doc_id", "item_id", "at", "item_at")
    # Words added or left out move the rest of an item: places a few words apart are taken together.
    place = F.col("at") - F.col("item_at")
    area = F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda step: F.floor(place / WINDOW) + step))
    found = met.select("*", place.alias("word"), area.alias("area")).groupBy("doc_id", "item_id", "area").agg(
        F.countDistinct("item_at").alias("found"), F.mode("word", True).alias("word"),
        F.sort_array(F.collect_set(F.struct("item_at", "at"))).alias("met"),
    )
    share = (F.col("found") / F.col("windows")).alias("share")
    hits = found.join(sizes, "item_id").where(share >= LEAST_SHARE).select("doc_id", "item_id", "word", share, "met").distinct()
    hits = checkpointed(hits.withColumn("place", F.xxhash64("word", "met")))
    # A document can have the item several times, also with values that do not fit: the best place that fits counts.
    right = hits.join(_compared(hits, docs, benchmark), ["doc_id", "item_id", "place"], "left").where("fits IS NULL OR fits")
    best = F.max(F.struct("share", (-F.col("word")).alias("back"), F.coalesce("reworded", F.lit(False)).alias("reworded"))).alias("hit")
    return right.groupBy("doc_id", F.col("item_id.item_id").alias("item_id")).agg(best).select("doc_id", "item_id", (-F.col("hit.back")).alias("word"), "hit.share", "hit.reworded")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in any of the ``documents``."""
    return find_benchmark_items(parquet_table(spark, folder, "documents"), parquet_table(spark, folder, "benchmark"))
