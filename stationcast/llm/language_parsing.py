"""Language identification by cross-parsing.

A text is parsed greedily into the longest phrases that occur in a sample of a
language. Text of the same language needs few, long phrases; the number of phrases
per byte estimates the cross entropy. The language needing the fewest wins. A suffix
automaton of each sample gives the longest matches in one step per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.llm.graph import parquet_table

SAMPLE_TEXTS = 200
"""Most labelled texts per language that a model learns from."""
SAMPLE_CHARACTERS = 32_000
"""Characters per language after which no further text is taken."""
SHORT_TEXT = 2_000
"""Texts of up to so many characters are preferred for learning, so that many different ones fit."""
BLOCK_BYTES = 512
"""Blocks of a text that are parsed side by side; phrases go on across them."""
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_NO_LETTERS = regex.compile(r"\P{L}+")


def normalised(text: str) -> bytes:
    """Lower-case letters in UTF-8 with one space for everything between words."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode()


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``sample``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for byte in sample:
        state, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = state
            at = link[at]
        if at >= 0:
            target = moves[at][byte]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(byte) == target:
                    moves[at][byte] = copy
                    at = link[at]
        last = state
    return moves


def _parsed(steps: np.ndarray, width: int, columns: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last state and phrases begun of each block, given all blocks' first symbols, then their second ones and so on."""
    count = np.zeros(len(state), np.int32)
    for column in columns:
        step = steps[state * width + column]
        count += step & 1
        state = step >> 1
    return state, count


def _walked(steps: np.ndarray, width: int, block: list[int], state: int) -> tuple[int, int]:
    """The same for one block."""
    count = 0
    for symbol in block:
        step = steps.item(state * width + symbol)
        count += step & 1
        state = step >> 1
    return state, count


@dataclass(frozen=True)
class LanguageModel:
    """For each language a table of steps, state by symbol: the next state times two, plus
    one if the symbol begins a new phrase. Symbol 0 is padding, 1 any byte not in a sample."""

    languages: tuple[str, ...]
    symbols: np.ndarray
    steps: tuple[np.ndarray, ...]

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases that each text (normalised) needs in each language.

        All blocks are parsed at once, first as if a phrase began with each, then from where the
        block before ended. The two runs mostly meet within a block; where they do not, the blocks
        are parsed again one after another.
        """
        blocks = [-(-len(text) // BLOCK_BYTES) for text in texts]
        padded = b"".join(text.ljust(n * BLOCK_BYTES, b"\0") for text, n in zip(texts, blocks))
        rows = self.symbols[np.frombuffer(padded, np.uint8)].reshape(-1, BLOCK_BYTES)
        width, owner = int(self.symbols.max()) + 1, np.repeat(np.arange(len(texts)), blocks)
        later = np.flatnonzero(owner[1:] == owner[:-1]) + 1
        every, rest = rows.T.copy(), rows[later].T.copy()
        result = np.zeros((len(texts), len(self.languages)), np.int64)
        for k, steps in enumerate(self.steps):
            begin = np.zeros(len(rows), np.int32)
            end, count = _parsed(steps, width, every, begin)
            begin[later] = end[later - 1]
            end[later], count[later] = _parsed(steps, width, rest, begin[later])
            for at in later[begin[later] != end[later - 1]].tolist():
                while at < len(rows) and owner[at] == owner[at - 1] and begin[at] != end[at - 1]:
                    begin[at] = end[at - 1]
                    end[at], count[at] = _walked(steps, width, rows[at].tolist(), int(begin[at]))
                    at += 1
            result[:, k] = np.bincount(owner, count, len(texts))
        return result

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of one text."""
        return self.predict_all([text])[0]

    def predict_all(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score) of each text. The score is the share of phrases saved against
        the second-best language (1 if only one was learnt); ties go to the first by name."""
        counts = self.phrases([normalised(text or "") for text in texts])
        result = []
        for text, row in zip(texts, counts):
            if not self.languages or not text or not _LETTER.search(text):
                result.append((UNDETERMINED, 0.0))
                continue
            order = np.argsort(row, kind="stable")
            rest = row[order[1]] if len(row) > 1 else 0
            result.append((self.languages[order[0]], float(1 - row[order[0]] / rest) if rest else 1.0))
        return result


def fit(samples: dict[str, bytes]) -> LanguageModel:
    """Model of normalised sample text by language."""
    languages = tuple(sorted(samples))
    symbols = np.ones(256, np.int32)
    used = sorted(set(b"".join(samples.values())) - {0})
    symbols[used] = np.arange(2, len(used) + 2)
    symbols[0] = 0
    tables = []
    for language in languages:
        moves = suffix_automaton(samples[language])
        first = np.ones(len(used) + 2, np.int32)
        for byte, state in moves[0].items():
            first[symbols[byte]] = 2 * state + 1
        table = np.tile(first, (len(moves), 1))
        for state, row in enumerate(moves):
            for byte, target in row.items():
                table[state, symbols[byte]] = 2 * target + (state == 0)
        table[:, 0] = 2 * np.arange(len(moves))
        tables.append(table.ravel())
    return LanguageModel(languages, symbols, tuple(tables))


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_characters: int = SAMPLE_CHARACTERS) -> LanguageModel:
    """Fit on a bounded sample of ``labelled`` (doc_id, text, lang): up to ``sample_texts`` whole
    texts per language, drawn by a hash of their id, until they have ``sample_characters``. Texts of
    up to SHORT_TEXT characters come first, then the shortest. Null texts and labels are left out."""
    excess = F.greatest(F.length("text") - SHORT_TEXT, F.lit(0)).alias("excess")
    pick = F.struct(excess, F.xxhash64("doc_id").alias("rank"), "doc_id", F.length("text").alias("length"))
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    drawn = usable.groupBy("lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(sample_texts)).alias("draw")).agg(F.min(pick).alias("pick"))
    before = F.sum("pick.length").over(Window.partitionBy("lang").orderBy("pick").rowsBetween(Window.unboundedPreceding, -1))
    wanted = drawn.withColumn("before", before).where(F.coalesce("before", F.lit(0)) < sample_characters)
    wanted = wanted.select("lang", "pick.doc_id", "pick.length")
    same = [usable["lang"] == wanted["lang"], usable["doc_id"] == wanted["doc_id"], F.length(usable["text"]) == wanted["length"]]
    texts: dict[str, list[bytes]] = {}
    for row in usable.join(F.broadcast(wanted), same, "left_semi").select("lang", "text").distinct().orderBy("lang", "text").collect():
        texts.setdefault(row["lang"], []).append(normalised(row["text"]))
    return fit({lang: b" ".join(own) for lang, own in texts.items()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) of its whole ``text``.

    Texts that are null or have no letter get ``und`` and score 0. Other columns are
    kept; columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), 2000):
            found += shared.value.predict_all(texts.slice(at, 2000).to_pylist())
        names, scores = [x[0] for x in found], [x[1] for x in found]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    kept = F.struct(*[c for c in docs.columns if c not in ("lang_pred", "score")])
    return docs.select(kept.alias("row"), predicted("text").alias("found")).select("row.*", "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labels of three quarters of them.

    held_out marks the quarter (crc32 of the id modulo 4 is 2) that is never learnt from.
    """
    docs = parquet_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
