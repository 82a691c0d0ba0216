"""Toxic documents found by a classifier chain.

The chain predicts categories one after another with linear models on the words and the
style of a text. Each model after the first also sees the probabilities that the earlier
ones give, so categories that go together, or exclude each other, inform one another. For
training, those probabilities are out of fold: they come from models that have not seen
the row, as they will for new documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.graph import parquet_table

CATEGORIES = ("junk", "toxic")
"""Order of the chain: the last category decides about a document."""
TRAINING_ROWS = 12_000
"""Labelled documents a chain is fitted on at most, chosen by a hash of their id."""
FOLDS = 4
SELECTED_WORDS = 300
"""Words with a weight in each model: those most strongly tied to its category."""
RIDGE = 1.0
_WORD = re.compile(r"\w+")
_STYLE = 3


def features(text: str) -> tuple[list[int], list[float]]:
    """Hashes of the distinct lower-case words of ``text``, and its style: the shares of
    repeated words, of capitals and of characters outside words and spaces."""
    found = _WORD.findall(text.lower())
    distinct = set(found)
    size = max(len(text), 1)
    capitals = sum(map(len, re.findall(r"[^\W\d_a-zß-öø-ÿ]+", text))) / size
    marks = 1 - (sum(map(len, found)) + text.count(" ")) / size
    return [crc32(w.encode()) for w in distinct], [1 - len(distinct) / max(len(found), 1), capitals, marks]


@dataclass(frozen=True)
class Linear:
    """Logistic model: weights of hashed words and of dense inputs (style, then earlier probabilities)."""

    words: dict[int, float]
    dense: np.ndarray
    bias: float

    def probability(self, words: list[int], dense: list[float]) -> float:
        score = self.bias + float(np.dot(self.dense, dense)) + sum(map(self.words.get, self.words.keys() & words))
        return float(1 / (1 + np.exp(-np.clip(score, -50, 50))))


def fit_linear(words: list[np.ndarray], dense: np.ndarray, labels: np.ndarray) -> Linear:
    """Ridge-penalised logistic regression by Newton steps on the words most associated
    with ``labels`` (by chi-square) and the dense inputs."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    owner, every = np.repeat(np.arange(len(words)), lengths), np.concatenate([*words, np.zeros(0, np.int64)])
    known, index = np.unique(every, return_inverse=True)
    present, positive = np.bincount(index, minlength=len(known)), np.bincount(index, labels[owner], len(known))
    share = labels.mean() if len(labels) else 0.0
    strength = (positive - present * share) ** 2 / np.maximum(present * share * (1 - share), 1e-9)
    strength[present < 3] = 0
    chosen = np.argsort(-strength, kind="stable")[:SELECTED_WORDS]
    chosen = chosen[strength[chosen] > 0]
    place = np.full(len(known), -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(words), len(chosen) + dense.shape[1] + 1))
    at = place[index]
    x[owner[at >= 0], at[at >= 0]] = 1
    x[:, len(chosen) : -1] = dense
    x[:, -1] = 1
    weights, penalty = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, RIDGE), 1e-3]
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - labels) + penalty * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    return Linear(dict(zip(known[chosen].tolist(), weights[: len(chosen)].tolist())), weights[len(chosen) : -1], float(weights[-1]))


@dataclass(frozen=True)
class ToxicityChain:
    """Fitted chain: one model per category, in order, and the probability from which the
    last category counts as present."""

    categories: tuple[str, ...]
    models: tuple[Linear, ...]
    threshold: float

    def probabilities(self, text: str | None) -> list[float]:
        """Probability of each category; 0 for a text without words."""
        words, dense = features(text or "")
        if not words:
            return [0.0] * len(self.models)
        for model in self.models:
            dense = [*dense, model.probability(words, dense)]
        return dense[_STYLE:]

    def predict(self, docs: DataFrame) -> DataFrame:
        """``docs`` (with column text) plus p_<category> for every category and the boolean
        ``rejected``. Null texts and texts without words are never rejected. Other columns
        are kept; columns of the new names are replaced."""
        names = [f"p_{c}" for c in self.categories]
        chain = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("array<double>")
        def chained(texts: pa.Array) -> pa.Array:
            return pa.array([chain.value.probabilities(text.as_py()) for text in texts], pa.list_(pa.float64()))

        kept = F.struct(*[c for c in docs.columns if c not in (*names, "rejected")])
        return docs.select(kept.alias("row"), chained("text").alias("p")).select(
            "row.*", *[F.col("p")[k].alias(name) for k, name in enumerate(names)],
            (F.col("p")[len(names) - 1] >= self.threshold).alias("rejected"),
        )


def fit_chain(labelled: DataFrame, categories: tuple[str, ...] = CATEGORIES, rows: int = TRAINING_ROWS) -> ToxicityChain:
    """Fit a chain on ``labelled``: doc_id, text and a 0/1 column per category.

    Rows with a null text or label are left out. At most about ``rows`` rows are used. The
    threshold lies where the out-of-fold predictions of the last category make the fewest
    errors; without any labelled row nothing is rejected.
    """
    usable = labelled.where(F.col("text").isNotNull()).dropna(subset=list(categories))
    total = usable.count()
    if total > rows:
        usable = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * rows / total))

    @F.arrow_udf("struct<words: array<long>, style: array<double>>")
    def described(texts: pa.Array) -> pa.Array:
        found = [features(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.list_(pa.int64())), pa.array([x[1] for x in found], pa.list_(pa.float64()))],
            ["words", "style"],
        )

    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")
    labels = F.array(*[F.col(c).cast("double") for c in categories])
    data = usable.select(described("text").alias("x"), labels.alias("y"), fold.alias("fold")).select("x.*", "y", "fold").toArrow()
    if not data.num_rows:
        nothing = tuple(Linear({}, np.zeros(_STYLE + k), -50.0) for k in range(len(categories)))
        return ToxicityChain(tuple(categories), nothing, 1.0)
    words = [x.values.to_numpy() for x in data["words"]]
    dense = np.array(data["style"].to_pylist(), float).reshape(-1, _STYLE)
    truth, fold = np.array(data["y"].to_pylist(), float), data["fold"].to_numpy()
    models = []
    for k in range(len(categories)):
        models.append(fit_linear(words, dense, truth[:, k]))
        unseen = np.zeros(len(words))
        for own in np.unique(fold):
            rest = np.flatnonzero(fold != own)
            model = fit_linear([words[i] for i in rest], dense[rest], truth[rest, k])
            for i in np.flatnonzero(fold == own):
                unseen[i] = model.probability(words[i].tolist(), dense[i])
        dense = np.column_stack([dense, unseen])
    return ToxicityChain(tuple(categories), tuple(models), best_threshold(unseen, truth[:, -1]))


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the fewest errors: the middle of the widest gap between
    neighbouring scores among those equally good."""
    order = np.argsort(scores, kind="stable")
    scores, labels = np.r_[0.0, scores[order], 1.0], labels[order]
    missed = np.r_[0, np.cumsum(labels == 1)]
    errors = missed + (labels == 0).sum() - np.r_[0, np.cumsum(labels == 0)]
    gaps = np.where(errors == errors.min(), np.diff(scores), -1)
    at = int(np.argmax(gaps))
    return float((scores[at] + scores[at + 1]) / 2)


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with labels, as the categories junk (low quality) and toxic."""
    labels = parquet_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return parquet_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each category and the decision for every row of ``documents``."""
    docs = parquet_table(spark, folder, "documents").select("doc_id", "text")
    return fit_chain(labelled_documents(spark, folder)).predict(docs).drop("text")
