"""Hard negatives against a comparison of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.llm import hard_negatives as hn

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT, score STRING"


def all_pairs(rows: list[tuple]) -> list[tuple]:
    usable = {r[0]: ([math.floor(256 * float(np.float32(x))) for x in r[1]], r[2]) for r in rows
              if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    out = []
    for a in (i for i in usable if i % 5 == 0):
        scores = sorted((-sum(x * y for x, y in zip(usable[a][0], usable[i][0])), i) for i in usable if i != a)
        for p, positive in [s for s in scores if usable[s[1]][1] == usable[a][1]][:5]:
            inside = [(-s, i) for s, i in scores if usable[i][1] != usable[a][1] and -50 * p <= -100 * s <= -95 * p]
            out += [(a, positive, k + 1, i, -p, s) for k, (s, i) in enumerate(inside[:3])]
    return sorted(out)


def made_up_rows(n: int, width: int, scale: float = 1.0) -> list[tuple]:
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, width))
    vectors = centres[draw.integers(0, 6, n)] + draw.normal(size=(n, width)) * draw.choice([0.0, 0.2, 1.0], (n, 1))
    vectors *= scale / np.linalg.norm(vectors, axis=1)[:, None]
    label = random.Random(2)
    rows = [(k, v.astype(np.float32).tolist(), label.choice([0, 0, 0, 1, 2])) for k, v in enumerate(vectors)]
    odd = [None, [None] * width, [math.nan] * width, [math.inf] * width, [0.0] * width, [], rows[0][1][:3]]
    rows += [(n + k, v, 0) for k, v in enumerate(odd)] + [(n + 10, rows[0][1], None), (n + 11, rows[0][1], 9)]
    return [(*r, "x") for r in rows]


@pytest.mark.parametrize("scale", [1.0, 2.0**20])
def test_result_equals_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(hn, "ANCHOR_BYTES", 4000)
    rows = made_up_rows(220, 24, scale)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows)


def test_tables_without_rows_anchors_or_negatives(spark):
    vectors = spark.createDataFrame([(k, [1.0, 0.5], 3, None) for k in range(8)], SCHEMA)
    for table, anchors in ((vectors.limit(0), F.lit(True)), (vectors, F.lit(False)), (vectors, F.lit(True))):
        assert hn.hard_negatives(table, anchors).collect() == []


def test_pruned_scores_are_the_full_ones():
    draw = np.random.default_rng(3)
    rows, anchors = np.floor(draw.normal(size=(400, 40)) * 50), np.floor(draw.normal(size=(90, 40)) * 50)
    whole = rows @ anchors.T
    for least in (np.full(90, 30_000), np.full(90, -10**9), np.arange(-20_000, 70_000, 1000)):
        row, anchor, score = hn.pairs_from(rows, anchors, least)
        assert set(zip(row, anchor, score)) == {(i, j, whole[i, j]) for i, j in zip(*np.nonzero(whole >= least))}
