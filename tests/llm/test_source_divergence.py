"""Divergence of sources against a plain count of everything, and perfect hashes."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stationcast.llm import source_divergence as sd

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, term STRING, count INT"


def plain_divergence(rows: list[tuple], least_docs: int) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r[1] or "").translate(lower)) for r in rows]
    langs, sources, docs = [r[2] or "" for r in rows], [r[3] or "" for r in rows], defaultdict(Counter)
    counts = defaultdict(Counter)
    for own, lang, source in zip(words, langs, sources):
        docs[lang].update(set(own))
        counts[lang, source].update(own)
    out = []
    for lang in set(langs):
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        groups = {s: counts[lang, s] for s in {s for g, s in zip(langs, sources) if g == lang}}

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pairs = [(sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(apart(p[s][t], q[t]), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (-x[0], x[1].encode()))[:10])):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(out)


def made_up_rows(n: int) -> list[tuple]:
    draw = random.Random(11)
    words = ["ka", "Lo", "mi", "tu", "été", "ÉT", "str", "eng", "中", "it's", "a1b", "x_y"] + [f"w{a}{b}" for a in "abcdef" for b in "ghijk"]
    rows = []
    for k in range(n):
        source = draw.choice(["web", "web", "web", "book", "news", None, "", "é"])
        text = draw.choice([None, ""]) if k % 17 == 0 else draw.choice([" ", "\n", "-"]).join(draw.choices(words, k=draw.randint(1, 40)))
        rows.append((k, text, draw.choice(["de", "de", "fr", None, f"rare{k % 3}"]), source, "x", 1))
    return [*rows, *rows[:5], (n, "only " * 3, "lone", "one", None, None)]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_divergence_equals_a_plain_count(spark, monkeypatch, small_blocks):
    if small_blocks:  # many shards, broadcasts and blocks of terms and sources
        for name, value in {"SHARD_TERMS": 7, "BROADCAST_BYTES": 60, "SLOT_BYTES": 100, "SOURCES_AT_ONCE": 2, "TERMS_AT_ONCE": 3}.items():
            monkeypatch.setattr(sd, name, value)
    rows = made_up_rows(90 if small_blocks else 400)
    found = sd.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), 10).collect()
    assert sorted(map(tuple, found)) == plain_divergence(rows, 10)


def test_empty_table_and_table_without_frequent_terms(spark):
    docs = spark.createDataFrame([(1, "one", "de", "a", None, None), (2, None, "de", "b", None, None)], SCHEMA)
    assert sd.source_divergence(docs.limit(0)).collect() == []
    assert sorted(map(tuple, sd.source_divergence(docs).collect())) == [("de", "a", "pair", "b", 0, 1), ("de", "b", "pair", "a", 0, 1)]


def test_perfect_hash_has_a_slot_for_each_term_and_none_for_others(monkeypatch):
    terms = [f"t{k}é" for k in range(20_000)]
    others = [f"u{k}" for k in range(20_000)]
    own = sd.TermHash(*sd.TermHash.build(terms))
    slots = own.slots(pa.array(terms, pa.large_string()), sd.term_hashes(terms))
    assert sorted(slots) == list(range(len(terms)))
    assert (own.slots(pa.array(others, pa.large_string()), sd.term_hashes(others)) == -1).all()
    # Terms whose 64-bit hashes are equal.
    monkeypatch.setattr(sd, "term_hashes", lambda terms: np.array([len(t) for t in terms], np.uint64))
    clashing = ["a", "b", "ccc", "dddd", "eeee"]
    own = sd.TermHash(*sd.TermHash.build(clashing))
    asked = [*clashing, "f", "gggg", "hh"]
    slots = own.slots(pa.array(asked, pa.large_string()), sd.term_hashes(asked))
    assert sorted(slots[:5]) == [0, 1, 2, 3, 4] and (slots[5:] == -1).all()
