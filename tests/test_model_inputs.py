"""Model inputs and reports on the tuned model, checked against plain arithmetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from stationcast.operators import encoding, training
from stationcast.operators.training import TuningSpec
from stationcast.plans import flows, modeling
from stationcast.schemas import FEATURES, NUMERIC_FEATURES
from tests.fixtures import UTC

SMALL = TuningSpec(max_iters=(3,), max_depths=(3,), step_sizes=(0.1,), num_folds=2)


def feature_rows(spark):
    """Three rows; the numeric features of row k are k, 2k, ... so each deviation is known."""
    rows = []
    for k, (city, season) in enumerate([("A", "Winter"), ("A", "Summer"), ("B", "Winter")], start=1):
        values = {name: k * (i + 1) for i, name in enumerate(NUMERIC_FEATURES)}
        text = {"station_id": "S", "city_name": city, "season": season, "region": "R", "continent": "C"}
        row = {**values, **text, "date": datetime(2001, 1, k, tzinfo=UTC), "min_temp_c": 1.0}
        rows.append(tuple(float(row[f.name]) if f.dataType.typeName() == "double" else row[f.name] for f in FEATURES.fields))
    return spark.createDataFrame(rows, FEATURES).selectExpr("*", "'train' AS split")


def test_numeric_features_keep_their_fixed_slots(spark):
    found = encoding.numeric_layout(feature_rows(spark)).collect()
    slots = {(r["slot"], r["feature"]): r["value"] for r in found if r["date"].astimezone(UTC).day == 2}
    assert slots == {(i, name): 2.0 * (i + 1) for i, name in enumerate(NUMERIC_FEATURES)}


def test_model_input_is_scaled_numbers_then_one_hot_blocks(spark):
    rows = feature_rows(spark)
    found = encoding.feature_slots(rows, encoding.fit_preprocessing(rows)).collect()
    by_day = {}
    for r in found:
        by_day.setdefault(r["date"].astimezone(UTC).day, {})[r["slot"]] = r["value"]
    numbers = len(NUMERIC_FEATURES)
    for day, slots in by_day.items():
        # The sample deviation of k, 2k and 3k is k.
        assert all(slots[i] == pytest.approx(day) for i in range(numbers))
    # Blocks: two cities (A is the more frequent), two seasons (Winter is), one region, one continent.
    blocks = {day: sorted(s - numbers for s in slots if s >= numbers) for day, slots in by_day.items()}
    assert blocks == {1: [0, 2, 4, 5], 2: [0, 3, 4, 5], 3: [1, 2, 4, 5]}


@pytest.fixture
def small_run(spark, small_dir, monkeypatch):
    """The reports' tuned model is a small one."""
    run = modeling.tuned_run(spark, small_dir, spec=SMALL)
    monkeypatch.setattr(modeling, "tuned_run", lambda *_: run)
    return run


def test_predictions_cover_every_split_row_and_sum_the_trees(spark, small_dir, small_run):
    found = modeling.gbt_predict(spark, small_dir)
    split = flows.split_features(modeling.saved_features(spark, small_dir))
    assert found.count() == split.count() and found.columns == ["station_id", "city_name", "date", "split", "label", "prediction"]
    gbt = small_run.model.stages[-1]
    row = small_run.model.transform(split).select("features", "prediction").first()
    assert row["prediction"] == pytest.approx(sum(w * t.predict(row["features"]) for w, t in zip(gbt.treeWeights, gbt.trees)))


def test_importances_are_ranked_and_add_up(spark, small_dir, small_run):
    every = {name: imp for _, name, kind, imp in training.slot_importances(small_run.model) if kind == "numeric"}
    top = modeling.top_k_importances(spark, small_dir, 4).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4]
    assert [r["importance"] for r in top] == sorted(every.values(), reverse=True)[:4]
    assert all(every[r["feature"]] == r["importance"] for r in top)
    assert modeling.top_k_importances(spark, small_dir).count() == len(NUMERIC_FEATURES)
    grouped = {r["feature"]: r["importance"] for r in modeling.grouped_feature_importance(spark, small_dir).collect()}
    assert sum(grouped.values()) == pytest.approx(1) and len(grouped) == 15
