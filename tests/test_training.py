"""Encoding and boosted-tree tuning on a small synthetic feature table."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from stationcast import schemas
from stationcast.operators import encoding, training
from stationcast.operators.training import TuningSpec

SMALL = TuningSpec(max_iters=(2, 4), max_depths=(2,), step_sizes=(0.1, 0.5), num_folds=3, parallelism=2)


def _features(spark, n=120, cities=("b", "b", "c", "a"), latitudes=None):
    rows = []
    start = datetime(2000, 1, 1, tzinfo=timezone.utc)
    for i in range(n):
        t = 10 + 5 * math.sin(i / 9) + (i % 4)
        rows.append((
            f"S{i % 3}", cities[i % len(cities)], start + timedelta(days=i), ["Winter", "Spring"][i % 2],
            latitudes[i] if latitudes else 1.0 + (i % 3), 2.0, None, None, 2000, 1 + i % 12, 1 + i % 28,
            t - 1, t + 1, t + 4, t - 0.5, t - 0.25, 0.1 * (i % 5), t,
        ))
    df = spark.createDataFrame(rows, schemas.FEATURES)
    return df.withColumn("region", F.lit("R")).withColumn("continent", F.lit("C"))


def test_labels_are_numbered_by_frequency_then_label(spark):
    train = _features(spark, 8, cities=("b", "b", "c", "a"))
    index = {r["label"]: (r["index"], r["frequency"]) for r in
             encoding.category_index(train).filter("column = 'city_name'").collect()}
    assert index == {"b": (0, 4), "a": (1, 2), "c": (2, 2)}
    model = encoding.fit_preprocessing(train)
    assert model.stages[2].labelsArray[0] == ["b", "a", "c"]


def test_unseen_and_null_labels_encode_as_zeros(spark):
    train = _features(spark, 8)
    model = encoding.fit_preprocessing(train)
    # Made-up rows: a city never seen in training and a null city.
    rows = _features(spark, 2, cities=("zzz", None)).withColumn("split", F.lit("test"))
    slots = encoding.one_hot_positions(rows, model).select("city_slot").collect()
    assert [r[0] for r in slots] == [None, None]
    vectors = model.transform(rows).select(vector_to_array("city_name_block").alias("v")).collect()
    assert all(list(r["v"]) == [0.0, 0.0, 0.0] for r in vectors)
    assert len(encoding.LAYOUT.names(model)) == 11 + 3 + 2 + 1 + 1


def test_scaling_divides_by_the_sample_deviation_without_centring(spark):
    train = _features(spark, 4, latitudes=[1.0, 2.0, 3.0, 6.0])
    model = encoding.fit_preprocessing(train)
    scaled = {r["feature"]: r for r in encoding.scaled_numeric(train.filter(F.col("latitude") == 1.0), model).collect()}
    assert scaled["latitude"]["scaled"] == pytest.approx(0.462910, abs=1e-6)
    assert scaled["longitude"]["scaled"] == 0.0


def test_cross_validation_scores_every_grid_point_exactly(spark):
    train = _features(spark)
    from stationcast.operators.holdout import fold_column

    folds = train.withColumn("fold", fold_column(3))
    cv = training.cross_validate(spark, folds, "fold", SMALL)
    assert cv.count() == len(SMALL.grid()) * 3
    row = cv.filter("max_iter = 2 AND step_size = 0.5 AND fold = 1").first()
    fit_rows, val_rows = folds.filter("fold != 1"), folds.filter("fold = 1")
    model = training.fit_gbt(fit_rows, 2, 2, 0.5, SMALL)
    mae = model.transform(val_rows).select(F.avg(F.abs(F.col("prediction") - F.col("min_temp_c")))).first()[0]
    assert row["validation_mae"] == pytest.approx(mae, rel=1e-9)
    assert (row["train_rows"], row["validation_rows"]) == (fit_rows.count(), val_rows.count())

    best = training.best_grid_point(cv).first()
    means = training.cv_summary(cv).collect()
    assert best["mean_mae"] == min(r["mean_mae"] for r in means)


def test_fits_side_by_side_use_fewer_partitions(spark):
    assert training.training_partitions(62_000) == 7
    assert training.training_partitions(62_000, side_by_side=18) == 1
    assert training.training_partitions(1_800_000, side_by_side=18) == 10


def test_trees_and_importances(spark):
    model = training.fit_gbt(_features(spark), 4, 2, 0.1, SMALL)
    shapes = training.tree_shapes(model)
    assert [s[1] for s in shapes] == [1.0, 0.1, 0.1, 0.1]
    assert all(s[2] <= 2 and s[3] >= 1 for s in shapes)
    importances = training.slot_importances(model)
    assert sum(i[3] for i in importances) == pytest.approx(1.0)
    assert [i[1] for i in importances[:11]] == list(schemas.NUMERIC_FEATURES)


def test_lineage_of_few_trees_is_carried_along(spark):
    assert training.gbt_regressor(100, 7, 0.1).getCheckpointInterval() <= 2


def test_trees_grow_on_rows_that_were_encoded_once(spark, monkeypatch):
    fit, seen = GBTRegressor.fit, []

    def recorded(self, rows, params=None):
        seen.append((rows.columns, rows.storageLevel.useMemory))
        return fit(self, rows, params)

    monkeypatch.setattr(GBTRegressor, "fit", recorded)
    model = training.fit_gbt(_features(spark), 2, 2, 0.1, SMALL)
    assert seen == [(["features", "min_temp_c"], True)]
    assert len(model.stages) == len(encoding.LAYOUT.stages()) + 1
