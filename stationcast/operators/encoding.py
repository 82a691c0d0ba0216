"""Feature encoding for the boosted trees, on stock Spark ML stages.

    categorical labels -> StringIndexer (frequency order, unseen and null -> k)
                       -> OneHotEncoder (the indexer declares k + 1 values, the last
                          one for unseen and null; dropLast removes exactly that
                          slot, so a block has k slots and unseen or null labels
                          encode as zeros)
    numeric features   -> VectorAssembler -> StandardScaler (divide by the
                          training sample deviation, no centring; constant -> 0)
    model input        -> VectorAssembler(scaled numerics, then one-hot blocks)

All stages are fitted on training rows only. The reports below flatten the
vectors back into long tables (one row per row and slot) with
``vector_to_array`` and ``posexplode``, which stay inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SERIES_KEYS, TIME_COL

KEY_COLUMNS = (*SERIES_KEYS, TIME_COL)


@dataclass(frozen=True)
class SlotLayout:
    """Slots of the model input in order: one per numeric feature, scaled, then a block
    per categorical feature with one slot per training label."""

    numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)
    categorical: tuple[str, ...] = tuple(CATEGORICAL_FEATURES)

    def position(self, column: str) -> str:
        """Name of the column with a label's slot within its block."""
        return f"{column}_position"

    def stages(self) -> list:
        """Stages that lay a row out as the vector ``features``: numbers first, then blocks."""
        positions = [self.position(c) for c in self.categorical]
        blocks = [f"{c}_block" for c in self.categorical]
        return [
            VectorAssembler(inputCols=list(self.numeric), outputCol="measures"),
            StandardScaler(inputCol="measures", outputCol="scaled_measures"),
            StringIndexer(inputCols=list(self.categorical), outputCols=positions, handleInvalid="keep"),
            OneHotEncoder(inputCols=positions, outputCols=blocks),
            VectorAssembler(inputCols=["scaled_measures", *blocks], outputCol="features"),
        ]

    def block_sizes(self, model: PipelineModel) -> dict[str, int]:
        """Number of slots of each categorical feature in a fitted model."""
        indexer = next(stage for stage in model.stages if isinstance(stage, StringIndexerModel))
        return dict(zip(self.categorical, map(len, indexer.labelsArray)))

    def names(self, model: PipelineModel) -> list[tuple[str, str]]:
        """(source column, kind) of every slot of the model input, in slot order."""
        blocks = [(c, "categorical") for c, size in self.block_sizes(model).items() for _ in range(size)]
        return [*((c, "numeric") for c in self.numeric), *blocks]


LAYOUT = SlotLayout()


def fit_preprocessing(train: DataFrame) -> PipelineModel:
    """Fit the encoding and scaling stages on training rows."""
    return Pipeline(stages=LAYOUT.stages()).fit(train)


def category_index(train: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per categorical column: each non-null training label, its frequency and
    its index (0..k-1 by frequency descending, ties by label ascending).

    The same numbering the indexer stage assigns; null and unseen labels map
    to k and have no row.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in categorical])
    labels = train.select(F.explode(entries).alias("e")).select("e.column", "e.label").where(F.col("label").isNotNull())
    counted = labels.groupBy("column", "label").agg(F.count(F.lit(1)).alias("frequency"))
    order = Window.partitionBy("column").orderBy(F.col("frequency").desc(), F.col("label").asc())
    return counted.select(
        "column", "label", F.col("frequency").cast("long"), (F.row_number().over(order) - 1).cast("int").alias("index")
    )


def one_hot_positions(rows: DataFrame, model: PipelineModel, layout: SlotLayout = LAYOUT) -> DataFrame:
    """Position of the single 1 in each categorical block, or null when the
    label is null or unseen in training (all slots 0)."""
    sizes = layout.block_sizes(model)
    positions = [
        F.when(F.col(layout.position(c)) < size, F.col(layout.position(c)).cast("int")).alias(f"{c.removesuffix('_name')}_slot")
        for c, size in sizes.items()
    ]
    return model.transform(rows).select(*KEY_COLUMNS, "split", *positions)


def numeric_layout(rows: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """One row per input row and numeric feature: slot, feature name, value."""
    entries = F.array(
        *[F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
          for i, c in enumerate(numeric)]
    )
    return rows.select(*KEY_COLUMNS, F.explode(entries).alias("e")).select(
        *KEY_COLUMNS, F.col("e.slot").cast("int").alias("slot"), "e.feature", "e.value"
    )


def scaled_numeric(rows: DataFrame, model: PipelineModel, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """One row per input row and numeric feature: the value divided by the
    training sample standard deviation (0 for a constant column)."""
    scaled = model.transform(rows).select(*KEY_COLUMNS, vector_to_array("scaled_measures").alias("v"))
    names = F.array(*[F.lit(c) for c in numeric])
    return scaled.select(*KEY_COLUMNS, F.posexplode("v").alias("slot", "scaled")).select(
        *KEY_COLUMNS, names[F.col("slot")].alias("feature"), (F.col("scaled") + F.lit(0.0)).alias("scaled")
    )


def feature_slots(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """One row per input row and nonzero slot of the full model input."""
    vectors = model.transform(rows).select(*KEY_COLUMNS, vector_to_array("features").alias("v"))
    return (
        vectors.select(*KEY_COLUMNS, F.posexplode("v").alias("slot", "value"))
        .where(F.col("value") != 0)
        .select(*KEY_COLUMNS, F.col("slot").cast("int"), "value")
    )
