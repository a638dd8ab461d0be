"""Class-weighted gradient-boosted trees with logistic loss, kept as an MLlib model.

MLlib trees cannot take missing values, so a missing feature is replaced by a
sentinel far below any real value inside the saved pipeline: missing values
then always take the left branch of a split, and a real 0 stays distinct from
"unknown". The pipeline (sentinel fill, vector assembly, trees) is saved as
one ``PipelineModel``, so the feature order travels with the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import as_classifier, grow_trees, thresholds

# Stand-in for a missing feature value; below every real feature value.
SENTINEL = -1.0e12


@dataclass(frozen=True)
class BoostingParams:
    """Booster settings: 250 rounds of depth-3 trees, learning rate 0.05, 80 %
    row and feature sampling, fixed seed."""

    rounds: int = 250
    depth: int = 3
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42
    min_rows_per_node: int = 40
    max_bins: int = 32


class MissingClassError(ValueError):
    """The training rows hold only one class, so no classifier can be fitted."""


def _filled(features: tuple[str, ...]) -> list[str]:
    return [f"_in_{i}" for i in range(len(features))]


def _inputs(features: tuple[str, ...]) -> list[SQLTransformer | VectorAssembler]:
    """Stages that fill missing values and put the features in order."""
    fill = ", ".join(
        f"coalesce(CAST(`{f}` AS DOUBLE), CAST({SENTINEL!r} AS DOUBLE)) AS {g}" for f, g in zip(features, _filled(features))
    )
    return [
        SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__"),
        VectorAssembler(inputCols=_filled(features), outputCol="features"),
    ]


def class_counts(rows: DataFrame, label: str) -> tuple[int, int]:
    r = rows.agg(F.count_if(F.col(label) == 0).alias("n"), F.count_if(F.col(label) == 1).alias("p")).first()
    return int(r["n"]), int(r["p"])


def fit(
    train: DataFrame,
    features: tuple[str, ...],
    label: str,
    positive_weight: float,
    params: BoostingParams = BoostingParams(),
) -> PipelineModel:
    """Fit the pipeline; positives weigh ``positive_weight``, negatives 1."""
    stages = _inputs(features)
    rows = stages[0].transform(train.where(F.col(label).isNotNull()).select(*features, F.col(label).cast("double").alias("label")))
    edges = thresholds(rows, _filled(features), params.max_bins)
    trees = grow_trees(rows, _filled(features), edges, float(positive_weight), params)
    return PipelineModel([*stages, as_classifier(train.sparkSession, trees, edges, params.learning_rate)])


def positive_probability(model: PipelineModel, rows: DataFrame, out: str = "par30_probability") -> DataFrame:
    """Rows with the model's probability of class 1 added as ``out``."""
    scored = model.transform(rows)
    extra = [c for c in scored.columns if c not in rows.columns]
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(*extra)
