"""Distributed evaluation of a saved ensemble over panel rows.

The NumPy tree code runs inside ``mapInPandas`` tasks; the ensemble itself is
shipped in the task closure (its size is fixed by rounds x nodes per tree).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import ship_package
from .gbt import SENTINEL
from .trees import Ensemble


def _spread(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition rows over every core before CPU-heavy Python work, so a
    small, coalesced input does not leave most executors idle."""
    spark = rows.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    keys = [k for k in keys if k in rows.columns]
    return rows.repartition(n, *keys) if keys else rows.repartition(n)


def _matrix(pdf: pd.DataFrame, features: tuple[str, ...]) -> np.ndarray:
    return pdf[list(features)].astype("float64").fillna(SENTINEL).to_numpy()


def round_errors(rows: DataFrame, ens: Ensemble, label: str = "label", group: str = "dataset") -> DataFrame:
    """Error rate at probability 0.5 after each boosting round, per group.

    Each task turns its rows into per-round misclassification counts (a
    cumulative sum over the trees' contributions); Spark then adds the
    per-task counts by round and group."""
    feats = ens.features
    T = len(ens.trees)

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            margins = np.cumsum(ens.contributions(_matrix(pdf, feats)), axis=1)
            y = pdf[label].to_numpy()
            wrong = (margins >= 0) != (y[:, None] == 1)
            for g, idx in pdf.groupby(group).indices.items():
                yield pd.DataFrame(
                    {
                        group: g,
                        "round": np.arange(1, T + 1, dtype=np.int32),
                        "errors": wrong[idx].sum(axis=0).astype(np.int64),
                        "n": np.int64(len(idx)),
                    }
                )

    ship_package(rows.sparkSession)
    sel = _spread(rows, ["customer_id", "seq"]).select(group, F.col(label).cast("int").alias(label), *[F.col(f).cast("double") for f in feats])
    counts = sel.mapInPandas(per_batch, schema=f"{group} string, round int, errors long, n long")
    return counts.groupBy("round", group).agg((F.sum("errors") / F.sum("n")).alias("error"))


def shap_long(rows: DataFrame, ens: Ensemble, keys: tuple[str, ...] = ("customer_id", "seq")) -> DataFrame:
    """One row per (row keys, feature): Shapley value of the margin, the
    ensemble's expected margin, and the row's margin."""
    feats = ens.features
    base = ens.base_value()

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            X = _matrix(pdf, feats)
            phi = ens.shap_values(X)
            margin = ens.margin(X)
            n, k = phi.shape
            out = {c: np.repeat(pdf[c].to_numpy(), k) for c in keys}
            out["feature"] = np.tile(np.array(feats, dtype=object), n)
            out["shap_value"] = phi.reshape(-1)
            out["base_value"] = np.full(n * k, base)
            out["margin"] = np.repeat(margin, k)
            yield pd.DataFrame(out)

    ship_package(rows.sparkSession)
    sel = _spread(rows, list(keys)).select(*keys, *[F.col(f).cast("double") for f in feats])
    key_types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keys)
    return sel.mapInPandas(
        per_batch, schema=f"{key_types}, feature string, shap_value double, base_value double, margin double"
    )


def split_gains(spark, model_path: str, features: tuple[str, ...]) -> DataFrame:
    """Mean loss reduction and split count per feature over all trees, read
    from the saved model's node table."""
    nodes = spark.read.parquet(f"{model_path}/stages/2_*/data").select("nodeData.*")
    names = F.array(*[F.lit(f) for f in features])
    return (
        nodes.where(F.col("leftChild") >= 0)
        .groupBy(F.col("split.featureIndex").alias("i"))
        .agg(F.avg("gain").alias("gain"), F.count(F.lit(1)).alias("splits"))
        .select(F.element_at(names, F.col("i") + 1).alias("feature"), "gain", "splits")
    )
