"""Turn scores into probabilities by isotonic regression.

The fitted function never falls and has the least squared distance from the labels. Neighbouring scores whose
mean labels fall are pooled until none do. Pooling stretches of the score range first and their borders
afterwards gives the same pieces as pooling everything at once, so each value-range bucket is pooled in a task
of its own, and only its pieces reach the driver. Pieces of 0/1 labels have different shares of positives, of
which n rows can form n ** (2 / 3) at most; in practice there are far fewer.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import ship_package, stage
from .ranking import bucketize, default_buckets, quantile_bounds

Piece = tuple[float, float, int, int]  # least and greatest score, rows, positives


def pool(pieces: Iterable[Piece]) -> list[Piece]:
    """Join neighbours, given by rising score, until their shares of positives rise."""
    out: list[Piece] = []
    for low, high, n, positives in pieces:
        while out and out[-1][3] * n >= positives * out[-1][2]:
            low, _, before, more = out.pop()
            n, positives = n + before, positives + more
        out.append((low, high, n, positives))
    return out


def _pool_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("score")
    pieces = zip(*(rows[c].tolist() for c in ("score", "score", "n", "positives")))
    return pd.DataFrame(pool(pieces), columns=["low", "high", "n", "positives"])


def fit_isotonic(rows: DataFrame, n_buckets: int | None = None) -> list[Piece]:
    """Pieces of the function from ``score`` to the mean of ``label`` (0 or 1). Rows without one are left out."""
    ship_package(rows.sparkSession)
    known = rows.where(F.col("score").isNotNull() & ~F.isnan("score") & F.col("label").isin(0, 1))
    values = known.groupBy(F.col("score").cast("double").alias("score")).agg(F.count("*").alias("n"), F.sum(F.col("label").cast("long")).alias("positives"))
    values = stage(values, "distinct-scores")
    bucketed = bucketize(values, "score", quantile_bounds(values, "score", n_buckets or default_buckets(rows)))
    pooled = bucketed.groupBy("_bucket").applyInPandas(_pool_bucket, "low double, high double, n long, positives long")
    return pool(tuple(r) for r in pooled.orderBy("low").collect())


def calibrate(rows: DataFrame, pieces: list[Piece], out: str = "calibrated_score") -> DataFrame:
    """``rows`` with the value of the fitted function at ``score`` as ``out``: constant on a piece, a straight line
    between two, and level beyond both ends. NULL for a missing score, and for all if there are no pieces."""
    if not pieces:
        return rows.withColumn(out, F.lit(None).cast("double"))
    values = [positives / n for _, _, n, positives in pieces]
    following = [*zip((p[0] for p in pieces[1:]), values[1:]), (None, None)]
    table = [(k, p[1], v, *after) for k, (p, v, after) in enumerate(zip(pieces, values, following))]
    steps = rows.sparkSession.createDataFrame(table, "_step int, _high double, _value double, _next double, _next_value double")
    part = (F.col("score") - F.col("_high")) / (F.col("_next") - F.col("_high"))
    value = F.when(F.col("score") > F.col("_high"), F.coalesce(F.col("_value") + part * (F.col("_next_value") - F.col("_value")), "_value")).otherwise(F.col("_value"))
    value = F.when(F.col("score").isNotNull() & ~F.isnan("score"), value)
    found = bucketize(rows, "score", [p[0] for p in pieces[1:]], "_step").join(steps, "_step", "left")
    return found.withColumn(out, value).select(*rows.columns, out)
