"""Exact global ranks, running totals and quantiles without a global window.

A window with no PARTITION BY runs in a single task. Instead, rows are first
collapsed to one row per distinct value (a map-side-combined aggregate, so a
value held by a third of all rows becomes one row), the distinct values are cut
into value-range buckets at approximate quantiles, each bucket is totalled, and
the bucket totals - a table bounded by the bucket count, not by the data - give
every bucket its starting offset. The running total inside a bucket is then an
ordinary window partitioned by bucket.

Only the bucket boundaries, one total per bucket and a few selected ranks reach
the Spark driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import stage


def default_buckets(df: DataFrame) -> int:
    """One bucket per shuffle partition."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def quantile_bounds(df: DataFrame, value: str, n_buckets: int) -> list[float]:
    """Up to ``n_buckets - 1`` distinct, increasing cut values of ``value``."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    acc = max(10000, 20 * n_buckets)
    got = df.agg(F.percentile_approx(F.col(value).cast("double"), probs, acc).alias("q")).first()["q"]
    return sorted({float(x) for x in (got or []) if x is not None and not math.isnan(x) and not math.isinf(x)})


def bucketize(df: DataFrame, value: str, bounds: list[float], out: str = "_bucket") -> DataFrame:
    """Add the value-range bucket index (binary search in the JVM)."""
    if not bounds:
        return df.withColumn(out, F.lit(0))
    splits = [-math.inf, *bounds, math.inf]
    tmp = "_bucket_input"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(value).cast("double"))).drop(tmp).withColumn(out, F.col(out).cast("int"))


@dataclass
class Cumulative:
    """Per group and distinct value: the summed measures, and ``cum_<m>``, the
    running total of each measure over all values up to and including this one
    in the requested direction. ``totals`` has one row of grand totals per group."""

    table: DataFrame
    totals: DataFrame


def cumulative_by_value(
    df: DataFrame,
    value: str,
    measures: dict[str, Column],
    group: tuple[str, ...] = (),
    descending: bool = False,
    n_buckets: int | None = None,
) -> Cumulative:
    """Running totals of ``measures`` over the distinct values of ``value``,
    within each combination of the ``group`` columns; NULL is a group of its own.
    Rows with a NULL value are left out."""
    names = list(measures)
    # One row per distinct value, stored once: the bucket bounds, the bucket
    # totals and the running sums all re-read it instead of the input plan.
    per_value = stage(
        df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(*[F.sum(c).alias(m) for m, c in measures.items()]),
        "distinct-values",
    )
    bucketed = bucketize(per_value, value, quantile_bounds(per_value, value, n_buckets or default_buckets(df)))

    def order(c: str) -> Column:
        return F.col(c).desc() if descending else F.col(c).asc()

    per_bucket = bucketed.groupBy(*group, "_bucket").agg(*[F.sum(m).alias(m) for m in names])
    if group:  # one row per group and bucket
        before = Window.partitionBy(*group).orderBy(order("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_bucket.select(
            *[F.col(g).alias(f"_g_{g}") for g in group],
            F.col("_bucket").alias("_b"),
            *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_off_{m}") for m in names],
        )
    else:  # one row per bucket: no group to partition a window by, and few enough to add up on the driver
        run, rows = [0] * len(names), []
        for r in per_bucket.orderBy(order("_bucket")).collect():
            rows.append((r["_bucket"], *run))
            run = [x + (r[m] or 0) for x, m in zip(run, names)]
        kinds = ", ".join(f"_off_{m} {per_bucket.schema[m].dataType.simpleString()}" for m in names)
        offsets = df.sparkSession.createDataFrame(rows, f"_b int, {kinds}")
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group], F.col("_bucket") == F.col("_b"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(order(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = bucketed.join(offsets, same).select(
        *group, value, *names, *[(F.col(f"_off_{m}") + F.sum(m).over(inside)).alias(f"cum_{m}") for m in names]
    )
    return Cumulative(table, per_value.groupBy(*group).agg(*[F.sum(m).alias(m) for m in names]))


def values_at_ranks(cum: DataFrame, value: str, ranks: list[int]) -> dict[int, float]:
    """Exact value at each 0-based rank of the ascending order (repeats
    included), from an ascending running count ``cum_n`` per distinct value."""
    if not ranks:
        return {}
    lo = F.col("cum_n") - F.col("n")
    hit = reduce(lambda a, b: a | b, [(lo <= r) & (F.col("cum_n") > r) for r in sorted(set(ranks))])
    found = cum.where(hit).select(value, lo.alias("lo"), F.col("cum_n").alias("hi")).collect()
    out = {}
    for r in ranks:
        for row in found:
            if row["lo"] <= r < row["hi"]:
                out[r] = float(row[value])
    return out


def exact_quantiles(df: DataFrame, value: str, probs: list[float], n_buckets: int | None = None) -> list[float]:
    """Quantiles interpolated linearly between neighbouring ranks, at position
    (n - 1) * p counted from 0 (the definition of SQL ``percentile``)."""
    cum = cumulative_by_value(df, value, {"n": F.lit(1).cast("bigint")}, n_buckets=n_buckets)
    n = cum.totals.first()["n"] or 0
    if n == 0:
        return []
    # Exact fractions: (n - 1) * 0.7 in floats can fall just below a whole position.
    at = [divmod((n - 1) * Fraction(p).limit_denominator(1_000_000), 1) for p in probs]
    value_at = values_at_ranks(cum.table, value, sorted({r for lo, part in at for r in (lo, lo + (part > 0))}))
    return [value_at[lo] + (value_at[lo + (part > 0)] - value_at[lo]) * float(part) for lo, part in at]


def approx_quantiles(df: DataFrame, value: str, probs: list[float], accuracy: int = 10000) -> list[float]:
    got = df.agg(F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("q")).first()["q"]
    return [float(x) for x in got] if got else []


def bin_by_edges(value: str | Column, edges: list[float]) -> Column:
    """1 + the number of edges strictly below the value: bins closed on the
    right, equal values share a bin, repeated edges leave bins empty."""
    v = F.col(value) if isinstance(value, str) else value
    if not edges:
        return F.when(v.isNotNull(), F.lit(1))
    return F.when(v.isNotNull(), reduce(lambda a, b: a + b, [F.when(v > e, 1).otherwise(0) for e in edges]) + 1)
