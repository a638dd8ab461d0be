"""How far each model feature has moved from the months that the model was trained on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import bin_by_edges, cumulative_by_value

BINS = 10  # of values; missing ones are a bin of their own
LEAST_SHARE = 0.0001  # an empty bin counts as this share


def baseline_edges(baseline: DataFrame, features: tuple[str, ...]) -> dict[str, list[float]]:
    """For each feature, the values at BINS - 1 evenly spaced ranks of its known values. All features are ranked at
    once, as groups of one long table."""
    values = baseline.select(*(F.col(f).cast("double").alias(f) for f in features)).unpivot([], list(features), "feature", "value")
    ranked = cumulative_by_value(values, "value", {"n": F.lit(1).cast("bigint")}, group=("feature",))
    totals = ranked.totals.select(F.col("feature").alias("_of"), F.col("n").alias("_total"))
    rank = F.floor((F.col("_total") - 1) * F.col("k") / BINS)
    at = ranked.table.join(totals, F.col("feature") == F.col("_of")).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(BINS - 1))))
    found = at.where((F.col("cum_n") > rank) & (F.col("cum_n") - F.col("n") <= rank)).select("feature", "k", "value").collect()
    edges: dict[str, list[float]] = {f: [] for f in features}
    for row in sorted(found, key=lambda r: r["k"]):
        edges[row["feature"]].append(row["value"])
    return edges


def _stability(now: list[Column], before: list[Column]) -> Column:
    """Population stability index of two lists of shares."""
    pairs = [(F.greatest(q, F.lit(LEAST_SHARE)), F.greatest(p, F.lit(LEAST_SHARE))) for q, p in zip(now, before)]
    return reduce(lambda a, b: a + b, [(q - p) * F.log(q / p) for q, p in pairs])


def feature_drift(panel: DataFrame, features: tuple[str, ...], baseline: Column, watched: Column) -> DataFrame:
    """Rows, share of missing values and stability index per feature and month of the ``watched`` rows, against
    all ``baseline`` rows. ``panel`` is read twice."""
    edges = baseline_edges(panel.where(baseline), features)
    binned = panel.where(baseline | watched).select(
        F.when(watched, F.col("month")).alias("month"), *(F.coalesce(bin_by_edges(f, edges[f]), F.lit(BINS + 1)).alias(f) for f in features)
    )
    bins = range(1, BINS + 2)
    counts = binned.unpivot(["month"], list(features), "feature", "bin").groupBy("feature", "month")
    shares = counts.agg(F.count("*").alias("rows"), *((F.count_if(F.col("bin") == b) / F.count("*")).alias(f"share_{b}") for b in bins))
    before = shares.where("month is null").select(F.col("feature").alias("_of"), *(F.col(f"share_{b}").alias(f"before_{b}") for b in bins))
    index = _stability([F.col(f"share_{b}") for b in bins], [F.coalesce(f"before_{b}", F.lit(0.0)) for b in bins])
    found = shares.where("month is not null").join(before, F.col("feature") == F.col("_of"), "left")
    return found.select("feature", "month", "rows", F.col(f"share_{BINS + 1}").alias("null_share"), index.alias("psi"))
