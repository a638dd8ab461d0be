"""Evaluation of a risk score against the observed next-month label.

Every operator takes *scored rows*: ``customer_id``, ``seq``, ``month``,
``dataset`` (train / validation / test), ``label`` (0/1) and ``score``. Rank
based measures (deciles, gains, ROC AUC) go through ``ranking`` so that no
step needs one task to see all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import Splits
from ..functions import safe_ratio
from .ranking import approx_quantiles, bin_by_edges, bucketize, cumulative_by_value, exact_quantiles, quantile_bounds
from .scoring import with_tiers

DECILE_PROBS = [k / 10 for k in range(1, 10)]


def dataset_of(month: str | Column = "month", splits: Splits = Splits()) -> Column:
    """Split name of a panel month, NULL for months outside every split."""
    m = F.col(month) if isinstance(month, str) else month
    expr = None
    for name, (lo, hi) in splits.items():
        cond = (m >= F.lit(lo)) & (m <= F.lit(hi))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def tag_splits(panel: DataFrame, splits: Splits = Splits()) -> DataFrame:
    """Panel rows inside a split, tagged with their dataset."""
    return panel.withColumn("dataset", dataset_of("month", splits)).where(F.col("dataset").isNotNull())


def stand_in_score(id_col: str = "schedule_id") -> Column:
    """Fixed, model-free risk score used to exercise the evaluation reports:
    x / (x + 30) with x = max lateness over 3 rows + last lateness + 5 x missed
    payments over 3 rows + (id mod 100) / 100, NULL features read as 0."""
    x = (
        F.coalesce(F.col("max_days_late_3m"), F.lit(0.0))
        + F.coalesce(F.col("days_late_last_month"), F.lit(0.0))
        + 5 * F.coalesce(F.col("missed_payments_3m"), F.lit(0.0))
        + (F.col(id_col) % 100) / 100.0
    )
    return F.try_divide(x, x + 30)


def split_profile(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("par30_next_month") == 1).alias("positives"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        (F.count_if(F.col("par30_next_month") == 1) / F.count(F.lit(1))).alias("default_rate"),
    )


def class_weight(train: DataFrame, factor: float = 0.75, label: str = "par30_next_month") -> DataFrame:
    """Weight for positive training rows: factor x negatives / positives."""
    neg = F.count_if(F.col(label) == 0)
    pos = F.count_if(F.col(label) == 1)
    return train.agg(
        neg.alias("negatives"),
        pos.alias("positives"),
        F.when(pos > 0, factor * neg / pos).alias("positive_weight"),
    )


def segment_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy("dataset", "risk_segment").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("label").cast("double").alias("default_rate")
    )


def risk_deciles(scored: DataFrame, exact: bool = True) -> DataFrame:
    """Decile 1..10 of every row from quantile edges pooled over all datasets."""
    edges = exact_quantiles(scored, "score", DECILE_PROBS) if exact else approx_quantiles(scored, "score", DECILE_PROBS)
    return scored.withColumn("risk_decile", bin_by_edges("score", edges).cast("int"))


def decile_summary(deciled: DataFrame) -> DataFrame:
    return deciled.groupBy("risk_decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("score").alias("mean_score"),
        F.avg("label").cast("double").alias("default_rate"),
    )


def decile_curve(deciled: DataFrame) -> DataFrame:
    return deciled.groupBy("dataset", "risk_decile").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("label").cast("double").alias("default_rate")
    )


def cumulative_gains(test: DataFrame) -> DataFrame:
    """Share of rows contacted against share of defaults captured, walking the
    distinct scores from the highest down; equal scores form one step."""
    cum = cumulative_by_value(
        test,
        "score",
        {"n": F.lit(1).cast("bigint"), "d": F.col("label").cast("bigint")},
        descending=True,
    )
    total = cum.totals.first()
    return cum.table.select(
        "score",
        F.col("cum_n").alias("rows_at_or_above"),
        safe_ratio("cum_n", F.lit(total["n"])).alias("share_of_rows"),
        F.col("cum_d").alias("cumulative_defaults"),
        safe_ratio("cum_d", F.lit(total["d"])).alias("share_of_defaults"),
    )


def _auc_from_counts(per_value: DataFrame, group: str) -> DataFrame:
    """AUC from ascending running negative counts: a positive beats every
    negative below its value and ties half of those at its value."""
    return per_value.groupBy(group).agg(
        (F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg")))).alias("_u"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )


def roc_auc(scored: DataFrame, group: str = "dataset") -> DataFrame:
    """Exact unweighted ROC AUC per group, ties counting one half."""
    cum = cumulative_by_value(
        scored,
        "score",
        {"pos": F.col("label").cast("bigint"), "neg": (1 - F.col("label")).cast("bigint")},
        group=(group,),
    )
    u = _auc_from_counts(cum.table, group)
    return _auc_rows(scored, u, group)


def _auc_rows(scored: DataFrame, u: DataFrame, group: str) -> DataFrame:
    counts = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives")
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p").cast("double") * F.col("_n")))
    return counts.join(u, group, "left").select(group, "rows", "positives", auc.cast("double").alias("auc"))


def approx_roc_auc(scored: DataFrame, group: str = "dataset", n_bins: int = 2000) -> DataFrame:
    """ROC AUC from scores cut into value bins at approximate quantiles; pairs
    inside one bin count one half. Bin totals form a table of at most
    groups x bins rows, so their running sums are cheap."""
    bounds = quantile_bounds(scored.where(F.col("score").isNotNull()), "score", n_bins)
    binned = bucketize(scored.where(F.col("score").isNotNull()), "score", bounds, "_bin")
    per_bin = binned.groupBy(group, "_bin").agg(
        F.sum(F.col("label").cast("bigint")).alias("pos"), F.sum((1 - F.col("label")).cast("bigint")).alias("neg")
    )
    w = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = _auc_from_counts(per_bin.withColumn("cum_neg", F.sum("neg").over(w)), group)
    return _auc_rows(scored, u, group)


def classification_report(scored: DataFrame, group: str = "dataset") -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy and macro and
    support-weighted means, per group. Any 0 / 0 gives 0."""
    pc, lb = F.col("predicted_class"), F.col("label")
    c = scored.groupBy(group).agg(
        F.count_if((pc == 1) & (lb == 1)).alias("tp"),
        F.count_if((pc == 1) & (lb == 0)).alias("fp"),
        F.count_if((pc == 0) & (lb == 1)).alias("fn"),
        F.count_if((pc == 0) & (lb == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )

    def div(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p: Column, r: Column) -> Column:
        return div(2 * p * r, p + r)

    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    c = c.select(
        group, "n",
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        div(tp + tn, n).alias("acc"),
    )
    P = {k: F.col(k) for k in ("p0", "r0", "f0", "s0", "p1", "r1", "f1", "s1", "acc", "n")}

    def wavg(a: str, b: str) -> Column:
        return div(P[a] * P["s0"] + P[b] * P["s1"], P["n"])

    entry = T.StructType(
        [
            T.StructField("entry", T.StringType()),
            T.StructField("precision", T.DoubleType()),
            T.StructField("recall", T.DoubleType()),
            T.StructField("f1", T.DoubleType()),
            T.StructField("support", T.LongType()),
        ]
    )

    def row(name: str, p, r, f, s) -> Column:
        return F.struct(
            F.lit(name).alias("entry"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        ).cast(entry)

    rows = F.array(
        row("0", P["p0"], P["r0"], P["f0"], P["s0"]),
        row("1", P["p1"], P["r1"], P["f1"], P["s1"]),
        row("accuracy", F.lit(None), F.lit(None), P["acc"], P["n"]),
        row("macro avg", (P["p0"] + P["p1"]) / 2, (P["r0"] + P["r1"]) / 2, (P["f0"] + P["f1"]) / 2, P["n"]),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), P["n"]),
    )
    return c.select(group, F.explode(rows).alias("r")).select(group, "r.*")


def reached(seg: str = "risk_segment") -> Column:
    return F.col(seg).isin("Medium", "High")


def outreach_outcomes(test: DataFrame) -> DataFrame:
    """Rows and distinct customers in the four (reached, defaulted) cells,
    empty cells included."""
    spark = test.sparkSession
    cells = spark.createDataFrame(
        [(r, d) for r in (False, True) for d in (False, True)], "reached boolean, defaulted boolean"
    )
    agg = (
        test.select("customer_id", reached().alias("reached"), (F.col("label") == 1).alias("defaulted"))
        .groupBy("reached", "defaulted")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers"))
    )
    return cells.join(F.broadcast(agg), ["reached", "defaulted"], "left").select(
        "reached",
        "defaulted",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


def capture_rate(test: DataFrame) -> DataFrame:
    d = F.col("label") == 1
    total = F.count_if(d)
    got = F.count_if(d & reached())
    return test.agg(
        total.alias("total_defaults"),
        got.alias("reached_defaults"),
        F.count_if(d & (F.col("risk_segment") == "Low")).alias("missed_defaults"),
        F.when(total > 0, got / total).alias("capture_rate"),
    )


def outcome_drilldown(test: DataFrame) -> DataFrame:
    return test.where(F.col("label") == 1).select(
        "customer_id",
        "seq",
        "month",
        "score",
        "risk_segment",
        F.when(reached(), "reached").otherwise("missed").alias("outcome"),
    )


def tiers(scored: DataFrame, low_cut: float = 0.3, high_cut: float = 0.6) -> DataFrame:
    return with_tiers(scored, "score", low_cut, high_cut, high_cut)


def replayed_predictions(stored: DataFrame, panel: DataFrame) -> DataFrame:
    """Each customer's newest prediction per month beside the feature row known before that month, and whether
    an instalment due in it went 30 days late.

    ``panel``: history rows with features and ``par30``. A row stands from the month after its own to the month of
    the next row, so a prediction meets one row of its customer at most; without any, its features are NULL."""
    names = {"par30_probability": "stored_probability", "risk_segment": "stored_segment"}
    newest = stored.groupBy("customer_id", "prediction_month").agg(F.max_by(F.struct(*names), "created_at").alias("row"))
    newest = newest.select("customer_id", "prediction_month", *(F.col(f"row.{c}").alias(n) for c, n in names.items()))
    late = panel.groupBy("customer_id", F.col("month").alias("prediction_month")).agg(F.max("par30").cast("int").alias("went_late"))
    following = F.lead("month").over(Window.partitionBy("customer_id").orderBy("seq"))
    spans = panel.withColumn("until", following).drop("par30")
    month = F.col("prediction_month")
    known = (newest["customer_id"] == spans["customer_id"]) & (month > spans["month"]) & (spans["until"].isNull() | (month <= spans["until"]))
    return newest.join(spans, known, "left").drop(spans["customer_id"]).join(late, ["customer_id", "prediction_month"], "left")
