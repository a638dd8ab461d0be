"""URL filtering by rules and, where no rule fits, by logistic regression on character n-grams.

Host and path are cut into hashed n-grams. The model learns from a small table of labelled URLs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3  # characters in an n-gram
FEATURES = 1 << 12  # hashed n-grams each of host and path


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty if it is null or has no ``://``."""
    parts = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    host, path = (F.coalesce(p, F.lit("")) for p in parts)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def split_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``pages`` with host, path and the longest fitting rule with its verdict. A rule fits its host and
    all subdomains, where the path starts with the rule's path."""
    host, path = url_parts()
    pages = pages.withColumns({"host": host, "path": path})
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        name, verdict = F.when(fits, r.host + r.path).otherwise(name), F.when(fits, r.verdict).otherwise(verdict)
    return pages.withColumns({"rule": name, "rule_verdict": verdict})


def _characters(urls: DataFrame) -> DataFrame:
    return urls.withColumns({f"{c}_characters": F.split(F.concat(F.lit("^"), F.col(c), F.lit("$")), "") for c in ("host", "path")})


def train_url_model(labelled: DataFrame) -> PipelineModel | None:
    """Model from (host, path, label) rows, label 1 for URLs to block; None unless both labels occur."""
    labelled = labelled.select("host", "path", F.col("label").cast("double").alias("label")).filter("label in (0, 1)")
    if labelled.select("label").distinct().count() < 2:
        return None
    stages: list = []
    for c in ("host", "path"):
        stages += [NGram(n=GRAM, inputCol=f"{c}_characters", outputCol=f"{c}_grams"), HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"{c}_grams", outputCol=f"{c}_hashed")]
    stages += [VectorAssembler(inputCols=["host_hashed", "path_hashed"], outputCol="features"), LogisticRegression(maxIter=30, regParam=0.001)]
    return Pipeline(stages=stages).fit(_characters(labelled))


def learn_from_rules(urls: DataFrame, rows: int = 20_000) -> PipelineModel | None:
    """Model that carries the rules' judgement over to hosts no rule names: it learns from at most ``rows``
    different URLs that a rule decides, those with the smallest hashes."""
    ruled = urls.filter("rule is not null").select("host", "path", (F.col("rule_verdict") == "block").cast("int").alias("label")).distinct()
    return train_url_model(ruled.orderBy(F.xxhash64("host", "path"), "host", "path").limit(rows))


def judge_urls(urls: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``urls`` from ``split_urls`` with ``blocked`` (the model's probability) and ``verdict``: the rule's,
    else block where that probability is at least one half. Without a model the rest is allowed."""
    if model is None:
        judged = urls.withColumn("blocked", F.lit(0.0))
    else:
        judged = model.transform(_characters(urls)).withColumn("blocked", vector_to_array("probability")[1])
    own = F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("rule_verdict", own)).select(*urls.columns, "blocked", "verdict")
