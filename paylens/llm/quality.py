"""Document quality by regularised quadratic discriminant analysis.

Each text is reduced to a few statistics of its bytes and words. Both classes get a Gaussian whose
covariance is shrunk towards the pooled one and its diagonal; a score is the difference of the two log
densities, evaluated with the inverse Cholesky factors computed once on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.common import mapped
from paylens.llm.words import raw, small_parts, split_words

STATISTICS = ("length", "word_length", "upper", "digits", "marks", "symbols", "breaks", "distinct", "repeats", "spread")
TO_POOLED, TO_DIAGONAL = 0.1, 0.05  # shrinkage of the class covariances

_KIND = np.zeros(256, dtype=np.uint8)  # 0: lower case letters, white space and bytes above ASCII
_KIND[65:91] = 1  # capitals
_KIND[48:58] = 2  # digits
_KIND[[*b",.;:'\"()-?!"]] = 3  # marks of ordinary prose
_KIND[[*b"#$%&*+/<=>@[\\]^_`{|}~"]] = 4  # symbols
_KIND[10] = 5  # line breaks


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; all zero for a text without words. Shares are square roots,
    which evens out their variance."""
    data, offsets = raw(texts)
    words = split_words(texts, fold_case=True)
    n_bytes, n_words = np.diff(offsets), np.diff(words.first)
    out = np.zeros((len(texts), len(STATISTICS)))
    kind = _KIND[data]
    for d in np.flatnonzero(n_words):
        kinds = np.bincount(kind[offsets[d] : offsets[d + 1]], minlength=6) / n_bytes[d]
        own = words.hash[words.first[d] : words.first[d + 1]]
        counts = np.unique(own, return_counts=True)[1]
        size = words.end[words.first[d] : words.first[d + 1]] - words.start[words.first[d] : words.first[d + 1]]
        out[d] = (
            np.log(len(own)), np.log(size.mean()), *np.sqrt(kinds[1:]),
            np.log(len(counts)) / (1 + np.log(len(own))), np.sqrt((own[1:] == own[:-1]).mean() if len(own) > 1 else 0), np.log1p(size.std()),
        )
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_parts(batch):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, text_statistics(part.column("text")).T)], ["doc_id", *STATISTICS])


def describe(docs: DataFrame) -> DataFrame:
    """doc_id and STATISTICS of every whole text."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return mapped(docs, _describe, ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)]))


def fit_discriminant(rows: DataFrame, label: str = "quality") -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
    """For each label 0 and 1 found: mean, inverse Cholesky factor and log weight. One aggregation over
    the labelled ``rows``; rows with another label or none are ignored."""
    k = len(STATISTICS)
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    sums = [F.avg(s) for s in STATISTICS] + [F.avg(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]
    found = rows.filter(F.col(label).isin(0, 1)).groupBy(label).agg(F.count("*"), *sums).collect()
    means, spreads, counts = {}, {}, {}
    for label_, n, *values in found:
        mean, spread = np.array(values[:k]), np.zeros((k, k))
        for (i, j), v in zip(pairs, values[k:]):
            spread[i, j] = spread[j, i] = v - mean[i] * mean[j]
        means[label_], spreads[label_], counts[label_] = mean, spread, n
    pooled = sum(spreads[c] * counts[c] for c in counts) / max(1, sum(counts.values()))
    model = {}
    for c in counts:
        spread = (1 - TO_POOLED) * spreads[c] + TO_POOLED * pooled
        spread = (1 - TO_DIAGONAL) * spread + TO_DIAGONAL * np.diag(np.diag(pooled)) + 1e-6 * np.eye(k)
        factor = np.linalg.inv(np.linalg.cholesky(spread))
        model[c] = means[c], factor, float(np.log(np.diag(factor)).sum() + np.log(counts[c] / sum(counts.values())))
    return model


def score(model: dict[int, tuple[np.ndarray, np.ndarray, float]]) -> Column:
    """Score from 0 to 1 of a row of STATISTICS, at least 0.5 where label 1 is likelier. Trained on one
    label only, every score is that label; trained on none, 0.5."""
    if len(model) < 2:
        return F.lit(float(next(iter(model), 0.5)))

    def log_density(label: int) -> Column:
        mean, factor, weight = model[label]
        parts = []
        for row in factor:
            z = sum((F.lit(float(w)) * (F.col(s) - float(m)) for w, s, m in zip(row, STATISTICS, mean) if w), F.lit(0.0))
            parts.append(z * z)
        return F.lit(weight) - sum(parts, F.lit(0.0)) / 2

    return 1 / (1 + F.exp((log_density(0) - log_density(1)) / len(STATISTICS)))
