"""Embedding links against all pairs in double precision, and URL rules and model on odd URLs."""

from __future__ import annotations

import numpy as np
import pytest

from paylens.llm import urls, vectors


@pytest.mark.parametrize("block", [1024, 16])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(12, 8))
    points = centre[rng.integers(0, 12, 150)] + rng.normal(size=(150, 8)) * rng.choice([0.05, 0.3], (150, 1))
    points[20:30] = points[19]
    labels = rng.integers(0, 2, 150)
    rows = [(k, [float(x) for x in p], int(c)) for k, (p, c) in enumerate(zip(points, labels))]
    odd = [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, [None] * 8, 1), (204, rows[0][1], None), (205, [], 0), (206, [1.0, 2.0], 0)]
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    low = np.arange(150)
    for _ in range(150):
        low = np.minimum(low, np.where(links, low, 999).min(axis=1))
    want = {k: (int(links[k].sum()), int(low[k]), bool(low[k] == k)) for k in range(150)} | {r[0]: (0, r[0], True) for r in odd}
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    assert {r[0]: tuple(r)[1:] for r in vectors.near_duplicate_vectors(frame).collect()} == want
    assert vectors.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_rules_and_model_judge_urls(spark):
    rules = (urls.Rule("allow", "com", "/"), urls.Rule("block", "shop.com", "/ads/"), urls.Rule("block", "net", "/"))
    given = ["http://A.Shop.com/ads/1?x", "https://workshop.com/ads/1", "no url", None, "x://host.org", "http://b.net/#top", "http://q.com?/ads/"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(given)], "page_id long, url string")
    split = urls.split_urls(pages, rules)
    judged = {r["page_id"]: r for r in urls.judge_urls(split, urls.learn_from_rules(split)).collect()}
    assert [(judged[k]["host"], judged[k]["path"], judged[k]["rule"]) for k in range(7)] == [
        ("a.shop.com", "/ads/1", "shop.com/ads/"), ("workshop.com", "/ads/1", "com/"), ("", "", None), ("", "", None),
        ("host.org", "", None), ("b.net", "/", "net/"), ("q.com", "", None),
    ]
    assert [judged[k]["verdict"] for k in (0, 1, 5)] == ["block", "allow", "block"]
    assert urls.learn_from_rules(split.limit(0)) is None
    # Invented hosts: those that sell are blocked, and the model carries this over to hosts it has not seen.
    labelled = [(f"{w}{k}.org", f"/{k}", int(w == "cheap-deals")) for k in range(60) for w in ("cheap-deals", "library")]
    model = urls.train_url_model(spark.createDataFrame(labelled, "host string, path string, label int"))
    fresh = spark.createDataFrame([("http://cheap-deals901.org/5",), ("http://library901.org/5",)], "url string")
    assert [r["verdict"] for r in urls.judge_urls(urls.split_urls(fresh, ()), model).collect()] == ["block", "allow"]
