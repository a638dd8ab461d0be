"""Tree-by-tree evaluation and Shapley attribution of a fitted ensemble.

The fitted trees are read from the saved model's node table into small NumPy
arrays (the model's size, not the data's, bounds them). They are evaluated
inside ``mapInPandas`` tasks on Arrow batches, so Spark partitions the rows
and only per-batch sums or per-row results leave a task.

Scale: MLlib's boosted classifier predicts p = sigmoid(2 * sum_t w_t f_t(x)),
so the log-odds margin is twice the weighted tree sum.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import SparkSession


@dataclass
class Tree:
    feature: np.ndarray  # split feature per node, -1 at leaves
    threshold: np.ndarray  # go left when value <= threshold
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray  # (weighted) training rows reaching the node
    gain: np.ndarray

    def predict(self, X: np.ndarray) -> np.ndarray:
        n = X.shape[0]
        node = np.zeros(n, dtype=np.int64)
        rows = np.arange(n)
        while True:
            f = self.feature[node]
            inner = f >= 0
            if not inner.any():
                return self.value[node]
            xv = X[rows, np.where(inner, f, 0)]
            nxt = np.where(xv <= self.threshold[node], self.left[node], self.right[node])
            node = np.where(inner, nxt, node)

    def expected_value(self) -> float:
        """Mean prediction over the training cover."""
        leaves = self.feature < 0
        return float((self.value[leaves] * self.cover[leaves]).sum() / self.cover[0])


@dataclass
class Ensemble:
    trees: list[Tree]
    weights: np.ndarray
    features: tuple[str, ...]
    scale: float = 2.0
    extra: dict = field(default_factory=dict)

    def contributions(self, X: np.ndarray) -> np.ndarray:
        """(rows, trees) matrix of each tree's weighted log-odds contribution."""
        out = np.empty((X.shape[0], len(self.trees)))
        for t, tree in enumerate(self.trees):
            out[:, t] = self.scale * self.weights[t] * tree.predict(X)
        return out

    def margin(self, X: np.ndarray) -> np.ndarray:
        return self.contributions(X).sum(axis=1)

    def base_value(self) -> float:
        return float(self.scale * sum(w * t.expected_value() for w, t in zip(self.weights, self.trees)))

    def shap_values(self, X: np.ndarray) -> np.ndarray:
        """(rows, features) path-dependent Shapley values of the margin."""
        phi = np.zeros((X.shape[0], len(self.features)))
        for w, tree in zip(self.weights, self.trees):
            phi += self.scale * w * tree_shap(tree, X, len(self.features))
        return phi


def load_ensemble(spark: SparkSession, model_path: str, features: tuple[str, ...]) -> Ensemble:
    """Read the boosted trees of a saved pipeline (its last stage)."""
    data = spark.read.parquet(f"{model_path}/stages/2_*/data")
    meta = spark.read.parquet(f"{model_path}/stages/2_*/treesMetadata")
    weights = {int(r[0]): float(r[2]) for r in meta.collect()}
    nodes: dict[int, list] = {}
    for r in data.select("treeID", "nodeData.*").collect():
        nodes.setdefault(int(r["treeID"]), []).append(r)
    trees = []
    for tid in sorted(nodes):
        rs = sorted(nodes[tid], key=lambda r: r["id"])
        k = len(rs)
        feat = np.full(k, -1, dtype=np.int64)
        thr = np.zeros(k)
        left = np.full(k, -1, dtype=np.int64)
        right = np.full(k, -1, dtype=np.int64)
        for i, r in enumerate(rs):
            if r["leftChild"] >= 0:
                feat[i] = r["split"]["featureIndex"]
                thr[i] = r["split"]["leftCategoriesOrThreshold"][0]
                left[i], right[i] = r["leftChild"], r["rightChild"]
        trees.append(
            Tree(
                feature=feat,
                threshold=thr,
                left=left,
                right=right,
                value=np.array([r["prediction"] for r in rs], dtype=float),
                cover=np.array([r["impurityStats"][0] for r in rs], dtype=float),
                gain=np.array([r["gain"] for r in rs], dtype=float),
            )
        )
    return Ensemble(trees, np.array([weights[t] for t in sorted(nodes)]), tuple(features))


# Path-dependent TreeSHAP (Lundberg et al., "Consistent individualized feature
# attribution for tree ensembles"), vectorised over rows. Which branch a row
# takes only changes the "one fractions" (0/1 per row), so every row walks the
# same node order and each path element carries one weight per row.


def _extend(path: list, z: float, o: np.ndarray, d: int, n: int) -> list:
    depth = len(path)
    new = [[e[0], e[1], e[2], e[3].copy()] for e in path]
    new.append([d, z, o, np.ones(n) if depth == 0 else np.zeros(n)])
    for i in range(depth - 1, -1, -1):
        new[i + 1][3] = new[i + 1][3] + o * new[i][3] * (i + 1) / (depth + 1)
        new[i][3] = z * new[i][3] * (depth - i) / (depth + 1)
    return new


def _unwind(path: list, idx: int) -> list:
    top = len(path) - 1
    _, z, o, _ = path[idx]
    hot = o != 0
    o_safe = np.where(hot, o, 1.0)
    nxt = path[top][3].copy()
    w = [e[3].copy() for e in path]
    with np.errstate(divide="ignore", invalid="ignore"):
        for i in range(top - 1, -1, -1):
            tmp = w[i]
            w_one = nxt * (top + 1) / ((i + 1) * o_safe)
            nxt_one = tmp - w_one * z * (top - i) / (top + 1)
            w_zero = tmp * (top + 1) / (z * (top - i)) if z != 0 else np.zeros_like(tmp)
            w[i] = np.where(hot, w_one, w_zero)
            nxt = np.where(hot, nxt_one, nxt)
    rest = [e[:3] for k, e in enumerate(path) if k != idx]
    return [[*rest[i], w[i]] for i in range(top)]


def _unwound_sum(path: list, idx: int) -> np.ndarray:
    top = len(path) - 1
    _, z, o, _ = path[idx]
    hot = o != 0
    o_safe = np.where(hot, o, 1.0)
    nxt = path[top][3]
    one = np.zeros_like(nxt)
    zero = np.zeros_like(nxt)
    with np.errstate(divide="ignore", invalid="ignore"):
        for i in range(top - 1, -1, -1):
            tmp = nxt / ((i + 1) * o_safe)
            one = one + tmp
            nxt = path[i][3] - tmp * z * (top - i)
            if z != 0:
                zero = zero + path[i][3] / (z * (top - i))
    return np.where(hot, one, zero) * (top + 1)


def tree_shap(tree: Tree, X: np.ndarray, n_features: int) -> np.ndarray:
    """Shapley values of one tree's output for every row of X."""
    n = X.shape[0]
    phi = np.zeros((n, n_features))

    def walk(node: int, path: list, z: float, o: np.ndarray, d: int) -> None:
        path = _extend(path, z, o, d, n)
        f = tree.feature[node]
        if f < 0:
            v = tree.value[node]
            for i in range(1, len(path)):
                el = path[i]
                phi[:, el[0]] += _unwound_sum(path, i) * (el[2] - el[1]) * v
            return
        left = X[:, f] <= tree.threshold[node]
        iz, io = 1.0, np.ones(n)
        k = next((k for k in range(1, len(path)) if path[k][0] == f), None)
        if k is not None:
            iz, io = path[k][1], path[k][2]
            path = _unwind(path, k)
        c = tree.cover[node]
        li, ri = tree.left[node], tree.right[node]
        walk(li, path, iz * tree.cover[li] / c, io * left, f)
        walk(ri, path, iz * tree.cover[ri] / c, io * ~left, f)

    walk(0, [], 1.0, np.ones(n), -1)
    return phi
