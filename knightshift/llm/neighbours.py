"""Approximate nearest neighbours by largest inner product.

Vectors are lifted so that the largest inner product is the smallest
distance, then projected to a few dimensions with Gaussian (2-stable) weights:
a projected squared distance divided by the true one follows a chi-square law.
A kd-tree over the projections yields its leaves nearest first. Each leaf's
vectors are compared in full, and a query ends once a vector as near as its
current k-th neighbour would, with the given confidence, have shown up already.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightshift.llm import blocks


def chi_square_quantile(p: float, dims: int) -> float:
    """The value that a chi-square variable of an even number of dimensions stays under with probability `p`."""
    low, high = 0.0, 100.0 * dims
    for _ in range(100):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(dims // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


def kd_leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree that halves the widest dimension down to `size` rows."""
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        here = points[rows]
        split = np.argpartition(here[:, np.argmax(np.ptp(here, axis=0))], len(rows) // 2)
        todo += [rows[split[: len(rows) // 2]], rows[split[len(rows) // 2:]]]
    return leaves


def find_near(row_ids, matrix, query_ids, queries, k: int, dims: int, confidence: float, leaf: int, seed: int) -> tuple:
    """The `k` nearest rows of each query within one block."""
    points = blocks.Points(row_ids, matrix, k)
    x, want = points.vectors, min(k + 1, len(points.vectors))
    norms = (x * x).sum(axis=1)
    top = norms.max()
    lifted = np.column_stack([x, np.sqrt(np.maximum(top - norms, 0))])
    scale = np.sqrt(top) / np.linalg.norm(queries, axis=1)
    weights = np.random.default_rng(seed).standard_normal((lifted.shape[1], dims))
    low_x, low_q = lifted @ weights, (queries * scale[:, None]) @ weights[:-1]
    leaves = kd_leaves(low_x, leaf)
    gap = np.stack([
        (np.maximum(np.maximum(low_x[rows].min(axis=0) - low_q, low_q - low_x[rows].max(axis=0)), 0) ** 2).sum(axis=1)
        for rows in leaves
    ], axis=1)
    order = np.argsort(gap, axis=1, kind="stable")
    limit = chi_square_quantile(confidence, dims)
    best = np.full((len(queries), want), -np.inf)
    found = np.full((len(queries), want), -1)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        nearest = order[active, step]
        worst = np.maximum(2 * (top - best[active].min(axis=1) * scale[active]), 0)  # squared distance of the k-th
        going = gap[active, nearest] <= limit * worst
        active, nearest = active[going], nearest[going]
        if not len(active):
            break
        by_leaf = np.argsort(nearest, kind="stable")
        for group in np.split(by_leaf, np.flatnonzero(np.diff(nearest[by_leaf])) + 1):
            q, rows = active[group], leaves[nearest[group[0]]]
            scores = np.hstack([best[q], queries[q] @ x[rows].T])
            ids = np.hstack([found[q], np.broadcast_to(rows, (len(q), len(rows)))])
            keep = np.argpartition(-scores, want - 1, axis=1)[:, :want]
            best[q], found[q] = np.take_along_axis(scores, keep, 1), np.take_along_axis(ids, keep, 1)
    exact = np.stack([(x[found[:, j]] * queries).sum(axis=1) for j in range(want)], axis=1)
    return points.expand(query_ids, found, exact, k)


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            dims: int = 8, confidence: float = 0.95, leaf: int = 128, seed: int = 7) -> DataFrame:
    """Per query its `k` rows of largest inner product: query_id, rank, vec_id, score.

    `dims` (even) is the number of projections. A true neighbour is found with
    probability `confidence` or more. Scores are double inner products of the
    original vectors; ties go to the smaller id, and a query never finds its
    own id. Null, empty, all-zero and non-finite vectors take no part, other
    columns are ignored, and empty tables give an empty result. All vectors
    must have the same length.
    """
    def nonzero(df: DataFrame) -> DataFrame:
        return blocks.usable(df, id_col, vector_col).where(F.exists("vector", lambda v: v != 0))

    find = partial(find_near, k=k, dims=dims, confidence=confidence, leaf=leaf, seed=seed)
    return blocks.search(nonzero(rows), nonzero(queries), find, "double", k)
