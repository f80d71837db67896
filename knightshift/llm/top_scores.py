"""Exact top-k by integer inner product, over an impact-ordered index processed score at a time.

A component's size is its impact. Each block's postings (row, component) are
grouped in segments of one impact level and one dimension. Segments are added
to the scores from the highest level down. What a row has left can change its
score by at most the length of its unprocessed part times the query's length,
so processing stops once only few rows can still be among the best; these are
then scored exactly.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightshift.llm import blocks

#: Largest score that doubles hold exactly.
EXACT = 2**53


def segments(x: np.ndarray, levels: int) -> list[list[tuple[int, np.ndarray]]]:
    """Per impact level, from the highest to the lowest above zero, the (dimension, row numbers) of its postings."""
    size = np.abs(x)
    level = np.ceil(size * levels / max(size.max(), 1)).astype(int)
    return [[(d, rows) for d in range(x.shape[1]) if len(rows := np.flatnonzero(level[:, d] == at))]
            for at in range(levels, 0, -1)]


def find_top(row_ids, matrix, query_ids, queries, k: int, levels: int) -> tuple:
    """The `k` best rows of each query within one block."""
    points = blocks.Points(row_ids, matrix, k)
    x, want = points.vectors, min(k + 1, len(points.vectors))
    if np.abs(x).max() * np.abs(queries).sum(axis=1).max() >= EXACT:
        raise ValueError("components are too large for exact integer scores")
    scores = np.zeros((len(x), len(queries)))
    left = (x * x).sum(axis=1)
    reach = np.linalg.norm(queries, axis=1)
    # Scores are whole numbers, so bounds can give way by a half; the rest covers rounding of very large ones.
    margin = 0.5 + 1e-12 * np.sqrt(left.max()) * reach
    weights, half = np.ascontiguousarray(queries.T), left.sum() / 4
    possible = np.ones(scores.shape, dtype=bool)
    for level in segments(x, levels):
        for dim, rows in level:
            impact = x[rows, dim]
            scores[rows] += impact[:, None] * weights[dim]
            left[rows] -= impact * impact
        if left.sum() > half:
            continue  # too much is open for the bound to rule rows out
        slack = np.sqrt(np.maximum(left, 0))[:, None] * reach
        sure = np.partition(scores - slack, len(x) - want, axis=0)[len(x) - want]
        possible = scores + slack >= sure - margin
        if possible.sum() <= 0.02 * possible.size + want * len(queries):
            break
    q, row = np.nonzero(possible.T)
    exact = np.concatenate([(x[row[i:i + 65536]] * queries[q[i:i + 65536]]).sum(axis=1)
                            for i in range(0, len(q), 65536)])
    order = np.lexsort((-exact, q))
    place = np.arange(len(q)) - np.searchsorted(q, q)
    # Points of equal score may compete for the last places, so all that tie with the last one stay.
    last = exact[order][np.searchsorted(q, np.arange(len(queries))) + want - 1]
    kept = exact[order] >= last[q]
    width = int(place[kept].max()) + 1
    best, found = np.zeros((len(queries), width)), np.full((len(queries), width), -1)
    best[q[kept], place[kept]], found[q[kept], place[kept]] = exact[order][kept], row[order][kept]
    ids, rows, score = points.expand(query_ids, found, best, k)
    return ids, rows, score.astype(np.int64)


def top(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
        scale: int = 256, levels: int = 16) -> DataFrame:
    """Per query its `k` rows of highest score: query_id, rank, vec_id, score; ties to the smaller id.

    The score is the inner product of floor(`scale` * component), exact. A
    query never finds its own id. Null, empty and non-finite vectors take no
    part, all-zero ones score 0, other columns are ignored, and empty tables
    give an empty result. All vectors must have the same length; components
    whose scores leave the exact range of doubles raise an error.
    """
    def whole(df: DataFrame) -> DataFrame:
        return blocks.usable(df, id_col, vector_col).select(
            "id", F.transform("vector", lambda v: F.floor(v * scale).cast("double")).alias("vector"))

    return blocks.search(whole(rows), whole(queries), partial(find_top, k=k, levels=levels), "long", k,
                         block_queries=512)
