"""Vector search in blocks: every block of rows meets every block of queries in one task of bounded size.

Rows and queries are dealt to blocks by a hash of their id, so a vector that
is repeated very often fills no block. Each pair of blocks returns a query's
best rows there, and a ranking per query merges them.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector of doubles) that can be scored: no null, empty or non-finite vector, no null component."""
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(id_col).alias("id"), v.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & ~bad
    )


def search(rows: DataFrame, queries: DataFrame, find: Callable, score_type: str, k: int,
           block_rows: int = 8192, block_queries: int = 2048) -> DataFrame:
    """Per query its `k` best rows other than itself: query_id, rank (from 1), vec_id, score; ties to the smaller id.

    `find(row_ids, row_matrix, query_ids, query_matrix)` returns the arrays
    (query ids, row ids, scores) of one pair of blocks and must hold the `k`
    best rows of each query there.
    """
    n_rows = -(-rows.count() // block_rows) or 1
    n_queries = -(-queries.count() // block_queries) or 1

    def placed(df: DataFrame, own: str, count: int, other: str, other_count: int) -> DataFrame:
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(count)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {other_count - 1}L)")).alias(other))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if left.empty or right.empty:
            return pd.DataFrame({c: [] for c in names})
        found = find(left["id"].to_numpy(), np.stack(left["vector"]), right["id"].to_numpy(), np.stack(right["vector"]))
        return pd.DataFrame(dict(zip(names, found, strict=True)))

    found = (
        placed(rows, "r", n_rows, "q", n_queries).groupBy("r", "q")
        .cogroup(placed(queries, "q", n_queries, "r", n_rows).groupBy("r", "q"))
        .applyInPandas(run, f"query_id long, vec_id long, score {score_type}")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


class Points:
    """The distinct vectors of a block, each with its smallest ids, so that copies cost one comparison."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        self.vectors, point = np.unique(matrix[order], axis=0, return_inverse=True)
        point = point.ravel()
        by_point = np.argsort(point, kind="stable")
        first = np.searchsorted(point[by_point], np.arange(len(self.vectors)))
        copy = np.arange(len(ids)) - first[point[by_point]]
        kept = copy <= k  # k + 1 ids: one of them may be the query itself
        self.ids = np.full((len(self.vectors), int(copy[kept].max()) + 1), -1, dtype=np.int64)
        self.ids[point[by_point][kept], copy[kept]] = ids[order][by_point][kept]
        self.filled = np.zeros(self.ids.shape, dtype=bool)
        self.filled[point[by_point][kept], copy[kept]] = True

    def expand(self, query_ids: np.ndarray, points: np.ndarray, scores: np.ndarray, k: int) -> tuple:
        """Arrays (query ids, row ids, scores) of the `k` best rows per query, from its best points (-1: none)."""
        copies = self.ids.shape[1]
        shape = (len(query_ids), points.shape[1] * copies)
        ids = self.ids[points].reshape(shape)
        real = (self.filled[points] & (points >= 0)[:, :, None]).reshape(shape) & (ids != query_ids[:, None])
        score = np.repeat(scores, copies, axis=1)
        q, c = np.nonzero(real)
        order = np.lexsort((ids[q, c], -score[q, c], q))
        q, c = q[order], c[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        q, c = q[place < k], c[place < k]
        return query_ids[q], ids[q, c], score[q, c]
