"""Exact top-k search by inner product over quantised vectors.

Queries and candidates are cut into blocks, and each pair of blocks is one
group of a grid, so no task sees more than two blocks. Within a group the
candidates lie in vertical layout, one row per dimension. Scores are added up a
few dimensions at a time, those where the queries are heaviest first. After each
step, candidates that can't reach the k-th best score any more are dropped: what
the remaining dimensions can add is at most the product of both vectors' norms
there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a block, of queries or candidates.
BLOCK = 8192
#: Candidates scored in full first.
STRIP = 1024
#: Dimensions added up at a time.
STEP = 16
#: Queries worked on together.
TOGETHER = 128
#: Once so small a share of the pairs survives, only those are carried on.
COMPACT = 0.15

#: DuckDB SQL for the result of :func:`run_top_matches`.
TOP_MATCHES_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT)) AS q FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), s AS (
    SELECT a.vec_id AS query_id, b.vec_id, CAST(list_inner_product(CAST(a.q AS DOUBLE[]), CAST(b.q AS DOUBLE[])) AS BIGINT) AS score
    FROM v a JOIN v b ON a.vec_id % 20 = 0 AND a.vec_id <> b.vec_id
)
SELECT query_id, CAST(row_number() OVER w AS INTEGER) AS rank, vec_id, score FROM s
WINDOW w AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 20
"""


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """The quantised vectors as columns; shorter ones are filled up with zeros."""
    out = np.zeros((dims, len(vectors)))
    for i, vector in enumerate(vectors):
        out[: len(vector), i] = vector
    return np.floor(64 * out)


def _best(scores: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, ties to the smaller name, best first."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return near[np.lexsort((names[near], -scores[near]))[:k]]


def _search(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, columns: np.ndarray, norms: np.ndarray, k: int):
    """Yield, for each of some queries, the ids and scores of its k best candidates."""
    steps = [slice(s, s + STEP) for s in range(0, len(columns), STEP)]
    weights = np.array([np.linalg.norm(queries[s].astype(float), axis=0) for s in steps])
    order = np.argsort(-weights.sum(axis=1), kind="stable")
    # A few candidates are scored in full; the k-th best of them is the first bar.
    some = queries.T @ columns[:, :STRIP]
    some[own[:, None] == ids[:STRIP]] = -np.inf
    bar = np.partition(some, -k, axis=1)[:, -k] if some.shape[1] > k else np.full(len(own), -np.inf)
    total = np.zeros((len(own), len(ids)), columns.dtype)
    alive = own[:, None] != ids
    for done, step in enumerate(order, 1):
        total += queries[steps[step]].T @ columns[steps[step]]
        rest = order[done:]
        alive &= total + (weights[rest].T @ norms[rest]) * (1 + 1e-9) + 1e-3 >= bar[:, None]
        if alive.mean() < COMPACT:
            break
    who, which = np.nonzero(alive)
    total = total[who, which]
    for step in rest:
        total = total + np.einsum("dp,dp->p", queries[steps[step]][:, who], columns[steps[step]][:, which])
    edges = np.searchsorted(who, np.arange(len(own) + 1))
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        best = start + _best(total[start:end], ids[which[start:end]], k)
        yield ids[which[best]], total[best].astype(np.int64)


def _search_group(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    dims = max(STEP, rows["vector"].map(len).max())
    queries, others = rows[rows["is_query"]], rows[~rows["is_query"]]
    columns, wanted = _matrix(others["vector"], dims), _matrix(queries["vector"], dims)
    # Doubles hold the sums exactly up to 2 ** 53, long doubles up to 2 ** 64.
    if dims * np.abs(columns).max(initial=0) * np.abs(wanted).max(initial=0) >= 2.0**53:
        columns, wanted = columns.astype(np.longdouble), wanted.astype(np.longdouble)
    norms = np.array([np.linalg.norm(columns[s : s + STEP].astype(float), axis=0) for s in range(0, dims, STEP)])
    ids, found = others["vec_id"].to_numpy(), []
    # Long vectors first: they raise the bar early.
    order = np.argsort(-np.linalg.norm(norms, axis=0), kind="stable")
    ids, columns, norms = ids[order], np.ascontiguousarray(columns[:, order]), norms[:, order]
    names = queries["vec_id"].to_numpy()
    for first in range(0, len(names), TOGETHER):
        some = slice(first, first + TOGETHER)
        for own, (near, scores) in zip(names[some], _search(wanted[:, some], names[some], ids, columns, norms, k), strict=True):
            found.append(np.column_stack([np.full(len(near), own), near, scores]))
    return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 3), np.int64), columns=["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, every: int = 20, k: int = 20, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with
    the highest integer inner product: query_id, rank, vec_id, score.

    Components become floor(64 * x). Ties go to the smaller id. Rows without an
    id or vector, or with a null or non-finite component, take no part; an id
    that occurs more than once counts once, with its smallest vector; missing
    dimensions count as 0.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & whole)
             .groupBy(F.col(id_col).alias("vec_id")).agg(F.min(vector_col).alias("vector")))
    rows = vectors.count()
    blocks, query_blocks = -(-rows // BLOCK) or 1, -(-rows // (BLOCK * every)) or 1
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    everyone = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = clean.select("vec_id", "vector", F.lit(False).alias("is_query"), own(blocks).alias("block"),
                              everyone(query_blocks).alias("query_block"))
    queries = clean.where(F.col("vec_id") % every == 0).select(
        "vec_id", "vector", F.lit(True).alias("is_query"), everyone(blocks).alias("block"), own(query_blocks).alias("query_block"))
    found = candidates.unionByName(queries).groupBy("block", "query_block").applyInPandas(
        lambda rows: _search_group(rows, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return top_matches(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
