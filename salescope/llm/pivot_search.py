"""Exact top-k search by inner product, with a pivot table that rules candidates out.

Distances from every vector to many pivots are computed once per block. By the triangle inequality
|d(q, p) - d(x, p)| bounds the distance of query and candidate from below, the largest over all
pivots best, and with both norms that bounds their inner product from above. Candidates are
evaluated in order of this bound until the k-th best score exceeds what any other can reach.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOTS = 16
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 16_384
# Candidates are evaluated up to these places in the order of their bounds, then all others.
STEPS = (256, 1024, 4096)


def top_of_block(query_ids, queries, ids, vectors, pivots, k: int):
    """(query, candidate id, score) of the k best candidates for each query, ties to smaller ids.
    Vectors are integers held as doubles; an own id is no candidate."""
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) \
        * queries.shape[1] < 2.0 ** 52
    norms, own_norms = (vectors ** 2).sum(axis=1), (queries ** 2).sum(axis=1)
    table = _distances(pivots, vectors, norms)
    from_query = _distances(pivots, queries, own_norms).T
    large = None if exact else vectors.astype(np.int64).astype(object)
    steps = [at for at in STEPS if at < len(ids)]
    for number, query, own, away in zip(query_ids, queries, own_norms, from_query):
        apart = np.abs(table - away[:, None]).max(axis=0)
        # A small margin covers the rounding of distances.
        bound = (own + norms - apart ** 2) / 2 + 1e-6 * (own + norms + 1)
        # Ordered by bound from step to step; the element at each step is the largest that follows.
        order = np.argpartition(-bound, steps) if steps else np.arange(len(ids))
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for start, end in zip([0, *steps], [*steps, len(ids)]):
            if start and len(best) == k and bound[order[start]] < best[-1]:
                break
            part = order[start:end]
            if not exact:
                scores = large[part] @ query.astype(np.int64).astype(object)
            elif 4 * len(part) > len(ids):  # reading all in order is faster than picking many
                scores = (vectors @ query)[part]
            else:
                scores = vectors[part] @ query
            fits = ids[part] != number
            if len(best) == k:
                fits &= (scores >= best[-1]).astype(bool)
            best, best_ids = np.r_[best, scores[fits]], np.r_[best_ids, ids[part[fits]]]
            first = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[first], best_ids[first]
        yield number, best_ids, best


def _distances(pivots: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Euclidean distances, one row per pivot."""
    squares = (pivots ** 2).sum(axis=1)[:, None] - 2 * pivots @ vectors.T + norms
    return np.sqrt(np.maximum(squares, 0))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Rows of integers as doubles; shorter vectors are filled with zeros."""
    column = table.column("v").combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    result = np.zeros((len(lengths), width))
    result[np.arange(width) < lengths[:, None]] = values
    return result


def top_k_inner_product(vectors: DataFrame, is_query, k: int = 20, scale: int = 64,
                        id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where `is_query` holds, the k other rows with the largest integer inner product:
    query_id, rank (from 1), vec_id, score. Components x become floor(scale * x).

    Rows without an id, a vector, or with a null or non-finite component take no part. Of rows that
    share an id one counts, that with the smallest vector. Equal scores go to the smaller id. Queries and candidates meet in blocks of fixed size, so no task depends
    on how many vectors there are or how many are alike.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    sound = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    total, queries, width = rows.agg(F.count("*"), F.sum(F.col("is_query").cast("long")),
                                     F.max(F.size("v"))).first()
    queries, width = queries or 0, width or 0
    query_blocks = max(1, math.ceil(queries / QUERY_BLOCK))
    candidate_blocks = max(1, math.ceil(total / CANDIDATE_BLOCK))
    # Pivots only speed the search up: the vectors with the smallest hashes, PIVOTS of them.
    chosen = [row["v"] for row in rows.orderBy(F.xxhash64("id")).limit(PIVOTS).collect()]
    pivots = np.zeros((max(1, len(chosen)), width))
    for at, vector in enumerate(chosen):
        pivots[at, :len(vector)] = vector
    shared = spark.sparkContext.broadcast(pivots)

    def dealt(side: DataFrame, own: int, others: int, own_name: str, other_name: str) -> DataFrame:
        """Each id with its own block and, once for each, the blocks of the other side."""
        return side.groupBy("id").agg(F.min("v").alias("v")).select("id", "v", F.pmod(F.xxhash64("id"), F.lit(own)).alias(own_name),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
                           .alias(other_name))

    def search(query_rows: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [(np.full(len(ids), number), ids, scores) for number, ids, scores in top_of_block(
            query_rows.column("id").to_numpy(), _matrix(query_rows, width),
            candidates.column("id").to_numpy(), _matrix(candidates, width), shared.value, k)]
        columns = zip(*found) if found else ([], [], [])
        query_id, vec_id, score = (np.concatenate([*c, np.empty(0, np.int64)]) for c in columns)
        return pa.table({"query_id": query_id.astype(np.int64), "vec_id": vec_id.astype(np.int64),
                         "score": score.astype(np.int64)})

    blocks = ["query_block", "candidate_block"]
    best = (dealt(rows.filter("is_query"), query_blocks, candidate_blocks, *blocks).groupBy(*blocks)
            .cogroup(dealt(rows, candidate_blocks, query_blocks, *blocks[::-1]).groupBy(*blocks))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    # k rows per block and query remain: the k best of them are the answer.
    ranked = best.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k).alias("top"))
    return ranked.select("query_id", F.posexplode("top")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.less")).alias("score"))
