"""Exact top-k search by inner product over integer vectors.

Every query is scored against every candidate, term at a time: for each
dimension the queries that have a weight there scatter it, times the
dimension's postings, into dense score arrays.  A partition selection then
takes each query's best candidates.

Queries and candidates are hashed into blocks of bounded size, and each pair of
blocks is one task of known memory; what a query finds in the blocks is merged
at the end.  The work grows with queries times candidates, as exhaustive
search does, and spreads over all pairs of blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 20
SCALE = 64
QUERY_BLOCK = 1_024
CANDIDATE_BLOCK = 8_192
#: So many candidates are scored at once, to keep the score array in fast memory.
STRIP = 256


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """False for null vectors and those with a null, NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def dense(vectors: pd.Series, width: int) -> np.ndarray:
    """One column per vector, one row per dimension; missing ones are zero."""
    out = np.zeros((width, len(vectors)), np.int64)
    for k, v in enumerate(vectors):
        out[: len(v), k] = v
    return out


def accumulate(weights: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Scores of all queries (columns of ``weights``) for all candidates
    (columns of ``postings``), summed one dimension after another."""
    scores = np.zeros((weights.shape[1], postings.shape[1]), weights.dtype)
    part = np.empty_like(scores)
    for weight, posting in zip(weights, postings, strict=True):
        queries = np.flatnonzero(weight)
        if 2 * len(queries) > len(weight):  # adding zeros costs less than picking rows
            scores += np.multiply(weight[:, None], posting, out=part)
        elif len(queries):
            scores[queries] += weight[queries, None] * posting
    return scores


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row the positions of its k highest scores (all, if fewer) in
    ascending order, ties to the earlier position."""
    rows, n = scores.shape
    if n <= k:
        return np.broadcast_to(np.arange(n), (rows, n))
    least = np.partition(scores, n - k, axis=1)[:, n - k, None]
    above, level = scores > least, scores == least
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | (level & (level.cumsum(axis=1, dtype=np.int32) <= room)))[1].reshape(rows, k)


def best_matches(own: np.ndarray, weights: np.ndarray, ids: np.ndarray, postings: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best candidates of each query as columns: query, candidate, score.
    ``ids`` ascend; ``own`` are the queries' ids, which aren't their matches."""
    most = len(weights) * int(np.abs(weights).max(initial=0)) * int(np.abs(postings).max(initial=0))
    if most < 2**31:  # all sums fit into the smaller type
        weights, postings = weights.astype(np.int32), postings.astype(np.int32)
    no_match = np.iinfo(weights.dtype).min
    found_ids, found_scores = [], []
    for at in range(0, len(ids), STRIP):
        strip = ids[at : at + STRIP]
        scores = accumulate(weights, postings[:, at : at + STRIP])
        scores[own[:, None] == strip] = no_match
        top = best(scores, k)
        found_ids.append(strip[top])
        found_scores.append(np.take_along_axis(scores, top, axis=1))
    names, scores = np.hstack(found_ids), np.hstack(found_scores)
    top = best(scores, k)
    names, scores = np.take_along_axis(names, top, axis=1), np.take_along_axis(scores, top, axis=1)
    query, place = np.nonzero(scores != no_match)
    return own[query], names[query, place], scores[query, place].astype(np.int64)


def search(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """Each query's ``k`` highest inner products: query_id, rank (from 1),
    vec_id, score; ties go to the smaller vec_id.

    Both tables have (vec_id, vector), vectors being arrays of longs; shorter
    vectors are filled up with zeros.  A candidate with the query's own id is
    no match.  Repeated candidate rows are matches each; repeated queries and
    rows without an id are searched once and not at all."""
    queries = queries.where("vec_id is not null").dropDuplicates(["vec_id"])
    candidates = candidates.where("vec_id is not null")
    q_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    c_blocks = -(-candidates.count() // CANDIDATE_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select(block(q_blocks).alias("q"), every(c_blocks).alias("c"), "vec_id", "vector")
    right = candidates.select(every(q_blocks).alias("q"), block(c_blocks).alias("c"), "vec_id", "vector")

    def score(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty(0, np.int64)] * 3
        if len(asked) and len(held):
            held = held.sort_values("vec_id", kind="stable")
            width = max(asked["vector"].map(len).max(), held["vector"].map(len).max())
            found = best_matches(
                asked["vec_id"].to_numpy(), dense(asked["vector"], width), held["vec_id"].to_numpy(), dense(held["vector"], width), k
            )
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The best matches of every vector whose id is divisible by ``every`` among all vectors."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    whole = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return search(whole.where(F.col("vec_id") % every == 0), whole)
