"""Top-k recommendation from factor tables without materialising user x item pairs.

Scoring every user against every item is the feature, but emitting all pairs would be the largest
table of the job. Instead the candidates' factors are broadcast as a NumPy matrix, while users (or items, for
similar items) stay distributed as the query side; ``mapInPandas`` scores a few query vectors at a time with a
matrix product, masks excluded pairs, and keeps only the best ``k`` per row.

Memory doesn't grow with the catalogue: candidates beyond ``CHUNK_BYTES`` are split into hash chunks, and each chunk
is collected, broadcast, scored and released before the next one. A window over at most ``k * chunks`` rows per query then
merges the lists. Within a task, at most ``SCORES`` scores exist at a time.

Ties are broken by the smaller candidate id.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rectune.operators.factorization import union_all
from rectune.session import materialize

CHUNK_BYTES = 64 * 1024 * 1024
SCORES = 1 << 21


def _chunks(candidates: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split candidates ``(id, features)`` into hash chunks whose matrices fit ``max_bytes``."""
    stats = candidates.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("r")).first()
    n, rank = int(stats["n"] or 0), int(stats["r"] or 0)
    size = n * max(rank, 1) * 8
    n_chunks = max(1, math.ceil(size / max_bytes))
    if n_chunks == 1:
        return [candidates]
    bucket = F.pmod(F.xxhash64("id"), F.lit(n_chunks))
    return [candidates.where(bucket == c) for c in range(n_chunks)]


def _by_chunk(candidates: DataFrame, max_bytes: int, normalize: bool, score: Callable) -> list[DataFrame]:
    """``score(broadcast)`` for each chunk of candidates; only one chunk is in memory at a time."""
    context, chunks, parts = candidates.sparkSession.sparkContext, _chunks(candidates, max_bytes), []
    for chunk in chunks:
        ids, mat = _matrix(chunk)
        if normalize and len(ids):
            norms = np.linalg.norm(mat, axis=1)
            ids, mat = ids[norms > 0], mat[norms > 0] / norms[norms > 0][:, None]
        held = context.broadcast((ids, mat))
        part = score(held)
        if len(chunks) > 1:
            part = materialize(part)
            held.destroy()
        parts.append(part)
    return parts


def _tiles(batches, n_candidates: int):
    """The batches in pieces of so few rows that their scores stay below ``SCORES``."""
    step = max(1, SCORES // max(1, n_candidates))
    for pdf in batches:
        for start in range(0, len(pdf), step):
            yield pdf.iloc[start : start + step]


def _matrix(candidates: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    pdf = candidates.select("id", "features").orderBy("id").toPandas()
    ids = pdf["id"].to_numpy(dtype=np.int64)
    mat = np.array(pdf["features"].tolist(), dtype=np.float64) if len(pdf) else np.zeros((0, 0))
    return ids, mat


def _rated_sets(rated: DataFrame, query_col: str, other_col: str) -> DataFrame:
    """Per query id, the set of candidate ids to exclude (bounded by the candidate catalogue)."""
    return rated.groupBy(F.col(query_col).alias("id")).agg(F.collect_set(other_col).alias("_excluded"))


def _top_k_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Column positions of the best ``k`` scores of each row, best first; of equal ones the first columns."""
    n = scores.shape[1]
    if n > k:
        kth = np.partition(scores, n - k, axis=1)[:, n - k, None]
        above, equal = scores > kth, scores == kth
        free = k - above.sum(axis=1, keepdims=True)
        columns = np.nonzero(above | equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= free))[1].reshape(-1, k)
    else:
        columns = np.broadcast_to(np.arange(n), scores.shape)
    best_first = np.argsort(-np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable")
    return np.take_along_axis(columns, best_first, axis=1)


def _top_k(queries: DataFrame, candidates: DataFrame, k: int, query_name: str, cand_name: str, score_name: str,
           normalize: bool = False, exclude_self: bool = False, max_broadcast_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows ``query, pos, candidate, score``: each query's best candidates, none that it excludes."""
    schema = f"{query_name} int, pos int, {cand_name} int, {score_name} double"

    def score_chunk(held) -> DataFrame:
        def score(batches):
            cand_ids, cand_mat = held.value
            pos_of = {int(c): i for i, c in enumerate(cand_ids)}
            for pdf in _tiles(batches, len(cand_ids)) if len(cand_ids) else ():
                q = np.array(pdf["features"].tolist(), dtype=np.float64)
                qids = pdf["id"].to_numpy(dtype=np.int64)
                excluded = pdf["_excluded"].tolist() if "_excluded" in pdf else [None] * len(qids)
                s = q @ cand_mat.T
                if normalize:
                    norms = np.linalg.norm(q, axis=1)[:, None]
                    s = np.where(norms > 0, s / np.where(norms > 0, norms, 1), -np.inf)
                for row, (qid, ex) in enumerate(zip(qids, excluded)):
                    own = [int(qid)] if exclude_self else []
                    cols = [pos_of[x] for x in [*map(int, ex if ex is not None else ()), *own] if x in pos_of]
                    s[row, cols] = -np.inf
                order = _top_k_rows(s, k)
                top = np.take_along_axis(s, order, axis=1)
                finite = np.isfinite(top)
                rows = np.repeat(qids, order.shape[1]).reshape(order.shape)
                pos = np.broadcast_to(np.arange(1, order.shape[1] + 1), order.shape)
                yield pd.DataFrame({
                    query_name: rows[finite].astype(np.int32),
                    "pos": pos[finite].astype(np.int32),
                    cand_name: cand_ids[order][finite].astype(np.int32),
                    score_name: top[finite],
                })
        return queries.mapInPandas(score, schema)

    parts = _by_chunk(candidates, max_broadcast_bytes, normalize, score_chunk)
    if len(parts) == 1:
        return parts[0]
    w = Window.partitionBy(query_name).orderBy(F.col(score_name).desc(), F.col(cand_name))
    return union_all(parts).withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)


def top_items_for_users(
    user_factors: DataFrame, item_factors: DataFrame, rated: DataFrame, k: int = 10,
    max_broadcast_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Per user, the ``k`` highest-scoring items the user has no rating for.

    ``rated`` holds ``user_id, item_id``; users without ratings in it are still scored.
    """
    queries = user_factors.join(_rated_sets(rated, "user_id", "item_id"), "id", "left")
    return _top_k(queries, item_factors, k, "user_id", "item_id", "score",
                  max_broadcast_bytes=max_broadcast_bytes)


def top_users_for_items(
    user_factors: DataFrame, item_factors: DataFrame, rated: DataFrame, k: int = 100,
    max_broadcast_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Per item, the ``k`` highest-scoring users without a rating for it.

    Users stay distributed: each task scores its users against the broadcast item matrix and keeps
    a running best-``k`` per item across its batches, so a task emits at most ``k`` rows per item.
    A window over at most ``k`` rows per item and partition then picks the final lists.
    """
    queries = user_factors.join(_rated_sets(rated, "user_id", "item_id"), "id", "left")

    def score_chunk(held) -> DataFrame:
        def best_per_item(batches):
            item_ids, item_mat = held.value
            m = len(item_ids)
            pos_of = {int(c): i for i, c in enumerate(item_ids)}
            best_s, best_u = np.full((m, 0), -np.inf), np.zeros((m, 0), dtype=np.int64)
            for pdf in _tiles(batches, m) if m else ():
                q = np.array(pdf["features"].tolist(), dtype=np.float64)
                uids = pdf["id"].to_numpy(dtype=np.int64)
                s = q @ item_mat.T
                for row, ex in enumerate(pdf["_excluded"].tolist()):
                    if ex is not None and len(ex):
                        cols = [pos_of[int(x)] for x in ex if int(x) in pos_of]
                        s[row, cols] = -np.inf
                cand_s = np.concatenate([best_s, s.T], axis=1)
                cand_u = np.concatenate([best_u, np.broadcast_to(uids, (m, len(uids)))], axis=1)
                order = np.lexsort((cand_u, -cand_s), axis=-1)[:, :k]
                best_s = np.take_along_axis(cand_s, order, axis=1)
                best_u = np.take_along_axis(cand_u, order, axis=1)
            finite = np.isfinite(best_s)
            items = np.repeat(item_ids, best_s.shape[1]).reshape(best_s.shape)
            yield pd.DataFrame({
                "item_id": items[finite].astype(np.int32),
                "user_id": best_u[finite].astype(np.int32),
                "score": best_s[finite],
            })
        return queries.mapInPandas(best_per_item, "item_id int, user_id int, score double")

    # Every task keeps a running list of ``k`` users for each item of a chunk, so chunks shrink as ``k`` grows.
    merged = union_all(_by_chunk(item_factors, max_broadcast_bytes // max(1, k // 10), False, score_chunk))
    w = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("user_id"))
    return merged.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k).select(
        "item_id", "pos", "user_id", "score"
    )


def similar_items(item_factors: DataFrame, k: int = 10,
                  max_broadcast_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per item, the ``k`` other items with the highest cosine similarity of factor vectors.

    Items whose vector is all zeros take no part.
    """
    return _top_k(item_factors, item_factors, k, "item_id", "other_item_id", "similarity",
                  normalize=True, exclude_self=True, max_broadcast_bytes=max_broadcast_bytes)
