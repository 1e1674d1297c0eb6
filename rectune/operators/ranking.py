"""Ranking quality of top-k lists: precision, recall and NDCG at k.

``recs`` holds ``dataset, user_id, pos, item_id`` (positions from 1) and ``relevant`` the positive
held-out items. Users are those with at least one relevant item; a user without a list scores 0.
Everything is a join plus two aggregations; the ideal DCG is a closed form over ``min(k, P)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_user_ranking(recs: DataFrame, relevant: DataFrame, k: int, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Per user: hits, relevant count, precision, recall, DCG, ideal DCG and NDCG at ``k``."""
    g = list(group_cols)
    rel = relevant.select(*g, "user_id", "item_id").distinct()
    sizes = rel.groupBy(*g, "user_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    top = recs.where(F.col("pos") <= k)
    hits = (
        top.join(rel.withColumn("_hit", F.lit(1)), [*g, "user_id", "item_id"], "left")
        .groupBy(*g, "user_id")
        .agg(
            F.count("_hit").alias("hits"),
            F.sum(F.when(F.col("_hit").isNotNull(), 1.0 / F.log2(F.col("pos") + 1.0)).otherwise(0.0)).alias("dcg"),
        )
    )
    per_user = sizes.join(hits, [*g, "user_id"], "left").fillna(0, ["hits"]).fillna(0.0, ["dcg"])
    ideal = F.aggregate(
        F.sequence(F.lit(1), F.least(F.lit(k), F.col("n_relevant"))),
        F.lit(0.0),
        lambda acc, i: acc + 1.0 / F.log2(i.cast("double") + 1.0),
    )
    return per_user.select(
        "*",
        (F.col("hits") / F.lit(float(k))).alias("precision"),
        (F.col("hits") / F.col("n_relevant")).alias("recall"),
        ideal.alias("idcg"),
    ).withColumn("ndcg", F.col("dcg") / F.col("idcg"))


def ranking_metrics(recs: DataFrame, relevant: DataFrame, k: int, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Per group: ``n_users`` and the mean precision, recall and NDCG at ``k`` over users."""
    per_user = per_user_ranking(recs, relevant, k, group_cols)
    return per_user.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("precision").alias(f"precision_at_{k}"),
        F.avg("recall").alias(f"recall_at_{k}"),
        F.avg("ndcg").alias(f"ndcg_at_{k}"),
    )
