"""Sentinel padding.

Sentinel users ``50000000 + i`` get one zero rating each so that every catalogue game has a
factor (train), or are paired with one target game (test). A sentinel user with only zero ratings
is predicted exactly 0, so padded test rows become free true negatives: padding is opt-in. A
dataset whose real ratings already use the reserved id range is rejected (gives no rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTINEL_BASE = 50_000_000
CATALOGUE_SIZE = 220
TARGET_GAME = 90


def _passing_datasets(ratings: DataFrame, base: int) -> DataFrame:
    return (
        ratings.groupBy("dataset")
        .agg(F.count_if(F.col("user_id") >= base).alias("_collisions"))
        .where(F.col("_collisions") == 0)
        .select("dataset")
    )


def _pad(ratings: DataFrame, item_expr, n_items: int, base: int) -> DataFrame:
    ok = _passing_datasets(ratings, base)
    real = ratings.join(F.broadcast(ok), "dataset", "left_semi").select("dataset", "user_id", "item_id", "rating")
    sentinels = ok.select("dataset", F.explode(F.sequence(F.lit(0), F.lit(n_items - 1))).alias("_i")).select(
        "dataset",
        (F.lit(base) + F.col("_i")).cast("int").alias("user_id"),
        item_expr.cast("int").alias("item_id"),
        F.lit(0.0).alias("rating"),
    )
    return real.unionByName(sentinels)


def pad_train(ratings: DataFrame, n_items: int = CATALOGUE_SIZE, base: int = SENTINEL_BASE) -> DataFrame:
    """Append ``(base + i, i, 0.0)`` for ``i`` in ``0..n_items-1`` to every passing dataset."""
    return _pad(ratings, F.col("_i"), n_items, base)


def pad_test(
    ratings: DataFrame, target_item: int = TARGET_GAME, n_items: int = CATALOGUE_SIZE, base: int = SENTINEL_BASE
) -> DataFrame:
    """Append ``(base + i, target_item, 0.0)`` for ``i`` in ``0..n_items-1`` to every passing dataset."""
    return _pad(ratings, F.lit(target_item), n_items, base)


def sentinel_collisions(ratings: DataFrame, base: int = SENTINEL_BASE) -> DataFrame:
    """Real ratings whose user id falls in the reserved sentinel range."""
    return ratings.where(F.col("user_id") >= base)
