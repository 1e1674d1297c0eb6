"""Descriptive statistics of rating tables: matrix shape, per-player and per-game profiles,
catalogue coverage, orphan ids, cold-start counts and registration cohorts.

All of them are aggregations with map-side partial aggregation; joins to the catalogue or the
player register go through Catalyst, which broadcasts the small side when its measured size
allows (AQE) and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rectune.functions.time import utc_format


def _finite(c):
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def rating_matrix_stats(ratings: DataFrame, group_cols: Sequence[str] = ("dataset", "side")) -> DataFrame:
    """Lines, distinct pairs, users and items, positives, density and positive share per group."""
    g = list(group_cols)
    return (
        ratings.groupBy(*g)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("user_id", "item_id").alias("n_pairs"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"),
            F.count_if(F.col("rating") == 1.0).alias("n_positive"),
        )
        .withColumn("density", F.col("n_pairs") / (F.col("n_users") * F.col("n_items")))
        .withColumn("positive_share", F.col("n_positive") / F.col("n_lines"))
    )


def player_rating_stats(ratings: DataFrame, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Per player: lines, distinct games, positives and the total of finite amounts."""
    spend = F.col("spend")
    return ratings.groupBy(*group_cols, "user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_if(F.col("rating") == 1.0).alias("n_positive"),
        F.coalesce(F.sum(F.when(_finite(spend), spend)), F.lit(0.0)).alias("total_spend"),
    )


def game_rating_stats(ratings: DataFrame, games: DataFrame, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Per game: lines, distinct players, positive share, mean finite amount, title and genre."""
    spend = F.col("spend")
    per_game = ratings.groupBy(*group_cols, "item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if(F.col("rating") == 1.0).alias("n_positive"),
        F.avg(F.when(_finite(spend), spend)).alias("mean_spend"),
    )
    catalogue = games.select(
        F.col("game_id").alias("_game_id"), F.trim("title").alias("title"), "genre"
    )
    return (
        per_game.join(catalogue, F.col("item_id").cast("bigint") == F.col("_game_id"), "left")
        .withColumn("positive_share", F.col("n_positive") / F.col("n_lines"))
        .select(*group_cols, "item_id", "n_lines", "n_users", "n_positive", "positive_share",
                "mean_spend", "title", "genre")
    )


def orphan_ratings(ratings: DataFrame, games: DataFrame, group_cols: Sequence[str] = ("dataset", "side")) -> DataFrame:
    """Ratings whose game id is not in the catalogue, counted per group and id."""
    ids = games.select(F.col("game_id").alias("_game_id"))
    return (
        ratings.join(ids, F.col("item_id").cast("bigint") == F.col("_game_id"), "left_anti")
        .groupBy(*group_cols, "item_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("user_id").alias("n_users"))
    )


def catalogue_coverage(ratings: DataFrame, games: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Train and test rating counts for every catalogue game and every named dataset.

    ``datasets`` is the short list of dataset names; each game row is repeated once per name with
    ``explode``, so the result has a row for every (dataset, game) even without ratings.
    """
    counts = ratings.groupBy("dataset", F.col("item_id").cast("bigint").alias("game_id")).agg(
        F.count_if(F.col("side") == "train").alias("n_train"),
        F.count_if(F.col("side") == "test").alias("n_test"),
        F.count_if((F.col("side") == "train") & (F.col("rating") == 1.0)).alias("n_train_positive"),
    )
    names = F.array(*[F.lit(d) for d in datasets]) if datasets else F.array().cast("array<string>")
    grid = games.select(F.explode(names).alias("dataset"), "game_id")
    return grid.join(counts, ["dataset", "game_id"], "left").select(
        "dataset",
        "game_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_train", "n_test", "n_train_positive")],
    )


def cold_start_report(train: DataFrame, test: DataFrame, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Count test rows whose user, item or both never occur in training."""
    g = list(group_cols)
    users = train.select(*g, "user_id").distinct().withColumn("_warm_user", F.lit(True))
    items = train.select(*g, "item_id").distinct().withColumn("_warm_item", F.lit(True))
    flagged = test.join(users, g + ["user_id"], "left").join(items, g + ["item_id"], "left")
    cold_user, cold_item = F.col("_warm_user").isNull(), F.col("_warm_item").isNull()
    return flagged.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(cold_user).alias("n_cold_user"),
        F.count_if(cold_item).alias("n_cold_item"),
        F.count_if(cold_user & cold_item).alias("n_cold_both"),
        F.count_if(~cold_user & ~cold_item).alias("n_scorable"),
    )


def mean_score_baseline(train: DataFrame, test: DataFrame, key: str, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Score test rows with the mean train rating of their ``key`` (item or user).

    Test rows whose key has no train rows stay unscored. One row per group: ``n_scored``,
    ``n_unscored`` and the ``mse`` of scored rows (NULL if none).
    """
    g = list(group_cols)
    means = train.groupBy(*g, key).agg(F.avg("rating").alias("_score"))
    scored = test.join(means, g + [key], "left")
    diff = F.col("rating") - F.col("_score")
    return scored.groupBy(*g).agg(
        F.count_if(F.col("_score").isNotNull()).alias("n_scored"),
        F.count_if(F.col("_score").isNull()).alias("n_unscored"),
        F.avg(diff * diff).alias("mse"),
    )


def cohort_ratings(ratings: DataFrame, players: DataFrame) -> DataFrame:
    """Positive share of ratings by players' UTC registration month.

    Re-exported copies of a player row are collapsed first, so each player counts once.
    """
    register = players.select("player_id", "registered_at").dropDuplicates(["player_id"])
    joined = ratings.join(register, F.col("user_id").cast("bigint") == F.col("player_id"))
    return (
        joined.groupBy(utc_format(F.col("registered_at"), "yyyy-MM").alias("cohort"))
        .agg(
            F.count_distinct("user_id").alias("n_players"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("rating") == 1.0).alias("n_positive"),
        )
        .withColumn("positive_share", F.col("n_positive") / F.col("n_lines"))
    )
