"""Model jobs on the spend update feed: a backtest by month, players' factors between trainings, and published lists."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rectune.operators import sinks, splits
from rectune.operators import updates as U
from rectune.operators.factor_store import factor_table, solve_user_factors
from rectune.operators.factorization import AlsParams, fit_ratings
from rectune.operators.fits import SUMMARY, Fit, run_fits, scored_rows, summarize_fits
from rectune.operators.recommend import top_items_for_users
from rectune.plans.update_jobs import DEFAULT_CUTOFF, _ts, utc_month
from rectune.session import output_dir
from rectune.sources import tables as T


def _ratings(state: DataFrame, snapshot: str) -> DataFrame:
    """0/1 ratings from a column that holds a snapshot; keys without a snapshot or a number in it have none."""
    return U.snapshot_ratings(state.select(*U.KEY, F.col(f"{snapshot}.saving").alias("saving"))).select("user_id", "item_id", "rating")


def monthly_backtest(spark: SparkSession, tables: str, out_dir: str | None = None, params: AlsParams = AlsParams()) -> DataFrame:
    """How well a model trained at each month's start scores the player-game pairs that the month brings.

    One ordered pass over the feed tells every pair's state at all months' starts, so a month's training and test ratings
    are filters over the same small table. ``constant_mse`` is the error of predicting the mean training rating.
    """
    run = f"{output_dir(spark, 'monthly_backtest', out_dir, tables)}/{uuid.uuid4().hex}"
    updates = T.spend_updates(spark, tables).select("update_id", *U.KEY, "saving", "updated_at", "received_at")
    periods = U.by_period(updates, utc_month(F.col("received_at")), utc_month(F.col("updated_at"))).persist()
    months = sorted(r[0] for r in periods.select("updated").distinct().collect())[1:]
    saving = F.col("latest.saving")
    rated = (saving.isNotNull() & ~F.isnan(saving)).alias("rated")
    versions = U.state_versions(periods).where(rated).persist()
    first = F.min("received").over(Window.partitionBy(*U.KEY))
    # Pairs of which nothing was received before the month of the update.
    new = periods.withColumn("first", first).where("first >= updated").groupBy(*U.KEY, F.col("updated").alias("month")).agg(F.max("latest").alias("latest")).persist()
    known = [U.known_before(F.lit(m)) for m in months]
    sums = versions.agg(F.count(F.lit(1)), *[a for k in known for a in (F.count_if(k), F.avg(F.when(k, (saving >= 1000).cast("double"))))]).first()
    means = spark.createDataFrame([(m, sums[1 + 2 * i], sums[2 + 2 * i]) for i, m in enumerate(months)], "month date, n_train long, mean double")
    fits = [Fit((m,), params.sized(sums[1 + 2 * i]), _ratings(versions.where(k), "latest"), _ratings(new.where(F.col("month") == m), "latest"))
            for i, (m, k) in enumerate(zip(months, known))]
    done = run_fits(fits, "month date", run)
    scored = scored_rows(spark, done, "month date", run).join(F.broadcast(means.select("month", "mean")), "month")
    error = F.when(F.col("prediction").isNotNull(), F.col("rating") - F.col("mean"))
    found = summarize_fits(spark, done, "month date", scored, [F.avg(error * error).alias("constant_mse")]).join(means, "month")
    found.select("month", "n_train", "n_test", "n_scored", "constant_mse", *SUMMARY[2:]).coalesce(1).write.parquet(f"{run}/results")
    for table in (periods, versions, new):
        table.unpersist()
    return spark.read.parquet(f"{run}/results")


def refresh_player_factors(
    spark: SparkSession, tables: str, cutoff: dt.datetime = DEFAULT_CUTOFF, out_dir: str | None = None, params: AlsParams = AlsParams()
) -> DataFrame:
    """Game factors trained on what was known at ``cutoff``, and the factors of all players heard of since, worked out anew.

    Game factors stay as trained, so a player's factor is the solution of one small equation over all current
    ratings of that player. The table is published under the run's folder.
    """
    out = output_dir(spark, "refresh_player_factors", out_dir, tables)
    updates = T.spend_updates(spark, tables).select("update_id", *U.KEY, "saving", "updated_at", "received_at")
    late, snapshot = F.col("received_at") >= _ts(cutoff), F.struct("updated_at", "update_id", "saving")
    state = updates.groupBy(*U.KEY).agg(F.max(snapshot).alias("now"), F.max(F.when(~late, snapshot)).alias("before"), F.max(late).alias("heard")).persist()
    games = fit_ratings(_ratings(state, "before"), params).item_factors
    heard = state.where("heard").select(F.col("player_id").cast("int").alias("user_id")).distinct()
    players = solve_user_factors(_ratings(state, "now").join(heard, "user_id", "left_semi"), games, params.reg_param)
    table = factor_table(players, games).select("kind", F.col("id").cast("long").alias("id"), "features")
    published = sinks.publish(table, f"{out}/factors")
    state.unpersist()
    return published


def popular_lists(players: DataFrame, games: DataFrame, played: DataFrame, k: int) -> DataFrame:
    """The ``k`` most popular games that each player hasn't played: ``player_id``, ``pos``, ``game_id``, ``score``.

    ``games`` has ``game_id`` and ``score``, ``played`` the pairs to leave out. A player who has played ``n`` games needs to see no
    more than the first ``k + n``, so nobody is paired with the whole catalogue.
    """
    ranked = splits.row_index(games.withColumn("_falling", -F.col("score")), ["_falling", "game_id"]).select("idx", "game_id", "score")
    n_played = played.groupBy("player_id").agg(F.count(F.lit(1)).alias("n"))
    places = F.explode(F.sequence(F.lit(0).cast("long"), k - 1 + F.coalesce("n", F.lit(0))))
    seen = players.join(n_played, "player_id", "left").select("player_id", places.alias("idx")).join(ranked, "idx")
    w = Window.partitionBy("player_id").orderBy("idx")
    free = seen.join(played, ["player_id", "game_id"], "left_anti").withColumn("pos", F.row_number().over(w))
    return free.where(F.col("pos") <= k).select("player_id", "pos", "game_id", "score")


def publish_recommendations(spark: SparkSession, tables: str, k: int = 10, out_dir: str | None = None, params: AlsParams = AlsParams()) -> DataFrame:
    """A list of ``k`` active games for every registered player, published as a table that the next run replaces as a whole.

    Players with a positive rating get the games that the factor model scores highest, all others the most popular
    ones. Games of which the player has any update are left out.
    """
    out = output_dir(spark, "publish_recommendations", out_dir, tables)
    updates = T.spend_updates(spark, tables).select("update_id", *U.KEY, "saving", "updated_at")
    state = U.latest_snapshot(updates, ("update_id", "saving", "updated_at")).persist()
    ratings = U.snapshot_ratings(state).select("player_id", "game_id", "user_id", "item_id", "rating").persist()
    players = T.players(spark, tables).where(~F.col("is_test")).select("player_id").distinct()
    games = T.games(spark, tables).where("is_active").select("game_id", "title")
    liking = ratings.where("rating > 0").select("player_id").distinct()
    fitted = fit_ratings(ratings, params)
    of_model = fitted.user_factors.join(players.join(liking, "player_id", "left_semi").select(F.col("player_id").alias("id")), "id", "left_semi")
    offered = fitted.item_factors.join(games.select(F.col("game_id").alias("id")), "id", "left_semi")
    by_model = top_items_for_users(of_model, offered, state.select(F.col("player_id").alias("user_id"), F.col("game_id").alias("item_id")), k)
    by_model = by_model.select(F.col("user_id").cast("long").alias("player_id"), "pos", F.col("item_id").cast("long").alias("game_id"), "score", F.lit("model").alias("source"))
    likes = ratings.groupBy("game_id").agg(F.sum("rating").alias("likes"))
    scored = games.join(likes, "game_id", "left").select("game_id", F.coalesce("likes", F.lit(0.0)).alias("score"))
    popular = popular_lists(players.join(liking, "player_id", "left_anti"), scored, state.select(*U.KEY), k).withColumn("source", F.lit("popular"))
    lists = by_model.unionByName(popular).join(games, "game_id").select("player_id", "pos", "game_id", "title", "score", "source")
    published = sinks.publish(lists, f"{out}/lists")
    ratings.unpersist()
    state.unpersist()
    return published
