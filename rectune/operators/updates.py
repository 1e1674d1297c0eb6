"""The spend update feed: per-player, per-game account snapshots.

A later snapshot (by ``updated_at``, ties to the larger ``update_id``) supersedes an earlier one for
the same ``(player_id, game_id)``; redelivered copies repeat a whole row. The current state is one
``max_by`` aggregation per key: Spark combines it map-side, so even a very hot key (a shared
kiosk account) is reduced before the shuffle and never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rectune.functions.parsing import INT32_MAX, INT32_MIN
from rectune.functions.time import utc_date

KEY = ("player_id", "game_id")
SNAPSHOT_COLUMNS = ("update_id", "saving", "login_days", "source", "updated_at")


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``; copies are identical, so any copy will do."""
    return updates.dropDuplicates(["update_id"])


def latest_snapshot(updates: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS, key: Sequence[str] = KEY) -> DataFrame:
    """Per key, the row with the latest ``updated_at``, ties to the larger ``update_id``."""
    payload = F.struct(*[F.col(c) for c in columns])
    order = F.struct(F.col("updated_at"), F.col("update_id"))
    return (
        updates.groupBy(*key)
        .agg(F.max_by(payload, order).alias("_s"))
        .select(*key, *[F.col(f"_s.{c}").alias(c) for c in columns])
    )


def by_period(updates: DataFrame, received: Column, updated: Column, columns: Sequence[str] = ("saving",), key: Sequence[str] = KEY) -> DataFrame:
    """Per key and pair of periods, the latest snapshot ``latest`` (``updated_at``, ``update_id`` and ``columns``).

    ``received`` and ``updated`` give the periods, say months, of an update's two times. However often a key is updated, it
    keeps no more rows than there are such pairs, and they are combined before the shuffle.
    """
    snapshot = F.struct("updated_at", "update_id", *columns)
    return updates.groupBy(*key, received.alias("received"), updated.alias("updated")).agg(F.max(snapshot).alias("latest"))


def state_versions(periods: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Every state of each key, from one ordered pass over ``by_period``: ``latest``, ``since`` and ``until``.

    A version holds what was known after the period ``since`` and up to the end of ``until``'s predecessor, or until
    today if ``until`` is null. So the state known at the start of period ``p`` is ``where(known_before(p))``.
    """
    per = periods.groupBy(*key, F.col("received").alias("since")).agg(F.max("latest").alias("latest"))
    w = Window.partitionBy(*key).orderBy("since")
    return per.withColumns({"latest": F.max("latest").over(w), "until": F.lead("since").over(w)})


def known_before(period: Column) -> Column:
    """Whether a row of ``state_versions`` was the newest one known when ``period`` began."""
    return (F.col("since") < period) & (F.col("until").isNull() | (F.col("until") >= period))


def monthly_deposits(updates: DataFrame, month: Column) -> DataFrame:
    """Money deposited and refunded per game and month, from the differences of each key's running totals.

    Of updates with equal ``updated_at`` the one with the largest id counts; totals that are no finite number are left out.
    """
    per = updates.groupBy(*KEY, "updated_at").agg(F.max_by("saving", "update_id").alias("saving"))
    finite = per.where(F.col("saving").isNotNull() & ~F.isnan("saving") & (F.abs("saving") != F.lit(float("inf"))))
    before = F.lag("saving", 1, 0.0).over(Window.partitionBy(*KEY).orderBy("updated_at"))
    changes = finite.withColumn("change", F.col("saving") - before)
    per_player = changes.groupBy("game_id", month.alias("month"), "player_id").agg(
        F.sum(F.greatest("change", F.lit(0.0))).alias("deposited"), F.sum(F.greatest(-F.col("change"), F.lit(0.0))).alias("refunded"))
    return per_player.groupBy("game_id", "month").agg(F.count("player_id").alias("n_players"), F.sum("deposited").alias("deposited"), F.sum("refunded").alias("refunded"))


def next_games(updates: DataFrame) -> DataFrame:
    """Moves from one game to the next that the same player takes up: players, share of all moves from the game, mean days between.

    A player takes up a game with the first update of the pair; equal times go by game id.
    """
    first = updates.groupBy(*KEY).agg(F.min("updated_at").alias("at"))
    w = Window.partitionBy("player_id").orderBy("at", "game_id")
    moves = first.select("game_id", F.lead("game_id").over(w).alias("next_game_id"), (F.unix_micros(F.lead("at").over(w)) - F.unix_micros("at")).alias("micros"))
    moves = moves.where(F.col("next_game_id").isNotNull())
    pairs = moves.groupBy("game_id", "next_game_id").agg(F.count(F.lit(1)).alias("n_players"), F.avg(F.col("micros") / 86_400_000_000).alias("mean_days"))
    share = F.col("n_players") / F.sum("n_players").over(Window.partitionBy("game_id"))
    return pairs.select("game_id", "next_game_id", "n_players", share.alias("share"), "mean_days")


def known_as_of(updates: DataFrame, as_of: Column) -> DataFrame:
    """Updates received and in effect by ``as_of``."""
    return updates.where((F.col("received_at") <= as_of) & (F.col("updated_at") <= as_of))


def _int32(c: Column, what: str) -> Column:
    return F.when(
        c.between(INT32_MIN, INT32_MAX), c.cast("int")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} beyond 32 bits: "), c.cast("string"))))


def snapshot_ratings(state: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """0/1 ratings from current snapshots; NULL or NaN savings give no row.

    Ids are narrowed to 32-bit ``user_id``/``item_id`` and the job fails on ids beyond that.
    """
    saving = F.col("saving")
    valid = state.where(saving.isNotNull() & ~F.isnan(saving))
    return valid.select(
        "*",
        _int32(F.col("player_id"), "player_id").alias("user_id"),
        _int32(F.col("game_id"), "game_id").alias("item_id"),
        F.when(saving >= F.lit(threshold), 1.0).otherwise(0.0).alias("rating"),
    )


def lateness_report(updates: DataFrame) -> DataFrame:
    """Per UTC day of ``updated_at``: updates, late (> 1 h), very late (> 1 day), maximum lag."""
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("updated_at"))) / F.lit(1_000_000.0)
    return (
        dedupe_updates(updates)
        .groupBy(utc_date(F.col("updated_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_updates"),
            F.count_if(lag > 3600).alias("n_late"),
            F.count_if(lag > 86400).alias("n_very_late"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


REASONS = ("null_saving", "nan_saving", "negative_saving", "unknown_game", "unknown_player", "received_before_event")


def validation_failures(updates: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """One row per distinct update and every check it fails."""
    game_ids = games.select(F.col("game_id").alias("_gid")).distinct().withColumn("_known_game", F.lit(True))
    player_ids = players.select(F.col("player_id").alias("_pid")).distinct().withColumn("_known_player", F.lit(True))
    flagged = (
        dedupe_updates(updates)
        .join(game_ids, F.col("game_id") == F.col("_gid"), "left")
        .join(player_ids, F.col("player_id") == F.col("_pid"), "left")
    )
    saving = F.col("saving")
    checks = {
        "null_saving": saving.isNull(),
        "nan_saving": F.isnan(saving),
        "negative_saving": saving < 0,
        "unknown_game": F.col("_known_game").isNull(),
        "unknown_player": F.col("_known_player").isNull(),
        "received_before_event": F.col("received_at") < F.col("updated_at"),
    }
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return flagged.select("update_id", "player_id", "game_id", F.explode(reasons).alias("reason")).select(
        "update_id", "reason", "player_id", "game_id"
    )
