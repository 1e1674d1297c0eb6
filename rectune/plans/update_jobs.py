"""Jobs over the spend update feed: dedupe, current and past state, lateness, validation, ratings,
sketches, and an incremental keyed merge. DuckDB statements beside the jobs serve as tests."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.functions.time import utc_date
from rectune.operators import engagement as E
from rectune.operators import updates as U
from rectune.operators.sinks import path_exists
from rectune.operators.spend import SPEND_CLASSIFIED_SQL, spend_ratings
from rectune.session import output_dir
from rectune.sources import tables as T

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=UTC)
DEFAULT_CUTOFF = dt.datetime(2026, 6, 1, tzinfo=UTC)


def _ts(value: dt.datetime):
    """A timestamp literal for an aware datetime, independent of the session time zone."""
    return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))


def _updates(spark, tables):
    return T.spend_updates(spark, tables)


def dedupe_spend_updates(spark: SparkSession, tables: str) -> DataFrame:
    """The feed without redelivered copies: one row per update id."""
    return U.dedupe_updates(_updates(spark, tables)).select(
        "update_id", "player_id", "game_id", "saving", "login_days", "source", "updated_at", "received_at"
    )


DEDUPE_SPEND_UPDATES_SQL = """
SELECT DISTINCT update_id, player_id, game_id, saving, login_days, source, updated_at, received_at FROM spend_updates
"""

_LATEST_SQL = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM {src}
  ) WHERE rn = 1
)
"""


def late_update_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of event time: updates, late ones (> 1 h), very late (> 1 day), max lag."""
    return U.lateness_report(_updates(spark, tables))


LATE_UPDATE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM spend_updates),
l AS (SELECT *, (epoch_us(received_at) - epoch_us(updated_at)) / 1e6 AS lag FROM d)
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, count(*) AS n_updates,
       count(*) FILTER (WHERE lag > 3600) AS n_late, count(*) FILTER (WHERE lag > 86400) AS n_very_late,
       max(lag) AS max_lag_seconds
FROM l GROUP BY 1
"""


def current_state(spark: SparkSession, tables: str, columns=U.SNAPSHOT_COLUMNS) -> DataFrame:
    """Latest snapshot per pair, carrying only ``columns`` so the scan reads nothing else."""
    needed = ["player_id", "game_id", "updated_at", "update_id", *[c for c in columns if c not in ("updated_at", "update_id")]]
    return U.latest_snapshot(_updates(spark, tables).select(*needed), columns)


_RATING_COLUMNS = ("update_id", "saving", "updated_at")


def ratings_from_updates(spark: SparkSession, tables: str, threshold: float = 1000.0) -> DataFrame:
    """0/1 ratings from each pair's latest snapshot; NULL or NaN latest savings give no row."""
    return U.snapshot_ratings(current_state(spark, tables, _RATING_COLUMNS), threshold).select(
        "user_id", "item_id", "rating"
    )


RATINGS_FROM_UPDATES_SQL = "WITH " + _LATEST_SQL.format(src="spend_updates") + """
SELECT CAST(player_id AS INTEGER) AS user_id, CAST(game_id AS INTEGER) AS item_id,
       CASE WHEN saving >= 1000 THEN 1.0 ELSE 0.0 END::DOUBLE AS rating
FROM latest WHERE saving IS NOT NULL AND NOT isnan(saving)
"""


def graded_ratings_from_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Grade each pair's latest snapshot 0..4.04 from exact cuts of saving and login days."""
    state = current_state(spark, tables, ("update_id", "saving", "login_days", "updated_at"))
    saving = F.col("saving")
    kept = state.where(
        saving.isNotNull() & ~F.isnan(saving) & (F.abs(saving) != F.lit(float("inf"))) & F.col("login_days").isNotNull()
    ).withColumn("_all", F.lit(1))
    cuts = E.exact_cuts(kept, ["_all"], ["login_days", "saving"])
    graded = E.grade(kept, cuts, ["_all"], "saving", "login_days", "saving", "login_days")
    return graded.select("player_id", "game_id", "rating")


GRADED_RATINGS_FROM_UPDATES_SQL = "WITH " + _LATEST_SQL.format(src="spend_updates") + """,
kept AS (SELECT * FROM latest WHERE isfinite(saving) AND login_days IS NOT NULL),
n AS (SELECT count(*) AS n, count(*) // 5 AS p FROM kept),
s AS (SELECT saving AS v, row_number() OVER (ORDER BY saving) AS pos FROM kept),
a AS (SELECT login_days AS v, row_number() OVER (ORDER BY login_days) AS pos FROM kept),
sc AS (SELECT v FROM s, n WHERE n.n >= 5 AND pos IN (p, 2 * p, 3 * p, 4 * p)),
ac AS (SELECT v FROM a, n WHERE n.n >= 5 AND pos IN (p, 2 * p, 3 * p, 4 * p))
SELECT player_id, game_id,
       (SELECT count(*) FROM sc WHERE kept.saving > sc.v) + (SELECT count(*) FROM ac WHERE kept.login_days > ac.v) / 100.0 AS rating
FROM kept, n WHERE n.n >= 5
"""


def time_holdout(spark: SparkSession, tables: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Current ratings split by the time of each pair's latest update (test from ``cutoff`` on)."""
    rated = U.snapshot_ratings(current_state(spark, tables, _RATING_COLUMNS))
    part = F.when(F.col("updated_at") >= _ts(cutoff), "test").otherwise("train")
    return rated.select("player_id", "game_id", "rating", "updated_at", part.alias("part"))


TIME_HOLDOUT_SQL = "WITH " + _LATEST_SQL.format(src="spend_updates") + """
SELECT player_id, game_id, CASE WHEN saving >= 1000 THEN 1.0 ELSE 0.0 END::DOUBLE AS rating, updated_at,
       CASE WHEN updated_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' THEN 'test' ELSE 'train' END AS part
FROM latest WHERE saving IS NOT NULL AND NOT isnan(saving)
"""


def spend_state_as_of(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each pair's snapshot as known at ``as_of``: only updates received and in effect by then."""
    known = U.known_as_of(_updates(spark, tables), _ts(as_of))
    return U.latest_snapshot(known, ("update_id", "saving", "login_days", "updated_at"))


SPEND_STATE_AS_OF_SQL = "WITH known AS (SELECT * FROM spend_updates WHERE received_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND updated_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'), " + _LATEST_SQL.format(src="known") + """
SELECT player_id, game_id, update_id, saving, login_days, updated_at FROM latest
"""


def validate_spend_updates(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Distinct updates failing basic checks, one row per reason; written to a quarantine table."""
    out = output_dir(spark, "validate_spend_updates", out_dir, tables)
    flagged = U.validation_failures(_updates(spark, tables), T.games(spark, tables), T.players(spark, tables))
    flagged.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


VALIDATE_SPEND_UPDATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM spend_updates),
r AS (
  SELECT update_id, player_id, game_id, unnest([
    CASE WHEN saving IS NULL THEN 'null_saving' END,
    CASE WHEN isnan(saving) THEN 'nan_saving' END,
    CASE WHEN saving < 0 THEN 'negative_saving' END,
    CASE WHEN game_id NOT IN (SELECT game_id FROM games) THEN 'unknown_game' END,
    CASE WHEN player_id NOT IN (SELECT player_id FROM players) THEN 'unknown_player' END,
    CASE WHEN received_at < updated_at THEN 'received_before_event' END]) AS reason
  FROM d
)
SELECT update_id, reason, player_id, game_id FROM r WHERE reason IS NOT NULL
"""


def approx_distinct_players(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per game (relative standard deviation ``rsd``)."""
    return _updates(spark, tables).groupBy("game_id").agg(
        F.approx_count_distinct("player_id", rsd).cast("double").alias("n_players_approx")
    )


def approx_spend_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Sketched median and 90th percentile of current finite spend per game; exact pair counts."""
    state = current_state(spark, tables, _RATING_COLUMNS)
    saving = F.col("saving")
    kept = state.where(~F.isnan(saving) & (F.abs(saving) != F.lit(float("inf"))))
    q = F.percentile_approx("saving", [0.5, 0.9], accuracy)
    return kept.groupBy("game_id").agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("_q")).select(
        "game_id", "n_pairs", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")
    )


def utc_month(ts):
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def monthly_game_deposits(spark: SparkSession, tables: str) -> DataFrame:
    """Money deposited and refunded per game and UTC month of the event, from the feed's running totals."""
    updates = _updates(spark, tables).select("update_id", *U.KEY, "saving", "updated_at")
    return U.monthly_deposits(updates, utc_month(F.col("updated_at")))


MONTHLY_GAME_DEPOSITS_SQL = """
WITH per AS (
  SELECT player_id, game_id, updated_at, arg_max(struct_pack(s := saving), update_id).s AS saving FROM spend_updates GROUP BY ALL
),
changes AS (
  SELECT *, saving - coalesce(lag(saving) OVER (PARTITION BY player_id, game_id ORDER BY updated_at), 0) AS change
  FROM per WHERE isfinite(saving)
)
SELECT game_id, CAST(date_trunc('month', timezone('UTC', updated_at)) AS DATE) AS month, count(DISTINCT player_id) AS n_players,
       sum(greatest(change, 0)) AS deposited, sum(greatest(-change, 0)) AS refunded
FROM changes GROUP BY 1, 2
"""


def next_game_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Which game players take up after which, how many do, and how soon."""
    return U.next_games(_updates(spark, tables).select(*U.KEY, "updated_at"))


NEXT_GAME_MOVES_SQL = """
WITH first AS (SELECT player_id, game_id, min(updated_at) AS started FROM spend_updates GROUP BY ALL),
moves AS (
  SELECT game_id, lead(game_id) OVER w AS next_game_id, (epoch_us(lead(started) OVER w) - epoch_us(started)) / 86400e6 AS days
  FROM first WINDOW w AS (PARTITION BY player_id ORDER BY started, game_id)
)
SELECT game_id, next_game_id, count(*) AS n_players, count(*) / sum(count(*)) OVER (PARTITION BY game_id) AS share, avg(days) AS mean_days
FROM moves WHERE next_game_id IS NOT NULL GROUP BY game_id, next_game_id
"""


def reconcile_rating_sources(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Per game, how many player-game pairs the exports and the feed rate alike, differently, or only in one of them.

    Pairs rated differently are written to ``differences`` with both ratings.
    """
    out = output_dir(spark, "reconcile_rating_sources", out_dir, tables)
    exported = spend_ratings(T.spend_lines(spark, tables)).groupBy("user_id", "item_id").agg(F.max("rating").alias("export_rating"))
    fed = ratings_from_updates(spark, tables).withColumnRenamed("rating", "feed_rating")
    both = exported.join(fed, ["user_id", "item_id"], "full").persist()
    a, b = F.col("export_rating"), F.col("feed_rating")
    both.where(a != b).write.mode("overwrite").parquet(f"{out}/differences")
    counts = both.groupBy("item_id").agg(
        F.count_if(a == b).alias("n_equal"), F.count_if(a > b).alias("n_export_higher"), F.count_if(a < b).alias("n_feed_higher"),
        F.count_if(b.isNull()).alias("n_export_only"), F.count_if(a.isNull()).alias("n_feed_only"))
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    both.unpersist()
    return spark.read.parquet(f"{out}/counts")


RECONCILE_RATING_SOURCES_SQL = "WITH " + SPEND_CLASSIFIED_SQL + "," + _LATEST_SQL.format(src="spend_updates") + """,
exported AS (SELECT user_id, item_id, max(rating) AS e FROM spend_accepted GROUP BY ALL),
fed AS (SELECT player_id AS user_id, game_id AS item_id, CASE WHEN saving >= 1000 THEN 1.0 ELSE 0.0 END AS f
        FROM latest WHERE saving IS NOT NULL AND NOT isnan(saving))
SELECT CAST(item_id AS INTEGER) AS item_id, count(*) FILTER (WHERE e = f) AS n_equal, count(*) FILTER (WHERE e > f) AS n_export_higher,
       count(*) FILTER (WHERE e < f) AS n_feed_higher, count(*) FILTER (WHERE f IS NULL) AS n_export_only, count(*) FILTER (WHERE e IS NULL) AS n_feed_only
FROM exported FULL JOIN fed USING (user_id, item_id) GROUP BY 1
"""


# --- incremental keyed merge ----------------------------------------------------------------------

STATE_COLUMNS = ["player_id", "game_id", "update_id", "saving", "login_days", "source", "updated_at"]


def upsert_spend_state(
    spark: SparkSession, tables: str, out_dir: str | None = None, days_per_merge: int | None = None, max_merges: int | None = None
) -> DataFrame:
    """Merge the feed, by arrival day (UTC ``received_at``), into a table of each key's latest snapshot.

    A merge reduces its days to one row per key, folds them into the state (later ``updated_at`` wins, ties go to the
    larger ``update_id``) and writes a new version to ``state/``. Only then does ``progress/`` name that version
    and its days, so a run stopped at any point leaves the last version in force and the next run goes on
    from there. The last recorded day is merged again, as more of it may have arrived; that changes nothing else.
    Earlier versions stay, for readers and for going back, until their owner removes them.

    By default all pending days make one merge; ``days_per_merge`` and ``max_merges`` bound the work of a run.
    """
    out = output_dir(spark, "upsert_spend_state", out_dir, tables)
    updates = _updates(spark, tables).select(*STATE_COLUMNS, "received_at")
    number, version, last = _progress(spark, out)
    arrived = updates if last is None else updates.where(F.col("received_at") >= _day_start(last))
    days = sorted(r[0] for r in arrived.select(utc_date(F.col("received_at"))).distinct().collect())
    size = days_per_merge or max(1, len(days))
    for first in range(0, len(days), size)[:max_merges]:
        batch = days[first : first + size]
        # Literal bounds reach the scan, so a merge reads only its own days of the feed.
        rows = updates.where((F.col("received_at") >= _day_start(batch[0])) & (F.col("received_at") < _day_start(batch[-1] + dt.timedelta(days=1))))
        merged = rows.select(*STATE_COLUMNS)
        if version:
            merged = merged.unionByName(spark.read.parquet(f"{out}/state/{version}"))
        number, version = number + 1, uuid.uuid4().hex
        U.latest_snapshot(merged, STATE_COLUMNS[2:]).select(*STATE_COLUMNS).write.parquet(f"{out}/state/{version}")
        record = spark.createDataFrame([(d, number, version) for d in batch], PROGRESS)
        record.coalesce(1).write.mode("append").parquet(f"{out}/progress")
    if not version:
        return updates.select(*STATE_COLUMNS).limit(0)
    return spark.read.parquet(f"{out}/state/{version}")


PROGRESS = "day date, merge long, version string"


def _day_start(day: dt.date):
    return _ts(dt.datetime(day.year, day.month, day.day, tzinfo=UTC))


def _progress(spark: SparkSession, out: str) -> tuple[int, str | None, dt.date | None]:
    """Number and state version of the last recorded merge, and the last merged day."""
    if not path_exists(spark, f"{out}/progress"):
        return 0, None, None
    done = spark.read.schema(PROGRESS).parquet(f"{out}/progress")
    number, version, last = done.agg(F.max("merge"), F.max_by("version", "merge"), F.max("day")).first()
    return number or 0, version, last


UPSERT_SPEND_STATE_SQL = "WITH " + _LATEST_SQL.format(src="spend_updates") + """
SELECT player_id, game_id, update_id, saving, login_days, source, updated_at FROM latest
"""
