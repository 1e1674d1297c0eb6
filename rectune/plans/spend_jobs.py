"""Jobs over the raw spend export lines: parsing audits, profiles, splits and padding.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding the Parquet tables,
and returns a lazy DataFrame. Beside each job is the same computation in DuckDB SQL (over views
named like the tables), which the test-suite runs as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.operators import lines as line_ops
from rectune.operators import padding, splits, stats
from rectune.operators.dense_core import dense_core
from rectune.operators.factorization import dataset_names
from rectune.operators.spend import (
    SPEND_CLASSIFIED_SQL,
    accepted_spend,
    classify_spend_lines,
    spend_ratings,
)
from rectune.session import output_dir
from rectune.sources import tables as T

_WITH = "WITH " + SPEND_CLASSIFIED_SQL


def _lines(spark: SparkSession, tables: str, side: str | None = None) -> DataFrame:
    """Spend lines, of one side if named: a filter before the parse reaches the Parquet scan, one after it doesn't."""
    lines = T.spend_lines(spark, tables)
    return lines if side is None else lines.where(F.col("side") == side)


def _accepted(spark: SparkSession, tables: str, side: str | None = None) -> DataFrame:
    return accepted_spend(_lines(spark, tables, side))


def _ratings(spark: SparkSession, tables: str, side: str) -> DataFrame:
    return spend_ratings(_lines(spark, tables, side))


# --- ingestion ---------------------------------------------------------------------------------

RATING_COLUMNS = ["dataset", "side", "file", "line_no", "user_id", "item_id", "rating"]


def ingest_spend_exports(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Parse and binarize every spend line; write ratings, quarantine and line counts.

    Outputs under ``out_dir`` (replaced on rerun): ``ratings/`` partitioned by dataset and side,
    ``quarantine/`` with the bad-id lines (file, line_no, value), and ``counts/`` with raw, rejected,
    quarantined and accepted lines per dataset and side. The classified lines are cached once in a
    narrow form (the raw text only on quarantined lines) and feed all three writes.
    """
    out = output_dir(spark, "ingest_spend_exports", out_dir, tables)
    classified = classify_spend_lines(T.spend_lines(spark, tables))
    narrow = classified.select(
        "dataset", "side", "file", "line_no", "outcome", "user_id", "item_id", "rating",
        F.when(F.col("outcome") == "bad_id", F.col("value")).alias("value"),
    ).persist()
    try:
        (narrow.where(F.col("outcome") == "accepted").select(*RATING_COLUMNS)
         .write.mode("overwrite").partitionBy("dataset", "side").parquet(f"{out}/ratings"))
        (narrow.where(F.col("outcome") == "bad_id").select("dataset", "side", "file", "line_no", "value")
         .write.mode("overwrite").parquet(f"{out}/quarantine"))
        outcome = F.col("outcome")
        (narrow.groupBy("dataset", "side").agg(
            F.count(F.lit(1)).alias("n_raw"),
            F.count_if(outcome.isin("short", "bad_amount")).alias("n_rejected"),
            F.count_if(outcome == "bad_id").alias("n_quarantined"),
            F.count_if(outcome == "accepted").alias("n_accepted"),
        ).write.mode("overwrite").parquet(f"{out}/counts"))
    finally:
        narrow.unpersist()
    return spark.read.parquet(f"{out}/ratings").select(*RATING_COLUMNS)


INGEST_SPEND_EXPORTS_SQL = _WITH + """
SELECT dataset, side, file, line_no, user_id, item_id, rating FROM spend_accepted
"""


# --- parsing audits ---------------------------------------------------------------------------

def spend_line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Count spend lines per dataset, side and parse outcome (short, bad_amount, bad_id, accepted)."""
    return (
        classify_spend_lines(T.spend_lines(spark, tables))
        .groupBy("dataset", "side", "outcome")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


SPEND_LINE_QUALITY_SQL = _WITH + """
SELECT dataset, side, outcome, count(*) AS n_lines FROM spend_classified GROUP BY ALL
"""


def parse_spend(spark: SparkSession, tables: str, on_bad_id: str = "drop") -> DataFrame:
    """Lenient parse: player, game and amount of every accepted line (bad-id lines dropped)."""
    return accepted_spend(T.spend_lines(spark, tables), on_bad_id=on_bad_id).select(
        "dataset", "side", "file", "line_no", "user_id", "item_id", "spend"
    )


PARSE_SPEND_SQL = _WITH + """
SELECT dataset, side, file, line_no, user_id, item_id, spend FROM spend_accepted
"""


def load_dataset(spark: SparkSession, tables: str, name: str = "web") -> DataFrame:
    """Train and test ratings of one named dataset; the name filter reaches the Parquet scan."""
    lines = T.spend_lines(spark, tables).where(F.col("dataset") == name)
    return spend_ratings(lines).select("side", "file", "line_no", "user_id", "item_id", "rating")


LOAD_DATASET_SQL = _WITH + """
SELECT side, file, line_no, user_id, item_id, rating FROM spend_accepted WHERE dataset = 'web'
"""


def sentinel_collision_check(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted lines whose player id is in the range reserved for sentinel users."""
    return padding.sentinel_collisions(_accepted(spark, tables)).select(
        "dataset", "side", "file", "line_no", "user_id"
    )


SENTINEL_COLLISION_CHECK_SQL = _WITH + """
SELECT dataset, side, file, line_no, user_id FROM spend_accepted WHERE user_id >= 50000000
"""


def filter_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose player and game fields hold only decimal digits."""
    return line_ops.filter_numeric(T.spend_lines(spark, tables)).select("file", "line_no", "value")


FILTER_NUMERIC_SQL = r"""
SELECT file, line_no, value FROM spend_lines
WHERE len(string_split(value, ',')) >= 2
  AND regexp_matches(string_split(value, ',')[1], '^\p{Nd}*$')
  AND regexp_matches(string_split(value, ',')[2], '^\p{Nd}*$')
"""


def drop_header(spark: SparkSession, tables: str) -> DataFrame:
    """Every spend line except the first line of its file."""
    return line_ops.drop_header(T.spend_lines(spark, tables))


DROP_HEADER_SQL = """
SELECT dataset, side, file, line_no, value FROM spend_lines l
WHERE line_no <> (SELECT min(line_no) FROM spend_lines m WHERE m.file = l.file)
"""


def drop_leading_rows(spark: SparkSession, tables: str, num: int = 3000) -> DataFrame:
    """Drop the first line of each of the first ``num + 1`` files of every dataset and side."""
    return line_ops.drop_leading_rows(T.spend_lines(spark, tables), num)


DROP_LEADING_ROWS_SQL = """
WITH files AS (
  SELECT dataset, side, file, min(line_no) AS first_line,
         row_number() OVER (PARTITION BY dataset, side ORDER BY file) - 1 AS file_idx
  FROM spend_lines GROUP BY dataset, side, file
)
SELECT l.dataset, l.side, l.file, l.line_no, l.value
FROM spend_lines l JOIN files f USING (dataset, side, file)
WHERE NOT (f.file_idx <= 3000 AND l.line_no = f.first_line)
"""


# --- profiles ------------------------------------------------------------------------------------

def dedupe_rating_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """One row per dataset, side and pair: line count, positives, and the max rating."""
    return _accepted(spark, tables).groupBy("dataset", "side", "user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("rating") == 1.0).alias("n_positive"),
        F.max("rating").alias("rating"),
    )


DEDUPE_RATING_PAIRS_SQL = _WITH + """
SELECT dataset, side, user_id, item_id, count(*) AS n_lines,
       count(*) FILTER (WHERE rating = 1.0) AS n_positive, max(rating) AS rating
FROM spend_accepted GROUP BY ALL
"""


def rating_matrix_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Size, density and positive share of the rating matrix per dataset and side."""
    return stats.rating_matrix_stats(_accepted(spark, tables))


RATING_MATRIX_STATS_SQL = _WITH + """
SELECT dataset, side, count(*) AS n_lines,
       count(DISTINCT (user_id, item_id)) AS n_pairs,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(*) FILTER (WHERE rating = 1.0) AS n_positive,
       count(DISTINCT (user_id, item_id)) / (count(DISTINCT user_id) * count(DISTINCT item_id)) AS density,
       count(*) FILTER (WHERE rating = 1.0) / count(*) AS positive_share
FROM spend_accepted GROUP BY ALL
"""


def player_rating_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per player and dataset: lines, distinct games, positives and total finite spend."""
    return stats.player_rating_stats(_accepted(spark, tables))


PLAYER_RATING_STATS_SQL = _WITH + """
SELECT dataset, user_id, count(*) AS n_lines, count(DISTINCT item_id) AS n_items,
       count(*) FILTER (WHERE rating = 1.0) AS n_positive,
       coalesce(sum(spend) FILTER (WHERE isfinite(spend)), 0.0) AS total_spend
FROM spend_accepted GROUP BY ALL
"""


def game_rating_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per game and dataset: lines, players, positive share, mean finite spend, title, genre."""
    return stats.game_rating_stats(_accepted(spark, tables), T.games(spark, tables))


GAME_RATING_STATS_SQL = _WITH + """, per_game AS (
  SELECT dataset, item_id, count(*) AS n_lines, count(DISTINCT user_id) AS n_users,
         count(*) FILTER (WHERE rating = 1.0) AS n_positive,
         avg(spend) FILTER (WHERE isfinite(spend)) AS mean_spend
  FROM spend_accepted GROUP BY ALL
)
SELECT p.dataset, p.item_id, p.n_lines, p.n_users, p.n_positive, p.n_positive / p.n_lines AS positive_share,
       p.mean_spend, trim(g.title) AS title, g.genre
FROM per_game p LEFT JOIN games g ON g.game_id = p.item_id
"""


def orphan_game_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted ratings whose game id is missing from the catalogue, per dataset, side and id."""
    return stats.orphan_ratings(_accepted(spark, tables), T.games(spark, tables))


ORPHAN_GAME_RATINGS_SQL = _WITH + """
SELECT dataset, side, item_id, count(*) AS n_lines, count(DISTINCT user_id) AS n_users
FROM spend_accepted a WHERE NOT EXISTS (SELECT 1 FROM games g WHERE g.game_id = a.item_id)
GROUP BY ALL
"""


def catalogue_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Train and test rating counts for every (dataset, catalogue game), zeros included."""
    lines = T.spend_lines(spark, tables)
    return stats.catalogue_coverage(accepted_spend(lines), T.games(spark, tables), dataset_names(lines))


CATALOGUE_COVERAGE_SQL = _WITH + """, names AS (SELECT DISTINCT dataset FROM spend_lines)
SELECT n.dataset, g.game_id,
       count(a.item_id) FILTER (WHERE a.side = 'train') AS n_train,
       count(a.item_id) FILTER (WHERE a.side = 'test') AS n_test,
       count(a.item_id) FILTER (WHERE a.side = 'train' AND a.rating = 1.0) AS n_train_positive
FROM names n CROSS JOIN games g
LEFT JOIN spend_accepted a ON a.dataset = n.dataset AND a.item_id = g.game_id
GROUP BY n.dataset, g.game_id
"""


def player_cohort_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Positive-rating share by the players' UTC registration month."""
    return stats.cohort_ratings(_accepted(spark, tables), T.players(spark, tables))


PLAYER_COHORT_RATINGS_SQL = _WITH + """, reg AS (SELECT DISTINCT player_id, registered_at FROM players)
SELECT strftime(timezone('UTC', r.registered_at), '%Y-%m') AS cohort,
       count(DISTINCT a.user_id) AS n_players, count(*) AS n_lines,
       count(*) FILTER (WHERE a.rating = 1.0) AS n_positive,
       count(*) FILTER (WHERE a.rating = 1.0) / count(*) AS positive_share
FROM spend_accepted a JOIN reg r ON r.player_id = a.user_id
GROUP BY 1
"""


def cold_start_report(spark: SparkSession, tables: str) -> DataFrame:
    """Test lines whose player, game or both never occur on the train side."""
    return stats.cold_start_report(_accepted(spark, tables, "train"), _accepted(spark, tables, "test"))


_COLD_START_BODY = """
SELECT t.dataset, count(*) AS n_test,
       count(*) FILTER (WHERE u.user_id IS NULL) AS n_cold_user,
       count(*) FILTER (WHERE i.item_id IS NULL) AS n_cold_item,
       count(*) FILTER (WHERE u.user_id IS NULL AND i.item_id IS NULL) AS n_cold_both,
       count(*) FILTER (WHERE u.user_id IS NOT NULL AND i.item_id IS NOT NULL) AS n_scorable
FROM {test} t
LEFT JOIN (SELECT DISTINCT dataset, user_id FROM {train}) u USING (dataset, user_id)
LEFT JOIN (SELECT DISTINCT dataset, item_id FROM {train}) i USING (dataset, item_id)
GROUP BY t.dataset
"""

COLD_START_REPORT_SQL = _WITH + """, tr AS (SELECT * FROM spend_accepted WHERE side = 'train'),
te AS (SELECT * FROM spend_accepted WHERE side = 'test')
""" + _COLD_START_BODY.format(test="te", train="tr")


def popularity_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Score test lines with each game's mean train rating; MSE of the scored ones."""
    return stats.mean_score_baseline(_accepted(spark, tables, "train"), _accepted(spark, tables, "test"), "item_id")


def user_mean_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Score test lines with each player's mean train rating; MSE of the scored ones."""
    return stats.mean_score_baseline(_accepted(spark, tables, "train"), _accepted(spark, tables, "test"), "user_id")


_BASELINE_SQL = _WITH + """, means AS (
  SELECT dataset, {key}, avg(rating) AS score FROM spend_accepted WHERE side = 'train' GROUP BY ALL
)
SELECT t.dataset, count(m.score) AS n_scored, count(*) FILTER (WHERE m.score IS NULL) AS n_unscored,
       avg((t.rating - m.score) ^ 2) AS mse
FROM spend_accepted t LEFT JOIN means m USING (dataset, {key})
WHERE t.side = 'test' GROUP BY t.dataset
"""
POPULARITY_BASELINE_SQL = _BASELINE_SQL.format(key="item_id")
USER_MEAN_BASELINE_SQL = _BASELINE_SQL.format(key="user_id")


# --- splits and samples --------------------------------------------------------------------------

_DRAW_SQL = "CAST(('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8)) AS BIGINT) / 4294967296.0"


def sample_ratings(spark: SparkSession, tables: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible pair-hash sample of accepted ratings; all lines of a pair stay together."""
    return splits.hash_sample(spend_ratings(T.spend_lines(spark, tables)), fraction, seed).select(
        "dataset", "side", "file", "line_no", "user_id", "item_id", "rating"
    )


SAMPLE_RATINGS_SQL = _WITH + f"""
SELECT dataset, side, file, line_no, user_id, item_id, rating FROM spend_accepted
WHERE {_DRAW_SQL} < 0.1
"""


def random_holdout(spark: SparkSession, tables: str, train_weight: float = 0.999, seed: int = 42) -> DataFrame:
    """Tag train-side ratings train/test by the seeded pair hash."""
    train = _ratings(spark, tables, "train")
    return splits.hash_split(train, train_weight, seed).select(
        "dataset", "file", "line_no", "user_id", "item_id", "rating", "part"
    )


RANDOM_HOLDOUT_SQL = _WITH + f"""
SELECT dataset, file, line_no, user_id, item_id, rating,
       CASE WHEN {_DRAW_SQL} >= 0.999 THEN 'test' ELSE 'train' END AS part
FROM spend_accepted WHERE side = 'train'
"""


def head_holdout(spark: SparkSession, tables: str, n: int = 3000) -> DataFrame:
    """The first ``n`` train-side ratings of each dataset (file, then line order) are the test part."""
    train = _ratings(spark, tables, "train")
    return splits.head_split(train, n).select("dataset", "file", "line_no", "user_id", "item_id", "rating", "part")


HEAD_HOLDOUT_SQL = _WITH + """
SELECT dataset, file, line_no, user_id, item_id, rating,
       CASE WHEN row_number() OVER (PARTITION BY dataset ORDER BY file, line_no) <= 3000
            THEN 'test' ELSE 'train' END AS part
FROM spend_accepted WHERE side = 'train'
"""


def assign_folds(spark: SparkSession, tables: str, n_folds: int = 4) -> DataFrame:
    """Contiguous folds of each dataset's ordered test ratings; the last block is never tested."""
    test = _ratings(spark, tables, "test")
    return splits.assign_folds(test, n_folds).select("dataset", "file", "line_no", "idx", "fold")


def assign_folds_cover_all(spark: SparkSession, tables: str, n_folds: int = 4) -> DataFrame:
    """Near-equal folds of each dataset's ordered test ratings that cover every row."""
    test = _ratings(spark, tables, "test")
    return splits.assign_folds(test, n_folds, cover_all=True).select("dataset", "file", "line_no", "idx", "fold")


_INDEXED_TEST_SQL = _WITH + """, indexed AS (
  SELECT dataset, file, line_no,
         row_number() OVER (PARTITION BY dataset ORDER BY user_id, item_id, file, line_no) - 1 AS idx,
         count(*) OVER (PARTITION BY dataset) AS n
  FROM spend_accepted WHERE side = 'test'
)
"""

ASSIGN_FOLDS_SQL = _INDEXED_TEST_SQL + """
SELECT dataset, file, line_no, idx,
       CASE WHEN idx < (ceil(n / (n // 4)) - 1) * (n // 4) THEN CAST(idx // (n // 4) AS INTEGER) END AS fold
FROM indexed WHERE n >= 4
"""

ASSIGN_FOLDS_COVER_ALL_SQL = _INDEXED_TEST_SQL + """
SELECT dataset, file, line_no, idx, CAST((idx * 4) // n AS INTEGER) AS fold FROM indexed
"""


def dense_core_ratings(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Train-side ratings left when players and games with fewer than ``k`` others are removed until none is left."""
    ratings = _ratings(spark, tables, "train").select("dataset", "file", "line_no", "user_id", "item_id", "rating")
    return dense_core(ratings, k)


# --- padding -------------------------------------------------------------------------------------

def pad_train(spark: SparkSession, tables: str) -> DataFrame:
    """Train-side ratings plus one zero rating per sentinel user on games 0..219."""
    return padding.pad_train(_ratings(spark, tables, "train"))


def pad_test(spark: SparkSession, tables: str, target_item: int = padding.TARGET_GAME) -> DataFrame:
    """Test-side ratings plus 220 sentinel users rated 0 on the target game."""
    return padding.pad_test(_ratings(spark, tables, "test"), target_item)


_PAD_SQL = _WITH + """, real AS (SELECT * FROM spend_accepted WHERE side = '{side}'),
ok AS (SELECT dataset FROM real GROUP BY dataset HAVING count(*) FILTER (WHERE user_id >= 50000000) = 0)
SELECT dataset, user_id, item_id, rating FROM real WHERE dataset IN (SELECT dataset FROM ok)
UNION ALL
SELECT dataset, CAST(50000000 + i AS INTEGER), CAST({item} AS INTEGER), 0.0::DOUBLE FROM ok, range(220) t(i)
"""
PAD_TRAIN_SQL = _PAD_SQL.format(side="train", item="i")
PAD_TEST_SQL = _PAD_SQL.format(side="test", item="90")


# --- audit ----------------------------------------------------------------------------------------

STAGES = ("raw", "parsed_train", "parsed_test", "split_train", "split_test", "scorable")


def stage_counts(spark: SparkSession, tables: str, train_weight: float = 0.999, seed: int = 42) -> DataFrame:
    """Rows at each stage of a tuning run, per dataset; stages without rows report 0."""
    lines = T.spend_lines(spark, tables)
    classified = classify_spend_lines(lines)
    accepted = F.col("outcome") == "accepted"
    base = classified.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(accepted & (F.col("side") == "train")).alias("parsed_train"),
        F.count_if(accepted & (F.col("side") == "test")).alias("parsed_test"),
    )
    split = splits.hash_split(_ratings(spark, tables, "train"), train_weight, seed)
    fit_part, held = split.where(F.col("part") == "train"), split.where(F.col("part") == "test")
    scorable = stats.cold_start_report(fit_part, held).select("dataset", F.col("n_scorable").alias("scorable"))
    sizes = split.groupBy("dataset").agg(
        F.count_if(F.col("part") == "train").alias("split_train"),
        F.count_if(F.col("part") == "test").alias("split_test"),
    )
    wide = base.join(sizes, "dataset", "left").join(scorable, "dataset", "left")
    return wide.select(
        "dataset",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("n_rows"))
                      for s in STAGES])
        ).alias("_s"),
    ).select("dataset", "_s.stage", "_s.n_rows")


STAGE_COUNTS_SQL = _WITH + f""", tr AS (
  SELECT *, CASE WHEN {_DRAW_SQL} >= 0.999 THEN 'test' ELSE 'train' END AS part
  FROM spend_accepted WHERE side = 'train'
),
fitp AS (SELECT * FROM tr WHERE part = 'train'),
held AS (SELECT * FROM tr WHERE part = 'test'),
scor AS (
  SELECT h.dataset, count(*) AS n FROM held h
  WHERE EXISTS (SELECT 1 FROM fitp f WHERE f.dataset = h.dataset AND f.user_id = h.user_id)
    AND EXISTS (SELECT 1 FROM fitp f WHERE f.dataset = h.dataset AND f.item_id = h.item_id)
  GROUP BY h.dataset
),
names AS (SELECT DISTINCT dataset FROM spend_lines),
counts AS (
  SELECT n.dataset,
    (SELECT count(*) FROM spend_lines l WHERE l.dataset = n.dataset) AS raw,
    (SELECT count(*) FROM spend_accepted a WHERE a.dataset = n.dataset AND a.side = 'train') AS parsed_train,
    (SELECT count(*) FROM spend_accepted a WHERE a.dataset = n.dataset AND a.side = 'test') AS parsed_test,
    (SELECT count(*) FROM fitp a WHERE a.dataset = n.dataset) AS split_train,
    (SELECT count(*) FROM held a WHERE a.dataset = n.dataset) AS split_test,
    coalesce((SELECT s.n FROM scor s WHERE s.dataset = n.dataset), 0) AS scorable
  FROM names n
)
SELECT dataset, stage, n_rows FROM counts
UNPIVOT (n_rows FOR stage IN (raw, parsed_train, parsed_test, split_train, split_test, scorable))
"""
