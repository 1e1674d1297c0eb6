"""Spend-update jobs against DuckDB, plus the merge and sketch laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rectune.plans import update_jobs as J
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (J.dedupe_spend_updates, J.DEDUPE_SPEND_UPDATES_SQL),
    (J.late_update_report, J.LATE_UPDATE_REPORT_SQL),
    (J.ratings_from_updates, J.RATINGS_FROM_UPDATES_SQL),
    (J.graded_ratings_from_updates, J.GRADED_RATINGS_FROM_UPDATES_SQL),
    (J.time_holdout, J.TIME_HOLDOUT_SQL),
    (J.spend_state_as_of, J.SPEND_STATE_AS_OF_SQL),
    (J.monthly_game_deposits, J.MONTHLY_GAME_DEPOSITS_SQL),
    (J.next_game_moves, J.NEXT_GAME_MOVES_SQL),
    (J.reconcile_rating_sources, J.RECONCILE_RATING_SOURCES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same_rows(job(spark, folder), sql, folder, abs_=1e-6)


def test_validation_matches_sql(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = J.validate_spend_updates(spark, folder, os.path.join(scratch_dir, "validate"))
    assert_same_rows(got, J.VALIDATE_SPEND_UPDATES_SQL, folder)


def test_approx_distinct_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.game_id: r.n_players_approx for r in J.approx_distinct_players(spark, folder).collect()}
    exact = dict(duckdb_over(folder).execute(
        "SELECT game_id, count(DISTINCT player_id) FROM spend_updates GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


def test_approx_quantiles_within_one_percent_of_rank(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = J.approx_spend_quantiles(spark, folder).collect()
    con = duckdb_over(folder)
    vals = {}
    for g, v in con.execute("WITH " + J._LATEST_SQL.format(src="spend_updates")
                            + " SELECT game_id, saving FROM latest WHERE isfinite(saving)").fetchall():
        vals.setdefault(g, []).append(v)
    assert len(got) == len(vals)
    for r in got:
        xs = sorted(vals[r.game_id])
        n = len(xs)
        assert r.n_pairs == n
        for value, q in ((r.median, 0.5), (r.p90, 0.9)):
            lo = sum(1 for x in xs if x < value) + 1
            hi = sum(1 for x in xs if x <= value)
            target = math.ceil(q * n)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_upsert_resumes_and_equals_single_merge(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch_dir, "upsert")
    J.upsert_spend_state(spark, folder, out, days_per_merge=30, max_merges=2)
    first = spark.read.parquet(f"{out}/progress").count()
    assert first == 60
    state = J.upsert_spend_state(spark, folder, out)
    assert_same_rows(state, J.UPSERT_SPEND_STATE_SQL, folder)
    again = J.upsert_spend_state(spark, folder, out)
    assert_same_rows(again, J.UPSERT_SPEND_STATE_SQL, folder)


def test_upsert_takes_updates_that_arrive_later_on_a_merged_day(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "arriving"), os.path.join(scratch_dir, "arriving-state")

    def arrive(*rows):
        made = spark.createDataFrame(rows, "update_id long, player_id long, game_id long, saving double, login_days int, source string, at string, got string")
        made.select("*", F.to_timestamp("at").alias("updated_at"), F.to_timestamp("got").alias("received_at")).drop("at", "got").write.mode(
            "append").parquet(f"{folder}/spend_updates.parquet")
        return {(r.player_id, r.game_id): r.saving for r in J.upsert_spend_state(spark, folder, out).collect()}

    assert arrive((1, 7, 3, 10.0, 1, "web", "2026-03-01 08:00:00", "2026-03-01 09:00:00")) == {(7, 3): 10.0}
    # Later on the same day: a newer snapshot, another key, and a late one that is older than the state.
    assert arrive((2, 7, 3, 20.0, 1, "web", "2026-03-01 12:00:00", "2026-03-01 12:01:00"), (3, 8, 3, 5.0, 1, None, "2026-03-01 12:00:00", "2026-03-01 12:01:00"),
                  (4, 7, 3, 1.0, 1, "web", "2026-02-20 12:00:00", "2026-03-01 13:00:00")) == {(7, 3): 20.0, (8, 3): 5.0}
