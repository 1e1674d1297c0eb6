"""Model jobs on the smallest shipped tables: sizes against SQL, and the scoring laws."""

import os

import pytest

from rectune.plans import model_jobs, spend_jobs, update_jobs
from tests.oracle import duckdb_over


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_cross_validation_fold_sizes_match_sql(spark, folder):
    got = model_jobs.cross_validate_augmented(spark, folder).collect()
    want = dict(((d, f), n) for d, f, n in duckdb_over(folder).execute(
        f"SELECT dataset, fold, count(*) FROM ({spend_jobs.ASSIGN_FOLDS_SQL}) WHERE fold IS NOT NULL GROUP BY 1, 2"
    ).fetchall())
    assert {(r.dataset, r.fold): r.n_test for r in got} == want
    for r in got:
        assert r.tp + r.fp + r.fn + r.tn == r.n_scored <= r.n_test


def test_time_holdout_evaluation_sizes_match_split(spark, folder):
    row = model_jobs.evaluate_time_holdout(spark, folder).first()
    parts = dict(duckdb_over(folder).execute(
        f"SELECT part, count(*) FROM ({update_jobs.TIME_HOLDOUT_SQL}) GROUP BY 1").fetchall())
    assert (row.n_train, row.n_test) == (parts["train"], parts["test"])
    assert row.tp + row.fp + row.fn + row.tn == row.n_scored <= row.n_test


def test_padded_holdout_has_sentinel_true_negatives(spark, folder):
    for r in model_jobs.padded_holdout_evaluation(spark, folder).collect():
        assert r.tn >= 220 and r.tp + r.fp + r.fn + r.tn == r.n_scored <= r.n_test


def test_search_resumes_and_picks_lowest_error(spark, folder, scratch_dir):
    run = os.path.join(scratch_dir, "search")
    first = model_jobs.tune_spend_recommender(spark, folder, max_trials=3, out_dir=run, max_new_trials=1)
    assert first.select("group_id").distinct().count() == 1
    full = model_jobs.tune_spend_recommender(spark, folder, max_trials=3, out_dir=run)
    assert full.count() == 3 * 2
    kept = {(r.dataset, r.group_id): r.mse for r in first.collect()}
    again = {(r.dataset, r.group_id): r.mse for r in full.collect()}
    assert all(again[k] == v for k, v in kept.items())
    rows = full.collect()
    best = model_jobs.tuning.best_trials(full).collect()
    for b in best:
        mine = [r for r in rows if r.dataset == b.dataset and r.mse is not None]
        low = min(r.mse for r in mine)
        assert b.mse == low and b.group_id == min(r.group_id for r in mine if r.mse == low)
        assert b.n_trials == len(mine)
