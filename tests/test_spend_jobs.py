"""Spend-line jobs against their DuckDB statements on the sf0.01 and odd tables."""

import os

import pytest

from rectune.plans import spend_jobs as J
from tests.oracle import assert_same_rows

CASES = [
    (J.spend_line_quality, J.SPEND_LINE_QUALITY_SQL),
    (J.parse_spend, J.PARSE_SPEND_SQL),
    (J.load_dataset, J.LOAD_DATASET_SQL),
    (J.sentinel_collision_check, J.SENTINEL_COLLISION_CHECK_SQL),
    (J.filter_numeric, J.FILTER_NUMERIC_SQL),
    (J.drop_header, J.DROP_HEADER_SQL),
    (J.drop_leading_rows, J.DROP_LEADING_ROWS_SQL),
    (J.dedupe_rating_pairs, J.DEDUPE_RATING_PAIRS_SQL),
    (J.rating_matrix_stats, J.RATING_MATRIX_STATS_SQL),
    (J.player_rating_stats, J.PLAYER_RATING_STATS_SQL),
    (J.game_rating_stats, J.GAME_RATING_STATS_SQL),
    (J.orphan_game_ratings, J.ORPHAN_GAME_RATINGS_SQL),
    (J.catalogue_coverage, J.CATALOGUE_COVERAGE_SQL),
    (J.player_cohort_ratings, J.PLAYER_COHORT_RATINGS_SQL),
    (J.cold_start_report, J.COLD_START_REPORT_SQL),
    (J.popularity_baseline, J.POPULARITY_BASELINE_SQL),
    (J.user_mean_baseline, J.USER_MEAN_BASELINE_SQL),
    (J.sample_ratings, J.SAMPLE_RATINGS_SQL),
    (J.random_holdout, J.RANDOM_HOLDOUT_SQL),
    (J.head_holdout, J.HEAD_HOLDOUT_SQL),
    (J.assign_folds, J.ASSIGN_FOLDS_SQL),
    (J.assign_folds_cover_all, J.ASSIGN_FOLDS_COVER_ALL_SQL),
    (J.pad_train, J.PAD_TRAIN_SQL),
    (J.pad_test, J.PAD_TEST_SQL),
    (J.stage_counts, J.STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same_rows(job(spark, folder), sql, folder)


# Made-up spend lines for the test, one per edge case of the positional parse.
FIXTURE_LINES = [
    ("pub_id,game_id,saving", None),
    ('1,"90",1000', (1, 90, 1.0)),
    ("1,78,999.99", (1, 78, 0.0)),
    ("2,90,1e3,a,b", (2, 90, 1.0)),
    ("2,78, 1500", (2, 78, 1.0)),
    ("3,90,-5", (3, 90, 0.0)),
    ("3,78,NaN", (3, 78, 0.0)),
    ('4,90,"2000"', None),
    ("4,78,", None),
    ("4,78", None),
    ("x,90,abc", None),
    ("7,91,2500\r", (7, 91, 1.0)),
    ("8,92,Infinity,,,", (8, 92, 1.0)),
]
BAD_IDS = ["x,90,2000", '"5",90,2000', "6, 90,2000", "99999999999,1,5"]


def _lines(spark, values):
    return spark.createDataFrame(
        [("d", "train", "f", i + 1, v) for i, v in enumerate(values)],
        "dataset string, side string, file string, line_no long, value string",
    )


def test_fixture_lines_parse_as_worked_out(spark):
    from rectune.operators.spend import accepted_spend, classify_spend_lines

    df = _lines(spark, [v for v, _ in FIXTURE_LINES] + BAD_IDS)
    got = {r.line_no: (r.user_id, r.item_id, r.rating) for r in accepted_spend(df).collect()}
    want = {i + 1: exp for i, (_, exp) in enumerate(FIXTURE_LINES) if exp is not None}
    assert got == want
    outcomes = {r.line_no: r.outcome for r in classify_spend_lines(df).collect()}
    assert [outcomes[len(FIXTURE_LINES) + 1 + i] for i in range(len(BAD_IDS))] == ["bad_id"] * len(BAD_IDS)
    assert outcomes[1] == "bad_amount" and outcomes[10] == "short"


def test_bad_id_fails_the_job_in_error_mode(spark):
    from rectune.operators.spend import accepted_spend

    ok = _lines(spark, [v for v, _ in FIXTURE_LINES])
    assert accepted_spend(ok, on_bad_id="error").count() == sum(1 for _, exp in FIXTURE_LINES if exp is not None)
    with pytest.raises(Exception, match="bad id"):
        accepted_spend(_lines(spark, ["1,2,3", "x,90,2000"]), on_bad_id="error").collect()
