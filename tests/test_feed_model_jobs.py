"""Model jobs on the update feed, against plain versions over made-up updates."""

import collections
import datetime as dt
import random

import numpy as np
import pytest

from rectune.operators import calibration, sinks
from rectune.operators.dense_core import dense_core
from rectune.operators.factor_store import score_pairs, solve_user_factors
from rectune.operators.recommend import top_items_for_users
from rectune.plans import feed_model_jobs, model_jobs

UTC = dt.timezone.utc
UPDATE = "update_id long, player_id long, game_id long, saving double, login_days int, source string, updated_at timestamp, received_at timestamp"


@pytest.fixture(scope="module")
def updates():
    """Updates from January to April, some of them late by weeks, redelivered, or without a usable total."""
    rnd, rows = random.Random(8), []
    for i in range(1500):
        at = dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=rnd.randrange(120 * 24 * 60))
        late = dt.timedelta(days=rnd.choice([0, 0, 0, 1, 12, 40]), seconds=5)
        saving = rnd.choice([None, float("nan"), -5.0, 10.0, 999.99, 1000.0, 5000.0, 7000.0])
        rows.append((i, rnd.randrange(1, 60), rnd.randrange(25), saving, 1, "web", at, at + late))
    return rows + rows[:50]


@pytest.fixture(scope="module")
def folder(spark, updates, scratch_dir):
    path = f"{scratch_dir}/feed"
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    write(updates, UPDATE, "spend_updates")
    write([(g, f"Game {g}", g % 5 != 0) for g in range(30)], "game_id long, title string, is_active boolean", "games")
    write([(p, p == 1) for p in [*range(1, 80), 5, 5, 70]], "player_id long, is_test boolean", "players")
    return path


def _latest(rows):
    """Latest snapshot of each pair, as a rating or None."""
    best = {}
    for r in rows:
        if r[1:3] not in best or (r[6], r[0]) > (best[r[1:3]][6], best[r[1:3]][0]):
            best[r[1:3]] = r
    return {k: None if r[3] is None or np.isnan(r[3]) else float(r[3] >= 1000) for k, r in best.items()}


def test_monthly_backtest_sizes(spark, folder, updates, scratch_dir):
    got = {r.month: r for r in feed_model_jobs.monthly_backtest(spark, folder, f"{scratch_dir}/backtest").collect()}
    assert sorted(got) == [dt.date(2026, m, 1) for m in (2, 3, 4)]
    for month, r in got.items():
        start = dt.datetime(2026, month.month, 1, tzinfo=UTC)
        known = [u for u in updates if u[7] < start]
        train, seen = {k: v for k, v in _latest(known).items() if v is not None}, {u[1:3] for u in known}
        test = _latest([u for u in updates if u[6].month == month.month and u[1:3] not in seen])
        test = {k: v for k, v in test.items() if v is not None}
        warm = [v for (p, g), v in test.items() if p in {k[0] for k in train} and g in {k[1] for k in train}]
        mean = np.mean(list(train.values()))
        assert (r.n_train, r.n_test, r.n_scored) == (len(train), len(test), len(warm))
        assert r.constant_mse == pytest.approx(np.mean((np.array(warm) - mean) ** 2))
        assert r.tp + r.fp + r.fn + r.tn == r.n_scored


def test_refreshed_factors_solve_their_equations(spark, folder, updates, scratch_dir):
    cutoff = dt.datetime(2026, 4, 1, tzinfo=UTC)
    rows = feed_model_jobs.refresh_player_factors(spark, folder, cutoff, f"{scratch_dir}/refresh").collect()
    items = {r.id: np.array(r.features, float) for r in rows if r.kind == "item"}
    users = {r.id: np.array(r.features, float) for r in rows if r.kind == "user"}
    old = {k: v for k, v in _latest([u for u in updates if u[7] < cutoff]).items() if v is not None}
    assert set(items) == {g for _, g in old}
    now = collections.defaultdict(list)
    for (p, g), v in _latest(updates).items():
        if v is not None and g in items:
            now[p].append((items[g], v))
    assert set(users) == {u[1] for u in updates if u[7] >= cutoff} & set(now)
    for p, x in users.items():
        y, r = np.array([a for a, _ in now[p]]), np.array([b for _, b in now[p]])
        left, right = y.T @ y + 0.01 * len(r) * np.eye(10), y.T @ r
        assert np.linalg.norm(left @ x - right) <= 1e-4 * max(np.linalg.norm(right), 1e-3)


def test_users_spread_over_batches(spark):
    rnd = np.random.default_rng(1)
    items = {i: rnd.normal(size=3) for i in range(400)}
    ratings = [(u, i, float(rnd.random() < 0.5)) for u, n in ((1, 400), (2, 1), (3, 57), (4, 300)) for i in range(n)] + [(5, 999, 1.0)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        factors = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "id int, features array<double>")
        got = solve_user_factors(spark.createDataFrame(ratings, "user_id int, item_id int, rating double"), factors, 0.1).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.id for r in got} == {1, 2, 3, 4}
    for r in got:
        y, x = np.array([items[i] for u, i, _ in ratings if u == r.id]), np.array([v for u, _, v in ratings if u == r.id])
        assert np.allclose(r.features, np.linalg.solve(y.T @ y + 0.1 * len(x) * np.eye(3), y.T @ x), atol=1e-5)


def test_published_lists(spark, folder, updates, scratch_dir):
    out = f"{scratch_dir}/lists"
    lists = collections.defaultdict(list)
    for r in feed_model_jobs.publish_recommendations(spark, folder, 10, out).orderBy("player_id", "pos").collect():
        lists[r.player_id].append(r)
    rated = {k: v for k, v in _latest(updates).items() if v is not None}
    played, likes = {u[1:3] for u in updates}, collections.Counter(g for (_, g), v in rated.items() if v)
    active = [g for g in range(30) if g % 5]
    assert set(lists) == set(range(2, 80))
    for p, mine in lists.items():
        free = [g for g in active if (p, g) not in played]
        assert [r.pos for r in mine] == list(range(1, len(mine) + 1)) and all(r.title == f"Game {r.game_id}" for r in mine)
        if any(v for (q, _), v in rated.items() if q == p):
            free = [g for g in free if g in {g for _, g in rated}]
            assert {r.source for r in mine} == {"model"} and {r.game_id for r in mine} <= set(free) and len(mine) == min(10, len(free))
            assert [r.score for r in mine] == sorted((r.score for r in mine), reverse=True)
        else:
            want = sorted(free, key=lambda g: (-likes[g], g))[:10]
            assert [(r.game_id, r.score, r.source) for r in mine] == [(g, likes[g], "popular") for g in want]


def test_a_published_table_is_replaced_as_a_whole(spark, scratch_dir):
    path = f"{scratch_dir}/published"
    assert sinks.publish(spark.range(5), path).count() == 5
    # A run that was stopped leaves a folder without a success file.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/00000002-stopped")
    assert sinks.read_published(spark, path).count() == 5
    assert sinks.publish(spark.range(2), path).count() == 2 == sinks.read_published(spark, path).count()


def test_missing_factors_give_no_score(spark):
    factors = spark.createDataFrame([("user", 1, [1.0, 2.0]), ("item", 7, [3.0, 0.5])], "kind string, id int, features array<float>")
    pairs = spark.createDataFrame([(1, 7), (1, 8), (2, 7)], "user_id int, item_id int")
    assert {(r.user_id, r.item_id): r.prediction for r in score_pairs(pairs, factors).collect()} == {(1, 7): 4.0, (1, 8): None, (2, 7): None}


def test_lists_do_not_depend_on_chunks(spark):
    rnd = np.random.default_rng(3)
    vectors = lambda n: spark.createDataFrame([(i, rnd.integers(0, 3, 4).astype(float).tolist()) for i in range(n)], "id int, features array<float>")
    users, items = vectors(40), vectors(90)  # small whole numbers make many ties
    rated = spark.createDataFrame([(u, i) for u in range(40) for i in range(u)], "user_id int, item_id int")
    whole, parts = ({tuple(r) for r in top_items_for_users(users, items, rated, 6, size).select("user_id", "pos", "item_id", "score").collect()}
                    for size in (1 << 20, 500))
    assert whole == parts and len(whole) == 40 * 6


@pytest.mark.parametrize("k", [1, 2, 3, 5])
def test_dense_core_against_removing_one_by_one(spark, k):
    rnd = random.Random(k)
    rows = [("d", rnd.randrange(40), int(rnd.random() ** 2 * 30), 1.0) for _ in range(170)] + [("e", 1, 1, 0.0)] * 9
    pairs = {r[:3] for r in rows}
    while True:
        users, items = collections.Counter(p[:2] for p in pairs), collections.Counter((p[0], p[2]) for p in pairs)
        sparse = next((p for p in pairs if users[p[:2]] < k or items[p[0], p[2]] < k), None)
        if sparse is None:
            break
        pairs.remove(sparse)
    got = dense_core(spark.createDataFrame(rows, "dataset string, user_id int, item_id int, rating double"), k).collect()
    assert sorted(map(tuple, got)) == sorted(r for r in rows if r[:3] in pairs)


def test_calibrated_curve(spark):
    rows = [(0.1, 0.0), (0.2, 1.0), (0.3, 0.0), (0.3, 0.0), (0.5, 1.0), (0.7, 0.0), (0.9, 1.0)]
    curve = calibration.fit_curve(spark.createDataFrame(rows, "prediction double, rating double"))
    asked = spark.createDataFrame([(x,) for x in (-1.0, 0.1, 0.2, 0.3, 0.5, 0.7, 0.8, 0.9, 3.0)], "prediction double")
    got = [r.probability for r in calibration.with_probability(asked, curve).collect()]
    assert got == pytest.approx([0, 0, 1 / 3, 1 / 3, 0.5, 0.5, 0.75, 1, 1])
    assert calibration.fit_curve(spark.createDataFrame([], "prediction double, rating double")) is None


def test_calibration_job_laws(spark, scratch_dir):
    import os

    rows = model_jobs.calibrate_predictions(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), 0.7, f"{scratch_dir}/calibrated").toPandas()
    for _, mine in rows.groupby("dataset"):
        known = mine[mine.role == "calibration"]
        assert known.probability.mean() == pytest.approx(known.rating.mean())
        assert mine.sort_values("prediction").probability.diff().min() >= -1e-12
        assert mine.probability.between(known.probability.min(), known.probability.max()).all()
