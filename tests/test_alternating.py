"""Factors fitted by blocks of users: exact solutions for long and short lists, and sums that don't grow with the users."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rectune.operators import alternating
from rectune.operators.factorization import AlsParams, fit_als, fit_trials

RATINGS = "user_id int, item_id int, rating double"


def _rows(n_users, n_items=9):
    """Users with one to nine games, some pairs rated twice."""
    return [(u, i, float((u + i) % 3 == 0)) for u in range(n_users) for i in range(1 + u % n_items) for _ in range(1 + (u * i) % 2)]


@pytest.mark.parametrize("implicit", [False, True])
def test_every_user_solves_its_equation(spark, implicit):
    rows = [r for r in _rows(40) if r[2] or not implicit]
    alpha, reg = 0.5, 0.05
    model = fit_als(spark.createDataFrame(rows, RATINGS), AlsParams(rank=5, max_iter=4, reg_param=reg, alpha=alpha, implicit=implicit))
    users, items = [{r.id: np.array(r.features, float) for r in f.collect()} for f in (model.userFactors, model.itemFactors)]
    assert users.keys() == {r[0] for r in rows} and items.keys() == {r[1] for r in rows}
    every = np.array(list(items.values()))
    for user, found in users.items():
        y, r = np.array([items[i] for u, i, _ in rows if u == user]), np.array([x for u, _, x in rows if u == user])
        left = every.T @ every + alpha * (y.T * r) @ y if implicit else y.T @ y
        right = y.T @ (1 + alpha * r if implicit else r)
        assert np.allclose(np.linalg.solve(left + reg * len(r) * np.eye(5), right), found, rtol=1e-4, atol=1e-5)


def test_rounds_send_one_sum_an_item_however_many_users(monkeypatch):
    monkeypatch.setattr(alternating, "TaskContext", type("Task", (), {"get": classmethod(lambda c: c), "partitionId": staticmethod(lambda: 0)}))
    held = type("Held", (), {"value": np.ones((9, 3)) / 3})

    def sent(n_users):
        pairs = pd.DataFrame(_rows(n_users), columns=["user_id", "item_id", "target"]).groupby(["user_id", "item_id"], as_index=False).sum()
        pairs["terms"] = pairs["weight"] = 1.0
        packed = pd.concat(alternating._pack(iter([pairs]), np.arange(9)))
        blocks = pa.RecordBatch.from_pandas(packed.astype({"size": "int32"}), preserve_index=False)
        return sum(b.nbytes for b in alternating._item_sums(iter([blocks]), held, 0.01, False))

    assert sent(20) == sent(2000)


def test_large_catalogues_fit_as_well(spark, monkeypatch):
    ratings = spark.createDataFrame(_rows(60), RATINGS)
    params, error = AlsParams(rank=3, max_iter=15), F.avg((F.col("rating") - F.col("prediction")) ** 2)
    small = fit_als(ratings, params).score(ratings).agg(error).first()[0]
    monkeypatch.setattr(alternating, "MOST_CELLS", 1)
    large = fit_als(ratings, params).score(ratings).agg(error).first()[0]
    assert small == pytest.approx(large, abs=0.02)


@pytest.mark.parametrize("row", [(1, 1, None), (1, 1, float("nan")), (None, 1, 1.0)])
def test_unusable_ratings_fail(spark, row):
    with pytest.raises(ValueError):
        fit_als(spark.createDataFrame([(2, 1, 1.0), row], RATINGS))


def test_factors_do_not_need_arrow_conversion_of_tables(spark):
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        model = fit_als(spark.createDataFrame(_rows(12), RATINGS), AlsParams(rank=2, max_iter=1))
        assert {len(r.features) for r in model.itemFactors.collect()} == {2}
    finally:
        spark.conf.set(setting, before)


def test_directions_too_short_to_show_are_left_out():
    made = np.random.default_rng(1)
    long, short = made.standard_normal((9, 2)) @ made.standard_normal((2, 6)), made.standard_normal((9, 6)) * 1e-13
    factors, axes = alternating._shorten(long + short, np.eye(6))
    assert factors.shape == (9, 2)
    assert np.allclose(factors @ axes.T, long, atol=1e-11)
    assert alternating._shorten(short * 1e-60, np.eye(6))[0].shape == (9, 0)


@pytest.mark.parametrize("implicit", [False, True])
@pytest.mark.parametrize("reg", [0.05, 2.0])
def test_factors_are_those_of_all_directions(spark, monkeypatch, reg, implicit):
    ratings = spark.createDataFrame([r for r in _rows(40) if r[2] or not implicit], RATINGS)
    params = AlsParams(rank=12, max_iter=15, reg_param=reg, implicit=implicit)

    def found():
        model = fit_als(ratings, params)
        return [np.array([r.features for r in f.orderBy("id").collect()]) for f in (model.userFactors, model.itemFactors)]

    shortened = found()
    monkeypatch.setattr(alternating, "_shorten", lambda factors, axes: (factors, axes))
    for some, all_ in zip(shortened, found()):
        assert np.allclose(some, all_, rtol=1e-4, atol=1e-6)


@pytest.mark.parametrize("implicit", [False, True])
def test_trials_fitted_together_are_those_fitted_alone(spark, implicit):
    rows = [(*r[:2], r[2] or -1.0) for r in _rows(40)] if implicit else _rows(40)
    ratings = spark.createDataFrame(rows, RATINGS)
    trials = [AlsParams(rank=r, max_iter=n, reg_param=0.1, alpha=a, implicit=implicit) for r, n, a in ((2, 5, 0.5), (4, 3, 2.0))]
    for params, together in zip(trials, fit_trials(ratings, trials)):
        alone = fit_als(ratings, params)
        for a, b in ((alone.userFactors, together.userFactors), (alone.itemFactors, together.itemFactors)):
            a, b = [{r.id: r.features for r in f.collect()} for f in (a, b)]
            assert a.keys() == b.keys() and all(np.allclose(a[k], b[k], rtol=1e-5, atol=1e-6) for k in a)


def test_only_scored_users_get_factors_where_others_are_not_needed(spark):
    ratings = spark.createDataFrame(_rows(40), RATINGS)
    scored = spark.createDataFrame([(3, 1, 1.0), (17, 2, 0.0), (99, 1, 1.0), (None, 1, 1.0)], RATINGS)
    some, full = fit_trials(ratings, [AlsParams(rank=2, max_iter=2)], scored)[0], fit_als(ratings, AlsParams(rank=2, max_iter=2))
    assert {r.id for r in some.userFactors.collect()} == {3, 17}
    found = [sorted(m.score(scored.where("user_id < 50")).collect()) for m in (some, full)]
    assert found[0] == found[1]
