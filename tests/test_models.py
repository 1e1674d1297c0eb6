"""Model and evaluator laws on small tables built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rectune.operators import metrics as M
from rectune.operators import sinks, splits
from rectune.operators.factorization import AlsParams, fit_als, predict
from rectune.operators.recommend import similar_items, top_items_for_users, top_users_for_items
from rectune.operators.ranking import ranking_metrics

RATINGS = "dataset string, user_id int, item_id int, rating double"


def _planted(spark, n_users=200, n_items=40):
    rows = [("p", u, i, 1.0 if u % 2 == i % 2 else 0.0) for u in range(1, n_users + 1) for i in range(1, n_items + 1)]
    return spark.createDataFrame(rows, RATINGS)


@pytest.fixture(scope="module")
def planted_model(spark):
    df = _planted(spark)
    return df, fit_als(df, AlsParams(rank=4, max_iter=10, reg_param=0.01, num_user_blocks=2, num_item_blocks=2))


def _factors(model, which):
    table = (model.userFactors if which == "user" else model.itemFactors).collect()
    return {r.id: np.array(r.features, dtype=np.float64) for r in table}


def test_explicit_user_factors_solve_normal_equations(planted_model):
    df, model = planted_model
    users, items = _factors(model, "user"), _factors(model, "item")
    rows = df.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r.item_id, r.rating))
    lam = 0.01
    for u, obs in list(by_user.items())[:25]:
        Y = np.array([items[i] for i, _ in obs])
        r = np.array([x for _, x in obs])
        A = Y.T @ Y + lam * len(obs) * np.eye(Y.shape[1])
        x = np.linalg.solve(A, Y.T @ r)
        assert np.allclose(x, users[u], rtol=1e-4, atol=1e-4)


def test_predictions_are_dot_products_and_cold_rows_drop(spark, planted_model):
    _, model = planted_model
    users, items = _factors(model, "user"), _factors(model, "item")
    pairs = spark.createDataFrame([("p", 1, 1, 1.0), ("p", 2, 3, 0.0), ("p", 999, 1, 1.0), ("p", 1, 999, 1.0)], RATINGS)
    got = predict(model, pairs).collect()
    assert sorted((r.user_id, r.item_id) for r in got) == [(1, 1), (2, 3)]
    for r in got:
        assert math.isclose(r.prediction, float(users[r.user_id] @ items[r.item_id]), rel_tol=1e-5, abs_tol=1e-6)


def test_implicit_user_factors_solve_weighted_equations(spark):
    df = _planted(spark, 60, 12)
    alpha, lam = 0.5, 0.05
    model = fit_als(df, AlsParams(rank=3, max_iter=10, reg_param=lam, alpha=alpha, implicit=True,
                                  num_user_blocks=2, num_item_blocks=2))
    users, items = _factors(model, "user"), _factors(model, "item")
    Y = np.array([items[i] for i in sorted(items)])
    ids = sorted(items)
    by_user = {}
    for r in df.collect():
        by_user.setdefault(r.user_id, []).append((r.item_id, r.rating))
    for u, obs in list(by_user.items())[:10]:
        Yu = np.array([items[i] for i, _ in obs])
        r = np.array([x for _, x in obs])
        n_pos = int((r > 0).sum())
        A = Y.T @ Y + Yu.T @ np.diag(alpha * r) @ Yu + lam * n_pos * np.eye(3)
        b = Yu.T @ ((1 + alpha * r) * (r > 0))
        assert np.allclose(np.linalg.solve(A, b), users[u], rtol=1e-3, atol=1e-4), ids


SCORED = [(1, 1, 1.0, 0.9), (1, 2, 1.0, 0.4), (2, 1, 1.0, 0.2), (2, 2, 1.0, 0.0),
          (3, 1, 1.0, -0.1), (3, 2, 0.0, 0.3), (4, 1, 0.0, 0.0), (4, 2, 0.0, -0.2)]


def test_metrics_fixture(spark):
    df = spark.createDataFrame(SCORED, "user_id int, item_id int, rating double, prediction double")
    row = M.classification_metrics(df).first()
    assert (row.tp, row.fp, row.fn, row.tn) == (3, 1, 2, 2)
    assert math.isclose(row.accuracy, 0.625) and math.isclose(row.precision, 0.75)
    assert math.isclose(row.recall, 0.6) and math.isclose(row.fallout, 1 / 3)
    assert math.isclose(row.specificity, 2 / 3) and math.isclose(row.f, 2 / 3)
    assert math.isclose(M.mean_squared_error(df).first().mse, 0.41875)
    only_fn = df.where("rating > 0 AND prediction <= 0")
    r = M.classification_metrics(only_fn).first()
    assert r.precision is None and r.fallout is None and r.specificity is None and r.f is None


def test_joined_predictions_are_sorted_before_they_are_repeated(spark):
    pairs = [("d", 2, 1)] * 3 + [("d", 1, 5)]
    actual = spark.createDataFrame([(*p, float(i == 0)) for i, p in enumerate(pairs)], RATINGS)
    predicted = spark.createDataFrame([(*p, 0.5) for p in pairs], "dataset string, user_id int, item_id int, prediction double")
    joined = M.join_predictions(actual, predicted)
    assert [tuple(r)[1:3] for r in joined.collect()] == [(1, 5)] + [(2, 1)] * 9
    assert joined.where("rating = 1").count() == 3
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan[: plan.index("Sort")]


def test_nan_rows_fall_through_confusion(spark):
    df = spark.createDataFrame([(1.0, float("nan")), (float("nan"), 1.0), (1.0, 1.0)], "rating double, prediction double")
    r = M.confusion_counts(df).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (1, 0, 0, 0)


@pytest.mark.parametrize("n,expected_folds,untested", [(12, 3, [9, 10, 11]), (13, 4, [12]), (15, 4, [12, 13, 14]), (7, 6, [6])])
def test_fold_table(spark, n, expected_folds, untested):
    df = spark.createDataFrame([("d", i, 1, f"f{i:03d}", 1) for i in range(n)],
                               "dataset string, user_id int, item_id int, file string, line_no long")
    rows = splits.assign_folds(df, 4).collect()
    assert len({r.fold for r in rows if r.fold is not None}) == expected_folds
    assert sorted(r.idx for r in rows if r.fold is None) == untested
    assert sorted(r.idx for r in rows) == list(range(n))


def test_too_few_rows_for_folds(spark):
    df = spark.createDataFrame([("d", i, 1, "f", i) for i in range(3)],
                               "dataset string, user_id int, item_id int, file string, line_no long")
    assert splits.assign_folds(df, 4).count() == 0


def test_row_index_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7919 % 5000).alias("k"))
    a = {(r.g, r.k): r.idx for r in splits.row_index(df, ["k"], ["g"], num_partitions=3).collect()}
    b = {(r.g, r.k): r.idx for r in splits.row_index(df.repartition(11), ["k"], ["g"], num_partitions=7).collect()}
    assert a == b
    for g in "012":
        ks = sorted(k for (gg, k) in a if gg == g)
        assert [a[(g, k)] for k in ks] == list(range(len(ks)))


def test_hash_split_keeps_pairs_together(spark):
    df = spark.createDataFrame([("d", u % 50, u % 7, 1.0) for u in range(2000)], RATINGS)
    parts = splits.hash_split(df, 0.5).groupBy("user_id", "item_id").agg(F.count_distinct("part").alias("n"))
    assert parts.where("n > 1").count() == 0


def test_metric_line_layout(spark):
    df = spark.createDataFrame(SCORED, "user_id int, item_id int, rating double, prediction double")
    rec = M.classification_metrics(df).select(
        F.lit(7).cast("long").alias("group_id"), F.lit(10).alias("rank"), F.lit(50).alias("max_iter"),
        F.lit(0.01).alias("reg_param"), F.lit(0.01).alias("alpha"), *M.METRIC_COLUMNS)
    line = sinks.metric_lines(rec).first().value
    assert line == "7, 10,50,0.0100,0.0100, 0.6250,0.7500,  0.6000,0.3333,0.6000,0.6667,0.6667"


def test_prediction_lines_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(SCORED, "user_id int, item_id int, rating double, prediction double")
    assert sinks.prediction_lines(df).first().value == "1\t1\t1.0\t0.9000"
    path = f"{scratch_dir}/pred_round_trip"
    sinks.write_predictions(df, path)
    back = sorted(tuple(r) for r in sinks.read_predictions(spark, path).collect())
    assert back == sorted(SCORED)


def test_recommendation_laws(spark, planted_model):
    df, model = planted_model
    rated = df.where("rating = 1.0 AND user_id <= 20").select("user_id", "item_id")
    recs = top_items_for_users(model.userFactors, model.itemFactors, rated, 5).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    seen = {(r.user_id, r.item_id) for r in rated.collect()}
    items = _factors(model, "item")
    users = _factors(model, "user")
    for u, rs in by_user.items():
        rs.sort(key=lambda r: r.pos)
        assert [r.pos for r in rs] == list(range(1, len(rs) + 1)) and len(rs) == 5
        assert all(a.score >= b.score for a, b in zip(rs, rs[1:]))
        assert not any((u, r.item_id) in seen for r in rs)
        cands = sorted(((-(users[u] @ items[i]), i) for i in items if (u, i) not in seen))[:5]
        assert [r.item_id for r in rs] == [i for _, i in cands]
    per_item = top_users_for_items(model.userFactors, model.itemFactors, rated, 7).collect()
    assert len(per_item) == 7 * len(items)
    sims = similar_items(model.itemFactors, 3).collect()
    unit = {i: v / np.linalg.norm(v) for i, v in items.items() if np.linalg.norm(v) > 0}
    for i, v in unit.items():
        brute = sorted(((-(v @ w), j) for j, w in unit.items() if j != i))[:3]
        got = sorted((r.pos, r.other_item_id) for r in sims if r.item_id == i)
        assert [j for _, j in got] == [j for _, j in brute]
    pair = {(r.item_id, r.other_item_id): r.similarity for r in sims}
    assert all(-1 - 1e-9 <= s <= 1 + 1e-9 for s in pair.values())
    for (a, b), s in pair.items():
        if (b, a) in pair:
            assert math.isclose(s, pair[(b, a)], abs_tol=1e-9)


def test_ranking_metrics_hand_worked(spark):
    recs = spark.createDataFrame([("d", 1, 1, 10), ("d", 1, 2, 11), ("d", 2, 1, 12)],
                                 "dataset string, user_id int, pos int, item_id int")
    rel = spark.createDataFrame([("d", 1, 11), ("d", 1, 13), ("d", 2, 12), ("d", 3, 99)],
                                "dataset string, user_id int, item_id int")
    r = ranking_metrics(recs, rel, 2).first()
    assert r.n_users == 3
    assert math.isclose(r.precision_at_2, (0.5 + 0.5 + 0) / 3)
    assert math.isclose(r.recall_at_2, (0.5 + 1 + 0) / 3)
    ndcg1 = (1 / math.log2(3)) / (1 + 1 / math.log2(3))
    assert math.isclose(r.ndcg_at_2, (ndcg1 + 1 + 0) / 3)


def test_explicit_fit_keeps_datasets_apart(spark):
    from rectune.operators.factorization import fit_datasets

    rows = [("a", u, i, 1.0 if u % 2 == i % 2 else 0.0) for u in range(1, 41) for i in range(1, 9)]
    rows += [("b", u, i, 1.0 if (u + i) % 3 == 0 else 0.0) for u in range(1, 31) for i in range(3, 12)]
    train = spark.createDataFrame(rows, RATINGS)
    params = AlsParams(rank=3, max_iter=10, reg_param=0.05, num_user_blocks=2, num_item_blocks=2)
    fitted = fit_datasets(train, params, ["a", "b"])
    for d in ("a", "b"):
        u_df, i_df = fitted.factors(d)
        users = {r.id: np.array(r.features, dtype=np.float64) for r in u_df.collect()}
        items = {r.id: np.array(r.features, dtype=np.float64) for r in i_df.collect()}
        mine = [r for r in rows if r[0] == d]
        assert set(users) == {r[1] for r in mine} and set(items) == {r[2] for r in mine}
        by_user = {}
        for _, u, i, x in mine:
            by_user.setdefault(u, []).append((i, x))
        for u, obs in by_user.items():
            Y = np.array([items[i] for i, _ in obs])
            r = np.array([x for _, x in obs])
            x = np.linalg.solve(Y.T @ Y + 0.05 * len(obs) * np.eye(3), Y.T @ r)
            assert np.allclose(x, users[u], rtol=1e-4, atol=1e-4)
    pairs = spark.createDataFrame([("a", 1, 1, 1.0), ("b", 1, 3, 0.0), ("a", 1, 11, 1.0), ("b", 99, 3, 1.0)], RATINGS)
    got = {(r.dataset, r.user_id, r.item_id): r.prediction for r in fitted.predict(pairs).collect()}
    assert set(got) == {("a", 1, 1), ("b", 1, 3)}


@pytest.mark.parametrize("n", [0, 1, 4, 5, 9, 13, 40])
def test_head_split_matches_brute_force(spark, n):
    # Made-up files of different sizes with gaps in their line numbers, split into tiny blocks.
    rows = [("d", f"f{f}", line, 1, 1, 1.0) for f, size in ((0, 4), (1, 7), (2, 9)) for line in range(2, 2 + 2 * size, 2)]
    rows += [("e", "g0", line, 1, 1, 1.0) for line in (5, 1, 3)]
    df = spark.createDataFrame(rows, "dataset string, file string, line_no long, user_id int, item_id int, rating double")
    got = {(r.dataset, r.file, r.line_no): r.part for r in splits.head_split(df, n, block_lines=3).collect()}
    want = {}
    for d in ("d", "e"):
        ordered = sorted((f, line) for dd, f, line, *_ in rows if dd == d)
        for i, (f, line) in enumerate(ordered):
            want[(d, f, line)] = "test" if i < n else "train"
    assert got == want


def test_factors_do_not_depend_on_other_datasets(spark):
    from rectune.operators.factorization import fit_datasets

    rows = [(d, u, i, float((u * i) % 3 == 0)) for d in ("a", "b") for u in range(1, 21) for i in range(1, 9 if d == "a" else 6)]
    train, params = spark.createDataFrame(rows, RATINGS).coalesce(1), AlsParams(rank=3, max_iter=5)
    both, alone = fit_datasets(train, params, ["a", "b"]), fit_datasets(train.where("dataset = 'b'"), params, ["b"])
    factors = [{r.id: list(r.features) for r in f.factors("b")[0].collect()} for f in (both, alone)]
    assert factors[0].keys() == factors[1].keys()
    assert all(np.allclose(factors[0][u], factors[1][u], atol=1e-5) for u in factors[0])


def test_implicit_fit_scores_ids_without_positive_ratings_as_zero(spark):
    from rectune.operators.factorization import fit_datasets

    rows = [("a", u, i, float(u % 2 == i % 2 and u != 5)) for u in range(1, 9) for i in range(1, 7)] + [("b", 1, 1, 0.0), ("b", 2, 1, 0.0)]
    # More factors than items: the equations of user 5 would be singular.
    fitted = fit_datasets(spark.createDataFrame(rows, RATINGS), AlsParams(rank=12, max_iter=5, implicit=True), ["a", "b"])
    pairs = spark.createDataFrame([("a", 5, 1, 0.0), ("a", 1, 3, 1.0), ("a", 99, 1, 1.0), ("b", 2, 1, 0.0)], RATINGS)
    got = {(r.dataset, r.user_id): r.prediction for r in fitted.predict(pairs).collect()}
    assert got.keys() == {("a", 5), ("a", 1), ("b", 2)}
    assert got["a", 5] == got["b", 2] == 0 and got["a", 1] > 0.5
    assert {r.id for r in fitted.factors("a")[0].collect()} == set(range(1, 9))
