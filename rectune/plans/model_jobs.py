"""Model jobs: fit factors, score holdouts and folds, recommend, and tune.

Ratings come from the spend export lines (accepted lines, bad-id lines left out), the engagement
export lines (graded), or the spend update feed (current snapshots). Every fit uses fixed seeds and
block counts; the defaults are rank 10, 50 iterations, lambda 0.01.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.operators import evaluation as EV
from rectune.operators import metrics as M
from rectune.operators import padding, sinks, splits, tuning
from rectune.operators.calibration import curve_corners, fit_curve, with_probability
from rectune.operators.factorization import (
    AlsParams,
    dataset_names,
    fit_datasets,
    run_parallel,
    union_all,
)
from rectune.operators.ranking import ranking_metrics
from rectune.operators.recommend import similar_items, top_items_for_users, top_users_for_items
from rectune.operators.spend import spend_ratings
from rectune.plans.engagement_jobs import graded_engagement
from rectune.plans.update_jobs import DEFAULT_CUTOFF, _ts, current_state
from rectune.operators.updates import snapshot_ratings
from rectune.session import output_dir
from rectune.sources import tables as T

DEFAULTS = AlsParams()


@contextmanager
def cached_sides(spark: SparkSession, tables: str, *sides: str):
    """Train and test ratings of every spend dataset, parsed once and cached for the job.

    Every model job reads its ratings several times (id ranges, fit, prediction, counts); the
    narrow parsed table is persisted for the job and released when it ends. If ``sides`` are named, only
    their lines are read and parsed.
    """
    lines = T.spend_lines(spark, tables)
    ratings = spend_ratings(lines.where(F.col("side").isin(*sides)) if sides else lines)
    ratings = ratings.select("dataset", "side", "file", "line_no", "user_id", "item_id", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield ratings.where(F.col("side") == "train"), ratings.where(F.col("side") == "test"), dataset_names(ratings)
    finally:
        ratings.unpersist()


def _small(df: DataFrame) -> DataFrame:
    """Materialise a summary of a few rows per dataset before its cached inputs are released."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write a result table and read it back, so it no longer depends on released caches."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _train_factors(spark, tables, params: AlsParams, job: str, out_dir):
    with cached_sides(spark, tables, "train") as (train, _, names):
        fitted = fit_datasets(train, params, names)
        out = output_dir(spark, job, out_dir, tables)
        table = fitted.user_factors.select("dataset", F.lit("user").alias("kind"), "id", "features").unionByName(
            fitted.item_factors.select("dataset", F.lit("item").alias("kind"), "id", "features")
        )
        table.write.mode("overwrite").partitionBy("dataset").parquet(f"{out}/factors")
    return spark.read.parquet(f"{out}/factors").select("dataset", "kind", "id", "features")


def train_explicit(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Explicit ALS factors per dataset (train side), saved as a factor table per dataset."""
    return _train_factors(spark, tables, DEFAULTS, "train_explicit", out_dir)


def train_implicit(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Implicit-preference ALS factors per dataset (confidence 1 + alpha * rating)."""
    return _train_factors(spark, tables, DEFAULTS.with_(implicit=True), "train_implicit", out_dir)


def predict_pairs(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Score each test line with its factors; cold lines give no row and are counted per dataset."""
    out = output_dir(spark, "predict_pairs", out_dir, tables)
    with cached_sides(spark, tables) as (train, test, names):
        scored = EV.score_holdout(train, test, DEFAULTS, names)
        scored = _stored(scored.select("dataset", "file", "line_no", "user_id", "item_id", "rating", "prediction"),
                         f"{out}/predictions")
        cold = test.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_test")).join(
            scored.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_scored")), "dataset", "left"
        ).select("dataset", (F.col("n_test") - F.coalesce(F.col("n_scored"), F.lit(0))).alias("n_cold"))
        cold.write.mode("overwrite").parquet(f"{out}/cold_counts")
    return scored


def evaluate_trial(spark: SparkSession, tables: str, params: AlsParams = DEFAULTS) -> DataFrame:
    """One trial per dataset: 0.1% hash holdout of the train side, fit, score, summarise."""
    with cached_sides(spark, tables, "train") as (train, _, names):
        split = splits.hash_split(train, 0.999, 42)
        fit_part, held = split.where(F.col("part") == "train"), split.where(F.col("part") == "test")
        _, summary = EV.evaluate_holdout(fit_part, held, params, names)
        return _small(summary.select("dataset", "n_test", "n_scored", "mse", "tp", "fp", "fn", "tn",
                                     "precision", "recall", "f"))


def evaluate_fixed_holdout(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Train on the whole train side, score the separate test side; write predictions and records."""
    run = output_dir(spark, "evaluate_fixed_holdout", out_dir, tables)
    with cached_sides(spark, tables) as (train, test, names):
        scored, summary = EV.evaluate_holdout(train, test, DEFAULTS, names)
        scored = scored.persist()
        for name in names:
            sinks.write_predictions(scored.where(F.col("dataset") == name), sinks.record_path(run, "predictions", name, 0))
        summary = _small(summary.select(
            "dataset", "n_test", "n_scored", "mse", "tp", "fp", "fn", "tn", *M.METRIC_COLUMNS
        ))
        scored.unpersist()
    record = summary.select(
        "*",
        F.lit(0).cast("long").alias("group_id"),
        F.lit(DEFAULTS.rank).alias("rank"),
        F.lit(DEFAULTS.max_iter).alias("max_iter"),
        F.lit(DEFAULTS.reg_param).alias("reg_param"),
        F.lit(DEFAULTS.alpha).alias("alpha"),
    )
    for name in names:
        sinks.write_metric_record(record.where(F.col("dataset") == name), run, name, 0, replace=True)
    return summary


def _fold_rows(summary: DataFrame) -> DataFrame:
    return summary.select("dataset", "fold", "n_test", "n_scored", "mse", "tp", "fp", "fn", "tn")


def _run_folds(spark, folded, fold_ids, train_for, max_workers: int = 3) -> DataFrame:
    """Fit and score each (dataset, fold) from a small thread pool; collect the tiny summaries."""

    def one(d: str, k: int):
        in_fold = F.col("fold").eqNullSafe(F.lit(k))
        d_test = folded.where((F.col("dataset") == d) & in_fold)
        d_train = train_for(d, in_fold)
        scored = EV.score_holdout(d_train, d_test, DEFAULTS, [d], max_workers=1)
        return _fold_rows(EV.summarize(d_test, scored).withColumn("fold", F.lit(k).cast("int"))).collect()

    rows = [r for batch in run_parallel([lambda d=d, k=k: one(d, k) for d, k in fold_ids], max_workers) for r in batch]
    schema = "dataset string, fold int, n_test long, n_scored long, mse double, tp long, fp long, fn long, tn long"
    return spark.createDataFrame(rows, schema)


def cross_validate_augmented(spark: SparkSession, tables: str, n_folds: int = 4) -> DataFrame:
    """Fold the test side; fold k trains on train side plus the test rows outside fold k.

    Duplicates are kept. The last block of the fold numbering is never tested (see
    ``splits.assign_folds``); the fold number is recorded with every row.
    """
    with cached_sides(spark, tables) as (train, test, names):
        folded = splits.assign_folds(test, n_folds).persist()
        fold_ids = sorted((r.dataset, r.fold) for r in folded.where("fold IS NOT NULL").select("dataset", "fold").distinct().collect())
        cols = ["dataset", "user_id", "item_id", "rating"]

        def train_for(d, in_fold):
            rest = folded.where((F.col("dataset") == d) & ~in_fold).select(*cols)
            return train.where(F.col("dataset") == d).select(*cols).unionByName(rest)

        out = _run_folds(spark, folded, fold_ids, train_for)
        folded.unpersist()
    return out


def cross_validate_within(
    spark: SparkSession, tables: str, n_folds: int = 1000, test_times: int = 1
) -> DataFrame:
    """Fold the test side and train only on its other rows, for the first ``test_times`` folds."""
    with cached_sides(spark, tables, "test") as (_, test, names):
        folded = splits.assign_folds(test, n_folds).persist()
        fold_ids = sorted((r.dataset, r.fold) for r in folded.where(F.col("fold") < test_times)
                          .select("dataset", "fold").distinct().collect())

        def train_for(d, in_fold):
            return folded.where((F.col("dataset") == d) & ~in_fold)

        out = _run_folds(spark, folded, fold_ids, train_for)
        folded.unpersist()
    return out


def head_holdout_evaluation(spark: SparkSession, tables: str, n: int = 3000) -> DataFrame:
    """Test on the first ``n`` train-side ratings of each dataset, train on the rest (disjoint)."""
    with cached_sides(spark, tables, "train") as (train, _, names):
        split = splits.head_split(train, n).persist(StorageLevel.MEMORY_AND_DISK)
        scored = EV.score_holdout(split.where("part = 'train'"), split.where("part = 'test'"), DEFAULTS, names)
        out = _small(EV.summarize(split.where("part = 'test'"), scored, names=names).select(
            "dataset", "n_test", "n_scored", "mse", "tp", "fp", "fn", "tn"
        ))
        split.unpersist()
        return out


def padded_holdout_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Fixed holdout with 220 sentinel users added to train (every game) and test (game 90).

    A dataset with a real user in the sentinel range, on either side, fails and has no row.
    """
    with cached_sides(spark, tables) as (train, test, names):
        collisions = padding.sentinel_collisions(train.unionByName(test)).select("dataset").distinct()
        names = sorted(set(names) - {r.dataset for r in collisions.collect()})
        if not names:
            return spark.createDataFrame([], "dataset string, n_test long, n_scored long, mse double, tp long, fp long, fn long, tn long")
        train, test = train.where(F.col("dataset").isin(names)), test.where(F.col("dataset").isin(names))
        p_train, p_test = padding.pad_train(train), padding.pad_test(test)
        scored = EV.score_holdout(p_train, p_test, DEFAULTS, names)
        return _small(EV.summarize(p_test, scored, names=names).select("dataset", "n_test", "n_scored", "mse", "tp", "fp", "fn", "tn"))


def evaluate_time_holdout(spark: SparkSession, tables: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Train on current ratings whose latest update precedes ``cutoff``; score the later pairs."""
    state = current_state(spark, tables, ("update_id", "saving", "updated_at"))
    rated = snapshot_ratings(state).select(F.lit("updates").alias("dataset"), "user_id", "item_id", "rating", "updated_at").persist()
    late = F.col("updated_at") >= _ts(cutoff)
    train, test = rated.where(~late), rated.where(late)
    scored = EV.score_holdout(train, test, DEFAULTS, ["updates"])
    n_train = train.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_train"))
    out = _small(n_train.join(EV.summarize(test, scored, names=["updates"]), "dataset", "right").select(
        F.coalesce("n_train", F.lit(0)).alias("n_train"),
        "n_test", "n_scored", "mse", "tp", "fp", "fn", "tn"
    ))
    rated.unpersist()
    return out


def calibrate_predictions(spark: SparkSession, tables: str, train_weight: float = 0.9, out_dir: str | None = None) -> DataFrame:
    """Probability of a positive rating for held-out train rows and all test rows, from a curve over the model's scores.

    Each dataset's curve is fitted on train-side rows that its model hasn't seen, and written to ``curves``.
    """
    out = output_dir(spark, "calibrate_predictions", out_dir, tables)
    with cached_sides(spark, tables) as (train, test, names):
        split = splits.hash_split(train, train_weight, 42)
        rest = split.where("part = 'test'").select("dataset", "file", "line_no", F.lit("calibration").alias("role"), "user_id", "item_id", "rating")
        rest = rest.unionByName(test.select("dataset", "file", "line_no", F.lit("test").alias("role"), "user_id", "item_id", "rating"))
        scored = EV.score_holdout(split.where("part = 'train'"), rest, DEFAULTS, names).persist()
        curves = {d: fit_curve(scored.where((F.col("dataset") == d) & (F.col("role") == "calibration"))) for d in names}
        corners = [curve_corners(spark, c).select(F.lit(d).alias("dataset"), "*") for d, c in curves.items()]
        union_all(corners).write.mode("overwrite").parquet(f"{out}/curves")
        rows = union_all([with_probability(scored.where(F.col("dataset") == d), c) for d, c in curves.items()])
        rows = _stored(rows.select("dataset", "file", "line_no", "role", "rating", "prediction", "probability"), f"{out}/probabilities")
        scored.unpersist()
    return rows


# --- recommendations -------------------------------------------------------------------------------

def recommend_top_games(spark: SparkSession, tables: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """For every player with training ratings, the ``k`` best-scoring games they have not rated."""
    with cached_sides(spark, tables, "train") as (train, _, names):
        fitted = fit_datasets(train, DEFAULTS, names)
        frames = []
        for d in names:
            users, items = fitted.factors(d)
            recs = top_items_for_users(users, items, train.where(F.col("dataset") == d), k)
            frames.append(recs.withColumn("dataset", F.lit(d)))
        out = union_all(frames).select("dataset", "user_id", "pos", "item_id", "score")
        return _stored(out, f"{output_dir(spark, 'recommend_top_games', out_dir, tables)}/recommendations")


def recommend_players_for_game(spark: SparkSession, tables: str, k: int = 100, out_dir: str | None = None) -> DataFrame:
    """For every catalogue game with factors, the ``k`` best-scoring players without a rating for it."""
    catalogue = T.games(spark, tables).select(F.col("game_id").cast("int").alias("id"))
    with cached_sides(spark, tables, "train") as (train, _, names):
        fitted = fit_datasets(train, DEFAULTS, names)
        frames = []
        for d in names:
            users, items = fitted.factors(d)
            recs = top_users_for_items(users, items.join(catalogue, "id", "left_semi"),
                                       train.where(F.col("dataset") == d), k)
            frames.append(recs.withColumn("dataset", F.lit(d)))
        out = union_all(frames).select("dataset", "item_id", "pos", "user_id", "score")
        return _stored(out, f"{output_dir(spark, 'recommend_players_for_game', out_dir, tables)}/recommendations")


def similar_games(spark: SparkSession, tables: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """For every game with factors, the ``k`` other games with the most similar factor vectors."""
    with cached_sides(spark, tables, "train") as (train, _, names):
        fitted = fit_datasets(train, DEFAULTS, names)
        frames = [similar_items(fitted.factors(d)[1], k).withColumn("dataset", F.lit(d)) for d in names]
        out = union_all(frames).select("dataset", "item_id", "pos", "other_item_id", "similarity")
        return _stored(out, f"{output_dir(spark, 'similar_games', out_dir, tables)}/similar")


# --- tuning ---------------------------------------------------------------------------------------------

def _holdout_parts(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = splits.hash_split(train, 0.999, 42)
    cols = ["dataset", "user_id", "item_id", "rating"]
    return split.where("part = 'train'").select(*cols), split.where("part = 'test'").select(*cols)


def tune_spend_recommender(
    spark: SparkSession, tables: str, max_trials: int = 4, out_dir: str | None = None, max_new_trials: int | None = None
) -> DataFrame:
    """Explicit grid trials per spend dataset on one 0.1% hash holdout; records every trial."""
    trials = tuning.trials_of(tuning.parameter_grid(spark, max_trials))
    run = output_dir(spark, "tune_spend_recommender", out_dir, tables)
    with cached_sides(spark, tables, "train") as (train, _, names):
        fit_part, held = _holdout_parts(train)
        return tuning.run_search(fit_part, held, trials, names, run, max_new_trials=max_new_trials)


def tune_implicit_recommender(spark: SparkSession, tables: str, max_trials: int = 4, out_dir: str | None = None) -> DataFrame:
    """Implicit grid trials (rank x lambda x alpha) per spend dataset on the 0.1% hash holdout."""
    trials = tuning.trials_of(tuning.parameter_grid(spark, max_trials, implicit=True))
    run = output_dir(spark, "tune_implicit_recommender", out_dir, tables)
    with cached_sides(spark, tables, "train") as (train, _, names):
        fit_part, held = _holdout_parts(train)
        res = tuning.run_search(fit_part, held, trials, names, run, implicit=True, write_predictions=False)
    return res.select("dataset", "group_id", "rank", "max_iter", "reg_param", "alpha",
                      "n_test", "n_scored", "mse", "tp", "fp", "fn", "tn")


def tune_engagement_recommender(spark: SparkSession, tables: str, max_trials: int = 4, out_dir: str | None = None) -> DataFrame:
    """Explicit grid trials on graded engagement ratings of every passing dataset."""
    graded, _ = graded_engagement(T.engagement_lines(spark, tables))
    graded = graded.select("dataset", "user_id", "item_id", "rating")
    names = dataset_names(graded)
    fit_part, held = _holdout_parts(graded)
    trials = tuning.trials_of(tuning.parameter_grid(spark, max_trials))
    run = output_dir(spark, "tune_engagement_recommender", out_dir, tables)
    res = tuning.run_search(fit_part, held, trials, names, run, write_predictions=False)
    return res.select("dataset", "group_id", "rank", "max_iter", "reg_param",
                      "n_test", "n_scored", "mse", "tp", "fp", "fn", "tn")


def best_trial_per_dataset(spark: SparkSession, tables: str, max_trials: int = 4, out_dir: str | None = None) -> DataFrame:
    """Each dataset's winning trial of a spend tuning run: lowest mse, ties to the smaller group id."""
    results = tune_spend_recommender(spark, tables, max_trials, out_dir)
    return tuning.best_trials(results)


def resume_parameter_search(
    spark: SparkSession, tables: str, max_trials: int = 4, stop_after: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Run a search that stops after ``stop_after`` evaluations, then restart it to completion.

    Trials recorded by the first run are kept as they are; the restart runs only the missing ones.
    ``first_run`` tells which records came from the stopped run.
    """
    run = output_dir(spark, "resume_parameter_search", out_dir, tables)
    tune_spend_recommender(spark, tables, max_trials, run, max_new_trials=stop_after)
    first = sinks.read_results(spark, run).select("dataset", "group_id").withColumn("first_run", F.lit(True))
    first = spark.createDataFrame(first.collect(), first.schema)
    final = tune_spend_recommender(spark, tables, max_trials, run)
    return final.join(first, ["dataset", "group_id"], "left").withColumn(
        "first_run", F.coalesce(F.col("first_run"), F.lit(False))
    )


def ranking_quality(spark: SparkSession, tables: str, k: int = 10, params: AlsParams = DEFAULTS) -> DataFrame:
    """Precision, recall and NDCG at ``k`` of the factor model's top-k lists, next to a popularity ranking.

    Users are those with a positive test line. The model ranks every game the user has not rated
    on the train side by factor score; the popularity baseline ranks the same candidates by the
    game's positive share on the train side (ties to the smaller game id). Both lists come from the
    same top-k operator, the baseline as rank-1 factors (user 1.0, game = positive share).
    """
    with cached_sides(spark, tables) as (train, test, names):
        relevant = test.where(F.col("rating") > 0).select("dataset", "user_id", "item_id")
        fitted = fit_datasets(train, params, names)
        share = train.groupBy("dataset", F.col("item_id").alias("id")).agg(F.avg("rating").alias("_s"))
        frames = []
        for d in names:
            rated = train.where(F.col("dataset") == d)
            users, items = fitted.factors(d)
            model_recs = top_items_for_users(users, items, rated, k)
            pop_items = share.where(F.col("dataset") == d).select("id", F.array(F.col("_s").cast("float")).alias("features"))
            pop_users = rated.select(F.col("user_id").alias("id")).distinct().select(
                "id", F.array(F.lit(1.0).cast("float")).alias("features"))
            pop_recs = top_items_for_users(pop_users, pop_items, rated, k)
            mine = relevant.where(F.col("dataset") == d)
            model_label = "als_implicit" if params.implicit else "als"
            for label, recs in ((model_label, model_recs), ("popularity", pop_recs)):
                scored = ranking_metrics(recs.withColumn("dataset", F.lit(d)), mine, k)
                frames.append(scored.withColumn("model", F.lit(label)))
        out = union_all(frames).select("dataset", "model", "n_users", f"precision_at_{k}", f"recall_at_{k}", f"ndcg_at_{k}")
        return _small(out)


def implicit_ranking_quality(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """``ranking_quality`` for implicit-preference factors (confidence 1 + alpha * rating).

    Implicit models are judged by the order of their lists, not by squared error on 0/1 labels.
    """
    return ranking_quality(spark, tables, k, DEFAULTS.with_(implicit=True))
