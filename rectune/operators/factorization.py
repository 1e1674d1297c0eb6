"""Matrix factorization by alternating least squares (ALS).

Catalogues whose equations fit into a task are fitted by ``rectune.operators.alternating``, which moves no user factors
between rounds. Larger ones are left to ``pyspark.ml``, which sends every user's factor along in each round.

Explicit ALS minimises regularised squared error on observed ratings; implicit ALS fits binary
preference ``rating > 0`` with confidence ``1 + alpha * rating`` (Hu, Koren and Volinsky, 2008).
Seeds *and* block counts are fixed so a rerun repeats the factors. ALS does its own blocking and
shuffles, so inputs are not repartitioned first. Cold test pairs (user or item unseen in training)
give no prediction row.

Each named dataset is fitted by itself, so its factors depend on its own rows and settings only; the
independent jobs run concurrently from a small thread pool. The dataset list itself is tiny metadata.
Trials of other settings on the same rows are fitted together, which packs the rows and runs each round's job once for all.

Implicit fits see positive ratings only: others carry no preference and no extra confidence. For an id without
positive ratings the exact solution is the zero vector, which is added afterwards. (Such ids have no
regularisation, so at high ranks their equations would be singular.)
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rectune.functions.parsing import INT32_MAX, INT32_MIN
from rectune.operators import alternating
from rectune.session import checkpoint_dir


#: Trials that searches fit at once, and so lose at most if they are stopped.
TOGETHER = 4


@dataclass(frozen=True)
class AlsParams:
    """One trial's settings. The defaults are the tuning job's: rank 10, 50 iterations,
    lambda 0.01, alpha 0.01 (alpha only matters for implicit fits)."""

    rank: int = 10
    max_iter: int = 50
    reg_param: float = 0.01
    alpha: float = 0.01
    implicit: bool = False
    seed: int = 42
    num_user_blocks: int | None = None
    num_item_blocks: int | None = None
    checkpoint_interval: int = 10

    def with_(self, **kw) -> "AlsParams":
        return replace(self, **kw)

    def sized(self, n_ratings: int) -> "AlsParams":
        """These settings with block counts, where none are given, that suit the number of ratings.

        Other counts give slightly other factors, so they follow from the data, never from the cluster. Each block sends
        sums for all its items, so there are ten times as many blocks for a hundred times as many ratings.
        """
        blocks = min(1000, max(2, math.isqrt(n_ratings) // 200))
        return replace(self, num_user_blocks=self.num_user_blocks or blocks, num_item_blocks=self.num_item_blocks or blocks)


@dataclass
class Model:
    """User and item factors (``id``, ``features``) of one fit."""

    userFactors: DataFrame
    itemFactors: DataFrame

    def score(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with their ``prediction``; null where user or item wasn't trained."""
        users = self.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("_user"))
        items = self.itemFactors.select(F.col("id").alias("item_id"), F.col("features").alias("_item"))
        joined = pairs.join(items, "item_id", "left").join(users, "user_id", "left")
        return joined.select(*pairs.columns, dot(F.col("_user"), F.col("_item")).alias("prediction"))


def dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def fit_als(train: DataFrame, params: AlsParams = AlsParams(), user_col="user_id", item_col="item_id",
            rating_col="rating") -> Model:
    """Fit one ALS model on ``(user_id int, item_id int, rating double)`` rows.

    Empty input, NULL or NaN ratings and ids beyond 32 bits make the fit fail. Block
    counts left as ``None`` follow the number of ratings.
    """
    return fit_trials(train.select(F.col(user_col).alias("user_id"), F.col(item_col).alias("item_id"), F.col(rating_col).alias("rating")), [params])[0]


def fit_trials(train: DataFrame, trials: Sequence[AlsParams], scored: DataFrame | None = None) -> list[Model]:
    """A model like that of ``fit_als`` for each of ``trials``, which differ in rank, iterations, regularisation, alpha or seed only.

    If the models are used for nothing but to score the users in ``scored``, other users may be left without factors.
    """
    rows = train.select("user_id", "item_id", F.col("rating").cast("float").alias("rating"))
    usable = F.col("user_id").between(INT32_MIN, INT32_MAX) & F.col("item_id").between(INT32_MIN, INT32_MAX) & F.col("rating").isNotNull() & ~F.isnan("rating")
    most = alternating.most_items(max(p.rank for p in trials))
    found = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating") > 0).alias("liked"), F.count_if(F.coalesce(~usable, F.lit(True))).alias("bad"))
    items = found.limit(most + 1).collect()
    if not items:
        raise ValueError("no ratings to fit a model on")
    if len(items) > most:
        if len(trials) > 1:
            return [fit_trials(train, [p], scored)[0] for p in trials]
        params = trials[0]
        return [_fit_large_catalogue(rows, params if params.num_user_blocks and params.num_item_blocks else params.sized(rows.count()))]
    if any(r.bad for r in items):
        raise ValueError("ratings must be numbers, and ids 32-bit integers")
    items.sort(key=lambda r: r.item_id)
    terms = np.array([r.liked if trials[0].implicit else r.n for r in items], dtype=np.float64)
    sized = [p.sized(sum(r.n for r in items)) for p in trials]
    return [Model(*factors) for factors in alternating.fit(rows, np.array([r.item_id for r in items]), terms, sized, scored)]


def _fit_large_catalogue(ratings: DataFrame, params: AlsParams) -> Model:
    checkpoint_dir(ratings.sparkSession)
    als = ALS(
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        alpha=params.alpha,
        implicitPrefs=params.implicit,
        seed=params.seed,
        numUserBlocks=params.num_user_blocks,
        numItemBlocks=params.num_item_blocks,
        checkpointInterval=params.checkpoint_interval,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
    )
    model = als.fit(ratings)
    return Model(model.userFactors, model.itemFactors)


def predict(model: Model, pairs: DataFrame) -> DataFrame:
    """Score rows with the factor dot product; cold rows are dropped, other columns kept."""
    return model.score(pairs).where(F.col("prediction").isNotNull())


def dataset_names(df: DataFrame, col: str = "dataset") -> list[str]:
    """The distinct dataset names: a handful of strings, collected to plan per-dataset fits."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def run_parallel(tasks: Iterable[Callable[[], object]], max_workers: int = 2) -> list:
    """Run independent Spark jobs from a small thread pool, keeping the input order."""
    tasks = list(tasks)
    if max_workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


@dataclass
class Fitted:
    """Factors of one or more datasets (with a ``dataset`` column if named) and a scorer that drops cold rows."""

    user_factors: DataFrame
    item_factors: DataFrame
    predict: Callable[[DataFrame], DataFrame]

    def factors(self, dataset: str) -> tuple[DataFrame, DataFrame]:
        pick = F.col("dataset") == dataset
        return (self.user_factors.where(pick).drop("dataset"), self.item_factors.where(pick).drop("dataset"))


def fit_ratings(train: DataFrame, params: AlsParams) -> Fitted:
    """Fit the ``user_id, item_id, rating`` rows of one dataset."""
    return _fit_ratings(train, [params])[0]


def _fit_ratings(train: DataFrame, trials: Sequence[AlsParams], scored: DataFrame | None = None) -> list[Fitted]:
    if not trials[0].implicit:
        return [Fitted(m.userFactors, m.itemFactors, lambda pairs, m=m: predict(m, pairs)) for m in fit_trials(train, trials, scored)]
    positive = train.where(F.col("rating") > 0)
    models = [None] * len(trials) if positive.isEmpty() else fit_trials(positive, trials, scored)
    users = train.groupBy("user_id").agg(F.max(F.col("rating") > 0).alias("_user_fitted"))
    items = train.groupBy("item_id").agg(F.max(F.col("rating") > 0).alias("_item_fitted"))

    def with_zeros(factors: DataFrame | None, ids: DataFrame, rank: int) -> DataFrame:
        zeros = F.array_repeat(F.lit(0.0).cast("float"), rank)
        rest = ids.where(~F.col(ids.columns[1])).select(F.col(ids.columns[0]).cast("int").alias("id"), zeros.alias("features"))
        return factors.unionByName(rest) if factors is not None else rest

    def predict_warm(pairs: DataFrame, model: Model | None) -> DataFrame:
        warm = pairs.join(users, "user_id").join(items, "item_id")
        fitted = F.col("_user_fitted") & F.col("_item_fitted")
        scored = warm.where(~fitted).withColumn("prediction", F.lit(0.0))
        if model is not None:
            scored = scored.unionByName(predict(model, warm.where(fitted)))
        return scored.select(*pairs.columns, "prediction")

    return [Fitted(with_zeros(m and m.userFactors, users, p.rank), with_zeros(m and m.itemFactors, items, p.rank), lambda pairs, m=m: predict_warm(pairs, m))
            for m, p in zip(models, trials)]


def fit_datasets(train: DataFrame, params: AlsParams, datasets: Sequence[str], max_workers: int = 2, scored: DataFrame | None = None) -> Fitted:
    """Fit every named dataset of ``train`` (``dataset, user_id, item_id, rating``) by itself; for ``scored`` see ``fit_trials``."""
    return fit_dataset_trials(train, [params], datasets, max_workers, scored)[0]


def fit_dataset_trials(train: DataFrame, trials: Sequence[AlsParams], datasets: Sequence[str], max_workers: int = 2, scored: DataFrame | None = None) -> list[Fitted]:
    """``fit_datasets`` for each of ``trials``, those of a dataset together."""
    of = lambda df, d: df.where(F.col("dataset") == d)
    found = run_parallel([lambda d=d: _fit_ratings(of(train, d), trials, None if scored is None else of(scored, d)) for d in datasets], max_workers)

    def joined(fits: Sequence[Fitted]) -> Fitted:
        named = list(zip(datasets, fits))
        return Fitted(
            union_all([f.user_factors.select(F.lit(d).alias("dataset"), "id", "features") for d, f in named]),
            union_all([f.item_factors.select(F.lit(d).alias("dataset"), "id", "features") for d, f in named]),
            lambda pairs: union_all([f.predict(of(pairs, d)) for d, f in named]),
        )

    return [joined(fits) for fits in zip(*found)]


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
