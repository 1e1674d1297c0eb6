"""Saved factor tables: score pairs and bring players up to date without the model object that made them.

A factor table has ``kind`` (``user`` or ``item``), ``id`` and ``features``, and may have more columns that name where
the factors come from (dataset, trial).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rectune.operators.factorization import dot

#: Numbers that a task holds at once while it adds up the products of factors.
CELLS = 1 << 22


def factor_table(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """User and item factors (``id``, ``features`` and others) as one table with ``kind``."""
    return user_factors.select(F.lit("user").alias("kind"), "*").unionByName(item_factors.select(F.lit("item").alias("kind"), "*"))


def score_pairs(pairs: DataFrame, factors: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``prediction`` to ``pairs`` (``user_id``, ``item_id`` and others); null where a factor is missing.

    ``by`` are columns such as ``dataset`` that pairs and factors share.
    """
    def side(kind: str) -> DataFrame:
        return factors.where(F.col("kind") == kind).select(*by, F.col("id").alias(f"{kind}_id"), F.col("features").alias(f"_{kind}"))

    joined = pairs.join(side("item"), [*by, "item_id"], "left").join(side("user"), [*by, "user_id"], "left")
    return joined.select(*pairs.columns, dot(F.col("_user"), F.col("_item")).alias("prediction"))


def _solve(left: np.ndarray, right: np.ndarray, n: np.ndarray, reg_param: float) -> np.ndarray:
    """Solutions of ``(left + reg_param * n * I) x = right``, for many users at once."""
    return np.linalg.solve(left + reg_param * n[:, None, None] * np.eye(left.shape[1]), right[..., None])[..., 0]


def _solve_sorted(batches: Iterator[pd.DataFrame], reg_param: float) -> Iterator[pd.DataFrame]:
    """A factor for each user of rows sorted by user; sums of a user wait until the user's last row has come."""
    user, left, right, n = None, None, None, 0
    for df in batches:
        features = np.array(df["features"].tolist(), np.float64)
        step = max(1, CELLS // max(1, features.shape[-1]) ** 2)
        for start in range(0, len(df), step):
            x, r, ids = features[start : start + step], df["rating"].to_numpy()[start : start + step], df["user_id"].to_numpy()[start : start + step]
            first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            lefts = np.add.reduceat(x[:, :, None] * x[:, None, :], first)
            rights, counts, users = np.add.reduceat(x * r[:, None], first), np.diff(np.r_[first, len(ids)]).astype(float), ids[first]
            if user == users[0]:
                lefts[0] += left
                rights[0] += right
                counts[0] += n
            elif user is not None:
                lefts, rights = np.concatenate([left[None], lefts]), np.concatenate([right[None], rights])
                counts, users = np.r_[n, counts], np.r_[user, users]
            if len(users) > 1:
                yield pd.DataFrame({"id": users[:-1], "features": list(_solve(lefts[:-1], rights[:-1], counts[:-1], reg_param))})
            user, left, right, n = users[-1], lefts[-1], rights[-1], counts[-1]
    if user is not None:
        yield pd.DataFrame({"id": [user], "features": list(_solve(left[None], right[None], np.array([n]), reg_param))})


def solve_user_factors(ratings: DataFrame, item_factors: DataFrame, reg_param: float) -> DataFrame:
    """``id`` and ``features`` of every user in ``ratings``, given fixed item factors: one half-step of explicit ALS.

    ``ratings`` has ``user_id``, ``item_id`` and ``rating``, at most one row a pair, so a user has no more rows than there are
    items. Ratings of items without a factor don't count. A user's factor ``x`` solves
    ``(sum of y y' + reg_param * n * I) x = sum of rating * y`` over the factors ``y`` of the user's ``n`` items.
    """
    rows = ratings.join(item_factors.select(F.col("id").alias("item_id"), "features"), "item_id").select("user_id", "rating", "features")
    kind = ratings.schema["user_id"].dataType.simpleString()
    return rows.repartition("user_id").sortWithinPartitions("user_id").mapInPandas(lambda b: _solve_sorted(b, reg_param), f"id {kind}, features array<float>")
