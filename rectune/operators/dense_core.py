"""The dense core of a rating table: what is left when sparse users and items are removed again and again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rectune.session import materialize


def dense_core(ratings: DataFrame, k: int = 5, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """``ratings`` of the largest set of pairs in which each user has ``k`` different items and each item ``k`` different users.

    Removing a user can leave an item with too few, and the other way round, so this goes on until nothing changes.
    Repeated rows of a pair count once and stay or go together. Only narrow pairs take part in the rounds, counts are
    combined before each shuffle, and every round is written to the checkpoint folder.
    """
    g = list(group_cols)
    pairs = materialize(ratings.select(*g, "user_id", "item_id").distinct())
    n = pairs.count()
    while True:
        for side in ("user_id", "item_id"):
            enough = pairs.groupBy(*g, side).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k).drop("_n")
            pairs = pairs.join(enough, [*g, side], "left_semi")
        pairs = materialize(pairs)
        left = pairs.count()
        if left == n:
            return ratings.join(pairs, [*g, "user_id", "item_id"], "left_semi")
        n = left
