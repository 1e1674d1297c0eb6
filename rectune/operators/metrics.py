"""Error and classification metrics of scored ratings.

Every metric is one ``groupBy(...).agg(...)`` over scored rows, so many folds, trials or games are
scored in a single pass with a map-side partial aggregate. A value is *positive* when it is
strictly above its threshold (0 by default) and not NaN; a row with NaN in either column falls
through every confusion case. Ratios whose divisor is 0 are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ("accuracy", "precision", "recall", "fallout", "sensitivity", "specificity", "f")
COUNT_COLUMNS = ("tp", "fp", "fn", "tn")


def _positive(c: Column, threshold: float) -> Column:
    return ~F.isnan(c) & (c > F.lit(threshold))


def _negative(c: Column, threshold: float) -> Column:
    return ~F.isnan(c) & (c <= F.lit(threshold))


def confusion_aggs(
    label_col: str = "rating",
    pred_col: str = "prediction",
    label_threshold: float = 0.0,
    pred_threshold: float = 0.0,
) -> list[Column]:
    """The four confusion counts as aggregate expressions, for use inside a larger ``agg``."""
    label, pred = F.col(label_col).cast("double"), F.col(pred_col).cast("double")
    lp, ln = _positive(label, label_threshold), _negative(label, label_threshold)
    pp, pn = _positive(pred, pred_threshold), _negative(pred, pred_threshold)
    return [
        F.count_if(lp & pp).alias("tp"),
        F.count_if(ln & pp).alias("fp"),
        F.count_if(lp & pn).alias("fn"),
        F.count_if(ln & pn).alias("tn"),
    ]


def squared_error_agg(label_col: str = "rating", pred_col: str = "prediction") -> Column:
    diff = F.col(label_col).cast("double") - F.col(pred_col).cast("double")
    return F.avg(diff * diff).alias("mse")


def confusion_counts(scored: DataFrame, group_cols: Sequence[str] = (), **kw) -> DataFrame:
    return scored.groupBy(*group_cols).agg(*confusion_aggs(**kw))


def mean_squared_error(
    scored: DataFrame, group_cols: Sequence[str] = (), label_col: str = "rating", pred_col: str = "prediction"
) -> DataFrame:
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"), squared_error_agg(label_col, pred_col)
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def precision_col() -> Column:
    return safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def recall_col() -> Column:
    return safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def f_col(p: Column, r: Column) -> Column:
    """``2PR / (P + R)``; undefined (NULL) when either is NULL or both are 0."""
    return F.when(p.isNotNull() & r.isNotNull() & ((p + r) != 0), 2 * p * r / (p + r))


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, fallout, sensitivity, specificity and f to count rows."""
    tp, fp, fn, tn = (F.col(c) for c in COUNT_COLUMNS)
    total = tp + fp + fn + tn
    p, r = precision_col(), recall_col()
    return counts.select(
        "*",
        safe_ratio(tp + tn, total).alias("accuracy"),
        p.alias("precision"),
        r.alias("recall"),
        safe_ratio(fp, fp + tn).alias("fallout"),
        r.alias("sensitivity"),
        safe_ratio(tn, fp + tn).alias("specificity"),
        f_col(p, r).alias("f"),
    )


def classification_metrics(scored: DataFrame, group_cols: Sequence[str] = (), **kw) -> DataFrame:
    """Counts and the seven ratios, one row per group."""
    return with_classification_metrics(confusion_counts(scored, group_cols, **kw))


def evaluation_summary(
    scored: DataFrame, group_cols: Sequence[str] = (), label_col: str = "rating", pred_col: str = "prediction"
) -> DataFrame:
    """``n_scored``, ``mse`` and the confusion counts of scored rows, in one aggregation."""
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_scored"),
        squared_error_agg(label_col, pred_col),
        *confusion_aggs(label_col, pred_col),
    )


def threshold_sweep(
    scored: DataFrame,
    thresholds: Sequence[float],
    group_cols: Sequence[str] = (),
    label_col: str = "rating",
    pred_col: str = "prediction",
) -> DataFrame:
    """Confusion counts, precision and recall at each prediction threshold.

    The thresholds are unrolled into one aggregation (a fixed, small list), so the scored rows are
    read once however many thresholds there are.
    """
    aggs = []
    for i, t in enumerate(thresholds):
        for name, c in zip(COUNT_COLUMNS, confusion_aggs(label_col, pred_col, 0.0, float(t))):
            aggs.append(c.alias(f"{name}_{i}"))
    wide = scored.groupBy(*group_cols).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(float(t)).alias("threshold"),
                    *[F.col(f"{c}_{i}").alias(c) for c in COUNT_COLUMNS],
                )
                for i, t in enumerate(thresholds)
            ]
        )
    )
    long = wide.select(*group_cols, rows.alias("_t")).select(*group_cols, "_t.*")
    return long.select("*", precision_col().alias("precision"), recall_col().alias("recall"))


def join_predictions(actual: DataFrame, predicted: DataFrame, keys: Sequence[str] = ("dataset", "user_id", "item_id")) -> DataFrame:
    """Inner equi-join of actual and predicted ratings on ``keys``, sorted by the keys.

    This is a plain join: a key present ``k`` times on both sides gives ``k * k`` rows. Scoring
    jobs take the label straight from the scored rows instead. Equal rows are joined and sorted once, with their number,
    and repeated afterwards, so that no task has to hold or sort the ``k * k`` rows of a frequent pair.
    """
    left = actual.groupBy(*actual.columns).agg(F.count(F.lit(1)).alias("_n_actual"))
    right = predicted.groupBy(*predicted.columns).agg(F.count(F.lit(1)).alias("_n_predicted"))
    rows = left.join(right, list(keys), "inner").orderBy(*keys)
    columns = [c for c in rows.columns if c not in ("_n_actual", "_n_predicted")]
    for count in ("_n_actual", "_n_predicted"):
        rows = rows.select("*", F.explode(F.sequence(F.lit(1).cast("long"), count)).alias(f"{count}_copy"))
    return rows.select(*columns)


ACTIVITY_BUCKETS = ((0, 0, "0"), (1, 1, "1"), (2, 4, "2-4"), (5, 9, "5-9"), (10, None, "10+"))


def activity_bucket(count: Column) -> Column:
    """Label a training-line count with its bucket: 0, 1, 2-4, 5-9 or 10+."""
    expr = None
    for lo, hi, label in ACTIVITY_BUCKETS:
        cond = count >= lo if hi is None else count.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def error_by_activity(
    train: DataFrame, scored: DataFrame, group_cols: Sequence[str] = ("dataset",),
    label_col: str = "rating", pred_col: str = "prediction",
) -> DataFrame:
    """Error of scored rows broken down by how many training lines their user has."""
    g = list(group_cols)
    counts = train.groupBy(*g, "user_id").agg(F.count(F.lit(1)).alias("_c"))
    tagged = scored.join(counts, [*g, "user_id"], "left").withColumn(
        "bucket", activity_bucket(F.coalesce(F.col("_c"), F.lit(0)))
    )
    return mean_squared_error(tagged, [*g, "bucket"], label_col, pred_col)
