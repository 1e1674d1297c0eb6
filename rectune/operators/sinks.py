"""Sinks for scored pairs and per-trial metric records.

* Predictions: one text folder per dataset and trial, lines ``user<TAB>item<TAB>actual<TAB>prediction``
  with the prediction to four decimals, in ascending (user, item) order. The global sort is a
  range shuffle, so part files are written in key order.
* Metrics: one record per dataset and trial, as a 12-field text line
  ``group, rank,iter,lambda,alpha, acc,prec,  rec,fall,sens,spec,f`` (four decimals, NaN where
  undefined) and as a Parquet row at full precision. A finished record stays as it is, so a rerun or a
  resumed search leaves finished trials alone.
* Published tables: every run writes a new version, which readers see once it is finished.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.operators.metrics import METRIC_COLUMNS

METRIC_LINE_FORMAT = "%d, %d,%d,%.4f,%.4f, %.4f,%.4f,  %.4f,%.4f,%.4f,%.4f,%.4f"


def prediction_lines(scored: DataFrame) -> DataFrame:
    """Key-sorted text lines of scored pairs."""
    return scored.orderBy("user_id", "item_id").select(
        F.concat_ws(
            "\t",
            F.col("user_id").cast("string"),
            F.col("item_id").cast("string"),
            F.col("rating").cast("double").cast("string"),
            F.format_string("%.4f", F.col("prediction").cast("double")),
        ).alias("value")
    )


def write_predictions(scored: DataFrame, path: str, mode: str = "overwrite") -> None:
    prediction_lines(scored).write.mode(mode).text(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Parse a predictions folder back into typed columns."""
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(
        parts[0].cast("int").alias("user_id"),
        parts[1].cast("int").alias("item_id"),
        parts[2].cast("double").alias("rating"),
        parts[3].cast("double").alias("prediction"),
    )


def metric_lines(records: DataFrame) -> DataFrame:
    """The 12-field text form of metric rows (group_id, rank, max_iter, reg_param, alpha, metrics)."""
    nan = F.lit(float("nan"))
    return records.select(
        F.format_string(
            METRIC_LINE_FORMAT,
            F.col("group_id").cast("long"),
            F.col("rank").cast("int"),
            F.col("max_iter").cast("int"),
            F.coalesce(F.col("reg_param").cast("double"), nan),
            F.coalesce(F.col("alpha").cast("double"), nan),
            *[F.coalesce(F.col(c).cast("double"), nan) for c in METRIC_COLUMNS],
        ).alias("value")
    )


def record_path(run_dir: str, kind: str, dataset: str, group_id: int) -> str:
    return f"{run_dir.rstrip('/')}/{kind}/{dataset}/{group_id}"


def write_metric_record(record: DataFrame, run_dir: str, dataset: str, group_id: int, replace: bool = False) -> None:
    """Write one trial's record, as text and last as Parquet. A complete one stays as it is, unless ``replace`` is set."""
    spark, result, text = record.sparkSession, *(record_path(run_dir, kind, dataset, group_id) for kind in ("results", "metrics"))
    if is_complete(spark, result) and not replace:
        return
    metric_lines(record).coalesce(1).write.mode("overwrite").text(text)
    record.coalesce(1).write.mode("overwrite").parquet(result)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to this folder has finished; one that was stopped leaves no success file."""
    return path_exists(spark, f"{path}/_SUCCESS")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_results(spark: SparkSession, run_dir: str) -> DataFrame:
    """All Parquet result rows of a run (the dataset and group_id are stored in the rows)."""
    return spark.read.parquet(f"{run_dir.rstrip('/')}/results/*/*")


def versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished versions of a published table, oldest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []
    return [n for n in names if is_complete(spark, f"{path.rstrip('/')}/{n}")]


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace a published table as a whole, and return it as read back.

    Each run writes a folder of its own, which takes over once it is finished: readers see the old rows or the new
    ones, never a part, also if a run is stopped. Older versions stay until their owner removes them.
    """
    spark = df.sparkSession
    last = versions(spark, path)
    name = f"{int(last[-1].split('-')[0]) + 1 if last else 1:08d}-{uuid.uuid4().hex}"
    df.write.parquet(f"{path.rstrip('/')}/{name}")
    return read_published(spark, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of a published table."""
    return spark.read.parquet(f"{path.rstrip('/')}/{versions(spark, path)[-1]}")
