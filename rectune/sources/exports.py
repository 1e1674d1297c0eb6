"""Raw export files as ``(file, line_no, value)`` tables.

Exports arrive as text files on any Hadoop file system. Spark's text reader splits large files
into blocks that are read by different tasks, so line numbers are rebuilt without funnelling a
file through one task: each row carries its file path, the byte offset of its block and its
position in the scan; a table with one row per (file, block) turns block row counts into line
offsets, and every line gets ``offset + position within the block + 1``.

Only ``\\n`` ends a line, so a carriage return before it stays part of the value, as do trailing
commas: the parsers decide what they mean. Hadoop's line reader drops a UTF-8 byte-order mark at
the very start of a file (a mark inside a file stays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rectune.session import materialize


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of the text files under ``path`` with its file path and 1-based line number."""
    paths = [path] if isinstance(path, str) else list(path)
    scanned = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    scanned = materialize(scanned)
    blocks = scanned.groupBy("file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    lines = scanned.join(blocks.select("file", "_block", "_offset", "_first"), ["file", "_block"])
    return lines.select(
        "file", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"), "value"
    )


def read_spend_exports(spark: SparkSession, dataset: str, train_path: str, test_path: str) -> DataFrame:
    """A named dataset's train and test export files as spend lines (``dataset, side, file, line_no, value``)."""
    train = read_lines(spark, train_path).select(F.lit(dataset).alias("dataset"), F.lit("train").alias("side"), "*")
    test = read_lines(spark, test_path).select(F.lit(dataset).alias("dataset"), F.lit("test").alias("side"), "*")
    return train.unionByName(test)
