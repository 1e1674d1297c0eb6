"""Readers for the Parquet input tables.

Every job takes the folder that holds the tables as an argument and reads ``<folder>/<name>.parquet``.
Reading lazily with an explicit column list lets Catalyst prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SPEND_LINES = "spend_lines"
ENGAGEMENT_LINES = "engagement_lines"
SPEND_UPDATES = "spend_updates"
PLAYERS = "players"
GAMES = "games"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; ``columns`` restricts the scan to what the job needs."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def spend_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SPEND_LINES, ["dataset", "side", "file", "line_no", "value"])


def engagement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ENGAGEMENT_LINES, ["dataset", "file", "line_no", "value"])


def spend_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SPEND_UPDATES)


def games(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GAMES)


def players(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PLAYERS)
