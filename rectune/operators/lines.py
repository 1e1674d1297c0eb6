"""Positional line operators: headers, leading rows and digit-only filters.

Export files are tables of ``(file, line_no, value)``; "first line" means smallest ``line_no``
within a file. Per-file facts (first line, file order) are computed by aggregating to one row
per file and joining back, never by a window over a whole file: a single file may hold a large
share of all lines, and a window would put it in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rectune.functions.parsing import only_digits
from rectune.session import broadcast_if_small


def first_lines(lines: DataFrame, file_col: str = "file", order_col: str = "line_no") -> DataFrame:
    """One row per file: the file and its smallest line number."""
    return lines.groupBy(file_col).agg(F.min(order_col).alias(order_col))


def drop_header(lines: DataFrame, file_col: str = "file", order_col: str = "line_no") -> DataFrame:
    """Remove the first line of every file by position, whatever it holds."""
    firsts = broadcast_if_small(first_lines(lines, file_col, order_col))
    return lines.join(firsts, [file_col, order_col], "left_anti").select(*lines.columns)


def number_files(lines: DataFrame, group_cols: list[str], file_col: str = "file") -> DataFrame:
    """One row per file: ``file_idx`` numbers files from 0 in path (byte) order within each group.

    The window runs over the file list, one row per file, not over lines.
    """
    files = lines.select(*group_cols, file_col).distinct()
    w = Window.partitionBy(*group_cols).orderBy(file_col)
    return files.withColumn("file_idx", F.row_number().over(w) - 1)


def drop_leading_rows(
    lines: DataFrame,
    num: int = 3000,
    group_cols: tuple[str, ...] = ("dataset", "side"),
    file_col: str = "file",
    order_col: str = "line_no",
) -> DataFrame:
    """Drop the first line of each of the first ``num + 1`` files of every group.

    Files are numbered 0, 1, 2... in path order within a group; files numbered up to ``num`` lose
    their smallest ``line_no``, later files keep every line.
    """
    group = list(group_cols)
    firsts = (
        lines.groupBy(*group, file_col)
        .agg(F.min(order_col).alias(order_col))
        .join(number_files(lines, group, file_col), group + [file_col])
        .where(F.col("file_idx") <= num)
        .select(*group, file_col, order_col)
    )
    return lines.join(broadcast_if_small(firsts), group + [file_col, order_col], "left_anti").select(*lines.columns)


def drop_repeated_header(
    lines: DataFrame,
    group_col: str = "dataset",
    file_col: str = "file",
    order_col: str = "line_no",
    value_col: str = "value",
) -> DataFrame:
    """Remove every line equal to the group's header.

    The header of a group is the value at ``line_no`` 1 of its first file in path order. The
    header table has one row per group and is broadcast.
    """
    first_file = lines.groupBy(group_col).agg(F.min(file_col).alias(file_col))
    headers = (
        lines.where(F.col(order_col) == 1)
        .join(first_file, [group_col, file_col])
        .groupBy(group_col)
        .agg(F.min(value_col).alias("_header"))
    )
    return (
        lines.join(F.broadcast(headers), group_col, "left")
        .where(F.col("_header").isNull() | (F.col(value_col) != F.col("_header")))
        .drop("_header")
    )


def filter_numeric(lines: DataFrame, value_col: str = "value", fields: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Keep lines whose chosen comma fields hold only decimal digits (any script; empty passes)."""
    parts = F.split(F.col(value_col), ",", -1)
    cond = F.size(parts) >= max(fields) + 1
    for i in fields:
        cond = cond & only_digits(F.get(parts, i))
    return lines.where(cond)
