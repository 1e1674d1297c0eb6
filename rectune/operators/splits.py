"""Holdouts, samples and folds.

* Hash splits and samples draw ``u`` from the md5 of ``seed:user:item`` (see
  ``rectune.functions.hashing``): reproducible, independent of partitioning, and every line of a
  pair lands on the same side.
* Positional splits (head holdout, folds) need a total order and a global row number. ``row_index``
  computes it without a single-task window: range-partition by the order, number rows inside each
  partition, and add per-partition offsets from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rectune.functions.hashing import pair_draw
from rectune.session import materialize


def hash_split(
    ratings: DataFrame,
    train_weight: float = 0.999,
    seed: int = 42,
    part_col: str = "part",
    user_col: str = "user_id",
    item_col: str = "item_id",
) -> DataFrame:
    """Tag each row ``train`` or ``test``: test when the pair's draw is ``>= train_weight``."""
    u = pair_draw(user_col, item_col, seed)
    return ratings.withColumn(part_col, F.when(u >= F.lit(train_weight), "test").otherwise("train"))


def hash_sample(
    ratings: DataFrame, fraction: float, seed: int = 42, user_col: str = "user_id", item_col: str = "item_id"
) -> DataFrame:
    """Keep pairs whose draw is below ``fraction``; larger fractions give supersets."""
    return ratings.where(pair_draw(user_col, item_col, seed) < F.lit(fraction))


def row_index(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    index_col: str = "idx",
    count_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows from 0 in ``order_cols`` order, restarting for every group.

    The order must be total. Rows are range-partitioned on ``group_cols + order_cols`` and sorted
    inside each partition; the partitioned table is checkpointed so that the sampled range bounds
    cannot change between the count and the numbering. A table with one row per (partition, group)
    -- its size is bounded by the partition count plus the group count -- gives each slice its
    offset, and is broadcast back. ``count_col`` optionally adds the group's row count.
    """
    spark = df.sparkSession
    keys = list(group_cols) + list(order_cols)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    g = list(group_cols)
    slices = tagged.groupBy("_pid", *g).agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.partitionBy(*g).orderBy("_pid") if g else Window.orderBy("_pid")
    slices = slices.withColumn("_offset", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    cols = ["_pid", *g, "_offset", "_first"]
    if count_col:
        total = Window.partitionBy(*g) if g else Window.partitionBy()
        slices = slices.withColumn(count_col, F.sum("_n").over(total))
        cols.append(count_col)
    out = tagged.join(F.broadcast(slices.select(*cols)), ["_pid", *g])
    out = out.withColumn(
        index_col, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mono") - F.col("_first")
    )
    return out.drop("_pid", "_mono", "_offset", "_first")


def running_total(
    df: DataFrame,
    order_cols: Sequence[str],
    weight_col: str,
    group_cols: Sequence[str] = (),
    total_col: str = "_cum",
    num_partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sum of ``weight_col`` in ``order_cols`` order, restarting per group.

    Like ``row_index``: range-partition and checkpoint, sum each (partition, group) slice, turn
    the slice sums into offsets (a table bounded by partitions plus groups), and add them to a
    running sum taken inside each slice. No window ever spans more than one range partition.
    """
    spark = df.sparkSession
    keys = list(group_cols) + list(order_cols)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()))
    g = list(group_cols)
    slices = tagged.groupBy("_pid", *g).agg(F.sum(weight_col).alias("_slice"))
    w = Window.partitionBy(*g) if g else Window.partitionBy()
    slices = slices.withColumn(
        "_offset", F.coalesce(F.sum("_slice").over(w.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    inside = Window.partitionBy("_pid", *g).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.withColumn("_in", F.sum(weight_col).over(inside)).join(
        F.broadcast(slices.select("_pid", *g, "_offset")), ["_pid", *g]
    )
    return out.withColumn(total_col, F.col("_offset") + F.col("_in")).drop("_pid", "_in", "_offset")


def head_split(
    ratings: DataFrame,
    n: int = 3000,
    file_col: str = "file",
    line_col: str = "line_no",
    group_cols: Sequence[str] = ("dataset",),
    part_col: str = "part",
    block_lines: int = 4096,
) -> DataFrame:
    """The first ``n`` rows of each group in (file, line) order are ``test``, the rest ``train``.

    The two sides are disjoint. Only the cut point is computed, never a full ordering: row counts
    per file (one row per file) show which files lie wholly inside the head and which file holds
    the cut; inside that file, counts per block of ``block_lines`` line numbers find the block, and
    only that block (at most ``block_lines`` rows) is ranked. ``(file, line)`` must be unique.
    """
    g = list(group_cols)
    per_file = ratings.groupBy(*g, file_col).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*g).orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    # Rows still needed from each file: all of them, some of them (the cut file) or none.
    need = per_file.withColumn("_need", F.least(F.col("_c"), F.greatest(F.lit(n) - F.col("_before"), F.lit(0))))
    whole = need.where(F.col("_need") == F.col("_c")).select(*g, file_col, F.lit(True).alias("_whole"))
    cut_files = need.where((F.col("_need") > 0) & (F.col("_need") < F.col("_c"))).select(*g, file_col, "_need")
    block = F.floor(F.col(line_col) / block_lines)
    in_cut = ratings.join(cut_files, [*g, file_col], "left_semi")
    blocks = in_cut.groupBy(*g, file_col, block.alias("_block")).agg(F.count(F.lit(1)).alias("_bc"))
    upto = Window.partitionBy(*g, file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.withColumn("_cum", F.sum("_bc").over(upto)).join(cut_files, [*g, file_col])
    cut_block = blocks.where((F.col("_cum") - F.col("_bc") < F.col("_need")) & (F.col("_cum") >= F.col("_need"))).select(
        *g, file_col, "_block", (F.col("_need") - (F.col("_cum") - F.col("_bc"))).alias("_rank")
    )
    rows = in_cut.withColumn("_block", block).join(cut_block, [*g, file_col, "_block"])
    ranked = rows.withColumn("_r", F.row_number().over(Window.partitionBy(*g, file_col, "_block").orderBy(line_col)))
    cutoff = ranked.where(F.col("_r") == F.col("_rank")).select(*g, file_col, F.col(line_col).alias("_last"))
    tagged = ratings.join(whole, [*g, file_col], "left").join(cutoff, [*g, file_col], "left")
    head = F.col("_whole").isNotNull() | (F.col("_last").isNotNull() & (F.col(line_col) <= F.col("_last")))
    return tagged.withColumn(part_col, F.when(head, "test").otherwise("train")).drop("_whole", "_last")


def assign_folds(
    ratings: DataFrame,
    n_folds: int = 4,
    order_cols: Sequence[str] = ("user_id", "item_id", "file", "line_no"),
    group_cols: Sequence[str] = ("dataset",),
    cover_all: bool = False,
) -> DataFrame:
    """Add ``idx`` (0-based position) and ``fold`` to every row.

    Default: blocks of ``b = floor(N / n_folds)`` rows; row ``idx`` is in fold ``idx div b`` when
    ``idx < (ceil(N / b) - 1) * b``, else in no fold (NULL). This is the block-stepping fold
    loop whose last block is never tested: ``n - 1`` folds when ``n`` divides ``N``, more than ``n`` when the
    remainder exceeds ``b``. Groups with ``N < n_folds`` give no rows.

    ``cover_all=True``: ``fold = floor(idx * n_folds / N)``, never NULL, sizes differ by at most one.
    """
    indexed = row_index(ratings, order_cols, group_cols, index_col="idx", count_col="_n")
    idx, total = F.col("idx"), F.col("_n")
    if cover_all:
        fold = F.floor(idx * n_folds / total).cast("int")
        return indexed.withColumn("fold", fold).drop("_n")
    return indexed.where(total >= n_folds).withColumn("fold", block_fold(idx, total, n_folds)).drop("_n")


def block_fold(idx: Column, total: Column, n_folds: int) -> Column:
    """Fold of row ``idx`` of ``total`` in blocks of ``floor(total / n_folds)``; NULL in the last block, or with fewer rows than folds."""
    b = F.floor(total / n_folds)
    last = (F.ceil(F.try_divide(total, b)) - 1) * b
    return F.when(idx < last, F.floor(F.try_divide(idx, b))).cast("int")


def block_folds(total: int, n_folds: int) -> int:
    """How many folds ``block_fold`` makes of ``total`` rows."""
    b = total // n_folds
    return -(-total // b) - 1 if b else 0
