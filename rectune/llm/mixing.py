"""Mixes sources to target weights: whole epochs first, then a weighted sample for the rest.

The sample is that of Efraimidis and Spirakis: each document draws an exponential key, divided by its quality, and
those with the smallest keys are taken until the source's words are used up. A source's share is a row in a small
plan (epochs and the last key taken), so texts never travel: whoever reads a document can tell its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.llm.common import GAP, documents
from rectune.operators.splits import row_index, running_total
from rectune.session import broadcast_if_small, materialize

#: Shares of sources in code point order, from the start again after the last one.
WEIGHTS = (1, 2, 3)


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    ends = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(ends) - F.length(F.regexp_replace(ends, "x", "")), F.lit(0)).cast("long")


def letter_quality(text: Column) -> Column:
    """Share of letters in a text without its white space, to the eighth power; 0.001 at least.

    Prose has few other characters. A text that is one fifth symbols is taken about a fifth as often.
    """
    letters, all_but_space = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")), F.length(F.regexp_replace(text, GAP, ""))
    return F.greatest(F.coalesce(F.pow(F.try_divide(letters, all_but_space), F.lit(8.0)), F.lit(0.0)), F.lit(0.001))


def sampling_keys(docs: DataFrame, size: Column, quality: Column, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` and ``key``, the exponential draw over ``quality``; the same for the same seed and doc_id."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 1) / F.lit(2.0**53)
    return docs.withColumns({"size": size, "key": -F.log(draw) / quality})


def _group(source: str = "source") -> Column:
    """A text that sorts sources by code point and null last, and is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(">"))


def cycled_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Add ``weight`` to a table with one row a source: ``weights`` in turn, null last."""
    numbered = row_index(sources.withColumn("_group", _group()), ["_group"]).drop("_group")
    return numbered.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("idx") % len(weights)).cast("int"))).drop("idx")


def source_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Add ``target`` to ``source``, ``source_size`` and ``weight``: each source's part of all words, by weight.

    No target is above ``most`` times its source's size; what that frees goes to the others by weight. So each
    target is ``level * weight`` or that bound, and the level rises until the targets use all words.
    """
    bound, level = most * F.col("source_size"), 0.0
    while True:
        full = level * F.col("weight") > bound
        left, weights = sources.agg(F.sum("source_size") - F.coalesce(F.sum(F.when(full, bound)), F.lit(0)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weights or left / weights <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(bound.cast("double"), level * F.col("weight")))
        level = left / weights


def plan_mixture(docs: DataFrame, weights: DataFrame | Sequence[float] = WEIGHTS, most: int = 3) -> DataFrame:
    """How much to take of each source: ``source``, ``source_size``, ``weight``, ``target``, ``epochs`` and ``last``.

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``key`` (see ``sampling_keys``). ``weights`` is a table of ``source`` and
    ``weight`` (sources without one weigh 0) or a sequence for ``cycled_weights``. Every document is taken ``epochs``
    times and once more up to the key ``last``: where taking one more document as a whole no longer brings the sum
    nearer to ``target``. Rows sharing ``doc_id`` and ``key`` are taken together.

    Sizes are summed before they are shuffled, and the keys of a source fill as many partitions as they need.
    """
    sources = materialize(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    if isinstance(weights, DataFrame):
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(0.0, ["weight"])
    else:
        sources = cycled_weights(sources, weights)
    plan = source_targets(materialize(sources), most)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    plan = materialize(plan.withColumn("epochs", epochs).withColumn("_group", _group()))
    part = plan.select("_group", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")).where("rest > 0")
    keys = docs.select(_group().alias("_group"), "key", "doc_id", "size").join(broadcast_if_small(part), "_group")
    ordered = running_total(keys, ["key", "doc_id"], "size", ["_group"])
    last = ordered.where(F.col("_cum") - F.col("size") / 2 < F.col("rest")).groupBy("_group").agg(F.max(F.struct("key", "doc_id")).alias("last"))
    return materialize(plan.join(last, "_group", "left").drop("_group"))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with ``copies``, the times that the mixture holds each document, and its source's ``source_size`` and ``target``."""
    found = plan.select(_group().alias("_group"), "source_size", "target", "epochs", "last")
    joined = docs.withColumn("_group", _group()).join(broadcast_if_small(found), "_group", "left")
    more = F.coalesce(F.struct("key", "doc_id") <= F.col("last"), F.lit(False)).cast("int")
    return joined.withColumn("copies", F.col("epochs") + more).drop("_group", "epochs", "last")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    docs = documents(spark, folder)
    keys = materialize(sampling_keys(docs, word_count(F.col("text")), letter_quality(F.col("text"))).select("doc_id", "source", "size", "key"))
    return with_copies(keys, plan_mixture(keys)).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
