"""Merkle manifest of a dataset: one hash tree over each group's documents, and one over the groups' roots.

Leaves stand in doc_id order, yet documents are never sorted: compressed bitmaps of the ids with counts of the bits
before them tell each document's place. Blocks of neighbouring places then shrink to one node each, again and again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rectune.llm.common import documents
from rectune.operators.splits import row_index, running_total
from rectune.session import broadcast_if_small, materialize

#: Levels of the tree that one shuffle works out: blocks of 2 to this power neighbouring nodes shrink to one.
HEIGHT = 12
#: Ids that share a word of 64 bits, and a container of 1,024 such words, as powers of two.
WORD, CONTAINER = 6, 16
LEAF = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of values as text: each with its length in bytes before it, or ``-`` for null."""
    as_text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in as_text]), 256)


def _places_by_bitmap(leaves: DataFrame) -> DataFrame | None:
    """``leaves`` with ``at``, the number of smaller ids in their ``tree``; None if ids are null or repeat.

    Ids become words of 64 bits. Counting the bits before each word takes one row a word, and a running total only
    one a container, so a dense range of ids costs a fraction of its documents.
    """
    word, container = F.shiftright("doc_id", WORD), F.shiftright("doc_id", CONTAINER)
    bit = F.pmod("doc_id", F.lit(1 << WORD)).cast("int")
    shifted = lambda c, by: F.call_function("shiftleft", c, by)
    words = leaves.groupBy("tree", container.alias("container"), word.alias("word")).agg(
        F.bit_or(shifted(F.lit(1).cast("long"), bit)).alias("bits"), F.count("*").alias("rows"))
    words = materialize(words.withColumn("n", F.bit_count("bits").cast("long")))
    if not words.where("bits is null or rows > n").isEmpty():
        return None
    containers = running_total(words.groupBy("tree", "container").agg(F.sum("n").alias("n")), ["container"], "n", ["tree"])
    before = Window.partitionBy("tree", "container").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    inside = words.select("tree", "container", "word", "bits", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("inside"))
    directory = inside.join(containers.select("tree", "container", (F.col("_cum") - F.col("n")).alias("before")), ["tree", "container"])
    upto = F.bit_count(shifted(F.col("bits"), (1 << WORD) - 1 - bit))  # bits of smaller ids and the id's own
    placed = leaves.withColumns({"container": container, "word": word}).join(directory, ["tree", "container", "word"])
    return placed.select(*leaves.columns, (F.col("before") + F.col("inside") + upto - 1).alias("at"))


def with_places(leaves: DataFrame) -> DataFrame:
    """Add ``at``, each leaf's place in its ``tree`` by doc_id, from 0.

    Where ids are null or repeat, a distributed sort numbers the leaves instead: null first, equal ids by leaf.
    """
    placed = _places_by_bitmap(leaves)
    return row_index(leaves, ["doc_id", "leaf"], ["tree"], "at") if placed is None else placed


def _levels(nodes: list[str], n: int, height: int) -> list[list[str]]:
    """Levels over neighbouring nodes of a tree of ``n``: up to its root, or ``height`` of them if the tree is larger."""
    levels = [nodes]
    while len(nodes) > 1 or n > 1 << height and len(levels) <= height:
        nodes = [sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def _top(block: pd.DataFrame, height: int) -> pd.DataFrame:
    """The one node that a block shrinks to."""
    n = int(block["n"].iloc[0])
    top = _levels(block.sort_values("at")["leaf"].tolist(), n, height)[-1][0]
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "at": block["block"].iloc[0], "n": -(-n >> height), "leaf": top})


def _steps(block: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    """Each node's steps inside its block, followed by those of the block."""
    block, above = block.sort_values("at"), above.iloc[0]
    levels, further = _levels(block["leaf"].tolist(), int(block["n"].iloc[0]), height)[:-1], above["steps"].tolist()
    steps = []
    for i in range(len(block)):
        own = []
        for level in levels:
            own.append(level[i - 1] + "|" if i % 2 else "|" + level[i + 1] if i + 1 < len(level) else "|")
            i //= 2
        steps.append(own + further)
    return block.drop(columns="block").assign(steps=steps, subroot=above["subroot"], root=above["root"])


def _prove(nodes: DataFrame, height: int, prove_roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``steps``, ``subroot`` and ``root`` to ``nodes`` (``tree``, ``at``, ``n``, ``leaf`` and others); ``n`` is the tree's number of nodes.

    ``prove_roots`` does so for the trees' roots.
    """
    if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
        return prove_roots(nodes)
    blocks = nodes.withColumn("block", F.shiftright("at", height))
    tops = blocks.select("tree", "block", "at", "n", "leaf").groupBy("tree", "block").applyInPandas(lambda b: _top(b, height), "tree string, at long, n long, leaf string")
    above = _prove(materialize(tops), height, prove_roots).select("tree", F.col("at").alias("block"), "steps", "subroot", "root")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(
        lambda b, a: _steps(b, a, height), f"{fields}, steps array<string>, subroot string, root string")


def _last_root(roots: DataFrame) -> DataFrame:
    return roots.withColumns({"steps": F.array().cast("array<string>"), "subroot": F.col("leaf"), "root": F.col("leaf")})


def _among_groups(roots: DataFrame, height: int) -> DataFrame:
    """The groups' roots as leaves of one more tree."""
    roots = materialize(roots)
    ordered = row_index(roots.select(F.col("tree").alias("name"), "leaf"), ["name"], [], "at", "n").withColumn("tree", F.lit(""))
    found = materialize(_prove(ordered, height, _last_root).select(F.col("name").alias("tree"), "steps", "root"))
    return roots.join(broadcast_if_small(found), "tree").withColumn("subroot", F.col("leaf"))


def merkle_proofs(leaves: DataFrame, group: str, keep: Sequence[str] = (), height: int = HEIGHT) -> DataFrame:
    """``doc_id``, ``leaf`` and the (simple) columns ``keep`` of all ``leaves``, with ``subroot``, ``root`` and ``steps``, the way from leaf to root.

    The leaves of each value of ``group`` stand in doc_id order, the groups' roots in order of their names, null first.
    Every two neighbours become the digest of their joined hexadecimal digests, an odd last one that of itself, until
    one is left. A step is the text to digest next, with ``|`` in the place of the digest so far. Each shuffle works out ``height`` levels.
    """
    named = materialize(leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), "doc_id", "leaf", *keep))
    sizes = materialize(named.groupBy("tree").agg(F.count("*").alias("n")))
    carried = ["doc_id", *keep]  # as text, since pandas would turn numbers into floating point where some are null
    nodes = with_places(named).withColumns({c: F.col(c).cast("string") for c in carried})
    proofs = _prove(materialize(nodes.join(broadcast_if_small(sizes), "tree")), height, lambda roots: _among_groups(roots, height))
    doc_id, *kept = [F.col(c).cast(leaves.schema[c].dataType).alias(c) for c in carried]
    return proofs.select(doc_id, "leaf", *kept, "subroot", "root", "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf digest and its steps lead to."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit("|"), digest), 256))


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of all digests that the steps add."""
    return F.sha2(F.replace(F.array_join(steps, ""), F.lit("|"), F.lit("")), 256)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and way to the root of its dataset, checked against some documents that were tampered with.

    Where 7 divides the CRC-32 of the id, the leaf is worked out again with a length that is wrong by one.
    """
    docs = documents(spark, folder)
    wrong = leaf_digest([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in LEAF])
    leaves = docs.select("doc_id", "lang", leaf_digest([F.col(c) for c in LEAF]).alias("leaf"),
                         F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, wrong).alias("altered"))
    root = folded(F.coalesce("altered", "leaf"), F.col("steps"))
    return merkle_proofs(leaves, "lang", ["altered"]).select(
        "doc_id", "leaf", "subroot", "root", siblings_digest(F.col("steps")).alias("proof_sha256"), root.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
