"""Helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.session import materialize
from rectune.sources.tables import read_table

#: What separates words: space and the ASCII control characters tab to carriage return.
SPACE = " \t\n\x0b\f\r"
#: The same as a Java and Python regular expression.
GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def document_key(docs: DataFrame) -> Column:
    """Identity of a document row: its id and a hash of its text.

    As a struct it also compares equal where the id is null, and it keeps rows apart that share an
    id but not a text. Rows equal in both are the same document and get the same result.
    """
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"))


def ascii_lower(c: Column) -> Column:
    return F.translate(c, UPPER, LOWER)


_SEPARATOR = re.compile(rb"[\x20\x09-\x0D]")
_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240131).integers(0, 2**64, 256, np.uint64)
_VALUES[list(SPACE.encode())] = 0
#: 0 for each separator byte, else 1.
_IN_WORD = bytes(b not in SPACE.encode() for b in range(256))
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _powers(n: int, base: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, modulo 2 ** 64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words in order, A-Z counted as a-z; none for null.

    A word's hash is a polynomial in its bytes. Sums over the whole text give all of them at once, in chunks of
    about a million bytes that end between words.
    """
    raw, out, start = text.encode().lower() if text else b"", [], 0
    while start < len(raw):
        cut = _SEPARATOR.search(raw, start + _CHUNK)
        end = cut.start() if cut else len(raw)
        part = np.frombuffer(raw, np.uint8, end - start, start)
        size = 1 << max(12, (end - start).bit_length())
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * _powers(size, _BASE)[: len(part)], out=sums[1:])
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = np.frombuffer(raw[start:end].translate(_IN_WORD), np.int8)
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        value = (sums[last] - sums[first]) * _powers(size, _INVERSE)[first]
        value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        out.append(value ^ value >> np.uint64(32))
        start = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, in order; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


#: Edges of a graph that share a partition.
EDGES = 20_000


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components: every ``node`` with the smallest node it can reach as ``label``.

    ``edges`` is a written table with columns ``a`` and ``b``, both found in ``nodes``. Each round hands labels over all
    edges and then follows labels of labels, so the number of rounds grows with the logarithm of
    the longest path. Every round is written to the checkpoint folder, in as many partitions as the number of edges
    needs: rounds are many, and a file for each of the session's shuffle partitions would outweigh a small graph.
    """
    partitions = edges.count() // EDGES + 1
    written = lambda df: materialize(df.coalesce(partitions))
    both = written(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    touched = both.select(F.col("a").alias("node")).distinct()
    labels = written(touched.withColumn("label", F.col("node")))
    while True:
        heard = both.join(labels, both["a"] == labels["node"]).select(F.col("b").alias("node"), "label")
        lowest = written(labels.unionByName(heard).groupBy("node").agg(F.min("label").alias("label")))
        of_label = lowest.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = written(lowest.join(of_label, "label").select("node", F.col("further").alias("label")))
        old = labels.withColumnRenamed("label", "old")
        if new.join(old, "node").where(F.col("old") != F.col("label")).isEmpty():
            break
        labels = new
    return nodes.select("node").join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


#: Bits of the filters that tasks get to leave rows out early: a fixed size, whatever the input.
FILTER = 1 << 22


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """Packed bits, set at every value of the one 64-bit column, modulo ``FILTER``. Few bits stay unset if values are many."""
    name = hashes.columns[0]
    places = hashes.select(F.col(name).bitwiseAND(F.lit(FILTER - 1)).cast("int").alias(name)).distinct().toPandas()[name]
    flags = np.zeros(FILTER, bool)
    flags[places.to_numpy(np.int64)] = True
    return np.packbits(flags)


def slices(texts: list, most: int) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``most`` characters; a longer text is a run of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t is not None else 0
        if size and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)
