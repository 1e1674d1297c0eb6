"""Removes lines that many documents share, by streaming over sorted line hashes."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType

from rectune.llm.common import SPACE, document_key, documents, slices
from rectune.session import materialize

_SPACE = SPACE.encode()
#: Characters of text whose lines are in memory together; a longer text is by itself.
SLICE = 1 << 22


def pack_bits(flags: np.ndarray) -> bytes:
    return zlib.compress(np.packbits(flags).tobytes(), 1)


def _long_lines(min_chars: int):
    """One row a document and distinct long line: hash of the line's key, and where the line stands."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            for start, end in slices(df["text"].tolist(), SLICE):
                out: list[tuple] = []
                for doc, doc_id, text in df[["doc", "doc_id", "text"]].iloc[start:end].itertuples(index=False):
                    if text is None or len(text) < min_chars:
                        continue
                    lines, at = text.encode().lower().split(b"\n"), {}
                    for i, line in enumerate(lines):
                        key = line.strip(_SPACE)
                        if len(key) >= min_chars and len(key.decode()) >= min_chars:
                            at.setdefault(xxhash.xxh3_128_digest(key), []).append(i)
                    out += [(key, doc_id, doc, len(lines), places) for key, places in at.items()]
                yield pd.DataFrame(out, columns=["key", "doc_id", "doc", "n_lines", "places"])
    return run


def _runs(frames: Iterator[pd.DataFrame], enough: int) -> Iterator[list]:
    """[key, first document, last document, documents up to ``enough``] of each run of equal keys."""
    run = None
    for df in frames:
        for key, doc_id in zip(df["key"], df["doc_id"]):
            if run is None or key != run[0]:
                if run:
                    yield run
                run = [key, doc_id, doc_id, 1]
            elif doc_id != run[2]:
                run[2], run[3] = doc_id, min(enough, run[3] + 1)
    if run:
        yield run


def _edges(enough: int):
    """The first and the last run of a partition."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        for last in _runs(frames, enough):
            first = first or list(last)
        if last:
            yield pd.DataFrame([(TaskContext.get().partitionId(), *first[:2], first[3], last[0], last[1], last[3])],
                               columns=["part", "first_key", "first_doc", "first_n", "key", "doc", "n"])
    return run


def _around(edges: list, enough: int) -> dict[int, tuple]:
    """For each partition: what precedes its first run (key, first document, documents) and how many documents follow its last."""
    before, after, carry = {}, {}, None
    for e in edges:
        before[e.part] = carry if carry and carry[0] == e.first_key else None
        whole = e.first_key == e.key
        carry = (e.key, before[e.part][1], min(enough, carry[2] + e.n)) if whole and before[e.part] else (e.key, e.doc, e.n)
    carry = (None, 0)
    for e in reversed(edges):
        after[e.part] = carry[1] if carry[0] == e.key else 0
        carry = (e.first_key, min(enough, e.first_n + (after[e.part] if e.first_key == e.key else 0)))
    return {e.part: (before[e.part], after[e.part]) for e in edges}


def _repeats(around: dict[int, tuple], enough: int):
    """Rows of keys in ``enough`` documents, but for each key's first document.

    A row waits until its run is known to be long enough, so at most ``enough`` documents wait at a time.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, following = around.get(TaskContext.get().partitionId(), (None, 0))
        key, top, n = before or (None, None, 0)
        last, waiting = None, []
        for df in frames:
            out = []
            for row in zip(df["key"], df["doc_id"], df["doc"], df["n_lines"], df["places"]):
                if row[0] != key:
                    key, top, n, last, waiting = row[0], row[1], 0, None, []
                if row[1] != last or n == 0:
                    last, n = row[1], n + 1
                if row[1] != top:
                    waiting.append(row[2:])
                if n >= enough:
                    out += waiting
                    waiting = []
            yield pd.DataFrame(out, columns=["doc", "n_lines", "places"])
        if n + following >= enough:
            yield pd.DataFrame(waiting, columns=["doc", "n_lines", "places"])
    return run


@F.pandas_udf(BinaryType())
def _keep_bitmap(n_lines: pd.Series, places: pd.Series) -> pd.Series:
    def pack(n: int, gone: np.ndarray) -> bytes:
        keep = np.ones(n, bool)
        keep[gone] = False
        return pack_bits(keep)
    return pd.Series([pack(n, p) for n, p in zip(n_lines, places)])


def shared_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines to keep, for documents that lose some: ``doc``, ``n_lines``, ``n_dropped``, ``keep``.

    A line's key is the line without surrounding white space and with A-Z in lower case. Keys of at least
    ``min_chars`` characters found in ``min_docs`` documents or more stay only in the document with the
    largest id. ``keep`` is a compressed bitmap over the lines; texts don't travel.

    Hashes of the keys are range-partitioned together with the document id, largest first, so that a line
    found everywhere fills several partitions. Each task streams over its sorted rows; the driver only
    learns the first and last key of each partition, to join runs that cross a border.

    Null and empty texts have no such line. Rows sharing a doc_id count as one document; ids that are null too.
    """
    key = "struct<doc_id:{0},text_hash:bigint>".format(kind := docs.schema["doc_id"].dataType.simpleString())
    rows = docs.select(document_key(docs).alias("doc"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "text").mapInPandas(
        _long_lines(min_chars), f"key binary, doc_id {kind}, doc {key}, n_lines int, places array<int>")
    order = ["key", F.desc("doc_id")]
    ordered = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    edges = ordered.select("key", "doc_id").mapInPandas(
        _edges(min_docs), f"part int, first_key binary, first_doc {kind}, first_n int, key binary, doc {kind}, n int").collect()
    around = _around(sorted(edges, key=lambda e: e.part), min_docs)
    repeats = ordered.mapInPandas(_repeats(around, min_docs), f"doc {key}, n_lines int, places array<int>")
    gone = repeats.groupBy("doc").agg(F.first("n_lines").alias("n_lines"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    return gone.select("doc", "n_lines", F.size("places").alias("n_dropped"), _keep_bitmap("n_lines", "places").alias("keep"))


@F.pandas_udf(ArrayType(BooleanType()))
def _line_flags(keep: pd.Series) -> pd.Series:
    """Whether each line stays; up to seven flags follow that stand for no line."""
    return pd.Series([None if k is None else np.unpackbits(np.frombuffer(zlib.decompress(k), np.uint8)).astype(bool) for k in keep], dtype=object)


def kept_text(text: Column, keep: Column) -> Column:
    """The kept lines of each text, joined again; the text itself where there is no bitmap. Only bitmaps leave the JVM."""
    lines = F.zip_with(F.split(text, "\n"), _line_flags(keep), lambda line, stays: F.when(stays, line))
    return F.when(keep.isNull(), text).otherwise(F.array_join(lines, "\n"))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the columns ``n_dropped`` and ``keep``, in place of any of these names; null for documents that keep all lines."""
    found = bitmaps.select(F.col("doc").alias("_doc"), "n_dropped", "keep")
    return docs.withColumn("_doc", document_key(docs)).drop("n_dropped", "keep").join(found, "_doc", "left").drop("_doc")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them others share, and a digest of what stays."""
    docs = documents(spark, folder).select("doc_id", "text")
    text: Column = F.coalesce("text", F.lit(""))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return with_bitmaps(docs, shared_line_bitmaps(docs)).select(
        "doc_id", n_lines.cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept_text(text, F.col("keep")), 256).alias("kept_sha256"))
