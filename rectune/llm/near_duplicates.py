"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.llm.common import FILTER, bit_filter, component_labels, document_key, documents, shingle_hashes, word_hashes
from rectune.session import materialize

#: Two collections of ``BANDS`` bands with ``DEPTH`` minhashes each. A table for every pair of bands makes
#: BANDS ** 2 tables out of 2 * BANDS * DEPTH minhashes. Of pairs with a similarity of 0.8, all but
#: 1 - (1 - (1 - 0.8 ** DEPTH) ** BANDS) ** 2, or 1 in 14,000, meet in one of them.
BANDS, DEPTH = 10, 2
_SEEDS = np.random.default_rng(20240229).integers(0, 2**64, (2, 2 * BANDS * DEPTH), np.uint64) | np.uint64(1)
SETS = "set_id binary, n int, rows array<long>, cols array<long>"


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle, one without words none."""
    words = word_hashes(text)
    return np.unique(shingle_hashes(words, min(size, len(words)))) if len(words) else words


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One value for each band of both collections."""
    low = np.array([((shingles ^ x) * a).min() for x, a in zip(*_SEEDS)])
    return np.array([xxhash.xxh3_64_intdigest(b.tobytes()) for b in low.reshape(-1, DEPTH)], np.uint64).view(np.int64)


def _sign(size: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            out = []
            for text in df["text"]:
                s = shingle_set(text, size)
                bands = _bands(s) if len(s) else None
                out.append((xxhash.xxh3_128_digest(s.tobytes()), len(s), bands[:BANDS], bands[BANDS:]) if len(s) else (None, 0, None, None))
            yield pd.concat([df[["doc"]].reset_index(drop=True), pd.DataFrame(out, columns=["set_id", "n", "rows", "cols"])], axis=1)
    return run


def _expand(size: int, wanted: np.ndarray):
    """Shingle sets of the documents whose text hash passes a bit filter."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flags = np.unpackbits(wanted).astype(bool)
        for df in frames:
            df = df[flags[df["text_hash"].to_numpy(np.int64) & (FILTER - 1)]]
            sets = [s for t in df["text"] if len(s := shingle_set(t, size))]
            # Rows, not columns: without any row, a column would count as one of numbers.
            yield pd.DataFrame([(xxhash.xxh3_128_digest(s.tobytes()), s.view(np.int64)) for s in sets], columns=["set_id", "shingles"])
    return run


def _in_company(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows whose values in ``by`` occur more than once."""
    common = materialize(rows.groupBy(*by).agg(F.count("*").alias("many")).where("many > 1").select(*by))
    return rows.join(common, by, "left_semi")


def _similar(n: Column, m: Column, both: Column, percent: int) -> Column:
    return 100 * both.cast("long") >= percent * (n.cast("long") + m - both)


def _confirm(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose whole shingle sets are similar enough."""
    of = lambda x: full.select(F.col("set_id").alias(x), F.col("shingles").alias(f"set_{x}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(_similar(F.size("set_a"), F.size("set_b"), both, percent)).select("a", "b")


def _pair(x: Column, y: Column) -> tuple[Column, Column]:
    return F.least(x, y).alias("a"), F.greatest(x, y).alias("b")


def _links(members: DataFrame, candidates: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``label`` of sets that are linked to another.

    ``members`` has a row for each table key of each set, with its size ``n`` and the number ``shared`` of its
    shingles that any other set has. No similarity can exceed what ``shared`` allows.

    First every set is compared with the one set of its bucket that has the fewest shingles of its own; in a
    group of copies that links nearly all. Then only sets outside the bucket's main component are
    compared with the others, if sizes and shared shingles allow a link. That join compares whole sets itself and
    returns links, not candidates. No link within a bucket is lost.
    """
    fits = lambda x, y: _similar(x["n"], y["n"], F.least(x["shared"], y["shared"]), percent)
    centre = F.min(F.struct((F.col("n") - F.col("shared")).alias("own"), "set_id", "n", "shared")).alias("centre")
    buckets = materialize(members.groupBy("key").agg(centre, F.count("*").alias("many")).where("many > 1").drop("many"))
    first = members.join(buckets, "key").where(F.col("set_id") != F.col("centre.set_id"))
    first = first.where(fits({c: F.col(c) for c in ("n", "shared")}, F.col("centre"))).select(*_pair(F.col("set_id"), F.col("centre.set_id"))).distinct()
    edges = materialize(_confirm(first, full, percent))
    nodes = members.select(F.col("set_id").alias("node")).distinct()
    labels = materialize(component_labels(nodes, edges))

    label = labels.select(F.col("node").alias("set_id"), "label")
    main = buckets.select("key", F.col("centre.set_id").alias("set_id")).join(label, "set_id").select("key", F.col("label").alias("main"))
    member = materialize(members.join(label, "set_id"))
    # Within a bucket the smallest set is the easiest partner; what can't even match that one is out.
    least = member.groupBy("key").agg(F.min("n").alias("least"), F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    mixed = materialize(least.join(main, "key").select("key", "least", "main"))
    able = member.join(mixed, "key").where(_similar(F.col("n"), F.col("least"), F.col("shared"), percent))
    able = able.groupBy("set_id").agg(F.first("n").alias("n"), F.first("shared").alias("shared"), F.first("label").alias("label"),
                                      F.max(F.col("label") != F.col("main")).alias("outside"))
    able = materialize(able.join(candidates.select("set_id", "rows", "cols"), "set_id").join(full, "set_id"))
    banded = able.select("*", F.posexplode("rows").alias("band", "value"))
    x, y = banded.where("outside").alias("x"), banded.alias("y")
    same = lambda c: F.zip_with(f"x.{c}", f"y.{c}", lambda v, w: v == w)
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    more = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.value") == F.col("y.value")) & (F.col("x.label") != F.col("y.label"))
                  & (~F.col("y.outside") | (F.col("x.set_id") < F.col("y.set_id")))
                  & fits({c: F.col(f"x.{c}") for c in ("n", "shared")}, {c: F.col(f"y.{c}") for c in ("n", "shared")})
                  # Each pair counts in the first band that it has in common.
                  & (F.array_position(same("rows"), True) == F.col("x.band") + 1) & F.exists(same("cols"), lambda v: v)
                  & _similar(F.col("x.n"), F.col("y.n"), both, percent))
    # The components found so far are the nodes of what is left to join up.
    more = materialize(more.select(*_pair(F.col("x.label"), F.col("y.label"))).distinct())
    joined = component_labels(more.select(F.explode(F.array("a", "b")).alias("node")).distinct(), more)
    return label.join(joined.select(F.col("node").alias("label"), F.col("label").alias("lowest")), "label", "left").select(
        "set_id", F.coalesce("lowest", "label").alias("label"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: ``doc`` (see ``document_key``), ``n_shingles``, ``component_id``.

    Documents are linked if the Jaccard similarity of their sets of distinct ``size``-word shingles is at least
    ``percent`` / 100; words are told apart by white space, A-Z count as a-z. ``component_id`` is the smallest
    doc_id that links lead to, the document itself included.

    Equal sets are one node from the start, so exact copies cost nothing further. Candidates come from table keys that
    combine a band of the first collection with a band of the second; a set goes on only if it shares a band in both, and
    if enough of its shingles occur in other candidates. Every link is confirmed on whole sets.

    Null texts and texts without words have no shingles and are alone, as are documents with a null id that
    nothing is linked with. Rows sharing an id keep their own texts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select(document_key(docs).alias("doc"), "text")
    signed = materialize(keyed.mapInPandas(_sign(size), f"doc struct<doc_id:{kind},text_hash:bigint>, {SETS}"))
    sets = materialize(signed.where("n > 0").groupBy("set_id").agg(F.min("doc").alias("doc"), F.min("doc.doc_id").alias("doc_id"), F.first("n").alias("n"),
                                                                  F.first("rows").alias("rows"), F.first("cols").alias("cols")))
    banded = lambda c: _in_company(sets.select("set_id", F.posexplode(c).alias("band", "value")), ["band", "value"]).select("set_id").distinct()
    candidates = materialize(sets.join(banded("rows"), "set_id", "left_semi").join(banded("cols"), "set_id", "left_semi"))

    # The sets of candidates are made again from their texts; the filter keeps most others from being made and moved.
    wanted = bit_filter(candidates.select("doc.text_hash"))
    again = keyed.select("doc.text_hash", "text").mapInPandas(_expand(size, wanted), "set_id binary, shingles array<long>")
    full = materialize(again.join(candidates.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]))
    shared = _in_company(full.select("set_id", F.explode("shingles").alias("shingle")), ["shingle"]).groupBy("set_id").agg(F.count("*").alias("shared"))
    able = candidates.join(shared, "set_id").where(100 * F.col("shared") >= percent * F.col("n").cast("long"))
    keys = F.flatten(F.transform("rows", lambda r, i: F.transform("cols", lambda c, j: F.xxhash64(i, r, j, c))))
    members = materialize(able.select("set_id", "n", "shared", F.explode(keys).alias("key")))

    linked = materialize(_links(members, candidates, full, percent).join(sets.select("set_id", "doc_id"), "set_id"))
    least = materialize(linked.groupBy("label").agg(F.min("doc_id").alias("component_id")))
    of_set = linked.join(least, "label").select("set_id", "component_id")
    of_set = materialize(sets.select("set_id", "doc_id").join(of_set, "set_id", "left")
                         .select("set_id", F.coalesce("component_id", "doc_id").alias("component_id")))
    return signed.select("doc", "n", "set_id").join(of_set, "set_id", "left").select(
        "doc", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc.doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates (four-word shingles) of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(documents(spark, folder), size=4)
    return groups.select(F.col("doc.doc_id").alias("doc_id"), F.col("n_shingles").cast("long").alias("n_shingles"), "component_id",
                         F.col("doc.doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
