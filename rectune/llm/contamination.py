"""Finds benchmark items in documents, also with words changed, added or left out.

Edit distance is turned into Hamming distance by a random walk over the words (the CGK embedding): at
each step the walk notes the word it stands on and, by a random bit of that word and step, stays or goes on.
Texts that differ by few edits soon walk in step again, so equal steps can be sampled as hash keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rectune.llm.common import FILTER, bit_filter, document_key, documents, shingle_hashes, word_hashes
from rectune.session import materialize
from rectune.sources.tables import read_table

#: Walks, and steps sampled from each. Of items at the largest allowed distance, these find over 99 in 100.
WALKS, SAMPLED = 32, 2
#: Edits allowed for each hundred words of an item; items of fewer words than ``SHORTEST`` allow none and are looked up as they are.
EDITS, SHORTEST = 20, 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def allowed(n: int) -> int:
    return EDITS * n // 100


@cache
def size_class(c: int) -> tuple[int, int, int, int]:
    """For items of 2 ** (c - 1) to 2 ** c - 1 words: the gram size, grams that must survive, words spanned, and steps.

    ``e`` edits leave at least ``n + 1 - q * (e + 1)`` of an item's grams of ``q`` words whole.
    """
    sizes = range(max(SHORTEST, 1 << (c - 1)), min(1 << c, (1 << (c - 1)) + 1000))
    q = max(1, min(3, *((n - allowed(n)) // (allowed(n) + 1) for n in sizes)))
    return q, max(1, min(n + 1 - q * (allowed(n) + 1) for n in sizes)), (1 << c) + allowed(1 << c), 3 << max(0, c - 2)


def walk_keys(words: np.ndarray, starts: np.ndarray, c: int) -> np.ndarray:
    """Hash keys of the windows at ``starts``, one column a walk. Words after the end count as 0."""
    steps, rng = size_class(c)[3], np.random.default_rng(c)
    salts, sampled = rng.integers(0, 2**64, (steps, WALKS), np.uint64), np.sort(rng.integers(0, steps, (WALKS, SAMPLED)), axis=1)
    padded, at = np.r_[words, np.zeros(steps + 1, np.uint64)], np.repeat(starts[:, None], WALKS, axis=1)
    keys = np.tile(np.arange(WALKS, dtype=np.uint64) + np.uint64(c << 32), (len(starts), 1))
    for step in range(int(sampled.max()) + 1):
        here = padded[at]
        for times in range(SAMPLED):
            noting = np.flatnonzero(sampled[:, times] == step)
            if len(noting):
                keys[:, noting] = (keys[:, noting] ^ here[:, noting]) * _ODD ^ keys[:, noting] >> np.uint64(29)
        at = at + (((here ^ salts[step]) * _ODD) >> np.uint64(63)).astype(np.int64)
    return keys


def edit_distance(item: np.ndarray, words: np.ndarray, anywhere: bool = False) -> tuple[int, int]:
    """Fewest edits between an item and any beginning of some words, and where it ends (bit-parallel).

    With ``anywhere`` the passage may start at any word.
    """
    m, places, shift = len(item), {}, int(not anywhere)
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    mask, top, up, down, score, best = (1 << m) - 1, 1 << (m - 1), (1 << m) - 1, 0, m, (m, 0)
    for j, w in enumerate(words.tolist(), 1):
        same = places.get(w, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & mask, up & diagonal
        score += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = (right_up << 1 | shift) & mask, right_down << 1 & mask
        up, down = right_down | ~(diagonal | right_up) & mask, right_up & diagonal
        best = min(best, (score, j))
    return best


def best_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Edits, start and length of the passage that is closest to an item; the first and shortest of equals."""
    edits, end = edit_distance(item, words, anywhere=True)
    length = edit_distance(item[::-1], words[max(0, end - len(item) - edits) : end][::-1])[1]
    return edits, end - length, length


def _prepare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each item's word hashes, size class, grams and keys. A short item's class is its number of words below zero."""
    for df in frames:
        out = []
        for item, text in zip(df["item_id"], df["text"]):
            words = word_hashes(text)
            if len(words) >= SHORTEST:
                c = len(words).bit_length()
                out.append((item, c, words.view(np.int64), shingle_hashes(words, size_class(c)[0]).view(np.int64),
                            walk_keys(words, np.zeros(1, np.int64), c)[0].view(np.int64)))
            elif len(words):
                whole = shingle_hashes(words, len(words)).view(np.int64)
                out.append((item, -len(words), words.view(np.int64), whole, whole))
        yield pd.DataFrame(out, columns=["item_id", "c", "item", "grams", "keys"])


def _regions(grams: dict[int, np.ndarray], keys: np.ndarray):
    """Where documents may hold an item: windows that start near each other as one region, with those of their keys
    that some item may have. A region is at most two windows long.

    ``grams`` (by size class) and ``keys`` are bit filters, so they pass everything that is there.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        has, known = {c: np.unpackbits(g).astype(bool) for c, g in grams.items()}, np.unpackbits(keys).astype(bool)
        short = {-c: has.pop(c) for c in list(has) if c < 0}
        # Most texts have next to no gram of any item; one look at all classes with a gram size tells.
        sizes = {q: [c for c in has if size_class(c)[0] == q] for q in {size_class(c)[0] for c in has}}
        any_class = {q: np.logical_or.reduce([has[c] for c in classes]) for q, classes in sizes.items()}
        for df in frames:
            out = []
            for doc, text in zip(df["doc"], df["text"]):
                words = word_hashes(text)
                for n, flags in short.items():
                    whole = shingle_hashes(words, n)
                    at = np.flatnonzero(flags[whole & np.uint64(FILTER - 1)])
                    keys_at, first_at = np.unique(whole[at], return_index=True)
                    out += [(doc, int(i), words[i : i + n].view(np.int64), np.array([key]).view(np.int64)) for key, i in zip(keys_at, at[first_at])]
                grams_of = {q: shingle_hashes(words, q) & np.uint64(FILTER - 1) for q in sizes}
                seen = {q: np.count_nonzero(any_class[q][g]) for q, g in grams_of.items()}
                for c, flags in has.items():
                    q, enough, span, _ = size_class(c)
                    if seen[q] < enough:
                        continue
                    hits = np.r_[0, np.cumsum(flags[grams_of[q]])]
                    starts = np.arange(len(hits) - 1)
                    starts = starts[hits[np.minimum(starts + span, len(hits) - 1)] - hits[starts] >= enough]
                    for first in range(0, len(starts), 10_000):
                        some = starts[first : first + 10_000]
                        found = walk_keys(words, some, c)
                        passed = known[found & np.uint64(FILTER - 1)]
                        hits_at = np.flatnonzero(passed.any(axis=1))
                        for near in np.split(hits_at, np.flatnonzero(np.diff(some[hits_at] // span)) + 1):
                            if len(near):
                                start, end = int(some[near[0]]), int(some[near[-1]]) + span
                                out.append((doc, start, words[start:end].view(np.int64), np.unique(found[near][passed[near]]).view(np.int64)))
            yield pd.DataFrame(out, columns=["doc", "start", "words", "keys"])
    return run


@F.pandas_udf(StructType([StructField(name, IntegerType()) for name in ("edits", "offset", "n_words")]))
def _verify(item: pd.Series, words: pd.Series) -> pd.DataFrame:
    # A region meets an item under several keys; it is compared once.
    known: dict[tuple[bytes, bytes], tuple[int, int, int]] = {}
    pairs = [(i.tobytes(), w.tobytes()) for i, w in zip(item, words)]
    for pair, i, w in zip(pairs, item, words):
        if pair not in known:
            known[pair] = best_passage(i, w)
    return pd.DataFrame([known[p] for p in pairs], columns=["edits", "offset", "n_words"])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents hold benchmark items: ``doc``, ``item_id``, ``edits``, ``start_word``, ``n_words``.

    An item counts as found if a passage differs from it by at most ``EDITS`` word edits per hundred words (words in
    the sense of white space, A-Z as a-z); the best passage of each document and item is returned.

    Tasks get two filters of a fixed number of bits: grams of items, which by counting rule out windows that can't hold
    one, and keys of items. Regions that remain are joined to the items by key, and each pair is verified
    exactly. Null and empty texts and items hold and match nothing.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", "text").mapInPandas(_prepare, f"item_id {item_kind}, c int, item array<long>, grams array<long>, keys array<long>")
    items = materialize(items)
    # One class for each doubling of the number of words.
    classes = [r.c for r in items.select("c").distinct().collect()]
    grams = {c: bit_filter(items.where(F.col("c") == c).select(F.explode("grams").alias("gram"))) for c in classes}
    keyed = items.select("item_id", "item", F.explode("keys").alias("key"))
    regions = docs.select(document_key(docs).alias("doc"), "text").mapInPandas(
        _regions(grams, bit_filter(keyed.select("key"))),
        f"doc struct<doc_id:{kind},text_hash:bigint>, start int, words array<long>, keys array<long>")
    # Verifying after the shuffle that the best match needs anyway leaves one Python function to each task.
    pairs = regions.select("doc", "start", "words", F.explode("keys").alias("key")).join(keyed, "key").repartition("doc", "item_id")
    found = pairs.select("doc", "start", "item_id", F.size("item").alias("size"), _verify("item", "words").alias("match"))
    found = found.where(100 * F.col("match.edits") <= EDITS * F.col("size"))
    return found.groupBy("doc", "item_id").agg(F.min(F.struct("match.edits", (F.col("start") + F.col("match.offset")).alias("start"), "match.n_words")).alias("best")).select(
        "doc", "item_id", "best.edits", F.col("best.start").alias("start_word"), "best.n_words")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the passage."""
    found = contaminated(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select(F.col("doc.doc_id").alias("doc_id"), "item_id", "edits", "start_word", "n_words")
