"""Turns texts into fill-in-the-middle examples, cut where lines (or other units) end.

A wavelet matrix over the characters' classes counts the characters of any class before any place. The places where
units end are found from such counts alone, so long texts aren't cut into lists of lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.llm.common import documents

#: What stands before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Characters of each class but the first, which holds all others.
CLASSES = ("\n", " \t\r\v\f", ".!?")
#: Classes whose characters end a unit.
UNITS = {"line": (1,), "word": (1, 2), "sentence": (1, 3)}


class WaveletMatrix:
    """Ranks over a sequence of small numbers, highest bit first; each level keeps its bits and counts by block."""

    BLOCK = 512

    def __init__(self, values: np.ndarray, bits: int):
        self.size, self.levels = len(values), []
        for b in range(bits - 1, -1, -1):
            ones = (values >> b & 1).astype(bool)
            sums = np.add.reduceat(ones, np.arange(0, len(ones), self.BLOCK), dtype=np.int64) if len(ones) else np.zeros(0, np.int64)
            self.levels.append((b, np.packbits(ones), np.r_[0, np.cumsum(sums)], len(ones) - int(sums.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def _ones(self, packed: np.ndarray, counts: np.ndarray, end: int) -> int:
        block = end // self.BLOCK
        start = block * self.BLOCK
        return int(counts[block]) + int(np.unpackbits(packed[start // 8 : (end + 7) // 8], count=end - start).sum())

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` stands before ``end``."""
        start = 0
        for b, packed, counts, zeros in self.levels:
            ones = self._ones(packed, counts, start), self._ones(packed, counts, end)
            start, end = (zeros + ones[0], zeros + ones[1]) if value >> b & 1 else (start - ones[0], end - ones[1])
        return end - start


class Boundaries:
    """Where the units of a text end: after each character of certain classes, and at the end of the text."""

    def __init__(self, text: str, unit: str = "line"):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        self.text_length, self.classes = len(codes), UNITS[unit]
        self.matrix = WaveletMatrix(_class_table()[np.minimum(codes, 127)], 2)
        closed = self.ends_before(len(codes))
        self.n = closed + (len(codes) > 0 and self.ends_before(len(codes) - 1) == closed)

    def ends_before(self, place: int) -> int:
        """Units that end at or before a place: the ranks of all classes that end one."""
        return sum(self.matrix.rank(c, place) for c in self.classes)

    def cut(self, units: int) -> int:
        """Characters of the first ``units`` units, by bisection on the ranks."""
        if units >= self.n:
            return self.text_length
        low, high = 0, self.text_length
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.ends_before(middle) >= units else (middle + 1, high)
        return low


def _class_table() -> np.ndarray:
    table = np.zeros(128, np.uint8)
    for number, letters in enumerate(CLASSES, 1):
        table[[ord(c) for c in letters]] = number
    return table


def draws(doc_id: str | None, seed: int) -> list[int]:
    """Four numbers below 2 ** 32 that depend on the seed and the id only; a null id counts as an empty one."""
    digest = sha256(f"{seed}:{doc_id or ''}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearranged(doc_id: str | None, text: str, seed: int, rate: int, suffix_first: int, unit: str, markers: Sequence[str]) -> tuple:
    """One text as an example: text, form, units, characters of prefix and middle (None for plain texts)."""
    ends, (first, second, chance, form) = Boundaries(text, unit), draws(doc_id, seed)
    if not text or chance % 100 >= rate or any(m in text for m in markers):
        return text, "plain", ends.n, None, None
    start, end = (ends.cut(k) for k in sorted((first % (ends.n + 1), second % (ends.n + 1))))
    before, after, inside = markers
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if form % 100 < suffix_first:
        return f"{after}{suffix}{before}{prefix}{inside}{middle}", "spm", ends.n, start, end - start
    return f"{before}{prefix}{after}{suffix}{inside}{middle}", "psm", ends.n, start, end - start


def fill_in_middle(doc_id: Column, text: Column, seed: int = 7, rate: int = 100, suffix_first: int = 50, unit: str = "line",
                   markers: Sequence[str] = MARKERS) -> Column:
    """A struct with the rearranged ``text``, its ``form``, ``n`` units, ``prefix_chars`` and ``middle_chars``.

    ``rate`` percent of the texts are cut at two ends of units drawn by id. Of these, ``suffix_first`` percent have their
    suffix first (``spm``), the others their prefix (``psm``); the middle is always last. All other texts, empty ones and
    those that hold a marker stay as they are (``plain``); null counts as empty.
    """
    @F.pandas_udf("text string, form string, n long, prefix_chars long, middle_chars long")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, texts in batches:
            rows = [rearranged(i, t or "", seed, rate, suffix_first, unit, markers) for i, t in zip(ids, texts)]
            out = pd.DataFrame(rows, columns=["text", "form", "n", "prefix_chars", "middle_chars"])
            yield out.astype({"text": object, "form": object, "n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    return run(doc_id.cast("string"), text)


def restored(text: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The text that an example was made from. Original texts hold no marker, so each marker cuts exactly once."""
    parts = F.split(text, "|".join(f"\\Q{m}\\E" for m in markers))
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    back = [F.when(form == name, F.concat(*[F.get(parts, F.lit(i)) for i in places])) for name, places in in_order.items()]
    return F.coalesce(*back, text)


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document and its exact way back, as digests."""
    made = documents(spark, folder).select("doc_id", fill_in_middle(F.col("doc_id"), F.col("text")).alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
