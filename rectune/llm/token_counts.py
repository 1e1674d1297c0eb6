"""Token counts at every prefix of a text, so that cutting and budgeting need no second encoding."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from operator import sub

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rectune.llm.common import documents
from rectune.llm.units import PIECES, Irregular, UnitCache, byte_letters

#: Runs of white space before a word: the cut at their end falls elsewhere if the text ends there.
INNER_SPACE = regex.compile(r"(?<!\s)\s{2,}+(?=\S)")
TOKENIZER = "byte_bpe_50k.json"
CACHE = 500_000


class PrefixCounter:
    """Exact token counts of all prefixes by dynamic programming over token ends.

    The encoding of a prefix ends in one token; what stands before it is the encoding of the shorter
    prefix. Byte-pair merging makes a sequence of tokens an encoding exactly if each neighbouring pair
    is one. So the count at a position is the count where its last token starts, plus one.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, byte_letters()
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.special_words = any(t.strip().isalpha() for t in special)
        self.vocabulary = {t for t in self.tokenizer.get_vocab() if t not in special}
        self.longest = max(map(len, self.vocabulary))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.units = UnitCache(self._unit_steps, CACHE)

    def _follows(self, a: str, b: str) -> bool:
        """Whether ``b`` after ``a`` is how their joined bytes are encoded; ``a`` may be empty."""
        if len(self.pairs) > 4 * CACHE:
            self.pairs.clear()
        known = self.pairs[a, b] = [t.value for t in self.model.tokenize(a + b)] == [x for x in (a, b) if x]
        return known

    def piece_counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of one piece, by characters, from 1 on.

        Only one last token fits each prefix, so likely ones are tried first: the last token of the prefix before
        with one more letter, then short ones.
        """
        if piece in ("'re", "'ve", "'ll"):  # cut to two characters they fall apart into two pieces
            return [1, 2, len(self.model.tokenize(piece))]
        raw, vocabulary, known, follows = piece.encode(), self.vocabulary, self.pairs.get, self._follows
        s = "".join([self.letters[b] for b in raw])
        last, counts, start = [""] * (len(s) + 1), [0] * (len(s) + 1), 0
        for end in range(1, len(s) + 1):
            token = s[start:end]
            if token not in vocabulary or not (follows(last[start], token) if (fits := known((last[start], token))) is None else fits):
                for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                    token = s[start:end]
                    if token in vocabulary and (follows(last[start], token) if (fits := known((last[start], token))) is None else fits):
                        break
            last[end], counts[end] = token, counts[start] + 1
        if len(raw) == len(piece):
            return counts[1:]
        return [counts[i] for i in range(1, len(s) + 1) if i == len(s) or raw[i] & 0xC0 != 0x80]

    def _new_steps(self, piece: str) -> bytes:
        counts = self.piece_counts(piece)
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    def _steps(self, piece: str) -> bytes:
        steps = self.pieces.get(piece)
        if steps is None:
            if len(self.pieces) > CACHE:
                self.pieces.clear()
            steps = self._new_steps(piece)
            if len(piece) < 100:
                self.pieces[piece] = steps
        return steps

    def _unit_steps(self, unit: str) -> bytes:
        if unit[0] == " " and unit[1:].isalpha() and not self.special_words:  # one piece, and no special token in it
            return self._new_steps(unit)
        if INNER_SPACE.search(unit) or self.special and self.special.search(unit):
            return np.diff(self._whole(unit), prepend=0).astype(np.int16).tobytes()
        return b"".join(map(self._steps, PIECES.findall(unit)))

    def _segment(self, text: str) -> np.ndarray:
        counts = np.cumsum(np.frombuffer(b"".join(map(self._steps, PIECES.findall(text))), np.int16), dtype=np.int64)
        for m in INNER_SPACE.finditer(text):
            before = counts[m.start() - 1] if m.start() else 0
            counts[m.end() - 1] = before + np.frombuffer(self._steps(m.group()), np.int16).sum()
        return counts

    def counts(self, text: str) -> np.ndarray:
        """Tokens of ``text[:1]``, ``text[:2]`` and so on. A special token counts at its last character."""
        try:
            return np.cumsum(np.frombuffer(self.units.joined(text), np.int16), dtype=np.int64)
        except Irregular:
            return self._whole(text)

    def _whole(self, text: str) -> np.ndarray:
        parts, total = [], 0
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if part:
                counts = self._segment(part) if i % 2 == 0 else np.r_[np.zeros(len(part) - 1, np.int64), 1]
                parts.append(total + counts)
                total += int(counts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


@cache
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of a tokenizer file; a worker process keeps it and what it remembers."""
    return PrefixCounter(path)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts as compressed differences."""
    return zlib.compress(np.diff(counts, prepend=0).astype("<i2").tobytes(), 1)


def unpack_counts(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(packed), "<i2"), dtype=np.int64)


def longest_within(counts: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_counts`` (see ``unpack_counts``) of every document.

    ``tokenizer`` is the path of a byte-level BPE file. Null and empty texts have no tokens. Rows stay apart.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(tokenizer)
        for df in frames:
            out = []
            for t in df["text"]:
                counts = counter.counts(t or "")
                out.append((len((t or "").encode()), int(counts[-1]) if len(counts) else 0, pack_counts(counts)))
            yield pd.concat([df[["doc_id"]].reset_index(drop=True), pd.DataFrame(out, columns=["n_bytes", "n_tokens", "prefix_counts"])], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n_bytes long, n_tokens long, prefix_counts binary")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and the characters that fit into ``limit`` tokens."""
    @F.pandas_udf("long")
    def fitting(packed: pd.Series) -> pd.Series:
        return pd.Series([longest_within(unpack_counts(p), limit) for p in packed], dtype="int64")

    counted = prefix_token_counts(documents(spark, folder), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), fitting("prefix_counts").alias("fitting_chars"))
