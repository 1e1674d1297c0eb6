"""Language identification with error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.llm.common import documents

#: Hashed n-gram features; bounds the model at this many rows a language.
BUCKETS = 1 << 15
NO_LANGUAGE = "und"
CHUNK = 1 << 20


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of the 2-, 3- and 4-byte n-grams of a lower-cased text, with a space at both ends."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    grams = b[:-1] | b[1:] << np.uint32(8)
    out = [grams * np.uint32(2654435761)]
    for n in (2, 3):
        grams = grams[:-1] | b[n:] << np.uint32(8 * n)
        out.append(grams * np.uint32(2654435761) ^ np.uint32(n))
    return np.concatenate(out) >> np.uint32(17)


def codewords(n: int) -> np.ndarray:
    """One codeword of -1 and 1 a class, any two differing in about half of their bits.

    Rows of a Hadamard matrix at least twice as large as the number of classes; bits on which all
    classes agree are left out. Nearest-codeword decoding then mends wrong bits.
    """
    size = 4
    while size < 2 * n:
        size *= 2
    i, j = np.arange(1, n + 1)[:, None], np.arange(1, size)[None, :]
    bits = np.array([[bin(v).count("1") & 1 for v in row] for row in i & j]) * 2 - 1
    return bits[:, np.abs(bits.sum(0)) < n] if n > 1 else bits


class CodeModel:
    """One binary n-gram classifier for each bit of the codewords."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        """``counts``: n-grams by language and bucket. Languages count alike, however many documents they have."""
        self.langs, self.codes = langs, codewords(max(1, len(langs)))
        if not langs:
            counts = np.zeros((1, BUCKETS))
        p = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        side = lambda s: np.log(np.stack([p[self.codes[:, b] == s].mean(0) if (self.codes[:, b] == s).any() else p.mean(0) for b in range(self.codes.shape[1])]))
        weights = side(1) - side(-1)
        # A bit's usual margin over the languages' own texts puts all bits on one scale ...
        usual = np.abs(p @ weights.T).mean(0) + 1e-9
        # ... and bits that part their languages well weigh more in the loss.
        self.trust = usual / usual.sum()
        self.weights = np.ascontiguousarray((weights / usual[:, None]).T, np.float32)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score (0 to 1), and whether the runner-up is about as near."""
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return NO_LANGUAGE, 0.0, False
        total, n = np.zeros(self.weights.shape[1]), 0
        for i in range(0, len(text), CHUNK):
            grams = ngram_buckets(text[i : i + CHUNK])
            total, n = total + self.weights[grams].sum(0, dtype=np.float64), n + len(grams)
        loss = (np.log1p(np.exp(-3 * self.codes * (total / n))) * self.trust).sum(1)
        near = np.exp(-4 * (loss - loss.min()))
        near /= near.sum()
        best = np.sort(near)[::-1]
        return self.langs[int(loss.argmin())], float(best[0]), bool(len(best) > 1 and best[0] < 1.5 * best[1])


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for df in frames:
        for lang, text in zip(df["lang"], df["text"]):
            into = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for i in range(0, len(text), CHUNK):
                into += np.bincount(ngram_buckets(text[i : i + CHUNK]), minlength=BUCKETS)
    for lang, c in counts.items():
        at = np.flatnonzero(c)
        yield pd.DataFrame({"lang": lang, "bucket": at.astype(np.int32), "n": c[at]})


def fit(labelled: DataFrame) -> CodeModel:
    """Learn from ``text`` and ``lang`` of all rows; rows with a null in either, or no text, teach nothing.

    Tasks count n-grams, Spark adds the counts up, and the driver gets at most ``BUCKETS`` rows a language.
    """
    rows = (labelled.where("lang is not null and text != ''").select("lang", "text").mapInPandas(_count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((len(langs), BUCKETS))
    counts[np.searchsorted(langs, rows["lang"]) if langs else [], rows["bucket"]] = rows["n"]
    return CodeModel(langs, counts)


def predict(docs: DataFrame, model: CodeModel) -> DataFrame:
    """``lang_pred``, ``score`` and ``ambiguous`` for every row of ``doc_id``, ``held_out`` and ``text``.

    A text that is null or has no letter is ``und`` with score 0, as is everything if nothing was learned.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            told = pd.DataFrame([model.predict(t) for t in df["text"]], columns=["lang_pred", "score", "ambiguous"])
            yield pd.concat([df[["doc_id", "held_out"]].reset_index(drop=True), told], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "held_out", "text").mapInPandas(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning only from those whose id's checksum isn't held out."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    return predict(docs.drop("lang"), fit(docs.where(~F.col("held_out"))))
