"""Token ids in compressed files that share one zstandard dictionary."""

from __future__ import annotations

import hashlib
import os
import uuid
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rectune.llm.common import documents, slices
from rectune.llm.units import PIECES, Irregular, UnitCache, byte_letters
from rectune.session import output_dir

TOKENIZER = "byte_bpe_50k.json"
END = 2
#: Texts from which the dictionary is trained, bytes of ids taken from each at most, and the dictionary's size in bytes.
DICTIONARY_TEXTS, SAMPLE_BYTES, DICTIONARY_BYTES = 400, 1 << 16, 1 << 16
#: Characters whose ids share a block.
BLOCK = 1 << 21
BLOCKS = """part int, number int, first_id long, last_id long, doc_ids array<long>, starts array<long>, counts array<int>,
    offsets array<int>, dictionary string, frames binary"""


@cache
def encoder(path: str) -> Callable[[str | None], np.ndarray]:
    """Ids of a text as 32-bit integers, with the end id. A worker process keeps its encoder and what that remembers."""
    tokenizer = Tokenizer.from_file(path)
    whole = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    letters, end = byte_letters(), np.array([END], "<u4").tobytes()

    def short(unit: str) -> bytes:
        """The same for a few words, without what the library prepares for a whole text."""
        if any(x in unit for x in special):
            return whole(unit)
        pieces = [p.encode().decode("latin-1").translate(letters) for p in PIECES.findall(unit)]
        return array("I", [t.id for p in pieces for t in tokenizer.model.tokenize(p)]).tobytes()

    units = UnitCache(short)

    def encode(text: str | None) -> np.ndarray:
        try:
            ids = units.joined(text or "")
        except Irregular:
            ids = whole(text)
        return np.frombuffer(ids + end, "<u4")
    return encode


def id_samples(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The first ``SAMPLE_BYTES`` of the id arrays of ``DICTIONARY_TEXTS`` texts, picked by hash and encoded where they lie."""
    picked = [r.doc_id for r in docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(DICTIONARY_TEXTS).collect()]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            yield pd.DataFrame({"ids": [encoder(tokenizer)(t).tobytes()[:SAMPLE_BYTES] for t in df["text"]]})

    return docs.where(F.col("doc_id").isin(picked)).select("text").mapInPandas(run, "ids binary").limit(DICTIONARY_TEXTS)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary for id arrays, trained on ``id_samples``.

    Too few or too small samples can't be trained on; then the ids themselves serve as the dictionary.
    """
    samples = [bytes(r.ids) for r in id_samples(docs, tokenizer).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or bytes(8)


def write_token_ids(docs: DataFrame, folder: str, tokenizer: str) -> str:
    """Write the ids of every text, each with an end id, in ascending order of doc_id to a new folder; returns its path.

    ``blocks`` holds runs of documents: one compressed frame for each document, with its offset, its number of
    ids and how many ids of the partition precede it. ``parts`` has the ids before each partition, and
    ``dictionary`` the bytes that all frames need, by their hash. Spark writes all of it, so a failed task is
    written again. Null and empty texts have just the end id; null ids come first.
    """
    folder = f"{folder}/{uuid.uuid4().hex}"
    spark, dictionary = docs.sparkSession, train_dictionary(docs, tokenizer)
    name = hashlib.sha256(dictionary).hexdigest()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, press = encoder(tokenizer), zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, number, before = TaskContext.get().partitionId(), 0, 0
        for df in frames:
            doc_ids, texts = [None if pd.isna(i) else int(i) for i in df["doc_id"]], df["text"].tolist()
            for a, b in slices(texts, BLOCK):
                ids = [encode(t) for t in texts[a:b]]
                packed, counts = [press.compress(x.tobytes()) for x in ids], np.array([len(x) for x in ids])
                known = [i for i in doc_ids[a:b] if i is not None]
                yield pd.DataFrame([{
                    "part": part, "number": number, "first_id": min(known, default=None), "last_id": max(known, default=None), "doc_ids": doc_ids[a:b],
                    "starts": before + np.cumsum(counts) - counts, "counts": counts.astype(np.int32),
                    "offsets": np.cumsum([0, *map(len, packed)]).astype(np.int32), "dictionary": name, "frames": b"".join(packed)}])
                number, before = number + 1, before + int(counts.sum())

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInPandas(run, BLOCKS).write.parquet(f"{folder}/blocks")
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, bytes binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    # One row a partition, in the order of the partitions' ids.
    sizes = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x))).collect()
    parts, before = [], 0
    for part, n in sorted(sizes):
        parts.append((part, before))
        before += n
    spark.createDataFrame(parts, "part int, before long").coalesce(1).write.parquet(f"{folder}/parts")
    return folder


def read_token_ids(spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` as little-endian 32-bit integers.

    With ``doc_ids`` only blocks that may hold them are read, and only their frames are decompressed.
    """
    known = {r.dictionary: bytes(r.bytes) for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    blocks, wanted = spark.read.parquet(f"{folder}/blocks"), None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.where((F.col("first_id") <= max(wanted, default=0)) & (F.col("last_id") >= min(wanted, default=0)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_ = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)) for k, d in known.items()}
        for df in frames:
            for b in df.itertuples():
                out = [(None if pd.isna(i) else int(i), b.before + s, open_[b.dictionary].decompress(b.frames[o:e]))
                       for i, s, o, e in zip(b.doc_ids, b.starts, b.offsets, b.offsets[1:]) if wanted is None or i in wanted]
                yield pd.DataFrame(out, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})

    # One row a partition of the writing job.
    blocks = blocks.join(F.broadcast(spark.read.parquet(f"{folder}/parts")), "part")
    return blocks.select("before", "doc_ids", "starts", "offsets", "dictionary", "frames").mapInPandas(run, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to files, read them back, and return where each document lies."""
    out = write_token_ids(documents(spark, folder), output_dir(spark, "token_ids", out_dir, folder), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_ids(spark, out).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
