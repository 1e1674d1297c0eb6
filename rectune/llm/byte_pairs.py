"""Byte-level BPE as a shuffle of words: each distinct word of the corpus is encoded once.

The words of a run of documents are dealt out by hash, so that equal words of all runs meet in one task; their ids
go back to the run, where the places of the words put them in order. Lists of words, ids and places travel packed.
"""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.llm.common import documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text whose words are dealt out and put back together; a longer text is in a run of its own size.
RUN = 1 << 21
#: Words whose ids a task remembers.
REMEMBERED = 200_000
#: White space other than single spaces and line ends between words. ``PATTERN`` cuts all other texts before each space and line end.
OTHER_SPACE = r"[ \n][ \n]|\A[ \n]|[ \n]\z|[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@cache
def encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@cache
def token_table(path: str) -> np.ndarray:
    """The bytes of each token, by id."""
    tokens = read_ranks(path)
    table = np.empty(max(tokens.values()) + 1, object)
    for token, rank in tokens.items():
        table[rank] = token
    return table


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers: all lowest bytes first, as they compress better so."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts, the order in which texts were taken, and the number of words of each.

    A word is written with its line end, without its space, or after a tab if it has neither. A piece that ``PATTERN``
    cut from a text with other white space follows a vertical tab.
    """
    other = pc.match_substring_regex(texts, OTHER_SPACE)
    plain = pc.binary_join_element_wise("\t", texts.filter(pc.invert(other)), "")
    plain = pc.split_pattern(pc.replace_substring(plain, "\n", " \n"), " ")
    cut = regex.compile(PATTERN)
    pieces = [["\v" + p for p in cut.findall(t)] for t in texts.filter(other).to_pylist()]
    words = pa.concat_arrays([plain.flatten(), pa.array([p for ps in pieces for p in ps], texts.type)])
    order = np.argsort(other.to_numpy(zero_copy_only=False), kind="stable")
    return words, order, np.r_[pc.list_value_length(plain).to_numpy(zero_copy_only=False), [len(p) for p in pieces]].astype(np.int32)


def _word_ids(encoder: tiktoken.Encoding, word: str) -> list[int]:
    """Ids of a word as ``_words`` writes it. Pieces skip the library's own search for them, which fails on very long white space."""
    if word[:1] == "\v":
        return encoder._encode_single_piece(word[1:])
    return encoder.encode_ordinary(word[1:] if word[:1] == "\t" else word if word[:1] == "\n" else " " + word)


def _deal(buckets: int, places: bool) -> Callable:
    """For each run of documents its distinct words by bucket, or with ``places`` one row that tells how to put them in order.

    A run is named by the partition and its number in it, so the input must be a table that reads the same again.
    ``words_hash`` tells whether it did: it covers the run's distinct words in their order, on which all places rest.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).fill_null("")
            at = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // RUN
            edges = np.flatnonzero(np.diff(at, prepend=-1, append=-1))
            for start, end in zip(edges, edges[1:]):
                words, order, counts = _words(texts.slice(start, end - start))
                coded = words.dictionary_encode()
                distinct = coded.dictionary.to_numpy(zero_copy_only=False)
                hashes = pd.util.hash_array(distinct, categorize=False)
                words_hash = np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).astype(np.int64)
                bucket = (hashes % np.uint64(buckets)).astype(np.int32)
                by_bucket = np.argsort(bucket, kind="stable")
                if places:
                    place = np.empty(len(distinct), np.int32)
                    place[by_bucket] = np.arange(len(distinct))
                    row = {"run": [number], "words_hash": [words_hash], "doc_ids": [ids.slice(start, end - start).take(pa.array(order)).to_pylist()],
                           "counts": [counts], "places": [pack_numbers(place[coded.indices.to_numpy()])]}
                    yield pa.RecordBatch.from_pydict(row, pa.schema(
                        {"run": pa.int64(), "words_hash": pa.int64(), "doc_ids": pa.list_(pa.int64()), "counts": pa.list_(pa.int32()), "places": pa.binary()}))
                else:
                    used, first = np.unique(bucket[by_bucket], return_index=True)
                    lists = [json.dumps(w.tolist(), ensure_ascii=False).encode() for w in np.split(distinct[by_bucket], first[1:])]
                    yield pa.RecordBatch.from_pydict({"run": np.full(len(used), number), "words_hash": np.full(len(used), words_hash), "bucket": used,
                                                      "words": list(map(zstandard.compress, lists))})
                number += 1
    return run


def _token_bytes(ids: pd.Series, table: np.ndarray) -> list[bytes]:
    return [b"".join(table[i].tolist()) for i in ids]


def _put_back(run: pd.DataFrame, encoded: pd.DataFrame) -> pd.DataFrame:
    """Put the ids of one run's words in order and cut them into documents."""
    if run.empty or encoded.empty:
        raise RuntimeError("the documents were read in other partitions or with other texts the second time; encode a written table")
    encoded, run = encoded.sort_values("bucket"), run.iloc[0]
    sizes = np.concatenate([unpack_numbers(s) for s in encoded["sizes"]]).astype(np.int64)
    values = np.concatenate([unpack_numbers(i) for i in encoded["ids"]])
    places = unpack_numbers(run["places"])
    taken = sizes[places]
    ends = np.cumsum(taken)
    # Each word's ids lie together: shift a running number to where they start.
    ids = values[np.repeat((np.cumsum(sizes) - sizes)[places] - (ends - taken), taken) + np.arange(ends[-1])]
    cuts = ends[np.cumsum(run["counts"]) - 1]
    return pd.DataFrame({"doc_id": pd.array([None if pd.isna(i) else int(i) for i in run["doc_ids"]], "Int64"), "ids": np.split(ids, cuts[:-1])})


def encode(docs: DataFrame, ranks: str, with_bytes: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every text, as the rank file at ``ranks`` gives them.

    ``with_bytes`` also decodes the ids, as ``decode`` does, in the tasks that hold them anyway.

    ``docs`` must read the same again (a table, or the result of a checkpoint); the job fails if it doesn't. Texts are cut by ``PATTERN``; equal
    words meet in one task, which encodes them once as long as it remembers them. Null and empty texts have no
    ids. Every row is encoded by itself, also where ids repeat or are null.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, known = encoding(ranks), {}
        for df in frames:
            sizes, ids = [], []
            for packed in df["words"]:
                words = json.loads(zstandard.decompress(packed))
                if len(known) > REMEMBERED:
                    known.clear()
                for w in words:
                    if w not in known:
                        known[w] = array("i", _word_ids(encoder, w)).tobytes()
                found = [known[w] for w in words]
                sizes.append(pack_numbers(np.fromiter(map(len, found), np.int32, len(found)) // 4))
                ids.append(pack_numbers(np.frombuffer(b"".join(found), np.int32)))
            yield pd.DataFrame({"run": df["run"], "words_hash": df["words_hash"], "bucket": df["bucket"], "sizes": sizes, "ids": ids})

    words = docs.mapInArrow(_deal(buckets, places=False), "run long, words_hash long, bucket int, words binary")
    encoded = words.repartitionById(buckets, "bucket").mapInPandas(look_up, "run long, words_hash long, bucket int, sizes binary, ids binary")
    runs = docs.mapInArrow(_deal(buckets, places=True), "run long, words_hash long, doc_ids array<long>, counts array<int>, places binary")
    together = runs.groupBy("run", "words_hash").cogroup(encoded.groupBy("run", "words_hash"))
    if not with_bytes:
        return together.applyInPandas(_put_back, "doc_id long, ids array<int>")

    def put_back_and_decode(run: pd.DataFrame, encoded: pd.DataFrame) -> pd.DataFrame:
        found = _put_back(run, encoded)
        return found.assign(bytes=_token_bytes(found["ids"], token_table(ranks)))

    return together.applyInPandas(put_back_and_decode, "doc_id long, ids array<int>, bytes binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``bytes``: the bytes that each document's ids stand for.

    The vocabulary bounds the table of tokens, whatever the corpus, so each task joins it to its own ids.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = token_table(ranks)
        for df in frames:
            yield df.assign(bytes=_token_bytes(df["ids"], table))

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, ids array<int>, bytes binary")


def byte_pair_round_trip(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode every text, decode the ids, and return the number of tokens and digests of ids and bytes."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return encode(docs, ranks, with_bytes=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and their exact way back, as digests."""
    return byte_pair_round_trip(documents(spark, folder))
