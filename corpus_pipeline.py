"""Prepares a document collection for training, stage by stage.

``documents`` go through quality rules, line dedup, near-dedup and benchmark decontamination; the last stage
returns their token ids. Each stage is a function of (spark, docs, folder) and reads what the one before
wrote, so a stopped run can go on from the last table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.llm import byte_pairs, contamination, lines, near_duplicates, quality
from rectune.llm.common import document_key, documents
from rectune.session import materialize, output_dir
from rectune.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the current quality policy rejects."""
    docs = docs.select(*COLUMNS)
    toxic = quality.toxic_words(docs, read_table(spark, folder, "labels"))
    judged = quality.rule_ledger(docs, toxic).select(*COLUMNS, "ledger.*")
    return quality.with_fail_bits(judged).where(quality.passes("2")).select(*COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many documents share from all but one; documents of which nothing but space is left go."""
    docs = docs.select(*COLUMNS)
    # Written bitmaps leave one Python function to the tasks that cut the texts.
    cut = lines.with_bitmaps(docs, materialize(lines.shared_line_bitmaps(docs))).withColumn("text", lines.kept_text(F.col("text"), F.col("keep")))
    cut = cut.where(F.col("keep").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", F.when(F.col("keep").isNull(), F.col("n_chars")).otherwise(length)).select(*COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    docs = docs.select(*COLUMNS)
    groups = near_duplicates.near_duplicate_groups(docs)
    extra = groups.where(~F.col("doc.doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc").alias("_doc"))
    return docs.withColumn("_doc", document_key(docs)).join(extra, "_doc", "left_anti").select(*COLUMNS)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = docs.select(*COLUMNS)
    found = contamination.contaminated(docs, read_table(spark, folder, "benchmark")).select(F.col("doc").alias("_doc")).distinct()
    return docs.withColumn("_doc", document_key(docs)).join(found, "_doc", "left_anti").select(*COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS)
    return byte_pairs.encode(docs, ranks, with_bytes=True).select("doc_id", "ids", F.sha2("bytes", 256).alias("text_sha256"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each writes a table to a new folder of the run."""
    out, docs = f"{output_dir(spark, 'corpus', out_dir, folder)}/{uuid.uuid4().hex}", documents(spark, folder)
    for i, (name, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{out}/{i}-{name.replace(' ', '-')}")
        docs = spark.read.parquet(path)
    return docs
