"""Credentials in texts: strong ones by their form, weak ones by what stands near them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.llm.common import document_key, documents
from rectune.session import materialize

#: Kinds of spans in the order in which spans with one start are listed. The first three count
#: alone; the others only beside a complementary part.
KINDS = ("assign", "access", "hex", "weak_id", "weak_secret", "endpoint")
IDENTIFIER, SECRET, ENDPOINT = 0, 1, 2
ROLE = {"assign": SECRET, "access": IDENTIFIER, "hex": SECRET, "weak_id": IDENTIFIER, "weak_secret": SECRET, "endpoint": ENDPOINT}

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind, pattern, fewest characters of the measured group, group, strings of which a lower-cased text with a match has one
PATTERNS = (
    ("assign", re.compile(r"(password|passwd|secret|token|api_?key)" + _VALUE, re.I | re.A), 6, 2, ("passw", "secret", "token", "api")),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 20, 0, ("akia",)),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 24, 0, ()),
    ("weak_id", re.compile(r"\b(user_?name|user_?id|login|client_?id|access_?key_?id)" + _VALUE, re.I | re.A), 3, 2, ("user", "login", "client", "access")),
    ("weak_secret", re.compile(r"\b(pwd|pass|passphrase|private_?key|auth|credential)" + _VALUE, re.I | re.A), 6, 2, ("pwd", "pass", "private", "auth", "credential")),
    ("endpoint", re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]+", re.I | re.A), 8, 0, ("://",)),
)
SPAN = "struct<start:int,kind:int,end:int>"


def text_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every part in a text, by start and kind, in code points, end exclusive."""
    if not text:
        return []
    lower, out = text.lower(), []
    for kind, (_, pattern, least, group, needs) in enumerate(PATTERNS):
        if not needs or any(x in lower for x in needs):
            out += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(out)


def _find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for df in frames:
        yield pd.DataFrame({"doc": df["doc"], "spans": [[dict(zip(("start", "kind", "end"), s)) for s in text_spans(t)] for t in df["text"]]})


def linked_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Spans of credentials per document: ``doc`` (see ``document_key``) and ``spans``.

    Strong spans (an assignment to a secret's name, an access key id, a long hexadecimal run) are always
    reported. A weak identifier or an endpoint is reported if a secret starts at most ``reach``
    characters away in the same document, a weak secret if an identifier or an endpoint does.

    That is an interval join of the parts of a document. Positions fall into bins of ``reach``
    characters; each bin keeps only the first and last start of each role, which is enough to decide
    for its own and both neighbouring bins. So the join has one row a weak part, however many parts lie near.

    A null or empty text has no spans. Repeated rows give repeated results.
    """
    key = "struct<doc_id:{},text_hash:bigint>".format(docs.schema["doc_id"].dataType.simpleString())
    found = materialize(docs.select(document_key(docs).alias("doc"), "text").mapInPandas(_find, f"doc {key}, spans array<{SPAN}>"))
    strong = len(PATTERNS) // 2
    role = F.element_at(F.array(*[F.lit(ROLE[k]) for k in KINDS]), F.col("span.kind") + 1)
    # Only documents with a weak part need the join.
    parts = (
        found.where(F.exists("spans", lambda s: s.kind >= strong)).dropDuplicates(["doc"])
        .select("doc", F.explode("spans").alias("span"))
        .select("doc", "span", role.alias("role"), F.floor(F.col("span.start") / reach).alias("bin"))
    )
    ends = parts.groupBy("doc", "bin", "role").agg(F.min("span.start").alias("first"), F.max("span.start").alias("last"))
    near = ends.select("doc", "role", "first", "last", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("side"), "bin")
    near = near.select("doc", (F.col("bin") - F.col("side")).alias("bin"), "role", "side", "first", "last")
    of = lambda agg, r, side, what: agg(F.when((F.col("role") == r) & (F.col("side") == side), F.col(what)))
    near = near.groupBy("doc", "bin").agg(
        *[c for r in (IDENTIFIER, SECRET, ENDPOINT) for c in (
            of(F.max, r, -1, "last").alias(f"before{r}"), of(F.max, r, 0, "last").alias(f"here{r}"), of(F.min, r, 1, "first").alias(f"after{r}"))])
    at = F.col("span.start")
    beside = lambda r: F.coalesce(F.col(f"here{r}").isNotNull() | (F.col(f"before{r}") >= at - reach) | (F.col(f"after{r}") <= at + reach),
                                  F.lit(False))
    linked = (
        parts.where(F.col("span.kind") >= strong).join(near, ["doc", "bin"])
        .where(F.when(F.col("role") == SECRET, beside(IDENTIFIER) | beside(ENDPOINT)).otherwise(beside(SECRET)))
        .groupBy("doc").agg(F.collect_list("span").alias("linked"))
    )
    sure = F.filter("spans", lambda s: s.kind < strong)
    return found.join(linked, "doc", "left").select(
        "doc", F.array_sort(F.concat(sure, F.coalesce("linked", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of every document, counted by kind, with a digest of the strong ones."""
    found = linked_secrets(documents(spark, folder))
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == KINDS.index(kind))).cast("long")
    return found.select(
        F.col("doc.doc_id").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s.kind < len(PATTERNS) // 2)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
