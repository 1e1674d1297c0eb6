"""Source mixing, the Merkle manifest and fill-in-the-middle against plain versions, on small made-up rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rectune.llm import infilling, manifest, mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, tree string, at int, key string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _rows():
    rnd, rows = random.Random(3), []
    for i in range(400):
        words = [rnd.choice(["alpha", "beta", "é中", "x", "##"]) for _ in range(rnd.choice([0, 1, 7, 30, 200]))]
        text = "".join(w + rnd.choice([" ", "\n", "\n\n", "\t"]) for w in words)
        # A third of all rows share one source; ids leave gaps and some are negative.
        source = "big" if i % 3 == 0 else rnd.choice(["a", "b", "é", None, "z"])
        rows.append((rnd.choice([-1, 1]) * (i * i * 37 + 1), rnd.choice([text, text.strip(), text]), rnd.choice(["en", "de", None]), source, len(text), "clash", "clash", 1, "clash"))
    rows += [(7, None, "en", "a", None, "", "", 1, ""), (8, "", "fr", "one", 0, "", "", 1, ""), (9, "holds <S> a marker", "en", "a", 18, "", "", 1, ""),
             (10, "line\n" * 30000, "en", "a", 150000, "", "", 1, ""), (11, "no line end " * 9000, None, "b", 1, "", "", 1, "")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    os.environ["PYTHONPATH"] = os.getcwd()
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).checkpoint()


def _mixed(docs):
    keys = mixing.sampling_keys(docs.drop("size", "key"), mixing.word_count(F.col("text")), mixing.letter_quality(F.col("text"))).checkpoint()
    return keys, mixing.with_copies(keys, mixing.plan_mixture(keys)).select("doc_id", "text", "source", "size", "key", "source_size", "target", "copies").collect()


def _targets(sizes, weights, most=3):
    """Reshare what is above the bound until nothing is."""
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if target[s] > most * sizes[s]} - full
        if not above:
            return target
        full |= above


def test_mixture_meets_the_targets_by_whole_documents(docs):
    keys, got = _mixed(docs)
    sizes = collections.Counter()
    for r in got:
        assert r.size == len(WORD.findall(r.text or ""))
        sizes[r.source] += r.size
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = _targets({s: sizes[s] for s in names}, {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)})
    assert len(got) == docs.count() and sum(want.values()) == pytest.approx(sum(sizes.values()))
    for s in names:
        mine = sorted((r for r in got if r.source == s), key=lambda r: (r.key, r.doc_id))
        assert {r.source_size for r in mine} == {sizes[s]} and mine[0].target == pytest.approx(want[s])
        epochs = int(want[s] // sizes[s]) if sizes[s] else 0
        rest, so_far, copies = want[s] - epochs * sizes[s], 0, []
        for r in mine:  # the plain sequential version
            copies.append(epochs + (rest > 0 and so_far + r.size / 2 < rest))
            so_far += r.size
        assert [r.copies for r in mine] == copies
        taken = sum(r.size * r.copies for r in mine)
        assert abs(taken - want[s]) <= max(r.size for r in mine) / 2 and max(copies) <= 3
    assert sorted(map(repr, _mixed(docs)[1])) == sorted(map(repr, got))


def test_better_texts_are_taken_first(spark):
    rows = [(i, ("good words here " if i % 2 else "$$$ ### words ") * 5, "s") for i in range(2000)] + [(5000 + i, "other text", "t") for i in range(10)]
    _, got = _mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    extra = [r for r in got if r.source == "s" and r.copies == 1]
    keys = {r.doc_id: r.key for r in got if r.source == "s"}
    early = sorted(keys, key=keys.get)[:600]
    assert len(extra) > 0 and np.mean([i % 2 for i in early]) > 0.9


def test_given_weights_and_empty_tables(spark, docs):
    keys, _ = _mixed(docs)
    weights = docs.sparkSession.createDataFrame([("a", 1.0), (None, 1.0)], "source string, weight double")
    plan = {r.source: r for r in mixing.plan_mixture(keys, weights).collect()}
    assert plan["big"].target == 0 and plan["big"].epochs == 0 and plan["a"].target > 0 and plan[None].target > 0
    empty = mixing.with_copies(keys.limit(0), mixing.plan_mixture(keys.limit(0)))
    assert empty.count() == 0


def _plain_tree(leaves):
    """Root of a list of digests and, for each of them, the siblings on its way up."""
    level, at, siblings = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, place in enumerate(at):
            run = level[place // 2 * 2 : place // 2 * 2 + 2]
            siblings[i] += [x for k, x in enumerate(run) if k != place % 2]
            at[i] = place // 2
        level = [_sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
    return level[0], siblings


def _leaf(r, more=0):
    n_chars = None if r[4] is None else r[4] + more
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], n_chars, r[1])))


@pytest.fixture(scope="module")
def plain_manifest():
    """What the manifest of the rows has to be: doc_id to leaf, subroot, root, digest of siblings, and whether it was left alone."""
    rows, want = sorted(_rows()), {}
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, x or ""))
    trees = {g: _plain_tree([_leaf(r) for r in rows if r[2] == g]) for g in langs}
    root, above = _plain_tree([trees[g][0] for g in langs])
    for g, upper in zip(langs, above):
        for r, own in zip([r for r in rows if r[2] == g], trees[g][1]):
            tampered = zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[4] is not None
            want[r[0]] = (_leaf(r), trees[g][0], root, _sha("".join(own + upper)), not tampered)
    return want


def test_manifest_job_against_a_plain_tree(spark, docs, scratch_dir, plain_manifest):
    docs.write.mode("overwrite").parquet(f"{scratch_dir}/manifest/documents.parquet")
    got = manifest.dataset_manifest(spark, f"{scratch_dir}/manifest").collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == plain_manifest
    assert all((r.folded_root == r.root) == r.verified for r in got) and sum(not r.verified for r in got) > 20


@pytest.mark.parametrize("height", [1, 3])
def test_trees_of_many_blocks(docs, plain_manifest, height):
    leaves = docs.withColumn("leaf", manifest.leaf_digest([F.col(c) for c in manifest.LEAF]))
    proofs = manifest.merkle_proofs(leaves, "lang", ["n_chars"], height)
    got = proofs.withColumns({"siblings": manifest.siblings_digest(F.col("steps")), "folded": manifest.folded(F.col("leaf"), F.col("steps"))}).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.siblings) for r in got} == {i: w[:4] for i, w in plain_manifest.items()}
    assert all(r.folded == r.root for r in got)


def test_repeated_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "d"), (5, "e"), (-3, "f")]
    leaves = spark.createDataFrame([(i, _sha(x), "g") for i, x in rows], "doc_id long, leaf string, g string")
    root, _ = _plain_tree([leaf for _, leaf in sorted(((i is not None, i or 0), _sha(x)) for i, x in rows)])
    got = manifest.merkle_proofs(leaves, "g").withColumn("folded", manifest.folded(F.col("leaf"), F.col("steps"))).collect()
    assert len(got) == len(rows) and {r.folded for r in got} == {r.root for r in got} == {root}
    assert manifest.merkle_proofs(leaves.limit(0), "g").count() == 0


def _plain_example(doc_id, text):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n, digest = len(units), _sha(f"7:{'' if doc_id is None else doc_id}")
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    return (n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else (n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


def test_infilling_job_against_lists_of_lines(spark, docs, scratch_dir):
    odd = spark.createDataFrame([(None, "no id\n\n <"), (20, "𝄞 wide\r\n<S"), (21, ">\n" * 5), (22, "\n"), (23, "x" * 5000)], "doc_id long, text string")
    docs.unionByName(odd, allowMissingColumns=True).write.mode("overwrite").parquet(f"{scratch_dir}/infilling/documents.parquet")
    texts = [(r[0], r[1] or "") for r in _rows()] + [(r.doc_id, r.text) for r in odd.collect()]
    got = infilling.infilling_examples(spark, f"{scratch_dir}/infilling").collect()
    want = {(i, *(e := _plain_example(i, t))[:4], _sha(e[4]), _sha(t)) for i, t in texts}
    assert {tuple(r) for r in got} == want and len(got) == len(texts)


@pytest.mark.parametrize("unit, pattern", [("word", r"\S*\s|\S+"), ("sentence", r"[^.!?\n]*[.!?\n]|[^.!?\n]+")])
def test_units_of_several_classes(unit, pattern):
    rnd = random.Random(4)
    for size in [0, 1, 2, 5, 60, 700, 3000]:
        text = "".join(rnd.choices("ab .!?\n\té中", k=size))
        units, ends = re.findall(pattern, text), infilling.Boundaries(text, unit)
        assert ends.n == len(units)
        assert [ends.cut(k) for k in range(ends.n + 1)] == np.cumsum([0, *map(len, units)]).tolist()


def test_rates_and_empty_tables(spark, docs):
    made = docs.select(infilling.fill_in_middle(F.col("doc_id"), F.col("text"), rate=50, suffix_first=0).alias("made")).groupBy("made.form").count().collect()
    counts = {r["form"]: r["count"] for r in made}
    assert set(counts) == {"plain", "psm"} and 0.3 < counts["psm"] / docs.count() < 0.6
    assert docs.limit(0).select(infilling.fill_in_middle(F.col("doc_id"), F.col("text"))).count() == 0
