"""The text jobs over a folder of small tables: every returned column against plain Python, and what the pipeline keeps."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rectune.llm import byte_pairs, contamination, hosts, near_duplicates, quality, secrets, token_counts, token_files

RND = random.Random(11)
VOCABULARY = ["".join(RND.choices("abcdefghijklmnopqrstuvwxyz", k=RND.randint(3, 9))) for _ in range(900)]
SHARED = "All of these documents end with this one line of more than forty characters."


def prose(n):
    return " ".join(RND.choices(VOCABULARY, k=n))


ITEM = prose(30)
CLEAN = {i: prose(RND.randint(40, 300)) for i in range(10)}
# Documents that a stage of the pipeline drops, by the stage.
DROPPED = {
    "quality": {20: "far too short", 21: "the very same words " * 30, 22: None, 23: "", 24: "# $ % " * 20, 25: prose(60) + " blarg zounds blarg"},
    "copies": {30: CLEAN[3], 31: CLEAN[4].upper(), 32: CLEAN[5] + " more"},
    "benchmark": {40: f"{prose(50)} {ITEM} {prose(50)}", 41: f"{prose(80)} {ITEM.replace(' ', chr(10), 3)}"},
}
CUT = {i: f"{prose(60)}\n{SHARED}" for i in range(50, 57)}
# Made up for the test: none of these is a real credential. "blarg" and "zounds" stand for insults.
ODD = {
    60: 'API-key? api_key="abc/def+1" passwd : short secret=abcdefg, toKEN = \'0123456789abcdef01234567\'', 61: "AKIA" + "Q" * 16 + " and AKIA" + "Q" * 15,
    62: "é 中文 <|endoftext|>  x\n\n y\x85z 'll don't <s>", 63: " \n\t", 64: "x" * 4000, 65: "line\n" * 3000 + "  end",
}
TOXIC = {100 + i: prose(40) + (" Blarg, zounds!" if i % 4 == 0 else "") for i in range(120)}
TEXTS = CLEAN | DROPPED["quality"] | DROPPED["copies"] | DROPPED["benchmark"] | CUT | ODD | TOXIC


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    os.environ["PYTHONPATH"] = os.getcwd()
    out = os.path.join(scratch_dir, "text_tables")
    rows = [(i, t, "en", "web", len(t or ""), "clash") for i, t in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, keep string")
    docs.repartition(3).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int((i - 100) % 4 == 0)) for i in TOXIC], "doc_id long, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    pages = [(1, "http://a.ORG/x", ""), (2, "http://example.org/en/12", ""), (3, "http://example.org/es", ""), (4, "https://www.shop.com/fr/?q", None),
             (5, "http://shop.com/de/a#b", ""), (6, None, None), (7, "http://org/", ""), (8, "http://myexample.org/es/", ""), (9, "nothing", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{out}/pages.parquet")
    return out


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def by_id(rows):
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_secret_spans(spark, folder):
    value = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {"assign": (f"(?i:password|passwd|secret|token|api_?key){value}", 1, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    got = by_id(secrets.secret_spans(spark, folder).collect())
    assert got.keys() == TEXTS.keys()
    for i, t in TEXTS.items():
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, (pattern, group, least)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, t or "") if len(m[group]) >= least)
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert got[i][:4] == (*(sum(s[3] == k for s in spans) for k in kinds), sha(",".join(listed))), t
        assert set(listed) <= set(got[i][4].split(","))
    assert got[60][:3] == (3, 0, 1) and got[61][1] == 1


def test_page_rules(spark, folder):
    got = by_id(hosts.page_verdicts(spark, folder).collect())
    assert {i: r[2] for i, r in got.items()} == {1: "org/", 2: "example.org/en/1", 3: "org/", 4: "com/fr/", 5: "com/de/", 6: None, 7: "org/", 8: "org/", 9: None}
    assert {i: r[3] for i, r in got.items()} == {1: "allow", 2: "block", 3: "allow", 4: "allow", 5: "block", 6: "allow", 7: "allow", 8: "allow", 9: "allow"}
    assert got[1][:2] == ("a.org", "/x") and got[4][:2] == ("www.shop.com", "/fr/") and got[9][:2] == ("", "")


def test_document_tokens(spark, folder):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(t or "") for i, t in TEXTS.items()}
    want = {i: (len(x), sha(",".join(map(str, x))), sha(TEXTS[i] or "")) for i, x in ids.items()}
    assert by_id(byte_pairs.document_tokens(spark, folder).collect()) == want


def test_encoding_fails_if_a_second_read_differs(spark, folder):
    # Random texts stand for a table whose partitions change between two reads.
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("text", F.concat("text", F.expr("uuid()")))
    changing = docs.mapInPandas(lambda frames: (f.assign(text=f["text"] + os.urandom(4).hex()) for f in frames), docs.schema)
    with pytest.raises(Exception, match="second time"):
        byte_pairs.encode(changing, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS)).collect()


def test_document_token_counts_and_files(spark, folder, scratch_dir):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS.items()}
    got = by_id(token_counts.document_token_counts(spark, folder).collect())
    assert {i: r[:3] for i, r in got.items()} == {i: (len((TEXTS[i] or "").encode()), len(x), len(x) > 512) for i, x in ids.items()}
    want, start = {}, 0
    for i in sorted(ids):
        whole = [*ids[i], token_files.END]
        want[i] = (start, len(whole), zlib.crc32(np.array(whole, "<u4").tobytes()))
        start += len(whole)
    assert by_id(token_files.document_token_files(spark, folder, out_dir=scratch_dir).collect()) == want


def test_dictionary_samples_are_bounded(spark):
    docs = spark.createDataFrame([(1, "a b " * 200_000), (2, None), *[(3, "same id")] * 500], "doc_id long, text string")
    sizes = [len(r.ids) for r in token_files.id_samples(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)).collect()]
    assert max(sizes) <= token_files.SAMPLE_BYTES and len(sizes) <= token_files.DICTIONARY_TEXTS


def test_quality_verdicts(spark, folder):
    got = {r.doc_id: r for r in quality.quality_verdicts(spark, folder).collect()}
    for i, t in TEXTS.items():
        w, lines = words(t), [x for x in (t or "").split("\n") if words(x)]
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        many = {x for x in windows if windows.count(x) > 1} if len(set(windows)) < len(windows) else ()
        repeated = len({j for k, x in enumerate(windows) if x in many for j in range(k, k + 5)})
        failed = len(w) < 10 or 100 * repeated > 20 * len(w)
        r = got[i]
        assert tuple(r)[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r.kept)
    assert {i for i, r in got.items() if not r.kept} >= DROPPED["quality"].keys() and all(got[i].kept for i in [*CLEAN, *CUT])
    assert {i for i in TOXIC if not got[i].kept} == {i for i in TOXIC if i % 4 == 0}


def test_document_groups(spark, folder):
    sets = {}
    for i, t in TEXTS.items():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(t)]
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    label = {i: i for i in TEXTS}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    got = by_id(near_duplicates.document_groups(spark, folder).collect())
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in TEXTS}


def test_contaminated_documents(spark, folder):
    got = {(r.doc_id, r.item_id, r.edits, r.n_words) for r in contamination.contaminated_documents(spark, folder).collect()}
    assert got == {(i, 1, 0, 30) for i in DROPPED["benchmark"]}


def test_pipeline_keeps_clean_documents_only(spark, folder, scratch_dir):
    ids = corpus_pipeline.run(spark, folder, os.path.join(scratch_dir, "corpus"))
    left = {r.doc_id: r for r in ids.collect()}
    assert not left.keys() & {i for stage in DROPPED.values() for i in stage}
    assert left.keys() >= CLEAN.keys() | CUT.keys() | {i for i in TOXIC if i % 4}
    # The last document with the shared line keeps it.
    want = CLEAN | {i: t if i == max(CUT) else t.removesuffix("\n" + SHARED) for i, t in CUT.items()}
    assert {i: left[i].text_sha256 for i in want} == {i: sha(t) for i, t in want.items()}
