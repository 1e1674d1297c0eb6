"""The text operators against plain Python versions, on small made-up rows with odd ones among them."""

import collections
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

from rectune.llm import (
    byte_pairs, contamination, hosts, language, lines, near_duplicates, quality, secrets, token_counts, token_files,
)

LINE = "This line of more than forty characters stands in many documents."
BASE = " ".join(f"word{i}" for i in range(60))
# Made up for the tests: none of these is a real credential.
TEXTS = [
    None, "", " \n\t", "one two", BASE, BASE, BASE.replace("word5 ", "other "), BASE.upper(), "é 中文 <|endoftext|>  x\n\n y\x85z 'll don't",
    *[f"{LINE}\nown line number {i} that is also rather long, to be sure\n  {LINE.upper()} " for i in range(7)],
    'token = "04dbebab91ab85687d33eeaa" and login: someone', "login: someone, and nothing else", "a b c d e " * 40, "x" * 5000,
]
SCHEMA = "doc_id long, text string, lang string, spans string, n int, keep string, label int"


@pytest.fixture(scope="module")
def docs(spark):
    os.environ["PYTHONPATH"] = os.getcwd()
    rows = [(i, t, "en", "clash", 1, None, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id at all", None, None, None, None, None), rows[4]], SCHEMA).coalesce(2).checkpoint()


@pytest.fixture(scope="module")
def plain(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def test_weak_parts_count_only_together(docs):
    found = {r.doc.doc_id: [secrets.KINDS[s.kind] for s in r.spans] for r in secrets.linked_secrets(docs).collect()}
    at = next(i for i, t in enumerate(TEXTS) if t and t.startswith("token"))
    assert found[at] == ["assign", "hex", "weak_id"] and found[at + 1] == [] and found[0] == []
    assert len(found) == len(TEXTS) + 1


@pytest.mark.parametrize("gap, linked", [(150, True), (199, True), (230, False), (450, False)])
def test_parts_link_within_reach(spark, gap, linked):
    text = " " * 190 + "login: abc" + " " * (gap - 10) + "pwd: abcdef12"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert bool(secrets.linked_secrets(df, reach=200).first().spans) == linked


def test_page_verdicts(spark):
    link = '<a href="http://bad.net/x">'
    pages = spark.createDataFrame([
        (1, "http://A.example.org/en/1?x", ""), (2, "http://a.example.org/xx", ""), (3, None, None), (4, "no url", ""),
        (5, "http://bad.com/de/1", ""), (6, "http://linker.net/", '<a href="//bad.com/">'), (7, "http://plain.net", link)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_pages(pages).collect()}
    assert got == {1: ("a.example.org", "/en/1", "example.org/en/1", "block"), 2: ("a.example.org", "/xx", "org/", "allow"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("bad.com", "/de/1", "com/de/", "block"), 6: ("linker.net", "/", None, "block"), 7: ("plain.net", "", None, "allow")}


def test_distrust_reaches_sibling_hosts_through_their_domain(spark):
    hosts_of = ["a.farm.net", "x.b.farm.net", "a.one.co.uk", "b.one.co.uk", "b.two.co.uk", "10.0.0.1", "10.1.0.1", "c.port.net:80", "d.port.net:80"]
    pages = spark.createDataFrame([(i, f"http://{h}/", "") for i, h in enumerate(hosts_of)], "page_id long, url string, html string")
    rules = [("block", h + "/") for h in ("a.farm.net", "a.one.co.uk", "10.0.0.1", "c.port.net:80")]
    got = {r.host for r in hosts.judge_pages(pages, rules).collect() if r.verdict == "block"}
    assert got == set(hosts_of) - {"b.two.co.uk", "10.1.0.1"}


def test_distrust_goes_on_until_scores_settle(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}") for i in range(12)], "src string, dst string")
    seeds = spark.createDataFrame([("h12", 0.0, 1.0)], "host string, trust double, distrust double")
    got = {r.host: r.distrust for r in hosts.spread_trust(links, seeds).collect()}
    assert got == pytest.approx({f"h{i}": 0.15 * 0.85 ** (12 - i) for i in range(13)}, abs=1e-4)
    assert hosts.spread_trust(links, seeds.limit(0)).count() == 0


def test_codewords_stay_apart():
    for n in (2, 3, 4, 9, 30):
        codes = language.codewords(n)
        apart = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
        assert min(apart) >= 2 and (np.abs(codes.sum(0)) < n).all()


def test_language_of_held_out_documents(spark):
    got = language.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).toPandas()
    truth = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "lang").toPandas()
    held = got[got.held_out].merge(truth, on="doc_id")
    assert (held.lang == held.lang_pred).mean() > 0.97 and got.score.between(0, 1).all()


def test_nothing_learned_is_undetermined(docs):
    model = language.fit(docs.limit(0))
    assert model.predict("some text")[0] == language.NO_LANGUAGE


def test_byte_pairs_match_the_library_and_come_back(docs, plain, tokenizers_dir):
    ranks = os.path.join(tokenizers_dir, byte_pairs.RANKS)
    own = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    got = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert in_order((r.doc_id, r.ids, bytes(r.bytes)) for r in got) == in_order((i, own.encode_ordinary(t), t.encode()) for i, t in plain)
    assert in_order(byte_pairs.encode(docs, ranks, with_bytes=True).collect()) == in_order(got)


def test_edit_distance_against_the_plain_table():
    rnd = random.Random(1)
    for _ in range(500):
        a, b = [[rnd.randint(0, 3) for _ in range(rnd.randint(1, 9))] for _ in range(2)]
        row, best = list(range(len(a) + 1)), (len(a), 0)
        for j, y in enumerate(b, 1):
            last, row = row, [j]
            for i, x in enumerate(a, 1):
                row.append(min(last[i] + 1, row[-1] + 1, last[i - 1] + (x != y)))
            best = min(best, (row[-1], j))
        assert contamination.edit_distance(np.array(a), np.array(b))[0] == best[0]


def test_closest_passage_of_a_region():
    rnd = random.Random(4)
    for _ in range(200):
        item, words = (np.array(rnd.choices(range(4), k=rnd.randint(lo, hi))) for lo, hi in ((5, 9), (1, 18)))
        edits, start, length = contamination.best_passage(item, words)
        assert edits == min(contamination.edit_distance(item, words[i:])[0] for i in range(len(words) + 1))
        assert contamination.edit_distance(item, words[start : start + length]) == (edits, length)


def test_benchmark_items_are_found_with_edits(spark, docs):
    rnd, clean = random.Random(2), [f"w{i}" for i in range(3000)]
    items = [[rnd.choice(clean) for _ in range(n)] for n in (6, 12, 20, 33, 58)]
    rows, want = [(100, " ".join(rnd.choices(clean, k=400)))], set()
    for k, item in enumerate(items):
        for copy in range(6):
            words = list(item)
            for _ in range(contamination.allowed(len(item)) if copy else 0):
                words[rnd.randrange(len(words))] = "changed"
            rows.append((k * 10 + copy, " ".join(rnd.choices(clean, k=50) + words + rnd.choices(clean, k=50))))
            want.add((k * 10 + copy, k))
    held = spark.createDataFrame([*((k, " ".join(i).upper()) for k, i in enumerate(items)), (8, None), (9, "the")], "item_id long, text string")
    got = {(r.doc.doc_id, r.item_id) for r in contamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), held).collect()}
    assert got <= want and len(got) >= 0.95 * len(want)
    assert contamination.contaminated(docs, held).count() == contamination.contaminated(docs, held.limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 4, 40])
def test_shared_lines_stay_once(spark, docs, plain, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cut = lines.kept_text(F.col("text"), F.col("keep")).alias("t")
        got = lines.with_bitmaps(docs, lines.shared_line_bitmaps(docs)).select("doc_id", cut).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    key, at = lambda x: x.strip(" \t\n\v\f\r").lower(), collections.defaultdict(set)
    for i, t in plain:
        for x in t.split("\n"):
            at[key(x)].add(-1 if i is None else i)
    gone = lambda i, x: len(key(x)) >= 40 and len(at[key(x)]) >= 5 and max(at[key(x)]) != i
    assert in_order((r.doc_id, r.t or "") for r in got) == in_order((i, "\n".join(x for x in t.split("\n") if not gone(i, x))) for i, t in plain)


def test_token_counts_of_every_prefix(docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, token_counts.TOKENIZER)
    library, counter, rnd = Tokenizer.from_file(path), token_counts.PrefixCounter(path), random.Random(5)
    pool = [*"abcdefgh  \n\n\t''stre é中0123!?.-\x85\x1c", "'re", "'ll", "ing", " the", "----", "   "]
    for _ in range(300):
        text = "".join(rnd.choices(pool, k=rnd.randint(0, 14)))
        assert counter.counts(text).tolist() == [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]
    got = token_counts.prefix_token_counts(docs, path).collect()
    assert in_order((r.doc_id, r.n_tokens) for r in got) == in_order(
        (r.doc_id, len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())


def test_quality_measurements(docs, plain):
    got = quality.with_fail_bits(quality.rule_ledger(docs).select("doc_id", "ledger.*")).collect()
    want = []
    for i, t in plain:
        w, full = re.findall(r"[^\x20\x09-\x0D]+", t), [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if seen[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)}
        want.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(full) - len(set(full)), len(repeated), len(w) < 10))
    bit = quality.BIT["few_words"]
    assert in_order((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, bool(r.fail_bits & bit)) for r in got) == in_order(want)


def test_toxic_words_are_learned_and_judged_by_share(spark):
    # Made-up texts: "blarg" and "zounds" stand for insults in any language, "w0" to "w59" for ordinary words.
    rnd = random.Random(5)
    plain_text = lambda n: " ".join(f"w{rnd.randrange(60)}" for _ in range(n))
    rows = [(i, plain_text(40) + (" Blarg, zounds!" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    toxic = quality.toxic_words(known.drop("toxic"), known.select("doc_id", "toxic"))
    assert toxic == ["blarg", "zounds"]
    texts = [plain_text(50) + " blarg zounds", plain_text(50) + " blarg", plain_text(20000) + " blarg zounds", plain_text(300) + " stupid trash"]
    new = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = quality.with_fail_bits(quality.rule_ledger(new, toxic).select("doc_id", "ledger.*")).collect()
    assert {r.doc_id: bool(r.fail_bits & quality.BIT["toxic_words"]) for r in got} == {0: True, 1: False, 2: False, 3: False}


def test_word_length_spares_scripts_without_word_spaces(spark):
    texts = ["今天天气很好，我们一起去公园散步，然后回家吃饭。" * 2 + " ", "วันนี้อากาศดีมากเราไปเดินเล่นที่สวนสาธารณะ ", "今日は天気がいいので、公園まで散歩に行きました。 ", "𠀀" * 30 + " ", "x" * 30 + " ", "x" * 30 + "中文 "]
    docs = spark.createDataFrame([(i, t * 12) for i, t in enumerate(texts)], "doc_id long, text string")
    got = quality.with_fail_bits(quality.rule_ledger(docs).select("doc_id", "ledger.*")).collect()
    assert {r.doc_id for r in got if r.fail_bits & quality.BIT["word_length"]} == {4, 5}


def test_ablations_count_by_bits(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "fail_bits long")
    got = {r.rule: (r.n_rejected, r.n_only_by_it) for r in quality.ablations(ledger, "base").collect()}
    assert got == {"few_words": (3, 2), "repeated_windows": (1, 0)}


def test_token_files_come_back_whole(spark, docs, plain, tokenizers_dir, scratch_dir):
    path = os.path.join(tokenizers_dir, token_files.TOKENIZER)
    library, folder = Tokenizer.from_file(path), token_files.write_token_ids(docs, scratch_dir, path)
    got = sorted(token_files.read_token_ids(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *sorted(i for i, _ in plain if i is not None)]
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert [r.start for r in got] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert in_order((r.doc_id, x) for r, x in zip(got, ids)) == in_order((i, [*library.encode(t, add_special_tokens=False).ids, 2]) for i, t in plain)
    assert [r.doc_id for r in token_files.read_token_ids(spark, folder, [7]).collect()] == [7]


def test_near_duplicate_groups(spark, docs):
    got = {(r.doc.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, size=4).collect()}
    assert {(4, 4), (5, 4), (6, 4), (7, 4), (0, 0), (1, 1), (2, 2), (3, 3), (None, None)} <= got
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_chained_copies_against_all_pairs(spark):
    rnd, texts = random.Random(4), []
    for group in range(4):
        base = [f"g{group}w{i}" for i in range(80)]
        for _ in range(40):
            words = list(base)
            for _ in range(rnd.randint(0, 7)):
                words[rnd.randrange(80)] = f"x{rnd.random()}"
            texts.append(" ".join(words[: rnd.randint(60, 80)]))
    sets = [set(zip(*[t.split()[i:] for i in range(4)])) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in sorted(near_duplicates.near_duplicate_groups(df, size=4).collect(), key=lambda r: r.doc.doc_id)] == label


def test_digests_of_the_line_job(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    row = next(r for r in lines.line_dedup(spark, folder).collect() if r.n_dropped == 0)
    text = next(r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect() if r.doc_id == row.doc_id)
    assert row.kept_sha256 == hashlib.sha256(text.encode()).hexdigest() and zlib.decompress(lines.pack_bits(np.ones(3, bool)))


def test_pipeline_keeps_the_documents_columns(spark, docs):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, folder).checkpoint()
        assert out.columns == table.columns and 0 < out.count() <= table.count()
        table = out
    assert corpus_pipeline.STAGES[-1][1](spark, table, folder).count() == table.count()
