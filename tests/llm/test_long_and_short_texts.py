"""Very long runs of white space, and very short benchmark items."""

import os
import time

from tokenizers import Tokenizer

from rectune.llm import byte_pairs, contamination, token_counts


def test_a_million_spaces_or_line_ends(spark):
    os.environ["PYTHONPATH"] = os.getcwd()
    ranks, path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (byte_pairs.RANKS, token_counts.TOKENIZER))
    texts = [" " * 1_000_000 + "word", "word" + "\n" * 500_000, "a\n\n \n" * 50_000 + "b", "\t" * 200_000 + " x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).checkpoint()
    start = time.time()
    back = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.bytes).decode() for r in back} == dict(enumerate(texts))
    library = Tokenizer.from_file(path)
    want = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in token_counts.prefix_token_counts(docs, path).collect()} == want
    assert time.time() - start < 120


def test_short_items_are_found_as_they_are(spark):
    docs = spark.createDataFrame([(1, "an answer is forty two or so, forty two"), (2, "forty two2"), (3, "Forty\nTWO"), (4, None), (5, "two forty is an")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "forty two"), (2, "is an answer"), (3, "is"), (4, ""), (5, "an answer is forty")], "item_id long, text string")
    got = {(r.doc.doc_id, r.item_id, r.start_word, r.edits, r.n_words) for r in contamination.contaminated(docs, items).collect()}
    assert got == {(1, 1, 3, 0, 2), (1, 3, 2, 0, 1), (1, 5, 0, 0, 4), (3, 1, 0, 0, 2), (5, 3, 2, 0, 1)}
