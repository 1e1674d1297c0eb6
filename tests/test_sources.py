"""Raw export files read back as numbered lines: an exact round trip."""

import os
import random

from rectune.operators.spend import spend_ratings
from rectune.sources.exports import read_lines, read_spend_exports


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_line_numbers_round_trip_across_blocks(spark, scratch_dir):
    # Made-up export lines for the test: headers, a byte-order mark, carriage returns, empty lines.
    rng = random.Random(7)
    folder = os.path.join(scratch_dir, "exports_round_trip")
    os.makedirs(folder, exist_ok=True)
    expected = {}
    for f in range(3):
        lines = ["\ufeffpub_id,game_id,saving"] + [
            f"{rng.randint(1, 500)},{rng.randint(0, 219)},{rng.uniform(0, 3000):.2f}" + ("\r" if i % 7 == 0 else "")
            for i in range(4000 + 1000 * f)
        ]
        lines[100] = ""
        name = f"part-{f}.csv"
        _write(folder, name, lines)
        expected[name] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file), {})[r.line_no] = r.value
    assert set(by_file) == set(expected)
    for name, lines in expected.items():
        # Hadoop's line reader drops a UTF-8 byte-order mark at the start of a file.
        want = {i + 1: v for i, v in enumerate(lines)}
        want[1] = want[1].lstrip("\ufeff")
        assert by_file[name] == want


def test_named_dataset_parses_like_the_tables(spark, scratch_dir):
    # Made-up spend exports for the test.
    folder = os.path.join(scratch_dir, "exports_dataset")
    os.makedirs(os.path.join(folder, "train"), exist_ok=True)
    os.makedirs(os.path.join(folder, "test"), exist_ok=True)
    _write(os.path.join(folder, "train"), "a.csv", ["pub_id,game_id,saving", '1,"90",1000', "1,78,999.99", "x,90,abc"])
    _write(os.path.join(folder, "test"), "b.csv", ["pub_id,game_id,saving", "2,90,1e3,a,b", "4,78,"])
    lines = read_spend_exports(spark, "web", os.path.join(folder, "train"), os.path.join(folder, "test"))
    got = sorted((r.side, r.line_no, r.user_id, r.item_id, r.rating) for r in spend_ratings(lines).collect())
    assert got == [("test", 2, 2, 90, 1.0), ("train", 2, 1, 90, 1.0), ("train", 3, 1, 78, 0.0)]
