"""Fields of export lines: odd spellings, and a parse that stays cheap on every line."""

from pyspark.sql import functions as F

from rectune.functions.parsing import parse_amount, parse_int32, strip_trailing_commas
from rectune.operators.spend import classify_spend_lines


def test_odd_ids_amounts_and_commas(spark):
    # Spellings made up for the test.
    ids = {"5": 5, "+5": 5, "-5": -5, "-" + "0" * 30 + "12": -12, "2147483647": 2147483647, "2147483648": None, "-2147483649": None, "9" * 30: None,
           "": None, "+": None, "5.0": None, " 5": None, "5\r": None, "\x005": None, "５": None}
    amounts = {" 7\r": 7.0, "\x00\t-1.5e2 ": -150.0, " 7": None, "7f": None, ".5": None, "-Infinity": float("-inf"), " ": None}
    tails = {"1,2,3,,": "1,2,3", ",,": "", "1,2,3,\r": "1,2,3,\r"}
    for parse, expected in ((parse_int32, ids), (parse_amount, amounts), (strip_trailing_commas, tails)):
        rows = spark.createDataFrame([(t,) for t in expected], "text string").select("text", parse(F.col("text")).alias("found")).collect()
        assert {r.text: r.found for r in rows} == expected


def test_no_line_is_rewritten_by_a_pattern(spark, capsys):
    classify_spend_lines(spark.createDataFrame([("1,2,3",)], "value string")).explain()
    assert "regexp_replace" not in capsys.readouterr().out
