"""Spend export lines to ratings.

A spend line is meant as ``pub_id,game_id,saving[,extra...]``. Each line gets exactly one outcome:

* ``short``      -- fewer than 3 fields once trailing empty fields are dropped;
* ``bad_amount`` -- field 3, trimmed of characters up to U+0020, is not a number (headers land here);
* ``bad_id``     -- the amount parses but player (field 1 as is) or game (field 2 without double
  quotes) is not an optional sign plus ASCII digits within 32-bit range;
* ``accepted``   -- everything else; ``rating`` is 1.0 when the amount is >= the threshold and not NaN.

The amount is checked before the ids, so a header with a word as amount is rejected rather than
counted as a bad id. All of it is one narrow projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rectune.functions.parsing import binarize, field, parse_amount, parse_int32, split_fields

SHORT = "short"
BAD_AMOUNT = "bad_amount"
BAD_ID = "bad_id"
ACCEPTED = "accepted"

SPEND_THRESHOLD = 1000.0


def classify_spend_lines(lines: DataFrame, threshold: float = SPEND_THRESHOLD, value_col: str = "value") -> DataFrame:
    """Add ``outcome``, ``user_id``, ``item_id``, ``spend`` and ``rating`` to every line.

    ``user_id``, ``item_id``, ``spend`` and ``rating`` are set only on accepted lines.
    """
    parts = F.col("_parts")
    staged = lines.withColumn("_parts", split_fields(F.col(value_col))).select(
        "*",
        parse_amount(field(parts, 2)).alias("spend"),
        parse_int32(field(parts, 0)).alias("_user"),
        parse_int32(F.replace(field(parts, 1), F.lit('"'), F.lit(""))).alias("_item"),
    )
    outcome = (
        F.when(F.size("_parts") < 3, F.lit(SHORT))
        .when(F.col("spend").isNull(), F.lit(BAD_AMOUNT))
        .when(F.col("_user").isNull() | F.col("_item").isNull(), F.lit(BAD_ID))
        .otherwise(F.lit(ACCEPTED))
    )
    accepted = outcome == F.lit(ACCEPTED)
    return staged.select(
        *[c for c in lines.columns],
        outcome.alias("outcome"),
        F.when(accepted, F.col("_user")).alias("user_id"),
        F.when(accepted, F.col("_item")).alias("item_id"),
        F.when(accepted, F.col("spend")).alias("spend"),
        F.when(accepted, binarize(F.col("spend"), threshold)).alias("rating"),
    )


def accepted_spend(lines: DataFrame, threshold: float = SPEND_THRESHOLD, on_bad_id: str = "drop") -> DataFrame:
    """Accepted lines with ``user_id``, ``item_id``, ``spend``, ``rating`` (the raw ``value`` dropped).

    ``on_bad_id="error"`` fails the job at the first line with a valid amount and a bad id (strict
    runs that must not lose a line); ``"drop"`` (the default) leaves such lines out.
    """
    if on_bad_id not in ("drop", "error"):
        raise ValueError("on_bad_id must be 'drop' or 'error'")
    classified = classify_spend_lines(lines, threshold)
    if on_bad_id == "error":
        classified = classified.withColumn(
            "outcome",
            F.when(
                F.col("outcome") == BAD_ID,
                F.raise_error(F.concat(F.lit("bad id in spend line: "), F.col("value"))),
            ).otherwise(F.col("outcome")),
        )
    return keep_outcome(classified, ACCEPTED, [c for c in lines.columns if c != "value"])


def keep_outcome(classified: DataFrame, outcome: str, keep: list[str]) -> DataFrame:
    """Rows of one outcome, parsing each line once.

    A plain ``where(outcome == ...)`` would be pushed below the parsing projection with the
    outcome expression substituted in, so every line would be parsed again for the filter and
    for each output column. Packing the parsed row into a struct and keeping it through a
    generator (``inline`` of a filtered one-element array) keeps the parse in one projection.
    """
    packed = classified.select(
        F.struct(*keep, "user_id", "item_id", "spend", "rating", "outcome").alias("_row")
    )
    kept = packed.select(F.inline(F.filter(F.array("_row"), lambda r: r["outcome"] == F.lit(outcome))))
    return kept.drop("outcome")


def spend_ratings(lines: DataFrame, threshold: float = SPEND_THRESHOLD) -> DataFrame:
    """Accepted lines as ratings: the key columns of the input plus ``user_id, item_id, rating``."""
    return accepted_spend(lines, threshold).drop("spend")


def is_positive(value: Column | str, threshold: float = 0.0) -> Column:
    """Strictly above ``threshold`` and not NaN."""
    c = F.col(value) if isinstance(value, str) else value
    return ~F.isnan(c) & (c > F.lit(threshold))


# DuckDB form of the same classification, over a view named spend_lines. Views and columns
# match the Spark output, so any job over accepted lines can be checked against it.
SPEND_CLASSIFIED_SQL = r"""
spend_fields AS (
  SELECT dataset, side, file, line_no, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS parts
  FROM spend_lines
),
spend_typed AS (
  SELECT *,
    regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount_text,
    parts[1] AS user_text,
    replace(parts[2], '"', '') AS item_text
  FROM spend_fields
),
spend_values AS (
  SELECT *,
    CASE WHEN regexp_matches(amount_text,
              '^([+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$')
         THEN CAST(amount_text AS DOUBLE) END AS amount,
    CASE WHEN regexp_matches(user_text, '^[+-]?[0-9]+$') THEN TRY_CAST(user_text AS HUGEINT) END AS user_wide,
    CASE WHEN regexp_matches(item_text, '^[+-]?[0-9]+$') THEN TRY_CAST(item_text AS HUGEINT) END AS item_wide
  FROM spend_typed
),
spend_classified AS (
  SELECT dataset, side, file, line_no, value,
    CASE WHEN len(parts) < 3 THEN 'short'
         WHEN amount IS NULL THEN 'bad_amount'
         WHEN user_wide IS NULL OR item_wide IS NULL
              OR user_wide NOT BETWEEN -2147483648 AND 2147483647
              OR item_wide NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_id'
         ELSE 'accepted' END AS outcome,
    user_wide, item_wide, amount
  FROM spend_values
),
spend_accepted AS (
  SELECT dataset, side, file, line_no,
         CAST(user_wide AS INTEGER) AS user_id,
         CAST(item_wide AS INTEGER) AS item_id,
         amount AS spend,
         CASE WHEN NOT isnan(amount) AND amount >= 1000 THEN 1.0 ELSE 0.0 END::DOUBLE AS rating
  FROM spend_classified WHERE outcome = 'accepted'
)
"""
