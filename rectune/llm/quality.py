"""Quality rules as a ledger: every rule is evaluated once, policies are chosen afterwards."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.llm.common import GAP, documents
from rectune.session import materialize
from rectune.sources.tables import read_table

#: Characters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese, with their punctuation.
UNSPACED = r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3001}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF1F}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"

#: Rule name and its condition over the measurements. A rule's place is its bit and never changes.
#: ``insults`` is retired: its bit stays unset. A single toxic word says nothing about a text's share of them.
RULES: tuple[tuple[str, Callable[[], Column]], ...] = (
    ("few_words", lambda: F.col("n_words") < 10),
    ("repeated_windows", lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    ("symbols", lambda: 4 * F.col("n_symbols") > F.col("n_words")),
    ("duplicate_lines", lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines")),
    ("capitals", lambda: 2 * F.col("n_capitals") > F.col("word_chars")),
    ("word_length", lambda: (2 * F.col("n_unspaced") <= F.col("word_chars")) & (
        (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")))),
    ("insults", lambda: F.lit(False)),
    ("toxic_words", lambda: (F.col("n_toxic") >= 2) & (100 * F.col("n_toxic") > F.col("n_words"))),
)
BIT = {name: 1 << i for i, (name, _) in enumerate(RULES)}
#: Which rules reject a document, by version of the policy. Versions are added, never changed.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2": ("few_words", "repeated_windows", "symbols", "duplicate_lines", "capitals", "word_length", "toxic_words"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, width: int = 5) -> Column:
    """Words inside windows of ``width`` words that occur more than once, the first included.

    Windows are compared by 64-bit hashes. Only texts in which hashes repeat pay for the sort that
    brings equal windows together.
    """
    def covered(ordered: Column) -> Column:
        same = lambda x, i: (F.get(ordered, i - 1)["hash"] == x["hash"]) | (F.get(ordered, i + 1)["hash"] == x["hash"])
        starts = F.sort_array(F.transform(F.filter(ordered, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))
        first = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(starts, first, lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(width), at - s["last"])).alias("n")), lambda s: s["n"])

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(ordered, covered))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    return F.when(F.size(words) <= width, 0).otherwise(_let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), count)))


def _plain_words(text: Column) -> Column:
    """Runs of letters, marks and digits, in lower case."""
    return F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")


def toxic_words(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> list[str]:
    """Words typical of toxic documents, learned from those that ``labels`` (``doc_id``, ``toxic``) covers.

    A word's weight is the logarithm of its odds to stand in a toxic document over those to stand in another
    one. It counts as toxic if its odds are three times as high even at two standard errors below the weight,
    so neither rare words nor those common everywhere get in.

    At most ``most`` labels count, those whose ids have the smallest hashes. So they can be broadcast, texts needn't travel
    to meet them, and the number of words stays bounded too.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    known = materialize(docs.join(F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)), "doc_id").select("toxic", "text"))
    n = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    seen = known.select("toxic", F.explode(F.array_distinct(_plain_words(F.col("text")))).alias("word")).where("word != ''")
    counts = seen.groupBy("word").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_other"))
    a, b = F.col("in_toxic") + 0.5, F.col("in_other") + 0.5
    weight = F.log(a / (n.get(1, 0) + 1 - a)) - F.log(b / (n.get(0, 0) + 1 - b))
    return sorted(r["word"] for r in counts.where(weight - 2 * F.sqrt(1 / a + 1 / b) > F.log(F.lit(3.0))).select("word").collect())


def rule_ledger(docs: DataFrame, toxic: Collection[str] = ()) -> DataFrame:
    """``docs`` with one column ``ledger``: the measurements that the rules need.

    ``toxic`` are the words that count as toxic, see ``toxic_words``. A null text counts as empty: it has no
    words and fails ``few_words``. All other columns stay.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    length = lambda c: F.length(c).cast("long")
    only = lambda keep: length(F.regexp_replace(text, f"[^{keep}]+", ""))
    inner = lambda c: F.size(c).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, GAP), lambda w: w != "")
    found = F.filter(_plain_words(text), lambda w: w.isin(*toxic)) if toxic else F.array()
    measured = _let(words, lambda w: F.struct(inner(w).alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")))
    measured = _let(measured, lambda m: F.struct(
        m["n_words"].alias("n_words"), length(F.regexp_replace(text, GAP, "")).alias("word_chars"), only("#*$%&|<>").alias("n_symbols"),
        _let(lines, lambda x: F.struct(inner(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
        m["n_repeat_words"].alias("n_repeat_words"), only(r"\p{Lu}").alias("n_capitals"), only(UNSPACED).alias("n_unspaced"),
        inner(found).alias("n_toxic")))
    # The rules name plain columns; a struct's fields become such within one expression.
    def judge(m: Column) -> Column:
        fields = {"n_lines": m["lines"]["all"], "n_dup_lines": m["lines"]["dup"]} | {
            k: m[k] for k in ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_capitals", "n_unspaced", "n_toxic")}
        return F.struct(*[v.alias(k) for k, v in fields.items()])
    return docs.withColumn("ledger", _let(measured, judge))


def with_fail_bits(measured: DataFrame) -> DataFrame:
    """Add ``fail_bits``, one bit for each failed rule, to a table of measurements."""
    bits = F.lit(0).cast("long")
    for name, fails in RULES:
        bits = bits.bitwiseOR(F.when(fails(), F.lit(BIT[name])).otherwise(0).cast("long"))
    return measured.withColumn("fail_bits", bits)


def passes(policy: str) -> Column:
    """Whether ``fail_bits`` has none of the rules of a policy."""
    return F.col("fail_bits").bitwiseAND(F.lit(sum(BIT[r] for r in POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents it rejects, and those that only it rejects.

    The ledger shrinks to one row a combination of bits before anything else happens.
    """
    mask = sum(BIT[r] for r in POLICIES[policy])
    combos = ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(BIT[r]).cast("long").alias("bit")) for r in POLICIES[policy]])
    hit = lambda c: F.sum(F.when(c, F.col("n")).otherwise(0))
    return combos.withColumn("r", F.explode(rules)).groupBy(F.col("r.rule").alias("rule")).agg(
        hit(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_rejected"), hit(F.col("bits") == F.col("r.bit")).alias("n_only_by_it"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    docs = documents(spark, folder)
    toxic = toxic_words(docs, read_table(spark, folder, "labels"))
    ledger = with_fail_bits(rule_ledger(docs, toxic).select("doc_id", "ledger.*"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes("2").alias("kept"), "fail_bits")
