"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so a policy, which is a numbered set of rules, can be
applied, changed or compared later without reading a text again. What each rule of
a policy costs is told by aggregating the bits.

Everything runs on built-in Spark functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_letters", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_SPACE = r"[ \t-\r]+"


class Rule(NamedTuple):
    """A rule's place in the failure bits, which never changes, and when a document fails it."""

    bit: int
    fails: str


RULES = {
    "few_words": Rule(0, "n_words < 10"),
    "repeated_passages": Rule(1, "100 * n_repeat_words > 20 * n_words"),
    "repeated_lines": Rule(2, "100 * n_dup_lines > 30 * n_lines"),
    "many_symbols": Rule(3, "10 * n_symbols > word_chars"),
    "few_letters": Rule(4, "2 * n_letters < word_chars"),
    "unusual_word_length": Rule(5, "word_chars < 2 * n_words or word_chars > 15 * n_words"),
}
BASE_RULES = ("few_words", "repeated_passages")
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "repeated_lines", "many_symbols", "few_letters", "unusual_word_length"),
}


def rule_mask(names: tuple[str, ...]) -> int:
    """The failure bits of the named rules."""
    return sum(1 << RULES[name].bit for name in names)


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more.

    Windows are sorted by hash to find those with an equal neighbour; their places,
    sorted again, cover ``WINDOW`` words each or as many as lie before the next place.
    """
    by_hash = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))

    def places(rows: Column) -> Column:
        equal = lambda row, k: F.coalesce(row.hash == F.get(rows, k).hash, F.lit(False))
        repeated = F.filter(rows, lambda row, k: equal(row, k - 1) | equal(row, k + 1))
        return F.sort_array(F.transform(repeated, lambda row: row.at))

    def covered(at: Column) -> Column:
        width = lambda place, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - place, F.lit(WINDOW)))
        return F.aggregate(F.transform(at, width), F.lit(0), lambda total, n: total + n)

    found = _bound(_bound(by_hash, places), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` looks at it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits of every document, by all of ``RULES``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out, so their names
    cannot clash. Returns one row per input row, repeated ones too: ``doc_id``, the
    ``MEASURES`` and ``failures``. Words are runs of characters other than ASCII white
    space, compared exactly; a NULL text has none. ``word_chars`` and ``n_letters`` count
    code points. ``n_lines`` counts lines with a word, ``n_dup_lines`` those equal to an
    earlier one, and ``n_repeat_words`` the words inside five-word windows that occur
    twice or more in the text. Windows are compared by 64-bit hashes, so a text of a
    million windows is miscounted with a chance below one in ten million.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    split = docs.select(
        "doc_id", text.alias("_text"), lines.alias("_lines"),
        F.array_remove(F.split(text, _SPACE), "").alias("_words"))
    n_words = F.size("_words")
    window = lambda at: F.xxhash64(*[F.get("_words", at + k) for k in range(WINDOW)])
    windows = F.when(n_words >= WINDOW, F.transform(F.sequence(F.lit(0), n_words - WINDOW), window)).otherwise(
        F.array().cast("array<bigint>"))
    measured = split.select(
        "doc_id", n_words.alias("n_words"),
        F.length(F.array_join("_words", "")).alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"\p{L}+", ""))).alias("n_letters"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        _bound(windows, _repeated_words).alias("n_repeat_words"))
    failures = sum((F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(0) for rule in RULES.values()), F.lit(0))
    ledger = measured.select("doc_id", *[F.col(name).cast("long") for name in MEASURES])
    return ledger.withColumn("failures", failures.cast("long"))


def apply_policy(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """The ledger with ``kept``: whether a document passes every rule of a policy."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(rule_mask(POLICIES[version])) == 0)


def policy_ablation(ledger: DataFrame, version: int = max(POLICIES), by: tuple[str, ...] = ()) -> DataFrame:
    """What each rule of a policy rejects, from one pass over the failure bits.

    Returns, per rule and group of ``by``: ``n_docs``, ``n_failed`` (documents that fail
    the rule), ``n_failed_alone`` (those that only this rule rejects, and which come back
    without it) and ``n_kept``. Documents are first counted per combination of bits, so
    a group of any size reaches the shuffle as a few dozen rows.
    """
    bits = F.col("failures").bitwiseAND(rule_mask(POLICIES[version]))
    combined = ledger.groupBy(*by, bits.alias("_bits")).agg(F.count(F.lit(1)).alias("_n"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << RULES[name].bit).cast("long").alias("bit"))
        for name in POLICIES[version]]))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))
    bit, found = F.col("_rule.bit"), F.col("_bits")
    return combined.withColumn("_rule", rules).groupBy(*by, F.col("_rule.rule").alias("rule")).agg(
        F.sum("_n").alias("n_docs"), count(found.bitwiseAND(bit) != 0).alias("n_failed"),
        count(found == bit).alias("n_failed_alone"), count(found == 0).alias("n_kept"))
