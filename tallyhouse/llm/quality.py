"""Rejecting low-quality documents with a short-circuit cascade of rules.

A document is kept when no rule rejects it, so the order of the rules never
changes a verdict, only the work done.  The share of documents that each rule
rejects and the time it takes are measured on a sample, and the rule that rejects
most per second comes first; a document that one rule rejects is not looked at by
the rules behind it.  All measures are column expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import WHITE, let, word_array, word_count

SYMBOLS = "#*$%&|<>"


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice, first occurrences included."""

    def covered(windows: Column) -> Column:
        def same(i: Column) -> Column:
            return F.get(windows, i)["h"]

        twice = F.filter(windows, lambda w, i: (w["h"] == same(i - 1)) | (w["h"] == same(i + 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))

    def windows(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.size(w) - 2)
        return F.transform(starts, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))

    return let(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(let(F.sort_array(windows(w)), covered))).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """Counts that the rules use, each an expression over the text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE, "")) > 0)
    return {
        "n_words": word_count(text),
        "word_chars": F.length(F.translate(text, WHITE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(word_array(text)),
        "n_letters": F.regexp_count(text, F.lit(r"\p{L}")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    }


@dataclass(frozen=True)
class Rule:
    """``rejects`` turns the measures of a document into a condition; a null condition does not reject."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("fewer than 50 words", lambda m: m["n_words"] < 50),
    Rule("over half of the words repeated", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)
RULES = BASE_RULES + (
    Rule("a markup symbol for every fifth word", lambda m: 5 * m["n_symbols"] > m["n_words"]),
    Rule("mostly capitals", lambda m: 2 * m["n_capitals"] > m["n_letters"]),
    Rule("mostly not letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    Rule("words of over 20 characters on average", lambda m: m["word_chars"] > 20 * m["n_words"]),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500) -> list[Rule]:
    """``rules`` by rejections per second, measured on up to ``sample_rows`` documents.

    The sample steers only the order, never a verdict.  Without documents the given order stays.
    """
    sample = docs.select("text").limit(sample_rows)

    def run(condition: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(condition, F.lit(False)).cast("int"))).head()[0]
        return share or 0.0, time.perf_counter() - began

    m = measures(F.col("text"))
    run(F.col("text").isNull())  # opens the files, so that the first rule is not charged for it
    scan = run(F.col("text").isNull())[1]
    worth = {}
    for rule in rules:
        share, seconds = run(rule.rejects(m))
        worth[rule.name] = share / max(seconds - scan, 0.001)
    return sorted(rules, key=lambda r: -worth[r.name])


def cascade(rules: Sequence[Rule], m: Mapping[str, Column]) -> Column:
    """True when no rule rejects; evaluation stops at the first rule that does."""
    verdict = F.when(F.coalesce(rules[0].rejects(m), F.lit(False)), False)
    for rule in rules[1:]:
        verdict = verdict.when(F.coalesce(rule.rejects(m), F.lit(False)), False)
    return verdict.otherwise(True)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged.

    Null and empty texts have no words and are rejected; repeated rows share one verdict.
    """
    return docs.where(cascade(order_rules(docs, rules), measures(F.col("text"))))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every document with its measures, ``base_failed`` and ``kept``; columns of these names are replaced."""
    m = measures(F.col("text"))
    measured = docs.withColumns(m)
    known = {name: F.col(name) for name in m}
    failed = F.lit(False)
    for rule in BASE_RULES:
        failed = failed | rule.rejects(known)
    return measured.withColumn("base_failed", failed).withColumn("kept", cascade(order_rules(docs, rules), known))
