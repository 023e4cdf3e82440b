"""Judge documents by many weak rules that vote or abstain.

Each rule looks at one trait of a text and says good, bad or nothing. How far a
rule can be trusted is not given but estimated: documents are counted by their
pattern of votes, and expectation-maximisation alternates between the chance
that a pattern is good and how often each rule's votes are right. A document is
kept unless its pattern is more likely bad than good.

Everything is built from column expressions; the patterns are a small table,
however many documents there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.common import WORD_BREAK, stored

WINDOW = 8
LEAST_WORDS = 20
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
ROUNDS = 12
#: A rule is first believed to be right this often.
FIRST_TRUST = 0.8
#: Votes of that trust added to each rule's own, so none becomes certain.
PSEUDO_VOTES = 10.0
TRAITS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct",
          "n_marks", "n_capitals")


def repeated_words(hashes: Column) -> Column:
    """Words that lie in windows found twice or more, given each window's hash."""
    def covered(marked: Column) -> Column:
        twice = F.filter(marked, lambda x, i: (F.get(marked, i + 1)["hash"] == x["hash"])
                         | F.coalesce((i > 0) & (F.get(marked, i - 1)["hash"] == x["hash"]), F.lit(False)))
        first = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(F.array_sort(F.transform(twice, lambda x: x["at"])), first, lambda done, at: F.struct(
            at.alias("last"), (done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words")),
            lambda done: done["words"])

    def once_or_more(windows: Column) -> Column:
        marked = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_bound(marked, covered))

    return _bound(hashes, once_or_more)


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def text_traits(documents: DataFrame) -> DataFrame:
    """Add the traits that the rules look at; a null text has no word."""
    text = F.coalesce("text", F.lit(""))
    solid = F.translate(text, BLANKS, "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    split = documents.withColumns({
        "_words": F.array_remove(F.split(text, WORD_BREAK), ""), "_lines": lines, "_solid": solid})
    n = F.size("_words")
    hashed = F.transform("_words", lambda x: F.xxhash64(x))
    windows = _bound(hashed, lambda words: F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))
        .otherwise(F.array().cast("array<bigint>")))
    chars = F.char_length("_solid")
    return split.withColumns({
        "n_words": n.cast("bigint"), "word_chars": chars.cast("bigint"),
        "n_symbols": (chars - F.char_length(F.translate("_solid", SYMBOLS, ""))).cast("bigint"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": repeated_words(windows).cast("bigint"),
        "n_distinct": F.size(F.array_distinct("_words")),
        "n_marks": F.char_length("_solid") - F.char_length(F.translate("_solid", "!?", "")),
        "n_capitals": F.char_length("_solid") - F.char_length(F.translate("_solid", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")),
    }).drop("_words", "_lines", "_solid")


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a text's traits: 1 good, -1 bad, 0 no opinion.

    Most rules know one flaw and are silent without it. The two that vote good
    are silent on anything unusual, so a flaw is not outvoted by them.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    symbols, marks, capitals = F.col("n_symbols") / chars, F.col("n_marks") / words, F.col("n_capitals") / chars
    length, variety = F.col("word_chars") / words, F.col("n_distinct") / words
    # Long texts use words again in any case, so their variety says little.
    long, varied = F.col("n_words") > 500, (F.col("n_words") > 500) | (variety >= 0.5)
    flaws = {
        "symbols": symbols >= 0.05,
        "exclamations": marks >= 0.5,
        "capitals": capitals >= 0.5,
        "repeated_lines": F.col("n_dup_lines") >= 0.3 * F.greatest("n_lines", F.lit(1)),
        "repeated_text": F.col("n_repeat_words") >= 0.2 * words,
        "little_variety": ~long & (F.col("n_words") >= LEAST_WORDS) & (variety < 0.35),
        "word_length": (length < 2) | (length > 12),
    }
    merits = {
        "prose": (symbols < 0.02) & (marks < 0.2) & (capitals < 0.2) & length.between(3, 9) & varied,
        "nothing_repeated": (F.col("n_dup_lines") == 0) & (F.col("n_repeat_words") == 0) & varied
                            & (symbols < 0.05) & (marks < 0.5) & (capitals < 0.5),
    }
    return {f"vote_{name}": F.when(holds, vote).otherwise(0)
            for vote, rules in ((-1, flaws), (1, merits)) for name, holds in rules.items()}


def learn_trust(patterns: DataFrame, rules: list[str]) -> Column:
    """The chance that a text is good, as an expression over its votes.

    ``patterns`` has a column for each rule and ``n``, the number of texts that
    drew these votes. Without any vote the chance is one half.
    """
    trust = {rule: FIRST_TRUST for rule in rules}

    def chance() -> Column:
        odds = sum((F.col(rule) * math.log(x / (1 - x)) for rule, x in trust.items()), F.lit(0.0))
        return 1 / (1 + F.exp(-odds))

    for _ in range(ROUNDS):
        right = {rule: F.when(F.col(rule) == 1, F.col("good")).when(F.col(rule) == -1, 1 - F.col("good"))
                 for rule in rules}
        found = patterns.withColumn("good", chance()).agg(
            *(F.coalesce(F.sum(F.col("n") * right[rule]), F.lit(0.0)).alias(f"right_{rule}") for rule in rules),
            *(F.coalesce(F.sum(F.when(F.col(rule) != 0, F.col("n"))), F.lit(0)).alias(f"votes_{rule}")
              for rule in rules)).first()
        trust = {rule: (found[f"right_{rule}"] + PSEUDO_VOTES * FIRST_TRUST)
                 / (found[f"votes_{rule}"] + PSEUDO_VOTES) for rule in rules}
    return chance()


def judge_quality(documents: DataFrame) -> DataFrame:
    """Add the traits, ``quality`` (the chance that a text is good) and verdicts.

    ``base_failed`` marks texts of under 20 words, null and empty ones
    included, and texts with over 30% of their words in repeated windows;
    ``kept`` is false for those, and else true unless bad is likelier than good.
    Columns of ``documents`` stay unless a new one has the same name. Every row
    is judged by itself, repeated ones alike.
    """
    rules = rule_votes()
    own = [x for x in documents.columns if x not in (*TRAITS, "quality", "base_failed", "kept")]
    patterns = stored(text_traits(documents.select("text")).withColumns(rules)
                      .groupBy(*rules).agg(F.count("*").alias("n")), "votes")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (text_traits(documents.select(*own)).withColumn("base_failed", failed).withColumns(rules)
            .withColumn("quality", learn_trust(patterns, list(rules)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
            .select(*own, *TRAITS, "quality", "base_failed", "kept"))
