"""Quality rules as weak supervision, in DataFrame functions alone.

Each rule looks at one trait of a text and votes that the text is good, votes that it is
bad, or abstains. How far a rule can be trusted is estimated from how the rules agree over
all documents, by expectation-maximisation, and a text is kept if it is more likely good
than bad given all votes. So a text may break one rule that is often wrong.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.storage import read_documents, written

SYMBOLS = "#*$%&|<>"
WINDOW = 5
ROUNDS = 50
#: How often a rule is right on good texts, before any are seen.
SELDOM_BROKEN = 0.98
#: So many imagined good texts count beside the real ones, whatever their number.
IMAGINED_TEXTS = 100

#: Rule: measure, votes good if at most, votes bad if above. It abstains in between.
RULES = {
    "symbols": ("n_symbols / n_words", 0.02, 0.1),
    "exclamations": ("n_exclamations / n_words", 0.05, 0.2),
    "capitals": ("n_capital_words / n_words", 0.1, 0.3),
    "repeats": ("n_repeat_words / n_words", 0.05, 0.1),
    "line_copies": ("n_dup_lines / n_lines", 0.1, 0.3),
    "word_length": ("abs(word_chars / n_words - 6.5)", 2.5, 4.5),
    "few_short_words": ("1 - n_short_words / n_words", 0.8, 0.95),
    "no_letters": ("n_letterless_words / n_words", 0.1, 0.2),
    "no_punctuation": ("1 - n_punctuated_words / n_words", 0.98, 0.99),
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _covered(codes: Column) -> Column:
    """Words in windows of ``WINDOW`` words that occur twice or more, from the hash of each window."""

    def spread(pairs: Column) -> Column:
        same = lambda x, k: (x["code"] == F.get(pairs, k - 1)["code"]) | (x["code"] == F.get(pairs, k + 1)["code"])
        at = F.sort_array(F.transform(F.filter(pairs, lambda x, k: F.coalesce(same(x, k), F.lit(False))), lambda x: x["at"]))
        ahead = lambda a: F.transform(a, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(a, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(_let(at, ahead), F.lit(0), lambda s, x: s + x)

    pairs = F.sort_array(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(codes)) < F.size(codes), _let(pairs, spread)).otherwise(0)


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of ``text`` that the rules use; a null text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    spaced = text
    for separator in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(separator), F.lit(" "))

    def window(codes: Column) -> Column:
        codes_at = lambda i: [F.get(codes, i + j) for j in range(WINDOW)]
        starts = F.when(F.size(codes) >= WINDOW, F.sequence(F.lit(0), F.size(codes) - WINDOW)).otherwise(
            F.array().cast("array<int>")
        )
        return F.transform(starts, lambda i: F.xxhash64(*codes_at(i)))

    def of_words(words: Column) -> Column:
        count = lambda test: F.size(F.filter(words, test)).cast("long")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            count(lambda w: F.length(w) <= 3).alias("n_short_words"),
            count(lambda w: (F.length(w) > 1) & (w == F.upper(w)) & (w != F.lower(w))).alias("n_capital_words"),
            count(lambda w: F.upper(w) == F.lower(w)).alias("n_letterless_words"),
            count(lambda w: F.right(w, F.lit(1)).isin(list(".,;:?"))).alias("n_punctuated_words"),
            _let(_let(F.transform(words, lambda w: F.xxhash64(w)), window), _covered).cast("long").alias("n_repeat_words"),
        )

    def of_text(t: Column) -> Column:
        blank = lambda line: F.regexp_replace(line, "^[\\x20\\x09-\\x0D]+$", "") == ""
        lines = F.filter(F.split(t["text"], "\n"), lambda line: ~blank(line))
        words = F.filter(F.split(t["spaced"], " "), lambda w: w != "")
        return F.struct(
            F.length(F.replace(t["spaced"], F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
            sum((_count(t["text"], c) for c in SYMBOLS), F.lit(0)).cast("long").alias("n_symbols"),
            _count(t["text"], "!").cast("long").alias("n_exclamations"),
            _let(lines, lambda a: F.struct(F.size(a).cast("long").alias("n"), F.size(F.array_distinct(a)).cast("long").alias("d"))).alias("lines"),
            _let(words, of_words).alias("words"),
        )

    return docs.select("doc_id", _let(F.struct(text.alias("text"), spaced.alias("spaced")), of_text).alias("m")).select(
        "doc_id",
        "m.words.*",
        "m.word_chars",
        "m.n_symbols",
        "m.n_exclamations",
        F.col("m.lines.n").alias("n_lines"),
        (F.col("m.lines.n") - F.col("m.lines.d")).alias("n_dup_lines"),
    )


def votes() -> list[Column]:
    """A column for each rule: 1 for good, 0 for bad, null to abstain. All rules abstain on a text without words."""
    out = []
    for name, (measure, good, bad) in RULES.items():
        value = F.when(F.col("n_words") > 0, F.expr(measure))
        out.append(F.when(value <= good, 1).when(value > bad, 0).alias(name))
    return out


def _posterior(trust: dict[str, tuple[float, float]], share_good: float) -> Column:
    """Probability that a text is good, given its votes and how often each rule is right on good and on bad texts."""
    odds = F.lit(math.log(share_good / (1 - share_good)))
    for name, (on_good, on_bad) in trust.items():
        yes, no = math.log(on_good / (1 - on_bad)), math.log((1 - on_good) / on_bad)
        odds = odds + F.when(F.col(name) == 1, yes).when(F.col(name) == 0, no).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate_trust(voted: DataFrame) -> tuple[dict[str, tuple[float, float]], float]:
    """How often each rule is right on good and on bad texts, and the share of good texts.

    Works on the counts of the vote patterns, of which there are at most 3 to the power of
    the number of rules, whatever the number of documents. Rules are written so that good
    texts seldom break them; the estimates start from that, and ``IMAGINED_TEXTS`` hold them
    there as long as few documents say otherwise.
    """
    patterns = written(voted.groupBy(*RULES).agg(F.count("*").cast("double").alias("docs")).coalesce(1), "vote-patterns")
    trust, share = {name: (SELDOM_BROKEN, 0.3) for name in RULES}, 0.8
    for _ in range(ROUNDS):
        good = F.col("docs") * F.col("p")
        bad = F.col("docs") * (1 - F.col("p"))
        sums = [F.sum(good).alias("good"), F.sum("docs").alias("docs")]
        for name in RULES:
            for kind, weight in (("good", good), ("bad", bad)):
                sums.append(F.sum(F.when(F.col(name) == int(kind == "good"), weight)).alias(f"{name}_{kind}_right"))
                sums.append(F.sum(F.when(F.col(name).isNotNull(), weight)).alias(f"{name}_{kind}"))
        s = patterns.withColumn("p", _posterior(trust, share)).agg(*sums).first()
        part = lambda name, kind, right, seen: ((s[f"{name}_{kind}_right"] or 0) + right * seen) / ((s[f"{name}_{kind}"] or 0) + seen)
        new = {name: (part(name, "good", SELDOM_BROKEN, IMAGINED_TEXTS), part(name, "bad", 0.3, 10)) for name in RULES}
        new_share = ((s["good"] or 0) + 8) / ((s["docs"] or 0) + 10)
        change = max([abs(new_share - share), *(abs(a - b) for name in RULES for a, b in zip(new[name], trust[name]))])
        trust, share = new, new_share
        if change < 1e-3:
            break
    return trust, share


def judge(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs (doc_id, text)``: its measures, ``p_good``, ``base_failed`` and ``kept``.

    Texts of under ten words, null and empty ones among them, and texts with over a fifth of
    their words in repeated windows fail the base rules and are not kept.
    """
    measured = written(text_measures(docs), "text-measures")
    voted = measured.select("*", *votes())
    trust, share = estimate_trust(voted)
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return voted.withColumns({"p_good": _posterior(trust, share), "base_failed": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)
    )


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_documents(spark, source_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )
