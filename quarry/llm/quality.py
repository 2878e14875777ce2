"""Text quality by weak supervision.

Each rule looks at one signal of a text and votes good, bad or abstains.  No
rule is right on its own, so expectation-maximisation estimates from the votes
of the whole corpus how often each rule votes which way on good and on bad
texts, and every text gets the posterior probability of being good.

All work is done by column functions; the estimation runs on the counts of
distinct vote patterns, of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import WORD_BREAK, read_corpus_table, stored, whole_text

GOOD, BAD, ABSTAIN = 1, 0, 2
#: Per rule: its signal, and from where on it votes good and bad; between them it abstains.
RULES = {
    "symbols per word": ("symbols", 0.02, 0.2),
    "exclamation marks per word": ("exclamations", 0.05, 0.3),
    "capital share of characters": ("capitals", 0.1, 0.3),
    "words in repeated passages": ("repeated", 0.02, 0.15),
    "lines that repeat": ("dup_lines", 0.02, 0.2),
    "words equal to the one before": ("echoes", 0.05, 0.2),
    "characters other than letters": ("non_letters", 0.06, 0.1),
}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(hashes: Column, size: int = 8) -> Column:
    """How many words lie in windows of ``size`` (a power of two) words found twice or more."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(p: Column) -> Column:
            same = lambda s, j: F.coalesce(F.get(p, j)["h"] == s["h"], F.lit(False))
            marks = F.transform(p, lambda s, j: F.when(same(s, j - 1) | same(s, j + 1), s["i"]))
            return F.array_sort(F.array_compact(marks))

        def total(at: Column) -> Column:
            n = F.size(at)
            steps = F.zip_with(F.slice(at, 1, n - 1), F.slice(at, 2, n - 1), lambda a, b: F.least(b - a, F.lit(size)))
            return F.aggregate(steps, F.lit(size).cast("long"), lambda s, x: s + x)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            _let(placed, lambda p: _let(repeated(p), total))
        )

    windows, span = hashes, 1
    while span < size:
        step = span
        windows = _let(windows, lambda w: F.zip_with(
            F.slice(w, 1, F.greatest(F.size(w) - step, F.lit(0))), F.slice(w, 1 + step, F.greatest(F.size(w) - step, F.lit(0))),
            lambda a, b: F.xxhash64(a, b),
        ))
        span *= 2
    return _let(windows, covered)


def text_signals(text: Column) -> Column:
    """A struct of counts over the whole text; null and empty texts have zeros.

    Words are separated by ASCII white space.  n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words are counts; the rest are what the rules use."""
    flat = F.btrim(F.regexp_replace(text, WORD_BREAK, " "), F.lit(" "))
    words = F.when(flat == "", F.array().cast("array<string>")).otherwise(F.split(flat, " "))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    without = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))

    def of_words(both: Column) -> Column:
        hashes, flat_length = both["hashes"], both["flat_length"]
        n = F.size(hashes)
        echoes = F.zip_with(F.slice(hashes, 1, F.greatest(n - 1, F.lit(0))), F.slice(hashes, 2, F.greatest(n - 1, F.lit(0))), lambda a, b: a == b)
        return F.struct(
            n.cast("long").alias("n_words"),
            F.when(n > 0, flat_length - n + 1).otherwise(0).cast("long").alias("word_chars"),
            F.when(n >= 8, _repeat_words(hashes)).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size(F.filter(echoes, lambda same: same)).cast("long").alias("n_echoes"),
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    counted = _let(F.struct(hashes.alias("hashes"), F.length(flat).alias("flat_length")), of_words)
    letters = _let(F.regexp_replace(text, "\\P{L}+", ""), lambda x: F.struct(
        F.length(x).alias("n"), (F.length(x) - F.length(F.regexp_replace(x, "\\p{Lu}+", ""))).alias("capital")
    ))
    return F.struct(
        counted.alias("words"),
        without("#*$%&|<>").cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
        without("!").alias("n_exclamations"),
        letters.alias("letters"),
    )


def base_failed(signals: Column) -> Column:
    """Too short to judge, or mostly repeated passages."""
    words = signals["words"]
    return (words["n_words"] < 20) | (100 * words["n_repeat_words"] > 30 * words["n_words"])


def rule_votes(signals: Column) -> Column:
    """One vote per rule, as an array of small integers."""
    words = signals["words"]
    per_word = lambda c: c / F.greatest(words["n_words"], F.lit(1))
    values = {
        "symbols": per_word(signals["n_symbols"]),
        "exclamations": per_word(signals["n_exclamations"]),
        "capitals": signals["letters"]["capital"] / F.greatest(words["word_chars"], F.lit(1)),
        "repeated": per_word(words["n_repeat_words"]),
        "dup_lines": signals["lines"]["dup"] / F.greatest(signals["lines"]["n"], F.lit(1)),
        "echoes": per_word(words["n_echoes"]),
        "non_letters": 1 - signals["letters"]["n"] / F.greatest(words["word_chars"], F.lit(1)),
    }
    votes = [F.when(values[s] <= good, GOOD).when(values[s] >= bad, BAD).otherwise(ABSTAIN) for s, good, bad in RULES.values()]
    return F.array(*votes)


def estimate_rules(votes: DataFrame, rounds: int = 12) -> list[list[float]]:
    """Per rule the log likelihood ratio of good to bad for each vote; last, the log odds of good.

    ``votes`` has a column ``votes``.  Estimation starts from every bad vote
    pointing to a bad text, and no rule can turn around: a good vote never
    speaks against a text, nor a bad one for it.  An empty table gives ratios
    of zero."""
    patterns = stored(votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n")), "vote-patterns")
    good = F.when(F.array_contains("votes", BAD), 0.1).otherwise(0.9)
    ratios = [[0.0] * 3 for _ in RULES] + [[0.0]]
    for _ in range(rounds):
        rows = patterns.select("votes", (F.col("n") * good).alias("good"), (F.col("n") * (1 - good)).alias("bad"))
        cells = [(j, v) for j in range(len(RULES)) for v in (BAD, GOOD, ABSTAIN)]
        sums = [F.sum(F.when(F.col("votes")[j] == v, F.col(y)).otherwise(0.0)) for j, v in cells for y in ("good", "bad")]
        n_good, n_bad, *found = rows.agg(F.sum("good"), F.sum("bad"), *sums).first()
        if n_good is None:
            break
        for k, (j, v) in enumerate(cells):  # one text of each kind is added to each vote
            ratio = math.log((found[2 * k] + 1) / (n_good + 3)) - math.log((found[2 * k + 1] + 1) / (n_bad + 3))
            ratios[j][v] = {GOOD: max(ratio, 0.0), BAD: min(ratio, 0.0), ABSTAIN: ratio}[v]
        ratios[-1][0] = math.log((n_good + 1) / (n_bad + 1))
        good = good_probability(F.col("votes"), ratios)
    return ratios


def good_probability(votes: Column, ratios: list[list[float]]) -> Column:
    """Posterior probability that a text with these votes is good."""
    log_odds = F.lit(ratios[-1][0])
    for j, of_rule in enumerate(ratios[:-1]):
        log_odds = log_odds + F.element_at(F.array(*map(F.lit, of_rule)), votes[j] + 1)
    return 1 / (1 + F.exp(-log_odds))


def judge_quality(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Counts, base rules and verdict of every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty and fails the base rules.  Rows with the same id
    are judged one by one; other columns are ignored; an empty table gives none."""
    rows = docs.select("doc_id", text_signals(whole_text()).alias("signals"))
    rows = stored(rows.withColumn("votes", rule_votes(F.col("signals"))), "quality-signals")
    failed, probability = base_failed(F.col("signals")), good_probability(F.col("votes"), estimate_rules(rows))
    return rows.select(
        "doc_id",
        "signals.words.n_words",
        "signals.words.word_chars",
        "signals.n_symbols",
        F.col("signals.lines.dup").alias("n_dup_lines"),
        "signals.words.n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (probability >= least_probability)).alias("kept"),
        probability.alias("good_probability"),
    )


def keep_good_documents(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and are probably good, with all their columns.

    The rows are stored beside their votes: reading texts again is far cheaper than
    taking their signals again once the rules are estimated."""
    signals = F.col("signals")
    rows = docs.select(F.struct("*").alias("row"), text_signals(whole_text()).alias("signals"))
    rows = stored(rows.select("row", base_failed(signals).alias("failed"), rule_votes(signals).alias("votes")), "voted-documents")
    probability = good_probability(F.col("votes"), estimate_rules(rows))
    return rows.where(~F.col("failed") & (probability >= least_probability)).select("row.*")


def corpus_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdict of every document of the corpus."""
    return judge_quality(read_corpus_table(spark, sf_dir, "documents"))
