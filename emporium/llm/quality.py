"""Quality of texts by weak supervision: rules vote, and their accuracies are learnt without labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import stored

_BETWEEN_WORDS = r"[ \t-\r]+"
_IN_WORDS = r"[^ \t-\r]"
_SYMBOLS = r"[#*$%&|<>]"

GOOD, BAD, ABSTAIN = 1, -1, 0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""

    def twice(found: Column) -> Callable[[Column, Column], Column]:
        return lambda x, i: F.get(found, i - 1)["hash"].eqNullSafe(x["hash"]) | F.get(found, i + 1)["hash"].eqNullSafe(x["hash"])

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
        step = lambda done, at: F.struct((done["words"] + F.least(F.lit(3), at - done["last"])).alias("words"), at.alias("last"))
        return F.aggregate(places, start, step, lambda done: done["words"])

    def in_repeats(hashes: Column) -> Column:
        found = F.sort_array(F.transform(hashes, lambda hash, i: F.struct(hash.alias("hash"), i.alias("at"))))
        repeats = _let(found, lambda found: F.filter(found, twice(found)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(F.sort_array(F.transform(repeats, lambda x: x["at"]))))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))

    return F.when(F.size(words) >= 3, _let(windows(words), in_repeats)).otherwise(0)


def text_measures(text: Column) -> Column:
    """A struct of counts that the rules look at; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_IN_WORDS))
    short = lambda word: (F.length(word) <= 3) & (F.lower(word) != F.upper(word))
    of_words = lambda words: F.struct(
        F.size(words).alias("all"),
        F.length(F.array_join(words, "")).alias("chars"),
        _repeated_words(words).alias("repeated"),
        F.size(F.filter(words, short)).alias("short"),
    )
    of_lines = lambda lines: F.struct(F.size(lines).alias("all"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("repeated"))
    counts = F.struct(_let(F.array_remove(F.split(text, _BETWEEN_WORDS), ""), of_words).alias("words"), _let(lines, of_lines).alias("lines"))
    measures = lambda n: {
        "n_words": n["words"]["all"],
        "word_chars": n["words"]["chars"],
        "n_symbols": F.size(F.split(text, _SYMBOLS)) - 1,
        "n_dup_lines": n["lines"]["repeated"],
        "n_repeat_words": n["words"]["repeated"],
        "n_lines": n["lines"]["all"],
        "n_capitals": F.size(F.split(text, r"\p{Lu}")) - 1,
        "n_short_words": n["words"]["short"],
    }
    return _let(counts, lambda n: F.struct(*(count.cast("long").alias(name) for name, count in measures(n).items())))


def _share(part: str, whole: str, bad_over: float) -> Callable[[Column], Column]:
    """Votes bad when part / whole is high, and abstains otherwise."""
    return lambda m: F.when(m[part] > bad_over * m[whole], BAD).otherwise(ABSTAIN)


RULES: dict[str, Callable[[Column], Column]] = {
    "length": lambda m: F.when(m["n_words"] < 10, BAD).otherwise(ABSTAIN),
    "symbols": _share("n_symbols", "n_words", 0.15),
    "repetition": _share("n_repeat_words", "n_words", 0.35),
    "capitals": _share("n_capitals", "word_chars", 0.3),
    "word_length": _share("word_chars", "n_words", 15),
    "repeated_lines": _share("n_dup_lines", "n_lines", 0.3),
    "short_words": lambda m: F.when(m["n_short_words"].between(0.15 * m["n_words"], 0.7 * m["n_words"]) & (m["n_words"] > 0), GOOD).otherwise(ABSTAIN),
}


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda done, x: done + x)


def _evidence(patterns: Column, good: Column, n_rules: int, smoothing: float) -> Column:
    """Log-odds of a good text, and what each vote of each rule adds, given how good each combination of votes is."""

    def side(of: Callable[[Column], Column], rule: Column, vote: Column) -> Column:
        texts = F.zip_with(patterns, good, lambda p, g: F.when(p["votes"][rule] == vote, p["texts"] * of(g)).otherwise(0.0))
        return _total(texts) + smoothing

    is_good, is_bad = lambda g: g, lambda g: 1 - g
    n_good = _total(F.zip_with(patterns, good, lambda p, g: p["texts"] * g)) + 3 * smoothing
    n_bad = _total(F.zip_with(patterns, good, lambda p, g: p["texts"] * (1 - g))) + 3 * smoothing

    def weights(totals: Column) -> Column:
        votes = F.array(F.lit(BAD), F.lit(ABSTAIN), F.lit(GOOD))
        added = lambda rule: F.transform(votes, lambda vote: F.log(side(is_good, rule, vote) / side(is_bad, rule, vote)) - totals["prior"])
        return F.struct(totals["prior"].alias("prior"), F.transform(F.sequence(F.lit(0), F.lit(n_rules - 1)), added).alias("weights"))

    return _let(F.struct(F.log(n_good / n_bad).alias("prior")), weights)


def learn_votes(votes: DataFrame, rules: list[str], passes: int = 20, smoothing: float = 1.0) -> tuple[float, dict[str, dict[int, float]]]:
    """Learn by expectation-maximisation how far each vote of each rule speaks for a good text.

    ``votes`` has one column of votes per rule. It is first reduced to the
    number of texts per combination of votes, at most 3 to the number of
    rules; the passes then run inside one expression over that row. At first,
    a text is taken for good unless a rule objects. Returns the log-odds of a
    good text before any vote, and what each vote adds to them.
    """
    counts = votes.groupBy(*rules).agg(F.count("*").cast("double").alias("texts"))
    row = counts.agg(F.sort_array(F.collect_list(F.struct(F.array(*rules).alias("votes"), "texts"))).alias("patterns"))
    patterns = F.col("patterns")
    first = F.transform(patterns, lambda p: F.when(F.array_contains(p["votes"], BAD), 0.1).otherwise(0.9))

    def odds(p: Column, learnt: Column) -> Column:
        return learnt["prior"] + _total(F.zip_with(p["votes"], learnt["weights"], lambda vote, weight: weight[vote + 1]))

    def again(good: Column, _: Column) -> Column:
        return _let(_evidence(patterns, good, len(rules), smoothing), lambda learnt: F.transform(patterns, lambda p: 1 / (1 + F.exp(-odds(p, learnt)))))

    good = F.aggregate(F.sequence(F.lit(1), F.lit(passes)), first, again)
    learnt = row.select("patterns", good.alias("good")).select(_evidence(patterns, F.col("good"), len(rules), smoothing).alias("learnt")).first()["learnt"]
    return learnt["prior"], {rule: dict(zip((BAD, ABSTAIN, GOOD), added, strict=True)) for rule, added in zip(rules, learnt["weights"], strict=True)}


def posterior(prior: float, weights: dict[str, dict[int, float]]) -> Column:
    """The probability of a good text given its columns of votes."""
    odds = F.lit(prior)
    for rule, by_vote in weights.items():
        odds = odds + F.when(F.col(rule) == BAD, by_vote[BAD]).when(F.col(rule) == GOOD, by_vote[GOOD]).otherwise(by_vote[ABSTAIN])
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None, threshold: float = 0.5) -> DataFrame:
    """Measure every text and decide which ones to keep.

    Returns one row per row of ``docs``: record (the columns ``keep``, or all),
    measures (see ``text_measures``), base_failed, quality (the probability
    that the text is good) and kept. Texts of fewer than 50 words, or with
    more than half of their words in repeated three-word windows, fail
    outright; the others are kept when their quality reaches ``threshold``.
    Null and empty texts fail. The measures are stored once, so no text is
    measured twice.
    """
    record = F.struct(*(F.col(f"`{c}`") for c in (keep if keep is not None else docs.columns)))
    measured = docs.select(record.alias("record"), text_measures(F.col(text_column)).alias("measures"))
    measured = stored(measured.select("record", "measures", *(rule(F.col("measures")).alias(name) for name, rule in RULES.items())), "measures")
    quality = posterior(*learn_votes(measured, list(RULES)))
    words = F.col("measures.n_words")
    failed = (words < 50) | (100 * F.col("measures.n_repeat_words") > 50 * words)
    judged = measured.select("record", "measures", failed.alias("base_failed"), quality.alias("quality"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
