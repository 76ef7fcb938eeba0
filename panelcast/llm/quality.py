"""Quality rules combined by weak supervision, in DataFrame expressions only.

Each rule votes that a text is good (1) or bad (0) or abstains (null). How often
a rule gives each vote on good and on bad texts is estimated from the votes
alone by expectation maximisation, and each text gets the posterior probability
of being good.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import at_position, hash_of, position_of
from panelcast.session import materialize

#: White space is a space and the control characters from tab to carriage return.
WORD_BREAK = "[\\x20\\x09-\\x0D]+"
WORD_CHARACTER = "[^\\x20\\x09-\\x0D]"
#: Frequent function words of English, German, French, Spanish, Portuguese and Italian.
FUNCTION_WORDS = """
    the of and to in a is that it for on was be with as by this are
    der die und das den von zu mit ist nicht ein eine sich auf im
    de la le et les des en un une que est pour dans il
    el y los del se las por con para una lo no
    o da do os um com uma na ao di che non per sono
""".split()
MARKS = "[^#*$%&|<>!A-Z]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5
MAX_ROUNDS = 30
TOLERANCE = 1e-4


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def marks(text: Column) -> Column:
    """Struct of the numbers of symbols, exclamation marks and capital letters."""
    def n(found: Column, others: str) -> Column:
        return F.length(F.regexp_replace(found, others, "")).cast("long")

    return let(F.regexp_replace(text, MARKS, ""), lambda found: F.struct(
        n(found, "[!A-Z]+").alias("n_symbols"), n(found, "[^!]+").alias("n_shouts"), n(found, "[^A-Z]+").alias("n_upper")))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more in the text.

    Where windows repeat, a part of each window's hash is sorted together with the
    window's position, so likely copies become neighbours without leaving the row.
    Those few are sorted again by their whole hashes, which settles them.
    """

    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
                           lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def alike(items: Column, value) -> Column:
        """The items of a sorted array whose value equals that of a neighbour."""
        same = lambda item, j: F.coalesce(value(F.get(items, j)) == value(item), F.lit(False))
        return F.filter(items, lambda item, j: same(item, j + 1) | same(item, j - 1))

    def count(found: Column) -> Column:
        likely = let(F.sort_array(F.transform(found, at_position)), lambda items: alike(items, hash_of))
        exact = F.sort_array(F.transform(likely, lambda item: F.struct(
            F.get(found, position_of(item).cast("int")).alias("hash"), position_of(item).alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            covered(let(exact, lambda items: alike(items, lambda item: item["hash"]))["at"]))

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last"))
        return F.aggregate(F.sort_array(at), start, lambda state, i: F.struct(
            (state["words"] + F.least(F.lit(3), i - state["last"])).alias("words"), i.alias("last")),
            lambda state: state["words"])

    return let(let(F.transform(words, lambda word: F.xxhash64(word)), windows), count).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def text_features(df: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a struct column ``features`` of counts over each whole text; a null text has no words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.filter(F.split(text, WORD_BREAK), lambda word: word != "")
    counted = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda word: word.isin(FUNCTION_WORDS))).alias("n_function_words")))
    return df.withColumn("features", F.struct(
        counted.alias("counted"),
        marks(text).alias("marks"),
        F.length(F.regexp_replace(text, WORD_BREAK, "")).cast("long").alias("word_chars"),
        repeated_lines(text).alias("n_dup_lines")))


def vote(share: Column, good_below: float, bad_above: float) -> Column:
    return F.when(share <= good_below, 1).when(share > bad_above, 0)


def rule_votes(f: Column) -> dict[str, Column]:
    """Each rule's vote on a text with at least one word, from its features."""
    words, chars = F.greatest(f["counted"]["n_words"], F.lit(1)), F.greatest(f["word_chars"], F.lit(1))
    mean_length = f["word_chars"] / words
    function_share = f["counted"]["n_function_words"] / words
    return {
        "symbols": vote(f["marks"]["n_symbols"] / words, 0.02, 0.1),
        "repeated_lines": vote(f["n_dup_lines"], 0, 3),
        "repeated_words": vote(f["counted"]["n_repeat_words"] / words, 0.1, 0.2),
        "capitals": vote(f["marks"]["n_upper"] / chars, 0.15, 0.3),
        "shouting": vote(f["marks"]["n_shouts"] / words, 0.02, 0.1),
        # Few of these words say nothing about a text: it may be in another language.
        "function_words": F.when(function_share >= 0.15, 1),
        "word_length": F.when(mean_length.between(4, 8), 1).when(~mean_length.between(3, 10), 0),
    }


def _log_odds(votes: dict[str, Column], model: dict[str, list[list[float]]], prior: float) -> Column:
    """Log odds of a good text given its votes, rules taken as independent."""
    terms = [F.when(v == 1, math.log(model[k][1][1] / model[k][0][1]))
             .when(v == 0, math.log(model[k][1][0] / model[k][0][0]))
             .otherwise(math.log(model[k][1][2] / model[k][0][2])) for k, v in votes.items()]
    return reduce(lambda a, b: a + b, terms, F.lit(math.log(prior / (1 - prior))))


def learn_rules(votes: DataFrame, names: list[str]) -> tuple[dict[str, list[list[float]]], float]:
    """Estimate, for bad and good texts, how often each rule votes 0, votes 1 or abstains; and the share of good texts.

    Works on the number of texts for each combination of votes, at most three to
    the power of the number of rules, so a round costs the same for any corpus.
    """
    patterns = materialize(votes.groupBy(*names).count().coalesce(1))
    model, prior = {name: [[0.5, 0.3, 0.2], [0.02, 0.88, 0.1]] for name in names}, 0.8
    for _ in range(MAX_ROUNDS):
        good = 1 / (1 + F.exp(-_log_odds({k: F.col(k) for k in names}, model, prior)))
        weights = {1: F.col("count") * F.col("good"), 0: F.col("count") * (1 - F.col("good"))}
        sums = patterns.withColumn("good", good).agg(
            *(F.sum(w).alias(f"all_{c}") for c, w in weights.items()),
            *(F.sum(F.when(F.col(k) == v, w).otherwise(0)).alias(f"{k}_{c}_{v}")
              for k in names for c, w in weights.items() for v in (0, 1))).first()
        if sums["all_1"] is None:
            return model, prior
        before, totals = prior, [sums["all_0"], sums["all_1"]]
        prior = (totals[1] + 1) / (sum(totals) + 2)
        for k in names:
            for c in (0, 1):
                zero, one = sums[f"{k}_{c}_0"], sums[f"{k}_{c}_1"]
                model[k][c] = [(x + 1) / (totals[c] + 3) for x in (zero, one, max(0.0, totals[c] - zero - one))]
        if abs(prior - before) < TOLERANCE:
            break
    return model, prior


def judge_quality(df: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per text with its counts, ``quality`` (the probability that it is good), ``base_failed`` and ``kept``.

    Texts under 50 words, or with over half of their words in repeated three-word
    windows, fail outright and take no part in the estimation; of the others, those
    with a probability of at least one half are kept. Null and empty texts have no
    words and fail. Repeated rows are judged each; an empty table gives no rows.
    """
    f = F.col("features")
    words = f["counted"]["n_words"]
    counted = materialize(text_features(df.select(F.col(id_column).alias("doc_id"), text_column), text_column).select(
        "doc_id", words.alias("n_words"), "features.word_chars", "features.marks.n_symbols", "features.n_dup_lines",
        f["counted"]["n_repeat_words"].alias("n_repeat_words"),
        ((words < MIN_WORDS) | (100 * f["counted"]["n_repeat_words"] > MAX_REPEATED_PERCENT * words)).alias("base_failed"),
        *(v.alias(f"{k}_vote") for k, v in rule_votes(f).items())))
    names = [c for c in counted.columns if c.endswith("_vote")]
    model, prior = learn_rules(counted.where("not base_failed"), names)
    quality = 1 / (1 + F.exp(-_log_odds({k: F.col(k) for k in names}, model, prior)))
    return counted.withColumn("quality", quality).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_PROBABILITY)).drop(*names)
