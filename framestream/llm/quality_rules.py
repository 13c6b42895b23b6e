"""Quality rules as weak supervision: rules vote, their accuracies are estimated.

Every rule looks at one property of a text and votes good, bad, clearly bad or abstains.
No labels are needed: expectation-maximisation finds how accurate each rule is on
good and on bad texts, and the share of good texts, under which the observed
votes are most likely, and a text's posterior probability of being good follows from its votes
and those accuracies.  A single weak fault, such as code with some symbols, is
outvoted; a clear fault or several weak ones reject a text.

All work is DataFrame expressions.  The estimation runs on the distinct vote
patterns with their counts, at most 4^7 rows for any number of texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framestream.llm.expressions import let
from framestream.sources.storage import materialize

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
ROUNDS = 12

#: name -> conditions for a strong and a weak vote against, and for a vote in
#: favour; the first that holds counts.  A rule abstains on all other texts.
RULES = {
    "length": ("n_words < 10", "n_words < 50", "FALSE"),
    "word_length": ("word_chars < 2 * n_words OR word_chars > 15 * n_words", "word_chars > 12 * n_words", "word_chars >= 3 * n_words"),
    "symbols": ("4 * n_symbols > n_words", "10 * n_symbols > n_words", "FALSE"),
    "lines": ("n_dup_lines > 2 AND 2 * n_dup_lines > n_lines", "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines", "FALSE"),
    "repeats": ("10 * n_repeat_words > 4 * n_words", "10 * n_repeat_words > 3 * n_words", "FALSE"),
    "capitals": ("n_capitals * 2 > word_chars", "n_capitals * 4 > word_chars", "FALSE"),
    "variety": ("n_distinct_words * 10 < n_words AND n_words < 1000", "n_distinct_words * 5 < n_words AND n_words < 1000", "n_distinct_words * 2 >= n_words"),
}


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which occurs twice or more.

    Windows are compared by 64-bit hash.  Sorted by hash, equal windows are
    neighbours; the places of repeated ones, in order, then say how many words
    they cover without counting one twice."""
    at = lambda items, i: F.get(items, i)
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(at(words, i), at(words, i + 1), at(words, i + 2))
    )

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(
            ordered,
            lambda o: F.array_sort(
                F.transform(
                    F.filter(o, lambda w, k: (w.h == at(o, k - 1).h) | (w.h == at(o, k + 1).h)), lambda w: w.i
                )
            ),
        )
        return let(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(at(p, k + 1) - i, F.lit(3)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    counted = let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)),
    )
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(counted)


def measure_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The counts that rules look at, one row per text; null counts as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = let(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        ),
    )
    words = let(
        F.filter(F.split("text", WORD_BREAK), lambda word: word != ""),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(found)).cast("long").alias("n_distinct_words"),
            _repeated_words(found).alias("n_repeat_words"),
        ),
    )
    only = lambda kept: F.length(F.regexp_replace("text", f"[^{kept}]+", "")).cast("long")
    return docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", lines.alias("lines"), words.alias("words"), only(SYMBOLS).alias("n_symbols"), only("A-Z").alias("n_capitals")
    ).select("id", "lines.*", "words.*", "n_symbols", "n_capitals")


VOTES = (-2, -1, 1)
#: rule -> vote -> how likely good texts and bad texts get that vote
Rates = dict[str, dict[int, tuple[float, float]]]
#: Beliefs before any text is seen: good texts hardly ever get a strong vote
#: against, and a weak one less often than bad texts.
FIRST_RATES = {-2: (0.01, 0.35), -1: (0.05, 0.15), 1: (0.8, 0.6)}
FIRST_GOOD = 0.85


def _log_odds(rates: Rates, prior: float) -> Column:
    """Of being good, given the votes; a rule that abstains says nothing."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, by_vote in rates.items():
        weight = {vote: math.log(good / bad) for vote, (good, bad) in by_vote.items()}
        for vote in VOTES:
            odds = odds + F.when(F.col(f"vote_{rule}") == vote, weight[vote]).otherwise(0.0)
    return odds


def estimate_accuracies(votes: DataFrame) -> tuple[Rates, float]:
    """How good and bad texts are voted on by every rule, and the share of good
    texts, by expectation-maximisation over vote patterns.  Bad texts mostly have
    one fault each, so votes alone would take one kind of fault for the whole
    class; the first beliefs therefore keep half of the weight throughout."""
    names = [f"vote_{rule}" for rule in RULES]
    patterns = materialize(votes.groupBy(*names).agg(F.count("*").alias("n")))
    rates: Rates = dict.fromkeys(RULES, FIRST_RATES)
    prior = FIRST_GOOD
    for _ in range(ROUNDS):
        weighed = patterns.withColumn("good", F.col("n") / (1 + F.exp(-_log_odds(rates, prior))))
        sums = [F.sum("good").alias("good"), F.sum("n").alias("n")]
        for name in names:
            for vote in VOTES:
                cast = F.col(name) == vote
                sums.append(F.sum(F.when(cast, F.col("good")).otherwise(0)).alias(f"{name}_{vote}_good"))
                sums.append(F.sum(F.when(cast, F.col("n") - F.col("good")).otherwise(0)).alias(f"{name}_{vote}_bad"))
        found = weighed.agg(*sums).first()
        if not found["n"]:
            break
        # what is known of such rules weighs as much as what the texts say
        good, bad = found["good"] + 1, found["n"] - found["good"] + 1
        rates = {
            rule: {
                vote: tuple(
                    (found[f"vote_{rule}_{vote}_{kind}"] / n + first) / 2
                    for kind, n, first in zip(("good", "bad"), (good, bad), FIRST_RATES[vote])
                )
                for vote in VOTES
            }
            for rule in RULES
        }
        prior = (good / (good + bad) + FIRST_GOOD) / 2
    return rates, prior


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its counts, the vote of every rule (1 good, -1 bad,
    -2 clearly bad, 0 abstains) and ``good_probability``.

    Null, empty and blank texts have no words and are judged by the same
    rules.  Null ids stay null, repeated rows are judged each, an empty table
    gives no rows, and other columns are ignored."""
    measured = measure_texts(docs, id_col, text_col)
    return combine_votes(measured).withColumnRenamed("id", id_col)


def combine_votes(measured: DataFrame) -> DataFrame:
    """Add every rule's vote and ``good_probability`` to the counts of :func:`measure_texts`."""
    votes = {
        f"vote_{rule}": F.expr(f"CASE WHEN {strong} THEN -2 WHEN {weak} THEN -1 WHEN {good} THEN 1 ELSE 0 END")
        for rule, (strong, weak, good) in RULES.items()
    }
    voted = materialize(measured.withColumns(votes))
    probability = 1 / (1 + F.exp(-_log_odds(*estimate_accuracies(voted))))
    return voted.withColumn("good_probability", probability)
