"""Find secrets in texts: known credential forms, and strings that look random.

Known forms are found by pattern.  Further strings are judged by a battery of
randomness tests.  Each long run of letters and digits gets the smallest usual
encoding that holds it (hexadecimal, base 32, base 36 or base 64), and is
tested for what a random key would show in it: evenly used characters
(chi-squared), as many digits and as many runs above and below the middle as
chance gives, and no correlation between neighbours.

Random strings have evenly spread p-values while file names, codes and words
pile up near 0.  How exactly they do is read off the surplus below one half, and
expectation-maximisation then estimates for every encoding and length which share
of the strings is random.  The threshold of each class is set so that false discoveries stay
below a given share.  Short strings, which the tests can hardly tell apart, so
need stronger evidence than long ones.  A key that is alone in its class is judged
by what is known from the other classes and from a prior.

All work is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framestream.llm.expressions import let
from framestream.sources.storage import materialize

#: kind -> (pattern, shortest match that counts), in the order of their rank
KNOWN = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"AKIA[A-Z0-9]+", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
}
RANDOM = "random"
RANK = [*KNOWN, RANDOM]
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"  # also right after "=", as in KEY=value

#: encoding -> (characters in order, pattern of strings that it holds)
ENCODINGS = {
    "hex": ("0123456789abcdef", "^([0-9a-f]+|[0-9A-F]+)$"),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "^[A-Z2-7]+$"),
    "base36": ("0123456789abcdefghijklmnopqrstuvwxyz", "^([0-9a-z]+|[0-9A-Z]+)$"),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "."),
}
P_BINS = 20
LENGTH_BANDS = 12
#: before any text is seen: how the p-values of 20 strings that are not random fall into the bins
PRIOR_WORDS = [18.0, 0.8, 0.3] + [0.9 / 17] * 17


def _matches(pattern: str) -> Column:
    """(start, text) of every match, leftmost first, in code points.  What
    lies between matches gives their places."""
    none = F.array().cast("array<struct<start:int,text:string>>")

    def placed(found: Column) -> Column:
        between = F.split("text", pattern, -1)
        step = lambda state, pair: F.struct(
            (state["at"] + F.length(pair["gap"]) + F.length(pair["text"])).alias("at"),
            F.concat(
                state["out"], F.array(F.struct((state["at"] + F.length(pair["gap"])).alias("start"), pair["text"].alias("text")))
            ).alias("out"),
        )
        first = F.struct(F.lit(0).alias("at"), none.alias("out"))
        pairs = F.zip_with(found, between, lambda text, gap: F.struct(gap.alias("gap"), text.alias("text")))
        return F.aggregate(F.filter(pairs, lambda pair: pair["text"].isNotNull()), first, step)["out"]

    return let(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) == 0, none).otherwise(placed(m)))


def _known_spans(kind: str) -> Column:
    pattern, least = KNOWN[kind]

    def counts(match: Column) -> Column:
        secret = F.regexp_extract(match["text"], pattern, 1) if kind == "assign" else match["text"]
        return F.length(secret) >= least

    def span(match: Column) -> Column:
        end = match["start"] + F.length(match["text"])
        return F.struct(
            match["start"].cast("long").alias("start"), F.lit(RANK.index(kind)).alias("rank"), end.cast("long").alias("end")
        )

    return F.transform(F.filter(_matches(pattern), counts), span)


def _two_sided(z: Column) -> Column:
    """Probability of a normal value at least as far from 0 (error below 0.0003)."""
    z = F.least(F.abs(z), F.lit(8.0))
    return 2 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _random_p(text: Column, encoding: str) -> Column:
    """How often a random string of this encoding and length looks less random."""
    letters, _ = ENCODINGS[encoding]
    size = len(letters)
    if encoding in ("hex", "base36"):
        text = F.lower(text)
    if encoding == "base64":
        text = F.translate(text, "-_=", "+/")
    n = F.length(text).cast("double")
    used = lambda c: n - F.length(F.replace(text, c, F.lit("")))
    squares = F.aggregate(F.split(F.lit(letters), ""), F.lit(0.0), lambda s, c: s + F.power(used(c), 2))
    uniform = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    share = sum(c.isdigit() for c in letters) / size  # long words and names have no digits
    digits = (n - F.length(F.translate(text, "0123456789", "")) - n * share) / F.sqrt(n * share * (1 - share))
    low = letters[: size // 2].replace("+", r"\+")
    runs = F.length(F.regexp_replace(F.regexp_replace(text, f"[{low}]+", "\x01"), "[^\x01]+", "\x02"))
    turns = (runs - 1 - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    centred = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(letters), c) - (size + 1) / 2)
    together = let(
        centred,
        lambda x: F.aggregate(
            F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x)), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v
        ),
    )
    serial = together / ((size * size - 1) / 12) / F.sqrt(n - 1)
    # four tests, so the smallest p-value counts four times
    return F.least(F.lit(1.0), 4 * F.least(*map(_two_sided, (uniform, digits, turns, serial))))


def _candidate(found: Column) -> Column:
    """A long run of letters and digits as a span with its p-value and class."""
    text = found["text"]
    p, encoding = F.lit(None).cast("double"), F.lit(None).cast("string")
    for name, (_, holds) in reversed(ENCODINGS.items()):
        p = F.when(text.rlike(holds), _random_p(text, name)).otherwise(p)
        encoding = F.when(text.rlike(holds), F.lit(name)).otherwise(encoding)
    band = F.least(F.floor(F.log2(F.length(text) / 20) * 2), F.lit(LENGTH_BANDS - 1))
    return F.struct(
        found["start"].cast("long").alias("start"),
        F.lit(RANK.index(RANDOM)).alias("rank"),
        (found["start"] + F.length(text)).cast("long").alias("end"),
        p.alias("p"),
        F.concat_ws("/", encoding, band.cast("string")).alias("class"),
        F.xxhash64(text).alias("string"),
    )


def _thresholds(candidates: DataFrame, false_share: float) -> dict[str, float]:
    """For every class of strings (columns class, p, string) the smallest p-value
    that is still accepted."""
    bins = (
        candidates.distinct()  # a string that many texts repeat counts once, different strings of equal p each
        .groupBy("class", F.least(F.floor(F.col("p") * P_BINS), F.lit(P_BINS - 1)).alias("bin"))
        .agg(F.count("*").alias("n"))
    )
    counts: dict[str, list[int]] = {}
    for row in bins.collect():  # at most encodings x length bands x bins
        counts.setdefault(row["class"], [0] * P_BINS)[row["bin"]] = row["n"]
    # above one half nearly all strings are random; below it, what clearly exceeds their share is not
    words = list(PRIOR_WORDS)
    for n in counts.values():
        even = 2 * sum(n[P_BINS // 2 :]) / P_BINS
        words = [w + max(0.0, c - even - 3 * c**0.5) * (i < P_BINS // 2) for i, (w, c) in enumerate(zip(words, n))]
    spread = [w / sum(words) for w in words]
    random, shares = {}, dict.fromkeys(counts, 0.5)
    for _ in range(200):
        random = {name: [s / P_BINS / (s / P_BINS + (1 - s) * word) for word in spread] for name, s in shares.items()}
        shares = {name: (1 + sum(c * r for c, r in zip(n, random[name]))) / (2 + sum(n)) for name, n in counts.items()}
    limits = {}
    for name, n in counts.items():
        false = [c * (1 - r) for c, r in zip(n, random[name])]
        accepted = [i for i in range(P_BINS) if sum(n[i:]) and sum(false[i:]) <= false_share * sum(n[i:])]
        if accepted:
            limits[name] = accepted[0] / P_BINS
    return limits


def _search(text: Column, rows: DataFrame) -> DataFrame:
    """``rows`` with columns text, known (spans of known form) and more (other
    strings, with their p-values and classes)."""
    rows = rows.withColumn("text", F.coalesce(text.cast("string"), F.lit("")))
    rows = rows.withColumn("known", F.array_sort(F.concat(*map(_known_spans, KNOWN))))
    free = let(
        F.col("known"),
        lambda known: F.filter(
            _matches(CANDIDATE),
            lambda m: ~F.exists(known, lambda k: (k["start"] < m["start"] + F.length(m["text"])) & (m["start"] < k["end"])),
        ),
    )
    return rows.withColumn("more", F.transform(free, _candidate))


def _limits(searched: DataFrame, false_share: float) -> dict[str, float]:
    return _thresholds(searched.select(F.explode("more").alias("s")).select("s.class", "s.p", "s.string"), false_share)


def _named(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, RANK))
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), F.get(kinds, s["rank"]).alias("kind"))
    )


def _all_spans(limits: dict[str, float]) -> Column:
    """Known spans together with the other strings that reach their class's limit."""
    if not limits:
        return _named(F.col("known"))
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    random = F.filter("more", lambda s: s["p"] >= F.coalesce(limit[s["class"]], F.lit(2.0)))
    return F.array_sort(F.concat(_named(F.col("known")), _named(random)))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.1
) -> DataFrame:
    """(id, known, spans) for every row.

    ``known`` and ``spans`` are arrays of (start, rank, end, kind) in order:
    the credentials of known form, and those with the strings that look random
    and overlap none of them.  Places count code points, ends are exclusive.
    At most about ``false_share`` of the added strings are not random.

    Null and empty texts have no spans.  Null ids stay null, repeated rows are
    searched each, an empty table gives no rows, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    searched = materialize(_search(F.col("text"), rows).select("id", "known", "more"))
    spans = _all_spans(_limits(searched, false_share))
    return searched.select(F.col("id").alias(id_col), _named(F.col("known")).alias("known"), spans.alias("spans"))


def mask_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.1) -> DataFrame:
    """``docs`` with every span that ``find_secrets`` reports cut out of the text.

    The texts are searched twice, once for the thresholds and once to mask them,
    so they are neither shuffled nor written.  Columns of any name stay as they
    are, null texts stay null, and no row goes."""
    rows = _search(F.col("row")[text_col], docs.select(F.struct("*").alias("row")))
    limits = _limits(rows, false_share)
    masked = F.when(F.col("row")[text_col].isNotNull(), redact(F.col("text"), F.col("spans")))
    kept = [masked.alias(name) if name == text_col else F.col("row")[name].alias(name) for name in docs.columns]
    return rows.withColumn("spans", _all_spans(limits)).select(kept)


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or overlapping spans together, replaced by ``mark``."""

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["out"], kept, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    cut = F.aggregate(spans, first, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)
