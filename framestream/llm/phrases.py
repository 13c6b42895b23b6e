"""Collocations: phrases whose words stand together far more often than chance has it.

The strongest phrases start and end with rather rare words: no phrase scores more
than 1000 n / f, where f counts its first or its last word and n all words.  So
phrases between rare words are counted first, with the parts that their scores
need.  Where enough of them beat that bound for all other words, a language is
done, and its many phrases of frequent words are never counted.

In other languages, mostly small ones, all frequent phrases are mined, shard by shard.  Every shard of the texts is mined
completely, with the support lowered in proportion to the shard's share of its
language: a phrase that reaches the whole support must reach the lowered one
somewhere.  Sums over the shards that report a phrase, plus what the others can
still hide, drop most of the rest.  This happens for words first, then for pairs,
then for longer phrases, so that shards report a phrase only where all its
shorter parts may be frequent in the whole language.  A last scan counts every
remaining phrase everywhere, so counts are exact.

Remaining phrases are known to later scans through Bloom filters of bounded
size.  A phrase that passes by mistake is counted as exactly as the others and
then lacks the support, so a filter's size changes the work, never the result.

Inside a shard a phrase is a pair of numbers, its first words' and its last
word's, so phrases are told apart exactly and counted with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framestream.llm.bloom import Filter, blocks_for, filter_slices, join_slices
from framestream.llm.text_arrays import lower_ascii, mix, text_bytes, word_hashes
from framestream.session import in_small_batches
from framestream.sources.storage import materialize

MAX_WORDS = 5
SCANS = ((1,), (2,), (3, 4, 5))  # numbers of words that are mined together
SHARD_BYTES = 10_000_000  # of text that is mined at once
FILTER_BLOCKS = 1 << 22  # of each scan: 32 MB at most
RARE_SHARE = 0.4  # of a language's text may be rare words; this sets the work, never the result
_PLACES = np.random.default_rng(77).integers(1, 1 << 62, MAX_WORDS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BETWEEN = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each value's number, and the first place and the count of each number.
    Sorting takes half the memory of a hash table."""
    order = np.argsort(values, kind="stable").astype(np.int32)
    new = np.ones(len(values), bool)
    ordered = values[order]
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    del ordered
    number = np.empty(len(values), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    starts = np.flatnonzero(new)
    return number, order[starts], np.diff(starts, append=len(values))


class Shard:
    """The words of some texts: numbers, hashes, and the piece each lies in."""

    def __init__(self, texts: pa.Array, langs: np.ndarray):
        data, bounds = text_bytes(texts)
        data = lower_ascii(data)
        apart = _BETWEEN[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~apart
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True  # a word never crosses from one text into the next
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        letters = data[~apart]
        del apart, inside, cut  # what is as long as the text goes as soon as it can
        text = (np.searchsorted(bounds, starts, side="right") - 1).astype(np.int32)
        self.piece = np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), starts).astype(np.int32) + text  # grows at every text, too
        self.lang = langs[text].astype(np.int32)
        self.hash = word_hashes(data, starts, ends)
        places = np.concatenate([[0], np.cumsum(ends - starts)])
        del data, text, ends
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        self.word, self.words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary

    def count(self, keep: Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray], sizes: int = MAX_WORDS) -> Iterator[tuple]:
        """(words, first places, counts, hashes) of the phrases of each length
        that ``keep(size, langs, counts, hashes)`` keeps.  A longer phrase is only
        looked at where both phrases that are a word shorter were kept."""
        n, at = len(self.word), np.arange(len(self.word), dtype=np.int32)
        phrase = self.lang * np.int64(len(self.words)) + self.word
        hashes = self.hash * _PLACES[0]
        for size in range(1, sizes + 1):
            number, first, counts = _numbered(phrase)
            langs = self.lang[at[first]]
            mixed = mix(mix(hashes[first] + np.uint64(size)) + langs.astype(np.uint64))
            kept = keep(size, langs, counts, mixed)
            yield size, at[first[kept]], counts[kept], mixed[kept]
            if size == sizes:
                return
            lives = np.zeros(n + 1, bool)
            lives[at[kept[number]]] = True
            lives[-size:] = False  # no room for another word
            follow = np.flatnonzero(lives[:-1] & lives[1:])
            follow = follow[self.piece[follow] == self.piece[follow + size]].astype(np.int32)
            old = np.searchsorted(at, follow)
            at, last = follow, follow + size
            phrase = number[old] * np.int64(len(self.words)) + self.word[last]
            hashes = hashes[old] + self.hash[last] * _PLACES[size]

    def hashes(self, size: int, at: np.ndarray) -> np.ndarray:
        """Hashes of the phrases of ``size`` words at given places, as ``count`` gives them."""
        whole = sum((self.hash[at + i] * _PLACES[i] for i in range(size)), np.zeros(len(at), np.uint64))
        return mix(mix(whole + np.uint64(size)) + self.lang[at].astype(np.uint64))

    def between(self, first: np.ndarray, inner: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(words, places) of the phrases of two words and more whose first word,
        last word and words between are marked in ``first``, ``last`` and ``inner``."""
        at = np.flatnonzero(first)
        for size in range(2, MAX_WORDS + 1):
            at = at[at + size <= len(self.word)]
            end = at + (size - 1)
            same = self.piece[at] == self.piece[end]
            at, end = at[same], end[same]
            yield size, at[last[end]]
            at = at[inner[end]]

    def phrases(self, size: int, at: np.ndarray) -> pa.Array:
        """The phrases of ``size`` words at given places, as text."""
        words = self.words.cast(pa.large_string())
        return pc.binary_join_element_wise(*[words.take(pa.array(self.word[at + i])) for i in range(size)], pa.scalar(" ", pa.large_string()))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Texts of a task in shards of about equal size."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            held.append(part)
            size += int(pc.sum(part["bytes"]).as_py())
            if size >= SHARD_BYTES:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _reports(langs: np.ndarray, hashes: pa.Array, counts: np.ndarray, hidden: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(langs, pa.int32()), hashes, pa.array(counts, pa.int64()), pa.array(hidden, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "hash", "n", "hidden"])


def _read(shard: pa.Table, numbers: dict[str, int]) -> Shard:
    langs = np.array([numbers[lang] for lang in shard["lang"].to_pylist()], np.int64)
    return Shard(shard["text"].combine_chunks(), langs)


def _texts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), text.alias("text"), F.octet_length(text).cast("long").alias("bytes"))


def _sized(rows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """The texts in few large partitions, and the bytes of each language."""
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.sum("bytes").alias("n")).collect()}  # a row per language
    # few large shards report less than many small ones
    return in_small_batches(rows).coalesce(max(1, sum(sizes.values()) // SHARD_BYTES)), sizes


def _known(keys: DataFrame) -> Broadcast[Filter | None]:
    """A filter on every executor that holds the column ``hash``."""
    keys = keys.select(F.lit(0).alias("shard"), "hash")
    n_blocks = {0: max(1, min(blocks_for(keys.count()), FILTER_BLOCKS))}
    return keys.sparkSession.sparkContext.broadcast(join_slices(filter_slices(keys, n_blocks).collect(), n_blocks).get(0))


def _may_hold(known: Broadcast[Filter | None], hashes: np.ndarray) -> np.ndarray:
    return known.value.may_hold(hashes) if known.value else np.zeros(len(hashes), bool)


def _counted(columns: dict[str, pa.Array]) -> pa.Table:
    """Distinct rows of equally long columns, with how often each occurs as ``n``."""
    found = pa.table(columns).group_by(list(columns)).aggregate([([], "count_all")])
    return found.rename_columns([*columns, "n"])


def phrases_between_rare_words(rows: DataFrame, sizes: dict[str, int], support: int, contained_percent: int) -> tuple[DataFrame, DataFrame, DataFrame, dict[str, int]]:
    """Phrases that start and end with rare words of their language.

    Gives (lang, phrase, a, size) of those with ``support`` that no longer phrase
    holds, (lang, phrase, n) of all their parts, (lang, n) with the number of words,
    and for each language how often a rare word occurs at most."""
    names = sorted(sizes)
    numbers = {lang: i for i, lang in enumerate(names)}
    lang_names = pa.array(names, pa.string())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shards(batches):
            shard = _read(table, numbers)
            in_all = np.bincount(shard.lang, minlength=len(names))
            yield pa.RecordBatch.from_pydict({"lang": lang_names, "phrase": pa.nulls(len(names), pa.string()), "hash": pa.nulls(len(names), pa.int64()), "n": in_all})
            for _, at, counts, hashes in shard.count(lambda size, langs, counts, hashes: counts > 0, 1):
                langs, words = lang_names.take(pa.array(shard.lang[at])), shard.phrases(1, at).cast(pa.string())
                yield pa.RecordBatch.from_pydict({"lang": langs, "phrase": words, "hash": hashes.view(np.int64), "n": counts.astype(np.int64)})

    counted = rows.mapInArrow(count_words, "lang string, phrase string, hash long, n long").groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n"))
    counted = materialize(counted.where(F.col("phrase").isNull() | (F.col("n") >= support)))
    in_all, words = counted.where("phrase IS NULL").select("lang", "n"), counted.where("phrase IS NOT NULL")
    whole = {r["lang"]: r["n"] for r in in_all.collect()}
    most, used = dict.fromkeys(names, 0), dict.fromkeys(names, 0)
    levels = words.groupBy("lang", F.floor(F.log2("n") * 8).alias("level")).agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    for r in sorted(levels.collect(), key=lambda r: r["level"]):  # some hundred rows per language
        used[r["lang"]] += r["n"]
        if used[r["lang"]] <= RARE_SHARE * whole[r["lang"]]:
            most[r["lang"]] = r["most"]
    limits = rows.sparkSession.createDataFrame(list(most.items()), "lang string, most long")
    frequent = _known(words)
    rare = _known(words.join(F.broadcast(limits), "lang").where("n <= most"))

    def marked(table: pa.Table) -> tuple[Shard, np.ndarray, np.ndarray]:
        shard = _read(table, numbers)
        hashes = shard.hashes(1, np.arange(len(shard.word)))
        return shard, _may_hold(frequent, hashes), _may_hold(rare, hashes)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shards(batches):
            shard, often, seldom = marked(table)
            for size, at in shard.between(seldom, often, seldom):
                _, first, counts = _numbered(hashes := shard.hashes(size, at))
                yield pa.RecordBatch.from_pydict({"hash": hashes[first].view(np.int64), "n": counts.astype(np.int64)})

    mined = rows.mapInArrow(mine, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    possible = _known(materialize(mined.where(F.col("n") >= support)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shards(batches):
            shard, often, seldom = marked(table)
            for size, at in shard.between(seldom, often, seldom):
                at = at[_may_hold(possible, shard.hashes(size, at))]
                langs, found = lang_names.take(pa.array(shard.lang[at])), shard.phrases(size, at).cast(pa.string())
                own = _counted({"lang": langs, "phrase": found})
                yield from own.append_column("size", pa.array(np.full(len(own), size, np.int32))).append_column("longer", pa.nulls(len(own), pa.string())).select(["lang", "size", "phrase", "longer", "n"]).to_batches()
                for start in (at - 1, at) if size < MAX_WORDS else ():
                    end = start + size
                    inside = np.flatnonzero((start >= 0) & (end < len(shard.word)))
                    inside = inside[shard.piece[start[inside]] == shard.piece[end[inside]]]
                    held = _counted({"lang": langs.take(inside), "phrase": found.take(inside), "longer": shard.phrases(size + 1, start[inside]).cast(pa.string())})
                    if contained_percent >= 100:  # then a longer phrase must hold all occurrences, in every shard
                        held = held.join(own, ["lang", "phrase"], right_suffix="_own").filter(pc.field("n") == pc.field("n_own"))
                    yield from held.append_column("size", pa.array(np.full(len(held), size, np.int32))).select(["lang", "size", "phrase", "longer", "n"]).to_batches()

    exact = rows.mapInArrow(count, "lang string, size int, phrase string, longer string, n long").groupBy("lang", "size", "phrase", "longer").agg(F.sum("n").alias("n"))
    exact = exact.where(F.col("n") >= support).groupBy("lang", "size", "phrase").agg(
        F.max(F.when(F.col("longer").isNull(), F.col("n"))).alias("a"), F.max(F.when(F.col("longer").isNotNull(), F.col("n"))).alias("held")
    )
    free = materialize(exact.where(F.coalesce(F.col("held") * 100 < contained_percent * F.col("a"), F.lit(True))).select("lang", "phrase", "a", "size"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shards(batches):
            shard = _read(table, numbers)
            everywhere = np.ones(len(shard.word), bool)
            for size, at in shard.between(everywhere, everywhere, everywhere):
                yield pa.RecordBatch.from_pydict({"hash": np.unique(shard.hashes(size, at)).view(np.int64)})

    longer = free.where("size > 2").select("lang", F.col("phrase").alias("text"), F.octet_length("phrase").cast("long").alias("bytes"))
    needed = _known(materialize(longer.mapInArrow(parts, "hash long").distinct()))

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shards(batches):
            shard, often, seldom = marked(table)
            for first, last in ((seldom, often), (often & ~seldom, seldom)):
                for size, at in shard.between(first, often, last):
                    if size < MAX_WORDS:
                        at = at[_may_hold(needed, shard.hashes(size, at))]
                        yield from _counted({"lang": lang_names.take(pa.array(shard.lang[at])), "phrase": shard.phrases(size, at).cast(pa.string())}).to_batches()

    counts = rows.mapInArrow(count_parts, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return free, words.select("lang", "phrase", "n").unionByName(counts), in_all, most


def frequent_phrases(docs: DataFrame, support: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, size, phrase, n) of all phrases of 1 to 5 words that occur at least
    ``support`` times in a language, and (lang, n) with its number of words."""
    rows, sizes = _sized(_texts(docs, text_col, lang_col))
    names = sorted(sizes)
    numbers = {lang: i for i, lang in enumerate(names)}
    total = np.array([max(sizes[lang], 1) for lang in names], np.int64)
    known: dict[int, Broadcast[Filter | None]] = {}
    words: dict[str, int] = {}

    def may_be_frequent(size: int, hashes: np.ndarray) -> np.ndarray:
        return _may_hold(known[size], hashes)

    def mine(scan: tuple[int, ...]) -> Callable:
        def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _shards(batches):
                shard, share = _read(table, numbers), np.zeros(len(names), np.int64)
                np.add.at(share, [numbers[lang] for lang in table["lang"].to_pylist()], table["bytes"].to_numpy())
                least = np.array([max(1, -(-support * int(own) // int(whole))) for own, whole in zip(share, total)], np.int64)
                in_all = np.bincount(shard.lang, minlength=len(names))
                yield _reports(np.arange(len(names)), pa.nulls(len(names), pa.int64()), in_all, least - 1)
                keep = lambda size, langs, counts, hashes: counts >= least[langs] if size in scan else may_be_frequent(size, hashes)
                for size, at, counts, hashes in shard.count(keep, scan[-1]):
                    if size in scan:
                        langs = shard.lang[at]
                        yield _reports(langs, pa.array(hashes.view(np.int64)), counts, least[langs] - 1)

        return report

    for scan in SCANS:
        reports = rows.mapInArrow(mine(scan), "lang int, hash long, n long, hidden long")
        mined = materialize(reports.groupBy("lang", "hash").agg(F.sum("n").alias("n"), F.sum("hidden").alias("hidden")))
        whole = mined.where("hash IS NULL").select("lang", F.col("n").alias("words"), F.col("hidden").alias("hidden_in_all"))
        words = {names[r["lang"]]: r["words"] for r in whole.collect()}
        # shards that do not report a phrase hold at most one less than their own support
        possible = (
            mined.where("hash IS NOT NULL").join(F.broadcast(whole), "lang")
            .where(F.col("n") + F.col("hidden_in_all") - F.col("hidden") >= support)
        )
        known.update(dict.fromkeys(scan, _known(possible)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shards(batches):
            shard = _read(table, numbers)
            for size, at, counts, _ in shard.count(lambda size, langs, counts, hashes: may_be_frequent(size, hashes)):
                langs = pa.array(names, pa.string()).take(pa.array(shard.lang[at]))
                yield pa.RecordBatch.from_arrays(
                    [langs, pa.array(np.full(len(at), size, np.int32)), shard.phrases(size, at).cast(pa.string()), pa.array(counts, pa.int64())],
                    ["lang", "size", "phrase", "n"],
                )

    counted = rows.mapInArrow(count, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return materialize(counted.where(F.col("n") >= support)), docs.sparkSession.createDataFrame(list(words.items()), "lang string, n long")


def _part(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _strongest(free: DataFrame, counts: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The ``top`` of (lang, phrase, a, size) by score, from (lang, phrase, n) of their parts."""
    cuts = free.withColumn("words", F.split("phrase", " ")).select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size")).alias("right")
    )
    scored = (
        cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
        .join(counts.toDF("lang", "right", "r"), ["lang", "right"])
        .join(F.broadcast(words), "lang")
        .withColumn("score", F.expr("(CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(15,0)) * CAST(n AS DECIMAL(17,0))) div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))"))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    rank = F.expr("row_number() OVER (PARTITION BY lang ORDER BY cut.score DESC, a DESC, phrase)")
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(
    docs: DataFrame, support: int = 100, top: int = 2000, contained_percent: int = 100, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's ``top`` phrases
    of 2 to 5 words.

    ``a`` counts the phrase, ``l`` and ``r`` its parts on both sides of a cut, ``n``
    all words of the language; score is floor(1000 a n / (l r)) at the cut where
    that is lowest, of equals the first.  Phrases need ``support`` occurrences, and
    drop out where a longer frequent phrase holds them in ``contained_percent`` of
    their occurrences.  Words are what stands between blanks, with A-Z in lower
    case; phrases do not cross punctuation or line ends.

    A null language counts as ``und``.  Null and empty texts have no words, repeated
    rows count each, an empty table gives no rows, and other columns are ignored.
    """
    texts = _texts(docs, text_col, lang_col)
    rows, sizes = _sized(texts)
    *between, most = phrases_between_rare_words(rows, sizes, support, contained_percent)
    strongest = materialize(_strongest(*between, top))
    # a phrase that starts or ends with another word scores 1000 n / (most + 1) at most
    beaten = F.create_map(*[F.lit(x) for lang, n in most.items() for x in (lang, n + 1)])[F.col("lang")] * F.col("score") > 1000 * F.col("n") if most else F.lit(False)
    done = [r["lang"] for r in strongest.where(beaten).groupBy("lang").count().where(F.col("count") >= top).collect()]
    strongest = strongest.where(F.col("lang").isin(done))
    if len(done) == len(sizes) > 0:
        return strongest

    found, words = frequent_phrases(texts.where(~F.col("lang").isin(done)), support)
    longer = found.where("size > 1").withColumn("words", F.split("phrase", " "))
    inner = (
        longer.where("size > 2")
        .select("lang", "n", F.explode(F.array_distinct(F.array(_part(1, F.col("size") - 1), _part(2, F.col("size") - 1)))).alias("phrase"))
        .groupBy("lang", "phrase").agg((F.max("n") * 100).alias("held"))
    )
    free = longer.join(inner, ["lang", "phrase"], "left").where(F.coalesce(F.col("held") < contained_percent * F.col("n"), F.lit(True)))
    return strongest.unionByName(_strongest(free.select("lang", "phrase", F.col("n").alias("a"), "size"), found.select("lang", "phrase", "n"), words, top))
