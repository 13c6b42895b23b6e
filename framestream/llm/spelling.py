"""Group spelling variants: rare words one edit away from a far more frequent one.

Every vocabulary word generates the words that one deleted or replaced letter
makes of it, and looks them up in Bloom filters of the vocabulary, one filter per
word length.  A hash that is a sum over letters gives each edit's hash from the
word's own in one step.  Only edits that a filter may hold become rows; an exact
join with the vocabulary then removes the few that it does not hold.  Insertions
need no edits of their own, since they are the deletions of the longer word.

Filters are broadcast a bounded part at a time, so a vocabulary of any size is
compared whole: a larger one takes more rounds, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream.llm.bloom import SLICE_BLOCKS, Filter, blocks_for, filter_slices, join_slices
from framestream.llm.text_arrays import mix
from framestream.sources.storage import materialize

LETTERS = "A-Za-zÀ-ÿ"
SLICES_AT_ONCE = 32  # of 2 MB each
WORDS_AT_ONCE = 8_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def lower_ascii(word):
    """``word`` with the letters A-Z in lower case, and no others."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(word.rlike("[A-Z]"), F.translate(word, upper, upper.lower())).otherwise(word)


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) for the words of at least ``min_length`` letters that occur at
    least ``min_count`` times.  Words are whole runs of Latin letters."""
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return words.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Words of equal length, with their letters as a matrix (words x length)."""
    for batch in batches:
        lengths = np.char.str_len(np.array(batch["word"].to_pylist(), str)) if batch.num_rows else np.zeros(0, int)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            for at in range(0, len(own), WORDS_AT_ONCE):
                part = batch.take(pa.array(own[at : at + WORDS_AT_ONCE]))
                # every letter is in Latin-1, so it is one byte there
                letters = np.frombuffer("".join(part["word"].to_pylist()).encode("latin-1"), np.uint8)
                yield part, letters.reshape(part.num_rows, length)


def _terms(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each letter adds to its word's hash, and the factor of each place."""
    places = np.cumprod(np.array([1] + [_BASE] * (letters.shape[1] - 1), np.uint64))
    return (letters.astype(np.uint64) + np.uint64(1)) * places, places


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, letters in _by_length(batches):
        hashes = mix(_terms(letters)[0].sum(axis=1)).view(np.int64)
        shard = np.full(len(hashes), letters.shape[1], np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(hashes)], ["shard", "hash"])


def _edits(letters: np.ndarray, alphabet: np.ndarray, filters: dict[int, Filter]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, edited letters) of the edits that a filter may hold.

    Each pair of near words is met once: from its longer word, or from the one
    whose letter comes first."""
    terms, places = _terms(letters)
    whole, length = terms.sum(axis=1), letters.shape[1]
    same, shorter = filters.get(length), filters.get(length - 1)
    before = np.zeros(len(letters), np.uint64)
    for i in range(length):
        if same:
            row, letter = np.nonzero(letters[:, i, None] < alphabet)
            hashes = (whole - terms[:, i])[row] + (alphabet[letter].astype(np.uint64) + np.uint64(1)) * places[i]
            held = same.may_hold(mix(hashes))
            edited = letters[row[held]]
            edited[:, i] = alphabet[letter[held]]
            yield row[held], edited
        if shorter:
            # in a run of equal letters, deleting any gives the same word
            row = np.flatnonzero(letters[:, i] != letters[:, i - 1]) if i else np.arange(len(letters))
            hashes = before[row] + (whole - before - terms[:, i])[row] * np.uint64(_INVERSE)
            row = row[shorter.may_hold(mix(hashes))]
            yield row, np.delete(letters[row], i, axis=1)
        before += terms[:, i]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of words in ``vocabulary``
    (distinct words of Latin letters, with counts n) that differ by exactly one
    inserted, deleted or replaced letter."""
    hashes = vocabulary.select("word").mapInArrow(_word_hashes, "shard int, hash long")
    n_blocks = {r["shard"]: blocks_for(r["n"]) for r in hashes.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    context = vocabulary.sparkSession.sparkContext
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().where("letter != ''")
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters.collect()), np.uint8)  # at most 256
    found = vocabulary.select("word", "n", F.lit("").alias("near")).limit(0)
    slices = materialize(filter_slices(hashes, n_blocks)) if n_blocks else None
    order = [(shard, i) for shard in sorted(n_blocks) for i in range(-(-n_blocks[shard] // SLICE_BLOCKS))]
    for at in range(0, len(order), SLICES_AT_ONCE):
        now = order[at : at + SLICES_AT_ONCE]
        within = F.struct("shard", "slice").between(*(F.struct(F.lit(s).alias("shard"), F.lit(i).cast("long").alias("slice")) for s, i in (now[0], now[-1])))
        filters = context.broadcast(join_slices(slices.where(within).collect(), n_blocks))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for part, own in _by_length(batches):
                for row, edited in _edits(own, alphabet, filters.value):
                    size, joined = edited.shape[1], edited.tobytes().decode("latin-1")
                    near = pa.array([joined[k : k + size] for k in range(0, len(joined), size)] if size else [""] * len(row), pa.string())
                    rows = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([rows["word"], rows["n"], near], ["word", "n", "near"])

        found = found.union(vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string"))
    pairs = found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return pairs.select("word", "n", "near", "near_n").union(pairs.select("near", "near_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends.  Each
    round doubles the steps taken, and counts grow with every step, so few
    rounds are needed."""
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(ahead, "root", "left_semi").isEmpty():
            return reached
        reached = materialize(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the vocabulary
    that ``count_words`` finds.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of
    them (of equals the first in code-point order) if it occurs at least
    ``dominance`` times as often as the word, else null; ``root`` is where the
    forms of forms end, the word itself if it has none.  ``dominance`` must be
    more than 1, so that forms never lead in a circle.

    Null and empty texts have no words, repeated rows count each, an empty table
    gives no rows, and other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError("a form must occur more often than its variant")
    vocabulary = materialize(count_words(docs, text_col, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = materialize(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(-F.col("best.less") >= dominance * F.col("n"), F.struct(F.col("best.form").alias("form"), (-F.col("best.less")).alias("n"))).alias("best"),
        )
    )
    roots = _last_forms(judged.where("best IS NOT NULL").select("word", "best.form"))
    return judged.join(roots, "word", "left").select(
        "word", "best.form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("best.n").alias("form_n")
    )
