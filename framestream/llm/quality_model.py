"""Quality scores from a factorisation machine over words and text structure.

A text's features are its hashed distinct words (weighted by the logarithm of
their counts) and bins of structure statistics: its length, word lengths,
shares of symbols, capitals and digits, and how much its words and lines
repeat.  Besides a weight per feature the model learns a short vector per
feature, and every two features interact by the product of their vectors.  The
sum over all pairs equals half of (square of the sum - sum of the squares), so
scoring takes time in proportion to the number of features.

The model is fitted in NumPy on a bounded number of labelled texts; features
and scores are computed in Arrow batches on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framestream.llm.text_arrays import lower_ascii, text_bytes, word_bounds, word_hashes
from framestream.session import in_small_batches

WORD_FEATURES = 1 << 14
BINS = 24
FACTORS = 6
TRAINING_DOCS = 6_000
UPDATES, BATCH = 1_200, 64
TEXTS_AT_ONCE = 500


def _repeats(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Per text, how many of its keys equal an earlier one of the text."""
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    again = (keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1])
    return np.bincount(owner[1:][again], minlength=n)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature, value) pairs of all texts and the bounds of each text's pairs."""
    data, bounds = text_bytes(texts)
    n, low = len(texts), lower_ascii(data)
    starts, ends, first = word_bounds(low, bounds)
    hashes = word_hashes(low, starts, ends)
    words = np.diff(first)
    owner = np.repeat(np.arange(n), words)

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])

    sizes, some = np.diff(bounds), np.maximum(words, 1)
    visible = np.maximum(count(data > 32), 1)
    letters = count(((low >= 97) & (low <= 122)) | (data >= 128))
    after_same = np.zeros(len(hashes), bool)
    after_same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    line = np.cumsum(data == 10)
    line_of_word = line[starts] if len(starts) else starts
    new_line = np.ones(len(starts), bool)
    new_line[1:] = (line_of_word[1:] != line_of_word[:-1]) | (owner[1:] != owner[:-1])
    line_starts = np.flatnonzero(new_line)
    line_hash = np.add.reduceat(hashes * (2 * np.arange(len(hashes), dtype=np.uint64) - 2 * np.repeat(
        line_starts, np.diff(np.append(line_starts, len(hashes)))).astype(np.uint64) + np.uint64(1)), line_starts) if len(hashes) else hashes
    line_owner = owner[line_starts]
    lines = np.bincount(line_owner, minlength=n)

    share = lambda part, whole: np.minimum(part / np.maximum(whole, 1), 1) ** 0.5
    stats = np.stack(
        [
            np.log2(sizes + 1) / 24,
            np.minimum(letters / some / 16, 1),
            share(visible - letters, visible),
            share(count((data >= 65) & (data <= 90)), visible),
            share(count((data >= 48) & (data <= 57)), visible),
            share(_repeats(hashes, owner, n), words),
            share(np.bincount(owner[after_same], minlength=n), words),
            share(_repeats(line_hash, line_owner, n), lines),
            np.minimum(np.log2(words / np.maximum(lines, 1) + 1) / 10, 1),
        ],
        axis=1,
    )
    bins = WORD_FEATURES + np.arange(stats.shape[1]) * BINS + np.minimum((stats * BINS).astype(np.int64), BINS - 1)

    pairs, counts = np.unique(owner * WORD_FEATURES + (hashes % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    of, weight = pairs // WORD_FEATURES, np.log1p(counts)
    weight /= np.sqrt(np.bincount(of, weight * weight, minlength=n))[of]  # long and short texts weigh alike
    of = np.concatenate([of, np.repeat(np.arange(n), stats.shape[1])])
    order = np.argsort(of, kind="stable")
    features = np.concatenate([pairs % WORD_FEATURES, bins.ravel()])[order]
    values = np.concatenate([weight, np.full(bins.size, stats.shape[1] ** -0.5)])[order].astype(np.float32)
    return features, values, np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n))])


N_FEATURES = WORD_FEATURES + 9 * BINS


class FactorisationMachine:
    def __init__(self, seed: int = 5):
        self.bias = 0.0
        # the first column is the linear weight, the others the factors
        self.table = np.random.default_rng(seed).normal(0, 0.05, (N_FEATURES, 1 + FACTORS)).astype(np.float32)
        self.table[:, 0] = 0

    def margins(self, features: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and its sums over features of value x table row.
        Every text has features, since its structure always gives some."""
        rows = self.table[features] * values[:, None]
        sums = np.add.reduceat(rows, bounds[:-1], axis=0)
        squares = np.add.reduceat((rows[:, 1:] ** 2).sum(axis=1), bounds[:-1])
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums

    def fit(self, features: np.ndarray, values: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> "FactorisationMachine":
        """Adaptive gradient steps on the log loss of small random batches."""
        r, seen = np.random.default_rng(3), np.full_like(self.table, 1e-3)
        share = min(max(labels.mean(), 0.01), 0.99)
        self.bias = float(np.log(share / (1 - share)))
        for _ in range(-(-UPDATES * BATCH // len(labels))):
            order = r.permutation(len(labels))
            for some in np.array_split(order, -(-len(order) // BATCH)):
                sizes = bounds[some + 1] - bounds[some]
                own = np.concatenate([[0], np.cumsum(sizes)])
                at = np.arange(own[-1]) + np.repeat(bounds[some] - own[:-1], sizes)
                f, v = features[at], values[at][:, None]
                margin, sums = self.margins(f, v[:, 0], own)
                error = np.repeat((1 / (1 + np.exp(-margin)) - labels[some]) / len(some), sizes)[:, None]
                grad = error * v * np.repeat(sums, sizes, axis=0)
                grad[:, 1:] -= error * v * v * self.table[f, 1:]
                grad[:, :1] = error * v
                used, which = np.unique(f, return_inverse=True)
                total = np.stack([np.bincount(which, g, minlength=len(used)) for g in grad.T], axis=1)
                total += 1e-5 * self.table[used]
                seen[used] += total**2
                self.table[used] -= 0.1 * total / np.sqrt(seen[used])
                self.bias -= 0.1 * float(error[own[:-1]].sum())
        return self


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_docs: int = TRAINING_DOCS
) -> FactorisationMachine:
    """Fit on the texts of at most ``max_docs`` ids that ``labels`` marks 0 or 1.

    Ids are drawn by their hash before any text is read, so only drawn texts
    leave the scan.  Rows without an id or a label are left out, null texts count
    as empty; with no row at all the model gives every text one half."""
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    known = marked.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi").dropDuplicates(["id"])
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(max_docs)
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                f, v, bounds = text_features(part["text"])
                cut = pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["turn"], part["label"], pa.ListArray.from_arrays(cut, pa.array(f, pa.int32())), pa.ListArray.from_arrays(cut, pa.array(v))],
                    ["turn", "label", "features", "values"],
                )

    found = texts.join(F.broadcast(drawn), "id").select(F.xxhash64("id", "text").alias("turn"), "label", "text")
    # an id that many rows repeat gives no more than its share of rows
    sample = found.mapInArrow(features, "turn long, label double, features array<int>, values array<float>").limit(max_docs).toArrow().sort_by("turn")
    model = FactorisationMachine()
    if not sample.num_rows:
        return model
    f, v = sample["features"].combine_chunks(), sample["values"].combine_chunks()
    return model.fit(
        f.flatten().to_numpy().astype(np.int64), v.flatten().to_numpy(), f.offsets.to_numpy().astype(np.int64) - f.offsets[0].as_py(), sample["label"].to_numpy()
    )


def quality_score(text: Column, model: FactorisationMachine) -> Column:
    """The probability that a text is good.  Null and empty texts are scored by
    their structure alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = (model.margins(*text_features(texts.slice(at, TEXTS_AT_ONCE)))[0] for at in range(0, len(texts), TEXTS_AT_ONCE))
        return pa.array(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *parts]))))

    return score(text.cast("string"))


def score_quality(
    docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, score) for every row, as ``quality_score`` gives it.  Null ids stay
    null, repeated rows are scored each, and other columns are ignored."""
    return docs.select(id_col, quality_score(F.col(text_col), model).alias("score"))
