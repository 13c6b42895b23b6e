"""Language identification with a small bidirectional recurrent network over bytes.

A gated recurrent network reads a text's UTF-8 bytes forwards, a second one
backwards, and together they give every byte position a probability for each
language.  A document's probabilities are the mean over its positions, so a
text of any length is judged whole.  Texts are read in windows of 64 bytes,
many windows at a time.

The network is trained in NumPy by backpropagation through time on the windows
of a bounded number of labelled documents, about as many for every language; the rest of the work runs in Arrow batches on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framestream.llm.text_arrays import text_bytes
from framestream.session import in_small_batches

WINDOW = 64
HIDDEN = 4
TRAINING_DOCS = 2_000
STEPS, BATCH = 260, 192
WINDOWS_AT_ONCE = 2_048


def _squash(x: np.ndarray, spare: np.ndarray | None = None) -> np.ndarray:
    """x / (1 + |x|) in place: an S-curve from -1 to 1, far cheaper than tanh.
    Its slope is (1 - |result|) squared."""
    spare = np.abs(x, out=spare)
    spare += 1
    x /= spare
    return x


class ByteGru:
    """Both directions and the output layer.  ``params`` holds, per direction,
    input weights (3 x 256 x h), recurrent weights (3 x h x h) and output
    weights (h x classes), then the output bias.  The three parts of the first
    two belong to the reset gate, the update gate and the new state."""

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 7):
        r = np.random.default_rng(seed)
        self.hidden = hidden
        one = lambda: [
            r.normal(0, 0.5, (3, 256, hidden)), r.normal(0, 0.5, (3, hidden, hidden)), r.normal(0, 0.5, (hidden, classes))
        ]
        self.params = [p.astype(np.float32) for p in [*one(), *one(), np.zeros(classes)]]

    def _read(self, steps: np.ndarray, direction: int, keep: bool) -> list:
        """Run one direction over bytes (time x windows).  Returns the states,
        with the gates that backpropagation needs when ``keep`` is set."""
        inputs, recurrent, _ = self.params[3 * direction : 3 * direction + 3]
        h, n = self.hidden, steps.shape[1]
        state, out = np.zeros((n, h), np.float32), []
        gates, x, spare = (np.empty((k, n, h), np.float32) for k in (3, 3, 2))
        for values in steps.astype(np.intp):
            if keep:
                gates = np.empty((3, n, h), np.float32)
            for part in range(3):
                np.take(inputs[part], values, axis=0, out=x[part], mode="clip")
            np.matmul(state, recurrent, out=gates)
            both, inner = gates[:2], gates[2]
            both += x[:2]
            _squash(both, spare)
            both += 1
            both *= 0.5
            new = both[0] * inner
            new += x[2]
            _squash(new, spare[0])
            before = state
            state = before - new
            state *= both[1]
            state += new
            out.append((state, before, both, new, inner) if keep else state)
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities (classes x time x windows) of byte windows."""
        steps = np.ascontiguousarray(windows.T)
        ahead, back = self._read(steps, 0, False), self._read(steps[::-1], 1, False)[::-1]
        scores = self.params[2].T @ np.concatenate(ahead).T
        scores += self.params[5].T @ np.concatenate(back).T
        scores += self.params[6][:, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores.reshape(len(scores), *steps.shape)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all positions, through time."""
        steps, h = np.ascontiguousarray(windows.T), self.hidden
        runs = [self._read(steps, 0, True), self._read(steps[::-1], 1, True)]
        ahead, back = np.stack([r[0] for r in runs[0]]), np.stack([r[0] for r in runs[1]])[::-1]
        scores = ahead @ self.params[2] + back @ self.params[5] + self.params[6]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        error = scores / scores.sum(axis=2, keepdims=True)
        error[:, np.arange(len(labels)), labels] -= 1
        error /= steps.size
        grads: list[np.ndarray] = []
        seen = np.unique(steps)
        for direction, states in ((0, ahead), (1, back)):
            _, recurrent, out = self.params[3 * direction : 3 * direction + 3]
            from_out = error @ out.T
            d_out = np.tensordot(states, error, axes=([0, 1], [0, 1]))
            if direction:
                from_out = from_out[::-1]
            d_in, d_rec = np.zeros((3, 256, h), np.float32), np.zeros((3, h, h), np.float32)
            later = np.zeros((len(labels), h), np.float32)
            read = steps[::-1] if direction else steps
            for t in range(len(read) - 1, -1, -1):
                _, before, (reset, update), new, inner = runs[direction][t]
                d = later + from_out[t]
                d_new = d * (1 - update) * (1 - np.abs(new)) ** 2
                d_reset = d_new * inner * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
                d_update = d * (before - new) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
                is_byte = (read[t][:, None] == seen).astype(np.float32)
                d_in[:, seen] += is_byte.T @ np.stack([d_reset, d_update, d_new])
                d_gates = np.stack([d_reset, d_update, d_new * reset])
                d_rec += before.T @ d_gates
                later = d * update + (d_gates @ recurrent.transpose(0, 2, 1)).sum(axis=0)
            grads += [d_in, d_rec, d_out]
        return [*grads, error.sum(axis=(0, 1))]

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> "ByteGru":
        """Adam on random batches."""
        r = np.random.default_rng(seed)
        mean, square = [np.zeros_like(p) for p in self.params], [np.zeros_like(p) for p in self.params]
        for step in range(1, steps + 1):
            some = r.integers(0, len(labels), BATCH)
            rate = 0.02 * min(1.0, 2 * (1 - (step - 1) / steps))
            for p, g, m, s in zip(self.params, self.gradients(windows[some], labels[some]), mean, square):
                g = np.clip(g, -1, 1)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        return self


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of 64 bytes, the last padded with spaces,
    and the text that each window belongs to."""
    data, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    padded = np.full(int(counts.sum()) * WINDOW, 32, np.uint8)
    starts = (np.cumsum(counts) - counts) * WINDOW
    padded[np.arange(len(data)) + np.repeat(starts - bounds[:-1], sizes)] = data
    return padded.reshape(-1, WINDOW), owner


def train_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_docs: int = TRAINING_DOCS
) -> tuple[list[str], ByteGru | None]:
    """Languages and the trained network, from all windows of at most
    ``max_docs`` labelled texts.

    Rows are drawn by a hash of the id before any text leaves the scan, about as
    many for every language.  Rows without id, text or language are left out;
    without any row there is no model.
    """
    usable = in_small_batches(labelled).where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & (F.octet_length(text_col) > 0))
    rows = usable.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], None
    languages = sorted(counts)
    weight = F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(counts[lang]))])[F.col("lang")]
    draw = (F.pmod(F.xxhash64(F.lit("draw"), "id"), F.lit(1 << 30)) + 1) / float(1 << 30)
    drawn = rows.select("id", (-F.log(draw) * weight).alias("turn")).orderBy("turn", "id").limit(max_docs).dropDuplicates(["id"])

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, owner = byte_windows(batch["text"])
            flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(WINDOW), len(windows), [None, pa.py_buffer(windows.tobytes())])
            own = batch.select(["turn", "lang"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*own.columns, flat.cast(pa.binary())], ["turn", "lang", "bytes"])

    # an id that many rows repeat gives no more than its share of rows
    texts = rows.join(F.broadcast(drawn.select("id")), "id").select(F.xxhash64("id", "text").alias("turn"), "lang", "text").limit(max_docs)
    sample = texts.mapInArrow(windows_of, "turn long, lang string, bytes binary").toArrow().sort_by([("turn", "ascending"), ("bytes", "ascending")])
    windows = np.frombuffer(b"".join(sample["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return languages, ByteGru(len(languages)).fit(windows, np.searchsorted(languages, sample["lang"].to_pylist()))


def language_of(text: Column, model: tuple[list[str], ByteGru | None]) -> Column:
    """A text's most probable language and its probability over the whole text,
    as a struct (lang_pred, score).  A text that is null or has no letter gets
    ``und`` with score 0, as does every text when the model has seen no language."""
    languages, network = model
    none = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return none

    @F.arrow_udf("lang_pred string, score double")
    def label(texts: pa.Array) -> pa.Array:
        best, shares = [], []
        for at in range(0, len(texts), 500):
            part = texts.slice(at, 500)
            windows, owner = byte_windows(part)
            total = np.zeros((len(part), len(languages)))
            for i in range(0, len(windows), WINDOWS_AT_ONCE):
                found = network.probabilities(windows[i : i + WINDOWS_AT_ONCE])
                # padding of a last window counts as blank text
                for c in range(len(languages)):
                    total[:, c] += np.bincount(owner[i : i + WINDOWS_AT_ONCE], found[c].sum(axis=0), minlength=len(part))
            share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
            best += [languages[i] for i in share.argmax(axis=1)]
            shares += share.max(axis=1).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(shares, pa.float64())], ["lang_pred", "score"])

    text = text.cast("string")
    return F.when(text.rlike(r"\p{L}"), label(text)).otherwise(none)


def identify_language(
    docs: DataFrame, model: tuple[list[str], ByteGru | None], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, lang_pred, score) for every row, as ``language_of`` gives them.  Null
    ids stay null, repeated rows are labelled each, and other columns are ignored."""
    return docs.select(id_col, language_of(F.col(text_col), model).alias("found")).select(id_col, "found.lang_pred", "found.score")
