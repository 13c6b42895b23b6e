"""Sampled subword segmentations of texts, and their lossless decoding.

A text can be cut into vocabulary pieces in many ways.  Drawing a cut at random,
with likelier pieces preferred, makes a model trained on the result robust to
how words are split.  For every distinct word the forward pass sums the weight
of all cuts up to each byte; cuts are then drawn backwards from the end, each
piece with its exact share.  All words of a batch draw together in NumPy.

Random numbers come from a hash of the row's key, the word's number and the
place in it, so a row gets the same cut in every run and on every machine.

The vocabulary is a SentencePiece model whose pieces hold blanks only at their
start, so words can be cut on their own, and which has a piece for every byte.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream.llm.text_arrays import mix

BYTES_AT_ONCE = 800_000
LISTS_AT_ONCE = 500
_WORD = re.compile(rb" *[^ \n]+| +|\n")  # no piece holds a line feed


def load_vocabulary(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def piece_bytes(model) -> list[bytes]:
    """What every piece spells; control pieces spell nothing."""

    def spelt(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[1:-1], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()

    return [spelt(i) for i in range(model.get_piece_size())]


class Pieces:
    """The vocabulary: bytes of every piece, a weight that falls with its rank,
    and a trie whose rows give the next state for each byte (0: no piece)."""

    def __init__(self, path: str, sharpness: float):
        model = load_vocabulary(path)
        self.bytes = piece_bytes(model)
        self.weight = np.ones(len(self.bytes))
        self.of_byte = np.zeros(256, np.int32)
        known: dict[bytes, int] = {}
        for i, piece in enumerate(self.bytes):
            if model.is_byte(i):
                self.of_byte[piece[0]] = i
            elif piece:
                known[piece] = i
                self.weight[i] = (2.0 - model.get_score(i)) ** -sharpness
        states = {b"": 1}
        for piece in known:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states) + 1)
        self.next = np.zeros((len(states) + 1, 256), np.int32)
        self.ends = np.full(len(states) + 1, -1, np.int32)
        for prefix, state in states.items():
            if prefix:
                self.next[states[prefix[:-1]], prefix[-1]] = state
                self.ends[state] = known.get(prefix, -1)


@functools.cache
def vocabulary(path: str, sharpness: float) -> Pieces:
    """Kept for as long as the worker process lives, over many tasks."""
    return Pieces(path, sharpness)


class Lattices:
    """All cuts of a list of distinct words.

    A word of n bytes has n + 1 nodes, and each piece that fits is an arc.
    Arcs lie side by side by the node where they end.  An arc's key is that node
    plus the share of the node's weight up to and including the arc, so one
    search over all keys draws an arc for every word at once."""

    def __init__(self, pieces: Pieces, words: list[bytes]):
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes)
        self.first_node = ends - sizes + np.arange(len(words))
        start, length, piece = self._arcs(pieces, data, np.repeat(ends, sizes))
        word = np.repeat(np.arange(len(words)), sizes)[start]
        to = start + word + length
        order = np.argsort(to, kind="stable")
        self.to, self.length, self.piece = to[order], length[order], piece[order]
        self.keys = self._forward(pieces.weight[self.piece], self.to - self.first_node[word[order]], len(data) + len(words))

    @staticmethod
    def _arcs(pieces: Pieces, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, piece) of every vocabulary piece inside a word."""
        inside = (data & 0xC0) == 0x80  # bytes that continue a character
        at = np.flatnonzero(~inside)
        state = np.ones(len(at), np.int32)
        char_end = np.append(at[1:], len(data))
        spelt = np.ones(len(data), bool)
        found, length = [], 0
        while len(at):
            state = pieces.next[state, data[at + length]]
            length += 1
            piece = pieces.ends[state]
            hit = piece >= 0
            found.append((at[hit], np.full(hit.sum(), length), piece[hit]))
            spelt[at[hit & (char_end == at + length)]] = False
            on = (state > 0) & (at + length < end[at])
            at, state, char_end = at[on], state[on], char_end[on]
        # a character without a piece of its own can be spelt in bytes
        begins = np.maximum.accumulate(np.where(inside, 0, np.arange(len(data))))
        alone = np.flatnonzero(spelt[begins])
        found.append((alone, np.ones(len(alone), np.int64), pieces.of_byte[data[alone]]))
        return tuple(np.concatenate(parts) for parts in zip(*found))

    def _forward(self, weight: np.ndarray, depth: np.ndarray, nodes: int) -> np.ndarray:
        """Sum the weight of all ways to each node, in order of depth."""
        total, share = np.zeros(nodes + 1), np.zeros(len(weight))
        total[self.first_node] = 1.0
        if depth.max(initial=0) < 1 << 16:
            depth = depth.astype(np.uint16)  # sorts in linear time
        order = np.argsort(depth, kind="stable")
        cuts = np.searchsorted(depth[order], np.arange(1, int(depth.max(initial=0)) + 2))
        for a, b in zip(cuts[:-1], cuts[1:]):
            arcs = order[a:b]
            if not len(arcs):
                continue
            to = self.to[arcs]
            first = np.flatnonzero(np.diff(to, prepend=-1))
            ways = total[to - self.length[arcs]] * weight[arcs]
            sums = np.add.reduceat(ways, first)
            share[arcs] = ways / np.repeat(np.maximum(sums, 1e-300), np.diff(np.append(first, len(to))))
            total[to[first]] = sums
            small = to[first][(sums < 1e-150) & (sums > 0)]
            if len(small):  # only a word's last nodes are still needed; scale them up
                for back in range(64):
                    total[np.maximum(small - back, 0)] *= 1e150
        first = np.flatnonzero(np.diff(self.to, prepend=-1))
        run = np.cumsum(share)
        run -= np.repeat(run[first] - share[first], np.diff(np.append(first, len(run))))
        run[np.append(first[1:], len(run)) - 1] = 1.0
        return self.to + run


def sample_pieces(pieces: Pieces, texts: list[bytes], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of one sampled cut of every text, and the bounds of each text's ids."""
    words = [_WORD.findall(b" " + text) if text else [] for text in texts]
    number = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
    if not number:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    lattices = Lattices(pieces, list(number))
    counts = np.array([len(own) for own in words])
    which = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
    nodes = lattices.first_node[which]
    left = np.array([len(w) for w in number], np.int64)[which]
    place = np.arange(len(nodes)) - np.repeat(np.cumsum(counts) - counts, counts)
    seed = mix(np.repeat(seeds.view(np.uint64), counts) + mix(place.astype(np.uint64)))
    # equal words side by side: the search below is fastest for rising values
    at, drawn, per_word = np.argsort(which, kind="stable"), [], np.zeros(len(nodes), np.int64)
    while len(at):
        chance = (mix(seed[at] + left[at].astype(np.uint64)) >> np.uint64(24)) / float(1 << 40)
        arc = np.searchsorted(lattices.keys, nodes[at] + left[at] + chance, side="right")
        left[at] -= lattices.length[arc]
        drawn.append((at, lattices.piece[arc]))
        per_word[at] += 1
        at = at[left[at] > 0]
    ends = np.concatenate([[0], np.cumsum(per_word)])
    out = np.empty(ends[-1], np.int32)
    for back, (at, piece) in enumerate(drawn):  # a word's last piece was drawn first
        out[ends[at + 1] - 1 - back] = piece
    return out, ends[np.concatenate([[0], np.cumsum(counts)])]


def sample_segmentations(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", sharpness: float = 1.0, seed: int = 0
) -> DataFrame:
    """(id, pieces) for every row: the ids of one sampled cut of its text.

    A piece's weight is its vocabulary rank to the power of -``sharpness``, so
    larger values prefer frequent pieces more.  Null and empty texts have no
    pieces.  Rows with equal keys and texts, null keys included, get equal cuts.
    An empty table gives no rows, and other columns are ignored.  ``model_path``
    must be readable on every executor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_path, sharpness)
        for batch in batches:
            # portions of about equal size, as memory for the lattices grows with the text
            sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // BYTES_AT_ONCE, prepend=-1))
            for at, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
                part = batch.slice(at, end - at)
                texts = part["text"].cast(pa.binary()).to_pylist()
                ids, bounds = sample_pieces(pieces, texts, part["seed"].to_numpy())
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part["id"], lists], ["id", "pieces"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(F.lit(seed), id_col).alias("seed"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, pieces array<int>").withColumnRenamed("id", id_col)


def _spell(spelt: pa.Array, lists: pa.ListArray) -> pa.Array:
    """What each list of pieces spells, without the blank before the first word."""
    counts = lists.value_lengths()
    joined = spelt.take(lists.flatten())
    _, offsets, data = joined.buffers()
    ends = np.cumsum(np.append(0, counts.fill_null(0).to_numpy()))
    bounds = np.frombuffer(offsets, np.int64, len(joined) + 1)[ends].tolist() if len(joined) else [0] * len(ends)
    data = data.to_pybytes() if data else b""
    texts = [data[a + 1 : b] for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.array(texts, pa.binary(), mask=counts.is_null().to_numpy(zero_copy_only=False)).cast(pa.string())


def decode_pieces(rows: DataFrame, model_path: str, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """``rows`` with the text that their pieces spell, exactly as it was encoded.
    A null list gives a null text."""

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelt = pa.array(piece_bytes(load_vocabulary(model_path)), pa.large_binary())  # once for all batches of a task
        for column in columns:
            parts = [column.slice(at, LISTS_AT_ONCE) for at in range(0, len(column), LISTS_AT_ONCE)]
            yield pa.concat_arrays([_spell(spelt, part) for part in parts] or [pa.array([], pa.string())])

    return rows.withColumn(text_col, decode(F.col(pieces_col)))
