"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are dealt at random (by a hash of the row) into groups, and every
group is packed on its own, so packing needs one shuffle and no coordination.
Inside a group each document gives its full-length sequences first; the
remainders are placed by first-fit decreasing.  A tournament tree over the free
space of the open sequences finds the first that fits in logarithmic time.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream.session import in_small_batches

GROUP_DOCS = 4_096
GROUP_TOKENS = 8_000_000  # a group closes earlier when its documents are long
WORDS_REMEMBERED = 200_000  # about 40 MB, which a worker keeps while it runs other jobs
TEXTS_AT_ONCE = 2_048
TEXTS_CUT_AT_ONCE = 256
WORDS_AT_ONCE = 16_000  # new words that are encoded together; the tokenizer's results take some hundred bytes a token
MARKS = "!#$%&()*+,-./:;<=>?@[]^_`{|}~"  # an apostrophe can belong to a word

# steps that leave lower-case Latin letters as they are and cut them at blanks
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

PACKED = (
    "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class FirstFit:
    """Free space of open sequences as a tournament tree: each inner node holds
    the larger free space of its two children."""

    def __init__(self, slots: int, capacity: int):
        self.size = 1 << max(slots - 1, 0).bit_length()
        self.free = [capacity] * (2 * self.size)

    def place(self, length: int) -> tuple[int, int]:
        """Put ``length`` into the first sequence with room: (sequence, offset
        counted from the free end)."""
        free, node = self.free, 1
        while node < self.size:
            node *= 2
            if free[node] < length:
                node += 1
        room = free[node]
        slot = node - self.size
        free[node] = room - length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return slot, room


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece."""
    pieces, rests, sequence = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length // capacity
        for i in range(whole):
            pieces.append((doc, i * capacity, capacity, sequence, 0))
            sequence += 1
        if length % capacity:
            rests.append((length % capacity, doc, whole * capacity))
    rests.sort(key=lambda rest: (-rest[0], rest[1]))
    tree = FirstFit(len(rests), capacity)
    for length, doc, start in rests:
        slot, room = tree.place(length)
        pieces.append((doc, start, length, sequence + slot, capacity - room))
    return pieces


def _for_letters(path: str):
    """The tokenizer of a file without its slow steps, if these are known to do no
    more than a cut at blanks where a text has only lower-case Latin letters."""
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    steps = json.loads(tokenizer.to_str())
    split, *rest = (steps["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    cuts_words = split.get("pattern") == {"Regex": _WORDS} and split["behavior"] == "Removed" and split["invert"]
    to_bytes = len(rest) == 1 and rest[0]["type"] == "ByteLevel" and not rest[0]["add_prefix_space"] and not rest[0]["use_regex"]
    if (steps["normalizer"] or {}).get("normalizers") != _NORMALIZERS or not cuts_words or not to_bytes:
        return None
    tokenizer.normalizer = None
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def _only_letters(text: str) -> bool:
    """Whether a text has only lower-case Latin-1 letters and blanks."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return text.islower() and text.replace(" ", "").isalpha()


class WordTokens:
    """Token ids of texts, with the ids of recent words remembered.

    The tokenizer drops white space, so no token crosses a space or a line
    feed and a text's ids are those of its parts in a row.  It marks the tokens
    that end a run of letters or of marks, so the runs of plain words are encoded
    many at a time and cut apart at those tokens.  A word thus costs little once
    it is known with other marks behind it or in other case."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.for_letters = _for_letters(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_run[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        upper, lower = self._encode([string.ascii_uppercase, string.ascii_lowercase])
        self.ignores_case = upper == lower
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        fast = self.for_letters is not None and all(map(_only_letters, texts))
        found = (self.for_letters if fast else self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in found]

    def _runs(self, word: str) -> tuple[str, ...]:
        """The runs of a plain word: letters, perhaps with marks behind.  Other words give none."""
        letters = word.rstrip(MARKS)
        if not letters.lower().isalpha():
            return ()
        marks = word[len(letters) :]
        if self.ignores_case and letters.isascii():
            letters = letters.lower()
        return (letters, marks) if marks else (letters,)

    def _learn(self, runs: list[str]) -> bool:
        """Remember the ids of runs, unless the tokenizer cuts them otherwise."""
        letters = [run for run in runs if run.isalpha() and run.islower()]
        runs = letters + list(set(runs).difference(letters))
        parts = (letters, runs[len(letters) :])
        joined = b"".join(ids for part in parts for ids in self._encode([" ".join(part[at : at + 500]) for at in range(0, len(part), 500)]))
        ends = (4 * (1 + np.flatnonzero(self.ends_run[np.frombuffer(joined, "<u4")]))).tolist()
        if len(ends) != len(runs):
            return False
        self.known.update(zip(runs, [joined[a:b] for a, b in zip([0, *ends], ends)]))
        return True

    def _remember(self, words: list[str]) -> None:
        """Make sure that all these words are known."""
        if len(self.known) > WORDS_REMEMBERED:  # known words that come again are mostly frequent, so they stay
            self.known = {word: self.known[word] for word in words if word in self.known}
        unknown = [word for word in words if word not in self.known]
        for at in range(0, len(unknown), WORDS_AT_ONCE):
            self._encode_words(unknown[at : at + WORDS_AT_ONCE])

    def _encode_words(self, words: list[str]) -> None:
        new = {word: self._runs(word) for word in words if word not in self.known}
        if self._learn(list(set().union(*new.values()).difference(self.known))):
            self.known.update((word, b"".join(map(self.known.__getitem__, runs))) for word, runs in new.items() if runs)
            other = [word for word, runs in new.items() if not runs]
        else:
            other = list(new)
        self.known.update(zip(other, self._encode(other)))

    def ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of every text."""
        parts = []
        for at in range(0, len(texts), TEXTS_CUT_AT_ONCE):
            some = pa.array([text.replace("\n", " ") for text in texts[at : at + TEXTS_CUT_AT_ONCE]], pa.large_string())
            split = pc.split_pattern(some, " ")
            words = split.flatten().dictionary_encode()
            parts.append((split.offsets.to_numpy(), words.indices, words.dictionary.to_pylist()))
        self._remember(list(dict.fromkeys(itertools.chain.from_iterable(distinct for _, _, distinct in parts))))
        out = []
        for offsets, indices, distinct in parts:
            found = pa.array([self.known[word] for word in distinct], pa.large_binary()).take(indices)
            _, places, data = found.buffers()
            ends = np.frombuffer(places, np.int64, len(found) + 1)[offsets].tolist()
            whole = data.to_pybytes() if data else b""
            out += [whole[a:b] for a, b in zip(ends, ends[1:])]
        return out


@functools.cache
def word_tokens(path: str) -> WordTokens:
    """Kept for as long as the worker process lives, over many tasks."""
    return WordTokens(path)


def _packer(tokenizer_path: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 36
        names, texts, held = [], [], 0

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, names, texts, held
            lengths = [len(t) // 4 for t in texts]
            pieces = pack_lengths(lengths, capacity)
            for at in range(0, len(pieces), 1_000):
                doc, start, length, slot, offset = map(list, zip(*pieces[at : at + 1_000]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([names[d] for d in doc], pa.int64()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array([texts[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
                        pa.array([lengths[d] for d in doc], pa.int64()),
                        pa.array([sequence + s for s in slot], pa.int64()),
                        pa.array(offset, pa.int64()),
                    ],
                    ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
            sequence += 1 + max((p[3] for p in pieces), default=-1)
            names, texts, held = [], [], 0

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                names += part["id"].to_pylist()
                texts += [ids + end for ids in tokens.ids([text or "" for text in part["text"].to_pylist()])]
                pa.default_memory_pool().release_unused()  # else the worker keeps it, also while it runs other jobs
                held += sum(len(ids) for ids in texts[-part.num_rows :]) // 4
                if len(names) >= GROUP_DOCS or held >= GROUP_TOKENS:
                    yield from close()
        yield from close()

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 2,
) -> DataFrame:
    """One row per piece of a document: id, start, length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.

    A document is its token ids followed by ``end_id``; the pieces of a
    document cover it without overlap, and those of a sequence lie end to end
    from offset 0.  ``tokenizer_path`` is a tokenizer file that every executor
    can open.  Null and empty texts hold only ``end_id``.  Null ids stay null,
    repeated rows are packed each, an empty table gives no rows, and other
    columns are ignored.
    """
    rows = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    dealt = rows.withColumn("lot", F.xxhash64(F.lit("packing"), "id", "text"))
    # the order inside a partition is fixed, so a task that runs again packs alike
    return (
        dealt.repartition("lot").sortWithinPartitions("lot", "id").drop("lot")
        .mapInArrow(_packer(tokenizer_path, capacity, end_id), PACKED)
    )
