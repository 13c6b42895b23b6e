"""Groups of near-duplicate texts by a multi-index Hamming join of MinHash signatures.

A text is its set of distinct five-word shingles.  Its signature holds 72
MinHash values of 16 bits; two signatures' distance is the number of values in
which they differ.  Texts with a similarity of 0.75 differ in more than 35
values about 4 times in a million, and more similar ones more rarely still.

The join finds *every* pair within that distance: 35 differences over 18
chunks leave a chunk with one at most (pigeonhole), so each chunk is looked up
under the four keys that leave out one of its four values.  Colliding texts are
compared by signature, which gives loose groups; inside a loose group the full
shingle sets are compared exactly.

No pair of texts ever becomes a row.  Texts with equal sets are first merged
into one; buckets and loose groups are compared inside tasks and only a
spanning star of each connected part leaves a task.  A group that is too large
for one task is cut into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream.operators.components import connected_components
from framestream.llm.text_arrays import lower_ascii, mix, text_bytes, word_bounds, word_hashes
from framestream.session import in_small_batches
from framestream.sources.storage import materialize

SHINGLE_WORDS = 5
CHUNKS, CHUNK_VALUES = 18, 4
MAX_DISTANCE = 2 * CHUNKS - 1  # one error in every chunk would make 18, two would make 36
BUCKET_BLOCK = 2_000  # signatures of one bucket in a block
SHINGLE_BLOCK = 200_000  # shingles of one loose group in a block

_random = np.random.default_rng(20_240)
_FACTORS = _random.integers(1, 1 << 62, (2, CHUNKS * CHUNK_VALUES)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 1 << 62, SHINGLE_WORDS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's five-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer than five words has its whole word sequence as its only
    shingle; one without words, or null, has none."""
    data, bounds = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, first = word_bounds(data, bounds)
    words = word_hashes(data, starts, ends)
    n = max(len(words) - SHINGLE_WORDS + 1, 0)
    shingles = np.zeros(n, np.uint64)
    for i, place in enumerate(_PLACES):
        shingles += words[i : i + n] * place
    shingles = mix(shingles)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
        elif b > a:  # the count keeps a short text apart from any five-word shingle
            out.append(mix(np.sum(words[a:b] * _PLACES[: b - a], keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 16-bit MinHash values of a non-empty shingle set."""
    least = np.full(_FACTORS.shape[1], np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * _FACTORS[0] + _FACTORS[1]).min(axis=0))
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = shingle_sets(part["text"])
            prints = [np.array([s.sum(), mix(s).sum()], np.uint64).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(prints, pa.binary()),
                    pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["id", "n_shingles", "fingerprint", "signature"],
            )


def _signatures(batch: pa.RecordBatch) -> np.ndarray:
    joined = b"".join(batch["signature"].to_pylist())
    return np.frombuffer(joined, np.uint16).reshape(batch.num_rows, CHUNKS * CHUNK_VALUES)


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every signature's keys: a chunk's values with one left out."""
    for batch in batches:
        values = _signatures(batch).astype(np.uint64).reshape(batch.num_rows, CHUNKS, CHUNK_VALUES)
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK_VALUES):
                key = np.zeros(batch.num_rows, np.uint64)
                for i in range(CHUNK_VALUES):
                    if i != left_out:
                        key = key << np.uint64(16) | values[:, chunk, i]
                key = mix(mix(key) + np.uint64(chunk * CHUNK_VALUES + left_out))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch["id"]], ["key", "id"])


def _meet_in_blocks(rows: DataFrame, n_blocks: str) -> DataFrame:
    """Copies of rows so that every two rows of a group share one of the
    pairs (block_a, block_b); a group of one block is not copied."""
    own = F.expr(f"pmod(xxhash64(id), {n_blocks})")
    return (
        rows.withColumn("own", own)
        .withColumn("other", F.explode(F.expr(f"sequence(0L, {n_blocks} - 1)")))
        .where(f"other != own OR {n_blocks} = 1")
        .withColumn("block_a", F.least("own", "other"))
        .withColumn("block_b", F.greatest("own", "other"))
        .drop("own", "other", n_blocks)
    )


def _stars(n: int, neighbours) -> Iterator[np.ndarray]:
    """Connected parts of rows 0 .. n - 1; ``neighbours(i, rest)`` tells which
    of the rows ``rest`` are linked to row i."""
    rest = np.arange(n)
    while len(rest):
        part, todo, rest = [rest[0]], [rest[0]], rest[1:]
        while todo and len(rest):
            linked = neighbours(todo.pop(), rest)
            found, rest = rest[linked], rest[~linked]
            part.extend(found)
            todo.extend(found)
        yield np.array(part)


def _edges(ids: list[np.ndarray]) -> pa.RecordBatch:
    """Every member of a part with the part's smallest id."""
    least = [np.full(len(x) - 1, x.min()) for x in ids]
    others = [np.delete(x, x.argmin()) for x in ids]
    join = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))
    return pa.RecordBatch.from_arrays([join(least), join(others)], ["a", "b"])


def _bucket_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of each bucket whose signatures are within the distance; rows
    arrive sorted by bucket, and a bucket may continue in the next batch."""
    held: pa.Table | None = None

    def compared(rows: pa.Table) -> pa.RecordBatch:
        batch = rows.combine_chunks().to_batches()[0]
        values, ids = _signatures(batch), batch["id"].to_numpy()
        cuts = _group_starts(batch)
        sizes = np.diff(cuts)
        pairs = cuts[:-1][sizes == 2]
        near = pairs[(values[pairs] != values[pairs + 1]).sum(axis=1) <= MAX_DISTANCE]
        parts = []
        for a, n in zip(cuts[:-1][sizes > 2], sizes[sizes > 2]):
            own = values[a : a + n]
            linked = lambda i, rest, own=own: (own[rest] != own[i]).sum(axis=1) <= MAX_DISTANCE
            parts += [ids[a + part] for part in _stars(n, linked) if len(part) > 1]
        two = pa.RecordBatch.from_arrays([pa.array(ids[near]), pa.array(ids[near + 1])], ["a", "b"])
        return pa.Table.from_batches([two, _edges(parts)]).combine_chunks().to_batches()

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows < 4 * BUCKET_BLOCK:
            continue
        last = int(_group_starts(held.combine_chunks().to_batches()[0])[-2])
        if last:
            yield from compared(held.slice(0, last))
            held = held.slice(last)
    if held is not None and held.num_rows:
        yield from compared(held)


def _group_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Where the bucket changes in sorted rows, with both ends."""
    change = np.zeros(batch.num_rows + 1, bool)
    change[[0, -1]] = True
    for name in ("key", "block_a", "block_b"):
        column = batch[name].to_numpy()
        change[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(change)


def _exact_links(percent: int):
    def links(group: pa.Table) -> pa.Table:
        """Parts of a loose group connected by pairs that are similar enough."""
        ids = group["id"].to_numpy()
        sets = shingle_sets(group["text"].combine_chunks() if group.num_rows else pa.array([], pa.string()))
        sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles, kind="stable")
        _, which, counts = np.unique(shingles[order], return_inverse=True, return_counts=True)
        number = np.empty(len(order), np.int64)
        number[order] = which
        holders, starts = owner[order], np.concatenate([[0], np.cumsum(counts)])
        offsets = np.concatenate([[0], np.cumsum(sizes)])

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            own = number[offsets[i] : offsets[i + 1]]
            own = own[counts[own] > 1]
            common = np.zeros(len(sets), np.int64)
            for at in range(0, len(own), 4096):  # the texts that hold each of this text's shingles
                some = own[at : at + 4096]
                n = counts[some]
                steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                common += np.bincount(holders[np.repeat(starts[some], n) + steps], minlength=len(sets))
            common = common[rest]
            return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

        parts = [ids[p] for p in _stars(len(sets), linked) if len(p) > 1]
        return pa.Table.from_batches([_edges(parts)])

    return links


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two texts are linked when their shingle sets share at least ``percent`` of
    their union, and ``component_id`` is the smallest id that links lead to;
    ``kept`` marks that row.  ``percent`` must be 75 or more, for which the
    signature distance is set.

    Null, empty and blank texts have no shingles and stand alone.  A row with a
    null id takes no part and is kept, with a null component.  Rows that repeat
    an id count as one text.  An empty table gives an empty result; other
    columns of ``docs`` are ignored.
    """
    if percent < 75:
        raise ValueError("the signature distance covers similarities of 75 percent and more")
    texts = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = materialize(
        texts.mapInArrow(_sketches, "id long, n_shingles long, fingerprint binary, signature binary")
    )
    # texts with equal sets are one from here on, under their smallest id
    merged = materialize(
        sketches.where("id IS NOT NULL AND fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("first"), F.min(F.struct("id", "n_shingles", "signature")).alias("row"))
        .select("fingerprint", "row.*")
    )
    keys = merged.select("id", "signature").mapInArrow(_chunk_keys, "key long, id long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = shared.withColumn("n_blocks", F.ceil(F.col("n") / BUCKET_BLOCK)).drop("n")
    buckets = _meet_in_blocks(keys.join(shared, "key"), "n_blocks").join(merged.select("id", "signature"), "id")
    where = ["key", "block_a", "block_b"]
    near = (
        buckets.select(*where, "id", "signature")
        .repartition(*where)
        .sortWithinPartitions(*where)
        .mapInArrow(_bucket_edges, "a long, b long")
    )
    loose = materialize(connected_components(near).join(merged.select("id", "n_shingles"), "id"))
    sizes = loose.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / SHINGLE_BLOCK).alias("n_blocks")
    )
    members = _meet_in_blocks(loose.join(sizes, "component"), "n_blocks").drop("n_shingles")
    links = (
        members.join(texts, "id")
        .groupBy("component", "block_a", "block_b")
        .applyInArrow(_exact_links(percent), "a long, b long")
    )
    reached = connected_components(links)
    groups = (
        merged.select("fingerprint", F.col("id").alias("first"))
        .join(reached.withColumnRenamed("id", "first"), "first", "left")
        .select("fingerprint", F.coalesce("component", "first").alias("component"))
    )
    component = F.coalesce("component", "id")
    return sketches.join(groups, "fingerprint", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
