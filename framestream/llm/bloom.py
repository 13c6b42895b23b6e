"""Blocked Bloom filters over 64-bit hashes, built on the executors.

A filter is an array of 64-bit blocks.  A hash's upper half picks one block and
its lower half five bits in it, so a look-up reads memory once.  Filters are
built in slices of bounded size, so no task holds more than a slice's keys.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 3
SLICE_BLOCKS = 1 << 18  # 2 MB
_HALF = np.uint64(32)


def _bits(hashes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(hashes), np.uint64)
    for shift in range(0, 30, 6):
        out |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return out


def _blocks(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    return ((hashes >> _HALF) * np.uint64(n_blocks) >> _HALF).astype(np.int64)


@dataclass
class Filter:
    """Consecutive blocks of a filter, from block ``first`` of ``n_blocks``."""

    n_blocks: int
    first: int
    blocks: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False for hashes that were surely not added to these blocks."""
        at, bits = _blocks(hashes, self.n_blocks) - self.first, _bits(hashes)
        if len(self.blocks) == self.n_blocks:
            return self.blocks[at] & bits == bits
        inside = (at >= 0) & (at < len(self.blocks))
        return inside & (self.blocks[np.where(inside, at, 0)] & bits == bits)


def blocks_for(n_keys: int) -> int:
    return -(-n_keys // KEYS_PER_BLOCK)


def filter_slices(keys: DataFrame, n_blocks: dict[int, int]) -> DataFrame:
    """(shard, slice, blocks) of one filter per shard, from rows (shard, hash).

    ``n_blocks`` gives the size of every shard's filter."""
    sizes = F.create_map(*[F.lit(x) for shard, n in n_blocks.items() for x in (shard, n)])
    block = F.shiftright(F.shiftrightunsigned("hash", 32) * sizes[F.col("shard")], 32)
    placed = keys.withColumn("slice", F.floor(block / SLICE_BLOCKS).cast("long"))

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        shard, slice_ = (k.as_py() for k in key)
        first, whole = slice_ * SLICE_BLOCKS, n_blocks[shard]
        hashes = rows["hash"].to_numpy().view(np.uint64)
        blocks = np.zeros(min(SLICE_BLOCKS, whole - first), np.uint64)
        np.bitwise_or.at(blocks, _blocks(hashes, whole) - first, _bits(hashes))
        return pa.table({"shard": pa.array([shard], pa.int32()), "slice": [slice_], "blocks": pa.array([blocks.tobytes()], pa.binary())})

    return placed.groupBy("shard", "slice").applyInArrow(build, "shard int, slice long, blocks binary")


def join_slices(rows: list, n_blocks: dict[int, int]) -> dict[int, Filter]:
    """Filters by shard from collected rows of ``filter_slices``; the slices of
    a shard must follow each other, those without keys may be missing."""
    found: dict[int, Filter] = {}
    for shard in sorted({row["shard"] for row in rows}):
        own = {row["slice"]: np.frombuffer(row["blocks"], np.uint64) for row in rows if row["shard"] == shard}
        first, last, whole = min(own), max(own), n_blocks[shard]
        end = min((last + 1) * SLICE_BLOCKS, whole)
        blocks = np.zeros(end - first * SLICE_BLOCKS, np.uint64)
        for slice_, part in own.items():
            at = (slice_ - first) * SLICE_BLOCKS
            blocks[at : at + len(part)] = part
        found[shard] = Filter(whole, first * SLICE_BLOCKS, blocks)
    return found
