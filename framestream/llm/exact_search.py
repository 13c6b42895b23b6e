"""Exact top-k inner-product search by a three-phase uniform threshold.

Vectors are cut into slices of their components, and every slice has its own
list of partial scores; a vector's score is the sum over the lists.

1. Each list gives a query's k best partial scores.  The full scores of these
   few vectors give a bound that the k-th best score must reach.
2. The bound, shared evenly between the lists, is the cutoff.  A vector below
   it in every list cannot reach the bound, so each list gives only its
   entries from the cutoff up.
3. Entries whose best possible sum misses the bound are dropped, and the
   scores of the rest are completed exactly.

Lists are computed in blocks of queries against blocks of vectors, so memory
stays bounded at any size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framestream.sources.storage import materialize

SLICES = 2
QUERY_BLOCK, VECTOR_BLOCK = 2_000, 10_000
ENTRY = "query_id long, slice int, vec_id long, part long"
EXACT_IN_FLOAT = float(1 << 53)


def _partial_scores(queries: pa.Table, vectors: pa.Table) -> np.ndarray:
    matrix = lambda t: t["part"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
    q, v = matrix(queries), matrix(vectors)
    if float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * max(q.shape[1], 1) < EXACT_IN_FLOAT:
        return (q.astype(np.float64) @ v.astype(np.float64).T).astype(np.int64)
    return q @ v.T


def _entries(k: int | None):
    """Of each query, the ``k`` best entries of a block of a list, or all from
    the query's cutoff up."""

    def entries(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows: list[np.ndarray] = [np.zeros((3, 0), np.int64)]
        if queries.num_rows and vectors.num_rows:
            q, v = queries["id"].to_numpy(), vectors["id"].to_numpy()
            cutoffs = queries["cutoff"].to_numpy()
            for at in range(0, len(q), 200):
                scores = _partial_scores(queries.slice(at, 200), vectors)
                other = q[at : at + 200, None] != v
                if k is None:
                    i, j = np.nonzero((scores >= cutoffs[at : at + 200, None]) & other)
                else:
                    ranked = np.where(other, scores, np.iinfo(np.int64).min)
                    j = np.argpartition(-ranked, min(k, len(v)) - 1, axis=1)[:, :k].ravel()
                    i = np.repeat(np.arange(len(scores)), min(k, len(v)))
                    i, j = i[other[i, j]], j[other[i, j]]
                rows.append(np.stack([q[at + i], v[j], scores[i, j]]))
        query, vec, part = np.concatenate(rows, axis=1)
        which = queries["slice"][0].as_py() if queries.num_rows else 0
        return pa.table({"query_id": query, "slice": pa.array(np.full(len(query), which), pa.int32()), "vec_id": vec, "part": part})

    return entries


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def top_k_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best other vectors.

    Components are taken as floor(scale * x), so scores are exact integers;
    equal scores rank by the smaller id.  ``is_query`` selects the queries among
    the rows.  A query with fewer than ``k`` others gets them all.

    Rows with a null id, and vectors that are null, empty, or hold a null or
    non-finite component, take no part.  Only vectors of equal length are
    compared, a row repeated with its id counts once, an empty table gives no
    rows, and other columns are ignored.
    """
    values = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
        .select(F.col(id_col).cast("long").alias("id"), F.transform(values, lambda x: F.floor(x * scale)).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .distinct()
    )
    rows = materialize(rows)
    # of equal vectors only the k + 1 smallest ids can ever be among the k best
    equal = Window.partitionBy("v").orderBy("id")
    others = materialize(rows.withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1).select("id", "v"))
    queries = rows.where("asks").select("id", "v")
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    vector_blocks = max(1, math.ceil(others.count() / VECTOR_BLOCK))

    def in_blocks(side: DataFrame, own: str, n_own: int, copied: str, n_copied: int) -> DataFrame:
        """A row per slice and per block of the other side."""
        width = F.ceil(F.size("v") / SLICES).cast("int")
        # new names for all columns, so that both sides may come from the same rows
        return (
            side.select(*[F.col(name).alias(name) for name in side.columns])
            .withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)))
            .withColumn(copied, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_copied - 1).cast("long"))))
            .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
            .withColumn("part", F.slice("v", F.col("slice") * width + 1, width))
            .withColumn("size", F.size("v"))
            .drop("v")
        )

    where = ["size", "slice", "query_block", "vector_block"]
    lists = in_blocks(others, "vector_block", vector_blocks, "query_block", query_blocks)

    def ask(asked: DataFrame, best: int | None) -> DataFrame:
        asked = in_blocks(asked, "query_block", query_blocks, "vector_block", vector_blocks)
        return asked.groupBy(*where).cogroup(lists.groupBy(*where)).applyInArrow(_entries(best), ENTRY)

    def complete(pairs: DataFrame) -> DataFrame:
        """Full scores of (query_id, vec_id) pairs."""
        return (
            pairs.join(others.select(F.col("id").alias("vec_id"), F.col("v").alias("theirs")), "vec_id")
            .join(queries.select(F.col("id").alias("query_id"), F.col("v").alias("own")), "query_id")
            .select("query_id", "vec_id", _dot(F.col("own"), F.col("theirs")).alias("score"))
        )

    def best(entries: DataFrame, by: list[str], value: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(value), "vec_id")
        return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # phase 1: the bound is the k-th best full score among the lists' best
    tops = best(ask(queries.withColumn("cutoff", F.lit(0).cast("long")), k), ["query_id", "slice"], "part")
    known = best(complete(tops.select("query_id", "vec_id").distinct()), ["query_id"], "score")
    bounds = known.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
    lowest = F.lit(-(1 << 62)).cast("long")
    bounded = materialize(queries.join(bounds, "id", "left").withColumn("bound", F.coalesce("bound", lowest)))
    # phase 2: the sum over all lists cannot reach the bound if every part is below its even share
    asked = bounded.withColumn("cutoff", F.ceil(F.col("bound") / F.lit(SLICES))).drop("bound")
    seen = ask(asked, None).groupBy("query_id", "vec_id").agg(F.sum("part").alias("seen"), F.count("*").alias("lists"))
    # phase 3: what a list did not give lies below its cutoff
    limits = bounded.select(F.col("id").alias("query_id"), "bound")
    possible = F.col("seen") + (SLICES - F.col("lists")) * F.ceil(F.col("bound") / F.lit(SLICES)) >= F.col("bound")
    hopeful = seen.join(limits, "query_id").where(possible).select("query_id", "vec_id")
    return best(complete(hopeful), ["query_id"], "score").select("query_id", "rank", "vec_id", "score")
