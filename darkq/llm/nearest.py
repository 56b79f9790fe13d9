"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a long string of bits, one for the side of each of
its random planes, and keeps the strings in a sorted array.  A query descends
every tree to its longest matching prefix.  Then it ascends all trees together,
one bit at a time, and each step adds the vectors that share the shorter prefix.
The ascent ends when a vector as near as the current last result would hardly
have been missed by all trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.session import ship_package
from darkq.sources.tables import read_table

TREES, STRING_BITS = 64, 32
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096


class PrefixForest:
    """Sorted hash strings of the rows of ``vectors``, by tree.

    Vectors are lengthened to one common norm by an extra component, so that
    the largest inner product is the smallest angle.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.norm = float(np.sqrt(norms.max()))
        whole = np.column_stack([vectors / self.norm, np.sqrt(np.maximum(0, 1 - norms / norms.max()))])
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((TREES, vectors.shape[1] + 1, STRING_BITS)).astype(np.float32)
        self.single = vectors.astype(np.float32)
        strings = [self._strings(whole.astype(np.float32), tree) for tree in range(TREES)]
        self.order = [np.argsort(s, kind="stable").astype(np.int32) for s in strings]
        self.strings = [s[order] for s, order in zip(strings, self.order)]

    def _strings(self, whole: np.ndarray, tree: int) -> np.ndarray:
        bits = whole @ self.planes[tree] > 0
        return np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint64)

    def search(self, queries: np.ndarray, count: int, miss: float = 0.05) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, inner products) near each query: at least its ``count`` best found, nearest first."""
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        whole = np.column_stack([queries / lengths[:, None], np.zeros(len(queries))]).astype(np.float32)
        own = np.array([self._strings(whole, tree) for tree in range(TREES)])
        # Where each shorter prefix begins and ends in the sorted strings: by number of bits, tree and query.
        shifts = np.arange(STRING_BITS + 1, dtype=np.uint64)[::-1, None]
        begins, ends = np.empty((2, STRING_BITS + 1, TREES, len(queries)), np.int32)
        for tree in range(TREES):
            prefix = own[tree] >> shifts
            begins[:, tree] = np.searchsorted(self.strings[tree], prefix << shifts)
            ends[:, tree] = np.searchsorted(self.strings[tree], (prefix + np.uint64(1)) << shifts)
        sizes = (ends - begins).sum(axis=1)
        for i, query in enumerate(queries):
            single = query.astype(np.float32)
            seen = np.zeros(len(self.vectors), bool)
            bits = int(np.flatnonzero(sizes[:, i] >= min(count * 4, TREES * len(self.vectors)))[-1])
            while True:
                for order, begin, end in zip(self.order, begins[bits, :, i].tolist(), ends[bits, :, i].tolist()):
                    seen[order[begin:end]] = True
                rows = np.flatnonzero(seen)
                scores = self.single[rows] @ single
                if bits == 0:
                    break
                if len(rows) >= count:
                    last = float(np.partition(scores, len(rows) - count)[len(rows) - count])
                    same_side = 1 - np.arccos(np.clip(last / (self.norm * lengths[i]), -1, 1)) / np.pi
                    wanted = int(np.log(max(1 - miss ** (1 / TREES), 1e-12)) / np.log(min(max(same_side, 1e-6), 1 - 1e-9)))
                    if bits <= wanted:
                        break
                    bits = max(wanted, bits - 3)
                else:
                    bits -= 1
            if len(rows) > count:
                # Single precision only chooses; rows that could tie with the last are all kept.
                least = np.partition(scores, len(rows) - count)[len(rows) - count]
                rows = rows[scores >= least - 1e-5 * self.norm * lengths[i]]
            exact = (self.vectors[rows] * query).sum(axis=1)
            best = np.lexsort((rows, -exact))
            yield rows[best], exact[best]


def _usable(vector: str):
    """Whether an array column has a direction: no null, no non-finite component, not all zero."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(value.isNotNull() & finite & F.exists(value, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product found for each row of ``queries``.

    Both need vec_id and embedding; others are ignored.  Returns query_id,
    rank (from 1), vec_id and score, ties to the smaller vec_id.  A row is no
    neighbour of the query of its own vec_id.  Rows whose id is null, or whose
    vector is null, zero or holds null or non-finite components, take no part;
    repeated rows count once.  All vectors must have one length.

    Rows and queries are dealt into blocks of bounded size, and each pair of
    blocks is searched by a forest of its own, so no task holds more than two
    blocks.  The best of each block are then merged.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def prepared(table: DataFrame) -> DataFrame:
        rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        return rows.where(F.col("vec_id").isNotNull() & _usable("embedding")).distinct()

    base, asked = prepared(vectors), prepared(queries)
    row_blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return table.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own), every, "vec_id", "embedding")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("vec_id").to_numpy()
        flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        order = np.argsort(ids, kind="stable")
        return ids[order], flat.reshape(len(ids), -1)[order]

    def search(rows: pa.Table, questions: pa.Table) -> pa.Table:
        found = {"query_id": [], "near": []}
        if rows.num_rows and questions.num_rows:
            ids, values = matrix(rows)
            query_ids, query_values = matrix(questions)
            # One more than asked for, as the query may find itself.
            for query, (at, scores) in zip(query_ids.tolist(), PrefixForest(values).search(query_values, count + 1)):
                other = ids[at] != query
                pairs = zip(ids[at][other][:count].tolist(), scores[other][:count].tolist())
                found["query_id"].append(query)
                found["near"].append([{"vec_id": i, "score": s} for i, s in pairs])
        return pa.table(found, pa.schema({"query_id": pa.int64(), "near": pa.list_(pa.struct({"vec_id": pa.int64(), "score": pa.float64()}))}))

    keys = ["row_block", "query_block"]
    found = (
        dealt(base, "row_block", row_blocks, "query_block", query_blocks)
        .groupBy(*keys)
        .cogroup(dealt(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys))
        .applyInArrow(search, "query_id long, near array<struct<vec_id:long,score:double>>")
    )
    best = found.groupBy("query_id").agg(F.flatten(F.collect_list("near")).alias("near"))
    ranked = F.slice(F.array_sort(F.transform("near", lambda x: F.struct((-x.score).alias("far"), x.vec_id.alias("vec_id")))), 1, count)
    return best.select("query_id", F.posexplode(ranked).alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", (-F.col("near.far")).alias("score")
    )


def neighbours_of_every_twentieth(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every row whose vec_id is divisible by 20."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
