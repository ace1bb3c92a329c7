"""Exact top-k search by inner product, over an impact-ordered index.

Candidates are indexed in blocks.  A posting is a candidate's value in one
dimension, its impact; a block keeps its postings in segments of equal impact
level (powers of two).  Scores grow segment by segment, highest level first, for
a batch of queries together.  What the unread postings of a candidate can still
add is bounded by their length, which the index holds.  As soon as few candidates
can reach a query's k-th best score, only those are scored exactly; if the bound
proves nothing, every segment is read.  The result is exact either way.

Queries go to the tasks in batches of bounded size, each of which passes over
all blocks; a task returns the k best candidates it has seen for each query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from motocat.llm.words import shuffle_partitions
from motocat.plans.io import remove_own_folder
from motocat.session import job_dir

BLOCK_ROWS = 16_384
QUERIES_AT_ONCE = 256
# Queries sent to all tasks at once; 10 MB with 64 dimensions.
QUERY_BATCH = 20_000
# Share of a block's (query, candidate) pairs that is left to exact scoring.
FEW = 0.01
PAIRS_AT_ONCE = 1 << 17


def _rank(groups: np.ndarray) -> np.ndarray:
    """Each element's place in its group, from 0; groups are sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Marks elements whose keys differ from the element before."""
    return np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)][:len(keys[0])]


def best(found: np.ndarray, k: int) -> np.ndarray:
    """The k best rows of each query from rows (query, id, score); an id counts once, ties go to smaller ids."""
    found = found[np.lexsort((-found[:, 2], found[:, 1], found[:, 0]))]
    found = found[_first_of_each(found[:, 0], found[:, 1])]
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    return found[_rank(found[:, 0]) < k]


class Block:
    """The postings of some candidates, in segments by impact level."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Of equal vectors only the k + 1 smallest ids can be among a query's k best others.
        same = np.unique(vectors, axis=0, return_inverse=True)[1].reshape(-1)
        order = np.lexsort((ids, same))
        order = order[_first_of_each(same[order], ids[order])]
        order = order[_rank(same[order]) <= k]
        self.ids, self.vectors = ids[order], vectors[order]
        # So many of the best scores may belong to k ids and the query's own.
        self.enough = (k + 1) * int(np.unique(self.ids, return_counts=True)[1].max())
        level = np.frexp(np.abs(self.vectors).astype(np.float64))[1]
        unread = (self.vectors.astype(np.float64) ** 2).sum(axis=1)
        self.length = np.sqrt(unread)
        self.segments = []
        for one in np.unique(level[self.vectors != 0])[::-1]:
            row, dimension = np.nonzero((level == one) & (self.vectors != 0))
            impact = self.vectors[row, dimension].astype(np.float64)
            unread = unread - np.bincount(row, impact ** 2, len(unread))
            self.segments.append((row, dimension, impact.astype(np.float32), np.sqrt(np.maximum(unread, 0))))

    def possible(self, queries: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, candidate) places of all pairs that may be among the best; ``known`` are scores to reach."""
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        rounding = 1e-4 * length * self.length.max()  # of single-precision sums
        weights, scores = queries.astype(np.float32), np.zeros((len(queries), len(self.ids)), np.float32)
        still = np.ones(scores.shape, bool)
        for row, dimension, impact, unread in self.segments:
            postings = np.zeros((queries.shape[1], len(self.ids)), np.float32)
            postings[dimension, row] = impact
            scores += weights @ postings
            rest = np.outer(length, unread).astype(np.float32)
            reach = known
            if len(self.ids) >= self.enough:
                sure = np.partition(scores - rest, -self.enough, axis=1)[:, -self.enough]
                reach = np.maximum(reach, sure)
            still = scores + rest >= (reach - 2 * rounding)[:, None]
            if still.mean() <= FEW:
                break
        return np.nonzero(still)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, first: int, known: np.ndarray, k: int) -> np.ndarray:
        """Rows (query number, id, score) of the best candidates, the queries' own ids left out."""
        asks, rows = self.possible(queries, known)
        other = query_ids[asks] != self.ids[rows]
        asks, rows = asks[other], rows[other]
        scores = np.empty(len(asks), np.int64)
        for at in range(0, len(asks), PAIRS_AT_ONCE):
            some = slice(at, at + PAIRS_AT_ONCE)
            scores[some] = np.einsum("ij,ij->i", queries[asks[some]], self.vectors[rows[some]])
        return best(np.stack([asks + first, self.ids[rows], scores], axis=1), k)


def _arrays(batches: list[pa.RecordBatch], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of Arrow batches of (vec_id, vector)."""
    ids = [b.column(0).to_numpy(zero_copy_only=False) for b in batches]
    values = [b.column(1).flatten().to_numpy(zero_copy_only=False) for b in batches]
    return (np.concatenate([np.empty(0, np.int64), *ids]).astype(np.int64),
            np.concatenate([np.empty(0, np.int64), *values]).astype(np.int64).reshape(-1, size))


def _searcher(sent, size: int, k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = sent.value
        found, known = np.empty((0, 3), np.int64), np.full(len(queries), -np.inf)
        waiting: list[pa.RecordBatch] = []

        def read_block():
            nonlocal found
            block = Block(*_arrays(waiting, size), k)
            waiting.clear()
            parts = [found]
            for at in range(0, len(queries), QUERIES_AT_ONCE):
                some = slice(at, at + QUERIES_AT_ONCE)
                parts.append(block.search(query_ids[some], queries[some], at, known[some], k))
            found = best(np.concatenate(parts), k)
            full = found[_rank(found[:, 0]) == k - 1]
            known[full[:, 0]] = full[:, 2]

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
                read_block()
        if waiting:
            read_block()
        yield pa.record_batch({"query_id": query_ids[found[:, 0]], "vec_id": found[:, 1], "score": found[:, 2]})
    return search


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank from 1, vec_id, score): each query's k best other ids, all if there are fewer.

    Both tables have (vec_id long, vector array<long>).  Null ids and vectors,
    and vectors with null values, take no part; shorter vectors end in zeros.
    Ties go to the smaller id.  Rows that share an id are one candidate, and one
    query, with its best score.
    """
    spark = vectors.sparkSession
    usable = F.expr("vec_id is not null and vector is not null and forall(vector, x -> x is not null)")
    vectors, queries = vectors.where(usable), queries.where(usable)
    size = max(1, *(df.agg(F.max(F.size("vector"))).first()[0] or 0 for df in (vectors, queries)))
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), size)), 1, size)
    vectors, queries = (df.select("vec_id", padded.alias("vector")) for df in (vectors, queries))
    found_at = job_dir(spark, "top_k", fresh=True)
    # Dealt once for all batches of queries.
    blocks = vectors.repartition(shuffle_partitions(vectors)).checkpoint()
    n_batches = queries.count() // QUERY_BATCH + 1
    for batch in range(n_batches):
        some = queries.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_batches)) == batch)
        sent = spark.sparkContext.broadcast(_arrays(some.toArrow().to_batches(), size))
        (blocks.mapInArrow(_searcher(sent, size, k), "query_id long, vec_id long, score long")
         .write.mode("append").parquet(found_at))
        sent.destroy()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    result = (spark.read.parquet(found_at).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
              .select("query_id", "rank", "vec_id", "score").checkpoint())
    remove_own_folder(spark, found_at)
    return result
