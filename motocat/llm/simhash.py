"""Near-duplicate documents by SimHash, linked with BK-trees.

A document's fingerprint holds, bit by bit, the majority of its shingles'
hashes.  Two documents are linked when their fingerprints differ in at most
``max_bits`` of 64 bits; a document's group is everything reachable by links.

Equal fingerprints are merged first, so a text copied a million times is one
fingerprint.  The distinct ones are dealt into shards such that any linked pair
shares at least one: the bits are cut into more blocks than can all be hit by
``max_bits`` changes, and a shard holds the fingerprints that agree on some
blocks.  Each shard is searched with its own BK-tree, whose children are keyed
by their distance to the parent, following only edges within ``max_bits`` of
the query's own distance.  A shard passes on a spanning set of links, never all
of its pairs.  A shard too large for one task is cut again by blocks of the bits
on which its fingerprints may still differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motocat.llm.graph import components
from motocat.llm.words import shuffle_partitions, text_key, utf8
from motocat.session import work_dir

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 16
# Rows of whole shards searched together, and (query, tree node) pairs held at once.
# A shard that fills a search by itself is cut finer, unless its fingerprints
# differ in FEW_BITS bits at most, which bounds their number.
SHARD_ROWS = 1 << 17
FEW_BITS = 16
FRONTIER = 1 << 21
# Mean fingerprints in a shard beyond which the bits are cut finer.
SHARD_MEAN = 2_000


def shingle_hashes(text: bytes, size: int) -> Iterator[int]:
    """XXH64 of every run of ``size`` words, or of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces[:max(0, len(words) - size)] + 1).tolist()]
    ends = [*spaces[size - 1:].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    for start, end in zip(starts, ends):
        yield digest(joined[start:end], SEED)


def fingerprint(text: bytes, size: int) -> int:
    """A bit is set if it is set in over half of the hashes; zero without words."""
    hashes, ones, total = shingle_hashes(text, size), np.zeros(BITS, np.int64), 0
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64)):
        ones += np.unpackbits(some.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(some)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(text: Column, size: int) -> Column:
    """The fingerprint of each text as a long; null and empty texts have zero."""
    @F.arrow_udf(T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, size) for t in utf8(texts)], pa.int64())
    return of(text)


class Forest:
    """One BK-tree for each shard of a sorted batch, held in flat arrays."""

    def __init__(self, values: np.ndarray, shard: np.ndarray):
        self.values = values
        n = len(values)
        self.tree = np.zeros(n, np.int64)  # each row's tree root
        codes, nodes = [], []  # parent * 128 + distance, and the child there
        # Rows waiting below the same parent at the same distance share a cell.
        rest, cell, first_round = np.arange(n), shard, True
        while len(rest):
            opens = np.r_[True, cell[1:] != cell[:-1]]
            heads = rest[opens]
            owner = heads[np.cumsum(opens) - 1]
            if first_round:
                self.tree[rest], first_round = owner, False
            else:
                codes.append(cell[opens])
                nodes.append(heads)
            rest, owner = rest[~opens], owner[~opens]
            cell = owner * 128 + np.bitwise_count(values[rest] ^ values[owner])
            order = np.argsort(cell, kind="stable")
            rest, cell = rest[order], cell[order]
        codes = np.concatenate(codes) if codes else np.empty(0, np.int64)
        order = np.argsort(codes)
        self.codes = codes[order]
        self.nodes = np.concatenate(nodes)[order] if nodes else np.empty(0, np.int64)

    def near(self, rows: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (row, other row of its shard) within ``radius``, in bounded portions."""
        waiting = [(rows, self.tree[rows])]
        while waiting:
            asks, nodes = waiting.pop()
            if len(asks) > FRONTIER:
                half = len(asks) // 2
                waiting += [(asks[:half], nodes[:half]), (asks[half:], nodes[half:])]
                continue
            far = np.bitwise_count(self.values[asks] ^ self.values[nodes]).astype(np.int64)
            hit = (far <= radius) & (asks != nodes)
            if hit.any():
                yield asks[hit], nodes[hit]
            low = np.searchsorted(self.codes, nodes * 128 + np.maximum(far - radius, 0), "left")
            n_next = np.searchsorted(self.codes, nodes * 128 + far + radius, "right") - low
            if total := int(n_next.sum()):
                step = np.arange(total) - np.repeat(np.cumsum(n_next) - n_next, n_next)
                waiting.append((np.repeat(asks, n_next), self.nodes[np.repeat(low, n_next) + step]))


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each a[i] and b[i]; a label is a smaller row of the same group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        labels[np.maximum(x, y)[apart]] = np.minimum(x, y)[apart]
        while (labels[labels] != labels).any():
            labels = labels[labels]


def shard_links(values: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected inside each shard, at most one for each row."""
    forest, labels = Forest(values, shard), np.arange(len(values))
    for a, b in forest.near(np.arange(len(values)), radius):
        labels = join_labels(labels, a, b)
    member = np.flatnonzero(labels != np.arange(len(values)))
    return values[member], values[labels[member]]


def _open_bits(mask: int, max_bits: int) -> bool:
    """Whether a shard that agrees on ``mask`` can and need be cut finer."""
    return BITS - (mask % (1 << BITS)).bit_count() > max(FEW_BITS, max_bits)


def _new_shard(rows: np.ndarray) -> np.ndarray:
    """Whether each row but the first is of another (mask, part) than the row before it."""
    return (rows[1:, :2] != rows[:-1, :2]).any(axis=1)


def _whole_shards(batches: Iterable[pa.RecordBatch], max_bits: int, shard_rows: int) -> Iterator[tuple[np.ndarray, bool]]:
    """(rows, whole) from sorted batches of (mask, part, fingerprint), regrouped so that no shard is cut.

    A shard that reaches ``shard_rows`` alone comes in pieces, which are not whole.
    """
    held, n_held = [], 0
    crowded = None  # mask and part of the shard that is coming in pieces
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
        if crowded is not None:
            same = int((rows[:, :2] == crowded).all(axis=1).sum())
            if same:
                yield rows[:same], False
            if same == len(rows):
                continue
            rows, crowded = rows[same:], None
        held.append(rows)
        n_held += len(rows)
        if n_held < shard_rows:
            continue
        rows = np.concatenate(held)
        changes = np.flatnonzero(_new_shard(rows))
        if len(changes):
            cut = int(changes[-1]) + 1
            yield rows[:cut], True
            rows = rows[cut:]
        elif _open_bits(int(rows[0, 0]), max_bits):
            yield rows, False
            crowded, rows = rows[0, :2], rows[:0]
        held, n_held = [rows], len(rows)
    if n_held:
        yield np.concatenate(held), True


def _masks(max_bits: int, n: float = float("inf"), agreed: int = 0) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_bits`` agree on one.

    The fingerprints are known to agree on the bits of ``agreed``, so the others
    are cut into blocks.  ``b`` blocks leave ``b - max_bits`` untouched; ``b``
    grows until a shard holds ``SHARD_MEAN`` of ``n`` evenly spread fingerprints
    or fewer.
    """
    free = [bit for bit in range(BITS) if not agreed >> bit & 1]
    for blocks in range(max_bits + 1, len(free) + 1):
        kept = blocks - max_bits
        if n / 2 ** (len(free) * kept / blocks) <= SHARD_MEAN or kept == 4 or blocks == len(free):
            edges = [round(len(free) * i / blocks) for i in range(blocks + 1)]
            whole = [sum(1 << bit for bit in free[low:high]) for low, high in zip(edges, edges[1:])]
            return [agreed | sum(some) for some in combinations(whole, kept)]
    return [agreed]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(distinct: DataFrame, max_bits: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(lo, hi) links that connect all of ``distinct`` (fp long) within ``max_bits``."""
    spark = distinct.sparkSession
    work_dir(spark)  # names the checkpoint folder

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, whole in _whole_shards(batches, max_bits, shard_rows):
            a = b = rows[:, 2].copy()
            crowded = pa.array(rows[:, 0].copy())
            if whole:
                a, b = shard_links(a, np.cumsum(np.r_[0, _new_shard(rows)]), max_bits)
                crowded = pa.nulls(len(a), pa.int64())
            yield pa.record_batch({"lo": np.minimum(a, b), "hi": np.maximum(a, b), "crowded": crowded})

    masks = F.array(*[F.lit(_signed(m)) for m in _masks(max_bits, distinct.count())])
    shards, links = distinct.select("fp", F.explode(masks).alias("mask")), []
    while True:
        found = (shards.select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("part"), "fp")
                 .repartition(shuffle_partitions(distinct), "mask", "part")
                 .sortWithinPartitions("mask", "part", "fp")
                 .mapInArrow(link, "lo long, hi long, crowded long").checkpoint())
        links.append(found.where("crowded is null").select("lo", "hi"))
        crowded = found.where("crowded is not null")
        # One row for each mask with a crowded shard, of some thousand masks at most.
        finer = [(r.crowded, [_signed(m) for m in _masks(max_bits, agreed=r.crowded % (1 << BITS))])
                 for r in crowded.select("crowded").distinct().collect()]
        if not finer:
            return reduce(DataFrame.union, links)
        cuts = F.broadcast(spark.createDataFrame(finer, "crowded long, masks array<long>"))
        # Two masks may be cut to the same finer one.
        shards = crowded.join(cuts, "crowded").select(F.col("lo").alias("fp"), F.explode("masks").alias("mask")).distinct()


def _groups(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(fp, root) for each of ``distinct`` (fp): everything reachable from one fingerprint has the same root."""
    root = components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    return distinct.join(root, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id in the row's group, its own included.
    Texts without words have fingerprint zero and are linked like any other.
    Repeated rows and ids are all kept; a group whose ids are all null has a
    null ``component_id``.
    """
    work_dir(docs.sparkSession)  # names the checkpoint folder
    marked = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), fingerprints(F.col(f"`{text}`"), shingle).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    rooted = distinct.join(_groups(distinct.select("fp"), max_bits), "fp")
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.select("fp", "root").join(least, "root").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int, max_bits: int,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id, null last.

    If several texts share that id, a hash of the text decides; of rows with equal
    id and text one stays.  Texts without words are a group like any other.  All
    columns are kept, whatever their names.
    """
    work_dir(docs.sparkSession)  # names the checkpoint folder
    own_id, own_key = F.col(f"`{doc_id}`").alias("id"), text_key(F.col(f"`{text}`")).alias("key")
    marked = docs.select(own_id, own_key, fingerprints(F.col(f"`{text}`"), shingle).alias("fp")).checkpoint()
    # Copies fold to one narrow row for each fingerprint, and these to one for each group.
    first = marked.groupBy("fp").agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "key")).alias("name"))
    stays = (first.join(_groups(first.select("fp"), max_bits), "fp").groupBy("root").agg(F.min("name").alias("name"))
             .select(F.col("name.id").alias("kept_id"), F.col("name.key").alias("kept_key")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), own_id, own_key)
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key"))
    return rows.join(stays, same, "left_semi").dropDuplicates(["id", "key"]).select("row.*")
