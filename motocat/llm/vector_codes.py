"""Short codes for vectors: one byte for each of a few parts.

Every part position has a codebook; a vector's code names the entry nearest to
each of its parts.  Codebooks are learned by Lloyd's iteration over members that
stay where they are.  A part lives with the owner of its entry, (position, entry,
salt).  In every round the owners compare their members with the new codebook;
only members whose nearest entry has changed move to another owner in the next
shuffle, fewer in each round.  The owners then add up their members, and only
these sums reach the driver, one for each entry.

Salts spread an entry over as many partitions as it would fill if every vector
belonged to it, so a vector that makes up a third of the table crowds no task.
Nothing but the parts travels: ids and labels are met again when the finished
codebooks, whose size is fixed, are applied to the table itself.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motocat.llm.words import shuffle_partitions

PARTS = 4
ENTRIES = 256
ROUNDS = 4
ROWS_AT_ONCE = 1 << 15
LARGEST_LONG = (1 << 63) - 1

Owner = tuple[int, int, int]
# Codebooks by part position, each an array [entry, component].
Codebooks = list[np.ndarray]


def _exact(values: np.ndarray) -> np.ndarray:
    """``values`` as doubles if all sums of squared differences are exact so, else as whole numbers without bound."""
    largest = max(abs(int(values.max())), abs(int(values.min()))) if values.size else 0
    return values.astype(np.float64 if 4 * largest ** 2 * values.shape[1] < 1 << 53 else object)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equals, and its squared distance."""
    both = _exact(np.concatenate([parts, entries]))
    parts, entries = both[:len(parts)], both[len(parts):]
    far = (parts * parts).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries * entries).sum(axis=1)
    best = far.argmin(axis=1)
    return best, np.minimum(far[np.arange(len(parts)), best], LARGEST_LONG).astype(np.int64)


def _vectors(values: pa.ListArray, size: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _blocks(position: int, entry: np.ndarray, salt: np.ndarray, parts: np.ndarray) -> Iterator[tuple[Owner, bytes]]:
    """The parts of each owner together."""
    order = np.lexsort((salt, entry))
    entry, salt, parts = entry[order], salt[order], parts[order]
    starts = np.flatnonzero(np.r_[True, (entry[1:] != entry[:-1]) | (salt[1:] != salt[:-1])]) if len(entry) else []
    for start, end in zip(starts, [*starts[1:], len(entry)]):
        yield (position, int(entry[start]), int(salt[start])), parts[start:end].tobytes()


def _first_owners(books: Codebooks, size: int, salts: int, stored: str) -> Callable:
    """Cut the vectors of a table into parts and name the owner of each."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, salt = _vectors(batch.column(0), size), batch.column(1).to_numpy() % salts
            rows = [(*owner, block) for position, parts in enumerate(np.split(vectors, len(books), axis=1))
                    for owner, block in _blocks(position, nearest(parts, books[position])[0], salt, parts.astype(stored))]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.record_batch([*(pa.array(c, pa.int32()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                  ["position", "entry", "salt", "block"])
    return deal


def _judge(books: Codebooks, stored: str) -> Callable:
    """Compare an owner's members with new codebooks: (owner from now on, (whether they move there, members))."""
    def judge(members: Iterable[tuple[Owner, bytes]]) -> Iterator[tuple[Owner, tuple[bool, bytes]]]:
        waiting: dict[int, list] = defaultdict(list)  # by position
        rows: dict[int, int] = defaultdict(int)

        def compare(position: int) -> Iterator[tuple[Owner, tuple[bool, bytes]]]:
            owners, blocks = zip(*waiting.pop(position))
            rows.pop(position)
            parts = np.concatenate(blocks)
            old, salt = (np.repeat([owner[i] for owner in owners], [len(b) for b in blocks]) for i in (1, 2))
            new = nearest(parts, books[position])[0]
            for moves in (False, True):
                some = (new != old) == moves
                for owner, block in _blocks(position, new[some], salt[some], parts[some]):
                    yield owner, (moves, block)

        for owner, block in members:
            position = owner[0]
            parts = np.frombuffer(block, stored).reshape(-1, books[position].shape[1])
            waiting[position].append((owner, parts))
            rows[position] += len(parts)
            if rows[position] >= ROWS_AT_ONCE:
                yield from compare(position)
        for position in list(waiting):
            yield from compare(position)
    return judge


def _sums(width: int, stored: str) -> Callable:
    """(position, entry) with the number and the sum of the members that a partition's owners hold."""
    def add(members: Iterable[tuple[Owner, bytes]]) -> Iterator[tuple[tuple[int, int], tuple[int, list[int]]]]:
        totals: dict[tuple[int, int], tuple[int, np.ndarray]] = {}
        for (position, entry, _), block in members:
            parts = np.frombuffer(block, stored).reshape(-1, width)
            parts = parts.astype(object) if stored == "i8" else parts.astype(np.int64)
            count, total = totals.get((position, entry), (0, 0))
            totals[position, entry] = count + len(parts), total + parts.sum(axis=0)
        for key, (count, total) in totals.items():
            yield key, (count, [int(x) for x in total])
    return add


def _moved(books: Codebooks, totals: dict) -> Codebooks:
    """Every entry at the rounded-down mean of its members; an entry without members stays."""
    books = [book.copy() for book in books]
    for (position, entry), (count, total) in totals.items():
        books[position][entry] = [x // count for x in total]
    return books


def learn_codebooks(vectors: DataFrame, books: Codebooks, rounds: int = ROUNDS) -> Codebooks:
    """``rounds`` of Lloyd's iteration from ``books`` over ``vectors`` (vec_id long, vector array<long> of one length)."""
    n, width = shuffle_partitions(vectors), books[0].shape[1]
    salts = -(-n // len(books))
    least, most = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    stored = next(t for t in ("i2", "i4", "i8") if np.iinfo(t).min <= least and most <= np.iinfo(t).max)

    def place(owner: Owner) -> int:
        position, entry, salt = owner
        return (position * salts + entry * 31 + salt) % n

    def update(members: RDD) -> Codebooks:
        totals = members.mapPartitions(_sums(width, stored)).reduceByKey(
            lambda a, b: (a[0] + b[0], [x + y for x, y in zip(a[1], b[1])])).collectAsMap()
        return _moved(books, totals)

    if not rounds:
        return books
    salt = F.xxhash64("vec_id", "vector").bitwiseAND(F.lit(0x7FFFFFFF)).alias("salt")
    dealt = vectors.select("vector", salt).mapInArrow(
        _first_owners(books, width * len(books), salts, stored), "position int, entry int, salt int, block binary")
    members = dealt.rdd.map(lambda r: ((r[0], r[1], r[2]), bytes(r[3]))).partitionBy(n, place)
    books, kept = update(members), None
    for _ in range(rounds - 1):
        judged = members.mapPartitions(_judge(books, stored), preservesPartitioning=True).persist(StorageLevel.DISK_ONLY)
        stay = judged.filter(lambda m: not m[1][0]).mapValues(lambda m: m[1])
        move = judged.filter(lambda m: m[1][0]).mapValues(lambda m: m[1]).partitionBy(n, place)
        members = stay.union(move)  # both are dealt by owner, so no member that stays is moved
        books = update(members)
        if kept is not None:
            kept.unpersist()
        kept = judged
    if kept is not None:
        kept.unpersist()
    return books


def codes(vector: Column, books: Codebooks) -> Column:
    """Struct of a vector's ``code``, two hex digits for each part, and its squared ``error``."""
    size = sum(book.shape[1] for book in books)

    @F.arrow_udf(T.StructType([T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))
    def of(vectors: pa.Array) -> pa.Array:
        found = [nearest(parts, book) for parts, book in zip(np.split(_vectors(vectors, size), len(books), axis=1), books)]
        names = np.stack([entry.astype(np.uint8) for entry, _ in found], axis=1)
        errors = np.minimum(sum(far.astype(object) for _, far in found), LARGEST_LONG).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array([name.tobytes().hex() for name in names], pa.string()),
                                           pa.array(errors, pa.int64())], ["code", "error"])
    return of(vector)


def codebooks_digest(books: Codebooks) -> str:
    """SHA-256 of all components in order, as comma-joined decimals."""
    return hashlib.sha256(",".join(str(int(x)) for book in books for x in book.flat).encode()).hexdigest()


def compress(vectors: DataFrame, rounds: int = ROUNDS, parts: int = PARTS, entries: int = ENTRIES) -> tuple[DataFrame, Codebooks]:
    """``vectors`` (vec_id long, vector array<long>, ...) with ``code`` and ``error``, and the codebooks.

    Codebooks start from the vectors with the smallest ids.  Rows whose vector is
    null or holds a null, and rows without an id, are left out.  Shorter vectors
    end in zeros, up to a multiple of ``parts``.  Repeated rows all count and get
    the same code; columns of the two names are replaced.  Without rows there are
    no codebooks.
    """
    own = [c for c in vectors.columns if c not in ("vector", "code", "error")]
    rows = vectors.where("vec_id is not null and vector is not null and forall(vector, x -> x is not null)")
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return vectors.limit(0).select(*own, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    size = max(1, -(-longest // parts)) * parts
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), size)), 1, size)
    rows = rows.select(*[F.col(f"`{c}`") for c in own], padded.alias("vector"))
    first = rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    books = np.split(np.array([r["vector"] for r in first], np.int64), parts, axis=1)
    books = learn_codebooks(rows.select("vec_id", "vector"), books, rounds)
    return rows.withColumn("_coded", codes(F.col("vector"), books)).select(*own, "_coded.*"), books
