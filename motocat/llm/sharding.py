"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a key that keeps equal texts together and cut into
shards at splitters.  To find them no data is sorted or sampled: each round
counts the exact bytes in the key ranges that may hold a splitter and divides
those ranges by 256, until the range around each splitter is lighter than the
tolerance.  The driver sees at most 256 counts for each splitter and round.
Then every document is exchanged once.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from motocat.llm.words import shuffle_partitions, text_key
from motocat.session import work_dir

TOLERANCE = 0.001
# A group of equal texts is parted only if it is larger than this share of a shard.
WHOLE_GROUP = 0.25
ROWS_PER_PART = 1_000_000
# A key has 40 bits of the text's hash and 16 of the id's.
KEY_BITS, ID_BITS, ROUND_BITS = 56, 16, 8


def text_bytes(text: Column) -> Column:
    """Stored size of a text: its UTF-8 bytes and a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sort_key(doc_id: Column, text: Column) -> Column:
    """Orders by the text's hash, then by the id's, so that even a huge group of copies can be cut."""
    group = F.shiftleft(F.shiftrightunsigned(text_key(text), 64 - KEY_BITS + ID_BITS), ID_BITS)
    return group.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << ID_BITS) - 1)))


def find_splitters(sized: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """``shards - 1`` keys that cut ``sized`` (key long, size long) into near-equal bytes."""
    total = sized.agg(F.sum("size")).first()[0] or 0
    splitters = [0] * (shards - 1)
    open_splitters = list(range(shards - 1)) if total else []
    shift, bytes_before = KEY_BITS - ROUND_BITS, {0: 0}  # of each key range that holds an open splitter
    while open_splitters:
        counts = (sized.where(F.shiftright("key", shift + ROUND_BITS).isin(list(bytes_before)))
                  .groupBy(F.shiftright("key", shift)).agg(F.sum("size")).collect())
        cells = []  # (bytes before, cell, bytes inside) in key order
        for cell, size in sorted(map(tuple, counts)):
            if not cells or cells[-1][1] >> ROUND_BITS != cell >> ROUND_BITS:
                before = bytes_before[cell >> ROUND_BITS]
            cells.append((before, cell, size))
            before += size
        bytes_before, unsettled = {}, []
        for i in open_splitters:
            goal = total * (i + 1) / shards
            before, cell, size = cells[bisect_right(cells, goal, key=lambda c: c[0]) - 1]
            splitters[i] = (cell + (goal - before > size / 2)) << shift
            if size > (tolerance if shift > ID_BITS else max(tolerance, WHOLE_GROUP)) * total / shards and shift:
                bytes_before[cell] = before
                unsettled.append(i)
        open_splitters, shift = unsettled, shift - ROUND_BITS
    return splitters


def into_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot``, the place in its shard without gaps.

    Null texts count as empty.  Copies lie next to each other and stay in one shard
    unless they fill much of it; rows with the same id and text are never parted.
    Columns of the three names are replaced.
    """
    key, size = sort_key(F.col(doc_id), F.col(text)), text_bytes(F.col(text))
    work_dir(docs.sparkSession)  # names the checkpoint folder
    sized = docs.select(key.alias("key"), size.alias("size")).checkpoint()
    splitters = find_splitters(sized, shards)

    def placed(key: Column) -> Column:
        return reduce(lambda n, s: n + F.when(key >= s, 1).otherwise(0), splitters, F.lit(0))

    # Places are numbered in parts of a shard, so that no task holds a whole one.
    parts = max(1, shuffle_partitions(docs) // shards, sized.count() // (shards * ROWS_PER_PART))
    part = F.pmod(F.xxhash64("_key"), F.lit(parts)).cast("int")
    offsets = (sized.withColumnRenamed("key", "_key").select(placed(F.col("_key")).alias("shard"), part.alias("_part"))
               .groupBy("shard", "_part").count()
               .select("shard", "_part", (F.sum("count").over(Window.partitionBy("shard").orderBy("_part"))
                                          - F.col("count")).alias("_before")))
    own = [F.col(f"`{c}`") for c in docs.columns]
    rows = (docs.select(F.struct(*own).alias("row"), key.alias("_key"), size.alias("size"))
            .withColumn("shard", placed(F.col("_key"))).withColumn("_part", part))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_key")) - 1
    return (rows.withColumn("_place", place).join(offsets, ["shard", "_part"])
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")],
                    "size", "shard", (F.col("_before") + F.col("_place")).alias("slot")))
