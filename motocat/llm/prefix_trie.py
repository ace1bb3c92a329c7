"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns.  It is named by its depth and 128
bits that combine the hashes of its turns and their places, so the names of a
node and of its parent follow from one another and no sequence is ever held.

Totals of subtrees are found by time-forward processing.  Nodes are sorted from
the deepest level up; each takes what its children have sent from a priority
queue, which spills to disk, adds itself, and sends the sum on to its parent.
This runs within shards: a node with few members and everything below it lie in
one shard.  The roots of the shards report to the nodes above them, of which there
are at most ``UPPER_NODES`` however large the table is, and the same pass over
these completes the totals.

Only nodes with two or more members take part.  A node's other children have one
member each, so their number follows from the member counts, and all that lies
below them is a single path.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, merge

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from motocat.llm.words import shuffle_partitions
from motocat.session import work_dir

# Nodes with more members than this, or than the share that leaves at most UPPER_NODES such nodes, stand above the shards.
SHARD_MEMBERS = 1_000
UPPER_NODES = 100_000
# Turn numbers that are ordered together, so that no task needs a whole conversation.
BLOCK_TURNS = 4_096
# Conversation ids joined to one piece of text.
IDS_IN_PIECE = 1 << 16
# Messages that a queue holds in memory.
HELD_MESSAGES = 1 << 18

WORD = r"[^\x20\x09-\x0D]+"
TOTALS = ["n_children", "n_leaves", "saved_tokens"]
NODE = "struct<depth: long, a: long, b: long>"


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), a.alias("a"), b.alias("b"))


def _root() -> Column:
    return _node(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, block, depth, is_last, a, b, words): every turn's place, and hashes of the turn at this place."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 62)).alias("block"),
        role.alias("role"), F.substring(text, 1, 32).alias("start"), F.regexp_count(text, F.lit(WORD)).alias("words"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"))
    conversation = Window.partitionBy("conv_id")
    blocks = rows.groupBy("conv_id", "block").agg(F.count("*").alias("n")).select(
        "conv_id", "block", (F.sum("n").over(conversation.orderBy("block")) - F.col("n")).alias("before"),
        F.sum("n").over(conversation).alias("total"))
    place = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(
        F.asc_nulls_first("turn"), "role", "start", "x", "y"))
    return rows.join(blocks, ["conv_id", "block"]).withColumn("depth", F.col("before") + place).select(
        "conv_id", "block", "depth", (F.col("depth") == F.col("total")).alias("is_last"),
        F.xxhash64("x", "y", "depth").alias("a"), F.xxhash64("depth", "y", "x").alias("b"), "words")


def _turn_nodes(turns: DataFrame) -> DataFrame:
    """(conv_id, node, parent, words, is_last) for every turn."""
    rows = _numbered_turns(turns).checkpoint()
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.bit_xor(h).alias(h) for h in "ab"]).select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"{h}0") for h in "ab"])
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    named = rows.join(blocks, ["conv_id", "block"]).select(
        "*", *[F.col(f"{h}0").bitwiseXOR(F.bit_xor(h).over(so_far)).alias(f"{h}1") for h in "ab"])
    parent = _node(F.col("depth") - 1, F.col("a1").bitwiseXOR(F.col("a")), F.col("b1").bitwiseXOR(F.col("b")))
    return named.select("conv_id", _node(F.col("depth"), F.col("a1"), F.col("b1")).alias("node"),
                        parent.alias("parent"), "words", "is_last")


class SpillingQueue:
    """A priority queue that keeps at most ``held`` entries in memory; what is sent must lie ahead of what was taken."""

    def __init__(self, held: int):
        self.held, self.heap, self.runs = held, [], []

    def send(self, entry: tuple) -> None:
        heappush(self.heap, entry)
        if len(self.heap) > self.held:
            self._spill()

    def _spill(self) -> None:
        # The file goes with the task, like Spark's own spills, beside which it lies.
        file = tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
        for entry in sorted(self.heap):
            pickle.dump(entry, file)
        file.seek(0)
        self.heap = []
        if len(self.runs) >= 64:
            self.runs = [[next(run), run] for run in [merge(*(self._rest(r) for r in self.runs))]]
        run = self._read(file)
        self.runs.append([next(run), run])

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield pickle.load(file)
                except EOFError:
                    return

    @staticmethod
    def _rest(run: list) -> Iterator[tuple]:
        yield run[0]
        yield from run[1]

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and yield all entries that start with ``key``, which nothing in the queue precedes."""
        while self.heap and self.heap[0][:len(key)] == key:
            yield heappop(self.heap)
        for run in self.runs:
            while run[0] is not None and run[0][:len(key)] == key:
                yield run[0]
                run[0] = next(run[1], None)
        if self.runs:
            self.runs = [run for run in self.runs if run[0] is not None]


SENT = ["children", "members", "leaves", "saved"]


def _pass_totals_up(held: int):
    """Time-forward processing of nodes sorted from the deepest level up.

    Rows are (depth, a, b, parent a, parent b, is_top, n_convs, n_ends, own, and
    what has reached the node already).  The totals of a top are not sent on.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(held)
        for batch in batches:
            found = []
            for depth, a, b, up_a, up_b, top, n_convs, n_ends, own, *got in zip(*(c.to_pylist() for c in batch.columns)):
                for message in queue.take((-depth, a, b)):
                    got = [x + y for x, y in zip(got, message[3:])]
                children, members, leaves, saved = got
                single = n_convs - n_ends - members  # children with one member
                children, saved = children + single, saved + own
                leaves += single + (children == 0)
                found.append((depth, a, b, children, leaves, saved))
                if not top:
                    queue.send((1 - depth, up_a, up_b, 1, n_convs, leaves, saved))
            columns = list(zip(*found)) or [[]] * 6
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["depth", "a", "b", *TOTALS])
    return run


def _totals(nodes: DataFrame, partitions: int, *deal: str) -> DataFrame:
    """(node, n_children, n_leaves, saved_tokens) of ``nodes``, dealt so that subtrees stay together."""
    rows = nodes.repartition(partitions, *deal).select(
        "node.*", F.col("parent")["a"].alias("up_a"), F.col("parent")["b"].alias("up_b"), "is_top", "n_convs", "n_ends",
        "own", *SENT).sortWithinPartitions(F.desc("depth"), "a", "b")
    done = rows.mapInArrow(_pass_totals_up(HELD_MESSAGES), ", ".join(f"{c} long" for c in ["depth", "a", "b", *TOTALS]))
    return done.select(_node(F.col("depth"), F.col("a"), F.col("b")).alias("node"), *TOTALS)


def _subtree_totals(nodes: DataFrame, steps: DataFrame, n_turns: int) -> DataFrame:
    """Totals of all shared ``nodes``, the root included."""
    limit = max(SHARD_MEMBERS, n_turns // UPPER_NODES)
    shared = nodes.where("n_convs > 1 or node.depth = 0")
    is_upper = (F.col("n_convs") > limit) | (F.col("node")["depth"] == 0)
    # Every turn counts once in its node's members, so that at most n_turns / limit nodes pass the limit.
    upper = shared.where(is_upper)
    # A conversation leaves the upper nodes once; the node where it does is the root of its shard.
    below = steps.join(F.broadcast(upper.select("node")), "node", "left_anti")
    shard = below.groupBy("conv_id").agg(F.min("node").alias("shard"))
    nothing = [F.lit(0).cast("long").alias(c) for c in SENT]
    lower = (shared.where(~is_upper).join(shard, "conv_id")
             .select("*", (F.col("node") == F.col("shard")).alias("is_top"), *nothing))
    lower_totals = _totals(lower, shuffle_partitions(nodes), "shard").checkpoint()

    tops = lower.where("is_top").select("node", "parent", "n_convs").join(lower_totals, "node")
    reports = tops.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("n_convs").alias("members"),
        F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    upper = upper.join(reports, "node", "left").withColumn("is_top", F.col("node")["depth"] == 0).fillna(0, SENT)
    return lower_totals.union(_totals(upper, 1))


def _hash_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, comma-joined; a node's pieces follow each other."""
    current, digest = None, None
    for batch in batches:
        found = []
        for *node, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if node == current:
                digest.update(b",")
            else:
                if current:
                    found.append((*current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(piece.encode())
        yield _digests(found)
    yield _digests([(*current, digest.hexdigest())] if current else [])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                           ["depth", "a", "b", "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from rows (conv_id, node).

    Ids are sorted and joined in pieces of bounded size; only the finished pieces
    of a node meet in one task, where they are hashed in order.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_IN_PIECE).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))
    sorted_pieces = (pieces.repartition(shuffle_partitions(ends), "node").sortWithinPartitions("node", "piece")
                     .select("node.*", "ids"))
    done = sorted_pieces.mapInArrow(_hash_pieces, "depth long, a long, b long, ends_sha256 string")
    return done.select(_node(F.col("depth"), F.col("a"), F.col("b")).alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id long, turn, role, text).

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` its parent's,
    ``n_convs`` counts members, ``n_leaves`` the childless nodes of the subtree, and
    ``saved_tokens`` the words that need not be read again in it.  ``ends_sha256``
    digests the ids of the members that end there.

    ``conversations`` (conv_id) names those that may lack turns; they end in the
    root.  Turns are ordered by number, null first, then by role and text; repeated
    rows are repeated turns, null roles and texts are empty, and rows without a
    conversation are left out.  The root always has a row.
    """
    spark = turns.sparkSession
    work_dir(spark)  # names the checkpoint folder
    steps = _turn_nodes(turns).checkpoint()
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("is_last").alias("n_ends"),
        F.max("parent").alias("parent"), (F.max("words") * (F.count("*") - 1)).alias("own"))
    members = steps.where("node.depth = 1").select("conv_id", F.lit(True).alias("speaks"))
    if conversations is not None:
        members = (members.union(conversations.where("conv_id is not null").select("conv_id", F.lit(False)))
                   .groupBy("conv_id").agg(F.max("speaks").alias("speaks")))
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                       F.count_if(~F.col("speaks")).alias("n_ends")).select(
        _root().alias("node"), "*", F.lit(None).cast(NODE).alias("parent"), F.lit(0).cast("long").alias("own"))
    nodes = nodes.unionByName(root).checkpoint()

    ends = steps.where("is_last").select("conv_id", "node").union(
        members.where(~F.col("speaks")).select("conv_id", _root()))
    parents = nodes.where("n_convs > 1").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A parent without a row here has one member, the node's own.
    parent = F.when(F.col("node")["depth"] > 0, F.coalesce("parent_conv_id", "conv_id"))
    single_path = F.struct((1 - F.col("n_ends")).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"))
    return (nodes.join(_subtree_totals(nodes, steps, steps.count()), "node", "left").join(_end_digests(ends), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", F.col("node")["depth"].alias("depth"), parent.alias("parent_conv_id"), "n_convs",
                    *[F.coalesce(F.col(c), single_path[c]).cast("long").alias(c) for c in TOTALS],
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
