"""The conversation trie against plain dictionaries of prefixes."""

import hashlib
import random
import re

import pytest

from motocat.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn int, role string, text string"


def plain_trie(rows, silent=()):
    """All nodes of (conv_id, turn, role, text) rows by looking at every prefix."""
    talks = {c: [] for c in silent}
    for c, turn, role, text in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {(): []}
    for c, turns in talks.items():
        said = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append((c, depth == len(said)))
    result = []
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c, last in sorted(found) if last)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        leaves = [n for n in below if all(last for _, last in members[n])]
        result.append((min(found)[0] if found else None, len(node), min(members[node[:-1]])[0] if node else None, len(found),
                       len([n for n in below if len(n) == len(node) + 1]), len(leaves), saved,
                       hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


def talks(n, draw):
    """Invented chats that often open alike, some of them wholly equal."""
    for c in range(n):
        for turn in range(draw.choice([0, 1, 2, 3, 5, 9])):
            yield c, turn * 7, draw.choice(["user", "assistant"]) if draw.random() < .1 else "user", draw.choice(["hello there", "a b  c"])


@pytest.mark.parametrize("shard_members", [0, 3, 1000])
def test_trie_matches_plain_prefixes(spark, monkeypatch, shard_members):
    monkeypatch.setattr(prefix_trie, "SHARD_MEMBERS", shard_members)
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 10)
    monkeypatch.setattr(prefix_trie, "IDS_IN_PIECE", 7)
    rows = list(talks(150, random.Random(shard_members)))
    rows += [(200 + c, turn, "user", "copied") for c in range(80) for turn in range(4)]
    # Odd rows: null turns, roles and texts, repeated rows, no conversation.
    rows += [(3, None, None, "late"), (3, None, "user", None), (9, 7, "user", "x"), (9, 7, "user", "x"), (None, 1, "user", "x")]
    silent = [*range(150), 999, 998]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(rows, silent)


def test_no_turns_leave_an_empty_root(spark):
    rows = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [(None, 0, None, 0, 0, 1, 0, hashlib.sha256(b"").hexdigest())]


def test_queue_spills_and_keeps_its_order():
    draw, queue = random.Random(2), prefix_trie.SpillingQueue(5)
    entries = [(draw.randrange(40), i) for i in range(3000)]
    for entry in entries:
        queue.send(entry)
    assert len(queue.heap) <= 5
    assert [sorted(queue.take((key,))) for key in range(40)] == [sorted(e for e in entries if e[0] == key) for key in range(40)]
