"""Vector codes against a plain Lloyd iteration."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from motocat.llm import queries, vector_codes


def plain_codes(rows, rounds, parts, entries):
    """(codes, errors, codebooks) of (id, vector) rows, one part at a time."""
    rows = sorted(rows)
    vectors = np.array([v for _, v in rows], dtype=object)
    found, books = [], []
    for values in np.split(vectors, parts, axis=1):
        book = [list(v) for v in values[:entries]]

        def assign():
            far = [[sum((x - y) ** 2 for x, y in zip(v, e)) for e in book] for v in values]
            return [(d.index(min(d)), min(d)) for d in far]
        for _ in range(rounds):
            best = [entry for entry, _ in assign()]
            for entry in set(best):
                members = [v for v, b in zip(values, best) if b == entry]
                book[entry] = [sum(column) // len(members) for column in zip(*members)]
        found.append(assign())
        books.append(book)
    codes = ["".join(f"{part[i][0]:02x}" for part in found) for i in range(len(rows))]
    return codes, [sum(part[i][1] for part in found) for i in range(len(rows))], books


@pytest.mark.parametrize("scale", [40, 10 ** 6, 2 ** 60])
def test_codes_match_a_plain_iteration(spark, scale):
    draw = np.random.default_rng(3)
    rows = [(i, [int(x) for x in draw.integers(-scale, scale, 6)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(150)]  # a third of the rows share one vector
    table = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, vector array<long>, code string")
    coded, books = vector_codes.compress(table.repartition(3), rounds=3, parts=2, entries=16)
    codes, errors, want = plain_codes(rows, 3, 2, 16)
    assert [[list(map(int, e)) for e in book] for book in books] == want
    got = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    assert got == {i: (c, min(e, 2 ** 63 - 1)) for i, (c, e) in enumerate(zip(codes, errors))}


def test_members_that_keep_their_entry_do_not_move(spark):
    table = spark.range(400).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 4 * 100, F.lit(0)).alias("vector"))
    books = [np.array([[x] for x in (0, 100, 200, 300)]), np.array([[0]] * 4)]
    assert np.concatenate(vector_codes.learn_codebooks(table, books)).tolist() == np.concatenate(books).tolist()
    judged = list(vector_codes._judge(books, "i2")([((0, 1, 5), np.array([100, 100, 300], "i2").tobytes())]))
    assert [(owner, moves, np.frombuffer(b, "i2").tolist()) for owner, (moves, b) in judged] == [
        ((0, 1, 5), False, [100, 100]), ((0, 3, 5), True, [300])]


def test_odd_rows_are_left_out_or_padded(spark):
    rows = [(1, [5, 5, 5]), (1, [5, 5, 5]), (2, [5]), (3, None), (None, [1]), (4, [1, None]), (5, [])]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, vector array<long>"))
    assert sorted(r.vec_id for r in coded.collect()) == [1, 1, 2, 5]
    assert [book.shape for book in books] == [(4, 1)] * 4
    none, books = vector_codes.compress(spark.createDataFrame([], "vec_id long, vector array<long>"))
    assert none.columns == ["vec_id", "code", "error"] and none.count() == 0 and books == []


def test_query_codes_every_embedding(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    rows = [(r.vec_id, [int(np.floor(1024 * float(x))) for x in r.embedding]) for r in table]
    codes, errors, books = plain_codes(rows, 4, 4, 256)
    label = {r.vec_id: r.label for r in table}
    by_label = {}
    for (i, _), error in zip(sorted(rows), errors):
        by_label[label[i]] = by_label.get(label[i], 0) + error
    got = {r.vec_id: r for r in queries.vector_code_errors(spark, sf001).collect()}
    assert len(got) == len(rows)
    for (i, _), code, error in zip(sorted(rows), codes, errors):
        assert (got[i].code, got[i].error, got[i].label_error) == (code, error, by_label[label[i]])
    assert {r.codebooks_sha256 for r in got.values()} == {vector_codes.codebooks_digest([np.array(b) for b in books])}
