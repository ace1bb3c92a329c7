"""Word token ids against the tokenizer library itself."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from motocat.llm import queries, word_bpe

# Invented pieces that join badly: marks to compose, ligatures, other white space, spelled-out special tokens.
PIECES = [*map(chr, range(256)), "<|endoftext|>", "<|startoftext|>", "é", "́", "　", "\x85", "'s", "ß",
          "İ", "Σ", "가", "\U0001f642", "ﬁ", "don't", "Hills,", "42nd", *[" "] * 60]


@pytest.fixture(scope="module")
def definition():
    return word_bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY))


@pytest.fixture(scope="module")
def library(definition):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


def _texts(n):
    draw = random.Random(7)
    return ["".join(draw.choices(PIECES, k=draw.randrange(80))) for _ in range(n)]


def test_ids_are_the_librarys_wherever_chunks_are_cut(definition, library, monkeypatch):
    texts = ["", " ", "x" * 5000, *_texts(2000)]
    texts.append(" ".join(texts[3:300]))
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for size in (8, 64, 512):
        monkeypatch.setattr(word_bpe, "CHUNK_BYTES", size)
        monkeypatch.setattr(word_bpe, "REMEMBERED_WORDS", size)
        got = word_bpe.WordEncoder(definition).encode(t.encode() for t in texts)
        assert [ids.tolist() for ids in got] == want


def test_same_passage_is_cut_alike_in_every_text(monkeypatch):
    monkeypatch.setattr(word_bpe, "CHUNK_BYTES", 32)
    monkeypatch.setattr(word_bpe, "CUT_AT_ONCE", 1000)
    passage = " ".join(f"word{i * i}" for i in range(500)).encode()
    alone, inside = word_bpe.cut_chunks(passage), word_bpe.cut_chunks(b"another beginning " + passage)
    assert len(alone) > 30 and b"".join(alone) == passage
    assert len(set(alone) - set(inside)) <= 2


def test_columns_encode_decode_and_take_nulls(spark, definition, library):
    texts = [None, "", *_texts(40)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = rows.withColumn("ids", word_bpe.encode(F.col("text"), definition))
    for row in rows.withColumn("back", word_bpe.decode(F.col("ids"), definition)).collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.back == library.decode(want, skip_special_tokens=False)


def test_query_digests_every_document(spark, sf001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = queries.word_token_digests(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest()
                   for t in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]
