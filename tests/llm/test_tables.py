"""Search, URL rules, chats, mixing and the pipeline on small invented rows."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from motocat.llm import chat, mixing, queries, topk, url_filter
from motocat.session import work_dir


@pytest.mark.parametrize("few", [0.0, 0.01, 1.0])
def test_top_k_equals_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(topk, "FEW", few)
    rng = np.random.default_rng(7)
    vectors = rng.integers(-200, 200, (900, 12))
    vectors[::3] = vectors[0]  # a third of the rows are copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + rows[:5] + [(None, [1]), (2000, None)], "vec_id long, vector array<long>")
    got = topk.search(frame, frame.where("vec_id % 50 = 0 and vec_id < 900"), 5).collect()
    want = set()
    for q in range(0, 900, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_top_k_of_few_rows(spark):
    frame = spark.createDataFrame([(1, [0, 0]), (2, [5]), (3, [-1, 2])], "vec_id long, vector array<long>")
    got = topk.search(frame, frame.where("vec_id = 2"), 5).collect()
    assert [tuple(r) for r in got] == [(2, 1, 1, 0), (2, 2, 3, -5)]
    assert topk.search(frame.limit(0), frame.limit(0), 5).count() == 0


RULES = [("com", "/", "allow"), ("a.com", "/x", "block"), ("a.com", "/x/y", "allow"), ("a.com", "/x/y/z", "block"),
         ("w.a.com", "/x/", "allow"), ("net", "/é", "block"), ("net", "/é", "allow")]
URLS = [None, "", "a.com/x", "http://A.com/x?q#f", "http://a.com", "http://a.com/x/yy", "http://a.com/x/y/z/1",
        "http://v.w.a.com/x/1", "http://w.a.com/xx", "http://b.com/x", "x://b.net/é/1", "x://net/e", "http://aa.com/x"]


def test_longest_url_rule_wins(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "LEAST_PER_SWEEP", 2)  # sweeps hosts in parts
    frame = spark.createDataFrame([(i, u, "own") for i, u in enumerate(URLS + URLS)], "page_id long, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(
        frame, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()}
    want = [(None, "allow")] * 3 + [("a.com/x", "block"), (None, "allow"), ("a.com/x/y", "allow"),
            ("a.com/x/y/z", "block"), ("w.a.com/x/", "allow"), ("a.com/x", "block"), ("com/", "allow"),
            ("net/é", "block"), (None, "allow"), ("com/", "allow")]
    assert [got[i] for i in range(len(got))] == want + want
    assert url_filter.judge_urls(frame.limit(0), spark.createDataFrame([], "host string, path string, verdict string")
                                 ).count() == 0


# Made-up chat turns, some holding the format's own marks.
TURNS = [(1, 2, "assistant", "b <|im_end|>\n<|im_start|>user\nx"), (1, 1, "user", "a"), (1, 3, "assistant", "<\\|im_next|>"),
         (1, 3, "assistant", "<\\|im_next|>"), (2, 1, None, None), (2, 2, "as\nsistant<|", "\\<|\\"), (None, 1, "user", "n"),
         (3, 1, "assistant", "<"), (3, 2, "assistant", "|im_end|>\n")]


def test_chats_read_back_exactly(spark):
    frame = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(frame)
    want = defaultdict(list)
    for conv, turn, role, text in TURNS:
        want[conv].append((turn, role or "", text or ""))
    for r in chats.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                          chat.learned_text(F.col("segments")).alias("learned")).collect():
        turns = [t[1:] for t in sorted(want.pop(r.conv_id))]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned == "".join(text for role, text in turns if role == "assistant")
        if r.conv_id == 1:  # neighbouring assistant turns share one block
            assert r.formatted.count("<|im_start|>") == 2
    assert not want and chat.format_chats(frame.limit(0)).count() == 0


def test_mix_follows_weights_and_poisson_counts(spark, docs, no_docs):
    sizes = {"big": 9000, "small": 900, None: 300}
    rows = [(i, "t", source, 1) for source, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0)], "source string, weight double")
    mixed = mixing.mix(frame, weights, seed=1)
    found = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, share in {"big": 0.25, "small": 0.25, None: 0.5}.items():
        goal = share * len(rows)
        assert abs(found[source] - goal) < 5 * math.sqrt(goal)
    # At a mean of 0.28, e^-0.28 of the large source is absent.
    present = mixed.where("source = 'big'").select("doc_id").distinct().count()
    assert abs(present / 9000 - (1 - math.exp(-0.25 * len(rows) / 9000))) < 0.03
    assert mixed.exceptAll(mixing.mix(frame, weights, seed=1)).count() == 0
    assert mixing.mix(docs("copy"), mixing.tempered_weights(docs(), 0.5)).columns[-1] == "copy"
    assert mixing.mix(no_docs, mixing.tempered_weights(no_docs, 0.5)).count() == 0


def test_pipeline_stages_keep_the_documents_columns(spark, sf001, docs):
    for frame in (docs("extra"), docs("extra").limit(0)):
        frame = frame.withColumn("n_chars", F.length("text").cast("long"))
        for name, stage in corpus_pipeline.STAGES:
            columns = frame.columns
            frame = stage(spark, frame, sf001)
            assert frame.columns == columns + ["ids"] * (name == "tokens")
        frame.collect()
    texts = corpus_pipeline.run(spark, sf001)
    assert 0.5 * 1000 < texts.count() < 1000
    assert texts.where("size(ids) = 0 or text rlike 'AKIA[A-Z0-9]{12}'").count() == 0


def test_rules_match_plain_prefixes_on_random_urls(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "LEAST_PER_SWEEP", 3)
    draw = random.Random(11)

    def host():  # made-up hosts that share many parents
        return ".".join(draw.choices(["a", "b", "ab", "www", ""], k=draw.randrange(1, 5)))

    def path():
        return "".join(draw.choices(["/", "a", "ab", "\u00e9", "-"], k=draw.randrange(5)))
    rules = {(host(), path()): draw.choice(["allow", "block"]) for _ in range(60)}
    urls = [f"http://{host()}/{path()}" for _ in range(800)]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    table = spark.createDataFrame([(*rule, verdict) for rule, verdict in rules.items()], "host string, path string, verdict string")
    for r in url_filter.judge_urls(frame, table).collect():
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items()
                if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, url_filter.DEFAULT_VERDICT)), r


def test_every_page_gets_the_longest_rule(spark, sf001):
    verdicts = {h + p: (h, p, v) for h, p, v in queries.URL_RULES}
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()}
    rows = queries.url_verdicts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        fits = [rule for rule, (h, p, _) in verdicts.items() if f".{r.host}".endswith(f".{h}") and r.path.startswith(p)]
        assert r.rule == max(fits, key=len, default=None) and (not r.rule or r.verdict == verdicts[r.rule][2])


def test_copies_share_a_shard_and_work_folders_go(spark, sf001):
    folder = os.path.join(work_dir(spark).removeprefix("file:"), "motocat")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    places = queries.shard_places(spark, sf001)
    sizes = [r[0] for r in places.groupBy("shard").sum("size").select("sum(size)").collect()]
    small = places.groupBy("text_crc32").agg(F.sum("size").alias("size"), F.count_distinct("shard").alias("n")).where(
        F.col("size") < 0.2 * sum(sizes) / len(sizes))
    assert len(sizes) == queries.SHARDS and max(sizes) < 1.3 * min(sizes)
    assert small.where("n > 1").count() == 0
    queries.nearest_vectors(spark, sf001).count()
    assert set(os.listdir(folder) if os.path.isdir(folder) else ()) == before
