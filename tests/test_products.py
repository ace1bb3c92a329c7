"""Product payload rules against a plain-Python statement of them, on every
product payload of the sf0.01 and odd-row tables, plus golden payloads."""

import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motocat.functions.columns import parse_one_json
from motocat.operators import products as PR
from motocat.plans import jobs
from tests import plain_payload as REF
from tests.helpers import spark_rows

FIELDS = ["base_price", "net_price", "discount_amount", "model", "colors"]


def _payloads(spark, root):
    pages = jobs._product_pages(spark, root).where(F.col("status") == "ok")
    return [(r.page_id, r.payload) for r in pages.select("page_id", "payload").collect()]


def _expected_records(payloads):
    out = []
    for pid, text in payloads:
        kind, rec, _ = REF.parse(text)
        if kind == "ok":
            out.append((pid, *[tuple(rec[f]) if isinstance(rec[f], list) else rec[f] for f in FIELDS]))
    return sorted(out, key=repr)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_product_records_match_plain_rules(spark, root):
    want = _expected_records(_payloads(spark, root))
    got = spark_rows(jobs.product_records(spark, root), ["page_id", *FIELDS])
    assert got == want and want


def test_coerce_payload_matches_plain_rules(spark, root):
    want = []
    for pid, text in _payloads(spark, root):
        if text is not None:
            want += [(pid, *row) for row in REF.coerce_rows(text)]
    got = spark_rows(jobs.coerce_payload(spark, root), ["page_id", "field", "raw", "value", "suspect"])
    assert got == sorted(want, key=repr) and want


def test_net_price_check(spark, root):
    recs = {r[0]: r for r in _expected_records(_payloads(spark, root))}
    suspect = {}
    for pid, text in _payloads(spark, root):
        if text is not None:
            suspect[pid] = any(row[3] for row in REF.coerce_rows(text))
    for r in jobs.net_price_check(spark, root).collect():
        base, net, disc = recs[r.page_id][1], recs[r.page_id][2], recs[r.page_id][3]
        expected = None if base is None else base - (disc or 0.0)
        assert r.net_price == net
        assert (r.expected_net is None and expected is None) or math.isclose(r.expected_net, expected)
        want_ok = None if net is None or expected is None else abs(net - expected) <= 0.005
        assert r.net_consistent == want_ok
        assert r.price_suspect == suspect.get(r.page_id, False)


# Golden payloads; each row is made up for the test.
GOLDEN = [
    ('{"base_price":"$45,999","discount_amount":2000,"net_price":43999}',
     "ok", (45999.0, 43999.0, 2000.0, None, None), False),
    ('{"base_price":"$ 8.499.000"}', "ok", (8499000.0, None, None, None, None), False),
    ('{"base_price":"$45,999.00"}', "ok", (4599900.0, None, None, None, None), True),
    ('{"discount_amount":"-500"}', "ok", (None, None, 500.0, None, None), True),
    ('{"base_price":45999.5}', "ok", (45999.5, None, None, None, None), False),
    ('{"base_price":true}', "ok", (1.0, None, None, None, None), False),
    ('{"base_price":"N/D"}', "ok", (None, None, None, None, None), False),
    ('{"colors":"Rojo, Negro,, "}', "ok", (None, None, None, None, ("Rojo", "Negro")), False),
    ('{"colors":""}', "ok", (None, None, None, None, ()), False),
    ("{}", "ok", (None,) * 5, False),
    ("null", "ok", (None,) * 5, False),
    ("  []  ", "ok", (None,) * 5, False),
    ('{"year":2025}', "ok", (None,) * 5, False),
    ("{bad", "bad_payload", None, None),
    ('{"model":150}', "bad_payload", None, None),
    ('{"colors":["Rojo",1]}', "bad_payload", None, None),
    ('{"model":"a","model":"b"}', "bad_payload", None, None),
    ('"texto"', "bad_payload", None, None),
    (None, "no_payload", None, None),
]


def test_golden_payloads(spark):
    rows = [(i, "product", "ok", text) for i, (text, *_rest) in enumerate(GOLDEN)]
    pages = spark.createDataFrame(rows, "page_id long, task string, status string, payload string")
    status = {r.page_id: r.status for r in PR.product_status(pages).collect()}
    recs = {r.page_id: r for r in PR.checked_records(pages).collect()}
    for i, (_text, want_status, want_rec, want_suspect) in enumerate(GOLDEN):
        assert status[i] == want_status, (i, _text)
        if want_rec is not None:
            r = recs[i]
            got = (r.base_price, r.net_price, r.discount_amount, r.model,
                   None if r.colors is None else tuple(r.colors))
            assert got == want_rec, (i, _text)
            assert r.price_suspect == want_suspect, (i, _text)
        else:
            assert i not in recs


def test_extract_products_joins_records_and_checks(spark, sf001):
    got = spark_rows(jobs.extract_products(spark, sf001))
    want = spark_rows(jobs.product_records(spark, sf001)
                      .join(jobs.net_price_check(spark, sf001).drop("net_price"), "page_id")
                      .select("page_id", *FIELDS, "price_suspect", "expected_net", "net_consistent"))
    assert got == want and want


# Generated payloads are made up; they mix the shapes a capture service
# returns: currency strings, numbers, booleans, lists, nesting and broken text.

PRICE_TEXT = st.sampled_from(["$45,999", "$ 8.499.000", "$45,999.00", "N/D", "-500", "", " 12 ", "١٢٣", "\U0001d7cf\U0001d7d0",
                              "1.5", "99,9", "abc"])
VALUE = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**12), st.floats(-1e9, 1e9, allow_nan=False),
              PRICE_TEXT, st.text(max_size=6)),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=3), inner, max_size=2)),
    max_leaves=4)
FIELD = st.sampled_from(["base_price", "net_price", "discount_amount", "model", "colors", "year"])
COLORS = st.one_of(st.lists(st.text(max_size=5), max_size=3), st.just("Rojo, Negro,, "), st.just(["Rojo", 1]))
PAYLOAD = st.one_of(
    st.dictionaries(FIELD, st.one_of(VALUE, COLORS), max_size=5).map(json.dumps),
    st.sampled_from(["{bad", '{"model":"a","model":"b"}', "null", "[]", "0", '""', "true", "[1]",
                     '  {"base_price":"$1"}  ', "texto"]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PAYLOAD, min_size=30, max_size=60))
def test_generated_payloads_follow_the_plain_rules(spark, payloads):
    rows = [(i, "product", "ok", p) for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "page_id long, task string, status string, payload string")
    got = {r.page_id: r for r in PR.checked_pages(pages).collect()}
    for i, text in enumerate(payloads):
        kind, rec, _ = REF.parse(text)
        r = got[i]
        assert r.status == {"ok": "ok", "bad": "bad_payload"}[kind], text
        if kind == "ok":
            for f in FIELDS:
                want = rec[f]
                have = r[f]
                if isinstance(want, float) and have is not None:
                    assert math.isclose(have, want, rel_tol=1e-12), (text, f)
                else:
                    assert (list(have) if isinstance(have, list) else have) == want, (text, f)


def test_each_payload_is_parsed_once(spark):
    pages = spark.createDataFrame([(1, "product", "ok", "{}")], "page_id long, task string, status string, payload string")

    def parses(frame):
        return frame._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
    once = parses(pages.select(parse_one_json("payload")))
    assert once > 0
    for read in (PR.product_records, PR.checked_records, PR.checked_pages, PR.product_status):
        assert parses(read(pages.where("page_id > 0"))) == once, read.__name__
