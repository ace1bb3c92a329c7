"""New requests, recovered pages, the download backlog and published documents,
against the plain rules applied in Python to the tables that they build on."""

import re

import pytest
from pyspark.sql import functions as F

from motocat.functions.columns import parse_one_json
from motocat.operators.crawl import new_page_requests
from motocat.operators.pages import plain_url
from motocat.plans import jobs
from motocat.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _plain(url):
    url = re.sub(r"^https?://", "", url.strip(), flags=re.I)
    host = re.match(r"[^/?#]*", url)[0]
    return (host.lower() + url[len(host):]).rstrip("/")


def test_new_pages_are_requested_once(spark, tables):
    requests = read_table(spark, tables, "page_requests")
    profiles = read_table(spark, tables, "capture_profiles")
    rows = jobs.discover_new_pages(spark, tables).collect()
    known = {r.url for r in jobs.site_urls(spark, tables).collect()}
    asked = {r.url for r in requests.select("url").distinct().collect()}
    ids = {r.page_id for r in requests.select("page_id").distinct().collect()}
    wanted = {(p.site, p.task) for p in profiles.collect()}
    assert {r.url for r in rows} == known - asked
    pages = {(r.url, r.page_id, r.site, r.subsite) for r in rows}
    assert len(pages) == len({p[0] for p in pages}) == len({p[1] for p in pages})
    assert not ids & {p[1] for p in pages}
    assert sorted((r.url, r.task) for r in rows) == sorted(
        (url, task) for url, _, site, _ in pages for task in ["images", "specs", "product"]
        if task == "product" or (site, task) in wanted)
    # With the new rows among the requests, nothing is left to ask for.
    added = requests.select("page_id", "url").unionByName(
        spark.createDataFrame([(r.page_id, r.url) for r in rows], "page_id long, url string"))
    assert new_page_requests(jobs.site_urls(spark, tables), added, profiles, 3).count() == 0
    few = jobs.discover_new_pages(spark, tables, "moto").collect()
    assert {r.url for r in few} == {u for u in known - asked if "moto" in u}


def test_plain_urls(spark):
    # Made-up URLs.
    cases = {" HTTP://Shop.Example/A/?q=1/ \n": "shop.example/A/?q=1", "https://https://x/": "https://x",
             "Shop.Example?Q=B": "shop.example?Q=B", "http://": "", "///": "", " a.b// ": "a.b"}
    frame = spark.createDataFrame([(u,) for u in cases], "url string").select("url", plain_url(F.col("url")).alias("p"))
    assert {r.url: r.p for r in frame.collect()} == cases


def test_missing_pages_are_found_under_other_spellings(spark, tables):
    missing = jobs.load_pages(spark, tables).where("status = 'missing_page'").collect()
    captures = read_table(spark, tables, "page_captures").where("error is null").select(
        "url", "task", "captured_at", "capture_id").collect()
    current = {}
    for c in captures:
        current[c.url, c.task] = max(current.get((c.url, c.task), (c.captured_at, c.capture_id)),
                                     (c.captured_at, c.capture_id))
    spelled = {}
    for (url, task), (_, capture) in current.items():
        spelled.setdefault((_plain(url), task), []).append((url, capture))
    want = sorted((m.page_id, m.task, m.url, *found) for m in missing if _plain(m.url)
                  for found in spelled.get((_plain(m.url), m.task), []))
    assert sorted(map(tuple, jobs.recover_missing_pages(spark, tables).collect())) == want


def test_backlog_and_documents_follow_the_catalog(spark, tables):
    images = sorted(jobs.extract_images(spark, tables).select("page_id", "pos", "image_url").collect())
    specs = sorted(jobs.extract_specs(spark, tables).select("page_id", "pos", "value").collect())
    stored = {r.url: r for r in jobs.fetch_assets(spark, tables).drop("content").collect()}
    products = {r.page_id: r for r in jobs.extract_products(spark, tables).collect()}

    pages_of = {}
    for r in images:
        pages_of.setdefault(r.image_url, set()).add(r.page_id)
    want = {url: (len(pages), stored[url].status if url in stored else None, stored[url].attempts if url in stored else 0)
            for url, pages in pages_of.items() if url is not None and not (url in stored and stored[url].ok)}
    backlog = jobs.image_download_backlog(spark, tables).collect()
    assert {r.image_url: (r.n_pages, r.status, r.attempts) for r in backlog} == want and len(backlog) == len(want)

    documents = jobs.publish_product_documents(spark, tables).collect()
    requested = {r.page_id for r in read_table(spark, tables, "page_requests").select("page_id").collect()}
    assert sorted(d.page_id for d in documents) == sorted(requested)
    gallery, listed = {}, {}
    for r in images:
        if r.image_url in stored and stored[r.image_url].ok:
            gallery.setdefault(r.page_id, {})[r.image_url] = None
    for r in specs:
        listed.setdefault(r.page_id, []).append(r.value)
    for d in documents:
        assert d.images == list(gallery.get(d.page_id, {})) and d.specs == listed.get(d.page_id, [])
        record = products.get(d.page_id)
        for column in ["base_price", "net_price", "discount_amount", "model", "colors"]:
            assert d[column] == (record[column] if record else None)


def test_only_one_whole_json_value_is_read(spark):
    good = ['{"a":1}', "[1,2]", "null", '"x"', "3.5", "true", "{}", "[]", '{"a":[{"b":"]"}]}']
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1}]', "1,2", "1],[2", "1]", "", "]", '{"a":1},', "{", "1]}", '1,"v":2']
    frame = spark.createDataFrame([(t,) for t in good + bad], "t string")
    read = {r.t: r.json for r in frame.select("t", F.to_json(parse_one_json("t")).alias("json")).collect()}
    assert read == {**{t: t for t in good}, **{t: None for t in bad}}
