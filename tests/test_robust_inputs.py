"""Hand-written inputs with expected results: late arrivals, folder tables, odd JSON, odd HTML, empty slices."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from motocat.functions.columns import digits_price, parse_one_json
from motocat.functions.dom import Selector, scan
from motocat.operators import assets as A
from motocat.operators.elements import resolve
from motocat.plans import jobs
from motocat.plans.skew import split_hot_join
from motocat.session import work_dir
from motocat.sources.tables import SCHEMAS
from motocat.streaming import jobs as stream_jobs
from tests.conftest import data_root


def rows_of(df):
    return sorted(map(repr, df.collect()))


def write_tables(spark, root, **tables):
    """A folder of input tables; those not given are empty."""
    for name, schema in SCHEMAS.items():
        df = tables.get(name, [])
        df = spark.createDataFrame(df, schema) if isinstance(df, list) else df
        df.coalesce(2).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return str(root)


# -- streams and merges ------------------------------------------------------------

STREAMS = [stream_jobs.stream_capture_ingest, stream_jobs.stream_current_captures,
           stream_jobs.stream_capture_health_hourly, stream_jobs.stream_product_catalog]


@pytest.mark.parametrize("job", STREAMS, ids=lambda j: j.__name__)
def test_streams_read_a_table_that_is_a_folder(spark, sf001, tmp_path, job):
    for name in ("page_requests", "page_captures"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got = job(spark, str(tmp_path), out_dir=str(tmp_path / "folder"))
    want = job(spark, sf001, out_dir=str(tmp_path / "file"))
    assert got.count() > 0
    if job is not stream_jobs.stream_capture_ingest:
        assert rows_of(got) == rows_of(want)
    else:
        assert got.count() == want.count()


@pytest.mark.parametrize("first", ["received_at < '2026-03-15'", "received_at >= '2026-03-15'", "capture_id % 2 = 0"])
def test_upsert_does_not_depend_on_arrival_order(spark, sf001, tmp_path, first):
    captures = spark.read.parquet(f"{sf001}/page_captures.parquet")
    requests = spark.read.parquet(f"{sf001}/page_requests.parquet")
    late = requests.where("page_id % 3 = 0")
    root = write_tables(spark, tmp_path / "in", page_captures=captures.where(first), page_requests=requests.subtract(late))
    out = str(tmp_path / "out")
    stream_jobs.incremental_catalog_upsert(spark, root, out_dir=out)
    write_tables(spark, tmp_path / "in", page_captures=captures, page_requests=requests)
    got = stream_jobs.incremental_catalog_upsert(spark, root, out_dir=out)
    want = stream_jobs.incremental_catalog_upsert(spark, sf001, out_dir=str(tmp_path / "whole"))
    assert rows_of(got) == rows_of(want)
    versions = len(os.listdir(f"{out}/ledger"))
    stream_jobs.incremental_catalog_upsert(spark, root, out_dir=out)
    assert len(os.listdir(f"{out}/ledger")) == versions  # nothing new, nothing merged


# -- payloads -----------------------------------------------------------------------

@pytest.mark.parametrize("text, valid", [
    ('{"model":"a"}', True), (' {"a":1} ', True), ("null", True), ("[]", True), ('"x"', True), ("1", True),
    ('{"model":"a"} xyz', False), ('{"model":"a"}{"model":"b"}', False), ('{"base_price":1}]', False),
    ("1,2", False), ('1],[2', False), ('1,"w":2', False), ("", False), ("{bad", False)])
def test_json_is_one_value_and_nothing_else(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(parse_one_json("t").isNotNull()).first()
    assert row[0] == valid


def test_long_numbers_in_foreign_digits(spark):
    row = spark.createDataFrame([("١" * 40, "$1,2٣")], "a string, b string").select(
        digits_price("a"), digits_price("b")).first()
    assert row[0] == float("1" * 40) and row[1] == 123.0


# -- HTML ---------------------------------------------------------------------------

def texts(html, tag="div"):
    return [found[4] for found in scan(html, [Selector(tag)])]


def test_text_nodes_end_only_at_tags_and_comments():
    assert texts("<div>Peso <5 kg, a<5 &amp; b</div>") == [["Peso <5 kg, a<5 & b"]]
    assert texts("<div>a<!-- c -->b<b> d </b> e</div>") == [["a", "b", "d", "e"]]


def test_tags_inside_text_only_elements_are_text():
    html = "<div><textarea><a href=x>1 &lt; 2</a></textarea><script><a href=y></script><a href=z>t</a></div>"
    assert [found[2]["href"] for found in scan(html, [Selector("a")])] == ["z"]
    assert texts(html) == [["<a href=x>1 < 2</a>", "t"]]


def test_malformed_links_are_null():
    assert resolve("http://h.example/a/", "http://[bad") is None
    assert resolve("http://h.example/a/", "b?c=1") == "http://h.example/a/b?c=1"


# -- whole jobs over hand-written pages -----------------------------------------------

NOW = dt.datetime(2026, 2, 1)
HONDA = "https://www.honda.mx/cb650r"
TVS = "https://www.tvsmotor.com/apache"


def page(capture_id, url, task, html=None, images=None, links=None, payload=None):
    return (capture_id, url, task, NOW, NOW, None, html, images, links, payload)


SPEC_PAGES = [
    page(1, HONDA, "specs", "<div id='specsAcordion'><p>Peso <5 kg</p><i>649</i></div><div>x</div>"),
    page(2, TVS, "specs", "<div class='premium-specification-container'>A<div class='premium-specification-container'>B"
                          "</div></div>")]


def test_specifications_of_written_pages(spark, tmp_path):
    requests = [(i, p[1], None, "specs", NOW) for i, p in enumerate(SPEC_PAGES, 10)] + [(12, HONDA + "2", None, "specs", NOW)]
    root = write_tables(spark, tmp_path, page_requests=requests, page_captures=SPEC_PAGES)
    outer = SPEC_PAGES[1][6]
    inner = outer[outer.index("<div", 4):-len("</div>")]
    assert {(r.page_id, r.site, r.pos, r.value, r.text) for r in jobs.extract_specs(spark, root).collect()} == {
        (10, "honda", 1, "<div id='specsAcordion'><p>Peso <5 kg</p><i>649</i></div>", "Peso <5 kg 649"),
        (11, "tvs", 1, outer, "A B"), (11, "tvs", 2, inner, "B")}
    assert {tuple(r) for r in jobs.spec_text(spark, root).collect()} == {
        (10, "honda", 1, "Peso <5 kg 649"), (11, "tvs", 1, "A B"), (11, "tvs", 2, "B")}
    summary = {tuple(r[c] for c in ("site", "task", "status")): r[3] for r in jobs.status_summary(spark, root).collect()}
    assert summary == {("honda", "specs", "ok"): 1, ("honda", "specs", "missing_page"): 1, ("tvs", "specs", "ok"): 1}
    exported = {(r["table"], r.site): r.n_rows for r in jobs.catalog_export(spark, root, str(tmp_path / "out")).collect()}
    assert exported == {("page_specs", "honda"): 1, ("page_specs", "tvs"): 2, ("page_status", "honda"): 2,
                        ("page_status", "tvs"): 1}


CATALOG_JOBS = [jobs.extract_images, jobs.extract_specs, jobs.spec_text, jobs.asset_manifest, jobs.spec_documents,
                jobs.build_catalog, jobs.catalog_export, jobs.catalog_coverage, jobs.page_status, jobs.extract_products]


@pytest.mark.parametrize("task", ["images", "specs", "product", None])
def test_jobs_survive_tasks_without_pages(spark, tmp_path, task):
    small = data_root("sf0.001")
    requests = spark.read.parquet(f"{small}/page_requests.parquet").where(F.col("task") == F.lit(task))
    captures = spark.read.parquet(f"{small}/page_captures.parquet")
    root = write_tables(spark, tmp_path, page_requests=requests, page_captures=captures)
    folder = os.path.join(work_dir(spark).removeprefix("file:"), "motocat")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    for job in CATALOG_JOBS:
        assert job(spark, root).count() >= 0, job.__name__
    assert not [name for name in set(os.listdir(folder)) - before if name.startswith("staged_")]


def test_catalog_loads_the_captures_once(spark, sf001, tmp_path, monkeypatch):
    loads, load = [], jobs.P.load_pages
    monkeypatch.setattr(jobs.P, "load_pages", lambda *a, **k: loads.append(1) or load(*a, **k))
    jobs.build_catalog(spark, sf001, str(tmp_path))
    assert len(loads) == 1


# -- files and joins ------------------------------------------------------------------

def test_files_go_to_the_named_storage(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    rows = spark.createDataFrame([("d", "f.txt", "body")], "folder string, name string, content string")
    for root in (f"file://{tmp_path}/a", f"file:{tmp_path}/b", f"{tmp_path}/c"):
        A.write_files(rows, root, "folder", "name", "content")
    assert [(tmp_path / x / "d/f.txt").read_text() for x in "abc"] == ["body"] * 3
    with pytest.raises(Exception):
        A.write_files(rows, "nowhere://host/x", "folder", "name", "content")
    assert sorted(os.listdir(tmp_path)) == ["a", "b", "c"]


def test_hot_join_does_not_depend_on_row_order(spark):
    big = spark.createDataFrame([(i % 7, i) for i in range(500)], "k int, v int")
    small = spark.createDataFrame([(k, f"n{k}") for k in range(5)], "k int, name string")
    want = rows_of(big.join(small, "k", "left"))
    for order in (F.col("v"), -F.col("v"), F.hash("v")):
        assert rows_of(split_hot_join(big.orderBy(order), small, ["k"], "left", rows_per_split=10)) == want


def test_choosing_a_response_moves_no_repeated_body(spark, sf001):
    from motocat.sources.tables import read_table
    plan = A.distinct_responses(read_table(spark, sf001, "asset_responses"))._jdf.queryExecution().executedPlan().toString()
    exchange = next(line for line in plan.splitlines() if "Exchange" in line)
    assert "content" not in exchange and "body" in exchange
