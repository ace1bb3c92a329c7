"""Streaming and incremental jobs: any batch split and any restart give the
batch answer."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from motocat.operators import monitoring_sql as MS
from motocat.operators import routing_sql as RS
from motocat.streaming import jobs as SJ
from motocat.streaming import jobs_sql as SS
from tests import plain_payload as REF
from tests.helpers import assert_same, spark_rows


@pytest.fixture(scope="module")
def split_root(sf001):
    """The sf0.01 captures cut into files by arrival time, plus a late file
    that re-delivers rows of the first one."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(sf001, "page_requests.parquet"), root)
    table = pq.read_table(os.path.join(sf001, "page_captures.parquet")).sort_by("received_at")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    names = ["page_captures.parquet", "page_captures-2.parquet", "page_captures-3.parquet"]
    for name, lo, hi in zip(names, cuts, cuts[1:]):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(root, name))
    pq.write_table(table.slice(0, 40), os.path.join(root, "page_captures-4.parquet"))
    return root


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_lands_each_capture_once_across_batches_and_restarts(spark, split_root, duck_sf001):
    out = _out()
    first = SJ.stream_capture_ingest(spark, split_root, out, files_per_trigger=1)
    assert_same(first, duck_sf001, SS.STREAM_CAPTURE_INGEST_SQL)
    again = SJ.stream_capture_ingest(spark, split_root, out, files_per_trigger=1)
    assert_same(again, duck_sf001, SS.STREAM_CAPTURE_INGEST_SQL)


def test_current_captures(spark, split_root, duck_sf001):
    out = _out()
    got = SJ.stream_current_captures(spark, split_root, out, files_per_trigger=1)
    sql = SS.STREAM_CURRENT_CAPTURES_SQL
    assert_same(got, duck_sf001, sql)
    assert_same(SJ.stream_current_captures(spark, split_root, out, files_per_trigger=2), duck_sf001, sql)


def test_health_hourly(spark, split_root, duck_sf001):
    out = _out()
    got = SJ.stream_capture_health_hourly(spark, split_root, out, files_per_trigger=1)
    assert_same(got, duck_sf001, SS.STREAM_CAPTURE_HEALTH_HOURLY_SQL)
    assert_same(SJ.stream_capture_health_hourly(spark, split_root, out), duck_sf001,
                SS.STREAM_CAPTURE_HEALTH_HOURLY_SQL)


def _expected_catalog(duck):
    latest = dict(duck.sql(f"SELECT page_id, url FROM ({RS.LATEST_REQUESTS_SQL}) WHERE task = 'product'").fetchall())
    rows = duck.sql("SELECT DISTINCT url, captured_at, capture_id, payload FROM page_captures "
                    "WHERE task = 'product' AND error IS NULL AND payload IS NOT NULL").fetchall()
    best = {}
    for url, at, cid, payload in rows:
        kind, rec, _ = REF.parse(payload)
        if kind != "ok":
            continue
        key = (at.replace(tzinfo=None), cid)
        if url not in best or key > best[url][0]:
            best[url] = (key, rec)
    out = []
    for pid, url in latest.items():
        if url in best:
            (at, cid), rec = best[url]
            colors = None if rec["colors"] is None else tuple(rec["colors"])
            out.append((pid, cid, at, rec["base_price"], rec["net_price"], rec["discount_amount"],
                        rec["model"], colors))
    return sorted(out, key=repr)


def test_product_catalog_stream_and_batches_agree(spark, split_root, sf001, duck_sf001):
    want = _expected_catalog(duck_sf001)
    assert want
    cols = SJ.CATALOG_COLUMNS
    out = _out()
    assert spark_rows(SJ.stream_product_catalog(spark, split_root, out, files_per_trigger=1), cols) == want
    assert spark_rows(SJ.stream_product_catalog(spark, split_root, out, files_per_trigger=1), cols) == want
    monthly = _out()
    assert spark_rows(SJ.incremental_catalog_upsert(spark, sf001, monthly, batch_days=30), cols) == want
    assert spark_rows(SJ.incremental_catalog_upsert(spark, sf001, monthly, batch_days=30), cols) == want
    assert spark_rows(SJ.incremental_catalog_upsert(spark, sf001, _out(), batch_days=45), cols) == want


def test_pages_requested_after_their_capture_find_it(spark, sf001, duck_sf001):
    root, out, monthly = tempfile.mkdtemp(prefix="run-", dir="/tmp"), _out(), _out()
    shutil.copy(os.path.join(sf001, "page_captures.parquet"), root)
    requests = pq.read_table(os.path.join(sf001, "page_requests.parquet"))
    for n in (requests.num_rows // 3, requests.num_rows):
        pq.write_table(requests.slice(0, n), os.path.join(root, "page_requests.parquet"))
        got = [spark_rows(job(spark, root, folder), SJ.CATALOG_COLUMNS)
               for job, folder in ((SJ.stream_product_catalog, out), (SJ.incremental_catalog_upsert, monthly))]
    assert got == [_expected_catalog(duck_sf001)] * 2
    assert len(os.listdir(os.path.join(monthly, "versions"))) == 1  # all windows merged in one write


def test_new_files_after_a_snapshot_are_folded_in(spark, sf001, duck_sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(sf001, "page_requests.parquet"), root)
    table = pq.read_table(os.path.join(sf001, "page_captures.parquet")).sort_by("received_at")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(root, "page_captures.parquet"))
    out_current, out_catalog, out_health = _out(), _out(), _out()
    SJ.stream_current_captures(spark, root, out_current).count()
    SJ.stream_product_catalog(spark, root, out_catalog).count()
    SJ.stream_capture_health_hourly(spark, root, out_health).count()
    pq.write_table(table.slice(half, table.num_rows - half), os.path.join(root, "page_captures-2.parquet"))
    sql = f"SELECT url, task, capture_id, captured_at FROM ({RS.CURRENT_CAPTURES_SQL})"
    assert_same(SJ.stream_current_captures(spark, root, out_current), duck_sf001, sql)
    assert_same(SJ.stream_capture_health_hourly(spark, root, out_health), duck_sf001, MS.CAPTURE_HEALTH_HOURLY_SQL)
    got = spark_rows(SJ.stream_product_catalog(spark, root, out_catalog), SJ.CATALOG_COLUMNS)
    assert got == _expected_catalog(duck_sf001)
    assert len(os.listdir(os.path.join(out_current, "snapshots"))) == 2


def test_streams_on_odd_rows(spark, odd, duck_odd):
    out = _out()
    assert_same(SJ.stream_capture_ingest(spark, odd, os.path.join(out, "ingest")), duck_odd,
                SS.STREAM_CAPTURE_INGEST_SQL)
    assert_same(SJ.stream_current_captures(spark, odd, os.path.join(out, "current")), duck_odd,
                SS.STREAM_CURRENT_CAPTURES_SQL)
    assert_same(SJ.stream_capture_health_hourly(spark, odd, os.path.join(out, "health")), duck_odd,
                SS.STREAM_CAPTURE_HEALTH_HOURLY_SQL)
    got = spark_rows(SJ.stream_product_catalog(spark, odd, os.path.join(out, "catalog")), SJ.CATALOG_COLUMNS)
    assert got == _expected_catalog(duck_odd)
