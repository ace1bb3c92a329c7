"""Sinks: download files, specification documents and catalog tables."""

import os
import tempfile

from pyspark.sql import functions as F

from motocat.operators import assets as A
from motocat.operators import documents as S
from motocat.plans import jobs
from tests.helpers import spark_rows


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _files(root):
    found = set()
    for folder, _dirs, names in os.walk(root):
        for name in names:
            found.add(os.path.relpath(os.path.join(folder, name), root))
    return found


def test_manifest_names_golden(spark):
    # URLs and responses are made up for the test.
    downloads = spark.createDataFrame(
        [(7, 1, "https://h.example/a b.PNG?w=1"), (7, 2, "https://h.example/b.webp"),
         (7, 3, "https://h.example/c.gif"), (7, 4, "https://h.example/image_1024/"),
         (7, 5, "https://h.example/never-asked.png")],
        "page_id long, pos int, url string")
    responses = spark.createDataFrame(
        [("https://h.example/a b.PNG?w=1", 200, b"x", None), ("https://h.example/b.webp", 404, b"", None),
         ("https://h.example/c.gif", 200, b"y", None), ("https://h.example/image_1024/", 200, b"z", None)],
        "url string, status int, content binary, error string"
    ).withColumn("fetched_at", F.current_timestamp())
    fetched = A.fetch_assets(responses)
    got = sorted(spark_rows(A.asset_manifest(downloads, fetched), ["pos", "file", "ok"]))
    assert got == [(1, "7_1.png", True), (2, None, False), (3, "7_3.jpg", True), (4, "7_4.jpg", True),
                   (5, None, False)]


def test_asset_manifest_writes_each_ok_body_once(spark, sf001):
    out = _tmp()
    table = jobs.asset_manifest(spark, sf001, out)
    ok = {(str(r.page_id), r.file) for r in table.where("ok").collect()}
    files = _files(os.path.join(out, "files"))
    assert files == {os.path.join(p, f) for p, f in ok}
    sample = table.where("ok").orderBy("page_id", "pos").first()
    body = jobs.fetch_assets(spark, sf001).where(F.col("url") == sample.url).first().content
    with open(os.path.join(out, "files", str(sample.page_id), sample.file), "rb") as fh:
        assert fh.read() == bytes(body)
    jobs.asset_manifest(spark, sf001, out)
    assert _files(os.path.join(out, "files")) == files


def test_spec_document_names(spark):
    rows = spark.createDataFrame(
        [(1, "<div>a</div>", "Apache 200"), (6, "<div>b</div>", None), (8, "<div>c</div>", "RTR/160"),
         (9, "<div>d</div>", "Raider"), (10, "<div>e</div>", "Raider")],
        "page_id long, fragment string, model string")
    got = dict(spark_rows(S.spec_documents(rows, "TVS"), ["page_id", "path"]))
    assert got == {1: "TVS/TVS Apache 200.html", 6: "TVS/TVS 6.html", 8: "TVS/TVS RTR_160.html",
                   9: "TVS/TVS 9.html", 10: "TVS/TVS 10.html"}


def test_spec_documents_written_by_site(spark, sf001):
    out = _tmp()
    table = jobs.spec_documents(spark, sf001, out)
    rows = table.collect()
    assert rows
    for r in rows:
        with open(os.path.join(out, "files", "site=tvs", r.path), encoding="utf-8") as fh:
            assert fh.read() == r.content


def test_extract_images_is_the_union_of_site_rules(spark, sf001):
    allrows = jobs.extract_images(spark, sf001)
    per_site = {
        "vento": jobs.vento_images(spark, sf001), "italika": jobs.italika_images(spark, sf001),
        "honda": jobs.honda_images(spark, sf001), "yamaha": jobs.yamaha_images(spark, sf001),
        "ryder": jobs.ryder_images(spark, sf001), "zmoto": jobs.zmoto_images(spark, sf001),
        "auteco_tvs": jobs.auteco_images(spark, sf001),
    }
    for site, df in per_site.items():
        want = spark_rows(df, ["page_id", "pos", "image_url"])
        got = spark_rows(allrows.where(F.col("site") == site), ["page_id", "pos", "image_url"])
        assert got == want, site


def test_build_catalog_writes_every_table(spark, sf001):
    out = _tmp()
    status = jobs.build_catalog(spark, sf001, out)
    assert status.count() == jobs.load_pages(spark, sf001).count()
    for name in ("page_images", "page_specs", "products", "page_status"):
        assert spark.read.parquet(os.path.join(out, name)).count() > 0


def test_catalog_coverage_agrees_with_its_parts(spark, sf001):
    cov = {r.page_id: r for r in jobs.catalog_coverage(spark, sf001).collect()}
    requested = {r.page_id for r in jobs.load_pages(spark, sf001).select("page_id").distinct().collect()}
    assert set(cov) == requested
    n_images = dict(jobs.extract_images(spark, sf001).groupBy("page_id").count().collect())
    products = {r.page_id for r in jobs.product_records(spark, sf001).collect()}
    for pid, r in cov.items():
        assert r.n_images == n_images.get(pid, 0)
        assert r.has_product == (pid in products)
        assert r.complete == (r.images_status == r.specs_status == r.product_status == "ok"
                              and r.n_images > 0 and r.n_specs > 0 and r.has_product)
    assert any(r.complete for r in cov.values())


def test_catalog_sinks_remove_their_staging_folders(spark, sf001):
    from motocat.session import local_path, work_dir
    root = os.path.join(local_path(work_dir(spark)), "motocat")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    jobs.build_catalog(spark, sf001, _tmp())
    jobs.catalog_export(spark, sf001, _tmp())
    after = set(os.listdir(root))
    assert not [n for n in after - before if n.startswith("staged_")]


def test_file_names_stay_inside_the_folder(spark):
    # Made-up names that try to leave the output folder or break the write.
    out = _tmp()
    rows = spark.createDataFrame(
        [("../up", "../../x.html", "a"), ("ok", "nul\x00name.html", "b"), ("..", ".", "c")],
        "folder string, name string, body string")
    A.write_files(rows, out, "folder", "name", "body")
    found = _files(out)
    assert found == {os.path.join(".._up", ".._.._x.html"), os.path.join("ok", "nul_name.html"),
                     os.path.join("_", "_")}
