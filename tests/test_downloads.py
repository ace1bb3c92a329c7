"""Live downloads with an in-process transport (no network)."""

import os
import tempfile

from pyspark.sql import functions as F

from motocat.plans import jobs

def fake_fetch(url):
    # Made-up host behaviour for the test: one host always fails, others
    # answer with the URL's bytes.
    if "logos" in url:
        return 503, b"", None
    return 200, url.encode("utf-8"), None


def test_download_assets_with_fake_transport(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = jobs.download_assets(spark, sf001, fetch=fake_fetch, out_dir=out, per_host=2,
                                 backoff_s=0.0)
    rows = table.collect()
    assert rows
    for r in rows:
        if "logos" in r.url:
            assert not r.ok and r.file is None and r.error
        else:
            assert r.ok and r.file.startswith(f"{r.page_id}_{r.pos}.")
    sample = next(r for r in rows if r.ok)
    with open(os.path.join(out, "files", str(sample.page_id), sample.file), "rb") as fh:
        assert fh.read() == sample.url.encode("utf-8")
    responses = spark.read.parquet(os.path.join(out, "responses"))
    assert responses.groupBy("url").count().where(F.col("count") > 1).count() == 0
    retried = responses.where(F.col("url").contains("logos")).select("attempts").distinct().collect()
    assert [r.attempts for r in retried] == [3]
