"""Hot-key split joins give the plain join's answer."""

import pytest
from pyspark.sql import functions as F

from motocat.operators import assets as A
from motocat.operators import monitoring as M
from motocat.operators import pages as P
from motocat.operators import monitoring_sql as MS
from motocat.plans import jobs
from motocat.plans.skew import hot_keys, split_hot_join
from motocat.sources.tables import read_table
from tests.helpers import assert_same, spark_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_equals_plain_join(spark, how):
    # Made-up rows: key "hot" holds most of the large side; "lone" has no partner.
    big = spark.createDataFrame([("hot", i) for i in range(50)] + [("cold", 1), ("lone", 2), (None, 3)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", "H1"), ("hot", "H2"), ("cold", "C"), (None, "N")],
                                  "k string, w string")
    assert spark_rows(split_hot_join(big, small, ["k"], how, rows_per_split=7)) == \
        spark_rows(big.join(small, ["k"], how))
    assert hot_keys(big, ["k"], 7).collect()[0]["_splits"] == 8


def test_manifest_with_split_logo(spark, sf001):
    pages = jobs._task_pages(spark, sf001, "images", ["images"]).where(F.col("status") == "ok")
    downloads = A.download_list(pages)
    fetched = A.fetch_assets(read_table(spark, sf001, "asset_responses"))
    assert hot_keys(downloads, ["url"], 20).count() > 0
    assert spark_rows(A.asset_manifest(downloads, fetched, rows_per_split=20)) == \
        spark_rows(A.asset_manifest(downloads, fetched))


def test_fulfilment_with_split_hot_url(spark, sf001, duck_sf001):
    latest = P.latest_requests(read_table(spark, sf001, "page_requests"))
    got = M.request_fulfilment_time(latest, read_table(spark, sf001, "page_captures"), rows_per_split=5)
    assert_same(got, duck_sf001, MS.REQUEST_FULFILMENT_TIME_SQL)
