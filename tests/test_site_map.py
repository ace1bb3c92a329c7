"""Link closure of a deep site."""

import os
from datetime import datetime

from motocat.operators.crawl import ROUNDS_APART
from motocat.plans import jobs
from motocat.session import local_path, work_dir
from motocat.sources.tables import PAGE_CAPTURES
from tests.test_robust_inputs import write_tables


def test_deep_sites_keep_the_fewest_hops(spark, tmp_path):
    # An invented site: each page links to the next, back to the start and to another host.
    start, day = "https://a.example/0", datetime(2026, 3, 4)
    depth = 2 * ROUNDS_APART + 3
    captures = [{"capture_id": i, "url": f"https://a.example/{i}", "task": "map", "captured_at": day, "received_at": day,
                 "links": [f"https://a.example/{i + 1}", start, "https://b.example/1"]} for i in range(depth)]
    root = write_tables(spark, tmp_path,
                        crawl_starts=spark.createDataFrame([(start, None)], "start_url string, site string"),
                        page_captures=spark.createDataFrame(captures, PAGE_CAPTURES))
    folder = os.path.join(local_path(work_dir(spark)), "motocat")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    got = {(r.start_url, r.url): r.depth for r in jobs.site_map_closure(spark, root).collect()}
    assert got == {(start, f"https://a.example/{i}"): i for i in range(depth + 1)}
    left = set(os.listdir(folder)) - before
    assert len(left) == 1 and left.pop().startswith("site_map_closure-")
