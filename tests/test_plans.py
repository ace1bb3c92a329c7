"""Plan checks: array and JSON rules stay in the JVM, and scans read only
the columns a job needs."""

import pytest

from motocat.plans import jobs
from motocat.plans.io import remove_own_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.vento_images, jobs.italika_images, jobs.honda_images, jobs.yamaha_images, jobs.auteco_images,
    jobs.harvest_images, jobs.product_records, jobs.coerce_payload, jobs.classify_site,
    jobs.image_list_changes, jobs.site_urls, jobs.capture_work_list, jobs.derive_subsite,
    jobs.late_captures, jobs.capture_error_summary, jobs.request_fulfilment_time, jobs.asset_retry_recoveries,
    jobs.image_url_reuse, jobs.image_host_heavy_hitters, jobs.capture_delay_quantiles,
], ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [
    jobs.vento_images, jobs.honda_images, jobs.auteco_candidates, jobs.filter_urls, jobs.product_records,
    jobs.late_captures, jobs.top_captured_urls,
], ids=lambda f: f.__name__)
def test_scans_skip_html(spark, sf001, job):
    scans = [line for line in _plan(job(spark, sf001)).splitlines() if "FileScan" in line]
    assert scans
    assert not any("html#" in line.split("]")[0] for line in scans), scans


def test_dom_rules_scan_each_page_once_without_shuffle_after(spark, sf001):
    plan = _plan(jobs.ryder_images(spark, sf001))
    assert plan.count("MapInArrow") == 1
    after = plan.split("MapInArrow")[0]
    assert "Exchange" not in after, plan


def test_links_cross_into_python_once(spark, sf001):
    plan = _plan(jobs.page_links(spark, sf001))
    assert sum(plan.count(node) for node in PYTHON_NODES) == 1, plan


def test_no_nested_loop_joins(spark, sf001):
    for job in (jobs.capture_work_list, jobs.capture_profile_gaps, jobs.site_urls, jobs.page_status,
                jobs.request_fulfilment_time, jobs.distinct_images_per_site_approx):
        plan = _plan(job(spark, sf001))
        assert "NestedLoop" not in plan and "Cartesian" not in plan, job.__name__


@pytest.mark.parametrize("job", [jobs.page_links, jobs.honda_specs], ids=lambda f: f.__name__)
def test_html_is_fetched_only_for_chosen_captures(spark, sf001, job):
    lines = _plan(job(spark, sf001)).splitlines()
    found = [i for i, line in enumerate(lines) if "html#" in line and "FileScan" in line]
    assert len(found) == 1
    # From the scan up to the join with the chosen ids, HTML is neither sorted nor aggregated.
    above = lines[:found[0]][::-1]
    passed = next(i for i, line in enumerate(above) if "ShuffledHashJoin" in line and "LeftSemi" in line)
    assert not [line for line in above[:passed] if "html#" in line and ("Sort" in line or "Aggregate" in line)]


def test_image_jobs_keep_html_of_two_sites(spark, sf001):
    made = []
    pages = jobs.stage_pages(spark, sf001, "images", ["images", "html"], made)
    assert {r.site for r in pages.where("html is not null").select("site").distinct().collect()} == {"ryder", "zmoto"}
    for path in made:
        remove_own_folder(spark, path)
