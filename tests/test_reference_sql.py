"""Every exactly specified query against its reference SQL in DuckDB, on the
sf0.01 tables and on the small tables with nulls and repeated rows."""

import pytest

from motocat.operators import assets_sql as AS
from motocat.operators import crawl_sql as CS
from motocat.operators import images_sql as IS
from motocat.operators import monitoring_sql as MS
from motocat.operators import routing_sql as RS
from motocat.plans import jobs
from tests.helpers import assert_same

CASES = [
    (jobs.load_pages, RS.LOAD_PAGES_SQL),
    (jobs.classify_site, RS.CLASSIFY_SITE_SQL),
    (jobs.derive_subsite, RS.DERIVE_SUBSITE_SQL),
    (jobs.dedupe_captures, RS.DEDUPE_CAPTURES_SQL),
    (jobs.capture_work_list, RS.CAPTURE_WORK_LIST_SQL),
    (jobs.capture_profile_gaps, RS.CAPTURE_PROFILE_GAPS_SQL),
    (jobs.validate_requests, RS.VALIDATE_REQUESTS_SQL),
    (jobs.resume_capture_backlog, MS.RESUME_CAPTURE_BACKLOG_SQL),
    (jobs.harvest_images, IS.HARVEST_IMAGES_SQL),
    (jobs.img_attribute_urls, IS.IMG_ATTRIBUTE_URLS_SQL),
    (jobs.srcset_urls, IS.SRCSET_URLS_SQL),
    (jobs.css_urls, IS.CSS_URLS_SQL),
    (jobs.vento_gallery_base, IS.VENTO_GALLERY_BASE_SQL),
    (jobs.numbered_urls, IS.NUMBERED_URLS_SQL),
    (jobs.vento_images, IS.VENTO_IMAGES_SQL),
    (jobs.italika_images, IS.ITALIKA_IMAGES_SQL),
    (jobs.honda_gallery, IS.HONDA_GALLERY_SQL),
    (jobs.honda_color_images, IS.HONDA_COLOR_IMAGES_SQL),
    (jobs.honda_images, IS.HONDA_IMAGES_SQL),
    (jobs.yamaha_images, IS.YAMAHA_IMAGES_SQL),
    (jobs.auteco_candidates, IS.AUTECO_CANDIDATES_SQL),
    (jobs.auteco_images, IS.AUTECO_IMAGES_SQL),
    (jobs.filter_urls, IS.FILTER_URLS_SQL),
    (jobs.vento_specs, IS.VENTO_SPECS_SQL),
    (jobs.site_urls, CS.SITE_URLS_SQL),
    (jobs.site_map_closure, CS.SITE_MAP_CLOSURE_SQL),
    (jobs.fetch_assets, AS.FETCH_ASSETS_SQL),
    (jobs.asset_manifest, AS.ASSET_MANIFEST_SQL),
    (jobs.broken_image_links, AS.BROKEN_IMAGE_LINKS_SQL),
    (jobs.asset_bytes_by_host, AS.ASSET_BYTES_BY_HOST_SQL),
    (jobs.asset_retry_recoveries, AS.ASSET_RETRY_RECOVERIES_SQL),
    (jobs.image_url_reuse, MS.IMAGE_URL_REUSE_SQL),
    (jobs.image_list_changes, MS.IMAGE_LIST_CHANGES_SQL),
    (jobs.late_captures, MS.LATE_CAPTURES_SQL),
    (jobs.capture_error_summary, MS.CAPTURE_ERROR_SUMMARY_SQL),
    (jobs.capture_outages, MS.CAPTURE_OUTAGES_SQL),
    (jobs.top_captured_urls, MS.TOP_CAPTURED_URLS_SQL),
    (jobs.refresh_candidates, MS.REFRESH_CANDIDATES_SQL),
    (jobs.request_fulfilment_time, MS.REQUEST_FULFILMENT_TIME_SQL),
]

IDS = [fn.__name__ for fn, _ in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, duck_sf001, fn, sql):
    n = assert_same(fn(spark, sf001), duck_sf001, sql)
    assert n > 0


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, fn, sql):
    assert_same(fn(spark, odd), duck_odd, sql)
