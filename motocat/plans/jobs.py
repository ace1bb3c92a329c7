"""Catalog jobs over a folder of input tables.

Every function takes a SparkSession and the folder holding the input tables
(``page_requests``, ``page_captures``, ``asset_responses``,
``capture_profiles``, ``crawl_starts``, one Parquet each) and returns the
job's result as a DataFrame.  Jobs that are sinks write their tables under the
session's work folder (see ``motocat.session.work_dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motocat.functions.sequence import hour_bucket, with_previous
from motocat.operators import assets as A
from motocat.operators import catalog as CT
from motocat.operators import crawl as C
from motocat.operators import documents as S
from motocat.operators import downloads as D
from motocat.operators import elements as E
from motocat.operators import harvest as H
from motocat.operators import images as I
from motocat.operators import monitoring as M
from motocat.operators import pages as P
from motocat.operators import products as PR
from motocat.operators import routing as R
from motocat.plans.io import remove_own_folder, write_and_read, write_table
from motocat.session import job_dir
from motocat.sources.tables import ARRIVAL, AsOf, read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# -- routing and page loading -------------------------------------------------

def classified_requests(spark: SparkSession, root: str) -> DataFrame:
    """Latest request of every page task with its sub-site and site."""
    return R.classify_site(P.latest_requests(_t(spark, root, "page_requests")))


def classify_site(spark: SparkSession, root: str) -> DataFrame:
    """Site label of every requested page task (null when no rule matches)."""
    return classified_requests(spark, root).select("page_id", "task", "url", "eff_subsite", "site")


def derive_subsite(spark: SparkSession, root: str) -> DataFrame:
    """Auteco sub-site implied by the text of each distinct requested URL."""
    return R.derive_subsite(_t(spark, root, "page_requests"))


def load_pages(spark: SparkSession, root: str) -> DataFrame:
    """Requested page tasks joined to their current capture; written as the
    pages table keyed by (page_id, task)."""
    # Re-delivered copies are identical and fold inside the current-capture
    # aggregate, so no separate de-duplication shuffle is needed.
    pages = P.load_pages(_t(spark, root, "page_requests"), _t(spark, root, "page_captures"))
    return write_and_read(spark, pages, job_dir(spark, "pages", scope=root), sort_by=["page_id", "task"])


def dedupe_captures(spark: SparkSession, root: str) -> DataFrame:
    """The clean captures table: every capture exactly once."""
    clean = P.dedupe_captures(_t(spark, root, "page_captures"))
    return write_and_read(spark, clean, job_dir(spark, "clean_captures", scope=root), sort_by=["capture_id"])


def capture_work_list(spark: SparkSession, root: str) -> DataFrame:
    """Capture formats, wait and actions for every routable request."""
    return R.capture_work_list(classified_requests(spark, root), _t(spark, root, "capture_profiles"))


def capture_profile_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Routed (site, task) pairs that no capture profile covers."""
    return R.capture_profile_gaps(classified_requests(spark, root), _t(spark, root, "capture_profiles"))


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of request rows that cannot be routed or captured.

    Passing rows go to a clean requests table beside the quarantine."""
    passing, failing = R.validate_requests(_t(spark, root, "page_requests"))
    base = job_dir(spark, "validate_requests", scope=root)
    write_table(passing, f"{base}/clean")
    return write_and_read(spark, failing, f"{base}/quarantine")


def quarantine_bad_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures that cannot feed extraction, with one reason each.

    Passing captures are written to a clean table beside the quarantine."""
    passing, failing = P.quarantine_bad_captures(_t(spark, root, "page_captures"))
    base = job_dir(spark, "quarantine_bad_captures", scope=root)
    write_table(passing, f"{base}/clean")
    return write_and_read(spark, failing, f"{base}/quarantine")


# -- image rules -------------------------------------------------------------------


def _site_pages(spark, root, task, sites, content):
    return I.site_pages(_t(spark, root, "page_requests"), _t(spark, root, "page_captures"),
                        task, sites, content)


def _task_pages(spark, root, task, content):
    """load_pages restricted to one task; the filter reaches both scans."""
    req = _t(spark, root, "page_requests").where(F.col("task") == task)
    cap = _t(spark, root, "page_captures").where(F.col("task") == task)
    if task == "images" and "html" in content:
        cap = CT.needed_html(cap, CT.HTML_IMAGE_SITES)
    return P.load_pages(req, cap, content)


def vento_gallery_base(spark: SparkSession, root: str) -> DataFrame:
    """Gallery base URL of each Vento page (null without a -01.jpg image)."""
    return I.vento_gallery_base(_site_pages(spark, root, "images", ["vento"], ["images"]))


def numbered_urls(spark: SparkSession, root: str) -> DataFrame:
    """The nineteen numbered gallery URLs of each Vento gallery base."""
    return I.numbered_urls(vento_gallery_base(spark, root))


def vento_images(spark: SparkSession, root: str) -> DataFrame:
    """Vento image list: observed images sharing the base, then the numbered URLs."""
    pages = _site_pages(spark, root, "images", ["vento"], ["images"])
    return I.explode_items(pages.select("page_id", I.vento_items(F.col("images")).alias("items")),
                           ["page_id"])


def italika_images(spark: SparkSession, root: str) -> DataFrame:
    """Italika images whose URL carries a width parameter."""
    pages = _site_pages(spark, root, "images", ["italika"], ["images"])
    return I.url_rows(pages, F.filter("images", lambda u: u.contains(I.ITALIKA_KEYWORD)))


def honda_gallery(spark: SparkSession, root: str) -> DataFrame:
    """Full-size Honda gallery images, thumbnails dropped."""
    pages = _site_pages(spark, root, "images", ["honda"], ["images"])
    return I.url_rows(pages, I.honda_gallery_urls(F.col("images")))


def honda_color_images(spark: SparkSession, root: str) -> DataFrame:
    """Honda colour thumbnails rewritten to full-size PNG URLs."""
    pages = _site_pages(spark, root, "images", ["honda"], ["images"])
    return I.url_rows(pages, I.honda_color_urls(F.col("images")))


def honda_images(spark: SparkSession, root: str) -> DataFrame:
    """Honda image list: gallery images, then rewritten colour images."""
    pages = _site_pages(spark, root, "images", ["honda"], ["images"])
    return I.explode_items(pages.select("page_id", I.honda_items(F.col("images")).alias("items")),
                           ["page_id"])


def yamaha_images(spark: SparkSession, root: str) -> DataFrame:
    """Yamaha images containing the page URL's last path segment."""
    pages = _site_pages(spark, root, "images", ["yamaha"], ["images"])
    return I.url_rows(pages, F.filter("images", lambda u: u.contains(F.substring_index("url", "/", -1))))


def auteco_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Seven gallery candidate URLs of each Auteco TVS page."""
    return I.auteco_candidates(_site_pages(spark, root, "images", ["auteco_tvs"], ["images"]))


def auteco_images(spark: SparkSession, root: str) -> DataFrame:
    """Auteco gallery candidates checked against stored host responses."""
    return I.auteco_images(auteco_candidates(spark, root), _t(spark, root, "asset_responses"))


def filter_urls(spark: SparkSession, root: str, keyword: str = I.DEFAULT_URL_KEYWORD) -> DataFrame:
    """Listed images containing a keyword (default width=800), at their position."""
    pages = _task_pages(spark, root, "images", ["images"]).where(F.col("images").isNotNull())
    return I.filter_urls(pages, keyword)


def vento_specs(spark: SparkSession, root: str) -> DataFrame:
    """Vento technical sheet link, or all links as fallback."""
    pages = _site_pages(spark, root, "specs", ["vento"], ["links"])
    return I.explode_items(pages.select("page_id", I.vento_spec_items(F.col("links")).alias("items")),
                           ["page_id"], fields=["value", "kind"])


# -- raw HTML harvest ------------------------------------------------------------------

def _html_pages(spark, root):
    return (P.load_pages(_t(spark, root, "page_requests"), _t(spark, root, "page_captures"), ["html"])
            .where(F.col("html").isNotNull()))


def harvest_images(spark: SparkSession, root: str) -> DataFrame:
    """Distinct image URLs written in each captured page's HTML, in order."""
    return H.rows(_html_pages(spark, root), H.harvest_images(F.col("html")), "image_url")


def img_attribute_urls(spark: SparkSession, root: str) -> DataFrame:
    """One URL per image tag: its last quoted source-like attribute."""
    return H.rows(_html_pages(spark, root), H.img_attribute_urls(F.col("html")), "url")


def srcset_urls(spark: SparkSession, root: str) -> DataFrame:
    """Candidate URLs of every srcset attribute."""
    return H.rows(_html_pages(spark, root), H.srcset_urls(F.col("html")), "url")


def css_urls(spark: SparkSession, root: str) -> DataFrame:
    """Image-like URLs inside CSS url() calls."""
    return H.rows(_html_pages(spark, root), H.css_urls(F.col("html")), "url")


# -- product records -----------------------------------------------------------------


def _product_pages(spark, root):
    return _task_pages(spark, root, "product", ["payload"])


def coerce_payload(spark: SparkSession, root: str) -> DataFrame:
    """Digits of every price string in product payloads, with a lost-mark flag."""
    return PR.coerce_payload(_product_pages(spark, root).where(F.col("status") == "ok"))


def _current_records(spark, root):
    return PR.product_records(_product_pages(spark, root).where(F.col("status") == "ok"))


def product_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed product records of accepted payloads.

    Rejected payloads are written as ``bad_payload`` status rows beside them;
    a bad payload never fails the job."""
    status = PR.product_status(_product_pages(spark, root)).where(F.col("status") == "bad_payload")
    write_table(status, job_dir(spark, "product_records", scope=root) + "/rejected")
    return _current_records(spark, root)


def net_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Net price against base minus discount, and the suspect-text flag."""
    recs = PR.checked_records(_product_pages(spark, root).where(F.col("status") == "ok"))
    return recs.select("page_id", "net_price", "expected_net", "net_consistent", "price_suspect")


def extract_products(spark: SparkSession, root: str, pages: DataFrame | None = None) -> DataFrame:
    """The products table: checked records; pages without one get status rows.

    ``pages`` are loaded product pages, when a caller has them."""
    base = job_dir(spark, "products", scope=root)
    # Pages are loaded and payloads parsed once; statuses and records are
    # both cut from that staged table.
    staged = job_dir(spark, "staged_product_pages", fresh=True)
    pages = _product_pages(spark, root) if pages is None else pages
    checked = write_and_read(spark, PR.checked_pages(pages), staged, sort_by=["page_id"])
    write_table(checked.where(F.col("status") != "ok").select("page_id", "task", "status"), f"{base}/status")
    recs = checked.where(F.col("status") == "ok").select(*PR.CHECKED_COLUMNS)
    products = write_and_read(spark, recs, f"{base}/products", sort_by=["page_id"])
    remove_own_folder(spark, staged)
    return products


def _price_history(spark, root):
    caps = (_t(spark, root, "page_captures")
            .where((F.col("task") == "product") & F.col("error").isNull() & F.col("payload").isNotNull()))
    recs = PR.with_record(caps).where(F.col("rec.accepted"))
    # Copies of a capture are identical: drop them after projecting to the
    # narrow columns, so the de-duplication shuffle carries no payload text.
    return (recs.select("capture_id", "url", "captured_at",
                        *[F.col(f"rec.{f}").alias(f) for f in PR.PRICE_FIELDS])
            .dropDuplicates(["capture_id"]))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Parsed prices of every successful product capture over time."""
    return _price_history(spark, root)


def _with_previous_price(spark, root):
    hist = _price_history(spark, root).select("url", "capture_id", "captured_at", "net_price")
    return with_previous(hist, ["url"], ["captured_at", "capture_id"], ["net_price"],
                         hour_bucket(F.col("captured_at")))


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Captures whose net price differs from the URL's previous capture."""
    return (_with_previous_price(spark, root)
            .where(F.col("prev").isNotNull()
                   & ~F.col("prev.net_price").eqNullSafe(F.col("net_price")))
            .select("url", "capture_id", "captured_at",
                    F.col("prev.net_price").alias("prev_net_price"), "net_price"))


def price_periods(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each URL showed each net price."""
    return PR.price_periods(_with_previous_price(spark, root))


def model_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Net-price range per normalised model name over current records."""
    return PR.model_price_summary(_current_records(spark, root))


def color_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Number of product pages offering each colour, per site."""
    req = _t(spark, root, "page_requests").where(F.col("task") == "product")
    sites = R.classify_site(P.latest_requests(req)).select("page_id", "site")
    recs = _current_records(spark, root)
    return PR.color_catalog(recs.join(sites, "page_id"))


# -- DOM rules -----------------------------------------------------------------------

def _dom_pages(spark, root, task, site, content=("html",)):
    return _site_pages(spark, root, task, [site], list(content)).where(F.col("html").isNotNull())


def page_elements(spark: SparkSession, root: str) -> DataFrame:
    """Links, images, headings and inputs of every captured page, in document order."""
    return E.page_elements(_html_pages(spark, root), E.DEFAULT_SELECTORS)


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Anchors of every captured page, resolved against the page URL."""
    return E.page_links(_html_pages(spark, root))


def honda_specs(spark: SparkSession, root: str) -> DataFrame:
    """First div with id specsAcordion of each Honda specification page."""
    return E.honda_specs(_dom_pages(spark, root, "specs", "honda"))


def italika_specs(spark: SparkSession, root: str) -> DataFrame:
    """First bikes-specs div of each Italika specification page."""
    return E.italika_specs(_dom_pages(spark, root, "specs", "italika"))


def tvs_specs(spark: SparkSession, root: str) -> DataFrame:
    """Every TVS specification container, nested ones included."""
    return E.tvs_specs(_dom_pages(spark, root, "specs", "tvs"))


def yamaha_specs(spark: SparkSession, root: str) -> DataFrame:
    """First sheet link of each Yamaha specification page."""
    return E.yamaha_specs(_dom_pages(spark, root, "specs", "yamaha"))


def spec_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain text of every HTML specification fragment.

    Specification pages are staged once; each site's rule reads its own
    partition.
    """
    made: list[str] = []
    staged = stage_pages(spark, root, "specs", ["html"], made).where(
        (F.col("status") == "ok") & F.col("html").isNotNull())

    def of(site):
        return staged.where(F.col("site") == site)
    honda = E.honda_specs(of("honda")).select("page_id", F.lit("honda").alias("site"),
                                                F.lit(1).alias("pos"), "text")
    italika = E.italika_specs(of("italika")).select("page_id", F.lit("italika").alias("site"),
                                                    F.lit(1).alias("pos"), "text")
    tvs = E.tvs_specs(of("tvs")).select("page_id", F.lit("tvs").alias("site"), "pos", "text")
    return _finished(spark, honda.unionByName(italika).unionByName(tvs), "spec_text", made)


def ryder_variants(spark: SparkSession, root: str) -> DataFrame:
    """Colour and variant id pairs of each Ryder page."""
    return E.ryder_variants(_dom_pages(spark, root, "images", "ryder"))


def ryder_images(spark: SparkSession, root: str) -> DataFrame:
    """Ryder image list: templated variant URLs, then 1024-pixel images."""
    return E.ryder_images(_dom_pages(spark, root, "images", "ryder", ("html", "images")))


def zmoto_images(spark: SparkSession, root: str) -> DataFrame:
    """The fixed Zmoto image once per colour-variant input."""
    return E.zmoto_images(_dom_pages(spark, root, "images", "zmoto"))


def spec_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """First TVS specification fragment of each page as a named HTML document.

    Documents are written under ``out_dir`` (default: the job folder), in a
    folder per site, and the table of (page_id, path, content) is returned.
    """
    firsts = tvs_specs(spark, root).where(F.col("pos") == 1).select("page_id", "fragment")
    models = _current_records(spark, root).select("page_id", "model")
    docs = S.spec_documents(firsts.join(models, "page_id", "left"), site_label="TVS")
    base = out_dir or job_dir(spark, "spec_documents", scope=root)
    table = write_and_read(spark, docs.withColumn("site", F.lit("tvs")), f"{base}/table",
                           partition_by=["site"])
    A.write_files(table.select(F.concat(F.lit("site="), F.col("site"), F.lit("/"),
                                        F.col("folder")).alias("dir"),
                               "name", "content"),
                  f"{base}/files", "dir", "name", "content", nested=True)
    return table.select("page_id", "path", "content")


# -- assets ---------------------------------------------------------------------------

def fetch_assets(spark: SparkSession, root: str) -> DataFrame:
    """Each URL's stored host response, classified; persisted so retries reuse it."""
    fetched = A.fetch_assets(_t(spark, root, "asset_responses"))
    return write_and_read(spark, fetched, job_dir(spark, "fetch_assets", scope=root), sort_by=["url"])


def _staged_assets(spark, root, made):
    """``fetch_assets`` in a folder of this run, which other jobs do not rewrite."""
    made.append(job_dir(spark, "staged_assets", fresh=True))
    return write_and_read(spark, A.fetch_assets(_t(spark, root, "asset_responses")), made[-1], sort_by=["url"])


def _manifest(spark, root, made):
    # The download list is the large side of a hot-key split join, which
    # reads it twice (to count keys, then to join), so it comes from a
    # written table rather than from loading the captures twice.
    pages = stage_pages(spark, root, "images", ["images"], made).where(F.col("status") == "ok")
    fetched = _staged_assets(spark, root, made)
    return A.asset_manifest(A.download_list(pages), fetched), fetched


def asset_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Download file names per listed image; ok bodies written per page."""
    made: list[str] = []
    manifest, fetched = _manifest(spark, root, made)
    base = out_dir or job_dir(spark, "asset_manifest", scope=root)
    table = write_and_read(spark, manifest, f"{base}/manifest", sort_by=["page_id", "pos"])
    A.write_files(A.manifest_bodies(table, fetched), f"{base}/files", "page_id", "file", "content")
    _remove(spark, made)
    return table.select("page_id", "pos", "url", "file", "ok", "error")


def broken_image_links(spark: SparkSession, root: str) -> DataFrame:
    """Listed images whose stored response shows they cannot be downloaded."""
    made: list[str] = []
    manifest, fetched = _manifest(spark, root, made)
    made.append(job_dir(spark, "staged_manifest", fresh=True))
    manifest = write_and_read(spark, manifest, made[-1])
    return _finished(spark, A.broken_image_links(manifest, fetched), "broken_image_links", made)


def asset_bytes_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Downloadable bytes and failures per image host."""
    return A.asset_bytes_by_host(A.fetch_assets(_t(spark, root, "asset_responses")))


def asset_retry_recoveries(spark: SparkSession, root: str) -> DataFrame:
    """URLs whose first response failed and a later one succeeded."""
    return A.asset_retry_recoveries(_t(spark, root, "asset_responses"))


# -- capture and request health ----------------------------------------------------------

def late_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures that arrived more than a day after rendering."""
    return M.late_captures(_t(spark, root, "page_captures"))


def capture_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed captures per host and error text."""
    return M.capture_error_summary(_t(spark, root, "page_captures"))


def top_captured_urls(spark: SparkSession, root: str) -> DataFrame:
    """The ten most captured URLs."""
    return M.top_captured_urls(_t(spark, root, "page_captures"))


def capture_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of capture delay per host."""
    return M.capture_delay_quantiles(_t(spark, root, "page_captures"))


def image_host_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Image hosts above 1% of all listed images, from a frequent-items sketch."""
    return M.image_host_heavy_hitters(_t(spark, root, "page_captures"))


def distinct_images_per_site_approx(spark: SparkSession, root: str) -> DataFrame:
    """Pages and approximate distinct image URLs per site."""
    pages = R.classify_site(_task_pages(spark, root, "images", ["images"]))
    return M.distinct_images_per_site(pages)


def image_url_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Image URLs listed by two or more pages."""
    return M.image_url_reuse(_task_pages(spark, root, "images", ["images"]))


def capture_outages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of hours in which a host gave no successful capture."""
    return M.capture_outages(_t(spark, root, "page_captures"))


def image_list_changes(spark: SparkSession, root: str) -> DataFrame:
    """Image captures whose listed set changed from the URL's previous capture."""
    return M.image_list_changes(_t(spark, root, "page_captures"))


def refresh_candidates(spark: SparkSession, root: str, max_age_days: int = 30,
                       as_of_micros: int | None = None) -> DataFrame:
    """Page tasks whose current capture is older than ``max_age_days``; written
    as the next capture work list."""
    if as_of_micros is None:
        # One scalar: the newest capture time, the default reference instant.
        as_of_micros = (_t(spark, root, "page_captures")
                        .agg(F.max(F.unix_micros("captured_at"))).first()[0])
    pages = P.load_pages(_t(spark, root, "page_requests"), _t(spark, root, "page_captures"), [])
    stale = M.refresh_candidates(pages, as_of_micros if as_of_micros is not None else 0, max_age_days)
    return write_and_read(spark, stale, job_dir(spark, "refresh_candidates", scope=root), sort_by=["page_id", "task"])


def request_fulfilment_time(spark: SparkSession, root: str) -> DataFrame:
    """Wait from each page task's latest request to its first capture after it."""
    latest = P.latest_requests(_t(spark, root, "page_requests"))
    return M.request_fulfilment_time(latest, _t(spark, root, "page_captures"))


def resume_capture_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Work-list requests still lacking a successful capture made after them;
    written as the next work list (a rerun rewrites the same rows)."""
    work = capture_work_list(spark, root).select("page_id", "task", "url")
    latest = P.latest_requests(_t(spark, root, "page_requests")).select("page_id", "task", "requested_at")
    pending = M.capture_backlog(work.join(latest, ["page_id", "task"]), _t(spark, root, "page_captures"))
    return write_and_read(spark, pending, job_dir(spark, "capture_backlog", scope=root), sort_by=["page_id", "task"])


def recover_missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Captures that serve a page reported missing because its URL was written differently."""
    return P.recover_missing_pages(_t(spark, root, "page_requests"), _t(spark, root, "page_captures"))


# -- site maps ------------------------------------------------------------------------------

def site_urls(spark: SparkSession, root: str, keyword: str | None = None) -> DataFrame:
    """Known URLs of every start URL's host, optionally only those with a keyword."""
    return C.site_urls(_t(spark, root, "crawl_starts"), _t(spark, root, "page_requests"),
                       _t(spark, root, "page_captures"), keyword)


def discover_new_pages(spark: SparkSession, root: str, keyword: str = "") -> DataFrame:
    """Known URLs of the start sites that nobody has requested yet, written as
    new capture requests; with ``keyword``, only URLs that contain it."""
    new = C.new_page_requests(site_urls(spark, root, keyword or None), _t(spark, root, "page_requests"),
                              _t(spark, root, "capture_profiles"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return write_and_read(spark, new.select("page_id", "url", "subsite", "site", "task"),
                          job_dir(spark, "new_page_requests", scope=root), sort_by=["page_id", "task"])


def site_map_closure(spark: SparkSession, root: str) -> DataFrame:
    """Same-host link closure of each start URL with the fewest hops."""
    rounds = job_dir(spark, "site_map_rounds", fresh=True)
    counter = count()

    def persist(df):
        return write_and_read(spark, df, f"{rounds}/step-{next(counter)}")
    reached = C.site_map_closure(_t(spark, root, "crawl_starts"), _t(spark, root, "page_captures"), persist)
    return _finished(spark, reached, "site_map_closure", [rounds])


# -- whole catalog --------------------------------------------------------------------------

def _remove(spark, made):
    """Delete the staging folders that a job made."""
    for path in made:
        remove_own_folder(spark, path)


def _finished(spark, df, job, made):
    """Write a job's result, then delete the pages it was staged from."""
    result = write_and_read(spark, df, job_dir(spark, job, fresh=True))
    _remove(spark, made)
    return result


def stage_pages(spark: SparkSession, root: str, task: str, content: list[str], made: list[str]) -> DataFrame:
    """Load, route and write the pages of one task once, partitioned by site.

    Every site rule then reads only its own partition of this table instead
    of loading the captures again, and the table cuts the lineage.  The
    folder is new for each call and is appended to ``made``, so that the job
    can remove it once its own result is written.
    """
    made.append(job_dir(spark, f"staged_{task}_pages", fresh=True))
    return write_and_read(spark, R.classify_site(_task_pages(spark, root, task, content)), made[-1],
                          partition_by=["site"], sort_by=["page_id"])


class _CatalogPages:
    """All requested page tasks, loaded from the captures in one pass and staged by task and site."""

    def __init__(self, spark, root, content, made):
        # Statuses read HTML of one site only, for its <h1> check.
        sites, tasks = (CT.HTML_IMAGE_SITES, ("specs",)) if "html" in content else (["ryder"], ())
        captures = CT.needed_html(_t(spark, root, "page_captures"), sites, tasks)
        loaded = R.classify_site(P.load_pages(_t(spark, root, "page_requests"), captures,
                                              sorted({"html", *content})))
        kind = F.when(F.col("task").isin(*R.TASKS), F.col("task")).otherwise("other")
        made.append(job_dir(spark, "staged_all_pages", fresh=True))
        self.all = write_and_read(spark, loaded.withColumn("kind", kind), made[-1],
                                  partition_by=["kind", "site"], sort_by=["page_id"])

    def of(self, kind):
        return self.all.where(F.col("kind") == kind).drop("kind")

    def sites(self):
        return self.all.select("page_id", "task", "site")

    def status(self):
        """Exactly one status per requested page task."""
        images = self.of("images")
        ryder = images.where((F.col("site") == "ryder") & F.col("html").isNotNull())
        return CT.page_status(images.drop("html"), E.ryder_models(ryder), self.of("specs"),
                              self.of("product"), self.of("other"))


CATALOG_CONTENT = ["html", "images", "links", "payload"]


def _extract_images(spark, root, staged):
    ok = staged.where(F.col("status") == "ok")
    return CT.site_images(ok, ok, _t(spark, root, "asset_responses"))


def _extract_specs(staged):
    return CT.site_specs(staged.where(F.col("status") == "ok"))


def extract_images(spark: SparkSession, root: str) -> DataFrame:
    """Ordered image rows of every requested image page by its site's rule."""
    made: list[str] = []
    images = _extract_images(spark, root, stage_pages(spark, root, "images", ["images", "html"], made))
    return _finished(spark, images, "page_images", made)


def extract_specs(spark: SparkSession, root: str) -> DataFrame:
    """Specification fragments and links of every requested specification page."""
    made: list[str] = []
    specs = _extract_specs(stage_pages(spark, root, "specs", ["html", "links"], made))
    return _finished(spark, specs, "page_specs", made)


def page_status(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one status per requested page task."""
    made: list[str] = []
    return _finished(spark, _CatalogPages(spark, root, ["images", "payload"], made).status(), "page_status", made)


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requested page tasks per site, task and status."""
    made: list[str] = []
    pages = _CatalogPages(spark, root, ["images", "payload"], made)
    return _finished(spark, CT.status_summary(pages.status(), pages.sites()), "status_summary", made)


def build_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Route and extract every requested page and write the catalog tables
    (images, specs, products, status) under ``out_dir``.

    The captures are loaded once for all rules and statuses.  Returns the
    status table as written, with each row's site.
    """
    base = out_dir or job_dir(spark, "catalog", scope=root)
    made: list[str] = []
    pages = _CatalogPages(spark, root, CATALOG_CONTENT, made)
    write_table(_extract_images(spark, root, pages.of("images")), f"{base}/page_images", sort_by=["page_id", "pos"])
    write_table(_extract_specs(pages.of("specs")), f"{base}/page_specs", sort_by=["page_id", "pos"])
    write_table(extract_products(spark, root, pages.of("product")), f"{base}/products", sort_by=["page_id"])
    status = write_and_read(spark, pages.status().join(pages.sites(), ["page_id", "task"], "left"),
                            f"{base}/page_status", sort_by=["page_id", "task"])
    _remove(spark, made)
    return status


def catalog_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the finished catalog as site-partitioned tables; returns
    (table, site, n_rows) read back from what was written."""
    base = out_dir or job_dir(spark, "catalog_export", scope=root)
    made: list[str] = []
    pages = _CatalogPages(spark, root, CATALOG_CONTENT, made)
    images, products = pages.of("images"), pages.of("product")
    downloads = A.download_list(images.where(F.col("status") == "ok"))
    tables = {
        "products": extract_products(spark, root, products).join(products.select("page_id", "site"), "page_id", "left"),
        "page_images": _extract_images(spark, root, images),
        "page_specs": _extract_specs(pages.of("specs")),
        "asset_manifest": (A.asset_manifest(downloads, _staged_assets(spark, root, made))
                           .join(images.select("page_id", "site"), "page_id", "left")),
        "page_status": pages.status().join(pages.sites(), ["page_id", "task"], "left"),
    }
    counts = [write_and_read(spark, df, f"{base}/{name}", partition_by=["site"])
              .groupBy("site").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table"), "site", "n_rows") for name, df in tables.items()]
    _remove(spark, made)
    return reduce(DataFrame.unionByName, counts)


def download_assets(spark: SparkSession, root: str, fetch=None, out_dir: str | None = None,
                    per_host: int = 4, retries: int = 2, backoff_s: float = 1.0) -> DataFrame:
    """Fetch every listed image from its host (``fetch`` is the transport,
    default HTTP), store the responses, then write the manifest and files.

    Needs reachable image hosts; offline, the stored ``asset_responses``
    table feeds ``asset_manifest`` instead.
    """
    base = out_dir or job_dir(spark, "download_assets", fresh=True)
    pages = _task_pages(spark, root, "images", ["images"]).where(F.col("status") == "ok")
    downloads = A.download_list(pages)
    responses = D.download(downloads, fetch or D.http_fetch, per_host=per_host, retries=retries,
                           backoff_s=backoff_s)
    stored = write_and_read(spark, responses, f"{base}/responses", sort_by=["url"])
    fetched = A.fetch_assets(stored.drop("attempts"))
    table = write_and_read(spark, A.asset_manifest(downloads, fetched), f"{base}/manifest",
                           sort_by=["page_id", "pos"])
    A.write_files(A.manifest_bodies(table, fetched), f"{base}/files",
                  "page_id", "file", "content")
    return table.select("page_id", "pos", "url", "file", "ok", "error")


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per requested page: task statuses, catalog rows held, and completeness."""
    made: list[str] = []
    pages = _CatalogPages(spark, root, CATALOG_CONTENT, made)
    products = PR.product_records(pages.of("product").where(F.col("status") == "ok"))
    coverage = CT.catalog_coverage(pages.status(), _extract_images(spark, root, pages.of("images")),
                                   _extract_specs(pages.of("specs")), products)
    return _finished(spark, coverage, "catalog_coverage", made)


def generated_image_checks(spark: SparkSession, root: str) -> DataFrame:
    """Generated gallery and variant image URLs checked against stored host answers."""
    made: list[str] = []
    checks = CT.generated_image_checks(extract_images(spark, root), _staged_assets(spark, root, made))
    return _finished(spark, checks, "generated_image_checks", made)


def image_download_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog images still without a downloadable response, written as the next download work list."""
    made: list[str] = []
    images = _extract_images(spark, root, stage_pages(spark, root, "images", ["images", "html"], made))
    backlog = write_and_read(spark, A.download_backlog(images, A.asset_outcomes(_t(spark, root, "asset_responses"))),
                             job_dir(spark, "download_backlog", scope=root), sort_by=["image_url"])
    _remove(spark, made)
    return backlog


def publish_product_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per requested page for a shop or search engine, written as a table."""
    made: list[str] = []
    documents = _product_documents(spark, root, made)
    written = write_and_read(spark, documents, job_dir(spark, "product_documents", scope=root), sort_by=["page_id"])
    _remove(spark, made)
    return written


def _product_documents(spark, root, made):
    staged = _CatalogPages(spark, root, CATALOG_CONTENT, made)
    pages = R.classify_site(P.latest_requests(_t(spark, root, "page_requests"), ("page_id",)))
    products = PR.product_records(staged.of("product").where(F.col("status") == "ok"))
    return CT.product_documents(
        pages.select("page_id", "url", "site"), products, _extract_images(spark, root, staged.of("images")),
        _extract_specs(staged.of("specs")), A.asset_outcomes(_t(spark, root, "asset_responses")))


PUBLISHED_EVERY = timedelta(days=30)


def catalog_changes(spark: SparkSession, root: str, since: datetime | None = None, until: datetime | None = None) -> DataFrame:
    """Product documents that are new or different since the last publication, written as the shop's next load.

    Compares the documents as the tables stood at ``until`` (default: the newest
    row) with those at ``since`` (default: 30 days before).  Replacing the old
    documents of these pages by the rows gives the documents at ``until``.
    """
    if until is None:
        newest = [_t(spark, root, name).agg(F.max(column)).first()[0] for name, column in ARRIVAL.items()]
        until = max((time for time in newest if time is not None), default=datetime(1970, 1, 1))
    since = until - PUBLISHED_EVERY if since is None else since
    made: list[str] = []
    before, now = (_product_documents(spark, AsOf(root, time), made) for time in (since, until))
    load = write_and_read(spark, CT.changed_documents(before, now), job_dir(spark, "catalog_changes", scope=root), sort_by=["page_id"])
    _remove(spark, made)
    return load


def spec_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Named values of the specification blocks, such as weight or engine, one row each."""
    return E.spec_attributes(_site_pages(spark, root, "specs", list(E.SPEC_BLOCKS), ["html"]))


def rule_yield_by_week(spark: SparkSession, root: str) -> DataFrame:
    """How many captures gave their extraction rule nothing, per site, task and week, so that a redesign is noticed."""
    made = [job_dir(spark, "staged_captures", fresh=True)]
    captures = CT.needed_html(_t(spark, root, "page_captures").where(F.col("error").isNull() & F.col("task").isin(*R.TASKS)),
                              CT.HTML_IMAGE_SITES, ("specs",))
    site = R.site_of(F.col("url"), R.subsite_from_url(F.col("url")))
    staged = write_and_read(spark, captures.withColumn("site", site).drop("error", "received_at"), made[0],
                            partition_by=["task", "site"])
    return _finished(spark, CT.rule_yield_by_week(staged), "rule_yield_by_week", made)
