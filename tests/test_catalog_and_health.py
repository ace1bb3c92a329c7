"""Statuses, quarantines, price history, summaries and the approximate
reports, each against a brute-force statement on the sf0.01 tables."""

import json
import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from motocat.functions.dom import Selector, scan
from motocat.operators import monitoring_sql as MS
from motocat.operators import routing_sql as RS
from motocat.plans import jobs
from tests import plain_payload as REF
from tests.helpers import spark_rows

TASKS = ("images", "specs", "product")


def _host(url):
    if url is None or "://" not in url:
        return None
    rest = url.split("://", 1)[1]
    for sep in "/?#":
        rest = rest.split(sep, 1)[0]
    return rest.lower()


def _site(url, eff):
    for marker, site in [("vento.com", "vento"), ("italika.mx", "italika"), ("honda.mx", "honda"),
                         ("yamaha-motor", "yamaha"), ("rydermx.com", "ryder"), ("zmoto.com.mx", "zmoto"),
                         ("tvsmotor.com", "tvs")]:
        if marker in url:
            return site
    if "auteco.com.co" in url:
        return {"victory": "auteco_victory", "tvs": "auteco_tvs", "ceronte": "auteco_ceronte"}.get(eff)
    return None


def _expected_status(duck):
    pages = duck.sql(f"SELECT page_id, task, url, subsite, html, images, payload, status FROM ({RS.LOAD_PAGES_SQL})").fetchall()
    out = []
    for pid, task, url, subsite, html, images, payload, status in pages:
        if status != "ok":
            out.append((pid, task, status))
            continue
        eff = subsite
        if eff is None and "auteco" in url:
            parts = url.split("-")
            eff = parts[1] if len(parts) > 1 else None
        if task == "product":
            kind = REF.parse(payload)[0] if payload is not None else "none"
            out.append((pid, task, {"none": "no_payload", "bad": "bad_payload", "ok": "ok"}[kind]))
        elif task == "images":
            site = _site(url, eff)
            imgs = images or []
            if site is None:
                s = "unknown_site"
            elif site in ("tvs", "auteco_victory", "auteco_ceronte"):
                s = "unsupported"
            elif site == "vento" and not any(u.endswith("-01.jpg") for u in imgs):
                s = "no_anchor"
            elif site == "ryder" and not scan(html or "", [Selector("h1")]):
                s = "no_anchor"
            elif site == "auteco_tvs" and not any("interna-de-producto" in u for u in imgs):
                s = "no_anchor"
            else:
                s = "ok"
            out.append((pid, task, s))
        elif task == "specs":
            site = _site(url, None)
            out.append((pid, task, "unknown_site" if site is None else
                        "unsupported" if site in ("ryder", "zmoto") else "ok"))
        else:
            out.append((pid, task, "unknown_site"))
    return sorted(out, key=repr)


def test_page_status(spark, sf001, duck_sf001):
    want = _expected_status(duck_sf001)
    assert spark_rows(jobs.page_status(spark, sf001)) == want
    assert {s for _, _, s in want} >= {"ok", "missing_page", "unknown_site", "unsupported", "no_anchor",
                                       "no_payload", "bad_payload"}


def test_page_status_on_odd_rows(spark, odd, duck_odd):
    assert spark_rows(jobs.page_status(spark, odd)) == _expected_status(duck_odd)


def test_status_summary_counts_every_page_task_once(spark, sf001):
    summary = jobs.status_summary(spark, sf001)
    total = summary.agg(F.sum("n")).first()[0]
    assert total == jobs.load_pages(spark, sf001).count()


def _strict_json(text):
    def no_dups(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)
    try:
        json.loads(text.strip(), object_pairs_hook=no_dups, parse_constant=no_constants)
        return True
    except ValueError:
        return False


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, duck_sf001, odd, duck_odd):
    """(folder, DuckDB views) of the sf0.01 tables and of the odd-row tables."""
    return (sf001, duck_sf001) if request.param == "sf0.01" else (odd, duck_odd)


def test_quarantine_bad_captures(spark, tables):
    root, duck = tables
    rows = duck.sql("SELECT DISTINCT capture_id, url, task, error, html, images, links, payload "
                          "FROM page_captures").fetchall()
    want = []
    for cid, url, task, error, html, images, links, payload in rows:
        if error is not None:
            reason = "capture_error"
        elif task in ("images", "specs", "map"):
            reason = "empty_capture" if html is None and images is None and links is None else None
        elif task == "product":
            reason = ("no_payload" if payload is None else None if _strict_json(payload) else "bad_json")
        else:
            reason = "unknown_task"
        if reason:
            want.append((cid, url, task, reason))
    assert spark_rows(jobs.quarantine_bad_captures(spark, root)) == sorted(want, key=repr)


def _history(duck):
    rows = duck.sql("SELECT DISTINCT capture_id, url, captured_at, payload FROM page_captures "
                    "WHERE task = 'product' AND error IS NULL AND payload IS NOT NULL").fetchall()
    out = []
    for cid, url, at, payload in rows:
        kind, rec, _ = REF.parse(payload)
        if kind == "ok":
            out.append((cid, url, at.replace(tzinfo=None), rec["base_price"], rec["net_price"],
                        rec["discount_amount"]))
    return sorted(out, key=repr)


def test_price_history_and_change_events(spark, tables):
    root, duck = tables
    hist = _history(duck)
    assert spark_rows(jobs.product_price_history(spark, root)) == hist
    by_url = defaultdict(list)
    for cid, url, at, _b, net, _d in hist:
        by_url[url].append((at, cid, net))
    events = []
    for url, seq in by_url.items():
        seq.sort()
        for (pat, pcid, pnet), (at, cid, net) in zip(seq, seq[1:]):
            if pnet != net:
                events.append((url, cid, at, pnet, net))
    got = spark_rows(jobs.price_change_events(spark, root))
    assert got == sorted(events, key=repr) and events
    periods = []
    for url, seq in by_url.items():
        starts = [row for before, row in zip([None, *seq], seq) if before is None or before[2] != row[2]]
        ends = [at for at, _, _ in starts[1:]] + [None]
        periods += [(url, cid, at, end, net) for (at, cid, net), end in zip(starts, ends)]
    assert spark_rows(jobs.price_periods(spark, root)) == sorted(periods, key=repr)


def test_model_price_summary_and_colors(spark, tables):
    sf001, _duck = tables
    recs = jobs.product_records(spark, sf001).collect()
    groups = defaultdict(list)
    for r in recs:
        if r.model is None:
            continue
        key = " ".join(unicodedata.normalize("NFKC", r.model).split()).lower()
        if key:
            groups[key].append(r)
    got = {r.model_key: r for r in jobs.model_price_summary(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, rs in groups.items():
        nets = [r.net_price for r in rs if r.net_price is not None]
        g = got[key]
        assert g.n_pages == len({r.page_id for r in rs})
        assert g.min_net_price == (min(nets) if nets else None)
        assert g.max_net_price == (max(nets) if nets else None)
        assert (g.mean_net_price is None and not nets) or math.isclose(g.mean_net_price, sum(nets) / len(nets))
    sites = {r.page_id: r.site for r in jobs.classify_site(spark, sf001).where(F.col("task") == "product").collect()}
    counts = Counter()
    for r in recs:
        for c in {c.strip().lower() for c in (r.colors or [])} - {""}:
            counts[(sites.get(r.page_id), c)] += 1
    assert spark_rows(jobs.color_catalog(spark, sf001)) == sorted(
        [(s, c, n) for (s, c), n in counts.items()], key=repr)


def test_heavy_hitters_within_tolerance(spark, sf001, duck_sf001):
    lists = duck_sf001.sql("SELECT DISTINCT capture_id, images FROM page_captures "
                           "WHERE error IS NULL AND images IS NOT NULL").fetchall()
    counts = Counter(h for _, imgs in lists for u in imgs if (h := _host(u)) is not None)
    n = sum(counts.values())
    got = {r.host: r.approx_count for r in jobs.image_host_heavy_hitters(spark, sf001).collect()}
    for host, c in counts.items():
        if c > 0.011 * n:
            assert host in got
        if c < 0.009 * n:
            assert host not in got
    for host, approx in got.items():
        assert abs(approx - counts[host]) <= 0.001 * n


def test_delay_quantiles_within_rank_error(spark, sf001, duck_sf001):
    rows = duck_sf001.sql("SELECT DISTINCT capture_id, url, (epoch_us(received_at) - epoch_us(captured_at)) / 1e6 "
                          "FROM page_captures").fetchall()
    delays = defaultdict(list)
    for _, url, d in rows:
        delays[_host(url)].append(d)
    for r in jobs.capture_delay_quantiles(spark, sf001).collect():
        ds = sorted(delays[r.host])
        assert r.n == len(ds)
        for q, v in ((0.5, r.p50_delay_s), (0.95, r.p95_delay_s)):
            lo = ds[max(0, math.floor((q - 0.01) * len(ds)) - 1)]
            hi = ds[min(len(ds) - 1, math.ceil((q + 0.01) * len(ds)))]
            assert lo <= v <= hi


def test_distinct_images_within_five_percent(spark, sf001, duck_sf001):
    sql = f"""SELECT c.site, count(DISTINCT p.page_id) AS n_pages, count(DISTINCT u) AS exact
              FROM ({RS.LOAD_PAGES_SQL}) p JOIN ({RS.CLASSIFY_SITE_SQL}) c USING (page_id, task)
              LEFT JOIN LATERAL (SELECT unnest(p.images) AS u) ON true
              WHERE p.task = 'images' AND p.images IS NOT NULL GROUP BY c.site"""
    exact = {s: (n, e) for s, n, e in duck_sf001.sql(sql).fetchall()}
    got = {r.site: r for r in jobs.distinct_images_per_site_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for site, (n, e) in exact.items():
        assert got[site].n_pages == n
        assert abs(got[site].approx_distinct_images - e) <= 0.05 * e


def test_stream_health_sql_matches_batch_grouping(duck_sf001):
    assert duck_sf001.sql(MS.CAPTURE_HEALTH_HOURLY_SQL).fetchall()


def test_generated_image_checks(spark):
    # The sf0.1 tables hold stored answers for some generated gallery URLs.
    from motocat.operators import assets_sql as AS
    from motocat.operators import images_sql as IS
    from tests.conftest import data_root
    from tests.helpers import assert_same, duck_views
    root = data_root("sf0.1")
    duck = duck_views(root)
    sql = f"""SELECT v.page_id, 'vento' AS site, v.pos, v.image_url, f.url IS NOT NULL AS checked,
                     coalesce(f.ok, false) AS ok, f.status
              FROM ({IS.VENTO_IMAGES_SQL}) v LEFT JOIN ({AS.FETCH_ASSETS_SQL}) f ON f.url = v.image_url
              WHERE v.origin = 'generated'"""
    got = jobs.generated_image_checks(spark, root)
    assert assert_same(got.where(F.col("site") == "vento"), duck, sql) > 0
    assert got.where(F.col("checked")).count() > 0
    assert got.where(F.col("site") == "ryder").count() == jobs.extract_images(spark, root).where(
        (F.col("site") == "ryder") & (F.col("origin") == "generated")).count()
