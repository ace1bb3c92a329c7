"""Property tests on generated markup (all of it made up by the generator)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from motocat.functions.dom import Selector, scan
from motocat.operators import harvest as H

TAGS = ["div", "span", "p", "a", "img", "input", "h1", "script", "style", "b", "li", "ul", "source"]
ATTRS = ["id", "class", "href", "src", "data-src", "srcset", "title", "value", "style"]
WORDS = ["a.jpg", "b.png", "x y", "specsAcordion", "js_product_change", "url(c.webp)", "data:x,1",
         "&amp;", "'", '"', " ", "(ROJO)", "c.jpg 2x, d.jpg 1x", "f.woff2"]

attr = st.builds(lambda k, v, q: f" {k}={q}{v}{q}" if q else f" {k}={v.replace(' ', '')}",
                 st.sampled_from(ATTRS), st.sampled_from(WORDS), st.sampled_from(['"', "'", ""]))
start = st.builds(lambda t, a, up: f"<{t.upper() if up else t}{''.join(a)}>",
                  st.sampled_from(TAGS), st.lists(attr, max_size=3), st.booleans())
end = st.builds(lambda t: f"</{t}>", st.sampled_from(TAGS))
text = st.sampled_from(WORDS + ["<!-- <img src='z.jpg'> -->", "</p>", "<", "\n", "ñ"])
html = st.lists(st.one_of(start, end, text), max_size=40).map("".join)

SELECTORS = [Selector("div"), Selector("span"), Selector("a", "href", "has"), Selector("input"),
             Selector("div", "class", "token", "js_product_change")]


@settings(max_examples=300, deadline=None)
@given(html)
def test_scan_slices_are_ordered_well_formed_and_nested(doc):
    rows = scan(doc, SELECTORS)
    spans = []
    for ordinal, tag, attrs, outer, texts in rows:
        assert outer.lower().startswith("<" + tag)
        assert outer in doc
        assert all(t == t.strip() and t for t in texts)
        spans.append(ordinal)
    assert spans == sorted(spans) and len(set(spans)) == len(spans)


IMG = re.compile(r"""<img[^>]+(?:src|data-src|data-lazy-src|data-original)\s*=\s*['"]([^'"]+)['"]""", re.I)
SRCSET = re.compile(r"""srcset\s*=\s*['"]([^'"]+)['"]""", re.I)
CSS = re.compile(r"url\(([^)]+)\)", re.I)
SKIP = re.compile(r"\.(js|css|woff2?|ttf|eot|map)(\?|#|$)", re.I)


def python_harvest(doc):
    found = list(IMG.findall(doc))
    for value in SRCSET.findall(doc):
        found += [p.strip().split(" ")[0] for p in value.split(",")]
    found += [u for u in (c.strip().strip("'\"") for c in CSS.findall(doc)) if not SKIP.search(u)]
    out, seen = [], set()
    for u in found:
        u = u.strip().strip("'\"")
        if u and not u.startswith("data:") and u not in seen:
            seen.add(u)
            out.append(u)
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(html, min_size=20, max_size=40))
def test_harvest_matches_python_re(spark, docs):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, html string")
    got = {r.i: list(r.u) for r in df.select("i", H.harvest_images(df["html"]).alias("u")).collect()}
    for i, d in enumerate(docs):
        assert got[i] == python_harvest(d), d


def test_harvest_has_no_repeats_and_dense_positions(spark, sf001):
    from motocat.plans import jobs
    rows = jobs.harvest_images(spark, sf001).collect()
    by_page = {}
    for r in rows:
        by_page.setdefault((r.page_id, r.task), []).append((r.pos, r.image_url))
    for items in by_page.values():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert len({u for _, u in items}) == len(items)


def test_one_status_per_requested_page_task(spark, sf001):
    from motocat.plans import jobs
    status = jobs.page_status(spark, sf001)
    keys = status.groupBy("page_id", "task").count()
    assert keys.where("count > 1").count() == 0
    assert keys.count() == jobs.load_pages(spark, sf001).count()


def test_repartitioning_changes_nothing(spark, sf001):
    from motocat.operators import catalog as CT
    from motocat.plans import jobs
    from motocat.plans.io import remove_own_folder
    from motocat.sources.tables import read_table
    from tests.helpers import spark_rows
    made = []
    staged = jobs.stage_pages(spark, sf001, "images", ["images", "html"], made).where("status = 'ok'")
    responses = read_table(spark, sf001, "asset_responses")
    one = CT.site_images(staged.repartition(1), staged.repartition(1), responses.repartition(1))
    many = CT.site_images(staged.repartition(13, "url"), staged.repartition(7), responses.repartition(11))
    assert spark_rows(one) == spark_rows(many)
    for path in made:
        remove_own_folder(spark, path)
