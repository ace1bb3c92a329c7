"""DOM rules: golden cases on made-up markup, and a brute-force comparison
of every DOM job with a plain-Python statement on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from motocat.functions.dom import Selector, scan
from motocat.operators import elements as E
from motocat.plans import jobs
from tests import plain_dom as D
from tests.helpers import spark_rows

# Markup written inline in these tests is made up for them.
HONDA = Selector("div", "id", "eq", "specsAcordion")
ITALIKA = Selector("div", "class", "token", "vtex-flex-layout-0-x-flexColChild--bikes-specs")
TVS = Selector("div", "class", "token", "premium-specification-container")


def test_block_keeps_source_quotes_and_joins_text():
    html = "<div id='specsAcordion'><div>Motor</div> 649 cc</div><div>x</div>"
    [(_, tag, _, outer, texts)] = scan(html, [HONDA])
    assert outer == "<div id='specsAcordion'><div>Motor</div> 649 cc</div>"
    assert " ".join(texts) == "Motor 649 cc"


def test_id_must_match_exactly_and_comments_hold_no_elements():
    html = '<!-- <div id="specsAcordion">old</div> --><div id="specsAcordion2">no</div>'
    assert scan(html, [HONDA]) == []


def test_unclosed_block_ends_at_end_of_input():
    html = '<body><div id="specsAcordion"><p>Motor<p>Freno'
    [(_, _, _, outer, texts)] = scan(html, [HONDA])
    assert outer == '<div id="specsAcordion"><p>Motor<p>Freno'
    assert texts == ["Motor", "Freno"]


def test_block_closed_by_parent_end_tag():
    html = '<section><div id="specsAcordion">a<b>b</section><div>c</div>'
    [(_, _, _, outer, _)] = scan(html, [HONDA])
    assert outer == '<div id="specsAcordion">a<b>b'


def test_script_text_and_fake_end_tags_are_not_markup():
    html = ('<div class="premium-specification-container"><script>var s="</div>";</script>'
            '<style>p{}</style>  T&amp;C  </div>')
    [(_, _, _, outer, texts)] = scan(html, [TVS])
    assert outer == html
    assert texts == ["T&C"]


def test_nested_containers_both_reported_outer_first():
    html = ('<div class="premium-specification-container a">A<div class="b premium-specification-container">'
            'B</div></div>')
    rows = scan(html, [TVS])
    assert [r[3] for r in rows] == [html, '<div class="b premium-specification-container">B</div>']
    assert [r[4] for r in rows] == [["A", "B"], ["B"]]


def test_class_token_not_substring():
    html = '<div class="x vtex-flex-layout-0-x-flexColChild--bikes-specs-old">no</div>'
    assert scan(html, [ITALIKA]) == []


def _pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, task string, url string, html string, images array<string>")


def test_ryder_pairs_by_position(spark):
    html = ('<h1>AD-1</h1><input class="x js_product_change" value="7"><input class="js_product_change" '
            'value="8"><span>AD-1 (AZUL)</span><span>Otro (ROJO)</span>')
    pages = _pages(spark, [(1, "images", "https://www.rydermx.com/ad-1", html,
                            ["h/image_1024/g", "h/image_128/g"])])
    assert spark_rows(E.ryder_variants(pages)) == [(1, 1, "AD-1", "AZUL", "7")]
    assert spark_rows(E.ryder_images(pages)) == [
        (1, 1, "https://www.rydermx.com/web/image/product.product/7/image_1024/AD-1%20%28AZUL%29?unique=b3a6ac0",
         "generated", "AZUL"),
        (1, 2, "h/image_1024/g", "observed", None)]


def test_ryder_text_nodes_join_without_separator(spark):
    html = '<h1>AD-1</h1><input class="js_product_change" value="7"><span>AD-1 <b>(AZUL)</b></span>'
    pages = _pages(spark, [(1, "images", "u", html, [])])
    assert E.ryder_variants(pages).count() == 0


def test_ryder_without_heading_gives_nothing(spark):
    pages = _pages(spark, [(1, "images", "u", '<span>AD-1 (AZUL)</span>', ["h/image_1024/g"])])
    assert E.ryder_images(pages).count() == 0


def test_zmoto_one_row_per_input(spark):
    html = '<input class="js_variant_change" title="Rojo"><input class="js_variant_change">'
    pages = _pages(spark, [(5, "images", "u", html, None)])
    assert spark_rows(E.zmoto_images(pages)) == [(5, 1, D.ZMOTO, "Rojo"), (5, 2, D.ZMOTO, None)]


def test_yamaha_sheet_link(spark):
    html = '<a href="/sheet/r3"></a><a href="/sheet/mt07.pdf"></a>'
    pages = _pages(spark, [(3, "specs", "h/m/mt07", html, None)])
    assert spark_rows(E.yamaha_specs(pages)) == [(3, "/sheet/mt07.pdf")]


def test_page_links_resolve_and_strip(spark):
    html = '<a href=" ../x?a=1&amp;b=2 ">t</a><A HREF="">self</A><a>no href</a><a href="mailto:a@b">m</a>'
    pages = _pages(spark, [(9, "specs", "https://h.example/p/q/r", html, None)])
    assert spark_rows(E.page_links(pages)) == [
        (9, "specs", 1, "../x?a=1&b=2", "https://h.example/p/x?a=1&b=2"),
        (9, "specs", 2, "", "https://h.example/p/q/r"),
        (9, "specs", 3, "mailto:a@b", "mailto:a@b")]


# -- brute force over the sf0.01 and odd-row tables ------------------------------------


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def _site_rows(spark, root, task, site, content=("html",)):
    pages = jobs._dom_pages(spark, root, task, site, ("html", "images"))
    return [(r.page_id, r.url, r.html, r.images) for r in pages.select("page_id", "url", "html", "images").collect()]


@pytest.mark.parametrize("job,site,sel", [
    (jobs.honda_specs, "honda", HONDA), (jobs.italika_specs, "italika", ITALIKA)])
def test_first_block_jobs(spark, root, job, site, sel):
    want = sorted(D.first_block(_site_rows(spark, root, "specs", site), sel))
    got = spark_rows(job(spark, root), ["page_id", "fragment", "text"])
    assert got == want and want


def test_tvs_specs_job(spark, root):
    want = sorted(D.all_blocks(_site_rows(spark, root, "specs", "tvs"), TVS))
    assert spark_rows(jobs.tvs_specs(spark, root), ["page_id", "pos", "fragment", "text"]) == want and want


def test_yamaha_specs_job(spark, root):
    want = sorted(D.yamaha(_site_rows(spark, root, "specs", "yamaha")))
    assert spark_rows(jobs.yamaha_specs(spark, root)) == want and want


def test_ryder_jobs(spark, root):
    rows = _site_rows(spark, root, "images", "ryder")
    assert spark_rows(jobs.ryder_variants(spark, root)) == sorted(D.ryder_variants(rows), key=repr)
    got = spark_rows(jobs.ryder_images(spark, root), ["page_id", "pos", "image_url", "origin", "color"])
    assert got == sorted(D.ryder_images(rows), key=repr) and got


def test_zmoto_job(spark, root):
    rows = _site_rows(spark, root, "images", "zmoto")
    got = spark_rows(jobs.zmoto_images(spark, root))
    assert got == sorted(D.zmoto_images(rows), key=repr) and got


def test_page_links_job(spark, root):
    pages = jobs._html_pages(spark, root).select("page_id", "task", "url", "html").collect()
    want = sorted(D.page_links([tuple(r) for r in pages]), key=repr)
    assert spark_rows(jobs.page_links(spark, root)) == want and want


def test_spec_text_is_never_null(spark, root):
    df = jobs.spec_text(spark, root)
    assert df.where(F.col("text").isNull()).count() == 0
    assert df.count() > 0


def test_nested_list_items_stay_open():
    html = '<ul><li><span>a</span><ul><li><span>b</span></li></ul><span>c</span></li></ul>'
    spans = [outer for _, _, _, outer, _ in scan(html, [Selector("li")])]
    assert spans == ['<li><span>a</span><ul><li><span>b</span></li></ul><span>c</span></li>',
                     '<li><span>b</span></li>']


def test_sibling_items_and_paragraphs_close_implicitly():
    html = '<ul><li>a<li>b</ul><p>x<div id="specsAcordion">y</div>'
    assert [o for _, _, _, o, _ in scan(html, [Selector("li")])] == ["<li>a", "<li>b"]
    assert [o for _, _, _, o, _ in scan(html, [Selector("p")])] == ["<p>x"]
    assert [o for _, _, _, o, _ in scan(html, [HONDA])] == ['<div id="specsAcordion">y</div>']


def test_page_elements_job(spark, root):
    pages = jobs._html_pages(spark, root).select("page_id", "task", "html").collect()
    want = []
    for pid, task, html in pages:
        for pos, tag, attrs, outer, texts in scan(html, E.DEFAULT_SELECTORS):
            want.append((pid, task, pos, tag, tuple(sorted(attrs.items())), outer, tuple(texts)))
    got = spark_rows(jobs.page_elements(spark, root))
    assert got == sorted(want, key=repr) and want
