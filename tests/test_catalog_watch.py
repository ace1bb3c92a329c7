"""Changes between publications, named specification values and empty captures."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from motocat.functions.dom import Selector, named_values
from motocat.plans import jobs
from motocat.sources.tables import AsOf, PAGE_CAPTURES, read_table
from tests.helpers import spark_rows
from tests.test_robust_inputs import write_tables

DAY = datetime(2026, 3, 4, 12)
BLOCK, ITEM, NAME = Selector("div", "id", "eq", "s"), Selector("*", "class", "token", "row"), Selector("span")


def _values(html, first_only=False):
    return named_values(html, BLOCK, first_only, ITEM, NAME)


def test_named_values_follow_the_page():
    assert _values("<div id=s><div class='a row'><span>Peso en seco</span> 120 kg</div></div>") == [("Peso en seco", "120 kg")]
    # Text before the name, comments, entities and tags inside the value.
    assert _values("<div id=s><li class=row>x<!-- c -->y<span>A&amp;B <b>c</b></span> 1 <i>2</i><span>3</span></li></div>") == [
        ("A&B c", "x y 1 2 3")]
    # The first child element is no span, there is none, or the span comes after the item.
    assert _values("<div id=s><p class=row><b>z</b><span>A</span></p><p class=row>t</p><span>A</span></div>") == []
    nested = "<div class=row><span>A</span>1<div class=row><span>B</span>2</div></div>"
    assert _values(f"<div id=s><div id=s>{nested}</div></div>") == [("A", "1 B 2"), ("B", "2")]
    two = "".join(f"<div id=s><div class=row><span>{c}</span></div></div><p class=row><span>no</span></p>" for c in "AB")
    assert _values(two) == [("A", ""), ("B", "")]
    assert _values(two, first_only=True) == [("A", "")]
    assert _values(None) == _values("<div class=row><span>A</span>") == []


def test_spec_attributes_lie_in_the_extracted_fragments(spark, sf001):
    texts = {}
    for r in jobs.extract_specs(spark, sf001).where("kind = 'html'").collect():
        texts.setdefault(r.page_id, []).append(r.text)
    rows = jobs.spec_attributes(spark, sf001).collect()
    assert rows and all(r.name for r in rows)
    for page_id in {r.page_id for r in rows}:
        own = sorted((r for r in rows if r.page_id == page_id), key=lambda r: r.pos)
        assert [r.pos for r in own] == list(range(1, len(own) + 1))
        assert all(any(r.name in text for text in texts[page_id]) for r in own)


def _capture(i, host, task, day=DAY, **content):
    row = {"capture_id": i, "url": f"https://{host}/{i}", "task": task, "captured_at": day, "received_at": day, **content}
    return tuple(row.get(f.name) for f in PAGE_CAPTURES)


def test_rule_yield_counts_empty_captures(spark, tmp_path):
    spec = "<div id=specsAcordion>x</div>"
    rows = [
        _capture(1, "italika.mx", "images", images=["https://x/a.jpg?width=1"]), _capture(2, "italika.mx", "images", images=["https://x/a.jpg"]),
        _capture(2, "italika.mx", "images", images=["https://x/a.jpg"]),  # delivered again
        _capture(3, "italika.mx", "images", DAY + timedelta(days=5), images=None),
        _capture(4, "tvsmotor.com", "images", images=["https://x/a.jpg"]),  # no image rule
        _capture(5, "honda.mx", "specs", html=spec), _capture(6, "honda.mx", "specs", html="<p>new design</p>"),
        _capture(7, "vento.com", "specs", links=["https://vento.com/other"]),  # only the fallback
        _capture(8, "nowhere.com", "product", payload='{"model": "A"}'), _capture(9, "nowhere.com", "product", payload="{}"),
        _capture(10, "nowhere.com", "product", payload="prose"), _capture(11, "nowhere.com", "product"),
        _capture(12, "honda.mx", "specs", error="timeout"), _capture(13, "nowhere.com", "map"),
    ]
    root = write_tables(spark, tmp_path, page_captures=spark.createDataFrame(rows, PAGE_CAPTURES))
    monday = date(2026, 3, 2)
    assert {tuple(r) for r in jobs.rule_yield_by_week(spark, root).collect()} == {
        ("italika", "images", monday, 2, 1), ("italika", "images", monday + timedelta(days=7), 1, 1),
        ("honda", "specs", monday, 2, 1), ("vento", "specs", monday, 1, 1), (None, "product", monday, 4, 3)}


def test_changes_turn_the_old_publication_into_the_new_one(spark, sf001):
    since, until = datetime(2026, 4, 1), datetime(2026, 5, 1)
    changes = jobs.catalog_changes(spark, sf001, since, until)
    fields = [c for c in changes.columns if c not in ("change", "changed_fields")]
    old, new = ({r[0]: r for r in spark_rows(jobs.publish_product_documents(spark, AsOf(sf001, t)), fields)} for t in (since, until))
    changed = {r[0]: r for r in spark_rows(changes, fields)}
    assert changed and old | changed == new and all(old.get(i) != r for i, r in changed.items())
    for r in changes.collect():
        want = None if r.page_id not in old else [
            f for f, a, b in zip(fields, old[r.page_id], changed[r.page_id]) if a != b]
        assert (r.change, r.changed_fields) == ("added" if want is None else "changed", want)
    assert jobs.catalog_changes(spark, sf001, until, until).count() == 0


def test_tables_as_of_a_time_hold_no_later_rows(spark, sf001):
    then = datetime(2026, 2, 1)
    rows = read_table(spark, AsOf(sf001, then), "page_captures")
    assert 0 < rows.count() == read_table(spark, sf001, "page_captures").where(F.col("received_at") <= F.lit(then)).count()
