"""DOM rules: elements of captured HTML as rows, and the rules built on them.

``element_lists`` is the only step that runs Python per page: one
``mapInArrow`` pass scans each page's HTML and returns, on the page's own
row, the selected elements with their document-order ``pos``, attributes,
source slice and text nodes.  Everything after it (selection, first match,
all matches, pairing by position, URL templates) is array expressions on
that row, so the rules add no shuffle.
"""

from __future__ import annotations

import re
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motocat.functions.columns import slug_of
from motocat.functions.dom import Selector, named_values, scan

ELEMENT_FIELDS = [
    T.StructField("pos", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("outer_html", T.StringType()),
    T.StructField("texts", T.ArrayType(T.StringType())),
]

# Class tokens and ids that mark the elements the site rules read.
RYDER_VARIANT_CLASS = "js_product_change"
ZMOTO_VARIANT_CLASS = "js_variant_change"
HONDA_SPEC_ID = "specsAcordion"
ITALIKA_SPEC_CLASS = "vtex-flex-layout-0-x-flexColChild--bikes-specs"
TVS_SPEC_CLASS = "premium-specification-container"
YAMAHA_SHEET = "/sheet/"
# Ryder colour names are the first parenthesised text of a span.
COLOR_PATTERN = r"\(([^)]+)\)"
# Image URLs: the Ryder variant image template, and the one fixed Zmoto image.
RYDER_TEMPLATE = "https://www.rydermx.com/web/image/product.product/{value}/image_1024/{model}%20%28{color}%29?unique=b3a6ac0"
ZMOTO_IMAGE = "https://www.zmoto.com.mx/web/image/product.product/104795/image_1024/"
RYDER_GALLERY = "/image_1024/"

# What the page_elements query reports by default: links, images, headings
# and form inputs, which are small and carry most product-page facts.
DEFAULT_SELECTORS = [Selector("a", "href", "has"), Selector("img"), Selector("h1"),
                     Selector("input")]


ELEMENT_TYPE = T.StructType(ELEMENT_FIELDS)


LINK_FIELDS = [T.StructField("href", T.StringType()), T.StructField("link", T.StringType())]


def resolve(base: str | None, href: str | None) -> str | None:
    """``href`` as a full URL; null when either is missing or malformed."""
    if base is None or href is None:
        return None
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def element_lists(pages: DataFrame, selectors: list[Selector], keys: list[str] | None = None,
                  want_html: bool = True, want_text: bool = True,
                  resolve_against: str | None = None) -> DataFrame:
    """One row per page with ``elements``: its selected elements in document order.

    ``pages`` needs ``html`` and the ``keys`` columns (default page_id and
    task), which are carried through.  Elements stay with their page, so the
    rules built on this are array expressions on the same row and need no
    shuffle.  ``pos`` counts every start tag of the page from 1.  With
    ``resolve_against`` (a key column holding the page URL), each element
    also gets ``href`` (its href attribute, white space stripped) and
    ``link`` (that reference resolved against the page URL), in the same
    pass.  Batches sent to the Python workers are bounded by Spark's Arrow
    batch limits (rows, and 64 MB by default), so large pages never pile up
    in one batch.
    """
    keys = keys or ["page_id", "task"]
    src = pages.select(*keys, "html").where(F.col("html").isNotNull())
    key_fields = [src.schema[k] for k in keys]
    element_type = T.StructType(ELEMENT_FIELDS + (LINK_FIELDS if resolve_against else []))
    schema = T.StructType(key_fields + [T.StructField("elements", T.ArrayType(element_type))])
    arrow_schema = _arrow_schema(schema)
    sel = [s.to_tuple() for s in selectors]

    def element(pos, tag, attrs, outer, texts, base):
        row = {"pos": pos, "tag": tag, "attrs": list(attrs.items()), "outer_html": outer, "texts": texts}
        if resolve_against:
            href = attrs.get("href")
            href = None if href is None else href.strip()
            row["href"] = href
            row["link"] = resolve(base, href)
        return row

    def run(batches):
        rules = [Selector(*t) for t in sel]
        for batch in batches:
            out = {k: batch.column(k).to_pylist() for k in keys}
            bases = out[resolve_against] if resolve_against else [None] * batch.num_rows
            out["elements"] = [
                [element(*found, base) for found in scan(html, rules, want_html, want_text)]
                for html, base in zip(batch.column("html").to_pylist(), bases)]
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return src.mapInArrow(run, schema)


def page_elements(pages: DataFrame, selectors: list[Selector], keys: list[str] | None = None,
                  want_html: bool = True, want_text: bool = True) -> DataFrame:
    """Selected elements of every page, one row each, in document order."""
    keys = keys or ["page_id", "task"]
    lists = element_lists(pages, selectors, keys, want_html, want_text)
    return lists.select(*keys, F.explode("elements").alias("e")).select(
        *keys, *[F.col(f"e.{f.name}").alias(f.name) for f in ELEMENT_FIELDS])


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    def conv(dt):
        if isinstance(dt, T.LongType):
            return pa.int64()
        if isinstance(dt, T.IntegerType):
            return pa.int32()
        if isinstance(dt, T.StringType):
            return pa.string()
        if isinstance(dt, T.TimestampType):
            return pa.timestamp("us", tz="UTC")
        if isinstance(dt, T.ArrayType):
            return pa.list_(conv(dt.elementType))
        if isinstance(dt, T.MapType):
            return pa.map_(conv(dt.keyType), conv(dt.valueType))
        if isinstance(dt, T.StructType):
            return pa.struct([pa.field(f.name, conv(f.dataType)) for f in dt.fields])
        raise TypeError(dt)
    return pa.schema([pa.field(f.name, conv(f.dataType)) for f in schema.fields])


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """``template`` with each ``{name}`` replaced by its column, as is.

    The template is cut at its placeholders once, when the plan is built,
    so a value that itself contains braces is never read as a placeholder.
    """
    parts = re.split(r"\{(\w+)\}", template)
    pieces = [F.lit(p) if i % 2 == 0 else values[p] for i, p in enumerate(parts)]
    return F.concat(*[p for i, p in enumerate(pieces) if i % 2 == 1 or parts[i]])


def _text(e: Column, sep: str) -> Column:
    return F.array_join(e["texts"], sep)


def _numbered(df: DataFrame, keys: list[str], arr: Column, fields: list) -> DataFrame:
    """Explode ``arr`` with a dense 1-based ``pos``; ``fields`` map names to
    functions of the element."""
    return (df.select(*keys, F.posexplode(arr).alias("p0", "e"))
            .select(*keys, (F.col("p0") + 1).cast("int").alias("pos"),
                    *[f(F.col("e")).alias(name) for name, f in fields]))


# -- specification blocks ------------------------------------------------------

def spec_block_lists(pages: DataFrame, selector: Selector) -> DataFrame:
    """(page_id, elements) of the blocks matching ``selector``, with text."""
    return element_lists(pages, [selector], keys=["page_id"])


def _block_fields():
    return [("fragment", lambda e: e["outer_html"]), ("text", lambda e: _text(e, " "))]


def first_block(lists: DataFrame) -> DataFrame:
    first = lists.select("page_id", F.get(F.col("elements"), 0).alias("e")).where(F.col("e").isNotNull())
    return first.select("page_id", *[f(F.col("e")).alias(n) for n, f in _block_fields()])


def honda_specs(pages: DataFrame) -> DataFrame:
    """First div whose id is exactly specsAcordion, with its text."""
    return first_block(spec_block_lists(pages, Selector("div", "id", "eq", HONDA_SPEC_ID)))


def italika_specs(pages: DataFrame) -> DataFrame:
    """First div carrying the bikes-specs class token, with its text."""
    return first_block(spec_block_lists(pages, Selector("div", "class", "token", ITALIKA_SPEC_CLASS)))


def tvs_specs(pages: DataFrame) -> DataFrame:
    """Every TVS specification container, nested ones too, numbered by start tag."""
    lists = spec_block_lists(pages, Selector("div", "class", "token", TVS_SPEC_CLASS))
    return _numbered(lists, ["page_id"], F.col("elements"), _block_fields())


def yamaha_specs(pages: DataFrame) -> DataFrame:
    """href of the first anchor containing '/sheet/' + the page slug."""
    lists = element_lists(pages.select("page_id", "url", "html"), [Selector("a", "href", "has")],
                          keys=["page_id", "url"], want_html=False, want_text=False)
    wanted = F.concat(F.lit(YAMAHA_SHEET), slug_of("url"))
    hit = F.get(F.filter("elements", lambda e: e["attrs"]["href"].contains(wanted)), 0)
    return (lists.select("page_id", hit["attrs"]["href"].alias("href"))
            .where(F.col("href").isNotNull()))


SPEC_ITEM, SPEC_NAME = Selector("*", "class", "token", "row"), Selector("span")
# Where each site keeps its specifications, and whether only the first such block counts.
SPEC_BLOCKS = {
    "honda": (Selector("div", "id", "eq", HONDA_SPEC_ID), True),
    "italika": (Selector("div", "class", "token", ITALIKA_SPEC_CLASS), True),
    "tvs": (Selector("div", "class", "token", TVS_SPEC_CLASS), False),
}


def spec_attributes(pages: DataFrame) -> DataFrame:
    """(page_id, site, pos, name, value) of the named values in specification blocks.

    ``pages`` has page_id, site and html.  One pass reads each page; values without
    a name are dropped before ``pos`` numbers the rest.
    """
    schema = "page_id long, site string, pos int, name string, value string"

    def run(batches):
        for batch in batches:
            rows = []
            for page_id, site, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "site", "html"))):
                named = [p for p in named_values(html, *SPEC_BLOCKS[site], SPEC_ITEM, SPEC_NAME) if p[0]]
                rows += [(page_id, site, pos, *pair) for pos, pair in enumerate(named, 1)]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["page_id", "site", "pos", "name", "value"])

    blocks = pages.where(F.col("site").isin(*SPEC_BLOCKS) & F.col("html").isNotNull())
    return blocks.select("page_id", "site", "html").mapInArrow(run, schema)


# -- Ryder and Zmoto variants --------------------------------------------------

def ryder_lists(pages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """(page_id, carry..., model, pairs) of Ryder pages that have an <h1>.

    ``model`` is the first <h1>'s text; ``pairs`` holds struct(color, value)
    of the i-th qualifying span colour and the i-th variant input, up to the
    shorter list.  Text nodes are joined with no separator.
    """
    keys = ["page_id", *(carry or [])]
    lists = element_lists(pages.select(*keys, "html"),
                          [Selector("h1"), Selector("span"),
                           Selector("input", "class", "token", RYDER_VARIANT_CLASS)],
                          keys=keys, want_html=False, want_text=True)
    els = F.col("elements")
    model = _text(F.get(F.filter(els, lambda e: e["tag"] == "h1"), 0), "")
    with_model = lists.select(*keys, "elements", model.alias("model")).where(F.col("model").isNotNull())
    marker = F.concat(F.col("model"), F.lit(" ("))
    colors = F.filter(
        F.transform(F.filter(els, lambda e: (e["tag"] == "span") & _text(e, "").contains(marker)),
                    lambda e: F.regexp_extract(_text(e, ""), COLOR_PATTERN, 1)),
        lambda c: c != "")
    values = F.transform(F.filter(els, lambda e: e["tag"] == "input"), lambda e: e["attrs"]["value"])
    paired = with_model.select(*keys, "model", colors.alias("colors"), values.alias("vals"))
    n = F.least(F.size("colors"), F.size("vals"))
    pairs = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1),
                                      lambda i: F.struct(F.get(F.col("colors"), i).alias("color"),
                                                         F.get(F.col("vals"), i).alias("value"))))
    return paired.select(*keys, "model",
                         F.coalesce(pairs, F.array().cast("array<struct<color:string,value:string>>"))
                         .alias("pairs"))


def ryder_variants(pages: DataFrame) -> DataFrame:
    """Colour names paired by position with variant input values."""
    lists = ryder_lists(pages)
    return (lists.select("page_id", "model", F.posexplode("pairs").alias("r0", "p"))
            .select("page_id", (F.col("r0") + 1).cast("int").alias("rank"), "model",
                    F.col("p.color").alias("color"), F.col("p.value").alias("value")))


def ryder_images(pages: DataFrame) -> DataFrame:
    """Templated variant URLs in rank order, then observed 1024-pixel images.

    The HTML pass keeps the page's listed images on its row, so the two
    parts meet without a join.
    """
    with_images = ryder_lists(pages, carry=["images"])
    generated = F.transform(
        F.filter("pairs", lambda p: p["value"].isNotNull()),
        lambda p: F.struct(fill_template(RYDER_TEMPLATE, {"value": p["value"], "model": F.col("model"),
                                                          "color": p["color"]}).alias("image_url"),
                           F.lit("generated").alias("origin"), p["color"].alias("color")))
    observed = F.transform(F.filter(F.coalesce("images", F.array().cast("array<string>")),
                                    lambda u: u.contains(RYDER_GALLERY)),
                           lambda u: F.struct(u.alias("image_url"), F.lit("observed").alias("origin"),
                                              F.lit(None).cast("string").alias("color")))
    items = with_images.select("page_id", F.concat(generated, observed).alias("items"))
    return _numbered(items, ["page_id"], F.col("items"),
                     [("image_url", lambda e: e["image_url"]), ("origin", lambda e: e["origin"]),
                      ("color", lambda e: e["color"])])


def ryder_models(pages: DataFrame) -> DataFrame:
    """(page_id, model) of every page that has an <h1>."""
    lists = element_lists(pages.select("page_id", "html"), [Selector("h1")], keys=["page_id"],
                          want_html=False)
    model = _text(F.get(F.col("elements"), 0), "")
    return lists.select("page_id", model.alias("model")).where(F.col("model").isNotNull())


def zmoto_images(pages: DataFrame) -> DataFrame:
    """The fixed Zmoto image once per variant input, the input title as colour."""
    lists = element_lists(pages, [Selector("input", "class", "token", ZMOTO_VARIANT_CLASS)],
                          keys=["page_id"], want_html=False, want_text=False)
    return _numbered(lists, ["page_id"], F.col("elements"),
                     [("image_url", lambda e: F.lit(ZMOTO_IMAGE)), ("color", lambda e: e["attrs"]["title"])])


# -- links -----------------------------------------------------------------------

def page_links(pages: DataFrame) -> DataFrame:
    """Anchors with an href, in document order, resolved against the page URL
    by standard reference resolution in the same pass that finds them."""
    lists = element_lists(pages.select("page_id", "task", "url", "html"),
                          [Selector("a", "href", "has")], keys=["page_id", "task", "url"],
                          want_html=False, want_text=False, resolve_against="url")
    return _numbered(lists, ["page_id", "task"], F.col("elements"),
                     [("href", lambda e: e["href"]), ("link", lambda e: e["link"])])
