"""Per-site image rules over the listed image URLs of a page.

Each rule is an array expression evaluated per page inside the JVM; the
ordered result is exploded once with its 1-based position.  Nothing here
shuffles except the page loading that feeds it, and the Auteco existence
check, which is one join to the stored host responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from motocat.functions.columns import first_match, slug_of
from motocat.operators import pages as P
from motocat.operators import routing as R

# Vento gallery images end in this marker; the text before it is the base.
VENTO_ANCHOR = "-01.jpg"
# Number of numbered gallery URLs generated from a Vento base.
VENTO_GALLERY_SIZE = 19
ITALIKA_KEYWORD = "width"
HONDA_GALLERY = "/gallery/"
HONDA_THUMBS = "/thumbs/"
# Text after the first '/thumbs/' that is followed by at least one non-'/'.
HONDA_THUMB_PATTERN = r"/thumbs/([^/]+)"
AUTECO_ANCHOR = "interna-de-producto"
AUTECO_CANDIDATE_STEM = "Galeria-imagen-"
AUTECO_CANDIDATES = 7
DEFAULT_URL_KEYWORD = "width=800"

ITEM_COLUMNS = ["image_url", "origin"]


def site_pages(requests: DataFrame, captures: DataFrame, task: str, sites: list[str],
               content: list[str]) -> DataFrame:
    """Load the pages of ``task`` routed to one of ``sites`` that have a capture.

    The routing marker of each site is a necessary condition on the URL, so it
    is applied to both scans, where Parquet pushes it down.
    """
    marker = None
    for s in sites:
        m = R.site_marker_filter(s)
        marker = m if marker is None else (marker | m)
    # The latest request of a page task decides its URL, so requests are only
    # cut by task before that choice; the URL marker is applied afterwards.
    latest = R.classify_site(P.latest_requests(requests.where(F.col("task") == task)))
    latest = latest.where(marker & F.col("site").isin(*sites))
    return P.with_content(latest, captures.where((F.col("task") == task) & marker), content)


def explode_items(df: DataFrame, keys: list[str], items: str = "items",
                  fields: list[str] | None = None) -> DataFrame:
    """One row per array element with its 1-based ``pos``."""
    fields = fields or ITEM_COLUMNS
    exploded = df.select(*keys, F.posexplode(items).alias("pos0", "item"))
    return exploded.select(*keys, (F.col("pos0") + 1).cast("int").alias("pos"),
                           *[F.col(f"item.{f}").alias(f) for f in fields])


def _items(arr: Column, origin: str, color: Column | None = None) -> Column:
    color = F.lit(None).cast("string") if color is None else color
    return F.transform(arr, lambda u: F.struct(u.alias("image_url"), F.lit(origin).alias("origin"),
                                               color.alias("color"),
                                               F.lit(None).cast("boolean").alias("verified")))


# -- Vento ---------------------------------------------------------------------

def vento_base(images: Column) -> Column:
    anchor = first_match(images, lambda u: u.endswith(VENTO_ANCHOR))
    return F.substring_index(anchor, VENTO_ANCHOR, 1)


def numbered(base: Column) -> Column:
    """The unchecked numbered gallery URLs ``{base}-01.jpg`` to ``{base}-19.jpg``."""
    return F.transform(F.sequence(F.lit(1), F.lit(VENTO_GALLERY_SIZE)),
                       lambda n: F.concat(base, F.lit("-"), F.lpad(n.cast("string"), 2, "0"),
                                          F.lit(".jpg")))


def vento_gallery_base(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", vento_base(F.col("images")).alias("base"))


def numbered_urls(bases: DataFrame) -> DataFrame:
    return (bases.where(F.col("base").isNotNull())
            .select("page_id", F.posexplode(numbered(F.col("base"))).alias("n0", "url"))
            .select("page_id", (F.col("n0") + 1).cast("int").alias("n"), "url"))


def vento_items(images: Column) -> Column:
    base = vento_base(images)
    observed = F.filter(images, lambda u: u.contains(base))
    return F.when(base.isNotNull(),
                  F.concat(_items(observed, "observed"), _items(numbered(base), "generated")))


# -- Italika, Honda, Yamaha ------------------------------------------------------

def italika_items(images: Column) -> Column:
    return _items(F.filter(images, lambda u: u.contains(ITALIKA_KEYWORD)), "observed")


def honda_gallery_urls(images: Column) -> Column:
    return F.filter(images, lambda u: u.contains(HONDA_GALLERY) & ~u.contains(HONDA_THUMBS))


def honda_color_urls(images: Column) -> Column:
    def qualifies(u: Column) -> Column:
        thumb = F.regexp_extract(u, HONDA_THUMB_PATTERN, 1)
        return (thumb != "") & ~F.substring(thumb, 1, 1).rlike(r"(?U)^\d")
    rewritten = F.transform(F.filter(images, qualifies),
                            lambda u: F.replace(F.replace(u, F.lit(HONDA_THUMBS), F.lit("/")),
                                                F.lit(".jpg"), F.lit(".png")))
    return rewritten


def honda_items(images: Column) -> Column:
    return F.concat(_items(honda_gallery_urls(images), "observed"),
                    _items(honda_color_urls(images), "rewritten"))


def yamaha_items(images: Column, url: Column) -> Column:
    slug = slug_of(url)
    return _items(F.filter(images, lambda u: u.contains(slug)), "observed")


def url_rows(pages: DataFrame, arr: Column) -> DataFrame:
    """Rows (page_id, pos, image_url) of a per-page URL array."""
    return (pages.select("page_id", F.posexplode(arr).alias("pos0", "image_url"))
            .select("page_id", (F.col("pos0") + 1).cast("int").alias("pos"), "image_url"))


# -- Auteco TVS ------------------------------------------------------------------

def auteco_candidates(pages: DataFrame) -> DataFrame:
    """Seven gallery candidate URLs per page, from its product-interior image.

    The anchor's last segment is removed wherever it occurs in the anchor.
    """
    anchor = first_match(F.col("images"), lambda u: u.contains(AUTECO_ANCHOR))
    leaf = F.substring_index(anchor, "/", -1)
    prefix = F.when(leaf == "", anchor).otherwise(F.replace(anchor, leaf, F.lit("")))
    with_prefix = pages.select("page_id", prefix.alias("prefix")).where(F.col("prefix").isNotNull())
    return (with_prefix
            .select("page_id", "prefix", F.explode(F.sequence(F.lit(1), F.lit(AUTECO_CANDIDATES))).alias("k"))
            .select("page_id", F.col("k").cast("int").alias("k"),
                    F.concat("prefix", F.lit(AUTECO_CANDIDATE_STEM), F.col("k").cast("string"))
                    .alias("candidate")))


def latest_responses(responses: DataFrame) -> DataFrame:
    """One response per URL: the latest ``fetched_at``, ties to the larger
    status with null lowest.  Combines map-side, so a URL answered many
    times (a site logo) is folded before the shuffle."""
    best = F.max(F.struct("fetched_at", "status", "error", "content")).alias("r")
    return (responses.groupBy("url").agg(best)
            .select("url", "r.fetched_at", "r.status", "r.error", "r.content"))


def auteco_images(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Check candidates against stored responses: ``.webp`` first, ``.png``
    only after a 404.  When the ``.png`` answers, the dead ``.webp`` follows
    it with ``verified`` false."""
    urls = candidates.select(
        "page_id", "k",
        F.explode(F.array(
            F.struct(F.lit("webp").alias("ext"), F.concat("candidate", F.lit(".webp")).alias("url")),
            F.struct(F.lit("png").alias("ext"), F.concat("candidate", F.lit(".png")).alias("url")),
        )).alias("u")).select("page_id", "k", "u.ext", "u.url")
    status = latest_responses(responses.select("url", "fetched_at", "status",
                                               F.lit(None).cast("string").alias("error"),
                                               F.lit(None).cast("binary").alias("content"))
                              ).select("url", "status")
    looked = urls.join(status, "url", "left")
    per_candidate = looked.groupBy("page_id", "k").agg(
        F.max(F.when(F.col("ext") == "webp", F.col("url"))).alias("webp_url"),
        F.max(F.when(F.col("ext") == "webp", F.col("status"))).alias("webp_status"),
        F.max(F.when(F.col("ext") == "png", F.col("url"))).alias("png_url"),
        F.max(F.when(F.col("ext") == "png", F.col("status"))).alias("png_status"))

    def item(url: str, verified: bool) -> Column:
        return F.struct(F.col(url).alias("image_url"), F.lit(verified).alias("verified"))

    found = (F.when(F.col("webp_status") == 200, F.array(item("webp_url", True)))
             .when((F.col("webp_status") == 404) & (F.col("png_status") == 200),
                   F.array(item("png_url", True), item("webp_url", False))))
    rows = (per_candidate.select("page_id", "k", F.posexplode(found).alias("j", "it"))
            .select("page_id", "k", "j", "it.image_url", "it.verified"))
    # A page has at most 14 rows, so the per-page window is bounded.
    w = Window.partitionBy("page_id").orderBy("k", "j")
    return rows.select("page_id", F.row_number().over(w).cast("int").alias("pos"), "k",
                       "image_url", "verified")


# -- keyword filter and specification links ----------------------------------------

def filter_urls(pages: DataFrame, keyword: str = DEFAULT_URL_KEYWORD) -> DataFrame:
    """Listed images containing ``keyword``, at their original 1-based position."""
    exploded = pages.select("page_id", F.posexplode("images").alias("pos0", "image_url"))
    return (exploded.where(F.col("image_url").contains(keyword))
            .select("page_id", (F.col("pos0") + 1).cast("int").alias("pos"), "image_url"))


# Vento technical sheets are linked under this prefix.
VENTO_SHEET = "https://www.vento.com/wp-content/uploads/FT-"


def vento_spec_items(links: Column) -> Column:
    sheet = first_match(links, lambda u: u.contains(VENTO_SHEET))
    link = F.struct(sheet.alias("value"), F.lit("link").alias("kind"))
    fallback = F.transform(links, lambda u: F.struct(u.alias("value"), F.lit("fallback_link").alias("kind")))
    return F.when(sheet.isNotNull(), F.array(link)).otherwise(fallback)
