"""The whole catalog: every site rule over one load of the pages, and statuses.

Image and specification pages are loaded once per task, routed, and each
site's rule runs on its own slice; the results are unioned into tables with
one common schema.  ``page_status`` gives every requested page task exactly
one outcome, so a bad page never stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motocat.functions.columns import first_match
from motocat.operators import elements as E
from motocat.operators import images as I
from motocat.operators import products as PR
from motocat.operators import routing as R
from motocat.plans.skew import split_hot_join

IMAGE_COLUMNS = ["page_id", "site", "pos", "image_url", "origin", "color", "verified"]
SPEC_COLUMNS = ["page_id", "site", "pos", "kind", "value", "text"]

# Image rules exist for these sites; the others route but are unsupported.
IMAGE_SITES = ["vento", "italika", "honda", "yamaha", "ryder", "zmoto", "auteco_tvs"]
UNSUPPORTED_IMAGE_SITES = ["tvs", "auteco_victory", "auteco_ceronte"]
SPEC_SITES = ["vento", "italika", "honda", "yamaha", "tvs"]
UNSUPPORTED_SPEC_SITES = ["ryder", "zmoto"]
# Sites whose image rules read HTML; see ``needed_html``.
HTML_IMAGE_SITES = ["ryder", "zmoto"]


def needed_html(captures: DataFrame, sites: list[str], tasks: tuple[str, ...] = ()) -> DataFrame:
    """``captures`` with null HTML except for ``tasks``, and for image pages of ``sites``.

    HTML is by far the largest column, so what no rule reads is dropped at the scan.
    """
    needed = (F.col("task") == "images") & F.lit(False)
    for site in sites:
        needed = needed | (F.col("task") == "images") & R.site_marker_filter(site)
    return captures.withColumn("html", F.when(needed | F.col("task").isin(*tasks), F.col("html")))


def _image_rows(df: DataFrame, site: str) -> DataFrame:
    cols = {c: F.col(c) for c in df.columns}
    return df.select(
        "page_id", F.lit(site).alias("site"), "pos", "image_url",
        cols.get("origin", F.lit("observed")).alias("origin"),
        cols.get("color", F.lit(None).cast("string")).alias("color"),
        cols.get("verified", F.lit(None).cast("boolean")).alias("verified"))


def _items_rows(pages: DataFrame, items: Column, site: str) -> DataFrame:
    return _image_rows(I.explode_items(pages.select("page_id", items.alias("items")), ["page_id"]), site)


def site_images(pages: DataFrame, html_pages: DataFrame, responses: DataFrame | None) -> DataFrame:
    """Ordered image rows of routed image pages (both frames carry ``site``).

    ``html_pages`` holds the pages of the sites whose rules read HTML, so the
    other pages are loaded without it.  Without ``responses`` gallery candidates
    are listed unchecked.
    """
    def of(site):
        src = html_pages if site in HTML_IMAGE_SITES else pages
        return src.where(F.col("site") == site)
    images = F.col("images")
    vento = _items_rows(of("vento"), I.vento_items(images), "vento")
    italika = _items_rows(of("italika"), I.italika_items(images), "italika")
    honda = _items_rows(of("honda"), I.honda_items(images), "honda")
    yamaha = _items_rows(of("yamaha"), I.yamaha_items(images, F.col("url")), "yamaha")
    ryder = _image_rows(E.ryder_images(of("ryder")), "ryder")
    zmoto = _image_rows(E.zmoto_images(of("zmoto")), "zmoto")
    candidates = I.auteco_candidates(of("auteco_tvs"))
    auteco = _image_rows(candidates.withColumnsRenamed({"k": "pos", "candidate": "image_url"}) if responses is None
                         else I.auteco_images(candidates, responses).drop("k"), "auteco_tvs")
    out = vento
    for part in (italika, honda, yamaha, ryder, zmoto, auteco):
        out = out.unionByName(part)
    return out.select(*IMAGE_COLUMNS)


def site_specs(pages: DataFrame) -> DataFrame:
    """Specification rows of routed specification pages."""
    def of(site):
        return pages.where(F.col("site") == site)

    def html_rows(df, site):
        pos = F.col("pos") if "pos" in df.columns else F.lit(1)
        return df.select("page_id", F.lit(site).alias("site"), pos.cast("int").alias("pos"),
                         F.lit("html").alias("kind"), F.col("fragment").alias("value"), "text")
    honda = html_rows(E.honda_specs(of("honda")), "honda")
    italika = html_rows(E.italika_specs(of("italika")), "italika")
    tvs = html_rows(E.tvs_specs(of("tvs")), "tvs")
    vento = (I.explode_items(of("vento").select("page_id", I.vento_spec_items(F.col("links")).alias("items")),
                             ["page_id"], fields=["value", "kind"])
             .select("page_id", F.lit("vento").alias("site"), "pos", "kind", "value",
                     F.lit(None).cast("string").alias("text")))
    yamaha = (E.yamaha_specs(of("yamaha"))
              .select("page_id", F.lit("yamaha").alias("site"), F.lit(1).alias("pos"),
                      F.lit("link").alias("kind"), F.col("href").alias("value"),
                      F.lit(None).cast("string").alias("text")))
    out = honda
    for part in (italika, tvs, vento, yamaha):
        out = out.unionByName(part)
    return out.select(*SPEC_COLUMNS)


def image_status(pages: DataFrame, ryder_models: DataFrame) -> DataFrame:
    """Status of loaded image page tasks (``pages`` carries ``site``)."""
    site = F.col("site")
    images = F.coalesce(F.col("images"), F.array().cast("array<string>"))
    no_anchor = ((site == "vento") & I.vento_base(images).isNull()
                 | (site == "ryder") & F.col("model").isNull()
                 | (site == "auteco_tvs")
                 & first_match(images, lambda u: u.contains(I.AUTECO_ANCHOR)).isNull())
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(site.isNull(), F.lit("unknown_site"))
              .when(site.isin(*UNSUPPORTED_IMAGE_SITES), F.lit("unsupported"))
              .when(no_anchor, F.lit("no_anchor"))
              .otherwise(F.lit("ok")))
    return (pages.join(ryder_models, "page_id", "left")
            .select("page_id", "task", status.alias("status")))


def spec_status(pages: DataFrame) -> DataFrame:
    """Status of loaded specification page tasks.

    Specification routing ignores the sub-site, so Auteco URLs have no site.
    """
    site = R.site_of(F.col("url"), None)
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(site.isNull(), F.lit("unknown_site"))
              .when(site.isin(*UNSUPPORTED_SPEC_SITES), F.lit("unsupported"))
              .otherwise(F.lit("ok")))
    return pages.select("page_id", "task", status.alias("status"))


def other_status(pages: DataFrame) -> DataFrame:
    """Tasks outside the three known ones have no rules."""
    status = F.when(F.col("status") != "ok", F.col("status")).otherwise(F.lit("unknown_site"))
    return pages.select("page_id", "task", status.alias("status"))


def page_status(image_pages: DataFrame, ryder_models: DataFrame, spec_pages: DataFrame,
                product_pages: DataFrame, other_pages: DataFrame) -> DataFrame:
    return (image_status(image_pages, ryder_models)
            .unionByName(spec_status(spec_pages))
            .unionByName(PR.product_status(product_pages))
            .unionByName(other_status(other_pages)))


def status_summary(status: DataFrame, sites: DataFrame) -> DataFrame:
    joined = status.join(sites.select("page_id", "task", "site"), ["page_id", "task"], "left")
    return joined.groupBy("site", "task", "status").agg(F.count(F.lit(1)).alias("n"))


def catalog_coverage(status: DataFrame, images: DataFrame, specs: DataFrame,
                     products: DataFrame) -> DataFrame:
    """One row per requested page: the status of each task, what the catalog
    holds for it, and whether the page is complete (all three tasks ok with
    at least one image, one specification row and a product record)."""
    per_task = status.groupBy("page_id").agg(
        *[F.max(F.when(F.col("task") == t, F.col("status"))).alias(f"{t}_status") for t in R.TASKS])
    n_images = images.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_images"))
    n_specs = specs.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_specs"))
    has_product = products.select("page_id", F.lit(True).alias("has_product"))
    joined = (per_task.join(n_images, "page_id", "left").join(n_specs, "page_id", "left")
              .join(has_product, "page_id", "left"))
    n_img = F.coalesce(F.col("n_images"), F.lit(0)).cast("long")
    n_spec = F.coalesce(F.col("n_specs"), F.lit(0)).cast("long")
    product = F.coalesce(F.col("has_product"), F.lit(False))
    complete = ((F.col("images_status") == "ok") & (F.col("specs_status") == "ok")
                & (F.col("product_status") == "ok") & (n_img > 0) & (n_spec > 0) & product)
    return joined.select("page_id", "images_status", "specs_status", "product_status",
                         n_img.alias("n_images"), n_spec.alias("n_specs"), product.alias("has_product"),
                         F.coalesce(complete, F.lit(False)).alias("complete"))


def _in_order(rows: DataFrame, value: str) -> DataFrame:
    """(page_id, list) of each page's values by position."""
    pairs = F.sort_array(F.collect_list(F.struct("pos", F.col(value).alias("value"))))
    return rows.groupBy("page_id").agg(F.transform(pairs, lambda p: p["value"]).alias(value))


def product_documents(pages: DataFrame, products: DataFrame, images: DataFrame, specs: DataFrame,
                      outcomes: DataFrame) -> DataFrame:
    """One nested document per page: product record, working gallery, specifications.

    ``pages`` has page_id, url and site.  The gallery keeps images whose stored
    response is ok, each URL at its first place.  A page without any of the
    three parts keeps its document, with null fields and empty lists.
    """
    working = images.join(outcomes.where("ok").select(F.col("url").alias("image_url")), "image_url", "left_semi")
    none = F.array().cast("array<string>")
    return (pages.join(products.select("page_id", *PR.RECORD_COLUMNS), "page_id", "left")
            .join(_in_order(working, "image_url"), "page_id", "left")
            .join(_in_order(specs, "value"), "page_id", "left")
            .select("page_id", "url", "site", *PR.RECORD_COLUMNS,
                    F.coalesce(F.array_distinct("image_url"), none).alias("images"),
                    F.coalesce("value", none).alias("specs")))


def generated_image_checks(images: DataFrame, fetched: DataFrame) -> DataFrame:
    """Generated image rows (numbered gallery URLs, templated variant URLs)
    with what the stored host answers say: ``checked`` when the URL has an
    answer, ``ok`` when that answer is a success, ``status`` as chosen.

    The catalog lists generated URLs unchecked; this tells which are dead.
    """
    generated = images.where(F.col("origin") == "generated").select(
        "page_id", "site", "pos", F.col("image_url").alias("url"))
    answers = fetched.select("url", "status", "ok", F.lit(True).alias("checked"))
    looked = split_hot_join(generated, answers, ["url"], "left")
    return looked.select("page_id", "site", "pos", F.col("url").alias("image_url"),
                         F.coalesce("checked", F.lit(False)).alias("checked"),
                         F.coalesce("ok", F.lit(False)).alias("ok"), "status")


def rule_yield_by_week(captures: DataFrame) -> DataFrame:
    """Captures per site, task and week (from Monday, UTC), and how many gave their rule nothing.

    ``captures`` carries ``site``; each capture is read as if it were a page's
    current one.  Copies of a capture count once.
    """
    pages = captures.withColumn("page_id", F.col("capture_id"))
    images, specs = (pages.where(F.col("task") == task) for task in ("images", "specs"))
    useful = (site_images(images, images, None).select("page_id").union(
        site_specs(specs).where("kind <> 'fallback_link'").select("page_id"))).distinct()
    records = PR.with_record(pages.where("task = 'product' and payload is not null"))
    filled = F.coalesce("rec.accepted", F.lit(False)) & F.coalesce(
        *[F.when(F.col(f"rec.{c}").isNotNull(), True) for c in PR.RECORD_COLUMNS], F.lit(False))
    useful = useful.union(records.where(filled).select("page_id").distinct())
    counted = pages.where((F.col("task") == "product") | (F.col("task") == "images") & F.col("site").isin(*IMAGE_SITES)
                          | (F.col("task") == "specs") & F.col("site").isin(*SPEC_SITES))
    week = F.date_trunc("week", "captured_at").cast("date")
    return (counted.select("page_id", "site", "task", week.alias("week")).distinct()
            .join(useful.withColumn("found", F.lit(True)), "page_id", "left")
            .groupBy("site", "task", "week").agg(F.count("*").alias("n_captures"), F.count_if(F.isnull("found")).alias("n_empty")))


def changed_documents(before: DataFrame, now: DataFrame) -> DataFrame:
    """The documents of ``now`` that ``before`` lacks or holds otherwise, with what has changed.

    Both have one row for each page_id and the same columns; two nulls are equal.
    """
    fields = [c for c in now.columns if c != "page_id"]
    old = before.select("page_id", F.struct(*fields).alias("old"))
    differing = F.filter(F.array(*[
        F.when(~F.col(f).eqNullSafe(F.col(f"old.{f}")), F.lit(f)) for f in fields]), lambda f: f.isNotNull())
    compared = now.join(old, "page_id", "left").withColumn("changed_fields", F.when(F.isnotnull("old"), differing))
    return compared.where("old is null or size(changed_fields) > 0").select(
        "page_id", F.when(F.isnull("old"), "added").otherwise("changed").alias("change"), "changed_fields", *fields)
