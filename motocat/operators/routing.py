"""Site routing: which extraction rules apply to a requested page.

Routing is a case-sensitive substring test on the whole URL, first match
wins, so ``evento.com`` routes to Vento and an upper-case host routes nowhere.
Auteco pages also need a sub-site, either given with the request or taken
from the URL text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# URL substring and site label, in routing order (first match wins).
SITE_MARKERS = [
    ("vento.com", "vento"),
    ("italika.mx", "italika"),
    ("honda.mx", "honda"),
    ("yamaha-motor", "yamaha"),
    ("rydermx.com", "ryder"),
    ("zmoto.com.mx", "zmoto"),
    ("tvsmotor.com", "tvs"),
]
# Auteco URLs route by sub-site; other sub-sites route nowhere.
AUTECO_MARKER = "auteco.com.co"
AUTECO_SITES = [("victory", "auteco_victory"), ("tvs", "auteco_tvs"), ("ceronte", "auteco_ceronte")]
# Text that makes the URL-derived sub-site apply.
AUTECO_SUBSITE_HINT = "auteco"

TASKS = ["images", "specs", "product"]
ROUTED_TASKS = ["images", "specs"]


def subsite_from_url(url: Column) -> Column:
    """Second '-'-separated piece of an Auteco URL; null otherwise."""
    return F.when(url.contains(AUTECO_SUBSITE_HINT) & url.contains("-"),
                  F.get(F.split(url, "-"), 1))


def effective_subsite(url: Column, subsite: Column) -> Column:
    """The request's sub-site as stored, else the one in the URL."""
    return F.coalesce(subsite, subsite_from_url(url))


def site_of(url: Column, eff_subsite: Column | None) -> Column:
    """Site label of a URL by the routing table; null when no rule matches."""
    expr = None
    for marker, site in SITE_MARKERS:
        cond = url.contains(marker)
        expr = F.when(cond, F.lit(site)) if expr is None else expr.when(cond, F.lit(site))
    auteco = None
    if eff_subsite is not None:
        for sub, site in AUTECO_SITES:
            cond = eff_subsite == sub
            auteco = F.when(cond, F.lit(site)) if auteco is None else auteco.when(cond, F.lit(site))
    else:
        auteco = F.lit(None).cast("string")
    return expr.when(url.contains(AUTECO_MARKER), auteco)


def site_marker_filter(site: str) -> Column:
    """A pushable necessary condition on the URL for ``site``.

    Routing gives ``site`` only to URLs containing its marker, so filtering
    captures with this predicate before joining them to requests prunes row
    groups at the scan without changing any result.
    """
    markers = dict((s, m) for m, s in SITE_MARKERS)
    if site in markers:
        return F.col("url").contains(markers[site])
    if site.startswith("auteco"):
        return F.col("url").contains(AUTECO_MARKER)
    raise ValueError(f"unknown site {site!r}")


def classify_site(latest: DataFrame) -> DataFrame:
    """Add ``eff_subsite`` and ``site`` to rows carrying ``url`` and ``subsite``."""
    eff = effective_subsite(F.col("url"), F.col("subsite"))
    return (latest.withColumn("eff_subsite", eff)
            .withColumn("site", site_of(F.col("url"), F.col("eff_subsite"))))


def derive_subsite(requests: DataFrame) -> DataFrame:
    """One row per distinct requested URL with the sub-site its text implies."""
    return (requests.select("url").distinct()
            .select("url", subsite_from_url(F.col("url")).alias("subsite")))


def capture_work_list(classified: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach capture formats, wait and browser actions to each request.

    Image and specification requests need a routed site with a profile row;
    product requests skip routing and all take the product profile.
    """
    per_site = (profiles.dropDuplicates(["site", "task"])
                .select(F.col("site").alias("p_site"), F.col("task").alias("p_task"),
                        "formats", "wait_ms", "actions"))
    routed = (classified.where(F.col("task").isin(*ROUTED_TASKS) & F.col("site").isNotNull())
              .join(per_site, (F.col("site") == F.col("p_site")) & (F.col("task") == F.col("p_task")))
              .select("page_id", "task", "url", "site", "formats", "wait_ms", "actions"))
    # Grouped by task, the product profile is one row (the smallest site's),
    # joined on the task column itself so the join stays a hash join.
    product_profile = F.broadcast(
        profiles.where(F.col("task") == "product").groupBy("task")
        .agg(F.min(F.struct("site", "formats", "wait_ms", "actions")).alias("p"))
        .select(F.col("task").alias("p_task"), "p.formats", "p.wait_ms", "p.actions"))
    product = (classified.where(F.col("task") == "product")
               .join(product_profile, F.col("task") == F.col("p_task"))
               .select("page_id", "task", "url", "site", "formats", "wait_ms", "actions"))
    return routed.unionByName(product)


def capture_profile_gaps(classified: DataFrame, profiles: DataFrame) -> DataFrame:
    """Routed (site, task) pairs that requests need but no profile covers."""
    known = profiles.select("site", "task").distinct()
    return (classified.where(F.col("task").isin(*ROUTED_TASKS) & F.col("site").isNotNull())
            .join(known, ["site", "task"], "left_anti")
            .groupBy("site", "task").agg(F.count(F.lit(1)).alias("n_requests")))


def validate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct request rows into (passing, quarantined with a reason).

    Reasons, first that applies: ``bad_task`` (not one of the three tasks),
    ``bad_url`` (no http(s) scheme, or white space in it) and ``conflict``
    (the same page task asked for with different URLs).
    """
    rows = requests.distinct()
    urls_per_task = (rows.groupBy("page_id", "task")
                     .agg((F.min("url") != F.max("url")).alias("conflict")))
    url = F.col("url")
    reason = (F.when(~F.col("task").isin(*TASKS), F.lit("bad_task"))
              .when(~(url.startswith("http://") | url.startswith("https://")) | url.rlike(r"(?U)\s"),
                    F.lit("bad_url"))
              .when(F.col("conflict"), F.lit("conflict")))
    checked = rows.join(urls_per_task, ["page_id", "task"]).withColumn("reason", reason)
    passing = checked.where(F.col("reason").isNull()).drop("reason", "conflict")
    failing = checked.where(F.col("reason").isNotNull()).select(
        "page_id", "task", "url", "requested_at", "reason")
    return passing, failing
