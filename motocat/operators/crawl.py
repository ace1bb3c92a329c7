"""Site maps from the captured corpus: known URLs per host and link closure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motocat.functions.columns import host_of
from motocat.operators.routing import ROUTED_TASKS, site_of, subsite_from_url


def start_hosts(starts: DataFrame) -> DataFrame:
    return (starts.select(host_of(F.col("start_url")).alias("host"))
            .where(F.col("host").isNotNull()).distinct())


def site_urls(starts: DataFrame, requests: DataFrame, captures: DataFrame, keyword: str | None = None) -> DataFrame:
    """Every request URL, capture URL and captured link whose host is a start
    host; with ``keyword``, only those that contain it."""
    # One pass over captures: each row gives its own URL and its links.
    captured = captures.select(F.explode(F.concat(F.array("url"),
                                                  F.coalesce("links", F.array().cast("array<string>"))))
                               .alias("url"))
    candidates = requests.select("url").unionByName(captured)
    if keyword is not None:
        candidates = candidates.where(F.col("url").contains(keyword))
    hosts = start_hosts(starts)
    keyed = candidates.select(host_of(F.col("url")).alias("host"), "url").where(F.col("host").isNotNull())
    return keyed.join(hosts, "host", "left_semi").distinct()


def new_page_requests(known: DataFrame, requests: DataFrame, profiles: DataFrame, parts: int) -> DataFrame:
    """Capture requests for the ``known`` URLs that no request names yet.

    Every URL gets a product task, and an image and a specification task where
    its site has a capture profile for it.  New page ids follow the largest one
    in use; they are counted in ``parts`` groups of URLs, so that no task
    numbers all of them.
    """
    urls = (known.select("url").distinct().join(requests.select("url").distinct(), "url", "left_anti")
            .withColumn("part", F.pmod(F.xxhash64("url"), F.lit(parts))))
    last_id = requests.agg(F.max("page_id")).first()[0] or 0
    place = F.row_number().over(Window.partitionBy("part").orderBy("url")) - 1
    numbered = urls.select((F.lit(last_id + 1) + place * F.lit(parts).cast("long") + F.col("part")).alias("page_id"), "url",
                           subsite_from_url(F.col("url")).alias("subsite"))
    tasks = (profiles.where(F.col("task").isin(*ROUTED_TASKS))
             .groupBy("site").agg(F.collect_set("task").alias("tasks")))
    return (numbered.withColumn("site", site_of(F.col("url"), F.col("subsite"))).join(tasks, "site", "left")
            .select("page_id", "url", "subsite", "site", F.explode(F.concat(
                F.array(F.lit("product")), F.coalesce("tasks", F.array().cast("array<string>")))).alias("task")))


def link_edges(captures: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct (url, link) pairs of successful captures whose link host is a
    start host.  Repeated captures of one URL fold in the distinct."""
    edges = (captures.where(F.col("error").isNull() & F.col("links").isNotNull())
             .select("url", F.explode("links").alias("link"))
             .select("url", "link", host_of(F.col("link")).alias("host"))
             .where(F.col("host").isNotNull()))
    return edges.join(hosts, "host", "left_semi").distinct()


# Rounds whose new URLs are kept in tables of their own before they become one.
ROUNDS_APART = 8


def site_map_closure(starts: DataFrame, captures: DataFrame, checkpoint, max_depth: int | None = None) -> DataFrame:
    """Breadth-first closure of same-host links from each start URL.

    Each round joins the newest frontier to the link edges and keeps the URLs
    not reached before.  Every round's new URLs are persisted with
    ``checkpoint`` (a function DataFrame -> DataFrame writing to the shared
    work folder), which cuts the lineage; rounds stop when one finds nothing.
    """
    starts_k = (starts.select("start_url", host_of(F.col("start_url")).alias("start_host")).distinct())
    hosts = start_hosts(starts)
    edges = checkpoint(link_edges(captures, hosts))
    frontier = checkpoint(starts_k.select("start_url", "start_host", F.col("start_url").alias("url"),
                                          F.lit(0).alias("depth")))
    # The reached set is the union of the rounds, which become one table now and
    # then: a deep site neither reads ever more small tables nor rewrites all
    # its URLs in every round.
    rounds = [frontier]
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        reached = reduce(DataFrame.unionByName, rounds)
        step = (frontier.select("start_url", "start_host", "url")
                .join(edges, "url")
                .where(F.col("host") == F.col("start_host"))
                .select("start_url", "start_host", F.col("link").alias("url"))
                .distinct())
        new = step.join(reached.select("start_url", "url"), ["start_url", "url"], "left_anti")
        new = checkpoint(new.withColumn("depth", F.lit(depth)))
        if new.isEmpty():
            break
        rounds.append(new)
        frontier = new
        if len(rounds) > ROUNDS_APART:
            rounds = [checkpoint(reduce(DataFrame.unionByName, rounds))]
    reached = reduce(DataFrame.unionByName, rounds)
    return reached.select("start_url", "url", F.col("depth").cast("int").alias("depth"))
