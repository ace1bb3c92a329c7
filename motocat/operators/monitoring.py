"""Capture and request health: delays, failures, refresh and backlog lists.

Copies of a re-delivered capture are identical, so filters run before the
de-duplication shuffle and only the narrow columns a report needs are
shuffled.  Per-URL sequences use time buckets (see
``motocat.functions.sequence``) rather than one window per URL, because one
catalog URL holds a large share of all captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motocat.functions.columns import host_of
from motocat.functions.sequence import hour_bucket, with_previous
from motocat.plans.skew import ROWS_PER_SPLIT, split_hot_join

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
# Relative accuracy of approximate quantiles: 1/10000 of the rank range.
QUANTILE_ACCURACY = 10_000
# Shares above this fraction of all listed images make a host a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
# Frequent-items sketch size; its count error is about 3.5 / size of N.
HEAVY_HITTER_SKETCH_ITEMS = 8192
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def whole_seconds(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    return (micros_between(later, earlier) / F.lit(MICROS_PER_SECOND)).cast("long")


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(hour_bucket(ts) * F.lit(3600 * MICROS_PER_SECOND))


def distinct_captures(captures: DataFrame, *cols: str) -> DataFrame:
    """One row per capture_id with only ``cols``; apply row filters first."""
    return captures.select("capture_id", *cols).dropDuplicates(["capture_id"])


def late_captures(captures: DataFrame, max_delay_s: int = SECONDS_PER_DAY) -> DataFrame:
    late = captures.where(micros_between(F.col("received_at"), F.col("captured_at"))
                          > F.lit(max_delay_s * MICROS_PER_SECOND))
    return (distinct_captures(late, "url", "task", "captured_at", "received_at")
            .select("capture_id", "url", "task", "captured_at",
                    whole_seconds(F.col("received_at"), F.col("captured_at")).alias("delay_s")))


def capture_error_summary(captures: DataFrame) -> DataFrame:
    failed = distinct_captures(captures.where(F.col("error").isNotNull()),
                               "url", "error", "captured_at")
    return (failed.withColumn("host", host_of(F.col("url")))
            .groupBy("host", "error").agg(F.count(F.lit(1)).alias("n"),
                                          F.min("captured_at").alias("first_at"),
                                          F.max("captured_at").alias("last_at")))


def top_captured_urls(captures: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` URLs with the most distinct captures, ties by URL."""
    counts = (captures.select("url", "capture_id").distinct()
              .groupBy("url").agg(F.count(F.lit(1)).alias("n_captures")))
    top = counts.orderBy(F.col("n_captures").desc(), F.col("url").asc()).limit(k)
    # At most k rows remain, so a global ordinal is cheap here.
    order = Window.orderBy(F.col("n_captures").desc(), F.col("url").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "url", "n_captures")


def capture_delay_quantiles(captures: DataFrame) -> DataFrame:
    rows = distinct_captures(captures, "url", "captured_at", "received_at")
    delay = (micros_between(F.col("received_at"), F.col("captured_at")) / F.lit(float(MICROS_PER_SECOND)))
    q = F.percentile_approx(delay, F.array(F.lit(0.5), F.lit(0.95)), QUANTILE_ACCURACY)
    return (rows.withColumn("host", host_of(F.col("url")))
            .groupBy("host").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("host", "n", F.col("q")[0].alias("p50_delay_s"),
                    F.col("q")[1].alias("p95_delay_s")))


def image_host_heavy_hitters(captures: DataFrame) -> DataFrame:
    """Hosts holding more than 1% of all listed image elements, estimated
    with a mergeable frequent-items sketch (no exact count per host)."""
    lists = distinct_captures(captures.where(F.col("error").isNull() & F.col("images").isNotNull()),
                              "images")
    hosts = (lists.select(F.explode("images").alias("u"))
             .select(host_of(F.col("u")).alias("host")).where(F.col("host").isNotNull()))
    max_k = int(1 / HEAVY_HITTER_SHARE)
    summary = hosts.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(host, {max_k}, {HEAVY_HITTER_SKETCH_ITEMS})").alias("top"))
    return (summary.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("host"), F.col("t.count").cast("long").alias("approx_count"), "n")
            .where(F.col("approx_count") > F.col("n") * F.lit(HEAVY_HITTER_SHARE))
            .select("host", "approx_count"))


def distinct_images_per_site(pages_with_site: DataFrame) -> DataFrame:
    """Exact pages and approximate distinct image URLs per site, in one
    aggregate: each page contributes its elements, or one null row when its
    list is empty, and the row at position 0 (or that null row) counts it."""
    rows = (pages_with_site.where(F.col("images").isNotNull())
            .select("site", F.posexplode_outer("images").alias("p", "u")))
    first = F.col("p").isNull() | (F.col("p") == 0)
    return rows.groupBy("site").agg(
        F.count(F.when(first, 1)).alias("n_pages"),
        F.approx_count_distinct("u", DISTINCT_RSD).cast("long").alias("approx_distinct_images"))


def image_url_reuse(pages: DataFrame) -> DataFrame:
    listed = pages.where(F.col("images").isNotNull()).select("page_id", F.explode("images").alias("image_url"))
    # Fold repeats per (url, page) first; the hash spreads a shared logo over
    # many tasks before the per-URL totals.
    per_page = listed.groupBy("image_url", "page_id").agg(F.count(F.lit(1)).alias("k"))
    return (per_page.groupBy("image_url")
            .agg(F.count(F.lit(1)).alias("n_pages"), F.sum("k").cast("long").alias("n_listings"))
            .where(F.col("n_pages") >= 2))


def image_list_changes(captures: DataFrame) -> DataFrame:
    """Captures whose set of listed images differs from the URL's previous one."""
    ok = captures.where((F.col("task") == "images") & F.col("error").isNull() & F.col("images").isNotNull())
    rows = distinct_captures(ok, "url", "captured_at", "images").select(
        "url", "capture_id", "captured_at", F.array_distinct("images").alias("image_set"))
    seq = with_previous(rows, ["url"], ["captured_at", "capture_id"], ["image_set"],
                        hour_bucket(F.col("captured_at")))
    prev = F.col("prev.image_set")
    return (seq.where(F.col("prev").isNotNull())
            .select("url", "capture_id", "captured_at",
                    F.size(F.array_except("image_set", prev)).cast("int").alias("n_added"),
                    F.size(F.array_except(prev, "image_set")).cast("int").alias("n_removed"))
            .where((F.col("n_added") != 0) | (F.col("n_removed") != 0)))


def capture_outages(captures: DataFrame) -> DataFrame:
    """Stretches in which every capture of a host failed, hour by hour.

    Hours without captures neither start, break nor lengthen a stretch.  It
    recovers at the first success after it, null if none came yet.  Captures fold
    to one row per host and hour first, so a busy host is no larger than its
    calendar.
    """
    failed = F.col("error").isNotNull()
    hours = (distinct_captures(captures, "url", "error", "captured_at")
             .groupBy(host_of(F.col("url")).alias("host"), utc_hour(F.col("captured_at")).alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("captured_at").alias("first_at"),
                  F.max("captured_at").alias("last_at"),
                  F.min(F.when(~failed, F.col("captured_at"))).alias("success_at")))
    # Failing hours and the good one that ends them come after equally many good ones.
    before = Window.partitionBy("host").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)

    def of_failing(column: str) -> Column:
        return F.when(F.col("success_at").isNull(), F.col(column))

    return (hours.withColumn("good_before", F.count("success_at").over(before))
            .groupBy("host", "good_before")
            .agg(F.min(of_failing("first_at")).alias("first_failure_at"),
                 F.max(of_failing("last_at")).alias("last_failure_at"),
                 F.min("success_at").alias("recovered_at"),
                 F.count(of_failing("n")).alias("n_hours"), F.sum(of_failing("n")).alias("n_failed"))
            .where(F.col("n_hours") > 0).drop("good_before"))


def refresh_candidates(pages: DataFrame, as_of_micros: int, max_age_days: int = 30) -> DataFrame:
    """Loaded pages whose capture is older than ``max_age_days`` at the
    instant ``as_of_micros`` (microseconds since the epoch)."""
    as_of = F.timestamp_micros(F.lit(as_of_micros).cast("long"))
    age_micros = micros_between(as_of, F.col("captured_at"))
    return (pages.where((F.col("status") == "ok")
                        & (age_micros > F.lit(max_age_days * SECONDS_PER_DAY * MICROS_PER_SECOND)))
            .select("page_id", "task", "url", "captured_at",
                    (age_micros / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int").alias("age_days")))


def successful_captures(captures: DataFrame) -> DataFrame:
    """(url, task, captured_at) of successful captures, copies folded."""
    return captures.where(F.col("error").isNull()).select("url", "task", "captured_at").distinct()


def request_fulfilment_time(latest: DataFrame, captures: DataFrame,
                            rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """First successful capture at or after each page task's latest request.

    Requests of one URL at one time, under whatever page ids, are joined once.
    Captures are the large side: a URL captured again and again is split over
    tasks, and its few request times are copied to each part.
    """
    caps = successful_captures(captures).withColumnRenamed("captured_at", "c_at")
    asked = ["url", "task", "requested_at"]
    hits = (split_hot_join(caps, latest.select(*asked).distinct(), ["url", "task"], "inner", rows_per_split)
            .where(F.col("c_at") >= F.col("requested_at"))
            .groupBy(*asked).agg(F.min("c_at").alias("first_capture_at")))
    out = latest.select("page_id", *asked).join(hits, asked, "left")
    return out.select("page_id", "task", "requested_at", "first_capture_at",
                      whole_seconds(F.col("first_capture_at"), F.col("requested_at")).alias("wait_s"))


def capture_backlog(work: DataFrame, captures: DataFrame) -> DataFrame:
    """Work-list pairs with no successful capture at or after their request.

    Only the newest successful capture of each (url, task) matters, so the
    captures fold to one row per key before the join.
    """
    newest = (captures.where(F.col("error").isNull()).groupBy("url", "task")
              .agg(F.max("captured_at").alias("newest_at")))
    looked = work.join(newest, ["url", "task"], "left")
    return (looked.where(F.col("newest_at").isNull() | (F.col("newest_at") < F.col("requested_at")))
            .select("page_id", "task", "url", "requested_at"))


def capture_health_hourly(captures: DataFrame, max_delay_s: int = SECONDS_PER_DAY) -> DataFrame:
    """Captures, failures and late arrivals per host and UTC hour."""
    late = micros_between(F.col("received_at"), F.col("captured_at")) > F.lit(max_delay_s * MICROS_PER_SECOND)
    return (captures.select(host_of(F.col("url")).alias("host"),
                            utc_hour(F.col("captured_at")).alias("hour"),
                            F.col("error").isNotNull().alias("failed"), late.alias("late"))
            .groupBy("host", "hour").agg(F.count(F.lit(1)).alias("n_captures"),
                                         F.count(F.when(F.col("failed"), 1)).alias("n_failed"),
                                         F.count(F.when(F.col("late"), 1)).alias("n_late")))
