"""Page loading: the latest request per page task joined to its current capture.

Both sides are reduced with aggregates that combine map-side, so a URL that
is captured again and again, or a request repeated thousands of times, is
folded per partition before any shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motocat.functions.columns import parse_one_json, strip_ws

CAPTURE_CONTENT = ["html", "images", "links", "payload"]

LOAD_PAGES_COLUMNS = ["page_id", "task", "url", "subsite", "capture_id", "captured_at",
                      "html", "images", "links", "payload", "status"]


def latest_requests(requests: DataFrame, keys: tuple[str, ...] = ("page_id", "task")) -> DataFrame:
    """One row per (page_id, task), or other ``keys``: url and subsite of the latest request.

    Ties on ``requested_at`` go to the smaller url, then the smaller subsite
    with nulls first.  ``requested_at`` is the latest request time.
    """
    order = F.struct(
        (-F.unix_micros("requested_at")).alias("neg_at"),
        F.col("url").alias("url"),
        F.col("subsite").isNotNull().alias("has_subsite"),
        F.col("subsite").alias("subsite"),
        F.col("requested_at").alias("requested_at"),
    )
    return (requests.groupBy(*keys).agg(F.min(order).alias("r"))
            .select(*keys, "r.url", "r.subsite", "r.requested_at"))


def current_captures(captures: DataFrame, content: list[str] | None = None) -> DataFrame:
    """The current successful capture of each (url, task).

    Current means a null error and the latest ``captured_at``, ties to the
    larger ``capture_id``; re-delivered copies are identical and fold away.
    Only the ``content`` columns are carried; for HTML see ``with_content``.
    """
    content = [] if content is None else content
    best = F.max(F.struct("captured_at", "capture_id", *content)).alias("c")
    return (captures.where(F.col("error").isNull())
            .groupBy("url", "task").agg(best)
            .select("url", "task", "c.capture_id", "c.captured_at",
                    *[f"c.{c}" for c in content]))


def with_content(requests: DataFrame, captures: DataFrame, content: list[str], how: str = "inner") -> DataFrame:
    """``requests`` (url, task, ...) joined to their current captures with their ``content``.

    Image lists, links and payloads travel along while the current capture is
    chosen.  HTML is far larger, so it is fetched afterwards: the captures to
    show are chosen by time and id alone, the HTML of others stops at a hash
    join with their ids, and only what passes is ever sorted.
    """
    if "html" not in content:
        return requests.join(current_captures(captures, content), ["url", "task"], how)
    chosen = requests.join(current_captures(captures), ["url", "task"], how)
    ids = chosen.where("capture_id is not null").select("capture_id").distinct()
    found = (captures.where("error is null").select("capture_id", *content)
             .join(ids.hint("shuffle_hash"), "capture_id", "left_semi").dropDuplicates(["capture_id"]))
    return chosen.join(found, "capture_id", how)


def load_pages(requests: DataFrame, captures: DataFrame,
               content: list[str] | None = None) -> DataFrame:
    """Join each requested page task to its current capture.

    One row per distinct (page_id, task).  ``status`` is ``ok`` with a capture
    and ``missing_page`` without; capture columns are then null.  Captures
    that no request names give no row.
    """
    content = CAPTURE_CONTENT if content is None else content
    pages = with_content(latest_requests(requests), captures, content, "left")
    status = F.when(F.col("capture_id").isNotNull(), F.lit("ok")).otherwise(F.lit("missing_page"))
    cols = [c for c in LOAD_PAGES_COLUMNS if c in {"page_id", "task", "url", "subsite",
                                                  "capture_id", "captured_at", "status", *content}]
    return pages.withColumn("status", status).select(*cols)


def plain_url(url: Column) -> Column:
    """A URL without what often differs between spellings of one address:
    outer white space, the http(s) scheme, host case and slashes at the end."""
    bare = F.regexp_replace(strip_ws(url), r"^(?i:https?)://", "")
    host = F.regexp_extract(bare, r"^[^/?#]*", 0)
    return F.regexp_replace(F.concat(F.lower(host), F.substr(bare, F.length(host) + 1)), r"/+\z", "")


def recover_missing_pages(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Captured URLs that differ from an uncaptured request's URL only in spelling.

    One row per page task and captured URL, with that URL's current capture.
    Captures fold to one narrow row per (url, task) before either join.
    """
    current = current_captures(captures, []).select("url", "task", "capture_id")
    missing = (latest_requests(requests).join(current, ["url", "task"], "left_anti")
               .select("page_id", "task", "url", plain_url(F.col("url")).alias("plain")).where("plain <> ''"))
    captured = current.select("task", F.col("url").alias("captured_url"), "capture_id",
                              plain_url(F.col("url")).alias("plain"))
    return (missing.join(captured, ["task", "plain"])
            .select("page_id", "task", "url", "captured_url", "capture_id"))


def dedupe_captures(captures: DataFrame) -> DataFrame:
    """One row per capture_id; re-delivered copies are identical and dropped."""
    return captures.dropDuplicates(["capture_id"])


def quarantine_bad_captures(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct captures into (passing, failing with one reason).

    Reasons, first that applies: ``capture_error``, ``empty_capture`` (a page
    or map capture with no html, images or links), ``no_payload`` and
    ``bad_json`` for product captures, and ``unknown_task`` for other tasks.
    """
    task = F.col("task")
    payload = F.regexp_replace("payload", r"(?U)^\s+|\s+$", "")
    reason = (F.when(F.col("error").isNotNull(), F.lit("capture_error"))
              .when(task.isin("images", "specs", "map"),
                    F.when(F.col("html").isNull() & F.col("images").isNull()
                           & F.col("links").isNull(), F.lit("empty_capture")))
              .when(task == "product",
                    F.when(F.col("payload").isNull(), F.lit("no_payload"))
                    .when(parse_one_json(payload).isNull(), F.lit("bad_json")))
              .otherwise(F.lit("unknown_task")))
    # The reason depends on one row alone, so copies of failures are dropped
    # on narrow columns and only passing pages move with their content.
    checked = captures.withColumn("reason", reason)
    passing = dedupe_captures(checked.where(F.col("reason").isNull()).drop("reason"))
    failing = dedupe_captures(checked.where(F.col("reason").isNotNull())
                              .select("capture_id", "url", "task", "reason"))
    return passing, failing
