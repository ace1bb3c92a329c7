"""Image assets: stored host responses, download manifests and their files.

Host answers come from the ``asset_responses`` table, so a retried task reads
the same stored response instead of fetching again.  Every per-URL reduction
is an aggregate that combines map-side: a site logo answered thousands of
times folds inside each partition before the shuffle.
"""

from __future__ import annotations

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motocat.functions.columns import file_ext, host_of
from motocat.plans.skew import ROWS_PER_SPLIT, split_hot_join

# A response is a success when its status is known and below this.
FIRST_FAILING_STATUS = 400


def is_ok(status: Column) -> Column:
    return status.isNotNull() & (status < FIRST_FAILING_STATUS)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Responses without exact repeats, each body replaced by its digest so
    that no image moves.  The shuffle hashes every column, so the many answers
    of one hot URL spread over many tasks."""
    return responses.select("url", "status", F.sha2("content", 256).alias("body"), "error", "fetched_at").distinct()


def fetch_assets(responses: DataFrame) -> DataFrame:
    """One row per URL: its chosen response, ok flag, body and attempt count.

    The chosen response is the latest ``fetched_at``, ties to the larger
    status with null lowest.  ``content`` is kept only when ok and ``error``
    only when the status is null.
    """
    attempts = distinct_responses(responses).groupBy("url").agg(F.count(F.lit(1)).alias("attempts"))
    # Combined before the shuffle: a task sends one body for each URL.
    chosen = (responses.groupBy("url").agg(F.max(F.struct("fetched_at", "status", "content", "error")).alias("b"))
              .select("url", "b.status", "b"))
    ok = is_ok(F.col("status"))
    return (chosen.join(attempts, "url")
            .select("url", "status", ok.alias("ok"),
                    F.when(ok, F.col("b.content")).alias("content"),
                    F.when(F.col("status").isNull(), F.col("b.error")).alias("error"),
                    "attempts"))


def asset_outcomes(responses: DataFrame) -> DataFrame:
    """(url, status, ok, attempts) as in ``fetch_assets``, without moving any body."""
    return (distinct_responses(responses).groupBy("url")
            .agg(F.max(F.struct("fetched_at", "status")).alias("chosen"), F.count(F.lit(1)).alias("attempts"))
            .select("url", "chosen.status", is_ok(F.col("chosen.status")).alias("ok"), "attempts"))


def download_backlog(images: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each image URL of the catalog without a downloadable response, once.

    ``images`` has page_id and image_url.  They are counted by URL before the
    join, so a logo that every page shows is one row there.
    """
    listed = (images.where("image_url is not null").select("page_id", "image_url").distinct()
              .groupBy("image_url").agg(F.count(F.lit(1)).alias("n_pages")))
    return (listed.join(outcomes, F.col("image_url") == F.col("url"), "left").where(~F.coalesce("ok", F.lit(False)))
            .select("image_url", host_of(F.col("image_url")).alias("host"), "n_pages", "status",
                    F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts")))


def download_list(pages: DataFrame) -> DataFrame:
    """(page_id, pos, url) of every listed image of loaded image pages."""
    return (pages.where(F.col("images").isNotNull())
            .select("page_id", F.posexplode("images").alias("p0", "url"))
            .select("page_id", (F.col("p0") + 1).cast("int").alias("pos"), "url"))


def asset_manifest(downloads: DataFrame, fetched: DataFrame,
                   rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Number and name each download; a failure keeps its number, no file.

    The join is on URL, where a shared logo is listed by every page, so hot
    URLs are split over tasks (``split_hot_join``).
    """
    looked = split_hot_join(downloads, fetched.select("url", "status", "ok", "error"), ["url"], "left",
                            rows_per_split)
    ok = F.coalesce(F.col("ok"), F.lit(False))
    error = F.when(~ok, F.coalesce(
        F.col("error"),
        F.when(F.col("status").isNotNull(), F.concat(F.lit("HTTP "), F.col("status").cast("string"))),
        F.lit("no response")))
    name = F.concat(F.col("page_id").cast("string"), F.lit("_"), F.col("pos").cast("string"),
                    file_ext(F.col("url")))
    return looked.select("page_id", "pos", "url", F.when(ok, name).alias("file"),
                         ok.alias("ok"), error.alias("error"), "status")


def manifest_bodies(manifest: DataFrame, fetched: DataFrame,
                    rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """(page_id, file, content) of every ok manifest row; hot URLs are split."""
    return (split_hot_join(manifest.where(F.col("ok")).select("page_id", "file", "url"),
                           fetched.where(F.col("ok")).select("url", "content"), ["url"], "inner",
                           rows_per_split)
            .select("page_id", "file", "content"))


def write_files(rows: DataFrame, root: str, folder_col: str, name_col: str, body_col: str,
                nested: bool = False) -> None:
    """Write each row's body to ``root/<folder>/<name>`` from the executors.

    ``root`` is a URI or an absolute path that every executor can reach; a
    storage that cannot be opened fails before any task starts.  Writes go to a
    temporary name that is renamed into place, so a retried task replaces its
    own files and never leaves a partial one.  The name is reduced to one path
    component, and so is each '/'-separated part of the folder (``nested``) or
    the whole folder, so every file stays inside ``root``.
    """
    root = re.sub("^file:/+", "file:///", root)
    FileSystem.from_uri(root)

    def safe(part) -> str:
        # Path separators and control characters (a NUL fails the write)
        # become '_'; '.' and '..' never name a folder.
        text = "".join("_" if ch in "/\\" or ord(ch) < 32 else ch for ch in str(part))
        return "_" if text in ("", ".", "..") else text

    def run(it):
        storage, base = FileSystem.from_uri(root)
        for r in it:
            body = r[body_col]
            if body is None:
                continue
            parts = str(r[folder_col]).split("/") if nested else [r[folder_col]]
            folder = "/".join([base.rstrip("/"), *map(safe, parts)])
            storage.create_dir(folder, recursive=True)
            path = f"{folder}/{safe(r[name_col])}"
            partial = f"{path}.part-{uuid.uuid4().hex}"
            with storage.open_output_stream(partial) as out:
                out.write(body.encode("utf-8") if isinstance(body, str) else bytes(body))
            storage.move(partial, path)

    rows.select(folder_col, name_col, body_col).foreachPartition(run)


def broken_image_links(manifest: DataFrame, fetched: DataFrame,
                       rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Listed images whose stored response shows they cannot be downloaded."""
    answered = fetched.select("url", F.col("status").alias("chosen_status"))
    return (split_hot_join(manifest.where(~F.col("ok")).select("page_id", "pos", "url"), answered,
                           ["url"], "inner", rows_per_split)
            .select("page_id", "pos", "url", F.col("chosen_status").alias("status")))


def asset_bytes_by_host(fetched: DataFrame) -> DataFrame:
    ok = F.col("ok")
    return (fetched.withColumn("host", host_of(F.col("url")))
            .groupBy("host").agg(
                F.count(F.lit(1)).alias("n_urls"),
                F.count(F.when(ok, 1)).alias("n_ok"),
                F.count(F.when(~ok, 1)).alias("n_failed"),
                F.coalesce(F.sum(F.when(ok, F.length("content"))), F.lit(0)).cast("long")
                .alias("ok_bytes")))


def asset_retry_recoveries(responses: DataFrame) -> DataFrame:
    """URLs whose first response failed while a later one succeeded.

    First is the earliest ``fetched_at``, ties by status with null first; one
    aggregate per URL, no window, so a hot URL is folded map-side.
    """
    rows = distinct_responses(responses).select("url", "status", "fetched_at")
    ok = is_ok(F.col("status"))
    per_url = rows.groupBy("url").agg(
        F.min(F.struct("fetched_at", F.col("status").isNotNull().alias("known"), "status"))
        .alias("first"),
        F.min(F.when(ok, F.col("fetched_at"))).alias("first_ok_at"),
        F.count(F.lit(1)).alias("attempts"))
    first_ok = is_ok(F.col("first.status"))
    return (per_url.where(~first_ok & F.col("first_ok_at").isNotNull())
            .select("url", F.col("first.status").alias("first_status"), "first_ok_at", "attempts"))
