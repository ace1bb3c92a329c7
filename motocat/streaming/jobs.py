"""Streaming and incremental jobs over a folder of input tables.

Each job runs its stream with an ``availableNow`` trigger, so it processes
what has arrived and stops; running it again with the same checkpoint
resumes where it stopped.  Checkpoints and outputs live in the session's
shared work folder (see ``motocat.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motocat.operators import monitoring as M
from motocat.operators import pages as P
from motocat.operators import products as PR
from motocat.plans.io import write_and_read, write_table
from motocat.session import job_dir
from motocat.sources.tables import PAGE_CAPTURES, read_table
from motocat.streaming.captures import (batch_writer, capture_stream, fold_log, read_log,
                                       run_until_caught_up)

# Capture files: the table file, and any later files appended beside it.
CAPTURE_FILES = "page_captures*.parquet"
CATALOG_COLUMNS = ["page_id", "capture_id", "captured_at", "base_price", "net_price",
                   "discount_amount", "model", "colors"]
RECORD_TYPE = T.StructType([
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("capture_id", T.LongType()),
    T.StructField("base_price", T.DoubleType()),
    T.StructField("net_price", T.DoubleType()),
    T.StructField("discount_amount", T.DoubleType()),
    T.StructField("model", T.StringType()),
    T.StructField("colors", T.ArrayType(T.StringType())),
])


def _start(df_writer, checkpoint: str):
    return df_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _stream(spark, root, files_per_trigger=None):
    return capture_stream(spark, root, CAPTURE_FILES, files_per_trigger)


# -- ingest --------------------------------------------------------------------------

def stream_capture_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Land every capture exactly once in a clean table.

    De-duplication on capture_id keeps its keys in the state store, with no
    watermark, so a copy arriving any time later is still recognised.  The
    file sink and the checkpoint together make each row land once across
    restarts.
    """
    base = out_dir or job_dir(spark, "stream_capture_ingest", scope=root)
    query = _start(_stream(spark, root, files_per_trigger).dropDuplicates(["capture_id"])
                   .writeStream.format("parquet").option("path", f"{base}/clean"),
                   f"{base}/checkpoint")
    run_until_caught_up(query)
    return spark.read.schema(PAGE_CAPTURES).parquet(f"{base}/clean")


# -- current captures ---------------------------------------------------------------

CURRENT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("task", T.StringType()),
    T.StructField("captured_at", T.TimestampType()), T.StructField("capture_id", T.LongType()),
])


def _newest_per_key(df: DataFrame) -> DataFrame:
    return (df.groupBy("url", "task").agg(F.max(F.struct("captured_at", "capture_id")).alias("c"))
            .select("url", "task", "c.captured_at", "c.capture_id"))


def stream_current_captures(spark: SparkSession, root: str, out_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """The newest successful capture of every (url, task), from the stream.

    Each micro-batch logs its own newest capture per key; the table is the
    newest over the log, so a late, older capture never replaces a newer one
    and no row is dropped for lateness.
    """
    base = out_dir or job_dir(spark, "stream_current_captures", scope=root)
    log = f"{base}/log"
    ok = _stream(spark, root, files_per_trigger).where(F.col("error").isNull()) \
        .select("url", "task", "captured_at", "capture_id")
    query = _start(ok.writeStream.foreachBatch(batch_writer(log, _newest_per_key)), f"{base}/checkpoint")
    run_until_caught_up(query)
    return fold_log(spark, base, CURRENT_SCHEMA, _newest_per_key).select(
        "url", "task", "capture_id", "captured_at")


# -- hourly health --------------------------------------------------------------------

HEALTH_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("hour", T.TimestampType()),
    T.StructField("n_captures", T.LongType()), T.StructField("n_failed", T.LongType()),
    T.StructField("n_late", T.LongType()),
])


def stream_capture_health_hourly(spark: SparkSession, root: str, out_dir: str | None = None,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Captures, failures and late arrivals per host and UTC hour.

    New capture_ids pass a stateful de-duplication; each micro-batch logs its
    partial counts, and the table sums them.  Late rows count in full.
    """
    base = out_dir or job_dir(spark, "stream_capture_health_hourly", scope=root)
    log = f"{base}/log"
    fresh = _stream(spark, root, files_per_trigger) \
        .select("capture_id", "url", "captured_at", "received_at", "error") \
        .dropDuplicates(["capture_id"])
    query = _start(fresh.writeStream.foreachBatch(batch_writer(log, M.capture_health_hourly)),
                   f"{base}/checkpoint")
    run_until_caught_up(query)
    return fold_log(spark, base, HEALTH_SCHEMA, _sum_counts)


def _sum_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("host", "hour").agg(*[F.sum(c).cast("long").alias(c)
                                               for c in ("n_captures", "n_failed", "n_late")])


# -- product catalog -------------------------------------------------------------------

CATALOG_LOG_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("rejected_id", T.LongType()), T.StructField("r", RECORD_TYPE)])


def _requested_products(spark, root) -> DataFrame:
    req = read_table(spark, root, "page_requests").where(F.col("task") == "product")
    return P.latest_requests(req).select("page_id", "url")


def parsed_records(captures: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """(url, accepted, carry..., r) of successful product captures with a payload.

    ``r`` orders by (captured_at, capture_id) and carries the record, all null
    if it is not accepted.
    """
    recs = PR.with_record(captures.where((F.col("task") == "product") & F.col("error").isNull()
                                         & F.col("payload").isNotNull()))
    accepted = F.col("rec.accepted")
    return recs.select("url", accepted.alias("accepted"), *(carry or []), F.struct(
        "captured_at", "capture_id", *[F.when(accepted, F.col(f"rec.{c}")).alias(c) for c in PR.RECORD_COLUMNS]).alias("r"))


def catalog_table(records: DataFrame, requested: DataFrame) -> DataFrame:
    """Catalog rows of all ``requested`` pages (page_id, url) that have a record (url, r)."""
    return requested.join(records, "url").select("page_id", *[F.col(f"r.{c}").alias(c) for c in CATALOG_COLUMNS[1:]])


def stream_product_catalog(spark: SparkSession, root: str, out_dir: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Product catalog kept current from the capture stream.

    Each micro-batch parses its payloads once and logs the newest accepted record
    of every URL and every rejected capture.  The newest logged record of a URL
    wins, so late or re-delivered captures never replace newer ones.  Requested
    pages are looked up at the end: a page requested after its capture arrived
    finds it too.  Rejected captures are written as status rows under ``rejected``.
    """
    base = out_dir or job_dir(spark, "stream_product_catalog", scope=root)

    def parse(batch: DataFrame) -> DataFrame:
        rejected = F.when(~F.col("accepted"), F.col("r.capture_id"))
        return _newest_record(parsed_records(batch).withColumn("rejected_id", rejected))

    stream = _stream(spark, root, files_per_trigger)
    query = _start(stream.writeStream.foreachBatch(batch_writer(f"{base}/log", parse)), f"{base}/checkpoint")
    run_until_caught_up(query)
    records = fold_log(spark, base, CATALOG_LOG_SCHEMA, _newest_record)
    write_table(records.where(~F.col("accepted")).select(
        F.col("r.capture_id").alias("capture_id"), "url", F.col("r.captured_at").alias("captured_at"),
        F.lit("bad_payload").alias("status")), f"{base}/rejected")
    requested = _requested_products(spark, root)
    return write_and_read(spark, catalog_table(records.where("accepted"), requested), f"{base}/catalog", sort_by=["page_id"])


def _newest_record(parts: DataFrame) -> DataFrame:
    return parts.groupBy("url", "accepted", "rejected_id").agg(F.max("r").alias("r"))


# -- batch merges ----------------------------------------------------------------------------

DAY_MICROS = 86_400 * 1_000_000


URL_RECORD_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("r", RECORD_TYPE)])
LEDGER_SCHEMA = T.StructType([
    T.StructField("window", T.LongType()), T.StructField("rows", T.LongType()),
    T.StructField("ids", T.StringType()), T.StructField("version", T.LongType())])


def incremental_catalog_upsert(spark: SparkSession, root: str, out_dir: str | None = None,
                               batch_days: int = 30) -> DataFrame:
    """Merge captures, in windows of ``batch_days`` of arrival time, into a
    product catalog keyed by page_id.

    The merged table keeps the newest accepted record of every URL, and pages
    are looked up in it at the end, so a page requested later finds its record
    too; the catalog itself is written by page_id.  A ledger holds each merged
    window with a fingerprint of its captures and the table version it led to.
    A rerun skips windows that have not changed and merges all that have in one
    write, which cannot undo anything: the newer record of a URL always wins.
    Versions take turns in two folders, so one that a reader still uses is not
    overwritten by the next run.
    """
    base = out_dir or job_dir(spark, "incremental_catalog_upsert", scope=root)
    span = batch_days * DAY_MICROS
    window = F.coalesce(F.floor(F.unix_micros("received_at") / F.lit(span)), F.lit(-1)).cast("long")
    captures = read_table(spark, root, "page_captures").withColumn("window", window)
    ledger = read_log(spark, f"{base}/ledger", LEDGER_SCHEMA, recursive=True).orderBy("version").collect()
    merged = {r["window"]: (r["rows"], r["ids"]) for r in ledger}
    version = ledger[-1]["version"] if ledger else 0
    # One row for each window: a handful of numbers.
    found = captures.groupBy("window").agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("capture_id").cast("decimal(38,0)")).cast("string")).collect()
    changed = sorted((w, n, ids) for w, n, ids in found if merged.get(w) != (n, ids))

    def table(number: int) -> DataFrame:
        path = f"{base}/versions/{number % 2}"
        return spark.read.schema(URL_RECORD_SCHEMA).parquet(path) if number else \
            spark.createDataFrame([], URL_RECORD_SCHEMA)

    if changed:
        fresh = captures.where(F.col("window").isin([w for w, _, _ in changed]))
        newest = (parsed_records(fresh).where("accepted").select("url", "r").unionByName(table(version))
                  .groupBy("url").agg(F.max("r").alias("r")))
        version += 1
        write_table(newest, f"{base}/versions/{version % 2}", sort_by=["url"])
        write_table(spark.createDataFrame([(*window, version) for window in changed], LEDGER_SCHEMA),
                    f"{base}/ledger/{version}")
    return write_and_read(spark, catalog_table(table(version), _requested_products(spark, root)),
                          f"{base}/catalog", sort_by=["page_id"])
