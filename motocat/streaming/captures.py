"""The capture stream and keyed merge logs.

Captures arrive as Parquet files in a folder; the stream reads them with the
declared schema.  Keyed results (current capture per URL and task, product
record per page, hourly counts) are kept as a merge log: every micro-batch
writes its own partial rows under ``log/batch_id=<id>``, replacing that
folder if the batch is replayed after a failure.  The table is a keyed fold
of the log, written as a snapshot; the next fold starts from the newest
snapshot and reads only the batches after it.  Folds are aggregates that
combine map-side, so one key's history never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motocat.plans.io import is_complete
from motocat.sources.tables import PAGE_CAPTURES


def capture_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Stream the capture files of ``folder`` (optionally only ``file_glob``)."""
    reader = spark.readStream.schema(PAGE_CAPTURES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # As part of the path, the pattern also matches a table that is a folder of files.
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}" if file_glob else folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process what has arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_writer(log_dir: str, build):
    """A foreachBatch function writing ``build(batch)`` under ``batch_id=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = build(batch)
        out.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
    return write


def read_log(spark: SparkSession, log_dir: str, schema, recursive: bool = False) -> DataFrame:
    """Every partial row of a merge log (empty when nothing was written)."""
    reader = spark.read.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    try:
        return reader.parquet(log_dir)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def fold_log(spark: SparkSession, base: str, schema, fold) -> DataFrame:
    """The keyed table of the merge log under ``base``.

    ``fold`` reduces partial rows of ``schema`` to one row per key with the
    same columns, so a folded table can be folded again with newer partial
    rows.  The table is written as ``snapshots/upto=<batch>``; a later call
    folds that snapshot with only the log batches after it, so reading the
    table costs the new batches and the table itself, not the whole history.
    """
    cols = [f.name for f in schema.fields]
    log = read_log(spark, f"{base}/log", schema)
    if "batch_id" not in log.columns:
        return fold(log).select(*cols)
    newest = log.agg(F.max("batch_id")).first()[0]
    snaps = read_log(spark, f"{base}/snapshots", schema)
    known = (snaps.select("upto").distinct().orderBy(F.desc("upto")).toLocalIterator()
             if "upto" in snaps.columns else [])
    # A snapshot whose write was cut off is passed over.
    upto = next((r[0] for r in known if is_complete(spark, f"{base}/snapshots/upto={r[0]}")), None)
    if upto is not None and (newest is None or upto >= newest):
        return snaps.where(F.col("upto") == upto).select(*cols)
    parts = log.where(F.col("batch_id") > upto) if upto is not None else log
    parts = parts.select(*cols)
    if upto is not None:
        parts = parts.unionByName(snaps.where(F.col("upto") == upto).select(*cols))
    path = f"{base}/snapshots/upto={newest}"
    fold(parts).select(*cols).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)
