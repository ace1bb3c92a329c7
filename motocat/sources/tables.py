"""Explicit schemas and readers for the input tables.

Reading with a declared schema avoids inference and keeps column pruning and
filter pushdown intact: a job that selects two columns reads two columns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_REQUESTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("subsite", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

PAGE_CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("payload", T.StringType()),
])

ASSET_RESPONSES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CAPTURE_PROFILES = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("formats", T.ArrayType(T.StringType())),
    T.StructField("wait_ms", T.IntegerType()),
    T.StructField("actions", T.StringType()),
])

CRAWL_STARTS = T.StructType([
    T.StructField("start_url", T.StringType()),
    T.StructField("site", T.StringType()),
])

SCHEMAS = {
    "page_requests": PAGE_REQUESTS,
    "page_captures": PAGE_CAPTURES,
    "asset_responses": ASSET_RESPONSES,
    "capture_profiles": CAPTURE_PROFILES,
    "crawl_starts": CRAWL_STARTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# When a row became known, for the tables that grow.
ARRIVAL = {"page_requests": "requested_at", "page_captures": "received_at", "asset_responses": "fetched_at"}


class AsOf(str):
    """A folder of tables as it was at ``time``: rows that arrived later are left out."""

    def __new__(cls, root: str, time: datetime):
        folder = super().__new__(cls, root)
        folder.time = time
        return folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    table = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if isinstance(root, AsOf) and name in ARRIVAL:
        return table.where(F.col(ARRIVAL[name]) <= F.lit(root.time))
    return table
