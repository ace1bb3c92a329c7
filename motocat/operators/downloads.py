"""Live image downloads with per-host limits and retries.

The download list is reduced to distinct URLs and spread so that each host's
URLs fall into at most ``per_host`` partitions: no more than that many tasks
ever talk to one host at once, and a host with a third of all URLs is still
split across ``per_host`` tasks.  Each task fetches its URLs with retries and
returns rows shaped like ``asset_responses``, which the caller persists, so a
later step (the manifest, a rerun) reads stored answers instead of fetching
again.  The transport is a function, so tests and offline runs inject one.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motocat.functions.columns import host_of

RESPONSE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempts", T.IntegerType()),
])
# Statuses worth asking again: rate limits and server errors.
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})


def http_fetch(url: str, timeout: float = 30.0):
    """GET ``url``: (status, body, error).  HTTP errors return their status
    and body; network failures return a null status and the error text.

    Only http and https are fetched: URLs come from captured pages, which must
    not make an executor read its own files."""
    if not url.lower().startswith(("http://", "https://")):
        return None, None, "unsupported URL scheme"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read(), None
    except urllib.error.HTTPError as err:
        return err.code, err.read(), None
    except Exception as err:
        return None, None, f"{type(err).__name__}: {err}"


def fetch_with_retries(fetch, url: str, retries: int, backoff_s: float):
    attempt = 0
    while True:
        attempt += 1
        status, body, error = fetch(url)
        retry = status is None or status in RETRY_STATUSES
        if not retry or attempt > retries:
            return status, body, error, attempt
        time.sleep(backoff_s * (2 ** (attempt - 1)))


def download(urls: DataFrame, fetch=http_fetch, per_host: int = 4, partitions: int | None = None,
             retries: int = 2, backoff_s: float = 1.0) -> DataFrame:
    """Fetch every distinct URL of ``urls`` (column ``url``); one response row each."""
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    salt = F.pmod(F.xxhash64("url"), F.lit(per_host))
    n = partitions or urls.sparkSession.sparkContext.defaultParallelism
    spread = distinct.repartition(n, host_of(F.col("url")), salt)
    arrow = pa.schema([pa.field("url", pa.string()), pa.field("status", pa.int32()),
                       pa.field("content", pa.binary()), pa.field("error", pa.string()),
                       pa.field("fetched_at", pa.timestamp("us", tz="UTC")),
                       pa.field("attempts", pa.int32())])

    def run(batches):
        for batch in batches:
            out = {f: [] for f in arrow.names}
            for url in batch.column("url").to_pylist():
                status, body, error, attempts = fetch_with_retries(fetch, url, retries, backoff_s)
                out["url"].append(url)
                out["status"].append(status)
                out["content"].append(body)
                out["error"].append(error)
                out["fetched_at"].append(datetime.now(timezone.utc))
                out["attempts"].append(attempts)
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    return spread.mapInArrow(run, RESPONSE_SCHEMA)
