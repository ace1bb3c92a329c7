"""Previous or next row within an ordered sequence, without one task per key.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a URL captured millions of times would then sort alone.  Here the
sequence is cut into time buckets: ``lag`` runs inside each (key, bucket), and
the first row of a bucket takes the last row of the key's previous non-empty
bucket, found from a small per-bucket aggregate that combines map-side.  The next
row is found the same way from the other end.  The result equals the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(ts: Column) -> Column:
    """Hour number of a timestamp, independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long")


def _with_neighbour(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                    bucket: Column, name: str, later: bool) -> DataFrame:
    direction, nearest = (F.desc, F.min) if later else (F.asc, F.max)
    fields = F.struct(*order, *carry)
    d = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*map(direction, order))
    d = d.withColumn("_inside", F.lag(fields).over(inner))
    edge = d.groupBy(*keys, "_bucket").agg(nearest(fields).alias("_edge"))
    # One row per (key, bucket): a key spans at most as many rows as buckets.
    across = Window.partitionBy(*keys).orderBy(direction("_bucket"))
    edge = edge.select(*keys, "_bucket", F.lag("_edge").over(across).alias("_outside"))
    return (d.join(edge, [*keys, "_bucket"], "left")
            .withColumn(name, F.coalesce("_inside", "_outside"))
            .drop("_bucket", "_inside", "_outside"))


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  bucket: Column, prev: str = "prev") -> DataFrame:
    """Add ``prev``: struct(order..., carry...) of the row before, or null.

    ``order`` must be a total order within each key and ``bucket`` must not
    decrease along it.
    """
    return _with_neighbour(df, keys, order, carry, bucket, prev, later=False)


def with_next(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
              bucket: Column, following: str = "following") -> DataFrame:
    """Add ``following``: the same of the row after, or null."""
    return _with_neighbour(df, keys, order, carry, bucket, following, later=True)
