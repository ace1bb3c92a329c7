"""Joins that split hot keys.

One image URL (a site logo) can be listed by a large share of all pages, and
one catalog URL holds a large share of all captures.  A plain hash join sends
every row of such a key to one task.  ``split_hot_join`` counts rows per key
on the large side (an aggregate that combines map-side), and gives each key
with more than ``rows_per_split`` rows ``ceil(count / rows_per_split)`` salt
values: the large side's rows of that key are spread over them by a
deterministic hash, and the small side's rows of that key are copied once per
salt.  Other keys keep salt 0, so they are neither copied nor moved.  The
table of hot keys is written once; Spark broadcasts it only below its own size
threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motocat.session import work_dir


# A key with more rows than this on the large side is split.
ROWS_PER_SPLIT = 1_000_000


def hot_keys(big: DataFrame, on: list[str], rows_per_split: int) -> DataFrame:
    """(on..., _splits) for every key with more than ``rows_per_split`` rows."""
    counts = big.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") > rows_per_split)
            .select(*on, F.ceil(F.col("_n") / F.lit(rows_per_split)).cast("int").alias("_splits")))


def split_hot_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                   rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """``big.join(small, on, how)`` with hot keys of ``big`` split over tasks.

    ``how`` is ``inner`` or ``left`` (rows of ``big`` are kept); the result
    equals the plain join.  Null keys never match, as in the plain join.
    A row's part depends on its own columns alone, so a task that runs again
    deals its rows alike, in whatever order they arrive.
    """
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join keeps the large side: use inner or left")
    spark = big.sparkSession
    work_dir(spark)  # names the checkpoint folder
    hot = hot_keys(big, on, rows_per_split).checkpoint()
    if hot.isEmpty():
        return big.join(small, on, how)
    splits = F.coalesce(F.col("_splits"), F.lit(1))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = (big.join(hot, on, "left")
                  .withColumn("_salt", F.pmod(row_hash, splits).cast("int")).drop("_splits"))
    small_salted = (small.join(hot, on, "left")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0), splits - 1))).drop("_splits"))
    return big_salted.join(small_salted, [*on, "_salt"], how).drop("_salt")
