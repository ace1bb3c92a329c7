"""The bucketed previous-row helper equals a plain window lag."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from motocat.functions.sequence import hour_bucket, with_next, with_previous
from tests.helpers import spark_rows


def test_neighbours_equal_plain_lag_and_lead(spark):
    # Made-up sequence: one hot key over many hours with gaps, ties in time,
    # and a few small keys.
    rng = random.Random(7)
    start = datetime(2026, 1, 1)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{i % 7}"
        at = start + timedelta(minutes=rng.choice([0, 5, 30, 90, 600, 3000]) * (i // 10))
        rows.append((key, at, i, rng.choice([None, 1.0, 2.0])))
    df = spark.createDataFrame(rows, "k string, at timestamp, id int, v double")
    got = with_previous(df, ["k"], ["at", "id"], ["v"], hour_bucket(F.col("at")))
    got = with_next(got, ["k"], ["at", "id"], ["v"], hour_bucket(F.col("at")))
    order, row = Window.partitionBy("k").orderBy("at", "id"), F.struct("at", "id", "v")
    plain = df.withColumn("prev", F.lag(row).over(order)).withColumn("following", F.lead(row).over(order))
    cols = ["k", "id", "prev", "following"]
    assert spark_rows(got, cols) == spark_rows(plain, cols)
