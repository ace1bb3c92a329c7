"""Mixing sources to target weights by Poisson replication.

Every document appears a random number of times, drawn from a Poisson
distribution whose mean is its source's repetition rate: the source's target
share of the mix over its share of the corpus.  The draw inverts the
distribution at a number hashed from the seed and the document, so it is the
same on every run and needs no coordination, and a hot source is thinned where
it lies, before anything moves.  The copies are then dealt and ordered by hash
over all partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motocat.llm.words import shuffle_partitions, text_key
from motocat.session import work_dir

# Sources whose rates are sent to every task, 5 MB at most; with more of them, documents meet their rates in a shuffle.
BROADCAST_SOURCES = 10_000
# Means above this are drawn as a sum, because exp(-mean) must not vanish.
LARGEST_MEAN = 16.0
# Counts tabulated for one draw; beyond it a Poisson value of that mean has
# probability below 1e-19, less than one step of a double.
TABLE = 64


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) fixed by its arguments."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + 0.5) / float(1 << 53)


def _poisson_table(mean: Column) -> Column:
    """P(count <= k) for k from 0 to ``TABLE``, for means of at most ``LARGEST_MEAN``."""
    log_factorials = F.array(*[F.lit(math.lgamma(k + 1)) for k in range(TABLE + 1)])
    chances = F.transform(log_factorials, lambda f, k: F.exp(k * F.log(mean) - mean - f))
    return F.transform(log_factorials, lambda _, k: F.aggregate(
        F.slice(chances, F.lit(1), k + 1), F.lit(0.0), lambda total, chance: total + chance))


def tempered_weights(docs: DataFrame, temperature: float, source: str = "source") -> DataFrame:
    """(source, weight): document counts to the power ``temperature``, below 1 to favour small sources."""
    return (docs.groupBy(F.col(source).alias("source")).count()
            .select("source", F.pow("count", F.lit(temperature)).alias("weight")))


def repetition_rates(docs: DataFrame, weights: DataFrame, source: str = "source") -> DataFrame:
    """(source, rate): how often each source's documents repeat so that the mix follows ``weights``.

    ``weights`` (source, weight) need not add up to 1.  The mix has as many
    documents as the weighted sources hold, on average.
    """
    counts = docs.groupBy(F.col(source).alias("_source")).count()
    known = (weights.where("weight > 0").join(counts, F.col("source").eqNullSafe(F.col("_source")))
             .select("source", "weight", "count"))
    total, weight = known.agg(F.sum("count"), F.sum("weight")).first()
    return known.select("source", (F.col("weight") / F.lit(float(weight or 1)) * F.lit(float(total or 0))
                                   / F.col("count")).alias("rate"))


def mix(docs: DataFrame, weights: DataFrame, seed: int = 0, doc_id: str = "doc_id",
        text: str = "text", source: str = "source") -> DataFrame:
    """The mixed and shuffled corpus: ``docs`` with ``copy``, numbered from 1 for each document.

    A null source is a source of its own; sources without a positive weight are
    left out.  Rows with equal id and text are drawn alike.  A column named
    ``copy`` is replaced.
    """
    work_dir(docs.sparkSession)  # names the checkpoint folder
    draws = F.ceil(F.col("rate") / LARGEST_MEAN).cast("int")
    tables = (repetition_rates(docs, weights, source).withColumn("draws", draws)
              .select(F.col("source").alias("_source"), "draws",
                      _poisson_table(F.col("rate") / F.col("draws")).alias("table")).checkpoint())
    if tables.count() <= BROADCAST_SOURCES:
        tables = F.broadcast(tables)
    own = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*own).alias("row"), F.col(source).alias("_own_source"),
                       F.xxhash64(F.lit(seed), F.col(doc_id), text_key(F.col(text))).alias("name"))
    count = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, i: n + F.size(
        F.filter("table", lambda chance: chance < _uniform(F.col("name"), i))))
    copies = (rows.join(tables, F.col("_own_source").eqNullSafe(F.col("_source")))
              .withColumn("count", count).where("count > 0")
              .select("row", "name", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
              .withColumn("place", F.xxhash64("name", "copy")))
    return (copies.repartition(shuffle_partitions(docs), "place").sortWithinPartitions("place")
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copy"], "copy"))
