"""From raw documents to tokenized training text, in five stages.

Each stage is a function of (spark, documents, folder of tables).  Its result is
written and read again before the next stage, so a lost executor costs at most
one stage's work; the one before is deleted then.

Every stage takes nulls in any column, empty and very long texts, repeated rows and
ids, empty tables, and further columns of any name, which it passes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motocat.llm import mixing, pieces, quality, queries, secrets, simhash
from motocat.plans.io import remove_own_folder, write_and_read
from motocat.session import job_dir
from motocat.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the weighted quality rules find good; null and empty texts go."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the smallest id, null last.

    Rows without a text are one group; texts that share an id are told apart.
    """
    return simhash.keep_one_of_each_group(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask; all documents stay, null texts as they are."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin sources towards their target weights, in random order.

    A null source is a source of its own; rows with equal id and text are drawn alike.
    """
    return mixing.mix(docs, mixing.tempered_weights(docs, queries.TEMPERATURE)).drop("copy")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text; null and empty texts have none."""
    return docs.withColumn("ids", pieces.encode(F.col("text"), queries.piece_model()))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, made = spark.read.parquet(table_path(sf_dir, "documents")), None
    for number, (_, stage) in enumerate(STAGES):
        folder = job_dir(spark, f"corpus_{number}", fresh=True)
        docs = write_and_read(spark, stage(spark, docs, sf_dir), folder)
        if made:
            remove_own_folder(spark, made)
        made = folder
    return docs
