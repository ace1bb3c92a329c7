"""Writing job outputs and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet.

    Rows are sorted by ``sort_by`` inside each file so that readers filtering
    on the key skip row groups.  A rerun replaces the same folder.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None,
                   sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return a read-back with the same columns.

    Reading with the known schema also serves a partitioned table without
    rows, which leaves no file to infer one from.
    """
    write_table(df, path, partition_by, sort_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the write to ``path`` finished."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run.

    Only for staging folders made by the caller; never for a path that came
    from an argument, a setting or the data.  Uses the Hadoop file system of
    the path, so it works on any shared storage Spark writes to.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session: leave the folder in place
        return
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hpath, True)
