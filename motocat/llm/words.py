"""Words of raw UTF-8 texts, shared by the operators that read words.

A word is a run of characters other than the six ASCII white-space characters,
which is how ``bytes.split()`` cuts; other Unicode spaces belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts as UTF-8 bytes, one at a time; a null text is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return (text.as_py() or b"" for text in texts.cast(kind))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_key(text):
    """64-bit hash of a text column; null and empty texts share one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
