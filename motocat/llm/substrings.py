"""Removal of word sequences that repeat anywhere in a corpus.

A window is ``WINDOW`` consecutive words.  Every word covered by a window that
also starts somewhere else, in another document or in the same one, is removed;
windows are judged on the input texts, never on what is left of them.

Each window belongs to the bucket of its minimiser, the least hash among its
runs of ``GRAM`` words, so equal windows always meet.  Neighbouring windows
mostly share their minimiser and travel together as one packed string, which
moves each word about three times instead of ``WINDOW`` times.  Windows of a
minimiser that more than ``CROWD`` places share, a common phrase in ever new
surroundings, are dealt one by one by their own hash instead, so no bucket holds
more than ``CROWD`` different strings.  Two steps keep most of the text where it is:

* a first pass counts minimisers; a window that repeats has a minimiser that
  occurs twice, so strings whose minimiser occurs once stay at home.  The
  repeated ones are sent to the tasks as a bitmap of fixed size; a false hit
  only moves a packed string.  The crowded ones, whose windows cost far more to
  move, are sent as an exact list.  Where more than ``MOST_CROWDED`` might pass
  ``CROWD`` places, the limit rises until the list is sure to fit;
* a task sends equal strings once and reports their other places itself, so a
  passage copied into every document does not flood its bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motocat.llm.words import shuffle_partitions, text_key, utf8
from motocat.plans.io import remove_own_folder, write_and_read
from motocat.session import job_dir

WINDOW = 35
GRAM = 8
# A bitmap of 2 ** BITMAP_BITS bits (16 MB) marks the repeated minimisers.
BITMAP_BITS = 27
# Places of one minimiser that may meet in one bucket.
CROWD = 1_000
# Crowded minimisers that are sent to the tasks (64 MB).
MOST_CROWDED = 1 << 23
# Low bits of a minimiser hold its place, so that a periodic text shows it twice.
PLACE_BITS = 20
# Strings a task remembers in order to send equal ones once.
REMEMBERED = 200_000
ROWS_AT_ONCE = 20_000


def minimisers(words: list[bytes], window: int) -> np.ndarray:
    """For each window, the least hash of its runs of GRAM words, with its place in the low bits."""
    gram = min(GRAM, window)
    if len(words) < window:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    each = np.fromiter((digest(w) for w in words), np.uint64, len(words))
    n = len(words) - gram + 1
    grams = np.zeros(n, np.uint64)
    for i in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + each[i:i + n]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, width = (grams & ~low) | (np.arange(n, dtype=np.uint64) & low), 1
    span = window - gram + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a run of equal values starts."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)


class Known(NamedTuple):
    """What the tasks know of the whole corpus's minimisers."""

    repeated: np.ndarray  # bitmap of those at two places or more
    crowded: np.ndarray  # sorted, with a last entry above all minimisers

    def is_repeated(self, buckets: np.ndarray) -> np.ndarray:
        slots = buckets & np.uint64((1 << BITMAP_BITS) - 1)
        return self.repeated[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1) == 1

    def is_crowded(self, buckets: np.ndarray) -> np.ndarray:
        return self.crowded[np.searchsorted(self.crowded, buckets)] == buckets


def known_minimisers(docs: DataFrame, text: str, window: int, crowd: int = CROWD) -> Known:
    """Count the places of every minimiser; fewer than ``MOST_CROWDED`` are called crowded."""
    def occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for t in utf8(batch.column(0)):
                least = minimisers(t.split(), window)
                found.append((least[_changes(least)] >> np.uint64(PLACE_BITS)).astype(np.int64))
            yield pa.record_batch({"bucket": np.concatenate(found)})

    spark = docs.sparkSession
    folder = job_dir(spark, "minimisers", fresh=True)
    counts = write_and_read(spark, docs.select(text).mapInArrow(occurrences, "bucket long")
                            .groupBy("bucket").agg(F.count("*").alias("places")).where("places > 1"), folder)
    places = counts.agg(F.sum("places")).first()[0] or 0
    # Each has more than its even share of all places, so there are fewer than MOST_CROWDED.
    crowded = counts.where(F.col("places") > max(crowd, places // MOST_CROWDED)).select("bucket").toArrow()
    # The low bits: being minima, the hashes themselves crowd at the lower end.
    slot = F.col("bucket").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    marks = (counts.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
             .toArrow())  # at most 2 ** (BITMAP_BITS - 6) rows of 12 bytes
    remove_own_folder(spark, folder)
    repeated = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    repeated[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    last = np.iinfo(np.uint64).max
    return Known(repeated.view(np.uint64), np.append(np.sort(crowded["bucket"].to_numpy()).astype(np.uint64), last))


PACKED = T.StructType([
    T.StructField("bucket", T.LongType()),
    T.StructField("doc", T.LongType()), T.StructField("text_key", T.LongType()),
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("packed", T.BinaryType())])
COVERED = T.StructType(PACKED.fields[1:5])


def _table(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    kinds = {"packed": pa.binary()}
    columns = zip(*rows) if rows else [[]] * len(schema.names)
    return pa.record_batch([pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(schema.names, columns)],
                           schema.names)


def _packed_windows(text: bytes, window: int, known: Known) -> Iterator[tuple[int, int, int, bytes, bool]]:
    """(bucket, first word, word after the last, words, crowded) of each string worth sending."""
    words = text.split()
    buckets = minimisers(words, window) >> np.uint64(PLACE_BITS)
    starts = _changes(buckets)
    if not len(starts):
        return
    ends = np.r_[starts[1:], len(buckets)] + window - 1
    repeated = known.is_repeated(buckets[starts])
    starts, ends = starts[repeated], ends[repeated]
    for start, end, crowded in zip(starts.tolist(), ends.tolist(), known.is_crowded(buckets[starts]).tolist()):
        yield int(buckets[start]), start, end, b" ".join(words[start:end]), crowded


def _windows(packed: bytes, window: int) -> Iterator[bytes]:
    words = packed.split(b" ")
    return (b" ".join(words[i:i + window]) for i in range(len(words) - window + 1))


class Met:
    """Strings that a task has met lately, each with its first place until that is reported."""

    def __init__(self):
        self.first: dict[bytes, tuple | None] = {}

    def again(self, packed: bytes, place: tuple) -> list[tuple]:
        """Places to report because an equal string was met before; none for a new string."""
        name = xxhash.xxh3_128_digest(packed)
        if name in self.first:
            first, self.first[name] = self.first[name], None
            return [first, place] if first else [place]
        if len(self.first) >= REMEMBERED:
            self.first.clear()
        self.first[name] = place
        return []


def _report(rows: list[tuple], places: list[tuple]) -> None:
    """Add places of repeats; one that continues the row before is joined to it."""
    for doc, key, start, end in places:
        last = rows[-1] if rows else None
        if last and last[5] is None and last[1:3] == (doc, key) and last[3] <= start <= last[4]:
            rows[-1] = (doc, doc, key, last[3], max(end, last[4]), None)
        else:
            rows.append((doc, doc, key, start, end, None))


def _send(window: int, known) -> object:
    """Packed strings of a task's documents; places of strings it has sent already come without one."""
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, single = Met(), Met()
        rows: list[tuple] = []
        for batch in batches:
            ids, keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for doc, key, text in zip(ids, keys, utf8(batch.column(2))):
                for bucket, start, end, packed, crowded in _packed_windows(text, window, known.value):
                    if places := strings.again(packed, (doc, key, start, end)):
                        _report(rows, places)
                    elif not crowded:
                        rows.append((bucket, doc, key, start, end, packed))
                    else:
                        for at, content in enumerate(_windows(packed, window), start):
                            place = (doc, key, at, at + window)
                            if places := single.again(content, place):
                                _report(rows, places)
                            else:
                                own = xxhash.xxh3_64_intdigest(content) >> 1
                                rows.append((own, *place, content))
                    if len(rows) >= ROWS_AT_ONCE:
                        yield _table(rows, PACKED)
                        rows = []
        yield _table(rows, PACKED)
    return send


class Bucket:
    """Windows of one minimiser: counts them exactly and reports every place of the repeated ones."""

    def __init__(self, window: int):
        self.window = window
        self.strings: dict[bytes, tuple | None] = {}
        self.first: dict[bytes, tuple | None] = {}

    def add(self, doc: int, key: int, start: int, end: int, packed: bytes) -> Iterator[tuple]:
        if packed in self.strings:
            if first := self.strings[packed]:
                yield first
                self.strings[packed] = None
            yield doc, key, start, end
            return
        self.strings[packed] = (doc, key, start, end)
        opened = None
        for i, content in enumerate(_windows(packed, self.window)):
            if content not in self.first:
                self.first[content] = (doc, key, start + i)
                if opened is not None:
                    yield doc, key, opened, start + i - 1 + self.window
                    opened = None
                continue
            if place := self.first[content]:
                yield *place, place[2] + self.window
                self.first[content] = None
            if opened is None:
                opened = start + i
        if opened is not None:
            yield doc, key, opened, end


def _count(window: int) -> object:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        current, bucket = None, Bucket(window)
        for batch in batches:
            for name, doc, key, start, end, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if packed is None:
                    rows.append((doc, key, start, end))
                else:
                    if name != current:
                        current, bucket = name, Bucket(window)
                    rows.extend(bucket.add(doc, key, start, end, packed))
                if len(rows) >= ROWS_AT_ONCE:
                    yield _table(rows, COVERED)
                    rows = []
        yield _table(rows, COVERED)
    return count


KEPT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                     T.StructField("kept_text", T.StringType())])


@F.arrow_udf(KEPT)
def _strip(texts: pa.Array, covers: pa.Array) -> pa.Array:
    """Drop the covered words; the others are joined by one space."""
    rows = []
    for text, ranges in zip(utf8(texts), covers.to_pylist()):
        words = text.split()
        n_words = len(words)
        if ranges:
            kept, at = [], 0
            for r in sorted(ranges, key=lambda r: r["start"]):
                kept += words[at:r["start"]]
                at = max(at, r["end"])
            words = kept + words[at:]
        rows.append((n_words, n_words - len(words), b" ".join(words)))
    n_words, n_removed, kept = zip(*rows) if rows else [[]] * 3
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                       pa.array(kept, pa.binary()).cast(pa.string())], KEPT.names)


def without_repeats(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text",
                    crowd: int = CROWD) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A null text has no words.  Repeated rows are separate documents, so each is
    a repeat of the other.  Columns of the same names are replaced.
    """
    doc_key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)).alias("doc")
    known = docs.sparkSession.sparkContext.broadcast(known_minimisers(docs, text, window, crowd))
    covered = (docs.select(doc_key, text_key(F.col(text)).alias("text_key"), text)
               .mapInArrow(_send(window, known), PACKED)
               .repartition(shuffle_partitions(docs), "bucket").sortWithinPartitions("bucket")
               .mapInArrow(_count(window), COVERED)
               .groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("covers")))
    own = [F.col(f"`{c}`") for c in docs.columns]
    result = (docs.select(F.struct(*own).alias("row"), doc_key, text_key(F.col(text)).alias("text_key"))
              .join(covered, ["doc", "text_key"], "left")
              .withColumn("kept", _strip(F.col("row")[text], F.col("covers"))))
    return result.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in KEPT.names], "kept.*")
