"""Credentials in texts, found with column expressions only.

Three patterns are secrets wherever they stand: assignments to names such as
``password``, cloud access keys and long hexadecimal strings.  Other parts of a
credential are weak evidence: a random-looking string, a login name or a
service address is common in clean text.  They are linked instead: every login
name or access key opens a scope around itself, and weak parts are reported only
where a secret, an identifier and, for addresses, both lie in one scope.

Texts with a match give one row for each match, copies of a text together.
Running sums over these rows give the places, and the parts are linked by an
interval join: a sweep over starts and scope ends in order, which keeps how far
the identifiers and the secrets seen so far reach.  The work grows with the number
of matches, not with their pairs.  Clean texts stay where they are.

Spans are in characters, from ``start`` up to ``end``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from motocat.session import work_dir

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"(AKIA[A-Z0-9]{12,})"
HEX = r"([0-9a-f]{32,})"
BASE = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
LEAST_ASSIGNED = 8

WEAK_SECRET = r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}+)"
WEAK_LOGIN = r"(?i:user(?:name)?|login|client_?id|account)\x20*[:=]\x20*([^\s,;]+)"
WEAK_ENDPOINT = r"((?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]+)"
SCOPE = 200

KINDS = ["assign", "access", "hex", "secret", "login", "endpoint"]
SPANS = "array<struct<start:int,kind:int,end:int>>"
MASK = "[SECRET]"


def _random_looking(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")


PATTERNS = [ASSIGN, ACCESS, HEX, WEAK_SECRET, WEAK_LOGIN, WEAK_ENDPOINT]
# What group 1 of a match must pass.
GOOD = {"assign": lambda value: F.length(value) >= LEAST_ASSIGNED, "secret": _random_looking}
# Kinds that a weak part must lie near, for each kind of weak part.
IDENTIFIERS, SECRETS = ["access", "login"], ["assign", "hex", "secret"]


def _matches(text: Column) -> Column:
    """Leftmost non-overlapping matches of every kind: number, size and gap to the match before, in characters."""
    def of(kind: str, pattern: str) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
        good = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), GOOD.get(kind, lambda _: F.lit(True)))
        zipped = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), good.alias("good"))
        # The last gap is what follows the last match.
        return F.transform(F.filter(zipped, lambda m: m["size"].isNotNull()), lambda m, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), i.alias("number"), m["gap"], m["size"], m["good"]))
    return F.concat(*map(of, KINDS, PATTERNS))


def _is(kinds: list[str]) -> Column:
    return F.col("kind").isin(*[KINDS.index(kind) for kind in kinds])


def _linked_spans(texts: DataFrame) -> DataFrame:
    """(key, base_spans, spans, clear) of each distinct text (key, content).

    ``clear`` has the stretches (start, size) before spans, as far as no other span covers them.
    """
    matches = texts.select("key", F.explode(_matches(F.col("content"))).alias("m")).select("key", "m.*").distinct()
    before = Window.partitionBy("key", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.col("size")).over(before).cast("int")
    spans = matches.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).where("good")

    # A part is near another that starts before its scope ends and whose own scope reaches its start.
    read = F.struct(F.col("start").alias("at"), F.lit(1).alias("asks"))
    ask = F.struct((F.col("end") + SCOPE).alias("at"), F.lit(0).alias("asks"))
    sweep = Window.partitionBy("key").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    steps = spans.select("key", "start", "kind", "end", F.inline(F.array(read, ask)))
    near = [F.coalesce(F.max(F.when(_is(kinds) & (F.col("asks") == 1), F.col("end"))).over(sweep) > F.col("start") - SCOPE, F.lit(False))
            for kinds in (IDENTIFIERS, SECRETS)]
    linked = (steps.withColumn("by_identifier", near[0]).withColumn("by_secret", near[1]).where("asks = 0").where(
        _is(list(BASE)) | _is(["secret"]) & F.col("by_identifier") | _is(["login"]) & F.col("by_secret")
        | _is(["endpoint"]) & F.col("by_identifier") & F.col("by_secret")))

    earlier = Window.partitionBy("key").orderBy("start", "kind", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(earlier), F.lit(0))
    span = F.struct("start", "kind", "end")
    clear = F.when(F.col("start") >= F.col("reached"), F.struct(F.col("reached").alias("start"), (F.col("start") - F.col("reached")).alias("size")))
    return linked.withColumn("reached", reached).groupBy("key").agg(
        F.sort_array(F.collect_list(F.when(_is(list(BASE)), span))).alias("base_spans"),
        F.sort_array(F.collect_list(span)).alias("spans"), F.sort_array(F.collect_list(clear)).alias("clear"))


def _searched(docs: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """Rows (row, content) of clean texts, and those of the others with their spans."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("content"))
    # Login names and addresses count only beside one of these.
    suspect = reduce(Column.__or__, [F.col("content").rlike(p) for p in (ASSIGN, ACCESS, HEX, WEAK_SECRET)])
    work_dir(docs.sparkSession)  # names the checkpoint folder
    # Few texts are suspect.  Kept apart, they are not searched for among all texts again.
    marked = rows.where(suspect).withColumn("key", F.sha2("content", 256)).checkpoint()
    return rows.where(~suspect), marked.join(_linked_spans(marked.select("key", "content")), "key", "left")


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` (the three sure patterns) and ``spans`` (these and linked weak parts).

    Both are arrays of (start, kind, end) in order, where kind numbers ``KINDS``.
    Null and empty texts have none; columns of the two names are replaced.
    """
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("base_spans", "spans")]
    none, (clean, found) = F.array().cast(SPANS), _searched(docs, text)
    return clean.select(*own, none.alias("base_spans"), none.alias("spans")).union(
        found.select(*own, F.coalesce("base_spans", none), F.coalesce("spans", none)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask; other texts stay as they are.

    Spans that overlap share a mask.  Null and empty texts and repeated rows stay.
    """
    clean, found = _searched(docs, text)
    last = F.aggregate("spans", F.lit(0), lambda end, span: F.greatest(end, span["end"]))
    rest = F.struct(last.alias("start"), (F.length("content") - last).alias("size"))

    # As an array of characters, made once, a text gives any of its parts without being read from its start.
    def joined(read: Column) -> Column:
        return F.array_join(F.transform(read["clear"], lambda c: F.array_join(
            F.slice(read["characters"], c["start"] + 1, c["size"]), "")), MASK)
    read = F.struct(F.split("content", "").alias("characters"), F.concat("clear", F.array(rest)).alias("clear"))
    masked = F.when(F.size("spans") > 0, F.get(F.transform(F.array(read), joined), 0)).otherwise(F.col("row")[text])
    return clean.select("row.*").union(found.select(
        *[(masked if c == text else F.col("row")[c]).alias(c) for c in docs.columns]))
