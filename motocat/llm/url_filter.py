"""URL allow and block rules, matched by sorted sweeps.

A rule names a host and a path prefix; it fits that host, all its subdomains and
every path that starts so.  Written from the right, ``www.example.com`` becomes the
key ``com.example.www.``, and a host with all its subdomains is one interval of
sorted keys.  Under one host, a rule's prefix is an interval of sorted paths.  Both
kinds of intervals nest, so one sweep serves both: over starts, ends and points in
order, the running count of open intervals is the depth of a stack, and its top is
the interval that last opened at this depth.  The first sweep finds for every host
the innermost host that has rules, and with it all hosts around that one; the second
finds the rule with the longest path under each of them.

A group with more points than an average task (a top-level domain, or a host that
fills much of the table) is swept in several parts, each with its own copy of that
group's intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from motocat.llm.words import shuffle_partitions
from motocat.session import work_dir

DEFAULT_VERDICT = "allow"
LEAST_PER_SWEEP = 1_000
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the path, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from right to left, each ended by a dot: subdomains start with their domain's key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def innermost(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """(point, top): ``content`` of the smallest interval around each point, for points inside any.

    ``points`` has group, at and point; ``intervals`` has group, prefix and content.
    An interval holds every ``at`` of its group that starts with ``prefix``, and no
    two of a group are equal.
    """
    partitions = shuffle_partitions(points)
    sizes = points.join(intervals.select("group").distinct(), "group", "left_semi").groupBy("group").count()
    each = max(LEAST_PER_SWEEP, (sizes.agg(F.sum("count")).first()[0] or 0) // partitions)
    parts = sizes.select("group", F.ceil(F.col("count") / each).cast("int").alias("parts")).checkpoint()

    copies = intervals.join(parts, "group").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    no_point, no_content = (F.lit(None).cast(df.schema[c].dataType) for df, c in ((points, "point"), (intervals, "content")))
    opens = copies.select("group", "part", F.col("prefix").cast("binary").alias("at"), F.lit(1).alias("step"),
                          F.col("content").alias("opened"), no_point.alias("point"))
    # No UTF-8 text holds the byte FF, so this sorts after every text with the prefix.
    closes = opens.select("group", "part", F.concat("at", F.lit(b"\xff")).alias("at"), F.lit(-1).alias("step"),
                          no_content.alias("opened"), "point")
    own_part = F.pmod(F.xxhash64("point"), F.col("parts")).cast("int")
    asked = points.join(parts, "group").select("group", own_part.alias("part"), F.col("at").cast("binary").alias("at"),
                                               F.lit(0).alias("step"), no_content.alias("opened"), "point")
    # At equal places an interval opens before the point is read.
    sweep = [F.col("at"), F.col("step").desc()]
    depth = F.sum("step").over(Window.partitionBy("group", "part").orderBy(*sweep)
                               .rowsBetween(Window.unboundedPreceding, 0))
    top = F.last("opened", ignorenulls=True).over(
        Window.partitionBy("group", "part", "depth").orderBy(*sweep).rowsBetween(Window.unboundedPreceding, 0))
    # Dealt by group and part: the tables before are dealt by group alone, which would undo the split.
    return (opens.unionByName(closes).unionByName(asked).repartition(partitions, "group", "part")
            .withColumn("depth", depth).withColumn("top", F.when(F.col("depth") > 0, top))
            .where("point is not null and top is not null").select("point", "top"))


def matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for each distinct (host, path) that a rule fits; the longest rule wins.

    ``rules`` has host, path and verdict.  Of rules with the same host and path
    a block wins.
    """
    work_dir(addresses.sparkSession)  # names the checkpoint folder
    rules = (rules.where("host is not null and path is not null")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    region = F.substring_index("host", ".", -1).alias("group")
    # Each host with rules, and the hosts around it that have some too.
    ruled = rules.select("host").distinct()
    labels = F.split("host", r"\.")
    around = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    stacks = (ruled.select("host", F.explode(around).alias("outer")).join(ruled.select(F.col("host").alias("outer")), "outer")
              .groupBy("host").agg(F.collect_list("outer").alias("content")))
    hosts = addresses.select("host").distinct().select(region, host_key(F.col("host")).alias("at"), F.col("host").alias("point"))
    found = innermost(hosts, stacks.select(region, host_key(F.col("host")).alias("prefix"), "content")).checkpoint()

    under = found.select(F.col("point").alias("host"), F.explode("top").alias("group"))
    paths = addresses.select("host", "path").distinct().join(under, "host").select(
        "group", F.col("path").alias("at"), F.struct("host", "path").alias("point"))
    whole = F.concat("host", "path")
    rule = F.struct(F.length(whole).alias("length"), whole.alias("rule"), "verdict")
    best = innermost(paths, rules.select(F.col("host").alias("group"), F.col("path").alias("prefix"), rule.alias("content")))
    return best.groupBy("point").agg(F.max("top").alias("top")).select("point.host", "point.path", "top.rule", "top.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    Null URLs and URLs without ``://`` have an empty host and path and get the
    default verdict, like every URL that no rule fits.  Repeated rows stay;
    columns of the four names are replaced.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    read = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
                        host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    return (read.join(matching_rules(read, rules), ["host", "path"], "left")
            .select(*[F.col("row")[c].alias(c) for c in own], "host", "path", "rule",
                    F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")))
