"""Chat conversations as training text, with column expressions only.

A conversation's turns are collected, sorted and cut into blocks of neighbouring
turns with the same role; a block is written once with its role, its turns
parted by a mark.  The result is a list of segments, each with a flag whether
the model learns from it (assistant texts only), and their concatenation.
Control marks inside texts are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END, NEXT = "<|im_start|>", "<|im_end|>", "<|im_next|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, however many are there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _header(role: Column) -> Column:
    """A role on one line: line feeds in it become ``<\\|n|>``-like marks that texts cannot hold."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def _block(turns: Column) -> Column:
    """Segments of one block of turns with the same role."""
    role = turns[0]["role"]
    learned = role == LEARNED_ROLE
    texts = F.transform(turns, lambda t, i: F.array(
        _segment(F.when(i == 0, F.concat(F.lit(BEGIN), _header(role), F.lit("\n"))).otherwise(NEXT), F.lit(False)),
        _segment(escape(t["text"]), learned)))
    return F.concat(F.flatten(texts), F.array(_segment(F.lit(END + "\n"), F.lit(False))))


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, segments, formatted) from rows of (conv_id, turn, role, text).

    Null texts and roles count as empty.  Repeated turns are all kept, ordered
    by turn, role and text.  Turns without a conversation id form one of their own.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Numbers of the turns that start a block, and one past the last turn.
    roles = F.transform("turns", lambda t: t["role"])
    changes = F.transform(F.arrays_zip(roles.alias("role"), F.concat(F.array(F.lit(None).cast("string")), F.slice(
        roles, F.lit(1), F.size(roles) - 1)).alias("before")), lambda x, i: F.when(~x["role"].eqNullSafe(x["before"]), i))
    starts = F.array_compact(changes)
    chats = chats.withColumn("starts", starts)
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.size("turns")))
    blocks = F.transform(F.arrays_zip(F.col("starts").alias("start"), ends.alias("end")),
                         lambda b: F.slice("turns", b["start"] + 1, b["end"] - b["start"]))
    return (chats.withColumn("segments", F.flatten(F.transform(blocks, _block)))
            .select("conv_id", "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation holds."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.substr(header, F.lit(len(BEGIN) + 1)), F.lit("<|n|>"), F.lit("\n")))
        return F.transform(F.split(F.substr(block, F.length(header) + 2), r"<\|im_next\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text the model learns from, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
