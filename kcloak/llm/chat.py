r"""Conversations rebuilt from event logs and rendered as training text.

A log has one row per event: conversation, sequence number, turn, kind, role
and text.  ``delta`` adds text to its turn.  ``edit`` replaces the turn's text
by its own.  ``regenerate`` does so too, and withdraws every later turn that
was logged before it, since those answered a reply that no longer stands.  A
turn takes the role of its first event that still counts; a turn without such
events is gone.

Each turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Strings
that a tokenizer may read as control tokens can also occur in what people
write; there, a backslash is put after their first character and every
backslash is doubled, which can be undone exactly.

Everything here is DataFrame functions.  Events are first gathered by turn, so
one very long conversation is spread over the cluster until its finished turns
are joined.  Null texts and roles count as empty, a null conversation id is a
conversation, equal sequence numbers are taken in the order of kind, role and
text, and repeated rows are events of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# What follows the first character of a control string: chat markers of common templates.
_CONTROL_TAILS = r"\|[a-z_]+\|>|/?s>|</?SYS>>|/?INST\]"


def escape(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, rf"([<\[])(?={_CONTROL_TAILS})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def rebuild(events: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, the final messages in order (``turn``, ``role``, ``text``).

    Reads the columns ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and ``text``.
    """
    log = events.groupBy("conv_id", "turn").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind", "role", "text"))).alias("log"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("redone"))
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    standing = log.withColumn("withdrawn", F.max("redone").over(earlier)).withColumn(
        "log", F.when(F.col("withdrawn").isNull(), F.col("log"))
        .otherwise(F.filter("log", lambda e: e["seq"] > F.col("withdrawn"))))
    # The text since the last event that started it anew.
    resets = F.transform("log", lambda e: F.coalesce(e["kind"].isin("edit", "regenerate"), F.lit(False)))
    since = F.greatest(F.size("log") - F.array_position(F.reverse(resets), True).cast("int") + 1, F.lit(1))
    since = F.when(F.array_contains(resets, True), since).otherwise(1)
    counted = F.slice("log", since, F.size("log"))
    message = F.struct("turn", F.coalesce(F.col("log")[0]["role"], F.lit("")).alias("role"),
                       F.array_join(F.transform(counted, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"))
    return standing.filter(F.size("log") > 0).select("conv_id", message.alias("message")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("turns"))


def render(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``parts``: the training text in pieces, ``trained`` where the loss counts.

    The text is the pieces joined (``formatted``); the loss counts for what assistants said, not for markers.
    """
    def parts(m: Column) -> Column:
        def part(text: Column, trained: Column) -> Column:
            return F.struct(text.alias("text"), trained.alias("trained"))

        return F.array(part(F.concat(F.lit(START), escape(m["role"]), F.lit(BETWEEN)), F.lit(False)),
                       part(escape(m["text"]), m["role"] == "assistant"), part(F.lit(END), F.lit(False)))

    return conversations.select("conv_id", F.flatten(F.transform("turns", parts)).alias("parts"))


def formatted(parts: Column) -> Column:
    return F.array_join(parts["text"], "")


def read_back(text: Column) -> Column:
    """The turns of a rendered conversation: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(text, r"<\|im_end\|>"), lambda t: t != "")

    def turn(t: Column) -> Column:
        halves = F.split(F.substr(t, F.lit(len(START) + 1)), r"<\|im_sep\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(turns, turn)


def digests(rendered: DataFrame) -> DataFrame:
    """Turn count, loss length and digests of each rendered conversation, all read back from its text and mask."""
    loss = F.array_join(F.transform(F.filter("parts", lambda p: p["trained"]), lambda p: unescape(p["text"])), "")
    texts = rendered.select("conv_id", formatted(F.col("parts")).alias("formatted"), loss.alias("loss"))
    turns = texts.withColumn("turns", read_back(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
