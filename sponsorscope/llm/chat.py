"""Training text of conversations, rebuilt from their event logs.

Chat services log what happened, not what was said in the end: a message opens,
its text arrives in pieces, it may be edited later, and an answer may be
generated again. ``final_messages`` folds such a log into the messages that
stand; ``render`` writes them with turn markers and a loss mask over the
assistant's words; ``read_turns`` reads them back.

Event kinds: ``message`` opens a turn with a role and a first text, ``delta``
appends to it, ``edit`` replaces the text so far, ``regenerate`` discards it and
starts anew. Deltas after an edit or a regeneration append to the new text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>\n"
# Strings that common chat templates read as commands; a backslash behind the first character disarms them.
CONTROL = r"(\|[a-z_]+\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` with every control string disarmed; ``unescape`` reverses it exactly."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL, r"$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """One row per turn (``conv_id``, ``turn``, ``role``, ``text``) from events (those columns, ``seq``, ``kind``).

    Events apply in order of ``seq``, then of kind and text where it ties. Only
    what follows the last edit or regeneration of a turn counts. Null texts are
    empty, an unknown or null kind appends, and the role is that of the turn's
    latest event with one, or empty. A null ``conv_id`` is a conversation of its
    own. Events are folded per turn, so a long conversation stays spread out.
    """
    piece = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    anew = F.col("kind").isin("message", "edit", "regenerate")
    folded = events.groupBy("conv_id", "turn").agg(
        F.array_sort(F.collect_list(piece)).alias("pieces"),
        F.max(F.when(anew, piece)).alias("start"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("speaker"),
    )
    standing = F.filter("pieces", lambda p: F.col("start").isNull() | (p >= F.col("start")))
    return folded.select(
        "conv_id", "turn",
        F.coalesce("speaker.role", F.lit("")).alias("role"),
        F.array_join(F.transform(standing, lambda p: p["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted``, and ``loss_spans`` over the assistant's texts in it.

    A span holds the number of its turn in the text (from 0), its start and its
    length, in code points of ``formatted``. Turns follow in order of ``turn``, then
    of role and text.
    """
    opening = F.concat(F.lit(OPEN), escape(F.translate("role", "\n", " ")), F.lit("\n"))
    parts = messages.select("conv_id", "turn", "role", "text", opening.alias("opening"), escape(F.col("text")).alias("body"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length("opening") + F.char_length("body") + len(CLOSE)
    placed = parts.select(
        "conv_id", "role", "opening", "body",
        (F.row_number().over(in_order) - 1).alias("place"),
        F.coalesce(F.sum(length.cast("long")).over(before), F.lit(0)).alias("start"),
    )
    span = F.struct(
        F.col("place").alias("turn"),
        (F.col("start") + F.char_length("opening")).alias("start"),
        F.char_length("body").cast("long").alias("length"),
    )
    return placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", F.concat("opening", "body", F.lit(CLOSE)).alias("out")))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss_spans"),
    ).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["out"]), "").alias("formatted"),
        "loss_spans",
    )


def read_turns(rendered: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text of each turn) and ``loss_text`` (all text under the mask), read from the output."""
    pieces = F.slice(F.split("formatted", r"<\|turn\|>", -1), 2, 1 << 30)
    body = lambda p: F.substring_index(p, "\n", 1)
    turn = lambda p: F.struct(
        unescape(body(p)).alias("role"),
        unescape(p.substr(F.char_length(body(p)) + 2, F.char_length(p) - F.char_length(body(p)) - 1 - len(CLOSE))).alias("text"),
    )
    masked = lambda s: unescape(
        F.get(F.col("pieces"), s["turn"]).substr(
            F.char_length(body(F.get(F.col("pieces"), s["turn"]))) + 2, s["length"].cast("int")
        )
    )
    return (
        rendered.withColumn("pieces", pieces)
        .withColumn("turns", F.transform("pieces", turn))
        .withColumn("loss_text", F.array_join(F.transform("loss_spans", masked), ""))
        .drop("pieces")
    )


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of each rendered conversation, read back from its output."""
    read = read_turns(rendered)
    transcript = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
