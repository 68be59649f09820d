"""Rebuild conversations from their event logs and render them for training.

A chat service logs events: a message, streamed additions to it, an edit, or a
request to regenerate it.  ``fold_events`` turns the log of a conversation into
its final messages, and ``render_conversations`` writes them as one text each, with
the spans that count for the loss.  Everything runs as DataFrame functions over
one shuffle by conversation.

Texts can contain strings that a template or tokenizer takes for control marks,
such as ``<|im_end|>`` or ``</s>``.  They get one more backslash after their
first character, which ``unescape`` removes again; other text stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of a control mark.
_MARK = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _MARK, "$1$2")


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_in(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of event logs.

    ``events`` has conv_id, seq, message (its place in the conversation), kind, role
    and text.  Kinds: ``message`` starts a message, ``delta`` adds to it, ``edit``
    replaces its text so far, and ``regenerate`` drops it and all later messages as
    they were then.  Seq orders the events; equal ones follow their texts.  Other
    kinds are ignored.  A null text or role counts as empty; the role is the last
    that an event names.  Null conversations form one conversation.
    """
    thread = Window.partitionBy("conv_id")
    is_kind = lambda *kinds: F.col("kind").isin(*kinds)
    kept = (events.select("conv_id", "seq", "message", "kind", "role", "text")
            .withColumn("dropped", F.max(F.when(is_kind("regenerate"), F.col("seq"))).over(
                thread.orderBy("message").rangeBetween(Window.unboundedPreceding, Window.currentRow)))
            .where(is_kind("message", "delta", "edit") & (F.col("dropped").isNull() | (F.col("seq") > F.col("dropped"))))
            .withColumn("base", F.max(F.when(is_kind("message", "edit"), F.col("seq"))).over(
                Window.partitionBy("conv_id", "message"))))
    current = F.col("base").isNull() | (F.col("seq") >= F.col("base"))
    parts = F.sort_array(F.collect_list(F.when(current, F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))))
    return (kept.groupBy("conv_id", "message")
            .agg(F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
                 F.array_join(F.transform(parts, lambda x: x["text"]), "").alias("text")))


def render_conversations(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One text a conversation: (conv_id, n_turns, formatted, loss_spans).

    ``loss_spans`` are the (start, chars) of the texts of ``loss_role``, in
    characters from 0.  Messages follow each other by ``message``.
    """
    order = Window.partitionBy("conv_id").orderBy("message")
    head = F.concat(F.lit(START), _role_out(F.col("role")), F.lit("\n"))
    lines = (messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
             .withColumn("line", F.concat("head", "body", F.lit(END)))
             .withColumn("stop", F.sum(F.char_length("line").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("start", F.col("stop") - F.char_length("line") + F.char_length("head")))
    rows = F.sort_array(F.collect_list(F.struct("message", "line", "role", "start", F.char_length("body").cast("long").alias("chars"))))
    return (lines.groupBy("conv_id").agg(rows.alias("rows"))
            .select("conv_id", F.size("rows").cast("long").alias("n_turns"),
                    F.array_join(F.transform("rows", lambda x: x["line"]), "").alias("formatted"),
                    F.transform(F.filter("rows", lambda x: x["role"] == loss_role),
                                lambda x: F.struct(x["start"].alias("start"), x["chars"].alias("chars"))).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation."""
    lines = F.split(formatted, r"<\|im_end\|>\n")
    body = lambda x: F.substr(x, F.lit(len(START) + 1))
    return F.transform(F.slice(lines, F.lit(1), F.size(lines) - 1), lambda x: F.struct(
        _role_in(F.substring_index(body(x), "\n", 1)).alias("role"),
        unescape(F.substr(body(x), F.locate("\n", body(x)) + 1)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was written."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["chars"].cast("int")))), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Render stored turns (conv_id, turn, role, text) and sum up what reads back.

    Every row is a turn of its own, also where a turn number repeats; such rows
    follow by role and text.  Digests are SHA-256 in lowercase hex.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    events = rows.select("conv_id", "role", "text", F.lit("message").alias("kind"), place.alias("seq"), place.alias("message"))
    read = (render_conversations(fold_events(events))
            .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                    read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
