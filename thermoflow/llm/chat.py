"""Format conversations for training: turn order, template markers and a loss mask.

A template states the markers around a turn, the roles that may follow each
other and the roles whose text is trained on.  Everything is built-in SQL
functions: turns are formatted row by row, then one shuffle brings each
conversation together, since a formatted conversation is one sequence.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
INVALID = "invalid"


def _chat_order() -> dict[str, tuple[str, ...]]:
    return {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.

    ``follows`` gives, for each role and for the start, the roles that may come
    next; ``trained`` names the roles whose texts count in the loss.  A control
    string inside a text is written with a backslash before it, and a backslash
    as two, so every text can be read back exactly.
    """

    open: str = "<|im_start|>"
    close: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=_chat_order)


CHAT = ChatTemplate()


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("\\<|"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _final_state(roles: Column, template: ChatTemplate) -> Column:
    """The role that a valid conversation ends in, or ``invalid`` from the first turn out of order."""
    allowed = F.lit([f"{a}>{b}" for a, after in template.follows.items() for b in after])
    return F.aggregate(
        roles,
        F.lit(START),
        lambda state, role: F.when(F.array_contains(allowed, F.concat_ws(">", state, role)), role).otherwise(INVALID),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHAT,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its segments, whether its turns are in order, and the number of turns.

    ``segments`` is an array of ``text`` and ``loss`` whose texts, joined, are
    the formatted conversation; ``loss`` is true for the texts of trained roles
    alone, never for markers.  Turns come by ``turn`` (null first), equal ones by
    role and text; repeated rows are turns of their own.  A null text or role is
    empty.  Conversations out of order are formatted as well, with ``in_order``
    false, so that the caller decides.  Other columns are not carried.
    """
    role_text = F.coalesce(F.col(role), F.lit(""))
    header = F.concat(F.lit(template.open), F.replace(_escape(role_text), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    written = F.array(
        segment(header, F.lit(False)),
        segment(_escape(F.coalesce(F.col(text), F.lit(""))), role_text.isin(*template.trained)),
        segment(F.lit(template.close), F.lit(False)),
    )
    rows = turns.select(
        F.col(conversation), F.struct(F.col(turn).alias("turn"), role_text.alias("role"), written.alias("written")).alias("row")
    )
    whole = rows.groupBy(conversation).agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return whole.select(
        conversation,
        F.size("rows").cast("long").alias("n_turns"),
        (_final_state(F.transform("rows", lambda r: r["role"]), template) != INVALID).alias("in_order"),
        F.flatten(F.transform("rows", lambda r: r["written"])).alias("segments"),
    )


def formatted_text(segments: str | Column = "segments") -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: str | Column = "segments") -> Column:
    """All text under the loss mask, as it was before formatting."""
    return _unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """Turns of a formatted conversation, as an array of ``role`` and ``text``."""
    plain = lambda literal: "".join("\\" + c if c in "<|>" else c for c in literal)
    inside = r"((?:[^\\<{line}]++|\\.|<(?!\|))*+)"
    pattern = (
        f"(?s){plain(template.open)}{inside.format(line=chr(10))}\n{inside.format(line='')}{plain(template.close)}"
    )
    pair = lambda role, text: F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))
    part = lambda group: F.regexp_extract_all(formatted, F.lit(pattern), F.lit(group))
    return F.zip_with(part(1), part(2), pair)


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text and its loss mask."""
    formatted = format_conversations(turns, template).select(
        "conv_id", "in_order", formatted_text().alias("formatted"), trained_text().alias("trained")
    )
    told = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return formatted.withColumn("turns", read_turns(F.col("formatted"), template)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", told), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
