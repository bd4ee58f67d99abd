"""Format conversations as training text, with a loss flag for every segment.

A template states how turns are marked, which roles are trained on, and which role may follow which.
The roles of a conversation run through the template's finite-state machine; the result tells
whether their order is valid. Marks inside texts are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """``open`` + role + newline, the text, then ``close`` + newline, for every turn.

    Both marks begin with ``<|``. ``next_state`` maps a state and a role to the next state;
    what isn't listed is invalid, and so is an end in a state outside ``final``.
    """

    open: str
    close: str
    trained: tuple[str, ...]
    start: str
    next_state: dict[tuple[str, str], str]
    final: tuple[str, ...]


CHAT = Template(
    open="<|im_start|>",
    close="<|im_end|>",
    trained=("assistant",),
    start="start",
    next_state={
        ("start", "system"): "instructed",
        ("start", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    },
    final=("answered",),
)
INVALID = "invalid"
#: Stands for a line break inside a role. Escaped text can't hold it.
LINE_BREAK = "<|n|>"


def escaped(text: Column) -> Column:
    """``<`` followed by bars gets one more bar, so no mark can stand inside a text."""
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def final_state(roles: Column, template: Template) -> Column:
    """The state after all roles, or INVALID."""
    moves = F.create_map(*[F.lit(x) for (state, role), after in template.next_state.items() for x in (f"{state}\n{role}", after)])
    return F.aggregate(roles, F.lit(template.start), lambda state, role: F.coalesce(F.try_element_at(moves, F.concat(state, F.lit("\n"), role)), F.lit(INVALID)))


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per ``conv_id``: ``segments``, an array of ``text`` and ``loss``, and ``valid_order``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are in the order of ``turn``, null
    first, ties by role and text; repeated rows are repeated turns. Null roles and texts are empty.
    The formatted text is all segments joined; loss is set for the texts of trained roles and
    nothing else. A conversation is one row, as a training example is.
    """
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))

    def marked(turn: Column) -> Column:
        name = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(LINE_BREAK))
        return F.array(
            segment(F.concat(F.lit(template.open), name, F.lit("\n")), F.lit(False)),
            segment(escaped(turn["text"]), turn["role"].isin(*template.trained)),
            segment(F.lit(template.close + "\n"), F.lit(False)),
        )

    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", marked)).alias("segments"),
            final_state(F.transform("turns", lambda t: t["role"]), template).isin(*template.final).alias("valid_order"),
        )
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    parts = F.slice(F.split(text, rf"\Q{template.open}\E"), F.lit(2), F.greatest(F.size(F.split(text, rf"\Q{template.open}\E")) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(template.close))
        return F.struct(unescaped(F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"), unescaped(body).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format all conversations, read them back, and sum each up in a row to check or compare it by.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline for every turn
    read back), ``loss_chars`` and ``loss_sha256`` (of the text under the loss mask), ``formatted_chars``
    and ``valid_order``.
    """
    # An inlined one-element array computes the texts once, however often they are used below.
    done = format_conversations(turns, template).select(
        "conv_id", "valid_order", F.inline(F.array(F.struct(formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("trained"))))
    )
    read = done.select("*", F.inline(F.array(F.struct(read_turns(F.col("formatted"), template).alias("turns")))))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
