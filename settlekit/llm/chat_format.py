"""Chat formatting: conversations become training text with a loss mask.

A :class:`ChatTemplate` declares the control strings around a turn, the order in which
roles may follow each other and the roles that are trained on. A finite-state machine
over the roles checks the turn order; every turn becomes three segments (its header,
its text, its end mark), each with a flag that says whether the text counts towards the
loss. Control strings that occur inside roles or texts are escaped reversibly, so the
output can always be read back into the turns it was made from.

Everything is a DataFrame expression: one shuffle brings a conversation's turns
together, and no Python runs on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, turn order and trained roles of a chat format.

    All control strings start with ``lead`` and hold it nowhere else. A backslash put
    behind the ``lead`` of a control string in ordinary text keeps the two apart; text
    that already holds such backslashes gets one more, which makes the step reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "<<SYS>>")
    lead: str = "<"
    trained_roles: tuple[str, ...] = ("assistant",)
    #: state -> role -> next state; a role without an entry is out of order.
    order: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "ready", "user": "asked"},
            "ready": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        controls = (self.turn_start, self.role_end, self.turn_end)
        if any(not c.startswith(self.lead) or self.lead in c[1:] for c in controls):
            raise ValueError("a control string must start with the lead and hold it only there")
        if len(set(controls)) < 3 or any(a != b and a.startswith(b) for a in controls for b in controls):
            raise ValueError("control strings must differ, none being the start of another")

    @property
    def _tails(self) -> str:
        controls = (self.turn_start, self.role_end, self.turn_end, *self.reserved)
        return "|".join(re.escape(c[len(self.lead):]) for c in controls)

    def escape(self, text: Column) -> Column:
        """``text`` with a backslash added inside each control string."""
        return F.regexp_replace(text, rf"{re.escape(self.lead)}(?=\\*(?:{self._tails}))", self.lead + r"\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of :meth:`escape`."""
        return F.regexp_replace(text, rf"{re.escape(self.lead)}\\(?=\\*(?:{self._tails}))", self.lead)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its training text, segments and turn-order verdict.

    Columns: ``conversation`` (under its own name), ``formatted``, ``segments`` (array of
    text and loss flag, in order; their texts joined are ``formatted``), ``valid_order``
    and ``first_bad_turn`` (position from 0 of the first turn out of order; NULL if the
    order is right or the conversation merely ends early).

    Turns are taken by ``turn``; equal or NULL turn numbers (first) are ordered by role
    and text, and repeated rows stay repeated turns. NULL roles and texts count as empty,
    an empty role is always out of order. Rows with a NULL conversation form one
    conversation. Other columns are ignored; an empty table gives no rows.
    """
    t = template
    rows = turns.select(
        F.col(conversation).alias("id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("t"),
    )
    ordered = rows.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    steps = [(F.lit(f"{state}\n{r}"), F.lit(nxt)) for state, roles in t.order.items() for r, nxt in roles.items()]
    table = F.create_map(*[x for pair in steps for x in pair])

    def advance(acc: Column, row: Column) -> Column:
        after = F.element_at(table, F.concat(acc["state"], F.lit("\n"), row["role"]))
        return F.struct(
            F.coalesce(after, F.lit("wrong")).alias("state"),
            F.when(after.isNull() & (acc["state"] != "wrong"), acc["seen"]).otherwise(acc["bad"]).alias("bad"),
            (acc["seen"] + 1).alias("seen"),
        )

    start = F.struct(F.lit("start").alias("state"), F.lit(None).cast("int").alias("bad"), F.lit(0).alias("seen"))

    def segment(content: Column, loss) -> Column:
        return F.struct(content.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda r: F.array(
                segment(F.concat(F.lit(t.turn_start), t.escape(r["role"]), F.lit(t.role_end)), False),
                segment(t.escape(r["text"]), r["role"].isin(*t.trained_roles)),
                segment(F.lit(t.turn_end), False),
            ),
        )
    )
    out = ordered.select("id", segments.alias("segments"), F.aggregate("turns", start, advance).alias("walk"))
    return out.select(
        F.col("id").alias(conversation),
        F.array_join(F.col("segments.text"), "").alias("formatted"),
        "segments",
        F.col("walk.state").isin(*t.final_states).alias("valid_order"),
        F.col("walk.bad").alias("first_bad_turn"),
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (array of role and text) that a formatted conversation was made from."""
    t = template
    parts = F.split(formatted, re.escape(t.turn_end), -1)
    bodies = F.slice(parts, 1, F.size(parts) - 1)

    def turn(body: Column) -> Column:
        halves = F.split(body, re.escape(t.role_end), 2)
        return F.struct(
            t.unescape(F.substring(halves[0], len(t.turn_start) + 1, 2**31 - 1)).alias("role"),
            t.unescape(halves[1]).alias("text"),
        )

    return F.transform(bodies, turn)


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: template.unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed of each
    turn), loss_chars and loss_sha256 (all text under the loss mask), formatted_chars,
    valid_order and first_bad_turn. Comparing the digests with those of the source shows
    that nothing was lost or changed.
    """
    out = format_conversations(turns, template).select(
        "*", read_turns(F.col("formatted"), template).alias("back"), loss_text(F.col("segments"), template).alias("trained")
    )
    lines = F.array_join(F.transform("back", lambda r: F.concat(r["role"], F.lit("\n"), r["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
        "first_bad_turn",
    )
