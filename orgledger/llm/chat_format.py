"""Conversations as training text: turn order checked, turns marked, loss flags per segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``<|role|>``, a line break, its text, ``<|end|>``, a line break.

    ``follows`` is the machine that turns must obey: the roles that may come after each role,
    with ``""`` as the start.  ``last`` are the roles a conversation may end with.
    ``learned`` are the roles whose texts count in the loss.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    last: Sequence[str] = ("assistant",)
    learned: Sequence[str] = ("assistant",)
    end: str = "<|end|>\n"

    def header(self, role: Column) -> Column:
        return F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>\n"))


#: Every control string begins with ``<|``, so none can occur in a text in which each ``<``,
#: any backslashes and ``|`` in a row have one backslash more.
def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _obeys(roles: Column, template: ChatTemplate) -> Column:
    """Run the machine over the roles: the state is the last role, and null once a turn is out of order."""
    allowed = F.create_map(*[x for a, following in template.follows.items() for x in (F.lit(a), F.array(*map(F.lit, following)))])
    state = F.aggregate(roles, F.lit(""), lambda s, role: F.when(F.array_contains(F.try_element_at(allowed, s), role), role))
    return F.coalesce(state.isin(*template.last), F.lit(False))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``in_order`` (whether the machine accepts its
    turns) and ``segments``, an array of ``text`` and ``loss`` whose texts joined are the
    training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows go by turn, then role and
    text.  Every turn is written, also in conversations that are out of order; drop those by
    the flag.  A null text or role is empty, a null turn comes first, repeated rows are turns
    of their own, and rows without a ``conv_id`` are one conversation.  Texts keep any
    characters: control strings within them are escaped, see :func:`read_turns`.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.select("conv_id", said.alias("said")).groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))

    def segments(turn: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        none = F.lit(False)
        return F.array(
            part(template.header(turn["role"]), none),
            part(escaped(turn["text"]), turn["role"].isin(*template.learned)),
            part(F.lit(template.end), none),
        )

    return grouped.select("conv_id", _obeys(F.col("said.role"), template).alias("in_order"), F.flatten(F.transform("said", segments)).alias("segments"))


def training_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """All text that counts in the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns in a training text, as an array of ``role`` and ``text``: undoes the formatting."""
    written = F.filter(F.split(text, _literal(template.end)), lambda t: t != "")
    header = r"(?s)^<\|([^|]*)\|>\n"
    return F.transform(
        written,
        lambda t: F.struct(F.url_decode(F.regexp_extract(t, header, 1)).alias("role"), unescaped(F.regexp_replace(t, header, "")).alias("text")),
    )


def _literal(text: str) -> str:
    return "\\Q" + text + "\\E"
