"""Chat formatting: turn order, templates and loss flags, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings start with ``<|``. In a text, ``<``, any backslashes and ``|`` get one backslash more.
_CONTROL = r"<(\\*)\|"
_ESCAPED = r"<\\(\\*)\|"


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around each turn, whose text is learned, and which turns may follow which.

    A turn is written as ``opening``, role, ``middle``, text, ``closing``. The
    three are control strings: they start with ``<|`` and do not occur in one
    another. ``turns`` maps each state of the turn order to the roles that may
    come next; a role is the state after its turn, and ``start`` the first state.
    """

    opening: str = "<|turn|>"
    middle: str = "<|says|>"
    closing: str = "<|end|>"
    learned: Sequence[str] = ("assistant",)
    start: str = "start"
    turns: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


def escape(text: Column) -> Column:
    """Break up control strings in a text, so that only the template's own remain."""
    return F.regexp_replace(text, _CONTROL, r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _ESCAPED, "<$1|")


def _valid(turns: Column, template: ChatTemplate) -> Column:
    """Whether a state machine accepts the roles of the turns, in order."""
    steps = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.turns.items() for b in after])

    def step(state: Column, turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        return F.when(F.array_contains(steps, F.concat(state, F.lit("\n"), role)), role).otherwise("")

    return F.aggregate(turns, F.lit(template.start), step) != ""


def format_chats(rows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format conversations for training.

    ``rows`` has one row per turn: ``conv_id, turn, role, text``; other columns
    are ignored. Returns one row per conversation: ``conv_id``, ``valid`` (the
    turn order is allowed) and ``segments``, an array of ``text`` and ``loss``.
    Joined, the segments are the formatted conversation; those with ``loss`` are
    the texts to be learned. Conversations that break the turn order are
    formatted too, for the caller to keep or drop.

    Turns are taken by ``turn``, then role and text, nulls first. Repeated rows
    are turns of their own. Null texts and roles are empty, and turns with a null
    ``conv_id`` make one conversation. A conversation is one row of the result,
    so it must fit a task's memory.
    """
    template = template or ChatTemplate()
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    turns = F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))

    def written(turn: Column) -> Column:
        before = F.concat(F.lit(template.opening), escape(turn["role"]), F.lit(template.middle))
        learned = turn["role"].isin(*template.learned)
        return F.array(
            F.struct(before.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), learned.alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")),
        )

    return (
        rows.groupBy("conv_id")
        .agg(turns.alias("turns"))
        .select(
            "conv_id",
            _valid(F.col("turns"), template).alias("valid"),
            F.flatten(F.transform("turns", written)).alias("segments"),
        )
    )


def formatted(segments: str | Column = "segments") -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str | Column = "segments") -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def parse_chat(text: str | Column, template: ChatTemplate | None = None) -> Column:
    """Read a formatted conversation back as an array of ``role`` and ``text``."""
    template = template or ChatTemplate()
    text = F.col(text) if isinstance(text, str) else text
    ends = F.split(text, _quoted(template.closing))
    turns = F.slice(ends, 1, F.size(ends) - 1)

    def parts(turn: Column) -> Column:
        both = F.split(F.substring(turn, len(template.opening) + 1, 2**31 - 1), _quoted(template.middle), 2)
        return F.struct(unescape(both[0]).alias("role"), unescape(both[1]).alias("text"))

    return F.transform(turns, parts)


def _quoted(control: str) -> str:
    return rf"\Q{control}\E"


def chat_digests(rows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What each formatted conversation holds, read back from the output.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` the text under the loss mask; a digest of the same kind over
    the source shows whether anything was lost.
    """
    back = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        format_chats(rows, template)
        .select("conv_id", "valid", formatted().alias("formatted"), learned_text().alias("learned"))
        .withColumn("turns", parse_chat("formatted", template))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(back, 256).alias("turns_sha256"),
            F.char_length("learned").cast("bigint").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("bigint").alias("formatted_chars"),
            "valid",
        )
    )
