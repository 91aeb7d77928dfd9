"""Format conversations for training with a declarative chat template, using only DataFrame operations.

A finite-state machine, whose state is the previous role, validates the turn order, and each turn becomes text
segments with loss flags. Turns are processed in chunks with only the state carried between them, so a
conversation of any length can be distributed across tasks.

No turn is dropped: out-of-order turns are formatted and flagged. A null text or role is treated as empty, and
roles missing from the template are written out by name. Ties on ``turn`` are broken by role and text, null turns
sort last, and rows with a null ``conv_id`` form their own conversation. Texts are never truncated. Empty input
gives an empty result, and extra columns are ignored.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmill.llm.columns import typed_literal, coalesce_empty

TURNS_PER_CHUNK = 256


@dataclass(frozen=True)
class Role:
    """A role's opening and closing markers, its loss flags, and the roles allowed to follow it."""

    opening: str
    closing: str
    then: Sequence[str]
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The markers and role transitions of a chat format.

    A conversation starts with ``begin`` and a role in ``first``, and is complete if it ends with a role in ``last``.
    For an undefined role, the three ``unknown`` markers go before its name, between name and text, and after the text.
    Markers must be unambiguous: a marker's first character may not occur at a later position in any marker, and
    no marker may be a prefix of another.
    """

    roles: Mapping[str, Role]
    first: Sequence[str]
    last: Sequence[str]
    begin: str = "<s>"
    unknown: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        markers = self.markers
        openings = [
            self.begin,
            self.unknown[0],
            *(r.opening for r in self.roles.values()),
        ]
        reserved_chars = {marker[:1] for marker in markers} | {"\\"}
        has_prefix_conflict = any(
            longer.startswith(shorter) for shorter, longer in zip(markers, markers[1:])
        )
        has_malformed_marker = any(
            len(marker) < 2 or marker[0] == "\\" or reserved_chars & set(marker[1:])
            for marker in markers
        )
        if (
            has_prefix_conflict
            or has_malformed_marker
            or len(set(openings)) < len(openings)
        ):
            raise ValueError(
                f"these markers could not be read back unambiguously: {markers}"
            )
        referenced_roles = {
            *self.first,
            *self.last,
            *(name for role in self.roles.values() for name in role.then),
        }
        if missing := referenced_roles - self.roles.keys():
            raise ValueError(
                f"the template does not define the roles {sorted(missing)}"
            )

    @property
    def markers(self) -> list[str]:
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.unknown, *role_markers})

    def escape(self, text: Column) -> Column:
        r"""Escape every marker with a backslash: ``</s>`` becomes ``<\/s>``, which in turn becomes ``<\\/s>``."""
        return F.regexp_replace(text, self._marker_starts(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._marker_starts(r"\\++") + r"\\", "$1")

    def _marker_starts(self, backslash_pattern: str) -> str:
        return (
            "("
            + "|".join(
                f"{re.escape(m[0])}(?={backslash_pattern}{re.escape(m[1:])})"
                for m in self.markers
            )
            + ")"
        )


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]", then=["user"]),
        "user": Role("[INST]", "[/INST]", then=["assistant"]),
        "assistant": Role("[ANSWER]", "</s>", then=["user", "tool"], loss=True),
        "tool": Role("[TOOL]", "[/TOOL]", then=["tool", "assistant"]),
    },
    first=["system", "user"],
    last=["assistant"],
)


def format_turns(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCT,
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Validate the turn order and return one formatted row per turn.

    Columns: ``conv_id``, zero-based ``position``, ``role``, ``in_order``, and ``segments`` of text with loss flags.
    """
    chunk_key = F.struct(
        "conv_id", F.floor(F.col("turn") / stretch_turns).alias("number")
    )
    turns_df = conversations.select(
        chunk_key.alias("stretch"),
        "turn",
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    chunks_df = turns_df.groupBy("stretch").agg(
        F.count("*").alias("turns"), F.max(F.struct("turn", "role")).alias("end")
    )
    conversation_window = Window.partitionBy("stretch.conv_id").orderBy(
        F.asc_nulls_last("stretch.number")
    )
    entry_states_df = chunks_df.select(
        "stretch",
        F.lag("end.role").over(conversation_window).alias("entry_state"),
        (F.sum("turns").over(conversation_window) - F.col("turns")).alias("earlier"),
    )
    chunk_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    transitions_df = turns_df.join(entry_states_df, "stretch").select(
        "stretch.conv_id",
        (F.col("earlier") + F.row_number().over(chunk_window) - 1).alias("position"),
        F.coalesce(F.lag("role").over(chunk_window), "entry_state").alias("state"),
        "role",
        "text",
    )
    allowed_roles = F.when(
        F.col("state").isNull(), typed_literal(list(template.first), "array<string>")
    )
    allowed_roles = allowed_roles.otherwise(
        _lookup_role(template, F.col("state"))["then"]
    )
    in_order = F.coalesce(F.array_contains(allowed_roles, F.col("role")), F.lit(False))
    return transitions_df.select(
        "conv_id", "position", "role", in_order.alias("in_order"), _segments(template)
    )


def assemble_conversations(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Aggregate the output of ``format_turns`` into one row per conversation.

    Columns: ``conv_id``, ``segments``, their ``formatted`` text, whether all turns are ``in_order``, and whether it
    is ``complete``. A conversation must fit in a single row; longer ones can be written out turn by turn instead.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    conversations_df = turns_df.groupBy("conv_id").agg(
        F.flatten(sorted_turns["segments"]).alias("segments"),
        F.bool_and("in_order").alias("in_order"),
        F.max_by("role", "position").isin(list(template.last)).alias("complete"),
    )
    return conversations_df.withColumn("formatted", F.array_join("segments.text", ""))


def parse_turns(formatted: Column | str, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse a formatted conversation back into the ``role`` and ``text`` of each turn."""
    unknown_opening, unknown_separator, unknown_closing = map(
        re.escape, template.unknown
    )
    roles = template.roles.values()
    opening_pattern = "|".join(
        [
            *(re.escape(role.opening) for role in roles),
            f"{unknown_opening}(.*?){unknown_separator}",
        ]
    )
    closing_pattern = "|".join(
        [*(re.escape(role.closing) for role in roles), unknown_closing]
    )
    turn_pattern = f"(?s)({opening_pattern})(.*?)(?:{closing_pattern})"
    role_by_opening = typed_literal(
        {role.opening: name for name, role in template.roles.items()},
        "map<string, string>",
    )

    def parse_turn(turn: Column) -> Column:
        known_role = F.try_element_at(
            role_by_opening, F.regexp_extract(turn, f"(?s)^({opening_pattern})", 1)
        )
        role = F.coalesce(
            known_role, template.unescape(F.regexp_extract(turn, turn_pattern, 2))
        )
        return F.struct(
            role.alias("role"),
            template.unescape(F.regexp_extract(turn, turn_pattern, 3)).alias("text"),
        )

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(turn_pattern), 0), parse_turn
    )


def extract_loss_text(
    segments: Column | str, template: ChatTemplate = INSTRUCT
) -> Column:
    """Concatenate the unescaped text of all segments that contribute to the loss, with no separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(
        F.transform(loss_segments, lambda segment: template.unescape(segment["text"])),
        "",
    )


def _lookup_role(template: ChatTemplate, role: Column) -> Column:
    """Return the template's entry for a role, or null if it is undefined."""
    fields = "opening: string, closing: string, then: array<string>, loss: boolean, closing_loss: boolean"
    role_map = typed_literal(
        {name: vars(spec) for name, spec in template.roles.items()},
        f"map<string, struct<{fields}>>",
    )
    return F.try_element_at(role_map, role)


def _segments(template: ChatTemplate) -> Column:
    def make_segment(text: Column, loss: Column) -> Column:
        return F.struct(
            text.alias("text"), F.coalesce(loss, F.lit(False)).alias("loss")
        )

    role = _lookup_role(template, F.col("role"))
    unknown_opening, unknown_separator, unknown_closing = map(F.lit, template.unknown)
    begin = F.when(F.col("state").isNull(), template.begin).otherwise("")
    opening = F.coalesce(
        role["opening"],
        F.concat(unknown_opening, template.escape(F.col("role")), unknown_separator),
    )
    return F.array(
        make_segment(F.concat(begin, opening), F.lit(False)),
        make_segment(template.escape(F.col("text")), role["loss"]),
        make_segment(
            F.coalesce(role["closing"], unknown_closing), role["closing_loss"]
        ),
    ).alias("segments")
