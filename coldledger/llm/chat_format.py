"""Render conversations as training text that is guaranteed to parse back into the same turns.

Each turn is validated with a round trip: it is rendered, parsed and compared with its source. On a
mismatch, stricter escaping is applied until they match. Ordinary text is left unchanged, and
content cannot inject an end-of-turn marker or spoof a role. Only built-in expressions are used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    exists,
    expr,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from coldledger.llm.columns import let


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(before_role role after_role text after_text)*``.

    ``controls`` are the tokenizer's special tokens, which must not appear in a role or text.
    Escape sequences are numeric character references, such as ``&#60;`` for ``<``.
    """

    before_role: str
    after_role: str
    after_text: str
    controls: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.controls or not all(
            re.match("[^&#;0-9]", marker) for marker in self._markers
        ):
            raise ValueError(
                "Markers can't be missing, empty or start like a part of an escape"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from an already escaped role and text."""
        return concat(self.heading(role), text, lit(self.after_text))

    def heading(self, role: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return concat(lit(self.before_role), role, lit(self.after_role))

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into unescaped (role, text) turns, or null if it is malformed."""

        def parse_segments(segments: Column) -> Column:
            turns = transform(
                F.slice(segments, 1, size(segments) - 1), self._parse_turn
            )
            return when(element_at(segments, -1) == "", turns)

        parsed = let(split(rendered, re.escape(self.after_text)), parse_segments)
        return let(parsed, lambda turns: when(~exists(turns, isnull), turns))

    def escapings(self, content: Column) -> list[Column]:
        """Return the content at each escape level: none, control tokens, marker start characters."""
        return [
            content,
            _replace_all(
                content, [(token, _escape_marker(token)) for token in self.controls]
            ),
            _replace_all(
                content, [(char, _escape_marker(char)) for char in self._escapable]
            ),
        ]

    def unescape(self, content: Column) -> Column:
        """Restore the original value of a role or text extracted from rendered output."""
        return _replace_all(
            content, [(_escape_marker(char), char) for char in self._escapable[::-1]]
        )

    def _parse_turn(self, segment: Column) -> Column:
        control_pattern = "|".join(map(re.escape, self.controls))

        def build_turn(parts: Column) -> Column:
            is_valid = (size(parts) == 2) & ~exists(
                parts, lambda part: part.rlike(control_pattern)
            )
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return when(is_valid, struct(role.alias("role"), text.alias("text")))

        role_and_text = substr(segment, lit(len(self.before_role) + 1))
        parts = split(role_and_text, re.escape(self.after_role), 2)
        return when(segment.startswith(self.before_role), let(parts, build_turn))

    @property
    def _markers(self) -> tuple[str, ...]:
        return (self.before_role, self.after_role, self.after_text, *self.controls)

    @property
    def _escapable(self) -> list[str]:
        return ["&", *sorted({marker[0] for marker in self._markers})]


INSTRUCT = ChatTemplate(
    "<s>[INST]", "[/INST]", "</s>", ("<s>", "</s>", "[INST]", "[/INST]")
)
CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)


def render_turns(turns_df: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Render each row of ``turns_df`` (conv_id, turn, role, text) independently, without a shuffle.

    Returns conv_id, turn, role, and the rendered turn split into heading, body and ending.
    escape_level (0, 1 or 2) is the first level in ``ChatTemplate.escapings`` that round-trips.
    """
    source_df = turns_df.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    escaped_variants = zip(
        *(template.escapings(col(name)) for name in ("role", "text")), strict=True
    )
    candidates = [
        when(
            template.parse(template.render(role, text))
            == array(struct("role", "text")),
            struct(
                template.heading(role).alias("heading"),
                text.alias("body"),
                lit(template.after_text).alias("ending"),
                lit(level).alias("escape_level"),
            ),
        )
        for level, (role, text) in enumerate(escaped_variants)
    ]
    first_valid = coalesce(
        *candidates, raise_error("The template's own markers are ambiguous")
    )
    return source_df.select("conv_id", "turn", "role", inline(array(first_valid)))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Return one row per conversation part: conv_id, part, formatted, loss_spans, escaped_turns.

    loss_spans locates the text of the ``trained_roles`` within formatted, using zero-based offsets
    in code points (start, length) and in UTF-8 bytes (byte_start, byte_length).

    Turns are ordered by turn number, nulls last, with ties broken by role and rendered text.
    Duplicate rows are kept as separate turns. A null role or text is treated as empty, and null
    conv_ids form one conversation. Text is never truncated, other columns are ignored, and empty
    input produces empty output.

    Each part covers ``turns_per_part`` turn numbers, so a typical conversation has one part and a
    very long one is spread across tasks. Turns with a null number go into a final part whose number
    is also null. Concatenating the parts in order gives the full conversation.
    """
    part_keys = ("conv_id", "part")
    part_number = expr(f"turn div {turns_per_part:d}")
    rendered_df = render_turns(turns_df, template).withColumn("part", part_number)
    turn_window = Window.partitionBy(*part_keys).orderBy(
        asc_nulls_last("turn"), "role", "body"
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    rendered_turn = concat("heading", "body", "ending")

    span_fields = []
    for prefix, length_fn in (("", length), ("byte_", octet_length)):
        turn_offset = coalesce(
            F.sum(length_fn(rendered_turn)).over(preceding_window), lit(0)
        )
        span_fields.append((turn_offset + length_fn("heading")).alias(f"{prefix}start"))
        span_fields.append(length_fn("body").cast("long").alias(f"{prefix}length"))

    positioned_df = rendered_df.select(
        *part_keys,
        "escape_level",
        struct(
            row_number().over(turn_window).alias("at"), rendered_turn.alias("text")
        ).alias("piece"),
        when(col("role").isin(*trained_roles), struct(*span_fields)).alias("span"),
    )
    return positioned_df.groupBy(*part_keys).agg(
        array_join(sort_array(collect_list("piece"))["text"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
        count_if(col("escape_level") > 0).alias("escaped_turns"),
    )


def compute_audit_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse formatted conversations and compute digests for auditing them against their source.

    turns_sha256 hashes the role, newline, text and newline of each parsed turn. loss_chars and
    loss_sha256 cover the unescaped text of the loss spans, concatenated without a separator.
    Parts are parsed independently, then combined in one task because SHA-256 can't be parallelized.
    """

    def extract_loss_text(formatted_bytes: Column) -> Column:
        def extract_span_text(span: Column) -> Column:
            span_bytes = substring(
                formatted_bytes, span["byte_start"] + 1, span["byte_length"]
            )
            return template.unescape(span_bytes.cast("string"))

        return array_join(transform("loss_spans", extract_span_text), "")

    def concat_parts(col_name: str) -> Column:
        sorted_parts = sort_array(
            collect_list(struct(isnull("part"), "part", col_name))
        )
        return array_join(sorted_parts[col_name], "")

    parsed_df = formatted_df.withColumn("turns", template.parse(col("formatted")))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts_df = parsed_df.select(
        "conv_id",
        "part",
        array_size("turns").alias("n_turns"),
        array_join(lines, "").alias("spoken"),
        let(col("formatted").cast("binary"), extract_loss_text).alias("trained"),
        length("formatted").alias("chars"),
    )
    return parts_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        sha2(concat_parts("spoken"), 256).alias("turns_sha256"),
        F.sum(length("trained")).alias("loss_chars"),
        sha2(concat_parts("trained"), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def _escape_marker(marker: str) -> str:
    return f"&#{ord(marker[0])};{marker[1:]}"


def _replace_all(content: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        content = replace(content, lit(old), lit(new))
    return content
