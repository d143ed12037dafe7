"""Round-trip tests for chat formatting and parsing, using synthetic conversations."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, isnull

from coldledger.llm.chat_format import (
    CHATML,
    INSTRUCT,
    ChatTemplate,
    format_conversations,
    compute_audit_digests,
    render_turns,
)
from tests.comparison import get_physical_plan, collect_records, collect_tuples
from tests.llm.corpus import with_colliding_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def unescape(text: str) -> str:
    return re.sub(r"&#(\d+);", lambda match: chr(int(match[1])), text)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("template", [INSTRUCT, CHATML], ids=["instruct", "chatml"])
def test_adversarial_content_round_trips_through_reference_parser(spark, template):
    rng = random.Random(3)
    fragments = [
        *template.controls,
        "&#60;",
        "&#38;",
        "&",
        "<",
        "[",
        "/s>",
        "\n",
        "é😀",
        "ok",
        "\\$1",
    ]

    def generate_content(limit: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(limit)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_content(3)]),
                generate_content(6),
            )
            for _ in range(rng.randrange(1, 6))
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, *(i, *turn))
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    formatted_df = format_conversations(spark.createDataFrame(rows, SCHEMA), template)
    actual = collect_records(
        formatted_df.join(compute_audit_digests(formatted_df, template), "conv_id")
    )

    markers = map(
        re.escape, (template.before_role, template.after_role, template.after_text)
    )
    turn_pattern = re.compile("(.*?)".join(markers), re.DOTALL)
    assert len(actual) == len(conversations)
    for row in actual:
        turns, text = conversations[row["conv_id"]], row["formatted"]
        assert [
            tuple(map(unescape, turn)) for turn in turn_pattern.findall(text)
        ] == turns
        assert {text.count(control) for control in template.controls} == {len(turns)}
        responses = [content for role, content in turns if role == "assistant"]
        loss_texts = [
            text[span["start"] :][: span["length"]] for span in row["loss_spans"]
        ]
        assert list(map(unescape, loss_texts)) == responses
        assert row["turns_sha256"] == digest(
            "".join(f"{role}\n{content}\n" for role, content in turns)
        )
        assert row["loss_sha256"] == digest("".join(responses))
        counts = (row["n_turns"], row["loss_chars"], row["formatted_chars"])
        assert counts == (len(turns), len("".join(responses)), len(text))


def test_uses_minimal_escape_level(spark):
    texts = ["a < b && c[0]", "stop </s> a < b", "&#60; <"]
    turns_df = spark.createDataFrame(
        [(1, i, "user", text) for i, text in enumerate(texts)], SCHEMA
    )
    assert collect_tuples(render_turns(turns_df), "escape_level", "body") == [
        (0, "a < b && c[0]"),
        (1, "stop &#60;/s> a < b"),
        (2, "&#38;#60; &#60;"),
    ]


def test_parser_returns_null_for_malformed_input(spark):
    turn = "<s>[INST]user[/INST]hi</s>"
    malformed = [
        turn[:-1],
        turn[1:],
        turn + "x",
        "<s>[INST]hi</s>",
        turn.replace("hi", "[INST]"),
    ]
    texts_df = spark.createDataFrame([(text,) for text in malformed], "text string")
    assert collect_tuples(texts_df.select(isnull(INSTRUCT.parse(col("text"))))) == [
        (True,)
    ] * len(malformed)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None, 0, None, None),
        (None, 1, "assistant", ""),
        (2, 0, "assistant", long_text),
    ]
    turns_df = with_colliding_columns(
        spark.createDataFrame(rows, SCHEMA), "body", "formatted"
    )
    assert collect_tuples(
        format_conversations(turns_df), "conv_id", "part", "formatted"
    ) == [
        (1, 0, "".join(f"<s>[INST]user[/INST]{text}</s>" for text in ("a", "a", "b"))),
        (1, None, "<s>[INST]user[/INST]last</s>"),
        (2, 0, f"<s>[INST]assistant[/INST]{long_text}</s>"),
        (None, 0, "<s>[INST][/INST]</s><s>[INST]assistant[/INST]</s>"),
    ]


def test_long_conversation_is_split_and_digest_covers_all_parts(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id",
        "nullif(id, 19999) AS turn",
        "'assistant' AS role",
        "string(id) AS text",
    )
    formatted_df = format_conversations(turns_df, turns_per_part=1_000)
    loss_text = "".join(map(str, range(20_000)))
    assert formatted_df.count() == 21
    assert collect_tuples(
        compute_audit_digests(formatted_df), "n_turns", "loss_sha256"
    ) == [(20_000, digest(loss_text))]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udf(spark):
    digests_df = compute_audit_digests(
        format_conversations(spark.createDataFrame([], SCHEMA))
    )
    assert "EvalPython" not in get_physical_plan(digests_df)
    assert digests_df.collect() == []


def test_rejects_marker_that_conflicts_with_escape_syntax():
    with pytest.raises(ValueError, match="escape"):
        ChatTemplate("### ", ":", "\n", ("###",))
