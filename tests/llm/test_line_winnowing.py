"""Test deduplication of repeated line runs against brute force on synthetic texts."""

from __future__ import annotations

import random

import pytest

from coldledger.llm.line_winnowing import remove_repeated_runs
from tests.comparison import collect_records, collect_tuples
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)


def brute_force_line_dedup(
    texts: list[str], min_lines: int, min_chars: int
) -> list[tuple[int, str, int]]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for start in range(len(non_blank_indices)):
            for stop in range(start + 1, len(non_blank_indices) + 1):
                run = tuple(lines[i].strip() for i in non_blank_indices[start:stop])
                if run in seen:
                    removed_indices.update(
                        range(non_blank_indices[start], non_blank_indices[stop - 1] + 1)
                    )
                if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                    seen.add(run)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return results


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 200), (3, 12), (5, 25)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    common_lines = [
        "a",
        "a",
        "a ",
        "bb\r",
        "bb",
        "éééééé",
        "a long line here",
        "",
        " \t",
    ]

    def generate_line() -> str:
        return (
            rng.choice(common_lines) if rng.random() < 0.8 else str(rng.randrange(100))
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(16))) for _ in range(250)
    ]
    deduped_df = remove_repeated_runs(
        documents(spark, enumerate(texts)), min_lines, min_chars
    )
    expected = brute_force_line_dedup(texts, min_lines, min_chars)
    assert collect_tuples(deduped_df, "doc_id", "text", "removed_lines") == expected


def test_removes_duplicate_passage_but_keeps_short_heading(spark):
    rng = random.Random(9)
    passage = generate_text(rng, 51)
    unique_texts = [generate_text(rng, 60) for _ in range(300)]
    rows = [(i, f"News\n{text}\n{passage}") for i, text in enumerate(unique_texts)]
    actual = collect_tuples(
        remove_repeated_runs(documents(spark, rows)), "doc_id", "text"
    )
    assert actual == rows[:1] + [(i, f"News\n{unique_texts[i]}") for i in range(1, 300)]


def test_handles_nulls_duplicates_and_long_texts(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "x\ny\nz"),
        (3, "x\ny\nz"),
        (None, "x\ny\nz\nown"),
        (4, long_text),
    ]
    rows += [(5, f"head\n{long_text}\ntail"), (6, "again\n" * 5_000), (7, "x\n\ny\nz")]

    deduped_df = remove_repeated_runs(
        with_colliding_columns(documents(spark, rows), "removed_lines")
    )

    assert collect_tuples(deduped_df, "doc_id", "text", "removed_lines") == [
        *[
            (1, None, 0),
            (2, "", 0),
            (3, "x\ny\nz", 0),
            (3, "x\ny\nz", 0),
            (4, long_text, 0),
        ],
        *[
            (5, "head\ntail", 30_000),
            (6, "again\n", 4_999),
            (7, "", 4),
            (None, "own", 3),
        ],
    ]
    assert_colliding_columns_preserved(collect_records(deduped_df))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
