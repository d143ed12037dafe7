"""Test word statistics against brute force, and compression bands on synthetic low-quality text."""

from __future__ import annotations

import base64
import random
from collections import Counter

import pytest

from coldledger.llm.compression_bands import QualityRules, fit_bands, evaluate_quality
from tests.comparison import get_physical_plan, collect_records, collect_tuples
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)


def compute_base_statistics(text: str | None) -> dict:
    words = split_words(text)
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_base_statistics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é",
        "#<",
        "😀",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n \n",
        "a b",
        "a a a a",
        "a a a a",
        generate_text(rng, 700_000),
    ]
    rows = [(i or None, text) for i, text in enumerate(texts)] + [(1, texts[1])]

    actual = collect_records(
        evaluate_quality(
            with_colliding_columns(documents(spark, rows), "KEPT", "n_words")
        )
    )

    assert len(actual) == len(rows)
    assert_colliding_columns_preserved(actual)
    for row in actual:
        expected = compute_base_statistics(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert not (row["kept"] and row["base_failed"])
        assert (row["ratio"] is None) == (not row["text"])


def test_reports_rejection_reasons_and_accepts_prose_of_varying_length(spark):
    rng = random.Random(2)

    def generate_noise(n_words: int) -> str:
        return " ".join(
            base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
        )

    def generate_listing(n_words: int) -> str:
        return " ".join(f"catalogue-entry-number-{i}" for i in range(n_words))

    cases = [
        (None, generate_text(rng, n_words)) for n_words in (50, 120, 400, 3_000, 30_000)
    ] + [
        ("too_short", generate_text(rng, 49)),
        ("repeated_words", " ".join([generate_text(rng, 40)] * 2)),
        ("repetitive", generate_listing(200)),
        ("incompressible", generate_noise(200)),
        ("repetitive", f"{generate_text(rng, 2_000)} {generate_listing(250)}"),
        ("incompressible", f"{generate_text(rng, 2_000)} {generate_noise(220)}"),
    ]
    docs_df = documents(spark, enumerate(text for _, text in cases))

    actual = collect_records(evaluate_quality(docs_df).orderBy("doc_id"))
    assert [(row["reason"], row["kept"]) for row in actual] == [
        (reason, not reason) for reason, _ in cases
    ]

    doc_level_results = collect_records(
        evaluate_quality(docs_df, QualityRules(most_outside=1)).orderBy("doc_id")
    )
    assert [row["kept"] for row in doc_level_results[-4:]] == [False, False, True, True]


def test_fitted_bands_reject_padded_text_despite_heavy_duplication(spark):
    rng = random.Random(3)
    clean_texts = [
        generate_text(rng, round(150 * 16 ** rng.random())) for _ in range(600)
    ]
    padded_texts = [
        generate_text(rng, n_words).replace(" ", "!!! ") for n_words in (300, 500, 800)
    ]
    duplicated_text = " ".join(
        rng.randbytes(3).hex() + rng.choice("xyz.,") for _ in range(300)
    )
    texts = [
        *clean_texts,
        *[duplicated_text] * 400,
        *padded_texts,
        None,
        "",
        generate_text(rng, 200_000),
    ]
    docs_df = with_colliding_columns(
        documents(spark, enumerate(texts)), "size", "ratio"
    )

    def get_rejected_ids(rules: QualityRules) -> list[tuple]:
        return collect_tuples(
            evaluate_quality(docs_df, rules).filter("NOT (kept OR base_failed)"),
            "doc_id",
        )

    assert get_rejected_ids(QualityRules()) == []
    assert get_rejected_ids(fit_bands(docs_df)) == [(1_000,), (1_001,), (1_002,)]


@pytest.mark.parametrize(
    "texts", [[], [None, ""] * 20, ["one text over and over"] * 50]
)
def test_fit_bands_returns_defaults_with_too_few_distinct_texts(spark, texts):
    assert fit_bands(documents(spark, enumerate(texts))) == QualityRules()


def test_repeated_word_ratio_at_threshold_passes(spark):
    words = [f"w{i}" for i in range(45)]
    (row,) = collect_records(
        evaluate_quality(documents(spark, [(1, " ".join(words + words[:15]))]))
    )
    assert (row["n_words"], row["n_repeat_words"], row["base_failed"]) == (
        60,
        30,
        False,
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
    assert "Exchange" not in get_physical_plan(
        evaluate_quality(documents(spark, [(1, "text")]))
    )


def test_rejects_bands_not_starting_at_zero():
    with pytest.raises(ValueError, match="start at 0"):
        QualityRules(bands=((100, 0.3, 0.7),))
