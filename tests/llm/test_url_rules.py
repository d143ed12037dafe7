"""Test URL rule mining and matching against brute-force enumeration. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from coldledger.llm.queries import SITE_RULES
from coldledger.llm.url_rules import MiningConfig, SiteRule, classify_urls, mine_rules
from tests.comparison import collect_records, collect_tuples
from tests.llm.corpus import assert_colliding_columns_preserved, with_colliding_columns

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(
    seed: int, count: int
) -> list[tuple[str, frozenset[str], bool]]:
    """Generate (url, tokens, blocked) tuples, blocking one host and one host/path pair."""
    rng, examples = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["news", "free", "shop", "lotto"])
        path = rng.choice(["maps", "cash"])
        tokens = frozenset({f"host:{host}", "host:test", f"path:{path}", f"query:{i}"})
        blocked = host == "lotto" or (host, path) == ("free", "cash")
        examples.append((f"https://{host}.test/{path.title()}?{i}", tokens, blocked))
    return examples


def brute_force_rules(examples: list[tuple[str, frozenset[str], bool]]) -> list[tuple]:
    counts, support = Counter(), Counter()
    for _, tokens, blocked in examples:
        for itemset in (
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens), size)
        ):
            counts[itemset] += 1
            support[itemset] += blocked
    candidates = [
        itemset
        for itemset in counts
        if support[itemset] >= max(10, 0.9 * counts[itemset])
    ]
    minimal = [
        itemset
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    ]
    return sorted(
        (list(itemset), support[itemset], support[itemset] / counts[itemset])
        for itemset in minimal
    )


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, frozenset[str], bool]]:
    rng = random.Random(15)
    return [
        (url, tokens, blocked != (rng.random() < 0.03))
        for url, tokens, blocked in generate_labelled_urls(1, 800)
    ]


@pytest.fixture(scope="module")
def mined(spark, examples):
    rows = [(url, blocked) for url, _, blocked in examples]
    rows += [
        (None, True),
        ("https://news.test/", None),
        *[("https://shop.test/x", True)] * 500,
    ]
    return mine_rules(
        with_colliding_columns(
            spark.createDataFrame(rows, LABELLED_SCHEMA), "token", "items"
        )
    )


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_rules(spark.createDataFrame([], LABELLED_SCHEMA))


def test_mines_minimal_itemsets_meeting_support_and_confidence(examples, mined):
    assert collect_tuples(
        mined, "tokens", "support", "confidence"
    ) == brute_force_rules(examples)
    assert collect_tuples(mined, "anchor") == [("host:free",), ("host:lotto",)]


def test_mined_rules_classify_unseen_urls_unless_curated_rule_matches(spark, mined):
    expected = {
        url: "block" if blocked else "allow"
        for url, _, blocked in generate_labelled_urls(2, 200)
    }
    expected["https://lotto.test/help"] = "allow"
    expected["https://free.test/" + "/".join(map(str, range(20_000))) + "/cash"] = (
        "block"
    )
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    classified_df = classify_urls(
        urls_df, mined, [SiteRule("allow", "lotto.test", "/help")]
    )
    assert dict(collect_tuples(classified_df, "url", "verdict")) == expected


def test_parses_host_and_path_and_applies_longest_curated_rule(spark, no_rules):
    cases = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://net/\n?x", "net", "/\n", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("://É.example.com/de/", "É.example.com", "/de/", "example.com/de/", "block"),
        ("a://x.org#b://y.net/", "x.org", "", None, "allow"),
        ("a://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
        ("a://ab.tie/cde", "ab.tie", "/cde", "tie/cde", "block"),
        *[(url, "", "", None, "allow") for url in ("example.net/", "", None, None)],
    ]
    urls_df = with_colliding_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string"), "host"
    )
    tied_rules = (SiteRule("allow", "ab.tie"), SiteRule("block", "tie", "/cde"))

    classified_df = classify_urls(urls_df, no_rules, SITE_RULES + tied_rules)

    assert Counter(
        collect_tuples(classified_df, "url", "host", "path", "rule", "verdict")
    ) == Counter(cases)
    assert_colliding_columns_preserved(collect_records(classified_df))
    assert classify_urls(urls_df.limit(0), no_rules).collect() == []


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    path = "/".join(map(str, range(100, 160)))
    rows = [(f"https://long.test/{path}?{i}", True) for i in range(20)]
    rules_df = mine_rules(
        spark.createDataFrame(rows, LABELLED_SCHEMA), MiningConfig(basket_size=6)
    )
    assert [len(tokens) for (tokens,) in collect_tuples(rules_df, "tokens")] == [1] * 62


@pytest.mark.parametrize("basket_size", [1, 8, 13, 20])
def test_counts_all_tokens_of_long_urls(spark, basket_size):
    rng, examples = random.Random(4), []
    for i in range(600):
        words = rng.sample("abcdefghijklmn", rng.choice([2, 3, 5, 7, 9] * 30 + [14]))
        tokens = frozenset(
            {"host:test", f"query:{i}", *(f"path:{word}" for word in words)}
        )
        blocked = (
            {"m", "n"} <= set(words)
            or {"a", "k", "l"} <= set(words)
            or rng.random() < 0.1
        )
        examples.append((f"https://test/{'/'.join(words)}?{i}", tokens, blocked))
    labelled_df = spark.createDataFrame(
        [(url, blocked) for url, _, blocked in examples], LABELLED_SCHEMA
    )

    rules_df = mine_rules(labelled_df, MiningConfig(basket_size=basket_size))

    expected = brute_force_rules(examples)
    assert {len(tokens) for tokens, _, _ in expected} == {2, 3}
    assert collect_tuples(rules_df, "tokens", "support", "confidence") == expected
