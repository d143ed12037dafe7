"""URL filtering with curated rules and association rules mined from labelled URLs.

FP-growth finds frequent token itemsets in blocked URLs. These are counted across all labelled URLs
using an inverted index, and become rules if nearly all matching URLs are blocked.
Only built-in expressions and Spark's own FP-growth are used.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from coldledger.functions.arithmetic import sum_columns
from coldledger.llm.columns import pack_row, unpack_row
from coldledger.llm.workspace import Workspace, temporary_workspace
from coldledger.operators.frames import union_all
from coldledger.storage.folders import materialise

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class SiteRule:
    """A curated allow or block rule for a host and its subdomains, under the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("A verdict is allow or block")

    @property
    def name(self) -> str:
        """The rule's host and path, e.g. ``example.org/news/``."""
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    The blocked URLs matching a rule must number at least ``min_count`` and make up at least
    ``min_support`` of all labelled URLs and ``min_confidence`` of the labelled URLs it matches.

    ``basket_size`` only affects performance. FP-growth enumerates all subsets of a frequent basket,
    so URLs with more frequent tokens than this are mined level-wise, up to ``longest_rule`` tokens.
    """

    min_support: float = 0.001
    min_count: int = 10
    min_confidence: float = 0.9
    longest_rule: int = 3
    basket_size: int = 10

    @property
    def is_confident(self) -> Column:
        """Whether an itemset's confidence meets ``min_confidence``."""
        return col("support") / col("uses") >= self.min_confidence


def split_url(url: Column | str) -> tuple[Column, Column, Column]:
    """Split a URL into host (ASCII-lowercased), path and query.

    All three are empty if the URL is null or has no ``://``.
    """
    host, path, query = (
        coalesce(regexp_extract(url, _URL, group), lit("")) for group in (1, 2, 3)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path, query


def tokenize_url(url: Column | str) -> Column:
    """Extract a URL's distinct alphabetic or numeric tokens, e.g. ``host:shop`` or ``path:en``."""

    def tokenize_part(name: str, part: Column) -> Column:
        tokens = regexp_extract_all(lower(part), lit(r"\p{L}+|\p{N}+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{name}:"), token))

    return array_distinct(
        concat(*map(tokenize_part, ("host", "path", "query"), split_url(url)))
    )


def mine_rules(
    labelled_urls: DataFrame,
    config: MiningConfig = MiningConfig(),
    *,
    url_col: str = "url",
    label_col: str = "blocked",
) -> DataFrame:
    """Mine blocking rules (tokens, support, confidence, anchor) from all labelled URLs.

    The anchor is the rule's rarest token and its key in the inverted index. A rule is pruned if a
    proper subset of its tokens is also a rule. Long URLs are not truncated. Rows with a null URL
    or label are dropped, duplicate rows count once, and input without labels yields no rules.
    """
    examples = labelled_urls.select(
        col(url_col).alias("url"), col(label_col).cast("boolean").alias("blocked")
    )
    count_exprs = count("*").alias("uses"), count_if("blocked").alias("support")
    with temporary_workspace(examples, "url-mining") as workspace:
        examples = workspace.store(examples.dropna().distinct())
        min_count = max(
            math.ceil(config.min_support * examples.count()), config.min_count, 1
        )
        is_frequent = col("support") >= min_count
        url_tokens = examples.select("*", explode(tokenize_url("url")).alias("token"))
        token_counts = workspace.store(
            url_tokens.groupBy("token").agg(*count_exprs).filter(is_frequent)
        )

        # Skip tokens that are rules on their own: any longer rule containing them is redundant.
        low_confidence = url_tokens.join(
            token_counts.filter(~config.is_confident), "token", "left_semi"
        )
        basket_tokens = sort_array(collect_list("token")).alias("held")
        baskets = workspace.store(
            low_confidence.groupBy("url", "blocked").agg(basket_tokens).drop("url")
        )
        candidates = _generate_candidate_itemsets(
            baskets.filter("blocked"), token_counts, min_count, config, workspace
        )
        matches = _match_rules(baskets.groupBy("held").agg(*count_exprs), candidates)
        itemset_counts = matches.groupBy("tokens", "anchor").agg(
            *sum_columns("uses", "support")
        )

        qualifying = itemset_counts.unionByName(
            _singleton_itemsets(token_counts)
        ).filter(is_frequent & config.is_confident)
        rules = workspace.store(
            qualifying.selectExpr(
                "tokens", "support", "support / uses AS confidence", "anchor"
            )
        )
        subset_matches = _match_rules(rules.select(col("tokens").alias("held")), rules)
        redundant = subset_matches.filter("size(tokens) < size(held)").select(
            col("held").alias("tokens")
        )
        return workspace.keep(rules.join(redundant, "tokens", "left_anti"), "url-rules")


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    curated_rules: Sequence[SiteRule] = (),
    *,
    url_col: str = "url",
) -> DataFrame:
    """Add host, path, rule, verdict, mined_rule and confidence columns to ``pages``.

    The longest matching curated rule takes precedence and is reported in ``rule``; block wins ties.
    Any other URL is blocked if it contains all tokens of a mined rule, and allowed otherwise.
    ``mined_rule`` is the top match by confidence, then support, then name, all descending.

    A null or empty URL, or one without ``://``, has an empty host and path and is allowed. Long
    URLs are not truncated. All rows are preserved, including duplicates, and empty input gives
    empty output. Existing columns with the same names are overwritten; the rest pass through.
    """
    urls = pages.select(col(url_col).alias("url"), tokenize_url(url_col).alias("held"))
    best_rule = F.max(
        struct("confidence", "support", array_join("tokens", " ").alias("name"))
    )
    matches = materialise(
        _match_rules(urls, mined_rules).groupBy("url").agg(best_rule.alias("best")),
        "url-hits",
    )

    host, path, _ = split_url(url_col)
    annotated = pack_row(pages, url=col(url_col), host=host, path=path).join(
        matches, "url", "left"
    )
    annotated = annotated.withColumn("curated", _longest_matching_rule(curated_rules))
    mined_verdict = when(isnull("best"), "allow").otherwise("block")
    return unpack_row(
        annotated,
        host=col("host"),
        path=col("path"),
        rule=col("curated")[0],
        verdict=coalesce(col("curated")[1], mined_verdict),
        mined_rule=col("best.name"),
        confidence=col("best.confidence"),
    )


def _generate_candidate_itemsets(
    blocked_baskets: DataFrame,
    token_counts: DataFrame,
    min_count: int,
    config: MiningConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return candidate itemsets with anchors, including all with support of at least ``min_count``.

    No frequent itemset is missed: either long baskets provide at least half of ``min_count``, or
    short baskets provide the remainder that the long ones cannot.
    """
    is_long = size("held") > config.basket_size
    long_count, short_count = blocked_baskets.agg(
        count_if(is_long), count_if(~is_long)
    ).first()
    long_min_count = math.ceil(min_count / 2)
    short_min_count = min_count - min(long_count, long_min_count - 1)
    fp_growth = FPGrowth(
        itemsCol="held",
        minSupport=(short_min_count - 0.5) / max(short_count, short_min_count),
        numPartitions=blocked_baskets.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets = fp_growth.fit(blocked_baskets.filter(~is_long)).freqItemsets
    itemsets = itemsets.filter(size("items").between(2, config.longest_rule))
    candidates = [itemsets.select(sort_array("items").alias("tokens"))]
    if long_count >= long_min_count:
        candidates += _mine_itemsets_by_level(
            blocked_baskets.filter(is_long),
            token_counts,
            long_min_count,
            config,
            workspace,
        )
    return workspace.store(_add_anchor_tokens(union_all(candidates), token_counts))


def _mine_itemsets_by_level(
    baskets: DataFrame,
    token_counts: DataFrame,
    min_count: int,
    config: MiningConfig,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Yield the itemsets found in at least ``min_count`` baskets, for each size from two up."""
    basket_counts = workspace.store(baskets.groupBy("held").count())
    next_tokens = F.filter("held", lambda token: token > element_at("tokens", -1))
    extended_itemsets = transform(
        next_tokens, lambda token: array_append("tokens", token)
    )
    itemsets = _singleton_itemsets(token_counts).select("tokens")
    for _ in range(1, config.longest_rule):
        matches = _match_rules(
            basket_counts, _add_anchor_tokens(itemsets, token_counts)
        )
        grouped = matches.select(
            "count", explode(extended_itemsets).alias("tokens")
        ).groupBy("tokens")
        frequent = grouped.agg(*sum_columns("count")).filter(col("count") >= min_count)
        itemsets = workspace.store(frequent.select("tokens"))
        yield itemsets


def _singleton_itemsets(token_counts: DataFrame) -> DataFrame:
    return token_counts.selectExpr(
        "array(token) AS tokens", "token AS anchor", "uses", "support"
    )


def _add_anchor_tokens(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    rule_tokens = rules.select("*", explode("tokens").alias("token"))
    with_counts = rule_tokens.join(token_counts.select("token", "uses"), "token")
    rarest_token = F.min(struct("uses", "token"))["token"]
    return with_counts.groupBy(rules.columns).agg(rarest_token.alias("anchor"))


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join baskets to rules on the anchor, keeping rules whose tokens are a subset of ``held``."""
    exploded = baskets.select("*", explode_outer("held").alias("anchor"))
    return exploded.join(rules, "anchor").filter(
        size(array_except("tokens", "held")) == 0
    )


def _longest_matching_rule(curated_rules: Sequence[SiteRule]) -> Column:
    """Return the name and verdict of the longest matching curated rule, or null if none matches."""
    dotted_host = concat(lit("."), "host")
    match_exprs = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(
            curated_rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
        )
    )
    return coalesce(*match_exprs, lit(None).cast("array<string>"))
