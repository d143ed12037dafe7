"""Test sketch estimates against exact results, and the risk model on held-out readings."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from coldledger.feeds import FEEDS
from coldledger.functions.parsing import WHITE_SPACE
from coldledger.queries import cold_chain, ingestion, sales, scans
from coldledger.queries.sql import load_statement
from tests.comparison import run_sql, collect_tuples


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(name: str, tables_dir: str) -> pd.DataFrame:
    return run_sql(load_statement(name), tables_dir).to_pandas()


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def assert_quantiles(
    actual: tuple, values: pd.Series, probabilities: tuple[float, ...]
) -> None:
    """Assert that the count is exact and each quantile estimate is within 0.5% rank error."""
    count, *estimates = actual
    sorted_values = sorted(values)
    assert count == len(sorted_values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        lower_bound = sorted_values[
            max(math.floor((probability - 0.005) * count), 1) - 1
        ]
        upper_bound = sorted_values[
            min(math.ceil((probability + 0.005) * count) + 1, count) - 1
        ]
        assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_basket_counts(spark, tables):
    lines = run_exact_query("staged_lines", tables)
    lines["period"] = lines["business_date"].astype(str).str[:7]
    lines = pd.concat([lines, lines.assign(period="ALL")])
    lines = pd.concat([lines, lines.assign(channel="ALL")])
    assert collect_tuples(sales.approx_basket_counts(spark, tables)) == [
        (*key, len(group), approx_count(group["basket_id"].nunique()))
        for key, group in lines.groupby(["period", "channel"])
    ]


def test_feed_profile(spark, tables):
    def is_null_or_blank(value) -> bool:
        return pd.isna(value) or (
            isinstance(value, str) and not value.strip(WHITE_SPACE)
        )

    expected = []
    for feed in FEEDS:
        payloads = pq.read_table(f"{tables}/{feed.name}.parquet").drop_columns(
            feed.provenance
        )
        for column, values in payloads.to_pydict().items():
            non_empty = [value for value in values if not is_null_or_blank(value)]
            counts = (
                len(values),
                len(values) - len(non_empty),
                approx_count(len(set(non_empty))),
            )
            expected.append((feed.name, column, *counts))

    assert collect_tuples(ingestion.approx_feed_profile(spark, tables)) == sorted(
        expected
    )


def test_cycle_percentiles(spark, tables):
    eligible_cycles = run_exact_query("warehouse_cycles", tables).dropna(
        subset="cycle_minutes"
    )
    groups = eligible_cycles.groupby("warehouse_code")
    actual = collect_tuples(scans.approx_cycle_percentiles(spark, tables))
    for row, (warehouse_code, cycles) in zip(actual, groups, strict=True):
        assert row[0] == warehouse_code
        assert_quantiles(row[1:], cycles["cycle_minutes"], (0.5, 0.9, 0.99))


def test_temperature_percentiles(spark, tables):
    readings = run_exact_query("telemetry_fact", tables).dropna(subset="temperature_c")
    readings["month"] = [day.replace(day=1) for day in readings["reading_date"]]
    actual = collect_tuples(cold_chain.approx_temperature_percentiles(spark, tables))
    groups = readings.groupby(["month", "warehouse_code"])
    for row, (key, group) in zip(actual, groups, strict=True):
        assert row[:2] == key
        assert_quantiles(row[2:], group["temperature_c"], (0.05, 0.5, 0.95))


def test_risk_model_beats_baselines_on_held_out_readings(spark, sample_tables):
    predictions = (
        cold_chain.excursion_risk_model(spark, sample_tables).toArrow().to_pandas()
    )
    labels = predictions["next_is_excursion"].to_numpy()

    def compute_roc_auc(scores: pd.Series) -> float:
        positives = labels.sum()
        negatives = (~labels).sum()
        concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
        return concordant_pairs / (positives * negatives)

    assert predictions["risk"].between(0, 1).all()
    assert compute_roc_auc(predictions["risk"]) >= compute_roc_auc(
        predictions["temperature_c"]
    )
    assert np.mean((predictions["risk"] - labels) ** 2) < labels.var()
