"""Fixed-size sketches for approximate distinct counts and quantiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    zeroifnull,
)

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_LOG_REGISTERS = 14
# Approximate quantiles have a relative rank error of at most 1/2000.
_RANK_ACCURACY = 2000


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(column, _LOG_REGISTERS)


def estimate_distinct(sketch: Column) -> Column:
    """Return the approximate distinct count of a HyperLogLog sketch, or 0 if it is null."""
    return zeroifnull(hll_sketch_estimate(sketch))


def estimate_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one named aggregate per quantile, all from a single sketch of the non-null values."""
    estimates = percentile_approx(column, list(quantiles.values()), _RANK_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
