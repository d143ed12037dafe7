"""Invariants that models must satisfy for any input. A violation blocks publishing the build."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from coldledger.errors import InvariantViolation
from coldledger.feeds import POS
from coldledger.operators.frames import union_all


@dataclass(frozen=True)
class Invariant:
    """A check on ``model``: either ``unique_key`` is unique, or no row matches ``offence``."""

    name: str
    model: str
    offence: str = ""
    unique_key: tuple[str, ...] = ()

    def examine(self, df: DataFrame) -> DataFrame:
        """Return a single-row result with the checked row count and violation count."""
        if self.unique_key:
            key_counts_df = df.groupBy(*self.unique_key).agg(count("*").alias("copies"))
            result_df = key_counts_df.selectExpr(
                "zeroifnull(sum(copies))", "count_if(copies > 1)"
            )
        else:
            result_df = df.selectExpr("count(*)", f"count_if({self.offence})")
        return result_df.toDF("checked_rows", "violations").select(
            lit(self.name).alias("check_name"),
            "*",
            (col("violations") == 0).alias("passed"),
        )


INVARIANTS = (
    Invariant("sales_key_not_unique", "sales_fact", unique_key=POS.key),
    Invariant("history_overlaps", "outlet_history", "valid_to <= valid_from"),
    Invariant(
        "negative_eligible_cycle",
        "warehouse_cycles",
        "cycle_status = 'ELIGIBLE' AND (cycle_minutes >= 0) IS NOT TRUE",
    ),
    Invariant(
        "reconciliation_bridge_does_not_balance",
        "finance_reconciliation",
        "duplicate_effect + conflict_effect + date_effect + unexplained_residual"
        " NOT BETWEEN total_variance - 0.01 AND total_variance + 0.01",
    ),
    Invariant(
        "excursions_exceed_valid_readings",
        "cold_chain_daily",
        "excursion_readings > valid_readings",
    ),
    Invariant(
        "unit_coverage_exceeds_lines",
        "sales_daily",
        "units_eligible_lines > sales_lines",
    ),
)


def check_invariants(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result row for each invariant that applies to ``models``."""
    applicable = (rule for rule in INVARIANTS if rule.model in models)
    return union_all(rule.examine(models[rule.model]) for rule in applicable)


def enforce_invariants(models: Mapping[str, DataFrame]) -> list[dict]:
    """Run the checks that apply to ``models`` and raise if any fail."""
    if not any(rule.model in models for rule in INVARIANTS):
        return []
    return require_checks_passed(check_invariants(models))


def require_checks_passed(checks_df: DataFrame) -> list[dict]:
    """Collect ``check_invariants`` results, or raise InvariantViolation listing failed checks."""
    results = [row.asDict() for row in checks_df.collect()]
    failed = [
        f"{row['check_name']} ({row['violations']})"
        for row in results
        if not row["passed"]
    ]
    if failed:
        raise InvariantViolation(f"Violated invariants: {', '.join(failed)}")
    return results
