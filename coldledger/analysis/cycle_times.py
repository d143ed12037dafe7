"""Cross-day warehouse cycle times and cycle time percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from coldledger.functions.sketches import estimate_quantiles
from coldledger.functions.timekeeping import MICROS_PER_MINUTE
from coldledger.models import scans
from coldledger.operators.medians import exact_medians
from coldledger.storage.folders import materialise


def cross_day_cycles(staged_scans: DataFrame) -> DataFrame:
    """Count cross-day cycles per warehouse and compute exact medians with and without them."""
    same_day_sql = (
        "IF(cycle_status = 'ELIGIBLE', date(staged_at) = date(dispatched_at), NULL)"
    )
    frequencies = materialise(
        scans.pair_boundary_scans(staged_scans, ["order_number", "warehouse_code"])
        .groupBy(
            "warehouse_code",
            scans.eligible_duration_micros().alias("micros"),
            expr(same_day_sql).alias("same_day"),
        )
        .agg(count("*").alias("frequency")),
        "cycle-durations",
    )
    frequencies_by_scope = frequencies.dropna(subset="micros").selectExpr(
        "*",
        "explode(IF(same_day, array('overall', 'same_day'), array('overall'))) AS scope",
    )
    minutes = col("median").cast("double") / MICROS_PER_MINUTE
    medians = (
        exact_medians(
            frequencies_by_scope,
            ["warehouse_code", "scope"],
            "micros",
            MICROS_PER_MINUTE,
        )
        .groupBy("warehouse_code")
        .agg(
            *(
                F.max(when(col("scope") == scope, minutes)).alias(
                    f"{scope}_median_minutes"
                )
                for scope in ("same_day", "overall")
            )
        )
    )
    return (
        frequencies.groupBy("warehouse_code")
        .agg(
            expr("sum(frequency) AS orders"),
            expr("sum(IF(same_day, frequency, 0)) AS same_day_cycles"),
            expr("sum(IF(NOT same_day, frequency, 0)) AS cross_day_cycles"),
        )
        .join(medians, "warehouse_code", "left")
    )


def estimate_cycle_time_percentiles(cycles: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of eligible cycle times per warehouse."""
    quantiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    return (
        cycles.filter("cycle_status = 'ELIGIBLE'")
        .groupBy("warehouse_code")
        .agg(
            count("*").alias("eligible_cycles"),
            *estimate_quantiles("cycle_minutes", quantiles),
        )
    )
