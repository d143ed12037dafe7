"""Reconciliation of Finance's published weekly sales with corrected sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr

from coldledger.feeds import POS
from coldledger.models.calendar import first_day, last_day
from coldledger.models.sales import with_revenue
from coldledger.operators.frames import union_all
from coldledger.operators.staging import distinct_payloads

# Sales totals at each cleaning stage, in pipeline order.
_TOTALS = (
    "raw_ingest_sales",
    "dedup_ingest_sales",
    "valid_ingest_sales",
    "corrected_event_sales",
)
# Each effect is the first total minus the second.
_EFFECTS = {
    "duplicate_effect": ("raw_ingest_sales", "dedup_ingest_sales"),
    "conflict_effect": ("dedup_ingest_sales", "valid_ingest_sales"),
    "date_effect": ("valid_ingest_sales", "corrected_event_sales"),
    "unexplained_residual": ("published_sales", "raw_ingest_sales"),
    "total_variance": ("published_sales", "corrected_event_sales"),
}
# One digit below the maximum decimal precision, so subtraction preserves the scale of 12.
_MONEY = "DECIMAL(37,12)"


def finance_reconciliation(
    accepted_lines: DataFrame,
    staged_lines: DataFrame,
    disputed_lines: DataFrame,
    report: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Break down the variance between published and corrected sales by week and channel.

    Finance counts raw lines by ingest date. The variance is attributed to deduplication, excluding
    key conflicts and moving lines to their business date; the remainder is reported as a residual,
    never forced to zero. A week that was published twice is reconciled twice.

    ``disputed_lines`` are the accepted rows with conflicting keys. Only these are grouped by key.
    """
    published = report.dropna(subset=["week_ending", "channel"]).selectExpr(
        "week_ending", "channel", "gross_sales_inr AS published_sales"
    )
    weekly_totals = (
        _daily_totals(accepted_lines, staged_lines, disputed_lines)
        .withColumn("anchor", published.agg(F.min("week_ending")).scalar())
        # Finance's week numbering truncates toward zero, so the first week includes earlier days.
        .withColumn("weeks", expr("(datediff(day, anchor) + 6) div 7").cast("int"))
        .withColumn("week_ending", date_add("anchor", col("weeks") * 7))
        .groupBy("week_ending", "channel")
        .agg(*(F.sum(total).cast(_MONEY).alias(total) for total in _TOTALS))
    )
    is_partial_week = (col("week_ending") - 6 < first_day(calendar)) | (
        col("week_ending") > last_day(calendar)
    )
    return (
        published.join(weekly_totals, ["week_ending", "channel"], "full")
        .fillna(0, list(_TOTALS))
        .withColumns(
            {name: col(left) - col(right) for name, (left, right) in _EFFECTS.items()}
        )
        .withColumn("partial_week", is_partial_week)
    )


def _daily_totals(
    accepted: DataFrame, staged: DataFrame, disputed: DataFrame
) -> DataFrame:
    """Compute partial sums of each total by channel and day.

    Each distinct payload is either staged or disputed.
    """

    def sum_gross_sales(lines: DataFrame, *date_cols: str) -> DataFrame:
        gross = F.sum("gross_sales_inr").alias("gross")
        return with_revenue(lines).groupBy("channel", *date_cols).agg(gross)

    raw, dedup, valid, corrected = _TOTALS
    ingest_keys = ("channel", "ingest_date AS day")
    unpivot_sql = (
        "stack(2, ingest_date, gross, gross, NULL, business_date, NULL, NULL, gross)"
    )
    return union_all(
        [
            sum_gross_sales(accepted, "ingest_date").selectExpr(
                *ingest_keys, f"gross AS {raw}"
            ),
            sum_gross_sales(distinct_payloads(disputed, POS), "ingest_date").selectExpr(
                *ingest_keys, f"gross AS {dedup}"
            ),
            sum_gross_sales(staged, "ingest_date", "business_date").selectExpr(
                "channel", f"{unpivot_sql} AS (day, {dedup}, {valid}, {corrected})"
            ),
        ]
    )
