"""Sales line fact table, daily sales mart and anomaly detection.

The fact table is built in steps, each enriching it from one reference table. Jobs that need only
some of the columns can apply just those steps and avoid the other joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, lower, unhex, when

from coldledger.functions.timekeeping import business_date
from coldledger.operators.baselines import is_outlier, with_trailing_baseline
from coldledger.operators.interval_join import VersionIndex

UNKNOWN = "UNKNOWN"
DAILY_GRAIN = ("business_date", "channel", "warehouse_code")
# Columns required by ``with_revenue``, in addition to the provenance columns.
REVENUE_FIELDS = ("event_ts", "quantity", "unit_price", "discount_amount")

# Advisory anomaly rule: baseline window length and z-score threshold.
BASELINE_DAYS = 28
ANOMALY_Z_THRESHOLD = 3

# Each total is paired with line counts that report its coverage.
MEASURES = {
    "gross_sales_inr": "sum(gross_sales_inr)",
    "net_sales_inr": "sum(net_sales_inr)",
    "units_eaches": "sum(units_eaches)",
    "sales_lines": "count(*)",
    "revenue_eligible_lines": "count(gross_sales_inr)",
    "units_eligible_lines": "count(units_eaches)",
    "late_lines": "count_if(late_arrival)",
    "missing_uom_lines": "count_if(unit_status = 'MISSING_SOURCE_UOM')",
    "missing_conversion_lines": "count_if(unit_status = 'MISSING_CONVERSION')",
    "unmatched_outlet_lines": "count_if(missing_outlet_reference)",
}


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add the business date, gross and net sales, and a late-arrival flag."""
    gross_sales = col("quantity") * col("unit_price")
    sale_date = business_date("event_ts")
    return lines.withColumns(
        {
            "business_date": sale_date,
            "gross_sales_inr": gross_sales,
            "net_sales_inr": gross_sales - col("discount_amount"),
            "late_arrival": col("ingest_date") > sale_date,
        }
    )


def with_units(lines: DataFrame, case_factors: DataFrame) -> DataFrame:
    """Convert the quantity to eaches where possible and record the outcome in ``unit_status``."""
    factor = when(col("uom") == "EA", 1).when(
        col("uom") == "CS", col("eaches_per_case")
    )
    status = (
        when(isnull("uom"), "MISSING_SOURCE_UOM")
        .when(isnull("quantity"), "MISSING_QUANTITY")
        .when(factor.isNull(), "MISSING_CONVERSION")
        .otherwise("CONVERTED_OR_EA")
    )
    return (
        lines.join(
            case_factors.select("sku_code", "eaches_per_case"), "sku_code", "left"
        )
        .withColumns({"units_eaches": col("quantity") * factor, "unit_status": status})
        .drop("eaches_per_case")
    )


def index_outlets(outlet_history: DataFrame) -> VersionIndex:
    """Build an index of non-deleted outlet versions for ``with_outlet``."""
    active_versions_df = outlet_history.filter("NOT is_deleted").selectExpr(
        "outlet_code",
        "valid_from",
        "valid_to",
        "channel AS historical_outlet_channel",
        "warehouse_code",
        "false AS missing_outlet_reference",
    )
    return VersionIndex(active_versions_df, "outlet_code")


def with_outlet(lines: DataFrame, outlets: VersionIndex) -> DataFrame:
    """Add the outlet's channel and warehouse as of the time of sale."""
    return outlets.join(lines, "event_ts").fillna(
        {
            "historical_outlet_channel": UNKNOWN,
            "warehouse_code": UNKNOWN,
            "missing_outlet_reference": True,
        }
    )


def with_product_flags(lines: DataFrame, current_products: DataFrame) -> DataFrame:
    """Flag lines whose product is currently unknown or deleted."""
    flag_col = "missing_current_product_reference"
    known_skus_df = current_products.select("sku_code", lit(False).alias(flag_col))
    return lines.join(known_skus_df, "sku_code", "left").fillna({flag_col: True})


def sales_fact(
    staged_lines: DataFrame,
    outlet_history: DataFrame,
    current_products: DataFrame,
    case_factors: DataFrame,
) -> DataFrame:
    """Build the sales fact, one row per staged POS line. Returns are kept as negative values."""
    # Shuffle the hash as binary, since shuffle compression is ineffective on hex strings.
    enriched_df = with_outlet(
        _recode_hash(staged_lines, unhex), index_outlets(outlet_history)
    )
    enriched_df = _recode_hash(enriched_df, lambda hash_bytes: lower(F.hex(hash_bytes)))
    return with_product_flags(
        with_units(with_revenue(enriched_df), case_factors), current_products
    )


def get_measure_columns(*names: str) -> list[Column]:
    """Return aggregate expressions for the named sales measures (all by default)."""
    return [expr(f"{MEASURES[name]} AS {name}") for name in names or MEASURES]


def sales_daily(lines: DataFrame) -> DataFrame:
    """Aggregate sales and coverage counts by business date, captured channel and warehouse."""
    return lines.groupBy(*DAILY_GRAIN).agg(*get_measure_columns())


def build_daily_series(
    sales: DataFrame, series: Sequence[str], *extras: Column
) -> DataFrame:
    """Sum gross sales as ``sales`` per series and business date, from lines or the daily mart."""
    total = F.sum("gross_sales_inr").alias("sales")
    return sales.groupBy(*series, "business_date").agg(total, *extras)


def with_z_scores(
    days: DataFrame, series: Sequence[str], window_days: int = BASELINE_DAYS
) -> DataFrame:
    """Add each day's trailing baseline and ``z_score``.

    The score is null unless the baseline covers at least half the window and has non-zero variance.
    """
    is_scorable = (col("baseline_days") >= window_days // 2) & (
        col("baseline_stddev") > 0
    )
    z_score = col("excess") / col("baseline_stddev")
    baseline_df = with_trailing_baseline(
        days, series, "business_date", "sales", window_days
    )
    return baseline_df.withColumn("z_score", when(is_scorable, z_score)).drop("excess")


def is_anomaly(sigmas: Column | int = ANOMALY_Z_THRESHOLD) -> Column:
    """Return true where ``z_score`` is non-null and its absolute value exceeds ``sigmas``."""
    exceeds_threshold = is_outlier(col("z_score"), lit(0), lit(1), sigmas)
    return col("z_score").isNotNull() & exceeds_threshold


def sales_anomalies(
    sales: DataFrame, series: Sequence[str] = ("channel",)
) -> DataFrame:
    """Return days flagged by the three-sigma rule. Flags are advisory and exclude no data."""
    scored_df = with_z_scores(build_daily_series(sales, series), series)
    return scored_df.filter(is_anomaly()).withColumn("rule", lit("ADVISORY_3_SIGMA"))


def _recode_hash(lines: DataFrame, recode: Callable[[Column], Column]) -> DataFrame:
    if "payload_hash" not in lines.columns:
        return lines
    return lines.withColumn("payload_hash", recode(col("payload_hash")))
