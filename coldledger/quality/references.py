"""Control totals and referential integrity checks for reference tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    zeroifnull,
)

from coldledger.declarations import FieldType, Reference
from coldledger.functions.arithmetic import sum_columns
from coldledger.functions.sqltext import literal
from coldledger.operators.frames import union_all

# SQL expression summed to get a column's control total, by field type.
_CONTROL_TOTAL_EXPRS = {
    FieldType.TEXT: "char_length({})",
    FieldType.DATE: "unix_date({})",
    FieldType.NUMBER: "{}",
    FieldType.INTEGER: "{}",
}


def compute_control_totals(tables: Mapping[Reference, DataFrame]) -> DataFrame:
    """Compute counts and control totals per table and column, to reconcile with source exports."""

    def unpivot(reference: Reference, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{literal(field.name)}, CAST({field.name} AS STRING),"
            f" CAST({_CONTROL_TOTAL_EXPRS[field.kind].format(field.name)} AS DECIMAL(26,6))"
            for field in reference.fields
        )
        return df.selectExpr(
            f"{literal(reference.name)} AS table_name",
            f"stack({len(reference.fields)}, {stack_args}) AS (column_name, value, amount)",
        )

    return (
        union_all(unpivot(reference, df) for reference, df in tables.items())
        .groupBy("table_name", "column_name")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_count"),
            count_distinct("value").alias("distinct_count"),
            F.sum("amount").cast("double").alias("control_total"),
        )
    )


def find_missing_references(
    sales_fact_df: DataFrame, scan_fact_df: DataFrame
) -> DataFrame:
    """Find fact table codes with no reference match, with the affected row counts and sales."""
    sales_codes_df = sales_fact_df.selectExpr(
        """stack(3,
            'OUTLET', outlet_code, missing_outlet_reference,
            'PRODUCT', sku_code, missing_current_product_reference,
            'CONVERSION', sku_code, unit_status = 'MISSING_CONVERSION'
        ) AS (kind, missing_code, is_missing)""",
        "business_date",
        "gross_sales_inr",
    )
    scan_codes_df = scan_fact_df.selectExpr(
        "'WAREHOUSE' AS kind",
        "warehouse_code AS missing_code",
        "missing_warehouse_reference AS is_missing",
        "business_date",
    )
    return (
        union_all([sales_codes_df, scan_codes_df])
        .filter("is_missing")
        .groupBy("kind", "missing_code")
        .agg(
            count("*").alias("affected_rows"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            *sum_columns("gross_sales_inr"),
        )
    )


def find_case_pack_gaps(
    lines_df: DataFrame, case_factors: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Find products sold in cases whose approved factor is missing or differs from the case pack.

    Metrics never use the case pack. ``eaches_at_stake`` is the change in confirmed units if it
    were approved, which helps the owners of the conversion factors prioritise fixes.
    """
    case_sales_df = (
        lines_df.filter("uom = 'CS' AND quantity IS NOT NULL")
        .groupBy("sku_code")
        .agg(count("*").alias("case_lines"), F.sum("quantity").alias("cases_sold"))
    )
    delta_per_case = (col("case_pack") - zeroifnull("eaches_per_case")).cast("double")
    return (
        case_sales_df.join(
            case_factors.select("sku_code", "eaches_per_case"), "sku_code", "left"
        )
        .join(products_df.select("sku_code", "case_pack"), "sku_code", "left")
        .filter("eaches_per_case IS NULL OR eaches_per_case <> case_pack")
        .withColumn("eaches_at_stake", col("cases_sold") * delta_per_case)
    )
