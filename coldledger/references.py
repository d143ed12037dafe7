"""Paths, schemas and keys of the reference files and the senders' manifest."""

from coldledger.declarations import Field, FieldType, Reference

CASE_FACTORS = Reference(
    name="uom_conversion",
    paths=("reference/uom_conversion.csv",),
    key=("sku_code",),
    positive=("eaches_per_case",),
    fields=(
        Field("sku_code", required=True),
        Field("eaches_per_case", FieldType.NUMBER, required=True),
        Field("base_uom"),
        Field("case_uom"),
    ),
)

WAREHOUSES = Reference(
    name="warehouse_master",
    paths=("reference/warehouse_master.csv",),
    key=("warehouse_code",),
    fields=(
        Field("warehouse_code", required=True),
        Field("warehouse_name"),
        Field("city"),
        Field("region_name"),
        Field("timezone"),
        Field("chilled_capacity_pallets", FieldType.INTEGER),
    ),
)

CARRIERS = Reference(
    name="carrier_master",
    paths=("reference/carrier_master.csv",),
    key=("carrier_id",),
    fields=(
        Field("carrier_id", required=True),
        Field("carrier_name"),
        Field("mode"),
        Field("sla_hours", FieldType.NUMBER),
        Field("rate_per_km", FieldType.NUMBER),
    ),
)

CALENDAR = Reference(
    name="fiscal_calendar",
    paths=("reference/fiscal_calendar.csv",),
    key=("calendar_date",),
    fields=(
        Field("calendar_date", FieldType.DATE, required=True),
        Field("fiscal_year"),
        Field("fiscal_quarter"),
        Field("fiscal_month_no", FieldType.INTEGER),
        Field("iso_week", FieldType.INTEGER),
        Field("day_of_week"),
        Field("is_weekend", FieldType.INTEGER),
    ),
)

FINANCE_REPORT = Reference(
    name="finance_weekly_report",
    paths=(
        "reference/finance_weekly_report.csv",
        "reference/legacy_finance_weekly_report.csv",
    ),
    fields=(
        Field("week_ending", FieldType.DATE),
        Field("channel"),
        Field("gross_sales_inr", FieldType.NUMBER),
        Field("units_sold", FieldType.NUMBER),
        Field("basket_count", FieldType.INTEGER),
        Field("prepared_by"),
        Field("note"),
    ),
)

MANIFEST = Reference(
    name="expected_partitions",
    paths=("_manifest/expected_partitions.csv",),
    key=("delivery_id",),
    cells_span_lines=False,
    fields=(
        Field("delivery_id", FieldType.INTEGER, required=True),
        Field("feed", required=True),
        Field("partition_name", required=True),
        Field("file_count", FieldType.INTEGER, required=True),
        Field("row_count", FieldType.INTEGER, required=True),
        Field("byte_count", FieldType.INTEGER, required=True),
    ),
)

# Manifest schema for senders that list one row per partition instead of one per delivery.
PARTITION_MANIFEST = Reference(
    name=MANIFEST.name,
    paths=MANIFEST.paths,
    key=("feed", "partition_name"),
    cells_span_lines=False,
    fields=(
        Field("feed", required=True),
        Field("partition_name", required=True, sources=("partition",)),
        Field("file_count", FieldType.INTEGER, required=True),
        Field("row_count", FieldType.INTEGER, required=True),
        Field("byte_count", FieldType.INTEGER, required=True, sources=("bytes",)),
    ),
)

ALTERNATE_SCHEMAS = {MANIFEST: (PARTITION_MANIFEST,)}

REFERENCES = (CASE_FACTORS, WAREHOUSES, CARRIERS, CALENDAR, FINANCE_REPORT)
