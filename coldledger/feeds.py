"""Data contracts for the six source feeds: field names, types, allowed values and ranges."""

from __future__ import annotations

from datetime import date

from coldledger.declarations import Feed, Field, FieldType, SchemaVersion, UnitRule

# General trade, modern trade, hotels/restaurants/catering and e-commerce.
CHANNELS = ("GT", "MT", "HORECA", "ECOM")

POS = Feed(
    name="pos_transactions",
    short_name="pos",
    partition_column="ingest_date",
    key=("txn_id", "txn_line_no"),
    daily=True,
    versions=(
        SchemaVersion("pos-v1", needs=("qty",)),
        SchemaVersion("pos-v2", since=date(2025, 10, 1), needs=("quantity_units",)),
    ),
    fields=(
        Field("txn_id", required=True),
        Field("txn_line_no", FieldType.INTEGER, required=True),
        Field("basket_id"),
        Field("outlet_code", required=True),
        Field("channel", required=True, allowed=CHANNELS),
        Field("sku_code", required=True),
        Field("event_ts", FieldType.INSTANT, required=True),
        Field(
            "quantity",
            FieldType.NUMBER,
            review_negative=True,
            sources=("qty", "quantity_units"),
        ),
        Field("uom", allowed=("EA", "CS")),
        Field("unit_price", FieldType.NUMBER, review_negative=True),
        Field("discount_amount", FieldType.NUMBER, review_negative=True),
        Field("tax_amount", FieldType.NUMBER, review_negative=True),
        Field("payment_mode"),
        Field("till_id", FieldType.INTEGER),
        Field("cashier_id"),
        Field("promo_code"),
        Field("loyalty_id"),
        Field("source_file"),
    ),
)

TELEMETRY = Feed(
    name="reefer_telemetry",
    short_name="telemetry",
    partition_column="dt",
    locator=("reading_ts", "device_id"),
    daily=True,
    unit_rule=UnitRule("temp_unit", (("temp_c", "C"), ("temp_f", "F"))),
    fields=(
        Field("device_id", required=True),
        Field("vehicle_registration"),
        Field("telemetry_vendor", required=True, allowed=("THERMLOG", "COLDEYE")),
        Field("firmware_version", required=True),
        Field("route_code"),
        Field("warehouse_code", required=True),
        Field("gateway_id", required=True),
        Field("reading_ts", FieldType.INSTANT, required=True),
        Field(
            "temp_value", FieldType.NUMBER, sources=("temp_value", "temp_c", "temp_f")
        ),
        Field("temp_unit", allowed=("C", "F")),
        Field("humidity_pct", FieldType.NUMBER, bounds=(0, 100)),
        Field("door_open_flag", FieldType.INTEGER, allowed=(0, 1)),
        Field("battery_pct", FieldType.NUMBER, bounds=(0, 100)),
        Field("gps_lat", FieldType.NUMBER, bounds=(-90, 90)),
        Field("gps_lon", FieldType.NUMBER, bounds=(-180, 180)),
    ),
)

WMS = Feed(
    name="wms_scan_events",
    short_name="wms",
    partition_column="dt",
    key=("scan_id",),
    daily=True,
    fields=(
        Field("scan_id", required=True),
        Field("warehouse_code", required=True),
        Field(
            "event_type",
            required=True,
            allowed=("RECEIVE", "PUTAWAY", "PICK", "PACK", "STAGE", "DISPATCH"),
        ),
        Field("order_number", required=True),
        Field("sku_code", required=True),
        Field("batch_id"),
        Field("qty_cases", FieldType.NUMBER, review_negative=True),
        Field("pallet_id"),
        Field("dock_door", FieldType.INTEGER),
        Field("operator_id"),
        Field("handheld_device"),
        Field("event_ts", FieldType.LOCAL_TIME, required=True),
    ),
)


def _build_cdc_feed(
    name: str, short_name: str, entity_key: str, *attributes: Field
) -> Feed:
    """Build an ERP CDC feed: entity key, attributes, and CDC operation, timestamp and sequence."""
    return Feed(
        name=name,
        short_name=short_name,
        partition_column="extract_date",
        key=(entity_key, "cdc_ts", "cdc_seq"),
        group="erp_cdc",
        sender_names=(("__op", "cdc_op"), ("__op_ts", "cdc_ts"), ("__seq", "cdc_seq")),
        fields=(
            Field(entity_key, required=True),
            *attributes,
            Field("cdc_op", required=True, allowed=("I", "U", "D")),
            Field("cdc_ts", FieldType.INSTANT, required=True),
            Field("cdc_seq", FieldType.INTEGER, required=True),
        ),
    )


OUTLETS = _build_cdc_feed(
    "outlet_master",
    "outlet",
    "outlet_code",
    Field("outlet_name"),
    Field("channel", allowed=CHANNELS),
    Field("outlet_format"),
    Field("city"),
    Field("route_code"),
    Field("warehouse_code"),
    Field("credit_limit", FieldType.NUMBER),
    Field("credit_terms_days", FieldType.INTEGER),
    Field("gst_number"),
    Field("status"),
)

PRODUCTS = _build_cdc_feed(
    "product_master",
    "product",
    "sku_code",
    Field("product_name"),
    Field("category"),
    Field("brand"),
    Field("case_pack", FieldType.NUMBER),
    Field("mrp", FieldType.NUMBER),
    Field("list_price", FieldType.NUMBER),
    Field("gst_rate_pct", FieldType.NUMBER),
    Field("shelf_life_days", FieldType.INTEGER),
    Field("is_chilled", FieldType.INTEGER, allowed=(0, 1)),
    Field("status"),
)

ORDERS = _build_cdc_feed(
    "sales_order_header",
    "orders",
    "order_number",
    Field("outlet_code"),
    Field("warehouse_code"),
    Field("route_code"),
    Field("order_date", FieldType.DATE),
    Field("requested_delivery_date", FieldType.DATE),
    Field("order_status"),
    Field("line_count", FieldType.INTEGER),
    Field("order_value_gross", FieldType.NUMBER),
    Field("discount_amount", FieldType.NUMBER),
    Field("tax_amount", FieldType.NUMBER),
    Field("source_system", allowed=("SFA_MOBILE", "ERP_WEB", "PARTNER_API")),
)

CDC_FEEDS = (OUTLETS, PRODUCTS, ORDERS)
FEEDS = (POS, TELEMETRY, WMS, *CDC_FEEDS)
KEYED_FEEDS = tuple(feed for feed in FEEDS if feed.key)
