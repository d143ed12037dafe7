"""Factories for valid raw test rows of each feed. Override fields with keyword arguments."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coldledger.declarations import Feed
from coldledger.feeds import FEEDS, ORDERS, OUTLETS, POS, PRODUCTS, TELEMETRY, WMS

_ARROW_TYPES = {"STRING": pa.string(), "BIGINT": pa.int64(), "DOUBLE": pa.float64()}
_CDC_SCHEMA = "cdc_op STRING, cdc_ts STRING, cdc_seq BIGINT"

# The raw payload columns of each feed table.
_PAYLOAD_SCHEMAS = {
    POS: """txn_id STRING, txn_line_no BIGINT, basket_id STRING, outlet_code STRING,
        channel STRING, sku_code STRING, event_ts STRING, qty BIGINT, quantity_units STRING,
        uom STRING, unit_price DOUBLE, discount_amount DOUBLE, tax_amount DOUBLE,
        payment_mode STRING, till_id BIGINT, cashier_id STRING, promo_code STRING,
        loyalty_id STRING, source_file STRING, receipt_note STRING""",
    TELEMETRY: """device_id STRING, vehicle_registration STRING, telemetry_vendor STRING,
        firmware_version STRING, route_code STRING, warehouse_code STRING, gateway_id STRING,
        reading_ts STRING, temp_value DOUBLE, temp_c DOUBLE, temp_f DOUBLE, temp_unit STRING,
        humidity_pct DOUBLE, door_open_flag BIGINT, battery_pct DOUBLE, gps_lat DOUBLE,
        gps_lon DOUBLE, signal_dbm BIGINT""",
    WMS: """scan_id STRING, warehouse_code STRING, event_type STRING, order_number STRING,
        sku_code STRING, batch_id STRING, qty_cases DOUBLE, pallet_id STRING, dock_door STRING,
        operator_id STRING, handheld_device STRING, event_ts STRING""",
    OUTLETS: f"""outlet_code STRING, outlet_name STRING, channel STRING,
        outlet_format STRING, city STRING, route_code STRING, warehouse_code STRING,
        credit_limit STRING, credit_terms_days BIGINT, gst_number STRING, status STRING,
        {_CDC_SCHEMA}""",
    ORDERS: f"""order_number STRING, outlet_code STRING, warehouse_code STRING,
        route_code STRING, order_date STRING, requested_delivery_date STRING, order_status STRING,
        line_count DOUBLE, order_value_gross DOUBLE, discount_amount DOUBLE, tax_amount DOUBLE,
        source_system STRING, {_CDC_SCHEMA}""",
    PRODUCTS: f"""sku_code STRING, product_name STRING, category STRING, brand STRING,
        case_pack DOUBLE, mrp DOUBLE, list_price DOUBLE, gst_rate_pct DOUBLE,
        shelf_life_days BIGINT, is_chilled BIGINT, status STRING, {_CDC_SCHEMA}""",
}


def line(txn_id: str | None = "TX1", **overrides) -> dict:
    """Build a POS transaction line."""
    return {
        "txn_id": txn_id,
        "txn_line_no": 1,
        "basket_id": "BK1",
        "outlet_code": "OUT-1",
        "channel": "GT",
        "sku_code": "SKU-1",
        "event_ts": "2025-09-01T06:00:00Z",
        "qty": 3,
        "unit_price": 12.5,
        "discount_amount": 0.5,
    } | overrides


def reading(**overrides) -> dict:
    """Build a vehicle telemetry reading."""
    return {
        "device_id": "RF-1",
        "telemetry_vendor": "THERMLOG",
        "firmware_version": "2.2.0",
        "warehouse_code": "DC-01",
        "gateway_id": "GTW-1",
        "reading_ts": "2025-09-01T12:00:00Z",
        "temp_value": 5.0,
    } | overrides


def scan(scan_id: str, event_type: str, event_ts: str, **overrides) -> dict:
    """Build a warehouse scan event."""
    return {
        "scan_id": scan_id,
        "warehouse_code": "DC-01",
        "event_type": event_type,
        "order_number": "ORD1",
        "sku_code": "SKU-1",
        "event_ts": event_ts,
    } | overrides


def change(cdc_op: str, cdc_ts: str, cdc_seq: int, **attributes) -> dict:
    """Build a CDC record."""
    return attributes | {"cdc_op": cdc_op, "cdc_ts": cdc_ts, "cdc_seq": cdc_seq}


def make_feed_table(feed: Feed, rows: list[dict]) -> pa.Table:
    """Build an Arrow feed table. Provenance defaults to one file in the 2025-09-01 partition."""
    payload_fields = map(str.split, _PAYLOAD_SCHEMAS[feed].split(","))
    payload_columns = {
        name: _ARROW_TYPES[sql_type] for name, sql_type in payload_fields
    }
    provenance_columns = {
        feed.partition_column: pa.date32(),
        "file_path": pa.string(),
        "file_row": pa.int64(),
    }
    records = []
    for row_number, row in enumerate(rows, 1):
        partition_date = row.get(feed.partition_column, date(2025, 9, 1))
        path = f"raw/{feed.name}/{feed.partition_column}={partition_date}/a.parquet"
        records.append(
            {
                feed.partition_column: partition_date,
                "file_path": path,
                "file_row": row_number,
            }
            | row
        )
    return pa.Table.from_pylist(
        records, pa.schema(payload_columns | provenance_columns)
    )


def landed(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    """Return the result of ``make_feed_table`` as a DataFrame."""
    return spark.createDataFrame(make_feed_table(feed, rows))


def write_feed_tables(output_dir: Path, rows_by_feed: dict[Feed, list[dict]]) -> str:
    """Write one Parquet table per feed (empty if no rows are given) and return the directory."""
    output_dir.mkdir(exist_ok=True)
    for feed in FEEDS:
        pq.write_table(
            make_feed_table(feed, rows_by_feed.get(feed, [])),
            output_dir / f"{feed.name}.parquet",
        )
    return str(output_dir)
