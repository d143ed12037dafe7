"""Helpers for writing data folders in the source systems' layout. All data is synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import line, reading, scan


def write_raw_file(
    root: Path, path: str, rows: list[dict] | pa.Table, **options
) -> Path:
    """Write one Parquet file under ``raw``, with only the columns present in ``rows``."""
    target = root / "raw" / path
    target.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows) if isinstance(rows, list) else rows
    pq.write_table(table, target, **options)
    return target


def write_text(root: Path, path: str, *lines: str) -> Path:
    """Write one UTF-8 text file."""
    target = root / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes("".join(f"{text}\n" for text in lines).encode())
    return target


def write_sample_data_folder(root: Path, with_manifest: bool = True) -> Path:
    """Write a complete data folder in the ERP's native layout, with one instance of each defect."""
    # A POS terminal sends its evening export twice. The second export corrects a discount and adds
    # a line with an invalid channel.
    export = [line("TX-TWICE"), line("TX-OLD", event_ts="2025-09-29T19:00:00Z")]
    reexport = [
        line("TX-KIOSK", channel="KIOSK"),
        export[1],
        export[0] | {"discount_amount": 2.0},
    ]
    write_raw_file(root, "pos_transactions/ingest_date=2025-09-30/a.parquet", export)
    write_raw_file(root, "pos_transactions/ingest_date=2025-09-30/b.parquet", reexport)
    new_line = line(
        event_ts="2025-10-03T05:00:00Z", quantity_units="2", uom="CS", channel="MT"
    )
    del new_line["qty"]
    new_lines = [
        new_line | {"txn_id": "TX-CASE"},
        new_line | {"txn_id": "TX-ODD", "sku_code": "SKU-2"},
    ]
    pos_file = write_raw_file(
        root, "pos_transactions/ingest_date=2025-10-04/a.parquet", new_lines
    )

    excursion = reading(
        telemetry_vendor="COLDEYE", temp_value=59.0, reading_ts="2025-10-01T12:00:00Z"
    )
    clock_skewed = reading(firmware_version="2.1.4", reading_ts="2025-10-04T03:00:00Z")
    write_raw_file(
        root,
        "reefer_telemetry/dt=2025-10-04/a.parquet",
        [excursion, excursion, clock_skewed],
    )
    write_text(root, "raw/reefer_telemetry/dt=2025-10-02/cut.parquet", "PAR1")

    scans = [
        scan("1", "STAGE", "2025-10-02 09:00:00"),
        scan("2", "DISPATCH", "2025-10-02 09:45:00"),
    ]
    write_raw_file(root, "wms_scan_events/dt=2025-10-02/a.parquet", scans)

    def write_cdc_log(feed: str, *changes: tuple[str, str, dict]) -> None:
        rows = [
            attributes | {"__op": op, "__op_ts": f"{day}T00:00:00Z", "__seq": seq}
            for seq, (op, day, attributes) in enumerate(changes, 1)
        ]
        write_raw_file(root, f"erp_cdc/{feed}/extract_date=2025-10-05/a.parquet", rows)

    outlet = {"outlet_code": "OUT-1", "channel": "GT", "warehouse_code": "DC-01"}
    write_cdc_log(
        "outlet_master",
        ("I", "2025-09-01", outlet),
        ("U", "2025-10-01", outlet | {"channel": "ECOM"}),
        ("U", "2025-10-01", outlet | {"channel": "MT", "warehouse_code": "DC-02"}),
    )
    write_cdc_log("product_master", ("I", "2025-09-01", {"sku_code": "SKU-1"}))
    order = {
        "order_date": "2025-10-01",
        "source_system": "PARTNER_API",
        "order_value_gross": 434.0,
    }
    write_cdc_log(
        "sales_order_header",
        ("I", "2025-10-01", order | {"order_number": "ORD1"}),
        ("I", "2025-10-02", order | {"order_number": "ORD2"}),
        ("D", "2025-10-01", order | {"order_number": "ORD2"}),
    )

    reference_tables = {
        "uom_conversion": [
            "sku_code,eaches_per_case,base_uom,case_uom",
            "SKU-1,12,EA,CS",
        ],
        "warehouse_master": [
            "warehouse_code,warehouse_name,city,region_name,timezone,chilled_capacity_pallets",
            "DC-01,North Depot,Northtown,North,Asia/Kolkata,40",
        ],
        "carrier_master": [
            "carrier_id,carrier_name,mode,sla_hours,rate_per_km",
            "C1,Ice,VAN,8,2",
        ],
        "legacy_finance_weekly_report": [
            "week_ending,channel,gross_sales_inr,units_sold,basket_count,prepared_by,note",
            "2025-10-05,MT,80,4,2,Desk,",
        ],
        "fiscal_calendar": [
            "calendar_date,fiscal_year,fiscal_quarter,fiscal_month_no,iso_week,day_of_week,"
            "is_weekend",
            *(f"{date(2025, 9, 29) + timedelta(day)},FY26,Q3,,,," for day in range(94)),
        ],
    }
    for name, lines in reference_tables.items():
        write_text(root, f"reference/{name}.csv", *lines)
    if with_manifest:
        write_text(
            root,
            "_manifest/expected_partitions.csv",
            "feed,partition,file_count,row_count,bytes",
            f"pos_transactions,ingest_date=2025-10-04,1,2,{pos_file.stat().st_size}",
        )
    return root
