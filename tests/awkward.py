"""Small feed tables with many edge cases. All values are synthetic test data, and any corruption
is intentional."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coldledger import feeds
from coldledger.declarations import Feed
from tests.rows import make_feed_table

FIRST_DAY = date(2025, 9, 20)
NUM_DAYS = 105

_EDGE_CASE_STRINGS = [
    None,
    "",
    " \t",
    "\xa0",
    "\N{IDEOGRAPHIC SPACE}",
    "mt",
    "7.5",
    "1e1",
    "NaN",
    'a"b\n|',
]
_EDGE_CASE_TIMESTAMPS = [
    "2025-02-30T10:00:00Z",
    "2025-10-01 24:00:00",
    "2025-10-01",
    "2025-10-01T10:00:00Z\n",
]
_EDGE_CASE_VALUES = {
    pa.string(): _EDGE_CASE_STRINGS + _EDGE_CASE_TIMESTAMPS,
    pa.float64(): [
        None,
        math.nan,
        math.inf,
        -math.inf,
        1e12,
        -0.0,
        -2.5,
        5e-7,
        100.0000004,
    ],
    pa.int64(): [None, -1, 2, 10**12],
}
_WAREHOUSE_TIMEZONES = {
    "DC-01": "Asia/Kolkata",
    "DC-02": "Europe/London",
    "DC-03": "America/New_York",
    "DC-04": " ",
    "DC-05": "+05:30",
}


def write_tables(folder: Path, seed: int = 7) -> None:
    """Write all twelve tables."""
    rng = _RandomRowGenerator(seed)
    feed_specs = {
        feeds.POS: (rng.line, 3000),
        feeds.TELEMETRY: (rng.reading, 2000),
        feeds.WMS: (rng.scan, 900),
        feeds.OUTLETS: (rng.outlet_change, 400),
        feeds.PRODUCTS: (rng.product_change, 60),
        feeds.ORDERS: (rng.order_change, 600),
    }
    tables = {feed.name: rng.deliver(feed, *spec) for feed, spec in feed_specs.items()}
    files = [file for feed in feed_specs for file in rng.files(feed, tables[feed.name])]
    tables["landed_files"] = pa.Table.from_pylist(files)
    tables["expected_partitions"] = pa.Table.from_pylist(rng.manifest(files))
    for name, table in (tables | _build_reference_tables()).items():
        pq.write_table(table, folder / f"{name}.parquet")


class _RandomRowGenerator(random.Random):
    """Samples rows from small pools, so keys, timestamps and boundary values often collide."""

    def pick(self, *options):
        return self.choice(options)

    def moment(self, day_step: int = 1, hours: int = 24) -> datetime:
        day = datetime.combine(FIRST_DAY, datetime.min.time())
        day += timedelta(days=self.randrange(1, NUM_DAYS, day_step))
        minutes = 30 * self.randrange(2 * hours)
        return day + timedelta(minutes=minutes, seconds=self.pick(0, 0, 0.25))

    def instant(self, **kwargs: int) -> str:
        zone, offset_minutes = self.pick(
            ("Z", 0), ("Z", 0), ("+05:30", 330), ("-0800", -480)
        )
        return (
            self.moment(**kwargs) + timedelta(minutes=offset_minutes)
        ).isoformat() + zone

    def outlet(self) -> str:
        return f"OUT-{self.pick(1, 1, 1, *range(1, 9))}"

    def site(self) -> str:
        return self.pick("DC-01", "DC-01", "DC-99", *_WAREHOUSE_TIMEZONES)

    def line(self) -> dict:
        return {
            "txn_id": f"TX{self.randrange(3000)}",
            "txn_line_no": self.randrange(1, 4),
            "basket_id": f"BK{self.randrange(500)}",
            "outlet_code": self.pick(self.outlet(), "OUT-0"),
            "channel": self.pick("GT", "GT", "GT", "MT", "MT", "ECOM"),
            "sku_code": f"SKU-{self.randrange(8)}",
            "event_ts": self.instant(),
            "qty": self.pick(2, 2, -1, None, None),
            "quantity_units": self.pick(
                None, None, None, None, "2.0", " +2 ", ".5", "1.0000005"
            ),
            "uom": self.pick("EA", "CS", None),
            "unit_price": (
                9000.0 if self.random() < 0.01 else self.randrange(1, 5000) / 100
            ),
            "discount_amount": self.pick(0.0, 0.1, None),
        }

    def reading(self) -> dict:
        temp_column = self.pick("temp_value", "temp_value", "temp_c", "temp_f")
        return {
            "device_id": self.pick("RF-1", "RF-1", "RF-2", "RF-3"),
            "telemetry_vendor": self.pick("THERMLOG", "COLDEYE"),
            "firmware_version": self.pick("2.1.4", "2.1.40", "2.2.0"),
            "warehouse_code": self.site(),
            "gateway_id": f"GTW-{self.randrange(12)}",
            "reading_ts": self.instant(day_step=self.pick(1, 9), hours=4),
            temp_column: self.pick(
                2.0, 8.0, 8.000001, 35.6, 46.4, 46.400001, 50.0, -127.0, None
            ),
            "temp_unit": self.pick(None, None, None, "C", "F"),
            "humidity_pct": self.pick(0.0, 55.5, 100.0),
            "door_open_flag": self.pick(0, 1),
        }

    def scan(self) -> dict:
        order_id = self.randrange(200)
        # The first two dates are when daylight saving time ends in London and New York.
        day = ("2025-10-26", "2025-11-02", "2025-12-01")[order_id % 3]
        event_ts = datetime.fromisoformat(day) + timedelta(
            minutes=15.005 * self.randrange(-3, 10)
        )
        return {
            "scan_id": f"SCN{self.randrange(5000)}",
            "warehouse_code": [*_WAREHOUSE_TIMEZONES, "DC-99", "DC-01"][order_id % 7],
            "event_type": self.pick("STAGE", "DISPATCH", "PICK"),
            "order_number": f"ORD{order_id}",
            "sku_code": "SKU-1",
            "dock_door": self.pick(None, "7", "7.0", "70e-1", "9223372036854775807"),
            "event_ts": event_ts.isoformat(self.pick(" ", "T")),
        }

    def change(self, day_step: int) -> dict:
        return {
            "cdc_op": self.pick("I", "U", "U", "U", "U", "U", "D"),
            "cdc_ts": self.instant(day_step=day_step, hours=1),
            "cdc_seq": self.randrange(6) * 40_000,
        }

    def outlet_change(self) -> dict:
        return self.change(2) | {
            "outlet_code": self.outlet(),
            "channel": self.pick("GT", "MT", None),
            "warehouse_code": self.pick("DC-01", "DC-01", "DC-02", None),
            "credit_limit": self.pick("1000", "2.5E3", None),
        }

    def product_change(self) -> dict:
        return self.change(20) | {
            "sku_code": f"SKU-{self.randrange(7)}",
            "category": self.pick("DAIRY", "JUICES", None),
            "case_pack": 6.0,
        }

    def order_change(self) -> dict:
        return self.change(50) | {
            "order_number": f"ORD{self.randrange(100, 220)}",
            "warehouse_code": self.site(),
            "order_date": self.pick("2025-10-05", "20251106", "2024-02-29", None),
            "requested_delivery_date": self.pick("2025-10-07", "2025-11-10", None),
            "order_status": self.pick("CREATED", "DISPATCHED", "DELIVERED", None),
            "line_count": 3.0,
            "order_value_gross": self.pick(108.5, 0.01, -40.0, None),
            "source_system": self.pick("PARTNER_API", "ERP_WEB", None),
        }

    def deliver(
        self, feed: Feed, make_row: Callable[[], dict], num_rows: int
    ) -> pa.Table:
        """Generate a feed table that includes corrupted rows, duplicates and near duplicates."""
        columns = list(make_feed_table(feed, []).schema)[:-3]
        records: list[dict] = []
        for _ in range(num_rows):
            record = (
                dict(self.choice(records))
                if records and self.random() < 0.15
                else make_row()
            )
            column = self.choice(columns)
            if self.random() < 0.2:
                record[column.name] = self.choice(_EDGE_CASE_VALUES[column.type])
            elif self.random() < 0.1 and isinstance(record.get(column.name), str):
                record[column.name] = f"\xa0{record[column.name]}\r\n"
            records.append(record)
        ingest_dates = (
            FIRST_DAY + timedelta(days=self.randrange(-15, NUM_DAYS)) for _ in records
        )
        rows = zip(records, ingest_dates, strict=True)
        return make_feed_table(
            feed, [row | {feed.partition_column: day} for row, day in rows]
        )

    def files(self, feed: Feed, table: pa.Table) -> list[dict]:
        """Generate a listing with some files unreadable, missing rows or columns, or omitted."""
        names = table.schema.names[:-3]
        file_keys = zip(
            table["file_path"].to_pylist(), table[feed.partition_column].to_pylist()
        )
        return [
            {
                "file_path": path,
                "feed": feed.name,
                "partition_date": day,
                "byte_count": 100 * row_count,
                "footer_rows": self.pick(*[row_count] * 20, row_count + 1, None),
                "column_names": self.pick(
                    *[names] * 20, names[1:], [*names, "x", "x", None], None
                ),
            }
            for (path, day), row_count in Counter(file_keys).items()
            if self.random() < 0.97
        ]

    def manifest(self, files: list[dict]) -> list[dict]:
        """Generate manifest entries for most of the files, including a few incorrect entries."""
        return [
            {
                "delivery_id": delivery_id,
                "feed": self.pick(*[file["feed"]] * 30, "returns"),
                "partition_name": self.pick(
                    *[file["file_path"].split("/")[2]] * 30, "dt=latest"
                ),
                "file_count": 1,
                "row_count": file["byte_count"] // 100,
                "byte_count": file["byte_count"] + (self.random() < 0.1),
            }
            for delivery_id, file in enumerate(files)
            if self.random() < 0.9
        ]


def _build_reference_tables() -> dict[str, pa.Table]:
    days = [
        FIRST_DAY + timedelta(days=offset) for offset in range(3, 103) if offset != 6
    ]
    calendar = [
        {
            "calendar_date": day,
            "fiscal_year": None if day.day == 9 else "FY26",
            "fiscal_quarter": "Q2" if day.month < 10 else "Q3",
            "fiscal_month_no": day.month - 3,
            "iso_week": day.isocalendar().week,
            "day_of_week": f"{day:%A}",
            "is_weekend": int(day.weekday() >= 5),
        }
        for day in days
    ]
    warehouses = [
        {
            "warehouse_code": code,
            "warehouse_name": f' "{code}", dépôt ',
            "city": "",
            "region_name": "#1\r2",
            "timezone": zone,
            "chilled_capacity_pallets": 10,
        }
        for code, zone in _WAREHOUSE_TIMEZONES.items()
    ]
    uom_conversions = [
        {
            "sku_code": f"SKU-{index}",
            "eaches_per_case": factor,
            "base_uom": "EA",
            "case_uom": "CS",
        }
        for index, factor in enumerate([6.0, 12.0, 2.5, 0.333333])
    ]
    weekly_sales = [
        (date(2025, 10, 5), "MT", 100.5),
        (date(2025, 10, 5), "MT", 100.5),
        (date(2025, 10, 5), "MT", None),
        (date(2025, 10, 14), "GT", 7.0),
        (date(2025, 10, 19), "mt", math.nan),
        (date(2025, 9, 1), None, 1.0),
        (None, "GT", 1.0),
    ]
    finance_report = [
        {
            "week_ending": week_ending,
            "channel": channel,
            "gross_sales_inr": gross_sales,
            "units_sold": 1.0,
            "basket_count": 1,
            "prepared_by": "desk\\",
            "note": 'see "annex",\nline 2\r\nline 3',
        }
        for week_ending, channel, gross_sales in weekly_sales
    ]
    return {
        "fiscal_calendar": pa.Table.from_pylist(calendar),
        "warehouse_master": pa.Table.from_pylist(warehouses),
        "uom_conversion": pa.Table.from_pylist(uom_conversions),
        "finance_weekly_report": pa.Table.from_pylist(finance_report),
    }
