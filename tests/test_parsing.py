"""Tests for parsing raw values into their declared types. The malformed inputs are synthetic."""

from __future__ import annotations

import math
import random
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType

from coldledger.declarations import FieldType
from coldledger.functions.parsing import WHITE_SPACE, parse_column
from tests.comparison import collect_records

INVALID = "invalid"

CASES = {
    "text": (
        FieldType.TEXT,
        pa.string(),
        {
            "a b": "a b",
            f"{WHITE_SPACE}é{WHITE_SPACE}": "é",
            "~x\xa0": "~x",
            "\N{ZERO WIDTH SPACE}x\x1f": "\N{ZERO WIDTH SPACE}x\x1f",
            WHITE_SPACE: None,
            "": None,
            None: None,
        },
    ),
    "number from text": (
        FieldType.NUMBER,
        pa.string(),
        {
            "\xa0+2 ": Decimal(2),
            "1e1": Decimal(10),
            ".5": Decimal("0.5"),
            "3.": Decimal(3),
            "-0.0000005": Decimal("-0.000001"),
            "999999999999.999999": Decimal("999999999999.999999"),
            "0e99": Decimal(0),
            "1e-999999999": Decimal(0),
            " ": None,
        }
        | dict.fromkeys(["1e12", "1,250", "NaN", "infinity", "3d", "INR 9"], INVALID)
        | dict.fromkeys(["1_0", "\N{ARABIC-INDIC DIGIT THREE}", "."], INVALID),
    ),
    "number from double": (
        FieldType.NUMBER,
        pa.float64(),
        {
            0.1: Decimal("0.1"),
            1.0000005: Decimal("1.000001"),
            math.nan: None,
            math.inf: INVALID,
            -1e12: INVALID,
        },
    ),
    "number from integer": (
        FieldType.NUMBER,
        pa.int64(),
        {7: Decimal(7), -(2**63): INVALID},
    ),
    "integer from text": (
        FieldType.INTEGER,
        pa.string(),
        {
            "7": 7,
            " 7.0 ": 7,
            "70e-1": 7,
            "1e3": 1000,
            "-0.0": 0,
            str(-(2**63)): -(2**63),
            "": None,
        }
        | dict.fromkeys(["7.5", "9.9", "0.4", f"7.{'0' * 40}1", "1e-99999"], INVALID)
        | dict.fromkeys([str(2**63), "D4"], INVALID),
    ),
    "integer from double": (
        FieldType.INTEGER,
        pa.float64(),
        {
            12.0: 12,
            1e18: 10**18,
            12.5: INVALID,
            1e19: INVALID,
            math.inf: INVALID,
            math.nan: None,
        },
    ),
    "date": (
        FieldType.DATE,
        pa.string(),
        {"2024-02-29": date(2024, 2, 29), "20251005": date(2025, 10, 5), " ": None}
        | dict.fromkeys(
            ["2025-02-29", "2025", " 2025-10-05", "2025-10-05 00:00:00"], INVALID
        ),
    ),
    "instant": (
        FieldType.INSTANT,
        pa.string(),
        {
            "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
            "2025-01-01 05:30:00+05:30": datetime(2025, 1, 1),
            "2025-01-01T00:00:00.9999999-0100": datetime(2025, 1, 1, 1, 0, 0, 999999),
            "2025-01-01T23:59:00.5+23:59": datetime(2025, 1, 1, 0, 0, 0, 500000),
            "2025-03-08 12:00:00-1830": datetime(2025, 3, 9, 6, 30),
            "2025-01-01T00:00:00+24:00": INVALID,
            "2025-01-01T00:00:00": INVALID,
            "2025-01-01T00:00:00Z\n": INVALID,
            "2025-01-01T24:00:00Z": INVALID,
            "2025-11-31T00:00:00Z": INVALID,
            "1757000000": INVALID,
        },
    ),
    "local time": (
        FieldType.LOCAL_TIME,
        pa.string(),
        {
            "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
            "2025-03-09T02:30:00Z": INVALID,
            "2025-03-09 02:30:00+05:30": INVALID,
        },
    ),
    "typed instant": (
        FieldType.INSTANT,
        pa.timestamp("us", "UTC"),
        {0: datetime(1970, 1, 1)},
    ),
    "typed local time as instant": (
        FieldType.INSTANT,
        pa.timestamp("us"),
        {0: INVALID, None: None},
    ),
    "typed instant as local time": (
        FieldType.LOCAL_TIME,
        pa.timestamp("us", "UTC"),
        {0: INVALID},
    ),
    "double as text": (FieldType.TEXT, pa.float64(), {1.5: "1.5", math.nan: None}),
}


@pytest.mark.parametrize("case", CASES)
def test_values_are_parsed_strictly(spark, case):
    field_type, arrow_type, expected = CASES[case]
    table = pa.table({"raw": pa.array(list(expected), arrow_type)})
    raw_df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    parsed = parse_column(field_type, "raw", raw_df.schema["raw"].dataType)

    records = collect_records(
        raw_df.selectExpr(f"{parsed.invalid} AS invalid", f"{parsed.value} AS value")
    )

    actual = [INVALID if row["invalid"] else row["value"] for row in records]
    assert dict(zip(expected, actual, strict=True)) == expected


@pytest.mark.parametrize(
    "kind", [FieldType.NUMBER, FieldType.INTEGER], ids=lambda kind: kind.name
)
def test_numeric_parsing_matches_exact_arithmetic_on_random_strings(spark, kind):
    rng = random.Random(4)
    tokens = [*"0011559..e+- ", "E-", "000000", "999999", "9223372036854775807"]
    raw_values = {
        "".join(rng.choices(tokens, k=rng.randrange(1, 8))) for _ in range(20_000)
    }

    def parse_exact(text: str):
        if not text.strip():
            return None
        match = re.fullmatch(
            r"([+-]?(?:\d+\.?\d*|\.\d+))(?:[eE]([+-]?\d+))?", text.strip()
        )
        if not match:
            return INVALID
        # Clamping is safe: beyond these exponents, every mantissa here overflows or is far below 1e-6.
        value = Fraction(match[1]) * Fraction(10) ** max(
            -500, min(int(match[2] or 0), 500)
        )
        if kind is FieldType.INTEGER:
            return (
                value
                if value.denominator == 1 and -(2**63) <= value < 2**63
                else INVALID
            )
        magnitude = Fraction(math.floor(abs(value) * 10**6 + Fraction(1, 2)), 10**6)
        return (
            INVALID if magnitude >= 10**12 else -magnitude if value < 0 else magnitude
        )

    parsed = parse_column(kind, "raw", StringType())
    result_df = spark.createDataFrame(pa.table({"raw": sorted(raw_values)})).selectExpr(
        "raw", f"{parsed.invalid} AS invalid", f"{parsed.value} AS value"
    )
    for row in collect_records(result_df):
        assert (INVALID if row["invalid"] else row["value"]) == parse_exact(
            row["raw"]
        ), row["raw"]
