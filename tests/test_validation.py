"""Tests for row validation, payload fingerprints and quarantine replay. Bad rows are synthetic."""

from __future__ import annotations

import json
import math
import re
from datetime import date

import pytest

from coldledger.feeds import FEEDS, POS, TELEMETRY
from coldledger.operators.validation import (
    get_accepted_rows,
    filter_accepted,
    validate_rows,
    get_rejected_rows,
    filter_rejected,
)
from coldledger.quality.replay import ascii_upper_case, replay_quarantine
from coldledger.sources.tables import FeedTables
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    collect_tuples,
)
from tests.rows import landed, line, reading


def checked(spark, feed, rows, *columns):
    validated_df = validate_rows(landed(spark, feed, rows), feed)
    return [row[1:] for row in collect_tuples(validated_df, "file_row", *columns)]


def test_column_aliases_must_match_after_parsing(spark):
    rows = [
        line(qty=2, quantity_units="2.0"),
        line(qty=2, quantity_units="3"),
        line(qty=2, quantity_units="two"),
        line(qty=None, quantity_units="4"),
        line(qty=None, quantity_units=" "),
    ]
    assert checked(spark, POS, rows, "quantity", "errors") == [
        (2, ""),
        (2, "ALIAS_CONFLICT:quantity"),
        (None, "INVALID_TYPE:quantity"),
        (4, ""),
        (None, ""),
    ]


def test_errors_reject_a_row_and_issues_do_not(spark):
    rows = [line(None, channel="gt", event_ts="noon"), line(qty=-1, unit_price=None)]
    (error_row_accepted, errors, _), (issue_row_accepted, _, issues) = checked(
        spark, POS, rows, "accepted", "errors", "issues"
    )
    assert not error_row_accepted
    assert (
        errors
        == "INVALID_TYPE:event_ts,MISSING:event_ts,MISSING:txn_id,UNKNOWN_VALUE:channel"
    )
    assert issue_row_accepted
    assert {"MISSING:unit_price", "NEGATIVE_REVIEW:quantity"} <= set(issues.split(","))


def test_infers_unit_from_column_name_and_rejects_conflicts(spark):
    rows = [
        reading(temp_value=None, temp_f=41.0),
        reading(temp_value=None, temp_f=41.0, temp_unit="F"),
        reading(temp_value=None, temp_f=41.0, temp_unit="C"),
        reading(temp_c=5.0, temp_f=5.0),
        reading(humidity_pct=100.1),
    ]
    assert checked(
        spark, TELEMETRY, rows, "temp_unit", "unit_from_column", "errors"
    ) == [
        ("F", True, ""),
        ("F", False, ""),
        ("C", False, "UNIT_METADATA_CONFLICT"),
        ("C", True, "UNIT_METADATA_CONFLICT"),
        (None, False, "OUT_OF_RANGE:humidity_pct"),
    ]


def test_partition_date_determines_schema_version(spark):
    rows = [line(ingest_date=date(2025, 9, 30)), line(ingest_date=date(2025, 10, 1))]
    assert checked(spark, POS, rows, "schema_version") == [("pos-v1",), ("pos-v2",)]


def test_any_raw_difference_changes_both_fingerprints(spark):
    rows = [
        line(),
        line(promo_code=""),
        line(promo_code="a"),
        line(loyalty_id="a"),
        line(promo_code="ab", receipt_note="c"),
        line(promo_code="a", receipt_note="bc"),
        line(channel="GT "),
        line(tax_amount=math.nan),
        line(event_ts="2025-09-01 06:00:00+00:00"),
    ]
    hashes, digests = zip(
        *checked(spark, POS, rows, "payload_hash", "payload_digest"), strict=True
    )
    assert len(set(hashes)) == len(set(digests)) == len(rows)
    assert all(re.fullmatch("[0-9a-f]{64}", value) for value in hashes)


def test_fingerprints_ignore_provenance_column_order_and_missing_columns(spark):
    raw_df = landed(
        spark, POS, [line(tax_amount=0.0), line(tax_amount=-0.0, file_path="elsewhere")]
    )
    reordered_df = raw_df.select(*reversed(raw_df.columns)).drop("receipt_note", "uom")
    fingerprints = {
        pair
        for df in (raw_df, reordered_df)
        for pair in collect_tuples(
            validate_rows(df, POS), "payload_hash", "payload_digest"
        )
    }
    assert len(fingerprints) == 1


def test_quarantine_preserves_full_payload_as_strict_json(spark):
    note = ' "unit_price":"NaN",\n' + "ज" * 20_000
    non_finite_values = {
        "unit_price": math.inf,
        "tax_amount": -math.inf,
        "discount_amount": math.nan,
    }
    raw_df = landed(spark, POS, [line(receipt_note=note, **non_finite_values)])

    (rejected,) = collect_records(get_rejected_rows(raw_df, POS))

    serialized_values = {
        "unit_price": "inf",
        "tax_amount": "-inf",
        "discount_amount": "nan",
    }
    expected = dict.fromkeys(raw_df.columns[:-3]) | line(
        receipt_note=note, **serialized_values
    )
    assert json.loads(rejected["payload"], parse_constant=pytest.fail) == expected


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_accepted_and_rejected_rows_match_full_validation(spark, awkward_tables, feed):
    raw_df = FeedTables(spark, awkward_tables).landed(feed)
    assert_same_rows(
        get_accepted_rows(raw_df, feed), filter_accepted(validate_rows(raw_df, feed))
    )
    assert_same_rows(
        get_rejected_rows(raw_df, feed),
        filter_rejected(validate_rows(raw_df, feed), feed),
    )


@pytest.mark.parametrize("feed", [POS, TELEMETRY], ids=lambda feed: feed.name)
def test_replay_without_corrections_is_an_exact_round_trip(spark, awkward_tables, feed):
    raw_df = FeedTables(spark, awkward_tables).landed(feed)
    replayed_df = replay_quarantine(get_rejected_rows(raw_df, feed), feed, {})
    assert_same_rows(
        replayed_df.drop("errors_before"),
        validate_rows(raw_df, feed).filter("NOT accepted"),
    )


def test_replay_recovers_only_rows_fixed_by_corrections(spark):
    rows = [
        line(channel=" mt"),
        line(uom="c\N{LATIN SMALL LETTER LONG S}"),
        line(None, uom="ea"),
    ]
    corrections = {"channel": ascii_upper_case, "uom": ascii_upper_case}
    replayed_df = replay_quarantine(
        get_rejected_rows(landed(spark, POS, rows), POS), POS, corrections
    )
    assert collect_tuples(replayed_df, "file_row", "errors") == [
        (1, ""),
        (2, "UNKNOWN_VALUE:uom"),
        (3, "MISSING:txn_id"),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.short_name)
def test_validation_uses_single_projection(spark, awkward_tables, feed):
    plan = get_physical_plan(FeedTables(spark, awkward_tables).checked(feed))
    assert len(re.findall(r"^\(\d+\) Project", plan, re.MULTILINE)) == 1
