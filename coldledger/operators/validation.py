"""Row-level validation of landed data against a feed's declaration, without a shuffle.

Landed rows contain raw payload columns of any type, plus the feed's three provenance columns.
Errors reject a row, while issues are warnings attached to an accepted row. Both are sorted,
comma-separated lists of codes such as ``MISSING:uom``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from coldledger.declarations import Feed, Field, UnitRule
from coldledger.functions import payloads
from coldledger.functions.parsing import is_populated, parse_column
from coldledger.functions.sqltext import (
    all_of,
    any_of,
    code_list,
    literal,
    literals,
    quote,
)

_VALIDATION_COLUMNS = ("accepted", "errors", "payload", "payload_schema")


def validate_rows(
    landed_df: DataFrame, feed: Feed, carried: Sequence[str] = ()
) -> DataFrame:
    """Return every landed row with its typed fields, provenance, hashes and validation result.

    Rejected rows also include the full payload as JSON and its schema, so they can be revalidated.
    Error codes are computed only for rows that fail. The ``carried`` columns are excluded from the
    payload and passed through unchanged.
    """
    rules = _ValidationRules(
        feed,
        StructType([field for field in landed_df.schema if field.name not in carried]),
    )
    # A single projection lets Spark reuse subexpressions shared by the result, values and issues.
    return landed_df.selectExpr(
        *(
            f"IF({rules.errors[f'INVALID_TYPE:{name}']}, NULL, {value}) AS {name}"
            for name, value in rules.values.items()
        ),
        *rules.lineage(),
        *rules.verdict(rules.acceptance()),
        *carried,
    )


def get_accepted_rows(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return only the accepted rows. Cheaper than filtering the output of ``validate_rows``."""
    rules = _ValidationRules(feed, landed_df.schema)
    field_exprs = (f"{value} AS {name}" for name, value in rules.values.items())
    return landed_df.filter(rules.acceptance()).selectExpr(
        *field_exprs, *rules.lineage()
    )


def get_accepted_payloads(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each accepted row's parsed key, with its original payload in the ``raw`` struct."""
    rules = _ValidationRules(feed, landed_df.schema)
    return landed_df.filter(rules.acceptance()).selectExpr(
        *(f"{rules.values[name]} AS {name}" for name in feed.key),
        f"struct({', '.join(map(quote, rules.payload.names))}) AS raw",
    )


def get_key_expressions(landed_df: DataFrame, feed: Feed) -> list[str]:
    """Return SQL that parses an accepted row's key, or its locator if the feed has no key."""
    value_exprs = _ValidationRules(feed, landed_df.schema).values
    return [value_exprs[name] for name in feed.key or feed.locator]


def get_rejected_rows(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return only the rejected rows. Cheaper than filtering the output of ``validate_rows``."""
    rules = _ValidationRules(feed, landed_df.schema)
    rejected_df = landed_df.filter(f"NOT {rules.acceptance()}")
    return filter_rejected(
        rejected_df.selectExpr(*feed.provenance, *rules.verdict("false")), feed
    )


def get_validation_status(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each row's provenance and ``accepted`` flag, for jobs that only need counts."""
    is_accepted = _ValidationRules(feed, landed_df.schema).acceptance()
    return landed_df.selectExpr(*feed.provenance, f"{is_accepted} AS accepted")


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Select the accepted rows of ``validate_rows`` for the raw table."""
    return validated_df.filter("accepted").drop(*_VALIDATION_COLUMNS)


def filter_rejected(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Select the rejected rows of ``validate_rows`` in the quarantine schema that all feeds use."""
    return validated_df.filter("NOT accepted").select(
        lit(feed.name).alias("feed"),
        "file_path",
        "file_row",
        col(feed.partition_column).alias("partition_date"),
        col("errors").alias("reasons"),
        "payload",
        "payload_schema",
    )


def schema_version(feed: Feed, date_col: str) -> str:
    """Return SQL for the name of the feed's schema version as of the date in ``date_col``."""
    expr = literal(feed.versions[0].name)
    for version in feed.versions[1:]:
        expr = (
            f"IF({date_col} >= DATE '{version.since}', {literal(version.name)}, {expr})"
        )
    return expr


class _ValidationRules:
    """A feed's declaration compiled to SQL expressions for a given raw schema."""

    def __init__(self, feed: Feed, schema: StructType) -> None:
        self.feed = feed
        self.payload = payloads.payload_schema(schema, feed)
        self.values: dict[str, str] = {}
        self.errors: dict[str, str] = {}
        self.issues: dict[str, str] = {}
        self._types = {column.name: column.dataType for column in self.payload}
        for field in feed.fields:
            self._add_field(field)
        if feed.unit_rule:
            self._add_unit_rule(feed.unit_rule)

    def acceptance(self) -> str:
        """Return a SQL predicate that is true for rows without errors.

        An invalid required field also counts as missing, so its redundant type check is skipped.
        """
        redundant_codes = {
            f"INVALID_TYPE:{field.name}" for field in self.feed.fields if field.required
        }
        return all_of(
            f"NOT ({predicate})"
            for code, predicate in self.errors.items()
            if code not in redundant_codes
        )

    def verdict(self, is_accepted: str) -> list[str]:
        """Return SQL for the ``accepted`` flag and a rejected row's errors, payload and schema."""
        return [
            f"IF({is_accepted}, '', {code_list(self.errors)}) AS errors",
            f"{is_accepted} AS accepted",
            f"IF({is_accepted}, NULL, {payloads.payload_to_json(self.payload)}) AS payload",
            f"IF({is_accepted}, NULL, {literal(self.payload.json())}) AS payload_schema",
        ]

    def lineage(self) -> list[str]:
        """Return SQL for the lineage columns that trace a typed row to its source record."""
        unit_origin = (
            f"{self.issues.get('UNIT_FROM_COLUMN', 'false')} AS unit_from_column"
        )
        return [
            *([unit_origin] if self.feed.unit_rule else []),
            *self.feed.provenance,
            f"{payloads.payload_digest(self.payload)} AS payload_digest",
            f"{payloads.payload_hash(self.payload)} AS payload_hash",
            f"{schema_version(self.feed, self.feed.partition_column)} AS schema_version",
            f"{code_list(self.issues)} AS issues",
        ]

    def _add_field(self, field: Field) -> None:
        name = field.name
        sources = [
            parse_column(field.kind, quote(column), self._types[column])
            for column in field.columns
            if column in self._types
        ]
        is_invalid = any_of(source.invalid for source in sources)
        if len(sources) == 1:
            is_present = sources[0].valid
            value = sources[0].value
        else:
            is_present = (
                f"({any_of(source.filled for source in sources)} AND NOT {is_invalid})"
            )
            candidates = [source.value for source in sources]
            candidates.append(f"CAST(NULL AS {field.kind.value})")
            value = f"coalesce({', '.join(candidates)})"
            has_conflict = any_of(
                f"{left.filled} AND {right.filled} AND NOT ({left.value} <=> {right.value})"
                for left, right in combinations(sources, 2)
            )
            self.errors[f"ALIAS_CONFLICT:{name}"] = (
                f"{has_conflict} AND NOT {is_invalid}"
            )

        self.values[name] = value
        self.errors[f"INVALID_TYPE:{name}"] = is_invalid
        (self.errors if field.required else self.issues)[
            f"MISSING:{name}"
        ] = f"NOT {is_present}"
        if field.allowed:
            is_unknown = f"{value} NOT IN ({literals(field.allowed)})"
            self.errors[f"UNKNOWN_VALUE:{name}"] = f"{is_present} AND {is_unknown}"
        # Rounding can't push a value past an integer bound, so check the unrounded value first.
        is_numeric = len(sources) == 1 and sources[0].unrounded
        value_exprs = [sources[0].unrounded, value] if is_numeric else [value]
        if field.bounds:
            low, high = field.bounds
            is_out_of_range = all_of(
                f"{expr} < {low} OR {expr} > {high}" for expr in value_exprs
            )
            self.errors[f"OUT_OF_RANGE:{name}"] = f"{is_present} AND {is_out_of_range}"
        if field.review_negative:
            is_negative = all_of(f"{expr} < 0" for expr in value_exprs)
            self.issues[f"NEGATIVE_REVIEW:{name}"] = f"{is_present} AND {is_negative}"

    def _add_unit_rule(self, rule: UnitRule) -> None:
        """Infer a missing unit from populated unit-specific columns, and reject unit conflicts."""
        unit_sources = [
            (is_populated(quote(column), self._types[column]), literal(unit))
            for column, unit in rule.units_by_column
            if column in self._types
        ]
        if not unit_sources:
            return
        declared_unit = self.values[rule.field]
        inferred_units = ", ".join(
            f"IF({populated}, {unit}, NULL)" for populated, unit in unit_sources
        )
        resolved_unit = f"coalesce({declared_unit}, {inferred_units})"
        self.values[rule.field] = resolved_unit
        self.errors["UNIT_METADATA_CONFLICT"] = any_of(
            f"{populated} AND {resolved_unit} <> {unit}"
            for populated, unit in unit_sources
        )
        has_inferred_unit = any_of(populated for populated, _ in unit_sources)
        self.issues["UNIT_FROM_COLUMN"] = (
            f"{has_inferred_unit} AND {declared_unit} IS NULL"
        )
