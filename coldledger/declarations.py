"""Schema definition types for feeds and reference files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from enum import Enum


class FieldType(Enum):
    """The logical type of a field. Each value is the corresponding Spark SQL type."""

    TEXT = "STRING"
    NUMBER = "DECIMAL(18,6)"
    INTEGER = "BIGINT"
    DATE = "DATE"
    INSTANT = "TIMESTAMP_LTZ"
    LOCAL_TIME = "TIMESTAMP_NTZ"


@dataclass(frozen=True)
class Field:
    """A typed field and its validation rules.

    ``sources`` lists candidate source columns in priority order and defaults to the field's own
    name. ``review_negative`` flags negative values for review without rejecting them.
    """

    name: str
    kind: FieldType = FieldType.TEXT
    required: bool = False
    allowed: tuple[str | int, ...] = ()
    bounds: tuple[int, int] | None = None
    review_negative: bool = False
    sources: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The raw columns that the field is read from."""
        return self.sources or (self.name,)


@dataclass(frozen=True)
class SchemaVersion:
    """A file schema version, with its effective partition date and the columns it adds."""

    name: str
    since: date | None = None
    needs: tuple[str, ...] = ()


@dataclass(frozen=True)
class UnitRule:
    """The units implied by raw column names, and the field that holds the declared unit."""

    field: str
    units_by_column: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class Feed:
    """The schema and ingestion settings of a source feed.

    ``key`` is the business key; feeds without one list a nearly unique set of fields in
    ``locator``. ``daily`` feeds are expected to have a partition for every calendar day. ``group``
    is an optional parent directory of the feed's directory, and ``sender_names`` maps source
    system column names to the declared names.
    """

    name: str
    short_name: str
    partition_column: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    locator: tuple[str, ...] = ()
    versions: tuple[SchemaVersion, ...] = (SchemaVersion("v1"),)
    unit_rule: UnitRule | None = None
    daily: bool = False
    group: str | None = None
    sender_names: tuple[tuple[str, str], ...] = ()

    @property
    def provenance(self) -> tuple[str, str, str]:
        """The row lineage columns. The first two define the sort order of duplicates."""
        return ("file_path", "file_row", self.partition_column)

    @property
    def entity(self) -> str:
        """The entity ID column of a CDC feed, which is its first key column."""
        return self.key[0]

    @property
    def attributes(self) -> tuple[str, ...]:
        """The names of the non-key fields."""
        return tuple(field.name for field in self.fields if field.name not in self.key)

    @property
    def raw_table(self) -> str:
        """The name of the table that stores accepted rows."""
        return f"raw_{self.short_name}"

    @property
    def known_columns(self) -> frozenset[str]:
        """The raw column names declared in the schema; all others are reported as extra."""
        names = {name for field in self.fields for name in (field.name, *field.sources)}
        return frozenset(names | {self.partition_column})


@dataclass(frozen=True)
class Reference:
    """A typed reference table, delivered as one CSV file that must pass all validation.

    ``paths`` lists candidate paths relative to the data directory, and ``positive`` lists fields
    that must be greater than zero. ``cells_span_lines`` enables multiline CSV parsing, which reads
    the file in a single task, so it must be disabled for tables that grow with data volume.
    """

    name: str
    paths: tuple[str, ...]
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    cells_span_lines: bool = True
