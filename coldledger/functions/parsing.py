"""Strict parsing of raw columns as text, number, integer, date, instant or local time.

Spark's casts are too lenient for validation: they accept ``2025`` as a date, apply the session time
zone to naive timestamps, and drop the offset from local times. Each parser therefore pairs a cast
with a format check. No expression here depends on the session time zone or ANSI mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from coldledger.declarations import FieldType
from coldledger.functions.sqltext import literal
from coldledger.functions.timekeeping import MICROS_PER_MINUTE

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PADDING = r"\p{IsWhite_Space}*+"
_MANTISSA = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
# Exponents are bounded here because rescaling something like 1e-999999999 would stall a task.
_NUMBER = rf"^{_PADDING}{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?{_PADDING}\z"
_ZERO_WITH_EXPONENT = r"[+-]?(?:0+(?:\.0*)?|\.0+)[eE][+-]?\d+"
_ZERO_OR_UNDERFLOW = (
    rf"^{_PADDING}(?:{_ZERO_WITH_EXPONENT}|{_MANTISSA}[eE]-0*[1-9]\d{{4,}}){_PADDING}\z"
)
_SHORT_INTEGER = r"^[+-]?\d{1,18}\z"
_DATE = r"^(?!0000)(?:\d{4}-\d\d-\d\d|\d{8})\z"
_DATETIME_PREFIX = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
)
_LOCAL_TIME = _DATETIME_PREFIX + r"\z"
_INSTANT = _DATETIME_PREFIX + r"(?:Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)\z"
_OFFSET = r"([+-])(\d\d):?(\d\d)\z"

_FLOATS = (DoubleType, FloatType)
_NATIVE_TYPES = {
    FieldType.INTEGER: IntegralType,
    FieldType.DATE: DateType,
    FieldType.INSTANT: TimestampType,
    FieldType.LOCAL_TIME: TimestampNTZType,
}


@dataclass(frozen=True)
class ParsedColumn:
    """SQL expressions that validate and parse one raw column.

    ``filled`` checks that the column is non-empty and ``valid`` that it parses as the target type;
    neither is ever null. ``value`` is only reliable where the column is valid or empty. Keeping it
    separate lets a filter validate every field while only the selected fields are converted.
    ``unrounded`` is the raw column if it is already numeric, which is much cheaper to compare.
    """

    filled: str
    valid: str
    value: str
    unrounded: str | None = None

    @property
    def invalid(self) -> str:
        """SQL predicate for a non-empty value that does not parse as the target type."""
        return (
            "false"
            if self.valid == self.filled
            else f"({self.filled} AND NOT {self.valid})"
        )

    @property
    def checked_value(self) -> str:
        """SQL for the parsed value, or null if the column is empty or invalid."""
        return f"IF({self.valid}, {self.value}, NULL)"


def parse_column(
    field_type: FieldType, column: str, data_type: DataType
) -> ParsedColumn:
    """Parse the SQL expression ``column`` from its source ``data_type`` to ``field_type``."""
    populated = is_populated(column, data_type)
    if isinstance(data_type, _NATIVE_TYPES.get(field_type, ())):
        return ParsedColumn(
            populated, populated, f"CAST({column} AS {field_type.value})"
        )
    if field_type is FieldType.NUMBER and isinstance(data_type, NumericType):
        return ParsedColumn(
            populated, *_number_from_numeric(column, data_type), unrounded=column
        )
    if field_type is FieldType.INTEGER and isinstance(data_type, _FLOATS):
        return ParsedColumn(populated, *_integer_from_float(column))
    if not isinstance(data_type, StringType):
        column = f"IF({populated}, {_cast_to_string(column, data_type)}, NULL)"
    if field_type is FieldType.TEXT:
        return ParsedColumn(populated, populated, trim_to_null(column))
    is_valid, value = _TEXT_PARSERS[field_type](column)
    return ParsedColumn(populated, f"({column} IS NOT NULL AND {is_valid})", value)


def is_populated(column: str, data_type: DataType) -> str:
    """Return a SQL predicate that is true unless the value is null, NaN or a blank string."""
    if isinstance(data_type, StringType):
        has_content = f"btrim({column}, {literal(WHITE_SPACE)}) <> ''"
        return f"({column} IS NOT NULL AND {_short_circuit_or(_starts_with_visible_ascii(column), has_content)})"
    if isinstance(data_type, _FLOATS):
        return f"({column} IS NOT NULL AND NOT isnan({column}))"
    return f"({column} IS NOT NULL)"


def trim_to_null(text: str) -> str:
    """Return SQL that trims whitespace and converts empty strings to null.

    Nearly all values start and end with a visible ASCII character. Checking this fast path first
    is several times cheaper than searching the list of whitespace characters.
    """
    last_byte = f"substring(CAST({text} AS BINARY), -1)"
    can_skip_trim = f"{_starts_with_visible_ascii(text)} AND {last_byte} > X'20' AND {last_byte} < X'80'"
    return f"IF({can_skip_trim}, {text}, nullif(btrim({text}, {literal(WHITE_SPACE)}), ''))"


def trimmed_match_prefilter(raw_column: str, text: str) -> Column:
    """Return a prefilter for strings that equal ``text`` after trimming, with few false positives.

    A match starts with ``text`` or whitespace. Both checks can use Parquet statistics to skip data.
    """
    value = col(raw_column)
    is_padded = (value < "!") | (value >= "\x85")
    return (value.startswith(text) | is_padded) & value.contains(text)


def _starts_with_visible_ascii(text: str) -> str:
    return f"({text} >= '!' AND {text} < '~')"


def _short_circuit_or(fast_check: str, slow_check: str) -> str:
    """Express OR as IF, since Spark eagerly evaluates an OR's common subexpressions for every row."""
    return f"IF({fast_check}, true, {slow_check})"


def _cast_to_string(column: str, data_type: DataType) -> str:
    """Cast to string, keeping an instant's UTC offset so it cannot be parsed as a local time."""
    if isinstance(data_type, TimestampType):
        return f"date_format({column}, 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"
    return f"CAST({column} AS STRING)"


def _number_from_numeric(column: str, data_type: DataType) -> tuple[str, str]:
    value = f"try_cast({column} AS {FieldType.NUMBER.value})"
    if isinstance(data_type, DecimalType):
        return f"({value} IS NOT NULL)", value
    return f"({column} IS NOT NULL AND abs(CAST({column} AS DOUBLE)) < 1e12)", value


def _integer_from_float(column: str) -> tuple[str, str]:
    is_bigint = f"{column} = rint({column}) AND abs({column}) < pow(2, 63)"
    value = f"try_cast(try_cast({column} AS DECIMAL(19,0)) AS BIGINT)"
    return f"({column} IS NOT NULL AND {is_bigint})", value


def _number_from_text(text: str) -> tuple[str, str]:
    value = _decimal_from_text(text, FieldType.NUMBER.value)
    return f"{value} IS NOT NULL", value


def _decimal_from_text(text: str, decimal_type: str) -> str:
    parsed = f"IF({text} RLIKE r'{_NUMBER}', try_cast({trim_to_null(text)} AS {decimal_type}), NULL)"
    zero_fallback = (
        f"IF({text} RLIKE r'{_ZERO_OR_UNDERFLOW}', CAST(0 AS {decimal_type}), NULL)"
    )
    return f"coalesce({parsed}, {zero_fallback})"


def _integer_from_text(text: str) -> tuple[str, str]:
    """Parse an integer, accepting forms like ``7.0`` and ``7e0`` if no significant digit is lost."""
    is_short = f"{text} RLIKE r'{_SHORT_INTEGER}'"
    integer_value = f"try_cast({_decimal_from_text(text, 'DECIMAL(19,0)')} AS BIGINT)"
    input_digits = f"btrim(regexp_replace({text}, r'[eE].*|\\D', ''), '0')"
    parsed_digits = f"btrim(CAST({integer_value} AS STRING), '-0')"
    is_valid = _short_circuit_or(is_short, f"{input_digits} <=> {parsed_digits}")
    return is_valid, f"IF({is_short}, CAST({text} AS BIGINT), {integer_value})"


def _date_from_text(text: str) -> tuple[str, str]:
    iso_date = (
        f"concat_ws('-', left({text}, 4), substring({text}, 5, 2), right({text}, 2))"
    )
    value = f"try_cast(IF(length({text}) = 8, {iso_date}, {text}) AS DATE)"
    return f"{text} RLIKE r'{_DATE}' AND {value} IS NOT NULL", value


def _time_from_text(text: str, pattern: str, field_type: FieldType) -> tuple[str, str]:
    is_valid = f"{text} RLIKE r'{pattern}' AND try_cast({text} AS DATE) IS NOT NULL"
    return is_valid, f"try_cast({text} AS {field_type.value})"


def _instant_from_text(text: str) -> tuple[str, str]:
    """Parse an instant, manually subtracting UTC offsets beyond Spark's 18-hour cast limit."""
    is_valid, parsed = _time_from_text(text, _INSTANT, FieldType.INSTANT)
    local_as_utc = f"try_cast(regexp_replace({text}, r'{_OFFSET}', 'Z') AS {FieldType.INSTANT.value})"
    offset_text = f"regexp_replace({text}, r'^.*{_OFFSET}', '$1$2:$3')"
    offset_minutes = (
        f"CAST(try_cast({offset_text} AS INTERVAL HOUR TO MINUTE) AS BIGINT)"
    )
    fallback = f"timestamp_micros(unix_micros({local_as_utc}) - {offset_minutes} * {MICROS_PER_MINUTE})"
    return is_valid, f"coalesce({parsed}, IF({is_valid}, {fallback}, NULL))"


_TEXT_PARSERS = {
    FieldType.NUMBER: _number_from_text,
    FieldType.INTEGER: _integer_from_text,
    FieldType.DATE: _date_from_text,
    FieldType.INSTANT: _instant_from_text,
    FieldType.LOCAL_TIME: lambda text: _time_from_text(
        text, _LOCAL_TIME, FieldType.LOCAL_TIME
    ),
}
