"""Hashing and JSON serialisation of a row's payload: all raw columns except provenance.

Both the hash and the digest take the columns in name order and skip nulls. They are therefore
independent of source column order, and treat a missing column the same as a null one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import from_json
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from coldledger.declarations import Feed
from coldledger.functions.sqltext import literal, literals, quote

_FLOATS = (DoubleType, FloatType)
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def payload_schema(schema: StructType, feed: Feed) -> StructType:
    """Return the landed schema without provenance columns, sorted by column name."""
    fields = [field for field in schema if field.name not in feed.provenance]
    fields.sort(key=lambda field: field.name)
    return StructType([StructField(field.name, field.dataType) for field in fields])


def payload_hash(schema: StructType) -> str:
    """Return SQL for the payload's hex SHA-256 hash, which identifies it across the feed."""
    values = {field.name: _canonicalise(field) for field in schema}
    return f"sha2({_to_json(values, skip_nulls=True)}, 256)"


def payload_digest(schema: StructType) -> str:
    """Return SQL for a 64-bit digest that distinguishes payloads with the same key.

    Digests are only compared within a key, so the collision probability is 2^-64 regardless of
    feed size. The digest is much cheaper than the SHA-256 hash to compute, sort and shuffle.
    """
    hash_inputs = [
        f"IF({quote(field.name)} IS NULL, NULL, {literal(field.name)}), {_to_hashable(field)}"
        for field in schema
    ]
    return f"xxhash64({', '.join(hash_inputs)})"


def payload_to_json(schema: StructType) -> str:
    """Return SQL for the payload as strict JSON; non-finite doubles become "nan", "inf" and "-inf"."""
    return _to_json(
        {field.name: _json_value(field) for field in schema}, skip_nulls=False
    )


def payload_from_json(json_column: Column, schema: StructType) -> list[Column]:
    """Deserialise the output of ``payload_to_json`` into the original raw columns."""
    json_schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if isinstance(field.dataType, _FLOATS)
                else field
            )
            for field in schema
        ]
    )
    parsed = from_json(json_column, json_schema, _JSON_OPTIONS)
    return [
        parsed[field.name].cast(field.dataType).alias(field.name) for field in schema
    ]


def _to_json(values: dict[str, str], skip_nulls: bool) -> str:
    struct_args = ", ".join(
        f"{literal(name)}, {value}" for name, value in values.items()
    )
    options = {**_JSON_OPTIONS, "ignoreNullFields": str(skip_nulls).lower()}
    option_args = literals(part for option in options.items() for part in option)
    return f"to_json(named_struct({struct_args}), map({option_args}))"


def _canonicalise(field: StructField) -> str:
    """Widen floats to DOUBLE and integers to BIGINT; adding zero normalises -0.0 to 0.0."""
    name = quote(field.name)
    if isinstance(field.dataType, _FLOATS):
        return f"CAST({name} AS DOUBLE) + 0D"
    if isinstance(field.dataType, IntegralType):
        return f"CAST({name} AS BIGINT)"
    return name


def _to_hashable(field: StructField) -> str:
    """Return a hashable expression, serialising nested types to JSON since Spark cannot hash maps."""
    if isinstance(field.dataType, AtomicType):
        return _canonicalise(field)
    name = quote(field.name)
    return f"IF({name} IS NULL, NULL, {_to_json({field.name: name}, skip_nulls=True)})"


def _json_value(field: StructField) -> str:
    name = quote(field.name)
    if not isinstance(field.dataType, _FLOATS):
        return name
    non_finite_label = (
        f"CASE WHEN isnan({name}) THEN 'nan' WHEN {name} > 0 THEN 'inf' ELSE '-inf' END"
    )
    is_non_finite = f"isnan({name}) OR abs({name}) = double('inf')"
    return f"IF({is_non_finite}, CAST({non_finite_label} AS VARIANT), CAST({name} AS VARIANT))"
