"""List delivered files, determine which are usable, and validate their rows.

Files may be corrupt or have different schemas. Only the distinct columns and the distinct
deviations from their most common types are collected to the driver, to build the query plan.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from coldledger.declarations import Feed
from coldledger.errors import InputError
from coldledger.feeds import FEEDS
from coldledger.models.files import check_schemas
from coldledger.operators.frames import union_all
from coldledger.operators.validation import validate_rows
from coldledger.session import compute_task_count, run_concurrently
from coldledger.sources import provenance
from coldledger.sources.parquet_files import ParquetFiles, make_arrow_flat_map
from coldledger.storage.folders import Folder

# Column holding the path a row was actually read from, even if its provenance names another file.
ARRIVED_IN = "_arrived_in"

# Validation cost scales with row count, not with compressed file size.
_ROWS_PER_TASK = 250_000
_SHARE_ROWS = 5_000
_FOOTER_SCHEMA = (
    "footer_rows BIGINT, columns ARRAY<STRUCT<name: STRING, data_type: STRING>>"
)
_ROW_GROUP_SCHEMA = "row_group INT, rows_before BIGINT, read_error STRING"


def list_files(root: Folder, folders: DataFrame) -> DataFrame:
    """List the files in ``folders`` (feed, folder relative to the root) without opening them.

    Returns the columns feed, name, byte_count, modified_nanos and file_path.
    """
    listing_ddl = "name STRING, byte_count BIGINT, modified_nanos BIGINT"
    listing = _flat_map_rows(
        folders, ParquetFiles(root.uri).in_folder, ["folder"], listing_ddl
    )
    return listing.drop("folder").withColumn("file_path", col("name"))


def inspect_files(
    root: Folder, files: DataFrame, gathered: Feed | None = None
) -> DataFrame:
    """Check that the files are readable by decoding each row group as a separate unit of work.

    Adds partition_date; footer_rows, columns and column_names if the footer is readable; and
    read_error if the footer or any page is unreadable, or if the path has no partition date. Files
    of the ``gathered`` feed that have all provenance columns need no date partition and are
    flagged with states_origin.
    """
    reader = ParquetFiles(root.uri)
    row_groups = _flat_map_rows(
        _repartition_work(files, "name"),
        reader.row_groups,
        ["name"],
        f"{_FOOTER_SCHEMA}, {_ROW_GROUP_SCHEMA}",
    )
    row_group_key = ["name", "row_group"]
    read_checks = _flat_map_rows(
        _repartition_work(row_groups, *row_group_key), reader.try_out, row_group_key
    )
    row_group = when(isnotnull("row_group"), struct("row_group", "rows_before"))
    inspected_files = read_checks.groupBy(*files.columns, "footer_rows", "columns").agg(
        collect_list(row_group).alias("row_groups"),
        F.min("read_error").alias("read_error"),
    )
    has_provenance = isnotnull("partition_date") | col("states_origin")
    return inspected_files.withColumns(
        {
            "partition_date": expr(
                provenance.partition_date("file_path").checked_value
            ),
            "states_origin": (
                provenance.has_provenance_columns(gathered) if gathered else lit(False)
            ),
            "columns": transform("columns", _with_declared_name),
        }
    ).withColumns(
        {
            "footer_rows": when(has_provenance, col("footer_rows")),
            "column_names": col("columns.name"),
            "read_error": coalesce(
                "read_error", when(~has_provenance, "the folder names no date")
            ),
        }
    )


def filter_usable_files(inspected_files: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's files that are fully readable and have all required columns."""
    feed_files = check_schemas(inspected_files.where(col("feed") == feed.name), [feed])
    return feed_files.where("schema_ok AND read_error IS NULL")


def checked_rows(root: Folder, usable_files: DataFrame, feed: Feed) -> DataFrame:
    """Read the files and apply ``validate_rows``, preserving the ``ARRIVED_IN`` column."""
    layout_dfs = read_landed_rows(root, usable_files, feed)
    return union_all(validate_rows(df, feed, carried=[ARRIVED_IN]) for df in layout_dfs)


def require_unchanged(audit: DataFrame) -> None:
    """Raise a retryable ``InputError`` if a file's row count changed since it was inspected."""
    if changed_file := audit.where(
        "reject_reason = 'ROW_COUNT_MISMATCH' AND read_error IS NULL"
    ).first():
        raise InputError(
            f"{changed_file.file_path} changed while it was read; start again"
        )


def read_landed_rows(
    root: Folder, usable_files: DataFrame, feed: Feed
) -> list[DataFrame]:
    """Read raw rows with ``ARRIVED_IN`` from inspected files, as one DataFrame per schema layout.

    Files in which every column has its most common type and name casing share one DataFrame.
    """
    variants, (total_rows,) = run_concurrently(
        root.spark,
        usable_files.select(inline("columns"))
        .dropna()
        .groupBy("name", "data_type")
        .count()
        .collect,
        usable_files.agg(zeroifnull(F.sum("footer_rows"))).first,
    )
    variants.sort(key=lambda variant: (variant["count"], variant))
    base_columns = {variant.name.lower(): variant for variant in variants}
    drifted_columns = [
        variant for variant in variants if variant != base_columns[variant.name.lower()]
    ]
    deviations = F.filter(
        sort_array("columns"),
        lambda column: _column_signature(column).isin(
            [variant.data_type + variant.name for variant in drifted_columns]
        ),
    )
    usable_files = usable_files.withColumn(
        "layout", to_json(struct("states_origin", deviations.alias("departures")))
    )
    layouts = [row.layout for row in usable_files.select("layout").distinct().collect()]
    task_count = compute_task_count(root.spark, total_rows, _ROWS_PER_TASK)

    def read_layout(layout: str) -> DataFrame:
        layout_spec = json.loads(layout)
        overrides = {
            column["name"].lower(): Row(**column)
            for column in layout_spec.get("departures", [])
        }
        files = usable_files.where(col("layout") == layout)
        columns = [*(base_columns | overrides).values()]
        return _read_files(
            root, files, feed, columns, layout_spec.get("states_origin"), task_count
        )

    return [read_layout(layout) for layout in sorted(layouts) or ["{}"]]


def _read_files(
    root: Folder,
    files: DataFrame,
    feed: Feed,
    columns: Sequence[Row],
    embeds_provenance: bool,
    task_count: int,
) -> DataFrame:
    """Read the payload columns under their declared names, along with the provenance columns.

    Unless ``embeds_provenance`` is set, the partition date comes from the folder rather than the
    file. Source columns whose names collide with provenance columns get a ``sender_`` prefix.
    """
    fields = [
        {"name": column.name, "type": json.loads(column.data_type)}
        for column in columns
    ]
    placeholder = {"name": feed.fields[0].name, "type": "string"}
    payload_schema = StructType.fromJson({"fields": fields or [placeholder]})
    reader = ParquetFiles(root.uri)
    arrow_type = to_arrow_type(payload_schema)
    column_mapping = dict(feed.sender_names)

    def decode(batches):
        for batch in batches:
            for row_group in batch.to_pylist():
                if row_group["share"] == 0:
                    yield from reader.read(row_group, arrow_type, column_mapping)

    provenance_schema = StructType.fromDDL(
        "file_path STRING, file_row BIGINT, partition_date DATE"
    )
    # Range partitioning balances tasks; hashing would leave some idle and overload others.
    # Each row group is repeated in proportion to its estimated size to even out rows per range.
    share_indexes = expr(
        f"sequence(0, footer_rows DIV greatest(size(row_groups), 1) DIV {_SHARE_ROWS})"
    )
    decoded_df = (
        files.withColumn("share", explode(share_indexes))
        .select("name", "file_path", "partition_date", "share", inline("row_groups"))
        .repartitionByRange(task_count, "name", "row_group")
        .sortWithinPartitions("name", "row_group")
        .mapInArrow(
            decode,
            StructType([StructField("payload", payload_schema), *provenance_schema]),
        )
    )
    provenance_columns = (
        [col("payload")[name] for name in feed.provenance]
        if embeds_provenance
        else provenance_schema.names
    )
    metadata_columns = dict(
        zip(
            (*feed.provenance, ARRIVED_IN),
            (*provenance_columns, "file_path"),
            strict=True,
        )
    )
    payload_columns = {
        f"sender_{name}" if name.lower() in metadata_columns else name: col("payload")[
            name
        ]
        for name in payload_schema.names
        if name
        not in (feed.provenance if embeds_provenance else [feed.partition_column])
    }
    return decoded_df.select(
        *payload_columns.values(), *metadata_columns.values()
    ).toDF(*payload_columns, *metadata_columns)


def _flat_map_rows(
    df: DataFrame,
    func: Callable[..., list[dict]],
    input_columns: list[str],
    added_columns_ddl: str = "",
) -> DataFrame:
    output_schema = StructType(
        [
            *df.schema,
            *(StructType.fromDDL(added_columns_ddl) if added_columns_ddl else ()),
        ]
    )
    return df.mapInArrow(
        make_arrow_flat_map(func, input_columns, to_arrow_schema(output_schema)),
        output_schema,
    )


def _repartition_work(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition rows that are expensive to process. An explicit count prevents AQE coalescing."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism),
        *partition_columns,
    )


def _column_signature(column: Column) -> Column:
    return concat(column["data_type"], column["name"])


def _with_declared_name(column: Column) -> Column:
    name = column["name"]
    for feed in FEEDS:
        for source_name, declared_name in feed.sender_names:
            matches_source_name = (col("feed") == feed.name) & (
                column["name"] == source_name
            )
            name = when(matches_source_name, declared_name).otherwise(name)
    return column.withField("name", name)
