"""Skew-resistant point-in-time join between facts and a versioned dimension.

Joining on the key alone compares every fact with every version of that key, which is quadratic
when a key is hot on both sides. Instead, a hot key's versions are split into slices by row count,
so bursts of changes do not cause skew. The slices' time ranges are indexed recursively in the same
way. Each fact is compared with a few dozen rows per level, and a million versions need four
levels. All other keys match only in the final join.

No broadcast hints are used. Each level is materialised first, so Spark knows its actual size and
broadcasts it if it is small enough; otherwise, the slices spread a hot key's facts across tasks.
Large levels use a shuffle hash join to avoid sorting the wide fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr, isnotnull, lit, when

from coldledger.operators.key_filters import MAX_BROADCAST_ROWS
from coldledger.operators.sequences import assign_block_ids
from coldledger.storage.folders import materialise

MAX_CANDIDATES = 32
_UNSLICED = -1


class VersionIndex:
    """Reusable point-in-time join index over versions with ``valid_from`` and ``valid_to``.

    A key's versions must not overlap, and a null ``valid_to`` is open-ended.
    """

    def __init__(self, versions: DataFrame, key: str) -> None:
        self._key = key
        self._attributes = [
            name
            for name in versions.columns
            if name not in (key, "valid_from", "valid_to")
        ]
        # Ordered from leaf versions to the widest ranges; rows are looked up by _key and _parent.
        self._levels: list[DataFrame] = []
        level_df = materialise(versions.withColumnRenamed(key, "_key"), "versions")
        while not (hot_keys_df := _find_hot_keys(level_df)).isEmpty():
            skewed_df = level_df.join(hot_keys_df, "_key", "left_semi")
            sliced_df = assign_block_ids(
                skewed_df, ["_key", "valid_from"], MAX_CANDIDATES, "_parent"
            )
            unsliced_df = level_df.join(hot_keys_df, "_key", "left_anti").withColumn(
                "_parent", lit(_UNSLICED)
            )
            self._levels.append(
                materialise(sliced_df.unionByName(unsliced_df), "sliced-versions")
            )
            level_df = materialise(_get_slice_ranges(self._levels[-1]), "slices")
        self._levels.append(level_df.withColumn("_parent", lit(_UNSLICED)))
        self._levels = [
            df.hint("shuffle_hash") if df.count() > MAX_BROADCAST_ROWS else df
            for df in self._levels
        ]

    def join(self, facts_df: DataFrame, time_col: str) -> DataFrame:
        """Left join the attributes of the version where ``valid_from <= time_col < valid_to``.

        Unmatched facts get nulls. Fact rows are never dropped or duplicated.
        """
        join_condition = expr(
            f"{self._key} = _key AND _reached = _parent"
            f" AND {time_col} >= valid_from AND (valid_to IS NULL OR {time_col} < valid_to)"
        )
        versions, *range_levels = self._levels
        probe_df = facts_df.withColumn("_reached", lit(_UNSLICED))
        for level_df in reversed(range_levels):
            probe_df = probe_df.join(level_df, join_condition, "left").selectExpr(
                *facts_df.columns, f"coalesce(_slice, {_UNSLICED}) AS _reached"
            )
        joined_df = probe_df.join(versions, join_condition, "left")
        return joined_df.selectExpr(*facts_df.columns, *self._attributes)


def _find_hot_keys(level_df: DataFrame) -> DataFrame:
    counts_df = level_df.dropna(subset="_key").groupBy("_key").count()
    return counts_df.filter(col("count") > MAX_CANDIDATES)


def _get_slice_ranges(level_df: DataFrame) -> DataFrame:
    """Return the validity range spanned by the versions in each slice."""
    range_end = when(every(isnotnull("valid_to")), F.max("valid_to"))
    return (
        level_df.filter(col("_parent") != _UNSLICED)
        .groupBy("_key", col("_parent").alias("_slice"))
        .agg(F.min("valid_from").alias("valid_from"), range_end.alias("valid_to"))
    )
