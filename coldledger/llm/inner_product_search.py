"""Exact top-k maximum inner product search, with vectors binned by norm.

The highest-norm items give each query an initial lower bound on its k-th score. The query is then
routed only to the norm bins that can reach that bound, which ``norm_buckets`` searches in shards.
See Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix product",
2015.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    map_filter,
    map_from_arrays,
    map_keys,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from coldledger.llm.norm_buckets import TOLERANCE, Vectors, search_top_k
from coldledger.storage.folders import materialise

_NUM_SEED_ITEMS = 1024
# Two bins per doubling of the norm give at most about 2,100 bins in total.
_NORM_BINS_PER_DOUBLING = 2
_ZERO_NORM_BIN = -10_000
_MAX_TASKS = 100_000


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top items per query as query_id, rank (1-based), ``id_col`` and score.

    Ties are broken by the smaller id. Scores are exact longs if both inputs have integer vectors,
    and doubles otherwise. A task holds about ``shard_rows`` items and ``block_rows`` queries,
    regardless of skew from duplicate vectors or equal norms.

    A row is dropped if its id or vector is null, a component is null or non-finite, or its squared
    norm overflows the score type. Vectors with fewer dimensions, including empty ones, are
    zero-padded. Duplicate items are separate candidates and duplicate queries each get results,
    but ``skip_own_id`` excludes every item with the query's id. Other columns are ignored. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    dtype = "long" if is_integral else "double"
    queries, items = (
        materialise(_prepare_vectors(df, id_col, vector_col, dtype), "vectors")
        for df in (queries, items)
    )
    max_dim = F.max(size("vector")).alias("width")
    query_count, query_dim = queries.agg(count("*"), max_dim).first()
    shards_per_bin = ceil(count("*") / shard_rows).alias("shards")
    bin_stats = (
        items.groupBy("class")
        .agg(F.max("norm").alias("longest"), shards_per_bin, max_dim)
        .collect()
    )
    if not bin_stats or not query_count:
        schema = f"query_id long, rank int, `{id_col}` long, score {dtype}"
        return items.sparkSession.createDataFrame([], schema)
    dimensions = max(1, query_dim, *(row.width for row in bin_stats))
    num_blocks = math.ceil(query_count / block_rows)

    def build_bin_map(stat_col: str) -> Column:
        keys, values = (
            [row[field] for row in bin_stats] for field in ("class", stat_col)
        )
        return map_from_arrays(lit(keys), lit(values))

    def can_reach_threshold(_: Column, max_norm: Column) -> Column:
        return col("norm") * max_norm * (1 + TOLERANCE) >= col("floor")

    shard_count = build_bin_map("shards")[col("class")]
    row_hash = xxhash64("row")
    query_blocks = (
        queries.withColumn(
            "floor", _initial_score_threshold(items, k, dimensions, skip_own_id)
        )
        .withColumn(
            "class",
            explode(
                map_keys(map_filter(build_bin_map("longest"), can_reach_threshold))
            ),
        )
        .withColumn("shard", explode(sequence(lit(0), shard_count - 1)))
        .withColumn("block", pmod(row_hash, lit(num_blocks)).cast("int"))
    )
    item_shards = items.withColumn(
        "shard", pmod(row_hash, shard_count).cast("int")
    ).withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_vectors = Vectors.of(block, dimensions)
        thresholds = block["floor"].to_numpy()
        rows, ids, scores = search_top_k(
            query_vectors, thresholds, Vectors.of(shard, dimensions), k, skip_own_id
        )
        return pa.table(
            [block["row"].to_numpy()[rows], query_vectors.ids[rows], ids, scores],
            names=["row", "query_id", "item_id", "score"],
        )

    group_keys = ("class", "shard", "block")
    # Each group is compute-heavy for its size, so groups are not coalesced into fewer tasks.
    num_tasks = min(num_blocks * sum(row.shards for row in bin_stats), _MAX_TASKS)
    query_blocks, item_shards = (
        df.repartition(num_tasks, *group_keys).groupBy(*group_keys)
        for df in (query_blocks, item_shards)
    )
    candidates = query_blocks.cogroup(item_shards).applyInArrow(
        search_shard, f"row long, query_id long, item_id long, score {dtype}"
    )
    rank = row_number().over(
        Window.partitionBy("row").orderBy(desc("score"), "item_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), col("item_id").alias(id_col), "score"
    )
    return ranked.filter(col("rank") <= k)


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, dtype: str
) -> DataFrame:
    """Drop invalid rows and add a unique row id, the vector norm and its norm bin."""
    vector = col(vector_col).cast(f"array<{dtype}>")
    squared_norm = aggregate(
        vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    with_norms = df.select(
        col(id_col).cast("long").alias("id"),
        vector.alias("vector"),
        sqrt(squared_norm).alias("norm"),
    )
    norm_limit = math.sqrt(2**63 * (1 - TOLERANCE)) if dtype == "long" else math.inf
    norm_bin = floor(log2("norm") * _NORM_BINS_PER_DOUBLING)
    # Assign row ids first to block filter pushdown, which would compute the norms twice.
    with_row_ids = with_norms.withColumn("row", monotonically_increasing_id())
    return with_row_ids.filter(isnotnull("id") & (col("norm") < norm_limit)).withColumn(
        "class", coalesce(norm_bin, lit(_ZERO_NORM_BIN)).cast("int")
    )


def _initial_score_threshold(
    items: DataFrame, k: int, dimensions: int, skip_own_id: bool
) -> Column:
    """Compute a lower bound on each query's k-th score using only the highest-norm items."""
    seed_items = items.orderBy(desc("norm"), "row").limit(_NUM_SEED_ITEMS + k)
    seeds = Vectors.of(seed_items.toArrow(), dimensions)

    def kth_score(ids: pa.Array, vectors: pa.Array, norms: pa.Array) -> pa.Array:
        thresholds = np.full(len(ids), -np.inf)
        batch = pa.table({"id": ids, "vector": vectors, "norm": norms})
        for start in range(0, len(ids) if len(seeds.ids) >= k else 0, _NUM_SEED_ITEMS):
            queries = Vectors.of(batch[start : start + _NUM_SEED_ITEMS], dimensions)
            scores = queries.products(seeds).astype(float)
            if skip_own_id:
                scores[queries.ids[:, None] == seeds.ids] = -np.inf
            margin = TOLERANCE * queries.norms * seeds.norms.max()
            thresholds[start : start + _NUM_SEED_ITEMS] = (
                np.partition(scores, -k, axis=1)[:, -k] - margin
            )
        return pa.array(thresholds)

    return arrow_udf(kth_score, "double")("id", "vector", "norm")
