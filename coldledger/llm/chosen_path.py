"""Group similar sets into candidate buckets using the recursive Chosen Path algorithm.

A set's tokens are the entries of its MinHash signature. At each step, a bucket samples tokens and
assigns each member to one child bucket per sampled token it contains. Two sets at the similarity
threshold share one child on average, so some path keeps them together, while less similar sets
separate quickly. Large buckets are split with shuffles until they fit in a single task, where the
recursion finishes.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode_outer,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from coldledger.llm.groups import apply_per_group
from coldledger.llm.shingles import SIGNATURE_LENGTH, agreements, signature_matrix
from coldledger.llm.words import counts_to_offsets, hash_integers
from coldledger.llm.workspace import Workspace
from coldledger.operators.frames import union_all

# Splitting stops helping once a bucket's mean similarity reaches this fraction of the threshold.
_DENSITY_THRESHOLD = 0.75
_DENSITY_SAMPLE_SIZE = 24
# Each task repeats its recursion until the probability of missing a pair is at most this value.
_IN_TASK_MISS_RATE = 0.2
_PATH_BATCH_SIZE = 512
_LEAF_COLUMNS = ("leaf", "node", "shingles")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts at Jaccard similarity >= ``threshold`` on ``width``-word shingles.

    ``recall`` applies to the worst case: a pair exactly at the threshold, in the deepest bucket.
    Buckets of up to ``leaf_rows`` sets are leaves, and those of up to ``task_rows`` are split within
    a task. Brute-force comparison takes two blocks at a time, each limited to about ``block_rows``
    sets or ``block_shingles`` shingles.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9999
    leaf_rows: int = 256
    task_rows: int = 32_768
    block_rows: int = 1024
    block_shingles: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie from 0.3 to 1, and the recall between 0 and 1"
            )
        sizes = (self.width, self.leaf_rows, self.block_rows, self.block_shingles)
        if min(sizes) < 1 or self.task_rows < self.leaf_rows:
            raise ValueError("All sizes must be positive, and a task must hold a leaf")

    @property
    def noise(self) -> float:
        """The standard deviation of the MinHash similarity estimate for a pair at the threshold."""
        return math.sqrt(self.threshold * (1 - self.threshold) / SIGNATURE_LENGTH)

    def miss_chance(self, depth: int, afterwards: float = _IN_TASK_MISS_RATE) -> float:
        """Return the probability that a run misses a threshold pair in ``depth`` splits or later."""
        expected_children = 1 - self.noise / self.threshold
        miss_prob = afterwards
        for _ in range(depth):
            miss_prob = math.exp(-expected_children * (1 - miss_prob))
        return miss_prob

    def is_dense(self, sample: np.ndarray) -> bool:
        """Return whether the sampled signatures are similar enough to brute-force their bucket."""
        match_counts = agreements(sample)[np.triu_indices(len(sample), 1)]
        return (
            match_counts.sum()
            >= _DENSITY_THRESHOLD
            * self.threshold
            * SIGNATURE_LENGTH
            * max(len(match_counts), 1)
        )


def build_leaf_buckets(
    sets: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Assign ``sets`` (node, shingles, signature) to leaf buckets, as (leaf, node, shingles) rows.

    Runs execute in parallel, and more are added until the target recall is met at the depth reached.
    A leaf is identified by its minimum node, so versions of a cluster from different runs merge.
    """
    all_levels: list[DataFrame] = []
    miss_prob, depth, completed_runs = 1.0, 1, 0
    while miss_prob > 1 - similarity.recall:
        n_runs = math.ceil(
            math.log((1 - similarity.recall) / miss_prob, similarity.miss_chance(depth))
        )
        roots = (
            xxhash64(lit(similarity.seed), lit(completed_runs + run))
            for run in range(n_runs)
        )
        levels = _split_by_shuffles(sets, array(*roots), similarity, work)
        depth = len(levels)
        miss_prob *= similarity.miss_chance(depth) ** n_runs
        completed_runs += n_runs
        all_levels += levels

    buckets_df = union_all(all_levels)
    needs_task_split = col("size").between(
        similarity.leaf_rows + 1, similarity.task_rows
    )
    task_leaves_df = apply_per_group(
        buckets_df.filter(needs_task_split).join(
            sets.select("node", "signature"), "node"
        ),
        ["bucket"],
        partial(_split_in_task, similarity),
        "leaf long, node long, shingles long",
        work.tasks,
    )
    return (
        buckets_df.filter(~needs_task_split)
        .select(*_LEAF_COLUMNS)
        .union(task_leaves_df)
        .distinct()
    )


def _split_by_shuffles(
    sets: DataFrame, roots: Column, similarity: SimilarityConfig, work: Workspace
) -> list[DataFrame]:
    """Split buckets until they are dense or fit in a task, and return their members by depth."""

    def assign_child_buckets(signatures: pa.Array, paths: pa.Array) -> pa.Array:
        row_indices = np.repeat(
            np.arange(len(paths)), pc.list_value_length(paths).to_numpy()
        )
        tokens = _signatures_to_tokens(signature_matrix(signatures))
        row_indices, bucket_ids = _extend_paths(
            tokens, row_indices, paths.flatten().to_numpy(), similarity
        )
        offsets = pa.array(
            counts_to_offsets(np.bincount(row_indices, minlength=len(paths))),
            pa.int32(),
        )
        return pa.ListArray.from_arrays(offsets, bucket_ids)

    levels = []
    child_buckets = arrow_udf(assign_child_buckets, "array<long>")("signature", "paths")
    frontier_df = sets.withColumn("paths", roots)
    while True:
        children_df = frontier_df.coalesce(work.tasks).withColumn(
            "children", child_buckets
        )
        members_df = work.store(
            children_df.select(
                "node", "shingles", explode_outer("children").alias("bucket")
            )
        )
        sizes_df = members_df.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("node").alias("leaf")
        )
        level_df = work.store(
            members_df.join(work.per_key(sizes_df.filter("size > 1")), "bucket")
        )
        oversized_df = level_df.filter(col("size") > similarity.task_rows)
        if oversized_df.isEmpty():
            return [*levels, level_df]
        sparse_df = work.store(_find_sparse_buckets(oversized_df, sets, similarity))
        levels.append(level_df.join(sparse_df, "bucket", "left_anti"))
        if sparse_df.isEmpty():
            return levels
        to_split_df = oversized_df.join(sparse_df, "bucket", "left_semi")
        paths_df = to_split_df.groupBy("node").agg(
            collect_list("bucket").alias("paths")
        )
        frontier_df = paths_df.join(sets, "node")


def _find_sparse_buckets(
    oversized_df: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the buckets whose sampled members fall below the density threshold."""

    def is_dense(samples: pa.Array) -> pa.Array:
        dense_flags = [
            similarity.is_dense(signature_matrix(sample.values)) for sample in samples
        ]
        return pa.array(dense_flags, pa.bool_())

    sample_hash = xxhash64("bucket", "node")
    sampled_nodes_df = oversized_df.groupBy(
        "bucket", pmod(sample_hash, lit(_DENSITY_SAMPLE_SIZE))
    ).agg(min_by("node", sample_hash).alias("node"))
    by_bucket = sampled_nodes_df.join(sets, "node").groupBy("bucket")
    samples_df = by_bucket.agg(collect_list("signature").alias("sample"))
    return samples_df.filter(~arrow_udf(is_dense, "boolean")("sample")).select("bucket")


def _split_in_task(similarity: SimilarityConfig, bucket: pa.Table) -> pa.Table:
    """Split one bucket into leaves in memory, repeating runs until the target miss rate is met."""
    bucket = bucket.sort_by("node")
    signatures = signature_matrix(bucket["signature"])
    assignments = [np.zeros((2, 0), np.int64)]
    miss_prob = 1.0
    for run in count():
        root = hash_integers(bucket["bucket"][:1].to_numpy(), run).view(np.int64)
        levels = list(_iter_leaves_by_depth(signatures, root, similarity))
        assignments += [
            np.stack([np.full_like(leaf, leaf[0]), leaf])
            for leaves in levels
            for leaf in leaves
        ]
        miss_prob *= similarity.miss_chance(len(levels) - 1, afterwards=0)
        if miss_prob <= _IN_TASK_MISS_RATE:
            break
    leaf_indices, member_indices = np.unique(
        np.concatenate(assignments, axis=1), axis=1
    )
    nodes = bucket["node"].to_numpy()
    shingles = bucket["shingles"].to_numpy()
    return pa.table(
        [nodes[leaf_indices], nodes[member_indices], shingles[member_indices]],
        names=_LEAF_COLUMNS,
    )


def _iter_leaves_by_depth(
    signatures: np.ndarray, root: np.ndarray, similarity: SimilarityConfig
) -> Iterator[list[np.ndarray]]:
    """Yield one run's leaves at each depth, starting at 0, as sorted arrays of row indices."""

    def is_leaf(rows: np.ndarray) -> bool:
        sample = rows[:: max(len(rows) // _DENSITY_SAMPLE_SIZE, 1)]
        return len(rows) <= similarity.leaf_rows or similarity.is_dense(
            signatures[sample]
        )

    tokens = _signatures_to_tokens(signatures)
    row_indices, paths = np.arange(len(signatures)), root.repeat(len(signatures))
    while True:
        order = np.lexsort((row_indices, paths))
        _, starts, sizes = np.unique(
            paths[order], return_index=True, return_counts=True
        )
        leaves, to_split = [], []
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1], strict=True):
            positions = order[start : start + size]
            (leaves if is_leaf(row_indices[positions]) else to_split).append(positions)
        yield [row_indices[positions] for positions in leaves]
        if not to_split:
            return
        frontier = np.concatenate(to_split)
        row_indices, paths = _extend_paths(
            tokens, row_indices[frontier], paths[frontier], similarity
        )


def _extend_paths(
    tokens: np.ndarray,
    row_indices: np.ndarray,
    paths: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each path by one level, returning a row index and child path per sampled token."""
    hash_cutoff = np.uint64(2**64 / (similarity.threshold * SIGNATURE_LENGTH))
    child_rows = [row_indices[:0]]
    child_paths = [paths[:0]]
    for start in range(0, len(paths), _PATH_BATCH_SIZE):
        batch = slice(start, start + _PATH_BATCH_SIZE)
        hashes = hash_integers(
            tokens[row_indices[batch]] ^ paths[batch, None].view(np.uint64)
        )
        is_sampled = hashes < hash_cutoff
        child_rows.append(row_indices[batch].repeat(is_sampled.sum(axis=1)))
        child_paths.append(hash_integers(hashes[is_sampled]).view(np.int64))
    return np.concatenate(child_rows), np.concatenate(child_paths)


def _signatures_to_tokens(signatures: np.ndarray) -> np.ndarray:
    return hash_integers(
        signatures + (np.arange(SIGNATURE_LENGTH, dtype=np.uint64) << np.uint64(32))
    )
