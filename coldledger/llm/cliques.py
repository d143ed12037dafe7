"""Detect cliques of near-duplicates in oversized leaf buckets without pairwise comparisons.

A leaf's centre is the set of c shingles found in the majority of a small sample of its members. If
one member is missing m of these and has e extra, and another is missing m' and has e' extra, their
intersection is at least c - m - m' and their union at most c + e + e'. This lower bound on Jaccard
similarity lies between (c - 2m) / (c + 2e) and (c - 2m') / (c + 2e'). Members whose own ratio meets
the threshold therefore form a clique, whose link counts can be derived from its size.

The bound holds for any centre. A poor centre only leaves more members for pairwise comparison.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from coldledger.llm.chosen_path import SimilarityConfig
from coldledger.llm.columns import hint_document_join
from coldledger.llm.groups import apply_per_group
from coldledger.llm.shingles import shingle_sets
from coldledger.llm.workspace import Workspace

_CENTRE_SAMPLE_SIZE = 9


def find_cliques(
    oversized_df: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    work: Workspace,
) -> DataFrame:
    """Return verified clique members with their clique's minimum node and in-clique link count.

    ``oversized_df`` has columns leaf, blocks, node and copies; ``texts_df`` has node and text. Each
    node is tested only in its largest leaf, so cliques never overlap. A task holds one block of a
    leaf in memory at a time.
    """
    largest_leaf = min_by(struct("leaf", "blocks"), struct(-col("blocks"), "leaf"))
    assignments_df = oversized_df.groupBy("node", "copies").agg(
        largest_leaf.alias("home")
    )
    assignments_df = work.store(assignments_df.select("node", "copies", "home.*"))

    block_id = pmod(xxhash64("node"), "blocks")
    members_df = (
        texts_df.join(hint_document_join(assignments_df), "node")
        .withColumn("block", block_id)
        .drop("blocks")
    )
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    centres_df = _compute_centres(assignments_df, texts_df, similarity, work).select(
        "leaf", all_block_ids, "centre"
    )
    verified_df = work.store(
        apply_per_group(
            members_df.unionByName(centres_df, allowMissingColumns=True),
            ["leaf", "block"],
            partial(_find_members_near_centre, similarity),
            "leaf long, node long, copies long",
            work.tasks,
        )
    )
    sizes_df = verified_df.groupBy("leaf").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("size")
    )
    cliques_df = verified_df.join(work.per_key(sizes_df), "leaf")
    return work.store(cliques_df.selectExpr("node", "clique", "size - copies AS links"))


def _compute_centres(
    assignments_df: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    work: Workspace,
) -> DataFrame:
    """Compute each leaf's centre: the shingle hashes found in a majority of its sampled members."""

    def compute_centre(sample: pa.Table) -> pa.Table:
        sets = shingle_sets(sample["text"], similarity.width)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        centre = pa.array([shingles[2 * counts > len(sets)].tobytes()], pa.binary())
        return sample.select(["leaf", "blocks"])[:1].append_column("centre", centre)

    sample_hash = xxhash64("leaf", "node")
    by_slot = assignments_df.groupBy(
        "leaf", "blocks", pmod(sample_hash, lit(_CENTRE_SAMPLE_SIZE)).alias("seat")
    )
    sample_df = texts_df.join(
        hint_document_join(by_slot.agg(min_by("node", sample_hash).alias("node"))),
        "node",
    )
    return apply_per_group(
        sample_df,
        ["leaf"],
        compute_centre,
        "leaf long, blocks long, centre binary",
        work.tasks,
    )


def _find_members_near_centre(
    similarity: SimilarityConfig, block: pa.Table
) -> pa.Table:
    """Return the members close enough to the block's single centre row to belong to the clique."""
    centre = pd.Index(np.frombuffer(block["centre"].drop_null()[0].as_py(), np.uint64))
    members = block.filter(block["node"].is_valid())
    sets = shingle_sets(members["text"], similarity.width)
    n_shared = np.array(
        [(centre.get_indexer(shingles) >= 0).sum() for shingles in sets]
    )
    n_missing = len(centre) - n_shared
    n_extra = np.array(list(map(len, sets))) - n_shared
    in_clique = (len(centre) - 2 * n_missing) / (
        len(centre) + 2 * n_extra
    ) >= similarity.threshold
    return members.select(["leaf", "node", "copies"]).filter(
        pa.array(in_clique, pa.bool_())
    )
