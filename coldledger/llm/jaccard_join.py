"""Self-join documents on the Jaccard similarity of their word shingles.

Exact duplicates are first collapsed into one set. The Chosen Path recursion assigns the sets to
leaf buckets, which are searched by brute force: pairs are prefiltered by signature, then verified
exactly on their texts. Each pair is counted once, in the first leaf that contains both sets. Pairs
are never shuffled: each task returns only a count and one spanning edge per set.

A leaf too large for one task is split into tiles. Its closest near-duplicates are first proven to
form a clique in a single pass, and are then compared only with the leaf's other members.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from coldledger.functions.arithmetic import sum_columns
from coldledger.llm.chosen_path import SimilarityConfig, build_leaf_buckets
from coldledger.llm.cliques import find_cliques
from coldledger.llm.columns import (
    hint_document_join,
    document_key,
    pack_row,
    unpack_row,
)
from coldledger.llm.components import find_connected_components
from coldledger.llm.groups import apply_per_group
from coldledger.llm.shingles import (
    SIGNATURE_LENGTH,
    SKETCH,
    agreements,
    intersection_sizes,
    shingle_sets,
    signature_matrix,
    sketch,
)
from coldledger.llm.words import map_text_batches
from coldledger.llm.workspace import Workspace, temporary_workspace

# Prune a pair only if its estimated similarity is this many standard deviations below threshold.
_SCREEN_DEVIATIONS = 4.5
_TILE_KEY = ("leaf", "low_block", "high_block")


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning the id, class_id and n_links for each row of ``docs``.

    n_links counts the other rows that meet the similarity threshold, including exact duplicates.
    Every match is verified on the shingles of the full texts. A cluster is a connected component of
    the matches, and class_id is its smallest id. Matching is case- and punctuation-sensitive.

    A text shorter than one shingle matches only texts with the same words. A null text or one with
    no words has no matches and forms its own cluster. Duplicate rows count as exact duplicates.
    Rows with null ids are included, but class_id is null only if the cluster has no other id. Other
    columns are ignored, and empty input gives empty output.
    """
    return _cluster_documents(docs, similarity, id_col, text_col).select(
        col("key.id").alias(id_col), col("first.id").alias("class_id"), "n_links"
    )


def keep_one_per_class(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id per ``similarity_classes`` cluster.

    All columns are preserved. Ties on id are broken by the smallest text hash, then arbitrarily.
    """
    duplicates = _cluster_documents(docs, similarity, id_col, text_col).filter(
        "key <> first"
    )
    # Match the stored key's exact type to avoid a cast in the join and a second shuffle of texts.
    key = document_key(id_col, text_col).cast(duplicates.schema["key"].dataType)
    rows = pack_row(docs, key=key).dropDuplicates(["key"])
    return unpack_row(
        rows.join(
            hint_document_join(duplicates.select("key").distinct()), "key", "left_anti"
        )
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key, the smallest key in its cluster, and its match count."""
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    sketch_expr = map_text_batches(partial(sketch, similarity.width), SKETCH, "text")
    with temporary_workspace(docs, "jaccard-join") as work:
        sketches = work.store(
            texts.select("key", sketch_expr.alias("sketch")).select("key", "sketch.*")
        )
        sets = work.store(_deduplicate_sets(sketches))
        edges = _find_edges(sets, texts, similarity, work)

        roots = find_connected_components(edges.select("node", "neighbour"), work)
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        matched_sets = work.store(
            sets.join(degrees, "node", "left")
            .join(roots, "node", "left")
            .selectExpr(
                "digest",
                "key",
                "coalesce(root, node) AS root",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
            .filter("n_links > 0")
        )
        canonical_keys = work.per_key(
            matched_sets.groupBy("root").agg(F.min("key").alias("first"))
        )
        clusters = sketches.join(
            matched_sets.drop("key").join(canonical_keys, "root"), "digest", "left"
        )
        return work.keep(
            clusters.selectExpr(
                "key",
                "coalesce(first, key) AS first",
                "coalesce(n_links, 0) AS n_links",
            ),
            "similarity-classes",
        )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Collapse exact duplicates into one node. Node ids are stable only once materialised."""
    grouped = sketches.filter("shingles > 0").groupBy("digest", "shingles")
    return grouped.agg(
        F.min("key").alias("key"),
        count("*").alias("copies"),
        first("signature").alias("signature"),
    ).withColumn("node", monotonically_increasing_id())


def _find_edges(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Return a match count and one neighbour for each matched node, per tile and per clique."""
    assignments = _assign_leaves(sets, similarity, work)
    oversized = assignments.filter("blocks > 1")
    block_zero = lit(0).cast("long")
    single_block = assignments.filter("blocks = 1").withColumns(
        {"block": block_zero, "other": block_zero}
    )
    candidates = _prefilter_members(single_block, similarity, work)

    candidate_keys = (
        candidates.select("node", "key")
        .union(oversized.select("node", "key"))
        .distinct()
    )
    candidate_texts = texts.join(hint_document_join(candidate_keys), "key").select(
        "node", "text"
    )
    candidate_texts = work.store(candidate_texts.dropDuplicates(["node"]))
    cliques = find_cliques(oversized, candidate_texts, similarity, work)

    def with_clique(rows: DataFrame) -> DataFrame:
        joined = rows.join(hint_document_join(cliques.drop("links")), "node", "left")
        return joined.withColumn("clique", coalesce("clique", "node"))

    tiles = _tiles(with_clique(oversized), similarity, work)
    candidates = candidates.union(_prefilter_members(tiles, similarity, work)).join(
        with_clique(candidate_texts), "node"
    )
    verify = partial(_verify_candidates, similarity)
    edge_schema = "node long, neighbour long, links long"
    return work.store(
        apply_per_group(candidates, _TILE_KEY, verify, edge_schema, work.tasks)
    ).union(cliques)


def _assign_leaves(
    sets: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Return one row per set and leaf, with the leaf's block count and the set's earlier leaves."""
    members = work.store(build_leaf_buckets(sets, similarity, work))
    num_blocks = _block_count(count("*"), F.sum("shingles"), similarity).alias("blocks")
    with_block_counts = members.join(
        work.per_key(members.groupBy("leaf").agg(num_blocks)), "leaf"
    )
    leaves = sort_array(collect_list(struct("leaf", "blocks"))).alias("places")
    by_node = work.store(
        with_block_counts.groupBy("node").agg(leaves).join(sets.drop("digest"), "node")
    )
    return by_node.select("*", posexplode("places").alias("at", "place")).select(
        "place.*",
        F.slice("places.leaf", 1, col("at")).alias("earlier_leaves"),
        *("node", "key", "copies", "shingles", "signature"),
    )


def _block_count(
    rows: Column, shingles: Column, similarity: SimilarityConfig
) -> Column:
    load_factor = greatest(
        rows / similarity.block_rows, shingles / similarity.block_shingles
    )
    return least(ceil(load_factor), rows)


def _tiles(
    crowded: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Assign members of oversized leaves to blocks, with one row per block to compare against.

    A leaf's largest clique (its core) occupies the last blocks, which are never compared with each
    other.
    """
    rows, shingles = col("rows"), col("shingles")
    cliques = crowded.groupBy("leaf", "clique").agg(
        count("*").alias("rows"), *sum_columns("shingles")
    )
    largest_clique = F.max(struct(rows, shingles, "clique")).alias("core")
    core = col("core")
    non_core_blocks = col("loose_blocks")
    totals = cliques.groupBy("leaf").agg(
        largest_clique, *sum_columns("rows", "shingles")
    )
    layouts = totals.select(
        "leaf",
        "core",
        _block_count(core["rows"], core["shingles"], similarity).alias("core_blocks"),
        _block_count(
            rows - core["rows"], shingles - core["shingles"], similarity
        ).alias("loose_blocks"),
    )

    in_core = col("clique") == core["clique"]
    node_hash = xxhash64("node")
    block = when(in_core, non_core_blocks + pmod(node_hash, "core_blocks"))
    num_paired_blocks = non_core_blocks + when(in_core, 0).otherwise(col("core_blocks"))
    return crowded.join(
        work.per_key(layouts.filter(non_core_blocks > 0)), "leaf"
    ).select(
        "*",
        block.otherwise(pmod(node_hash, non_core_blocks)).alias("block"),
        explode(sequence(lit(0), num_paired_blocks - 1)).alias("other"),
    )


def _prefilter_members(
    members: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Keep the members of each tile (block pair) that have a candidate match by signature."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        has_candidate = _candidate_pair_mask(tile, similarity).any(axis=1)
        return tile.filter(has_candidate) if has_candidate.any() else tile[:0]

    tiles = members.select(
        "leaf",
        least("block", "other").alias("low_block"),
        greatest("block", "other").alias("high_block"),
        *("earlier_leaves", "block", "node", "key", "copies", "signature"),
    )
    return work.store(
        apply_per_group(tiles, _TILE_KEY, filter_tile, tiles.schema, work.tasks)
    )


def _candidate_pair_mask(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return a mask of the pairs that belong to this tile and pass the signature prefilter."""
    min_agreements = (
        similarity.threshold - _SCREEN_DEVIATIONS * similarity.noise
    ) * SIGNATURE_LENGTH
    mask = agreements(signature_matrix(tile["signature"])) >= int(min_agreements)
    np.fill_diagonal(mask, False)
    if not mask.any():
        return mask
    if tile["low_block"][0] != tile["high_block"][0]:
        blocks = tile["block"].to_numpy()
        mask &= blocks[:, None] != blocks
    return mask & (intersection_sizes(list(tile["earlier_leaves"].to_numpy())) == 0)


def _verify_candidates(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Verify a tile's cross-clique candidate pairs by exact Jaccard similarity.

    Returns each matched node with its match count and the smallest node in its component.
    """
    sets = shingle_sets(tile["text"], similarity.width)
    sizes = np.array([len(shingles) for shingles in sets], np.int32)

    cliques = tile["clique"].to_numpy()
    adjacency = _candidate_pair_mask(tile, similarity) & (cliques[:, None] != cliques)
    for component in _connected_components(adjacency):
        intersection = intersection_sizes([sets[member] for member in component])
        union = sizes[component, None] + sizes[component] - intersection
        adjacency[np.ix_(component, component)] &= (
            intersection / union >= similarity.threshold
        )

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    neighbours = nodes.copy()
    for component in _connected_components(adjacency):
        neighbours[component] = nodes[component].min()
    degrees = np.array(
        [copies[neighbour_mask].sum() for neighbour_mask in adjacency], np.int64
    )
    return pa.table({"node": nodes, "neighbour": neighbours, "links": degrees}).filter(
        degrees > 0
    )


def _connected_components(adjacency: np.ndarray) -> list[np.ndarray]:
    """Return the connected components of a symmetric adjacency matrix, excluding singletons."""
    components = []
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontiers = [np.array([unvisited.argmax()])]
        while len(frontiers[-1]):
            unvisited[frontiers[-1]] = False
            frontiers.append(
                np.flatnonzero(adjacency[frontiers[-1]].any(axis=0) & unvisited)
            )
        components.append(np.concatenate(frontiers))
    return components
