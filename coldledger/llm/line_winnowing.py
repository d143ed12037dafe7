"""Deduplicate runs of consecutive lines across a corpus by winnowing over line hashes.

1. The shortest qualifying run starting at each line is a window, and its minimum line hash is a
   fingerprint. Two copies of a run share a window, so they are guaranteed to share a fingerprint.
2. Positions are semi-joined to the fingerprints that occur more than once.
3. The matches are extended left and right, then regrouped by content. All positions of a
   fingerprint are extended at once, so a footer on every page causes no pairwise comparisons.
4. Every extended match except the first in its group is deleted. Overlapping matches combine to
   cover runs of any length.

Uses only built-in expressions. See Schleimer, Wilkerson and Aiken, "Winnowing: local
algorithms for document fingerprinting", 2003.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    flatten,
    inline,
    isnull,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coldledger.llm.columns import (
    WHITE_SPACE,
    hint_document_join,
    document_key,
    let,
    pack_row,
    unpack_row,
)
from coldledger.llm.workspace import Workspace, temporary_workspace


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence, and add a removed_lines count.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters, so a long
    paragraph qualifies on its own but a short heading does not. A line is removed if and only if it
    is in a qualifying run that also starts earlier, either in a document with a smaller id or in
    the same document. Lines are trimmed and compared by length and 64-bit hash. Blank lines neither
    count towards nor break a run, and are removed only from inside a deleted run.

    Every row is returned. Null and empty texts are unchanged, and a fully duplicated text becomes
    empty. Long texts are not truncated. Null ids sort last, and ties on id are broken by text hash.
    Rows with the same id and text are treated as one document and get the same result. Empty input
    gives empty output. Other columns pass through, but an existing removed_lines is overwritten.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("A run needs at least one line and one character")
    key = document_key(id_col, text_col)
    with temporary_workspace(docs, "winnowing") as work:
        hashed_docs = work.store(
            docs.select(key.alias("key"), _hash_lines(text_col).alias("lines"))
        )
        fingerprints = _select_fingerprints(hashed_docs, min_lines, min_chars)
        duplicates = fingerprints.groupBy("fingerprint").count().filter("count > 1")
        positions = fingerprints.join(
            work.per_key(duplicates), "fingerprint", "left_semi"
        )
        matches = work.store(_extend_runs(positions, min_lines, min_chars))
        deletions = work.keep(_find_duplicate_lines(matches, work), "repeated-lines")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "deleted")
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    text = col("row")[text_col]
    cleaned = when(isnull("deleted"), text).otherwise(
        let(split(text, "\n"), rebuild_text)
    )
    return unpack_row(
        pack_row(docs, key=key).join(hint_document_join(deletions), "key", "left"),
        **{text_col: cleaned},
        removed_lines=coalesce(array_size("deleted"), lit(0)).cast("long"),
    )


def _hash_lines(text_col: str) -> Column:
    """Return the line number, hash and length of each non-blank line."""
    trimmed = transform(
        split(text_col, "\n"), lambda line: btrim(line, lit(WHITE_SPACE))
    )
    lines = transform(
        trimmed,
        lambda line, index: struct(
            index.alias("number"),
            xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        ),
    )
    return F.filter(lines, lambda line: line["chars"] > 0)


def _select_fingerprints(
    hashed_docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return one row per window minimum, with its context lines and its offset within them."""

    def window_argmin(_: Column, start: Column) -> Column:
        runs = (F.slice("lines", start + 1, length + 1) for length in range(min_lines))
        window = coalesce(
            *(when(_meets_min_length(run, min_lines, min_chars), run) for run in runs)
        )
        min_pos = let(
            window["hash"], lambda hashes: array_position(hashes, array_min(hashes))
        )
        return start + min_pos.cast("int") - 1

    selected_indices = array_distinct(array_compact(transform("lines", window_argmin)))

    def with_context(index: Column) -> Column:
        lines_before = least(index, lit(_reach(min_lines) - 1))
        return struct(
            col("lines")[index]["hash"].alias("fingerprint"),
            F.slice(
                "lines", index - lines_before + 1, lines_before + _reach(min_lines)
            ).alias("nearby"),
            lines_before.alias("centre"),
        )

    return hashed_docs.select("key", inline(transform(selected_indices, with_context)))


def _extend_runs(positions: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the content hash and line range of every qualifying extension of each position."""
    centre = col("centre")
    extensions = [
        when(
            (centre >= left) & (centre + right < size("nearby")),
            F.slice("nearby", centre - left + 1, left + 1 + right),
        )
        for left in range(_reach(min_lines))
        for right in range(_reach(min_lines) - left)
    ]
    runs = F.filter(
        array(*extensions), lambda run: _meets_min_length(run, min_lines, min_chars)
    )
    run = col("run")
    return positions.select("key", explode(runs).alias("run")).select(
        xxhash64(run["hash"]).alias("content"),
        _count_characters(run).alias("chars"),
        struct("key", run[0]["number"].alias("line")).alias("start"),
        element_at(run, -1)["number"].alias("last_line"),
    )


def _find_duplicate_lines(matches: DataFrame, work: Workspace) -> DataFrame:
    """Return each document's line numbers covered by matches other than a first occurrence."""
    first_occurrences = work.per_key(
        matches.groupBy("content", "chars").agg(F.min("start").alias("first"))
    )
    duplicates = matches.join(first_occurrences, ["content", "chars"]).filter(
        col("start") != col("first")
    )
    line_ranges = collect_set(sequence("start.line", "last_line"))
    return duplicates.groupBy(col("start.key").alias("key")).agg(
        array_distinct(flatten(line_ranges)).alias("deleted")
    )


def _reach(min_lines: int) -> int:
    """Return the maximum lines per extension: at least 2, to cover blank lines in between."""
    return max(min_lines, 2)


def _meets_min_length(run: Column, min_lines: int, min_chars: int) -> Column:
    return (array_size(run) >= min_lines) | (_count_characters(run) >= min_chars)


def _count_characters(run: Column) -> Column:
    return aggregate(run, lit(0), lambda acc, line: acc + line["chars"])
