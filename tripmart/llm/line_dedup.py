"""Deduplicate blocks of lines that repeat in a corpus, such as menus, footers and copied sections.

Texts are split by content-defined chunking, with a boundary at each local minimum of a rolling hash over line hashes.
A boundary depends only on the two lines on either side, so a block is chunked the same way wherever it appears.
Boundaries are never adjacent, so a chunk has at least two lines (three on average). A single common line is therefore
never removed on its own, and lines at the edge of a repeated block are kept if they share a chunk with other text.

A run of three or more identical lines has equal hashes and therefore no minimum. It gets a boundary at both ends and
is split into pairs from its start. The pairs are duplicates, so at most three lines of any such run are kept.

Chunking and comparison both ignore blank lines. A blank line is kept or removed with the preceding line (or the
following line at the start of a text), so a block matches regardless of line spacing.

Chunks are first counted by hash. Only those with a duplicate hash are extracted and compared byte by byte.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import (
    KEY,
    first_document_key,
    join_on_document_key,
    select_with_key,
    prepare_lookup,
    materialize,
    row_struct,
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it inside each lambda."""
    return F.transform(F.array(value), func)[0]


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _remove_blank_lines(chunk: Column) -> Column:
    return F.array_join(F.filter(F.split(chunk, "\n"), _has_word), "\n")


def _rolling_hashes(lines: Column) -> Column:
    """Return the cyclic polynomial hash of each pair of adjacent lines."""

    def hash_adjacent_pairs(hashes: Column) -> Column:
        def combine_hashes(next_hash: Column, i: Column) -> Column:
            return (
                F.shiftleft(hashes[i], 1)
                .bitwiseOR(F.shiftrightunsigned(hashes[i], 63))
                .bitwiseXOR(next_hash)
            )

        return F.transform(F.slice(hashes, 2, F.size(hashes)), combine_hashes)

    return _evaluate_once(
        F.transform(lines, lambda line: F.xxhash64(line)), hash_adjacent_pairs
    )


def _chunk_boundaries(rolling: Column) -> Column:
    """Return the index of each chunk's first line, followed by the total line count."""

    def find_boundaries(
        offset: int, predicate: Callable[[Column, Column, Column], Column]
    ) -> Column:
        def index_if_match(curr: Column, i: Column) -> Column:
            return F.when(
                predicate(F.get(rolling, i - 1), curr, F.get(rolling, i + 1)),
                i + offset,
            )

        return F.array_compact(F.transform(rolling, index_if_match))

    minima = find_boundaries(1, lambda prev, curr, nxt: (curr < prev) & (curr < nxt))
    run_starts = find_boundaries(
        0, lambda prev, curr, nxt: (curr == nxt) & ~curr.eqNullSafe(prev)
    )
    run_ends = find_boundaries(
        2, lambda prev, curr, nxt: (curr == prev) & ~curr.eqNullSafe(nxt)
    )
    pair_boundaries = F.flatten(
        F.zip_with(
            run_starts, run_ends, lambda start, end: F.sequence(start, end, F.lit(2))
        )
    )
    return F.sort_array(
        F.array_distinct(
            F.concat(
                F.array(F.lit(0), F.size(rolling) + 1),
                minima,
                pair_boundaries,
                run_ends,
            )
        )
    )


def split_into_chunks(text: Column) -> Column:
    """Split a text into chunks. Joining them with newlines restores the original text."""

    def slice_chunks(lines: Column, bounds: Column) -> Column:
        ends = F.slice(bounds, 2, F.size(bounds))
        return F.transform(
            ends,
            lambda end, i: F.array_join(
                F.slice(lines, bounds[i] + 1, end - bounds[i]), "\n"
            ),
        )

    def compute_bounds(lines: Column, nonblank_idx: Column) -> Column:
        def to_line_index(boundary: Column) -> Column:
            return F.when(boundary == 0, 0).otherwise(
                F.coalesce(F.get(nonblank_idx, boundary), F.size(lines))
            )

        rolling = _rolling_hashes(F.transform(nonblank_idx, lambda i: lines[i]))
        return F.transform(_evaluate_once(rolling, _chunk_boundaries), to_line_index)

    def chunk_lines(lines: Column) -> Column:
        nonblank_idx = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_has_word(line), i))
        )
        return _evaluate_once(
            _evaluate_once(nonblank_idx, lambda idx: compute_bounds(lines, idx)),
            lambda bounds: slice_chunks(lines, bounds),
        )

    return _evaluate_once(F.split(text, "\n"), chunk_lines)


def _find_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Return the indices (``numbers``) of chunks that duplicate an earlier chunk, one row per affected document."""
    chunk_hashes_df = materialize(
        select_with_key(docs, "text")
        .select(
            *KEY,
            F.posexplode(split_into_chunks(F.col("text"))).alias("number", "chunk")
        )
        .withColumn("chunk", _remove_blank_lines(F.col("chunk")))
        .filter(F.col("chunk").contains("\n"))
        .select(*KEY, "number", F.xxhash64("chunk").alias("chunk_hash"))
    )
    duplicate_hashes_df = materialize(
        chunk_hashes_df.groupBy("chunk_hash")
        .count()
        .filter("count > 1")
        .select("chunk_hash")
    )
    chunk_idx = F.collect_set("number").alias("numbers")
    candidates_df = prepare_lookup(
        chunk_hashes_df.join(duplicate_hashes_df, "chunk_hash", "left_semi")
        .groupBy(*KEY)
        .agg(chunk_idx)
    )

    def select_candidate_chunks(chunks: Column) -> Column:
        return F.transform(
            "numbers", lambda i: F.struct(i.alias("number"), chunks[i].alias("chunk"))
        )

    first_occurrences_df = (
        join_on_document_key(select_with_key(docs, "text"), candidates_df, "inner")
        .select(
            *KEY,
            F.inline(
                _evaluate_once(
                    split_into_chunks(F.col("text")), select_candidate_chunks
                )
            )
        )
        .withColumn("chunk", _remove_blank_lines(F.col("chunk")))
        .groupBy(F.xxhash64("chunk"), "chunk")
        .agg(first_document_key("number").alias("place"))
        .select("place.*")
        .groupBy(*KEY)
        .agg(F.collect_list("number").alias("firsts"))
    )
    duplicate_idx = F.array_except("numbers", F.coalesce("firsts", F.array())).alias(
        "numbers"
    )
    return (
        join_on_document_key(candidates_df, first_occurrences_df, "left")
        .select(*KEY, duplicate_idx)
        .filter(F.size("numbers") > 0)
    )


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Deduplicate chunks of two or more non-blank lines within and across documents, keeping the first occurrence.

    For each input row, returns the original ``row`` as a struct, the remaining ``text`` and ``n_removed_chunks``.
    Chunks are compared without their blank lines, and ordered by document (see ``corpus``), then by position.
    Duplicate rows tie in that order, so neither causes a removal from the other.

    Null, empty and single-line texts are unchanged, and a text with all its chunks removed becomes empty. Empty
    input produces an empty result.
    """

    def rebuild_text(chunks: Column) -> Column:
        retained_idx = F.array_except(
            F.sequence(F.lit(0), F.size(chunks) - 1), "numbers"
        )
        return F.array_join(F.transform(retained_idx, lambda i: chunks[i]), "\n")

    text = F.col("row.text")
    return join_on_document_key(
        select_with_key(docs, row_struct()),
        prepare_lookup(_find_repeated_chunks(docs)),
        "left",
    ).select(
        "row",
        F.when(F.isnull("numbers"), text)
        .otherwise(_evaluate_once(split_into_chunks(text), rebuild_text))
        .alias("text"),
        F.coalesce(F.array_size("numbers"), F.lit(0))
        .cast("bigint")
        .alias("n_removed_chunks"),
    )


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with texts deduplicated by ``remove_repeated_chunks``, dropping documents that become blank."""
    deduplicated_df = remove_repeated_chunks(docs).filter(
        (F.col("n_removed_chunks") == 0) | F.col("text").rlike(r"\S")
    )
    return deduplicated_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
