"""Find duplicate windows in a corpus without shuffling every window.

A window's *minimiser* is its n-gram with the smallest hash, so equal windows have equal minimisers. Consecutive
windows usually share a minimiser and are shuffled to its bucket as a single string: a *super-k-mer*.

1. Count minimisers. If a minimiser is selected at only one position, its windows are unique and are not shuffled.
2. Extract the remaining super-k-mers. They are deduplicated before and after the shuffle, so any number of copies of
   a document or passage collapse into one row.
3. Split oversized buckets using progressively longer n-grams, up to the full window, until none is oversized.
4. Process a few megabytes of complete buckets at a time to determine which windows are *originals*.

Only originals are returned; every other window is a duplicate. This avoids skewed joins on frequent windows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.blocks import (
    GOLDEN_RATIO,
    Texts,
    Words,
    run_start_mask,
    iter_blocks,
    iter_grouped_blocks,
    concat_ranges,
)
from tripmart.llm.corpus import (
    KEY,
    KEY_FIELDS,
    first_document_key,
    join_on_document_key,
    select_with_key,
    prepare_lookup,
    materialize,
)

MAX_BUCKET_ROWS = 1_000
SORT_BLOCK_BYTES = 2**21

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_SCAN_WINDOWS = 2**15
_SUPER_KMER_BATCH_ROWS = 2**13
_SUPER_KMER_FIELDS = (
    f"{KEY_FIELDS}, start bigint, copies bigint, minimiser bigint, text binary"
)


@dataclass(frozen=True)
class DedupScheme:
    """The window definition and the strategy for selecting originals in a block of buckets.

    ``find_originals(block, units, starts, rows)`` receives distinct super-k-mers, each with its earliest position and
    number of ``copies``; their units; and each window's start offset and row index. It returns a flag per window.
    """

    units: type[Texts] | type[Words]
    window: int
    gram: int
    find_originals: Callable[
        [pa.Table, Texts | Words, np.ndarray, np.ndarray], np.ndarray
    ]


class _Runs(NamedTuple):
    """Runs of consecutive windows sharing a minimiser, each with its row index, start offset and window count."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    minimisers: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Runs":
        return self._make(values[indexer] for values in self)


def _pack_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pack each window range into one integer, which Spark collects and sorts much faster than a struct."""
    return starts << 32 | counts


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> 29)) * GOLDEN_RATIO + right


def _find_runs(units: Texts | Words, window: int, gram: int) -> _Runs:
    codes, bounds = units.codes(), units.bounds
    is_text_start = np.zeros(len(codes) + 1, dtype=bool)
    is_text_start[bounds] = True
    run_chunks = [np.empty((2, 0), np.int64)]
    prev_position = -1
    for offset in range(0, len(codes) - window + 1, _SCAN_WINDOWS):
        chunk = codes[offset : offset + _SCAN_WINDOWS + window - 1].astype(np.uint64)
        gram_hashes = _sliding_reduce(chunk, gram, _hash_pair) * GOLDEN_RATIO
        # Break ties by leftmost position, so two equal windows are never in the same run.
        sort_keys = gram_hashes >> 32 << 32 | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        min_positions = _sliding_reduce(
            sort_keys, window - gram + 1, np.minimum
        ).astype(np.uint32)
        is_run_start = run_start_mask(min_positions)
        is_run_start[0] = offset + int(min_positions[0]) != prev_position
        prev_position = offset + int(min_positions[-1])
        starts = np.flatnonzero(
            is_run_start | is_text_start[offset : offset + len(is_run_start)]
        )
        run_chunks.append(
            np.stack(
                (starts + offset, gram_hashes[min_positions[starts]].view(np.int64))
            )
        )
    starts, minimisers = np.concatenate(run_chunks, axis=1)
    rows = np.searchsorted(bounds, starts, "right") - 1
    counts = np.minimum(
        np.diff(starts, append=len(codes)), bounds[rows + 1] - window + 1 - starts
    )
    return _Runs(rows, starts - bounds[rows], counts, minimisers).take(counts > 0)


def _emit_runs(
    batches: Iterator[pa.RecordBatch], scheme: DedupScheme
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        runs = _find_runs(scheme.units.of(block["text"]), scheme.window, scheme.gram)
        keys = {name: block[name].take(runs.rows) for name in KEY}
        yield pa.record_batch(
            keys
            | {
                "span": _pack_ranges(runs.starts, runs.counts),
                "minimiser": runs.minimisers,
            }
        )


def _extract_super_kmers(
    block: pa.RecordBatch, units: Texts | Words, runs: _Runs, window: int
) -> pa.RecordBatch:
    """Extract the super-k-mers of ``runs``, collapsing the consecutive duplicates that periodic text produces."""
    unit_offsets = units.bounds[runs.rows] + runs.starts
    texts = units.cut(unit_offsets, unit_offsets + runs.counts + window - 1)
    is_new = run_start_mask(runs.rows)
    is_new[1:] |= pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
    deduped_runs = runs.take(is_new)
    columns = {
        "start": block["start"].to_numpy()[deduped_runs.rows] + deduped_runs.starts,
        "copies": block["copies"].to_numpy()[deduped_runs.rows]
        * np.diff(np.flatnonzero(is_new), append=len(is_new)),
        "minimiser": deduped_runs.minimisers,
        "text": texts.filter(is_new).cast(pa.binary()),
    }
    return pa.record_batch(
        {name: block[name].take(deduped_runs.rows) for name in KEY} | columns
    )


def _emit_super_kmers(
    batches: Iterator[pa.RecordBatch], scheme: DedupScheme, gram: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        units = scheme.units.of(block["text"])
        runs = _find_runs(units, scheme.window, gram)
        if "originals" in block.column_names:
            unique_run_keys = (
                pc.list_parent_indices(block["originals"]).to_numpy() << 32
            )
            unique_run_keys |= block["originals"].flatten().to_numpy() >> 32
            runs = runs.take(
                ~np.isin(
                    runs.rows << 32 | runs.starts, unique_run_keys, assume_unique=True
                )
            )
        for offset in range(0, len(runs.rows), _SUPER_KMER_BATCH_ROWS):
            yield _extract_super_kmers(
                block,
                units,
                runs.take(slice(offset, offset + _SUPER_KMER_BATCH_ROWS)),
                scheme.window,
            )


def _build_super_kmers(texts: DataFrame, scheme: DedupScheme, gram: int) -> DataFrame:
    return materialize(
        texts.mapInArrow(
            partial(_emit_super_kmers, scheme=scheme, gram=gram), _SUPER_KMER_FIELDS
        )
        .groupBy("minimiser", "text")
        .agg(
            first_document_key("start").alias("place"), F.sum("copies").alias("copies")
        )
        .select("place.*", "copies", "minimiser", "text")
    )


def _split_oversized_buckets(
    super_kmers: DataFrame, scheme: DedupScheme, max_bucket_rows: int
) -> DataFrame:
    """Split buckets larger than ``max_bucket_rows``. Whole buckets are rehashed, so equal windows stay co-located."""
    within_limit, gram = [], scheme.gram
    while gram < scheme.window:
        oversized = prepare_lookup(
            super_kmers.groupBy("minimiser")
            .count()
            .filter(F.col("count") > max_bucket_rows)
        )
        if oversized.isEmpty():
            break
        within_limit.append(super_kmers.join(oversized, "minimiser", "left_anti"))
        gram = scheme.window - (scheme.window - gram) // 4
        super_kmers = _build_super_kmers(
            super_kmers.join(oversized, "minimiser", "left_semi"), scheme, gram
        )
    return reduce(lambda acc, df: acc.unionByName(df), within_limit, super_kmers)


def _find_bucket_originals(
    batches: Iterator[pa.RecordBatch], scheme: DedupScheme
) -> Iterator[pa.RecordBatch]:
    for block in iter_grouped_blocks(batches, "minimiser", "text", SORT_BLOCK_BYTES):
        units = scheme.units.of(block["text"])
        counts = np.diff(units.bounds) - scheme.window + 1
        starts = concat_ranges(units.bounds[:-1], counts)
        rows = np.repeat(np.arange(len(block)), counts)
        originals = np.flatnonzero(scheme.find_originals(block, units, starts, rows))
        run_starts = np.flatnonzero(
            run_start_mask(originals - np.arange(len(originals)))
            | run_start_mask(rows[originals])
        )
        starts = starts[originals[run_starts]]
        rows = rows[originals[run_starts]]
        doc_offsets = block["start"].to_numpy()[rows] + starts - units.bounds[rows]
        spans = _pack_ranges(doc_offsets, np.diff(run_starts, append=len(originals)))
        yield from block.select(KEY).take(rows).append_column(
            "span", pa.array(spans)
        ).to_batches()


def with_originals(
    docs: DataFrame, scheme: DedupScheme, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` as bytes, and its ``originals`` for ``find_duplicate_spans``."""
    if not 1 <= scheme.gram <= scheme.window:
        raise ValueError(
            "a window needs at least one unit, and must hold its minimiser"
        )
    texts = select_with_key(
        docs, F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    unique_spans = materialize(
        texts.mapInArrow(
            partial(_emit_runs, scheme=scheme),
            f"{KEY_FIELDS}, span bigint, minimiser bigint",
        )
        .groupBy("minimiser")
        .agg(
            F.count("*").alias("places"),
            *(F.min(name).alias(name) for name in (*KEY, "span")),
        )
        .filter("places = 1")
        .repartition(*KEY)
        .groupBy(*KEY)
        .agg(F.collect_list("span").alias("originals"))
    )
    # Use only the hash as the join key, so copies of a text land in the same task and their super-k-mers are merged
    # before the shuffle. Spark splits a skewed group of copies that is too large for one task.
    join_condition = F.expr(
        "text_hash = found_hash AND (doc_id = found_id) IS NOT FALSE"
    )
    full_texts = texts.join(
        unique_spans.toDF("found_id", "found_hash", "originals"), join_condition, "left"
    ).selectExpr(*texts.columns, "originals", "0L AS start", "1L AS copies")
    bucket_originals = (
        _split_oversized_buckets(
            _build_super_kmers(full_texts, scheme, scheme.gram), scheme, max_bucket_rows
        )
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(
            partial(_find_bucket_originals, scheme=scheme), f"{KEY_FIELDS}, span bigint"
        )
        .select(*KEY, F.array("span").alias("originals"))
    )
    originals_agg = F.flatten(F.collect_list("originals")).alias("originals")
    originals = materialize(
        unique_spans.unionByName(bucket_originals).groupBy(*KEY).agg(originals_agg)
    )
    return join_on_document_key(texts, originals, "left").selectExpr(
        "doc_id", "text", "coalesce(originals, array()) AS originals"
    )


def find_duplicate_spans(
    originals: pa.ListScalar, n_units: int, window: int
) -> list[tuple[int, int]]:
    """Return the maximal ranges of a text's units that are covered by windows not in ``originals``."""
    spans = np.sort(originals.values.to_numpy())
    gap_starts = np.concatenate(([0], (spans >> 32) + (spans & 0xFFFFFFFF)))
    gap_ends = np.concatenate((spans >> 32, [n_units - window + 1]))
    is_gap = gap_starts < gap_ends
    duplicate_spans: list[tuple[int, int]] = []
    for start, end in zip(gap_starts[is_gap].tolist(), gap_ends[is_gap].tolist()):
        if duplicate_spans and start <= duplicate_spans[-1][1]:
            start, _ = duplicate_spans.pop()
        duplicate_spans.append((start, end + window - 1))
    return duplicate_spans
