"""Deduplicate byte substrings using blockwise suffix arrays, keeping the first occurrence.

Spark partitions suffixes so that those with a long common prefix reach the same task (see ``minimisers``). Each task
sorts them as in Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007): it ranks a difference-cover
sample of suffixes once, then sorts one bucket of suffixes at a time. Comparisons only read a short prefix, because any
two suffixes reach sampled positions at some small common offset, where the sample ranks break the tie.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tripmart.llm import minimisers
from tripmart.llm.blocks import Texts, run_start_mask, iter_blocks
from tripmart.llm.corpus import KEY
from tripmart.llm.minimisers import (
    MAX_BUCKET_ROWS,
    SPANS,
    SPANS_TYPE,
    find_duplicate_spans,
)

# A perfect difference cover: each non-zero residue modulo the period is the difference of exactly one pair in it.
PERIOD = 21
DIFFERENCE_COVER = (0, 1, 4, 14, 16)

_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)


def _run_start_indices(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(values)) * run_start_mask(values))


def _rank_within_groups(
    groups: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by group and 32-bit key and, for each sorted item, its group's count of smaller keys."""
    sort_keys = groups << 32 | keys
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    return order, _run_start_indices(sort_keys) - _run_start_indices(sort_keys >> 32)


def _split_ties(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Refine ``ranks`` in place at the indices ``tied`` using ``keys``, and return the indices that are still tied."""
    order, n_smaller = _rank_within_groups(ranks[tied], keys)
    tied = tied[order]
    ranks[tied] += n_smaller
    is_run_start = run_start_mask(ranks[tied])
    return tied[~(is_run_start & np.roll(is_run_start, -1))]


class BlockwiseSuffixSorter:
    """Sorts suffixes of ``data``, keeping only the sample ranks and one bucket in memory at a time."""

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate((data, np.zeros(PERIOD + 4, np.uint8)))
        self._four_bytes = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,))
        self._sample_ranks = self._rank_sample(len(data))

    def _rank_heads(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank suffixes by a prefix of at least ``PERIOD`` bytes. Returns the ranks and the tied indices."""
        ranks = np.zeros(len(starts), np.int64)
        tied = np.arange(len(starts))
        for offset in range(0, PERIOD, 4):
            tied = _split_ties(
                ranks, tied, self._four_bytes[starts[tied] + offset].astype(np.int64)
            )
        return ranks, tied

    def _rank_sample(self, length: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which only visits the sample. Returns ranks by position."""
        sample = (np.arange(0, length, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        sample = sample[sample < length]
        ranks, tied = self._rank_heads(sample)
        # Positions past the end get the lowest ranks, descending, so a suffix sorts before those it is a prefix of.
        rank_by_position = np.zeros(length + PERIOD, np.uint32)
        rank_by_position[length:] = np.arange(PERIOD)[::-1]
        rank_by_position[sample] = ranks + PERIOD
        prefix_length = PERIOD
        while len(tied):
            still_tied = _split_ties(
                ranks, tied, rank_by_position[sample[tied] + prefix_length]
            )
            rank_by_position[sample[tied]] = ranks[tied] + PERIOD
            tied = still_tied
            prefix_length = 2 * prefix_length
        return rank_by_position

    def _sort_bucket(self, starts: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix, then break ties by counting the smaller suffixes with the same prefix.

        Two suffixes with different residues are both sampled at exactly one shift, where they are compared. Two with
        the same residue are both sampled at ``len(DIFFERENCE_COVER)`` shifts, so the overcount is subtracted.
        """
        ranks, tied = self._rank_heads(starts)
        prefix_ranks = ranks[tied]
        positions = starts[tied]
        residues = positions % PERIOD
        for shift in range(PERIOD):
            is_sampled = np.roll(_IN_COVER, -shift)[residues]
            same_residue = residues == -shift % PERIOD
            for idx, weight in (
                (np.flatnonzero(is_sampled), 1),
                (np.flatnonzero(same_residue), 1 - len(DIFFERENCE_COVER)),
            ):
                order, n_smaller = _rank_within_groups(
                    prefix_ranks[idx], self._sample_ranks[positions[idx] + shift]
                )
                ranks[tied[idx[order]]] += weight * n_smaller
        sorted_starts = np.empty_like(starts)
        sorted_starts[ranks] = starts
        return sorted_starts

    def buckets(
        self, starts: np.ndarray, bucket_size: int = 2**16
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` in consecutive buckets of about ``bucket_size``, split by first byte."""
        first_bytes = self._four_bytes[starts] >> 24
        bucket_ids = (np.cumsum(np.bincount(first_bytes)) // bucket_size)[first_bytes]
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            yield self._sort_bucket(starts[bucket_ids == bucket_id])


def _flag_first_occurrences(
    block: pa.Table, texts: Texts, starts: np.ndarray, rows: np.ndarray, length: int
) -> np.ndarray:
    """Flag the earliest suffix, in corpus order, of each group that shares a prefix of ``length`` bytes."""
    doc_order = pc.sort_indices(block, [(name, "ascending") for name in KEY]).to_numpy()
    ids = block["doc_id"].take(doc_order)
    hashes = block["text_hash"].take(doc_order)
    is_new_doc = (
        run_start_mask(ids.is_null().to_numpy())
        | run_start_mask(ids.fill_null(0).to_numpy())
        | run_start_mask(hashes.to_numpy())
    )
    doc_ranks = np.empty(len(block), np.int64)
    doc_ranks[doc_order] = np.cumsum(is_new_doc)
    position_keys = np.zeros(len(texts.data), np.int64)
    position_keys[starts] = (
        (doc_ranks << 32) + block["start"].to_numpy() - texts.bounds[:-1]
    )[rows] + starts

    is_first = np.zeros(len(texts.data), dtype=bool)
    for suffixes in BlockwiseSuffixSorter(texts.data).buckets(starts):
        prefixes = sliding_window_view(texts.data, length)[suffixes]
        is_group_start = np.concatenate(
            ([True], (prefixes[1:] != prefixes[:-1]).any(axis=1))
        )
        min_keys = np.minimum.reduceat(
            position_keys[suffixes], np.flatnonzero(is_group_start)
        )
        is_first[suffixes] = (
            position_keys[suffixes] == min_keys[np.cumsum(is_group_start) - 1]
        )
    return is_first[starts]


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        removed_spans, deduped_texts = [], []
        for text, originals in zip(block["text"].to_pylist(), block["originals"]):
            removed_spans.append(find_duplicate_spans(originals, len(text), length))
            bounds = [
                0,
                *(bound for span in removed_spans[-1] for bound in span),
                len(text),
            ]
            deduped_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                "removed": pa.array(removed_spans, SPANS),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )


def remove_earlier_strings(
    docs: DataFrame, length: int = 100, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Remove every byte of UTF-8 text covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means in an earlier document (see ``corpus``) or at a lower offset in the same one. Occurrences may overlap
    but never span documents. Returns each row's ``doc_id``, ``n_bytes``, ``removed`` byte ranges (end exclusive) and
    ``kept`` bytes. A removed range may split a multi-byte character.

    Null text is treated as empty. Texts shorter than ``length`` are unchanged. Duplicate rows tie, so neither counts
    as earlier than the other. Other columns are ignored, and empty input gives empty output.
    """
    scheme = minimisers.DedupScheme(
        Texts,
        length,
        (length + 2) // 3,
        partial(_flag_first_occurrences, length=length),
    )
    return minimisers.with_originals(docs, scheme, max_bucket_rows).mapInArrow(
        partial(_remove_duplicate_spans, length=length),
        f"doc_id bigint, n_bytes bigint, removed {SPANS_TYPE}, kept binary",
    )
