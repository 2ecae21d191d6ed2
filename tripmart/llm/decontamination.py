"""Detect benchmark contamination in training documents using spaced seeds, tolerating a few token substitutions.

An *overlap* is a span in which a document and a benchmark item match on ``MIN_MATCHES`` tokens, with at most
``MAX_SUBSTITUTIONS`` mismatches in between. A seed hashes the tokens at a mask's 1 positions and ignores those at its
0 positions. For any placement of the substitutions, at least one mask avoids them, so no overlap is missed.

Document seeds are joined with benchmark seeds, and the tokens around each hit are compared. A size-bounded Bloom
filter prunes nearly all seeds before the join without affecting its result.

A phrase shared by many items, such as a question template, would pair each of them with every document containing it.
Such a *hot* seed (flagged by the ``crowded`` column) is extended in both directions to every full overlap it can belong
to. One item then represents all items with that overlap, which bounds the work per hit and matches the same tokens.

A hit carries only a hash of the item set it represents. Each distinct set is looked up once per document, after
verification, so every item is reported without being joined to every hit.
"""

import itertools
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.blocks import GOLDEN_RATIO, Words, iter_blocks
from tripmart.llm.corpus import (
    KEY,
    KEY_FIELDS,
    join_on_document_key,
    select_with_key,
    prepare_lookup,
    materialize,
    row_struct,
)

MIN_MATCHES = 13
MAX_SUBSTITUTIONS = 2
MASKS = ("111011111", "1110110111", "111010010111")

MAX_FILTER_BITS = 2**28
# Roughly the number of extensions per seed. Above this, extending a seed is cheaper than comparing with each item.
MAX_SEED_CONTEXTS = 128

_LONGEST = MIN_MATCHES + MAX_SUBSTITUTIONS
# Token offsets, relative to a seed's first token, that an overlap containing the seed can cover.
_CONTEXT = np.arange(min(map(len, MASKS)) - _LONGEST, _LONGEST)
_SEED_FIELDS = "seed bigint, mask int, position bigint, context array<bigint>"
_SEEDS_AT_ONCE = 2**14
_PROBES = 4

_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# The code points of spaces and punctuation in the Latin-1, General Punctuation and CJK blocks.
_PUNCTUATION_RANGES = ((0x80, 0xBF), (0x2000, 0x206F), (0x3000, 0x303F))
_OTHER_SEPARATORS = re.compile(
    "[" + "".join(f"{chr(low)}-{chr(high)}" for low, high in _PUNCTUATION_RANGES) + "]"
)


def _tokenize(texts: pa.Array) -> Words:
    def normalize(text: bytes) -> bytes:
        if text.isascii():
            return text.lower()
        return (
            _OTHER_SEPARATORS.sub(" ", text.decode(errors="replace"))
            .casefold()
            .encode()
        )

    values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return Words.of(
        pa.array([normalize(text) for text in values], pa.large_binary()),
        _ASCII_SEPARATORS,
    )


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    candidate_idx = np.arange(len(seeds))
    for probe in range(_PROBES):
        bits = ((seeds >> 32) + probe * (seeds & 0xFFFFFFFF)) & (64 * len(bloom) - 1)
        hit_idx = np.flatnonzero(bloom[bits >> 6] >> (bits & 63) & 1)
        candidate_idx = candidate_idx[hit_idx]
        seeds = seeds[hit_idx]
    return candidate_idx


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    n_bits = min(max(2**24, 1 << (64 * seeds_df.count()).bit_length()), MAX_FILTER_BITS)
    probe_exprs = (
        f"(shiftright(seed, 32) + {probe} * (seed & 4294967295)) & {n_bits - 1}"
        for probe in range(_PROBES)
    )
    nonzero_words = (
        seeds_df.selectExpr(f"explode(array({', '.join(probe_exprs)})) AS bit")
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    seeds = np.full(max(len(hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds *= GOLDEN_RATIO
            seeds += hashes[offset : offset + len(seeds)]
    return seeds.view(np.int64)


def _extract_contexts(
    hashes: np.ndarray,
    starts: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> pa.Array:
    """Return the token hashes around each seed, with nulls for positions outside its text."""
    positions = starts[:, None] + _CONTEXT
    out_of_bounds = (positions < text_starts[:, None]) | (
        positions >= text_ends[:, None]
    )
    tokens = pa.array(
        hashes.take(positions.ravel(), mode="clip").view(np.int64),
        mask=out_of_bounds.ravel(),
    )
    return pa.FixedSizeListArray.from_arrays(tokens, len(_CONTEXT)).cast(
        pa.list_(pa.int64())
    )


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], bloom: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """Emit one row per seed with its source row's other columns, filtering the seeds by ``bloom`` if given."""
    for block in iter_blocks(batches, block_bytes=2**18):
        tokens = _tokenize(block["text"])
        hashes, bounds = tokens.codes(), tokens.bounds
        for mask_idx, mask in enumerate(MASKS):
            seeds = _masked_hashes(hashes, mask)
            candidate_idx = (
                np.arange(len(seeds))
                if bloom is None
                else _probe_bloom_filter(seeds, bloom.value)
            )
            candidate_idx = candidate_idx[
                candidate_idx + len(mask)
                <= bounds[np.searchsorted(bounds, candidate_idx, "right")]
            ]
            for batch_start in range(0, len(candidate_idx), _SEEDS_AT_ONCE):
                starts = candidate_idx[batch_start : batch_start + _SEEDS_AT_ONCE]
                row_idx = np.searchsorted(bounds, starts, "right") - 1
                passthrough_cols = {
                    name: block[name].take(row_idx)
                    for name in block.column_names
                    if name != "text"
                }
                seed_cols = {
                    "seed": seeds[starts],
                    "mask": np.full(len(starts), mask_idx, np.int32),
                    "position": starts - bounds[row_idx],
                    "context": _extract_contexts(
                        hashes, starts, bounds[row_idx], bounds[row_idx + 1]
                    ),
                }
                yield pa.record_batch(passthrough_cols | seed_cols)


def _mask_completions_sql(mask: str) -> str:
    """Build a SQL array of every set of context positions that extends the mask's 1 positions to a full overlap."""
    seed_positions = [
        pos - int(_CONTEXT[0]) for pos, bit in enumerate(mask) if bit == "1"
    ]
    free_positions = [pos for pos in range(len(_CONTEXT)) if pos not in seed_positions]
    candidates = itertools.combinations(
        free_positions, MIN_MATCHES - len(seed_positions)
    )
    completions = (
        positions
        for positions in candidates
        if max(*seed_positions, *positions) - min(*seed_positions, *positions)
        < _LONGEST
    )
    return (
        "array("
        + ", ".join(
            "array(" + ", ".join(map(str, positions)) + ")" for positions in completions
        )
        + ")"
    )


def _extend_hot_seeds(seeds_df: DataFrame, hot_seeds_df: DataFrame) -> DataFrame:
    """Replace each hot seed in ``seeds_df`` with the hashes of all overlaps it can belong to."""
    completions_sql = f"array({', '.join(map(_mask_completions_sql, MASKS))})[mask]"
    in_bounds_sql = "forall(places, i -> context[i] IS NOT NULL)"
    overlap_hash_sql = "xxhash64(seed, way, transform(places, i -> context[i]))"
    extended_seeds_sql = f"array_compact(transform({completions_sql}, (places, way) -> if({in_bounds_sql}, {overlap_hash_sql}, null)))"
    flagged_df = seeds_df.join(hot_seeds_df, "seed", "left")
    return flagged_df.withColumn(
        "seed", F.expr(f"explode(if(crowded, {extended_seeds_sql}, array(seed)))")
    )


def _find_hits_and_item_sets(
    docs: DataFrame, benchmark_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the seed hits (see ``_find_seed_hits``) and a lookup with one row per ``item_set`` and ``item_id``."""
    contexts_df = materialize(
        benchmark_df.select(F.col("item_id").cast("bigint"), "text")
        .mapInArrow(
            partial(_extract_seeds, bloom=None), f"item_id bigint, {_SEED_FIELDS}"
        )
        .groupBy("seed", "mask", "context")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    hot_seeds_df = prepare_lookup(
        contexts_df.groupBy("seed")
        .agg((F.count("*") > MAX_SEED_CONTEXTS).alias("crowded"))
        .filter("crowded")
    )
    item_seeds_df = materialize(
        _extend_hot_seeds(contexts_df, hot_seeds_df)
        .groupBy("seed", F.expr("if(crowded, null, context)"))
        .agg(
            F.min("context").alias("item_context"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            ),
        )
        .select(
            "seed", "item_context", "item_ids", F.xxhash64("item_ids").alias("item_set")
        )
    )
    item_sets_df = (
        item_seeds_df.select("item_set", "item_ids")
        .distinct()
        .selectExpr("item_set", "explode(item_ids) AS item_id")
    )
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(contexts_df))
    doc_seeds_df = select_with_key(docs, "text").mapInArrow(
        partial(_extract_seeds, bloom=bloom), f"{KEY_FIELDS}, {_SEED_FIELDS}"
    )
    return (
        _extend_hot_seeds(doc_seeds_df, hot_seeds_df).join(
            item_seeds_df.drop("item_ids"), "seed"
        ),
        item_sets_df,
    )


def _find_seed_hits(docs: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Join each document seed to its matching (``item_context``, ``item_set``) pairs, at most ``MAX_SEED_CONTEXTS``."""
    return _find_hits_and_item_sets(docs, benchmark_df)[0]


def _verify_hits(hits_df: DataFrame) -> DataFrame:
    """Return ``item_sets`` and ``matched_tokens`` for each document with a confirmed overlap around a seed hit."""
    matching_positions_sql = f"transform(context, (token, i) -> if(token = item_context[i], position + i + {_CONTEXT[0]}, null))"
    is_overlap_sql = f"get(agreeing, i + {MIN_MATCHES - 1}) - at < {_LONGEST}"
    overlaps_sql = f"transform(agreeing, (at, i) -> if({is_overlap_sql}, slice(agreeing, i + 1, {MIN_MATCHES}), array()))"
    return (
        hits_df.selectExpr(
            *KEY, "item_set", f"array_compact({matching_positions_sql}) AS agreeing"
        )
        .selectExpr(
            *KEY,
            "item_set",
            f"explode(array_distinct(flatten({overlaps_sql}))) AS token",
        )
        .groupBy(*KEY)
        .agg(
            F.collect_set("item_set").alias("item_sets"),
            F.sort_array(F.collect_set("token")).alias("matched_tokens"),
        )
    )


def find_overlaps(docs: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Return the key (see ``corpus``) of each document that overlaps ``benchmark_df`` (``item_id``, ``text``).

    Each row includes the ``item_ids`` of all overlapping items and the 0-based positions of the ``matched_tokens``.
    Tokens are runs of letters and digits, ignoring case and punctuation, and are compared by 64-bit hash.

    Null texts, and texts or items shorter than ``MIN_MATCHES`` tokens, never match. An item with a null id can match
    but is omitted from ``item_ids``. Duplicate rows produce one row. Other columns are ignored, and either input may
    be empty.
    """
    hits_df, item_sets_df = _find_hits_and_item_sets(docs, benchmark_df)
    matches_df = materialize(_verify_hits(hits_df))
    item_ids_df = (
        matches_df.select(*KEY, F.explode("item_sets").alias("item_set"))
        .join(prepare_lookup(item_sets_df), "item_set")
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    overlaps_df = join_on_document_key(matches_df, item_ids_df, "left")
    return overlaps_df.selectExpr(
        *KEY, "coalesce(item_ids, array()) AS item_ids", "matched_tokens"
    )


def flag_contaminated(docs: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched token count and item ids (see ``find_overlaps``)."""
    overlaps_df = find_overlaps(docs, benchmark_df).selectExpr(
        *KEY, "item_ids", "size(matched_tokens) AS n_matched"
    )
    return join_on_document_key(
        select_with_key(docs), materialize(overlaps_df), "left"
    ).selectExpr(
        "doc_id",
        "n_matched IS NOT NULL AS contaminated",
        "coalesce(n_matched, 0L) AS n_matched_tokens",
        "coalesce(item_ids, array()) AS item_ids",
    )


def remove_contaminated(docs: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Drop the documents that overlap the benchmark (see ``find_overlaps``), preserving all columns."""
    contaminated_keys_df = prepare_lookup(
        _verify_hits(_find_seed_hits(docs, benchmark_df)).select(*KEY)
    )
    return join_on_document_key(
        select_with_key(docs, row_struct()), contaminated_keys_df, "left_anti"
    ).select("row.*")
