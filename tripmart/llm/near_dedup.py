"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every text (see ``setsketch``). Documents with identical shingle sets collapse into one *node*.
2. Bucket nodes by LSH band. Each bucket's *pivot* is the member whose shared buckets have the largest total size.
   Buckets with the same pivot form a *neighbourhood*, so a group of near-duplicates is shuffled once rather than once
   per band.
3. Split neighbourhoods into *tiles* of bounded size, replicating the pivot to each. A tile takes pairs that share a
   band and aren't connected yet, filters them by a likelihood estimate, verifies the rest on their full shingle sets,
   and returns one link per member. A group of near-duplicates of any size needs one comparison per member.
4. In a split neighbourhood, compare members not connected to the pivot against all other members, unless too many of
   their shingles are unique to them. Only this step is superlinear, and candidates are never capped.
5. Compute the connected components of the links.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.blocks import (
    GOLDEN_RATIO,
    Texts,
    Words,
    counts_to_offsets,
    run_start_mask,
    iter_blocks,
    iter_grouped_blocks,
    mix64,
    concat_ranges,
)
from tripmart.llm.components import connected_components
from tripmart.llm.corpus import (
    KEY,
    KEY_FIELDS,
    first_document_key,
    join_on_document_key,
    select_with_key,
    prepare_lookup,
    materialize,
    row_struct,
)
from tripmart.llm.setsketch import (
    BAND_WIDTH,
    BANDS,
    REGISTER_TYPE,
    REGISTERS,
    JointEstimate,
    sketch,
)

TILE_BYTES = 2**22

# Minimum size counted for a text, so that the number of members per tile is also bounded.
_MIN_MEMBER_BYTES = 2**12
_BAND_WEIGHTS = mix64(np.arange(1, BAND_WIDTH + 1, dtype=np.uint64))


def _shingle_sets(
    words: Words, codes: np.ndarray, size: int, extend: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as one flat array, and the shingle count per text.

    ``extend`` returns the code of a shingle with one more word. A short text's single shingle is padded with code 0.
    """
    n_words = words.counts()
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    text_ends = np.repeat(words.bounds[1:], counts)
    shingles = codes[starts]
    for offset in range(1, size):
        shingles = extend(
            shingles,
            codes.take(starts + offset, mode="clip") * (starts + offset < text_ends),
        )
    bounds = counts_to_offsets(counts).tolist()
    for start, end in zip(bounds, bounds[1:]):
        shingles[start:end].sort()
    text_indices = np.repeat(np.arange(len(counts)), counts)
    is_distinct = run_start_mask(shingles) | run_start_mask(text_indices)
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(counts)
    )


def _hashed_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return _shingle_sets(
        words,
        words.codes(),
        size,
        lambda shingle, word: mix64(shingle * GOLDEN_RATIO + word),
    )


def _exact_shingle_sets(
    texts: pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    def extend(shingle: np.ndarray, word: np.ndarray) -> np.ndarray:
        return np.unique(shingle << 32 | word, return_inverse=True)[1]

    words = Words.of(pc.ascii_lower(texts))
    return _shingle_sets(words, words.exact_codes().astype(np.int64), size, extend)


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, min_row_bytes=2**11, block_bytes=2**18):
        shingles, counts = _hashed_shingle_sets(block["text"], size)
        registers = sketch(
            shingles, np.repeat(np.arange(len(block)), counts), len(block)
        )
        digests = [
            hashlib.sha256(shingle_set).digest()[:16]
            for shingle_set in np.split(shingles, np.cumsum(counts)[:-1])
        ]
        columns = {
            "n_shingles": counts,
            "digest": digests,
            "registers": [row.tobytes() for row in registers],
        }
        yield pa.record_batch({name: block[name] for name in KEY} | columns)


def _find_candidate_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return distinct (``pivot``, ``node``) pairs. Any two nodes that share a band also share a pivot."""
    band_bytes = BAND_WIDTH * REGISTER_TYPE.itemsize
    bucket_exprs = (
        f"xxhash64({band}, substring(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(BANDS)
    )
    bands = nodes.selectExpr(
        "node", f"explode(array({', '.join(bucket_exprs)})) AS bucket"
    )
    collisions = materialize(
        bands.join(
            prepare_lookup(bands.groupBy("bucket").count().filter("count > 1")),
            "bucket",
        )
    )
    collision_counts = collisions.groupBy("node").agg(F.sum("count").alias("mates"))
    pivots = (
        collisions.join(collision_counts, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("mates", "node")).node.alias("pivot"))
    )
    return (
        collisions.join(materialize(pivots), "bucket")
        .select("pivot", "node")
        .distinct()
    )


class _TileLinker:
    """Links near-duplicate members within each tile of a block."""

    def __init__(self, block: pa.Table, size: int, min_percent: int) -> None:
        self._min_percent = min_percent
        self._registers = (
            Texts.of(block["registers"]).data.view(REGISTER_TYPE).reshape(-1, REGISTERS)
        )
        self._bands = self._registers.reshape(-1, BANDS, BAND_WIDTH) @ _BAND_WEIGHTS
        self._shingles, self._sizes = _exact_shingle_sets(block["text"], size)
        self._bounds = counts_to_offsets(self._sizes)
        self._present = np.zeros(self._shingles.max() + 1, dtype=bool)

    def _candidates(self, member: int, candidates: np.ndarray) -> np.ndarray:
        size = self._sizes[member]
        sizes = self._sizes[candidates]
        candidates = candidates[
            100 * np.minimum(size, sizes) >= self._min_percent * np.maximum(size, sizes)
        ]
        candidates = candidates[
            (self._bands[candidates] == self._bands[member]).any(axis=1)
        ]
        if not len(candidates):
            return candidates
        estimate = JointEstimate(
            self._registers[member],
            size,
            self._registers[candidates],
            self._sizes[candidates],
        )
        return candidates[estimate.may_reach(self._min_percent / 100)]

    def _verified(self, member: int, candidates: np.ndarray) -> np.ndarray:
        member_shingles = self._shingles[
            self._bounds[member] : self._bounds[member + 1]
        ]
        sizes = self._sizes[candidates]
        self._present[member_shingles] = True
        hits = self._present[
            self._shingles[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._present[member_shingles] = False
        n_shared = np.add.reduceat(hits, counts_to_offsets(sizes)[:-1], dtype=np.int64)
        return candidates[
            100 * n_shared
            >= self._min_percent * (len(member_shingles) + sizes - n_shared)
        ]

    def roots(self, start: int, end: int) -> np.ndarray:
        """Return the lowest connected row index for each member of the tile in rows ``[start, end)``."""
        roots = np.arange(start, end)
        for member in range(start, end - 1):
            unconnected = (
                member
                + 1
                + np.flatnonzero(roots[member + 1 - start :] != roots[member - start])
            )
            if len(unconnected) and len(
                candidates := self._candidates(member, unconnected)
            ):
                roots_to_merge = roots[
                    np.append(self._verified(member, candidates), member) - start
                ]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return roots


def _link_blocks(
    batches: Iterator[pa.RecordBatch], size: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_grouped_blocks(batches, "tile", "text", 2**18):
        linker, nodes = _TileLinker(block, size, min_percent), block["node"].to_numpy()
        starts = np.flatnonzero(run_start_mask(block["tile"].to_numpy()))
        roots = np.concatenate(
            [
                linker.roots(start, end)
                for start, end in zip(starts, [*starts[1:], len(block)])
            ]
        )
        yield pa.record_batch(
            {"pivot": block["pivot"].to_numpy(), "node": nodes, "root": nodes[roots]}
        )


def _link_within_tiles(
    members: DataFrame, tiles: Column, size: int, min_percent: int
) -> DataFrame:
    """Replicate each member to its ``tiles`` and return its ``root`` in each, which is the pivot if connected to it."""
    return (
        members.withColumn("tile", F.explode(tiles))
        .select(
            F.xxhash64("pivot", "tile").alias("tile"),
            "pivot",
            "node",
            "registers",
            "text",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", F.col("node") != F.col("pivot"), "node")
        .mapInArrow(
            partial(_link_blocks, size=size, min_percent=min_percent),
            "pivot bigint, node bigint, root bigint",
        )
    )


def _number_of_parts(part_bytes: int, condition: str = "true") -> Column:
    """Build an aggregate for the number of parts the matching members need. An oversized text counts as one part."""
    clamped_bytes = f"least(greatest(n_bytes, {_MIN_MEMBER_BYTES}), {part_bytes})"
    return F.expr(f"ceil(sum(if({condition}, {clamped_bytes}, 0)) / {part_bytes})")


def _emit_shingles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        shingles, counts = _hashed_shingle_sets(block["text"], size)
        keys = {
            name: np.repeat(block[name].to_numpy(), counts)
            for name in ("pivot", "node")
        }
        yield pa.record_batch(keys | {"shingle": shingles.view(np.int64)})


def _prune_unmatchable_members(
    members: DataFrame, size: int, min_percent: int
) -> DataFrame:
    """Drop members that share too few shingles with their entire neighbourhood to meet the similarity threshold."""
    unique_counts = (
        members.select("pivot", "node", "text")
        .mapInArrow(
            partial(_emit_shingles, size=size),
            "pivot bigint, node bigint, shingle bigint",
        )
        .groupBy("pivot", "shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("pivot", "node")
        .agg(F.count("*").alias("n_private"))
    )
    can_match = (
        f"100 * (n_shingles - coalesce(n_private, 0)) >= {min_percent} * n_shingles"
    )
    return members.join(unique_counts, ["pivot", "node"], "left").filter(can_match)


def _link_unmatched_members(
    members: DataFrame, size: int, min_percent: int, tile_bytes: int
) -> DataFrame:
    """Hash-partition unmatched and matched members separately, then compare each unmatched part with all parts."""
    members = materialize(_prune_unmatchable_members(members, size, min_percent))
    part_counts = members.groupBy("pivot").agg(
        _number_of_parts(tile_bytes // 2, "stray").alias("stray_parts"),
        F.greatest(_number_of_parts(tile_bytes // 2, "NOT stray"), F.lit(1)).alias(
            "other_parts"
        ),
    )
    part_id = F.expr(
        "if(stray, pmod(xxhash64(node), stray_parts), stray_parts + pmod(xxhash64(node), other_parts))"
    )
    paired_parts = (
        "array_remove(sequence(0L, stray_parts + if(stray, other_parts, 0) - 1), part)"
    )
    tiles = F.expr(
        f"transform({paired_parts}, partner -> array(least(part, partner), greatest(part, partner)))"
    )
    partitioned = members.join(
        prepare_lookup(part_counts.filter("stray_parts > 0")), "pivot"
    ).withColumn("part", part_id)
    return _link_within_tiles(partitioned, tiles, size, min_percent)


def _links(
    members: DataFrame, size: int, min_percent: int, tile_bytes: int
) -> DataFrame:
    """Return (``node``, ``root``) links that yield the same connected components as all verified pairs would."""
    split_pivots = prepare_lookup(
        members.groupBy("pivot")
        .agg(_number_of_parts(tile_bytes).alias("parts"))
        .filter("parts > 1")
    )
    tiles = F.expr(
        "if(node = pivot, sequence(0L, parts - 1), array(pmod(xxhash64(node), parts)))"
    )
    links = materialize(
        _link_within_tiles(
            members.join(split_pivots, "pivot", "left").fillna({"parts": 1}),
            tiles,
            size,
            min_percent,
        )
    )

    unmatched = materialize(
        links.filter("root != pivot").join(split_pivots, "pivot", "left_semi")
    )
    if not unmatched.isEmpty():
        unresolved = members.join(
            prepare_lookup(unmatched.select("pivot").distinct()), "pivot", "left_semi"
        )
        flagged = unresolved.join(unmatched, ["pivot", "node"], "left").withColumn(
            "stray", F.isnotnull("root")
        )
        links = links.unionByName(
            _link_unmatched_members(flagged, size, min_percent, tile_bytes)
        )
    return links.select("node", "root")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each row's key (see ``corpus``), its ``n_shingles``, and the key of the ``first`` document in its group.

    Texts are ASCII-lowercased and split on ASCII whitespace; a text with fewer than ``shingle_words`` words is one
    shingle. Documents are linked if their Jaccard similarity is at least ``min_percent``, and groups are the connected
    components. Links have no false positives. The false negative rate at exactly 80% is about four in a million, and
    the LSH bands don't suit much lower thresholds. ``tile_bytes`` bounds task memory and doesn't affect the result.

    Null texts and texts with no words have no shingles and form singleton groups. Rows that share an id are separate
    documents, and every row is returned. Other columns are ignored. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need a word or more, and the similarity must be from 1 to 100 percent"
        )
    texts = select_with_key(docs, "text")
    sketch_schema = f"{KEY_FIELDS}, n_shingles bigint, digest binary, registers binary"
    sketches = materialize(
        texts.mapInArrow(partial(_sketch_texts, size=shingle_words), sketch_schema)
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_document_key("n_shingles", "registers").alias("first"))
        .select(F.monotonically_increasing_id().alias("node"), "digest", "first.*")
    )

    neighbours = materialize(
        _find_candidate_neighbourhoods(nodes).join(nodes.drop("digest"), "node")
    )
    candidate_texts = join_on_document_key(
        texts, prepare_lookup(neighbours.select(*KEY).distinct()), "left_semi"
    ).dropDuplicates(list(KEY))
    members = materialize(
        join_on_document_key(neighbours, candidate_texts, "inner").withColumn(
            "n_bytes", F.octet_length("text")
        )
    )
    roots = connected_components(
        _links(members, shingle_words, min_percent, tile_bytes)
    )

    nodes_with_roots = materialize(
        nodes.join(roots, "node", "left").selectExpr(
            "digest", *KEY, "coalesce(root, node) AS root"
        )
    )
    canonical_keys = materialize(
        nodes_with_roots.groupBy("root").agg(first_document_key().alias("first"))
    )
    groups = materialize(
        nodes_with_roots.join(canonical_keys, "root").select("digest", "first")
    )
    return sketches.join(groups, "digest", "left").select(
        *KEY, "n_shingles", F.coalesce("first", F.struct(*KEY)).alias("first")
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one copy of the first document in each group from ``find_near_duplicate_groups``, with all columns."""
    duplicate_keys = materialize(
        find_near_duplicate_groups(docs, shingle_words, min_percent)
        .groupBy(*KEY, (F.col("first") == F.struct(*KEY)).alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
    )
    rows = select_with_key(docs, row_struct())
    unique_rows = join_on_document_key(
        rows, prepare_lookup(duplicate_keys.select(*KEY)), "left_anti"
    )
    canonical_copies = join_on_document_key(
        rows,
        prepare_lookup(duplicate_keys.filter("is_first").select(*KEY)),
        "left_semi",
    )
    return unique_rows.unionByName(canonical_copies.dropDuplicates(list(KEY))).select(
        "row.*"
    )
