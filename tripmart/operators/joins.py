"""Join helpers: size-checked broadcasts, bounded Bloom filters, and null-safe semi and anti joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
BLOOM_FILTER_WORDS = 2**21

_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))" for shift in (0, 6, 12)
)


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether ``df`` is within the broadcast row and byte limits. The check evaluates ``df`` once.

    The size estimate requires scalar columns, or arrays whose elements hold at most two numbers.
    """
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    length_exprs += [
        f"coalesce(32L * array_size({name}), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith("array<")
    ]
    row_size_expr = " + ".join([f"{8 * len(df.columns)}L", *length_exprs])
    row_count, size_bytes = df.selectExpr(
        "count(*)", f"coalesce(sum({row_size_expr}), 0)"
    ).first()
    return row_count <= max_rows and size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Otherwise joins shuffle and rely on Spark's skew handling."""
    return broadcast(df) if fits_broadcast(df, max_rows) else df


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``words`` 64-bit words; ``used`` holds the nonzero ones. Each key sets three bits in a word."""

    used: DataFrame
    words: int


def _fingerprint(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)}) AS fingerprint"


def _bloom_word_index(num_words: int) -> str:
    return f"pmod(shiftright(fingerprint, 18), {num_words})"


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], num_words: int = BLOOM_FILTER_WORDS
) -> BloomFilter:
    """Build a filter on ``keys`` for ``bloom_prefilter``, with at most ``num_words`` rows regardless of input size."""
    by_word = df.selectExpr(_fingerprint(keys)).groupBy(
        expr(f"{_bloom_word_index(num_words)} AS used_word")
    )
    return BloomFilter(
        by_word.agg(expr(f"bit_or({_BLOOM_BIT_MASK}) AS set_bits")), num_words
    )


def bloom_prefilter(
    df: DataFrame,
    build_side: DataFrame | BloomFilter,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Drop most rows that have no match in ``build_side`` on ``keys``, without shuffling ``df``.

    There are no false negatives, but false positives are possible, so an exact match must follow. If ``build_side``
    is a DataFrame, it is first reduced to a ``BloomFilter`` of ``num_words`` words. Only nonzero words are broadcast.
    At the default size the false positive rate is about 1% for ten million keys, and rises as the filter saturates.
    """
    if not isinstance(build_side, BloomFilter):
        build_side = build_bloom_filter(build_side, keys, num_words)
    might_contain = expr(
        f"{_bloom_word_index(build_side.words)} = used_word AND (({_BLOOM_BIT_MASK}) & ~set_bits) = 0"
    )
    hashed_df = df.selectExpr("*", _fingerprint(keys))
    return hashed_df.join(broadcast(build_side.used), might_contain, "left_semi").drop(
        "fingerprint"
    )


def _null_safe_join_condition(keys: Sequence[str]) -> str:
    return " AND ".join(f"these.{key} <=> others.{key}" for key in keys)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have a match in ``right`` on ``keys``, using null-safe equality."""
    return left.alias("these").join(
        right.alias("others"), expr(_null_safe_join_condition(keys)), "left_semi"
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have no match in ``right`` on ``keys``, using null-safe equality."""
    return left.alias("these").join(
        right.alias("others"), expr(_null_safe_join_condition(keys)), "left_anti"
    )
