"""Exact medians and quantiles, computed without holding a large group in memory."""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.operators.windows import SlidingWindow

# Order-preserving logarithmic buckets, eight per power of two. Fewer than 34,000 buckets cover all doubles.
_BUCKET_EXPR = (
    "int(floor(signum(value) * (log2(abs(double(value)) + 4.9E-324D) + 1075) * 8))"
)


def compute_weighted_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Return each group's ``keys``, ``size`` and exact median of ``value_col``, with frequencies in ``weight_col``.

    An even size gives the mean of the two middle values. Nulls are ignored, and an all-null group has a null
    median. ``df`` is read twice: per-bucket sums locate the median, and only the one or two buckets that contain it
    are then sorted, which avoids sorting all the values of a skewed group in one task.
    """
    values = df.selectExpr(
        *keys,
        f"{value_col} AS value",
        f"IF({value_col} IS NULL, 0, {weight_col}) AS count",
    )
    bucketed_df = values.selectExpr("*", f"{_BUCKET_EXPR} AS band")
    median_buckets = _compute_bucket_offsets(bucketed_df, keys).filter(
        "size BETWEEN 2 * below AND 2 * (below + inside)"
    )
    join_condition = " AND ".join(
        f"target.{key} <=> held.{key}" for key in (*keys, "band")
    )
    lower, upper = (
        f"min(IF(2 * last_rank {operator} size, value, NULL))"
        for operator in (">=", ">")
    )
    return (
        median_buckets.alias("target")
        .join(bucketed_df.alias("held"), expr(join_condition))
        .select("target.*", "value", "count")
        .selectExpr("*", _last_rank(keys))
        .groupBy(*keys, "size")
        .agg(expr(f"{lower} / 2 + {upper} / 2 AS {output_col}"))
    )


def _compute_bucket_offsets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's buckets, with the value counts ``inside`` and ``below`` each and the group's ``size``."""
    frame = (
        f"PARTITION BY {', '.join(keys)} ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    bucket_counts = counts.groupBy(*keys, "band").agg(expr("sum(count) AS inside"))
    return bucket_counts.selectExpr(
        "*",
        f"sum(inside) OVER ({frame} AND CURRENT ROW) - inside AS below",
        f"sum(inside) OVER ({frame} AND UNBOUNDED FOLLOWING) AS size",
    )


def _last_rank(keys: Sequence[str]) -> str:
    """Return SQL for the highest rank that a weighted row covers in its group, sorting only within its bucket."""
    frame = (
        f"PARTITION BY {', '.join(keys)}, band ORDER BY value ROWS UNBOUNDED PRECEDING"
    )
    return f"below + sum(count) OVER ({frame}) AS last_rank"


def lower_rank(quantile: float, size: str) -> str:
    """Return SQL for the 1-based rank ``floor(1 + quantile * (size - 1))``, using integer arithmetic."""
    fraction = Fraction(str(quantile))
    return f"(1 + ({size} - 1L) * {fraction.numerator} div {fraction.denominator})"


def upper_rank(quantile: float, size: str) -> str:
    """Return SQL for the rank after ``lower_rank``, capped at ``size``."""
    return f"least({lower_rank(quantile, size)} + 1, {size})"


_RANKS = (lower_rank, upper_rank)


def _interpolate(quantile: float, size: str, lower: str, upper: str) -> str:
    fraction = Fraction(str(quantile))
    upper_weight = f"({size} - 1L) * {fraction.numerator} % {fraction.denominator} / {fraction.denominator}"
    return f"{lower} + ({upper} - {lower}) * ({upper_weight})"


def compute_sliding_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per ``keys`` and ``window_no``, one column per quantile.

    ``df`` holds the keys, a ``slot`` and a finite ``value``. It is read twice, so it should be materialised.
    Counts per slot and bucket locate the bucket of each target rank. Only that bucket's distinct values and their
    counts are then joined to the window and sorted; the sort can spill, and no values are collected into an array.
    """
    bucketed_df = df.selectExpr(*keys, "slot", f"{_BUCKET_EXPR} AS band", "value")
    target_buckets = _find_quantile_buckets(
        bucketed_df, keys, window, quantiles.values()
    )
    # Bin the slots for the range join. Bins are one window long, so a window overlaps at most two.
    bins_expr = f"sequence(floor(window_no / {window.slots}) - 1, floor((window_no - 1) / {window.slots}))"
    target_buckets = target_buckets.selectExpr(
        "*", f"explode({bins_expr}) AS stretch"
    ).alias("target")
    value_counts = (
        bucketed_df.groupBy(*keys, "slot", "band", "value").count().alias("held")
    )
    join_conditions = [f"target.{key} <=> held.{key}" for key in keys] + [
        "target.band = held.band",
        f"stretch = floor(slot / {window.slots})",
        f"window_no - slot BETWEEN 1 AND {window.slots}",
    ]
    partition_keys = ["window_no", *keys]
    ranked_df = (
        target_buckets.join(value_counts, expr(" AND ".join(join_conditions)))
        .select(
            *(f"target.{name}" for name in (*partition_keys, "band")),
            "size",
            "below",
            "value",
            "count",
        )
        .repartition(*partition_keys)
        .selectExpr("*", _last_rank(partition_keys))
    )
    quantile_cols = []
    for name, quantile in quantiles.items():
        lower, upper = (
            f"min(IF(last_rank >= {rank_fn(quantile, 'size')}, value, NULL))"
            for rank_fn in _RANKS
        )
        quantile_cols.append(
            expr(f"{_interpolate(quantile, 'size', lower, upper)} AS {name}")
        )
    return (
        ranked_df.groupBy(*partition_keys, "size")
        .agg(*quantile_cols)
        .select(*keys, "window_no", *quantiles)
    )


def _find_quantile_buckets(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    quantiles: Iterable[float],
) -> DataFrame:
    """Return each window's buckets that contain a quantile's lower or upper rank, with ``size`` and offset ``below``."""
    partition_keys = ["window_no", *keys]
    counts = window.spread(
        bucketed_df.groupBy(*keys, "slot", "band").count()
    ).repartition(*partition_keys)
    ranks = [rank_fn(quantile, "size") for quantile in quantiles for rank_fn in _RANKS]
    return _compute_bucket_offsets(counts, partition_keys).filter(
        " OR ".join(f"{rank} - below BETWEEN 1 AND inside" for rank in ranks)
    )
