"""Large-star/small-star connected components (Kiveris et al., "Connected components in MapReduce and beyond")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import materialize


def _find_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(high AS node, 1 AS up), struct(low AS node, 0 AS up)))"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("up").alias("up"), F.count("*").alias("links")
    )
    return degrees_df.filter("up > 0 AND links > 1").count() == 0


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in an edge list (two integer columns) to its component's smallest node, ``root``.

    The neighbors of a high-degree node are never collected: minima are aggregated and joined back, and Spark splits
    the skewed side of that join. The edge count never grows, and every step is materialized.
    """
    endpoint_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges_df = materialize(edges_df.filter("high > low").distinct())
    while not _is_star_forest(edges_df):
        parents_df = materialize(_find_parents(edges_df)).withColumnRenamed(
            "high", "low"
        )
        large_star_df = materialize(
            edges_df.join(parents_df, "low", "left").selectExpr(
                "high", "coalesce(parent, low) AS low"
            )
        )
        small_star_df = large_star_df.join(
            materialize(_find_parents(large_star_df)), "high"
        )
        edges_df = materialize(
            small_star_df.selectExpr(
                "if(low = parent, high, low) AS high", "parent AS low"
            ).distinct()
        )
    return edges_df.toDF("node", "root")
