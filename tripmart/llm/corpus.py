"""Document keys and materialization helpers shared by the corpus operators.

A document is a row with ``doc_id`` and ``text``. Ids may be null or duplicated, so results use a composite key of the
id and a hash of the text. Rows with the same key are *duplicate rows* and always get the same results.
Where order matters, documents are sorted by id (nulls last), with ties broken by the text hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.session import setting_changed
from tripmart.sources.scratch import materialise

KEY = ("doc_id", "text_hash")
KEY_FIELDS = "doc_id bigint, text_hash bigint"


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key followed by ``columns``."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), *columns
    )


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def first_document_key(*tiebreak_cols: str) -> Column:
    """Return an aggregate that selects the key of a group's first document, with its smallest ``tiebreak_cols``."""
    return F.min(
        F.struct(F.isnull("doc_id").alias("unnumbered"), *KEY, *tiebreak_cols)
    ).dropFields("unnumbered")


def join_on_document_key(
    left_df: DataFrame, right_df: DataFrame, how: str
) -> DataFrame:
    """Join on the document key (null-safe on ``doc_id``), keeping only the left side's key columns."""
    renamed_df = right_df.withColumnsRenamed(
        {"doc_id": "found_id", "text_hash": "found_hash"}
    )
    joined_df = left_df.join(
        renamed_df, F.expr("doc_id <=> found_id AND text_hash = found_hash"), how
    )
    return joined_df.drop("found_id", "found_hash")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss.

    Skew join optimization is forced even if it adds a shuffle, and shuffle files are cleaned up afterwards.
    """
    spark = df.sparkSession
    with (
        setting_changed(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"),
        setting_changed(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        return materialise(df)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for a join with a larger table: a broadcast join if it is small, a shuffle join otherwise."""
    return broadcast_if_small(materialize(df), max_rows=500_000)
