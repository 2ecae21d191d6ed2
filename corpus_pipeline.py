"""Build a training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Every stage but the last returns the columns of ``docs``, including extra columns with any name. Nulls in
columns other than ``text`` are passed through, long texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_dedup,
    quality_classifier,
    queries,
)
from tripmart.llm.corpus import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Null text is scored as empty; duplicate rows score the same."""
    return quality_classifier.remove_low_quality(
        docs, queries.quality_model(spark, sf_dir), queries.MIN_QUALITY_SCORE
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen chunks of lines, drop documents that become empty, and recompute ``n_chars``.

    Texts that were already null or empty are kept. Duplicate rows are not deduplicated against each other.
    """
    deduped_df = line_dedup.without_repeated_chunks(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate group and drop duplicate rows. Texts with no words are all kept."""
    return near_dedup.without_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage, including their duplicate rows. Null and short texts are kept."""
    return decontamination.remove_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the language weights, numbering each document's copies in ``copy``.

    Documents without a ``lang`` are still classified. Texts that are null or have no words add no tokens and are dropped.
    """
    return mixing.resample_documents(docs, queries.fit_language_mixture(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
