"""Predefined corpus queries. Each takes a directory containing ``documents.parquet`` and any other tables it uses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    substring_dedup,
    suffix_dedup,
    url_filter,
    warc,
)
from tripmart.llm.additive_model import AdditiveModel
from tripmart.sources.scratch import create_temp_folder

MIN_QUALITY_SCORE = 0.7
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_N_REMOVED = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and quality rule result. Short or mostly repeated texts always fail."""
    return (
        quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents"))
        .withColumn(
            "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
        )
        .selectExpr(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                "base_failed",
            ),
            "passed AND NOT base_failed AS kept",
            "quality_probability",
            "array_join(objections, ',') AS objections",
        )
    )


def fit_language_mixture(docs: DataFrame) -> mixing.Mixture:
    """Fit sampling rates that rebalance ``docs`` to ``LANGUAGE_WEIGHTS``, training on rows that have a ``lang``."""
    return mixing.fit_mixture(
        docs, docs.selectExpr("text", "lang AS domain"), LANGUAGE_WEIGHTS
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, and its sampling rate and copy count for ``LANGUAGE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = mixing.build_sampling_plan(docs, fit_language_mixture(docs))
    posterior_cols = (
        F.col("posterior")[language].alias(f"posterior_{language}")
        for language in LANGUAGE_WEIGHTS
    )
    return plan_df.select("row.doc_id", "n_tokens", "rate", "copies", *posterior_cols)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` passage, and count the matched tokens and benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = decontamination.flag_contaminated(docs, benchmark)
    return flagged_df.selectExpr(
        "doc_id",
        "contaminated",
        "n_matched_tokens",
        "bigint(size(item_ids)) AS n_items",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using two-word shingles. The smallest id identifies each group and is marked as kept."""
    groups = near_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, returning each document's removal counts and output digest."""
    return suffix_dedup.remove_earlier_strings(
        read_table(spark, data_dir, "documents"), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        _N_REMOVED,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Fit the quality classifier on ``labels``, holding out a quarter of the document ids."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_classifier.fit_quality_model(docs, labels.filter(~_is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag. Null ids are never held out."""
    score = quality_classifier.quality_score(quality_model(spark, data_dir))
    return (
        read_table(spark, data_dir, "documents")
        .select(
            "doc_id",
            F.coalesce(_is_held_out(), F.lit(False)).alias("held_out"),
            score.alias("score"),
        )
        .withColumn("predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int"))
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line chunks, returning each document's remaining text and removal counts."""
    return line_dedup.remove_repeated_chunks(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "row.doc_id",
        "n_removed_chunks",
        "coalesce(octet_length(row.text) - octet_length(text), 0L) AS n_removed_bytes",
        "text",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each row of ``pages``. URLs that match no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("verdict", "host", "path")
    )
    verdicts_df = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT row_number() OVER () AS n, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC) = 1
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated 35-word windows, returning each document's removal count and output digest."""
    return substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), length=35
    ).selectExpr("doc_id", "n_words", _N_REMOVED, "sha2(kept, 256) AS kept_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` as WARC files to the shared temp folder, read them back, and return the page index."""
    archive_dir = f"{create_temp_folder(spark, 'archive')}/pages"
    warc.write_pages(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1_000
    )
    return warc.build_page_index(
        warc.assemble_captures(warc.read_records(spark, archive_dir).drop("payload"))
    ).drop("url")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
), judged AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id AS revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisit, 'revisit', 'response') AS record_type,
       if(revisit, last_id, NULL) AS refers_to
FROM judged
"""
