"""URL allowlists and blocklists, matched by hash prefix using only Spark's built-in functions.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are equi-joined to the
rules on the leading bytes of their SHA-256, so a list of millions of rules costs no more per URL than a short one.
Matches are then verified against the full digests, and the longest rule takes precedence.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import prepare_lookup

MAX_RULE_LENGTH = 4_096

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of a host and path. The ``?`` separator is unambiguous because no URL host contains one."""
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _compile_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    is_valid = F.col("verdict").isin("allow", "block") & (
        F.length(rule) <= MAX_RULE_LENGTH
    )
    error_msg = F.concat(
        F.lit(
            f"a rule must allow or block, and have at most {MAX_RULE_LENGTH} characters: "
        ),
        rule,
    )
    return (
        rules.filter(F.length("host") > 0)
        .groupBy(
            _digest(host, path).alias("rule_digest"),
            rule.alias("rule"),
            F.size(F.split(host, r"\.")).alias("n_labels"),
            F.length(path).alias("path_length"),
        )
        .agg(
            F.max(
                F.when(is_valid, F.col("verdict")).otherwise(F.raise_error(error_msg))
            ).alias("verdict")
        )
    )


def _expression_digests(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Hash each of a URL's (host suffix, path prefix) pairs, for the label counts and path lengths used by rules."""
    host, path = F.col("host"), F.col("path")
    labels = F.split(host, r"\.")
    counts = F.filter(
        F.lit(label_counts).cast("array<int>"), lambda count: count <= F.size(labels)
    )
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )
    suffixes = F.transform(
        counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
    )
    return F.flatten(
        F.transform(
            suffixes,
            lambda suffix: F.transform(
                lengths, lambda length: _digest(suffix, F.left(path, length))
            ),
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``pages`` with the ``host`` and ``path`` of each ``url``, its matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues
    up to ``?`` or ``#``. ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties go to block
    over allow, then to the last rule in code point order. If none matches, ``rule`` is null and the verdict is
    ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Rules without a host are
    ignored, and a null rule path matches every path. Each input row is returned once, including duplicates, and
    existing columns with these four names are overwritten. Either table may be empty.
    """
    compiled_rules = prepare_lookup(_compile_rules(rules))
    label_counts, path_lengths = compiled_rules.agg(
        F.collect_set("n_labels"), F.collect_set("path_length")
    ).first()

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_df = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    digests_df = (
        parsed_df.select("host", "path")
        .distinct()
        .withColumn(
            "digest",
            F.explode(_expression_digests(sorted(label_counts), sorted(path_lengths))),
        )
    )
    same_prefix = F.substring("digest", 1, prefix_bytes) == F.substring(
        "rule_digest", 1, prefix_bytes
    )
    verified_match = F.when(
        F.col("digest") == F.col("rule_digest"),
        F.struct(F.length("rule"), "verdict", "rule"),
    )
    best_matches_df = (
        digests_df.join(compiled_rules, same_prefix)
        .groupBy("host", "path")
        .agg(F.max(verified_match).alias("winner"))
        .filter(F.isnotnull("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    verdicts_df = parsed_df.join(
        prepare_lookup(best_matches_df), ["host", "path"], "left"
    )
    return verdicts_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
