"""Resample a corpus to match target domain weights, with soft assignment of documents to domains.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the domains. A document
sampled ``rate`` times contributes ``rate * tokens * posterior`` tokens to each domain. Projected gradient descent
finds non-negative rates that minimise the squared error between these totals and the targets.

A document's gradient is the dot product of its posterior and the domain residuals, so the residual history is the
entire optimiser state. Each step is one aggregation returning a value per domain; rates are never stored or shuffled.
"""

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.blocks import Words, iter_blocks
from tripmart.llm.corpus import select_with_key, materialize, row_struct

MAX_DOMAINS = 64

_HASH_BITS = 16
_SMOOTHING = 0.1
# The fraction of total tokens by which a domain may miss its target without triggering a warning.
_NEGLIGIBLE_ERROR = 1e-3


def _word_buckets(words: Words) -> np.ndarray:
    return (words.codes() >> (64 - _HASH_BITS)).view(np.int64)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words.

    Words aren't independent, so a text's log-likelihood is scaled to count as at most ``evidence`` average words.
    A long text split evenly between two domains therefore keeps its membership in both.
    """

    domains: tuple[str, ...]
    priors: np.ndarray
    log_likelihoods: np.ndarray
    evidence: float

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_tokens`` (words split on ASCII whitespace) and its ``posterior`` per domain."""
        words = Words.of(texts)
        buckets = _word_buckets(words)
        text_indices = words.owners()
        counts = words.counts()
        scores = np.column_stack(
            [
                np.bincount(text_indices, log_probs[buckets], len(texts))
                for log_probs in self.log_likelihoods
            ]
        )
        scores = scores * (self.evidence / np.maximum(counts, self.evidence))[:, None]
        scores = np.where(self.priors > 0, scores, scores.min(axis=1, keepdims=True))
        weights = self.priors * np.exp(scores - scores.max(axis=1, keepdims=True))
        posteriors = weights / np.maximum(
            weights.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )
        posterior_lists = pa.FixedSizeListArray.from_arrays(
            posteriors.ravel(), len(self.domains)
        ).cast(pa.list_(pa.float64()))
        return pa.StructArray.from_arrays(
            [pa.array(counts), posterior_lists], ["n_tokens", "posterior"]
        )


def _predict_membership(classifier: DomainClassifier) -> Column:
    @F.arrow_udf("struct<n_tokens: bigint, posterior: array<double>>")
    def classify(texts: pa.Array) -> pa.Array:
        blocks = iter_blocks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [classifier.classify(block["text"]) for block in blocks]
        )

    return classify("text").alias("membership")


def _count_words(
    batches: Iterator[pa.RecordBatch], n_domains: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_domains << _HASH_BITS, np.int64)
    for block in iter_blocks(batches):
        words = Words.of(block["text"])
        np.add.at(
            counts,
            block["domain"].to_numpy()[words.owners()] << _HASH_BITS
            | _word_buckets(words),
            1,
        )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "words": counts[cells]})


def fit_domain_classifier(
    labelled: DataFrame, domains: tuple[str, ...], evidence: float = 5.0
) -> DomainClassifier:
    """Fit the classifier on all rows of ``labelled`` (``text``, ``domain``) using a fixed-size word count table.

    Rows with an unknown or null domain are ignored. A domain with no labelled words gets posterior 0 in every document.
    """
    if not 0 < len(domains) <= MAX_DOMAINS:
        raise ValueError(f"there must be between 1 and {MAX_DOMAINS} domains")
    domain_index = (
        F.array_position(F.lit(list(domains)), F.col("domain").cast("string")) - 1
    )
    cell_counts = (
        labelled.select("text", domain_index.alias("domain"))
        .filter("domain >= 0")
        .mapInArrow(
            partial(_count_words, n_domains=len(domains)), "cell bigint, words bigint"
        )
        .groupBy("cell")
        .agg(F.sum("words").alias("words"))
        .toArrow()
    )
    counts = np.zeros((len(domains), 1 << _HASH_BITS))
    counts.reshape(-1)[cell_counts["cell"].to_numpy()] = cell_counts["words"].to_numpy()
    totals = counts.sum(axis=1)
    log_likelihoods = np.log(
        (counts + _SMOOTHING) / (totals[:, None] + _SMOOTHING * counts.shape[1])
    )
    return DomainClassifier(
        domains,
        totals / max(totals.sum(), 1),
        log_likelihoods.astype(np.float32),
        evidence,
    )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as gradient descent steps, and the expected token count per domain."""

    classifier: DomainClassifier
    first_rate: float
    max_rate: float
    steps: tuple[tuple[float, ...], ...] = ()
    expected_tokens: tuple[float, ...] = ()

    def rate(self) -> Column:
        """Compute a row's rate from ``n_tokens`` and ``posterior`` by replaying each step, clipped to the bounds."""
        steps_sql = ", ".join(
            "array(" + ", ".join(f"{residual!r}D" for residual in step) + ")"
            for step in self.steps
        )
        gradient_sql = "aggregate(zip_with(posterior, step, (share, residual) -> share * residual), 0D, (a, b) -> a + b)"
        update_sql = f"(rate, step) -> least(greatest(rate - {gradient_sql}, 0D), double('{self.max_rate!r}'))"
        rate_sql = f"aggregate(cast(array({steps_sql}) AS array<array<double>>), {self.first_rate!r}D, {update_sql})"
        return F.expr(f"if(n_tokens > 0, {rate_sql}, 0D)")


def fit_mixture(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = np.inf,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit non-negative sampling rates that give each domain its weighted share of ``total_tokens``.

    ``total_tokens`` defaults to the corpus size. All documents start at the same rate. Each domain's squared error is
    normalised by its token count in the corpus, which makes a step size of 1 safe. The descent stops when no domain
    changes by more than ``tolerance`` of the total. Without labelled words, every document keeps the initial rate.

    A rare domain is upsampled as much as its weight requires, unless ``max_rate`` is set. If ``expected_tokens`` miss
    a target, e.g. for a domain absent from the corpus, a ``RuntimeWarning`` reports the difference.
    """
    if (
        min(weights.values(), default=-1) < 0
        or not sum(weights.values()) > 0
        or not max_rate > 0
    ):
        raise ValueError(
            "weights must not be negative or all zero, and the largest rate must be positive"
        )
    classifier = fit_domain_classifier(labelled, tuple(weights))
    memberships = materialize(
        docs.select(_predict_membership(classifier)).select("membership.*")
    )

    def sum_domain_tokens(rate: Column) -> np.ndarray:
        sum_exprs = (
            f"coalesce(sum(tokens * posterior[{domain}]), 0D)"
            for domain in range(len(weights))
        )
        weighted_tokens = memberships.select(
            (rate * F.col("n_tokens")).alias("tokens"), "posterior"
        )
        return np.array(tuple(weighted_tokens.selectExpr(*sum_exprs).first()))

    available = sum_domain_tokens(F.lit(1.0))
    corpus_tokens = memberships.agg(F.sum("n_tokens")).first()[0] or 0
    budget = corpus_tokens if total_tokens is None else total_tokens
    targets = budget * np.array(list(weights.values())) / sum(weights.values())
    mixture = Mixture(
        classifier,
        float(min(budget / max(corpus_tokens, 1), max_rate)),
        float(max_rate),
    )
    expected = mixture.first_rate * available
    for _ in range(max_steps):
        residuals = np.divide(
            expected - targets,
            available,
            out=np.zeros(len(weights)),
            where=available > 0,
        )
        mixture = replace(mixture, steps=(*mixture.steps, tuple(residuals.tolist())))
        previous, expected = expected, sum_domain_tokens(mixture.rate())
        if np.abs(expected - previous).max() <= tolerance * budget:
            break
    missed_targets = [
        f"{domain} gets {tokens:.0f} tokens instead of {target:.0f}"
        for domain, tokens, target in zip(weights, expected, targets, strict=True)
        if abs(tokens - target) > _NEGLIGIBLE_ERROR * budget
    ]
    if missed_targets:
        warnings.warn(
            f"the mixture misses its weights: {', '.join(missed_targets)}",
            RuntimeWarning,
            stacklevel=2,
        )
    return replace(mixture, expected_tokens=tuple(expected.tolist()))


def build_sampling_plan(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each ``row`` as a struct with its ``n_tokens``, ``posterior`` by domain, ``rate`` and ``copies``.

    ``copies`` is the rate stochastically rounded using a hash of the id, text and ``seed``, so reruns and duplicate
    rows get the same count. Null texts and texts with no words have rate 0. Empty input produces empty output.
    """
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 11) / 2**53
    )
    return (
        select_with_key(docs, row_struct(), _predict_membership(mixture.classifier))
        .select("row", uniform_draw.alias("chance"), "membership.*")
        .withColumn("rate", mixture.rate())
        .withColumn(
            "posterior",
            F.map_from_arrays(F.lit(list(mixture.classifier.domains)), "posterior"),
        )
        .withColumn("copies", F.floor(F.col("rate") + F.col("chance")))
        .drop("chance")
    )


def resample_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Replicate rows per ``build_sampling_plan``, adding or replacing a zero-based ``copy`` index column."""
    plan = build_sampling_plan(docs.drop("copy"), mixture, seed)
    return plan.selectExpr(
        "row.*", "explode(slice(sequence(0L, copies), 1, int(copies))) AS copy"
    )
