"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are estimated from the corpus.

Expectation-maximisation (Dawid and Skene, 1979) estimates each rule's accuracy on good and bad documents from the
agreement between rules, without labels. Each document is then classified by its posterior probability of being good,
so a negative vote from an unreliable rule is not enough to reject it.

Bad documents are modelled as several latent classes. With a single class, the fit converges on one type of low-quality
text, and the rules that miss another type then outvote those that detect it.

Texts are scanned once, using only Spark's built-in functions.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import double
from tripmart.llm.corpus import materialize

MAX_RULES = 10


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL conditions on the output of ``compute_text_signals``."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return -1 if ``bad`` holds, else +1 if ``good`` holds, else 0 (abstain). Texts without words always get 0."""
        return F.expr(
            f"CASE WHEN n_words = 0 THEN 0 WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        )


RULES = (
    Rule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols <= 0.03 * n_words"
    ),
    Rule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters >= 0.9 * word_chars",
    ),
    Rule(
        "capitals",
        bad="n_capitals > 0.5 * n_letters",
        good="n_capitals <= 0.15 * n_letters",
    ),
    Rule(
        "exclamations",
        bad="n_exclamations > 0.2 * n_words",
        good="n_exclamations <= 0.03 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_words > 100 * (n_full_stops + 1)",
        good="n_words BETWEEN 4 * n_full_stops AND 40 * n_full_stops",
    ),
    Rule(
        "word_length",
        bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
        good="word_chars BETWEEN 4 * n_words AND 10 * n_words",
    ),
    Rule(
        "vocabulary",
        bad="n_distinct_words < least(3 * sqrt(n_words), 0.5 * n_words)",
        good="n_distinct_words >= 5 * sqrt(n_words)",
    ),
    Rule(
        "repeated_words",
        bad="n_repeat_words > 0.4 * n_words",
        good="n_repeat_words <= 0.2 * n_words",
    ),
    Rule(
        "repeated_lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines = 0 AND n_lines > 2",
    ),
)


def _count_matched_chars(pattern: str) -> str:
    return f"n_chars - length(regexp_replace(text, r'{pattern}', ''))"


def _count_occurrences(character: str) -> str:
    return f"octet_length(text) - octet_length(replace(text, '{character}'))"


def _adjacent_duplicates_sql(values: str, key_template: str) -> str:
    """Build SQL that keeps the items of a sorted array whose key, given by ``key_template``, equals a neighbour's."""
    key, prev_key, next_key = (
        key_template.format(x)
        for x in ("item", f"get({values}, i - 1)", f"get({values}, i + 1)")
    )
    return f"filter({values}, (item, i) -> {key} = {prev_key} OR {key} = {next_key})"


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` with counts computed over its full text. Null text is treated as empty.

    Words are split on ASCII whitespace, and characters are code points. Blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier one, and ``n_repeat_words`` counts words covered by a
    trigram that occurs more than once.
    """
    # Sort trigrams as packed (hash, position) integers, and compare their words only when the hashes match.
    encode_trigram = (
        "(word, i) -> shiftleft(bigint(hash(words[i], words[i + 1], word)), 32) | i"
    )
    hash_matches = _adjacent_duplicates_sql("codes", "shiftright({}, 32)")
    position = "int(code & 4294967295)"
    decode_trigram = f"code -> struct(array_join(slice(words, {position} + 1, 3), ' ') AS phrase, {position} AS at)"
    repeated = _adjacent_duplicates_sql("suspects", "{}.phrase")
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _count_matched_chars("[#*$%&|<>]+"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct(flatten(transform({repeated}, w -> array(w.at, w.at + 1, w.at + 2)))))",
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_other_chars": _count_matched_chars(r"[^\p{L}\p{M}\s]+"),
        "n_capitals": _count_matched_chars(r"\p{Lu}+"),
        "n_full_stops": _count_occurrences("."),
        "n_exclamations": _count_occurrences("!"),
    }
    return (
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
        .selectExpr(
            "*",
            "length(text) AS n_chars",
            r"array_remove(split(text, r'\s'), '') AS words",
            r"filter(split(text, '\n'), line -> line RLIKE r'\S') AS lines",
        )
        .selectExpr(
            "*",
            f"sort_array(transform(slice(words, 3, size(words)), {encode_trigram})) AS codes",
        )
        .selectExpr(
            "*", f"sort_array(transform({hash_matches}, {decode_trigram})) AS suspects"
        )
        .selectExpr(
            "doc_id",
            *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
        )
        .withColumn("n_letters", F.expr("word_chars - n_other_chars"))
        .drop("n_other_chars")
    )


@dataclass(frozen=True)
class LabelModel:
    """Class priors and, per class and rule, the fraction of non-abstaining votes that are negative.

    Class 0 represents good documents; the other classes represent different types of bad documents.
    """

    priors: np.ndarray
    objection_rates: np.ndarray

    @classmethod
    def likeliest(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Estimate the model from document counts per vote pattern and class, with additive smoothing of 0.5."""
        totals = counts.sum(axis=0) + 0.5
        return cls(
            totals / totals.sum(),
            (counts.T @ (patterns < 0) + 0.5) / (counts.T @ (patterns != 0) + 1),
        )

    def accuracies(self) -> np.ndarray:
        """Return each rule's accuracy on good and on bad documents, excluding abstentions."""
        accuracy_on_bad = (
            self.priors[1:] @ self.objection_rates[1:] / (self.priors[1:].sum() or 1)
        )
        return np.column_stack((1 - self.objection_rates[0], accuracy_on_bad))

    def _log_likelihoods(self) -> np.ndarray:
        """Return log-likelihoods indexed by class, rule and vote (-1, 0, +1). Abstentions contribute zero."""
        rates = self.objection_rates
        return np.stack((np.log(rates), np.zeros_like(rates), np.log1p(-rates)), axis=2)

    def posteriors(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each vote pattern."""
        log_likelihoods = self._log_likelihoods()[
            :, np.arange(patterns.shape[1]), patterns + 1
        ]
        joint = self.priors * np.exp(log_likelihoods.sum(axis=2).T)
        return joint / joint.sum(axis=1, keepdims=True)

    def probability_good(self, votes_col: str) -> Column:
        """Return the posterior probability of class 0, given the name of an array column of votes."""
        joint = []
        for prior, by_rule in zip(self.priors, self._log_likelihoods()):
            terms = (
                f"array({', '.join(map(double, logs))})[{votes_col}[{i}] + 1]"
                for i, logs in enumerate(by_rule)
            )
            joint.append(f"{double(prior)} * exp({' + '.join(terms)})")
        return F.expr(f"{joint[0]} / ({' + '.join(joint)})")


def _initialize_assignments(
    patterns: np.ndarray, counts: np.ndarray, max_kinds: int
) -> np.ndarray:
    """Return an initial one-hot class assignment for each vote pattern.

    Bad classes are seeded from the most frequent sets of negative votes. Patterns with at least two negative votes
    are assigned to the nearest seed by Hamming distance, and the rest to the good class.
    """
    negative_sets = [
        frozenset(np.flatnonzero(votes < 0).tolist()) for votes in patterns
    ]
    frequency = Counter()
    for negatives, count in zip(negative_sets, counts):
        frequency[negatives] += count
    seeds: list[frozenset[int]] = []
    for negatives, _ in frequency.most_common():
        if (
            len(negatives) > 1
            and len(seeds) < max_kinds
            and all(len(negatives ^ seed) > 1 for seed in seeds)
        ):
            seeds.append(negatives)
    classes = [
        1 + np.argmin([len(neg ^ seed) for seed in seeds]) if len(neg) > 1 else 0
        for neg in negative_sets
    ]
    return np.eye(1 + len(seeds))[classes]


def fit_label_model(
    votes_df: DataFrame,
    n_rules: int,
    max_kinds: int = 4,
    max_iterations: int = 500,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Fit the label model to the ``votes`` of all rows, with up to ``max_kinds`` classes of bad documents.

    The fit only needs the row count per vote pattern, so at most ``3 ** MAX_RULES`` rows are collected to the driver.
    """
    if not 1 < n_rules <= MAX_RULES:
        raise ValueError(f"there must be between 2 and {MAX_RULES} rules")
    pattern_counts = sorted(
        [*votes, count] for votes, count in votes_df.groupBy("votes").count().collect()
    )
    patterns, counts = np.hsplit(
        np.array(pattern_counts, np.int64).reshape(-1, n_rules + 1), [n_rules]
    )
    posteriors = _initialize_assignments(patterns, counts.ravel(), max_kinds)
    model = LabelModel.likeliest(patterns, counts * posteriors)
    for _ in range(max_iterations):
        previous = posteriors
        posteriors = model.posteriors(patterns)
        model = LabelModel.likeliest(patterns, counts * posteriors)
        if np.allclose(posteriors, previous, rtol=0, atol=tolerance):
            break
    return model


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's text signals, ``objections`` (names of failed rules), ``quality_probability`` and ``passed``.

    All rules abstain on a text without words, so its probability is the corpus prior, and it never passes. Every row is
    used in the fit and returned, regardless of its id. Other columns are ignored, and empty input gives empty output.
    """
    votes_df = materialize(compute_text_signals(docs)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    model = fit_label_model(votes_df, len(rules))
    rule_names = F.lit([rule.name for rule in rules])
    return (
        votes_df.withColumn(
            "objections", F.filter(rule_names, lambda _, i: F.get("votes", i) < 0)
        )
        .withColumn("quality_probability", model.probability_good("votes"))
        .withColumn(
            "passed",
            (F.col("n_words") > 0) & (F.col("quality_probability") >= min_probability),
        )
        .drop("votes")
    )
