"""Test the quality rules and classifier: signal counts, estimated rule accuracies and held-out accuracy."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, collect_tuples
from tests.llm import texts
from tripmart.llm import additive_model, quality_classifier, quality_rules, queries
from tripmart.sources.inputs import create_dataframe

LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_signals(doc_id, text):
    words = texts.split_words(text)
    lines = [line for line in (text or "").split("\n") if texts.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_labelled_corpus():
    good_docs = [(i, texts.make_prose(i, 60 + i)) for i in range(200)]
    junk_docs = [
        (1_000 + i, texts.make_junk_text(texts.JUNK_KINDS[i % 4], i)) for i in range(48)
    ]
    return good_docs + junk_docs, [
        (doc_id, int(doc_id < 1_000)) for doc_id, _ in good_docs + junk_docs
    ]


def test_signals_match_brute_force_and_base_failures_are_rejected(
    spark, any_corpus, documents
):
    verdicts = collect_tuples(queries.rule_verdicts(spark, any_corpus))
    assert_same_rows(
        [row[:7] for row in verdicts],
        [compute_expected_signals(*document) for document in documents],
    )
    assert all(
        not (failed and kept) and 0 <= probability <= 1
        for *_, failed, kept, probability, _ in verdicts
    )


def test_rule_verdicts_agree_with_unseen_labels(spark, medium_dir):
    labels = dict(texts.read_rows(medium_dir, "labels", "doc_id", "quality"))
    verdicts = dict(
        collect_tuples(
            queries.rule_verdicts(spark, medium_dir)
            .filter("NOT base_failed")
            .select("doc_id", "kept")
        )
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    verdicts[doc_id] == label
                    for doc_id in verdicts
                    if labels.get(doc_id) == label
                ]
            )
            > 0.98
        )


def test_label_model_recovers_rule_accuracies_from_votes(spark):
    rng = random.Random(6)
    accuracies = [(0.95, 0.9), (0.9, 0.7), (0.99, 0.6), (0.8, 0.85), (0.55, 0.5)]

    def simulate_votes(is_good):
        true_label = 1 if is_good else -1
        correct = [rng.random() < accuracy[not is_good] for accuracy in accuracies]
        return [
            0 if rng.random() < 0.3 else true_label if is_correct else -true_label
            for is_correct in correct
        ]

    votes_df = create_dataframe(
        spark,
        [(simulate_votes(rng.random() < 0.7),) for _ in range(40_000)],
        "votes array<int>",
    )
    model = quality_rules.fit_label_model(votes_df, len(accuracies), max_kinds=1)
    assert model.priors[0] == pytest.approx(0.7, abs=0.02) and np.allclose(
        model.accuracies(), accuracies, atol=0.03
    )


def test_keeps_good_documents_and_rejects_junk_despite_noisy_rule(spark):
    documents, labels = make_labelled_corpus()
    rules = (
        *quality_rules.RULES,
        quality_rules.Rule("whim", bad="doc_id % 3 = 0", good="true"),
    )
    verdicts_df = quality_rules.apply_quality_rules(
        texts.create_df(spark, [*documents, (-1, None)]), rules
    )
    assert dict(collect_tuples(verdicts_df.select("doc_id", "passed"))) == dict(
        labels
    ) | {-1: False}
    assert (
        verdicts_df.filter("passed AND array_contains(objections, 'whim')").count() > 60
    )


def test_signals_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    quality_rules.compute_text_signals(
        queries.read_table(spark, small_dir, "documents")
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_additive_model_learns_xor_only_with_pairwise_interaction():
    features = np.random.default_rng(7).uniform(-1, 1, (4_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)
    baseline_model, pairwise_model = (
        additive_model.fit(features[:3_000], labels[:3_000], n_pairs=n_pairs)
        for n_pairs in (0, 1)
    )
    accuracies = [
        np.mean((model.predict(features[3_000:]) > 0.5) == labels[3_000:])
        for model in (baseline_model, pairwise_model)
    ]
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and accuracies[0] < 0.6
        and accuracies[1] > 0.93
    )


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_classifier_is_accurate_on_held_out_documents(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labels = dict(texts.read_rows(data_dir, "labels", "doc_id", "quality"))
    scored_rows = collect_tuples(queries.quality_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in scored_rows
    )
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in scored_rows)
    correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in labels
    ]
    assert np.mean(correct) > 0.95


def test_held_out_duplicate_and_invalid_labels_do_not_affect_scores(
    spark, tmp_path_factory
):
    documents, labels = make_labelled_corpus()
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, label in labels
    ]
    scores = []
    for label_rows in (
        labels,
        [*flipped_labels, *flipped_labels, (None, 1), (3, None), (5, 7), (123_456, 0)],
    ):
        data_dir = tmp_path_factory.mktemp("labelled")
        texts.write_table(
            spark, data_dir, "documents", documents, texts.DOCUMENTS_SCHEMA
        )
        texts.write_table(spark, data_dir, "labels", label_rows, LABELS_SCHEMA)
        scores.append(
            sorted(collect_tuples(queries.quality_scores(spark, str(data_dir))))
        )
    assert scores[0] == scores[1]
    assert [(doc_id, predicted) for doc_id, _, _, predicted in scores[0]] == labels


def test_training_sample_is_capped_and_all_edge_cases_are_scored(spark):
    documents, labels = make_labelled_corpus()
    model = quality_classifier.fit_quality_model(
        texts.create_df(spark, documents),
        texts.create_df(spark, labels, LABELS_SCHEMA),
        100,
    )
    edge_cases = texts.make_edge_case_documents()
    scores = collect_tuples(
        texts.create_df(spark, edge_cases).select(
            "text", quality_classifier.quality_score(model)
        )
    )
    assert (
        model.n_examples == 100
        and len(scores) == len(edge_cases)
        and all(0 <= score <= 1 for _, score in scores)
    )
    assert dict(scores)[None] == dict(scores)[""]


def test_empty_training_set_scores_one_half_and_keeps_all_documents(spark):
    docs = texts.create_df(spark, [(1, "text"), (2, None)])
    model = quality_classifier.fit_quality_model(
        docs, texts.create_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        collect_tuples(docs.select(quality_classifier.quality_score(model)))
        == [(0.5,)] * 2
    )
    assert quality_classifier.remove_low_quality(docs, model).count() == 2


def test_features_use_full_text_and_are_independent_of_batch():
    batch = [text for _, text in texts.make_edge_case_documents()]
    per_text_features = [
        quality_classifier.extract_text_features(pa.array([text], pa.string()))
        for text in batch
    ]
    assert np.array_equal(
        quality_classifier.extract_text_features(pa.array(batch)),
        np.concatenate(per_text_features),
    )
    long_text = texts.make_prose("long", 50_000)
    assert not np.array_equal(
        *quality_classifier.extract_text_features(
            pa.array([f"{long_text} end", f"{long_text} ###"])
        )
    )
