"""Test domain posteriors on held-out documents, and sampling rates against targets and projected gradient descent."""

import numpy as np
import pytest

import corpus_pipeline
from tests.comparison import collect_tuples
from tests.llm import texts
from tripmart.llm import mixing, queries

LABELLED_SCHEMA = "text string, domain string"
ALPHABETS = {"north": "ab", "south": "yz"}


def make_domain_text(domain, seed, n_words):
    return " ".join(texts.make_words(seed, n_words, ALPHABETS[domain]))


@pytest.fixture(scope="module")
def labelled(spark):
    examples = [
        (make_domain_text(domain, seed, 500), domain)
        for domain in ALPHABETS
        for seed in range(10)
    ]
    return texts.create_df(
        spark,
        [*examples, (None, "north"), ("aaa", None), ("yyy", "elsewhere")],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def docs(spark):
    single_domain = [
        make_domain_text("north" if seed % 4 else "south", seed, 20 + seed % 50)
        for seed in range(400)
    ]
    mixed_domain = [
        f"{make_domain_text('north', seed, 50)} {make_domain_text('south', seed, 50)}"
        for seed in range(40)
    ]
    return texts.create_df(spark, list(enumerate(single_domain + mixed_domain)))


def plan_to_arrays(plan_df):
    rows = collect_tuples(
        plan_df.selectExpr("n_tokens", "map_values(posterior)", "rate", "copies")
    )
    return map(np.array, zip(*rows))


def test_classifier_predicts_language_of_held_out_documents(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    train_df = docs.filter("doc_id % 2 = 0").selectExpr("text", "lang AS domain")
    classifier = mixing.fit_domain_classifier(train_df, tuple(queries.LANGUAGE_WEIGHTS))
    held_out = docs.filter("doc_id % 2 = 1").toArrow().combine_chunks()
    posteriors = (
        classifier.classify(held_out["text"].chunk(0)).field("posterior").to_pylist()
    )
    assert (
        np.mean(
            np.array(classifier.domains)[np.argmax(posteriors, axis=1)]
            == held_out["lang"].to_pylist()
        )
        > 0.93
    )


def test_expected_token_shares_match_language_weights(spark, small_dir):
    plan = np.array(collect_tuples(queries.mixing_rates(spark, small_dir)))
    tokens = plan[:, 1]
    rates = plan[:, 2]
    posteriors = plan[:, 4:]
    assert len(plan) == 200 and rates.min() >= 0
    assert (tokens * rates) @ posteriors / tokens.sum() == pytest.approx(
        [*queries.LANGUAGE_WEIGHTS.values()], abs=1e-3
    )


def test_rare_languages_are_upsampled_to_target_weights(spark, tmp_path):
    alphabets = {"en": "ab", "de": "gh", "fr": "mn", "es": "yz"}
    languages = ["en"] * 364 + ["de", "fr", "es"] * 12
    rows = [
        (n, " ".join(texts.make_words(n, 200, alphabets[lang])), lang)
        for n, lang in enumerate(languages)
    ]
    data_dir = texts.write_table(
        spark, tmp_path, "documents", rows, f"{texts.DOCUMENTS_SCHEMA}, lang string"
    )
    plan = np.array(collect_tuples(queries.mixing_rates(spark, data_dir)))
    tokens = plan[:, 1]
    rates = plan[:, 2]
    posteriors = plan[:, 4:]
    planned_shares = ((tokens * rates) @ posteriors / tokens.sum()).tolist()
    assert planned_shares == pytest.approx(
        [*queries.LANGUAGE_WEIGHTS.values()], abs=1e-3
    )

    corpus_df = corpus_pipeline.mix_domains(
        spark, queries.read_table(spark, data_dir, "documents"), data_dir
    )
    sampled_shares = {
        lang: count / len(rows)
        for lang, count in collect_tuples(corpus_df.groupBy("lang").count())
    }
    assert sampled_shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.05)


def test_warns_on_infeasible_target(docs, labelled):
    with pytest.warns(
        RuntimeWarning, match="weights: unseen gets 0 tokens instead of 5000$"
    ):
        mixing.fit_mixture(
            docs, labelled, {"north": 2, "south": 1, "unseen": 1}, 20_000
        )


@pytest.mark.parametrize("north", [0.4, 0.01], ids=["within reach", "out of reach"])
def test_rates_match_in_memory_projected_gradient_descent(docs, labelled, north):
    mixture = mixing.fit_mixture(
        docs,
        labelled,
        {"north": north, "south": 1 - north},
        20_000,
        max_rate=3,
        max_steps=12,
    )
    tokens, posteriors, rates, copies = plan_to_arrays(
        mixing.build_sampling_plan(docs, mixture)
    )
    assert ((posteriors > 0.1).sum(axis=1) == 2).sum() == 40

    available_tokens = tokens @ posteriors
    targets = np.array([20_000 * north, 20_000 * (1 - north)])
    expected = np.full(len(tokens), 20_000 / tokens.sum())
    for _ in mixture.steps:
        expected = np.clip(
            expected
            - posteriors
            @ (((tokens * expected) @ posteriors - targets) / available_tokens),
            0,
            3,
        )
    assert rates == pytest.approx(expected) and (abs(copies - rates) < 1).all()
    assert (tokens * rates) @ posteriors == pytest.approx(mixture.expected_tokens)
    if north == 0.4:
        assert mixture.expected_tokens == pytest.approx(targets, rel=1e-3)
        assert (tokens * copies) @ posteriors == pytest.approx(targets, rel=0.15)
    else:
        assert (rates.min(), rates.max()) == (0, 3)


def test_resampling_matches_plan_regardless_of_partitioning(docs, labelled):
    mixture = mixing.fit_mixture(docs, labelled, {"north": 1, "south": 1, "unseen": 0})
    planned_copies = collect_tuples(
        mixing.build_sampling_plan(docs, mixture).select("row.doc_id", "copies")
    )
    corpus_df = mixing.resample_documents(
        docs.repartition(5).selectExpr("*", "'own' AS copy"), mixture
    )
    assert corpus_df.columns == [*docs.columns, "copy"]
    expected = [
        (doc_id, copy) for doc_id, copies in planned_copies for copy in range(copies)
    ]
    assert sorted(collect_tuples(corpus_df.select("doc_id", "copy"))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "documents", [texts.make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_samples_each_document_with_tokens_once_when_labels_are_empty(spark, documents):
    docs = texts.create_df(spark, documents)
    mixture = mixing.fit_mixture(
        docs, texts.create_df(spark, [], LABELLED_SCHEMA), {"north": 1, "south": 3}
    )
    plan = collect_tuples(
        mixing.build_sampling_plan(docs, mixture).select(
            "row.text", "n_tokens", "copies"
        )
    )
    assert len(plan) == len(documents)
    assert all(
        tokens == len(texts.split_words(text)) and copies == bool(tokens)
        for text, tokens, copies in plan
    )


@pytest.mark.parametrize("weights", [{}, {"north": 0}, {"north": -1, "south": 2}])
def test_rejects_invalid_weights(docs, labelled, weights):
    with pytest.raises(ValueError, match="weights"):
        mixing.fit_mixture(docs, labelled, weights)
