"""Test benchmark contamination detection against a brute-force comparison of every alignment."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from tests.comparison import assert_same_rows, collect_tuples
from tests.llm import texts
from tripmart.llm import decontamination, queries
from tripmart.llm.decontamination import (
    MASKS,
    MAX_SUBSTITUTIONS,
    MIN_MATCHES,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def run_contamination_check(documents, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").casefold())

    inverted_index = defaultdict(list)
    for item_index, (item_id, text) in enumerate(items):
        for item_pos, token in enumerate(tokenize(text)):
            inverted_index[token].append((item_index, item_id, item_pos))
    results = []
    for doc_id, text in documents:
        alignments = defaultdict(list)
        matched_positions = set()
        item_ids = set()
        for doc_pos, token in enumerate(tokenize(text)):
            for item_index, item_id, item_pos in inverted_index.get(token, ()):
                alignments[item_index, item_id, doc_pos - item_pos].append(doc_pos)
        for (_, item_id, _), positions in alignments.items():
            for start in range(len(positions) - MIN_MATCHES + 1):
                window = positions[start : start + MIN_MATCHES]
                if window[-1] - window[0] + 1 - MIN_MATCHES <= MAX_SUBSTITUTIONS:
                    matched_positions.update(window)
                    item_ids.add(item_id)
        results.append(
            (
                doc_id,
                bool(matched_positions),
                len(matched_positions),
                sorted(item_ids - {None}),
            )
        )
    return results


def test_masks_cover_all_substitution_patterns():
    for n_substitutions in range(MAX_SUBSTITUTIONS + 1):
        length = MIN_MATCHES + n_substitutions
        shifted_masks = [
            ("0" * start + mask).ljust(length, "0")
            for mask in MASKS
            for start in range(length - len(mask) + 1)
        ]
        for substitutions in itertools.combinations(
            range(1, length - 1), n_substitutions
        ):
            assert any(
                all(mask[pos] == "0" for pos in substitutions) for mask in shifted_masks
            ), substitutions


def test_contamination_matches_brute_force(spark, small_dir):
    documents = texts.read_rows(small_dir, "documents", "doc_id", "text")
    expected = run_contamination_check(
        documents, texts.read_rows(small_dir, "benchmark", "item_id", "text")
    )
    assert any(row[1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, small_dir),
        [(*row[:3], len(row[3])) for row in expected],
    )


@pytest.mark.parametrize(
    "filter_bits", [2**28, 2**12], ids=["roomy filter", "crowded filter"]
)
def test_edited_and_partial_passages_with_edge_cases_match_brute_force(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(4)
    items = [
        (item_id, " ".join(texts.make_words(f"item {item_id}", 10 + 3 * item_id)))
        for item_id in range(10)
    ]
    items += [(None, texts.make_prose("passage", 70)), (20, None), (21, ""), items[5]]
    documents = texts.make_edge_case_documents()
    for doc_id in range(1_000, 1_300):
        words = rng.choice(items[:10])[1].split()[rng.randrange(3) :][
            : rng.randrange(10, 30)
        ]
        passage = texts.apply_random_edits(" ".join(words), doc_id, rng.randrange(5))
        documents.append(
            (doc_id, f"{texts.make_prose(doc_id, rng.randrange(9))} {passage}")
        )
    expected = run_contamination_check(documents, items)
    assert 50 < sum(row[1] for row in expected) < 250
    assert_same_rows(
        flag_contaminated(
            texts.create_df(spark, documents),
            texts.create_df(spark, items, BENCHMARK_SCHEMA),
        ),
        expected,
    )


def test_common_phrase_causes_no_missed_overlaps_or_join_explosion(spark):
    rng = random.Random(5)
    question = texts.make_words("question", 12)
    instruction = texts.make_words("instruction", 16)
    items = [
        (item_id, " ".join(question + texts.make_words(f"item {item_id}", 4)))
        for item_id in range(400)
    ]
    items += [
        (item_id, " ".join(texts.make_words(f"item {item_id}", 3) + instruction))
        for item_id in range(400, 800)
    ]
    documents = [(0, " ".join(question + texts.make_words("clean", 30)))]
    for doc_id in range(1, 150):
        words = rng.choice(items)[1].split()[rng.randrange(3) :][
            : rng.randrange(12, 20)
        ]
        passage = texts.apply_random_edits(" ".join(words), doc_id, rng.randrange(4))
        documents.append(
            (doc_id, f"{texts.make_prose(doc_id, rng.randrange(9))} {passage}")
        )
    expected = run_contamination_check(documents, items)
    assert 30 < sum(row[1] for row in expected) < 120
    benchmark_df = texts.create_df(spark, items, BENCHMARK_SCHEMA)
    assert_same_rows(
        flag_contaminated(texts.create_df(spark, documents), benchmark_df), expected
    )
    assert (
        decontamination._find_seed_hits(
            texts.create_df(spark, documents[:1]), benchmark_df
        ).count()
        == 0
    )


def test_reports_all_matching_items_regardless_of_seed_frequency(spark):
    max_contexts = decontamination.MAX_SEED_CONTEXTS
    documents = [
        (doc_id, texts.make_prose(f"instruction {doc_id}", 13)) for doc_id in range(3)
    ]
    items = [(i, f"{documents[0][1]} answer{i}") for i in range(max_contexts)]
    items += [
        (1_000 + i, f"{documents[1][1]} answer{i}") for i in range(max_contexts + 1)
    ]
    items += [
        (item_id, documents[2][1]) for item_id in (2_000, 2_001, 2_002, 2_002, None)
    ]
    actual = sorted(
        collect_tuples(
            flag_contaminated(
                texts.create_df(spark, documents),
                texts.create_df(spark, items, BENCHMARK_SCHEMA),
            )
        )
    )
    assert [len(row[3]) for row in actual] == [max_contexts, max_contexts + 1, 3]
    assert actual == run_contamination_check(documents, items)


def test_matching_ignores_case_and_punctuation_and_allows_at_most_two_substitutions(
    spark,
):
    words = texts.make_words("question", 16)

    def substitute_words(*positions):
        return " ".join(
            "other" if pos in positions else word for pos, word in enumerate(words)
        )

    documents = [
        (1, "“" + ",\n—".join(words).upper() + "”"),
        (2, substitute_words(4, 9)),
        (3, substitute_words(3, 8, 12)),
    ]
    documents += [(4, " ".join(words[:12])), (5, " ".join(words[12:]))]
    clean_df = decontamination.remove_contaminated(
        texts.create_df(spark, documents).coalesce(1).sortWithinPartitions("doc_id"),
        texts.create_df(spark, [(1, substitute_words())], BENCHMARK_SCHEMA),
    )
    assert sorted(collect_tuples(clean_df.select("doc_id"))) == [(3,), (4,), (5,)]


def test_handles_empty_documents_or_benchmark(spark):
    documents = [(1, texts.make_prose(1, 40))]
    items = [(1, texts.make_prose(1, 40))]
    assert (
        collect_tuples(
            flag_contaminated(
                texts.create_df(spark, []),
                texts.create_df(spark, items, BENCHMARK_SCHEMA),
            )
        )
        == []
    )
    unmatched_df = flag_contaminated(
        texts.create_df(spark, documents), texts.create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_tuples(unmatched_df) == [(1, False, 0, [])]
