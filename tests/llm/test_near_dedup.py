"""Test the theoretical properties of SetSketch, and near-duplicate groups against an all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_tuples
from tests.llm import texts
from tripmart.llm import queries, setsketch
from tripmart.llm.blocks import mix64
from tripmart.llm.components import connected_components
from tripmart.llm.near_dedup import find_near_duplicate_groups
from tripmart.sources.inputs import create_dataframe


def shingles(text, size):
    words = texts.split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def get_duplicate_groups(documents, size):
    """Return each document's ID, its shingle count, and the smallest ID in its near-duplicate group."""
    shingle_sets = [shingles(text, size) for _, text in documents]
    groups = list(range(len(documents)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    min_ids = {}
    for (doc_id, _), group in zip(documents, groups):
        if doc_id is not None:
            min_ids[group] = min(doc_id, min_ids.get(group, doc_id))
    return [
        (doc_id, len(shingle_set), min_ids.get(group))
        for (doc_id, _), shingle_set, group in zip(documents, shingle_sets, groups)
    ]


def sketch_sets(*sets):
    hashes = mix64(np.concatenate([np.array(elements, np.uint64) for elements in sets]))
    return setsketch.sketch(
        hashes, np.repeat(np.arange(len(sets)), list(map(len, sets))), len(sets)
    )


@pytest.mark.parametrize("size", [1, 40, 200_000])
def test_merged_sketches_equal_sketch_of_union(size):
    left, right, union, empty = sketch_sets(
        range(size), range(size // 2, 3 * size), range(3 * size), []
    )
    assert (setsketch.merge(left, right) == union).all() and (
        setsketch.merge(left, empty) == left
    ).all()


@pytest.mark.parametrize(
    ("size", "other_size", "shared"),
    [(9, 9, 8), (900, 900, 800), (80, 100, 80), (60, 90, 50)],
)
def test_estimates_are_unbiased_and_never_exclude_true_similarity(
    size, other_size, shared
):
    similarity = shared / (size + other_size - shared)
    estimates = []
    for start in range(0, 200 * 2_000, 2_000):
        overlap_start = start + size - shared
        left, right = sketch_sets(
            range(start, start + size), range(overlap_start, overlap_start + other_size)
        )
        estimate = setsketch.JointEstimate(
            left, size, right[None], np.array([other_size])
        )
        assert estimate.may_reach(similarity).all()
        estimates += estimate.similarity.tolist()
    assert (
        np.mean(estimates) == pytest.approx(similarity, abs=0.01)
        and np.std(estimates) < 0.035
    )


def test_estimate_prunes_dissimilar_pair():
    left, right = sketch_sets(range(300), range(100, 400))
    assert (
        not setsketch.JointEstimate(left, 300, right[None], np.array([300]))
        .may_reach(0.8)
        .any()
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(100, 900)),
        (1000, 1000),
    ]
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 900), 100)
    assert (
        dict(
            collect_tuples(
                connected_components(create_dataframe(spark, edges, "a long, b long"))
            )
        )
        == expected
    )


def test_near_duplicates_match_brute_force(spark, any_corpus, documents):
    expected = [(*row, row[0] == row[2]) for row in get_duplicate_groups(documents, 2)]
    assert_same_rows(queries.near_duplicates(spark, any_corpus), expected)


def test_small_tiles_preserve_edges_between_members_far_from_pivot(spark):
    article = texts.make_prose("article", 200)
    passage = texts.make_prose("passage", 150)
    revisions = [texts.apply_random_edits(article, seed, 6) for seed in range(25)]
    variants = [
        article,
        *revisions,
        *(
            texts.apply_random_edits(revision, 100 + n, 3)
            for n, revision in enumerate(revisions)
        ),
    ]
    variants += [texts.apply_random_edits(article, 200 + seed, 1) for seed in range(30)]
    variants += [
        f"{passage} {texts.make_prose(length, length)}" for length in range(2, 90, 2)
    ]
    documents = list(enumerate(random.Random(3).sample(variants, len(variants))))
    expected = get_duplicate_groups(documents, 5)
    assert 20 < len({group for _, _, group in expected}) < len(documents) - 50
    groups_df = find_near_duplicate_groups(
        texts.create_df(spark, documents), tile_bytes=2**14
    )
    assert_same_rows(
        groups_df.selectExpr("doc_id", "n_shingles", "first.doc_id AS group"), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = texts.make_words("threshold", 300)
    documents = [
        (1, words[:100]),
        (2, words[:80]),
        (3, words[100:200]),
        (4, words[100:179]),
    ]
    groups_df = find_near_duplicate_groups(
        texts.create_df(
            spark, [(n, " ".join(doc_words)) for n, doc_words in documents]
        ),
        shingle_words=1,
    )
    assert dict(
        collect_tuples(groups_df.selectExpr("doc_id", "first.doc_id AS group"))
    ) == {1: 1, 2: 1, 3: 3, 4: 4}
