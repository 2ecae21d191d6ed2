"""Test byte- and word-level substring deduplication against brute-force reference implementations."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_tuples
from tests.llm import texts
from tripmart.llm import queries
from tripmart.llm.substring_dedup import remove_repeated_passages
from tripmart.llm.suffix_dedup import (
    DIFFERENCE_COVER,
    PERIOD,
    BlockwiseSuffixSorter,
    remove_earlier_strings,
)


def mask_to_spans(mask):
    edges = np.flatnonzero(np.diff([False, *mask, False])).tolist()
    return [{"start": start, "end": end} for start, end in zip(edges[::2], edges[1::2])]


def without_earlier_strings(documents, length):
    seen, results = set(), {}
    for doc_id, text in texts.sort_distinct_documents(documents):
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                is_duplicate[start : start + length] = True
            seen.add(data[start : start + length])
        results[doc_id, text] = (
            doc_id,
            len(data),
            mask_to_spans(is_duplicate),
            bytes(itertools.compress(data, ~is_duplicate)),
        )
    return [results[document] for document in documents]


def without_repeated_passages(documents, length):
    def iter_ngrams(words):
        return (
            " ".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        )

    ngram_counts = Counter(
        ngram for _, text in documents for ngram in iter_ngrams(texts.split_words(text))
    )
    results = []
    for doc_id, text in documents:
        words = texts.split_words(text)
        is_duplicate = np.zeros(len(words), dtype=bool)
        for start, ngram in enumerate(iter_ngrams(words)):
            if ngram_counts[ngram] > 1:
                is_duplicate[start : start + length] = True
        results.append(
            (
                doc_id,
                len(words),
                mask_to_spans(is_duplicate),
                " ".join(itertools.compress(words, ~is_duplicate)),
            )
        )
    return results


def test_difference_cover_contains_each_difference_exactly_once():
    assert sorted(
        (a - b) % PERIOD for a, b in itertools.permutations(DIFFERENCE_COVER, 2)
    ) == list(range(1, PERIOD))


@pytest.mark.parametrize("seed", range(12))
def test_concatenated_buckets_match_suffix_array(seed):
    rng = random.Random(seed)
    patterns = [
        bytes(rng.choices(b"\0\1\xff"[: 1 + seed % 3], k=rng.randrange(1, 90)))
        for _ in range(3)
    ]
    data = b"".join(rng.choices(patterns, k=1 + 3 * seed))
    starts = np.array(
        [start for start in range(len(data)) if seed % 2 or start % 3 == 0]
    )
    buckets = BlockwiseSuffixSorter(np.frombuffer(data, np.uint8)).buckets(
        starts, bucket_size=40
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        starts.tolist(), key=lambda start: data[start:]
    )


def test_earlier_strings_matches_brute_force(spark, any_corpus, documents):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in without_earlier_strings(
            documents, 100
        )
    ]
    assert_same_rows(queries.earlier_strings(spark, any_corpus), expected)


def test_repeated_passages_matches_brute_force(spark, any_corpus, documents):
    expected = [
        (
            doc_id,
            size,
            size - len(texts.split_words(deduped_text)),
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, size, _, deduped_text in without_repeated_passages(documents, 35)
    ]
    assert_same_rows(queries.repeated_passages(spark, any_corpus), expected)


@pytest.mark.parametrize(
    ("operator", "brute_force", "length"),
    [
        (remove_earlier_strings, without_earlier_strings, 26),
        (remove_repeated_passages, without_repeated_passages, 14),
    ],
)
def test_splitting_oversized_buckets_finds_all_duplicates(
    spark, operator, brute_force, length
):
    rng = random.Random(1)
    documents = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    result_df = operator(texts.create_df(spark, documents), length, max_bucket_rows=2)
    assert_same_rows(result_df, brute_force(documents, length))


def test_duplicate_substrings_can_overlap_but_not_span_documents(spark):
    documents = [(1, "xxxxxy"), (2, "abc"), (3, "def"), (4, "abcdef"), (5, "-bcde-")]
    result_df = remove_earlier_strings(
        texts.create_df(spark, documents), length=4
    ).select("doc_id", "kept")
    assert dict(collect_tuples(result_df)) == {
        1: b"xy",
        2: b"abc",
        3: b"def",
        4: b"abcdef",
        5: b"--",
    }
