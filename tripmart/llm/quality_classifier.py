"""An interpretable quality classifier: an additive model (see ``additive_model``) over document-level statistics.

The model is fitted on a bounded sample of labelled documents. Scoring is a single scan with no shuffle.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.additive_model import AdditiveModel, fit
from tripmart.llm.blocks import GOLDEN_RATIO, Words, run_start_mask, iter_blocks
from tripmart.llm.corpus import prepare_lookup

MAX_EXAMPLES = 50_000

_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "symbol_share": "#*$%&|<>@^~=+_/\\{}[]",
    "full_stop_share": ".",
    "comma_share": ",;:",
    "exclamation_share": "!?",
}
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, chars in enumerate(_BYTE_CLASSES.values(), 1) if chr(code) in chars),
        0,
    )
    for code in range(256)
)
_IS_LETTER = np.array([code >= 128 or chr(code).isalpha() for code in range(256)])

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "bytes_per_word",
    "log_words_per_line",
    "lettered_word_share",
    "distinct_word_share",
    "distinct_phrase_share",
    "stutter_share",
    "distinct_line_share",
    "closed_line_share",
)


def _count_distinct_per_text(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    keys = np.sort(text_indices << 44 | (hashes >> 20).view(np.int64))
    return np.bincount(keys[run_start_mask(keys)] >> 44, minlength=n_texts)


def _extract_block_features(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    lines = Words.of(texts, b"\r\n")
    data, n_texts = words.texts.data, len(texts)
    text_indices = words.owners()
    hashes = words.codes()
    line_text_indices = lines.owners()
    n_bytes, n_words, n_lines = (
        np.maximum(np.diff(units.bounds), 1) for units in (words.texts, words, lines)
    )

    classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    positions = np.flatnonzero(classes > 0)
    cells = (
        np.searchsorted(words.texts.bounds, positions, "right")
        - 1
        + n_texts * (classes[positions].astype(np.int64) - 1)
    )
    class_counts = np.bincount(cells, minlength=len(_BYTE_CLASSES) * n_texts).reshape(
        -1, n_texts
    )

    in_same_text = text_indices[2:] == text_indices[:-2]
    trigrams = (hashes[:-2] * GOLDEN_RATIO + hashes[1:-1]) * GOLDEN_RATIO + hashes[2:]
    n_distinct_trigrams = _count_distinct_per_text(
        trigrams[in_same_text], text_indices[2:][in_same_text], n_texts
    )
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    has_end_punctuation = np.isin(data[lines.ends - 1], list(b".!?\"'"))
    features = dict(zip(_BYTE_CLASSES, class_counts / n_bytes)) | {
        "log_words": np.log1p(words.counts()),
        "bytes_per_word": np.bincount(text_indices, words.ends - words.starts, n_texts)
        / n_words,
        "log_words_per_line": np.log1p(words.counts() / n_lines),
        "lettered_word_share": np.bincount(
            text_indices[_IS_LETTER[data[words.starts]]], minlength=n_texts
        )
        / n_words,
        "distinct_word_share": _count_distinct_per_text(hashes, text_indices, n_texts)
        / n_words,
        "distinct_phrase_share": np.maximum(n_distinct_trigrams, 1)
        / np.maximum(n_words - 2, 1),
        "stutter_share": np.bincount(
            text_indices[1:][repeats_previous], minlength=n_texts
        )
        / n_words,
        "distinct_line_share": _count_distinct_per_text(
            lines.codes(), line_text_indices, n_texts
        )
        / n_lines,
        "closed_line_share": np.bincount(
            line_text_indices[has_end_punctuation], minlength=n_texts
        )
        / n_lines,
    }
    return np.column_stack([features[name] for name in FEATURES])


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Null texts are treated as empty."""
    blocks = iter_blocks([pa.record_batch({"text": texts})])
    return np.concatenate(
        [
            np.empty((0, len(FEATURES))),
            *(_extract_block_features(block["text"]) for block in blocks),
        ]
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = dict(zip(FEATURES, extract_text_features(batch["text"]).T))
        yield pa.record_batch(
            {"draw": batch["draw"], "label": batch["label"]} | features
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> AdditiveModel:
    """Fit on a hash-based sample of at most ``max_examples`` rows of ``labels`` (``doc_id``, ``quality``).

    Features come from the text only. Labels other than 0 and 1, and those with a null id or no matching document, are
    ignored. Duplicate rows count once, and a document with both labels counts once per label. With no training
    examples, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("doc_id", "label"))
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(prepare_lookup(sampled_labels), "doc_id")
        .select(F.xxhash64("doc_id", "label", "text").alias("draw"), "label", "text")
        .mapInArrow(
            _build_training_examples,
            ", ".join(
                ["draw bigint", *(f"{name} double" for name in ("label", *FEATURES))]
            ),
        )
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    return fit(
        np.column_stack([examples[name].to_numpy() for name in FEATURES]),
        examples["label"].to_numpy(),
    )


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the predicted probability of label 1. Null texts are scored as empty, so the result is never null."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(extract_text_features(texts)))

    return score(text)


def remove_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = 0.7
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, with all columns. A model fitted on no examples keeps every row."""
    return docs.filter(quality_score(model) >= min_score) if model.n_examples else docs
