"""Remove duplicate passages from a corpus by counting word windows, as in genomic k-mer counting.

Windows are packed into super-k-mers and shuffled to buckets by minimiser (see ``minimisers``). Within each bucket they
are unpacked and sorted by their words, so counts are exact and unaffected by hash collisions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import minimisers
from tripmart.llm.blocks import Words, iter_blocks
from tripmart.llm.minimisers import (
    MAX_BUCKET_ROWS,
    SPANS,
    SPANS_TYPE,
    find_duplicate_spans,
)


def _flag_unique_windows(
    block: pa.Table, words: Words, starts: np.ndarray, rows: np.ndarray, length: int
) -> np.ndarray:
    windows = sliding_window_view(words.exact_codes(), length)[starts]
    _, window_ids = np.unique(
        windows.view(f"V{length * windows.itemsize}").ravel(), return_inverse=True
    )
    return np.bincount(window_ids, block["copies"].to_numpy()[rows])[window_ids] == 1


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        word_counts = []
        removed_spans = []
        deduped_texts = []
        for text, originals in zip(block["text"].to_pylist(), block["originals"]):
            words = text.split()
            word_counts.append(len(words))
            removed_spans.append(find_duplicate_spans(originals, len(words), length))
            for start, end in reversed(removed_spans[-1]):
                del words[start:end]
            deduped_texts.append(b" ".join(words))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": pa.array(word_counts, pa.int64()),
                "removed": pa.array(removed_spans, SPANS),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, including the
    first and repeats within a document. Returns each row's ``doc_id``, ``n_words``, ``removed`` word ranges (end
    exclusive) and ``kept`` words joined by single spaces.

    Null text is treated as empty. Texts shorter than ``length`` keep all their words. Every row counts as an
    occurrence regardless of its id, so duplicate rows all have their text removed. Other columns are ignored, and
    empty input gives empty output.
    """
    scheme = minimisers.DedupScheme(
        Words, length, (length + 3) // 4, partial(_flag_unique_windows, length=length)
    )
    output_schema = f"doc_id bigint, n_words bigint, removed {SPANS_TYPE}, kept binary"
    annotated_df = minimisers.with_originals(docs, scheme, max_bucket_rows)
    return annotated_df.mapInArrow(
        partial(_remove_duplicate_spans, length=length), output_schema
    ).withColumn("kept", F.col("kept").cast("string"))
