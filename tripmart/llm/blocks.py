"""Vectorized executor-side helpers: size-bounded slices of Arrow batches, and text as byte and word arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each group in a flat array, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts)))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    min_row_bytes: int = 64,
    block_bytes: int = 2**20,
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``block_bytes`` of ``column`` to keep intermediate arrays small. Rows are never split."""
    for batch in batches:
        row_sizes = np.maximum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), min_row_bytes
        )
        block_starts = np.flatnonzero(
            run_start_mask(np.cumsum(row_sizes) // block_bytes)
        )
        for start, end in zip(block_starts, [*block_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def iter_grouped_blocks(
    batches: Iterable[pa.RecordBatch], key: str, column: str, block_bytes: int
) -> Iterator[pa.Table]:
    """Like ``iter_blocks``, but keep rows with the same ``key`` in one block. The input must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for block in iter_blocks(batches, column, block_bytes=block_bytes):
        keys = block[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[-1]):
            yield pa.Table.from_batches(
                [*pending, block.slice(0, last_group_start)]
            ).combine_chunks()
            pending = []
        pending.append(block.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


@dataclass(frozen=True)
class Texts:
    """Texts in a contiguous buffer, indexed by byte: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, treating nulls as empty."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def codes(self) -> np.ndarray:
        """Return an integer code for each byte. Equal bytes have equal codes."""
        return self.data

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract each byte range as a binary value. Ranges may overlap."""
        lengths = ends - starts
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(lengths)),
            pa.py_buffer(self.data[concat_ranges(starts, lengths)]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


@dataclass(frozen=True)
class Words:
    """The words of ``texts`` as byte ranges: text ``i`` contains words ``bounds[i]`` up to ``bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ) -> "Words":
        """Tokenize each text into maximal runs of bytes that are not in ``separators``."""
        texts = Texts.of(column)
        is_word_byte = np.ones(256, dtype=bool)
        is_word_byte[list(separators)] = False
        in_word = np.frombuffer(
            b"\0" + texts.data.tobytes().translate(is_word_byte.tobytes()) + b"\0",
            dtype=bool,
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[texts.bounds] = True
        starts = np.flatnonzero(next_in_word & is_boundary)
        return cls(
            texts,
            starts,
            np.flatnonzero(prev_in_word & is_boundary),
            np.searchsorted(starts, texts.bounds),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, deterministic across tasks."""
        padded = np.concatenate((self.texts.data, np.zeros(8, np.uint8)))
        uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def exact_codes(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free, 1-based codes that are valid only within this block."""
        return (
            self.texts.cut(self.starts, self.ends)
            .dictionary_encode()
            .indices.to_numpy()
            + 1
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each non-empty word range, including the separators between words."""
        return self.texts.cut(self.starts[starts], self.ends[ends - 1])
