"""Vectorised word tokenisation, with words represented as offsets into the UTF-8 bytes of an Arrow batch.

No Python object is allocated per word, and batches are chunked by size. Task memory is therefore independent of input
size and, apart from the longest single text, of text length.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 << 20

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_ROW_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# SplitMix64 generator constants.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class TextBytes:
    """A byte buffer of texts, each prefixed with a space. Text ``i`` is ``data[offsets[i] + 1 : offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        """Build the buffer, treating null texts as empty. ``lower`` lowercases ASCII letters only."""
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        prefixed = pc.binary_join_element_wise(
            empty, texts.cast(pa.large_binary()).fill_null(empty), space
        )
        _, offsets, data = prefixed.buffers()
        self.n_texts = len(texts)
        self.offsets = np.frombuffer(offsets, np.int64, self.n_texts + 1)
        padded = b"".join([data[: self.offsets[-1]], b" " * 16])
        self.raw = padded.lower() if lower else padded
        self.data = np.frombuffer(self.raw, np.uint8)

    def among(self, byte_values: Iterable[int]) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup_table = np.isin(np.arange(256), list(byte_values)).tobytes()
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def lanes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        windows = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS[np.clip(lengths, 0, 8)]

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents."""
        hashes = mix64(
            self.lanes(starts, lengths) + lengths.astype(np.uint64) * _GOLDEN
        )
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            n_lanes = (lengths[long_spans] - 1) // 8
            span_indices = np.repeat(long_spans, n_lanes)
            offsets = 8 * ranges(np.ones_like(n_lanes), n_lanes)
            lanes = self.lanes(
                starts[span_indices] + offsets, lengths[span_indices] - offsets
            )
            tail_hashes = np.add.reduceat(
                mix64(lanes + offsets.astype(np.uint64) * _GOLDEN),
                counts_to_offsets(n_lanes)[:-1],
            )
            hashes[long_spans] = combine_hashes(hashes[long_spans], tail_hashes)
        return hashes

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract spans as an Arrow array. The spans must be sorted and non-overlapping."""
        boundaries = np.append(np.column_stack([starts, ends]).ravel(), len(self.raw))
        return binary_array(self.data, boundaries).take(
            np.arange(0, 2 * len(starts), 2)
        )


class Words(TextBytes):
    """Texts split into words on ``separators``. Text ``i`` has the word indices ``range(bounds[i], bounds[i + 1])``."""

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        super().__init__(texts, lower)
        is_separator = self.among(separators)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(self.n_texts), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.lengths)

    def values(self) -> pa.Array:
        """Return the words as an Arrow array."""
        return self.spans(self.starts, self.ends)

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, optionally filtering them by ``mask``."""
        indices = np.arange(len(self)) if mask is None else np.flatnonzero(mask)
        words = self.spans(self.starts[indices], self.ends[indices])
        word_lists = pa.LargeListArray.from_arrays(
            np.searchsorted(indices, self.bounds), words
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` each, without splitting any text."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``chunk_bytes`` in the ``text`` column."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
        )


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to chunks of ``text`` as an Arrow UDF, without a shuffle."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)]
        )

    return arrow_udf(apply, return_type)(text.cast("string"))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is at most ``limit``."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any half-open span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Group ``values`` into one list per parent index. The input must be sorted by ``parent_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = (values ^ (values >> np.uint64(30))) * _FIRST_FACTOR
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * _GOLDEN + second)
